"""Queries of the device state the alert job keeps: last recorded reading per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.values import is_valid_reading
from tripwire.operators import state as state_ops
from tripwire.operators.asof import plan_buckets
from tripwire.operators.judge import classify, reading_columns
from tripwire.operators.positions import median_position
from tripwire.operators.validation import invalid_snapshot_rows
from tripwire.plans.alerting import CUT_POSITION_SQL, READING_OUTCOMES_SQL
from tripwire.schemas import SNAPSHOT_SCHEMA
from tripwire.sources.store import read_latest, run_folder, write_version
from tripwire.sources.tables import read_readings, read_rules, read_snapshot


def _recorded(spark: SparkSession, data_dir: str, upto: int | None = None, *, keep_copies: bool = False) -> DataFrame:
    readings, rules = read_readings(spark, data_dir), read_rules(spark, data_dir)
    if upto is not None:
        readings = readings.where(F.col("seq") <= F.lit(upto))
        rules = rules.where(F.col("seq") <= F.lit(upto))
    return state_ops.recorded(classify(readings, rules, keep_copies=keep_copies))


def device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (device type, id)'s last recorded reading as JSON, with its seq."""
    return state_ops.device_state(_recorded(spark, data_dir))


def device_state_lookup(spark: SparkSession, data_dir: str, device: str = "TEMPERATURE") -> DataFrame:
    """Every id of one device type with its last recorded reading."""
    return state_ops.lookup(device_state(spark, data_dir), device).select("id", "state_json")


def busiest_device(spark: SparkSession, data_dir: str, device: str = "TEMPERATURE") -> str | None:
    """The id with the most distinct arrival positions among valid readings of a type (ties: smallest id)."""
    row = (
        read_readings(spark, data_dir)
        .where(is_valid_reading() & (F.col("device") == F.lit(device)))
        .groupBy("id")
        .agg(F.count_distinct("seq").alias("n"))
        .orderBy(F.col("n").desc(), F.col("id").asc())
        .first()
    )
    return None if row is None else row["id"]


def device_state_lookup_by_id(
    spark: SparkSession, data_dir: str, device: str = "TEMPERATURE", id: str | None = None
) -> DataFrame:
    """Point lookup of one device's entry (default: the busiest device of the type)."""
    if id is None:
        id = busiest_device(spark, data_dir, device)
    # The rule in force does not depend on other readings, so only this device's are judged.
    readings = read_readings(spark, data_dir).where((F.col("device") == F.lit(device)) & (F.col("id") == F.lit(id)))
    return state_ops.device_state(state_ops.recorded(classify(readings, read_rules(spark, data_dir))))


def device_state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device state as one map per device type: id to last recorded reading JSON."""
    return state_ops.as_map(device_state(spark, data_dir))


def device_state_as_of(spark: SparkSession, data_dir: str, seq: int | None = None) -> DataFrame:
    """Device state as it stood at arrival position `seq` (default: the midpoint of arrival)."""
    if seq is None:
        seq = median_position(read_readings(spark, data_dir), "seq")
    return state_ops.device_state(_recorded(spark, data_dir, upto=seq if seq is not None else -(2**63)))


def device_state_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded reading in arrival order per device, with the seq of the entry it replaced."""
    buckets = plan_buckets(read_readings(spark, data_dir))
    # The in-bucket lag and the per-bucket ends both read the recorded readings; the latter need no names or values.
    written = f"{run_folder(spark, 'device_state_changelog')}/recorded"
    _recorded(spark, data_dir, keep_copies=True).select(*reading_columns()).write.parquet(written)
    return state_ops.changelog(spark.read.parquet(written), buckets)


def device_state_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge this run's device state into the saved snapshot and commit it as a new table version.

    The saved state is `device_state_snapshot`; the merged table is written
    under `table` (default: a new run folder) and returned as read back.
    """
    if table is None:
        table = f"{run_folder(spark, 'device_state_upsert')}/device_state"
    merged = state_ops.upsert(read_snapshot(spark, data_dir), device_state(spark, data_dir))
    write_version(merged, table)
    return read_latest(spark, table, SNAPSHOT_SCHEMA).select("device", "id", "state_json", "seq")


def validate_device_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved device state rows that a resuming run must not trust, with the first failing check."""
    return invalid_snapshot_rows(read_snapshot(spark, data_dir))


# Reference SQL (DuckDB): last recorded reading per (device, id); JSON keys in schema order.
DEVICE_STATE_SQL = """
WITH o AS ({outcomes})
SELECT device, id,
       json_object('id', id, 'name', name, 'value', value, 'timestamp', "timestamp", 'device', device)::VARCHAR
         AS state_json,
       seq
FROM (SELECT *, row_number() OVER (PARTITION BY device, id ORDER BY seq DESC) AS rn
      FROM o WHERE outcome IN ('alert', 'record_only'))
WHERE rn = 1
""".format(outcomes=READING_OUTCOMES_SQL)

# Reference SQL (DuckDB): device state entries of the TEMPERATURE type.
DEVICE_STATE_LOOKUP_SQL = f"SELECT id, state_json FROM ({DEVICE_STATE_SQL}) WHERE device = 'TEMPERATURE'"

# Reference SQL (DuckDB): the change history of device state.
DEVICE_STATE_CHANGELOG_SQL = """
WITH o AS ({outcomes})
SELECT device, id, seq,
       json_object('id', id, 'name', name, 'value', value, 'timestamp', "timestamp", 'device', device)::VARCHAR
         AS state_json,
       lag(seq) OVER (PARTITION BY device, id ORDER BY seq) AS previous_seq
FROM o WHERE outcome IN ('alert', 'record_only')
""".format(outcomes=READING_OUTCOMES_SQL)

# Reference SQL (DuckDB): the entry of the busiest TEMPERATURE device.
DEVICE_STATE_LOOKUP_BY_ID_SQL = f"""
SELECT * FROM ({DEVICE_STATE_SQL})
WHERE device = 'TEMPERATURE' AND id = (
  SELECT id FROM device_readings
  WHERE id IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
    AND device = 'TEMPERATURE'
  GROUP BY id ORDER BY count(DISTINCT seq) DESC, id LIMIT 1)
"""

# Reference SQL (DuckDB): device state from records up to the midpoint of arrival.
DEVICE_STATE_AS_OF_SQL = (
    DEVICE_STATE_SQL.replace("FROM device_readings", f"FROM (SELECT * FROM device_readings WHERE seq <= ({CUT_POSITION_SQL}))")
    .replace("FROM alert_rules", f"FROM (SELECT * FROM alert_rules WHERE seq <= ({CUT_POSITION_SQL}))")
)

# Reference SQL (DuckDB): saved state merged with this run's; newest per key, this run on ties.
DEVICE_STATE_UPSERT_SQL = f"""
SELECT device, id, state_json, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY device, id ORDER BY seq DESC, run DESC) AS rn FROM (
    SELECT device, id, state_json, seq, 0 AS run FROM device_state_snapshot
    UNION ALL
    SELECT device, id, state_json, seq, 1 AS run FROM ({DEVICE_STATE_SQL})))
WHERE rn = 1
"""
