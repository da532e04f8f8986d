"""Reports per device over the landed tables: where each device stands, and its incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.values import is_valid_reading, parse_int32
from tripwire.operators.asof import plan_buckets
from tripwire.operators.incidents import incidents
from tripwire.operators.judge import classify, reading_columns
from tripwire.operators.lookup import BROADCAST_BYTES
from tripwire.plans.alerting import READING_OUTCOMES_SQL, judged
from tripwire.schemas import ALERT
from tripwire.sources.store import run_folder, write_version
from tripwire.sources.tables import read_readings, read_rules

# What a device's median and spread take in a hash table.
_LEVEL_BYTES = 200


def device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's latest valid reading, how it was judged, and the device's readings, alerts and last alert.

    All of it is one aggregate that is combined before the shuffle, so a busy
    device adds a row per task.
    """
    latest = F.max_by(F.struct("seq", "name", "value", "timestamp", "outcome"), "seq")
    alert_seq = F.when(F.col("outcome") == ALERT, F.col("seq"))
    return (
        judged(spark, data_dir)
        .groupBy("device", "id")
        .agg(
            latest.alias("latest"),
            F.count(F.lit(1)).alias("readings"),
            F.count(alert_seq).alias("alerts"),
            F.max(alert_seq).alias("last_alert_seq"),
        )
        .select("device", "id", "latest.*", "readings", "alerts", "last_alert_seq")
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's alerts grouped into incidents, which last until the device's next quiet reading."""
    readings = read_readings(spark, data_dir)
    buckets = plan_buckets(readings)
    return incidents(classify(readings, read_rules(spark, data_dir), keep_copies=True), buckets)


def unusual_readings(spark: SparkSession, data_dir: str, *, spreads: float = 5) -> DataFrame:
    """Readings further from their own device's median than `spreads` times the median distance from it.

    Both medians are exact. They are taken from the counts of each device's distinct values, so a device that sends a
    large share of all readings adds no more than its values. Copies of readings are dropped from the few columns that
    this takes and, in full, only from the unusual readings. With a spread of 0 every value but the median is unusual.
    Rules play no part; readings that are invalid or hold no int32 are left out.
    """
    device = ["device", "id"]
    valid = read_readings(spark, data_dir).where(is_valid_reading()).withColumn("parsed", parse_int32("value"))
    valid = valid.where("parsed IS NOT NULL")
    single = valid.select("seq", *device, "parsed").distinct()
    counts = single.groupBy(*device, "parsed").agg(F.count(F.lit(1)).alias("n"))
    run = run_folder(spark, "unusual_readings")
    counts = spark.read.parquet(write_version(counts, f"{run}/value_counts"))
    medians = counts.groupBy(*device).agg(F.percentile("parsed", 0.5, F.col("n")).alias("median"))
    distance = F.abs(F.col("parsed") - F.col("median"))
    distances = counts.join(medians, device).withColumn("distance", distance)
    # The median is the same in all rows of a device.
    levels = distances.groupBy(*device).agg(F.first("median").alias("median"), F.percentile("distance", 0.5, F.col("n")).alias("spread"))
    levels = spark.read.parquet(write_version(levels, f"{run}/levels"))
    # Either way the readings are not sorted for the join, and not shuffled unless there are very many devices.
    levels = levels.hint("broadcast" if levels.count() * _LEVEL_BYTES <= BROADCAST_BYTES else "shuffle_hash")
    unusual = valid.join(levels, device).where(distance > F.lit(spreads) * F.col("spread"))
    return unusual.select(*reading_columns(), "median", "spread").dropDuplicates(["seq"])


# Reference SQL (DuckDB): the latest valid reading and the counts of each device.
DEVICE_STATUS_SQL = f"""
SELECT device, id, max(seq) AS seq, arg_max(name, seq) AS name, arg_max(value, seq) AS value,
       arg_max("timestamp", seq) AS "timestamp", arg_max(outcome, seq) AS outcome, count(*) AS readings,
       count(*) FILTER (WHERE outcome = 'alert') AS alerts, max(seq) FILTER (WHERE outcome = 'alert') AS last_alert_seq
FROM ({READING_OUTCOMES_SQL}) GROUP BY device, id
"""

# Reference SQL (DuckDB): alerts with equal numbers of quiet readings before them are one incident.
ALERT_INCIDENTS_SQL = f"""
WITH o AS (
  SELECT device, id, seq, outcome,
         count(*) FILTER (WHERE outcome = 'quiet') OVER (PARTITION BY device, id ORDER BY seq) AS quiets
  FROM ({READING_OUTCOMES_SQL}) WHERE outcome IN ('alert', 'quiet')
), i AS (
  SELECT device, id, quiets, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS alerts
  FROM o WHERE outcome = 'alert' GROUP BY ALL
)
SELECT i.device, i.id, first_seq, last_seq, alerts, q.seq AS closed_seq
FROM i LEFT JOIN o AS q ON q.outcome = 'quiet' AND q.device = i.device AND q.id = i.id AND q.quiets = i.quiets + 1
"""

# Reference SQL (DuckDB): readings far from their device's median, measured in median distances from it.
UNUSUAL_READINGS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, id, name, value, "timestamp", device, TRY_CAST(value AS INTEGER) AS parsed FROM device_readings
  WHERE id IS NOT NULL AND name IS NOT NULL AND "timestamp" IS NOT NULL
    AND device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
    AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
), m AS (SELECT *, median(parsed) OVER (PARTITION BY device, id) AS median FROM r),
s AS (SELECT *, median(abs(parsed - median)) OVER (PARTITION BY device, id) AS spread FROM m)
SELECT * FROM s WHERE abs(parsed - median) > 5 * spread
"""
