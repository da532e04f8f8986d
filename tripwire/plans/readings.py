"""Queries over the reading table alone: checks, parsing and JSON rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.values import is_valid_reading, parse_int32, reading_json
from tripwire.operators.validation import invalid_readings, invalid_rules
from tripwire.plans.rules import VALIDATE_RULES_SQL
from tripwire.sources.store import cut_lineage
from tripwire.sources.tables import read_readings, read_rules


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading records with a missing field or an unknown device symbol, with the reason."""
    return invalid_readings(read_readings(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and rules a job must not trust, in one table: record, seq, reason."""
    return (
        invalid_readings(read_readings(spark, data_dir))
        .select(F.lit("reading").alias("record"), "seq", "reason")
        .unionByName(invalid_rules(read_rules(spark, data_dir)).select(F.lit("rule").alias("record"), "seq", "reason"))
    )


def parse_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict text to int32 conversion of every reading value (null when not an int32 text)."""
    return read_readings(spark, data_dir).select("seq", "value", parse_int32("value").alias("parsed")).dropDuplicates(
        ["seq"]
    )


def readings_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading as compact JSON in schema order."""
    return (
        read_readings(spark, data_dir)
        .where(is_valid_reading())
        .select("seq", reading_json().alias("json"))
        .dropDuplicates(["seq"])
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that a rule with each possible threshold would fire on, per device type and operator.

    Readings are counted per value first. The running totals are taken within
    ranges of 65,536 values and over the ranges, of which a device type has at
    most as many, so no task walks through all values of a type.
    """
    readings = read_readings(spark, data_dir).where(is_valid_reading()).select("seq", "device", parse_int32("value").alias("threshold"))
    counted = readings.where(F.col("threshold").isNotNull()).dropDuplicates(["seq"]).groupBy("device", "threshold")
    counts = cut_lineage(counted.agg(F.count(F.lit(1)).alias("equal")).withColumn("range", F.shiftright("threshold", 16)))

    def below(window, column: str):
        before = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(before, F.lit(0).cast("long"))

    ranges = counts.groupBy("device", "range").agg(F.sum("equal").alias("held")).select(
        "device",
        "range",
        below(Window.partitionBy("device").orderBy("range"), "held").alias("lower_ranges"),
        F.sum("held").over(Window.partitionBy("device")).alias("all"),
    )
    within = below(Window.partitionBy("device", "range").orderBy("threshold"), "equal")
    return (
        counts.withColumn("within", within)
        .join(ranges, ["device", "range"])
        .withColumn("great", F.col("lower_ranges") + F.col("within"))
        .select("device", "threshold", "great", (F.col("all") - F.col("great") - F.col("equal")).alias("less"), "equal")
    )


# Reference SQL (DuckDB) for reading record checks.
VALIDATE_READINGS_SQL = """
SELECT * FROM (
  SELECT DISTINCT *, CASE
    WHEN id IS NULL THEN 'null_id' WHEN name IS NULL THEN 'null_name' WHEN value IS NULL THEN 'null_value'
    WHEN "timestamp" IS NULL THEN 'null_timestamp' WHEN device IS NULL THEN 'null_device'
    WHEN device NOT IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE') THEN 'unknown_device' END AS reason
  FROM device_readings)
WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for strict int32 parsing of reading values.
PARSE_READING_VALUES_SQL = """
SELECT DISTINCT seq, value,
  CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS parsed
FROM device_readings
"""

# Reference SQL (DuckDB): valid readings as compact JSON.
READINGS_TO_JSON_SQL = """
SELECT DISTINCT seq,
  json_object('id', id, 'name', name, 'value', value, 'timestamp', "timestamp", 'device', device)::VARCHAR AS json
FROM device_readings
WHERE id IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
  AND device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
"""

# Reference SQL (DuckDB): reading and rule record checks in one table.
VALIDATE_RECORDS_SQL = f"""
SELECT 'reading' AS record, seq, reason FROM ({VALIDATE_READINGS_SQL})
UNION ALL
SELECT 'rule' AS record, seq, reason FROM ({VALIDATE_RULES_SQL})
"""

# Reference SQL (DuckDB): how many readings lie below, above and on each value that occurs.
THRESHOLD_SWEEP_SQL = """
WITH c AS (
  SELECT device, TRY_CAST(value AS INTEGER) AS threshold, count(DISTINCT seq) AS n FROM device_readings
  WHERE id IS NOT NULL AND name IS NOT NULL AND "timestamp" IS NOT NULL
    AND device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
    AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
  GROUP BY ALL
)
SELECT a.device, a.threshold,
       coalesce(sum(b.n) FILTER (WHERE b.threshold < a.threshold), 0)::BIGINT AS great,
       coalesce(sum(b.n) FILTER (WHERE b.threshold > a.threshold), 0)::BIGINT AS less,
       any_value(a.n) AS equal
FROM c AS a JOIN c AS b USING (device) GROUP BY a.device, a.threshold
"""
