"""Queries over the rule changelog alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.operators import rules as rule_ops
from tripwire.operators.positions import median_position
from tripwire.operators.validation import invalid_rules
from tripwire.sources.tables import read_readings, read_rules


def active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule now in force for each known device type (last write wins)."""
    return rule_ops.active_rules(read_rules(spark, data_dir))


def cut_position(spark: SparkSession, data_dir: str) -> int | None:
    """The midpoint of arrival: smallest seq with at least half of the distinct reading seqs at or below it."""
    return median_position(read_readings(spark, data_dir), "seq")


def rules_at_seq(spark: SparkSession, data_dir: str, seq: int | None = None) -> DataFrame:
    """The rule in force per device type at arrival position `seq` (default: the midpoint)."""
    if seq is None:
        seq = cut_position(spark, data_dir)
    return rule_ops.rules_at(read_rules(spark, data_dir), seq if seq is not None else -(2**63))


def rule_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule with the position where the next rule of its device type replaces it."""
    return rule_ops.validity_intervals(read_rules(spark, data_dir))


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule records with a missing field or an unknown operator or device symbol, with the reason."""
    return invalid_rules(read_rules(spark, data_dir))


# Reference SQL (DuckDB) for the last-write-wins rule set.
ACTIVE_RULES_SQL = """
SELECT device, seq AS rule_seq, id, name, state, "timestamp", value, operator
FROM (SELECT *, row_number() OVER (PARTITION BY device ORDER BY seq DESC) AS rn
      FROM alert_rules WHERE device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE'))
WHERE rn = 1
"""

# Reference SQL (DuckDB) for rule validity intervals.
RULE_VALIDITY_INTERVALS_SQL = """
SELECT device, seq AS rule_seq, lead(seq) OVER (PARTITION BY device ORDER BY seq) AS until_seq, id, operator, value
FROM (SELECT DISTINCT * FROM alert_rules WHERE device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE'))
"""

# Reference SQL (DuckDB) for rule record checks.
VALIDATE_RULES_SQL = """
SELECT * FROM (
  SELECT DISTINCT *, CASE
    WHEN id IS NULL THEN 'null_id' WHEN name IS NULL THEN 'null_name' WHEN state IS NULL THEN 'null_state'
    WHEN "timestamp" IS NULL THEN 'null_timestamp' WHEN value IS NULL THEN 'null_value'
    WHEN operator IS NULL THEN 'null_operator'
    WHEN operator NOT IN ('GREAT', 'LESS', 'EQUAL') THEN 'unknown_operator'
    WHEN device IS NULL THEN 'null_device'
    WHEN device NOT IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE') THEN 'unknown_device' END AS reason
  FROM alert_rules)
WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB): the rule set in force at the midpoint of arrival.
RULES_AT_SEQ_SQL = """
SELECT device, seq AS rule_seq, id, name, state, "timestamp", value, operator
FROM (SELECT *, row_number() OVER (PARTITION BY device ORDER BY seq DESC) AS rn
      FROM alert_rules WHERE device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
        AND seq <= (SELECT seq FROM (SELECT DISTINCT seq FROM device_readings) ORDER BY seq
                    LIMIT 1 OFFSET (SELECT CAST(ceil(count(DISTINCT seq) / 2) AS BIGINT) - 1 FROM device_readings)))
WHERE rn = 1
"""
