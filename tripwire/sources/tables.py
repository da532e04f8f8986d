"""Readers for landed reading, rule and device-state tables, with explicit schemas.

Explicit schemas keep the plan independent of whatever a file footer says and
let Catalyst push column pruning and filters straight into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA, SNAPSHOT_SCHEMA

READINGS_TABLE = "device_readings"
RULES_TABLE = "alert_rules"
SNAPSHOT_TABLE = "device_state_snapshot"
READING_MESSAGES_TABLE = "reading_messages"
RULE_MESSAGES_TABLE = "rule_messages"


def table_path(data_dir: str, table: str) -> str:
    """Location of one landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings: seq, id, name, value, timestamp, device."""
    return spark.read.schema(READING_SCHEMA).parquet(table_path(data_dir, READINGS_TABLE))


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rule changelog: seq, id, name, state, timestamp, value, operator, device."""
    return spark.read.schema(RULE_SCHEMA).parquet(table_path(data_dir, RULES_TABLE))


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device state saved by an earlier run: device, id, state_json, seq."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path(data_dir, SNAPSHOT_TABLE))
