"""Record schemas, enum symbols and topic names of the alerting job."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Device type enum symbols, in ordinal order (PIR is ordinal 0).
DEVICE_TYPES = ("PIR", "CAMERA", "SIREN", "LIGHT", "TEMPERATURE")

# Rule operator enum symbols, in ordinal order (GREAT is ordinal 0).
OPERATORS = ("GREAT", "LESS", "EQUAL")

# Default topic names: readings in, rules in, alerts out.
READING_TOPIC = "devices.state"
RULE_TOPIC = "devices.trigger"
ALERT_TOPIC = "devices.alert"

# Reading record fields in wire order, as landed with the arrival position `seq`.
READING_FIELDS = ("id", "name", "value", "timestamp", "device")
READING_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("value", StringType()),
        StructField("timestamp", IntegerType()),
        StructField("device", StringType()),
    ]
)

# Rule record fields in wire order, as landed with the arrival position `seq`.
RULE_FIELDS = ("id", "name", "state", "timestamp", "value", "operator", "device")
RULE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("state", IntegerType()),
        StructField("timestamp", IntegerType()),
        StructField("value", IntegerType()),
        StructField("operator", StringType()),
        StructField("device", StringType()),
    ]
)

# Saved device state: one JSON document per (device type, device id).
SNAPSHOT_SCHEMA = StructType(
    [
        StructField("device", StringType()),
        StructField("id", StringType()),
        StructField("state_json", StringType()),
        StructField("seq", LongType()),
    ]
)

# Consumer rows of a topic, with the columns Spark's Kafka source produces.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Outcomes of judging one reading against the rule in force.
NO_RULE = "no_rule"
RECORD_ONLY = "record_only"
INVALID = "invalid"
ALERT = "alert"
QUIET = "quiet"
RECORDED_OUTCOMES = (ALERT, RECORD_ONLY)
