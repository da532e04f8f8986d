"""Decoding topic rows into readings and rules, and encoding alerts as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions import avro
from tripwire.schemas import READING_FIELDS, RULE_FIELDS
from tripwire.sources.messages import with_arrival

MESSAGE_TIES = ("partition", "offset")


def decoded(messages: DataFrame, record) -> DataFrame:
    """Every message decoded once: seq, partition, offset, the record fields and `failure`.

    `failure` is null for a message that decoded, else its topic, the reason and
    the payload, so that a job can judge the former and quarantine the latter.
    """
    rows = with_arrival(messages).select("seq", "topic", "partition", "offset", F.col("value").alias("_payload"))
    failure = F.struct(
        "topic",
        F.when(F.col("_payload").isNull(), F.lit("null_payload")).otherwise(F.lit("malformed")).alias("reason"),
        F.col("_payload").alias("payload"),
    )
    fields = READING_FIELDS if record is avro.READING_RECORD else RULE_FIELDS
    return avro.decode(rows, "_payload", record, prefix="_d").select(
        "seq", "partition", "offset", *fields, F.when(~F.col("_d_ok"), failure).alias("failure")
    )


def records(decoded_messages: DataFrame) -> DataFrame:
    """The messages that decoded: seq, partition, offset and the record fields.

    Copies of one message are not removed here; the as-of join drops them in
    the same pass as it orders the records.
    """
    return decoded_messages.where(F.col("failure").isNull()).drop("failure")


def failures(decoded_messages: DataFrame) -> DataFrame:
    """The messages that did not decode, once each: topic, partition, offset, reason and payload.

    Failures are found before copies are removed, so only the failing share is shuffled.
    """
    return (
        decoded_messages.where(F.col("failure").isNotNull())
        .select("failure.topic", "partition", "offset", "failure.reason", "failure.payload")
        .dropDuplicates(["topic", "partition", "offset"])
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Reading messages that decode: seq, partition, offset and the reading fields."""
    return records(decoded(messages, avro.READING_RECORD))


def decode_rules(messages: DataFrame) -> DataFrame:
    """Rule messages that decode: seq, partition, offset and the rule fields."""
    return records(decoded(messages, avro.RULE_RECORD))


def encode_in_order(readings: DataFrame, topic: str, ties: tuple[str, ...] = MESSAGE_TIES) -> DataFrame:
    """Messages for readings of a written table, each key's in order of arrival across the files written.

    A key with a large share of the messages spreads over several files. Rows
    are ordered before they are encoded: range partitioning reads its input twice.
    """
    order = ("seq", *ties)
    ordered = readings.repartitionByRange("id", *order).sortWithinPartitions("id", *order)
    return encode_readings(ordered, topic).select(*order, "topic", "key", "value")


def encode_readings(readings: DataFrame, topic: str) -> DataFrame:
    """Messages for validated readings: topic, key (UTF-8 bytes of id), value (bare Avro datum).

    The other columns of `readings` (but the reading's own `value`, which the
    message value replaces) are kept, so a caller can order each key's
    messages by arrival before publishing.
    """
    return avro.with_encoded(readings, avro.READING_RECORD, "_datum").select(
        *[c for c in readings.columns if c not in ("topic", "key", "value")],
        F.lit(topic).alias("topic"),
        F.col("id").cast("binary").alias("key"),
        F.col("_datum").alias("value"),
    )
