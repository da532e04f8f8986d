"""Queries and jobs over topic rows: readings from `devices.state`, rules from `devices.trigger`.

Message arrival order is (seq = producer time in microseconds, a rule before a
reading, partition, offset). The same message read twice shares (topic,
partition, offset) and counts once; a re-sent record under a new offset is a
separate message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tripwire.functions import avro
from tripwire.operators import rules as rule_ops
from tripwire.operators import state as state_ops
from tripwire.operators.judge import classify, reading_columns
from tripwire.operators.messages import MESSAGE_TIES, decode_readings as decode_reading_rows
from tripwire.operators.messages import decode_rules as decode_rule_rows
from tripwire.operators.messages import decoded, encode_in_order, encode_readings, failures, records
from tripwire.plans.alerting import alerts as table_alerts
from tripwire.schemas import ALERT, ALERT_TOPIC, INVALID, READING_TOPIC, RECORD_ONLY, RULE_TOPIC
from tripwire.sources.messages import read_topic, source_rows, with_arrival, write_topic
from tripwire.sources.store import committed_versions, read_latest, require_new_folder, run_folder, write_version
from tripwire.sources.tables import READING_MESSAGES_TABLE, RULE_MESSAGES_TABLE, table_path


def reading_messages(spark: SparkSession, data_dir: str, topic: str = READING_TOPIC) -> DataFrame:
    """Rows of the readings topic (a Parquet stand-in for Kafka)."""
    return read_topic(spark, topic, path=table_path(data_dir, READING_MESSAGES_TABLE))


def rule_messages(spark: SparkSession, data_dir: str, topic: str = RULE_TOPIC) -> DataFrame:
    """Rows of the rules topic (a Parquet stand-in for Kafka)."""
    return read_topic(spark, topic, path=table_path(data_dir, RULE_MESSAGES_TABLE))


def source_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings source: one row per message with its arrival position, nothing decoded."""
    return source_rows(reading_messages(spark, data_dir))


def source_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules source: one row per message with its arrival position, nothing decoded."""
    return source_rows(rule_messages(spark, data_dir))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading messages decoded into typed readings, one row per message that decodes."""
    return decode_reading_rows(reading_messages(spark, data_dir)).dropDuplicates(["partition", "offset"])


def decode_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule messages decoded into typed rules, one row per message that decodes."""
    return decode_rule_rows(rule_messages(spark, data_dir)).dropDuplicates(["partition", "offset"])


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading and rule messages whose payload cannot be decoded, with the reason."""
    return (
        failures(decoded(reading_messages(spark, data_dir), avro.READING_RECORD))
        .unionByName(failures(decoded(rule_messages(spark, data_dir), avro.RULE_RECORD)))
        .select("topic", "partition", "offset", "reason")
    )


def judged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded reading message with the rule message in force, `parsed` and `outcome`."""
    messages = reading_messages(spark, data_dir)
    return classify(
        decode_reading_rows(messages),
        decode_rule_rows(rule_messages(spark, data_dir)),
        ties=MESSAGE_TIES,
        positions=with_arrival(messages),  # from the timestamps, without decoding
    )


def message_reading_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rule message in force at arrival does with each decoded reading message."""
    return judged_messages(spark, data_dir).select(
        "partition",
        "offset",
        "seq",
        "device",
        "id",
        "parsed",
        F.col("rule.partition").alias("rule_partition"),
        F.col("rule.offset").alias("rule_offset"),
        "outcome",
    )


def device_state_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last recorded reading message per (device type, id), as JSON, with its position."""
    return state_ops.device_state(state_ops.recorded(judged_messages(spark, data_dir)), ties=MESSAGE_TIES)


def device_state_lookup_from_messages(spark: SparkSession, data_dir: str, device: str = "TEMPERATURE") -> DataFrame:
    """The message job's device state for one device type: id and state_json."""
    return state_ops.lookup(device_state_from_messages(spark, data_dir), device).select("id", "state_json")


def active_rules_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule in force per device type after consuming the whole rule topic."""
    return rule_ops.active_rules(decode_rule_rows(rule_messages(spark, data_dir)), ties=MESSAGE_TIES).withColumnRenamed(
        "rule_seq", "seq"
    )


def encode_alerts(spark: SparkSession, data_dir: str, topic: str = ALERT_TOPIC) -> DataFrame:
    """Alerts as messages for the alert topic: key = UTF-8 id, value = bare Avro reading."""
    return encode_readings(table_alerts(spark, data_dir), topic).select("seq", "topic", "key", "value")


def sink_alerts(spark: SparkSession, data_dir: str, path: str | None = None, topic: str = ALERT_TOPIC) -> DataFrame:
    """Publish the encoded alerts to a folder standing in for the alert topic; returns it read back.

    The encoded alerts are written to a run folder first, so that ordering them does not judge the readings twice.
    """
    run = run_folder(spark, "sink_alerts")
    if path is None:
        path = f"{run}/{topic}"
    encode_alerts(spark, data_dir, topic).write.parquet(f"{run}/encoded")
    write_topic(spark.read.parquet(f"{run}/encoded"), topic, path=path)
    return spark.read.parquet(path).select("topic", "key", "value")


def message_alert_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    reading_topic: str = READING_TOPIC,
    rule_topic: str = RULE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
) -> DataFrame:
    """The whole job in batch: messages in; alert messages, device state and quarantine out.

    Writes under `out`: `decoded/` (both topics, each payload decoded once),
    `judged/` (alert, record_only and invalid rows), `alerts/` (alert messages
    with their source partition and offset, in order per key), `device_state/`
    and `quarantine/` (undecodable messages and unparsable values). `out` must be
    missing or empty. Returns the alert messages.
    """
    if out is None:
        out = run_folder(spark, "message_alert_job")
    require_new_folder(spark, out)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    readings = written(decoded(reading_messages(spark, data_dir, reading_topic), avro.READING_RECORD), "decoded/readings")
    rules = written(decoded(rule_messages(spark, data_dir, rule_topic), avro.RULE_RECORD), "decoded/rules")
    judged = classify(records(readings), records(rules), ties=MESSAGE_TIES)
    log = written(
        judged.where(F.col("outcome").isin(ALERT, RECORD_ONLY, INVALID)).select(
            *reading_columns(*MESSAGE_TIES), F.col("rule.seq").alias("rule_seq"), "outcome"
        ),
        "judged",
    )
    alerts = written(encode_in_order(log.where(F.col("outcome") == ALERT), alert_topic), "alerts")
    written(state_ops.device_state(state_ops.recorded(log), ties=MESSAGE_TIES), "device_state")
    bad_values = log.where(F.col("outcome") == INVALID).select(
        F.lit(reading_topic).alias("topic"), *MESSAGE_TIES, F.lit("invalid_value").alias("reason")
    )
    bad_messages = failures(readings).unionByName(failures(rules))
    written(bad_messages.unionByName(bad_values, allowMissingColumns=True), "quarantine")
    return alerts.select("partition", "offset", "topic", "key", "value")


_PROGRESS = StructType([StructField("partition", IntegerType()), StructField("offset", LongType())])


def ingest(spark: SparkSession, messages: DataFrame, record, store: str) -> DataFrame:
    """Land the messages not landed before as a typed table; quarantine those that do not decode.

    The store keeps, per topic partition, the last offset already landed (a
    few rows, broadcast); a run reads only later offsets, so running again
    over the same input adds nothing. Each run writes its own `run=<n>`
    folder, rewritten if the run is repeated. Returns the whole landed table.
    """
    saved = read_latest(spark, f"{store}/progress", _PROGRESS)
    fresh = messages
    if saved is not None:
        landed_upto = F.broadcast(saved.withColumnRenamed("offset", "_upto"))
        fresh = messages.join(landed_upto, "partition", "left").where(
            F.col("_upto").isNull() | (F.col("offset") > F.col("_upto"))
        ).drop("_upto")
    run_id = len(committed_versions(spark, f"{store}/progress"))
    # Decoded once, into a scratch table, for the landed rows, the quarantine and the progress.
    scratch = f"{run_folder(spark, 'ingest')}/decoded"
    decoded(fresh, record).write.parquet(scratch)
    rows = spark.read.parquet(scratch)
    records(rows).dropDuplicates(["partition", "offset"]).write.mode("overwrite").parquet(f"{store}/landed/run={run_id}")
    failures(rows).write.mode("overwrite").parquet(f"{store}/quarantine/run={run_id}")
    reached = rows.groupBy("partition").agg(F.max("offset").alias("offset"))
    if saved is not None:
        reached = saved.unionByName(reached).groupBy("partition").agg(F.max("offset").alias("offset"))
    write_version(reached, f"{store}/progress")
    return spark.read.parquet(f"{store}/landed").drop("run")


def ingest_reading_messages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Land reading messages as a typed reading table, quarantining undecodable ones."""
    if store is None:
        store = run_folder(spark, "ingest_reading_messages")
    return ingest(spark, reading_messages(spark, data_dir), avro.READING_RECORD, store)


def ingest_rule_messages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Land rule messages as a typed rule table, quarantining undecodable ones."""
    if store is None:
        store = run_folder(spark, "ingest_rule_messages")
    return ingest(spark, rule_messages(spark, data_dir), avro.RULE_RECORD, store)
