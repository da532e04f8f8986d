"""The live alert job: both topics in, alerts published and device state kept, until it is stopped."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripwire.functions import avro
from tripwire.operators.messages import MESSAGE_TIES, decoded
from tripwire.schemas import ALERT_TOPIC, READING_TOPIC, RULE_TOPIC
from tripwire.sources.messages import read_topic
from tripwire.streaming.alert_job import start_alert_query, start_state_query


def start_topic_job(
    spark: SparkSession,
    store: str,
    checkpoints: str,
    *,
    bootstrap_servers: str | None = None,
    reading_path: str | None = None,
    rule_path: str | None = None,
    reading_topic: str = READING_TOPIC,
    rule_topic: str = RULE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
    max_offsets: int | None = None,
    max_files: int | None = None,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the alert query and the device-state query over the reading and rule topics.

    The topics are read from Kafka (`bootstrap_servers`) or from Parquet folders
    with Kafka's columns; alerts are published to Kafka only in the first case,
    and written under `store` in both. `max_offsets` or `max_files` limit the
    readings of a micro-batch. Rules are never limited, so that none arrives
    after the readings it judges. Undecodable messages go to the quarantine.
    With `available_now`, both queries have processed everything and stopped
    when this returns.
    """
    readings = read_topic(
        spark, reading_topic, path=reading_path, bootstrap_servers=bootstrap_servers, stream=True,
        max_offsets_per_trigger=max_offsets, max_files_per_trigger=max_files,
    )
    rules = read_topic(spark, rule_topic, path=rule_path, bootstrap_servers=bootstrap_servers, stream=True)
    alerts = start_alert_query(
        decoded(readings, avro.READING_RECORD), decoded(rules, avro.RULE_RECORD), store, f"{checkpoints}/alerts",
        ties=MESSAGE_TIES, alert_topic=alert_topic, bootstrap_servers=bootstrap_servers, available_now=available_now,
    )
    if available_now:
        alerts.awaitTermination()
    state = start_state_query(
        spark, store, f"{checkpoints}/device_state", ties=MESSAGE_TIES, available_now=available_now
    )
    if available_now:
        state.awaitTermination()
    return [alerts, state]
