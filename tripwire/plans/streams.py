"""Streaming queries: replay the landed tables through the streaming job and read its outputs.

History is replayed in arrival order as a number of slices: each slice of
both inputs (cut at the same position) is landed as new files, and the job
is restarted from its checkpoint with an available-now trigger to consume it.
Every slice therefore exercises a stop and a restart, and results must equal
those of one batch run over the whole tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.judge import reading_columns
from tripwire.operators.state import lookup
from tripwire.schemas import READING_SCHEMA, READING_TOPIC, RULE_SCHEMA, RULE_TOPIC
from tripwire.sources.messages import read_topic, with_arrival
from tripwire.sources.store import run_folder
from tripwire.sources.tables import READING_MESSAGES_TABLE, RULE_MESSAGES_TABLE, read_readings, read_rules, table_path
from tripwire.streaming.alert_job import (
    read_committed_rules,
    read_committed_state,
    start_alert_query,
    start_rules_query,
    start_state_query,
)
from tripwire.streaming.topic_job import start_topic_job

_ROWS_PER_SLICE = 100_000_000
_SAMPLED_POSITIONS = 200_000


@dataclass(frozen=True)
class StreamRun:
    """Folders of one streaming run."""

    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def alerts_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/alerts"

    @property
    def state_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/device_state"

    @property
    def rules_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/rules"

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"


def slice_bounds(df: DataFrame, column: str, slices: int) -> list[int]:
    """Inner cut points that split `column` into about equal slices.

    Large tables get more slices than asked for, since a slice is one micro-batch.
    The cuts are quantiles of about 200,000 positions: they only balance the slices.
    They are integers like the positions, so that a slice reads only the row groups that overlap it.
    """
    positions = df.select(column)
    rows = positions.count()
    slices = max(slices, math.ceil(rows / _ROWS_PER_SLICE))
    if slices <= 1:
        return []
    if rows > _SAMPLED_POSITIONS:
        positions = positions.sample(_SAMPLED_POSITIONS / rows, seed=0)
    cuts = positions.agg(F.percentile_approx(column, [i / slices for i in range(1, slices)], 10_000)).first()[0]
    return sorted(set(cuts or []))


def message_bounds(messages: DataFrame, slices: int) -> list[Column]:
    """The same cuts as timestamps. Files store these, not the positions computed from them, so scans can skip row groups."""
    return [F.timestamp_micros(F.lit(cut)) for cut in slice_bounds(with_arrival(messages), "seq", slices)]


def _in_slice(column: str, bounds: list, i: int):
    cond = F.lit(True)
    if i > 0:
        cond = cond & (F.col(column) > F.lit(bounds[i - 1]))
    if i < len(bounds):
        cond = cond & (F.col(column) <= F.lit(bounds[i]))
    return cond


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    slices: int = 4,
    run: StreamRun | None = None,
    *,
    alerts: bool = True,
    device_state: bool = True,
    rules: bool = True,
) -> StreamRun:
    """Stream the landed reading and rule tables through the job in `slices` arrival-ordered slices.

    `alerts`, `device_state` and `rules` choose which of the three queries run
    (device state reads the alert query's judged log, so it needs `alerts`).
    """
    run = run or StreamRun(run_folder(spark, "stream_alert_job"))
    rule_table = rules
    readings, rules = read_readings(spark, data_dir), read_rules(spark, data_dir)
    bounds = slice_bounds(readings, "seq", slices)
    for i in range(len(bounds) + 1):
        readings.where(_in_slice("seq", bounds, i)).write.mode("append").parquet(run.landing("readings"))
        rules.where(_in_slice("seq", bounds, i)).write.mode("append").parquet(run.landing("rules"))
        rule_stream = spark.readStream.schema(RULE_SCHEMA).parquet(run.landing("rules"))
        if alerts or device_state:
            reading_stream = spark.readStream.schema(READING_SCHEMA).parquet(run.landing("readings"))
            start_alert_query(reading_stream, rule_stream, run.store, run.alerts_checkpoint, available_now=True).awaitTermination()
        if device_state:
            start_state_query(spark, run.store, run.state_checkpoint, available_now=True).awaitTermination()
        if rule_table:
            start_rules_query(rule_stream, run.rules_checkpoint, available_now=True).awaitTermination()
    return run


def replay_messages(spark: SparkSession, data_dir: str, slices: int = 4, run: StreamRun | None = None) -> StreamRun:
    """Stream the reading and rule topics (Parquet stand-ins) through the job in arrival-ordered slices."""
    run = run or StreamRun(run_folder(spark, "stream_message_job"))
    readings = read_topic(spark, READING_TOPIC, path=table_path(data_dir, READING_MESSAGES_TABLE))
    rules = read_topic(spark, RULE_TOPIC, path=table_path(data_dir, RULE_MESSAGES_TABLE))
    bounds = message_bounds(readings, slices)
    for i in range(len(bounds) + 1):
        readings.where(_in_slice("timestamp", bounds, i)).write.mode("append").parquet(run.landing("readings"))
        rules.where(_in_slice("timestamp", bounds, i)).write.mode("append").parquet(run.landing("rules"))
        start_topic_job(
            spark, run.store, f"{run.root}/checkpoints", reading_path=run.landing("readings"),
            rule_path=run.landing("rules"), available_now=True,
        )
    return run


def stream_alerts(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Alerts emitted by the streaming job over the whole replay, with seq."""
    run = replay_tables(spark, data_dir, slices, device_state=False, rules=False)
    return spark.read.parquet(f"{run.store}/alerts").select(*reading_columns())


def stream_table_alert_job(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The streaming job over landed files, restarted per slice: its alert rows."""
    run = replay_tables(spark, data_dir, slices, rules=False)
    return spark.read.parquet(f"{run.store}/alerts").select(*reading_columns())


def stream_device_state(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Device state as last committed by the running job, read from its state store."""
    run = replay_tables(spark, data_dir, slices, rules=False)
    return read_committed_state(spark, run.state_checkpoint)


def stream_device_state_lookup(
    spark: SparkSession, data_dir: str, device: str = "TEMPERATURE", slices: int = 4
) -> DataFrame:
    """A device-type lookup answered from the job's committed state."""
    return lookup(stream_device_state(spark, data_dir, slices), device).select("id", "state_json")


def stream_active_rules(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The rule in force per device type as maintained from the rule stream."""
    run = replay_tables(spark, data_dir, slices, alerts=False, device_state=False)
    return read_committed_rules(spark, run.rules_checkpoint)


def stream_alert_job(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The whole streaming job over topics: the alert messages published to devices.alert."""
    run = replay_messages(spark, data_dir, slices)
    return spark.read.parquet(f"{run.store}/alerts").select("partition", "offset", "topic", "key", "value")
