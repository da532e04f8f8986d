"""The checkpointed streaming alert job.

Readings and rules arrive on two streams. Both are projected onto one tagged
union (a reading struct or a rule struct per row) and consumed by a single
query whose micro-batches are judged with the batch as-of join, seeded with
the rules in force after the previous micro-batch. Within a micro-batch the
order is arrival order; a rule in a later micro-batch never re-judges earlier
readings.

Rules may run ahead of the readings, as when a limited number of readings per
micro-batch works off a backlog. So the job keeps every rule that arrived after
the last judged reading, and per device type the last one before it. Only those
that are not ahead of the readings also apply to readings that arrive late, from
before the rule.

Per micro-batch `n` the job writes under its store folder:

- `judged/batch=n`: alert, record_only and invalid rows (the job's log);
- `alerts/batch=n`: the alerting readings (or alert messages for topics);
- `quarantine/batch=n`: undecodable messages, invalid records and unparsable values;
- `rules/batch=n`: the rules that arrived, each stored once;
- `progress/v=n`: one row with the last judged position, the rules in force there,
  and the micro-batches whose rules later readings can still meet;
- `recorded`: a copy of the rows that change device state, for the second query.

Every write is keyed by the micro-batch id and read-back of rules takes the
version below it, so a micro-batch replayed after a failure rewrites the same
outputs: delivery is at least once and the state is exact.

Device state is a second query over the recorded rows: a streaming aggregate of
the last recorded reading per (device type, id), kept in Spark's state store
and committed with every micro-batch. Files it has read move to `recorded_read`,
so a trigger lists only new ones however long the job has run. Any batch query
can read the committed state with the `statestore` data source meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tripwire.functions.values import is_valid_reading, known_device, reading_json
from tripwire.operators import rules as rule_ops
from tripwire.operators.judge import classify, reading_columns
from tripwire.operators.messages import encode_in_order
from tripwire.operators.validation import invalid_readings
from tripwire.schemas import (
    ALERT,
    INVALID,
    READING_FIELDS,
    READING_SCHEMA,
    RECORDED_OUTCOMES,
    RECORD_ONLY,
    RULE_FIELDS,
    RULE_SCHEMA,
)
from tripwire.sources.messages import write_topic
from tripwire.sources.store import make_folder, read_latest, write_version

_FAILURE_STRUCT = "struct<topic: string, reason: string, payload: binary>"
_KIND_RULE, _KIND_READING, _KIND_FAILURE = 0, 1, 2
_BEFORE_ALL = -(2**62)
_RULE_VALUES = ("id", "name", "state", "timestamp", "value", "operator")


def tagged(readings: DataFrame, rules: DataFrame, ties: tuple[str, ...] = ()) -> DataFrame:
    """One stream of both inputs: seq, ties, kind and a `reading`, `rule` or `failure` struct.

    Inputs decoded from messages may carry a `failure` struct (topic, reason,
    payload) for those that did not decode; it is null in all other rows.
    """

    def side(df: DataFrame, kind: int, name: str, fields) -> DataFrame:
        failure = F.col("failure") if "failure" in df.columns else F.lit(None).cast(_FAILURE_STRUCT)
        return df.select(
            "seq",
            *ties,
            F.when(failure.isNull(), kind).otherwise(_KIND_FAILURE).alias("kind"),
            F.struct(*[F.col(c) for c in fields]).alias(name),
            failure.alias("failure"),
        )

    return side(readings, _KIND_READING, "reading", READING_FIELDS).unionByName(
        side(rules, _KIND_RULE, "rule", RULE_FIELDS), allowMissingColumns=True
    )


def _tie_fields(ties: tuple[str, ...]) -> list[StructField]:
    return [StructField(t, IntegerType() if t == "partition" else LongType()) for t in ties]


def recorded_schema(ties: tuple[str, ...] = ()) -> StructType:
    """Schema of the recorded rows that the state query reads."""
    return StructType([StructField("seq", LongType()), *_tie_fields(ties), *[READING_SCHEMA[c] for c in READING_FIELDS]])


def _rules_schema(ties: tuple[str, ...]) -> StructType:
    return StructType(
        [StructField("device", StringType()), StructField("rule_seq", LongType()), *_tie_fields(ties)]
        + [RULE_SCHEMA[c] for c in _RULE_VALUES]
    )


def _progress_schema(ties: tuple[str, ...]) -> StructType:
    """The last judged position, the micro-batches with rules after it (and their last position), the rules in force at it."""
    batch = StructType([StructField("batch", LongType()), StructField("last", LongType())])
    return StructType(
        [
            StructField("judged_upto", LongType()),
            StructField("waiting", ArrayType(batch)),
            StructField("in_force", ArrayType(_rules_schema(ties))),
        ]
    )


def _oldest_rules(rules: DataFrame, ties: tuple[str, ...]) -> DataFrame:
    """The oldest rule per device type."""
    row = F.struct(*[F.col(c) for c in rules.columns])
    return rules.groupBy("device").agg(F.min_by(row, F.struct("rule_seq", *ties)).alias("oldest")).select("oldest.*")


class RuleLog:
    """The rules a micro-batch needs: those in force at the last judged position and all that came after it."""

    def __init__(self, spark: SparkSession, store: str, ties: tuple[str, ...], batch_id: int):
        self.spark, self.store, self.ties, self.batch_id = spark, store, ties, batch_id
        saved = read_latest(spark, f"{store}/progress", _progress_schema(ties), before=batch_id)
        self.judged_upto, self.waiting, self.in_force = (None, [], []) if saved is None else saved.first()

    def _stored(self) -> DataFrame:
        """The stored rules after the last judged position."""
        schema = _rules_schema(self.ties)
        if not self.waiting:
            return self.spark.createDataFrame([], schema)
        rules = self.spark.read.schema(schema).parquet(*[f"{self.store}/rules/batch={batch}" for batch, _ in self.waiting])
        return rules if self.judged_upto is None else rules.where(F.col("rule_seq") > self.judged_upto)

    def add(self, arrived: DataFrame) -> DataFrame:
        """Store the rules that arrived and return the changelog to judge this micro-batch by.

        Late readings, from before all rules, meet the rule that was in force at
        the last judged position; before any reading was judged, the oldest rule.
        """
        schema = _rules_schema(self.ties)
        stored, in_force = self._stored(), self.spark.createDataFrame(self.in_force, schema)
        for_late = _oldest_rules(stored, self.ties) if self.judged_upto is None else in_force
        self.known = stored.unionByName(in_force)
        arrived = arrived.where(known_device("device")).dropDuplicates(["device", "rule_seq", *self.ties])
        last = arrived.agg(F.max("rule_seq")).first()[0]
        if last is not None:
            target = f"{self.store}/rules/batch={self.batch_id}"
            arrived.write.mode("overwrite").parquet(target)
            self.known = self.known.unionByName(self.spark.read.schema(schema).parquet(target))
            self.waiting = [*self.waiting, (self.batch_id, last)]
        return self.known.withColumn("seq", F.col("rule_seq")).unionByName(for_late.withColumn("seq", F.lit(_BEFORE_ALL)))

    def commit(self, reached: int | None) -> None:
        """Save the position judged up to, in one row, whatever number of rules waits for later readings."""
        upto = max([position for position in (self.judged_upto, reached) if position is not None], default=None)
        waiting, in_force = self.waiting, []
        if upto is not None:
            waiting = [(batch, last) for batch, last in waiting if last > upto]
            passed = self.known.where(F.col("rule_seq") <= upto).withColumnRenamed("rule_seq", "seq")
            in_force = rule_ops.active_rules(passed, ties=self.ties).collect()  # at most one per device type
        progress = self.spark.createDataFrame([(upto, waiting, in_force)], _progress_schema(self.ties))
        write_version(progress.coalesce(1), f"{self.store}/progress", self.batch_id)


class JudgeMicroBatch:
    """foreachBatch body: judge one micro-batch and write its outputs under `store`."""

    def __init__(
        self,
        store: str,
        ties: tuple[str, ...] = (),
        alert_topic: str | None = None,
        bootstrap_servers: str | None = None,
    ):
        self.store = store
        self.ties = ties
        self.alert_topic = alert_topic
        self.bootstrap_servers = bootstrap_servers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store, ties = self.store, self.ties
        # Reading fields are kept as columns of their own: they are stored compressed, and a step decodes only those it uses.
        fields = [F.col(f"reading.{c}").alias(f"reading_{c}") for c in READING_FIELDS]
        batch = batch.select("seq", *ties, "kind", *fields, "rule", "failure").persist()
        try:
            readings = batch.where(F.col("kind") == _KIND_READING).select(
                "seq", *ties, *[F.col(f"reading_{c}").alias(c) for c in READING_FIELDS]
            )
            new_rules = batch.where(F.col("kind") == _KIND_RULE).select(
                F.col("seq").alias("rule_seq"), *ties, *[F.col(f"rule.{c}").alias(c) for c in ("device", *_RULE_VALUES)]
            )
            rules = RuleLog(spark, store, ties, batch_id)
            judged = classify(readings, rules.add(new_rules), ties=ties)
            log = judged.where(F.col("outcome").isin(ALERT, RECORD_ONLY, INVALID)).select(
                *reading_columns(*ties), F.col("rule.seq").alias("rule_seq"), "outcome"
            )
            log.write.mode("overwrite").parquet(f"{store}/judged/batch={batch_id}")
            written = spark.read.parquet(f"{store}/judged/batch={batch_id}")
            recorded = written.where(F.col("outcome").isin(*RECORDED_OUTCOMES)).select(*recorded_schema(ties).names)
            recorded.write.mode("append").parquet(f"{store}/recorded")  # a repeated row leaves device state as it is
            alerts = written.where(F.col("outcome") == ALERT)
            target = f"{store}/alerts/batch={batch_id}"
            if self.alert_topic is None:
                alerts.select(*reading_columns()).write.mode("overwrite").parquet(target)
            else:
                messages = encode_in_order(alerts, self.alert_topic, ties)
                messages.write.mode("overwrite").parquet(target)
                if self.bootstrap_servers is not None:
                    write_topic(
                        spark.read.parquet(target),
                        self.alert_topic,
                        bootstrap_servers=self.bootstrap_servers,
                        order_by=("seq", *ties),
                    )
            bad_values = written.where(F.col("outcome") == INVALID).select(
                *reading_columns(*ties), F.lit("invalid_value").alias("reason")
            )
            failed = batch.where(F.col("kind") == _KIND_FAILURE).select("seq", *ties, "failure.*")
            quarantine = invalid_readings(readings).unionByName(bad_values, allowMissingColumns=True)
            quarantine.unionByName(failed.dropDuplicates(["topic", "seq", *ties]), allowMissingColumns=True).write.mode(
                "overwrite"
            ).parquet(f"{store}/quarantine/batch={batch_id}")
            reached = readings.where(is_valid_reading()).agg(F.max("seq")).first()[0]
            rules.commit(reached)
        finally:
            batch.unpersist()


def start_alert_query(
    readings: DataFrame,
    rules: DataFrame,
    store: str,
    checkpoint: str,
    *,
    ties: tuple[str, ...] = (),
    alert_topic: str | None = None,
    bootstrap_servers: str | None = None,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start the alert query over two streaming DataFrames; checkpoints offsets every trigger.

    With `alert_topic`, alerts are written as messages (key = id, value = Avro
    reading) in seq order per key, and also published to Kafka when
    `bootstrap_servers` is given. A replayed micro-batch publishes again:
    delivery is at least once.
    """
    writer = (
        tagged(readings, rules, ties)
        .writeStream.foreachBatch(JudgeMicroBatch(store, ties, alert_topic, bootstrap_servers))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_state_query(
    spark: SparkSession,
    store: str,
    checkpoint: str,
    *,
    ties: tuple[str, ...] = (),
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep device state current from the recorded rows: last recorded reading per (device, id).

    `max` over a struct ordered by (seq, *ties) is an exact, idempotent
    "latest" that combines map-side; only keys touched by a micro-batch are
    read and written in the state store.
    """
    make_folder(spark, f"{store}/recorded")  # the alert query may not have written yet
    source = spark.readStream.schema(recorded_schema(ties)).option("cleanSource", "archive")
    log = source.option("sourceArchiveDir", f"{store}/recorded_read").parquet(f"{store}/recorded")
    latest = F.max(F.struct(*[F.col(c) for c in ["seq", *ties, "name", "value", "timestamp"]])).alias("latest")
    writer = (
        log.groupBy("device", "id")
        .agg(latest)
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_committed_state(spark: SparkSession, checkpoint: str, *, ties: tuple[str, ...] = ()) -> DataFrame:
    """Device state as last committed by the state query: device, id, state_json, seq, *ties."""
    raw = spark.read.format("statestore").load(checkpoint)
    s = raw.select(
        F.col("key.device").alias("device"),
        F.col("key.id").alias("id"),
        *[F.col(f"value.max.{c}").alias(c) for c in ["seq", *ties, "name", "value", "timestamp"]],
    )
    return s.select("device", "id", reading_json().alias("state_json"), "seq", *ties)


def start_rules_query(
    rules: DataFrame, checkpoint: str, *, ties: tuple[str, ...] = (), available_now: bool = False,
    processing_time: str | None = "10 seconds",
) -> StreamingQuery:
    """Maintain the rule in force per device type from the rule stream (state never expires)."""
    latest = F.max(F.struct(*[F.col(c) for c in ["seq", *ties, *_RULE_VALUES]])).alias("latest")
    writer = (
        rules.where(known_device("device"))
        .groupBy("device")
        .agg(latest)
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_committed_rules(spark: SparkSession, checkpoint: str, *, ties: tuple[str, ...] = ()) -> DataFrame:
    """Rules in force as last committed by the rules query: device, rule_seq, *ties, rule fields."""
    raw = spark.read.format("statestore").load(checkpoint)
    return raw.select(
        F.col("key.device").alias("device"),
        F.col("value.max.seq").alias("rule_seq"),
        *[F.col(f"value.max.{c}").alias(c) for c in [*ties, *_RULE_VALUES]],
    )
