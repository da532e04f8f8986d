"""The streaming job, replayed in slices with a restart per slice, equals one batch run."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root, rows_of
from tripwire.__main__ import main
from tripwire.plans import alerting, messages, rules, state, streams
from tripwire.sources import store
from tripwire.sources.messages import with_arrival
from tripwire.sources.store import run_folder
from tripwire.sources.tables import read_readings
from tripwire.streaming.alert_job import start_state_query


def same(a, b, json_cols=()):
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols, json_cols) == rows_of(
        [r.asDict() for r in b.select(*cols).collect()], cols, json_cols
    )


@pytest.fixture(scope="module")
def table_run(spark):
    return streams.replay_tables(spark, f"{data_root()}/sf0.001", slices=3)


def test_stream_alerts_equal_batch_alerts(spark, table_run):
    got = spark.read.parquet(f"{table_run.store}/alerts").select("seq", "id", "name", "value", "timestamp", "device")
    assert got.count() == got.distinct().count()  # no repeats without a failure
    same(got, alerting.alerts(spark, f"{data_root()}/sf0.001"))


def test_stream_device_state_equals_batch(spark, table_run):
    from tripwire.streaming.alert_job import read_committed_state

    same(read_committed_state(spark, table_run.state_checkpoint), state.device_state(spark, f"{data_root()}/sf0.001"), ("state_json",))


def test_stream_rules_equal_active_rules(spark, table_run):
    from tripwire.streaming.alert_job import read_committed_rules

    same(read_committed_rules(spark, table_run.rules_checkpoint), rules.active_rules(spark, f"{data_root()}/sf0.001"))


def test_stream_quarantine_equals_batch(spark, table_run):
    got = spark.read.parquet(f"{table_run.store}/quarantine").select("seq", "reason")
    want_bad = alerting.quarantine_invalid_values(spark, f"{data_root()}/sf0.001").select("seq", "reason")
    from tripwire.plans.readings import validate_readings

    want = want_bad.unionByName(validate_readings(spark, f"{data_root()}/sf0.001").select("seq", "reason"))
    same(got, want)


def test_replayed_micro_batch_rewrites_its_outputs(spark, table_run):
    """Running a micro-batch body again (as after a failure) leaves the outputs unchanged."""
    from pyspark.sql import functions as F

    from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA
    from tripwire.streaming.alert_job import JudgeMicroBatch, tagged

    before = spark.read.parquet(f"{table_run.store}/alerts").count()
    readings = spark.read.schema(READING_SCHEMA).parquet(table_run.landing("readings"))
    rules_ = spark.read.schema(RULE_SCHEMA).parquet(table_run.landing("rules"))
    last = max(int(p.split("=")[1]) for p in [r[0] for r in spark.read.parquet(f"{table_run.store}/judged").select(
        F.concat(F.lit("batch="), F.col("batch").cast("string"))).distinct().collect()])
    first_batch = spark.read.parquet(f"{table_run.store}/judged").where(F.col("batch") == last).agg(F.min("seq")).first()[0]
    body = JudgeMicroBatch(table_run.store)
    body(tagged(readings.where(F.col("seq") >= first_batch), rules_.where(F.col("seq") >= first_batch)), last)
    assert spark.read.parquet(f"{table_run.store}/alerts").count() == before


def test_message_stream_equals_message_batch_job(spark):
    data_dir = f"{data_root()}/sf0.001"
    run = streams.replay_messages(spark, data_dir, slices=3)
    got = spark.read.parquet(f"{run.store}/alerts").select("partition", "offset", "topic", "key", "value")
    same(got, messages.message_alert_job(spark, data_dir))
    from tripwire.streaming.alert_job import read_committed_state

    same(
        read_committed_state(spark, run.state_checkpoint, ties=("partition", "offset")),
        messages.device_state_from_messages(spark, data_dir),
        ("state_json",),
    )


def test_rule_of_an_earlier_micro_batch_judges_later_arrivals(spark):
    """Across micro-batches the order is arrival at the job, whatever the positions say."""
    from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA
    from tripwire.sources.store import run_folder
    from tripwire.streaming.alert_job import JudgeMicroBatch, tagged

    store = run_folder(spark, "test_arrival_order")
    body = JudgeMicroBatch(store)
    no_readings = spark.createDataFrame([], READING_SCHEMA)
    no_rules = spark.createDataFrame([], RULE_SCHEMA)
    body(tagged(no_readings, spark.createDataFrame([(10, "r", "n", 1, 0, 5, "GREAT", "PIR")], RULE_SCHEMA)), 0)
    body(tagged(spark.createDataFrame([(3, "a", "n", "1", 0, "PIR")], READING_SCHEMA), no_rules), 1)
    body(tagged(no_readings, spark.createDataFrame([(11, "r2", "n", 1, 0, 0, "GREAT", "PIR")], RULE_SCHEMA)), 2)
    body(tagged(spark.createDataFrame([(12, "a", "n", "1", 0, "PIR")], READING_SCHEMA), no_rules), 3)
    assert [r["seq"] for r in spark.read.parquet(f"{store}/alerts").collect()] == [3]
    judged = {r["seq"]: (r["rule_seq"], r["outcome"]) for r in spark.read.parquet(f"{store}/judged").collect()}
    assert judged == {3: (10, "alert")}


def files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_waiting_rules_are_stored_once_and_read_files_leave_the_log(spark):
    """What a micro-batch writes and lists stays the same while thousands of rules wait for later readings."""
    from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA
    from tripwire.streaming.alert_job import JudgeMicroBatch, read_committed_state, tagged

    out = run_folder(spark, "test_constant_cost")
    body = JudgeMicroBatch(f"{out}/store")
    # A rule for every tenth position; its threshold is the position, so each reading of value 1 alerts.
    rules_ = spark.createDataFrame([(10 * n, "r", "n", 1, 0, 10 * n + 2, "GREAT", "PIR") for n in range(3000)], RULE_SCHEMA)
    listed = []
    for batch in range(6):
        readings = spark.createDataFrame([(10 * batch + k, f"d{k}", "n", "1", 0, "PIR") for k in (1, 5)], READING_SCHEMA)
        body(tagged(readings, rules_ if batch == 0 else rules_.limit(0)), batch)
        listed.append(len(files(f"{out}/store/recorded")))
        start_state_query(spark, f"{out}/store", f"{out}/checkpoint", available_now=True).awaitTermination()
    judged = spark.read.parquet(f"{out}/store/judged").select("seq", "rule_seq", "batch").collect()
    assert sorted((row.seq, row.rule_seq, row.batch) for row in judged) == [(10 * b + k, 10 * b, b) for b in range(6) for k in (1, 5)]
    assert spark.read.parquet(f"{out}/store/rules").count() == 3000
    assert spark.read.parquet(f"{out}/store/progress").count() == 6  # one row for each micro-batch
    assert max(listed[2:]) <= max(listed[:2]) + 2
    state = {row.id: row.seq for row in read_committed_state(spark, f"{out}/checkpoint").collect()}
    assert state == {"d1": 51, "d5": 55}


def test_committed_state_after_first_slice_equals_batch_state_so_far(spark):
    from pyspark.sql import functions as F

    from tripwire.operators.judge import classify
    from tripwire.operators.state import device_state, recorded
    from tripwire.plans.streams import StreamRun, _in_slice, slice_bounds
    from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA
    from tripwire.sources.store import run_folder
    from tripwire.sources.tables import read_readings, read_rules
    from tripwire.streaming.alert_job import read_committed_state, start_alert_query, start_state_query

    data_dir = f"{data_root()}/sf0.001"
    run = StreamRun(run_folder(spark, "test_state_so_far"))
    readings, rules_ = read_readings(spark, data_dir), read_rules(spark, data_dir)
    bounds = slice_bounds(readings, "seq", 3)
    readings.where(_in_slice("seq", bounds, 0)).write.parquet(run.landing("readings"))
    rules_.where(_in_slice("seq", bounds, 0)).write.parquet(run.landing("rules"))
    start_alert_query(
        spark.readStream.schema(READING_SCHEMA).parquet(run.landing("readings")),
        spark.readStream.schema(RULE_SCHEMA).parquet(run.landing("rules")),
        run.store,
        run.alerts_checkpoint,
        available_now=True,
    ).awaitTermination()
    start_state_query(spark, run.store, run.state_checkpoint, available_now=True).awaitTermination()
    upto = F.col("seq") <= F.lit(bounds[0])
    want = device_state(recorded(classify(readings.where(upto), rules_.where(upto))))
    same(read_committed_state(spark, run.state_checkpoint), want, ("state_json",))


def test_stream_over_odd_rows_equals_batch(spark):
    """Nulls, unknown symbols and repeated records behave the same in the stream as in batch."""
    from tripwire.streaming.alert_job import read_committed_state

    data_dir = f"{data_root()}/odd"
    run = streams.replay_tables(spark, data_dir, slices=3, rules=False)
    got = spark.read.parquet(f"{run.store}/alerts").select("seq", "id", "name", "value", "timestamp", "device")
    same(got, alerting.alerts(spark, data_dir))  # copies land in one slice and count once
    same(read_committed_state(spark, run.state_checkpoint), state.device_state(spark, data_dir), ("state_json",))


def test_message_stream_over_odd_rows_equals_batch(spark):
    """Redelivered, late and broken messages behave the same in the stream as in the batch job."""
    data_dir = f"{data_root()}/odd"
    run = streams.replay_messages(spark, data_dir, slices=3)
    got = spark.read.parquet(f"{run.store}/alerts").select("partition", "offset", "topic", "key", "value")
    same(got, messages.message_alert_job(spark, data_dir))


def test_state_queries_work_with_the_rocksdb_state_store(spark):
    from tripwire.streaming.alert_job import read_committed_rules, read_committed_state

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        data_dir = f"{data_root()}/sf0.001"
        run = streams.replay_tables(spark, data_dir, slices=2)
        same(read_committed_state(spark, run.state_checkpoint), state.device_state(spark, data_dir), ("state_json",))
        same(read_committed_rules(spark, run.rules_checkpoint), rules.active_rules(spark, data_dir))
    finally:
        spark.conf.set(key, before)


def test_the_state_query_starts_on_a_new_store(spark):
    store = run_folder(spark, "test_new_store")
    query = start_state_query(spark, f"{store}/out", f"{store}/checkpoint", available_now=True)
    assert query.awaitTermination(60) and query.exception() is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_backlog_read_in_small_parts_gives_the_batch_jobs_outputs(spark, folder):
    """The first micro-batch sees every rule, yet each reading meets the rule of its own time."""
    data_dir = f"{data_root()}/{folder}"
    root = run_folder(spark, "test_backlog")
    topic = messages.reading_messages(spark, data_dir).orderBy("timestamp", "partition", "offset")
    cuts = streams.slice_bounds(with_arrival(topic), "seq", 4)
    for i in range(len(cuts) + 1):  # files of successive ages, which a stream reads oldest first
        part = with_arrival(topic).where(streams._in_slice("seq", cuts, i)).drop("seq")
        part.coalesce(1).write.mode("append").parquet(f"{root}/readings")
    messages.rule_messages(spark, data_dir).write.parquet(f"{root}/rules")
    main(
        ["--conf", "spark.sql.shuffle.partitions=8", "live", "--reading-folder", f"{root}/readings",
         "--rule-folder", f"{root}/rules", "--store", f"{root}/store",
         "--checkpoints", f"{root}/checkpoints", "--max-files", "1", "--available-now"]
    )
    assert spark.read.parquet(f"{root}/store/judged").select("batch").distinct().count() == 4
    got = spark.read.parquet(f"{root}/store/alerts").select("partition", "offset", "topic", "key", "value")
    same(got, messages.message_alert_job(spark, data_dir, out=f"{root}/batch"))

    quarantine = spark.read.parquet(f"{root}/store/quarantine").select("partition", "offset", "reason")
    same(quarantine, spark.read.parquet(f"{root}/batch/quarantine"))
    undecodable = spark.read.parquet(f"{root}/store/quarantine").where("reason != 'invalid_value'")
    same(undecodable.select("topic", "partition", "offset", "reason"), messages.undecodable_messages(spark, data_dir))


def test_only_the_version_before_a_micro_batch_is_looked_up(spark, monkeypatch):
    table = f"{run_folder(spark, 'test_versions')}/rules"
    for version in range(3):
        store.write_version(spark.range(version + 1), table, version)
    monkeypatch.setattr(store, "committed_versions", lambda *_: pytest.fail("listed all versions"))
    assert store.read_latest(spark, table, before=3).count() == 3


def test_a_slice_of_the_readings_skips_row_groups_outside_it(spark):
    folder = run_folder(spark, "test_slices")
    spark.range(3000).selectExpr("id * 100 AS seq", "'a' AS id").write.parquet(f"{folder}/device_readings.parquet")
    readings = read_readings(spark, folder)
    bounds = streams.slice_bounds(readings, "seq", 3)
    parts = [readings.where(streams._in_slice("seq", bounds, i)) for i in range(3)]
    assert f"GreaterThan(seq,{bounds[0]})" in parts[1]._jdf.queryExecution().executedPlan().toString()
    counts = [part.count() for part in parts]
    assert sum(counts) == 3000 and max(counts) < 1.1 * min(counts)


def test_a_slice_of_the_messages_skips_row_groups_outside_it(spark):
    folder = run_folder(spark, "test_message_slices")
    rows = spark.range(3000).selectExpr("'devices.state' AS topic", "0 AS partition", "id AS offset", "timestamp_micros(id * 7) AS timestamp")
    rows.write.parquet(f"{folder}/reading_messages.parquet")
    topic = messages.reading_messages(spark, folder)
    bounds = streams.message_bounds(topic, 3)
    parts = [topic.where(streams._in_slice("timestamp", bounds, i)) for i in range(3)]
    assert "GreaterThan(timestamp,1970" in parts[1]._jdf.queryExecution().executedPlan().toString()
    assert sum(part.count() for part in parts) == 3000
