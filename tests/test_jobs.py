"""Job laws: resumable runs, replay side outputs, ingestion without duplicates, ordered publishing."""

from __future__ import annotations

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of
from tripwire.operators.judge import classify_each_operator
from tripwire.plans import alerting, jobs, messages, readings, rules, state
from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA, SNAPSHOT_SCHEMA
from tripwire.sources.layers import MERGE_EVERY, read_layers, write_layer
from tripwire.sources.store import read_latest, run_folder
from tripwire.sources.tables import read_readings, read_rules, table_path


def same(a, b, json_cols=()):
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols, json_cols) == rows_of(
        [r.asDict() for r in b.select(*cols).collect()], cols, json_cols
    )


@pytest.fixture(scope="module")
def sf():
    return f"{data_root()}/sf0.01"


def test_incremental_run_equals_one_full_run(spark, sf):
    store = run_folder(spark, "test_incremental")
    second = jobs.incremental_alert_run(spark, sf, store=store)
    cut = rules.cut_position(spark, sf)
    assert second.agg(F.min("seq")).first()[0] > cut
    everything = spark.read.parquet(f"{store}/alerts").select(*second.columns)
    same(everything, alerting.alerts(spark, sf))
    saved = read_layers(spark, f"{store}/device_state", SNAPSHOT_SCHEMA, ["device", "id"], 1)
    same(saved, state.device_state(spark, sf), ("state_json",))
    same(read_latest(spark, f"{store}/rules"), rules.active_rules(spark, sf))


def test_replay_writes_state_and_quarantine_and_refuses_a_used_folder(spark, sf):
    out = run_folder(spark, "test_replay")
    first = jobs.replay_alert_job(spark, sf, out=out).count()
    with pytest.raises(FileExistsError):
        jobs.replay_alert_job(spark, sf, out=out)
    assert first == spark.read.parquet(f"{out}/alerts").count() == alerting.alerts(spark, sf).count()
    same(spark.read.parquet(f"{out}/device_state"), state.device_state(spark, sf), ("state_json",))
    quarantine = spark.read.parquet(f"{out}/quarantine").select("seq", "reason")
    want = readings.validate_readings(spark, sf).select("seq", "reason").unionByName(
        alerting.quarantine_invalid_values(spark, sf).select("seq", "reason")
    )
    same(quarantine, want)


def _snapshot_reason(row):
    try:
        doc = json.loads(row["state_json"])
        ok = (
            isinstance(doc, dict)
            and sorted(doc) == sorted(["id", "name", "value", "timestamp", "device"])
            and all(isinstance(doc[k], str) for k in ("id", "name", "value", "device"))
            and type(doc["timestamp"]) is int
            and -(2**31) <= doc["timestamp"] < 2**31
        )
    except ValueError:
        ok = False
    if not ok:
        return "bad_json"
    if doc["id"] != row["id"]:
        return "id_mismatch"
    if doc["device"] != row["device"]:
        return "device_mismatch"
    if row["device"] not in ("PIR", "CAMERA", "SIREN", "LIGHT", "TEMPERATURE"):
        return "unknown_device"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_validation_matches_plain_checks(spark, folder):
    path = f"{data_root()}/{folder}/device_state_snapshot.parquet"
    want = set()
    for row in pq.read_table(path).to_pylist():
        reason = _snapshot_reason(row)
        if reason:
            want.add((row["device"], row["id"], row["seq"], reason))
    got = {tuple(r) for r in state.validate_device_state_snapshot(spark, f"{data_root()}/{folder}").collect()}
    assert got == want


def test_approximate_alerting_devices_within_two_percent(spark, sf):
    exact = {
        r["device"]: r["n"]
        for r in alerting.alerts(spark, sf).groupBy("device").agg(F.count_distinct("id").alias("n")).collect()
    }
    approx = {r["device"]: r["devices"] for r in alerting.approx_alerting_devices(spark, sf).collect()}
    assert set(approx) == set(exact)
    for device, n in exact.items():
        assert abs(approx[device] - n) <= 0.02 * n


def test_ingest_lands_each_message_once_and_reruns_add_nothing(spark, sf):
    store = run_folder(spark, "test_ingest")
    first = messages.ingest_reading_messages(spark, sf, store=store)
    same(first, messages.decode_readings(spark, sf))
    n = first.count()
    again = messages.ingest_reading_messages(spark, sf, store=store)
    assert again.count() == n
    quarantined = spark.read.parquet(f"{store}/quarantine").select("topic", "partition", "offset", "reason")
    reading_failures = messages.undecodable_messages(spark, sf).where(F.col("topic") == "devices.state")
    same(quarantined, reading_failures)


def test_published_alerts_are_in_seq_order_per_key(spark, sf):
    path = f"{run_folder(spark, 'test_sink')}/devices.alert"
    sunk = messages.sink_alerts(spark, sf, path=path)
    assert sunk.count() == alerting.alerts(spark, sf).count()
    last = {}
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        for r in pq.read_table(f).to_pylist():
            assert r["topic"] == "devices.alert"
            assert r["seq"] >= last.get(r["key"], -1)
            last[r["key"]] = r["seq"]


def test_device_state_map_holds_exactly_the_flat_entries(spark, sf):
    flat = state.device_state(spark, sf)
    mapped = state.device_state_map(spark, sf).select("device", F.explode("states").alias("id", "state_json"))
    same(mapped, flat.select("device", "id", "state_json"))


def test_rule_validity_intervals_tile_each_device(spark, sf):
    rows = sorted(rules.rule_validity_intervals(spark, sf).collect(), key=lambda r: (r["device"], r["rule_seq"]))
    by_device = {}
    for r in rows:
        by_device.setdefault(r["device"], []).append(r)
    for intervals in by_device.values():
        for a, b in zip(intervals, intervals[1:]):
            assert a["until_seq"] == b["rule_seq"]
        assert intervals[-1]["until_seq"] is None


@pytest.mark.parametrize("stopped_before", ["rules", "progress"])
def test_an_increment_stopped_between_two_writes_can_be_repeated(spark, sf, monkeypatch, stopped_before):
    store = run_folder(spark, "test_stopped")
    write = jobs.write_version

    def stop(df, table, version=None):
        if table.endswith(stopped_before):
            raise RuntimeError("stopped")
        return write(df, table, version)

    monkeypatch.setattr(jobs, "write_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_increment(spark, sf, store, 0)
    monkeypatch.setattr(jobs, "write_version", write)
    for _ in range(2):  # the second time it was committed, and nothing is left to judge
        same(jobs.run_increment(spark, sf, store, 0), alerting.alerts(spark, sf))
    same(read_latest(spark, f"{store}/rules"), rules.active_rules(spark, sf))


def test_saved_state_is_looked_up_in_one_file(spark, sf):
    store = run_folder(spark, "test_lookup")
    assert jobs.saved_device_state(spark, store, "PIR").count() == 0
    jobs.run_increment(spark, sf, store, 0)
    for device in ("PIR", "TEMPERATURE"):
        want = state.device_state_lookup(spark, sf, device)
        same(want, jobs.saved_device_state(spark, store, device).select(want.columns), ("state_json",))
    saved = spark.read.parquet(f"{store}/device_state")
    key, ranges = F.struct("device", "id"), saved.groupBy(F.input_file_name()).agg
    spans = sorted((row.low, row.high) for row in ranges(F.min(key).alias("low"), F.max(key).alias("high")).collect())
    assert all(one[1] < other[0] for one, other in zip(spans, spans[1:]))
    one = saved.first()
    assert [row.seq for row in jobs.saved_device_state(spark, store, one.device, one.id).collect()] == [one.seq]


def land(spark, folder, readings_=(), rules_=()):
    """Made-up rows (position, value) of one device, and of EQUAL rules for its type, in new files of the landed tables."""
    for table, rows, schema in [
        ("device_readings", [(seq, "a", "n", value, 0, "PIR") for seq, value in readings_], READING_SCHEMA),
        ("alert_rules", [(seq, f"r{seq}", "n", 1, 0, value, "EQUAL", "PIR") for seq, value in rules_], RULE_SCHEMA),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table_path(folder, table))


def test_an_increment_takes_in_rows_that_landed_late(spark):
    """Made-up rows: after the first increment, a reading and a rule land with earlier positions."""
    store, folder = run_folder(spark, "test_late_rows"), run_folder(spark, "test_landing")

    def run(run_id, upto=None):
        return sorted(r["seq"] for r in jobs.run_increment(spark, folder, store, run_id, upto).collect())

    land(spark, folder, [(20, "1"), (60, "2")], [(10, 1), (50, 2)])
    assert run(0) == [20, 60]
    # The late reading at 30 meets the rule of its time; the late rule at 55 judges only what comes after it.
    # The reading at 20 is there once more, as if files had been rewritten.
    land(spark, folder, [(30, "1"), (70, "3"), (20, "1")], [(55, 3)])
    assert run(1) == [30, 70]
    assert json.loads(jobs.saved_device_state(spark, store, "PIR").first()["state_json"])["value"] == "3"
    # Files read up to a position are read on from there.
    land(spark, folder, [(80, "3"), (90, "3"), (100, "3")])
    assert [run(2, upto=80), run(3, upto=95), run(4), run(5)] == [[80], [90], [100], []]


def test_an_increment_opens_only_new_files(spark, monkeypatch):
    store, folder = run_folder(spark, "test_new_files"), run_folder(spark, "test_landing")
    opened, read = [], jobs.read_unread
    monkeypatch.setattr(jobs, "read_unread", lambda spark, files, *rest: opened.append(len(files)) or read(spark, files, *rest))
    for run_id in range(3):
        land(spark, folder, [(run_id * 10 + 5, "1")], [(run_id * 10, 1)])
        jobs.run_increment(spark, folder, store, run_id)
    assert len(set(opened)) == 1


def landed_late(spark, sf, folder, rows):
    """Append the rows of both tables that meet a condition to the landed tables in `folder`."""
    for table, frame in (("device_readings", read_readings(spark, sf)), ("alert_rules", read_rules(spark, sf))):
        frame.where(rows).write.mode("append").parquet(table_path(folder, table))


def test_records_that_landed_late_correct_the_saved_outputs(spark, sf):
    store, folder = run_folder(spark, "test_corrections"), run_folder(spark, "test_landing")
    landed_late(spark, sf, folder, "seq % 7 != 0")
    first = jobs.bring_up_to_date(spark, folder, store)
    saved = {r["seq"] for r in jobs.saved_alerts(spark, store).collect()}
    assert {tuple(r) for r in first.select("seq", "change").collect()} == {(seq, "added") for seq in saved}

    landed_late(spark, sf, folder, "seq % 7 = 0")
    changes = {r["seq"]: r["change"] for r in jobs.bring_up_to_date(spark, folder, store).collect()}
    withdrawn = {seq for seq, change in changes.items() if change == "withdrawn"}
    now = {r["seq"] for r in alerting.alerts(spark, sf).collect()}
    assert withdrawn and withdrawn <= saved and (saved - withdrawn) | (set(changes) - withdrawn) == now
    same(jobs.saved_alerts(spark, store), alerting.alerts(spark, sf))
    same(read_latest(spark, f"{store}/rules"), rules.active_rules(spark, sf))
    state_now = read_layers(spark, f"{store}/device_state", SNAPSHOT_SCHEMA, ["device", "id"], 1)
    same(state_now, state.device_state(spark, sf), ("state_json",))
    assert jobs.bring_up_to_date(spark, folder, store).count() == 0


def test_a_correction_judges_only_what_late_records_affect(spark):
    store, folder = run_folder(spark, "test_affected"), run_folder(spark, "test_landing")
    land(spark, folder, [(seq, "1") for seq in range(100, 200)], [(0, 1), (150, 2)])
    assert jobs.bring_up_to_date(spark, folder, store).count() == 50
    land(spark, folder, [(50, "1")], [(145, 3)])
    changes = {(r["seq"], r["change"]) for r in jobs.bring_up_to_date(spark, folder, store).collect()}
    assert changes == {(50, "added"), *((seq, "withdrawn") for seq in range(145, 150))}
    assert {r["seq"] for r in read_latest(spark, f"{store}/judged").collect()} == {50, *range(145, 150)}
    # The device falls back to its last reading that still alerts, and has no entry once none does.
    assert [r["seq"] for r in jobs.saved_device_state(spark, store, "PIR").collect()] == [144]
    land(spark, folder, rules_=[(1, 4)])
    assert jobs.bring_up_to_date(spark, folder, store).count() == 46
    assert jobs.saved_device_state(spark, store, "PIR").count() == jobs.saved_alerts(spark, store).count() == 0


def test_a_correction_stopped_before_its_commit_can_be_repeated(spark, monkeypatch):
    store, folder = run_folder(spark, "test_stopped_correction"), run_folder(spark, "test_landing")
    land(spark, folder, [(5, "1"), (9, "2")], [(1, 1)])
    jobs.bring_up_to_date(spark, folder, store)
    land(spark, folder, rules_=[(3, 2)])
    write = jobs.write_version

    def stop(df, table, version=None):
        if table.endswith("/progress"):
            raise RuntimeError("stopped")
        return write(df, table, version)

    monkeypatch.setattr(jobs, "write_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.bring_up_to_date(spark, folder, store)
    monkeypatch.setattr(jobs, "write_version", write)
    changes = jobs.bring_up_to_date(spark, folder, store)
    assert {(r["seq"], r["change"]) for r in changes.collect()} == {(5, "withdrawn"), (9, "added")}


def test_layers_hold_only_changes_and_read_as_the_whole_table(spark):
    table, keys = f"{run_folder(spark, 'test_layers')}/table", ["device", "id"]
    want = {}
    for version in range(MERGE_EVERY + 2):
        changes = [("PIR", str(n), f"{version}", version, False) for n in (version, version + 1)]
        changes.append(("PIR", str(version - 3), None, None, True))
        frame = spark.createDataFrame(changes, "device string, id string, state_json string, seq long, gone boolean")
        folder = write_layer(frame, table, SNAPSHOT_SCHEMA, keys, version)
        want.update({row[:2]: row[2:4] for row in changes if not row[4]})
        want.pop(("PIR", str(version - 3)), None)
        assert spark.read.parquet(folder).count() == (len(want) if version % MERGE_EVERY == 0 else 3)
        if version in (0, 1, MERGE_EVERY - 1, MERGE_EVERY, MERGE_EVERY + 1):
            rows = read_layers(spark, table, SNAPSHOT_SCHEMA, keys, version).collect()
            assert len(rows) == len(want) and {(r.device, r.id): (r.state_json, r.seq) for r in rows} == want


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_a_rule_replaces_only_its_own_operator(spark, broadcast_bytes):
    """Made-up rows: a low and a high limit side by side, a rule without a threshold, one with an unknown operator."""
    limits = [(1, 10, "GREAT"), (2, 20, "LESS"), (5, 12, "GREAT"), (8, None, "LESS"), (9, 5, "OTHER")]
    rules_ = [(seq, "r", "n", 1, 0, value, operator, "PIR") for seq, value, operator in limits]
    values = [(0, "5"), (3, "11"), (4, "25"), (6, "11"), (6, "11"), (7, "x"), (10, "25"), (11, "5")]
    readings_ = [(seq, "a", "n", value, 0, "PIR") for seq, value in values]
    found = classify_each_operator(
        spark.createDataFrame(readings_, READING_SCHEMA), spark.createDataFrame(rules_, RULE_SCHEMA), broadcast_bytes
    )
    assert {(r.seq, r.rule_seq, r.outcome) for r in found.collect()} == {
        (4, 2, "alert"), (6, 5, "alert"), (7, 5, "invalid"), (7, 2, "invalid"), (11, 5, "alert")
    }
    assert found.count() == 5


def test_a_job_with_several_rules_writes_state_and_quarantine(spark, sf):
    out = run_folder(spark, "test_multi_rule")
    fired = jobs.multi_rule_alert_job(spark, sf, out=out)
    last = fired.groupBy("device", "id").agg(F.max("seq").alias("seq"))
    same(last, spark.read.parquet(f"{out}/device_state"))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == quarantine.select("seq").distinct().count() > 0


def test_the_first_run_shuffles_the_log_once_and_keeps_one_copy(spark, monkeypatch):
    """Copies of a reading are dropped where the log is put in order, not in a shuffle before it."""
    root = run_folder(spark, "test_one_shuffle")
    readings = [(seq, "a", "n", "1", 0, "PIR") for seq in (5, 5, 7, 9, 9)]
    spark.createDataFrame(readings, READING_SCHEMA).repartition(3).write.parquet(f"{root}/device_readings.parquet")
    spark.createDataFrame([(1, "r", "n", 1, 0, 5, "GREAT", "PIR")], RULE_SCHEMA).write.parquet(f"{root}/alert_rules.parquet")
    plans, write = {}, jobs.write_version

    def spy(df, table, version=None):
        plans[table.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, table, version)

    monkeypatch.setattr(jobs, "write_version", spy)
    changes = jobs.bring_up_to_date(spark, root, f"{root}/store")
    assert "hashpartitioning(seq" not in plans["judged"]
    assert sorted((row.seq, row.change) for row in changes.collect()) == [(5, "added"), (7, "added"), (9, "added")]
    assert sorted(row.seq for row in jobs.saved_alerts(spark, f"{root}/store").collect()) == [5, 7, 9]
