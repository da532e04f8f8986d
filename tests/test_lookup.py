"""The broadcast lookup and the shuffled as-of join give equal results; only few rules are broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripwire.operators.judge import classify, prepare_rules
from tripwire.operators.lookup import plan_timeline
from tripwire.plans.messages import MESSAGE_TIES, decode_reading_rows, decode_rule_rows, reading_messages, rule_messages
from tripwire.schemas import RULE_SCHEMA
from tripwire.sources.tables import read_readings, read_rules


def same(one, other):
    rows = [frame.select("*", "rule.*").drop("rule").toDF(*[f"c{n}" for n in range(len(frame.columns) + len(frame.schema["rule"].dataType) - 1)]) for frame in (one, other)]
    return rows[0].exceptAll(rows[1]).count() == rows[1].exceptAll(rows[0]).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_both_plans_judge_alike(spark, folder):
    data = f"{data_root()}/{folder}"
    readings, rules = read_readings(spark, data), read_rules(spark, data)
    looked_up, shuffled = classify(readings, rules), classify(readings, rules, broadcast_bytes=0)
    assert looked_up.count() > 0
    assert same(looked_up.select(shuffled.columns), shuffled)


def test_both_plans_judge_messages_alike(spark, odd):
    readings, rules = decode_reading_rows(reading_messages(spark, odd)), decode_rule_rows(rule_messages(spark, odd))
    found = [classify(readings, rules, ties=MESSAGE_TIES, broadcast_bytes=size) for size in (1 << 20, 0)]
    assert same(found[0].select(found[1].columns), found[1])


def test_the_timeline_is_broadcast_up_to_a_measured_size(spark):
    columns = [F.col(name).cast(RULE_SCHEMA[name].dataType) for name in RULE_SCHEMA.names]
    rules = spark.range(1000).selectExpr(
        "id * 7 AS seq", "'r' AS id", "repeat('n', 500) AS name", "0 AS state", "0 AS timestamp", "1 AS value", "'LESS' AS operator", "'PIR' AS device"
    ).select(*columns)
    assert plan_timeline(prepare_rules(rules), 600_000) is None
    assert plan_timeline(prepare_rules(rules), 2_000_000).count <= 200
    assert plan_timeline(prepare_rules(rules.limit(0)), 0).count == 1


def test_many_rules_without_their_texts_are_looked_up_in_place(spark):
    """A rule takes little more than what it is judged by, whatever its texts; with these, so many are not broadcast."""
    readings = spark.range(100).selectExpr("id AS seq", "'d' AS id", "'n' AS name", "'1' AS value", "0 AS timestamp", "'PIR' AS device")
    rules = spark.range(3000).selectExpr(
        "id * 7 AS seq", "'r' AS id", "repeat('n', 500) AS name", "0 AS state", "0 AS timestamp", "1 AS value", "'LESS' AS operator", "'PIR' AS device"
    )
    plans = [classify(readings, rules, broadcast_bytes=600_000, described=described)._jdf.queryExecution().executedPlan().toString() for described in (False, True)]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]
