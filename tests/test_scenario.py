"""Small hand-built inputs: single-rule cases and a worked scenario.

Every name is "n"; rule r2 has state 0 and an older timestamp than r1, and r4
has a null operator, which only table input can carry.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripwire.operators import rules as rule_ops
from tripwire.operators import state as state_ops
from tripwire.operators.judge import classify
from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA

READINGS = [
    (1, "a", "n", "2", 100, "PIR"),
    (3, "a", "n", "2", 100, "PIR"),
    (4, "a", "n", "2", 100, "PIR"),
    (5, "a", "n", "10", 101, "PIR"),
    (6, "a", "n", "ON", 102, "LIGHT"),
    (8, "a", "n", "007", 50, "PIR"),
    (9, "a", "n", "5", 103, "PIR"),
    (11, "a", "n", "+1", 105, "LIGHT"),
    (13, "b", "n", "ON", 107, "PIR"),
    (14, "b", "n", "21.5", 108, "LIGHT"),
]
RULES = [
    (2, "r1", "n", 1, 100, 10, "GREAT", "PIR"),
    (7, "r2", "n", 0, 1, 5, "LESS", "PIR"),
    (10, "r3", "n", 1, 104, 1, "EQUAL", "LIGHT"),
    (12, "r4", "n", 1, 106, 0, None, "PIR"),
]
EXPECTED = {
    1: "no_rule",
    3: "alert",
    4: "alert",
    5: "quiet",
    6: "no_rule",
    8: "alert",
    9: "quiet",
    11: "alert",
    13: "record_only",
    14: "invalid",
}


@pytest.fixture()
def scenario(spark):
    return spark.createDataFrame(READINGS, READING_SCHEMA), spark.createDataFrame(RULES, RULE_SCHEMA)


@pytest.mark.parametrize("min_buckets", [1, 3, 7])
def test_outcomes_of_worked_scenario(spark, scenario, min_buckets):
    from tripwire.operators.asof import plan_buckets

    readings, rules = scenario
    buckets = plan_buckets(readings, min_buckets=min_buckets)
    got = {r["seq"]: r["outcome"] for r in classify(readings, rules, buckets=buckets).collect()}
    assert got == EXPECTED


def test_active_rules_and_device_state(spark, scenario):
    readings, rules = scenario
    active = {r["device"]: r["id"] for r in rule_ops.active_rules(rules).collect()}
    assert active == {"PIR": "r4", "LIGHT": "r3"}
    state = state_ops.device_state(state_ops.recorded(classify(readings, rules)))
    got = {(r["device"], r["id"]): r["seq"] for r in state.collect()}
    assert got == {("PIR", "a"): 8, ("LIGHT", "a"): 11, ("PIR", "b"): 13}
    pir_a = state.where((F.col("device") == "PIR") & (F.col("id") == "a")).first()["state_json"]
    assert pir_a == '{"id":"a","name":"n","value":"007","timestamp":50,"device":"PIR"}'


def test_fail_mode_raises_on_invalid_value(spark, scenario):
    readings, rules = scenario
    with pytest.raises(Exception, match="not an int32"):
        classify(readings, rules, on_error="fail").collect()


@pytest.mark.parametrize(
    "operator,threshold,value,alerts",
    [("GREAT", 10, "2", True), ("LESS", 1, "2", True), ("EQUAL", 1, "1", True), ("EQUAL", 2, "1", False)],
)
def test_single_rule_cases(spark, operator, threshold, value, alerts):
    rules = spark.createDataFrame([(1, "id", "trigger1", 1, 10000, threshold, operator, "PIR")], RULE_SCHEMA)
    readings = spark.createDataFrame([(2, "001", "device1", value, 10000, "PIR")], READING_SCHEMA)
    out = classify(readings, rules).where(F.col("outcome") == "alert").select("id", "name", "value", "timestamp", "device")
    rows = [tuple(r) for r in out.collect()]
    assert rows == ([("001", "device1", value, 10000, "PIR")] if alerts else [])


def test_copies_count_once_and_rule_on_same_seq_is_earlier(spark):
    readings = spark.createDataFrame(
        [(5, "a", "n", "1", 0, "PIR"), (5, "a", "n", "1", 0, "PIR"), (6, "a", "n", "1", 0, "PIR")], READING_SCHEMA
    )
    rules = spark.createDataFrame(
        [(5, "r", "n", 1, 0, 1, "EQUAL", "PIR"), (5, "r", "n", 1, 0, 1, "EQUAL", "PIR")], RULE_SCHEMA
    )
    got = sorted((r["seq"], r["outcome"]) for r in classify(readings, rules).collect())
    assert got == [(5, "alert"), (6, "alert")]


def test_json_of_reading_is_compact_and_ordered(spark):
    from tripwire.functions.values import reading_json

    df = spark.createDataFrame([(1, "001", "device1", "1", 10000, "PIR")], READING_SCHEMA)
    assert df.select(reading_json()).first()[0] == (
        '{"id":"001","name":"device1","value":"1","timestamp":10000,"device":"PIR"}'
    )


@pytest.mark.parametrize(
    "text,parsed",
    [
        ("2", 2), ("+2", 2), ("-2", -2), ("007", 7), ("-0", 0),
        ("2147483647", 2147483647), ("-2147483648", -2147483648),
        (" 2", None), ("2 ", None), ("2\n", None), ("", None), ("ON", None), ("2.0", None),
        ("21.5", None), ("1e2", None), ("2147483648", None), ("٣", None), (None, None),
    ],
)
def test_strict_int32_parsing(spark, text, parsed):
    from pyspark.sql.types import StringType, StructField, StructType

    from tripwire.functions.values import parse_int32

    df = spark.createDataFrame([(text,)], StructType([StructField("value", StringType())]))
    assert df.select(parse_int32("value")).first()[0] == parsed


def test_record_checks_quarantine_or_fail(spark):
    from tripwire.operators.validation import checked_readings, invalid_readings

    readings = spark.createDataFrame(
        [(1, "a", "n", "1", 0, "PIR"), (2, None, "n", "1", 0, "PIR"), (3, "c", "n", "1", 0, "pir")], READING_SCHEMA
    )
    assert [r["seq"] for r in checked_readings(readings).collect()] == [1]
    assert sorted((r["seq"], r["reason"]) for r in invalid_readings(readings).collect()) == [
        (2, "null_id"),
        (3, "unknown_device"),
    ]
    with pytest.raises(Exception, match=r"invalid reading record: seq=(2 null_id|3 unknown_device)"):
        checked_readings(readings, on_error="fail").select("seq").collect()


def test_replay_fails_fast_when_asked(spark, scenario, tmp_path):
    from tripwire.plans.jobs import replay

    readings, rules = scenario
    with pytest.raises(Exception, match="not an int32"):
        replay(spark, readings, rules, str(tmp_path / "out"), on_error="fail")
