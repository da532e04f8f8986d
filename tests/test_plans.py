"""Plan shape: the properties the jobs rely on at scale, checked on the executed plans."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_root
from tripwire.operators.judge import classify
from tripwire.plans import alerting, devices, rules, state
from tripwire.sources.tables import read_readings, read_rules


def formatted(df) -> str:
    """The text `df.explain("formatted")` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def sf():
    return f"{data_root()}/sf0.01"


def test_alerts_scan_each_reading_once_with_pushed_filters(spark, sf):
    text = formatted(alerting.alerts(spark, sf))
    assert len(re.findall(r"device_readings\.parquet", text)) == 1
    assert (
        "PushedFilters: [IsNotNull(id), IsNotNull(name), IsNotNull(value), IsNotNull(timestamp), "
        "IsNotNull(device), In(device, [CAMERA,LIGHT,PIR,SIREN,TEMPERATURE])]"
    ) in text


def test_few_rules_are_looked_up_without_shuffling_the_readings(spark, sf):
    plan = alerting.alerts(spark, sf)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("BroadcastHashJoin")
    # the only shuffle above the lookup drops copies, and the filter on the outcome comes before it
    assert above.count("Exchange") == 1 and "Filter CASE WHEN" in above.split("Exchange hashpartitioning(seq#")[1]
    readings = below.split("BroadcastExchange")[0]
    assert "device_readings.parquet" in readings and "Exchange" not in readings and "Sort" not in readings


def test_as_of_join_of_many_rules_costs_one_shuffle_of_the_readings(spark, sf):
    judged = classify(read_readings(spark, sf), read_rules(spark, sf), broadcast_bytes=0)
    plan = judged.select("seq", "device", "parsed", "outcome")._jdf.queryExecution().executedPlan().toString()
    # the readings pass one exchange; the other two carry the (small) rule table
    assert plan.count("Exchange hashpartitioning") == 3
    assert len(re.findall(r"Exchange hashpartitioning\(device#\d+, bucket#\d+", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\(device#\d+, \d+\)", plan)) == 1


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_unused_reading_fields_stay_out_of_the_shuffle(spark, sf, broadcast_bytes):
    judged = classify(read_readings(spark, sf), read_rules(spark, sf), broadcast_bytes=broadcast_bytes)
    text = formatted(judged.select("seq", "device", "rule.operator"))
    shuffled = [columns for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (\[.*\])", text) if "seq#" in columns]
    assert shuffled and all(not re.search(r"\b(name|value|parsed)#", columns) for columns in shuffled)


def test_only_the_bounded_rule_set_is_broadcast(spark, sf):
    plan = alerting.alerts_under_active_rules(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert plan.count("Exchange hashpartitioning") >= 1  # readings are never broadcast


def test_single_table_queries_read_only_their_columns(spark, sf):
    assert "ReadSchema: struct<seq:bigint,device:string>" in formatted(alerting.key_by_device_type(spark, sf))
    plan = formatted(rules.rule_validity_intervals(spark, sf))
    assert "ReadSchema: struct<seq:bigint,id:string,value:int,operator:string,device:string>" in plan


def test_device_state_aggregates_before_its_shuffle(spark, sf):
    plan = state.device_state(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_alert_rate_counts_before_its_shuffle(spark, sf):
    plan = alerting.alert_rate_by_device_type(spark, sf)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    partial = [i for i, line in enumerate(lines) if "partial_count" in line]
    # the judged readings are counted in place; only per-task counts reach the (device, hour) exchange
    assert len(partial) == 1 and "Exchange hashpartitioning(device#" in lines[partial[0] - 1]
    assert plan.count("Exchange hashpartitioning") == 2  # one to drop copies, one for the counts


def test_noisiest_devices_limit_each_type_before_the_shuffle(spark, sf):
    plan = alerting.noisiest_devices(spark, sf)._jdf.queryExecution().executedPlan().toString()
    # a partial group limit runs below the exchange by device type, a final one above it
    assert plan.count("WindowGroupLimit") == 2


def test_rule_change_impact_runs_the_as_of_join_once(spark, sf):
    df = alerting.rule_change_impact(spark, sf)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in text
    final = text.split("Initial Plan")[0]  # the adaptive plan prints its initial form after the final one
    # the counts of the current and of the replaced rule share one computed exchange
    assert final.count("device_readings.parquet") == 1 and "ReusedExchange" in final


def test_outcomes_shuffle_the_parsed_value_not_its_text(spark, sf):
    text = formatted(alerting.reading_outcomes(spark, sf))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (\[.*\])", text)
    assert any("parsed#" in columns for columns in shuffled)
    assert not any("value#" in columns for columns in shuffled)


def test_a_point_lookup_filters_the_scan(spark, sf):
    text = formatted(state.device_state_lookup_by_id(spark, sf, "PIR", "d1"))
    assert "EqualTo(device,PIR), EqualTo(id,d1)" in text


def test_unusual_readings_are_neither_sorted_nor_shuffled_in_full(spark, sf):
    plan = devices.unusual_readings(spark, sf)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("BroadcastHashJoin")
    readings = below.split("BroadcastExchange")[0]
    assert above.count("Exchange") == 1  # only the unusual ones, to drop copies
    assert "device_readings.parquet" in readings and "Exchange" not in readings and "Sort" not in readings
