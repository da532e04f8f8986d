"""Each query against its reference SQL in DuckDB, on generated tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from tripwire.plans import alerting, devices, jobs, readings, rules, state

CASES = [
    ("reading_outcomes", alerting.reading_outcomes, alerting.READING_OUTCOMES_SQL, ()),
    ("alerts", alerting.alerts, alerting.ALERTS_SQL, ()),
    ("rule_in_force", alerting.rule_in_force, alerting.RULE_IN_FORCE_SQL, ()),
    ("alerts_equal", alerting.alerts_equal, alerting.ALERTS_EQUAL_SQL, ()),
    ("alerts_great", alerting.alerts_great, alerting.ALERTS_GREAT_SQL, ()),
    ("alerts_less", alerting.alerts_less, alerting.ALERTS_LESS_SQL, ()),
    ("record_without_alert", alerting.record_without_alert, alerting.RECORD_WITHOUT_ALERT_SQL, ()),
    ("alert_audit", alerting.alert_audit, alerting.ALERT_AUDIT_SQL, ()),
    ("quarantine_invalid_values", alerting.quarantine_invalid_values, alerting.QUARANTINE_INVALID_VALUES_SQL, ()),
    ("alert_counts_by_rule", alerting.alert_counts_by_rule, alerting.ALERT_COUNTS_BY_RULE_SQL, ()),
    (
        "alert_rate_by_device_type",
        alerting.alert_rate_by_device_type,
        alerting.ALERT_RATE_BY_DEVICE_TYPE_SQL,
        (),
    ),
    ("noisiest_devices", alerting.noisiest_devices, alerting.NOISIEST_DEVICES_SQL, ()),
    ("rule_change_impact", alerting.rule_change_impact, alerting.RULE_CHANGE_IMPACT_SQL, ()),
    ("key_by_device_type", alerting.key_by_device_type, alerting.KEY_BY_DEVICE_TYPE_SQL, ()),
    ("alerts_under_active_rules", alerting.alerts_under_active_rules, alerting.ALERTS_UNDER_ACTIVE_RULES_SQL, ()),
    ("rule_backtest", alerting.rule_backtest, alerting.RULE_BACKTEST_SQL, ()),
    ("validate_readings", readings.validate_readings, readings.VALIDATE_READINGS_SQL, ()),
    ("validate_records", readings.validate_records, readings.VALIDATE_RECORDS_SQL, ()),
    ("parse_reading_values", readings.parse_reading_values, readings.PARSE_READING_VALUES_SQL, ()),
    ("active_rules", rules.active_rules, rules.ACTIVE_RULES_SQL, ()),
    ("rule_validity_intervals", rules.rule_validity_intervals, rules.RULE_VALIDITY_INTERVALS_SQL, ()),
    ("validate_rules", rules.validate_rules, rules.VALIDATE_RULES_SQL, ()),
    ("device_state", state.device_state, state.DEVICE_STATE_SQL, ("state_json",)),
    ("device_state_lookup", state.device_state_lookup, state.DEVICE_STATE_LOOKUP_SQL, ("state_json",)),
    ("alert_json_log", alerting.alert_json_log, alerting.ALERT_JSON_LOG_SQL, ("json",)),
    ("readings_to_json", readings.readings_to_json, readings.READINGS_TO_JSON_SQL, ("json",)),
    ("rules_at_seq", rules.rules_at_seq, rules.RULES_AT_SEQ_SQL, ()),
    ("device_state_changelog", state.device_state_changelog, state.DEVICE_STATE_CHANGELOG_SQL, ("state_json",)),
    ("device_state_lookup_by_id", state.device_state_lookup_by_id, state.DEVICE_STATE_LOOKUP_BY_ID_SQL, ("state_json",)),
    ("device_state_as_of", state.device_state_as_of, state.DEVICE_STATE_AS_OF_SQL, ("state_json",)),
    ("device_state_upsert", state.device_state_upsert, state.DEVICE_STATE_UPSERT_SQL, ("state_json",)),
    ("incremental_alert_run", jobs.incremental_alert_run, alerting.INCREMENTAL_ALERT_RUN_SQL, ()),
    ("device_status", devices.device_status, devices.DEVICE_STATUS_SQL, ()),
    ("alert_incidents", devices.alert_incidents, devices.ALERT_INCIDENTS_SQL, ()),
    ("unusual_readings", devices.unusual_readings, devices.UNUSUAL_READINGS_SQL, ()),
    ("multi_rule_alert_job", jobs.multi_rule_alert_job, jobs.MULTI_RULE_ALERT_JOB_SQL, ()),
    ("threshold_sweep", readings.threshold_sweep, readings.THRESHOLD_SWEEP_SQL, ()),
    ("replay_alert_job", jobs.replay_alert_job, alerting.ALERTS_SQL, ()),
]


@pytest.mark.parametrize("name,query,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, query, sql, json_cols, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql, json_cols)
