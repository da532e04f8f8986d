"""Each rule beside the rule it replaced, on the worked scenario's rows, against counts worked out by hand."""

from __future__ import annotations

import tempfile

from tests.test_scenario import READINGS, RULES
from tripwire.plans.alerting import rule_change_impact
from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA

# rule_seq -> (device, operator, threshold, readings, alerts, prev_rule_seq, prev_operator, prev_threshold,
#              prev_readings, prev_alerts); r2 replaced r1 and r4 replaced r2 for PIR, r3 is LIGHT's first.
EXPECTED = {
    2: ("PIR", "GREAT", 10, 3, 2, None, None, None, None, None),
    7: ("PIR", "LESS", 5, 2, 1, 2, "GREAT", 10, 3, 2),
    10: ("LIGHT", "EQUAL", 1, 2, 1, None, None, None, None, None),
    12: ("PIR", None, 0, 1, 0, 7, "LESS", 5, 2, 1),
}


def test_rule_change_impact_on_worked_scenario(spark):
    data_dir = tempfile.mkdtemp(prefix="tripwire-impact-")
    spark.createDataFrame(READINGS, READING_SCHEMA).coalesce(1).write.parquet(f"{data_dir}/device_readings.parquet")
    # the rule changelog is written twice over: copies of a rule share its seq and count once
    spark.createDataFrame(RULES + RULES, RULE_SCHEMA).coalesce(1).write.parquet(f"{data_dir}/alert_rules.parquet")
    got = {r["rule_seq"]: tuple(r)[1:] for r in rule_change_impact(spark, data_dir).collect()}
    assert got == EXPECTED
