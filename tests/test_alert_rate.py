"""Alert rate per device type and hour on hand-built rows, against counts worked out by hand.

Timestamps sit on and around hour boundaries, below zero and at the int32
limits; seq 6 is written twice (a copy) and must count once.
"""

from __future__ import annotations

import tempfile

from tripwire.plans.alerting import alert_rate_by_device_type
from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA

RULES = [
    (-1, "r1", "n", 1, 0, 10, "LESS", "PIR"),
    (0, "r2", "n", 1, 0, 3, "EQUAL", "LIGHT"),
]
READINGS = [
    (1, "a", "n", "11", 0, "PIR"),
    (2, "a", "n", "5", 3599, "PIR"),
    (3, "b", "n", "12", 3600, "PIR"),
    (4, "a", "n", "20", -1, "PIR"),
    (5, "a", "n", "x", -3600, "PIR"),
    (6, "c", "n", "3", -3601, "LIGHT"),
    (6, "c", "n", "3", -3601, "LIGHT"),
    (7, "c", "n", "4", 2147483647, "LIGHT"),
    (8, "c", "n", "3", -2147483648, "LIGHT"),
    (9, "d", "n", "1", 100, "SIREN"),
    (10, "d", None, "1", 100, "PIR"),
]
# (device, hour_start) -> (readings, alerts), worked out by hand: PIR fires
# above 10, LIGHT on exactly 3, SIREN has no rule, seq 10 is not valid.
EXPECTED = {
    ("PIR", 0): (2, 1),
    ("PIR", 3600): (1, 1),
    ("PIR", -3600): (2, 1),
    ("LIGHT", -7200): (1, 1),
    ("LIGHT", 2147482800): (1, 0),
    ("LIGHT", -2147486400): (1, 1),
    ("SIREN", 0): (1, 0),
}


def test_alert_rate_counts_by_hand(spark):
    data_dir = tempfile.mkdtemp(prefix="tripwire-rate-")
    spark.createDataFrame(READINGS, READING_SCHEMA).coalesce(1).write.parquet(f"{data_dir}/device_readings.parquet")
    spark.createDataFrame(RULES, RULE_SCHEMA).coalesce(1).write.parquet(f"{data_dir}/alert_rules.parquet")
    rows = alert_rate_by_device_type(spark, data_dir).collect()
    got = {(r["device"], r["hour_start"]): (r["readings"], r["alerts"]) for r in rows}
    assert got == EXPECTED
    for r in rows:
        assert r["alert_rate"] == r["alerts"] / r["readings"]
