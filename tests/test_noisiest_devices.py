"""Top alerting devices per type on hand-built rows with tied counts, against a plain ranking."""

from __future__ import annotations

import tempfile
from collections import Counter

from tripwire.plans.alerting import noisiest_devices
from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA

# PIR fires above 10; LIGHT fires on exactly 1; CAMERA has no rule.
RULES = [
    (0, "r1", "n", 1, 0, 10, "LESS", "PIR"),
    (1, "r2", "n", 1, 0, 1, "EQUAL", "LIGHT"),
]
READINGS = [
    (2, "b", "n", "11", 0, "PIR"),
    (3, "b", "n", "12", 0, "PIR"),
    (4, "a", "n", "11", 0, "PIR"),
    (5, "a", "n", "13", 0, "PIR"),
    (5, "a", "n", "13", 0, "PIR"),
    (6, "c", "n", "20", 0, "PIR"),
    (7, "d", "n", "5", 0, "PIR"),
    (8, "e", "n", "1", 0, "LIGHT"),
    (9, "f", "n", "1", 0, "LIGHT"),
    (10, "f", "n", "2", 0, "LIGHT"),
    (11, "g", "n", "99", 0, "CAMERA"),
    (12, "h", "n", "1", 0, "pir"),
]


def plain_ranking(top):
    alerting = {2, 3, 4, 5, 6, 8, 9}
    counts = Counter((r[5], r[1]) for r in {r[0]: r for r in READINGS}.values() if r[0] in alerting)
    out = set()
    for device in {d for d, _ in counts}:
        ranked = sorted(((-n, i) for (d, i), n in counts.items() if d == device))
        out |= {(device, i, -n, k + 1) for k, (n, i) in enumerate(ranked[:top])}
    return out


def test_noisiest_devices_break_ties_by_id(spark):
    data_dir = tempfile.mkdtemp(prefix="tripwire-noisiest-")
    spark.createDataFrame(READINGS, READING_SCHEMA).coalesce(1).write.parquet(f"{data_dir}/device_readings.parquet")
    spark.createDataFrame(RULES, RULE_SCHEMA).coalesce(1).write.parquet(f"{data_dir}/alert_rules.parquet")
    for top in (1, 2, 10):
        got = {(r["device"], r["id"], r["alerts"], r["rank"]) for r in noisiest_devices(spark, data_dir, top=top).collect()}
        assert got == plain_ranking(top)
    assert ("PIR", "a", 2, 1) in plain_ranking(1)
