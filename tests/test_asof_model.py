"""Random interleavings of readings and rules against a plain sequential model of the job."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwire.operators.asof import plan_buckets
from tripwire.operators.judge import classify
from tripwire.schemas import READING_SCHEMA, RULE_SCHEMA

DEVICES = ["PIR", "LIGHT", "pir", None]
OPS = ["GREAT", "LESS", "EQUAL", "great", None]
VALUES = ["1", "5", "9", "+5", "x", " 5", None]


def model(readings, rules):
    """Walk both inputs in arrival order keeping the latest rule per device type."""
    events = [(r[0], 1, r) for r in {r[0]: r for r in readings}.values()]
    events += [(q[0], 0, q) for q in rules]
    events.sort(key=lambda e: (e[0], e[1]))
    current, out = {}, {}
    for _, kind, rec in events:
        if kind == 0:
            current[rec[7]] = rec
            continue
        seq, id_, name, value, ts, device = rec
        if None in (id_, name, value, ts) or device not in ("PIR", "CAMERA", "SIREN", "LIGHT", "TEMPERATURE"):
            continue
        rule = current.get(device)
        if rule is None:
            out[seq] = "no_rule"
            continue
        op, thr = rule[6], rule[5]
        if op not in ("GREAT", "LESS", "EQUAL"):
            out[seq] = "record_only"
            continue
        v = value
        ok = v[:1] in "+-0123456789" and v.lstrip("+-").isdigit() and v.lstrip("+-").isascii() and v.count("+") + v.count("-") <= 1
        if not ok:
            out[seq] = "invalid"
            continue
        p = int(v)
        fire = thr is not None and ((op == "GREAT" and thr > p) or (op == "LESS" and thr < p) or (op == "EQUAL" and thr == p))
        out[seq] = "alert" if fire else "quiet"
    return out


records = st.lists(
    st.tuples(
        st.booleans(),
        st.integers(0, 60),
        st.sampled_from(DEVICES),
        st.sampled_from(OPS),
        st.sampled_from(VALUES),
        st.sampled_from([None, 1, 5, 9]),
    ),
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=records, min_buckets=st.integers(1, 9))
def test_classify_matches_sequential_model(spark, records, min_buckets):
    readings, rules, used = [], [], set()
    for is_rule, seq, device, op, value, thr in records:
        if is_rule:
            rules.append((seq, "r", "n", 1, 0, thr, op, device))
        elif seq not in used:
            used.add(seq)
            readings.append((seq, "d", "n", value, 0, device))
            if seq % 5 == 0:
                readings.append((seq, "d", "n", value, 0, device))  # an exact copy
    # rules sharing a seq must be copies
    rules = list({q[0]: q for q in rules}.values())
    r_df = spark.createDataFrame(readings, READING_SCHEMA)
    q_df = spark.createDataFrame(rules, RULE_SCHEMA)
    buckets = plan_buckets(r_df, min_buckets=min_buckets)
    got = {r["seq"]: r["outcome"] for r in classify(r_df, q_df, buckets=buckets).collect()}
    assert got == model(readings, rules)


def model_with_ties(readings, rules):
    """Arrival order (seq, rule before reading, partition, offset); copies share (partition, offset)."""
    events = [((r[0], 1, r[1], r[2]), 1, r) for r in {(r[1], r[2]): r for r in readings}.values()]
    events += [((q[0], 0, q[1], q[2]), 0, q) for q in rules]
    events.sort(key=lambda e: e[0])
    current, out = {}, {}
    for _, kind, rec in events:
        if kind == 0:
            current[rec[4]] = rec
        else:
            rule = current.get(rec[4])
            out[(rec[1], rec[2])] = None if rule is None else (rule[1], rule[2])
    return out


messages = st.lists(
    st.tuples(st.booleans(), st.integers(0, 6), st.integers(0, 2), st.sampled_from(["PIR", "LIGHT"])),
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=messages, min_buckets=st.integers(1, 5))
def test_message_ties_follow_partition_then_offset(spark, records, min_buckets):
    """Equal timestamps across partitions are ordered by partition, then offset."""
    from pyspark.sql import functions as F

    from tripwire.operators.asof import attach_rules

    readings, rules, next_offset = [], [], {}
    for is_rule, seq, partition, device in records:
        offset = next_offset.get((is_rule, partition), 0)
        next_offset[(is_rule, partition)] = offset + 1
        if is_rule:
            rules.append((seq, partition, offset, f"r{partition}-{offset}", device))
        else:
            readings.append((seq, partition, offset, "d", device))
            if offset % 4 == 0:
                readings.append((seq, partition, offset, "d", device))  # the same message read twice
    schema = "seq long, partition int, offset long, id string, device string"
    r_df = spark.createDataFrame(readings, schema)
    q_df = spark.createDataFrame(rules, schema).select(
        "seq", "partition", "offset", "device", F.struct("seq", "partition", "offset").alias("rule")
    )
    buckets = plan_buckets(r_df, min_buckets=min_buckets)
    paired = attach_rules(r_df, q_df, buckets, ties=("partition", "offset"))
    got = {
        (r["partition"], r["offset"]): None if r["rule"] is None else (r["rule"]["partition"], r["rule"]["offset"])
        for r in paired.collect()
    }
    assert paired.count() == len(got)
    assert got == model_with_ties(readings, rules)
