"""Message decoding and encoding: golden bytes, and a plain per-record decoder as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripwire.functions import avro
from tripwire.plans import alerting, messages
from tripwire.schemas import DEVICE_TYPES, OPERATORS, READING_SCHEMA, RULE_SCHEMA
from tripwire.sources.store import run_folder

READING_GOLDEN = [
    ("063030310e646576696365310231a09c0100", ("001", "device1", "1", 10000, "PIR")),
    ("04c3a900042d35feffffff0f08", ("é", "", "-5", 2147483647, "TEMPERATURE")),
]
RULE_GOLDEN = [
    ("0630303110747269676765723102a09c01040000", ("001", "trigger1", 1, 10000, 2, "GREAT", "PIR")),
    ("0272026e0001ffffffff0f0406", ("r", "n", 0, -1, -2147483648, "EQUAL", "LIGHT")),
]
READING_KINDS = ["string", "string", "string", "int", DEVICE_TYPES]
RULE_KINDS = ["string", "string", "int", "int", "int", OPERATORS, DEVICE_TYPES]


def plain_decode(payload, kinds):
    """Decode one datum byte by byte; None when it does not decode."""
    if payload is None:
        return None
    pos, out = 0, []
    for kind in kinds:
        raw, shift, nbytes = 0, 0, 0
        while True:
            if pos >= len(payload) or nbytes == 5:
                return None
            b = payload[pos]
            pos += 1
            nbytes += 1
            raw |= (b & 0x7F) << shift
            shift += 7
            if b < 128:
                break
        if raw >= 1 << 32:
            return None
        value = (raw >> 1) ^ -(raw & 1)
        if kind == "string":
            if value < 0 or pos + value > len(payload):
                return None
            out.append(payload[pos : pos + value].decode("utf-8", errors="replace"))
            pos += value
        elif kind == "int":
            out.append(value)
        else:
            if not 0 <= value < len(kind):
                return None
            out.append(kind[value])
    return tuple(out)


def test_golden_payloads_decode(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, _ in READING_GOLDEN], "value binary")
    got = [tuple(r) for r in avro.decode(df, "value", avro.READING_RECORD).select(
        "id", "name", "value", "timestamp", "device").collect()]
    assert got == [rec for _, rec in READING_GOLDEN]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, _ in RULE_GOLDEN], "value binary")
    got = [tuple(r) for r in avro.decode(df, "value", avro.RULE_RECORD).select(*RULE_SCHEMA.names[1:]).collect()]
    assert got == [rec for _, rec in RULE_GOLDEN]


def test_golden_payloads_encode(spark):
    df = spark.createDataFrame([(i, *rec) for i, (_, rec) in enumerate(READING_GOLDEN)], READING_SCHEMA)
    got = avro.with_encoded(df, avro.READING_RECORD).orderBy("seq").select("payload").collect()
    assert [r[0].hex() for r in got] == [h for h, _ in READING_GOLDEN]
    df = spark.createDataFrame([(i, *rec) for i, (_, rec) in enumerate(RULE_GOLDEN)], RULE_SCHEMA)
    got = avro.with_encoded(df, avro.RULE_RECORD).orderBy("seq").select("payload").collect()
    assert [r[0].hex() for r in got] == [h for h, _ in RULE_GOLDEN]
    assert df.select(F.col("id").cast("binary")).first()[0].hex() == "303031"


@pytest.mark.parametrize(
    "hex_payload,decodes",
    [
        ("", False),  # empty
        ("063030310e646576696365310231a09c01", False),  # missing its last byte
        ("063030310e646576696365310231a09c010a", False),  # device ordinal 5
        ("063030310e646576696365310231a09c0100ffff", True),  # trailing bytes are ignored
        ("01", False),  # negative string length
        ("0000000080808080800100", False),  # int longer than five bytes
        ("00000000ffffffff1f00", False),  # int outside int32
        ("02ff0000020000", True),  # invalid UTF-8 becomes U+FFFD
    ],
)
def test_failure_rules(spark, hex_payload, decodes):
    df = spark.createDataFrame([(bytes.fromhex(hex_payload),)], "value binary")
    row = avro.decode(df, "value", avro.READING_RECORD).first()
    assert row["_d_ok"] is decodes
    assert (plain_decode(bytes.fromhex(hex_payload), READING_KINDS) is not None) is decodes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_tables_match_plain_decoder(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    for table, kinds, query, names in [
        ("reading_messages", READING_KINDS, messages.decode_readings, READING_SCHEMA.names[1:]),
        ("rule_messages", RULE_KINDS, messages.decode_rules, RULE_SCHEMA.names[1:]),
    ]:
        rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        want, bad = {}, set()
        for r in rows:
            rec = plain_decode(r["value"], kinds)
            if rec is None:
                bad.add((r["topic"], r["partition"], r["offset"]))
            else:
                ts = r["timestamp"]
                seq = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
                want[(r["partition"], r["offset"])] = (seq, *rec)
        got = {
            (r["partition"], r["offset"]): (r["seq"], *[r[n] for n in names]) for r in query(spark, data_dir).collect()
        }
        assert got == want
        reasons = {(r["topic"], r["partition"], r["offset"]) for r in messages.undecodable_messages(spark, data_dir).collect()}
        assert bad <= reasons


def _plain_tables(data_dir):
    """DuckDB tables of the plainly decoded messages, one row per (partition, offset)."""
    con = duckdb.connect()
    for table, kinds, cols in [
        ("r", READING_KINDS, 'seq BIGINT, partition INT, "offset" BIGINT, id VARCHAR, name VARCHAR, value VARCHAR, ts INT, device VARCHAR'),
        ("q", RULE_KINDS, 'seq BIGINT, partition INT, "offset" BIGINT, id VARCHAR, name VARCHAR, state INT, ts INT, value INT, operator VARCHAR, device VARCHAR'),
    ]:
        src = "reading_messages" if table == "r" else "rule_messages"
        con.execute(f"CREATE TABLE {table} ({cols})")
        seen, rows = set(), []
        for r in pq.read_table(f"{data_dir}/{src}.parquet").to_pylist():
            rec = plain_decode(r["value"], kinds)
            key = (r["partition"], r["offset"])
            if rec is None or key in seen:
                continue
            seen.add(key)
            seq = (r["timestamp"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
            rows.append((seq, *key, *rec))
        if rows:
            con.executemany(f"INSERT INTO {table} VALUES ({', '.join('?' * len(rows[0]))})", rows)
    return con


# Arrival order (seq, rule before reading, partition, offset) as one HUGEINT key per record.
_ORDER = "(CAST({t}.seq AS HUGEINT) * 2199023255552 + {kind} * 1099511627776 + CAST({t}.partition AS HUGEINT) * 4294967296 + {t}.\"offset\")"

MESSAGE_OUTCOMES_SQL = f"""
WITH j AS (
  SELECT r.*, q.partition AS rule_partition, q."offset" AS rule_offset, q.operator, q.value AS threshold,
         CASE WHEN regexp_full_match(r.value, '[+-]?[0-9]+') THEN TRY_CAST(r.value AS INTEGER) END AS parsed
  FROM (SELECT *, {_ORDER.format(t="r", kind=1)} AS k FROM r) r
  ASOF LEFT JOIN (SELECT *, {_ORDER.format(t="q", kind=0)} AS k FROM q) q
    ON r.device = q.device AND r.k >= q.k
)
SELECT *, CASE WHEN rule_offset IS NULL THEN 'no_rule'
               WHEN parsed IS NULL THEN 'invalid'
               WHEN (operator = 'GREAT' AND threshold > parsed) OR (operator = 'LESS' AND threshold < parsed)
                 OR (operator = 'EQUAL' AND threshold = parsed) THEN 'alert'
               ELSE 'quiet' END AS outcome
FROM j
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_outcomes_and_state_match_asof_sql(spark, folder):
    """Outcomes and device state of decoded messages against DuckDB over the plainly decoded tables."""
    data_dir = f"{data_root()}/{folder}"
    con = _plain_tables(data_dir)
    want = {
        (p, o): (rp, ro, out)
        for p, o, rp, ro, out in con.execute(
            f"SELECT partition, \"offset\", rule_partition, rule_offset, outcome FROM ({MESSAGE_OUTCOMES_SQL})"
        ).fetchall()
    }
    got = {
        (r["partition"], r["offset"]): (r["rule_partition"], r["rule_offset"], r["outcome"])
        for r in messages.message_reading_outcomes(spark, data_dir).collect()
    }
    assert got == want
    state_sql = f"""
      SELECT device, id, seq, partition, "offset" FROM (
        SELECT *, row_number() OVER (PARTITION BY device, id ORDER BY seq DESC, partition DESC, "offset" DESC) AS rn
        FROM ({MESSAGE_OUTCOMES_SQL}) WHERE outcome = 'alert') WHERE rn = 1
    """
    want_state = {(d, i): (s, p, o) for d, i, s, p, o in con.execute(state_sql).fetchall()}
    got_state = {
        (r["device"], r["id"]): (r["seq"], r["partition"], r["offset"])
        for r in messages.device_state_from_messages(spark, data_dir).collect()
    }
    assert got_state == want_state


def micros(moment) -> int:
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def topic_rows(data_dir, table):
    """The messages of a topic table, once each, by (partition, offset)."""
    return {(r["partition"], r["offset"]): r for r in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()}


def test_sources_return_each_message_as_stored(spark):
    data_dir = f"{data_root()}/odd"
    for table, query in [("reading_messages", messages.source_readings), ("rule_messages", messages.source_rules)]:
        want = {place: (micros(r["timestamp"]), r["key"], r["value"]) for place, r in topic_rows(data_dir, table).items()}
        rows = query(spark, data_dir).collect()
        got = {
            (r["partition"], r["offset"]): (r["seq"], *[None if r[c] is None else bytes(r[c]) for c in ("key", "value")])
            for r in rows
        }
        assert len(rows) == len(want) and got == want


def test_message_job_matches_a_walk_over_the_messages(spark):
    """Alert payloads, device state, rules in force and quarantine, against one message at a time."""
    data_dir = f"{data_root()}/odd"
    events, bad = [], set()
    for kind, table, kinds in [(0, "rule_messages", RULE_KINDS), (1, "reading_messages", READING_KINDS)]:
        for place, row in topic_rows(data_dir, table).items():
            record = plain_decode(row["value"], kinds)
            if record is None:
                bad.add((row["topic"], *place, "null_payload" if row["value"] is None else "malformed"))
            else:
                events.append((micros(row["timestamp"]), kind, place, record))
    rules, alerts, state = {}, {}, {}
    for _, kind, place, record in sorted(events, key=lambda e: e[:3]):
        if kind == 0:
            rules[record[-1]] = record
            continue
        rule = rules.get(record[-1])
        if rule is None:
            continue
        if not re.fullmatch(r"[+-]?[0-9]+", record[2]) or not -(2**31) <= int(record[2]) < 2**31:
            bad.add(("devices.state", *place, "invalid_value"))
            continue
        threshold, operator, value = rule[4], rule[5], int(record[2])
        if {"GREAT": threshold > value, "LESS": threshold < value, "EQUAL": threshold == value}[operator]:
            alerts[place] = (record[0].encode(), record)
            state[(record[-1], record[0])] = dict(zip(("id", "name", "value", "timestamp", "device"), record))

    out = run_folder(spark, "test_message_job")
    got = messages.message_alert_job(spark, data_dir, out=out).collect()
    assert len(got) == len(alerts)
    assert {
        (r["partition"], r["offset"]): (bytes(r["key"]), plain_decode(bytes(r["value"]), READING_KINDS)) for r in got
    } == alerts
    quarantine = spark.read.parquet(f"{out}/quarantine").select("topic", "partition", "offset", "reason").collect()
    assert sorted(map(tuple, quarantine)) == sorted(bad)
    saved = spark.read.parquet(f"{out}/device_state").collect()
    assert {(r["device"], r["id"]): json.loads(r["state_json"]) for r in saved} == state
    lookup = messages.device_state_lookup_from_messages(spark, data_dir, "PIR").collect()
    assert {r["id"]: json.loads(r["state_json"]) for r in lookup} == {i: s for (d, i), s in state.items() if d == "PIR"}
    active = messages.active_rules_from_messages(spark, data_dir).collect()
    assert {r["device"]: tuple(r[c] for c in RULE_SCHEMA.names[1:]) for r in active} == rules


def test_encoded_alerts_and_landed_rules_hold_the_same_records(spark):
    data_dir = f"{data_root()}/odd"
    want = {r["seq"]: tuple(r[c] for c in READING_SCHEMA.names[1:]) for r in alerting.alerts(spark, data_dir).collect()}
    encoded = messages.encode_alerts(spark, data_dir).collect()
    assert {r["seq"]: plain_decode(bytes(r["value"]), READING_KINDS) for r in encoded} == want
    assert all(bytes(r["key"]).decode() == want[r["seq"]][0] and r["topic"] == "devices.alert" for r in encoded)

    landed = messages.ingest_rule_messages(spark, data_dir).collect()
    decoded = {place: plain_decode(r["value"], RULE_KINDS) for place, r in topic_rows(data_dir, "rule_messages").items()}
    assert {(r["partition"], r["offset"]): tuple(r[c] for c in RULE_SCHEMA.names[1:]) for r in landed} == {
        place: record for place, record in decoded.items() if record is not None
    }
