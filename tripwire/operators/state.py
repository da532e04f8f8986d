"""Device state: each device's last recorded reading, kept as JSON per (device type, id).

A reading is recorded when its outcome is `alert` or `record_only`; later
quiet, invalid or unjudged readings neither update nor clear the entry. One id
reporting under two device types has two entries. The table is stored flat,
one row per (device, id); the map-per-type view is built only on request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.values import reading_json
from tripwire.operators.asof import SeqBuckets, plan_buckets
from tripwire.schemas import READING_FIELDS, RECORDED_OUTCOMES


def recorded(judged: DataFrame) -> DataFrame:
    """Judged readings that device state records."""
    return judged.where(F.col("outcome").isin(*RECORDED_OUTCOMES))


def device_state(recorded_readings: DataFrame, *, ties: tuple[str, ...] = ()) -> DataFrame:
    """Last recorded reading per (device, id): device, id, state_json, seq, *ties.

    `max_by` combines map-side, so a device that sends a large share of all
    readings costs one partial row per task, not one hot reducer. JSON is
    rendered after the aggregate, once per entry.
    """
    order = F.struct(*[F.col(c) for c in ["seq", *ties]])
    payload = F.struct(*[F.col(c) for c in ["seq", *ties, "name", "value", "timestamp"]])
    return (
        recorded_readings.groupBy("device", "id")
        .agg(F.max_by(payload, order).alias("s"))
        .select(
            "device",
            "id",
            reading_json_from_struct().alias("state_json"),
            F.col("s.seq").alias("seq"),
            *[F.col(f"s.{c}").alias(c) for c in ties],
        )
    )


def reading_json_from_struct() -> Column:
    """JSON of a reading whose name, value and timestamp sit in struct `s`."""
    return F.to_json(
        F.struct(
            F.col("id"),
            F.col("s.name").alias("name"),
            F.col("s.value").alias("value"),
            F.col("s.timestamp").alias("timestamp"),
            F.col("device"),
        )
    )


def lookup(state: DataFrame, device: str, id: str | None = None) -> DataFrame:
    """Entries of one device type (and optionally one id): id, state_json."""
    cond = F.col("device") == F.lit(device)
    if id is not None:
        cond = cond & (F.col("id") == F.lit(id))
    return state.where(cond)


def as_map(state: DataFrame) -> DataFrame:
    """One row per device type: device, states = map of id to state_json.

    Each map holds a whole device type in one row, so this is a presentation
    for bounded state; the flat table is what jobs keep and query.
    """
    return state.groupBy("device").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("id", "state_json")))).alias("states")
    )


def changelog(recorded_readings: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Every recorded reading with `previous_seq`, the prior entry of its (device, id).

    A device may hold a large share of all readings, so the lag runs per
    (device, id, arrival bucket); the first entry of a bucket takes the last
    seq of the device's previous non-empty bucket from a per-bucket table.
    Copies of a reading follow each other there, and the first one stays.
    """
    base = recorded_readings.select("device", "id", "seq", *[c for c in READING_FIELDS if c not in ("device", "id")])
    if buckets is None:
        buckets = plan_buckets(base)
    tagged = base.withColumn("bucket", buckets.of("seq"))
    w = Window.partitionBy("device", "id", "bucket").orderBy("seq")
    within = tagged.withColumn("_prev", F.lag("seq").over(w)).where("_prev IS NULL OR _prev <> seq")
    ends = tagged.groupBy("device", "id", "bucket").agg(F.max("seq").alias("_end"))
    carry = ends.withColumn(
        "_carry", F.lag("_end").over(Window.partitionBy("device", "id").orderBy("bucket"))
    ).select("device", "id", "bucket", "_carry")
    return within.join(carry, ["device", "id", "bucket"], "left").select(
        "device",
        "id",
        "seq",
        reading_json().alias("state_json"),
        F.coalesce("_prev", "_carry").alias("previous_seq"),
    )


def newer_entries(saved: DataFrame, current: DataFrame) -> DataFrame:
    """The entries of `current` that a saved state lacks or holds from an earlier reading, or from the same one."""
    keys = ["device", "id"]
    known = saved.join(current.select(*keys), keys, "left_semi").select(*keys, F.col("seq").alias("_saved"))
    return current.join(known, keys, "left").where("_saved IS NULL OR _saved <= seq").select(*current.columns)


def upsert(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Merge this run's state into a saved state table; the newest entry per key wins.

    Both inputs carry device, id, state_json, seq. The greatest seq wins and on
    equal seq this run's entry wins; uncompacted or repeated saved rows
    collapse to their greatest seq; saved entries with no newer reading are
    kept exactly as stored.
    """
    tagged = saved.select("device", "id", "state_json", "seq", F.lit(0).alias("_run")).unionByName(
        current.select("device", "id", "state_json", "seq", F.lit(1).alias("_run"))
    )
    latest = F.max_by(F.struct("state_json", "seq"), F.struct("seq", "_run"))
    return tagged.groupBy("device", "id").agg(latest.alias("s")).select(
        "device", "id", F.col("s.state_json").alias("state_json"), F.col("s.seq").alias("seq")
    )
