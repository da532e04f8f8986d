"""As-of lookup of the rule in force in a broadcast timeline, where the rules are few enough.

The rules of all device types form a timeline of intervals: each rule is in
force from its own position up to the next rule of its type. Positions are cut
cut into buckets that hold a few rules each, and an interval is listed in every
bucket it reaches into, so a reading finds its rule by device type and bucket,
as one number, in a hash table and compares a handful of intervals. The readings
stay where they were read: nothing is shuffled or sorted for the join. Only the
rule fields that a query uses are broadcast; two million rules without their
texts fit.

A timeline is broadcast only after its size was measured. Larger ones are joined
by `attach_rules`, which shuffles the readings by position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripwire.operators.asof import SeqBuckets, buckets_between
from tripwire.schemas import DEVICE_TYPES

# Measured size up to which every executor holds a copy of the timeline.
BROADCAST_BYTES = 192 << 20
# What a row takes in the hash table beyond the fields of the rule, and what each of those takes beyond its text.
_ROW_BYTES, _FIELD_BYTES = 56, 8
_RULES_PER_BUCKET = 32
# Quantiles of the rules' positions between which buckets have equal width. Few of them keep the bucket expression
# small enough to be compiled; those at both ends take up rules with a broken clock.
_SHARES = [0, 2.0**-12, 2.0**-6, *(n / 8 for n in range(1, 8)), 1 - 2.0**-6, 1 - 2.0**-12, 1]


def plan_timeline(rules: DataFrame, max_bytes: int = BROADCAST_BYTES) -> SeqBuckets | None:
    """Buckets for a timeline of `rules` (seq, device, rule), or None if it would take more than `max_bytes`."""
    fields = rules.schema["rule"].dataType
    size = F.lit(_ROW_BYTES + _FIELD_BYTES * len(fields))
    for field in fields:
        if isinstance(field.dataType, StringType):
            size = size + F.coalesce(F.octet_length(f"rule.{field.name}") + 7, F.lit(0))  # padded to whole words
    count, rule_bytes, cuts = rules.agg(F.count("*"), F.sum(size), F.percentile_approx("seq", _SHARES, 10_000)).first()
    if not count:
        return SeqBuckets(((0, 0, 1, 1),))
    buckets = buckets_between(cuts, _SHARES, math.ceil(count / _RULES_PER_BUCKET))
    # An interval is listed once more for each bucket border it crosses: one per device type and bucket at most.
    rows = count + len(DEVICE_TYPES) * buckets.count
    return buckets if rule_bytes / count * rows <= max_bytes else None


def _place(device: str, bucket: Column) -> Column:
    """Device type and bucket as one number. Unknown types share one that no rule has."""
    number = F.array_position(F.array(*[F.lit(name) for name in DEVICE_TYPES]), F.col(device))
    return bucket.cast("long") * (len(DEVICE_TYPES) + 1) + number


def look_up_rules(readings: DataFrame, rules: DataFrame, buckets: SeqBuckets, *, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add `rule`, the struct of the rule in force (all fields null if none), to each reading; copies of readings stay.

    A rule on a reading's own position counts as earlier. Of several rules on one position the last by `ties` counts.
    """
    fields = rules.schema["rule"].dataType.names
    rules = rules.repartition(1)  # few enough for one task, which then needs no further shuffle
    one = rules.groupBy("device", "seq").agg(F.max_by("rule", F.struct(*ties) if ties else F.lit(0)).alias("rule"))
    following = F.lead("seq").over(Window.partitionBy("device").orderBy("seq"))
    intervals = one.select(F.col("device").alias("_device"), F.col("seq").alias("_from"), following.alias("_to"), "rule")
    last = F.when(F.col("_to").isNull(), buckets.count - 1).otherwise(buckets.of("_to"))
    timeline = intervals.withColumn("_bucket", F.explode(F.sequence(buckets.of("_from"), last))).select(
        _place("_device", F.col("_bucket")).alias("_place"),
        "_from",
        "_to",
        # One column each, so that those nobody asks for are not broadcast.
        *[F.col(f"rule.{name}").alias(f"_rule_{name}") for name in fields],
    )
    in_force = (
        (_place("device", buckets.of("seq")) == F.col("_place"))
        & (F.col("seq") >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col("seq") < F.col("_to")))
    )
    found = readings.join(F.broadcast(timeline), in_force, "left")
    return found.select(*readings.columns, F.struct(*[F.col(f"_rule_{name}").alias(name) for name in fields]).alias("rule"))


def drop_copies(judged: DataFrame, *, ties: tuple[str, ...] = ()) -> DataFrame:
    """One row of each reading. Filters on device type and outcome apply before the shuffle this takes."""
    others = [name for name in judged.columns if name != "rule"]
    fields = judged.schema["rule"].dataType.names
    # Field by field, so that those nobody asks for stay out of the shuffle.
    flat = judged.select(*others, *[F.col(f"rule.{name}").alias(f"_rule_{name}") for name in fields])
    single = flat.repartition("seq").dropDuplicates(["seq", *ties, "device", "outcome"])
    return single.select(*others, F.struct(*[F.col(f"_rule_{name}").alias(name) for name in fields]).alias("rule"))
