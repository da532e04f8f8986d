"""Backward as-of join of readings to the rule in force for their device type.

The rule in force for a reading is the last rule of the same device type that
arrived before it, a rule on an equal position counting as earlier. Rules form
an upsert stream keyed by device type, so the join is a forward fill over the
tagged union of both inputs in arrival order.

Partitioning only by device type would leave five tasks however large the
cluster, so arrival positions are cut into contiguous buckets and the fill runs
per (device type, bucket). A rule that ends one bucket is carried into the
following buckets through a few synthetic rows: one per (device type, bucket),
from a table of at most five rows per bucket computed from the rules alone.
Rule fields travel as one struct so that a rule with null fields replaces the
previous rule instead of inheriting its values. Exact copies of a reading sit
next to each other in the sort and are dropped inside the same window, so the
whole join costs one shuffle of the inputs plus one of the (much smaller) rule
table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KIND_CARRY, _KIND_RULE, _KIND_READING = -1, 0, 1


@dataclass(frozen=True)
class SeqBuckets:
    """Contiguous ranges of arrival positions, numbered in order.

    Each range is (first position, first bucket, width, buckets): it is cut into
    `buckets` buckets of `width` positions. Positions below the first range fall
    into the first bucket and those above the last range into the last one.
    """

    ranges: tuple[tuple[int, int, int, int], ...]

    @property
    def count(self) -> int:
        _, first, _, buckets = self.ranges[-1]
        return first + buckets

    def of(self, seq: str = "seq") -> Column:
        """The bucket of a position: a binary search over the ranges, then one division.

        The expression stays small, as Java only compiles the code of a step that is small enough.
        """

        def search(ranges) -> str:
            if len(ranges) > 1:
                half = len(ranges) // 2
                return f"if(`{seq}` >= {ranges[half][0]}L, {search(ranges[half:])}, {search(ranges[:half])})"
            start, first, width, buckets = ranges[0]
            if buckets == 1:
                return str(first)
            position = f"`{seq}`"  # within the range, unless that is the first or the last one
            if ranges[0] == self.ranges[-1]:
                position = f"least({position}, {min(start + width * buckets, 1 << 63) - 1}L)"
            if ranges[0] == self.ranges[0]:
                position = f"greatest({position}, {start}L)"
            return f"{first} + int(({position} - ({start}L)) div {width}L)"

        return F.expr(search(self.ranges)).cast("int")


# Quantiles taken of the positions. The finer ones at both ends keep a few records with a broken clock from
# stretching a range over positions that hold nothing.
QUANTILES = sorted(
    {i / 64 for i in range(65)} | {2.0**-k for k in range(7, 14)} | {1 - 2.0**-k for k in range(7, 14)}
)
_SAMPLED_POSITIONS = 200_000
_WIDEST_RANGE = 1 << 62  # differences of positions inside a divided range stay 64-bit
_ALIKE = 1.25  # neighbouring ranges whose buckets differ by less in width are joined


def buckets_between(cuts: list[int], shares: list[float], wanted: int) -> SeqBuckets:
    """About `wanted` buckets that hold equal shares of the rows, given the positions `cuts` of the quantiles `shares`.

    Where rows arrive evenly, neighbouring ranges are joined, so that few are left to search.
    """
    ranges, start, share, bucket = [], cuts[0], 0.0, 0
    for cut, upto in zip(cuts[1:], shares[1:]):
        if cut < start:
            continue  # the same position as the quantile before
        span = cut - start + 1
        parts = min(span, max(1, round(wanted * (upto - share)))) if span < _WIDEST_RANGE else 1
        width = -(-span // parts)
        parts = -(-span // width)
        if ranges:
            start_before, bucket_before, width_before, parts_before = ranges[-1]
            joined, together = cut - start_before + 1, parts_before + parts
            if joined < _WIDEST_RANGE and max(width, width_before) < _ALIKE * min(width, width_before):
                ranges.pop()
                start, bucket, width = start_before, bucket_before, -(-joined // together)
                parts = -(-joined // width)
        ranges.append((start, bucket, width, parts))
        start, share, bucket = cut + 1, upto, bucket + parts
    return SeqBuckets(tuple(ranges))


def plan_buckets(
    readings: DataFrame, *, rows_per_bucket: int = 250_000, min_buckets: int | None = None
) -> SeqBuckets:
    """Cut arrival positions where the rows are, so that each bucket holds about `rows_per_bucket`.

    Counts the rows and takes quantiles of a sample of about 200,000 positions,
    reading only the `seq` column. Few buckets end at quantiles; many are cut
    evenly between neighbouring quantiles, so neither uneven arrival nor a few
    odd timestamps put a large share of the rows into one bucket. The bounds only
    balance the work: results never depend on them. At least `min_buckets`
    (default: the cluster's default parallelism) are aimed at, so that small
    inputs still spread out.
    """
    if min_buckets is None:
        min_buckets = readings.sparkSession.sparkContext.defaultParallelism
    positions = readings.select("seq")
    rows = positions.count()
    wanted = max(1, math.ceil(rows / rows_per_bucket), min_buckets)
    shares = [i / wanted for i in range(wanted + 1)] if wanted <= 64 else QUANTILES
    if rows > _SAMPLED_POSITIONS:
        positions = positions.sample(_SAMPLED_POSITIONS / rows, seed=0)
    cuts = positions.agg(F.percentile_approx("seq", shares, 10_000)).first()[0]
    if not cuts:
        return SeqBuckets(((0, 0, 1, 1),))

    return buckets_between(cuts, shares, wanted)


def attach_rules(
    readings: DataFrame,
    rules: DataFrame,
    buckets: SeqBuckets,
    *,
    ties: tuple[str, ...] = (),
) -> DataFrame:
    """Add `rule`, the struct of the rule in force, to each reading.

    readings: rows with `seq`, `device` and the tie-break columns; copies (rows
        equal in all of them) are reduced to one.
    rules: rows with `seq`, `device`, the tie-break columns and a struct `rule`.
    Order is (seq, rule before reading, *ties). `rule` is null when no rule of
    the reading's device type arrived before it.
    """
    order = ["seq", "kind", *ties]
    bucket = buckets.of("seq")

    tagged_readings = readings.select("*", F.lit(_KIND_READING).alias("kind"), bucket.alias("bucket"))
    # Positions outside the bounds fall into the first or last bucket, which keeps the order.
    tagged_rules = rules.select("seq", "device", *ties, "rule").select(
        "*", F.lit(_KIND_RULE).alias("kind"), bucket.alias("bucket")
    )

    # The rule in force at the end of each bucket that has rules, carried into
    # every following bucket up to and including the next one that has rules.
    last_of_bucket = tagged_rules.groupBy("device", "bucket").agg(
        F.max_by("rule", F.struct(*[F.col(c) for c in ["seq", *ties]])).alias("rule")
    )
    by_bucket = Window.partitionBy("device").orderBy("bucket")
    upto = F.coalesce(F.lead("bucket").over(by_bucket), F.lit(buckets.count - 1))
    carried = (
        last_of_bucket.select("device", "bucket", "rule", upto.alias("upto"))
        .where(F.col("bucket") < F.col("upto"))
        .select(
            "device",
            F.explode(F.sequence(F.col("bucket") + 1, F.col("upto"))).alias("bucket"),
            "rule",
            F.lit(_KIND_CARRY).alias("kind"),
            F.lit(None).cast("long").alias("seq"),
        )
    )

    union = tagged_readings.unionByName(tagged_rules, allowMissingColumns=True).unionByName(
        carried, allowMissingColumns=True
    )
    w = Window.partitionBy("device", "bucket").orderBy(
        F.col("seq").asc_nulls_first(), *[F.col(c) for c in order[1:]]
    )
    in_force = F.last("rule", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    copy_of_previous = F.lit(True)
    for c in order:
        copy_of_previous = copy_of_previous & (F.lag(c).over(w) == F.col(c))
    kept = [c for c in union.columns if c not in ("rule", "kind", "bucket")]
    return (
        union.select(*kept, "kind", in_force.alias("rule"), F.coalesce(copy_of_previous, F.lit(False)).alias("_copy"))
        .where((F.col("kind") == _KIND_READING) & ~F.col("_copy"))
        .select(*kept, "rule")
    )
