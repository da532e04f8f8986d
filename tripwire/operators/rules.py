"""Operators on the rule changelog: last-write-wins upserts and validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.values import known_device
from tripwire.operators.asof import SeqBuckets, plan_buckets

_RULE_VALUES = ("id", "name", "state", "timestamp", "value", "operator")


def active_rules(rules: DataFrame, *, ties: tuple[str, ...] = ()) -> DataFrame:
    """The rule in force per known device type: the one that arrived last.

    A later rule replaces an earlier one whatever its id, state, timestamp,
    operator or value; rules are never deleted. At most five rows. The
    aggregate is combined map-side, so the shuffle carries a handful of rows.
    """
    order = F.struct(*[F.col(c) for c in ["seq", *ties]])
    latest = F.max_by(F.struct(*[F.col(c) for c in ["seq", *ties, *_RULE_VALUES]]), order)
    return (
        rules.where(known_device("device"))
        .groupBy("device")
        .agg(latest.alias("r"))
        .select(
            "device",
            F.col("r.seq").alias("rule_seq"),
            *[F.col(f"r.{c}").alias(c) for c in ties],
            *[F.col(f"r.{c}").alias(c) for c in _RULE_VALUES],
        )
    )


def rules_at(rules: DataFrame, seq: int) -> DataFrame:
    """The rule set as it stood at arrival position `seq` (rules with seq <= it)."""
    return active_rules(rules.where(F.col("seq") <= F.lit(seq)))


def validity_intervals(rules: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """One row per rule of a known device type with `until_seq`, the next rule's seq.

    A rule is in force for readings with rule_seq <= seq < until_seq; the last
    rule of a type has a null `until_seq`. The next rule is found within
    arrival buckets and, for the last rule of a bucket, from a small per-bucket
    table of each type's first rule, so no task holds a whole device type.
    """
    known = rules.where(known_device("device")).select("seq", "device", "id", "operator", "value")
    if buckets is None:
        buckets = plan_buckets(known, rows_per_bucket=250_000, min_buckets=1)
    tagged = known.withColumn("bucket", buckets.of("seq"))
    w = Window.partitionBy("device", "bucket").orderBy("seq")
    within = (
        tagged.withColumn("_prev", F.lag("seq").over(w))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("seq")))  # copies share a seq
        .withColumn("_next", F.lead("seq").over(w))
    )
    firsts = tagged.groupBy("device", "bucket").agg(F.min("seq").alias("_first"))
    next_first = firsts.withColumn(
        "_carry", F.lead("_first").over(Window.partitionBy("device").orderBy("bucket"))
    ).select("device", "bucket", "_carry")
    return within.join(next_first, ["device", "bucket"], "left").select(
        "device",
        F.col("seq").alias("rule_seq"),
        F.coalesce("_next", "_carry").alias("until_seq"),
        "id",
        "operator",
        "value",
    )
