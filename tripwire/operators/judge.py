"""Judge each reading against the rule in force and name the outcome.

Outcomes, in the order they are decided:

- ``no_rule``: no rule of the reading's device type had arrived; the reading
  is dropped unparsed.
- ``record_only``: the rule's operator is not one of GREAT, LESS, EQUAL (null
  included); the reading is stored in device state without an alert and its
  value is never parsed.
- ``invalid``: the value is not a strict int32 text under a known operator.
- ``alert``: the threshold (the rule's value, left operand) satisfies the
  operator against the reading: GREAT threshold > reading, LESS threshold <
  reading, EQUAL threshold = reading. A null threshold never fires.
- ``quiet``: otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.values import is_valid_reading, known_device, known_operator, parse_int32
from tripwire.operators.asof import SeqBuckets, attach_rules, plan_buckets
from tripwire.operators.lookup import BROADCAST_BYTES, drop_copies, look_up_rules, plan_timeline
from tripwire.operators.rules import validity_intervals
from tripwire.schemas import ALERT, INVALID, NO_RULE, OPERATORS, QUIET, READING_FIELDS, RECORD_ONLY
from tripwire.sources.store import cut_lineage


def rule_struct(*extra: str, described: bool = True) -> Column:
    """The rule fields carried by the as-of join, as one struct: those that judge and, if `described`, the others."""
    names = ["seq", "id", "name", "state", "timestamp", "value", "operator"] if described else ["seq", "value", "operator"]
    return F.struct(*[F.col(n) for n in (*names, *extra)])


def fires(operator: Column, threshold: Column, reading: Column) -> Column:
    """True when the rule fires; the threshold is the left operand and GREAT/LESS are strict."""
    return threshold.isNotNull() & (
        ((operator == "GREAT") & (threshold > reading))
        | ((operator == "LESS") & (threshold < reading))
        | ((operator == "EQUAL") & (threshold == reading))
    )


def judge(paired: DataFrame, *, on_error: str = "quarantine") -> DataFrame:
    """Add `parsed` and `outcome` to readings carrying the struct `rule`.

    on_error="fail" raises on the first invalid value under a known operator
    (a strict job stops on bad input); "quarantine" labels it `invalid`.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    op = F.col("rule.operator")
    threshold = F.col("rule.value")
    parsed = F.col("parsed")
    invalid = F.lit(INVALID)
    if on_error == "fail":
        invalid = F.raise_error(F.concat(F.lit("reading value is not an int32: seq="), F.col("seq").cast("string")))
    outcome = (
        F.when(F.col("rule.seq").isNull(), F.lit(NO_RULE))
        .when(~F.coalesce(known_operator(op), F.lit(False)), F.lit(RECORD_ONLY))
        .when(parsed.isNull(), invalid)
        .when(fires(op, threshold, parsed), F.lit(ALERT))
        .otherwise(F.lit(QUIET))
    )
    if "parsed" not in paired.columns:
        paired = paired.withColumn("parsed", parse_int32("value"))
    return paired.select("*", outcome.alias("outcome"))


def prepare_rules(rules: DataFrame, *, ties: tuple[str, ...] = (), described: bool = True) -> DataFrame:
    """Rules of known device types shaped for the as-of join: seq, device, ties, rule.

    A rule carried over from an earlier run may sort by a position of its own
    (`seq`) while keeping its identity in `rule_seq`.
    """
    struct = rule_struct(*ties, described=described)
    if "rule_seq" in rules.columns:
        struct = struct.withField("seq", F.coalesce(F.col("rule_seq"), F.col("seq")))
    return rules.where(known_device("device")).select("seq", "device", *ties, struct.alias("rule"))


def classify(
    readings: DataFrame,
    rules: DataFrame,
    *,
    ties: tuple[str, ...] = (),
    buckets: SeqBuckets | None = None,
    positions: DataFrame | None = None,
    on_error: str = "quarantine",
    broadcast_bytes: int = BROADCAST_BYTES,
    keep_copies: bool = False,
    described: bool = False,
) -> DataFrame:
    """Valid readings, once each, with the rule in force, `parsed` and `outcome`. Without a rule, all fields of `rule` are null.

    Rules that take up to `broadcast_bytes` are looked up where the readings are. For more of them, or if `buckets`
    are given, both sides are shuffled by position; the buckets are planned from `positions` (default: the readings).

    `rule` holds the rule's position, value and operator; with `described` also its id, name, state and timestamp.
    With `keep_copies`, copies of a reading may stay, for callers that count them once anyway; this saves a shuffle.

    Invalid readings (a missing field or an unknown device symbol) are left out;
    they are reported by validation, not judged. Unknown rule devices can never
    match a valid reading, so those rules are dropped before the shuffle.
    """
    # Parsed before the join, so that queries without the text shuffle an int.
    valid = readings.where(is_valid_reading()).select(
        "seq", *ties, *READING_FIELDS, parse_int32("value").alias("parsed")
    )
    known_rules = prepare_rules(rules, ties=ties, described=described)
    if buckets is None:
        timeline = plan_timeline(known_rules, broadcast_bytes)
        if timeline is not None:
            judged = judge(look_up_rules(valid, known_rules, timeline, ties=ties), on_error=on_error)
            return judged if keep_copies else drop_copies(judged, ties=ties)
        buckets = plan_buckets(readings if positions is None else positions)  # unfiltered, so that only positions are read
    return judge(attach_rules(valid, known_rules, buckets, ties=ties), on_error=on_error)


def classify_each_operator(readings: DataFrame, rules: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Valid readings with each rule in force for them, `parsed` and `outcome`, where a rule replaces only its own operator.

    A device type has up to three rules in force: the last GREAT, LESS and EQUAL one. Rules of other operators play no
    part. One row per reading and rule whose outcome is `alert` or `invalid`. Few enough rules are looked up where the
    readings are, one operator after the other in the same pass, so that only these rows are shuffled, to drop copies.
    """
    found = readings.where(is_valid_reading()).select("seq", *READING_FIELDS, parse_int32("value").alias("parsed"))
    for operator in OPERATORS:
        own = prepare_rules(rules.where(F.col("operator") == operator), described=False)
        timeline = plan_timeline(own, broadcast_bytes)
        if timeline is None:
            found = attach_rules(found, own, plan_buckets(readings))
        else:
            found = look_up_rules(found, own, timeline)
        found = found.withColumnRenamed("rule", f"_{operator}")
    in_force = F.explode(F.array(*[F.col(f"_{operator}") for operator in OPERATORS])).alias("rule")
    judged = judge(found.select("seq", *READING_FIELDS, "parsed", in_force).where("rule.seq IS NOT NULL"))
    judged = judged.where(F.col("outcome").isin(ALERT, INVALID)).select(
        *reading_columns(),
        F.col("rule.seq").alias("rule_seq"),
        F.col("rule.operator").alias("operator"),
        F.col("rule.value").alias("threshold"),
        "outcome",
    )
    return judged.dropDuplicates(["seq", "operator"])


def governed(readings: DataFrame, rules: DataFrame, chosen: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The readings for which one of the `chosen` rules is the rule in force among `rules`.

    Only the stretches of positions that the chosen rules govern are looked up, and the scan of the readings is
    bounded by the first and last of these positions.
    """
    picked = chosen.select("device", F.col("seq").alias("rule_seq")).distinct()
    stretches = cut_lineage(validity_intervals(rules).join(picked, ["device", "rule_seq"], "left_semi"))
    first, last, endless = stretches.agg(
        F.min("rule_seq"), F.max("until_seq"), F.bool_or(F.col("until_seq").isNull())
    ).first()
    if first is None:
        return readings.where("false")
    readings = readings.where(F.col("seq") >= F.lit(first))
    if not endless:
        readings = readings.where(F.col("seq") < F.lit(last))
    starts = stretches.select("device", F.col("rule_seq").alias("seq"), F.lit(True).alias("chosen"))
    ends = stretches.select("device", F.col("until_seq").alias("seq"), F.lit(False).alias("chosen"))
    edges = starts.unionByName(ends.where("seq IS NOT NULL")).groupBy("device", "seq").agg(F.max("chosen").alias("chosen"))
    # Shaped like rules, so that they are planned and looked up as rules are.
    edges = edges.select("device", "seq", F.struct("chosen").alias("rule"))
    timeline = plan_timeline(edges, broadcast_bytes)
    if timeline is None:
        found = attach_rules(readings, edges, plan_buckets(readings))
    else:
        found = look_up_rules(readings, edges, timeline)
    return found.where("rule.chosen").select(*readings.columns)


def reading_columns(*extra: str) -> list[str]:
    """The reading as it arrived, with its position."""
    return ["seq", *READING_FIELDS, *extra]
