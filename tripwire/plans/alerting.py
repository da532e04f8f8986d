"""Queries of the alert job over landed reading and rule tables.

Rows sharing `seq` in either table are copies of one record. Arrival order is
`seq`, a rule before a reading on a tie. Only valid readings are judged: every
field present and the device type exactly one of the enum symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.values import is_valid_reading, known_device, parse_int32, reading_json
from tripwire.operators.judge import classify, fires, reading_columns
from tripwire.operators.rules import active_rules as active_rules_of
from tripwire.operators.rules import validity_intervals
from tripwire.schemas import ALERT, INVALID, RECORD_ONLY
from tripwire.sources.tables import read_readings, read_rules


def judged(spark: SparkSession, data_dir: str, *, described: bool = False) -> DataFrame:
    """Every valid reading with its rule in force, `parsed` and `outcome`; with all fields of the rule if `described`."""
    return classify(read_readings(spark, data_dir), read_rules(spark, data_dir), described=described)


def reading_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rule in force at arrival does with each valid reading."""
    return judged(spark, data_dir).select(
        "seq", "device", "id", "parsed", F.col("rule.seq").alias("rule_seq"), "outcome"
    )


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that broke the rule in force for their type when they arrived, unchanged."""
    return judged(spark, data_dir).where(F.col("outcome") == ALERT).select(*reading_columns())


def _alerts_by_operator(spark: SparkSession, data_dir: str, operator: str) -> DataFrame:
    return (
        judged(spark, data_dir)
        .where((F.col("outcome") == ALERT) & (F.col("rule.operator") == operator))
        .select(*reading_columns())
    )


def alerts_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts fired by EQUAL rules: threshold = reading."""
    return _alerts_by_operator(spark, data_dir, "EQUAL")


def alerts_great(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts fired by GREAT rules: threshold > reading, i.e. the reading is below it."""
    return _alerts_by_operator(spark, data_dir, "GREAT")


def alerts_less(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts fired by LESS rules: threshold < reading, i.e. the reading is above it."""
    return _alerts_by_operator(spark, data_dir, "LESS")


def rule_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading paired with the rule in force (all rule columns null if none)."""
    return judged(spark, data_dir, described=True).select(
        "seq",
        "device",
        F.col("rule.seq").alias("rule_seq"),
        F.col("rule.id").alias("rule_id"),
        F.col("rule.name").alias("rule_name"),
        F.col("rule.state").alias("rule_state"),
        F.col("rule.timestamp").alias("rule_timestamp"),
        F.col("rule.value").alias("threshold"),
        F.col("rule.operator").alias("operator"),
    )


def record_without_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored in device state without an alert because the rule's operator is unknown."""
    return (
        judged(spark, data_dir)
        .where(F.col("outcome") == RECORD_ONLY)
        .select(*reading_columns(), F.col("rule.seq").alias("rule_seq"))
    )


def alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rule fired on which reading: the alert plus the rule's identity and threshold."""
    return (
        judged(spark, data_dir, described=True)
        .where(F.col("outcome") == ALERT)
        .select(
            *reading_columns(),
            F.col("rule.seq").alias("rule_seq"),
            F.col("rule.id").alias("rule_id"),
            F.col("rule.name").alias("rule_name"),
            F.col("rule.operator").alias("operator"),
            F.col("rule.value").alias("threshold"),
            "parsed",
        )
    )


def quarantine_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose value is not an int32 while a rule with a known operator is in force."""
    return (
        judged(spark, data_dir)
        .where(F.col("outcome") == INVALID)
        .select(*reading_columns(), F.col("rule.seq").alias("rule_seq"), F.lit("invalid_value").alias("reason"))
    )


def alert_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert as the compact JSON line the job records for it."""
    return judged(spark, data_dir).where(F.col("outcome") == ALERT).select("seq", reading_json().alias("json"))


def key_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with a device type and its upper-cased form, the alert job's partition key."""
    return (
        read_readings(spark, data_dir)
        .where(F.col("device").isNotNull())
        .select("seq", "device", F.upper("device").alias("type_key"))
        .dropDuplicates(["seq"])
    )


def alert_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: readings it judged, alerts, invalid values and record-only readings.

    Counts are aggregated map-side by rule before the shuffle, so a rule in
    force for a large share of readings costs no hot task; rules that judged
    nothing appear with zeros.
    """
    counts = (
        judged(spark, data_dir)
        .where(F.col("rule").isNotNull())
        .groupBy(F.col("rule.seq").alias("rule_seq"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("outcome") == ALERT, 1)).alias("alerts"),
            F.count(F.when(F.col("outcome") == INVALID, 1)).alias("invalid"),
            F.count(F.when(F.col("outcome") == RECORD_ONLY, 1)).alias("record_only"),
        )
    )
    rules = (
        read_rules(spark, data_dir)
        .where(known_device("device"))
        .select(F.col("seq").alias("rule_seq"), "device", "operator", F.col("value").alias("threshold"))
        .dropDuplicates(["rule_seq"])
    )
    zero = F.lit(0).cast("long")
    return rules.join(counts, "rule_seq", "left").select(
        "rule_seq",
        "device",
        "operator",
        "threshold",
        *[F.coalesce(c, zero).alias(c) for c in ("readings", "alerts", "invalid", "record_only")],
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule of a known device type beside the rule it replaced, with readings judged and alerts under both.

    The first rule of a type has null `prev_*` columns. Replacement comes from
    the bucketed validity intervals and the counts from `alert_counts_by_rule`,
    so beyond the as-of join only rule-sized tables are joined, on `rule_seq`.
    """
    counts = alert_counts_by_rule(spark, data_dir).select(
        "rule_seq", "device", "operator", "threshold", "readings", "alerts"
    )
    replaced = (
        validity_intervals(read_rules(spark, data_dir))
        .where(F.col("until_seq").isNotNull())
        .select(F.col("until_seq").alias("rule_seq"), F.col("rule_seq").alias("prev_rule_seq"))
    )
    previous = counts.select(
        F.col("rule_seq").alias("prev_rule_seq"),
        *[F.col(c).alias(f"prev_{c}") for c in ("operator", "threshold", "readings", "alerts")],
    )
    return counts.join(replaced, "rule_seq", "left").join(previous, "prev_rule_seq", "left").select(
        "rule_seq",
        "device",
        "operator",
        "threshold",
        "readings",
        "alerts",
        "prev_rule_seq",
        "prev_operator",
        "prev_threshold",
        "prev_readings",
        "prev_alerts",
    )


def approx_alerting_devices(spark: SparkSession, data_dir: str, *, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct devices that alerted, per device type (HyperLogLog++)."""
    return (
        judged(spark, data_dir)
        .where(F.col("outcome") == ALERT)
        .groupBy("device")
        .agg(F.approx_count_distinct("id", rsd=rsd).cast("double").alias("devices"))
    )


def alert_rate_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings and alerts per device type and hour of the reading's own timestamp.

    `hour_start` is the reading timestamp (epoch seconds) floored to the hour;
    `alert_rate` is alerts over readings. Used to size alert routing per type.
    Counting is a partial aggregate before the shuffle, so a hot type or hour
    adds one row per task to the exchange, not its readings.
    """
    hour_start = (F.floor(F.col("timestamp") / F.lit(3600)) * F.lit(3600)).cast("long")
    return (
        judged(spark, data_dir)
        .groupBy("device", hour_start.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("outcome") == ALERT, 1)).alias("alerts"),
        )
        .withColumn("alert_rate", F.col("alerts") / F.col("readings"))
    )


def noisiest_devices(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """The `top` devices with the most alerts per device type, ranked 1.. (ties: smaller id first).

    Alerts are counted per (device type, id) with a partial aggregate, and the
    rank filter lets Spark keep only the leading `top` rows of each type in
    every task before the shuffle by device type, so no task sorts all ids of
    a type however many devices it has.
    """
    counts = judged(spark, data_dir).where(F.col("outcome") == ALERT).groupBy("device", "id").agg(
        F.count(F.lit(1)).alias("alerts")
    )
    rank = F.row_number().over(Window.partitionBy("device").orderBy(F.col("alerts").desc(), F.col("id")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= F.lit(top))


def alerts_under_active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if: judge every valid reading by today's rule for its type, not the one at arrival.

    The active rule set has at most one row per device type (five), so it is
    broadcast; readings are judged in place and copies are removed after the
    filter, shuffling only the alerts.
    """
    rules = active_rules_of(read_rules(spark, data_dir)).select(
        "device", F.col("operator").alias("_op"), F.col("value").alias("_threshold")
    )
    readings = read_readings(spark, data_dir).where(is_valid_reading()).select(*reading_columns())
    parsed = parse_int32("value")
    known = F.coalesce(F.col("_op").isin("GREAT", "LESS", "EQUAL"), F.lit(False))
    return (
        readings.join(F.broadcast(rules), "device")
        .where(known & parsed.isNotNull() & fires(F.col("_op"), F.col("_threshold"), parsed))
        .select(*reading_columns())
        .dropDuplicates(["seq"])
    )


def rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    device: str = "TEMPERATURE",
    operator: str = "LESS",
    threshold: int = 30,
) -> DataFrame:
    """What-if: the readings of one device type a candidate rule would fire on, over all history."""
    parsed = parse_int32("value")
    return (
        read_readings(spark, data_dir)
        .where(is_valid_reading() & (F.col("device") == F.lit(device)))
        .where(parsed.isNotNull() & fires(F.lit(operator), F.lit(threshold), parsed))
        .select(*reading_columns())
        .dropDuplicates(["seq"])
    )


# Reference SQL (DuckDB, tables registered as views under their names) for the
# outcome of every valid reading; DuckDB's ASOF JOIN is independent of the
# bucketed window plan above.
READING_OUTCOMES_SQL = """
WITH r AS (
  SELECT DISTINCT seq, id, name, value, "timestamp", device FROM device_readings
  WHERE id IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
    AND device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
), q AS (
  SELECT DISTINCT seq, id, name, state, "timestamp", value, operator, device FROM alert_rules
  WHERE device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
), paired AS (
  SELECT r.*, q.seq AS rule_seq, q.id AS rule_id, q.name AS rule_name, q.state AS rule_state,
         q."timestamp" AS rule_timestamp, q.value AS threshold, q.operator
  FROM r ASOF LEFT JOIN q ON r.device = q.device AND r.seq >= q.seq
), p AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS parsed
  FROM paired
)
SELECT *,
  CASE WHEN rule_seq IS NULL THEN 'no_rule'
       WHEN operator IS NULL OR operator NOT IN ('GREAT', 'LESS', 'EQUAL') THEN 'record_only'
       WHEN parsed IS NULL THEN 'invalid'
       WHEN threshold IS NOT NULL AND ((operator = 'GREAT' AND threshold > parsed)
            OR (operator = 'LESS' AND threshold < parsed)
            OR (operator = 'EQUAL' AND threshold = parsed)) THEN 'alert'
       ELSE 'quiet' END AS outcome
FROM p
"""

_READING_COLS = 'seq, id, name, value, "timestamp", device'

# Reference SQL (DuckDB): alerting readings, unchanged.
ALERTS_SQL = f"SELECT {_READING_COLS} FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'alert'"

# Reference SQL (DuckDB): alerts per operator.
ALERTS_EQUAL_SQL = f"SELECT {_READING_COLS} FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'alert' AND operator = 'EQUAL'"
ALERTS_GREAT_SQL = f"SELECT {_READING_COLS} FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'alert' AND operator = 'GREAT'"
ALERTS_LESS_SQL = f"SELECT {_READING_COLS} FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'alert' AND operator = 'LESS'"

# Reference SQL (DuckDB): each valid reading with the rule in force.
RULE_IN_FORCE_SQL = f"""
SELECT seq, device, rule_seq, rule_id, rule_name, rule_state, rule_timestamp, threshold, operator
FROM ({READING_OUTCOMES_SQL})
"""

# Reference SQL (DuckDB): readings recorded without an alert.
RECORD_WITHOUT_ALERT_SQL = f"SELECT {_READING_COLS}, rule_seq FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'record_only'"

# Reference SQL (DuckDB): alert audit log.
ALERT_AUDIT_SQL = f"""
SELECT {_READING_COLS}, rule_seq, rule_id, rule_name, operator, threshold, parsed
FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'alert'
"""

# Reference SQL (DuckDB): unparsable values under a known operator.
QUARANTINE_INVALID_VALUES_SQL = f"""
SELECT {_READING_COLS}, rule_seq, 'invalid_value' AS reason FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'invalid'
"""

# Reference SQL (DuckDB): per-rule judgement counts.
ALERT_COUNTS_BY_RULE_SQL = f"""
WITH o AS ({READING_OUTCOMES_SQL}),
q AS (SELECT DISTINCT seq, device, operator, value FROM alert_rules
      WHERE device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE'))
SELECT q.seq AS rule_seq, q.device, q.operator, q.value AS threshold,
       count(o.seq) AS readings,
       count(o.seq) FILTER (WHERE o.outcome = 'alert') AS alerts,
       count(o.seq) FILTER (WHERE o.outcome = 'invalid') AS invalid,
       count(o.seq) FILTER (WHERE o.outcome = 'record_only') AS record_only
FROM q LEFT JOIN o ON o.rule_seq = q.seq
GROUP BY ALL
"""

# Reference SQL (DuckDB): upper-cased device type per record.
KEY_BY_DEVICE_TYPE_SQL = "SELECT DISTINCT seq, device, upper(device) AS type_key FROM device_readings WHERE device IS NOT NULL"

# Reference SQL (DuckDB): what-if judgement under today's rules.
ALERTS_UNDER_ACTIVE_RULES_SQL = """
WITH r AS (
  SELECT DISTINCT seq, id, name, value, "timestamp", device FROM device_readings
  WHERE id IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
    AND device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
), a AS (
  SELECT device, operator, value AS threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY seq DESC) AS rn FROM alert_rules
    WHERE device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')) WHERE rn = 1
), p AS (
  SELECT r.*, a.operator, a.threshold,
         CASE WHEN regexp_full_match(r.value, '[+-]?[0-9]+') THEN TRY_CAST(r.value AS INTEGER) END AS parsed
  FROM r JOIN a USING (device)
)
SELECT seq, id, name, value, "timestamp", device FROM p
WHERE (operator = 'GREAT' AND threshold > parsed) OR (operator = 'LESS' AND threshold < parsed)
   OR (operator = 'EQUAL' AND threshold = parsed)
"""

# Reference SQL (DuckDB): candidate rule TEMPERATURE LESS 30 over all history.
RULE_BACKTEST_SQL = """
SELECT DISTINCT seq, id, name, value, "timestamp", device FROM device_readings
WHERE id IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
  AND device = 'TEMPERATURE' AND regexp_full_match(value, '[+-]?[0-9]+')
  AND 30 < TRY_CAST(value AS INTEGER)
"""

# Reference SQL (DuckDB): every alert as its JSON line.
ALERT_JSON_LOG_SQL = f"""
SELECT seq, json_object('id', id, 'name', name, 'value', value, 'timestamp', "timestamp", 'device', device)::VARCHAR AS json
FROM ({READING_OUTCOMES_SQL}) WHERE outcome = 'alert'
"""

# Reference SQL (DuckDB): the midpoint of arrival, the smallest seq with at
# least half of the distinct reading positions at or below it.
CUT_POSITION_SQL = """
SELECT seq FROM (SELECT DISTINCT seq FROM device_readings) ORDER BY seq
LIMIT 1 OFFSET (SELECT CAST(ceil(count(DISTINCT seq) / 2) AS BIGINT) - 1 FROM device_readings)
"""

# Reference SQL (DuckDB): alerts after the midpoint, as the resumed run emits them.
INCREMENTAL_ALERT_RUN_SQL = f"SELECT * FROM ({ALERTS_SQL}) WHERE seq > ({CUT_POSITION_SQL})"

# Reference SQL (DuckDB): readings and alerts per device type and hour of the reading timestamp.
ALERT_RATE_BY_DEVICE_TYPE_SQL = f"""
SELECT device, CAST(floor("timestamp" / 3600.0) * 3600 AS BIGINT) AS hour_start,
       count(*) AS readings, count(*) FILTER (WHERE outcome = 'alert') AS alerts,
       count(*) FILTER (WHERE outcome = 'alert') / count(*) AS alert_rate
FROM ({READING_OUTCOMES_SQL}) GROUP BY ALL
"""

# Reference SQL (DuckDB): the ten devices with the most alerts per type, ties by id.
NOISIEST_DEVICES_SQL = f"""
SELECT * FROM (
  SELECT device, id, alerts, row_number() OVER (PARTITION BY device ORDER BY alerts DESC, id) AS rank
  FROM (SELECT device, id, count(*) AS alerts FROM ({ALERTS_SQL}) GROUP BY device, id)
) WHERE rank <= 10
"""

# Reference SQL (DuckDB): each rule's counts beside those of the rule it replaced.
RULE_CHANGE_IMPACT_SQL = f"""
WITH c AS ({ALERT_COUNTS_BY_RULE_SQL}),
i AS (
  SELECT seq AS prev_seq, lead(seq) OVER (PARTITION BY device ORDER BY seq) AS next_seq
  FROM (SELECT DISTINCT seq, device FROM alert_rules WHERE device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE'))
)
SELECT c.rule_seq, c.device, c.operator, c.threshold, c.readings, c.alerts,
       p.rule_seq AS prev_rule_seq, p.operator AS prev_operator, p.threshold AS prev_threshold,
       p.readings AS prev_readings, p.alerts AS prev_alerts
FROM c LEFT JOIN i ON i.next_seq = c.rule_seq LEFT JOIN c AS p ON p.rule_seq = i.prev_seq
"""
