"""Batch alert jobs: a full replay, and resumable increments that carry rules and state.

A job reads the landed tables with explicit schemas, judges every valid
reading once, and writes its outputs under one folder:

- `alerts/`: the alerting readings, unchanged, with seq;
- `device_state/`: each device's last recorded reading; resumable jobs write only the devices that changed;
- `rules/`: a versioned table of the rules in force (at most five rows);
- `quarantine/`: invalid records and unparsable values, each with a reason;
- `progress/`: a versioned table of the last arrival position processed;
- `landed/`: a versioned manifest of the input files read, so that the next run reads only new ones;
- `positions/`: the positions of the readings each increment processed.

The judged rows that matter downstream (alert, record_only, invalid) are
written once and every output is derived from that written table, so the
as-of join runs once per increment and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwire.operators import rules as rule_ops
from tripwire.operators import state as state_ops
from tripwire.operators.judge import classify, classify_each_operator, governed, reading_columns
from tripwire.operators.positions import median_position
from tripwire.operators.validation import checked_readings, invalid_readings
from tripwire.schemas import ALERT, INVALID, READING_SCHEMA, RECORD_ONLY, RECORDED_OUTCOMES, RULE_SCHEMA, SNAPSHOT_SCHEMA
from tripwire.sources.landed import MANIFEST, add_files, no_files, read_unread, unread_files
from tripwire.sources.layers import read_layers, write_layer
from tripwire.sources.store import committed_versions, is_written, read_latest, require_new_folder, run_folder, write_version
from tripwire.sources.tables import READINGS_TABLE, RULES_TABLE, read_readings, read_rules

# The last position processed, and the run that got there.
_PROGRESS_SCHEMA = StructType([StructField(c, LongType()) for c in ("upto", "run_id")])
# Readings that alerted or were recorded, as they arrived.
_LOG_SCHEMA = StructType([*READING_SCHEMA.fields, StructField("outcome", StringType())])
# The same with the outcome that was saved before, if any.
_COMPARED_SCHEMA = StructType([*_LOG_SCHEMA.fields, StructField("before", StringType())])
_DEVICE = ["device", "id"]
_ACTIVE_RULES_SCHEMA = StructType(
    [StructField("device", RULE_SCHEMA["device"].dataType), StructField("rule_seq", LongType())]
    + [RULE_SCHEMA[c] for c in ("id", "name", "state", "timestamp", "value", "operator")]
)


def _quarantine(readings: DataFrame, judged_log: DataFrame) -> DataFrame:
    bad_records = invalid_readings(readings)
    bad_values = judged_log.where(F.col("outcome") == INVALID).select(
        *reading_columns(), F.col("rule_seq"), F.lit("invalid_value").alias("reason")
    )
    return bad_records.unionByName(bad_values, allowMissingColumns=True)


def _judged_log(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("outcome").isin(ALERT, RECORD_ONLY, INVALID)).select(
        *reading_columns(), F.col("rule.seq").alias("rule_seq"), "outcome"
    )


def replay(
    spark: SparkSession, readings: DataFrame, rules: DataFrame, out: str, *, on_error: str = "quarantine"
) -> DataFrame:
    """Judge all readings and write alerts, device state and quarantine under `out`.

    `out` must be missing or empty: the job refuses to write over existing data.

    on_error="fail" stops the job at the first invalid record or unparsable
    value instead of quarantining it.
    """
    require_new_folder(spark, out)
    judged = classify(checked_readings(readings, on_error=on_error), rules, on_error=on_error)
    _judged_log(judged).write.mode("overwrite").parquet(f"{out}/judged")
    log = spark.read.parquet(f"{out}/judged")
    log.where(F.col("outcome") == ALERT).select(*reading_columns()).write.mode("overwrite").parquet(f"{out}/alerts")
    state_ops.device_state(log.where(F.col("outcome").isin(ALERT, RECORD_ONLY))).write.mode("overwrite").parquet(
        f"{out}/device_state"
    )
    _quarantine(readings, log).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/alerts")


def replay_alert_job(
    spark: SparkSession, data_dir: str, out: str | None = None, *, on_error: str = "quarantine"
) -> DataFrame:
    """Batch replay over the landed tables; returns the alerts table as written."""
    if out is None:
        out = run_folder(spark, "replay_alert_job")
    return replay(spark, read_readings(spark, data_dir), read_rules(spark, data_dir), out, on_error=on_error)


def multi_rule_alert_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The alert job with a low, a high and an equal limit per device type, each replaced only by its own kind.

    Returns one row per reading and rule that fired. Under `out`, which must be missing or empty, it writes these as
    `alerts/`, each device's last alerting reading as `device_state/`, and the invalid records and the readings whose
    value cannot be judged as `quarantine/`.
    """
    out = run_folder(spark, "multi_rule_alert_job") if out is None else out
    require_new_folder(spark, out)
    readings = read_readings(spark, data_dir)
    classify_each_operator(readings, read_rules(spark, data_dir)).write.parquet(f"{out}/judged")
    log = spark.read.parquet(f"{out}/judged")
    log.where(F.col("outcome") == ALERT).drop("outcome").write.parquet(f"{out}/alerts")
    alerts = spark.read.parquet(f"{out}/alerts")
    state_ops.device_state(alerts).write.parquet(f"{out}/device_state")
    _quarantine(readings, log.dropDuplicates(["seq"])).write.parquet(f"{out}/quarantine")
    return alerts


def saved_device_state(spark: SparkSession, store: str, device: str, device_id: str | None = None) -> DataFrame:
    """The entries of one device type, or of one device, in the device state that the latest committed run saved.

    Empty before the first run.
    """
    committed = max(committed_versions(spark, f"{store}/progress"), default=-1)
    saved = read_layers(spark, f"{store}/device_state", SNAPSHOT_SCHEMA, _DEVICE, committed)
    saved = saved.where(F.col("device") == device)
    return saved if device_id is None else saved.where(F.col("id") == device_id)


def saved_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that stand after the latest committed run of `bring_up_to_date`."""
    committed = max(committed_versions(spark, f"{store}/progress"), default=-1)
    log = read_layers(spark, f"{store}/log", _LOG_SCHEMA, ["seq"], committed)
    return log.where(F.col("outcome") == ALERT).select(*reading_columns())


def _saved_rules_as_changelog(saved: DataFrame | None, spark: SparkSession) -> DataFrame:
    if saved is None:
        return spark.createDataFrame([], RULE_SCHEMA)
    return saved.select(F.col("rule_seq").alias("seq"), "id", "name", "state", "timestamp", "value", "operator", "device")


def run_increment(spark: SparkSession, data_dir: str, store: str, run_id: int, upto: int | None = None) -> DataFrame:
    """Process the records not processed before (up to `upto`) and save the new state.

    Reads only the files of the landed tables that earlier increments have not
    read to their end, loads the rules in force and the device state the
    previous increment saved, judges only the new records, appends this
    increment's alerts under `alerts/run=<run_id>` (rewritten, not duplicated,
    if the increment stopped and is run again), and writes the changes of device
    state and new versions of rules, manifest and progress. A run that was
    committed changes nothing when it is repeated. The progress version is
    written last and commits the others, which bear its number: an increment
    that stopped before it starts from the versions of the last committed one
    and rewrites its own.

    New files may hold readings from before the last saved position. Those that
    were processed already, as when files were rewritten, are known by their
    positions and left out; the others are judged by the rule of their time. A
    late rule applies to the readings processed from then on.
    Returns this increment's alerts.
    """
    versions = committed_versions(spark, f"{store}/progress")
    version = max(versions, default=-1) + 1
    if versions and is_written(spark, f"{store}/alerts/run={run_id}"):  # begun before; was it committed?
        runs = spark.read.schema(_PROGRESS_SCHEMA).parquet(*[f"{store}/progress/v={v}" for v in versions])
        if not runs.where(F.col("run_id") == run_id).isEmpty():
            return spark.read.parquet(f"{store}/alerts/run={run_id}")
    progress = read_latest(spark, f"{store}/progress", _PROGRESS_SCHEMA)
    after = None if progress is None else progress.first()["upto"]
    saved_rules = read_latest(spark, f"{store}/rules", _ACTIVE_RULES_SCHEMA, before=version)
    saved_state = read_layers(spark, f"{store}/device_state", SNAPSHOT_SCHEMA, _DEVICE, version - 1)
    manifest = no_files(spark) if version == 0 else read_latest(spark, f"{store}/landed", MANIFEST, before=version)
    reading_files = unread_files(spark, data_dir, READINGS_TABLE, manifest)
    rule_files = unread_files(spark, data_dir, RULES_TABLE, manifest)
    new_readings = read_unread(spark, reading_files, READING_SCHEMA, upto)
    new_rules = read_unread(spark, rule_files, RULE_SCHEMA, upto)

    first, reached = new_readings.agg(F.min("seq"), F.max("seq")).first()
    if after is not None and first is not None and first <= after:
        late = new_readings.where(F.col("seq") <= F.lit(after))
        processed = spark.read.parquet(*[f"{store}/positions/v={v}" for v in range(version)])
        processed = processed.where(F.col("seq").between(first, after)).join(late.select("seq"), "seq", "left_semi")
        new_readings = new_readings.where(F.col("seq") > F.lit(after)).unionByName(late.join(processed, "seq", "left_anti"))
        new_rules = read_rules(spark, data_dir)  # the rules of their time
        if upto is not None:
            new_rules = new_rules.where(F.col("seq") <= F.lit(max(upto, after)))
    changelog = new_rules.unionByName(_saved_rules_as_changelog(saved_rules, spark))
    run = f"{store}/runs/run={run_id}"
    _judged_log(classify(new_readings, changelog)).write.mode("overwrite").parquet(f"{run}/judged")
    log = spark.read.parquet(f"{run}/judged")
    log.where(F.col("outcome") == ALERT).select(*reading_columns()).write.mode("overwrite").parquet(
        f"{store}/alerts/run={run_id}"
    )
    _quarantine(new_readings, log).write.mode("overwrite").parquet(f"{run}/quarantine")

    changed = state_ops.newer_entries(saved_state, state_ops.device_state(state_ops.recorded(log)))
    _save_state(changed.withColumn("gone", F.lit(False)), store, version)
    write_version(rule_ops.active_rules(changelog), f"{store}/rules", version)
    write_version(new_readings.select("seq"), f"{store}/positions", version)
    write_version(add_files(manifest, [*reading_files, *rule_files], upto), f"{store}/landed", version)
    last = max([v for v in (after, reached, upto) if v is not None], default=None)
    write_version(spark.createDataFrame([(last, run_id)], _PROGRESS_SCHEMA), f"{store}/progress", version)
    return spark.read.parquet(f"{store}/alerts/run={run_id}")


def _save_state(changes: DataFrame, store: str, version: int) -> None:
    write_layer(changes, f"{store}/device_state", SNAPSHOT_SCHEMA, _DEVICE, version)


def bring_up_to_date(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Make the outputs saved in `store` those of all landed records, whenever each of them landed.

    Returns the readings whose standing changed since the last run, as they
    arrived, with `change`: `added` to the alerts or `withdrawn` from them. On a
    new store that is every alert; run again on the same records it is none.

    Only readings in new files are judged, and those saved ones that a rule in a
    new file governs, from its own position to the next rule of its type. The
    log of recorded readings and the device state take up just what changed.
    Where a reading leaves the log, its device falls back to the last one still
    there. Rules in force, manifest, changes and progress are versioned tables.
    The progress is written last and commits the others, which bear the same
    number: a run that stopped earlier is repeated as if it had not begun.
    The store is not shared with `run_increment`, which never corrects alerts.
    """
    version = max(committed_versions(spark, f"{store}/progress"), default=-1) + 1
    manifest = no_files(spark) if version == 0 else read_latest(spark, f"{store}/landed", MANIFEST, before=version)
    reading_files = unread_files(spark, data_dir, READINGS_TABLE, manifest)
    rule_files = unread_files(spark, data_dir, RULES_TABLE, manifest)
    rules, affected = read_rules(spark, data_dir), read_unread(spark, reading_files, READING_SCHEMA)
    if version and rule_files:
        new_rules = read_unread(spark, rule_files, RULE_SCHEMA)
        affected = affected.unionByName(governed(read_readings(spark, data_dir), rules, new_rules))

    stays = F.col("outcome").isin(*RECORDED_OUTCOMES)
    # The first run keeps copies until the log is put in order, so its readings are shuffled once.
    judged = classify(affected, rules, keep_copies=version == 0).select(*reading_columns(), "outcome")
    judged = judged if version else judged.where(stays)  # at first there is nothing that a quiet reading could undo
    saved_log = read_layers(spark, f"{store}/log", _LOG_SCHEMA, ["seq"], version - 1)
    compared = judged.join(saved_log.select("seq", F.col("outcome").alias("before")), "seq", "left")
    compared = spark.read.schema(_COMPARED_SCHEMA).parquet(write_version(compared, f"{store}/judged", version))

    entries = compared.where(stays | F.col("before").isNotNull()).withColumn("gone", ~stays)
    write_layer(entries, f"{store}/log", _LOG_SCHEMA, ["seq"], version, copies=version == 0)
    log = read_layers(spark, f"{store}/log", _LOG_SCHEMA, ["seq"], version)
    if version == 0:
        compared = log.withColumn("before", F.lit(None).cast("string"))  # the same readings, without copies

    alerting, alerted = F.col("outcome") == ALERT, F.coalesce(F.col("before") == ALERT, F.lit(False))
    change = F.when(alerting & ~alerted, "added").when(~alerting & alerted, "withdrawn")
    changes = compared.select(*reading_columns(), change.alias("change")).where("change IS NOT NULL")
    changes = write_version(changes, f"{store}/changes", version)

    undone = compared.where(~stays & F.col("before").isNotNull()).select(*_DEVICE).distinct()
    # Aggregated before it is joined, so that one row per device is shuffled and not the whole log.
    fallen_back = state_ops.device_state(log).join(undone, _DEVICE, "left_semi")
    latest = state_ops.device_state(compared.where(stays)).join(undone, _DEVICE, "left_anti").unionByName(fallen_back)
    saved_state = read_layers(spark, f"{store}/device_state", SNAPSHOT_SCHEMA, _DEVICE, version - 1)
    changed = state_ops.newer_entries(saved_state.join(undone, _DEVICE, "left_anti"), latest)
    emptied = undone.join(latest.select(*_DEVICE), _DEVICE, "left_anti").withColumn("gone", F.lit(True))
    _save_state(changed.withColumn("gone", F.lit(False)).unionByName(emptied, allowMissingColumns=True), store, version)

    write_version(rule_ops.active_rules(rules), f"{store}/rules", version)
    write_version(add_files(manifest, [*reading_files, *rule_files]), f"{store}/landed", version)
    write_version(spark.createDataFrame([(None, version)], _PROGRESS_SCHEMA), f"{store}/progress", version)
    return spark.read.parquet(changes)


def incremental_alert_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Resume the alert job after a stop at the midpoint of arrival.

    A first increment processes everything up to the cut and saves rules in
    force and device state; the second loads them, reads only records after
    the cut, appends its alerts and saves the updated rules and state.
    Returns the second increment's alerts.
    """
    if store is None:
        store = run_folder(spark, "incremental_alert_run")
    cut = median_position(read_readings(spark, data_dir), "seq")
    run_increment(spark, data_dir, store, 0, upto=cut)
    return run_increment(spark, data_dir, store, 1)


# Reference SQL (DuckDB): one ASOF JOIN per operator, each with the rules of that operator only.
MULTI_RULE_ALERT_JOB_SQL = """
WITH r AS (
  SELECT DISTINCT seq, id, name, value, "timestamp", device,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS parsed
  FROM device_readings WHERE id IS NOT NULL AND name IS NOT NULL AND "timestamp" IS NOT NULL
    AND device IN ('PIR', 'CAMERA', 'SIREN', 'LIGHT', 'TEMPERATURE')
), q AS (SELECT DISTINCT seq AS rule_seq, device, operator, value AS threshold FROM alert_rules),
kinds AS (SELECT r.*, operator FROM r, (VALUES ('GREAT'), ('LESS'), ('EQUAL')) AS o(operator))
SELECT k.seq, id, name, value, "timestamp", k.device, rule_seq, k.operator, threshold
FROM kinds AS k ASOF JOIN q ON k.device = q.device AND k.operator = q.operator AND k.seq >= q.rule_seq
WHERE (k.operator = 'GREAT' AND threshold > parsed) OR (k.operator = 'LESS' AND threshold < parsed)
   OR (k.operator = 'EQUAL' AND threshold = parsed)
"""
