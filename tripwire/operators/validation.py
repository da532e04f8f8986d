"""Record checks: which readings, rules or saved state rows a job must not trust.

Each check names the first failing rule in a fixed order, so a record with
several problems is reported once, with a stable reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.values import known_device, known_operator
from tripwire.schemas import READING_FIELDS, RULE_FIELDS


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, failed in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def reading_reason() -> Column:
    """null_<field> for the first missing field, then unknown_device; null when valid."""
    checks = [(f"null_{f}", F.col(f).isNull()) for f in READING_FIELDS]
    checks.append(("unknown_device", ~known_device("device")))
    return _first_failure(checks)


def rule_reason() -> Column:
    """First failing rule check; operator and device symbols must match exactly."""
    checks = [(f"null_{f}", F.col(f).isNull()) for f in RULE_FIELDS if f not in ("operator", "device")]
    checks += [
        ("null_operator", F.col("operator").isNull()),
        ("unknown_operator", ~known_operator("operator")),
        ("null_device", F.col("device").isNull()),
        ("unknown_device", ~known_device("device")),
    ]
    return _first_failure(checks)


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Readings failing a check, once per record, as stored plus `reason`.

    Failures are filtered before the copies are removed, so only the (small)
    failing share of the table is shuffled.
    """
    return (
        readings.withColumn("reason", reading_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["seq"])
    )


def invalid_rules(rules: DataFrame) -> DataFrame:
    """Rules failing a check, once per record, as stored plus `reason`."""
    return rules.withColumn("reason", rule_reason()).where(F.col("reason").isNotNull()).dropDuplicates(["seq"])


def snapshot_reason() -> Column:
    """First failing check of a saved device state row.

    bad_json: not a JSON object with exactly the keys id, name, value,
    timestamp, device, the first three strings, timestamp an integral int32
    and device a string (truncated or duplicate-key documents fail to parse).
    Then id_mismatch, device_mismatch and unknown_device.
    """
    doc = F.try_parse_json("state_json")
    keys = F.json_object_keys("state_json")
    expected = F.array_sort(F.array(*[F.lit(k) for k in READING_FIELDS]))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(doc, f"$.{path}", "variant"))

    well_formed = (
        doc.isNotNull()
        & F.coalesce(F.array_sort(keys) == expected, F.lit(False))
        & (kind("id") == "STRING")
        & (kind("name") == "STRING")
        & (kind("value") == "STRING")
        & (kind("timestamp") == "BIGINT")
        & F.try_variant_get(doc, "$.timestamp", "int").isNotNull()
        & (kind("device") == "STRING")
    )
    doc_id = F.try_variant_get(doc, "$.id", "string")
    doc_device = F.try_variant_get(doc, "$.device", "string")
    return _first_failure(
        [
            ("bad_json", ~F.coalesce(well_formed, F.lit(False))),
            ("id_mismatch", ~doc_id.eqNullSafe(F.col("id"))),
            ("device_mismatch", ~doc_device.eqNullSafe(F.col("device"))),
            ("unknown_device", ~F.coalesce(known_device("device"), F.lit(False))),
        ]
    )


def invalid_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Saved state rows that fail a check: device, id, seq, reason, once per distinct row."""
    return (
        snapshot.withColumn("reason", snapshot_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["device", "id", "state_json", "seq"])
        .select("device", "id", "seq", "reason")
    )


def checked_readings(readings: DataFrame, *, on_error: str = "quarantine") -> DataFrame:
    """Readings ready to judge: the valid ones, or an error at an invalid one.

    on_error="quarantine" drops invalid records (report them with
    `invalid_readings`); on_error="fail" raises naming an invalid record and its
    reason. The check sits inside the `seq` column the job consumes, so the
    optimizer cannot prune it away.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    reason = reading_reason()
    if on_error == "quarantine":
        return readings.where(reason.isNull())
    failure = F.raise_error(F.concat(F.lit("invalid reading record: seq="), F.col("seq").cast("string"), F.lit(" "), reason))
    return readings.select(
        F.when(reason.isNull(), F.col("seq")).otherwise(failure.cast("long")).alias("seq"),
        *[c for c in readings.columns if c != "seq"],
    )
