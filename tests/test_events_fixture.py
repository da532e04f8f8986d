"""An independent input: readings and rules derived from the shared `events` table.

Every 23rd event becomes a rule; values are divided by ten so EQUAL fires
often. The published counts of this derivation check the as-of join on data
built by a different rule than the project's own tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripwire.operators.judge import classify
from tripwire.operators.state import device_state, recorded

TYPES = {"click": "PIR", "view": "CAMERA", "error": "SIREN", "signup": "LIGHT", "purchase": "TEMPERATURE"}
EXPECTED = {"sf0.001": (258, 71), "sf0.01": (3204, 738)}


def derive(spark, folder):
    events = spark.read.parquet(f"{data_root()}/{folder}/events.parquet")
    device = F.create_map(*[x for kv in TYPES.items() for x in map(F.lit, kv)])[F.col("event_type")]
    base = events.select(
        F.col("event_id").alias("seq"),
        "user_id",
        F.expr("CAST(floor(value) DIV 10 AS INT)").alias("level"),
        F.expr("CAST(timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts) AS INT)").alias("timestamp"),
        device.alias("device"),
    )
    readings = base.where(F.col("seq") % 23 != 22).select(
        "seq",
        F.concat(F.lit("d"), F.col("user_id").cast("string")).alias("id"),
        F.concat(F.lit("device"), F.col("user_id").cast("string")).alias("name"),
        F.col("level").cast("string").alias("value"),
        "timestamp",
        "device",
    )
    rules = base.where(F.col("seq") % 23 == 22).select(
        "seq",
        F.concat(F.lit("r"), F.col("seq").cast("string")).alias("id"),
        F.concat(F.lit("rule"), F.col("seq").cast("string")).alias("name"),
        (F.col("seq") % 2).cast("int").alias("state"),
        "timestamp",
        F.col("level").alias("value"),
        F.get(F.array(F.lit("GREAT"), F.lit("LESS"), F.lit("EQUAL")), (F.col("seq") % 3).cast("int")).alias("operator"),
        "device",
    )
    return readings, rules


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_event_derived_counts(spark, folder):
    readings, rules = derive(spark, folder)
    judged = classify(readings, rules)
    alerts, state_rows = EXPECTED[folder]
    assert judged.where(F.col("outcome") == "alert").count() == alerts
    assert device_state(recorded(judged)).count() == state_rows
