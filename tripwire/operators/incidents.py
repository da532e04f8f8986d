"""Incidents: a device's alerts from the first one until the device reads normal again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.operators.asof import SeqBuckets
from tripwire.schemas import ALERT, QUIET


def incidents(judged: DataFrame, buckets: SeqBuckets) -> DataFrame:
    """One row per incident: device, id, first_seq, last_seq, alerts and closed_seq (null while it is open).

    `judged` has the readings with their outcomes; copies of one reading count
    once. The alerts of an incident share the next quiet reading, which therefore
    names the incident. It is looked up per (device, id, arrival bucket), so a
    device that sends a large share of all readings is split. Only what touches
    the edge of a bucket, at most two groups in each, is then matched across the
    buckets of a device. Both windows run backwards in time: what comes next is
    then a running value, where a frame of the following rows is read anew for
    each row.
    """
    quiet_seq = F.when(F.col("outcome") == QUIET, F.col("seq"))
    alert_seq = F.when(F.col("outcome") == ALERT, F.col("seq"))
    counted = judged.where(F.col("outcome").isin(ALERT, QUIET)).select(
        "device", "id", "seq", buckets.of("seq").alias("bucket"), quiet_seq.alias("quiet"), alert_seq.alias("alert")
    )
    backwards = Window.partitionBy("device", "id", "bucket").orderBy(F.col("seq").desc())
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = backwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_copy = F.coalesce(F.lag("seq").over(backwards) == F.col("seq"), F.lit(False))
    groups = (
        counted.select(
            "*",
            F.last("quiet", ignorenulls=True).over(so_far).alias("closing"),
            F.min("quiet").over(whole).alias("first_quiet"),
            is_copy.alias("is_copy"),
        )
        .where("NOT is_copy")
        .groupBy("device", "id", "bucket", "closing", "first_quiet")
        .agg(F.min("alert").alias("first_seq"), F.max("alert").alias("last_seq"), F.count("alert").alias("alerts"))
        .where((F.col("alerts") > 0) | (F.col("closing") == F.col("first_quiet")))
    )
    # Groups that lie within a bucket are complete, so each gets a window of its own.
    inner = F.when(F.col("closing") != F.col("first_quiet"), F.col("closing"))
    later = (
        Window.partitionBy("device", "id", inner)
        .orderBy(F.col("bucket").desc(), F.col("closing").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        groups.withColumn("closed_seq", F.last("closing", ignorenulls=True).over(later))
        .groupBy("device", "id", "closed_seq")
        .agg(F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.sum("alerts").alias("alerts"))
        .where(F.col("alerts") > 0)
        .select("device", "id", "first_seq", "last_seq", "alerts", "closed_seq")
    )
