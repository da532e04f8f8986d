"""Keyed tables kept as a base and small layers of changes.

A version of such a table is a layer that holds only the rows that changed and,
marked `gone`, the keys that left. Every sixteenth version holds the whole
table, so a reader opens at most sixteen folders however many there are. Files
are ordered by key, so that filters on the key skip most of them by their
statistics. Keys are never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tripwire.sources.store import no_rows, write_version

# Versions from one whole copy of the table to the next.
MERGE_EVERY = 16


def read_layers(spark: SparkSession, table: str, schema: StructType, keys: list[str], version: int) -> DataFrame:
    """The table as of `version`; empty for -1, the version before the first."""
    if version < 0:
        return no_rows(spark, schema)
    whole = version - version % MERGE_EVERY
    base = spark.read.schema(schema).parquet(f"{table}/v={whole}")
    if version == whole:
        return base
    stored = StructType([*schema.fields, StructField("gone", BooleanType())])
    folders = [f"{table}/v={n}" for n in range(whole + 1, version + 1)]
    layers = spark.read.schema(stored).option("basePath", table).parquet(*folders)
    others = [name for name in stored.names if name not in keys]
    changed = layers.groupBy(*keys).agg(F.max_by(F.struct(*others), "v").alias("_row"))
    present = changed.where(~F.col("_row.gone")).select(*keys, "_row.*").select(*schema.names)
    return base.join(changed.select(*keys), keys, "left_anti").select(*schema.names).unionByName(present)


def write_layer(
    changes: DataFrame, table: str, schema: StructType, keys: list[str], version: int, *, copies: bool = False
) -> str:
    """Write `changes`, one row per key with the boolean `gone`, as `version` and return its folder.

    With `copies`, rows may be there several times and are written once. This takes no shuffle of its own.
    Versions are written in turn; writing the newest one again replaces it.
    """
    if version % MERGE_EVERY == 0:
        before = read_layers(changes.sparkSession, table, schema, keys, version - 1)
        kept = before.join(changes.select(*keys), keys, "left_anti")
        changes = kept.select(*schema.names).unionByName(changes.where("NOT gone").select(*schema.names))
    else:
        changes = changes.select(*schema.names, "gone")
    ordered = changes.repartitionByRange(*keys)
    ordered = ordered.dropDuplicates(keys) if copies else ordered
    return write_version(ordered.sortWithinPartitions(*keys), table, version)
