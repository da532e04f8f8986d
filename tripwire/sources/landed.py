"""New files of landed tables: a manifest of the files a job has read, so that its next run opens only the others.

Landed tables grow by whole files. A row that lands late lies in a new file
like any other, whatever its position, so no row count or scan of the files
read before is needed to find it. A file replaced under its old name has
another size or time and counts as new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwire.sources.store import no_rows
from tripwire.sources.tables import table_path

# `upto`: the last position read of a file that was read only in part, null for one read to its end.
_FILE = ["table", "path", "length", "modified"]
MANIFEST = StructType([StructField(name, StringType() if name in ("table", "path") else LongType()) for name in (*_FILE, "upto")])


def no_files(spark: SparkSession) -> DataFrame:
    """The manifest of a job that has read nothing."""
    return no_rows(spark, MANIFEST)


def unread_files(spark: SparkSession, data_dir: str, table: str, manifest: DataFrame) -> list[Row]:
    """Files of a landed table that the manifest lacks or lists as read in part. Only their names are read."""
    listed = spark.read.format("binaryFile").load(table_path(data_dir, table))
    listed = listed.select(
        F.lit(table).alias("table"), "path", "length", F.unix_millis("modificationTime").alias("modified")
    )
    read = manifest.withColumn("_read", F.lit(True))
    return listed.join(read, _FILE, "left").where("_read IS NULL OR upto IS NOT NULL").select(*_FILE, "upto").collect()


def read_unread(spark: SparkSession, files: list[Row], schema: StructType, upto: int | None = None) -> DataFrame:
    """The rows of `files` that were not read before, up to the position `upto` if given."""
    parts = [no_rows(spark, schema)]
    for start in {file.upto for file in files}:  # one position for each earlier run that stopped at one of its own
        rows = spark.read.schema(schema).parquet(*[file.path for file in files if file.upto == start])
        parts.append(rows if start is None else rows.where(F.col("seq") > F.lit(start)))
    rows = reduce(DataFrame.unionByName, parts[1:] or parts)
    return rows if upto is None else rows.where(F.col("seq") <= F.lit(upto))


def _later(upto: int | None, before: int | None) -> int | None:
    return upto if upto is None or before is None else max(upto, before)


def add_files(manifest: DataFrame, files: list[Row], upto: int | None = None) -> DataFrame:
    """The manifest once `files`, which include all those it lists as read in part, were read up to `upto` if given."""
    read = [(file.table, file.path, file.length, file.modified, _later(upto, file.upto)) for file in files]
    return manifest.where("upto IS NULL").unionByName(manifest.sparkSession.createDataFrame(read, MANIFEST))
