"""Job output folders: run folders under the shared checkpoint folder, versioned tables.

Jobs write their tables under the folder the cluster names in
`spark.checkpoint.dir`, which must be shared storage visible to every
executor. A versioned table is a folder of `v=<n>` snapshots; a snapshot is
committed when Spark's job commit has written its `_SUCCESS` marker, so a
reader never sees a half-written merge and a failed write leaves the previous
version in force.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, or the context's checkpoint folder.

    On a cluster the setting is required. A local session (one machine, so
    every task sees the same disk) without it gets a new temporary folder,
    set as the context's checkpoint folder for later calls.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwire-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` under the shared folder."""
    return f"{shared_folder(spark)}/tripwire/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Fail unless `path` is missing or empty, so a job never writes over data it did not make."""
    fs, folder = _fs(spark, path)
    if fs.exists(folder) and (not fs.getFileStatus(folder).isDirectory() or len(fs.listStatus(folder)) > 0):
        raise FileExistsError(f"{path} already holds data; give a new output folder")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create `path` unless it exists, so a stream can watch it before anything is written there."""
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a write to `folder` was committed."""
    fs, marker = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that joins and unions with it cost nothing."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).where("false").select(*columns)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of a versioned table whose write committed, oldest first."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def read_latest(spark: SparkSession, table: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below `before`, if given) of a versioned table, or None.

    With `before`, the version just below it is looked up first, so a job that
    writes every version in turn never lists the older ones.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if before is not None:
        fs, marker = _fs(spark, f"{table}/v={before - 1}/_SUCCESS")
        if fs.exists(marker):
            return reader.parquet(f"{table}/v={before - 1}")
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    return reader.parquet(f"{table}/v={versions[-1]}") if versions else None


def write_version(df: DataFrame, table: str, version: int | None = None) -> str:
    """Write `df` as a version of a versioned table (default: the next one) and return its folder.

    The new version becomes visible only when its write commits, which makes
    replacing a table that `df` itself reads from safe. Writing an explicit
    version again rewrites it, which keeps a repeated micro-batch idempotent.
    """
    if version is None:
        versions = committed_versions(df.sparkSession, table)
        version = (versions[-1] + 1) if versions else 0
    target = f"{table}/v={version}"
    df.write.mode("overwrite").parquet(target)
    return target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint in the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan, so it
    is computed once; unlike a local checkpoint it survives losing executors.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_folder(df.sparkSession)}/tripwire/checkpoints")
    return df.checkpoint(eager=True)
