"""Shared fixtures: one local SparkSession, the test data folders and a DuckDB comparer."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tripwire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir") and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwire-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    """A DuckDB connection with every table of a data folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def _norm(value, json_cols, col):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if col in json_cols:
        try:
            return json.dumps(json.loads(value, object_pairs_hook=list), ensure_ascii=True)
        except ValueError:
            return value
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(records, columns, json_cols=()):
    return sorted(
        (tuple(_norm(r[c], json_cols, c) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def assert_same(spark_df, duck_con, sql, json_cols=()):
    """Spark result equals the SQL result as a multiset of rows, over the Spark columns."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, json_cols)
    res = duck_con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    names = [d[0] for d in res.description]
    want = rows_of([dict(zip(names, r)) for r in res.fetchall()], columns, json_cols)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
