"""The command line runs a named query and the replay job into folders."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import data_root
from tripwire.__main__ import main
from tripwire.plans import alerting, state


def test_query_and_replay_from_the_command_line(spark):
    data_dir = f"{data_root()}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = tempfile.mkdtemp(prefix="tripwire-cli-")
    try:
        main(["--conf", "spark.sql.shuffle.partitions=8", "query", "alerting.alerts", "--data", data_dir, "--out", f"{out}/alerts"])
        main(["--conf", "spark.sql.shuffle.partitions=8", "replay", "--data", data_dir, "--out", f"{out}/replay"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = alerting.alerts(spark, data_dir)
    assert spark.read.parquet(f"{out}/alerts").exceptAll(expected).count() == 0
    assert spark.read.parquet(f"{out}/alerts").count() == expected.count()
    assert spark.read.parquet(f"{out}/replay/device_state").count() == state.device_state(spark, data_dir).count()


def test_query_never_writes_over_an_existing_folder(spark):
    data_dir = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="tripwire-cli-")
    with open(f"{out}/keep.txt", "w") as f:
        f.write("not made by the job\n")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        with pytest.raises(Exception, match="already exists"):
            main(["--conf", "spark.sql.shuffle.partitions=8", "query", "alerting.alerts", "--data", data_dir, "--out", out])
        with pytest.raises(FileExistsError):
            main(["--conf", "spark.sql.shuffle.partitions=8", "replay", "--data", data_dir, "--out", out])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with open(f"{out}/keep.txt") as f:
        assert f.read() == "not made by the job\n"
