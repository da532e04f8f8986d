"""Cut documents into shards of equal bytes along a key: histogram sort.

All tasks count the exact bytes between candidate boundaries of the key. The
driver keeps the boundaries that are near enough to an even cut, puts new
candidates only into the ranges that hold the others, and has the bytes counted
again, until every cut is found. The documents are exchanged once, after that.

The key is the document id and, for documents with the same id, a hash of the
text, so one id may hold any share of the rows. Null ids come first, null texts
have no bytes. Rows equal in id and text cannot be told apart and stay together.
Shards are made of parts that one task sorts each; with little data some shards
may be empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.sources.store import cut_lineage

# Bytes of documents in one part, about, and candidate boundaries tried at once in a range that holds a cut.
PART_BYTES = 64 << 20
PROBES = 64


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of signed 64-bit integers as strings of 16 bytes in the same order."""
    pair = np.stack([first, second], axis=1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pair.astype(">u8")).view("S16").ravel()


def _boundaries(keys: list[int]) -> np.ndarray:
    return np.array([min(key, (1 << 128) - 1).to_bytes(16, "big") for key in keys], "S16")


def histogram(sized: DataFrame, boundaries: list[int]) -> list[tuple[int, int, int, int]]:
    """For each range between `boundaries` that has rows: its least and greatest key, bytes and rows, in order."""
    edges = _boundaries(boundaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = _keys(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            order = np.argsort(keys)
            keys, size = keys[order], batch.column(2).to_numpy()[order]
            place = np.searchsorted(edges, keys, side="right")
            starts = np.flatnonzero(np.diff(place, prepend=-1))
            stops = np.append(starts[1:], len(keys))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(place[starts]),
                    pa.array([key.ljust(16, b"\0") for key in keys[starts].tolist()], pa.binary()),
                    pa.array([key.ljust(16, b"\0") for key in keys[stops - 1].tolist()], pa.binary()),
                    pa.array(np.add.reduceat(size, starts)),
                    pa.array(stops - starts),
                ],
                names=["place", "least", "greatest", "bytes", "n"],
            )

    counted = sized.mapInArrow(run, "place long, least binary, greatest binary, bytes long, n long").groupBy("place")
    rows = counted.agg(F.min("least"), F.max("greatest"), F.sum("bytes"), F.sum("n")).orderBy("place").collect()
    return [(int.from_bytes(row[1], "big"), int.from_bytes(row[2], "big"), row[3], row[4]) for row in rows]


def find_splitters(sized: DataFrame, total: int, cuts: int, tolerance: float) -> tuple[list[int], list[int]]:
    """Keys at which to cut into `cuts` ranges of equal bytes, and the rows in each range.

    A cut may miss its place by `tolerance` of a range, or by less than one key's rows.
    """
    targets = [total * k // cuts for k in range(1, cuts)]
    probes: list[int] = []
    while True:
        ranges = histogram(sized, probes)
        found, wanted, kept, below, place = [], set(), set(), 0, 0
        for least, greatest, size, _ in ranges:
            while place < len(targets) and targets[place] < below + size:
                before, after = targets[place] - below, below + size - targets[place]
                if min(before, after) > tolerance * total / cuts and least < greatest:
                    wanted.update(least + (greatest - least) * k // PROBES + 1 for k in range(PROBES))
                found.append(least if before <= after else greatest + 1)
                kept.update((least, greatest + 1))  # a range that holds a cut must not grow again
                place += 1
            below += size
        found += [ranges[-1][1] + 1 if ranges else 0] * (len(targets) - len(found))
        if not wanted:
            rows = [0] * cuts
            for least, _, _, n in ranges:
                rows[sum(cut <= least for cut in found)] += n
            return found, rows
        probes = sorted(kept | wanted)


def shard(documents: DataFrame, shards: int, tolerance: float = 0.001, part_bytes: int = PART_BYTES) -> DataFrame:
    """`documents` with `size` (bytes of the text and one for its end), `shard` and `slot`, the place in the shard.

    Needs the columns doc_id and text; earlier columns of the new names are replaced.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_key")
    tie, size = F.xxhash64("text").alias("_tie"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")
    sized = cut_lineage(documents.select(key, tie, size))
    total = sized.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * part_bytes)))
    splitters, rows = find_splitters(sized, total, shards * per_shard, tolerance / per_shard)
    edges = _boundaries(splitters)

    @F.pandas_udf("int")
    def part(keys: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, _keys(keys.to_numpy(), ties.to_numpy()), side="right"), dtype="int32")

    first = [sum(rows[k - k % per_shard : k]) for k in range(len(rows))]  # rows of the shard in earlier parts
    parts = spark.createDataFrame([(k, k // per_shard, n) for k, n in enumerate(first)], "_part int, shard int, _first long")
    own = [name for name in documents.columns if name not in ("size", "shard", "slot")]
    dealt = documents.select(*own, key, tie, size).withColumn("_part", part("_key", "_tie"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_key", "_tie"))
    dealt = dealt.withColumn("_place", place).join(F.broadcast(parts), "_part")  # a row per part
    return dealt.select(*own, "size", "shard", (F.col("_first") + F.col("_place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes among 8 shards of equal bytes, with a checksum of the text that arrived there."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return shard(documents, shards=8).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
