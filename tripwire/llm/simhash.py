"""Near-duplicate documents by SimHash fingerprints at a small Hamming distance.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles. Distinct fingerprints are compared, not documents, so
exact copies cost nothing.

Candidates come from the pigeonring principle. Cut the 64 bits into a ring of
16 segments: if two fingerprints differ in at most `max_bits` bits, then from
some segment on every chain of k consecutive segments differs in at most
k * max_bits / 16 bits. Such a chain begins with segments that are equal, which
makes a join key; the longer chains are checked before the full distance.

A key shared by more fingerprints than a task should compare pairwise is
refined by the next links of the chain: they hold few differences, so leaving
out each possible set of differing bits gives longer keys whose groups have a
fixed greatest size. Nothing is capped or dropped.

Null texts and texts without words have fingerprint zero and are linked like
any other. Groups are made of fingerprints, so ids may be null or shared by
documents that have nothing in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices, with_columns
from tripwire.llm.components import connected_components
from tripwire.sources.store import cut_lineage

BITS, SEGMENT = 64, 4
SEGMENTS = BITS // SEGMENT
# Fingerprints that share a key and are compared pairwise at most; larger groups get longer keys.
PAIRWISE = 64


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """SimHash of one text: ASCII letters lower-cased, words between ASCII white space, shingles with repeats."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = [0, *ends[:-words].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())], "<u8")
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of `hashes`."""
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # 255 rows at a time fit a byte, which adds up faster
        counts += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` with `fingerprint`, a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                found = np.array([fingerprint(value, words) for value in texts.cast(pa.binary()).to_pylist()], np.uint64)
                yield with_columns(rows, keep, fingerprint=pa.array(found.view(np.int64)))

    schema = T.StructType([*(documents.schema[name] for name in keep), T.StructField("fingerprint", T.LongType())])
    return documents.select(*keep, text).mapInArrow(run, schema)


def _rotated(value: Column, bits: Column) -> Column:
    left = F.call_function("shiftleft", value, bits)
    return F.when(bits == 0, value).otherwise(left.bitwiseOR(F.call_function("shiftrightunsigned", value, BITS - bits)))


def _forest(values: list[int], ids: list[int], start: int, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what chains of small distances connect within one group; at most one less than its size."""
    turn = start * SEGMENT
    ring = [((value << turn) | ((value & (1 << BITS) - 1) >> BITS - turn)) & (1 << BITS) - 1 for value in values]
    root = list(range(len(ring)))

    def top(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    # The longest chain for each number of differing bits: a shorter one cannot hold more of them.
    chains = {k * max_bits // SEGMENTS: BITS - k * SEGMENT for k in range(1, SEGMENTS)}.items()
    for a, b in combinations(range(len(ring)), 2):
        differing = ring[a] ^ ring[b]
        if any((differing >> shift).bit_count() > budget for budget, shift in chains):
            continue  # too far apart, or another start of the ring finds this pair
        if differing.bit_count() > max_bits:
            continue
        if (x := top(a)) != (y := top(b)):
            root[max(x, y)] = min(x, y)
            yield ids[a], ids[b]


def near_links(distinct: DataFrame, max_bits: int, pairwise: int = PAIRWISE) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints that connect all those within `max_bits` of each other.

    `distinct` has `id` and `fingerprint`, each fingerprint once.
    """
    equal = (SEGMENTS - 1) // max_bits  # so many first links of a chain hold no difference
    one_more = min((2 * SEGMENTS - 1) // max_bits, SEGMENTS)  # and so many at most one
    turned = distinct.select("id", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start"))
    ring = _rotated(F.col("fingerprint"), F.col("start") * SEGMENT)
    keyed = turned.withColumn("ring", ring).withColumn("key", F.expr(f"shiftrightunsigned(ring, {BITS - equal * SEGMENT})"))
    keyed = cut_lineage(keyed)
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = keyed.join(sizes, ["start", "key"])
    member = F.struct("id", "fingerprint")
    small = shared.filter(F.col("size") <= pairwise).groupBy("start", "key").agg(F.collect_list(member).alias("members"))
    # One bit of the next links may differ: leave out each in turn, and the rest of the ring, which is short.
    masks = [~(1 << bit) & -(1 << BITS - one_more * SEGMENT) for bit in range(BITS - one_more * SEGMENT, BITS - equal * SEGMENT)]
    mask = F.explode(F.array(*[F.lit(value) for value in masks])).alias("mask")
    large = (
        shared.filter(F.col("size") > pairwise)
        .select("start", "ring", "id", "fingerprint", mask)
        .groupBy("start", "mask", F.col("ring").bitwiseAND(F.col("mask")).alias("key"))
        .agg(F.collect_list(member).alias("members"))
        .filter(F.size("members") > 1)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, members in zip(batch.column("start").to_pylist(), batch.column("members")):
                values = members.values
                found += _forest(values.field("fingerprint").to_pylist(), values.field("id").to_pylist(), start, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], names=["a", "b"]
            )

    groups = small.select("start", "members").union(large.select("start", "members"))
    return groups.mapInArrow(run, "a long, b long").distinct()


def near_groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """`distinct`, each `fingerprint` once, with `component`: the smallest fingerprint that links of near ones reach.

    `max_bits` is 1 or 2: further apart, a chain leaves too many bits open to bound the refined groups.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    linked = connected_components(near_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    joined = distinct.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(documents: DataFrame, words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id and component of every document.

    `component_id` is the smallest doc_id of the group. Groups whose documents share that id, or have none, are told
    apart by `component`, the smallest fingerprint of the group as a signed integer.
    """
    prints = cut_lineage(fingerprints(documents, words, ["doc_id"]))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = cut_lineage(near_groups(distinct, max_bits))
    least = cut_lineage(groups.groupBy("component").agg(F.min("least").alias("component_id")))
    return prints.join(groups.join(least, "component"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 3 words, at most 2 differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, max_bits=2).drop("component")


def drop_near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the smallest id, null last, and of equal ids the least text hash."""
    marked = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    prints = fingerprints(marked, words, ["doc_id", "_row"])
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    chosen = near_groups(distinct, max_bits).groupBy("component").agg(F.min("first").alias("first")).select("first._row")
    # Rows equal in id and text share `_row`. Another key for them has each task drop its copies before they meet in one.
    kept = marked.join(chosen, "_row", "left_semi").withColumn("_row", F.bitwise_not("_row"))
    return kept.dropDuplicates(["_row"]).select(*documents.columns)
