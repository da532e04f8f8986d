"""Hard negatives for training embeddings: rows of another label that score close below a positive.

A row's score is the inner product of its vector with the anchor's, both rounded
down to whole numbers of 1/`SCALE`, so scores are exact integers. An anchor's
positives are its best rows of the same label. For each positive the best rows
of other labels are returned whose score lies within a band, given in percent of
the positive's score.

Anchors meet all rows in blocks, first those of their own label, then the others.
A block passes on only what can still be among the first of an anchor: its best
positives, and for each positive the best rows in its band. These scores are
shuffled by anchor and sorted by (anchor, descending score, id). One pass over
the sorted rows then opens a band at each positive and hands every negative to
the bands it falls into, so no anchor's rows are ever held together.

Rows take no part if id, label or vector is null, if a component is null, not
finite or so large that scores would exceed 64 bits, or if the vector has
another length than most. Of rows that share an id, the one with the smallest
label and vector counts. Equal scores go by smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.sources.store import run_folder

SCALE = 256
# Rows and anchors that one task compares at once, on average.
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 32_768, 8_192
# Same-label rows are compared within this many groups of labels.
LABEL_GROUPS = 64
MAX_SQUARES = float(1 << 60)


def comparable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that take part, one for each id; written to a run folder."""
    spark = vectors.sparkSession
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * SCALE, 2))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (squares < MAX_SQUARES))
    folder = f"{run_folder(spark, 'negatives')}/vectors"
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    one.write.parquet(folder)
    written = spark.read.schema(one.schema).parquet(folder)
    common = written.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return written.filter(F.size("embedding") == (common["length"] if common else 0))


def whole_vectors(rows: pa.Table) -> np.ndarray:
    """A row of whole numbers for each vector."""
    flat = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat.reshape(rows.num_rows, -1) * SCALE)


def first_places(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The `k` of `places` (ascending) with the highest scores; equal ones in the order of `places`."""
    own = scores[places]
    if len(own) > k:
        near = own >= np.partition(own, len(own) - k)[len(own) - k]
        places, own = places[near], own[near]
    return places[np.argsort(-own, kind="stable")[:k]]


def compare_blocks(
    anchors: DataFrame, rows: DataFrame, choose: Callable, blocks: tuple[int, int], part: Column | None = None
) -> DataFrame:
    """Score all rows for all anchors, block by block, and keep those that `choose` names: anchor_id, vec_id, score.

    `choose(anchor, scores, ids, labels)` gets one anchor's row and a block's rows by ascending id, and returns places.
    With `part`, only rows equal in it are compared.
    """

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            held = held.sort_by("vec_id")
            ids, labels, matrix = held["vec_id"].to_numpy(), held["label"].to_numpy(), whole_vectors(held)
            own = whole_vectors(asked)
            # By Cauchy-Schwarz no sum exceeds the product of the lengths, so doubles add these up without rounding.
            exact = np.square(own).sum(axis=1).max() * np.square(matrix).sum(axis=1).max() < 2.0**104
            own, matrix = (own, matrix) if exact else (own.astype(np.int64), matrix.astype(np.int64))
            described = asked.drop_columns(["embedding"]).to_pylist()
            for start in range(0, len(own), 64):
                for anchor, scores in zip(described[start : start + 64], own[start : start + 64] @ matrix.T):
                    places = choose(anchor, scores, ids, labels)
                    found.append((np.full(len(places), anchor["vec_id"]), ids[places], scores[places]))
        columns = [np.concatenate(column) if found else np.empty(0) for column in (zip(*found) if found else [()] * 3)]
        return pa.Table.from_arrays([pa.array(column.astype(np.int64)) for column in columns], names=["anchor_id", "vec_id", "score"])

    row_blocks, anchor_blocks = blocks
    part = F.lit(0) if part is None else part
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    anchors = anchors.select(*[F.col(name).alias(name) for name in anchors.columns])  # its own columns beside those of `rows`
    asked = anchors.select("*", part.alias("part"), block(anchor_blocks).alias("asked"), every(row_blocks).alias("held"))
    held = rows.select("*", part.alias("part"), every(anchor_blocks).alias("asked"), block(row_blocks).alias("held"))
    keys = ["part", "asked", "held"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "anchor_id long, vec_id long, score long")


def bands(batches: Iterator[pa.RecordBatch], negatives: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Read scores by (anchor, descending score, id): a positive opens a band, a negative goes to the open ones it fits."""
    anchor, opened = None, []
    for batch in batches:
        found = []
        for anchor_id, order, vec_id in zip(*(batch[name].to_pylist() for name in ("anchor_id", "order", "vec_id"))):
            if anchor_id != anchor:
                anchor, opened = anchor_id, []
            side = order & 1
            score = (side - order) >> 1
            if side == 0:
                opened.append([vec_id, score, 0])
                continue
            for band in opened:
                positive_id, positive_score, rank = band
                if rank < negatives and low * positive_score <= 100 * score <= high * positive_score:
                    band[2] += 1
                    found.append((anchor, positive_id, rank + 1, vec_id, positive_score, score))
        columns = zip(*found) if found else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)],
            names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
        )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    rows_per_block: int = ROWS_PER_BLOCK,
    anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """The first `negatives` rows of another label for each anchor and each of its `positives` best positives.

    `vectors` has vec_id, label and embedding; `is_anchor` is a condition on them. A negative's score lies between
    `low` and `high` percent (below 100) of the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id and both scores.
    """
    spark = vectors.sparkSession
    rows = comparable(vectors.select("vec_id", "label", "embedding"))
    anchors = rows.filter(is_anchor)
    blocks = (-(-rows.count() // rows_per_block) or 1, -(-anchors.count() // anchors_per_block) or 1)

    def best_positives(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return first_places(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), positives)

    def best_in_bands(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        other, chosen = labels != anchor["label"], []
        for score in set(anchor["positive_scores"]):
            least, most = -(-low * score // 100), high * score // 100
            chosen.append(first_places(scores, np.flatnonzero(other & (scores >= least) & (scores <= most)), negatives))
        return np.unique(np.concatenate(chosen))

    label_group = F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS))
    near = compare_blocks(anchors, rows, best_positives, blocks, label_group)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    folder = f"{run_folder(spark, 'negatives')}/positives"
    near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).drop("place").write.parquet(folder)
    chosen = spark.read.schema(near.schema).parquet(folder)

    listed = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positive_scores"))
    others = compare_blocks(anchors.join(listed, "vec_id"), rows, best_in_bands, blocks)
    # Score and side in one number: higher scores first, and positives before negatives of the same score.
    packed = lambda scores, side: scores.select("anchor_id", (F.col("score") * -2 + side).alias("order"), "vec_id")
    keyed = packed(chosen, 0).union(packed(others, 1)).repartition("anchor_id").sortWithinPartitions("anchor_id", "order", "vec_id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return keyed.mapInArrow(lambda batches: bands(batches, negatives, low, high), schema)
