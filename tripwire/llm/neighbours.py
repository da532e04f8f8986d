"""Nearest vectors by cosine, through a forest of random-projection trees.

A tree halves a sample of the vectors again and again by their projection on
the difference of two of them. The forest is fitted on at most `SAMPLE` vectors
and sent to all tasks; every vector is then filed in one leaf of each tree. A
query walks all trees with one shared priority queue, always going on where its
distance to the dividing plane is smallest, until the leaves it has met hold
enough of the sample. The vectors in those leaves are compared exactly.

Equal vectors are searched once, and of many equal ones only those with the
smallest ids are filed, as no others can be among the nearest. Vectors that are
null, zero, of another length than most, or that hold null or non-finite
components take no part, neither as queries. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 50_000
TREES, LEAF = 12, 256
# Sampled vectors that the visited leaves of all trees must hold for one query.
SEARCHED = 40_000


@dataclass
class Forest:
    """Nodes of all trees: a plane and two children each, or the number of sampled vectors if it is a leaf."""

    roots: list[int]
    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    held: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        nodes = np.tile(np.array(self.roots), (len(vectors), 1))
        while (inner := self.held[nodes] == 0).any():
            row, tree = np.nonzero(inner)
            node = nodes[row, tree]
            above = (vectors[row] * self.planes[node]).sum(axis=1) > self.offsets[node]
            nodes[row, tree] = self.children[node, above.astype(int)]
        return nodes

    def search(self, vector: np.ndarray, enough: int) -> list[int]:
        """Leaves near `vector` from all trees, nearest first, that hold `enough` sampled vectors."""
        margins = self.planes @ vector - self.offsets
        queue, found, held = [(0.0, root) for root in self.roots], [], 0
        while queue and held < enough:
            away, node = heapq.heappop(queue)
            while not self.held[node]:
                margin = float(margins[node])
                near, far = self.children[node, ::-1] if margin > 0 else self.children[node]
                heapq.heappush(queue, (max(away, abs(margin)), int(far)))
                node = int(near)
            found.append(node)
            held += int(self.held[node])
        return found


def fit(sample: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 7) -> Forest:
    """Split the sample (unit vectors) into leaves of at most `leaf` vectors, unless their projections are all equal."""
    random = np.random.default_rng(seed)
    roots, planes, offsets, children, held = [], [], [], [], []

    def grow(rows: np.ndarray) -> int:
        node = len(planes)
        planes.append(np.zeros(sample.shape[1], np.float32)), offsets.append(0.0), children.append((0, 0)), held.append(max(1, len(rows)))
        for _ in range(3 if len(rows) > leaf else 0):
            one, other = random.choice(rows, 2, replace=False)
            plane = sample[one] - sample[other]
            plane = plane / max(float(np.linalg.norm(plane)), 1e-12)
            reach = sample[rows] @ plane
            above = reach > np.median(reach)
            if above.any():
                planes[node], offsets[node], held[node] = plane, float(np.median(reach)), 0
                children[node] = (grow(rows[~above]), grow(rows[above]))
                break
        return node

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    return Forest(roots, np.array(planes, np.float32), np.array(offsets, np.float32), np.array(children), np.array(held))


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, scaled first so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared."""
    vectors = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    common = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.filter(F.size("embedding") == (common["length"] if common else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, searched: int = SEARCHED) -> DataFrame:
    """The `k` nearest of `vectors` found for each row of `queries`, itself left out: query_id, rank, vec_id, score.

    Both have vec_id and embedding, as `usable` returns them.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    filed = vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    sample = filed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = spark.sparkContext.broadcast(vars(fit(_unit(_matrix(sample["embedding"])).astype(np.float32))))
    # More vectors than sampled make fuller leaves; blocks keep what one task compares at once the same.
    blocks = -(-filed.count() // SAMPLE)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Forest(**forest.value)
        for batch in batches:
            if batch.num_rows:
                leaves = trees.leaves(_unit(_matrix(batch.column("embedding"))).astype(np.float32))
                row = pa.array(np.repeat(np.arange(len(leaves)), leaves.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel(), pa.int32()), *(c.take(row) for c in batch.columns)], names=["leaf", "vec_id", "embedding"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Forest(**forest.value)
        for batch in batches:
            if batch.num_rows:
                units = _unit(_matrix(batch.column("embedding"))).astype(np.float32)
                found = [trees.search(unit, searched) for unit in units]
                row = pa.array(np.repeat(np.arange(len(found)), [len(leaves) for leaves in found]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found), pa.int32()), *(c.take(row) for c in batch.columns)], names=["leaf", "vec_id", "embedding"])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, scores, of = [], [], []
        if asked.num_rows and held.num_rows:
            near, units, vec_ids = _unit(_matrix(asked["embedding"])), _unit(_matrix(held["embedding"])), held["vec_id"].to_numpy()
            for query_id, unit in zip(asked["vec_id"].to_numpy(), near):
                cosines = (units * unit).sum(axis=1)  # row by row, so that equal vectors get equal scores
                best = np.lexsort((vec_ids, -cosines))[: k + 1]
                ids.append(vec_ids[best]), scores.append(cosines[best]), of.append(np.full(len(best), query_id))
        flat = [np.concatenate(x) if x else np.empty(0) for x in (of, ids, scores)]
        return pa.Table.from_arrays([pa.array(flat[0].astype(np.int64)), pa.array(flat[1].astype(np.int64)), pa.array(flat[2], pa.float64())], names=["asked", "vec_id", "score"])

    schema = "leaf int, vec_id long, embedding array<float>"
    index = filed.mapInArrow(file, schema).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    distinct = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    visits = distinct.mapInArrow(visit, schema).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    compared = visits.groupBy("leaf", "block").cogroup(index.groupBy("leaf", "block")).applyInArrow(compare, "asked long, vec_id long, score double")
    order = [F.desc("score"), "vec_id"]
    best = compared.distinct().withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).filter(F.col("place") <= k + 1)
    asked = queries.withColumnRenamed("vec_id", "query_id").join(distinct.withColumnRenamed("vec_id", "asked"), "embedding").select("query_id", "asked")
    others = asked.join(best, "asked").filter("query_id != vec_id")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector, by id."""
    vectors = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)
