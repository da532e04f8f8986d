"""Pack documents next to similar ones: sequences cut from a stream in the order of a space-filling curve.

A document's vector counts its tokens in hashed cells and is projected to a few
dimensions, both through one random row for each token. The projected vectors
are numbered along a Hilbert curve, on which neighbours are near each other in
all dimensions. Documents are range-sorted by that number and written end to
end, each closed with an end token, and the stream is cut into sequences of
equal length. Copies get equal numbers and stand side by side.

A section of the curve is one partition and starts a sequence of its own, so
only the last sequence of a section has room left. The row number breaks ties,
which splits even a run of equal documents over sections.

Null texts are empty documents, which still carry their end token. Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices, with_columns
from tripwire.llm.encoder import TextEncoder
from tripwire.llm.words import read_tokenizer
from tripwire.sources.store import run_folder

DIMENSIONS, BITS = 4, 15
# Cells that token ids are hashed to before the projection.
CELLS = 4096
# Tokens in one section of the curve, on average: what one task sorts.
SECTION_TOKENS = 16 << 20


def token_directions(tokens: int, seed: int = 11) -> np.ndarray:
    """The projection of each token id's hashed cell, with a random sign: a row per dimension, between -1 and 1."""
    random = np.random.default_rng(seed)
    cells = random.uniform(-1, 1, (DIMENSIONS, CELLS))
    return (cells[:, random.integers(0, CELLS, tokens)] * random.choice([-1, 1], tokens)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The number of each point along the Hilbert curve through a grid of 2**bits cells a side.

    `points` has a row per dimension. The coordinates are turned into Gray-coded digits in place, level by level
    (J. Skilling, "Programming the Hilbert curve", 2004), and the digits are interleaved.
    """
    axes = [axis.astype(np.int64) for axis in points]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for n, axis in enumerate(axes):
            turned = (axis >> level & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[n] = axis ^ swapped
            axes[0] = axes[0] ^ np.where(turned, below, swapped)
    for n in range(1, len(axes)):
        axes[n] = axes[n] ^ axes[n - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ flips) >> level & 1
    return keys


def curve_positions(documents: DataFrame, tokenizer: str, end_token: int) -> DataFrame:
    """doc_id, its number along the curve, the count of its tokens and their ids, in two bytes each if all ids fit."""
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        directions = token_directions(max(vocabulary_size(definition.value), end_token + 1))
        kind = id_type(directions.shape[1])
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                flat, ends = encoder.encode(texts, end_token)
                sizes = np.diff(ends, prepend=0)
                means = np.stack([np.add.reduceat(direction[flat], ends - sizes) for direction in directions]) / sizes
                cells = np.clip((means + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
                cuts = np.concatenate([[0], ends]) * kind.itemsize
                ids = pa.BinaryArray.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(flat.astype(kind))]
                )
                yield with_columns(rows, ["doc_id"], key=pa.array(hilbert_keys(cells, BITS)), doc_tokens=pa.array(sizes), ids=ids)

    added = [("key", T.LongType()), ("doc_tokens", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(*field) for field in added)])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def vocabulary_size(definition: str) -> int:
    parts = json.loads(definition)
    return max([*parts["model"]["vocab"].values(), *(token["id"] for token in parts.get("added_tokens", []))]) + 1


def id_type(tokens: int) -> np.dtype:
    return np.dtype("<u2" if tokens <= 1 << 16 else "<u4")


def cut_stream(batches: Iterator[pa.RecordBatch], capacity: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Cut the documents of one section, end to end, into sequences of `capacity` tokens."""
    section, reached = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch["doc_tokens"].to_numpy()
        ends = reached + np.cumsum(sizes)
        begins = ends - sizes
        first, last = begins // capacity, (ends - 1) // capacity
        counts = last - first + 1
        row = np.repeat(np.arange(len(sizes)), counts)
        sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.maximum(begins[row], sequence * capacity)
        length = np.minimum(ends[row], (sequence + 1) * capacity) - start
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), kind).astype("<u4")
        cuts = np.concatenate([[0], np.cumsum(length)]) * 4
        pieces = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids)])
        columns = [start - begins[row], length, sizes[row], section + sequence, start - sequence * capacity]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row)), *map(pa.array, columns), pieces],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        reached = int(ends[-1])


def pack_along_curve(
    documents: DataFrame, tokenizer: str | None = None, end_token: int = 1, capacity: int = 2048, section_tokens: int = SECTION_TOKENS
) -> DataFrame:
    """All documents cut into sequences of `capacity` tokens, similar ones next to each other.

    Returns a row per piece of a document: doc_id, start (its tokens before the piece), length, doc_tokens,
    sequence_id, offset there, and ids (32-bit little-endian).
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = documents.sparkSession
    kind = id_type(max(vocabulary_size(read_tokenizer(tokenizer)), end_token + 1))
    numbered = curve_positions(documents, tokenizer, end_token).withColumn("row", F.monotonically_increasing_id())
    folder = f"{run_folder(spark, 'curve')}/documents"
    numbered.write.parquet(folder)
    placed = spark.read.schema(numbered.schema).parquet(folder)
    sections = -(-(placed.agg(F.sum("doc_tokens")).first()[0] or 0) // section_tokens) or 1
    in_order = placed.repartitionByRange(sections, "key", "row").sortWithinPartitions("key", "row")
    counts = [T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = T.StructType([documents.schema["doc_id"], *counts, T.StructField("ids", T.BinaryType())])
    return in_order.mapInArrow(lambda batches: cut_stream(batches, capacity, kind), schema)


def neighbouring_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed along the curve into sequences of 2,048 tokens, with a checksum of each piece's token ids."""
    packed = pack_along_curve(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
