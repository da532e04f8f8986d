"""Pack documents into training sequences of a fixed length, best fit first.

Documents are encoded, closed with an end token and cut only where they exceed
a whole sequence. The pieces are dealt at random into blocks of bounded size;
each block is packed best-fit decreasing: pieces from long to short, each into
the open sequence with the least room that still holds it, found through a
segment tree over the room left. A block wastes at most its last few
sequences, so the total stays close to the number of tokens over the capacity.

Null texts are empty documents, which still carry their end token. Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices
from tripwire.llm.encoder import TextEncoder
from tripwire.llm.words import read_tokenizer

# Text whose tokens one block holds on average. A text has at most one token a byte and its end token.
BLOCK_BYTES = 32 << 20


def token_pieces(documents: DataFrame, tokenizer: str, end_token: int, capacity: int) -> DataFrame:
    """Cut every document's tokens into pieces of `capacity`; the first one takes the remainder.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length and ids (32-bit little-endian).
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                flat, ends = encoder.encode(texts, end_token)
                sizes = np.diff(ends, prepend=0)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = sizes - (counts - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                cuts = np.concatenate([[0], np.cumsum(length)]) * 4
                ids = pa.BinaryArray.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(flat.astype("<u4", copy=False))]
                )
                doc_ids = rows.column(rows.schema.get_field_index("doc_id")).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), ids],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    schema = T.StructType(
        [
            documents.schema["doc_id"],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(run, schema)


class OpenSequences:
    """Open sequences by the room they have left; a segment tree over room finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        if room:
            self.by_room[room].append(sequence)
            self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least `length`, and that room."""
        tree, node = self.tree, self.leaves + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and the piece's offset there."""
    open_ones, n = OpenSequences(capacity), 0
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for index in np.argsort(-lengths, kind="stable"):
        length = int(lengths[index])
        found = open_ones.take_tightest(length) if length < capacity else None
        sequence, room = found or (n, capacity)
        n += found is None
        sequences[index], offsets[index] = sequence, capacity - room
        open_ones.add(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int, key: str, blocks: int) -> DataFrame:
    """Give every piece (`length` from 1 to `capacity`) a `sequence_id` and its `offset` there; other columns stay.

    The integer column `key` deals the pieces into blocks. Pieces equal in it share a block.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = pieces.columns

    def run(block: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.select(names)
        sequences, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        sequences += block[0].as_py() << 32
        return rows.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    return pieces.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")).applyInArrow(run, schema)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, end_token: int = 2, capacity: int = 1024, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The pieces of all documents with their token ids, sequence_id and offset there.

    The ids of a sequence are those of its pieces, by offset. They travel with
    their pieces in the one shuffle that deals these into blocks.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    # A number of its own spreads every piece, whatever share of the documents has one id.
    pieces = token_pieces(documents, tokenizer, end_token, capacity).withColumn("_row", F.monotonically_increasing_id())
    return pack(pieces, capacity, "_row", -(-size // block_bytes) or 1).drop("_row")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's token ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
