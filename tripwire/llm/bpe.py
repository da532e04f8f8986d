"""Encode whole texts to token ids and decode ids back to text.

Encoding keeps a table of distinct words in each task (see `words`): texts are
split into words, a word new to the table is encoded once, and ids return to
their place by position. Decoding joins each id with its piece in the
vocabulary, a table of fixed size, and concatenates a text's pieces.

Null texts read as empty; an empty text has no ids. Repeated rows give repeated
results. Other columns than those named are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices, with_columns
from tripwire.llm.words import ENCODED_BYTES, WordTable, byte_characters, load_tokenizer, read_tokenizer


def encode(documents: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column `text` by the array of its token ids. `tokenizer`: path of the definition file."""
    keep = [name for name in documents.columns if name not in (text, ids)]
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(definition.value)
        for batch in batches:
            for rows, texts in text_slices(batch, text, ENCODED_BYTES):
                flat, ends = table.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
                yield with_columns(rows, keep, **{ids: lists})

    schema = T.StructType([*(documents.schema[name] for name in keep), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return documents.select(*keep, text).mapInArrow(run, schema)


def vocabulary_pieces(definition: str) -> pa.Array:
    """The bytes each token id stands for, by id; ids without a token are empty."""
    tokenizer = load_tokenizer(definition)
    byte_of = {character: byte for byte, character in byte_characters().items()}
    pieces = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values(), default=-1) + 1)
    for piece, token in tokenizer.get_vocab(with_added_tokens=True).items():
        known = all(char in byte_of for char in piece)
        pieces[token] = bytes(map(byte_of.__getitem__, piece)) if known else piece.encode()
    return pa.array(pieces, pa.binary())


def join_pieces(lists: pa.ListArray, pieces: pa.Array, between: bytes = b"") -> pa.Array:
    """Look up the piece of every id and concatenate those of each list."""
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(lists.flatten())), between)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column `text`, decoded from `ids`; bytes that are not UTF-8 become replacement characters."""
    keep = [name for name in encoded.columns if name != text]
    definition = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary_pieces(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                joined = join_pieces(rows.column(rows.schema.get_field_index(ids)), pieces)
                texts = pa.array([value.decode("utf-8", "replace") for value in joined.to_pylist()], pa.string())
                yield with_columns(rows, keep, **{text: texts})

    schema = T.StructType([*(encoded.schema[name] for name in keep), T.StructField(text, T.StringType())])
    return encoded.select(*keep).mapInArrow(run, schema)


def round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare tokenizer versions.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of the UTF-8 text).
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode(encode(documents, tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
