"""Totals of documents and tokens, kept current by signed changes.

Totals per source, language and tokenizer version are sums, so a batch of
changes needs no look at the documents counted before: an insert adds a
document and its tokens, a delete takes them away, and a revised count does
both. A batch is aggregated first and then added to the totals it follows.

Every batch has a number, in order. Its commit writes the totals after it as a
new version; committing the same batch again writes the same version again, and
a committed batch older than the newest changes nothing, so a job that was
stopped can be repeated. A batch that comes after a newer one was committed is
an error, as the totals would lack it. One job at a time may commit.

Null texts have no tokens; null sources and languages are values of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices, with_columns
from tripwire.llm.words import ENCODED_BYTES, WordTable, read_tokenizer
from tripwire.sources.store import committed_versions, read_latest, run_folder, write_version

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(documents: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """The columns `keep` with `n_tokens` of the whole text and `tokenizer`, the name of the definition file."""
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(definition.value)
        for batch in batches:
            for rows, texts in text_slices(batch, "text", ENCODED_BYTES):
                yield with_columns(rows, keep, n_tokens=pa.array(np.diff(table.encode(texts)[1], prepend=0), pa.int64()))

    schema = T.StructType([*(documents.schema[name] for name in keep), T.StructField("n_tokens", T.LongType())])
    counted = documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)
    return counted.withColumn("tokenizer", F.lit(os.path.basename(tokenizer).rsplit(".", 1)[0]))


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that add each counted document."""
    return counted.select(*KEYS, F.lit(1).alias("sign"), "n_tokens")


def deletes(counted: DataFrame) -> DataFrame:
    """Changes that take away each document as it was counted."""
    return counted.select(*KEYS, F.lit(-1).alias("sign"), "n_tokens")


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from the earlier counts of some documents to their new ones, which may have other keys."""
    return deletes(before).union(inserts(after))


def commit_batch(changes: DataFrame, store: str, batch: int) -> DataFrame:
    """Add a batch of changes (KEYS, sign, n_tokens) to the totals in `store` and return the totals in force."""
    spark = changes.sparkSession
    committed = committed_versions(spark, store)
    newest = max(committed, default=batch)
    if batch < newest and batch not in committed:
        raise ValueError(f"batch {batch} was never committed, but batch {newest} was; commit batches in order")
    if batch >= newest:
        delta = changes.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
        before = read_latest(spark, store, schema=TOTALS, before=batch)
        both = delta if before is None else before.unionByName(delta)
        after = both.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        write_version(after.filter("documents != 0 OR tokens != 0"), store, batch)
    return read_latest(spark, store, schema=TOTALS)


def corpus_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, after committing all documents as the first batch."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("source", "lang", "text")
    counted = count_tokens(documents, tokenizer, ["source", "lang"])
    return commit_batch(inserts(counted), f"{run_folder(spark, 'token-counts')}/totals", 1)
