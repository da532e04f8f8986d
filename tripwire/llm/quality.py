"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document; the ledger stores the measurements
and one bit per failed rule. A policy is a named set of rules, so a new policy,
or the question what a policy would do without one of its rules, is a bitwise
operation on the ledger and needs no second pass over the texts.

Null and empty texts have no words. Repeated rows are measured as often as
they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices, with_columns

SYMBOLS = "#*$%&|<>"
WINDOW = 8

MEASURES = {
    "n_words": "words between ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words within a run of {WINDOW} words that the text holds more than once",
    "n_echo_words": "words equal to the word before them",
    "n_capital_words": "words whose letters are all capitals",
}

# A rule's bit is its place here: add new rules at the end, never reorder.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "echoed_words": "100 * n_echo_words > 30 * n_words",
    "mostly_capitals": "100 * n_capital_words > 60 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "repeated_lines": "5 * n_dup_lines > n_words",
}

POLICIES = {
    "base": ["too_few_words", "repeated_passages"],
    "strict": ["too_few_words", "repeated_passages", "many_symbols", "echoed_words", "mostly_capitals", "long_words", "repeated_lines"],
}


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(hashes),
        int((hashes[1:] == hashes[:-1]).sum()),
        sum(map(bytes.isupper, words)),
    )


def _repeated(hashes: np.ndarray) -> int:
    """Words covered by windows that occur at least twice, compared by 64-bit hashes."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for place in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(hashes) + 1, np.int64)
    starts = np.zeros(n, np.int64)
    starts[order[1:][same]] = starts[order[:-1][same]] = 1
    change[:n] += starts
    change[WINDOW : WINDOW + n] -= starts
    return int((np.cumsum(change) > 0).sum())


def ledger(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all, unless named) with the measurements and `failed`, the bits of the rules that fail."""
    keep = [name for name in (documents.columns if keep is None else keep) if name not in MEASURES and name != "failed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                found = np.array([measure(value) for value in texts.to_pylist()], np.int64).reshape(-1, len(MEASURES))
                yield with_columns(rows, keep, **{name: pa.array(found[:, k]) for k, name in enumerate(MEASURES)})

    schema = T.StructType([*(documents.schema[name] for name in keep), *(T.StructField(name, T.LongType()) for name in MEASURES)])
    measured = documents.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def policy_mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablate(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that the policy would keep without it."""
    mask = policy_mask(POLICIES[policy])
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(policy_mask([rule])).cast("long").alias("bit")) for rule in POLICIES[policy]])
    return (
        patterns.select("failed", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, whether the base rules reject it, and whether the strict policy keeps it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return ledger(documents, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("strict").alias("kept"), "n_echo_words", "n_capital_words", "failed",
    )


def drop_low_quality(documents: DataFrame, policy: str = "strict") -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    marked = documents.withColumn("_document", F.struct(*documents.columns)).select("_document", F.col("text").alias("_text"))
    return ledger(marked, text="_text", keep=["_document"]).filter(passes(policy)).select("_document.*")
