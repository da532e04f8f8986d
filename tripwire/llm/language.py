"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: each letter's vector is shifted by its place and all three are
multiplied. A text is the sum of its three-letter vectors, a language the sum
over its training texts, and a text gets the language whose sum points in the
most similar direction. White space, digits and marks between words count as
one gap, which is a letter of its own.

Null texts and texts without letters get the language `und` with score 0, as
does every text when there was nothing to learn from. Equally similar languages
go to the first in alphabetical order. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices, with_columns

UNKNOWN = "und"
DIMENSIONS = 1024
# Training documents per language on average; a language with fewer is learned from all of them.
TRAINING_DOCUMENTS = 20_000
GAP = 0x20


class Profiler:
    """Turns texts into counts of letter triples and those into vectors."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self.is_letter = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8) * np.int8(2) - np.int8(1)
        return self.letters[code]

    def triples(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct letter triples of a text, 21 bits a letter, and how often each occurs."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        letter = self.is_letter[codes]
        if not letter.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes = np.where(letter, codes, GAP).astype(np.int64)
        codes = codes[letter | np.concatenate([[False], letter[:-1]])]
        codes = np.concatenate([[GAP], codes, [GAP]])
        return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)

    def vectors(self, triples: np.ndarray) -> np.ndarray:
        """A row for each triple: its letters' vectors, shifted by place and multiplied."""
        places = [triples >> 42, triples >> 21 & 0x1FFFFF, triples & 0x1FFFFF]
        codes, index = np.unique(np.concatenate(places), return_inverse=True)
        letters = np.stack([self._letter(int(code)) for code in codes])
        first, second, third = np.split(index, 3)
        return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, list[float]]:
    """The profile of each language in `labelled`. The driver gets one vector per language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(dimensions), {}
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                by_lang: dict[str, list] = {}
                for name, value in zip(rows.column(rows.schema.get_field_index(lang)).to_pylist(), texts.to_pylist()):
                    by_lang.setdefault(name, []).append(profiler.triples(value))
                for name, found in by_lang.items():
                    triples, place = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
                    if len(triples):
                        counts = np.bincount(place, np.concatenate([n for _, n in found]))
                        sums[name] = sums.get(name, 0) + counts.astype(np.float32) @ profiler.vectors(triples).astype(np.float32)
        rows = [(name, k, float(value)) for name, vector in sums.items() for k, value in enumerate(vector)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.string(), pa.int32(), pa.float64()))],
            names=["lang", "place", "value"],
        )

    parts = labelled.select(text, lang).mapInArrow(run, "lang string, place int, value double")
    summed = parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vectors = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector"))
    return {row["lang"]: [value for _, value in row["vector"]] for row in vectors.collect()}


def predict(documents: DataFrame, profiles: dict[str, list[float]], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all, unless named) with `lang_pred` and `score`, the cosine with its profile, not below 0."""
    keep = [name for name in (documents.columns if keep is None else keep) if name not in ("lang_pred", "score")]
    names = sorted(profiles)
    matrix = np.array([profiles[name] for name in names], np.float64).reshape(len(names), -1 if names else DIMENSIONS)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(matrix.shape[1])
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                found = [profiler.triples(value) for value in texts.to_pylist()]
                triples, place = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
                vectors = profiler.vectors(triples) if len(triples) and names else None
                langs, scores, start = [], [], 0
                for own, counts in found:
                    lang, score = UNKNOWN, 0.0
                    if len(own) and names:
                        vector = counts.astype(np.float32) @ vectors[place[start : start + len(own)]].astype(np.float32)
                        near = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
                        lang, score = names[int(near.argmax())], min(1.0, max(0.0, float(near.max())))
                    langs.append(lang)
                    scores.append(score)
                    start += len(own)
                yield with_columns(rows, keep, lang_pred=pa.array(langs, pa.string()), score=pa.array(scores, pa.float64()))

    fields = [*(documents.schema[name] for name in keep), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return documents.select(*dict.fromkeys([*keep, text])).mapInArrow(run, T.StructType(fields))


def is_held_out():
    """A fixed quarter of the documents that nothing is learned from, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_rows(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Labelled documents outside the held-out quarter, about `per_language` of each language, spread over the table."""
    labelled = documents.filter(F.col("lang").isNotNull() & ~is_held_out())
    counts = labelled.groupBy("lang").count().collect()  # one row per language
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, per_language / row["count"]))])
    if not counts:
        return labelled
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return labelled.filter(place < share[F.col("lang")])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    profiles = learn(training_rows(documents))
    return predict(documents, profiles, keep=["doc_id"]).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def drop_unknown_language(
    documents: DataFrame, profiles: dict[str, list[float]] | None = None, min_score: float = 0.1, margin: float = 1.4
) -> DataFrame:
    """The documents in one of the languages of `profiles`, with their own columns.

    Without `profiles`, the languages are those that `documents` itself labels. If it labels none, no language can be
    ruled out. Texts without letters always go, and so do texts that resemble no profile by `min_score`. The fewer
    characters a text has, the less its score says, so `margin` over the root of their number is taken off that.
    """
    profiles = learn(training_rows(documents)) if profiles is None else profiles
    if not profiles:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    marked = documents.withColumn("_document", F.struct(*documents.columns)).select("_document", F.col("text").alias("_text"))
    known = predict(marked, profiles, text="_text", keep=["_document"])
    alike = F.col("score") >= min_score - margin / F.sqrt(F.length("_document.text"))
    return known.filter((F.col("lang_pred") != UNKNOWN) & alike).select("_document.*")
