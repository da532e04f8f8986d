"""Packing along the curve: every token once, full sequences, and similar documents side by side."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tripwire.llm import curve
from tripwire.llm.words import load_tokenizer, read_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = curve.hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_lies_in_one_full_sequence(spark):
    texts = [None, "", "日本語 é", "<|endoftext|>", "long " * 3000, *[f"word{n % 9} " * (n % 50) for n in range(400)]]
    rows = [(None if n == 7 else n // 2, text, n) for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length long")
    found = curve.pack_along_curve(documents, TOKENIZER, capacity=64, section_tokens=5000).collect()
    tokenizer = load_tokenizer(read_tokenizer(TOKENIZER))
    want = Counter((doc_id, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])) for doc_id, text, _ in rows)
    sequences, got, begun = defaultdict(list), Counter(), []
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.offset == len(sequences[row.sequence_id]) and row.length == len(ids) > 0
        sequences[row.sequence_id] += ids
        assert row.start == len(begun)  # a document's pieces follow each other, also from one sequence to the next
        begun += ids
        if len(begun) == row.doc_tokens:
            got[row.doc_id, tuple(begun)] += 1
            begun = []
    assert got == want
    open_ones = [len(ids) for ids in sequences.values() if len(ids) != 64]
    sections = {sequence_id >> 32 for sequence_id in sequences}
    assert max(open_ones) < 64 and len(open_ones) <= len(sections) and len(sections) > 1
    assert curve.pack_along_curve(documents.limit(0), TOKENIZER).count() == 0


def test_neighbours_resemble_each_other(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang IS NOT NULL")
    languages = {row.doc_id: row.lang for row in documents.select("doc_id", "lang").collect()}
    packed = curve.pack_along_curve(documents, TOKENIZER).filter("start = 0").orderBy("sequence_id", "offset").collect()
    order = [languages[row.doc_id] for row in packed]
    alike = sum(a == b for a, b in zip(order, order[1:])) / (len(order) - 1)
    by_chance = sum((count / len(order)) ** 2 for count in Counter(order).values())
    assert alike > 0.8 > by_chance
