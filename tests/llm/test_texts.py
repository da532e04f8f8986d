"""Tokens, packing, languages, quality rules and near duplicates on small documents with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tripwire.llm import bpe, language, packing, quality, simhash, token_counts
from tripwire.llm.components import connected_components
from tripwire.llm.encoder import TextEncoder
from tripwire.llm.words import WordTable, load_tokenizer, read_tokenizer
from tripwire.sources.store import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, ids string, failed string, score string, length string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: odd white space, control strings, other scripts, nothing at all.
ODD = [None, "", " ", "\n", "a  b \n c", "x<|endoftext|>y  <|endoftext|>", "don't, stop.\n\nNow", "日本語 текст", "　a\u0085 b", "no" * 5000]


def table(spark, texts, lang=None):
    rows = [(n, text, lang, "s", "x", "x", "x", "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_word_table_encodes_like_the_tokenizer(spark):
    definition = read_tokenizer(TOKENIZER)
    tokenizer, words = load_tokenizer(definition), WordTable(definition, max_bytes=2000)
    random.seed(5)
    parts = [" ", "  ", "\n", "\t", "the", "É", "b's", "'ll", "1", ",", ".", "###", "<|", "<|endoftext|>", "\x1c", "\x00", " ", "😀"]
    texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(5000)]
    ids, ends = words.encode(pa.array(texts))
    for text, start, end in zip(texts, [0, *ends[:-1]], ends):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_encodes_like_the_tokenizer(name):
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer, encoder = load_tokenizer(definition), TextEncoder(definition)
    random.seed(6)
    parts = [" ", "  ", "\n", "the", "É", "b's", "'ll", "１２", ",", "###", "<|", "<|endoftext|>", "\x85", "\u00a0", "語", "😀"]
    texts = ["", *["".join(random.choices(parts, k=random.randrange(12))) for _ in range(3000)], " " * 2_000_000 + "x", ""]
    ids, ends = encoder.encode(pa.array(texts), end_token=7)
    for text, start, end in zip(texts, [0, *ends[:-1]], ends):
        assert ids[start:end].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7], repr(text[:50])
    assert [len(part) for part in encoder.encode(pa.array([], pa.string()), 7)] == [0, 0]


def test_decoding_restores_the_text(spark):
    encoded = bpe.encode(table(spark, ODD), TOKENIZER)
    rows = {row.doc_id: row for row in bpe.decode(encoded, TOKENIZER).collect()}
    assert [rows[n].text for n in range(len(ODD))] == [text or "" for text in ODD]
    assert rows[0].ids == [] and rows[0].failed == "x"
    assert bpe.encode(table(spark, []), TOKENIZER).count() == 0


def test_packing_places_every_token_once(spark):
    texts = [*ODD, *["word " * (n % 40) for n in range(300)]]
    blocks = 3
    pieces = packing.token_pieces(table(spark, texts), TOKENIZER, end_token=2, capacity=64)
    rows = packing.pack(pieces.withColumn("row", F.monotonically_increasing_id()), 64, "row", blocks).collect()
    tokenizer = load_tokenizer(read_tokenizer(TOKENIZER))
    for n, text in enumerate(texts):
        own = sorted((row for row in rows if row.doc_id == n), key=lambda row: row.piece)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(row.length == 64 for row in own[1:]) and own[0].start == 0
    ends = Counter()
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    total = sum(row.length for row in rows)
    assert max(ends.values()) <= 64 and len(ends) <= -(-total // 64) + 2 * blocks
    assert packing.pack_documents(table(spark, []), TOKENIZER).count() == 0


def test_packed_documents_fill_sequences_with_their_tokens(spark):
    sequences = {}
    for row in packing.pack_documents(table(spark, ODD), TOKENIZER, capacity=64).orderBy("sequence_id", "offset").collect():
        tokens = sequences.setdefault(row.sequence_id, [])
        assert len(tokens) == row.offset
        tokens += np.frombuffer(row.ids, "<i4").tolist()
    tokenizer = load_tokenizer(read_tokenizer(TOKENIZER))
    wanted = Counter(token for text in ODD for token in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    assert Counter(token for tokens in sequences.values() for token in tokens) == wanted
    assert max(map(len, sequences.values())) <= 64


def test_packing_spreads_documents_with_one_id(spark):
    documents = table(spark, ["some words"] * 2000).withColumn("doc_id", F.lit(None).cast("long"))
    rows = packing.pack_documents(documents, TOKENIZER, capacity=64, block_bytes=5000).collect()
    blocks = Counter()
    for row in rows:
        blocks[row.sequence_id >> 32] += row.length
    assert len(rows) == 2000 and len(blocks) > 1 and max(blocks.values()) < 2000


def test_best_fit_takes_the_tightest_open_sequence(spark):
    lengths = np.array([7, 6, 3, 4, 10])
    sequences, offsets = packing.best_fit_decreasing(lengths, 10)
    assert sequences.tolist() == [1, 2, 1, 2, 0] and offsets.tolist() == [0, 0, 7, 6, 0]


def test_token_totals_follow_signed_batches(spark):
    store = f"{run_folder(spark, 'test')}/totals"
    counted = token_counts.count_tokens(table(spark, ["a b", "c", None], "en"), TOKENIZER, ["doc_id", "source", "lang"])
    totals = lambda frame: [(row.documents, row.tokens) for row in frame.collect()]
    assert totals(token_counts.commit_batch(token_counts.inserts(counted), store, 1)) == [(3, 3)]
    one = counted.filter("doc_id = 0")
    revised = token_counts.revisions(one, one.withColumn("n_tokens", F.lit(9).cast("long")))
    for _ in range(2):  # a repeated commit counts once
        assert totals(token_counts.commit_batch(revised, store, 2)) == [(3, 10)]
    assert totals(token_counts.commit_batch(token_counts.inserts(counted), store, 1)) == [(3, 10)]
    assert totals(token_counts.commit_batch(token_counts.deletes(counted.filter("doc_id = 1")), store, 3)) == [(2, 9)]
    token_counts.commit_batch(token_counts.inserts(one), store, 5)
    with pytest.raises(ValueError, match="batch 4 was never committed"):
        token_counts.commit_batch(token_counts.inserts(one), store, 4)


def test_languages_are_told_apart_on_held_out_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = rows.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_rows(spark):
    documents = table(spark, ODD, "en")
    profiles = language.learn(documents)
    rows = {row.doc_id: row for row in language.predict(documents, profiles).collect()}
    assert [rows[n].lang_pred for n in range(6)] == ["und", "und", "und", "und", "en", "en"]
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert {row.lang_pred for row in language.predict(documents, {}).collect()} == {"und"}
    assert language.drop_unknown_language(documents).columns == documents.columns
    assert language.drop_unknown_language(table(spark, [])).count() == 0


def test_language_stage_keeps_unlabelled_documents_and_judges_all_lengths_alike(spark):
    random.seed(8)
    english = "the quick brown fox and the lazy dog went over the hill to see what was there and came back home again "
    noise = "".join(random.choices("\u0e01\u0e02\u0e03\u0e04\u0e05\u0e06\u0e07\u0e08\u0e09\u0e0a", k=4000))
    profiles = language.learn(table(spark, [english * 20], "en"))
    texts = [*[(english * 40)[:size] for size in (2, 199, 200, 201, 4000)], noise, "", None, "12 34"]
    kept = language.drop_unknown_language(table(spark, texts), profiles)
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 2, 3, 4]
    unlabelled = language.drop_unknown_language(table(spark, texts))
    assert sorted(row.doc_id for row in unlabelled.collect()) == [0, 1, 2, 3, 4, 5]


def repeated_words(words):
    windows = Counter(tuple(words[n : n + 8]) for n in range(len(words) - 7))
    return len({n + k for n in range(len(words) - 7) if windows[tuple(words[n : n + 8])] > 1 for k in range(8)})


def test_quality_measures_match_plain_counts(spark):
    random.seed(3)
    texts = [*ODD, *[" ".join(random.choices("abc", k=random.randrange(60))) for _ in range(50)], "p q\np q\n \n#"]
    rows = {row.doc_id: row for row in quality.ledger(table(spark, texts)).collect()}
    for n, text in enumerate(text or "" for text in texts):
        words = [word.decode() for word in text.encode().split()]
        assert (rows[n].n_words, rows[n].word_chars, rows[n].n_repeat_words) == (len(words), sum(map(len, words)), repeated_words(words))
    assert rows[len(texts) - 1].n_dup_lines == 1 and rows[len(texts) - 1].n_symbols == 1


def test_ablation_counts_what_a_rule_alone_rejects(spark):
    bits = [quality.policy_mask(rules) for rules in ([], ["too_few_words"], ["too_few_words", "repeated_passages"], ["many_symbols"])]
    entries = spark.createDataFrame([(bit,) for bit in bits], "failed long")
    found = {row.rule: (row.failing, row.only_this) for row in quality.ablate(entries, "base").collect()}
    assert found == {"too_few_words": (2, 1), "repeated_passages": (1, 0)}
    assert entries.filter(quality.passes("base")).count() == 2
    documents = table(spark, ["some plain words " * 2 + " ".join(map(str, range(30))), "", None])
    assert quality.drop_low_quality(documents).collect() == documents.limit(1).collect()


@pytest.mark.parametrize("pairwise", [1, 64])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_connect_all_near_fingerprints(spark, pairwise, max_bits):
    random.seed(11)
    values = [random.getrandbits(64) for _ in range(40)]
    for _ in range(200):
        value = random.choice(values)
        for bit in random.sample(range(64), random.randrange(1, 4)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= max_bits and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if node == old else node for node in root]
    rows = [(n, value - (1 << 64) if value >> 63 else value) for n, value in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"), max_bits, pairwise)
    found = {row.id: row.component for row in connected_components(links).collect()}
    assert [found.get(n, n) for n in range(len(values))] == root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(300)], "a long, b long")
    assert {row.component for row in connected_components(links).collect()} == {0}


def test_near_duplicates_keep_one_document_each(spark):
    text = " ".join(f"word{n}" for n in range(400))
    documents = table(spark, ["other text entirely here", text, text.upper(), text, None, "", "one two"])
    rows = {row.doc_id: row for row in simhash.near_duplicates(documents, words=3, max_bits=2).collect()}
    assert [rows[n].component_id for n in range(7)] == [0, 1, 1, 1, 4, 4, 6]
    assert rows[4].fingerprint == "0" * 16 and rows[6].fingerprint == f"{xxhash.xxh64_intdigest(b'one two', 42):016x}"
    repeated = documents.union(documents).union(documents.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash.drop_near_duplicates(repeated).collect()
    assert sorted(row.doc_id for row in kept) == [0, 1, 4, 6]


def test_near_duplicates_with_shared_and_missing_ids(spark):
    texts = [" ".join(f"{name}{n}" for n in range(400)) for name in "abcd"]
    a, b, c, d = texts
    # Unrelated texts share id 0; some copies have another id or none.
    rows = [(0, a), (0, b), (0, b), (5, b), (0, c), (None, c), (None, d), (None, d.upper()), (None, d)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((row.text.lower(), row.doc_id) for row in simhash.drop_near_duplicates(documents).collect())
    assert kept == [(a, 0), (b, 0), (c, 0), (d, None)]
    found = simhash.near_duplicates(documents, words=3, max_bits=2).collect()
    assert len(found) == len(rows) and len({row.component for row in found}) == 4
    assert Counter(row.component_id for row in found) == {0: 6, None: 3}


def test_pipeline_keeps_documents_columns(spark, sf0001):
    import corpus_pipeline

    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf0001)
        assert kept.columns == documents.columns and kept.count() <= before.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == kept.count()
