"""Token ids of whole texts through a table of distinct words.

Byte-level BPE starts a new piece at every space that stands before a word, so
a text can be cut there and each distinct word encoded once. A task keeps the
table for all texts it reads; ids come back to their place by position.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space that Unicode defines beyond what RE2's \s matches.
WHITE_SPACE = r"\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Text to encode at once: more of it repeats more words.
ENCODED_BYTES = 8 << 20
BEFORE_WORD = re.compile(r" (?=\S)")
# Latin letters that all versions of Unicode know (without the two signs among them).
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# ASCII punctuation and symbols but the apostrophe, which may begin a contraction.
MARKS = r"!-&(-/:-@\[-\x60{-~"
# Words whose pieces are plain to see: runs of letters, runs of marks, and single line breaks between them.
PLAIN_WORD = f"^ ?[{LATIN}]+[{MARKS}]*(?:\n[{LATIN}]+[{MARKS}]*)*$"
PLAIN_PIECE = re.compile(f" ?[{LATIN}]+|[{MARKS}]+|\n")


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves, those from U+0100 on for the other bytes in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(0x100 + n) for n, byte in enumerate(hidden)}


def read_tokenizer(path: str) -> str:
    """The definition file of a tokenizer, to hand to tasks on machines that lack it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable:
    """Distinct words and their token ids, kept up to `max_bytes` of words and ids, then begun anew."""

    def __init__(self, definition: str, max_bytes: int = 24 << 20):
        self.tokenizer = load_tokenizer(definition)
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.cuts = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        self.cuts = self.cuts and not splitter.get("add_prefix_space") and not parts.get("normalizer")
        self.added = [token["content"] for token in parts.get("added_tokens", [])]
        self.characters = byte_characters()
        self.max_bytes, self.size, self.ids = max_bytes, 0, {}

    def _chunks(self, text: str) -> list[str]:
        """One text cut at the spaces before words; those spaces are left out."""
        if not self.cuts or any(token in text for token in self.added):
            return [text]
        return BEFORE_WORD.split(text)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words of `texts` and where each text's words end.

        Splitting at every space is right unless white space follows one; the
        few texts where it does are cut again with the exact rule.
        """
        if self.cuts:
            lists = pc.split_pattern(texts, " ")
            uneven = pc.match_substring_regex(texts, f" (?:[{WHITE_SPACE}]|$)").to_numpy(zero_copy_only=False)
        else:
            lists, uneven = None, np.ones(len(texts), bool)
        if not uneven.any():
            return lists.flatten(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
        redone = pa.array([self._chunks(text) for text in texts.filter(pa.array(uneven)).to_pylist()], pa.list_(pa.string()))
        if uneven.all():
            lists = redone
        else:
            place = np.empty(len(texts), np.int64)
            place[~uneven] = np.arange((~uneven).sum())
            place[uneven] = (~uneven).sum() + np.arange(uneven.sum())
            lists = pa.concat_arrays([lists.filter(pa.array(~uneven)), redone]).take(pa.array(place))
        return lists.flatten(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()

    def _learn(self, words: list[str]) -> None:
        """Encode new words. The merge model takes the pieces of plain ones without further ado."""
        plain, other = [], words
        if self.cuts and words:
            is_plain = pc.match_substring_regex(pa.array(words), PLAIN_WORD).to_pylist()
            plain, other = list(compress(words, is_plain)), [word for word, known in zip(words, is_plain) if not known]
        pieces = [PLAIN_PIECE.findall(word) for word in plain]
        self._merge(list({piece for parts in pieces for piece in parts if piece not in self.ids}))
        for word, parts in zip(plain, pieces):
            if len(parts) > 1:
                self._add(word, b"".join([self.ids[piece] for piece in parts]))
        for start in range(0, len(other), 20_000):
            some = other[start : start + 20_000]
            for word, got in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self._add(word, array("i", got.ids).tobytes())

    def _merge(self, pieces: list[str]) -> None:
        if pieces:
            written = "\0".join(pieces).encode().decode("latin-1").translate(self.characters).split(self.characters[0])
            merge = self.tokenizer.model.tokenize
            for piece, text in zip(pieces, written):
                self._add(piece, array("i", [token.id for token in merge(text)]).tobytes())

    def _add(self, word: str, ids: bytes) -> None:
        self.ids[word] = ids
        self.size += len(word) + len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, end to end, and the position where each text's ids end."""
        if not len(texts):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        words, ends = self._split(texts)
        coded = words.dictionary_encode()
        place = coded.indices.to_numpy().astype(np.int64)
        firsts = np.concatenate([[0], ends[:-1]])
        heads = words.take(pa.array(firsts)).dictionary_encode()  # a text's first word has no space before it
        spaced = pc.binary_join_element_wise(pa.scalar(""), coded.dictionary, " ")
        place[firsts] = len(spaced) + heads.indices.to_numpy()
        distinct = [*spaced.to_pylist(), *heads.dictionary.to_pylist()]
        self._learn([word for word in distinct if word not in self.ids])
        found = [self.ids[word] for word in distinct]
        if self.size > self.max_bytes:
            self.ids, self.size = {}, 0
        flat = np.frombuffer(b"".join(found), np.int32)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        of_word = lengths[place]
        stops = np.cumsum(of_word)
        source = np.repeat(starts[place] - stops + of_word, of_word)
        source += np.arange(len(source))
        return flat[source], stops[ends - 1]
