"""Token ids of whole texts, end to end, as arrays.

Byte-level BPE runs through `tiktoken`, which takes a third of the time of the
general library and gives the same ids where vocabulary entries are numbered in
the order of their merges. All other tokenizers, and the few texts that are too
much for its regular expressions, go through `tokenizers`.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tripwire.llm.words import byte_characters, load_tokenizer

# How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merges_in_order(model: dict) -> bool:
    """Whether every merge makes a token with a higher id than the merge before."""
    joined = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "", 1) for pair in model["merges"]]
    made = [model["vocab"][token] for token in joined]
    return all(one < other for one, other in zip(made, made[1:]))


def byte_level_encoding(definition: str) -> tiktoken.Encoding | None:
    """The definition's tokenizer, if it is plain byte-level BPE."""
    parts = json.loads(definition)
    model, splitter = parts["model"], parts.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or parts.get("normalizer"):
        return None
    odd = [splitter.get("add_prefix_space"), not splitter.get("use_regex", True), model.get("dropout"), model.get("ignore_merges")]
    if any(odd) or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix") or not merges_in_order(model):
        return None
    added = {token["content"]: token["id"] for token in parts.get("added_tokens", [])}
    byte_of = {character: byte for byte, character in byte_characters().items()}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class TextEncoder:
    """Encodes texts as the tokenizer of `definition` does without adding special tokens."""

    def __init__(self, definition: str):
        self.definition = definition
        self.byte_level = byte_level_encoding(definition)

    @cached_property
    def general(self) -> Tokenizer:
        return load_tokenizer(self.definition)

    def _ids(self, text: str) -> np.ndarray:
        if self.byte_level:
            try:
                return self.byte_level.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # over a million blanks in a row
                pass
        return np.array(self.general.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: pa.Array, end_token: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed with `end_token`, and the position where each text's ids end."""
        end = np.array([end_token], np.uint32)
        parts = [part for text in texts.to_pylist() for part in (self._ids(text), end)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.concatenate(parts or [end[:0]]), np.cumsum(sizes)[1::2]
