"""Byte-level BPE tokenization using a public vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import Column

from wardlight.llm.batches import map_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine can overflow its stack on whitespace or non-whitespace runs much longer than this.
# Texts with such runs are pre-split using the same pattern, which produces the same tokens.
_LONG_RUN_CHARS = 4096
_LONG_RUN_PATTERN = regex.compile(rf"\S{{{_LONG_RUN_CHARS}}}|\s{{{_LONG_RUN_CHARS}}}")


def _build_encoder(ranks: Mapping[bytes, int]) -> Callable[[str], list[int]]:
    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def encode(text: str) -> list[int]:
        if not any(
            _LONG_RUN_PATTERN.match(text, start)
            for start in range(0, len(text) - _LONG_RUN_CHARS, _LONG_RUN_CHARS)
        ):
            return get_encoder(SPLIT_PATTERN)(text)
        encode_piece = get_encoder("(?s).+")
        return [
            token
            for piece in regex.finditer(SPLIT_PATTERN, text)
            for token in encode_piece(piece[0])
        ]

    return encode


@dataclass(frozen=True, eq=False)
class Tokenizer:
    """A BPE tokenizer whose fixed-size vocabulary is serialized with each task. Null texts produce no tokens."""

    ranks: Mapping[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a tiktoken rank file, defaulting to the multilingual vocabulary in `$TOKENIZER_DIR`."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def ids(self, text: Column) -> Column:
        return self._map(text, list, "array<int>")

    def count(self, text: Column) -> Column:
        return self._map(text, len, "long")

    def _map(
        self, text: Column, postprocess: Callable[[list[int]], object], return_type: str
    ) -> Column:
        ranks = self.ranks

        def make_batch_fn() -> Callable:
            encode = _build_encoder(ranks)
            return lambda texts: [postprocess(encode(text)) for text in texts]

        return map_texts(text, make_batch_fn, return_type)
