"""Byte-level BPE tokenization using a public vocabulary file, which is read once and broadcast."""

from __future__ import annotations

import base64
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from fundtrail.llm.batches import FlatTexts, lengths_to_bounds, map_texts
from fundtrail.operators.joins import BROADCAST_LIMIT

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used by GPT-2 style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_WORDS, _REMEMBERED_BYTES = 2**17, 32

# Longer whitespace runs are encoded in chunks to avoid a stack overflow in the regex engine.
_MAX_WHITESPACE_RUN = 2**17


class Tokenizer:
    """Tokenizes `text` using a file of base64 tokens and their ranks, appending `end_of_text` to each text.

    `path` only needs to exist on the machine that submits the job. It defaults to `DEFAULT_VOCABULARY` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a vocabulary file, or set TOKENIZER_DIR to its folder"
            )
        vocab_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if vocab_file.stat().st_size > BROADCAST_LIMIT:
            raise ValueError(f"{vocab_file} is too large to be a vocabulary")
        entries = filter(None, map(bytes.split, vocab_file.read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._encoding = None

    def encode(self, text: str) -> list[int]:
        """Return the token ids of `text`, treating special tokens as ordinary text."""
        if self._encoding is None:
            ranks = self._ranks.value
            self._encoding = tiktoken.Encoding(
                "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        if len(text) <= _MAX_WHITESPACE_RUN:
            return self._encoding.encode_ordinary(text)
        runs = re.finditer(r"\s\s+", text)
        split_points = [
            pos
            for run in runs
            for pos in range(
                run.start() + _MAX_WHITESPACE_RUN, run.end(), _MAX_WHITESPACE_RUN
            )
        ]
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def tokens(self) -> Column:
        """Return a column with the token ids of each text."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            encoded = [
                [*self.encode(text), self.end_of_text] for text in texts.to_pylist()
            ]
            return pa.array(encoded, pa.list_(pa.int32()))

        return map_texts(encode_batch, "array<int>")

    def token_counts(self) -> Column:
        """Return a column with the token count of each text, including `end_of_text`.

        Each task encodes a distinct word at most once per batch and caches the counts of the first words it sees.
        """
        cache: dict[bytes, int] = {}

        def count_word_tokens(word: bytes) -> int:
            count = len(self.encode(word.decode()))
            if len(cache) < _REMEMBERED_WORDS and len(word) <= _REMEMBERED_BYTES:
                cache[word] = count
            return count

        def count_batch_tokens(texts: pa.Array) -> pa.Array:
            flat = FlatTexts.of(texts)
            split_points = _find_safe_split_points(flat)
            words = FlatTexts(flat.data, split_points).to_arrow().dictionary_encode()
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            counts = np.array(
                [cache.get(word) or count_word_tokens(word) for word in distinct_words],
                np.int64,
            )
            cumulative_counts = lengths_to_bounds(counts[words.indices.to_numpy()])
            return pa.array(
                np.diff(cumulative_counts[np.searchsorted(split_points, flat.offsets)])
                + 1
            )

        return map_texts(count_batch_tokens, "long", 2**21)


def _find_safe_split_points(flat: FlatTexts) -> np.ndarray:
    """Return offsets where `SPLIT_PATTERN` always splits: text boundaries and spaces that follow visible ASCII."""
    is_split_point = np.zeros(len(flat.data) + 1, bool)
    is_split_point[1:-1] = (
        (flat.data[1:] == 0x20) & (flat.data[:-1] > 0x20) & (flat.data[:-1] < 0x7F)
    )
    is_split_point[flat.offsets] = True
    return np.flatnonzero(is_split_point)
