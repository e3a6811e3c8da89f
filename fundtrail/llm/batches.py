"""Helpers for processing Arrow text batches as flat NumPy arrays on the executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundtrail.llm.corpus import text_or_empty
from fundtrail.session import limit_python_batch_size

SLICE_BYTES = 2**19


def build_byte_lookup(character_class: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the byte values that match a regex character class."""
    return np.array(
        [re.match(character_class, bytes([value])) is not None for value in range(256)]
    )


WORD_BYTES = build_byte_lookup(rb"[0-9A-Za-z\x80-\xff]")
NON_SPACE_BYTES = build_byte_lookup(rb"[^\x20\x09-\x0d]")


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, up to `max_bytes` each, to limit memory use. A larger text gets its own slice."""
    offsets = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to slices of the `text` column in an Arrow UDF. Nulls are passed as empty strings."""
    limit_python_batch_size(SparkSession.active())

    def map_slices(texts):
        return pa.concat_arrays(
            [
                function(text_slice)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into downstream filters and process each text twice.
    return F.arrow_udf(map_slices, return_type).asNondeterministic()(text_or_empty())


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of each element in the segments defined by `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges from `starts` to `stops` into parallel arrays of range ids and values."""
    bounds = lengths_to_bounds(stops - starts)
    range_ids = bounds_to_segment_ids(bounds)
    return range_ids, np.arange(bounds[-1]) + (starts - bounds[:-1])[range_ids]


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class FlatTexts:
    """Texts stored in a contiguous UTF-8 buffer. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> FlatTexts:
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self, word_bytes: np.ndarray) -> Words:
        """Split the texts into words, defined as runs of bytes that match the `word_bytes` lookup table."""
        is_word_byte = word_bytes.take(self.data)
        word_after = np.append(is_word_byte, False)
        word_before = np.insert(is_word_byte, 0, False)
        is_boundary = word_after != word_before
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & word_after)
        ends = np.flatnonzero(is_boundary & word_before)
        flat_words = FlatTexts(
            self.data[is_word_byte], lengths_to_bounds(ends - starts)
        )
        return Words(
            flat_words.to_arrow(), starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """Words extracted from `FlatTexts`, with their byte ranges. Text i contains words ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
