"""Vectorized word splitting and hashing over texts stored in a contiguous UTF-8 buffer."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, translate

from tripfunnel.llm.arrays import (
    GOLDEN_RATIO,
    slice_by_budget,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Bytes of text processed per batch. Small enough for intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """A contiguous buffer of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array. Nulls become empty texts."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, rows: slice) -> TextBuffer:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBuffer(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> TextBuffer:
        """Copy the given byte ranges of ``data`` into a new buffer, one text per range."""
        batches = slice_by_budget(lengths, SLICE_BYTES)
        data = [
            self.data[concat_ranges(starts[batch], lengths[batch])] for batch in batches
        ]
        return TextBuffer(
            np.concatenate([self.data[:0], *data]), lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


class HashedWords(NamedTuple):
    """The offset, length and hash of each word in order, plus the word count of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, byte_classes: np.ndarray) -> HashedWords:
        """Split and hash words. A word is a maximal run of bytes of the same nonzero class."""
        classes = byte_classes.take(texts.data)
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(classes.take(boundaries[:-1]) != 0)
        starts = boundaries.take(word_indices)
        lengths = boundaries.take(word_indices + 1) - starts
        counts = np.diff(starts.searchsorted(texts.offsets))
        return cls(
            starts, lengths, hash_byte_ranges(texts.data, starts, lengths), counts
        )

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.starts)
        )


def ngram_hashes(
    hashes: np.ndarray, remaining: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """Hash the n-gram starting at each word for n from 1 to ``max_n``, truncating at the text end."""
    ngrams = [hashes]
    for offset in range(1, max_n):
        extended = ngrams[-1] * GOLDEN_RATIO
        extended[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        ngrams.append(extended)
    return ngrams


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of a text or list array, bounded in total length and row count."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    return slice_by_budget(
        length_fn(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, slice_bytes
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on bounded batches of texts and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        batches = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[batch] for column in columns)) for batch in batches]
        )

    # Mark as nondeterministic so the optimizer does not repeat the UDF in each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    struct_df = df.withColumn(field_names[0], struct)
    return struct_df.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing its 8-byte chunks, each mixed with its distance to the end."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) >> 3
    range_indices = np.repeat(long_ranges, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        range_indices,
        hash_chunks(starts[range_indices] + offsets, lengths[range_indices] - offsets),
    )
    return hashes
