"""Detect benchmark contamination in documents using approximate string matching.

An item may differ from a passage by ``k`` word insertions, deletions or substitutions. If it is
split into ``k + 1`` segments, at least one must match exactly (pigeonhole principle). Exact seed
hits are found by hash lookup, and the window around each hit is verified with Myers' (1999)
bit-parallel edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tripfunnel.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from tripfunnel.llm.tables import hash_bucket, store
from tripfunnel.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    HashedWords,
    ngram_hashes,
    make_text_udf,
)
from tripfunnel.operators.lookups import LookupTable

# Target bytes of benchmark items indexed per pass. Larger benchmarks need more corpus scans.
INDEX_BYTES = 1 << 24

_MATCHES_TYPE = "array<struct<item_id:bigint,distance:int,end_word:bigint>>"
_MATCH_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("distance", pa.int32()), ("end_word", pa.int64())]
)
_ITEM_BYTES = 32
_SEED_WORDS = 8
_PREFILTER_BITS = 22
_IS_WORD_BYTE = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)], np.uint8
)
# In scripts without spaces, each character is a word. Non-ASCII symbols act as word separators.
_WORD_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
)


class BenchmarkIndex(NamedTuple):
    """Index of benchmark items as word hashes, with segments sorted by seed (prefix) hash."""

    item_ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    seeds: np.ndarray
    seed_lengths: list[int]
    piece_items: np.ndarray
    piece_starts: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(
        cls, items: pa.Table, max_error_rate: float, min_words: int
    ) -> BenchmarkIndex:
        words = _tokenize(items["text"].combine_chunks())
        offsets = lengths_to_offsets(words.counts)
        max_edits = (words.counts * max_error_rate + 1e-9).astype(int)
        n_segments = np.where(words.counts >= min_words, max_edits + 1, 0)
        parents = lengths_to_parent_indices(n_segments)
        ordinals = concat_ranges(0, n_segments)
        starts, ends = (
            (ordinals + n) * words.counts[parents] // n_segments[parents]
            for n in (0, 1)
        )
        lengths = np.minimum(ends - starts, _SEED_WORDS)
        ngrams = ngram_hashes(words.hashes, words.remaining, lengths.max(initial=1))
        seeds = np.choose(
            lengths - 1, [hashes[offsets[parents] + starts] for hashes in ngrams]
        )
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        order = seeds.argsort()
        prefilter[seeds >> 64 - _PREFILTER_BITS] = True
        ids = items["item_id"].to_pylist()
        segments = (parents[order], starts[order])
        seed_lengths = np.unique(lengths).tolist()
        return cls(
            ids,
            words.hashes,
            offsets,
            max_edits,
            seeds[order],
            seed_lengths,
            *segments,
            prefilter,
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match per item: lowest edit distance, then earliest end."""
        words = _tokenize(texts)
        best_matches = [{} for _ in range(len(texts))]
        row_offsets = lengths_to_offsets(words.counts)
        for row, item, start, end in zip(
            *self._windows(words, row_offsets), strict=True
        ):
            pattern = self.words[self.offsets[item] : self.offsets[item + 1]]
            distance, match_end = find_closest_match(
                pattern.tolist(), words.hashes[start:end].tolist()
            )
            if distance <= self.budgets[item]:
                match = distance, start + match_end - row_offsets[row]
                item_id = self.item_ids[item]
                best_matches[row][item_id] = min(
                    match, best_matches[row].get(item_id, match)
                )
        match_lists = [
            [(item_id, *match) for item_id, match in row.items()]
            for row in best_matches
        ]
        return pa.array(match_lists, pa.list_(_MATCH_ARROW_TYPE))

    def _hits(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and segment index of each seed hit."""
        ngrams = ngram_hashes(
            words.hashes, words.remaining, max(self.seed_lengths, default=1)
        )
        positions = [np.empty(0, int)]
        segments = [np.empty(0, int)]
        for hashes in (ngrams[length - 1] for length in self.seed_lengths):
            candidates = np.flatnonzero(
                self.sieve.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
            )
            start, stop = (
                self.seeds.searchsorted(hashes[candidates], side)
                for side in ("left", "right")
            )
            positions.append(np.repeat(candidates, stop - start))
            segments.append(concat_ranges(start, stop - start))
        return np.concatenate(positions), np.concatenate(segments)

    def _windows(self, words: HashedWords, row_offsets: np.ndarray) -> list[list[int]]:
        """Return row, item, start and end of the candidate windows, merging overlaps per item."""
        positions, segments = self._hits(words)
        items = self.piece_items[segments]
        rows = row_offsets.searchsorted(positions, "right") - 1
        aligned_starts = positions - self.piece_starts[segments]
        max_lengths = (
            self.offsets[items + 1] - self.offsets[items] + self.budgets[items]
        )
        starts = np.maximum(aligned_starts - self.budgets[items], row_offsets[rows])
        ends = np.minimum(aligned_starts + max_lengths, row_offsets[rows + 1])
        order = np.lexsort((ends, starts, items))
        rows = rows[order]
        items = items[order]
        starts = starts[order]
        ends = ends[order]
        run_starts, run_lengths = find_runs(
            items, np.cumsum(starts >= np.roll(ends, 1))
        )
        windows = (
            rows[run_starts],
            items[run_starts],
            starts[run_starts],
            ends[run_starts + run_lengths - 1],
        )
        return [column.tolist() for column in windows]


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = 0.2,
    min_words: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``matches`` and ``contaminated`` columns for the items in ``benchmark`` (item_id, text).

    Words are runs of letters and digits, compared case-insensitively. An item of ``n`` words
    matches if some passage is within ``floor(n * max_error_rate)`` word edits of it. Each match
    holds the item id, the minimum edit distance and the end offset, in words, of the first passage
    at that distance.

    All input rows are preserved, and existing columns with these names are overwritten. Null texts
    have no matches. Null items and items shorter than ``min_words`` are ignored, since common
    phrases do not indicate leakage. Items that share an id are reported as one, and items without
    an id are reported with a null id.
    """
    if not 0 <= max_error_rate < 1 or min_words < 1:
        raise ValueError(
            "max_error_rate must be from 0 to below 1, and min_words positive"
        )
    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    items = items.filter(col("text").isNotNull()).distinct()
    n_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    n_passes = math.ceil(n_bytes / INDEX_BYTES)
    digest = sha2(text_column, 256)

    def match_bucket(bucket: int) -> DataFrame:
        bucket_items = items.filter(
            hash_bucket(n_passes, "item_id") == bucket
        ).toArrow()
        index = BenchmarkIndex.of(bucket_items, max_error_rate, min_words)
        match_udf = make_text_udf(index.matches, _MATCHES_TYPE, 8 * SLICE_BYTES)
        scanned_df = documents.select(
            text_column, match_udf(make_valid_utf8(text_column)).alias("found")
        )
        return store(
            scanned_df.filter(size("found") > 0).select(digest.alias("digest"), "found")
        ).rows

    matched_df = reduce(DataFrame.union, map(match_bucket, range(n_passes))).distinct()
    matches = sort_array(flatten(collect_list("found"))).alias("matches")
    matches_by_digest = LookupTable.of(
        matched_df.groupBy("digest").agg(matches), "digest"
    )
    keyed_df = documents.drop("matches").withColumn("contaminated", digest)
    joined_df = matches_by_digest.attach(keyed_df, on=["contaminated"], stored=True)
    return joined_df.withColumns(
        {
            "contaminated": col("matches").isNotNull(),
            "matches": coalesce("matches", array().cast(_MATCHES_TYPE)),
        }
    )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' bit-parallel algorithm. Bit ``i`` of ``vp`` or ``vn`` marks a positive or negative
    vertical delta between pattern prefixes of length ``i`` and ``i + 1``, so each column of the
    dynamic programming matrix takes only a few integer operations. ``hp`` and ``hn`` hold the
    horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vn = hp << 1 & d0 & full_mask
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _tokenize(texts: pa.Array) -> HashedWords:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WORD_BOUNDARY_PATTERN, r" \1 "
    )
    return HashedWords.of(TextBuffer.of(normalized), _IS_WORD_BYTE)
