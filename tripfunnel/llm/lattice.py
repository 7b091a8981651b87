"""Subword segmentation: build each word's lattice with joins and decode it with Viterbi.

The edges of a word's lattice are its substrings that are vocabulary pieces, and the Viterbi
algorithm tracks the gain of the best path to each position. For a unigram model, a path's gain is
the sum of its pieces' log probabilities.

Byte-pair encoding (BPE) has no such additive score: it repeatedly applies the best-ranked
available merge, leftmost first. However, each piece represents the merges that build it, and of
two paths BPE takes the one containing the best-ranked merge that the other lacks. A merge that
outranks k others in its word is therefore given a gain of 2^k, which exceeds all of theirs
combined, so the best path equals the BPE segmentation.

The joins emit edges in word order, so the edges are decoded as a stream of bounded blocks and
never need to be sorted or grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
    when,
)

from tripfunnel.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tripfunnel.llm.pieces import Vocabulary
from tripfunnel.llm.texts import TextBuffer
from tripfunnel.operators.blocks import iter_blocks
from tripfunnel.scratch import create_local_dataframe

BLOCK_EDGES = 100_000

# Substrings at least this long are generated only if some piece has the same suffix of this length.
_STEM_LENGTH = 4
_GAIN_BITS = 63
_NO_PIECE = -1


class _PieceTable(NamedTuple):
    """Score, rank and last-merge split point of each piece, indexed by piece id.

    Index ``_NO_PIECE`` is used for out-of-vocabulary characters. ``cuts`` is None for a unigram
    model, and negative for pieces that BPE merges can never produce.
    """

    scores: np.ndarray
    ranks: np.ndarray
    cuts: np.ndarray | None
    byte_ids: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _PieceTable:
        ids, splits = list(vocabulary.ids.values()), None
        scores = np.full(max(ids) + 2, min(vocabulary.scores.values()), float)
        scores[ids] = [vocabulary.scores[piece] for piece in vocabulary.ids]
        if vocabulary.is_merge_ranked:
            splits = np.zeros(len(scores), np.int32)
            splits[ids] = [
                _find_last_merge_split(piece, vocabulary.scores)
                for piece in vocabulary.ids
            ]
        ranks = np.unique(-scores, return_inverse=True)[1]
        return cls(scores, ranks, splits, np.array(vocabulary.byte_ids, np.int32))


class _Edges(NamedTuple):
    """Lattice edges ordered by word, end and start. Positions are numbered across all words."""

    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    ids: np.ndarray

    def take(self, indices: np.ndarray) -> _Edges:
        return _Edges(*(column.take(indices) for column in self))


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize distinct, non-empty words into (word, ids). Unknown characters use byte fallback."""
    pieces = _PieceTable.of(vocabulary)
    ids = {
        p: n
        for p, n in vocabulary.ids.items()
        if pieces.cuts is None or pieces.cuts[n] >= 0
    }
    return _build_lattices(words, ids).mapInArrow(
        partial(_segment_batches, pieces), "word string, ids array<int>"
    )


def _build_lattices(words: DataFrame, ids: dict[str, int]) -> DataFrame:
    """Return one row per edge, ordered by word, end and start.

    The ``word`` column is null except on each word's first edge.
    """
    spark = words.sparkSession
    start = col("start")
    end = col("end")
    word = col("word")
    max_length_by_suffix = {
        piece[-_STEM_LENGTH:]: len(piece) for piece in sorted(ids, key=len)
    }
    suffixes = (
        {"stem": suffix, "longest": n}
        for suffix, n in max_length_by_suffix.items()
        if n >= _STEM_LENGTH
    )
    pieces = ({"piece": piece, "id": piece_id} for piece, piece_id in ids.items())
    # Both tables are bounded by the vocabulary size. Broadcast joins preserve the edge order.
    suffixes = broadcast(
        create_local_dataframe(spark, suffixes, {"stem": "string", "longest": "int"})
    )
    pieces = broadcast(
        create_local_dataframe(spark, pieces, {"piece": "string", "id": "int"})
    )
    suffix = substring(word, end - (_STEM_LENGTH - 1), _STEM_LENGTH)
    min_start = greatest(end - coalesce("longest", lit(_STEM_LENGTH - 1)), lit(0))
    return (
        words.select("word", explode(sequence(lit(1), length(word))).alias("end"))
        .withColumn("stem", when(end >= _STEM_LENGTH, suffix))
        .join(suffixes, "stem", "left")
        .withColumn("start", explode(sequence(min_start, end - 1)))
        .withColumn("piece", substring(word, start + 1, end - start))
        .join(pieces, "piece", "left")
        .filter(col("id").isNotNull() | (end == start + 1))
        .select(when(end == 1, word).alias("word"), "start", "end", "id")
    )


def _find_last_merge_split(piece: str, scores: dict[str, float]) -> int:
    """Return the split point of the last BPE merge that builds ``piece``, or -1 if unreachable."""
    boundaries, split = list(range(len(piece) + 1)), 0
    while candidates := [
        (-scores[piece[start:end]], split)
        for (start, split), (_, end) in pairwise(pairwise(boundaries))
        if piece[start:end] in scores
    ]:
        _, split = min(candidates)
        boundaries.remove(split)
    return split if len(boundaries) == 2 else -1


def _segment_batches(
    pieces: _PieceTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Segment words block by block, carrying over each block's possibly incomplete last word."""
    carryover = []
    for block in iter_blocks(batches, BLOCK_EDGES):
        rows = pa.concat_tables([*carryover, block])
        last_word_start = np.flatnonzero(rows["end"].to_numpy() == 1)[-1]
        carryover = [rows[last_word_start:]]
        if last_word_start:
            yield _segment_block(rows[:last_word_start], pieces)
    yield from (_segment_block(rows, pieces) for rows in carryover)


def _segment_block(rows: pa.Table, pieces: _PieceTable) -> pa.RecordBatch:
    words = rows["word"].drop_null().combine_chunks()
    starts = rows["start"].to_numpy()
    ends = rows["end"].to_numpy()
    bounds = np.append(np.flatnonzero(ends == 1), len(ends))
    word_indices = lengths_to_parent_indices(np.diff(bounds))
    word_offsets = lengths_to_offsets(ends[bounds[1:] - 1] + 1)
    ids = rows["id"].fill_null(_NO_PIECE).to_numpy()
    edges = _Edges(
        word_indices,
        word_offsets[word_indices] + starts,
        word_offsets[word_indices] + ends,
        ids,
    )
    backpointers = np.full(word_offsets[-1], -1)
    for indices, gains in _compute_edge_gains(edges, pieces):
        # Break ties in favour of the shorter last piece.
        best_edges = indices[_viterbi(edges.take(indices), gains, word_offsets)]
        np.maximum.at(backpointers, edges.targets[best_edges], best_edges)
    is_on_path = np.zeros(len(ends), bool)
    positions = word_offsets[1:] - 1
    while len(positions):
        path_edges = backpointers[positions]
        path_edges = path_edges[path_edges >= 0]
        is_on_path[path_edges], positions = True, edges.sources[path_edges]
    path = edges.take(np.flatnonzero(is_on_path))
    return pa.record_batch(
        {"word": words, "ids": _path_to_token_ids(path, TextBuffer.of(words), pieces)}
    )


def _compute_edge_gains(
    edges: _Edges, pieces: _PieceTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edge indices and gains, using Python ints for words whose gains overflow int64."""
    if pieces.cuts is None:
        yield np.arange(len(edges.ids)), pieces.scores[edges.ids]
        return
    n_merges = np.bincount(edges.words, edges.targets - edges.sources > 1)
    fits_int64 = (n_merges <= _GAIN_BITS)[edges.words]
    for indices, dtype in (
        (np.flatnonzero(fits_int64), np.int64),
        (np.flatnonzero(~fits_int64), object),
    ):
        if len(indices):
            yield indices, _compute_merge_gains(edges.take(indices), pieces, dtype)


def _compute_merge_gains(edges: _Edges, pieces: _PieceTable, dtype: type) -> np.ndarray:
    """Compute each edge's gain as that of its last merge plus those of the two merged edges."""
    lengths = edges.targets - edges.sources
    n_positions = edges.targets[-1] + 1
    merge_indices = np.flatnonzero(lengths > 1)
    merges = edges.take(merge_indices)
    sort_keys = merges.words * len(pieces.ranks) + pieces.ranks[merges.ids]
    sort_keys = (sort_keys * n_positions + merges.sources) * (
        lengths.max() + 1
    ) + lengths[merge_indices]
    n_outranked = (
        np.cumsum(np.bincount(merges.words))[merges.words]
        - 1
        - np.arange(len(merge_indices))
    )
    gains = np.zeros(len(lengths), dtype)
    gains[merge_indices[sort_keys.argsort()]] = 1 << n_outranked.astype(dtype)
    span_keys = edges.targets * n_positions + edges.sources
    for group in _group_indices_by_value(lengths[merge_indices]):
        _, sources, targets, ids = merges.take(group)
        splits = sources + pieces.cuts[ids]
        left = span_keys.searchsorted(splits * n_positions + sources)
        right = span_keys.searchsorted(targets * n_positions + splits)
        gains[merge_indices[group]] += gains[left] + gains[right]
    return gains


def _viterbi(edges: _Edges, gains: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the edges that end a best path from the start of their word."""
    best_gains = np.zeros(word_offsets[-1], gains.dtype)
    for group in _group_indices_by_value(edges.targets - word_offsets[edges.words]):
        targets = edges.targets[group]
        path_gains = best_gains[edges.sources[group]] + gains[group]
        best_gains[targets] = path_gains
        np.maximum.at(best_gains, targets, path_gains)
    return best_gains[edges.sources] + gains == best_gains[edges.targets]


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Group the indices of an array of small integers by value, in ascending order."""
    order = values.astype(np.min_scalar_type(values.max(initial=0))).argsort(
        kind="stable"
    )
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def _path_to_token_ids(
    path: _Edges, words: TextBuffer, pieces: _PieceTable
) -> pa.ListArray:
    char_offsets = np.append(np.flatnonzero(words.data >> 6 != 0b10), len(words.data))
    char_indices = path.sources - path.words
    is_fallback = path.ids == _NO_PIECE
    counts = np.where(
        is_fallback, char_offsets[char_indices + 1] - char_offsets[char_indices], 1
    )
    ids = np.repeat(path.ids, counts)
    fallback_bytes = words.data[
        concat_ranges(char_offsets[char_indices[is_fallback]], counts[is_fallback])
    ]
    ids[ids == _NO_PIECE] = pieces.byte_ids[fallback_bytes]
    return list_array(np.bincount(np.repeat(path.words, counts)), ids)
