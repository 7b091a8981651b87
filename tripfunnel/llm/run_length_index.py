"""A run-length Burrows-Wheeler transform (BWT) index for matching statistics on a text shard.

The BWT is stored as one symbol per run, and the suffix array is sampled only at run boundaries
(Gagie, Navarro and Prezza, 2020). Queries use backward search: while the BWT symbol equals the next
query symbol, the match is extended by one. On a mismatch, the search jumps to the nearest run
boundary with that symbol, above or below, whichever gives the longer match (Boucher et al., 2021).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripfunnel.llm.arrays import (
    RankBitVector,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from tripfunnel.llm.texts import TextBuffer

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1

_END_OF_INDEXED, _END_OF_QUERY = 256, 257
_SYMBOL_BITS = 9
_LANE_BYTES = 256


class RunLengthIndex(NamedTuple):
    """A run-length BWT index.

    ``heads`` and ``shifts`` list the runs in BWT order; the later fields list them by symbol.
    """

    symbols: np.ndarray
    run_starts: RankBitVector
    heads: np.ndarray
    shifts: np.ndarray
    sorted_runs: np.ndarray
    first_rows: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> RunLengthIndex:
        """Build an index over one or more texts. Matches never cross text boundaries."""
        symbols = _concat_with_terminators(texts, _END_OF_INDEXED)
        bwt_positions = (build_suffix_array(symbols) - 1) % len(symbols)
        bwt = symbols[bwt_positions]
        starts, lengths = find_runs(bwt)
        heads = bwt[starts]
        order = heads.argsort(kind="stable")
        first_rows = lengths_to_offsets(lengths[order])
        shifts = np.empty(len(starts), np.int32)
        shifts[order] = first_rows[:-1] - starts[order]
        return cls(
            symbols,
            RankBitVector.of(starts, len(symbols)),
            heads,
            shifts,
            heads[order].astype(np.int32) << _POSITION_BITS | order.astype(np.int32),
            first_rows,
            bwt_positions[starts[order]],
            bwt_positions[(starts + lengths - 1)[order]],
        )

    def matching_statistics(self, queries: TextBuffer, max_length: int) -> np.ndarray:
        """Return the longest match length starting at each query byte, capped at ``max_length``.

        Queries are split into overlapping lanes, which are searched in vectorized lockstep.
        """
        n_lanes = -(-queries.lengths // _LANE_BYTES)
        query_indices = lengths_to_parent_indices(n_lanes)
        starts = queries.offsets[query_indices] + _LANE_BYTES * concat_ranges(
            0, n_lanes
        )
        remaining = queries.offsets[query_indices + 1] - starts
        lanes = queries.cut(starts, np.minimum(remaining, _LANE_BYTES + max_length - 1))
        output_positions = concat_ranges(
            lanes.offsets[:-1] + np.arange(len(starts)),
            np.minimum(remaining, _LANE_BYTES),
        )
        return np.minimum(self._stream(lanes, max_length)[output_positions], max_length)

    def _stream(self, lanes: TextBuffer, max_length: int) -> np.ndarray:
        query = _concat_with_terminators(lanes, _END_OF_QUERY)
        query_windows = _windows(query, max_length)
        indexed_windows = _windows(self.symbols, max_length)
        longest_first = np.argsort(-lanes.lengths, kind="stable")
        positions = lanes.offsets[1:][longest_first] + longest_first
        rows = np.zeros_like(positions)
        lengths = np.zeros(len(positions), np.int32)
        statistics = np.zeros(len(query), np.int32)
        for n_active in len(positions) - np.cumsum(np.bincount(lanes.lengths))[:-1]:
            positions = positions[:n_active] - 1
            rows = rows[:n_active]
            query_symbols = query.take(positions)
            runs = self.run_starts.find(rows)[1] - 1
            rows = rows + self.shifts.take(runs)
            lengths = lengths[:n_active] + 1
            if len(
                mismatches := np.flatnonzero(self.heads.take(runs) != query_symbols)
            ):
                rows[mismatches], lengths[mismatches] = self._jump(
                    runs[mismatches],
                    query_windows[positions[mismatches]],
                    indexed_windows,
                )
            statistics[positions] = lengths
        return statistics

    def _jump(
        self, runs: np.ndarray, query_windows: np.ndarray, indexed_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT row and length of each window's best match at the nearest run boundaries."""
        below = self.sorted_runs.searchsorted(
            query_windows[:, 0].astype(np.int32) << _POSITION_BITS | runs
        )
        above = np.maximum(below - 1, 0)
        below = np.minimum(below, len(self.heads) - 1)
        lcp_above = _common_prefix_lengths(
            query_windows, indexed_windows[self.last_samples[above]]
        )
        lcp_below = _common_prefix_lengths(
            query_windows, indexed_windows[self.first_samples[below]]
        )
        last_above = self.first_rows[above + 1] - 1
        first_below = self.first_rows[below]
        rows = np.where(lcp_above > lcp_below, last_above, first_below)
        return rows, np.maximum(lcp_above, lcp_below)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    n, prefix_length = len(symbols), 2 * _POSITION_BITS // _SYMBOL_BITS
    if n > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols, not {n}")
    padded = np.pad(symbols.astype(np.int64) + 1, (0, prefix_length))
    keys = sum(
        padded[i : i + n] << _SYMBOL_BITS * (prefix_length - 1 - i)
        for i in range(prefix_length)
    )
    order = np.arange(n)
    tied = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    while len(tied):
        packed = np.sort(keys << _POSITION_BITS | order[tied])
        order[tied] = suffixes = packed & MAX_SYMBOLS
        starts, sizes = find_runs(packed >> _POSITION_BITS)
        ranks[suffixes] = np.repeat(tied[starts] + 1, sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] << _POSITION_BITS | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return order


def _concat_with_terminators(texts: TextBuffer, terminator: int) -> np.ndarray:
    return np.insert(texts.data.astype(np.uint16), texts.offsets[1:], terminator)


def _windows(symbols: np.ndarray, max_length: int) -> np.ndarray:
    return sliding_window_view(np.pad(symbols, (0, max_length + 1)), max_length + 1)


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    differs[:, -1] = True
    return differs.argmax(axis=1)
