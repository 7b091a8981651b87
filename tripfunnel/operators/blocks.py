"""Helpers for processing Arrow data on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_blocks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``n_rows`` rows to keep task memory bounded."""
    pending, n_pending = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending += batch.num_rows
        if n_pending >= n_rows:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending, n_pending = [], 0
    if n_pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def repeat_group_keys(
    table: pa.Table, group: Iterable[str], length: int
) -> dict[str, pa.Array]:
    """Return the group's key columns, each repeated to ``length`` rows."""
    return {name: pa.repeat(table[name][0], length) for name in group}


def mann_whitney_u(
    scores: np.ndarray,
    counts: np.ndarray,
    other_scores: np.ndarray,
    other_counts: np.ndarray,
) -> float:
    """Compute the count-weighted U statistic: pairs where ``scores`` is higher, ties as half."""
    order = np.argsort(other_scores, kind="stable")
    sorted_other = other_scores[order]
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(other_counts[order], dtype=float)]
    )
    n_below = cumulative_counts[sorted_other.searchsorted(scores, "left")]
    n_below_or_tied = cumulative_counts[sorted_other.searchsorted(scores, "right")]
    return float((counts * (n_below + n_below_or_tied)).sum() / 2)
