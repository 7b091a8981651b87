"""Skew-resistant window functions: running totals, row numbers and lag/lead values.

A standard window assigns each group to one task, which becomes a straggler when the group is a
crawler, a model or the whole table. This module range-partitions large groups into consecutive
*slices*. Windows are evaluated within each slice, then combined with a carryover table that holds
the contribution of the other slices in one row per slice.

Slice boundaries come from a sample. They affect only load balancing, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tripfunnel.functions.numbers import with_optimizer_barrier
from tripfunnel.scratch import materialize
from tripfunnel.session import (
    repartition_for_sort,
    get_shuffle_partitions,
    get_rows_per_slice,
    get_window_partitions,
)

SLICE_COLUMN = "_slice"
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SliceBoundaries:
    """The sort key values, in ascending order of ``columns``, at which a new slice starts."""

    columns: tuple[str, ...]
    points: tuple[dict, ...] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        n_rows: int,
        rows_per_slice: int | None = None,
    ) -> SliceBoundaries:
        """Sample boundaries for groups larger than two slices. ``n_rows`` may be an upper bound.

        ``rows_per_slice`` is the approximate slice size and defaults to ``get_rows_per_slice``.
        """
        columns = (*group, *order)
        rows_per_slice = rows_per_slice or get_rows_per_slice(df.sparkSession, n_rows)
        if n_rows <= 2 * rows_per_slice:
            return cls(columns)
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        window = Window.partitionBy(*group).orderBy(*order)
        # The sample has only a few dozen rows per slice, so a single task can rank it.
        sample = (
            df.select(*columns)
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .repartition(1)
        )
        ranked = sample.select(
            struct(*columns).alias("point"),
            (row_number().over(window) - 1).alias("n_before"),
            count("*").over(_unbounded_frame(window)).alias("n_sampled"),
        )
        boundary_rows = ranked.filter(
            f"n_sampled > {2 * samples_per_slice} AND n_before > 0 AND n_before % {samples_per_slice} = 0"
        )
        points_json = boundary_rows.agg(
            to_json(sort_array(collect_list("point")))
        ).first()[0]
        return cls(columns, tuple(json.loads(points_json)))

    @property
    def n_slices(self) -> int:
        return len(self.points) + 1

    def divide(self, key_col: str) -> Column:
        """Return whether a boundary falls on the row's value of the integer column ``key_col``."""
        return col(key_col).isin(sorted({point[key_col] for point in self.points}))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN`` by binary search, computing one bit of the slice id per step."""
        points_type = ArrayType(df.select(*self.columns).schema)
        sort_key = struct(*self.columns)
        higher_bits = col(SLICE_COLUMN)
        df = df.withColumn(SLICE_COLUMN, lit(0))
        for bit in reversed(range(len(self.points).bit_length())):
            pivots_json = json.dumps(self.points[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = get(from_json(lit(pivots_json), points_type), higher_bits)
            bit_value = when(pivot <= sort_key, 1).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, 2 * higher_bits + bit_value)
        # Prevent inlining into a downstream filter, which would double the expression size per bit.
        return df.withColumn(SLICE_COLUMN, with_optimizer_barrier(col(SLICE_COLUMN)))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition so that slice *i* is partition *i*. Use when every group has been split."""
        return df.repartitionById(self.n_slices, col(SLICE_COLUMN))


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and merged across slices."""

    def within(self, window: WindowSpec) -> Column:
        """Return the slice-local value, treating the slice as the whole group."""

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one slice that the other slices need."""

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return a slice's carryover, computed from the partial aggregates of its group."""

    def combined(self, local_value: Column, carryover: Column) -> Column:
        """Return the final value; ``carryover`` is null if no other slice contributes."""


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of ``value`` up to and including the current row."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_running_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(slice_window))

    def combined(self, local_value: Column, carryover: Column) -> Column:
        return local_value + coalesce(carryover, lit(0))


class GroupTotal(RunningSum):
    """The sum of ``value`` over the entire group."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_unbounded_frame(window))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(slice_window)) - summary


@dataclass(frozen=True)
class RunningMin:
    """The minimum of ``value`` up to and including the current row."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return F.min(self.value).over(_running_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.min(summary).over(_preceding_frame(slice_window))

    def combined(self, local_value: Column, carryover: Column) -> Column:
        return least(local_value, carryover)


@dataclass(frozen=True)
class PreviousRow:
    """A struct of the preceding row's ``columns``; null on the first row of a group."""

    columns: Sequence[str]

    def within(self, window: WindowSpec) -> Column:
        return lag(struct(*self.columns)).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(struct(*self.columns), sort_key)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def combined(self, local_value: Column, carryover: Column) -> Column:
        return coalesce(local_value, carryover)


@dataclass(frozen=True)
class NextValue:
    """The first non-null ``value`` after the current row."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return _lead_ignore_nulls(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return _lead_ignore_nulls(summary).over(slice_window)

    def combined(self, local_value: Column, carryover: Column) -> Column:
        return coalesce(local_value, carryover)


def add_window_measures(
    df: DataFrame, group: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``group`` and sorted ascending by ``order``.

    ``order`` must be unique within each group. An empty ``group`` means the whole table.
    """
    df, n_rows, _ = materialize(df)
    boundaries = SliceBoundaries.find(df, group, order, n_rows)
    if not boundaries.points:
        repartitioned = repartition_for_sort(df, n_rows, *group) if group else df
        return add_measures_by_group(repartitioned, group, order, measures)
    spark = df.sparkSession
    sliced = boundaries.assign(df)
    # An explicit partition count stops AQE from coalescing partitions that merely compress well.
    n_partitions = max(
        get_shuffle_partitions(spark), get_window_partitions(spark, n_rows)
    )
    repartitioned = sliced.repartition(n_partitions, *group, SLICE_COLUMN)
    return add_measures_by_slice(
        repartitioned, group, order, measures, summarized=sliced
    ).drop(SLICE_COLUMN)


def add_row_numbers(
    df: DataFrame, group: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_window_measures(df, group, order, **{output_col: RunningSum(lit(1))})


def add_measures_by_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Add the measures using a standard window, for groups that are known to be small."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def add_measures_by_slice(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
    summarized: DataFrame,
) -> DataFrame:
    """Add the measures to a DataFrame that already has ``SLICE_COLUMN``.

    The carryover between slices is computed from ``summarized``: either the same rows before the
    shuffle, or only the rows of the groups that were split.
    """
    windowed = add_measures_by_group(df, (*group, SLICE_COLUMN), order, measures)
    # Safe to broadcast: each boundary splits only one group, so it adds at most two carryover rows.
    carryover = broadcast(_compute_slice_carryover(summarized, group, order, measures))
    join_conditions = [
        col(key).eqNullSafe(col(f"_into.{key}")) for key in (*group, SLICE_COLUMN)
    ]
    combined = {
        name: measure.combined(col(name), col(f"_carried.{name}"))
        for name, measure in measures.items()
    }
    return (
        windowed.join(carryover, join_conditions, "left")
        .withColumns(combined)
        .drop("_into", "_carried")
    )


def _compute_slice_carryover(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one carryover row per slice, for groups that span multiple slices."""
    sort_key = struct(*order)
    summaries = df.groupBy(*group, SLICE_COLUMN).agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    slice_window = Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    carryover_cols = (
        measure.carried(col(name), slice_window).alias(name)
        for name, measure in measures.items()
    )
    return (
        summaries.select(
            struct(*group, SLICE_COLUMN).alias("_into"),
            count("*").over(_unbounded_frame(slice_window)).alias("_n_slices"),
            *carryover_cols,
        )
        .filter("_n_slices > 1")
        .select("_into", struct(*measures).alias("_carried"))
    )


def _lead_ignore_nulls(value: Column) -> Column:
    # SQL's LEAD ... IGNORE NULLS. Runs in linear time, unlike an UNBOUNDED FOLLOWING frame.
    return call_function("lead", value, lit(1), lit(None), lit(True))


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
