"""Ordered per-user event timelines, with handling for data skew.

Ordinary users are shuffled once, by user; deduplication, all windows and any per-user aggregation
reuse that shuffle. The few heavy users who would overload a task, such as crawlers, take a second
path that splits their timelines into slices. Both paths run the same steps and give equal results.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
)

from tripfunnel.functions.events import BOOK, is_booking, undirected_route
from tripfunnel.functions.times import days_between
from tripfunnel.operators.cleaning import distinct_events, usable_rows
from tripfunnel.operators.ordering import (
    SLICE_COLUMN,
    SliceBoundaries,
    WindowMeasure,
    NextValue,
    PreviousRow,
    RunningMin,
    RunningSum,
    GroupTotal,
    add_measures_by_group,
    add_measures_by_slice,
)
from tripfunnel.scratch import checkpoint, materialize
from tripfunnel.session import (
    TASK_ROWS_KEY,
    get_setting,
    get_rows_per_slice,
    get_window_partitions,
)

Transform = Callable[[DataFrame], DataFrame]

EVENT_TIME_ORDER = ("ts", "seq")

_USER_KEY = ("user_id",)
_USER_TIMESTAMP_KEY = ("user_id", "ts")
# A booking ends its session, so the number of earlier bookings identifies the session.
_SESSION_KEY = ("user_id", "n_bookings")
_TRIP_COLUMNS = ("origin", "destination", "num_adults", "num_children")
_TRIP_DATE_COLUMNS = ("date_from", "date_to")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Timelines:
    """Cleaned events, partitioned for per-user window operations.

    ``heavy`` holds the events of the users that ``cuts`` splits across slices, if any, and
    ``ordinary`` holds the rest.
    """

    ordinary: DataFrame
    heavy: DataFrame | None
    cuts: SliceBoundaries

    @classmethod
    def from_log(cls, log: DataFrame) -> Timelines:
        """Build timelines from a raw log, cleaning and deduplicating its rows."""
        sort_keys = log.filter(isnotnull("user_id")).select(
            "user_id", col("ts").try_cast("timestamp_ntz").alias("ts"), "seq"
        )
        n_rows = log.count()
        boundaries = _cuts(sort_keys, EVENT_TIME_ORDER, n_rows)
        return cls._lay_out(log, n_rows, boundaries, usable_rows, distinct_events)

    @classmethod
    def from_usable_rows(cls, rows: DataFrame) -> Timelines:
        """Build timelines from a materialized table of typed rows, removing duplicates."""
        n_rows = rows.count()
        boundaries = _cuts(rows, EVENT_TIME_ORDER, n_rows)
        return cls._lay_out(rows, n_rows, boundaries, _identity, distinct_events)

    @classmethod
    def from_events(
        cls,
        events: DataFrame,
        order: tuple[str, ...] = EVENT_TIME_ORDER,
        dedupe: Transform = _identity,
    ) -> Timelines:
        """Build timelines from typed events, which must be distinct unless ``dedupe`` is given."""
        events, n_rows, _ = materialize(events)
        boundaries = _cuts(events, order, n_rows)
        return cls._lay_out(events, n_rows, boundaries, _identity, dedupe)

    @classmethod
    def _lay_out(
        cls,
        rows: DataFrame,
        n_rows: int,
        boundaries: SliceBoundaries,
        parse: Transform,
        dedupe: Transform,
    ) -> Timelines:
        heavy = None
        n_partitions = get_window_partitions(rows.sparkSession, n_rows)
        if boundaries.points:
            is_heavy = boundaries.divide("user_id")
            rows, heavy = rows.filter(~is_heavy), parse(rows.filter(is_heavy))
            if dedupe is not _identity and _timestamp_groups_fit_in_task(boundaries):
                heavy = heavy.repartition(boundaries.n_slices, *_USER_TIMESTAMP_KEY)
            # Deduplicate before slicing, because duplicates may be the cause of the skew.
            heavy = boundaries.assign(dedupe(heavy))
        return cls(
            dedupe(parse(rows).repartition(n_partitions, "user_id")), heavy, boundaries
        )

    @property
    def order(self) -> tuple[str, ...]:
        """The columns that order one user's events."""
        return self.cuts.columns[len(_USER_KEY) :]

    def events(self) -> DataFrame:
        """Return all events as one DataFrame, including the columns added so far."""
        return self.per_user(lambda events: events.drop(SLICE_COLUMN))

    def per_user(self, transform: Transform) -> DataFrame:
        """Apply ``transform`` to ordinary and heavy users and union the results.

        The transform must never combine rows of different users.
        """
        result = transform(self.ordinary)
        return (
            result if self.heavy is None else result.unionByName(transform(self.heavy))
        )

    def with_history(
        self, bookings: Column | None = None, **next_values: Column
    ) -> Timelines:
        """Add user history columns to each event.

        ``n_bookings`` counts the user's earlier bookings and ``user_bookings`` all of them.
        ``previous`` holds the timestamp, airports and passenger counts of the preceding event, and
        ``is_last`` flags the user's last event. ``bookings`` overrides the number of bookings a row
        represents. Any ``next_values`` are added as in ``with_next``, in the same pass.
        """
        bookings = is_booking().cast("int") if bookings is None else bookings
        temp_measures = {
            "_bookings_so_far": RunningSum(bookings),
            "_events_so_far": RunningSum(lit(1)),
            "_events": GroupTotal(lit(1)),
        }
        derived_cols = {
            "n_bookings": col("_bookings_so_far") - bookings,
            "is_last": col("_events_so_far") == col("_events"),
        }
        output_measures = {
            "previous": PreviousRow(("ts", *_TRIP_COLUMNS)),
            "user_bookings": GroupTotal(bookings),
        }
        output_measures |= {
            name: NextValue(value) for name, value in next_values.items()
        }
        windowed = self._scan(_USER_KEY, **output_measures, **temp_measures)
        return windowed._map(
            lambda events: events.withColumns(derived_cols).drop(*temp_measures)
        )

    def with_sessions(
        self, attempts: Column | None = None, start_col: str = "ts"
    ) -> Timelines:
        """Add running session statistics to each event. Call ``with_history`` first.

        ``attempt_n`` and ``n_od_pairs`` count the session's events and distinct routes so far,
        ``started_at`` is its earliest timestamp so far, and ``is_new_route`` flags a route's first
        occurrence in it. For a row that represents several events, ``attempts`` and ``start_col``
        give their count and earliest timestamp.
        """
        return self._map(
            self._mark_new_routes, self._mark_new_routes_across_slices
        )._scan(
            _SESSION_KEY,
            attempt_n=RunningSum(lit(1) if attempts is None else attempts),
            n_od_pairs=RunningSum(col("is_new_route").cast("int")),
            started_at=RunningMin(col(start_col)),
        )

    def with_next(self, **values: Column) -> Timelines:
        """Add a column per keyword with the first non-null value among the user's later events."""
        return self._scan(
            _USER_KEY, **{name: NextValue(value) for name, value in values.items()}
        )

    def without(
        self, single_event_users: bool = False, repeat_bookings: bool = False
    ) -> Timelines:
        """Filter out noise. Both conditions are evaluated on the unfiltered timelines.

        ``single_event_users`` drops users with fewer than two events with a non-null type.
        ``repeat_bookings`` drops bookings that directly follow a booking of the same trip, such as
        after a double click.
        """
        if not (single_event_users or repeat_bookings):
            return self
        predicate = lit(True)
        if single_event_users:
            predicate &= col("_typed_events") >= 2
        if repeat_bookings:
            predicate &= ~_is_repeat_booking(col("_before"))
        temp_measures = {
            "_typed_events": GroupTotal(isnotnull("event_type").cast("int")),
            "_before": PreviousRow(("event_type", *_TRIP_COLUMNS, *_TRIP_DATE_COLUMNS)),
        }
        return self._scan(_USER_KEY, **temp_measures)._map(
            lambda events: events.filter(predicate).drop(*temp_measures)
        )

    def _map(
        self, transform: Transform, heavy_transform: Transform | None = None
    ) -> Timelines:
        heavy = (
            None if self.heavy is None else (heavy_transform or transform)(self.heavy)
        )
        return replace(self, ordinary=transform(self.ordinary), heavy=heavy)

    def _scan(self, group: tuple[str, ...], **measures: WindowMeasure) -> Timelines:
        return self._map(
            lambda rows: add_measures_by_group(rows, group, self.order, measures),
            lambda rows: add_measures_by_slice(
                self.cuts.spread(rows), group, self.order, measures, rows
            ),
        )

    def _mark_new_routes(self, events: DataFrame, *partition_cols: str) -> DataFrame:
        has_route = undirected_route().isNotNull()
        codes = _route_codes()
        route_window = Window.partitionBy(
            *_SESSION_KEY, *partition_cols, has_route, *codes
        ).orderBy(*self.order)
        return events.withColumn(
            "is_new_route", has_route & (row_number().over(route_window) == 1)
        )

    def _mark_new_routes_across_slices(self, events: DataFrame) -> DataFrame:
        # Only a route's first occurrence in each slice can be its first in the session, so the
        # second window sees one row per slice even if a crawler searches the same route all day.
        marked_per_slice = checkpoint(self._mark_new_routes(events, SLICE_COLUMN))
        candidates = marked_per_slice.filter("is_new_route")
        candidates = candidates.repartition(
            self.cuts.n_slices, *_SESSION_KEY, *_route_codes()
        )
        return self._mark_new_routes(candidates).unionByName(
            marked_per_slice.filter("NOT is_new_route")
        )


def _cuts(events: DataFrame, order: tuple[str, ...], n_rows: int) -> SliceBoundaries:
    """Find the slice boundaries for long timelines.

    A task buffers its slice once per window, so the slice size is capped at the task row limit.
    """
    spark = events.sparkSession
    slice_size = min(
        get_rows_per_slice(spark, n_rows), get_setting(spark, TASK_ROWS_KEY)
    )
    return SliceBoundaries.find(events, _USER_KEY, order, n_rows, slice_size)


def _timestamp_groups_fit_in_task(boundaries: SliceBoundaries) -> bool:
    """Return whether the boundaries show that each (user, timestamp) group fits in a task.

    Such a group contains all duplicates of an event. If it is too large, the duplicates must be
    reduced before the shuffle instead, which a plain aggregate does through partial aggregation.
    """
    if boundaries.columns[: len(_USER_TIMESTAMP_KEY)] != _USER_TIMESTAMP_KEY:
        return False
    return len(
        {tuple(map(point.get, _USER_TIMESTAMP_KEY)) for point in boundaries.points}
    ) == len(boundaries.points)


def _route_codes() -> tuple[Column, Column]:
    return least("origin", "destination"), greatest("origin", "destination")


def _is_repeat_booking(previous: Column) -> Column:
    """Return whether this event and the previous one book the same trip. Nulls never match."""
    conditions = [
        is_booking(),
        previous["event_type"] == BOOK,
        *(previous[name] == col(name) for name in _TRIP_COLUMNS),
        *(days_between(previous[name], col(name)) == 0 for name in _TRIP_DATE_COLUMNS),
    ]
    return coalesce(reduce(operator.and_, conditions), lit(False))
