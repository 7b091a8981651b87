"""User-level and session-level tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
)

from tripfunnel.functions.events import is_booking, undirected_route, format_route
from tripfunnel.operators.cleaning import clean_events, usable_rows
from tripfunnel.operators.ordering import (
    SliceBoundaries,
    RunningSum,
    add_measures_by_group,
    add_measures_by_slice,
)
from tripfunnel.operators.timelines import EVENT_TIME_ORDER, Timelines
from tripfunnel.scratch import materialize

_LAST_EVENT_COLUMNS = (
    "seq",
    "ts",
    "origin",
    "destination",
    "num_adults",
    "num_children",
)


def count_events_per_user(timelines: Timelines) -> DataFrame:
    """Count each user's events with a non-null ``event_type``."""
    return timelines.per_user(
        lambda events: events.groupBy("user_id").agg(
            count("event_type").alias("n_events")
        )
    )


def build_booking_sessions(timelines: Timelines) -> DataFrame:
    """Return one row per session: a run of attempts up to a booking or the user's last event."""

    def summarize(events: DataFrame) -> DataFrame:
        return events.groupBy("user_id", "n_bookings").agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.max(when(is_booking() | col("is_last"), col("seq"))).alias("last_seq"),
            count("*").alias("n_attempts"),
            count_distinct(undirected_route()).alias("n_routes"),
            F.max(is_booking()).alias("booked"),
        )

    return timelines.with_history().per_user(summarize)


def get_latest_user_state(timelines: Timelines) -> DataFrame:
    """Return each user's last event and open session.

    This is all the state needed to compute the features of the user's next event.
    """
    in_open_session = col("n_bookings") == col("user_bookings")
    is_new_open_route = in_open_session & col("is_new_route")
    # Collect a set, because different routes can format to the same string if a code has a dash.
    open_routes = sort_array(collect_set(when(is_new_open_route, format_route())))
    last_values = [
        F.max(when(col("is_last"), col(name))).alias(f"last_{name}")
        for name in _LAST_EVENT_COLUMNS
    ]

    def summarize(events: DataFrame) -> DataFrame:
        return (
            events.filter(col("is_last") | is_new_open_route)
            .groupBy("user_id")
            .agg(
                *last_values,
                F.max("user_bookings").alias("n_booked"),
                F.max(when(in_open_session, col("attempt_n")).otherwise(0)).alias(
                    "open_attempts"
                ),
                open_routes.alias("open_routes"),
            )
        )

    return timelines.with_history().with_sessions().per_user(summarize)


def sort_by_user_and_time(events: DataFrame) -> DataFrame:
    """Sort events by user and time, adding a global ``row_no`` and a per-user ``event_no``.

    One shuffle both numbers and sorts the rows: slice *i* becomes partition *i*, so the output
    files are globally sorted when read in file name order.
    """
    order = ("user_id", *EVENT_TIME_ORDER)
    events, n_rows, _ = materialize(events)
    boundaries = SliceBoundaries.find(events, (), order, n_rows)
    row_no, event_no = ({name: RunningSum(lit(1))} for name in ("row_no", "event_no"))
    if boundaries.points:
        sliced = boundaries.assign(events)
        numbered = add_measures_by_slice(
            boundaries.spread(sliced), (), order, row_no, sliced
        )
        boundary_user_events = sliced.filter(boundaries.divide("user_id"))
        numbered = add_measures_by_slice(
            numbered, ["user_id"], EVENT_TIME_ORDER, event_no, boundary_user_events
        )
    else:
        numbered = add_measures_by_group(events, (), order, row_no)
        numbered = add_measures_by_group(
            numbered, ["user_id"], EVENT_TIME_ORDER, event_no
        )
    return numbered.select("row_no", "event_no", *events.columns).sortWithinPartitions(
        "row_no"
    )


def get_first_events(log: DataFrame, limit: int) -> Timelines:
    """Return timelines of the first ``limit`` cleaned events by user and time, with ``row_no``.

    These belong to at most ``limit`` users, so the rest of the log is neither cleaned nor sorted.
    """
    first_users = (
        usable_rows(log).select("user_id").distinct().orderBy("user_id").limit(limit)
    )
    max_user_id = first_users.agg(F.max("user_id")).first()[0]
    numbered = sort_by_user_and_time(
        clean_events(log.filter(col("user_id") <= lit(max_user_id)))
    )
    return Timelines.from_events(numbered.filter(col("row_no") <= limit))
