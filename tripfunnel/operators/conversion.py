"""Search-to-booking conversion reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tripfunnel.functions.events import is_booking, is_labelled, label, undirected_route
from tripfunnel.functions.geo import haversine_km
from tripfunnel.functions.times import SECONDS_PER_DAY, seconds_between
from tripfunnel.operators.airports import NO_COUNTRY, add_reported_country
from tripfunnel.operators.cleaning import EVENT_DEDUP_COLUMNS, usable_rows
from tripfunnel.operators.features import (
    time_to_trip,
    add_change_features,
    add_user_history,
)
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.ordering import RunningSum, GroupTotal, add_window_measures
from tripfunnel.operators.timelines import Timelines
from tripfunnel.schema import CHANGE_FLAGS
from tripfunnel.scratch import checkpoint

# Attempt numbers at or above this value share a single bucket.
MAX_ATTEMPT_BUCKET = 20
CONVERSION_HORIZON_SECONDS = SECONDS_PER_DAY


def compute_search_outcomes(
    timelines: Timelines, log_end: Column, horizon_seconds: int
) -> DataFrame:
    """Return each search with the user's next booking and whether it converted within the horizon.

    ``converted`` is null if the log ends before the horizon has elapsed, even if a booking exists.
    Counting these censored searches would bias the last day towards fast conversions.
    """
    booking = when(is_booking(), struct("seq", "ts", undirected_route().alias("route")))
    searches = timelines.with_next(booking=booking).events().filter(label() == 0)
    seconds_to_booking = seconds_between(col("ts"), col("booking.ts"))
    horizon_elapsed = seconds_between(col("ts"), log_end) >= horizon_seconds
    same_route = coalesce(undirected_route() == col("booking.route"), lit(False))
    return searches.select(
        "seq",
        "user_id",
        col("booking.seq").alias("booking_seq"),
        seconds_to_booking.alias("seconds_to_booking"),
        when(isnotnull("booking"), same_route).alias("same_route"),
        when(
            horizon_elapsed, when(seconds_to_booking <= horizon_seconds, 1).otherwise(0)
        ).alias("converted"),
    )


def aggregate_by_attempt(
    timelines: Timelines, max_bucket: int = MAX_ATTEMPT_BUCKET
) -> DataFrame:
    """Compute the booking rate by number of attempts since the user's last booking."""
    buckets = (
        add_user_history(timelines)
        .filter(is_labelled())
        .groupBy(least("attempt_n", lit(max_bucket)).cast("int").alias("attempt_band"))
        .agg(
            *_traffic_aggregates(),
            _booking_rate(),
            avg("n_od_pairs").alias("mean_od_pairs"),
        )
    )
    cumulative_bookings = F.sum("n_booked").over(Window.orderBy("attempt_band"))
    total_bookings = F.sum("n_booked").over(Window.partitionBy())
    return buckets.withColumn(
        "cumulative_booked_share", try_divide(cumulative_bookings, total_bookings)
    )


def aggregate_by_change_pattern(timelines: Timelines) -> DataFrame:
    """Compute booking rate and median time since the previous event per set of change flags."""
    interval_counts = (
        add_change_features(timelines.with_history().events())
        .filter(is_labelled() & isnotnull("dt_ts"))
        .groupBy(*CHANGE_FLAGS, "dt_ts")
        .agg(*_traffic_aggregates())
    )
    return _aggregate_with_median(interval_counts, CHANGE_FLAGS, "dt_ts")


def aggregate_by_route(events: DataFrame, coordinates: LookupTable) -> DataFrame:
    """Compute traffic, users, booking rate, distance and median lead time per undirected route."""
    route_cols = ["code_a", "code_b"]
    trips = checkpoint(
        events.filter(is_labelled() & undirected_route().isNotNull()).select(
            *(undirected_route()[name].alias(name) for name in route_cols),
            "user_id",
            "event_type",
            time_to_trip().alias("time_to_trip"),
        )
    )
    lead_time_counts = trips.groupBy(*route_cols, "time_to_trip").agg(
        *_traffic_aggregates()
    )
    user_counts = trips.groupBy(*route_cols).agg(
        count_distinct("user_id").alias("n_users")
    )
    routes = _aggregate_with_median(lead_time_counts, route_cols, "time_to_trip").join(
        user_counts, route_cols
    )
    for suffix in "ab":
        coordinate_cols = {f"lat_{suffix}": "lat", f"lon_{suffix}": "lon"}
        routes = coordinates.attach(routes, [f"code_{suffix}"], coordinate_cols)
    return routes.select(
        *route_cols,
        (col("n_events") - col("n_booked")).alias("n_searches"),
        "n_booked",
        "n_users",
        "booking_rate",
        floor(haversine_km("lat_a", "lon_a", "lat_b", "lon_b"))
        .cast("int")
        .alias("distance"),
        "median_time_to_trip",
    )


def aggregate_by_country_pair(events: DataFrame, airports: LookupTable) -> DataFrame:
    """Compute traffic and booking rate per country pair, and rank each origin's destinations."""
    trips = events.filter(is_labelled())
    for role in ("origin", "destination"):
        trips = add_reported_country(trips, airports, role)
    country_pairs = trips.groupBy("origin_country", "destination_country").agg(
        *_traffic_aggregates(),
        count_distinct("user_id").alias("n_users"),
        _booking_rate(),
    )
    origin_window = Window.partitionBy("origin_country")
    rank_window = origin_window.orderBy(
        desc("n_booked"), desc("n_events"), "destination_country"
    )
    return country_pairs.withColumns(
        {
            "origin_share": col("n_events") / F.sum("n_events").over(origin_window),
            "destination_rank": row_number().over(rank_window),
        }
    )


def find_unknown_airports(raw_log: DataFrame, airports: LookupTable) -> DataFrame:
    """Return airport codes in a raw log that lack coordinates or a country, with usage counts.

    Deduplication runs after filtering, so only the few affected rows are shuffled.
    """
    events = usable_rows(raw_log).withColumn("event", struct(*EVENT_DEDUP_COLUMNS))
    airport_refs = events.unpivot(
        "event", ["origin", "destination"], "role", "iata_code"
    )
    problem = (
        when(isnull("lat"), "no_position")
        .when(isnull("countries"), "not_cached")
        .when(col("countries") == NO_COUNTRY, "no_country")
    )
    return (
        airports.attach(airport_refs.filter(isnotnull("iata_code")))
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .select("iata_code", "problem", "role", "event")
        .distinct()
        .groupBy("iata_code", "problem")
        .agg(
            count_if(col("role") == "origin").alias("n_as_origin"),
            count_if(col("role") == "destination").alias("n_as_destination"),
            count_distinct("event.user_id").alias("n_users"),
        )
    )


def _traffic_aggregates() -> list[Column]:
    return [count("*").alias("n_events"), count_if(is_booking()).alias("n_booked")]


def _booking_rate() -> Column:
    return (count_if(is_booking()) / count("*")).alias("booking_rate")


def _aggregate_with_median(
    counts: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Roll up per-(group, value) ``counts`` to group level, with the exact median of the value.

    The built-in median would hold all of a group's values in a single task's memory.
    """
    n_events = col("n_events")
    cumulative = add_window_measures(
        counts,
        group,
        [value_col],
        reached=RunningSum(n_events),
        size=GroupTotal(n_events),
    )
    running_count = col("reached")
    group_size = col("size")
    spans_median = (2 * (running_count - n_events) <= group_size) & (
        2 * running_count >= group_size
    )
    return cumulative.groupBy(*group).agg(
        F.sum("n_events").alias("n_events"),
        F.sum("n_booked").alias("n_booked"),
        (F.sum("n_booked") / F.sum("n_events")).alias("booking_rate"),
        avg(when(spans_median, col(value_col))).alias(f"median_{value_col}"),
    )
