"""Event-level features: trip attributes, changes since the previous event, and session counters.

Features come in two forms. The *feature table* is the persisted form and encodes airports and
routes as vocabulary ids. *Model inputs* represent them as strings, which is how tree models
identify categories, so a model stays valid when a vocabulary is refitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, hour, month, weekday, when

from tripfunnel.functions.events import label, undirected_route, route_key, format_route
from tripfunnel.functions.geo import haversine_km
from tripfunnel.functions.times import days_between, seconds_between
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.timelines import Timelines
from tripfunnel.operators.vocabulary import (
    AIRPORT_VOCABULARY,
    CategoryEncoder,
    get_vocabulary_terms,
)
from tripfunnel.schema import FEATURE_TABLE, PREPARED_EVENTS, TARGET, TRIP_FEATURES

# Sentinel that replaces null numeric values in model inputs.
MISSING_VALUE = -1

_AIRPORT_ROLES = ("origin", "destination")


def feature_table(
    timelines: Timelines, encoder: CategoryEncoder, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` followed by all encoded features, with nulls preserved."""
    features = add_all_features(add_user_history(timelines), encoder.airports)
    return encode(features, encoder).select(*passthrough_cols, *FEATURE_TABLE)


def prepare_events(events: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Enrich cleaned events with airport geography and encode the label, airports and countries."""
    return encode(join_airports(events, encoder.airports), encoder).select(
        *PREPARED_EVENTS
    )


def build_trip_features(events: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Build the features that do not depend on user history."""
    features = add_trip_features(join_airports(events, encoder.airports))
    return encode(features, encoder).select("seq", *TRIP_FEATURES)


def model_inputs(events: DataFrame, coordinates: LookupTable) -> DataFrame:
    """Build model inputs and the label from events with user history. No vocabulary is needed."""
    features = add_all_features(events, coordinates)
    return fill_missing(
        features.withColumns({TARGET: label(), "od_pair": format_route()})
    )


def decode(features: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Decode a feature table into model inputs and the label."""
    airport_codes = LookupTable.of(
        get_vocabulary_terms(vocabularies, AIRPORT_VOCABULARY), "term_id"
    )
    for role in _AIRPORT_ROLES:
        encoded = features.withColumnRenamed(role, "_term_id")
        features = airport_codes.attach(encoded, ["_term_id"], {role: "term"}).drop(
            "_term_id"
        )
    return fill_missing(features.withColumn("od_pair", format_route()))


def add_user_history(timelines: Timelines) -> DataFrame:
    """Return events with their previous event, prior bookings and session counters."""
    return timelines.with_history().with_sessions().events()


def add_all_features(events: DataFrame, coordinates: LookupTable) -> DataFrame:
    """Add sequence and trip features to events that already have user history columns."""
    return add_trip_features(add_sequence_features(events, coordinates))


def add_sequence_features(events: DataFrame, coordinates: LookupTable) -> DataFrame:
    """Add both airports' coordinates and the changes since the ``previous`` event."""
    return add_airport_shift_distances(
        add_change_features(join_airports(events, coordinates)), coordinates
    )


def join_airports(events: DataFrame, airports: LookupTable) -> DataFrame:
    """Left-join both airports' attributes as ``lat_origin`` etc.; null for unknown codes."""
    for role in _AIRPORT_ROLES:
        columns = {f"{name}_{role}": name for name in airports.values}
        events = airports.attach(events, [role], columns)
    return events


def add_trip_features(events: DataFrame) -> DataFrame:
    """Add distance in whole km, trip duration, lead time and date parts.

    Requires the columns added by ``join_airports``.
    """
    distance_km = haversine_km(
        "lat_origin", "lon_origin", "lat_destination", "lon_destination"
    )
    time_cols = ("ts", "date_from", "date_to")
    return events.withColumns(
        {
            "distance": floor(distance_km).cast("int"),
            "date_range": days_between(col("date_from"), col("date_to")),
            "time_to_trip": time_to_trip(),
            "ts_hour": hour("ts"),
            **{f"{name}_month": month(name) for name in time_cols},
            **{f"{name}_weekday": weekday(name) for name in time_cols},
        }
    )


def time_to_trip() -> Column:
    """Return the whole days from the event to departure; a same-day search yields -1."""
    return days_between(col("ts"), col("date_from"))


def add_change_features(events: DataFrame) -> DataFrame:
    """Add the seconds since the ``previous`` event and flags for the fields that changed.

    A null on either side is treated as unchanged.
    """

    def change_flag(current: Column, previous: Column) -> Column:
        return when(current != previous, 1).otherwise(0)

    tracked_cols = ("origin", "destination", "num_adults", "num_children")
    return events.withColumns(
        {
            **{
                f"d_{name}": change_flag(col(name), col(f"previous.{name}"))
                for name in tracked_cols
            },
            "d_od_pair": change_flag(
                undirected_route(),
                undirected_route("previous.origin", "previous.destination"),
            ),
            "dt_ts": seconds_between(col("previous.ts"), col("ts")).cast("double"),
        }
    )


def add_airport_shift_distances(
    events: DataFrame, coordinates: LookupTable
) -> DataFrame:
    """Add the distance in km from each airport to its counterpart in the ``previous`` event.

    Requires the columns added by ``join_airports``.
    """
    for role in _AIRPORT_ROLES:
        distance_km = haversine_km("_lat", "_lon", f"lat_{role}", f"lon_{role}")
        events = (
            coordinates.attach(
                events, [f"previous.{role}"], {"_lat": "lat", "_lon": "lon"}
            )
            .withColumn(f"d_{role}_dist", distance_km)
            .drop("_lat", "_lon")
        )
    return events


def encode(events: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Encode the label, airports and route as integers.

    Requires the columns added by ``join_airports`` with ``encoder.airports``.
    """
    return events.withColumns(
        {
            TARGET: label(),
            **{role: col(f"id_{role}") for role in _AIRPORT_ROLES},
            "od_pair": route_key("id_origin", "id_destination", encoder.route_base),
        }
    )


def fill_missing(features: DataFrame) -> DataFrame:
    """Fill numeric nulls with ``MISSING_VALUE``. Null labels stay null to avoid a third class."""
    numeric_cols = [
        name for name, dtype in features.dtypes if dtype in ("int", "bigint", "double")
    ]
    return features.fillna(
        MISSING_VALUE, [name for name in numeric_cols if name != TARGET]
    )
