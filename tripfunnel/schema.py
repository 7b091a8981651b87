"""Schemas of the tables that the jobs read and write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

# Fields a collector reports for each event. Together, all nine form the deduplication key.
EVENT_FIELDS = {
    "ts": "string",
    "event_type": "string",
    "user_id": "bigint",
    "date_from": "string",
    "date_to": "string",
    "origin": "string",
    "destination": "string",
    "num_adults": "int",
    "num_children": "int",
}

TRAVEL_LOG = {"seq": "bigint", **EVENT_FIELDS, "received_at": "timestamp_ntz"}

LOG_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "csv_text": "string",
}

AIRPORT_POINTS = {"iata_code": "string", "lat": "double", "lon": "double"}

COUNTRY_CACHE = {**AIRPORT_POINTS, "countries": "string"}

GEO_PLACES = {
    "place_id": "bigint",
    "lat": "double",
    "lon": "double",
    "country": "string",
}

SCORE_LOG = {
    "score_id": "bigint",
    "seq": "bigint",
    "model_name": "string",
    "ts": "timestamp_ntz",
    "booked": "int",
    "score": "double",
}

MODEL_TREES = {
    "round_no": "bigint",
    "nodes": "array<struct<feature:string,threshold:double,codes:array<string>,gain:double,"
    "left_child:int,right_child:int,leaf_value:double>>",
}

INPUT_TABLES = {
    "travel_log": TRAVEL_LOG,
    "log_files": LOG_FILES,
    "airport_points": AIRPORT_POINTS,
    "country_cache": COUNTRY_CACHE,
    "geo_places": GEO_PLACES,
    "score_log": SCORE_LOG,
    "model_trees": MODEL_TREES,
}

TYPED_FIELDS = {
    **EVENT_FIELDS,
    "ts": "timestamp_ntz",
    "date_from": "timestamp_ntz",
    "date_to": "timestamp_ntz",
}

CLEAN_EVENTS = {"seq": "bigint", **TYPED_FIELDS}

PREPARED_EVENTS = {
    **CLEAN_EVENTS,
    "event_type": "int",
    "origin": "int",
    "destination": "int",
    "lat_origin": "double",
    "lon_origin": "double",
    "countries_origin": "int",
    "lat_destination": "double",
    "lon_destination": "double",
    "countries_destination": "int",
}

TRIP_FEATURES = {
    "od_pair": "bigint",
    "distance": "int",
    "date_range": "int",
    "time_to_trip": "int",
    "ts_hour": "int",
    "ts_month": "int",
    "ts_weekday": "int",
    "date_from_month": "int",
    "date_from_weekday": "int",
    "date_to_month": "int",
    "date_to_weekday": "int",
}

CHANGE_FLAGS = (
    "d_origin",
    "d_destination",
    "d_od_pair",
    "d_num_adults",
    "d_num_children",
)

SEQUENCE_FEATURES = {
    "n_bookings": "bigint",
    **dict.fromkeys(CHANGE_FLAGS, "int"),
    "dt_ts": "double",
    "d_origin_dist": "double",
    "d_destination_dist": "double",
}

SESSION_FEATURES = {"attempt_n": "bigint", "n_od_pairs": "bigint"}

FEATURE_TABLE = {
    **PREPARED_EVENTS,
    **TRIP_FEATURES,
    **SEQUENCE_FEATURES,
    **SESSION_FEATURES,
}

VOCABULARIES = {"vocabulary": "string", "term": "string", "term_id": "int"}

# The model's target and its 25 input features, in the order used by summary reports.
TARGET = "event_type"
CONTINUOUS_INPUTS = (
    "date_from_month",
    "date_from_weekday",
    "date_to_month",
    "date_to_weekday",
    "ts_weekday",
    "num_adults",
    "num_children",
    "n_bookings",
    "n_od_pairs",
    "ts_hour",
    "distance",
    "date_range",
    "time_to_trip",
    "attempt_n",
    "dt_ts",
    "d_origin_dist",
    "d_destination_dist",
)
CODED_INPUTS = ("origin", "destination", "od_pair")
CATEGORICAL_INPUTS = (*CODED_INPUTS, *CHANGE_FLAGS)
MODEL_INPUTS = (*CONTINUOUS_INPUTS, *CATEGORICAL_INPUTS)

# Source types that can be losslessly cast to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def validate_schema(df: DataFrame, columns: ColumnTypes, table_name: str) -> None:
    """Raise a ``SchemaError`` listing any columns of ``df`` that are missing or have an incompatible type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in columns.items()
        if actual_types.get(column) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
