"""Column expressions for event types, labels and routes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnotnull,
    least,
    struct,
    when,
)

# The two event types that have a label.
SEARCH = "search"
BOOK = "book"


def is_booking() -> Column:
    """Return whether ``event_type`` equals ``BOOK``; never null."""
    return col("event_type").eqNullSafe(BOOK)


def is_labelled() -> Column:
    """Return whether ``event_type`` equals ``SEARCH`` or ``BOOK``; never null."""
    return label().isNotNull()


def label() -> Column:
    """Return 0 for a search, 1 for a booking and null for any other ``event_type``."""
    event_type = col("event_type")
    return when(event_type == SEARCH, 0).when(event_type == BOOK, 1)


def undirected_route(
    origin: str = "origin", destination: str = "destination"
) -> Column:
    """Return both airport codes as a struct with ``code_a <= code_b``; null if either is null."""
    route = struct(
        least(origin, destination).alias("code_a"),
        greatest(origin, destination).alias("code_b"),
    )
    return when(_both_not_null(origin, destination), route)


def format_route(origin: str = "origin", destination: str = "destination") -> Column:
    """Format the undirected route as ``AAA-BBB``, the representation used by models."""
    route = concat_ws("-", least(origin, destination), greatest(origin, destination))
    return when(_both_not_null(origin, destination), route)


def route_key(origin_id: str, destination_id: str, base: int) -> Column:
    """Encode the undirected route as an integer key, unique as long as ``base`` exceeds every id."""
    min_id = least(origin_id, destination_id).cast("bigint")
    key = min_id * base + greatest(origin_id, destination_id)
    return when(_both_not_null(origin_id, destination_id), key)


def _both_not_null(origin: str, destination: str) -> Column:
    return isnotnull(origin) & isnotnull(destination)
