"""Airport dimension: one position and one country per airport code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tripfunnel.functions.geo import haversine_km, is_valid_coordinate
from tripfunnel.functions.numbers import with_optimizer_barrier, exact_sum
from tripfunnel.operators.lookups import LookupTable

# The geocoder was queried but returned no result. Treated as a regular country value.
NO_COUNTRY = "NA"
# Used in reports when the code is missing, has no position or was never geocoded.
UNKNOWN_COUNTRY = "UNKNOWN"

_ROUNDING_TOLERANCE_KM = 0.01


def get_valid_points(points: DataFrame) -> DataFrame:
    """Return the distinct points that have an airport code and valid coordinates."""
    return (
        points.filter(_reject_reason().isNull())
        .select("iata_code", "lat", "lon")
        .distinct()
    )


def get_rejected_points(points: DataFrame) -> DataFrame:
    """Return the rows rejected by ``get_valid_points``, with a ``reason`` column."""
    return points.withColumn("reason", _reject_reason()).filter(isnotnull("reason"))


def compute_airport_positions(points: DataFrame) -> DataFrame:
    """Compute the mean latitude and longitude for each airport code."""
    return (
        get_valid_points(points)
        .groupBy("iata_code")
        .agg(_exact_mean("lat"), _exact_mean("lon"))
    )


def add_country(airports: DataFrame, cache: DataFrame) -> DataFrame:
    """Add ``countries``: ``NO_COUNTRY`` for an empty geocoder result, null for a cache miss."""
    countries_df = cache.select("iata_code", normalized_country().alias("countries"))
    return airports.join(countries_df, "iata_code", "left")


def normalized_country() -> Column:
    """Return the cached ``countries`` value, with null or empty replaced by ``NO_COUNTRY``."""
    return when(col("countries") != "", col("countries")).otherwise(NO_COUNTRY)


def add_reported_country(
    events: DataFrame, airports: LookupTable, airport_col: str
) -> DataFrame:
    """Add ``origin_country`` or ``destination_country``, filling nulls with ``UNKNOWN_COUNTRY``."""
    country_col = f"{airport_col}_country"
    return airports.attach(events, [airport_col], {country_col: "countries"}).fillna(
        UNKNOWN_COUNTRY, [country_col]
    )


def airport_dimension(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Build one row per code with its points, point count, spread, mean position and country."""
    airports = (
        get_valid_points(points)
        .groupBy("iata_code")
        .agg(
            sort_array(collect_list(struct("lat", "lon"))).alias("lat_lon"),
            count("*").alias("n_points"),
            _exact_mean("lat"),
            _exact_mean("lon"),
        )
    )
    columns = ("iata_code", "lat_lon", "n_points", "max_distance", "lat", "lon")
    return add_country(_add_spread(airports).select(*columns), cache)


def _add_spread(airports: DataFrame) -> DataFrame:
    """Add the exact maximum pairwise distance of each code's points, without enumerating all pairs.

    The point farthest from the centroid and the point farthest from that one give a lower bound.
    By the triangle inequality, only points far enough from the centroid can exceed that bound, so
    only those candidates are compared, using array functions within the row.
    """

    def distance_km(a: Column, b: Column) -> Column:
        return haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])

    def max_distance_km(point: Column, points_col: str) -> Column:
        return array_max(transform(points_col, lambda other: distance_km(point, other)))

    def with_radius(point: Column) -> Column:
        return struct(
            distance_km(struct("lat", "lon"), point).alias("radius"),
            point.alias("point"),
        )

    outermost = col("_outermost")
    min_radius = (
        max_distance_km(outermost["point"], "lat_lon")
        - outermost["radius"]
        - _ROUNDING_TOLERANCE_KM
    )
    candidates = F.filter("_radii", lambda x: x["radius"] >= col("_least_radius"))[
        "point"
    ]
    return (
        airports.withColumn("_radii", transform("lat_lon", with_radius))
        .withColumn("_outermost", array_max("_radii"))
        .withColumn("_least_radius", with_optimizer_barrier(min_radius))
        .withColumn("_rim", candidates)
        .withColumn(
            "max_distance",
            array_max(transform("_rim", lambda p: max_distance_km(p, "_rim"))),
        )
    )


def _exact_mean(col_name: str) -> Column:
    return (exact_sum(col_name) / count("*")).alias(col_name)


def _reject_reason() -> Column:
    has_code = coalesce(col("iata_code") != "", lit(False))
    has_position = coalesce(is_valid_coordinate("lat", "lon"), lit(False))
    return when(~has_code, "no_code").when(~has_position, "bad_position")
