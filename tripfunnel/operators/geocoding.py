"""Offline reverse geocoding: map coordinates to the country of the nearest gazetteer place."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tripfunnel.functions.geo import cartesian_km, haversine_km, is_valid_coordinate
from tripfunnel.operators.airports import NO_COUNTRY, normalized_country
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.scratch import checkpoint

MAX_DISTANCE_KM = 200.0

# Try a small radius first: where the gazetteer is dense, the full-radius search is never needed.
_SEARCH_RADIUS_FRACTIONS = (1 / 16, 1)
_GRID_CELL_COLUMNS = ("_x", "_y", "_z")


def geocode(
    airports: DataFrame, places: DataFrame, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Add the country, id and distance of each airport's nearest place within ``max_distance_km``.

    Ties are broken by the smallest place id. Unmatched airports get ``NO_COUNTRY``.
    The country can be wrong near a border, which is why the distance is also returned.
    """
    airports = checkpoint(airports.select("iata_code", "lat", "lon"))
    places = places.filter((col("country") != "") & is_valid_coordinate("lat", "lon"))
    unmatched, matches_by_radius = airports, []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        matches_by_radius.append(
            checkpoint(
                _find_nearest_place(unmatched, places, fraction * max_distance_km)
            )
        )
        unmatched = unmatched.join(matches_by_radius[-1], "iata_code", "left_anti")
    matches = reduce(DataFrame.unionByName, matches_by_radius)
    return airports.join(matches, "iata_code", "left").fillna(NO_COUNTRY, ["countries"])


def upsert_country_cache(
    cache: DataFrame,
    airports: DataFrame,
    places: DataFrame,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Geocode only the airports without a cached country and return the updated cache.

    The ``outcome`` column marks each row as 'inserted', 'retried' or 'kept'.
    """
    cache = cache.withColumn("countries", normalized_country())
    unresolved = (
        airports.join(cache.select("iata_code", "countries"), "iata_code", "left")
        .filter(isnull("countries") | (col("countries") == NO_COUNTRY))
        .withColumn(
            "outcome", when(isnull("countries"), "inserted").otherwise("retried")
        )
    )
    to_geocode = checkpoint(unresolved)
    geocoded = geocode(to_geocode, places, max_distance_km).select(*cache.columns)
    unchanged = cache.join(to_geocode, "iata_code", "left_anti").withColumn(
        "outcome", lit("kept")
    )
    return unchanged.unionByName(
        geocoded.join(to_geocode.select("iata_code", "outcome"), "iata_code")
    )


def find_country_mismatches(
    cache: DataFrame,
    airports: DataFrame,
    places: DataFrame,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Return the airports whose cached and geocoded countries are both known but differ."""
    cached = cache.select("iata_code", normalized_country().alias("cached_country"))
    geocoded = geocode(airports, places, max_distance_km).filter(
        col("countries") != NO_COUNTRY
    )
    return (
        geocoded.join(cached.filter(col("cached_country") != NO_COUNTRY), "iata_code")
        .withColumnRenamed("countries", "nearest_country")
        .filter("cached_country != nearest_country")
        .select(
            "iata_code", "cached_country", "nearest_country", "place_id", "distance_km"
        )
    )


def _find_nearest_place(
    airports: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Return the nearest place for each airport that has one within ``radius_km``.

    Uses a 3D grid with a cell size of ``radius_km``. Each place maps to one cell and each airport
    is exploded to its 27-cell neighbourhood, so an equi-join finds every candidate while reading
    each place only once.
    """
    cell_size_km = radius_km * (1 + 1e-9)
    grid_cell = dict(
        zip(
            _GRID_CELL_COLUMNS,
            (floor(x / cell_size_km) for x in cartesian_km("lat", "lon")),
            strict=True,
        )
    )
    for axis, index in grid_cell.items():
        airports = airports.withColumn(axis, explode(sequence(index - 1, index + 1)))
    candidates = LookupTable.of(airports, *_GRID_CELL_COLUMNS).attach(
        places.withColumns(grid_cell),
        columns={"iata_code": "iata_code", "from_lat": "lat", "from_lon": "lon"},
        how="inner",
        stored=True,
    )
    match_struct = struct("distance_km", "place_id", col("country").alias("countries"))
    return (
        candidates.withColumn(
            "distance_km", haversine_km("from_lat", "from_lon", "lat", "lon")
        )
        .filter(col("distance_km") <= radius_km)
        .groupBy("iata_code")
        .agg(F.min(match_struct).alias("nearest"))
        .select(
            "iata_code", "nearest.countries", "nearest.place_id", "nearest.distance_km"
        )
    )
