"""Jobs that build the airport dimension and maintain the airport-to-country lookup."""

from pyspark.sql import DataFrame, SparkSession

from tripfunnel.operators import airports, conversion, geocoding
from tripfunnel.plans.context import JobContext
from tripfunnel.scratch import checkpoint
from tripfunnel.sources.artifacts import CountryLookup
from tripfunnel.sources.tables import InputPaths


def airport_dimension(
    spark: SparkSession, data_dir: InputPaths, results_dir: str | None = None
) -> DataFrame:
    """Write one row per airport code with its points, spread, mean coordinates and country."""
    job = JobContext(spark, data_dir, results_dir)
    points = job.table("airport_points")
    dimension = airports.airport_dimension(points, job.country_cache())
    with (job.results / "airport_dimension").publish() as version:
        written_tables = version.write_all(
            airports=dimension, quarantine=airports.get_rejected_points(points)
        )
    return written_tables["airports"]


def refresh_country_lookup(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    max_distance_km: float = geocoding.MAX_DISTANCE_KM,
) -> DataFrame:
    """Geocode every airport against the gazetteer, and save the lookup for later runs."""
    job = JobContext(spark, data_dir, results_dir)
    geocoded_df = geocoding.geocode(
        job.positions(), job.table("geo_places"), max_distance_km
    )
    return CountryLookup.store(job.results, checkpoint(geocoded_df)).explained()


def top_up_country_cache(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    max_distance_km: float = geocoding.MAX_DISTANCE_KM,
) -> DataFrame:
    """Geocode only the airports missing a country, and upsert the results into the stored lookup."""
    job = JobContext(spark, data_dir, results_dir)
    places = job.table("geo_places")
    updated_cache = geocoding.upsert_country_cache(
        job.country_cache(), job.positions(), places, max_distance_km
    )
    country_lookup = CountryLookup.store(job.results, checkpoint(updated_cache))
    return country_lookup.explained().select("iata_code", "countries", "outcome")


def country_cache_audit(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    max_distance_km: float = geocoding.MAX_DISTANCE_KM,
) -> DataFrame:
    """List cached countries that conflict with the gazetteer, which incremental updates never fix."""
    job = JobContext(spark, data_dir, results_dir)
    places = job.table("geo_places")
    return geocoding.find_country_mismatches(
        job.country_cache(), job.positions(), places, max_distance_km
    )


def unknown_airport_report(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """List logged airport codes that are missing coordinates or a country, with the affected traffic."""
    job = JobContext(spark, data_dir)
    return conversion.find_unknown_airports(job.log, job.airport_lookup())
