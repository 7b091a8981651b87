"""Jobs that report on sessions, routes, countries and audiences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_timestamp_ntz

from tripfunnel.operators import conversion, sketches, users
from tripfunnel.operators.cleaning import usable_rows
from tripfunnel.plans.context import JobContext
from tripfunnel.session import run_concurrently
from tripfunnel.sources.tables import InputPaths


def booking_sessions(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Summarize each session that ends in a booking, and each user's open session."""
    return users.build_booking_sessions(JobContext(spark, data_dir).timelines())


def search_outcomes(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    horizon_seconds: int = conversion.CONVERSION_HORIZON_SECONDS,
) -> DataFrame:
    """Link each search to the next booking and flag conversions within ``horizon_seconds``."""
    ctx = JobContext(spark, data_dir)
    max_ts_df = usable_rows(ctx.log).agg(F.max("ts").cast("string"))
    timelines, [log_end_ts] = run_concurrently(spark, ctx.timelines, max_ts_df.first)
    return conversion.compute_search_outcomes(
        timelines, to_timestamp_ntz(lit(log_end_ts)), horizon_seconds
    )


def conversion_by_attempt(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    last_band: int = conversion.MAX_ATTEMPT_BUCKET,
) -> DataFrame:
    """Report the booking rate by number of attempts since the last booking."""
    return conversion.aggregate_by_attempt(
        JobContext(spark, data_dir).timelines(), last_band
    )


def conversion_by_change_pattern(
    spark: SparkSession, data_dir: InputPaths
) -> DataFrame:
    """Report the booking rate by fields changed and time elapsed since a user's previous event."""
    return conversion.aggregate_by_change_pattern(
        JobContext(spark, data_dir).timelines()
    )


def route_conversion(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Report demand, audience, lead time and booking rate for every undirected route."""
    ctx = JobContext(spark, data_dir)
    return conversion.aggregate_by_route(ctx.events(), ctx.position_lookup())


def country_pair_conversion(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Report traffic and booking rate between countries, and rank each origin's destinations."""
    ctx = JobContext(spark, data_dir)
    return conversion.aggregate_by_country_pair(ctx.events(), ctx.airport_lookup())


def approx_destination_audience(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Estimate each destination's distinct users per day and over the trailing week."""
    return sketches.estimate_destination_audience(JobContext(spark, data_dir).events())
