"""Validate, cast and deduplicate raw log rows into clean events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    min_by,
    struct,
    when,
)

from tripfunnel.functions.events import is_labelled
from tripfunnel.functions.numbers import with_optimizer_barrier
from tripfunnel.functions.text import null_if_empty
from tripfunnel.functions.times import parse_date, parse_timestamp
from tripfunnel.schema import CLEAN_EVENTS, EVENT_FIELDS, TYPED_FIELDS
from tripfunnel.scratch import checkpoint_as_parquet

# Deduplication key: typed rows match on these columns if and only if their raw fields match. The
# flag distinguishes an imputed departure from an explicit one that equals the event time.
EVENT_DEDUP_COLUMNS = {**TYPED_FIELDS, "departure_filled": "boolean"}

REJECT_REASONS = ("no_user", "bad_ts", "bad_date")
LATE_AFTER_SECONDS = 3600


def clean_events(log: DataFrame) -> DataFrame:
    """Return one typed row per valid event, keeping the lowest ``seq`` among its duplicates."""
    return distinct_events(usable_rows(log)).select(*CLEAN_EVENTS)


def usable_rows(log: DataFrame) -> DataFrame:
    """Return the valid rows, typed but not deduplicated. Requires no shuffle.

    A missing departure is interpreted as "from now on", so it defaults to the event time.
    Empty strings become null; no other value is changed.
    """
    return _cast_event_fields(log.filter(reject_reason().isNull()))


def split_valid_and_rejected(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``usable_rows`` and ``get_rejected_rows`` in one scan, checkpointed for reuse."""
    raw_struct = when(isnotnull("reason"), struct(*log.columns)).alias("raw")
    flagged_df = log.withColumn(
        "reason", with_optimizer_barrier(reject_reason())
    ).select("*", raw_struct)
    checkpointed_df = checkpoint_as_parquet(
        _cast_event_fields(flagged_df).select(
            "seq", *EVENT_DEDUP_COLUMNS, "reason", "raw"
        )
    )
    valid_df = checkpointed_df.filter(isnull("reason")).drop("reason", "raw")
    return valid_df, checkpointed_df.filter(isnotnull("reason")).select(
        "raw.*", "reason"
    )


def get_rejected_rows(log: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``usable_rows``, with a ``reason`` column."""
    return log.withColumn("reason", reject_reason()).filter(isnotnull("reason"))


def distinct_events(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate valid rows, keeping the lowest ``seq`` and computing any extra ``aggregates``."""
    return rows.groupBy(*EVENT_DEDUP_COLUMNS).agg(
        F.min("seq").alias("seq"), *aggregates
    )


def reject_reason() -> Column:
    """Return the first of ``REJECT_REASONS`` that applies to a raw row, or null if it is valid."""

    def is_malformed(date: Column) -> Column:
        return (date != "") & parse_date(date).isNull()

    return (
        when(isnull("user_id"), "no_user")
        .when(parse_timestamp(col("ts")).isNull(), "bad_ts")
        .when(is_malformed(col("date_from")) | is_malformed(col("date_to")), "bad_date")
    )


def build_quality_report(
    log: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count duplicate, rejected and clean rows per arrival day, plus issues in the clean rows."""
    received_day = col("received_at").cast("date").alias("received_day")
    deduplicated_df = (
        _nullify_empty_strings(log)
        .groupBy(*EVENT_FIELDS)
        .agg(min_by("received_at", "seq").alias("received_at"))
        .withColumn("reason", reject_reason())
    )
    is_clean = isnull("reason")
    delay = col("received_at") - col("ts").try_cast("timestamp_ntz")
    metric_conditions = {
        **{f"n_{reason}": col("reason") == reason for reason in REJECT_REASONS},
        "n_clean": is_clean,
        "n_departure_filled": is_clean & isnull("date_from"),
        "n_unlabelled": is_clean & ~is_labelled(),
        "n_late": is_clean & (delay > make_dt_interval(secs=lit(late_after_seconds))),
    }
    quality_counts = deduplicated_df.groupBy(received_day).agg(
        count("*").alias("n_distinct"),
        *(
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    raw_counts = log.groupBy(received_day).agg(count("*").alias("n_rows"))

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    return (
        raw_counts.unionByName(quality_counts, allowMissingColumns=True)
        .groupBy("received_day")
        .agg(
            sum_or_zero("n_rows").alias("n_rows"),
            (sum_or_zero("n_rows") - sum_or_zero("n_distinct")).alias("n_repeated"),
            *(sum_or_zero(name).alias(name) for name in metric_conditions),
        )
    )


def _cast_event_fields(log: DataFrame) -> DataFrame:
    return _nullify_empty_strings(log).withColumns(
        {
            "ts": col("ts").try_cast("timestamp_ntz"),
            "date_from": coalesce("date_from", "ts").try_cast("timestamp_ntz"),
            "date_to": col("date_to").try_cast("timestamp_ntz"),
            "departure_filled": isnull("date_from"),
        }
    )


def _nullify_empty_strings(log: DataFrame) -> DataFrame:
    string_cols = (name for name, dtype in EVENT_FIELDS.items() if dtype == "string")
    return log.withColumns({name: null_if_empty(col(name)) for name in string_cols})
