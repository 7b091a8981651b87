"""Jobs that build and refresh the feature table, its feature groups and its vocabularies."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by

from tripfunnel.functions.times import timestamp_ntz_literal
from tripfunnel.operators import cleaning, features, users, vocabulary
from tripfunnel.operators.splits import (
    DEFAULT_CUTOFFS,
    SplitCutoffs,
    get_labelled_examples,
    add_class_weights,
)
from tripfunnel.operators.timelines import Timelines
from tripfunnel.operators.vocabulary import CategoryEncoder
from tripfunnel.plans.context import JobContext
from tripfunnel.plans.geography.jobs import refresh_country_lookup
from tripfunnel.schema import MODEL_INPUTS, SEQUENCE_FEATURES, SESSION_FEATURES, TARGET
from tripfunnel.scratch import checkpoint
from tripfunnel.session import run_concurrently
from tripfunnel.sources.artifacts import FeatureSet
from tripfunnel.sources.tables import InputPaths
from tripfunnel.streaming.timelines import RevisedFeatureSink

PREVIEW_ROWS = 200
FEATURE_SOURCES = ("travel_log", "airport_points", "country_cache")

_log = logging.getLogger(__name__)

_INCREMENTAL_VOCABULARY_SCHEMA = {
    "term": "string",
    "term_id": "int",
    "first_day": "date",
}


def feature_generation_job(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    save: bool = True,
    row_limit: int | None = None,
    refresh_countries: bool = False,
    drop_single_event_users: bool = False,
    drop_repeat_bookings: bool = False,
) -> DataFrame:
    """Build the model-ready feature table from the raw log and the airport tables.

    With ``save``, the table is written with nulls preserved, along with its vocabularies and the
    rejected rows. The returned DataFrame fills missing numeric values with -1. ``row_limit`` keeps
    only the first events ordered by user and time; category ids are still fitted on all events.
    Row-limited runs are saved under ``trials``, which no other job reads. ``refresh_countries``
    rebuilds the country lookup first.
    """
    job = JobContext(spark, data_dir, results_dir)
    if refresh_countries:
        refresh_country_lookup(spark, data_dir, job.results.path)
    options = {
        "drop_single_event_users": drop_single_event_users,
        "drop_repeat_bookings": drop_repeat_bookings,
    }
    provenance = {
        "sources": job.sources(*FEATURE_SOURCES),
        "options": options,
        "row_limit": row_limit,
    }
    (valid_df, rejected_df), airports = run_concurrently(
        spark,
        lambda: cleaning.split_valid_and_rejected(job.log),
        lambda: checkpoint(job.airports()),
    )

    def build_timelines() -> Timelines:
        if row_limit is None:
            return Timelines.from_usable_rows(valid_df).without(*options.values())
        return users.get_first_events(job.log, row_limit).without(*options.values())

    timelines, encoder = run_concurrently(
        spark, build_timelines, lambda: CategoryEncoder.fit(valid_df, airports)
    )
    features_df = features.feature_table(timelines, encoder)
    if save:
        output_dir = job.results if row_limit is None else job.results / "trials"
        extra_tables = {
            "vocabularies": encoder.vocabularies,
            "quarantine": job.quarantine(rejected_df),
        }
        features_df = FeatureSet.store(
            output_dir, features_df, provenance, **extra_tables
        ).features()
    return features.fill_missing(features_df)


def find_current_feature_set(job: JobContext) -> FeatureSet | None:
    """Return the latest feature set, or None if it is missing or was built from different sources.

    The source check is skipped if the job has no raw input tables.
    """
    feature_set = FeatureSet.latest(job.results)
    if feature_set is None:
        return None
    provenance = feature_set.origin()
    if job.sources(*FEATURE_SOURCES) not in (None, provenance["sources"]):
        _log.warning(
            "passing over %s, which was built from other data", feature_set.version.path
        )
        return None
    if any(provenance["options"].values()):
        _log.warning(
            "%s was built with %s", feature_set.version.path, provenance["options"]
        )
    return feature_set


def get_or_build_feature_set(job: JobContext) -> FeatureSet:
    """Return the current feature set, building it with the previous version's options if needed."""
    if find_current_feature_set(job) is None:
        stale_feature_set = FeatureSet.latest(job.results)
        options = stale_feature_set.origin()["options"] if stale_feature_set else {}
        feature_generation_job(job.spark, job.data_dir, job.results.path, **options)
    return FeatureSet.latest(job.results)


def load_model_inputs(job: JobContext) -> DataFrame:
    """Load the model inputs for every event from the stored feature set."""
    feature_set = get_or_build_feature_set(job)
    return features.decode(feature_set.features(), feature_set.vocabularies())


def load_examples(job: JobContext, cutoffs: SplitCutoffs, *splits: str) -> DataFrame:
    """Load labelled events with their model inputs, split and weight, filtered to ``splits`` if given."""
    feature_set = get_or_build_feature_set(job)
    features_df = feature_set.features(*splits, cutoffs=cutoffs)
    weighted_df = add_class_weights(get_labelled_examples(features_df, cutoffs))
    examples = features.decode(weighted_df, feature_set.vocabularies())
    return examples.select(
        "seq", "user_id", "ts", "split", TARGET, "weight", *MODEL_INPUTS
    )


def feature_preview(
    spark: SparkSession, data_dir: InputPaths, *, row_limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Generate features for the first events ordered by user and time, without saving them."""
    job = JobContext(spark, data_dir)
    timelines, encoder = run_concurrently(
        spark, lambda: users.get_first_events(job.log, row_limit), job.codebook
    )
    preview = features.feature_table(timelines, encoder, "row_no")
    return features.fill_missing(
        preview.withColumn("row_no", col("row_no").cast("int"))
    )


def features_without_repeats(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Build the feature table, excluding single-event users and repeat bookings."""
    return feature_generation_job(
        spark,
        data_dir,
        save=False,
        drop_single_event_users=True,
        drop_repeat_bookings=True,
    )


def shared_vocabularies(
    spark: SparkSession, data_dir: InputPaths, results_dir: str | None = None
) -> DataFrame:
    """Write the airport code and country vocabularies shared by origin and destination."""
    job = JobContext(spark, data_dir, results_dir)
    used_airports = vocabulary.get_used_airports(
        cleaning.usable_rows(job.log), job.airports()
    )
    return (job.results / "vocabularies").store(
        "vocabularies", vocabulary.build_vocabularies(used_airports)
    )


def extend_airport_vocabulary(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Append new codes to the stored airport vocabulary, keeping existing ids stable.

    A new vocabulary is seeded with the codes received before the validation start date.
    """
    job = JobContext(spark, data_dir, results_dir)
    vocabulary_dir = job.results / "airport_vocabulary"
    first_received_at = min_by("received_at", "seq").alias("received_at")
    events = cleaning.distinct_events(cleaning.usable_rows(job.log), first_received_at)
    first_seen_df = checkpoint(vocabulary.get_first_seen_dates(events))

    def append_new_terms(terms: DataFrame, order_by: list[str]) -> None:
        existing_terms = vocabulary_dir.read_appended(
            "terms", _INCREMENTAL_VOCABULARY_SCHEMA
        )
        new_terms = vocabulary.index_new_terms(existing_terms, terms, order_by)
        if not new_terms.isEmpty():
            vocabulary_dir.store("terms", new_terms)

    if vocabulary_dir.latest() is None:
        append_new_terms(
            first_seen_df.filter(col("first_day") < cutoffs.val_start.date()), ["term"]
        )
    append_new_terms(first_seen_df, ["first_day", "term"])
    return vocabulary_dir.read_appended("terms", _INCREMENTAL_VOCABULARY_SCHEMA)


def prepared_events(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Enrich events with origin and destination geography, and encode label, airports and countries."""
    job = JobContext(spark, data_dir)
    return features.prepare_events(job.events(), job.codebook())


def trip_features(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Derive each event's route key, distance, trip length, lead time and calendar features."""
    job = JobContext(spark, data_dir)
    airports = job.positions().withColumn("countries", lit(None).cast("string"))
    encoder = CategoryEncoder.fit(cleaning.usable_rows(job.log), airports)
    return features.build_trip_features(job.events(), encoder)


def user_sequence_features(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Derive prior booking counts and changes since the previous event in each user's timeline."""
    job = JobContext(spark, data_dir)
    timelines, position_lookup = run_concurrently(
        spark, job.timelines, job.position_lookup
    )
    events = features.add_sequence_features(
        timelines.with_history().events(), position_lookup
    )
    return events.select("seq", "user_id", *SEQUENCE_FEATURES)


def session_features(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Count, for each event, the attempts and distinct routes since the user's last booking."""
    events = features.add_user_history(JobContext(spark, data_dir).timelines())
    return events.select("seq", "user_id", "n_bookings", *SESSION_FEATURES)


def latest_user_state(
    spark: SparkSession, data_dir: InputPaths, results_dir: str | None = None
) -> DataFrame:
    """Write the per-user state needed to compute features for each user's next event."""
    job = JobContext(spark, data_dir, results_dir)
    return (job.results / "user_state").store(
        "users", users.get_latest_user_state(job.timelines())
    )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally update the stored sequence and session features, handling late-arriving events.

    The log is ingested in three batches: events received before, during and after the validation
    period. Reprocessing events that are already in the table is a no-op.
    """
    job = JobContext(spark, data_dir, results_dir)
    sink = RevisedFeatureSink(job.results / "refreshed_features", job.position_lookup())
    received_at = col("received_at")
    start = timestamp_ntz_literal(cutoffs.val_start)
    end = timestamp_ntz_literal(cutoffs.val_end)
    for batch_filter in (
        received_at < start,
        (received_at >= start) & (received_at < end),
        received_at >= end,
    ):
        sink.apply(job.log.filter(batch_filter))
    return sink.read()
