"""Jobs that profile the features and the train, validation and test splits.

They read the feature set in the results directory if it is up to date. Otherwise they compute
only the required features from the log, without saving them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripfunnel.operators import features, profiling, sketches, splits
from tripfunnel.operators.splits import (
    DEFAULT_CUTOFFS,
    SPLITS,
    TRAIN,
    SplitCutoffs,
    in_split,
)
from tripfunnel.plans.context import JobContext
from tripfunnel.plans.features.jobs import (
    find_current_feature_set,
    feature_generation_job,
)
from tripfunnel.schema import CONTINUOUS_INPUTS, TARGET
from tripfunnel.sources.tables import InputPaths


def feature_column_profile(
    spark: SparkSession, data_dir: InputPaths, results_dir: str | None = None
) -> DataFrame:
    """List every feature column with its role in the model, data type and cardinality."""
    return profiling.profile_columns(
        _build_features(JobContext(spark, data_dir, results_dir))
    )


def approx_column_profile(
    spark: SparkSession, data_dir: InputPaths, results_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of every feature column, without shuffling the values."""
    return sketches.estimate_distinct_counts(
        _build_features(JobContext(spark, data_dir, results_dir))
    )


def split_class_balance(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Report row count, bookings, positive class weight and new users for each split."""
    return splits.compute_class_balance(
        JobContext(spark, data_dir).timelines(), cutoffs
    )


def unseen_categories(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Count airports and routes in the validation and test splits that are absent from the train split."""
    return profiling.count_unseen_categories(
        JobContext(spark, data_dir).events(), cutoffs
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Estimate percentiles of each continuous feature per split, to help choose bins and bounds."""
    return sketches.estimate_feature_percentiles(
        _build_examples(JobContext(spark, data_dir, results_dir), cutoffs)
    )


def booking_rate_by_feature(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute the booking rate by decile of each continuous feature on the train split."""
    examples = _build_examples(JobContext(spark, data_dir, results_dir), cutoffs)
    return profiling.compute_booking_rate_by_decile(examples)


def feature_drift(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Measure each continuous feature's drift from the train split to the validation and test splits."""
    return profiling.compute_drift(
        _build_examples(JobContext(spark, data_dir, results_dir), cutoffs)
    )


def feature_correlation(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Correlate the continuous features with each other and the label, to find redundant features."""
    train_df = _build_examples(
        JobContext(spark, data_dir, results_dir), cutoffs, [TRAIN]
    )
    return profiling.compute_correlations(train_df, [*CONTINUOUS_INPUTS, TARGET])


def _build_features(job: JobContext) -> DataFrame:
    if feature_set := find_current_feature_set(job):
        return features.fill_missing(feature_set.features()).drop("seq")
    return feature_generation_job(
        job.spark, job.data_dir, job.results.path, save=False
    ).drop("seq")


def _build_examples(
    job: JobContext, cutoffs: SplitCutoffs, split_names: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the labelled events in ``split_names``, with their split and continuous features."""
    if feature_set := find_current_feature_set(job):
        inputs = features.fill_missing(
            feature_set.features(*split_names, cutoffs=cutoffs)
        )
    else:
        inputs = job.model_inputs()
    return splits.get_labelled_examples(inputs, cutoffs).filter(in_split(*split_names))
