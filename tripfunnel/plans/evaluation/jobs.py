"""Jobs that evaluate and calibrate the scores in the score log.

Rows are deduplicated by ``score_id``. Rows without a binary label or a valid probability are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripfunnel.functions.scores import DECISION_THRESHOLD
from tripfunnel.models.calibration import (
    HELD_OUT,
    ISOTONIC,
    SIGMOID,
    compare_calibrations,
)
from tripfunnel.operators import metrics, ranking, sketches
from tripfunnel.operators.airports import add_reported_country
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.splits import DEFAULT_CUTOFFS, TEST, VAL, SplitCutoffs
from tripfunnel.plans.context import JobContext
from tripfunnel.session import run_concurrently
from tripfunnel.sources.tables import InputPaths

_MODEL_KEY = ["model_name"]
_MODEL_SPLIT_KEY = ["model_name", "split"]
_CALIBRATED_COLUMNS = ["score_id", "model_name", "split", "score", "calibrated"]


def weighted_log_loss(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute unweighted and class-weighted log loss per model and split."""
    return metrics.compute_log_loss(_scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY)


def brier_score(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute the mean squared error of the predicted probabilities per model and split."""
    return metrics.compute_brier_score(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per model and split."""
    return metrics.compute_confusion_matrix(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY, threshold
    )


def reliability_curve(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compare mean score with booking rate in ten bins, and flag where the curve decreases."""
    return metrics.compute_reliability_curve(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )


def score_histogram(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Count scores in ten equal-width bins per model and split."""
    return metrics.compute_score_histogram(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )


def roc_curve(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute false and true positive rates at every threshold, per model and split."""
    return ranking.compute_roc_curve(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )


def roc_auc(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute the exact area under the ROC curve per model and split."""
    metrics_df = ranking.compute_score_metrics(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )
    return metrics_df.select(*_MODEL_SPLIT_KEY, "n_rows", "n_booked", "auc")


def auc_confidence_interval(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute a confidence interval for each AUC, accounting for the small number of bookings."""
    return ranking.compute_auc_interval(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )


def precision_recall_curve(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute precision and recall at every threshold, to show the trade-off for a target recall."""
    return ranking.compute_precision_recall_curve(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )


def average_precision(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute average precision, a metric suited to imbalanced classes, per model and split."""
    metrics_df = ranking.compute_score_metrics(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY
    )
    return metrics_df.select(
        *_MODEL_SPLIT_KEY, "n_rows", "n_booked", "average_precision"
    )


def lift_deciles(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Report how many bookings the top score deciles capture, per model and split."""
    return ranking.compute_lift_deciles(
        _scores(spark, data_dir, cutoffs), _MODEL_SPLIT_KEY, "score_id"
    )


def threshold_selection(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Tune each model's threshold for F1 on the validation split and evaluate it on the test split."""
    scores = JobContext(spark, data_dir).scores("ts")
    val_df = scores.filter(cutoffs.covers(VAL))
    test_df = scores.filter(cutoffs.covers(TEST))
    return ranking.tune_and_evaluate_thresholds(val_df, test_df, _MODEL_KEY)


def approx_daily_auc(
    spark: SparkSession, data_dir: InputPaths, results_dir: str | None = None
) -> DataFrame:
    """Write compact score summaries per model and day, and use them to estimate daily and cumulative AUC."""
    job = JobContext(spark, data_dir, results_dir)
    scores = job.scores(col("ts").cast("date").alias("event_day"))
    summaries = sketches.summarize_daily_scores(scores, _MODEL_KEY)
    return sketches.estimate_daily_auc(
        (job.results / "score_summaries").store("days", summaries), _MODEL_KEY
    )


def model_quality_by_country(spark: SparkSession, data_dir: InputPaths) -> DataFrame:
    """Compute ranking and calibration metrics per model and origin country, to find weak segments."""
    job = JobContext(spark, data_dir)
    origin_lookup, airport_lookup = run_concurrently(
        spark,
        lambda: LookupTable.of(job.events().select("seq", "origin"), "seq"),
        job.airport_lookup,
    )
    scores = add_reported_country(
        origin_lookup.attach(job.scores("seq")), airport_lookup, "origin"
    )
    group_cols = ["model_name", "origin_country"]
    metric_cols = ["n_rows", "n_booked", "mean_score", "brier", "auc"]
    return ranking.compute_score_metrics(scores, group_cols).select(
        *group_cols, *metric_cols
    )


def paired_model_comparison(
    spark: SparkSession, data_dir: InputPaths, *, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compare served models pairwise, using only the events scored by both."""
    return ranking.compare_models_pairwise(
        JobContext(spark, data_dir).scores("seq"), threshold
    )


def isotonic_calibration(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Fit class-weighted isotonic regression on each model's train split, and apply it."""
    return ISOTONIC.apply(_scores(spark, data_dir, cutoffs), _MODEL_KEY).select(
        *_CALIBRATED_COLUMNS
    )


def sigmoid_calibration(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Fit class-weighted Platt scaling on each model's train split, and apply it."""
    return SIGMOID.apply(_scores(spark, data_dir, cutoffs), _MODEL_KEY).select(
        *_CALIBRATED_COLUMNS
    )


def calibration_method_comparison(
    spark: SparkSession,
    data_dir: InputPaths,
    *,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compare raw scores with three calibration methods on the test split."""
    return compare_calibrations(
        _scores(spark, data_dir, cutoffs), _MODEL_KEY, [ISOTONIC, SIGMOID, HELD_OUT]
    )


def _scores(
    spark: SparkSession, data_dir: InputPaths, cutoffs: SplitCutoffs
) -> DataFrame:
    return JobContext(spark, data_dir).scores(cutoffs.split().alias("split"))
