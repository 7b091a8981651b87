"""Per-group evaluation of predicted probabilities: loss, classification and calibration metrics.

Metric functions take ``scores``, any DataFrame with a probability ``score`` and a binary label
``booked``, and the names of the columns to group by. Rank-based metrics are in ``ranking``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tripfunnel.functions.scores import (
    DECISION_THRESHOLD,
    N_BINS,
    f1_score,
    histogram_bin,
    log_loss,
    reliability_bin,
    squared_error,
)


def is_valid_score() -> Column:
    """Return whether a logged row has a binary label and a score in [0, 1]; never null."""
    return coalesce(col("booked").isin(0, 1) & col("score").between(0, 1), lit(False))


def valid_scores(score_log: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return deduplicated valid scores: id, model, score, label and ``passthrough_cols``."""
    valid = score_log.filter(col("booked").isin(0, 1) & col("score").between(0, 1))
    return valid.select(
        "score_id", "model_name", "score", "booked", *passthrough_cols
    ).distinct()


def compute_log_loss(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute mean log loss, unweighted and with bookings weighted by the inverse booking rate."""
    totals = scores.groupBy(*group).agg(
        count("*").alias("n_rows"),
        F.sum("booked").alias("n_booked"),
        F.sum(log_loss() * col("booked")).alias("booked_loss"),
        F.sum(log_loss() * (1 - col("booked"))).alias("other_loss"),
    )
    n_rows = col("n_rows")
    n_booked = col("n_booked")
    positive_loss = col("booked_loss")
    negative_loss = col("other_loss")
    positive_weight = coalesce(try_divide(n_rows, n_booked), lit(1))
    weighted_loss = (positive_weight * positive_loss + negative_loss) / (
        positive_weight * n_booked + (n_rows - n_booked)
    )
    return totals.select(
        *group,
        n_rows,
        n_booked,
        ((positive_loss + negative_loss) / n_rows).alias("log_loss"),
        weighted_loss.alias("weighted_log_loss"),
    )


def compute_brier_score(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the Brier score, plus the mean score and the booking rate it should match."""
    return scores.groupBy(*group).agg(
        count("*").alias("n_rows"),
        avg(squared_error()).alias("brier"),
        avg("score").alias("mean_score"),
        avg("booked").alias("booking_rate"),
    )


def confusion_counts(threshold: Column | float = DECISION_THRESHOLD) -> list[Column]:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, positive being ``score > threshold``."""
    predicted = col("score") > threshold
    booked = col("booked") == 1
    return [
        count_if(~predicted & ~booked).alias("tn"),
        count_if(predicted & ~booked).alias("fp"),
        count_if(~predicted & booked).alias("fn"),
        count_if(predicted & booked).alias("tp"),
    ]


def compute_confusion_matrix(
    scores: DataFrame, group: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at ``threshold``."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    metrics = {
        "precision_score": try_divide(tp, tp + fp),
        "recall_score": try_divide(tp, tp + fn),
        "f1_score": f1_score(tp, fp, fn),
    }
    return scores.groupBy(*group).agg(*confusion_counts(threshold)).withColumns(metrics)


def compute_reliability_curve(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the mean score and booking rate per non-empty bin.

    ``falls`` flags bins whose booking rate is lower than the previous bin's.
    """
    rate = col("booking_rate")
    previous_rate = lag(rate).over(Window.partitionBy(*group).orderBy("bin"))
    return (
        scores.groupBy(*group, reliability_bin().alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg("score").alias("mean_score"),
            avg("booked").alias("booking_rate"),
        )
        .withColumn("falls", coalesce(rate < previous_rate, lit(False)))
    )


def compute_score_histogram(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count the scores in each bin, including empty bins."""
    counts = array(*(count_if(col("bin") == bin_index) for bin_index in range(N_BINS)))
    return (
        scores.withColumn("bin", histogram_bin())
        .groupBy(*group)
        .agg(counts.alias("counts"))
        .select(*group, posexplode("counts").alias("bin", "n_rows"))
    )


def calibration_report(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute a calibration plot's histogram, reliability curve and Brier score in one pass."""
    bin_totals = scores.groupBy(
        *group,
        histogram_bin().alias("histogram_bin"),
        reliability_bin().alias("reliability_bin"),
    ).agg(
        count("*").alias("n_rows"),
        F.sum("score").alias("score_sum"),
        F.sum("booked").alias("n_booked"),
        F.sum(squared_error()).alias("error_sum"),
    )

    def sum_in_bin(bin_col: str, value_col: str) -> Column:
        return F.sum(when(col(bin_col) == col("bin"), col(value_col)).otherwise(0))

    def mean_in_bin(value_col: str) -> Column:
        return try_divide(
            sum_in_bin("reliability_bin", value_col),
            sum_in_bin("reliability_bin", "n_rows"),
        )

    return (
        bin_totals.withColumn("bin", explode(sequence(lit(0), lit(N_BINS - 1))))
        .groupBy(*group, "bin")
        .agg(
            sum_in_bin("histogram_bin", "n_rows").alias("n_histogram"),
            sum_in_bin("reliability_bin", "n_rows").alias("n_reliability"),
            mean_in_bin("score_sum").alias("mean_score"),
            mean_in_bin("n_booked").alias("booking_rate"),
            (F.sum("error_sum") / F.sum("n_rows")).alias("brier"),
        )
    )
