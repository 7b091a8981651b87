"""Probability calibration methods and their evaluation reports.

Score DataFrames must have ``split``, ``score`` and ``booked`` columns. One calibrator is fitted
per group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tripfunnel.models.isotonic import apply_isotonic, fit_isotonic
from tripfunnel.models.sigmoid import apply_sigmoid, fit_sigmoid
from tripfunnel.operators import metrics
from tripfunnel.operators.splits import SPLITS, TEST, TRAIN, VAL, in_split
from tripfunnel.scratch import checkpoint
from tripfunnel.session import run_concurrently

_METHODS = {
    "isotonic": (fit_isotonic, apply_isotonic),
    "sigmoid": (fit_sigmoid, apply_sigmoid),
}


@dataclass(frozen=True)
class Calibration:
    """Calibration settings: the method, the split to fit on, and whether to use class weights.

    Balanced calibration targets a balanced class distribution, as training does. Only unbalanced
    calibration targets the actual booking rate.
    """

    method: str = "isotonic"
    fit_on: str = TRAIN
    balanced: bool = True

    def __post_init__(self) -> None:
        if self.method not in _METHODS or self.fit_on not in SPLITS:
            raise ValueError(
                f"method must be one of {tuple(_METHODS)} and fit_on one of {SPLITS}"
            )

    def apply(
        self, scores: DataFrame, group: Sequence[str], to: Sequence[str] = SPLITS
    ) -> DataFrame:
        """Return the ``to`` splits with ``calibrated`` added; null if there was no data to fit."""
        fit_fn, apply_fn = _METHODS[self.method]
        calibrators = fit_fn(scores.filter(in_split(self.fit_on)), group, self.balanced)
        return apply_fn(scores.filter(in_split(*to)), calibrators, group)


ISOTONIC = Calibration()
SIGMOID = Calibration("sigmoid")
HELD_OUT = Calibration(fit_on=VAL, balanced=False)


def build_calibration_report(scores: DataFrame, calibration: Calibration) -> DataFrame:
    """Build a train/test calibration report for one model's original and calibrated scores."""
    scores = checkpoint(scores.withColumn("_model", lit(0)))
    variants = (
        calibration.apply(scores, ["_model"], to=(TRAIN, TEST))
        .filter(isnotnull("calibrated"))
        .withColumnRenamed("score", "original")
        .unpivot(["split", "booked"], ["original", "calibrated"], "variant", "score")
    )
    return metrics.calibration_report(variants, ["split", "variant"])


def compare_calibrations(
    scores: DataFrame, group: Sequence[str], calibrations: Sequence[Calibration]
) -> DataFrame:
    """Compute test mean probability and Brier score for original scores and each calibration."""
    scores = checkpoint(scores.select(*group, "split", "score", "booked"))

    def select_method_scores(df: DataFrame, method: str, score_col: str) -> DataFrame:
        columns = lit(method).alias("method"), col(score_col).alias("score")
        return df.filter(isnotnull(score_col)).select(*group, *columns, "booked")

    def calibrate_test_split(calibration: Calibration) -> DataFrame:
        test_df = calibration.apply(scores, group, to=[TEST])
        return select_method_scores(
            test_df, f"{calibration.method}_{calibration.fit_on}", "calibrated"
        )

    original_df = select_method_scores(
        scores.filter(in_split(TEST)), "original", "score"
    )
    calibrated_dfs = run_concurrently(
        scores.sparkSession, *(partial(calibrate_test_split, c) for c in calibrations)
    )
    combined_df = reduce(DataFrame.unionByName, calibrated_dfs, original_df)
    metrics_df = metrics.compute_brier_score(combined_df, [*group, "method"])
    mean_probability = col("mean_score").alias("mean_probability")
    return metrics_df.select(
        *group, "method", "n_rows", "booking_rate", mean_probability, "brier"
    )
