"""Sigmoid calibration (Platt 1999): a logistic curve from score to probability, per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    ln,
    stddev_pop,
    try_divide,
    when,
)

from tripfunnel.functions.scores import sigmoid
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.scratch import checkpoint

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so the remaining error is about the square of this.
_STEP_TOLERANCE = 1e-5

# Single-pass loss, gradient and Hessian for margin = a * x + b, where x is the standardized score.
_NEWTON_AGGREGATES = {
    "loss": "sum(weight * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - target * margin)",
    "g_a": "sum((weight * p - target) * x)",
    "g_b": "sum(weight * p - target)",
    "h_aa": "sum(weight * p * (1 - p) * x * x) + 1e-12",
    "h_ab": "sum(weight * p * (1 - p) * x)",
    "h_bb": "sum(weight * p * (1 - p)) + 1e-12",
}
# Take a full Newton step, or backtrack by half of the previous step if it increased the loss.
_NEWTON_STEP_EXPRS = (
    "loss <= best_loss * (1 + 1e-9) AS improved",
    "if(improved, (h_ab * g_b - h_bb * g_a) / (h_aa * h_bb - h_ab * h_ab), step_a / 2) AS step_a",
    "if(improved, (h_ab * g_a - h_aa * g_b) / (h_aa * h_bb - h_ab * h_ab), step_b / 2) AS step_b",
    "least(loss, best_loss) AS best_loss",
)
_CONSTANT_COLUMNS = (
    "centre",
    "spread",
    "booked_weight",
    "booked_target",
    "other_target",
)


def fit_sigmoid(
    scores: DataFrame, group: Sequence[str], balanced: bool = True
) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` that minimize cross-entropy for each group.

    Platt's smoothed targets lie just inside 0 and 1, which keeps the optimum finite even for
    separable classes. With ``balanced``, bookings are weighted by the group's inverse booking rate.

    Newton's method runs for all groups at once, aggregating the distinct scores once per iteration.
    """
    counts = checkpoint(
        scores.groupBy(*group, "score").agg(
            F.sum("booked").alias("n_booked"),
            F.sum(1 - col("booked")).alias("n_others"),
        )
    )
    state = LookupTable.of(_build_initial_state(counts, group, balanced), *group)
    for _ in range(_MAX_ITERATIONS):
        state = LookupTable.of(_newton_step(counts, state), *group)
        if state.rows.filter("NOT converged").isEmpty():
            return state.rows.selectExpr(
                *group, "a / spread AS slope", "b - a * centre / spread AS intercept"
            )
    raise RuntimeError(
        f"sigmoid calibration did not converge in {_MAX_ITERATIONS} passes"
    )


def apply_sigmoid(
    scores: DataFrame, coefficients: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add the ``calibrated`` probability for each ``score``; null for groups with no fit."""
    calibrated = sigmoid(col("slope") * col("score") + col("intercept")).alias(
        "calibrated"
    )
    return (
        LookupTable.of(coefficients, *group)
        .attach(scores)
        .select(*scores.columns, calibrated)
    )


def _build_initial_state(
    counts: DataFrame, group: Sequence[str], balanced: bool
) -> DataFrame:
    """Compute each group's constants and initialize it with the best intercept-only fit."""
    n_booked = F.sum("n_booked")
    n_others = F.sum("n_others")
    score = col("score")
    rows_per_booking = coalesce(try_divide(n_booked + n_others, n_booked), lit(1.0))
    booked_weight = rows_per_booking if balanced else lit(1.0)
    booked_target = (n_booked + 1) / (n_booked + 2)
    other_target = 1 / (n_others + 2)
    target_sum = booked_weight * n_booked * booked_target + n_others * other_target
    log_odds = ln(target_sum / (booked_weight * n_booked + n_others - target_sum))

    def with_zero_variance_fallback(value: Column, fallback: Column | float) -> Column:
        return when(stddev_pop(score) > 0, value).otherwise(fallback)

    return (
        counts.groupBy(*group)
        .agg(
            with_zero_variance_fallback(avg(score), F.min(score)).alias("centre"),
            with_zero_variance_fallback(stddev_pop(score), 1.0).alias("spread"),
            booked_weight.alias("booked_weight"),
            booked_target.alias("booked_target"),
            other_target.alias("other_target"),
            log_odds.alias("b"),
        )
        .selectExpr(
            "*", "0D AS a", "0D AS step_a", "0D AS step_b", "double('inf') AS best_loss"
        )
    )


def _newton_step(counts: DataFrame, state: LookupTable) -> DataFrame:
    constant_cols = (*state.key, *_CONSTANT_COLUMNS)
    aggregated_df = (
        state.attach(counts, how="inner", stored=True)
        .selectExpr(
            "*",
            "booked_weight * n_booked + n_others AS weight",
            "booked_weight * n_booked * booked_target + n_others * other_target AS target",
            "(score - centre) / spread AS x",
        )
        .withColumn("margin", F.expr("a * x + b"))
        .withColumn("p", sigmoid(col("margin")))
        .groupBy(*constant_cols, "a", "b", "step_a", "step_b", "best_loss")
        .agg(*(F.expr(expr).alias(name) for name, expr in _NEWTON_AGGREGATES.items()))
    )
    return aggregated_df.selectExpr(
        *constant_cols, "a", "b", *_NEWTON_STEP_EXPRS
    ).selectExpr(
        *constant_cols,
        "a + if(improved, step_a, -step_a) AS a",
        "b + if(improved, step_b, -step_b) AS b",
        "step_a",
        "step_b",
        "best_loss",
        f"abs(step_a) + abs(step_b) < {_STEP_TOLERANCE} AS converged",
    )
