"""Ranking metrics for booking scores: ROC, AUC, precision, lift and threshold tuning.

All results are exact. Tied scores are aggregated before the shuffle, and the cumulative counts
over the distinct scores are computed in slices, so no group has to fit into one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from tripfunnel.functions.scores import DECISION_THRESHOLD, f1_score
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.metrics import confusion_counts
from tripfunnel.operators.ordering import RunningSum, GroupTotal, add_window_measures
from tripfunnel.scratch import checkpoint

# Half the width of a 95% confidence interval, in standard errors.
Z_95 = 1.96


def compute_threshold_counts(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score, numbered by ``point_no`` in descending score order.

    ``booked_at`` and ``others_at`` count each class at that score, ``tp`` and ``fp`` at or above
    it, and ``n_booked`` and ``n_others`` in the whole group.
    """
    counts = scores.groupBy(*group, "score").agg(
        count_if(col("booked") == 1).alias("booked_at"),
        count_if(col("booked") == 0).alias("others_at"),
    )
    positives = col("booked_at")
    negatives = col("others_at")
    return add_window_measures(
        counts.withColumn("_descending", -col("score")),
        group,
        ["_descending"],
        point_no=RunningSum(lit(1)),
        tp=RunningSum(positives),
        fp=RunningSum(negatives),
        n_booked=GroupTotal(positives),
        n_others=GroupTotal(negatives),
    ).drop("_descending")


def compute_roc_curve(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return false and true positive rates at each distinct score, plus a row for the origin."""
    point = struct("point_no", col("score").alias("threshold"), "fp", "tp")
    origin = expr(
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'fp', 0L, 'tp', 0L)"
    )
    points = when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
    return (
        compute_threshold_counts(scores, group)
        .select(*group, inline(points), "n_booked", "n_others")
        .withColumns(
            {"fpr": try_divide("fp", "n_others"), "tpr": try_divide("tp", "n_booked")}
        )
        .drop("n_booked", "n_others")
    )


def compute_precision_recall_curve(
    scores: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return precision and recall when predicting a booking at or above each distinct score."""
    return compute_threshold_counts(scores, group).select(
        *group,
        "point_no",
        col("score").alias("threshold"),
        _precision().alias("precision_score"),
        try_divide("tp", "n_booked").alias("recall_score"),
    )


def compute_score_metrics(
    scores: DataFrame, group: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return classification metrics per group. Spark computes only those that are selected.

    The metrics are ``n_rows``, ``n_booked``, ``auc``, ``average_precision``, ``mean_score``,
    ``brier``, and ``tn``, ``fp``, ``fn`` and ``tp`` at ``threshold``. The AUC is the fraction of
    (booking, search) pairs in which the booking scores higher, with ties counting as half. It is
    null if either class is missing.
    """
    positives = col("booked_at")
    negatives = col("others_at")
    score = col("score")
    n_rows = F.sum(positives + negatives)
    n_booked = F.sum(positives)
    predicted = (score > threshold).cast("int")
    return (
        compute_threshold_counts(scores, group)
        .groupBy(*group)
        .agg(
            n_rows.alias("n_rows"),
            n_booked.alias("n_booked"),
            _auc().alias("auc"),
            try_divide(F.sum(positives * _precision()), n_booked).alias(
                "average_precision"
            ),
            (F.sum((positives + negatives) * score) / n_rows).alias("mean_score"),
            (
                F.sum(positives * (1 - score) ** 2 + negatives * score**2) / n_rows
            ).alias("brier"),
            F.sum(negatives * (1 - predicted)).alias("tn"),
            F.sum(negatives * predicted).alias("fp"),
            F.sum(positives * (1 - predicted)).alias("fn"),
            F.sum(positives * predicted).alias("tp"),
        )
    )


def compute_auc_interval(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the AUC, standard error and 95% confidence interval for groups with both classes.

    The standard error is that of a bootstrap stratified by class. The AUC is a two-sample
    U-statistic (Hoeffding 1948; DeLong et al. 1988), so the error has a closed form and no
    resampling is needed.
    """
    positives = col("booked_at").cast("double")
    negatives = col("others_at").cast("double")
    negative_share_below = (col("n_others") - col("fp") + negatives / 2) / col(
        "n_others"
    )
    positive_share_above = (col("tp") - positives / 2) / col("n_booked")
    moments = (
        compute_threshold_counts(scores, group)
        .filter("n_booked > 0 AND n_others > 0")
        .groupBy(*group)
        .agg(
            F.sum("booked_at").alias("n_booked"),
            F.sum("others_at").alias("n_others"),
            _auc().alias("auc"),
            (F.sum(positives * negatives) / F.sum(positives) / F.sum(negatives)).alias(
                "tie_share"
            ),
            (F.sum(positives * negative_share_below**2) / F.sum(positives)).alias(
                "booking_square"
            ),
            (F.sum(negatives * positive_share_above**2) / F.sum(negatives)).alias(
                "other_square"
            ),
        )
    )
    auc = col("auc")
    n_booked = col("n_booked")
    n_others = col("n_others")
    pair_term = auc - col("tie_share") / 4 - auc**2
    positive_term = (n_others - 1) * (col("booking_square") - auc**2)
    negative_term = (n_booked - 1) * (col("other_square") - auc**2)
    variance = (pair_term + positive_term + negative_term) / n_booked / n_others
    std_error = sqrt(greatest(variance, lit(0.0)))
    return moments.select(
        *group,
        (n_booked + n_others).alias("n_rows"),
        n_booked,
        auc,
        std_error.alias("auc_se"),
        greatest(auc - Z_95 * std_error, lit(0.0)).alias("auc_low"),
        least(auc + Z_95 * std_error, lit(1.0)).alias("auc_high"),
    )


def find_best_thresholds(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the ``threshold`` that maximizes ``f1`` for each group with bookings.

    The candidates are 0 and every distinct score; ties go to the largest threshold. A row is
    predicted as a booking if its score is strictly above the threshold.
    """

    def build_candidate(threshold: Column, tp: Column, fp: Column) -> Column:
        f1 = f1_score(tp, fp, col("n_booked") - tp)
        return struct(f1.alias("f1"), threshold.alias("threshold"))

    tp = col("tp")
    fp = col("fp")
    score = col("score")
    score_candidate = build_candidate(
        score, tp - col("booked_at"), fp - col("others_at")
    )
    is_lowest_score = tp + fp == col("n_booked") + col("n_others")
    zero_candidate = when(
        is_lowest_score & (score > 0), build_candidate(lit(0.0), tp, fp)
    )
    return (
        compute_threshold_counts(scores, group)
        .filter("n_booked > 0")
        .groupBy(*group)
        .agg(F.max(greatest(score_candidate, zero_candidate)).alias("best"))
        .select(*group, "best.threshold", "best.f1")
    )


def tune_and_evaluate_thresholds(
    validation: DataFrame, test: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Tune each group's threshold on ``validation``; report confusion counts and F1 on ``test``."""
    thresholds = LookupTable.of(
        find_best_thresholds(validation, group).withColumnRenamed("f1", "val_f1"),
        *group,
    )
    test_counts = (
        thresholds.attach(test, how="inner")
        .groupBy(*group)
        .agg(*confusion_counts(col("threshold")))
    )
    return (
        thresholds.rows.join(test_counts, list(group), "left")
        .fillna(0, ["tn", "fp", "fn", "tp"])
        .withColumn("test_f1", f1_score(col("tp"), col("fp"), col("fn")))
    )


def compute_lift_deciles(
    scores: DataFrame, group: Sequence[str], tie_break_col: str
) -> DataFrame:
    """Return bookings and lift per decile, ranked by descending score, then ``tie_break_col``."""
    ranked = add_window_measures(
        scores.select(
            *group, tie_break_col, "booked", (-col("score")).alias("_descending")
        ),
        group,
        ["_descending", tie_break_col],
        position=RunningSum(lit(1)),
        size=GroupTotal(lit(1)),
    )
    deciles = ranked.groupBy(
        *group, expr("int(1 + 10 * (position - 1) div size)").alias("decile")
    ).agg(
        count("*").alias("n_rows"),
        F.sum("booked").alias("n_booked"),
        F.min(-col("_descending")).alias("min_score"),
    )
    group_window = Window.partitionBy(*group)
    total_booked = F.sum("n_booked").over(group_window)
    overall_rate = total_booked / F.sum("n_rows").over(group_window)
    cumulative_booked = F.sum("n_booked").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": try_divide(col("n_booked") / col("n_rows"), overall_rate),
            "captured_share": try_divide(cumulative_booked, total_booked),
        }
    )


def compare_models_pairwise(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compare each pair of models on the events (``seq``) that both have scored.

    Only a model's latest score for an event is used. Scores are deduplicated before the self-join,
    so each event contributes one row per model regardless of how often it was scored.
    """
    latest_scores = (
        scores.filter(isnotnull("seq"))
        .groupBy("seq", "model_name")
        .agg(*(max_by(name, "score_id").alias(name) for name in ("score", "booked")))
        .withColumn("is_right", (col("score") > threshold) == (col("booked") == 1))
    )
    left = latest_scores.alias("own")
    right = latest_scores.alias("rival").hint("merge")
    paired_scores = checkpoint(
        left.join(right, "seq")
        .filter("own.model_name != rival.model_name")
        .selectExpr(
            "own.model_name",
            "rival.model_name AS rival_name",
            "own.score",
            "own.booked",
            "own.is_right AND NOT rival.is_right AS is_only_right",
        )
    )
    pair_cols = ["model_name", "rival_name"]
    win_counts = paired_scores.groupBy(*pair_cols).agg(
        count_if("is_only_right").alias("n_only_right")
    )
    pair_metrics = compute_score_metrics(paired_scores, pair_cols).join(
        win_counts, pair_cols
    )
    is_model_a = col("model_name") < col("rival_name")

    def pivot_metric(metric: str, alias_template: str) -> list[Column]:
        return [
            F.max(when(is_side, col(metric))).alias(alias_template.format(side))
            for side, is_side in (("a", is_model_a), ("b", ~is_model_a))
        ]

    return pair_metrics.groupBy(
        least(*pair_cols).alias("model_a"), greatest(*pair_cols).alias("model_b")
    ).agg(
        F.max("n_rows").alias("n_shared"),
        *pivot_metric("brier", "brier_{}"),
        *pivot_metric("auc", "auc_{}"),
        *pivot_metric("n_only_right", "n_only_{}_right"),
    )


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _auc() -> Column:
    # Pair counts are doubles because they would overflow 64-bit integers on large tables.
    u_statistic = F.sum(col("others_at") * (col("tp") - col("booked_at") / 2))
    return try_divide(
        u_statistic, F.sum("booked_at").cast("double") * F.sum("others_at")
    )
