"""Tests that approximate results stay within their documented error bounds."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import column_values, group_rows
from tests.comparison import collect_rows, run_sql
from tripfunnel.operators import ranking, sketches
from tripfunnel.plans.conversion.jobs import approx_destination_audience
from tripfunnel.plans.evaluation.jobs import approx_daily_auc, auc_confidence_interval
from tripfunnel.plans.profiles.jobs import (
    approx_column_profile,
    approx_feature_quantiles,
)
from tripfunnel.schema import CONTINUOUS_INPUTS


def auc_of(rows):
    return brute_force.auc(column_values(rows, "score"), column_values(rows, "booked"))


def test_empty_table_has_zero_distinct_values(spark, empty_data):
    profile = approx_column_profile(spark, empty_data)
    assert profile.select("n_rows", "n_unique").collect() == [(0, 0)] * 37


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_data):
    grouped = run_sql("continuous_values", medium_data).group_by(["split", "feature"])
    exact = collect_rows(grouped.aggregate([("value", "list")]))
    estimates = group_rows(
        collect_rows(approx_feature_quantiles(spark, medium_data)), "split", "feature"
    )
    assert len(estimates) == len(exact) == 3 * 17
    for group in exact:
        values = np.sort(group["value_list"])
        rows = estimates[group["split"], group["feature"]]
        assert list(column_values(rows, "pct")) == list(range(1, 100))
        assert set(column_values(rows, "n_rows")) == {len(values)}
        # Allow for floating-point differences in the distances computed by the two engines.
        lower_rank = values.searchsorted(column_values(rows, "quantile_value") - 1e-6)
        upper_rank = values.searchsorted(column_values(rows, "quantile_value") + 1e-6)
        target_rank = len(values) * column_values(rows, "pct") / 100
        tolerance = 0.001 * len(values) + 1
        assert (
            (lower_rank < upper_rank)
            & (lower_rank <= target_rank + tolerance)
            & (upper_rank >= target_rank - tolerance)
        ).all()


def test_percentile_error_bound_holds_when_merging_many_sketches(spark):
    feature_exprs = (f"id * 7919 % 200000 AS {name}" for name in CONTINUOUS_INPUTS)
    examples = spark.range(0, 200_000, 1, 100).selectExpr(
        "'train' AS split", *feature_exprs
    )
    percentiles = sketches.estimate_feature_percentiles(examples)
    assert (
        percentiles.selectExpr("max(abs(quantile_value / 2000 - pct))").first()[0]
        <= 0.1
    )


def test_finds_heavy_user_spread_across_partitions(spark):
    log = spark.range(0, 400_000, 1, 16).selectExpr(
        "if(id % 4000 = 0, -1, id) AS user_id"
    )
    assert sketches.find_heavy_users(log).collect() == [(-1, 100, 400_000)]


def test_approx_daily_auc_is_close_to_exact_auc(spark, odd_data):
    scores = [
        row | {"day": row["ts"].date()}
        for row in collect_rows(run_sql("valid_scores", odd_data))
    ]
    by_model_day = group_rows(scores, "model_name", "day")
    by_model = group_rows(scores, "model_name")
    estimates = collect_rows(approx_daily_auc(spark, odd_data))
    assert len(estimates) == len(by_model_day)
    for row in estimates:
        daily_rows = by_model_day[row["model_name"], row["event_day"]]
        cumulative_rows = [
            record
            for record in by_model[(row["model_name"],)]
            if record["day"] <= row["event_day"]
        ]
        assert (row["n_rows"], row["n_booked"]) == (
            len(daily_rows),
            column_values(daily_rows, "booked").sum(),
        )
        exact = auc_of(daily_rows), auc_of(cumulative_rows)
        assert (row["auc_day"], row["auc_to_date"]) == pytest.approx(exact, abs=0.002)


def test_daily_summaries_stay_bounded_and_accurate_for_tightly_clustered_scores(spark):
    scores = spark.range(200_000).selectExpr(
        "'m' AS model",
        "DATE '2017-05-01' AS event_day",
        "int(id % 9 = 0) AS booked",
        "if(id % 4 = 0, 0.5, 0.5 + (randn(1) + booked) * 1e-9) AS score",
    )
    summaries = sketches.summarize_daily_scores(scores, ["model"])
    assert len(summaries.first().other_scores) == 1000
    exact = ranking.compute_score_metrics(scores, ["model"]).first().auc
    estimate = sketches.estimate_daily_auc(summaries, ["model"]).first().auc_day
    assert estimate == pytest.approx(exact, abs=0.002)


def test_auc_standard_error_matches_stratified_bootstrap(cramped, odd_data):
    groups = group_rows(
        collect_rows(run_sql("valid_scores", odd_data)), "model_name", "split"
    )
    intervals = collect_rows(auc_confidence_interval(cramped, odd_data))
    rng = random.Random(2)
    assert len(intervals) == sum(auc_of(rows) is not None for rows in groups.values())
    for row in intervals:
        rows = groups[row["model_name"], row["split"]]
        strata = group_rows(rows, "booked").values()
        bootstrap_samples = (
            [
                record
                for stratum in strata
                for record in rng.choices(stratum, k=len(stratum))
            ]
            for _ in range(1500)
        )
        assert row["auc"] == pytest.approx(auc_of(rows))
        assert row["auc_se"] == pytest.approx(
            np.std([*map(auc_of, bootstrap_samples)]), rel=0.1, abs=1e-6
        )
        assert row["auc_low"] == pytest.approx(
            max(0, row["auc"] - 1.96 * row["auc_se"])
        )
        assert row["auc_high"] == pytest.approx(
            min(1, row["auc"] + 1.96 * row["auc_se"])
        )


@pytest.mark.parametrize(
    "job",
    [
        approx_daily_auc,
        approx_destination_audience,
        approx_feature_quantiles,
        auc_confidence_interval,
    ],
)
def test_empty_input_returns_no_rows(job, spark, empty_data):
    assert job(spark, empty_data).isEmpty()
