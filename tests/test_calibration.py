"""Tests for isotonic and sigmoid calibration against brute force and optimality conditions."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import column_values, group_rows
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.samples import make_input_df
from tripfunnel.models.sigmoid import fit_sigmoid
from tripfunnel.plans.evaluation import jobs

SAMPLE_SCORES = [
    {"model_name": "m", "score": score, "booked": booked}
    for booked, scores in enumerate([(0, 0.1, 0.3, 0.6, 0.9), (0.3, 0.7, 1)])
    for score in scores
]


@pytest.fixture(scope="module")
def scores(odd_data):
    return group_rows(
        collect_rows(run_sql("valid_scores", odd_data)), "model_name", "split"
    )


@pytest.fixture(scope="module")
def sigmoid_values(spark, odd_data):
    calibrated = jobs.sigmoid_calibration(spark, odd_data)
    return dict(calibrated.select("score_id", "calibrated").collect())


def reference_isotonic(fit_rows, eval_rows, balanced=True):
    booked = column_values(fit_rows, "booked")
    weights = brute_force.class_weights(booked) if balanced else np.ones(len(booked))
    return brute_force.isotonic_regression(
        column_values(fit_rows, "score"),
        booked,
        weights,
        column_values(eval_rows, "score"),
    )


def test_fit_sigmoid_matches_known_coefficients(spark):
    params = fit_sigmoid(
        make_input_df(spark, "score_log", SAMPLE_SCORES), ["model_name"]
    ).first()
    assert (params.slope, params.intercept) == pytest.approx(
        (1.6687, -0.7256), abs=1e-4
    )


@pytest.mark.parametrize("session", ["spark", "cramped", "sliced"])
def test_isotonic_calibration_matches_brute_force(session, odd_data, scores, request):
    calibrated = collect_rows(
        jobs.isotonic_calibration(request.getfixturevalue(session), odd_data)
    )
    assert len(calibrated) == sum(map(len, scores.values()))
    for (model,), rows in group_rows(calibrated, "model_name").items():
        train = scores.get((model, "train"))
        expected = reference_isotonic(train, rows) if train else [None] * len(rows)
        assert list(column_values(rows, "calibrated")) == pytest.approx(
            list(expected), abs=1e-9
        )


def test_sigmoid_calibration_converges_to_logistic_curve_with_zero_gradient(
    scores, sigmoid_values
):
    assert len(sigmoid_values) == sum(map(len, scores.values()))
    for (model, split), rows in scores.items():
        calibrated = np.array([sigmoid_values[row["score_id"]] for row in rows])
        if (model, "train") not in scores:
            assert set(calibrated) == {None}
        elif split == "train":
            booked = column_values(rows, "booked")
            score = column_values(rows, "score")
            n_positive = booked.sum()
            n_negative = (1 - booked).sum()
            targets = np.where(
                booked, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
            )
            basis = np.stack(
                [np.ones(len(rows)), (score - score.min()) / (np.ptp(score) or 1)]
            )
            gradient = basis @ (
                brute_force.class_weights(booked) * (calibrated - targets)
            )
            assert gradient == pytest.approx([0, 0], abs=1e-5)
            log_odds = np.log(calibrated / (1 - calibrated))
            linear_fit = np.linalg.lstsq(basis.T, log_odds)[0] @ basis
            assert log_odds == pytest.approx(linear_fit, abs=1e-6)


def test_method_comparison_matches_brute_force(spark, odd_data, scores, sigmoid_values):
    expected = []
    test_rows_by_model = {
        model: rows for (model, split), rows in scores.items() if split == "test"
    }
    for model, test in test_rows_by_model.items():
        methods = {"original": column_values(test, "score")}
        if train := scores.get((model, "train")):
            methods["isotonic_train"] = reference_isotonic(train, test)
            methods["sigmoid_train"] = np.array(
                [sigmoid_values[row["score_id"]] for row in test]
            )
        if validation := scores.get((model, "val")):
            methods["isotonic_val"] = reference_isotonic(
                validation, test, balanced=False
            )
        booked = column_values(test, "booked")
        expected += [
            {
                "model_name": model,
                "method": method,
                "n_rows": len(test),
                "booking_rate": booked.mean(),
                "mean_probability": probabilities.mean(),
                "brier": ((probabilities - booked) ** 2).mean(),
            }
            for method, probabilities in methods.items()
        ]
    assert_same_rows(
        jobs.calibration_method_comparison(spark, odd_data), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("job", [jobs.calibration_method_comparison])
def test_empty_input_returns_no_rows(job, spark, empty_data):
    assert job(spark, empty_data).isEmpty()
