"""Test the quality classifier's log-count ratios, SVM solver and held-out accuracy."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tripfunnel.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)

LABELLED_SCHEMA = "text string, quality int"


def make_labelled_texts(rng, n_batches):
    """Yield synthetic prose (label 1) and three types of low-quality text (label 0)."""
    for _ in range(n_batches):
        yield from ((random_text(rng, rng.randint(20, 200)), 1) for _ in range(5))
        yield " | ".join(words(rng, 60)), 0
        yield "!! ".join(words(rng, 60)).upper(), 0
        yield f"{random_text(rng, 1)} " * 40, 0


@pytest.fixture(scope="module")
def train(spark):
    rows = list(make_labelled_texts(random.Random(0), 40))
    rows += [rows[0], (None, 1), (rows[5][0], None), (rows[5][0], 7)]
    return with_conflicting_columns(
        table(spark, rows, LABELLED_SCHEMA), "features", "draw"
    )


def test_log_count_ratios_use_relative_frequencies_and_ignore_unseen_features():
    ratios = log_count_ratios(
        np.array([[6000, 2000, 0], [6000, 18_000, 0]]), smoothing=0.001
    )
    assert ratios == pytest.approx([-np.log(3), np.log(3), 0], abs=1e-3)


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((200, 8)) < 0.4
    ratios = rng.normal(size=8)
    labels = np.sign(feature_mask @ ratios + rng.normal(size=200))
    examples = [np.flatnonzero(row) for row in feature_mask]
    weights, bias = dual_coordinate_descent(examples, labels, ratios, 0.1, 2000, 1e-9)

    def objective(params):
        margins = labels * (feature_mask * ratios @ params[:-1] + params[-1])
        return params @ params / 2 + 0.1 * np.maximum(1 - margins, 0).sum()

    solution = np.append(weights, bias)
    assert objective(solution) < min(
        map(objective, solution + rng.normal(0, 1e-3, (500, 9)))
    )


def test_scores_held_out_texts_and_edge_cases(spark, train):
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    rows = list(make_labelled_texts(rng, 20))
    unlabelled_texts = [
        long_text,
        f"{long_text} {rows[5][0]} {rows[6][0]}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows += [(text, None) for text in unlabelled_texts]
    documents_df = with_conflicting_columns(
        table(spark, rows, LABELLED_SCHEMA), "score"
    )
    predictions = score_quality(documents_df, fit_quality_model(train)).collect()
    scores = {row.text: row.score for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in predictions
    )
    assert (
        np.mean([(scores[text] >= 0.3) == label for text, label in rows[:160]]) > 0.97
    )
    assert scores[None] == scores[""]
    assert scores[unlabelled_texts[1]] < scores[long_text]


def test_subsampled_fit_is_independent_of_partitioning(train):
    model, repartitioned_model = (
        fit_quality_model(df, max_fit_rows=100, max_fit_bytes=40_000)
        for df in (train, train.repartition(5))
    )
    assert model.bias == repartitioned_model.bias and np.array_equal(
        model.weights, repartitioned_model.weights
    )
    assert model.weights.any()


def test_empty_or_single_class_training_set(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    single_class_df = table(spark, [("some text", 1)], LABELLED_SCHEMA)
    untrained_model = fit_quality_model(empty_df)
    assert score_quality(empty_df, untrained_model).collect() == []
    assert score_quality(single_class_df, untrained_model).first().score == 0.5
    assert (
        score_quality(single_class_df, fit_quality_model(single_class_df)).first().score
        > 0.5
    )
