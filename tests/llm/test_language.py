"""Test language identification against exhaustive segmentation and on held-out texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, random_text, table, with_conflicting_columns
from tripfunnel.llm.language import PieceTrie, fit_language_model, identify_languages

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 100, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [
        rows[0],
        (None, "en"),
        ("", "fr"),
        ("123 !!", "fr"),
        (random_text(rng, 50), None),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA), "word", "n"),
        vocabulary,
    )


@pytest.fixture(scope="module")
def numbers(vocabulary):
    return {
        piece: piece_id for piece_id, piece in enumerate(PieceTrie.pieces(vocabulary))
    }


def enumerate_segmentations(word, piece_ids):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in piece_ids:
            yield from (
                [piece_ids[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:], piece_ids)
            )


def reference_log_likelihoods(model, piece_ids, text):
    path_log_probs = [
        model.log_probabilities[path].sum(axis=0)
        for path in enumerate_segmentations(text, piece_ids)
    ]
    return np.logaddexp.reduce(path_log_probs)


def test_forward_algorithm_sums_over_all_segmentations(spark, model, numbers):
    words = [
        word.encode()
        for word in (" there", "a", " ción", "üß", "🛫x", " international")
    ]
    expected = [reference_log_likelihoods(model, numbers, word) for word in words]
    np.testing.assert_allclose(model.word_likelihoods(pa.array(words)), expected)
    likelihoods = np.exp(reference_log_likelihoods(model, numbers, b" en os an"))
    [prediction] = identify_languages(table(spark, [(1, "en os an")]), model).collect()
    assert prediction.lang_pred == model.languages[likelihoods.argmax()]
    assert prediction.score == pytest.approx(likelihoods.max() / likelihoods.sum())


def test_word_likelihoods_do_not_underflow(model, numbers):
    emoji_bytes = "🛫".encode()
    repeat_counts = range(64, 0, -1)
    expected = [
        n * reference_log_likelihoods(model, numbers, emoji_bytes)
        for n in repeat_counts
    ]
    actual = model.word_likelihoods(pa.array([emoji_bytes * n for n in repeat_counts]))
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_single_em_iteration_matches_expected_piece_counts(spark, vocabulary, numbers):
    train_df = table(spark, [("then then hen", "en")], LABELLED_SCHEMA)
    fitted_model = fit_language_model(
        train_df, vocabulary, n_iterations=1, smoothing=1e-12
    )
    expected_counts = np.zeros(len(numbers))
    for word in (b" then", b" then", b" hen"):
        paths = list(enumerate_segmentations(word, numbers))
        weights = [len(numbers) ** -len(path) for path in paths]
        for path, weight in zip(paths, weights, strict=True):
            np.add.at(expected_counts, path, weight / math.fsum(weights))
    np.testing.assert_allclose(
        np.exp(fitted_model.log_probabilities[:, 0]),
        expected_counts / expected_counts.sum(),
        atol=1e-12,
    )


def test_classifies_held_out_texts_and_edge_cases(spark, model):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 12, language), language)
        for language in SYLLABLES
        for _ in range(50)
    ]
    rows += [
        rows[0],
        (f"{random_text(rng, 3000, 'de')} {random_text(rng, 80_000, 'es')}", "es"),
    ]
    rows += [
        ("ung" * 2000, "de"),
        *((text, "und") for text in (None, "", " \n", "12 ² € 🛫")),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows, LABELLED_SCHEMA), "score", "lang_pred"
    )
    predictions = identify_languages(documents_df, model).collect()
    assert model.languages == ["de", "en", "es"] and len(predictions) == len(rows)
    assert all(row.lang_pred == row.lang for row in predictions)
    assert all(
        row.score == 0 if row.lang == "und" else 0.99 < row.score <= 1
        for row in predictions
    )


def test_unseen_script_gets_uniform_probability(spark, model):
    [prediction] = identify_languages(table(spark, [(1, "на что")]), model).collect()
    assert prediction.score == pytest.approx(1 / 3, abs=0.02)


def test_empty_training_set_null_text_and_empty_input(spark, vocabulary, model):
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA), vocabulary)
    assert identify_languages(table(spark, [(1, "a")]), untrained_model).collect() == [
        (1, "a", "und", 0)
    ]
    assert identify_languages(table(spark, [(1, None)]), model).collect() == [
        (1, None, "und", 0)
    ]
    assert identify_languages(table(spark, []), model).collect() == []
