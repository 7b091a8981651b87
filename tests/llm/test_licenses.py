"""Test license scanning against a brute-force comparison of every block with every template."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)
from tripfunnel.llm.license_notices import PHRASES, TEMPLATES
from tripfunnel.llm.licenses import scan_licenses, split_words


def reference_license_scan(text, threshold):
    words = split_words(text or "")
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_matches = set()
    for template, label in TEMPLATES.items():
        template_words = set(split_words(template))
        stride = 1 << (len(split_words(template)) - 1).bit_length()
        for start in range(0, len(words), stride):
            containment = len(
                template_words.intersection(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                template_matches.add((start, 2 * stride, label, containment))
    return len(words), sorted(phrase_matches), sorted(template_matches)


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    license_words = " ".join(TEMPLATES).split()
    texts = [
        *(
            f"{random_text(rng, n)}\n{apply_random_edits(rng, text, n % 3)}"
            for text in TEMPLATES
            for n in (0, 7, 38)
        ),
        *(" ".join(rng.choices(license_words, k=150)) for _ in range(20)),
        f"{random_text(rng, 50_000)} GENERAL_public\n\tLicense; mit licensee, émit license, MIT-License",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[5]),
        (None, texts[3]),
        (None, None),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows), "matches", "places", "cues"
    )
    actual = [
        (
            doc_id,
            (
                n_words,
                list(map(tuple, phrase_matches)),
                list(map(tuple, template_matches)),
            ),
        )
        for doc_id, n_words, phrase_matches, template_matches in scan_licenses(
            documents_df, threshold=threshold
        ).collect()
    ]
    expected = [
        (doc_id, reference_license_scan(text, threshold)) for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_splits_words_on_ascii_delimiters_only():
    assert split_words("Über-MIT’s_2.0\u00a0É") == ["Über", "mit’s", "2", "0\u00a0É"]


def test_empty_input(spark):
    assert scan_licenses(table(spark, [])).collect() == []
