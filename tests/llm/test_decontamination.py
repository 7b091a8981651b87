"""Test benchmark contamination detection against a dynamic programming edit distance."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)
from tripfunnel.llm import decontamination
from tripfunnel.llm.decontamination import find_closest_match, find_benchmark_items

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(0, 3)


def reference_closest_match(pattern, text):
    """Return the minimum edit distance to any substring of ``text`` and its earliest end offset."""
    column = list(range(len(pattern) + 1))
    candidates = [(len(pattern), 0)]
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


def collect_matches(result_df):
    rows = result_df.collect()
    assert all(row.contaminated == bool(row.matches) for row in rows)
    return sorted(
        ((row.doc_id, list(map(tuple, row.matches))) for row in rows), key=repr
    )


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=150), st.lists(SYMBOLS, max_size=150))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_closest_match(pattern, text)


def test_finds_exactly_the_passages_within_max_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 700)
    rng = random.Random(0)
    items = list(
        enumerate([*(random_text(rng, n) for n in (5, 9, 20, 35, 80)), "la " * 15])
    )
    texts = ["la " * 11, "la la x " * 40, "la " * 400]
    for _, item in items * 20:
        passage = apply_random_edits(
            rng, item, rng.randint(0, len(item.split()) // 3 + 1)
        )
        texts.append(
            f"{random_text(rng, rng.choice([0, 30]))} {passage} {random_text(rng, rng.choice([0, 9]))}"
        )
    texts.append(" ".join(texts[:15]))

    def get_expected_matches(text):
        candidates = (
            (n, item.split(), reference_closest_match(item.split(), text.split()))
            for n, item in items
        )
        return [
            (n, *match) for n, item, match in candidates if match[0] <= len(item) // 5
        ]

    result_df = find_benchmark_items(
        table(spark, enumerate(texts)), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_matches(result_df) == sorted(
        enumerate(map(get_expected_matches, texts)), key=repr
    )


def test_handles_case_punctuation_long_texts_and_edge_cases(spark):
    # These benchmark items are synthetic.
    question = "Which café’s door is the green one?"
    items = [
        (1, question),
        (1, question),
        (None, "天上的云是什么颜色"),
        (3, "the one"),
        (4, None),
    ]
    matches_by_text = {
        "WHICH CAFÉ'S — door\nis the green one": [(1, 0, 8)],
        "word " * 300_000 + question: [(1, 0, 300_008)],
        "问：天上的雨是什么颜色？": [(None, 1, 10)],
        "Which café’s door": [],
        "is the green one? the one": [],
    }
    rows = [
        *enumerate([*matches_by_text, *EDGE_CASE_TEXTS]),
        (0, next(iter(matches_by_text))),
        (None, next(iter(matches_by_text))),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows), "matches", "contaminated", "found", "item_id"
    )
    result_df = find_benchmark_items(
        documents_df, table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_matches(result_df) == sorted(
        ((n, matches_by_text.get(text, [])) for n, text in rows), key=repr
    )
    assert set(result_df.columns) == set(documents_df.columns)


def test_empty_documents_or_empty_benchmark(spark):
    rows = [(1, "one two three four five six")]
    assert (
        find_benchmark_items(
            table(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert collect_matches(
        find_benchmark_items(table(spark, rows), table(spark, [], BENCHMARK_SCHEMA))
    ) == [(1, [])]
