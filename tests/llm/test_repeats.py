"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)
from tripfunnel.llm import holders, repeats
from tripfunnel.llm.repeats import remove_duplicate_substrings
from tripfunnel.llm.run_length_index import RunLengthIndex, build_suffix_array
from tripfunnel.llm.texts import TextBuffer

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 70]), max_size=12
)
REPETITIVE_TEXTS = st.lists(REPETITIVE_CHUNKS.map(b"".join), min_size=1, max_size=4)


def reference_remove_repeats(rows, length):
    def get_windows(text):
        return [text[start : start + length] for start in range(len(text) - length + 1)]

    rows, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(dict.fromkeys(get_windows(text), doc_id))
    for doc_id, text in rows:
        is_removed = np.zeros(len(text), bool)
        for start, window in enumerate(get_windows(text)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                is_removed[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, spans.tolist(), np.frombuffer(text, np.uint8)[
            ~is_removed
        ].tobytes()


def assert_matches_reference(documents_df, rows, length):
    actual = remove_duplicate_substrings(documents_df, length).collect()
    actual = [
        (r.doc_id, list(map(list, r.removed_spans)), bytes(r.kept_bytes))
        for r in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(rows, length), key=repr
    )


@settings(deadline=None, database=None)
@given(REPETITIVE_CHUNKS.map(b"".join))
def test_suffix_array_matches_naive_sort(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None, database=None, max_examples=60)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS, st.integers(1, 60))
def test_matching_statistics_equal_longest_match_lengths(indexed_texts, queries, limit):
    def get_longest_match_length(suffix):
        return max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in text for text in indexed_texts)
        )

    index = RunLengthIndex.of(TextBuffer.of(pa.array(indexed_texts)))
    expected = [
        get_longest_match_length(query[i : i + limit])
        for query in queries
        for i in range(len(query))
    ]
    assert (
        index.matching_statistics(TextBuffer.of(pa.array(queries)), limit).tolist()
        == expected
    )


def test_duplicate_texts_do_not_increase_run_count():
    text = random_text(random.Random(0), 300)
    single_copy_index, multi_copy_index = (
        RunLengthIndex.of(TextBuffer.of(pa.array([text] * n))) for n in (1, 50)
    )
    assert len(multi_copy_index.heads) == len(single_copy_index.heads)


def test_duplicate_passages_are_queried_once(monkeypatch):
    query_sizes = []
    original_matching_statistics = RunLengthIndex.matching_statistics

    def spy_matching_statistics(index, queries, limit):
        query_sizes.append(len(queries.data))
        return original_matching_statistics(index, queries, limit)

    monkeypatch.setattr(RunLengthIndex, "matching_statistics", spy_matching_statistics)
    passage = random_text(random.Random(0), 40).encode()
    ids = list(range(100))
    queries = pa.table(
        {"id": ids, "text_hash": ids, "start": ids, "bytes": [passage] * len(ids)}
    )
    matches = repeats._match_shard(TextBuffer.of(pa.array([passage])), queries, 50)
    assert matches["end"].to_pylist() == [start + len(passage) for start in ids]
    assert matches["bytes"].null_count == len(ids) and query_sizes == [len(passage)]


def test_anchor_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(holders, "_shortened", lambda keys, n_shards: keys % 64)
    rng = random.Random(3)
    base_texts = [random_text(rng, 60) for _ in range(4)]
    rows = [
        (n, apply_random_edits(rng, rng.choice(base_texts), n % 3)) for n in range(20)
    ]
    assert_matches_reference(table(spark, rows), rows, 50)


def test_handles_duplicates_shared_passages_and_edge_cases(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(repeats, "INDEX_BYTES", 20_000)
    monkeypatch.setattr(repeats, "QUERY_BYTES", 20_000)
    rng = random.Random(1)
    passage = random_text(rng, 60, "de")
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 20_000)
    texts = [
        *(
            f"{random_text(rng, 9)} {passage[rng.randrange(99) :]} {random_text(rng, 9)}"
            for _ in range(80)
        ),
        *(apply_random_edits(rng, base_text, rng.randint(0, 20)) for _ in range(40)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 50),
            long_text[-50:],
            long_text[32_740:32_790],
            long_text[100:149],
        ),
        *(
            "ab" * 200,
            "ba" * 30,
            random_text(rng, 30) * 3,
            "é" * 30,
            "é" * 25 + "è",
            *EDGE_CASE_TEXTS,
        ),
    ]
    rows = list(zip(rng.sample(range(-500, 2**40), len(texts)), texts, strict=True))
    rows += [rows[0], (rows[1][0], base_text), (None, base_text)]
    documents_df = with_conflicting_columns(
        table(spark, rows), "removed_spans", "kept_bytes", "spans", "bytes"
    )
    assert_matches_reference(documents_df, rows, 50)


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(40)]
    assert_matches_reference(table(spark, rows), rows, length)


def test_empty_input_and_no_duplicates(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
    rows = [(1, random_text(random.Random(2), 40))]
    assert_matches_reference(table(spark, rows), rows, 50)
