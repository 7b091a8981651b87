"""Tests for token encoding: parity with SentencePiece and lossless round trips."""

import os
import random
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    random_text,
    table,
    with_conflicting_columns,
)
from tripfunnel.llm import tokenization
from tripfunnel.llm.lattice import segment_words
from tripfunnel.llm.pieces import DEFAULT_MODEL, Vocabulary
from tripfunnel.llm.tokenization import decode_tokens, encode


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(tokenization, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(tokenization, "SHARD_WORDS", 3000)
    monkeypatch.setattr(tokenization, "ANSWERED_BYTES", 50_000)
    rng = random.Random(0)
    pieces = list(vocabulary.ids)
    texts = [
        *(random_text(rng, 300, language) for language in SYLLABLES),
        *("".join(rng.choices(pieces, k=60)) for _ in range(100)),
        *(
            "".join(rng.choices(alphabet, k=n))
            for alphabet in ("a", "ab ", "=-*", "ACGT")
            for n in (9, 200)
        ),
        *(" " * n + "x" for n in range(40)),
        random_text(rng, 50) * 1500,
        *EDGE_CASE_TEXTS,
    ]
    round_trip_only = ["\N{LOWER ONE EIGHTH BLOCK} x", "a" * 1000, "ста" * 300]
    rows = [*enumerate([*texts, *round_trip_only]), (0, texts[0]), (None, texts[1])]
    documents = with_conflicting_columns(
        table(spark, rows), "token_ids", "word"
    ).selectExpr("*", "text AS was")
    encoded = encode(documents, vocabulary, verify=True)
    actual = encoded.withColumn(
        "text", decode_tokens("token_ids", vocabulary)
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        rows, key=repr
    )
    for row in actual:
        assert (row.text, row.round_trip, row.block) == (row.was, True, "other")
        if row.was not in (None, *round_trip_only):
            assert row.token_ids == library.encode(row.was), row.was


def test_lexicon_file_count_scales_with_text_size_not_block_count(
    spark, vocabulary, monkeypatch
):
    file_counts = []
    original_store = tokenization.store

    def spy_store(df):
        stored = original_store(df)
        file_counts.append(len(stored.rows.inputFiles()))
        return stored

    monkeypatch.setattr(tokenization, "store", spy_store)
    monkeypatch.setattr(tokenization, "BLOCK_BYTES", 1000)
    rng = random.Random(3)
    n_cores = spark.sparkContext.defaultParallelism
    documents = table(spark, [(n, random_text(rng, 300)) for n in range(n_cores)])
    encode(documents, vocabulary)
    assert file_counts == [n_cores]
    monkeypatch.setattr(tokenization, "SEGMENTED_BYTES", 1000)
    encode(documents, vocabulary)
    assert file_counts[1] > n_cores


def test_segmentation_matches_sentencepiece_around_64_bit_cost_limit(
    spark, vocabulary, library
):
    # The units range from no merges to several per character, so the limit is hit at many lengths.
    units = ("7", "🛫", "7a7an", "qz", "ab", "=", "internationalisation", "становится")
    words = {(unit * 70)[:length] for unit in units for length in range(1, 70)}
    words_df = table(spark, [(f" {word}",) for word in words], "word string")
    actual = dict(segment_words(words_df, vocabulary).collect())
    assert actual == {f" {word}": library.encode(word) for word in words}


def test_segmentation_streams_edges_across_blocks_without_sort_or_aggregate(
    spark, vocabulary, library, capsys
):
    rng = random.Random(2)
    syllables = ("in", "ter", "na", "tion", "al", "é", "🛫", "qu", "s")
    words = {"".join(rng.choices(syllables, k=rng.randint(1, 30))) for _ in range(5000)}
    words_df = table(spark, [(f" {word}",) for word in words], "word string").coalesce(
        1
    )
    segmented = segment_words(words_df, vocabulary)
    segmented.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "Aggregate" not in plan
    assert dict(segmented.collect()) == {
        f" {word}": library.encode(word) for word in words
    }


def test_unigram_model_yields_maximum_likelihood_segmentation(spark):
    rng = random.Random(1)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(30)),
        }
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    ids = {piece: 256 + n for n, piece in enumerate(pieces)}
    model = Vocabulary(ids, scores, [], list(range(256)), 0)

    @cache
    def best_score(word):
        candidates = (
            scores[p] + best_score(word[len(p) :]) for p in pieces if word.startswith(p)
        )
        return max(candidates, default=0.0)

    words = {"".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(200)}
    actual = dict(
        segment_words(table(spark, zip([*words, "aé"]), "word string"), model).collect()
    )
    assert actual.pop("aé") == [ids["a"], *"é".encode()]
    assert actual.keys() == words
    for word, token_ids in actual.items():
        path = [pieces[token_id - 256] for token_id in token_ids]
        assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
            best_score(word)
        )


def test_invalid_ids_decode_to_placeholders(spark, vocabulary):
    the_id = vocabulary.ids[" the"]
    bos_id = 1
    lead_byte_id = vocabulary.byte_ids[0xC3]
    df = table(
        spark,
        [([bos_id, the_id, lead_byte_id, the_id, -1, None, 10**6],)],
        "ids array<int>",
    )
    assert (
        df.select(decode_tokens("ids", vocabulary)).first()[0]
        == "the\ufffd the" + " ⁇ " * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encode_handles_empty_input_and_null_or_empty_text(spark, vocabulary, rows):
    expected = [(doc_id, None if text is None else []) for doc_id, text in rows]
    assert sorted(encode(table(spark, rows), vocabulary).collect()) == expected
