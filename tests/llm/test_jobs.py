"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)
from tripfunnel.llm import queries
from tripfunnel.llm.tokenization import decode_tokens
from tripfunnel.plans.equivalent_sql import build_query

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.repeated_text,
    ],
)
def test_job_matches_sql_with_broadcast_disabled(cramped, small_data, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{small_data}/{name}.parquet").to_view(name)
        expected = connection.sql(build_query(job.__name__)).to_arrow_table()
    assert_same_rows(job(cramped, small_data), expected)


@pytest.mark.parametrize(
    ("job", "source", "truth", "predicted", "wrong", "fold"),
    [
        (
            queries.document_quality,
            "labels",
            "quality",
            "predicted",
            "1 - quality",
            (0, 5),
        ),
        (queries.document_languages, "documents", "lang", "lang_pred", "'xx'", (2, 4)),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, medium_data, tmp_path, job, source, truth, predicted, wrong, fold
):
    for name in ("documents", "labels"):
        df = queries.read_corpus_table(spark, medium_data, name)
        if name == source:
            true_labels = dict(df.select("doc_id", truth).collect())
            corrupted_label_expr = (
                f"if(crc32(string(doc_id)) % {fold[1]} = {fold[0]}, {wrong}, {truth})"
            )
            df = df.selectExpr(
                *set(df.columns) - {truth}, f"{corrupted_label_expr} AS {truth}"
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    predictions = job(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[1] == fold[0])
        for row in predictions
    )
    held_out = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row[predicted] == true_labels[row.doc_id] for row in held_out]) > 0.95
    )


def test_pii_and_license_reports(spark, tmp_path):
    # The addresses and password are fake test data.
    text = "1.2.3.4 a@b.cd password: abcd1234 MIT License. All rights reserved, Apache license"
    table(spark, [(1, text), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "email:8:14,ip:0:7"
    empty_digest = hashlib.sha256().hexdigest()
    assert sorted(queries.pii_report(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},secret:25:33",
        ),
        (2, 0, 0, 0, 0, empty_digest, ""),
    ]
    assert sorted(queries.document_licenses(spark, str(tmp_path)).collect()) == [
        (1, 16, 2, 9, 14, "apache,mit", "all-rights-reserved,apache,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_pipeline_applies_every_stage(spark, vocabulary, tmp_path):
    rng = random.Random(0)
    clean_docs = [
        (random_text(rng, 150, language), language)
        for language in SYLLABLES
        for _ in range(8)
    ]
    item = random_text(rng, 30)
    unlabelled_text = random_text(rng, 50)
    pii_prefix = random_text(rng, 40)
    retained_docs = [
        *clean_docs,
        (unlabelled_text, None),
        (f"{pii_prefix} jo@example.org", "en"),
    ]
    dropped_docs = [
        *((text, "en") for text in (None, "", "12345 !!!")),
        *(clean_docs[0], (apply_random_edits(rng, clean_docs[1][0], 1), "en")),
        (
            f"{random_text(rng, 80)} {apply_random_edits(rng, item, 2).upper()} {random_text(rng, 20_000)}",
            "en",
        ),
    ]
    rows = [
        (n, text, lang, None, None)
        for n, (text, lang) in enumerate(retained_docs + dropped_docs)
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA), "score", "contaminated"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, [(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = result_df.select(
        "doc_id", decode_tokens("token_ids", vocabulary), "n_chars", "round_trip"
    )
    expected_texts = [
        *(text for text, _ in clean_docs),
        unlabelled_text,
        f"{pii_prefix} <EMAIL>",
    ]
    assert sorted(decoded_df.collect()) == [
        (n, text, len(text), True) for n, text in enumerate(expected_texts)
    ]


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_and_all_null_input(spark, small_data, name, stage, n_rows):
    documents_df = with_conflicting_columns(
        table(spark, [(None,) * 5] * n_rows, DOCUMENTS_SCHEMA), "score", "kept"
    )
    result_df = stage(spark, documents_df, small_data)
    assert len(result_df.collect()) == min(
        n_rows, {"language_id": 0, "near_dedup": 1}.get(name, 2)
    )
    assert name == "tokenization" or result_df.columns == list(
        corpus_pipeline.DOCUMENT_COLUMNS
    )


@pytest.mark.parametrize(
    "job",
    [queries.near_duplicate_documents, queries.repeated_text, queries.document_tokens],
)
def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, small_data, job
):
    result_df = job(spark, small_data)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
