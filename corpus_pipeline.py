"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return exactly the ``documents`` columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tripfunnel.llm.decontamination import find_benchmark_items
from tripfunnel.llm.language import UNDETERMINED
from tripfunnel.llm.minhash import drop_near_duplicates
from tripfunnel.llm.pieces import Vocabulary
from tripfunnel.llm.pii import redact_pii
from tripfunnel.llm.queries import (
    read_corpus_table,
    with_validated_tokens,
    with_predicted_languages,
)
from tripfunnel.llm.tables import store

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least 0.5.

    The model is trained on the labelled rows of ``docs``. Null texts and texts with no letters are
    dropped. Documents with a null ``lang`` are classified by their text like any other.
    """
    predictions_df = with_predicted_languages(
        docs.select(*DOCUMENT_COLUMNS), Vocabulary.load()
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_accepted).select(*DOCUMENT_COLUMNS)


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest ID per cluster.

    Documents with no words or a null ID are kept. Exact duplicate rows are deduplicated.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_benchmark_items(docs.select(*DOCUMENT_COLUMNS), benchmark_df)
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_pii(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token IDs, validated by round-trip decoding. Null text yields null IDs."""
    return with_validated_tokens(docs.select(*DOCUMENT_COLUMNS), Vocabulary.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_first_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs
