"""Corpus jobs. Each applies one operator to a full table using its production configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    map_keys,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tripfunnel.llm.decontamination import find_benchmark_items
from tripfunnel.llm.embeddings import find_similar_vectors
from tripfunnel.llm.language import fit_language_model, identify_languages
from tripfunnel.llm.licenses import scan_licenses
from tripfunnel.llm.minhash import find_near_duplicates
from tripfunnel.llm.pieces import Vocabulary
from tripfunnel.llm.pii import find_pii
from tripfunnel.llm.quality import fit_quality_model, score_quality
from tripfunnel.llm.repeats import remove_duplicate_substrings
from tripfunnel.llm.tables import store
from tripfunnel.llm.tokenization import encode
from tripfunnel.llm.urls import ALLOW, BLOCK, Rule, classify_urls

QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# PII kinds that are detected by format alone. Each gets its own count column.
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels from training."""
    texts = _read_texts(spark, data_dir)
    is_held_out = _is_in_fold(0, n_folds=5)
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    train_df = store(
        texts.join(labels.filter(~is_held_out).hint("shuffle_hash"), "doc_id")
    ).rows
    scored_df = score_quality(texts, fit_quality_model(train_df))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the terms in its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    term_columns = [
        array_join(map_keys(name), ",").alias(name)
        for name in ("strict_terms", "soft_terms")
    ]
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", *term_columns, "soft_weight"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items, and list the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_items(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        array_min("matches.distance").alias("min_distance"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document and check that the token ids decode to the original text."""
    return with_validated_tokens(
        _read_texts(spark, data_dir), Vocabulary.load(model_path)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions by name or whose notice text it contains.

    The score is the maximum template containment, or 1 if a license is mentioned by name.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    has_name_match = (size("places") > 0).cast("double")
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        greatest(has_name_match, array_max("matches.containment")).alias("score"),
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and hash the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_length=50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the language of every document, holding out 25% from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = with_predicted_languages(documents, Vocabulary.load(model_path))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def with_predicted_languages(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Train a ``lang`` classifier on the rows that are not ``held_out``, and predict all rows."""
    split_df = documents.withColumn("held_out", _is_in_fold(2, n_folds=4))
    model = fit_language_model(split_df.filter(~col("held_out")), vocabulary)
    return identify_languages(split_df, model)


def with_validated_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the text column with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether the token ids decode to the original text.
    """
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("bigint")
    return encode(documents, vocabulary, verify=True).withColumn("n_tokens", n_tokens)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by hashing ``doc_id``, so assignments are stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
