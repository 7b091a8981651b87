"""Text quality classifier: an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed token n-grams and token shape n-grams. Each binary
feature is scaled by its log-count ratio between high- and low-quality texts, and a linear model
with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).

A token's shape encodes the character class of its first and last byte, whether it is long, and
whether it recurs within the next two tokens. Shape features let the model detect all-caps text and
word repetition even for words not seen in training.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from tripfunnel.llm.arrays import GOLDEN_RATIO, list_array, mix64, find_runs
from tripfunnel.llm.tables import store
from tripfunnel.llm.texts import (
    TextBuffer,
    HashedWords,
    ngram_hashes,
    make_text_udf,
    iter_text_slices,
)

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

# Sigmoid slope that maps the hinge loss margins of -1 and 1 to scores of 5% and 95%.
_MARGIN_SLOPE = 3.0
_SHAPE_NGRAM_LENGTHS = (2, 6)
_LONG_TOKEN = 4


def _build_byte_table(default: int, *char_classes: str) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for class_id, characters in enumerate(char_classes):
        table[list(characters.encode())] = class_id
    return table


# A token is a run of punctuation, or a run of any other non-whitespace characters.
_TOKEN_KINDS = _build_byte_table(2, string.whitespace, string.punctuation)
_BYTE_SHAPES = _build_byte_table(
    4, string.ascii_uppercase, string.digits, string.punctuation, ".,"
)


class QualityModel(NamedTuple):
    """A linear model. A text's margin is ``bias`` plus the sum of its features' ``weights``."""

    weights: np.ndarray
    bias: float


def fit_quality_model(
    labelled_documents: DataFrame,
    cost: float = 0.01,
    smoothing: float = 10.0,
    max_fit_rows: int = 20_000,
    max_fit_bytes: int = 1 << 25,
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the classifier on rows labelled 0 or 1, ignoring any other label, including null.

    Log-count ratios are computed over all of these rows. The SVM is trained on a hash-based sample
    of distinct, untruncated texts, limited to ``max_fit_rows`` rows and ``max_fit_bytes`` in total.
    Texts larger than 1/16 of the byte limit are excluded from the sample. ``cost`` weights the
    hinge loss against the L2 penalty, and ``smoothing`` is a pseudocount: the number of average
    texts assumed to contain each feature. A null text is treated as empty. With no training rows,
    every score is 0.5.
    """
    label = col(label_column)
    text = coalesce(text_column, lit(""))
    train_df = (
        labelled_documents.filter(label.isin(0, 1))
        .select(label.cast("int"), text)
        .toDF("label", "text")
    )
    counts = (
        train_df.mapInArrow(_count_features, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    flat_indices, totals = (column.to_numpy() for column in counts.toArrow().columns)
    ratios = log_count_ratios(
        np.bincount(flat_indices, totals, 2 * N_FEATURES).reshape(2, -1), smoothing
    )

    features = make_text_udf(_extract_feature_lists, "array<int>")("text").alias(
        "features"
    )
    sample = _sample_by_hash(train_df, max_fit_rows, max_fit_bytes).select(
        "draw", "label", features
    )
    sample = store(sample).rows.toArrow().sort_by("draw")
    examples = [row.values.to_numpy() for row in sample["features"]]
    weights, bias = dual_coordinate_descent(
        examples, 2 * sample["label"].to_numpy() - 1, ratios, cost
    )
    return QualityModel((weights * ratios).astype(np.float32), bias)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column ranging from 0 to 1, where higher means better quality.

    Each row is scored independently on its full text. A null text is treated as empty.
    """
    return documents.withColumn(
        "score", make_text_udf(partial(_score_texts, model), "double")(text_column)
    )


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in high- vs. low-quality texts.

    Each class is smoothed in proportion to its size, so an unseen feature has a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    negative_freqs, positive_freqs = counts / totals + smoothing / totals.sum()
    return np.log(positive_freqs / negative_freqs)


def dual_coordinate_descent(
    examples: list[np.ndarray],
    signed_labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_epochs: int = 30,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias minimising half their squared L2 norm plus ``cost`` times hinge loss."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(examples))
    squared_norms = [1 + np.square(ratios[features]).sum() for features in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_update = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i], ratios.take(examples[i])
            gradient = signed_labels[i] * (weights.take(features) @ values + bias) - 1
            if (
                step := min(max(alphas[i] - gradient / squared_norms[i], 0.0), cost)
                - alphas[i]
            ):
                alphas[i] += step
                weights[features] += step * signed_labels[i] * values
                bias += step * signed_labels[i]
                max_update = max(max_update, abs(step) * squared_norms[i])
        if max_update < tolerance:
            break
    return weights, float(bias)


def _sample_by_hash(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return the distinct rows with the smallest hashes, up to the row and byte limits."""
    hashed_df = df.withColumns(
        {"draw": xxhash64("text", "label"), "size": octet_length("text")}
    )
    hashed_df = hashed_df.filter(col("size") <= max_bytes // 16)
    candidates = (
        hashed_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sampled_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    max_hash = int(sampled_hashes[-1]) if len(sampled_hashes) else None
    return hashed_df.filter(col("draw") <= lit(max_hash)).distinct()


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distinct feature ids of a text slice, sorted by row, then id."""
    buffer = TextBuffer.of(texts)
    tokens = HashedWords.of(buffer, _TOKEN_KINDS)
    remaining = tokens.remaining
    shapes = _BYTE_SHAPES.take(buffer.data.take(tokens.starts)).astype(np.uint64) << 3
    shapes |= _BYTE_SHAPES.take(buffer.data.take(tokens.starts + tokens.lengths - 1))
    shapes = shapes << 1 | (tokens.lengths >= _LONG_TOKEN)
    for offset in (1, 2):
        shapes <<= 1
        is_repeated = tokens.hashes[offset:] == tokens.hashes[:-offset]
        shapes[:-offset] |= is_repeated & (remaining[:-offset] > offset)
    shape_ngrams = ngram_hashes(mix64(shapes + 1), remaining, max(_SHAPE_NGRAM_LENGTHS))
    ngrams = ngram_hashes(tokens.hashes, remaining, 2) + [
        shape_ngrams[n - 1] for n in _SHAPE_NGRAM_LENGTHS
    ]
    feature_ids = (np.array(ngrams) * GOLDEN_RATIO >> 64 - FEATURE_BITS).astype(
        np.uint32
    )
    packed_keys = np.sort(
        feature_ids | tokens.rows.astype(np.uint32) << FEATURE_BITS, axis=None
    )
    packed_keys = packed_keys[find_runs(packed_keys)[0]]
    return packed_keys >> FEATURE_BITS, (packed_keys & N_FEATURES - 1).view(np.int32)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows, features = _extract_features(texts)
    return list_array(np.bincount(rows, minlength=len(texts)), features)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * N_FEATURES, np.int64)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            rows, features = _extract_features(batch["text"][row_slice])
            np.add.at(
                counts,
                batch["label"][row_slice].to_numpy().take(rows) * N_FEATURES + features,
                1,
            )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "n": counts[flat_indices]})


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    rows, features = _extract_features(texts)
    margins = np.bincount(rows, model.weights.take(features), len(texts)) + model.bias
    return pa.array((1 + np.tanh(_MARGIN_SLOPE * margins / 2)) / 2)
