"""Language identification using unigram models over the subword pieces of a public vocabulary.

Each language has its own probability for each piece. A text's likelihood is the sum over all
segmentations of its UTF-8 bytes into pieces, computed per word with the forward algorithm. The
probabilities are trained with expectation-maximisation, also over all segmentations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripfunnel.llm.arrays import RankBitVector
from tripfunnel.llm.pieces import Vocabulary, PreTokenizer, with_leading_space
from tripfunnel.llm.tables import store
from tripfunnel.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    struct_array,
    make_text_udf,
    iter_text_slices,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Bytes of text per batch. Words are deduplicated per batch, so frequent ones are scored only once.
BAG_BYTES = 1 << 24

_BASELINE_LANGUAGES = 4
# For probability sums above this value, paths lost to underflow are negligible.
_MIN_PROBABILITY = 1e-280


class _Arcs(NamedTuple):
    """A batch of lattice arcs, with at most one arc per word."""

    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class _Lattice(NamedTuple):
    """The initial and final state of each word, and the arcs in topological order."""

    firsts: np.ndarray
    lasts: np.ndarray
    arcs: list[_Arcs]

    def reversed(self) -> _Lattice:
        arcs = [
            batch._replace(sources=batch.targets, targets=batch.sources)
            for batch in self.arcs
        ]
        return _Lattice(self.lasts, self.firsts, arcs[::-1])

    def forward(
        self, weight_fn: Callable[[_Arcs], np.ndarray], *extra_dims: int
    ) -> np.ndarray:
        """Return, for each state, the log of the total probability of all paths that reach it."""
        log_alpha = np.full(
            (max(self.firsts[-1], self.lasts[-1]) + 1, *extra_dims), -np.inf
        )
        log_alpha[self.firsts] = 0.0
        for arcs in self.arcs:
            path_scores = log_alpha.take(arcs.sources, axis=0) + weight_fn(arcs)
            log_alpha[arcs.targets] = np.logaddexp(
                log_alpha.take(arcs.targets, axis=0), path_scores
            )
        return log_alpha

    def probabilities(self, piece_probs: np.ndarray) -> np.ndarray:
        """Sum the probabilities of all paths, for each word and each column of ``piece_probs``."""
        alpha = np.zeros((self.lasts[-1] + 1, piece_probs.shape[1]))
        alpha[self.firsts] = 1.0
        # Viewing each row as a single element makes row writes several times faster.
        row_dtype = np.dtype((np.void, alpha.strides[0]))
        for arcs in self.arcs:
            path_probs = alpha.take(arcs.sources, axis=0)
            path_probs *= piece_probs.take(arcs.pieces, axis=0)
            path_probs += alpha.take(arcs.targets, axis=0)
            alpha.view(row_dtype).put(arcs.targets, path_probs.view(row_dtype))
        return alpha.take(self.lasts, axis=0)


class PieceTrie(NamedTuple):
    """Trie of the vocabulary pieces and all single bytes, numbered by length, then byte order."""

    edges: RankBitVector
    piece_at: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> PieceTrie:
        pieces = set(cls.pieces(vocabulary))
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        is_piece = np.array([prefix in pieces for prefix in nodes])
        piece_at = np.where(is_piece, np.cumsum(is_piece) - 1, -1).astype(np.int32)
        return cls(RankBitVector.of(edges, len(nodes) << 8), piece_at, len(pieces))

    @staticmethod
    def pieces(vocabulary: Vocabulary) -> list[bytes]:
        pieces = {piece.encode() for piece in vocabulary.ids} | {
            bytes([n]) for n in range(256)
        }
        return sorted(pieces, key=lambda piece: (len(piece), piece))

    def lattice(self, words: TextBuffer) -> _Lattice:
        """Build the lattices of all words byte by byte, traversing the trie from every offset."""
        lengths = words.lengths
        active = np.arange(len(words.lengths))
        initial_states = words.offsets[:-1] + active
        arcs = []
        next_cursors = []
        for end in range(1, lengths.max() + 1):
            active = active[lengths.take(active) >= end]
            cursors = [(end - 1, active, np.zeros_like(active)), *next_cursors]
            next_cursors = []
            for start, rows, nodes in cursors:
                next_bytes = words.data.take(
                    words.offsets.take(rows) + end - 1, mode="clip"
                )
                found, nodes = self.edges.find(nodes << 8 | next_bytes)
                prefix_matches = np.flatnonzero(found & (lengths.take(rows) >= end))
                if len(prefix_matches):
                    rows = rows.take(prefix_matches)
                    nodes = nodes.take(prefix_matches)
                    next_cursors.append((start, rows, nodes))
                    pieces = self.piece_at.take(nodes)
                    full_matches = np.flatnonzero(pieces >= 0)
                    rows = rows.take(full_matches)
                    pieces = pieces.take(full_matches)
                    states = initial_states.take(rows)
                    arcs.append(_Arcs(rows, states + start, states + end, pieces))
        return _Lattice(initial_states, initial_states + lengths, arcs)


class LanguageModel(NamedTuple):
    """Unigram models, with one ``log_probabilities`` row per trie piece and column per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    trie: PieceTrie
    cutter: PreTokenizer

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood in each language, marginalised over segmentations."""
        piece_probs = np.exp(self.log_probabilities)
        word_probs = np.empty((len(words), len(self.languages)))
        # A slice takes one step per byte of its longest word, so batch words of similar length.
        order = pc.binary_length(words).to_numpy().argsort()
        sorted_words = words.take(order)
        for rows in iter_text_slices(
            sorted_words, _scale_byte_budget(2 * SLICE_BYTES, self.languages)
        ):
            word_probs[order[rows]] = self.trie.lattice(
                TextBuffer.of(sorted_words[rows])
            ).probabilities(piece_probs)
        log_likelihoods = np.log(np.maximum(word_probs, _MIN_PROBABILITY))
        underflow_rows = np.flatnonzero((word_probs < _MIN_PROBABILITY).any(axis=1))
        log_likelihoods[underflow_rows] = self._summed_in_logarithms(
            words.take(underflow_rows)
        )
        return log_likelihoods

    def _summed_in_logarithms(self, words: pa.Array) -> np.ndarray:
        log_probs = self.log_probabilities
        log_likelihoods = np.empty((len(words), len(self.languages)))
        for rows in iter_text_slices(
            words, _scale_byte_budget(SLICE_BYTES, self.languages)
        ):
            lattice = self.trie.lattice(TextBuffer.of(words[rows]))
            log_alpha = lattice.forward(
                lambda arcs: log_probs.take(arcs.pieces, axis=0), log_probs.shape[1]
            )
            log_likelihoods[rows] = log_alpha[lattice.lasts]
        return log_likelihoods


def fit_language_model(
    documents: DataFrame,
    vocabulary: Vocabulary,
    n_iterations: int = 3,
    smoothing: float = 1e-3,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the full text of every labelled row, including duplicate rows.

    Words without letters carry no language signal and are skipped. ``smoothing`` is the probability
    mass each language spreads uniformly over all pieces, so unseen pieces favour no language. If
    there are no labelled words, the model has no languages. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    trie = PieceTrie.of(vocabulary)
    pre_tokenizer = PreTokenizer.of(vocabulary)
    label = col(label_column).cast("string")
    text = with_leading_space(col(text_column))
    labelled = documents.filter(label.isNotNull()).select(label, text)
    word_counts = labelled.mapInArrow(
        partial(_count_words, pre_tokenizer), "lang string, word binary, n bigint"
    )
    word_counts = store(
        word_counts.repartition("word")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    ).rows
    language_rows = (
        word_counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")

    uniform = np.full((trie.n_pieces, len(language_rows)), 1 / trie.n_pieces)
    model = LanguageModel(
        sorted(row.lang for row in language_rows), np.log(uniform), trie, pre_tokenizer
    )
    for _ in range(n_iterations):
        expected_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, model), "cell bigint, uses double"
        )
        expected_counts = (
            expected_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = np.zeros_like(uniform)
        piece_counts.flat[expected_counts["cell"].to_numpy()] = expected_counts[
            "uses"
        ].to_numpy()
        probabilities = (1 - smoothing) * piece_counts / piece_counts.sum(
            axis=0
        ) + smoothing * uniform
        model = model._replace(log_probabilities=np.log(probabilities))
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the most likely language) and ``score`` (its normalised likelihood).

    Existing columns with these names are replaced. Rows are classified independently, and ties go
    to the language that sorts first. The result is ``und`` with a score of 0 if the text is null or
    has no letters, or if the model has no languages.
    """
    bag_bytes = _scale_byte_budget(BAG_BYTES, model.languages)
    predict_udf = make_text_udf(
        partial(_predict_languages, model), "lang_pred string, score double", bag_bytes
    )
    return with_struct_fields(
        documents, predict_udf(with_leading_space(col(text_column)))
    )


def _scale_byte_budget(n_bytes: int, languages: list[str]) -> int:
    """Reduce the batch size as languages are added, since arrays have one column per language."""
    return n_bytes * _BASELINE_LANGUAGES // max(_BASELINE_LANGUAGES, len(languages))


def _has_letters(words: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(words.cast(pa.string()), r"\p{L}")
    return matches.to_numpy(zero_copy_only=False)


def _count_words(
    pre_tokenizer: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch[0].unique():
            texts = batch[1].filter(pc.equal(batch[0], language))
            for rows in iter_text_slices(texts, BAG_BYTES):
                bag = pre_tokenizer.bag(texts[rows])
                counts = np.bincount(
                    np.concatenate(bag.numbers), minlength=len(bag.words)
                )
                columns = {
                    "lang": pa.repeat(language, len(counts)),
                    "word": bag.words,
                    "n": counts,
                }
                yield pa.record_batch(columns).filter(_has_letters(bag.words))


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute expected counts per piece and language from one partition's word counts (E-step)."""
    totals = np.zeros(model.log_probabilities.size)
    for batch in batches:
        for rows in iter_text_slices(batch["word"], 8 * SLICE_BYTES):
            _accumulate_expected_counts(totals, model, batch[rows])
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch({"cell": flat_indices, "uses": totals[flat_indices]})


def _accumulate_expected_counts(
    totals: np.ndarray, model: LanguageModel, words: pa.RecordBatch
) -> None:
    language_ids = pc.index_in(words["lang"], pa.array(model.languages)).to_numpy()

    def get_flat_indices(arcs: _Arcs) -> np.ndarray:
        return arcs.pieces * len(model.languages) + language_ids.take(arcs.words)

    def get_weights(arcs: _Arcs) -> np.ndarray:
        return model.log_probabilities.take(get_flat_indices(arcs))

    lattice = model.trie.lattice(TextBuffer.of(words["word"]))
    log_alpha = lattice.forward(get_weights)
    log_beta = lattice.reversed().forward(get_weights)
    log_scales = np.log(words["n"].to_numpy()) - log_alpha[lattice.lasts]
    for arcs in lattice.arcs:
        log_counts = (
            log_alpha[arcs.sources]
            + get_weights(arcs)
            + log_beta[arcs.targets]
            + log_scales[arcs.words]
        )
        np.add.at(totals, get_flat_indices(arcs), np.exp(log_counts))


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        log_likelihoods = _text_log_likelihoods(model, texts)
        is_scored = log_likelihoods.any(axis=1)
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))[
            is_scored
        ]
        predictions[is_scored], scores[is_scored] = odds.argmax(axis=1), 1 / odds.sum(
            axis=1
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    return struct_array(lang_pred=labels.take(predictions), score=scores)


def _text_log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Sum the log-likelihoods of words with letters, per text and language; 0 if there are none."""
    bag = model.cutter.bag(texts)
    word_scores = np.zeros((len(bag.words), len(model.languages)))
    has_letters = _has_letters(bag.words)
    word_scores[has_letters] = model.word_likelihoods(bag.words.filter(has_letters))
    chunks = []
    for word_ids, offsets in zip(bag.numbers, bag.offsets, strict=True):
        sums = np.zeros((len(offsets) - 1, word_scores.shape[1]))
        has_words = np.diff(offsets) > 0
        sums[has_words] = np.add.reduceat(
            word_scores.take(word_ids, axis=0), offsets[:-1][has_words]
        )
        chunks.append(sums)
    return np.vstack(chunks)
