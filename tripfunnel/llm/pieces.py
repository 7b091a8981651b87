"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece spans."""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from tripfunnel.llm.arrays import concat_ranges
from tripfunnel.llm.texts import TextBuffer, iter_text_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_WORD_BYTES = 256

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class Vocabulary(NamedTuple):
    """A SentencePiece vocabulary.

    ``ids`` and ``scores`` are keyed by normal piece, with the space marker replaced by a plain
    space. ``surfaces`` holds the decoded bytes of every id, and ``byte_ids`` holds the 256 byte
    fallback ids used to encode out-of-vocabulary characters.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int

    @classmethod
    def load(cls, model_path: str | None = None) -> Vocabulary:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        The model must be lossless: it must use byte fallback and apply no normalization other than
        prepending a space. The file is only needed on the driver.
        """
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        ids, surfaces, byte_ids = {}, [], []
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(piece_id)
            elif model.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_SURFACE.encode())
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.encode())
                ids[piece] = piece_id
        probe = "A  \N{LATIN SMALL LIGATURE FI}\t "
        if (
            len(byte_ids) != 256
            or model.normalize(probe).replace(_SPACE_MARK, " ") != f" {probe}"
        ):
            raise ValueError(f"{path} normalizes its input or has no byte fallback")
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        return cls(ids, scores, surfaces, byte_ids, model.unk_id())

    @property
    def is_merge_ranked(self) -> bool:
        """Whether the scores are BPE merge ranks rather than log probabilities."""
        return all(score.is_integer() for score in self.scores.values())


class BagOfWords(NamedTuple):
    """Dictionary-encoded texts: the distinct words, and each slice's sequence of word indices."""

    words: pa.BinaryArray
    numbers: list[np.ndarray]
    offsets: list[np.ndarray]


class PreTokenizer(NamedTuple):
    """Splits text between any two characters that are never adjacent within a piece.

    Every segmentation has a boundary at these positions, so words can be tokenized independently.
    Runs longer than ``MAX_WORD_BYTES`` with no such boundary are also split at that length.
    """

    is_cut: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> PreTokenizer:
        data = np.frombuffer(
            b"\xff".join(piece.encode() for piece in vocabulary.ids), np.uint8
        )
        is_boundary = np.ones((256, 256), bool)
        is_boundary[data[:-1], data[1:]] = is_boundary[:, _CONTINUATION_BYTES] = False
        return cls(is_boundary.ravel())

    def bag(self, texts: pa.Array) -> BagOfWords:
        """Split one or more texts into words and dictionary-encode them."""
        chunks, offsets = [], []
        for row_slice in iter_text_slices(texts):
            buffer = TextBuffer.of(texts[row_slice])
            boundaries = self._cuts(buffer)
            chunks.append(TextBuffer(buffer.data, boundaries).to_arrow())
            offsets.append(boundaries.searchsorted(buffer.offsets))
        # Dictionary encoding drops empty chunks; the remaining chunks share one dictionary.
        encoded = pa.chunked_array(chunks).dictionary_encode().chunks
        non_empty_indices = (chunk.indices.to_numpy() for chunk in encoded)
        word_indices = [
            next(non_empty_indices) if len(chunk) else np.empty(0, np.int32)
            for chunk in chunks
        ]
        return BagOfWords(
            encoded[-1].dictionary if encoded else chunks[0], word_indices, offsets
        )

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        data = texts.data
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        long_words = np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)
        n_splits = (
            boundaries[long_words + 1] - boundaries[long_words] - 1
        ) // MAX_WORD_BYTES
        forced_splits = np.repeat(
            boundaries[long_words], n_splits
        ) + MAX_WORD_BYTES * concat_ranges(1, n_splits)
        while (is_continuation_byte := data[forced_splits] >> 6 == 0b10).any():
            forced_splits -= is_continuation_byte
        return np.insert(
            boundaries, boundaries.searchsorted(forced_splits), forced_splits
        )


def with_leading_space(text: Column) -> Column:
    """Normalize text for SentencePiece: repair invalid UTF-8 and prepend a space unless empty."""
    return when(text == "", text).otherwise(concat(lit(" "), make_valid_utf8(text)))
