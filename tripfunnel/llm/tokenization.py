"""SentencePiece encoding and decoding of a corpus.

Each distinct word in the corpus is segmented once. The resulting lexicon grows with the corpus, so
it is never broadcast. Instead, documents are hash-partitioned into bounded blocks. Each block sends
lookup requests for its distinct words to the lexicon shards and assembles its documents' token ids
from the responses. Texts, requests and responses are all compressed before being shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sequence,
)
from pyspark.sql.types import StructType

from tripfunnel.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from tripfunnel.llm.lattice import segment_words
from tripfunnel.llm.pieces import (
    Vocabulary,
    BagOfWords,
    PreTokenizer,
    with_leading_space,
)
from tripfunnel.llm.tables import (
    MaterializedTable,
    hash_bucket,
    estimate_group_count,
    store,
)
from tripfunnel.llm.texts import (
    TextBuffer,
    hash_byte_ranges,
    make_text_udf,
    iter_text_slices,
)

BLOCK_BYTES = 12 << 20
SHARD_WORDS = 1 << 18
# Bytes of input text per lexicon-building task, and therefore per output file.
SEGMENTED_BYTES = 32 << 20
# Bytes of input text served per lookup task, counting each block's text as split across the shards.
ANSWERED_BYTES = 1 << 27

_ROW_OVERHEAD_BYTES = 64


class _Decoder(NamedTuple):
    surfaces: pa.Array
    unknown_id: int

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _Decoder:
        return cls(
            pa.array(vocabulary.surfaces, pa.large_binary()), vocabulary.unknown_id
        )

    def spell(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, keeping the leading space added during encoding."""
        ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.surfaces)), self.unknown_id, ids)
        pieces = TextBuffer.of(self.surfaces.take(ids))
        counts = token_ids.value_lengths().fill_null(0)
        texts = TextBuffer(
            pieces.data, pieces.offsets[lengths_to_offsets(counts.to_numpy())]
        )
        return pc.if_else(token_ids.is_valid(), texts.to_arrow(), None)

    def agrees(self, token_ids: pa.ChunkedArray, texts: pa.Array) -> pa.ChunkedArray:
        decoded = pa.chunked_array([self.spell(chunk) for chunk in token_ids.chunks])
        return pc.equal(decoded, texts).fill_null(True)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    verify: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with ``token_ids``, overwriting any existing column of that name.

    The ids match the SentencePiece library, with two exceptions that keep the work bounded and the
    encoding lossless: a run of over 256 bytes with no guaranteed token boundary is segmented in
    chunks, and a literal U+2581 (SentencePiece's whitespace marker) is encoded as byte tokens.

    With ``verify``, the ids are also decoded, and ``round_trip`` reports whether the result equals
    the text. Null text yields null and empty text yields an empty array. The id column is only used
    for partitioning, so it may contain nulls or duplicates. Invalid UTF-8 is read as U+FFFD.
    """
    spark = documents.sparkSession
    pre_tokenizer = PreTokenizer.of(vocabulary)
    id_dtype = np.min_scalar_type(len(vocabulary.surfaces))
    text = with_leading_space(col(text_column)).cast("binary")
    row_size = coalesce(octet_length(text_column), lit(0)) + _ROW_OVERHEAD_BYTES
    n_bytes = documents.agg(F.sum(row_size)).first()[0] or 0
    n_blocks = estimate_group_count(spark, n_bytes, BLOCK_BYTES)
    min_partitions = min(2 * n_blocks, spark.sparkContext.defaultParallelism)
    n_partitions = max(min_partitions, math.ceil(n_bytes / SEGMENTED_BYTES))
    lexicon = _build_lexicon(
        documents.select(text), vocabulary, pre_tokenizer, n_partitions
    )
    n_shards = math.ceil(max(1, lexicon.n_rows / SHARD_WORDS))

    added_schema = StructType.fromDDL(
        "token_ids array<int>" + ", round_trip boolean" * verify
    )
    passthrough_schema = documents.drop(text_column, *added_schema.names).schema
    decoder = _Decoder.of(vocabulary)
    compressed_text = make_text_udf(_compress_texts, "binary")(text).alias("text")
    passthrough_columns = [
        col(f"`{name}`").alias(f"_{i}")
        for i, name in enumerate(passthrough_schema.names)
    ]
    block = hash_bucket(n_blocks, id_column, text_column).alias("block")
    blocks = documents.select(block, compressed_text, *passthrough_columns).groupBy(
        "block"
    )

    payload_schema = "lengths binary, items binary"
    requests_df = blocks.applyInArrow(
        lambda rows: _build_lookup_requests(
            pre_tokenizer.bag(_decompress_texts(rows)),
            rows["block"][0].as_py(),
            n_shards,
        ),
        f"asker bigint, shard bigint, {payload_schema}",
    )
    n_replicas = math.ceil(max(1, n_bytes / n_shards / ANSWERED_BYTES))
    shard = make_text_udf(
        lambda words: pa.array(_assign_shards(words, n_shards)), "bigint"
    )("word")
    entries_df = lexicon.rows.withColumn("shard", shard)
    entries_df = entries_df.withColumn(
        "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    responses_df = (
        requests_df.withColumn("copy", (col("asker") % n_replicas).cast("int"))
        .groupBy("shard", "copy")
        .cogroup(entries_df.groupBy("shard", "copy"))
        .applyInArrow(
            lambda requests, entries: _resolve_lookup_requests(
                requests, entries, id_dtype
            ),
            f"asker bigint, shard bigint, {payload_schema}",
        )
    )

    def assemble_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        texts = _decompress_texts(rows)
        ids = _assemble_token_ids(
            pre_tokenizer.bag(texts), texts.is_null(), responses, n_shards, id_dtype
        )
        columns = {
            name: rows[f"_{i}"] for i, name in enumerate(passthrough_schema.names)
        }
        checks = {"round_trip": decoder.agrees(ids, texts)} if verify else {}
        return pa.table({**columns, "token_ids": ids, **checks})

    result_schema = StructType([*passthrough_schema, *added_schema])
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        assemble_block, result_schema
    )


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, returning null for null input.

    Control ids decode to an empty string, and null or out-of-vocabulary ids to the unknown piece.
    Invalid UTF-8 sequences become U+FFFD.
    """
    decoded = make_text_udf(_Decoder.of(vocabulary).spell, "binary")(token_ids)
    return regexp_replace(make_valid_utf8(decoded.cast("string")), r"\A ", "")


def _build_lexicon(
    texts: DataFrame,
    vocabulary: Vocabulary,
    pre_tokenizer: PreTokenizer,
    n_partitions: int,
) -> MaterializedTable:
    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[0], BLOCK_BYTES):
                yield pa.record_batch(
                    {"word": pre_tokenizer.bag(batch[0][rows]).words.cast(pa.string())}
                )

    # A lattice is about 100 times the size of its word, so set the partition count explicitly
    # instead of letting Spark derive it from the shuffle size.
    words = texts.mapInArrow(extract_distinct_words, "word string").repartition(
        n_partitions, "word"
    )
    return store(segment_words(words.distinct(), vocabulary))


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [text and compress(text) for text in texts.to_pylist()], pa.binary()
    )


def _decompress_texts(rows: pa.Table) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = (text and decompress(text) for text in rows["text"].to_pylist())
    return pa.array(texts, pa.binary())


def _pack_lists(lengths: np.ndarray, items: np.ndarray) -> dict[str, bytes]:
    arrays = {"lengths": lengths.astype(np.uint16), "items": items}
    return {
        name: zstandard.compress(values.tobytes(), 1) for name, values in arrays.items()
    }


def _unpack_array(blobs: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, blobs.to_pylist())), kind)


def _assign_shards(words: pa.Array, n_shards: int) -> np.ndarray:
    texts = TextBuffer.of(words)
    return (
        hash_byte_ranges(texts.data, texts.offsets[:-1], texts.lengths) % n_shards
    ).view(np.int64)


def _get_request_order(words: pa.Array, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the words by shard and then by word, and the sorted shard ids.

    Sorting the words within each shard improves compression.
    """
    shards = _assign_shards(words, n_shards)
    keys = pa.table({"shard": shards, "word": words})
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    return order, shards[order]


def _build_messages(rows: list[dict]) -> pa.Table:
    field_types = {
        "asker": pa.int64(),
        "shard": pa.int64(),
        "lengths": pa.binary(),
        "items": pa.binary(),
    }
    return pa.Table.from_pylist(rows, pa.schema(field_types))


def _build_lookup_requests(bag: BagOfWords, block_id: int, n_shards: int) -> pa.Table:
    order, shards = _get_request_order(bag.words, n_shards)
    words = TextBuffer.of(bag.words.take(order))
    requests = []
    for start, length in zip(*find_runs(shards), strict=True):
        shard_words = words.part(slice(start, start + length))
        routing_keys = {"asker": block_id, "shard": shards[start]}
        requests.append(
            routing_keys | _pack_lists(shard_words.lengths, shard_words.data)
        )
    return _build_messages(requests)


def _resolve_lookup_requests(
    requests: pa.Table, entries: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    """Look up the token ids of the requested words, returning one response per request."""
    lexicon_words = entries["word"].cast(pa.binary())
    ids = entries["ids"].combine_chunks()
    responses = []
    for rows in iter_text_slices(requests["items"], BLOCK_BYTES // 8):
        batch = requests[rows]
        n_words = [
            zstandard.frame_content_size(blob) // 2
            for blob in batch["lengths"].to_pylist()
        ]
        lengths = _unpack_array(batch["lengths"], np.uint16)
        words = TextBuffer(
            _unpack_array(batch["items"], np.uint8), lengths_to_offsets(lengths)
        )
        indices_by_request = list_array(
            n_words, pc.index_in(words.to_arrow(), value_set=lexicon_words)
        )
        for routing_keys, indices in zip(
            batch.select(["asker", "shard"]).to_pylist(),
            indices_by_request,
            strict=True,
        ):
            id_lists = ids.take(indices.values)
            items = id_lists.flatten().to_numpy().astype(id_dtype)
            responses.append(
                routing_keys | _pack_lists(id_lists.value_lengths().to_numpy(), items)
            )
    return _build_messages(responses)


def _assemble_token_ids(
    bag: BagOfWords,
    is_null: pa.Array,
    responses: pa.Table,
    n_shards: int,
    id_dtype: np.dtype,
) -> pa.ChunkedArray:
    responses, (order, _) = responses.sort_by("shard"), _get_request_order(
        bag.words, n_shards
    )
    ids = _unpack_array(responses["items"], id_dtype)
    response_lengths = _unpack_array(responses["lengths"], np.uint16)
    starts, lengths = np.empty((2, len(order)), np.int64)
    starts[order], lengths[order] = (
        lengths_to_offsets(response_lengths)[:-1],
        response_lengths,
    )
    chunks, row_offset = [], 0
    for word_indices, offsets in zip(bag.numbers, bag.offsets, strict=True):
        n_ids = lengths.take(word_indices)
        values = ids.take(concat_ranges(starts.take(word_indices), n_ids)).astype(
            np.int32
        )
        mask = is_null[row_offset : (row_offset := row_offset + len(offsets) - 1)]
        list_offsets = lengths_to_offsets(n_ids)[offsets].astype(np.int32)
        chunks.append(pa.ListArray.from_arrays(list_offsets, values, mask=mask))
    return pa.chunked_array(chunks)
