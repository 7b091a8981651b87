"""Exact cross-document substring deduplication using run-length indexes.

A single index over the corpus would not fit on one machine, and querying every shard's index with
every text would be quadratic. Instead, each window of ``min_length`` bytes is keyed by its
minimizer, the smallest hash of its shorter substrings. Equal windows have equal minimizers, which
leaves three cases:

* No other document contains the minimizer: the window is unique and needs no further processing.
* The window's document is the first to contain the minimizer: the window is kept and indexed.
* An earlier document is the first: the window is queried against that document's index.

An unmatched window does not occur in the minimizer's first document, so all its occurrences are
unmatched too. These few windows are retried, keyed by a hash of the full window, until none remain.
Hashes are only used for routing; every removed byte is verified by an exact match in an index.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tripfunnel.llm.arrays import GOLDEN_RATIO, slice_by_budget, mix64, find_runs
from tripfunnel.llm.holders import KeyOwners, apply_with_key_owners
from tripfunnel.llm.run_length_index import RunLengthIndex
from tripfunnel.llm.tables import (
    MaterializedTable,
    hash_bucket,
    estimate_group_count,
    store,
)
from tripfunnel.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    struct_array,
    make_text_udf,
    with_struct_fields,
)
from tripfunnel.operators.lookups import LookupTable

PASSAGE_WINDOWS = 1 << 15
INDEX_BYTES = 1 << 20
QUERY_BYTES = 1 << 22

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PASSAGE_SCHEMA = "id bigint, text_hash bigint, start bigint, bytes binary"
_ROUTED_SCHEMA = f"{_PASSAGE_SCHEMA}, source bigint"


class _Minimizers(NamedTuple):
    """Runs of windows sharing a minimizer: hash, passage index, start offset and window count."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that occur in a document with a lower id.

    Adds ``removed_spans``, the maximal removed ranges as end-exclusive UTF-8 byte offsets, and
    ``kept_bytes``, the remaining bytes. A span boundary may split a multi-byte character. Existing
    columns with these names are replaced. Duplicates are detected in the original input, not in
    the text left after removal.

    All rows are returned, and null text is treated as empty. Rows sharing an id count as one
    document, and repeats within a document do not trigger removal. Rows with a null id are
    excluded from matching and keep their full text.
    """
    if not 1 <= min_length <= PASSAGE_WINDOWS:
        raise ValueError(
            f"min_length must be from 1 to {PASSAGE_WINDOWS}, not {min_length}"
        )
    keyed_df = documents.select(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(text_column).alias("text_hash"),
        struct("*").alias("row"),
    )
    texts = keyed_df.select(
        "id", "text_hash", col("row")[text_column].cast("binary").alias("bytes")
    )
    matches = _find_duplicate_spans(_split_into_passages(texts, min_length), min_length)
    spans = matches.groupBy("id", "text_hash").agg(collect_set("span").alias("spans"))
    joined_df = keyed_df.join(spans.hint("shuffle_hash"), ["id", "text_hash"], "left")
    joined_df = joined_df.select(
        col("row").withField("removed_spans", col("spans")).alias("row")
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        "removed_spans array<struct<start:long,end:long>>, kept_bytes binary",
    )
    result = remove_spans_udf(
        col(text_column).cast("binary"), sort_array("removed_spans")
    )
    return with_struct_fields(joined_df.select("row.*"), result)


def _split_into_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Split long texts into passages that overlap by ``window_size - 1`` bytes."""
    last_start = (length("bytes") - window_size).cast("bigint")
    starts = explode(
        sequence(lit(0), greatest(last_start, lit(0)), lit(PASSAGE_WINDOWS))
    )
    exploded_df = texts.filter(col("id").isNotNull() & (last_start >= 0)).withColumn(
        "start", starts
    )
    passage = substring("bytes", col("start") + 1, PASSAGE_WINDOWS + window_size - 1)
    return exploded_df.select("id", "text_hash", "start", passage.alias("bytes"))


def _find_duplicate_spans(passages: DataFrame, window_size: int) -> DataFrame:
    """Return possibly overlapping spans covering exactly the windows seen in earlier documents."""
    size = length("bytes")
    is_indexed = col("id") == col("source")
    n_passages, n_bytes = passages.agg(F.count("*"), F.sum(size)).first()
    matches = passages.withColumn("end", col("start")).limit(0)
    for attempt in count():
        if not n_passages:
            return matches.select(
                "id", "text_hash", struct("start", "end").alias("span")
            )
        ngram_size = window_size if attempt else (window_size + 1) // 2
        n_keys = (
            (n_bytes - n_passages * (window_size - 1))
            * 2
            / (window_size - ngram_size + 2)
        )
        key_fn = partial(_compute_minimizers, window_size, ngram_size, attempt)
        route_fn = partial(_route_passages, window_size)
        # Minimizer collisions are safe: they only defer more windows to the next attempt.
        routed = apply_with_key_owners(
            passages,
            key_fn,
            route_fn,
            _ROUTED_SCHEMA,
            n_bytes,
            n_keys,
            short_keys=not attempt,
        )
        routed = store(
            routed, indexed=when(is_indexed, size), asked=when(~is_indexed, size)
        )
        results = store(
            _match_passages(routed, window_size),
            n_left=size.isNotNull().cast("int"),
            left=size,
        )
        matches = matches.unionByName(results.rows.filter(col("bytes").isNull()))
        passages = results.rows.filter(col("bytes").isNotNull()).drop("end")
        n_passages = results.sums["n_left"]
        n_bytes = results.sums["left"]


def _compute_minimizers(
    window_size: int, ngram_size: int, seed: int, passages: pa.Table
) -> _Minimizers:
    texts = TextBuffer.of(passages["bytes"])
    results = []
    for batch in slice_by_budget(texts.lengths, SLICE_BYTES // 8):
        data, offsets = texts.part(batch)
        keys = _sliding_minimum(
            _substring_hashes(data, ngram_size, seed), window_size - ngram_size + 1
        )
        window_ends = offsets[1:] - window_size + 1
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = offsets.searchsorted(boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_ends[rows]
        starts = boundaries[:-1][in_bounds]
        rows = rows[in_bounds]
        n_windows = np.diff(boundaries)[in_bounds]
        results.append(
            (keys[starts], rows + batch.start, starts - offsets[rows], n_windows)
        )
    return _Minimizers(*map(np.concatenate, zip(*results, strict=True)))


def _substring_hashes(data: np.ndarray, ngram_size: int, seed: int) -> np.ndarray:
    """Hash every substring of ``ngram_size`` bytes by combining chunks of up to eight bytes."""
    chunk_size = min(ngram_size, 8)
    n_hashes = len(data) - ngram_size + 1
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_hashes = mix64((uint64_view << 64 - 8 * chunk_size) + seed)
    hashes = chunk_hashes[ngram_size - chunk_size :][:n_hashes].copy()
    for offset in range(0, ngram_size - chunk_size, chunk_size):
        hashes *= GOLDEN_RATIO
        hashes += chunk_hashes[offset : offset + n_hashes]
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _route_passages(
    window_size: int, passages: pa.Table, minimizers: _Minimizers, owners: KeyOwners
) -> pa.Table:
    """Return runs of windows with shared minimizers, tagged with their first document as ``source``."""
    run_starts, _ = find_runs(minimizers.rows, owners.shared, owners.first)
    n_windows = np.add.reduceat(minimizers.n_windows, run_starts)[
        owners.shared[run_starts]
    ]
    run_starts = run_starts[owners.shared[run_starts]]
    rows = minimizers.rows[run_starts]
    starts = minimizers.starts[run_starts]
    segments = _slice_passages(passages, rows, starts, n_windows + window_size - 1)
    return segments.append_column("source", pa.array(owners.first[run_starts]))


def _slice_passages(
    passages: pa.Table, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Extract byte ranges from the given passages as new passages."""
    texts = TextBuffer.of(passages["bytes"])
    metadata = {
        name: passages[name].to_numpy()[rows] for name in ("id", "text_hash", "start")
    }
    data = texts.cut(texts.offsets[rows] + starts, lengths).to_arrow()
    return pa.table({**metadata, "start": metadata["start"] + starts, "bytes": data})


def _match_passages(routed: MaterializedTable, window_size: int) -> DataFrame:
    """Match queries against their shard's index, replicating the index for hot shards."""
    spark = routed.rows.sparkSession
    n_query_bytes = routed.sums["asked"] + 1
    n_shards = estimate_group_count(spark, routed.sums["indexed"], INDEX_BYTES // 2)
    bytes_per_replica = n_query_bytes / estimate_group_count(
        spark, n_query_bytes, QUERY_BYTES // 2
    )
    sharded_df = routed.rows.withColumn("shard", hash_bucket(n_shards, "source"))
    is_indexed = col("id") == col("source")
    n_replicas = ceil(F.sum(length("bytes")) / bytes_per_replica).alias("n_copies")
    hot_shards = (
        sharded_df.filter(~is_indexed)
        .groupBy("shard")
        .agg(n_replicas)
        .filter("n_copies > 1")
    )
    sharded_df = (
        LookupTable.of(hot_shards, "shard")
        .attach(sharded_df, stored=True)
        .fillna({"n_copies": 1})
    )
    all_replicas = sequence(lit(0), col("n_copies") - 1)
    query_replica = hash_bucket(sharded_df.n_copies, "id", "start")
    sharded_df = sharded_df.withColumn(
        "copy", explode(when(is_indexed, all_replicas).otherwise(array(query_replica)))
    )

    def match(shard: pa.Table) -> pa.Table:
        indexed_mask = pc.equal(shard["id"], shard["source"])
        return _match_shard(
            TextBuffer.of(shard["bytes"].filter(indexed_mask)),
            shard.filter(pc.invert(indexed_mask)),
            window_size,
        )

    return sharded_df.groupBy("shard", "copy").applyInArrow(
        match, f"{_PASSAGE_SCHEMA}, end bigint"
    )


def _match_shard(indexed: TextBuffer, queries: pa.Table, window_size: int) -> pa.Table:
    """Split queries into runs of matched and unmatched windows. Matched runs have null ``bytes``."""
    texts = TextBuffer.of(queries["bytes"])
    matched = _find_indexed_windows(indexed, texts, window_size)
    window_ends = texts.offsets[1:] - window_size + 1
    is_boundary = np.diff(matched, prepend=False, append=False)
    is_boundary[texts.offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = texts.offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[rows]
    starts = boundaries[:-1][in_bounds]
    rows = rows[in_bounds]
    lengths = np.diff(boundaries)[in_bounds] + window_size - 1
    segments = _slice_passages(
        queries, rows, starts - texts.offsets[rows], lengths * ~matched[starts]
    )
    data = pc.if_else(matched[starts], None, segments["bytes"])
    ends = pc.add(segments["start"], lengths)
    return (
        segments.drop_columns("bytes")
        .append_column("bytes", data)
        .append_column("end", ends)
    )


def _find_indexed_windows(
    indexed: TextBuffer, queries: TextBuffer, window_size: int
) -> np.ndarray:
    """Return a mask of the query bytes at which an indexed window starts.

    Queries are deduplicated first, so identical ones are matched only once.
    """
    encoded = queries.to_arrow().dictionary_encode()
    distinct = TextBuffer.of(encoded.dictionary)
    matched = np.zeros(len(distinct.data), np.uint8)
    for index_batch in slice_by_budget(indexed.lengths + 1, INDEX_BYTES):
        index = RunLengthIndex.of(indexed.part(index_batch))
        for query_batch in slice_by_budget(distinct.lengths, QUERY_BYTES):
            lengths = index.matching_statistics(distinct.part(query_batch), window_size)
            matched[
                distinct.offsets[query_batch.start] : distinct.offsets[query_batch.stop]
            ] |= (lengths == window_size)
    by_query = TextBuffer(matched, distinct.offsets).to_arrow().take(encoded.indices)
    return TextBuffer.of(by_query).data.view(bool)


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and concatenate the bytes outside them."""
    all_spans, all_kept = [], []
    for text, text_spans in zip(
        texts.fill_null(b"").to_pylist(), sorted_spans.to_pylist(), strict=True
    ):
        merged_spans, kept_chunks, cursor = [], [], 0
        for span in text_spans or ():
            if not merged_spans or span["start"] > cursor:
                kept_chunks.append(text[cursor : span["start"]])
                merged_spans.append(span)
            cursor = merged_spans[-1]["end"] = max(cursor, span["end"])
        all_spans.append(merged_spans)
        all_kept.append(b"".join([*kept_chunks, text[cursor:]]))
    return struct_array(
        removed_spans=pa.array(all_spans, _SPANS_TYPE),
        kept_bytes=pa.array(all_kept, pa.binary()),
    )
