"""Near-duplicate text detection using b-bit MinHash signatures and a multi-index Hamming join.

Similar sets have signatures that differ in few positions. When split into ``m`` chunks, two
signatures that differ in fewer than ``m * (e + 1)`` positions have a chunk with at most ``e``
mismatches (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed once per combination
of ``e`` masked positions, which guarantees that every pair within that distance shares a key.

A document has over a hundred keys, so its text is not shuffled once per key. Instead, each key is
assigned to exactly one candidate group, and the text is sent to the one or two groups that contain
its shared keys. Within a group, pairs within the distance are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from functools import cache, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, octet_length, sha2, unhex

from tripfunnel.llm.arrays import mix64, lengths_to_offsets, find_runs
from tripfunnel.llm.components import connected_components
from tripfunnel.llm.holders import KeyOwners, apply_with_key_owners
from tripfunnel.llm.tables import store, with_group_minimum
from tripfunnel.llm.texts import (
    TextBuffer,
    HashedWords,
    ngram_hashes,
    struct_array,
    make_text_udf,
    with_struct_fields,
)
from tripfunnel.llm.tiles import (
    compare_in_tiles,
    find_oversized_group_members,
    shrink_blocks_for_parallelism,
)

BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1024

# Signatures keep the lowest 16 bits of each MinHash value.
_SIGNATURE_DTYPE = np.dtype("<u2")
_ROW_BITS = 12
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)


class HammingIndex(NamedTuple):
    """Index parameters: how signatures are chunked and the mismatches allowed per chunk."""

    n_chunks: int
    chunk_length: int
    chunk_errors: int

    @classmethod
    def for_threshold(
        cls,
        threshold: float,
        max_hashes: int = 160,
        max_miss_rate: float = 1e-4,
        chunk_errors: int = 1,
    ) -> HammingIndex:
        """Return the index with the longest (most selective) chunks within ``max_miss_rate``."""
        for chunk_length in range(min(16, max_hashes), chunk_errors, -1):
            index = cls(max_hashes // chunk_length, chunk_length, chunk_errors)
            if index.miss_probability(threshold) <= max_miss_rate:
                return index
        raise ValueError(
            f"{max_hashes} hashes are too few for a threshold of {threshold}"
        )

    @property
    def n_hashes(self) -> int:
        return self.n_chunks * self.chunk_length

    @property
    def n_keys(self) -> int:
        return self.n_chunks * math.comb(self.chunk_length, self.chunk_errors)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that sets with this similarity fall outside the Hamming radius."""
        n = self.n_hashes
        missed_distances = range(self.radius + 1, self.n_hashes + 1)
        return sum(
            math.comb(n, d) * (1 - similarity) ** d * similarity ** (n - d)
            for d in missed_distances
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's keys: one hash per chunk and combination of masked positions."""
        position_tags = (
            np.arange(1, self.n_hashes + 1, dtype=np.uint64)
            << 8 * _SIGNATURE_DTYPE.itemsize
        )
        symbol_hashes = mix64(position_tags | signatures).reshape(
            -1, self.n_chunks, self.chunk_length
        )
        chunk_hashes = symbol_hashes.sum(axis=2)
        masks = combinations(range(self.chunk_length), self.chunk_errors)
        return np.hstack(
            [
                chunk_hashes - symbol_hashes[:, :, list(mask)].sum(axis=2)
                for mask in masks
            ]
        )


class _ChunkKeys(NamedTuple):
    keys: np.ndarray
    rows: np.ndarray


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of ``threshold`` or more.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. For each input row, returns the id,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether the id equals ``component_id``); other columns are ignored. Matches have no false
    positives. With the default ``index``, the false negative rate is below 1 in 10,000 for pairs
    exactly at the threshold, and far lower for more similar pairs.

    A null text or one with no words matches nothing. Rows that share an id form one node and get
    the same result. A row with a null id matches nothing, has a null component and is kept.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    index = index or HammingIndex.for_threshold(threshold)
    texts = documents.select(col(id_column).cast("bigint"), text_column).toDF(
        "id", "text"
    )
    sketch = partial(_compute_minhash, shingle_words, index.n_hashes)
    sketch = make_text_udf(sketch, "n_shingles bigint, signature binary")("text")
    digest = unhex(sha2("text", 256))
    sketches = store(
        with_struct_fields(texts, sketch).withColumn("digest", digest).drop("text")
    ).rows

    # Link exact duplicates to the canonical copy (smallest id), and index only that copy.
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    is_canonical = col("id") == col("other")
    exact_matches = with_group_minimum(valid_sketches, "digest", "id", "other").select(
        "id", "other", "signature"
    )
    exact_matches = store(exact_matches, n_firsts=is_canonical.cast("int"))
    signatures = exact_matches.rows.filter(is_canonical).select("id", "signature")

    candidates = _build_candidate_groups(
        signatures, exact_matches.sums["n_firsts"], index
    ).join(texts, "id")
    candidates = (
        with_struct_fields(candidates, sketch)
        .filter("n_shingles > 0")
        .drop("n_shingles")
    )
    edges = _verify_candidates(candidates, shingle_words, threshold, index)
    components = connected_components(
        exact_matches.rows.filter(~is_canonical).drop("signature").union(edges)
    )

    component_id = coalesce("component_id", "id")
    return sketches.join(components, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = find_near_duplicates(
        documents, id_column=id_column, text_column=text_column, **options
    )
    duplicate_ids = clusters.filter(~col("kept")).select(id_column).hint("shuffle_hash")
    deduplicated = documents.join(
        duplicate_ids, documents[id_column] == duplicate_ids[id_column], "left_anti"
    )
    return deduplicated.dropDuplicates([id_column, text_column])


def shingles(text: bytes, shingle_words: int) -> set[bytes]:
    """Return the text's full set of word shingles, used to verify candidate pairs."""
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    return set(map(b" ".join, zip(*shifted, strict=False)))


def _meets_jaccard_threshold(left: set, right: set, threshold: float) -> bool:
    n_common = len(left & right)
    return n_common / (len(left) + len(right) - n_common) >= threshold


def _compute_minhash(shingle_words: int, n_hashes: int, texts: pa.Array) -> pa.Array:
    words = HashedWords.of(TextBuffer.of(pc.ascii_lower(texts)), _IS_WORD_BYTE)
    rows, remaining = words.rows, words.remaining
    is_shingle = remaining >= np.minimum(words.counts, shingle_words)[rows]
    hashes = ngram_hashes(words.hashes, remaining, shingle_words)[-1]
    row_hashes = np.sort(
        (rows.view(np.uint64) << 64 - _ROW_BITS | hashes >> _ROW_BITS)[is_shingle]
    )
    row_hashes = row_hashes[find_runs(row_hashes)[0]]
    counts = np.bincount(
        (row_hashes >> 64 - _ROW_BITS).view(np.int64), minlength=len(texts)
    )

    values = mix64(row_hashes << _ROW_BITS).astype(np.uint32)
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(texts), n_hashes), _SIGNATURE_DTYPE)
    signatures[counts > 0] = np.array(
        [np.minimum.reduceat(values * m, starts) for m in multipliers]
    ).T
    packed = TextBuffer(
        signatures.view(np.uint8).ravel(),
        np.arange(len(texts) + 1) * signatures[0].nbytes,
    )
    return struct_array(n_shingles=counts, signature=packed.to_arrow())


def _unpack_signatures(table: pa.Table) -> np.ndarray:
    return (
        TextBuffer.of(table["signature"])
        .data.view(_SIGNATURE_DTYPE)
        .reshape(len(table), -1)
    )


def _build_candidate_groups(
    signatures: DataFrame, n_rows: int, index: HammingIndex
) -> DataFrame:
    """Return (group, id, n_keys) rows such that any two documents sharing a key share a group.

    A key's leader is the first document that has it. All keys with the same leader go to one group,
    identified by the smallest leader of any document that has one of those keys. Limiting this to
    two hops prevents groups from merging transitively into very large ones.
    """

    def compute_chunk_keys(block: pa.Table) -> _ChunkKeys:
        keys = index.keys(_unpack_signatures(block)).ravel()
        return _ChunkKeys(keys, np.arange(len(keys)) // index.n_keys)

    n_bytes = n_rows * index.n_hashes * _SIGNATURE_DTYPE.itemsize
    n_keys = n_rows * index.n_keys
    schema = "id bigint, leader bigint, n_keys bigint, lowest bigint"
    key_counts = store(
        apply_with_key_owners(
            signatures,
            compute_chunk_keys,
            _count_keys_by_leader,
            schema,
            n_bytes,
            n_keys,
        )
    ).rows
    grouped = with_group_minimum(key_counts, "leader", "lowest", "group").repartition(
        "id"
    )
    return (
        grouped.groupBy("id", "group")
        .agg(F.sum("n_keys").alias("n_keys"))
        .hint("shuffle_hash")
    )


def _count_keys_by_leader(
    block: pa.Table, chunk_keys: _ChunkKeys, owners: KeyOwners
) -> pa.Table:
    """Count shared keys per (document, leader) pair, and add each document's smallest leader."""
    rows = chunk_keys.rows[owners.shared]
    leaders = owners.first[owners.shared]
    leaders = leaders[np.lexsort((leaders, rows))]
    starts, n_keys = find_runs(rows, leaders)
    rows, leaders = rows[starts], leaders[starts]
    ids = block["id"].to_numpy()[rows]
    min_leaders = leaders[rows.searchsorted(rows)]
    return pa.table(
        {"id": ids, "leader": leaders, "n_keys": n_keys, "lowest": min_leaders}
    )


def _verify_candidates(
    candidates: DataFrame, shingle_words: int, threshold: float, index: HammingIndex
) -> DataFrame:
    """Return (id, other) edges with the same connectivity as all similar pairs in the groups."""

    def matches_pivot(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        get_shingles = cache(partial(shingles, shingle_words=shingle_words))
        pairs = zip(texts.to_pylist(), pivots.to_pylist(), strict=True)
        return pa.array(
            [
                _meets_jaccard_threshold(get_shingles(a), get_shingles(b), threshold)
                for a, b in pairs
            ]
        )

    weight = least(octet_length("text") / BLOCK_BYTES, lit(0.25)) + 1 / BLOCK_ROWS
    candidates = store(
        candidates.withColumns({"text": col("text").cast("binary"), "weight": weight})
    )
    candidates = shrink_blocks_for_parallelism(candidates.rows)
    oversized_members = find_oversized_group_members(candidates, "text", col("n_keys"))
    oversized_members = oversized_members.withColumn(
        "near", make_text_udf(matches_pivot, "boolean")("text", "pivot.text")
    )
    cliques = oversized_members.filter("near").select(
        "group", "id", col("pivot.id").alias("clique")
    )
    cliques = store(cliques.distinct()).rows
    compare_tile = partial(_find_spanning_links, shingle_words, threshold, index.radius)
    candidates = candidates.join(cliques, ["group", "id"], "left")
    edges = compare_in_tiles(candidates, compare_tile, "id bigint, other bigint")
    return edges.union(cliques.select("id", "clique"))


def _find_spanning_links(
    shingle_words: int,
    threshold: float,
    radius: int,
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> pa.Table:
    """Verify a tile's pairs within the Hamming radius, skipping those already connected."""
    ids = tile["id"].to_numpy()
    signatures = _unpack_signatures(tile)
    texts = tile["text"]
    shingle_ids: dict[bytes, int] = {}

    @cache
    def get_shingle_ids(row: int) -> set[int]:
        shingle_set = shingles(texts[row].as_py(), shingle_words)
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingle_set
        }

    roots = np.arange(len(tile))
    is_self_join = np.array_equal(left, right)
    for position, row in enumerate(left.tolist()):
        candidates = right[:position] if is_self_join else right
        candidates = candidates[roots[candidates] != roots[row]]
        neighbors = candidates[
            (signatures[candidates] != signatures[row]).sum(axis=1) <= radius
        ]
        for other in neighbors.tolist():
            if roots[other] != roots[row] and _meets_jaccard_threshold(
                get_shingle_ids(row), get_shingle_ids(other), threshold
            ):
                min_root, max_root = sorted((roots[row], roots[other]))
                roots[roots == max_root] = min_root
    has_edge = ids != ids[roots]
    return pa.table({"id": ids[has_edge], "other": ids[roots[has_edge]]})
