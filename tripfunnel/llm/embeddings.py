"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree node splits its vectors by the sign of their projection onto a random direction, and a
vector close to the hyperplane goes to both children. Directions are derived from a seed, so no
tree is stored and each vector is routed to its leaves independently. Vectors are compared within
leaves; a pair that shares several leaves is counted only in the first one.
"""

from __future__ import annotations

import math
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    max_by,
    struct,
    xxhash64,
)

from tripfunnel.llm.arrays import list_array, mix64, label_components
from tripfunnel.llm.components import connected_components
from tripfunnel.llm.tables import store
from tripfunnel.llm.texts import make_text_udf
from tripfunnel.llm.tiles import compare_in_tiles, find_oversized_group_members
from tripfunnel.operators.lookups import LookupTable

BLOCK_ROWS = 1024

_N_DIRECTIONS = 1024
_SLICE_ELEMENTS = 1 << 18
_LEAF_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9


class SpillForest(NamedTuple):
    """Forest parameters. ``spill`` is the overlap half-width, in projection standard deviations."""

    n_trees: int
    depth: int
    spill: float = 0.1
    seed: int = 0

    @classmethod
    def for_recall(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float = 0.1,
    ) -> SpillForest:
        """Choose the depth from ``leaf_size`` and the number of trees from ``recall``."""
        normal = NormalDist()
        grid = np.linspace(spill, 6, 2000)
        depth = max(
            2, math.ceil(math.log(leaf_size / max(n_vectors, 1), normal.cdf(spill)))
        )
        stddev = math.sqrt(max(1 - threshold**2, _ROUNDING_TOLERANCE))
        split_density = [
            normal.pdf(x) * normal.cdf((-spill - threshold * x) / stddev) for x in grid
        ]
        tree_miss_rate = 1 - (1 - 2 * np.trapezoid(split_density, grid)) ** depth
        return cls(
            math.ceil(math.log(1 - recall, max(tree_miss_rate, _ROUNDING_TOLERANCE))),
            depth,
            spill,
        )

    def leaves(self, vectors: pa.Array) -> pa.Array:
        """Return the leaf keys of each vector, using a separate forest per dimensionality."""
        dimensions = vectors.value_lengths().to_numpy()
        all_rows = []
        all_keys = []
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            points, norms = _to_scaled_matrix(vectors.take(indices))
            rng = np.random.default_rng([self.seed, dimension])
            directions = rng.standard_normal((_N_DIRECTIONS, dimension))
            for root in rng.integers(0, 1 << 64, self.n_trees, np.uint64):
                rows = np.arange(len(indices))
                nodes = np.full(len(indices), root)
                for _ in range(self.depth):
                    projections = (
                        np.vecdot(points[rows], directions[nodes % _N_DIRECTIONS])
                        / norms[rows]
                    )
                    go_left = projections <= self.spill
                    go_right = projections >= -self.spill
                    rows = np.concatenate([rows[go_left], rows[go_right]])
                    nodes = mix64(
                        np.concatenate([nodes[go_left] + 1, nodes[go_right] + 2])
                    )
                all_rows.append(indices[rows])
                all_keys.append(nodes.view(np.int64))
        rows = np.concatenate(all_rows)
        keys = np.concatenate(all_keys)
        return list_array(np.bincount(rows), keys[rows.argsort(kind="stable")])


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    leaf_size: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link and cluster vectors with a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row with the id, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that
    id). Other columns are ignored. There are no false positives. On any data, a pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never
    linked, nor are vectors of different lengths. Rows sharing an id are deduplicated to their
    smallest valid vector. A row with a null id has no links and a null component, and is kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    rows = embeddings.select(col(id_column).cast("bigint"), vector_column).toDF(
        "id", "vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        rows.id.isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    forest = SpillForest.for_recall(rows.count(), threshold, recall, leaf_size)
    leaves = make_text_udf(forest.leaves, "array<bigint>", _SLICE_ELEMENTS)("vector")
    vectors = valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))
    vectors = store(vectors.withColumn("leaves", leaves)).rows

    cliques = store(_find_pivot_cliques(_explode_leaves(vectors), threshold)).rows
    clique_degrees = LookupTable.of(
        cliques.groupBy("clique").agg((count("*") - 1).alias("n_links")), "clique"
    )
    clique_links = clique_degrees.attach(cliques, stored=True).withColumnRenamed(
        "clique", "other"
    )
    members = _explode_leaves(store(vectors.join(cliques, "id", "left")).rows)
    link_schema = "id bigint, other bigint, n_links bigint"
    links = compare_in_tiles(
        members, partial(_compute_tile_links, threshold), link_schema
    )
    links = store(links.unionByName(clique_links)).rows

    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    component_id = coalesce("component_id", "id")
    return (
        rows.join(link_counts, "id", "left")
        .join(connected_components(links), "id", "left")
        .select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def _explode_leaves(vectors: DataFrame) -> DataFrame:
    return vectors.withColumns(
        {"group": explode("leaves"), "weight": lit(1 / BLOCK_ROWS)}
    )


def _find_pivot_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Return (id, clique) for vectors within half the threshold angle of an oversized leaf's pivot.

    Any two vectors in a clique meet the threshold, so their links are counted without comparison.
    """

    def compute_cosines(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        (points, norms), (pivot_points, pivot_norms) = _to_scaled_matrix(
            vectors
        ), _to_scaled_matrix(pivots)
        return pa.array(np.vecdot(points, pivot_points) / (norms * pivot_norms))

    candidates = find_oversized_group_members(members, "vector", xxhash64("id"))
    cosine = make_text_udf(compute_cosines, "double", _SLICE_ELEMENTS)(
        "vector", "pivot.vector"
    )
    is_near_pivot = (
        col("cosine") >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    clique_members = candidates.withColumn("cosine", cosine).filter(is_near_pivot)
    return clique_members.groupBy("id").agg(
        max_by("pivot.id", struct("load", "group")).alias("clique")
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as matrix rows, along with their norms.

    Each row is scaled by a power of two to prevent overflow.
    """
    points = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points, np.linalg.norm(points, axis=1)


def _compute_tile_links(
    threshold: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return each linked row's number of new links and the smallest id reachable through them."""
    ids, (points, norms) = tile["id"].to_numpy(), _to_scaled_matrix(tile["vector"])
    clique_ids = pc.coalesce(tile["clique"], tile["id"]).to_numpy()
    cosines = points[left] @ points[right].T / np.outer(norms[left], norms[right])
    src, dst = np.nonzero(cosines >= threshold)
    src, dst = left[src], right[dst]
    is_candidate = (clique_ids[src] != clique_ids[dst]) & (
        (src < dst) | (not np.array_equal(left, right))
    )
    src, dst = _deduplicate_pairs(tile, src[is_candidate], dst[is_candidate])
    link_counts = np.bincount(np.concatenate([src, dst]), minlength=len(tile))
    root_ids = ids[label_components(src, dst, len(tile))]
    return pa.table({"id": ids, "other": root_ids, "n_links": link_counts}).filter(
        link_counts > 0
    )


def _deduplicate_pairs(
    tile: pa.Table, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop row pairs that also share a leaf with a smaller key than this tile's."""
    rows, pairs = np.unique([src, dst], return_inverse=True)
    leaves = tile["leaves"].combine_chunks().take(rows)
    keys = leaves.flatten().to_numpy()
    row_indices = leaves.value_parent_indices().to_numpy()
    is_earlier = keys < tile["group"][0].as_py()
    row_indices, (keys, key_indices) = row_indices[is_earlier], np.unique(
        keys[is_earlier], return_inverse=True
    )
    pairs = pairs.reshape(2, -1)
    for start in range(0, len(keys), _LEAF_BATCH_SIZE):
        in_batch = (key_indices >= start) & (key_indices < start + _LEAF_BATCH_SIZE)
        membership = np.zeros((len(rows), min(_LEAF_BATCH_SIZE, len(keys))), np.float32)
        membership[row_indices[in_batch], key_indices[in_batch] - start] = 1
        pairs = pairs[:, (membership @ membership.T)[pairs[0], pairs[1]] == 0]
    return rows[pairs[0]], rows[pairs[1]]
