"""Test near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_components, table, with_conflicting_columns
from tripfunnel.llm import embeddings
from tripfunnel.llm.embeddings import SpillForest, find_similar_vectors

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosines):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_forest_sized_for_billion_vectors_meets_recall_at_threshold():
    rng = np.random.default_rng(0)
    forest = SpillForest.for_recall(10**9, 0.95, 0.95, 512)
    vectors = normalize(rng.standard_normal((2000, 32)) + 1)
    paired_batches = (vectors, vectors_at_cosine(rng, vectors, 0.95))
    left_leaves, right_leaves = (
        forest.leaves(pa.array(list(batch))).to_pylist() for batch in paired_batches
    )
    assert (
        np.mean(
            [
                bool(set(a) & set(b))
                for a, b in zip(left_leaves, right_leaves, strict=True)
            ]
        )
        >= 0.95
    )


def test_counts_each_edge_once_in_tight_and_loose_clusters(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((400, 24)))
    tight_cluster = vectors_at_cosine(
        rng, base_vectors[[0] * 250], rng.uniform(0.99, 1, 250)
    )
    loose_clusters = vectors_at_cosine(
        rng, base_vectors[[0, 1] * 75], rng.uniform(0.9, 1, 150)
    )
    near_threshold = vectors_at_cosine(
        rng, base_vectors[2:102], rng.uniform(0.94, 0.96, 100)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                tight_cluster,
                loose_clusters,
                near_threshold,
                base_vectors[:20],
            ]
        )
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        {
            "vec_id": n,
            "n_links": int(row.sum()),
            "component_id": component_ids[n],
            "kept": component_ids[n] == n,
        }
        for n, row in enumerate(adjacency)
    ]
    scaled = vectors * rng.uniform(0.1, 10, (len(vectors), 1))
    vectors_df = table(spark, enumerate(scaled.tolist()), SCHEMA)
    assert_same_rows(
        find_similar_vectors(vectors_df, recall=0.99999, leaf_size=32), expected
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    parallel_vectors = [[1.0, 1.0], [1e300, 1e300], [1e-300, 1e-300]]
    rows = list(
        enumerate(
            [
                *parallel_vectors,
                [1.0, 1.0, 0.0],
                [-1.0, -1.0],
                *invalid_vectors,
                *invalid_vectors,
            ]
        )
    )
    rows += [rows[1], (None, parallel_vectors[0])]
    actual = find_similar_vectors(
        with_conflicting_columns(table(spark, rows, SCHEMA), "vector", "n_links")
    ).collect()
    expected = [
        (n, 2, 0, n == 0) if n in range(3) else (n, 0, n, True) for n, _ in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert find_similar_vectors(table(spark, [], SCHEMA)).collect() == []
