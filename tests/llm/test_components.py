"""Test connected components on graph shapes where naive algorithms are slow or incorrect."""

import random
from itertools import pairwise

from tests.llm.corpus import reference_components, table
from tripfunnel.llm.components import connected_components


def test_long_paths_and_star_graph_across_small_blocks(spark, small_blocks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    shuffled_path = random.Random(0).sample(range(1000, 1100), 100)
    bitonic_path = [*range(0, 100, 2), *range(99, 0, -2)]
    star_edges = [(n, 2**40) for n in range(-200, 0)]
    edges = [
        *pairwise(shuffled_path),
        *pairwise(bitonic_path),
        *star_edges,
        *star_edges[:5],
        (500, 500),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(session, edges, "id long, other long")
    ).collect()
    assert sorted(actual) == sorted((a, b) for a, b in expected.items() if a != b)
