"""Distributed connected components that never collects all edges or a whole component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from tripfunnel.llm.arrays import label_components
from tripfunnel.llm.tables import hash_bucket, store
from tripfunnel.operators.blocks import iter_blocks
from tripfunnel.session import get_shuffle_partitions

BLOCK_LINKS = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component_id) for edges (id, other), using each component's minimum id.

    The minimum id itself has no output row. Put the potentially high-degree endpoint in ``other``
    to avoid skew. As in Kiveris et al. (2014), two steps alternate until only stars remain: tasks
    contract each block of edges to stars, then edges to a node are redirected to its smallest
    neighbour.
    """
    n_salts = get_shuffle_partitions(edges.sparkSession)
    while True:
        sorted_edges = (
            edges.select("id", "other").repartition("id").sortWithinPartitions("id")
        )
        stars = store(
            sorted_edges.mapInArrow(_contract_to_stars, "id bigint, other bigint")
        ).rows
        stars = stars.withColumn("salt", hash_bucket(n_salts, "id"))
        unconverged = store(_find_unconverged_nodes(stars))
        if not unconverged.n_rows:
            return stars.select("id", col("other").alias("component_id"))
        redirects = unconverged.rows.selectExpr(
            "id AS other", "explode(salts) AS salt", "smallest"
        )
        joined = stars.join(redirects, ["other", "salt"], "left")
        edges = joined.select("id", coalesce("smallest", "other").alias("other"))


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes that are a leaf of several stars, or a leaf of one and the centre of another."""
    centres = stars.select(col("other").alias("id"), "salt")
    endpoints = stars.drop("salt").unionByName(centres, allowMissingColumns=True)
    nodes = endpoints.groupBy("id").agg(
        F.min("other").alias("smallest"),
        count("other").alias("n_stars"),
        collect_set("salt").alias("salts"),
    )
    return nodes.filter("n_stars > 1 OR (n_stars = 1 AND size(salts) > 0)")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, which must be sorted by id, to stars.

    The last id of each block is carried over because its edges may continue in the next block.
    """
    carryover = np.empty((2, 0), np.int64)
    for block in iter_blocks(batches, BLOCK_LINKS):
        edges = np.hstack(
            [carryover, [block["id"].to_numpy(), block["other"].to_numpy()]]
        )
        ids, endpoints = np.unique(edges, return_inverse=True)
        stars = np.array(
            [ids, ids[label_components(*endpoints.reshape(2, -1), len(ids))]]
        )
        stars = stars[:, stars[0] != stars[1]]
        is_last = stars[0] == edges[0, -1]
        carryover = stars[:, is_last]
        yield pa.record_batch(list(stars[:, ~is_last]), ["id", "other"])
    yield pa.record_batch(list(carryover), ["id", "other"])
