"""Pairwise comparison within candidate groups, with task size bounded regardless of group size.

Pairs are only materialized inside a task, as a matrix. An oversized group is split into blocks, and
each pair of blocks (a tile) is one unit of work. Members already known to match (a clique) are not
compared with each other, so the cost of a large cluster of near-duplicates is linear in its size.

``members`` always has the columns ``group``, ``id`` and ``weight`` (the row's fraction of a block).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tripfunnel.llm.tables import hash_bucket
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.session import get_shuffle_partitions

_MAX_SHRINK_FACTOR = 6


def shrink_blocks_for_parallelism(members: DataFrame) -> DataFrame:
    """Shrink blocks by a bounded factor if there would be fewer blocks than shuffle partitions."""
    n_blocks = members.agg(F.sum("weight")).first()[0] or 1
    factor = min(
        max(get_shuffle_partitions(members.sparkSession) / n_blocks, 1),
        _MAX_SHRINK_FACTOR,
    )
    return members.withColumn("weight", col("weight") * factor)


def find_oversized_group_members(
    members: DataFrame, payload_column: str, rank: Column
) -> DataFrame:
    """Return the members of groups larger than one block, with the group's ``load`` and ``pivot``.

    ``load`` is the group's total weight. ``pivot`` is a struct of the id and ``payload_column`` of
    the member with the highest ``rank``.
    """
    pivot = max_by(struct("id", payload_column), struct(rank, "id")).alias("pivot")
    group_loads = members.groupBy("group").agg(F.sum("weight").alias("load"))
    oversized_df = LookupTable.of(group_loads.filter("load > 1"), "group").attach(
        members, how="inner", stored=True
    )
    return LookupTable.of(oversized_df.groupBy("group").agg(pivot), "group").attach(
        oversized_df, stored=True
    )


def compare_in_tiles(
    members: DataFrame,
    compare_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Compare each pair in a group once, skipping pairs within its largest ``clique`` by weight.

    ``compare_fn`` receives a tile's rows sorted by id, and the indices of the left and right rows.
    The indices are identical when a block is compared with itself. A null ``clique`` means the row
    belongs to no clique.
    """
    cliques = members.groupBy("group", "clique").agg(F.sum("weight").alias("weight"))
    largest_clique = F.max(when(col("clique").isNotNull(), struct("weight", "clique")))
    clique_weight = coalesce(largest_clique["weight"], lit(0.0))
    block_counts = cliques.groupBy("group").agg(
        largest_clique["clique"].alias("heaviest"),
        greatest(ceil(F.sum("weight") - clique_weight), lit(1)).alias("n_open"),
        ceil(clique_weight).alias("n_settled"),
    )
    block_counts = LookupTable.of(
        block_counts.filter("n_open + n_settled > 1"), "group"
    )
    df = block_counts.attach(members, stored=True).fillna({"n_open": 1, "n_settled": 0})

    n_other_blocks = col("n_open")
    n_clique_blocks = col("n_settled")
    in_largest_clique = col("clique") == col("heaviest")
    block = when(
        in_largest_clique, n_other_blocks + hash_bucket(n_clique_blocks, "id")
    ).otherwise(hash_bucket(n_other_blocks, "id"))
    n_partners = when(in_largest_clique, n_other_blocks).otherwise(
        n_other_blocks + n_clique_blocks
    )
    partner = explode(sequence(lit(0), n_partners - 1))
    df = df.select(*members.columns, block.alias("block"), partner.alias("partner"))
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        left, right = (
            np.flatnonzero(np.equal(tile["block"], tile[key])) for key in key_names
        )
        return compare_fn(tile, left, right)

    key_names = tuple(tile_keys)
    return (
        df.withColumns(tile_keys)
        .groupBy("group", *key_names)
        .applyInArrow(compare_tile, result_schema)
    )
