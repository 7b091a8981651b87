"""Feature importance by split gain and by permutation, and per-event feature contributions."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    xxhash64,
)

from tripfunnel.functions.numbers import exact_sum
from tripfunnel.models.category_rates import RATE_COLUMNS, get_source_feature
from tripfunnel.models.curves import total_loss
from tripfunnel.models.forest import Forest, Tree
from tripfunnel.schema import MODEL_INPUTS, TARGET
from tripfunnel.scratch import create_local_dataframe
from tripfunnel.session import repartition_for_sort

N_PERMUTATIONS = 5

_PERMUTATION_GROUP_ROWS = 20_000
_GROUP_LOSS_SCHEMA = "feature string, base double, shuffled double, weight double"


def compute_split_importance(trees: DataFrame) -> DataFrame:
    """Compute split count, total gain, gain share and rank for every feature, even unused ones."""
    totals = (
        trees.select(inline("nodes"))
        .replace(
            {rate_col: feature for feature, rate_col in RATE_COLUMNS.items()},
            subset=["feature"],
        )
        .groupBy("feature")
        .agg(count("*").alias("n_splits"), exact_sum("gain").alias("total_gain"))
    )
    overall_gain = F.sum("total_gain").over(Window.partitionBy())
    rank = row_number().over(Window.orderBy(desc("total_gain"), "feature"))
    feature_rows = ({"feature": feature} for feature in MODEL_INPUTS)
    return (
        create_local_dataframe(trees.sparkSession, feature_rows, {"feature": "string"})
        .join(totals, "feature", "left")
        .fillna(0)
        .withColumns(
            {"gain_share": try_divide("total_gain", overall_gain), "gain_rank": rank}
        )
    )


def compute_permutation_importance(
    examples: DataFrame, forest: Forest, n_shuffles: int = N_PERMUTATIONS, seed: int = 0
) -> DataFrame:
    """Compute the increase in weighted log loss when each feature's values are permuted.

    For each permutation, rows are randomly bucketed into small groups and values are rotated by
    one row within each group. A row is equally likely to get any other row's value, no global sort
    is needed, and one exchange covers all features. The result is empty if there are no bookings,
    since the loss would be uninformative.
    """
    n_rows, n_booked = examples.agg(count("*"), F.sum(TARGET)).first()
    n_groups = max(1, math.ceil(n_rows / _PERMUTATION_GROUP_ROWS))

    def compute_group_losses(table: pa.Table) -> pa.Table:
        table = table.sort_by("_lot")
        inputs = forest.read_inputs(table)
        booked = table[TARGET].to_numpy()
        weights = table["weight"].to_numpy()
        zeros = np.zeros(table.num_rows)
        tree_outputs = [
            (tree, forest.leaf_values(tree, inputs)) for tree in forest.trees
        ]
        margins = sum((values for _, values in tree_outputs), zeros)
        base_loss = total_loss(margins, booked, weights)
        losses = dict.fromkeys(MODEL_INPUTS, base_loss)
        for feature in forest.features:
            permuted_inputs = {**inputs, feature: np.roll(inputs[feature], 1)}
            deltas = (
                forest.leaf_values(tree, permuted_inputs) - values
                for tree, values in tree_outputs
                if feature in tree.features
            )
            losses[get_source_feature(feature)] = total_loss(
                sum(deltas, margins), booked, weights
            )
        return pa.table(
            {
                "feature": list(losses),
                "base": [base_loss] * len(losses),
                "shuffled": list(losses.values()),
                "weight": [weights.sum()] * len(losses),
            }
        )

    bucketed_df = (
        examples.filter(lit(bool(n_booked)))
        .withColumn("_shuffle", explode(sequence(lit(1), lit(n_shuffles))))
        .withColumn("_lot", xxhash64("seq", "_shuffle", lit(seed)))
        .withColumn("_group", pmod("_lot", lit(n_groups)))
        .select("_shuffle", "_group", "_lot", TARGET, "weight", *forest.features)
    )
    return (
        repartition_for_sort(bucketed_df, n_shuffles * n_rows, "_shuffle", "_group")
        .groupBy("_shuffle", "_group")
        .applyInArrow(compute_group_losses, _GROUP_LOSS_SCHEMA)
        .groupBy("feature")
        .agg(
            (exact_sum("base") / exact_sum("weight")).alias("base_loss"),
            (exact_sum("shuffled") / exact_sum("weight")).alias("shuffled_loss"),
        )
        .withColumn("importance", col("shuffled_loss") - col("base_loss"))
    )


def compute_feature_contributions(inputs: DataFrame, forest: Forest) -> DataFrame:
    """Decompose each row's ``margin`` into ``base_margin`` and a ``contrib_`` column per feature.

    A node's value is the mean leaf value of the rows that reach it, and each parent-to-child change
    in value is attributed to the split feature. The first pass counts the rows per leaf; the second
    sums the contributions along each row's decision paths.
    """
    features_df = inputs.select("seq", *forest.features)
    leaf_counts = _count_rows_per_leaf(features_df, forest)
    tree_contributions = [
        _compute_leaf_contributions(tree, leaf_counts) for tree in forest.trees
    ]
    base_margin = math.fsum(root_value for root_value, _ in tree_contributions)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_arrays = forest.read_inputs(pa.table(batch))
            margins = np.zeros(len(batch))
            totals = {f"contrib_{name}": np.zeros(len(batch)) for name in MODEL_INPUTS}
            for tree, (_, contributions) in zip(
                forest.trees, tree_contributions, strict=True
            ):
                leaves = forest.leaves(tree, feature_arrays)
                margins += np.take(
                    [node.leaf_value or 0.0 for node in tree.nodes], leaves
                )
                for name, leaf_contributions in contributions.items():
                    totals[
                        f"contrib_{get_source_feature(name)}"
                    ] += leaf_contributions.take(leaves)
            base_columns = {
                "seq": batch["seq"],
                "margin": margins,
                "base_margin": np.full(len(batch), base_margin),
            }
            yield pa.record_batch(base_columns | totals)

    contrib_schema = ", ".join(f"contrib_{name} double" for name in MODEL_INPUTS)
    return features_df.mapInArrow(
        explain_batches,
        f"seq bigint, margin double, base_margin double, {contrib_schema}",
    )


def _count_rows_per_leaf(df: DataFrame, forest: Forest) -> Counter:
    """Count rows per (round_no, leaf). The collected result has at most one entry per node."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_counts = {
            tree.round_no: np.zeros(len(tree.nodes), np.int64) for tree in forest.trees
        }
        for batch in batches:
            feature_arrays = forest.read_inputs(pa.table(batch))
            for tree in forest.trees:
                leaves = np.broadcast_to(
                    forest.leaves(tree, feature_arrays), len(batch)
                )
                leaf_counts[tree.round_no] += np.bincount(
                    leaves, minlength=len(tree.nodes)
                )
        for round_no, counts in leaf_counts.items():
            yield pa.record_batch(
                {
                    "round_no": [round_no] * len(counts),
                    "leaf": range(len(counts)),
                    "n": counts,
                }
            )

    partial_counts = df.mapInArrow(
        count_partition, "round_no bigint, leaf bigint, n bigint"
    )
    totals = partial_counts.groupBy("round_no", "leaf").sum("n").collect()
    return Counter({(round_no, leaf): n for round_no, leaf, n in totals})


def _compute_leaf_contributions(
    tree: Tree, leaf_counts: Counter
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the root value and each split feature's contribution along the path to each leaf."""
    contributions = {feature: np.zeros(len(tree.nodes)) for feature in tree.features}

    def visit(index: int) -> tuple[float, list[int]]:
        node, leaves = tree.nodes[index], [index]
        children = (
            [visit(node.left_child), visit(node.right_child)] if node.feature else []
        )
        if children:
            leaves = [leaf for _, child_leaves in children for leaf in child_leaves]
        weights = [leaf_counts[tree.round_no, leaf] for leaf in leaves]
        weighted_sum = math.fsum(
            tree.nodes[leaf].leaf_value * n for leaf, n in zip(leaves, weights)
        )
        node_value = weighted_sum / max(1, sum(weights))
        for child_value, child_leaves in children:
            contributions[node.feature][child_leaves] += child_value - node_value
        return node_value, leaves

    return visit(0)[0], contributions
