"""Boosted-tree model representation and batch scoring.

A model is stored as a table with one row per tree (``schema.MODEL_TREES``). Its size depends on
the hyperparameters rather than the data volume, so the whole model is shipped to each task, where
trees are evaluated on vectorized batches. As SQL expressions, a few hundred trees would exceed
the JVM's compilation limits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, to_json

from tripfunnel.functions.scores import sigmoid
from tripfunnel.models.category_rates import RATE_COLUMNS, add_category_rates
from tripfunnel.schema import MODEL_TREES, TARGET
from tripfunnel.scratch import create_local_dataframe

# Limit on the JSON-serialized trees, including category lists. 500 trees of 16 leaves take 1 MB.
MAX_MODEL_BYTES = 256 * 1024 * 1024

FeatureArrays = Mapping[str, np.ndarray]


class Node(NamedTuple):
    """A leaf, or a split that routes values <= ``threshold`` or in ``codes`` to the left child."""

    feature: str | None = None
    threshold: float | None = None
    codes: list[str] | None = None
    gain: float | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None


class Tree(NamedTuple):
    """One boosting round's tree. The root is ``nodes[0]``; children are indices into ``nodes``."""

    round_no: int
    nodes: tuple[Node, ...]

    @property
    def features(self) -> set[str]:
        return {node.feature for node in self.nodes if node.feature is not None}

    @property
    def values(self) -> np.ndarray:
        """Leaf values, indexed by position in ``nodes``."""
        return np.array([node.leaf_value or 0.0 for node in self.nodes])


@dataclass(frozen=True)
class Forest:
    """A tree ensemble ordered by boosting round. Leaf values sum to the log odds of a booking."""

    trees: tuple[Tree, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Forest:
        """Load a stored model after checking that it is small enough to fit in task memory."""
        n_bytes = table.agg(F.sum(octet_length(to_json("nodes")))).first()[0] or 0
        if n_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model takes {n_bytes} bytes, more than {MAX_MODEL_BYTES}"
            )
        trees = (
            Tree(row["round_no"], tuple(Node(**node) for node in row["nodes"]))
            for row in table.toArrow().to_pylist()
        )
        return cls(tuple(sorted(trees, key=lambda tree: tree.round_no)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per tree."""
        rows = (
            {
                "round_no": tree.round_no,
                "nodes": [node._asdict() for node in tree.nodes],
            }
            for tree in self.trees
        )
        return create_local_dataframe(spark, rows, MODEL_TREES)

    @property
    def rounds(self) -> list[int]:
        return [tree.round_no for tree in self.trees]

    def up_to(self, round_no: int) -> Forest:
        """Return the model truncated after boosting round ``round_no``."""
        return Forest(tuple(tree for tree in self.trees if tree.round_no <= round_no))

    @cached_property
    def features(self) -> list[str]:
        """Features used in at least one split. Only these are sent to the Python workers."""
        return sorted(set().union(*(tree.features for tree in self.trees)))

    def split_gains(self, feature: str) -> list[float]:
        """Return the gain of each split on ``feature`` or its target-encoded rate column."""
        columns = (feature, RATE_COLUMNS.get(feature, feature))
        return [
            node.gain
            for tree in self.trees
            for node in tree.nodes
            if node.feature in columns
        ]

    def margin(self, initial_margin: Column | None = None) -> Column:
        """Return the booking log odds from the feature columns, plus any ``initial_margin``."""

        @arrow_udf("double")
        def margin(initial: pa.Array, *columns: pa.Array) -> pa.Array:
            inputs = self.read_inputs(pa.table(list(columns), names=self.features))
            margins = initial.to_numpy().copy()
            for tree in self.trees:
                margins += self.leaf_values(tree, inputs)
            return pa.array(margins)

        return margin(
            lit(0.0) if initial_margin is None else initial_margin, *self.features
        )

    def probability(self) -> Column:
        """Return the booking probability computed from the feature columns."""
        return sigmoid(self.margin())

    def margins_by_round(self, table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each round number with the cumulative margins after it. Runs on executors.

        If ``table`` has a ``margin`` column from earlier trees, it is used as the initial value.
        """
        inputs = self.read_inputs(table)
        margins = np.zeros(table.num_rows)
        if "margin" in table.column_names:
            margins = table["margin"].to_numpy()
        for tree in self.trees:
            margins = margins + self.leaf_values(tree, inputs)
            yield tree.round_no, margins

    def read_inputs(self, table: pa.Table) -> FeatureArrays:
        """Convert features to NumPy arrays, index-encoding category codes. Runs on executors."""
        inputs = {}
        for feature in self.features:
            column = table[feature]
            if feature in self._code_numbers:
                known_codes = pa.array(list(self._code_numbers[feature]), column.type)
                column = (
                    pc.index_in(column, value_set=known_codes)
                    .fill_null(len(known_codes))
                    .cast("int64")
                )
            inputs[feature] = column.to_numpy()
        return inputs

    def leaf_values(self, tree: Tree, inputs: FeatureArrays) -> np.ndarray:
        """Return the leaf value for each row. Runs on executors."""
        return tree.values.take(self.leaves(tree, inputs))

    def leaves(self, tree: Tree, inputs: FeatureArrays) -> np.ndarray:
        """Return each row's leaf index, or a scalar if the tree has no split. Runs on executors."""
        index_type = np.min_scalar_type(len(tree.nodes)).type

        def find_leaves(index: int) -> np.ndarray:
            node = tree.nodes[index]
            if node.feature is None:
                return index_type(index)
            goes_left = self._goes_left(node, inputs[node.feature])
            left = find_leaves(node.left_child)
            right = find_leaves(node.right_child)
            # On 8-bit integers, this is several times faster than np.where.
            return goes_left * left + ~goes_left * right

        return find_leaves(0)

    def _goes_left(self, node: Node, values: np.ndarray) -> np.ndarray:
        if node.threshold is not None:
            return values <= node.threshold
        code_to_index = self._code_numbers[node.feature]
        left_mask = np.zeros(len(code_to_index) + 1, dtype=bool)
        left_mask[[code_to_index[code] for code in node.codes if code is not None]] = (
            True
        )
        return left_mask.take(values)

    @cached_property
    def _code_numbers(self) -> dict[str, dict[str, int]]:
        """Per-feature indices of the codes used in splits. All other codes share the next index."""
        indices_by_feature = {}
        for node in (node for tree in self.trees for node in tree.nodes):
            if node.feature is not None and node.threshold is None:
                code_to_index = indices_by_feature.setdefault(node.feature, {})
                for code in node.codes:
                    if code is not None:
                        code_to_index.setdefault(code, len(code_to_index))
        return indices_by_feature


class BookingModel(NamedTuple):
    """A tree ensemble, plus the category ``rates`` table if it uses target encoding."""

    forest: Forest
    rates: DataFrame | None = None

    def up_to(self, round_no: int) -> BookingModel:
        return self._replace(forest=self.forest.up_to(round_no))

    def inputs(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with any target-encoded columns that the trees require."""
        return df if self.rates is None else add_category_rates(df, self.rates)


def add_scores(inputs: DataFrame, model: BookingModel) -> DataFrame:
    """Add ``margin`` and the two class probabilities ``p_search`` and ``p_book``."""
    return (
        model.inputs(inputs)
        .withColumn("margin", model.forest.margin())
        .withColumn("p_book", sigmoid(col("margin")))
        .withColumn("p_search", 1 - col("p_book"))
    )


def score_examples(
    examples: DataFrame, model: BookingModel, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` plus ``score`` and ``booked``, as used by metrics and calibration."""
    score = model.forest.probability().alias("score")
    booked = col(TARGET).alias("booked")
    return model.inputs(examples).select(*keep_cols, score, booked)
