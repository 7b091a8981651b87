"""Joins from a large, possibly skewed fact table to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from tripfunnel.operators.ordering import SAMPLES_PER_SLICE
from tripfunnel.scratch import checkpoint, materialize
from tripfunnel.session import (
    MAX_BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    repartition_for_sort,
    get_setting,
    get_rows_per_slice,
)

# Salts are hash-partitioned: a few large buckets would collide, while many small ones balance out.
_SALTS_PER_SLICE = 8


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per key, materialized and sized once for reuse across joins.

    It is broadcast if it fits within the broadcast threshold. Otherwise both sides are shuffled,
    and the fact table's hot keys are salted to distribute them across several tasks.
    """

    rows: DataFrame
    key: tuple[str, ...]
    n_rows: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, *key_cols: str) -> LookupTable:
        df, n_rows, n_bytes = materialize(df)
        return cls(
            df,
            key_cols,
            n_rows,
            n_bytes <= get_setting(df.sparkSession, MAX_BROADCAST_BYTES_KEY),
        )

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.rows.columns if name not in self.key]

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str] | None = None,
        columns: Mapping[str, str] | None = None,
        how: str = "left",
        stored: bool = False,
    ) -> DataFrame:
        """Add this table's columns to ``facts`` with a left or inner join.

        ``on`` gives the join key in ``facts`` if its column names differ. ``columns`` maps output
        names to lookup columns; by default all non-key columns are added under their own names.
        Hot key detection needs an extra pass over ``facts``, so a salted join checkpoints it first
        unless ``stored`` is set.
        """
        if columns is None:
            columns = {name: name for name in self.values}
        fact_key = list(on or self.key)
        lookup_key = [f"_key_{name}" for name in self.key]
        lookup = self.rows.select(*self.key, *columns.values()).toDF(
            *lookup_key, *columns
        )
        if self.is_small:
            return facts.join(
                broadcast(lookup), _equi_join_conditions(fact_key, lookup_key), how
            ).drop(*lookup_key)
        facts = facts if stored else checkpoint(facts)
        return _salted_join(facts, fact_key, lookup, lookup_key, how).drop(*lookup_key)

    def narrow(self, facts: DataFrame, join_key: Column) -> DataFrame:
        """Prefilter ``facts`` with a broadcast semi-join to reduce a later shuffle.

        Returns ``facts`` unchanged if this table is too large to broadcast.
        """
        if not self.is_small:
            return facts
        lookup_keys = broadcast(self.rows.select(*self.key).toDF("_key"))
        return facts.join(lookup_keys, join_key == col("_key"), "left_semi")


def has_hot_key(df: DataFrame, n_rows: int, key_cols: list[str]) -> bool:
    """Estimate from a sample whether any single key has enough rows to overload a task."""
    fits_one_task = n_rows <= get_setting(df.sparkSession, TASK_ROWS_KEY)
    return not (fits_one_task or _find_hot_keys(df, n_rows, key_cols).isEmpty())


def _salted_join(
    facts: DataFrame,
    fact_key: list[str],
    lookup: DataFrame,
    lookup_key: list[str],
    how: str,
) -> DataFrame:
    n_facts = facts.count()
    hot_keys = _find_hot_keys(facts, n_facts, fact_key)

    def add_salt(
        df: DataFrame, key_cols: list[str], salt_col: str, salt: Column
    ) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), xxhash64(*key_cols) == col("_hot_key"), "left"
        )
        return joined.withColumn(salt_col, salt).drop("_hot_key", "_n_salts")

    n_salts = coalesce("_n_salts", lit(1))
    # Salt by the row's position in its file, not randomly, so task retries are deterministic.
    facts = add_salt(facts, fact_key, "_salt", monotonically_increasing_id() % n_salts)
    lookup = add_salt(
        lookup, lookup_key, "_side_salt", explode(sequence(lit(0), n_salts - 1))
    )
    facts = repartition_for_sort(facts, n_facts, *fact_key, "_salt")
    join_conditions = _equi_join_conditions(
        [*fact_key, "_salt"], [*lookup_key, "_side_salt"]
    )
    return facts.join(lookup.hint("merge"), join_conditions, how).drop(
        "_salt", "_side_salt"
    )


def _find_hot_keys(facts: DataFrame, n_facts: int, key_cols: list[str]) -> DataFrame:
    """Return the hash and salt count of each key estimated to span more than two slices.

    The result is small: there are fewer hot keys than slices.
    """
    rows_per_slice = get_rows_per_slice(facts.sparkSession, n_facts)
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    key_counts = (
        facts.sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy(xxhash64(*key_cols).alias("_hot_key"))
        .count()
    )
    hot_keys = key_counts.filter(col("count") > 2 * samples_per_slice)
    n_salts = ceil(_SALTS_PER_SLICE * col("count") / samples_per_slice)
    return checkpoint(hot_keys.select("_hot_key", n_salts.alias("_n_salts")))


def _equi_join_conditions(left_cols: list[str], right_cols: list[str]) -> list[Column]:
    return [col(a) == col(b) for a, b in zip(left_cols, right_cols, strict=True)]
