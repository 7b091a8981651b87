"""Chronological train, validation and test splits, and their class weights."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    try_divide,
    when,
)

from tripfunnel.functions.events import is_booking, is_labelled
from tripfunnel.functions.times import timestamp_ntz_literal
from tripfunnel.operators.timelines import Timelines
from tripfunnel.schema import TARGET

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class SplitCutoffs:
    """Inclusive bounds of the validation period. Earlier rows are train and later rows are test."""

    val_start: datetime = datetime(2017, 4, 29)
    val_end: datetime = datetime(2017, 5, 1)

    def __post_init__(self) -> None:
        if self.val_end < self.val_start:
            raise ValueError("the validation period ends before it starts")

    def covers(self, split: str) -> Column:
        """Return a predicate on ``ts`` for ``split`` that can be pushed down to a Parquet scan."""
        ts = col("ts")
        start = timestamp_ntz_literal(self.val_start)
        end = timestamp_ntz_literal(self.val_end)
        return {TRAIN: ts < start, VAL: ts.between(start, end), TEST: ts > end}[split]

    def touches(self, day: Column, splits: Sequence[str]) -> Column:
        """Return whether ``day``, formatted as ``yyyy-MM-dd``, overlaps any of ``splits``."""
        start = self.val_start.date().isoformat()
        end = self.val_end.date().isoformat()
        predicates = {
            TRAIN: day <= start,
            VAL: day.between(start, end),
            TEST: day >= end,
        }
        return reduce(operator.or_, (predicates[split] for split in splits))

    def split(self) -> Column:
        """Return the name of the split that contains ``ts``."""
        return (
            when(self.covers(TRAIN), TRAIN).when(self.covers(TEST), TEST).otherwise(VAL)
        )


DEFAULT_CUTOFFS = SplitCutoffs()


def in_split(*names: str) -> Column:
    """Return whether a row's ``split`` is one of ``names``."""
    return col("split").isin(*names)


def get_labelled_examples(
    features: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return the labelled rows with a ``split`` column added."""
    return features.filter(isnotnull(TARGET)).withColumn("split", cutoffs.split())


def add_class_weights(examples: DataFrame) -> DataFrame:
    """Add ``weight``: 1 for a search, and the split's rows per booking for a booking.

    The total booking weight of a split then equals its row count, which keeps a model from ignoring
    the minority class. Collecting the three weights scans ``examples`` once, so pass a
    materialized table.
    """
    rows_per_booking = examples.groupBy("split").agg(
        try_divide(count("*"), F.sum(TARGET))
    )
    weight = when(col(TARGET) == 0, 1.0)
    for split, positive_weight in rows_per_booking.collect():
        weight = weight.when(in_split(split), positive_weight)
    return examples.withColumn("weight", weight)


def compute_class_balance(
    timelines: Timelines, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return each split's row, booking, user and new-user counts, class weight and time range."""

    def aggregate_by_user_and_split(events: DataFrame) -> DataFrame:
        return (
            events.filter(is_labelled())
            .groupBy("user_id", cutoffs.split().alias("split"))
            .agg(
                count("*").alias("n_rows"),
                count_if(is_booking()).alias("n_booked"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            .withColumn(
                "is_new", expr("first_ts = min(first_ts) OVER (PARTITION BY user_id)")
            )
        )

    return (
        timelines.per_user(aggregate_by_user_and_split)
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_booked").alias("n_booked"),
            try_divide(F.sum("n_rows"), F.sum("n_booked")).alias("positive_weight"),
            count("*").alias("n_users"),
            count_if("is_new").alias("n_new_users"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
