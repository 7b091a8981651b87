"""Approximate aggregations with known error bounds, computed from fixed-size sketches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from tripfunnel.functions.numbers import double_array
from tripfunnel.operators.blocks import iter_blocks, mann_whitney_u
from tripfunnel.operators.profiling import value_key
from tripfunnel.schema import CONTINUOUS_INPUTS

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
_SKETCHES_PER_MERGE = 128
# The rank error of an approximate percentile is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2000
# With this many quantiles per class and day, the error of an estimated AUC is at most 0.002.
_SCORES_PER_SUMMARY = 1000
_COUNTING_BLOCK_ROWS = 4_000_000

HEAVY_USER_MIN_SHARE = 0.0002


def estimate_distinct_counts(features: DataFrame) -> DataFrame:
    """Return each column's row count and approximate distinct count, including null."""
    # Hash the values so that null is counted; the sketch would otherwise skip it.
    sketches = (
        hll_sketch_agg(xxhash64(value_key(name, dtype)), _HLL_PRECISION).alias(name)
        for name, dtype in features.dtypes
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in features.columns
    )
    # Merge in two stages so that the final task does not receive every partition's sketches.
    return (
        features.groupBy(floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(count("*").alias("n_rows"), *sketches)
        .agg(coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"), *estimates)
        .unpivot("n_rows", features.columns, "column_name", "n_unique")
        .select("column_name", "n_rows", "n_unique")
    )


def estimate_feature_percentiles(examples: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of every continuous feature, per split."""
    values = array(*(col(name).cast("double") for name in CONTINUOUS_INPUTS))
    percentiles = _approx_quantiles(
        col("value"), [percent / 100 for percent in range(1, 100)]
    )
    feature = get(lit(list(CONTINUOUS_INPUTS)), "place").alias("feature")
    return (
        examples.select("split", posexplode(values).alias("place", "value"))
        .groupBy("split", "place")
        .agg(count("*").alias("n_rows"), percentiles.alias("values"))
        .select("*", posexplode("values").alias("below", "quantile_value"))
        .select(
            "split",
            feature,
            (col("below") + 1).alias("pct"),
            "n_rows",
            "quantile_value",
        )
    )


def estimate_destination_audience(
    events: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Count events and estimate daily and trailing distinct users per destination and day."""
    daily = (
        events.filter(isnotnull("destination"))
        .groupBy("destination", col("ts").cast("date").alias("event_day"))
        .agg(
            count("*").alias("n_events"),
            hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"),
        )
    )
    day_window = Window.partitionBy("destination").orderBy(unix_date("event_day"))
    trailing_sketch = hll_union_agg("users").over(
        day_window.rangeBetween(1 - trailing_days, 0)
    )
    return daily.select(
        "destination",
        "event_day",
        "n_events",
        hll_sketch_estimate("users").alias("n_users_day"),
        hll_sketch_estimate(trailing_sketch).alias("n_users_week"),
    )


def find_heavy_users(
    log: DataFrame, min_share: float = HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Find heavy hitters: all users with more than ``min_share`` of the rows.

    Users slightly below that share may be included, but none at or below three quarters of it.
    Each block emits only the users with more than ``min_share / 4`` of its rows, so a user is
    undercounted by at most ``min_share / 4`` of all rows. The long tail of low-volume users, which
    would dominate the shuffle of an exact count, is dropped before the shuffle.
    """

    def count_frequent_users(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _COUNTING_BLOCK_ROWS):
            user_ids, counts = np.unique(
                block["user_id"].to_numpy(), return_counts=True
            )
            is_frequent = counts > block.num_rows * min_share / 4
            yield pa.record_batch(
                {"user_id": user_ids[is_frequent], "n_rows": counts[is_frequent]}
            )

    users = log.select("user_id").filter(isnotnull("user_id"))
    n_total = users.count()
    return (
        users.mapInArrow(count_frequent_users, "user_id bigint, n_rows bigint")
        .groupBy("user_id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") > n_total * min_share * 3 / 4)
        .withColumn("n_total", lit(n_total).cast("bigint"))
    )


def summarize_daily_scores(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each class's size and evenly spaced score quantiles, per group and ``event_day``.

    Unlike fixed-width bins, quantiles keep their resolution where scores are concentrated.
    """
    midpoints = [(i + 0.5) / _SCORES_PER_SUMMARY for i in range(_SCORES_PER_SUMMARY)]
    quantiles = (
        _approx_quantiles(when(col("booked") == label, col("score")), midpoints).alias(
            name
        )
        for label, name in ((1, "booked_scores"), (0, "other_scores"))
    )
    counts = count("*").alias("n_rows"), F.sum("booked").alias("n_booked")
    return scores.groupBy(*group, "event_day").agg(*counts, *quantiles)


def estimate_daily_auc(summaries: DataFrame, group: Sequence[str]) -> DataFrame:
    """Estimate daily and cumulative AUC from the output of ``summarize_daily_scores``."""
    passthrough_cols = [*group, "event_day", "n_rows", "n_booked"]

    def add_auc_columns(table: pa.Table) -> pa.Table:
        table = table.sort_by("event_day")
        n_booked = table["n_booked"].to_numpy()
        positives = list(map(_weight_quantiles, table["booked_scores"], n_booked))
        negatives = list(
            map(
                _weight_quantiles,
                table["other_scores"],
                table["n_rows"].to_numpy() - n_booked,
            )
        )
        end_indices = range(1, table.num_rows + 1)
        daily_auc = [
            _estimate_auc(positives[end - 1 : end], negatives[end - 1 : end])
            for end in end_indices
        ]
        cumulative_auc = [
            _estimate_auc(positives[:end], negatives[:end]) for end in end_indices
        ]
        return (
            table.select(passthrough_cols)
            .append_column("auc_day", pa.array(daily_auc, pa.float64()))
            .append_column("auc_to_date", pa.array(cumulative_auc, pa.float64()))
        )

    auc_placeholders = dict.fromkeys(
        ("auc_day", "auc_to_date"), lit(None).cast("double")
    )
    schema = summaries.select(*passthrough_cols).withColumns(auc_placeholders).schema
    return summaries.groupBy(*group).applyInArrow(add_auc_columns, schema)


def _approx_quantiles(value: Column, probabilities: list[float]) -> Column:
    return percentile_approx(value, double_array(probabilities), _PERCENTILE_ACCURACY)


def _weight_quantiles(quantiles: pa.ListScalar, n_rows: int) -> np.ndarray:
    """Return a two-row array: the distinct quantiles and the number of scores each represents."""
    if not n_rows:
        return np.empty((2, 0))
    scores, counts = np.unique(quantiles.values.to_numpy(), return_counts=True)
    return np.stack([scores, counts * (n_rows / len(quantiles))])


def _estimate_auc(
    positives: list[np.ndarray], negatives: list[np.ndarray]
) -> float | None:
    pos_scores, pos_weights = np.hstack(positives)
    neg_scores, neg_weights = np.hstack(negatives)
    n_pairs = pos_weights.sum() * neg_weights.sum()
    if not n_pairs:
        return None
    return min(
        1.0, mann_whitney_u(pos_scores, pos_weights, neg_scores, neg_weights) / n_pairs
    )
