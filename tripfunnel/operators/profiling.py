"""Feature profiling: cardinality, deciles, drift, unseen categories and correlation."""

import math
from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    covar_pop,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    ln,
    posexplode,
    rint,
    stack,
    struct,
    when,
    zip_with,
)

from tripfunnel.functions.events import is_labelled, undirected_route
from tripfunnel.functions.times import seconds_between
from tripfunnel.operators.blocks import iter_blocks
from tripfunnel.operators.ordering import RunningSum, GroupTotal, add_window_measures
from tripfunnel.operators.splits import (
    DEFAULT_CUTOFFS,
    SPLITS,
    TEST,
    TRAIN,
    VAL,
    SplitCutoffs,
    in_split,
)
from tripfunnel.schema import (
    CATEGORICAL_INPUTS,
    CODED_INPUTS,
    CONTINUOUS_INPUTS,
    TARGET,
)
from tripfunnel.scratch import create_local_dataframe, checkpoint_as_parquet
from tripfunnel.session import TASK_ROWS_KEY, repartition_for_sort, get_setting

# Doubles are rounded to this many decimal places before counting distinct values.
DISTINCT_DECIMALS = 4
N_DECILES = 10
# Pseudocount added to every bin so that the PSI logarithm stays finite for empty bins.
DRIFT_SMOOTHING = 0.5

_CATEGORICAL_FLAGS = {
    **dict.fromkeys(CATEGORICAL_INPUTS, 1),
    **dict.fromkeys(CONTINUOUS_INPUTS, 0),
}
_HOLDOUT_SPLITS = [VAL, TEST]


def profile_columns(features: DataFrame) -> DataFrame:
    """Return each column's role, data type and exact distinct count, counting null as a value.

    ``categorical`` is 1 for a categorical model input, 0 for a continuous one and -1 otherwise.
    """
    metadata_rows = (
        dict(
            place=col_index,
            column_name=name,
            categorical=_CATEGORICAL_FLAGS.get(name, -1),
            data_type=dtype,
        )
        for col_index, (name, dtype) in enumerate(features.dtypes)
    )
    schema = {
        "place": "int",
        "column_name": "string",
        "categorical": "int",
        "data_type": "string",
    }
    column_metadata = create_local_dataframe(
        features.sparkSession, metadata_rows, schema
    )
    values = checkpoint_as_parquet(_distinct_values_per_block(features))
    distinct_counts = (
        repartition_for_sort(values, values.count(), "place", "value")
        .distinct()
        .groupBy("place")
        .agg(F.count("*").alias("n_unique"))
    )
    return (
        column_metadata.join(distinct_counts, "place", "left")
        .fillna(0, ["n_unique"])
        .drop("place")
    )


def _distinct_values_per_block(features: DataFrame) -> DataFrame:
    """Return (``place``, ``value``) pairs deduplicated per block; ``place`` is the column index.

    With Spark's own deduplication, a task would hold every value of its input split, and each row
    contributes several.
    """
    rows_per_block = get_setting(features.sparkSession, TASK_ROWS_KEY)

    def deduplicate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, rows_per_block):
            for col_index, column in enumerate(block.columns):
                values = column.unique()
                col_indices = np.full(len(values), col_index, np.int32)
                yield pa.record_batch({"place": col_indices, "value": values})

    value_keys = features.select(
        *(value_key(name, dtype).alias(name) for name, dtype in features.dtypes)
    )
    return value_keys.mapInArrow(deduplicate_blocks, "place int, value bigint")


def value_key(col_name: str, dtype: str) -> Column:
    """Encode an integer, timestamp or rounded double as a bigint key that preserves equality."""
    value = col(col_name)
    if dtype == "double":
        return rint(F.round(value, DISTINCT_DECIMALS) * 10**DISTINCT_DECIMALS).cast(
            "bigint"
        )
    if dtype == "timestamp_ntz":
        return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), value)
    return value.cast("bigint")


def compute_booking_rate_by_decile(examples: DataFrame) -> DataFrame:
    """Compute the train split's booking rate per decile of each continuous input."""
    return (
        _count_values_with_deciles(examples.filter(in_split(TRAIN)))
        .groupBy("feature", "bin")
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.sum(TRAIN).alias("n_rows"),
            F.sum("n_booked").alias("n_booked"),
        )
        .withColumn("booking_rate", col("n_booked") / col("n_rows"))
    )


def compute_drift(examples: DataFrame) -> DataFrame:
    """Compute each continuous input's population stability index (PSI), train vs. each holdout."""

    def split_histogram(split: str) -> Column:
        counts = (
            F.sum(when(col("bin") == decile, col(split))) for decile in range(N_DECILES)
        )
        return struct(F.sum(split).alias("n_rows"), array(*counts).alias("bins")).alias(
            split
        )

    def smoothed_share(count: Column, total_col: str) -> Column:
        smoothed_count = coalesce(count, lit(0)) + DRIFT_SMOOTHING
        return smoothed_count / (col(total_col) + N_DECILES * DRIFT_SMOOTHING)

    def psi_term(holdout_count: Column, train_count: Column) -> Column:
        holdout_share = smoothed_share(holdout_count, "later.n_rows")
        train_share = smoothed_share(train_count, "train.n_rows")
        return (holdout_share - train_share) * ln(holdout_share / train_share)

    psi_terms = zip_with("later.bins", "train.bins", psi_term)
    psi = aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
    return (
        _count_values_with_deciles(examples)
        .groupBy("feature")
        .agg(*map(split_histogram, SPLITS))
        .unpivot(["feature", TRAIN], _HOLDOUT_SPLITS, "split", "later")
        .filter("later.n_rows > 0")
        .select("feature", "split", "later.n_rows", psi.alias("psi"))
    )


def _count_values_with_deciles(examples: DataFrame) -> DataFrame:
    """Return per-split row counts and the train decile for each floored continuous input value."""
    values = posexplode(array(*map(floor, CONTINUOUS_INPUTS))).alias("place", "value")
    split_flags = (in_split(split).alias(split) for split in SPLITS)
    counts = (
        examples.select(TARGET, *CONTINUOUS_INPUTS, *split_flags)
        .select(TARGET, *SPLITS, values)
        .groupBy("place", "value")
        .agg(
            F.sum(TARGET).alias("n_booked"),
            *(count_if(split).alias(split) for split in SPLITS),
        )
    )
    train_count = col(TRAIN)
    cumulative = add_window_measures(
        counts,
        ["place"],
        ["value"],
        reached=RunningSum(train_count),
        size=GroupTotal(train_count),
    )
    decile = expr(
        f"int(least({N_DECILES} * (reached - {TRAIN}) div size, {N_DECILES - 1}))"
    )
    feature_name = get(lit(list(CONTINUOUS_INPUTS)), "place")
    return cumulative.filter("size > 0").withColumns(
        {"feature": feature_name, "bin": decile}
    )


def count_unseen_categories(
    events: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Count the airports and routes in each holdout split that never occur in the train split."""
    route = undirected_route()
    values = stack(
        lit(len(CODED_INPUTS)),
        *(lit("origin"), col("origin"), lit("")),
        *(lit("destination"), col("destination"), lit("")),
        *(lit("od_pair"), route["code_a"], route["code_b"]),
    )
    is_unseen = col(TRAIN) == 0
    counts = (
        events.filter(is_labelled())
        .select(
            cutoffs.split().alias("split"),
            values.alias("feature", "code", "other_code"),
        )
        .filter(isnotnull("code"))
        .groupBy("feature", "code", "other_code")
        .agg(*(count_if(in_split(split)).alias(split) for split in SPLITS))
        .unpivot(["feature", TRAIN], _HOLDOUT_SPLITS, "split", "n_rows")
        .filter("n_rows > 0")
        .groupBy("feature", "split")
        .agg(
            F.count("*").alias("n_values"),
            F.sum("n_rows").alias("n_rows"),
            count_if(is_unseen).alias("n_unseen_values"),
            F.sum(when(is_unseen, col("n_rows"))).alias("n_unseen_rows"),
        )
    )
    key_rows = (
        {"feature": name, "split": split}
        for name in CODED_INPUTS
        for split in _HOLDOUT_SPLITS
    )
    expected_keys = create_local_dataframe(
        events.sparkSession, key_rows, {"feature": "string", "split": "string"}
    )
    return expected_keys.join(counts, ["feature", "split"], "left").fillna(0)


def compute_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of ``columns``; null where it is undefined."""
    sorted_cols = sorted(columns)
    col_pairs = list(combinations_with_replacement(sorted_cols, 2))
    covariance_row = df.agg(*(covar_pop(a, b) for a, b in col_pairs)).first()
    covariances = dict(zip(col_pairs, covariance_row, strict=True))

    def correlation(a: str, b: str) -> float | None:
        if not (covariances[a, a] and covariances[b, b]):
            return None
        coefficient = covariances[a, b] / math.sqrt(
            covariances[a, a] * covariances[b, b]
        )
        return min(max(coefficient, -1.0), 1.0)

    correlation_rows = (
        {"feature_a": a, "feature_b": b, "correlation": correlation(a, b)}
        for a, b in combinations(sorted_cols, 2)
    )
    schema = {"feature_a": "string", "feature_b": "string", "correlation": "double"}
    return create_local_dataframe(df.sparkSession, correlation_rows, schema)
