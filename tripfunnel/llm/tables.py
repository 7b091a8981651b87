"""Helpers for materializing intermediate tables and for skew-resistant grouping."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tripfunnel.scratch import make_temp_path
from tripfunnel.session import get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_GROUP_FRACTION = 1 / 16


class MaterializedTable(NamedTuple):
    """A table in shared scratch storage, with the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    sums: dict[str, int]


def store(rows: DataFrame, **sums: Column) -> MaterializedTable:
    """Materialize ``rows`` to shared scratch storage, summing the given columns during the write.

    This truncates the lineage, so upstream stages are not recomputed when an executor is lost.
    Their shuffle files are therefore cleaned up eagerly instead of at a later garbage collection.
    """
    spark = rows.sparkSession
    path = make_temp_path(spark)
    observation = Observation()
    sum_exprs = [F.sum(column).alias(name) for name, column in sums.items()]
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        observed_df = rows.observe(observation, count("*").alias("n_rows"), *sum_exprs)
        observed_df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    metrics = observation.get
    table = spark.read.schema(rows.schema).parquet(path)
    return MaterializedTable(
        table, metrics["n_rows"], {name: metrics[name] or 0 for name in sums}
    )


def estimate_group_count(
    spark: SparkSession, total_size: float, target_size: int
) -> int:
    """Return a group count that keeps the average group size within ``target_size``.

    Small inputs use smaller groups, down to a minimum size, so that all partitions have work.
    """
    min_groups = total_size / target_size
    parallelism = min(get_shuffle_partitions(spark), min_groups / _MIN_GROUP_FRACTION)
    return math.ceil(max(1, min_groups, parallelism))


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``. Deterministic, so task retries are safe."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def with_group_minimum(
    df: DataFrame, key_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the minimum of ``value_column`` per key, salting by ``id`` to spread hot keys."""
    salted_df = df.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(df.sparkSession), "id")
    )
    partial_mins = salted_df.groupBy(key_column, "salt").agg(
        F.min(value_column).alias(output_column)
    )
    group_mins = partial_mins.withColumn(
        output_column, F.min(output_column).over(Window.partitionBy(key_column))
    )
    return salted_df.join(group_mins, [key_column, "salt"]).drop("salt")
