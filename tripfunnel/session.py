"""Spark session setup, job configuration, and concurrent execution of actions."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_KEY = "spark.tripfunnel.minSliceRows"
MAX_BROADCAST_BYTES_KEY = "spark.tripfunnel.maxBroadcastBytes"
TASK_ROWS_KEY = "spark.tripfunnel.taskRows"

_DEFAULTS = {
    MIN_SLICE_ROWS_KEY: 50_000,
    MAX_BROADCAST_BYTES_KEY: 32 * 1024 * 1024,
    TASK_ROWS_KEY: 250_000,
}
_MIN_TASK_ROWS = 25_000
_SLICES_PER_PARTITION = 4
_MIN_SLICES = 256
_MAX_CONCURRENT_ACTIONS = 6


def session_builder(app_name: str = "tripfunnel") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect job results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a tripfunnel setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_window_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count for a window sort over ``n_rows`` rows.

    Spark sizes partitions by compressed bytes, but sorts hold rows uncompressed. Scaling the
    partition count with the row count bounds task size. Small tables are still spread across cores.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS)
    # With a single partition, Spark would no longer partition by the key.
    return max(2, parallelism, math.ceil(n_rows / get_setting(spark, TASK_ROWS_KEY)))


def repartition_for_sort(df: DataFrame, n_rows: int, *key_cols: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``key_cols`` for sorting, unless they fit in one task."""
    spark = df.sparkSession
    if n_rows <= get_setting(spark, TASK_ROWS_KEY):
        return df
    return df.repartition(get_window_partitions(spark, n_rows), *key_cols)


def get_rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of rows per task for a single key, in a table of ``n_rows`` rows.

    For large tables this is a fraction of an average shuffle partition. The slice count therefore
    scales with cluster size rather than data volume, which makes it safe to broadcast a table
    with one row per slice.
    """
    max_slices = max(_MIN_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    return max(get_setting(spark, MIN_SLICE_ROWS_KEY), math.ceil(n_rows / max_slices))


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
