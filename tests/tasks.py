"""Test helpers for inspecting how rows are distributed across Spark tasks."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty task in the final stage. Evaluates all columns."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())
