"""Utilities for checkpointing intermediate results to shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tripfunnel import filesystem
from tripfunnel.schema import ColumnTypes, to_ddl

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_WORD_BYTES = 8


class MaterializedTable(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripfunnel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for this application's temporary files."""
    return f"{filesystem.create_temp_dir(spark, get_checkpoint_dir(spark))}/files"


def checkpoint_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Checkpoint ``df`` as Parquet, so that later reads benefit from column and partition pruning."""
    path = make_temp_path(df.sparkSession)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> MaterializedTable:
    """Checkpoint ``df`` and collect its row count and estimated size in the same pass."""
    observation = Observation()
    metric_exprs = count("*").alias("rows"), F.sum(
        _estimate_row_bytes(df.schema)
    ).alias("bytes")
    checkpointed_df = checkpoint(df.observe(observation, *metric_exprs))
    metrics = observation.get
    return MaterializedTable(checkpointed_df, metrics["rows"], metrics["bytes"] or 0)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` compressed on disk, preserving partitioning and ordering, and unpersist on exit.

    Upstream shuffle files are removed immediately. Spark recomputes them if a cached partition is lost.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        df.count()
        rdd = df.rdd
        _clean_cached_shuffle_dependencies(rdd)
        yield df
    finally:
        df.unpersist(blocking=True)
    rdd.cleanShuffleDependencies()


def collect_and_release(df: DataFrame) -> list[Row]:
    """Collect a small result and remove its shuffle files without waiting for garbage collection."""
    rdd = df.rdd
    rows = rdd.collect()
    rdd.cleanShuffleDependencies()
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[dict], columns: ColumnTypes
) -> DataFrame:
    """Create a small DataFrame with ``columns`` from dicts, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _clean_cached_shuffle_dependencies(rdd: RDD) -> None:
    # Spark's shuffle cleanup stops at a cached ancestor, so start the cleanup from that RDD.
    jvm_rdd = rdd._jrdd.rdd()
    while not jvm_rdd.getStorageLevel().useDisk() and jvm_rdd.dependencies().nonEmpty():
        jvm_rdd = jvm_rdd.dependencies().head().rdd()
    jvm_rdd.cleanShuffleDependencies(True)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: one word per field, plus string and nested data."""
    total_bytes = lit(_WORD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, StringType):
            total_bytes += coalesce(octet_length(field.name) + _WORD_BYTES, lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            string_bytes = octet_length(col(field.name).cast("string")).cast("bigint")
            total_bytes += coalesce(string_bytes * 3, lit(0))
    return total_bytes
