"""Readers for Parquet or CSV input tables, located in a data directory or at per-table paths."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tripfunnel import filesystem
from tripfunnel.schema import (
    INPUT_TABLES,
    TRAVEL_LOG,
    ColumnTypes,
    validate_schema,
    to_ddl,
)
from tripfunnel.sources.csv_files import read_csv, read_log_csv

# A directory containing ``NAME.parquet`` or ``NAME.csv``, or a mapping of table name to path.
# In a mapping, ``DATA_DIR_KEY`` optionally sets the directory for all unlisted tables.
InputPaths = str | Mapping[str, str]
DATA_DIR_KEY = "data_dir"


def find_table_path(
    spark: SparkSession, inputs: InputPaths, table_name: str
) -> str | None:
    """Return the table's path, or None if it does not exist."""
    paths = inputs if isinstance(inputs, Mapping) else {DATA_DIR_KEY: inputs}
    default_paths = [
        f"{paths.get(DATA_DIR_KEY)}/{table_name}.{ext}" for ext in ("parquet", "csv")
    ]
    candidates = [paths[table_name]] if table_name in paths else default_paths
    return next((path for path in candidates if filesystem.exists(spark, path)), None)


def read_table(spark: SparkSession, inputs: InputPaths, table_name: str) -> DataFrame:
    """Read the declared columns of an input table, validating their names and types.

    For the event log, the rows returned by ``read_corrupt_log_rows`` are excluded.
    """
    path = find_table_path(spark, inputs, table_name)
    schema = INPUT_TABLES[table_name]
    if path is None:
        raise FileNotFoundError(
            f"found no table {table_name} as Parquet or CSV in {inputs}"
        )
    if not _is_csv(path):
        return read_parquet(spark, path, schema)
    if table_name == "travel_log":
        return read_log_csv(spark, path).filter(isnull("reason")).select(*schema)
    multi_line = table_name in ("country_cache", "log_files")
    return read_csv(spark, path, schema, multi_line).select(*schema)


def read_corrupt_log_rows(spark: SparkSession, inputs: InputPaths) -> DataFrame | None:
    """Return a CSV log's corrupt rows: any parseable values, ``reason`` and the raw ``line``."""
    path = find_table_path(spark, inputs, "travel_log")
    if not _is_csv(path):
        return None
    corrupt_df = read_log_csv(spark, path).filter(isnotnull("reason"))
    return corrupt_df.select(*TRAVEL_LOG, "reason", "line")


def read_parquet(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Validate a Parquet table against ``schema`` and read those columns with the declared types."""
    df = spark.read.parquet(path)
    validate_schema(df, schema, path)
    if schema.items() <= set(df.dtypes):
        return df.select(*schema)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def _is_csv(path: str) -> bool:
    return path.rstrip("/").removesuffix(".gz").endswith(".csv")
