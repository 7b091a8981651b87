"""CSV I/O. Columns are resolved from each file's own header, and bad values never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    when,
)

from tripfunnel.functions.numbers import with_optimizer_barrier
from tripfunnel.functions.text import parse_csv_line, null_if_empty
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.ordering import add_row_numbers
from tripfunnel.schema import EVENT_FIELDS, TRAVEL_LOG, ColumnTypes, SchemaError

# Quotes inside quoted fields are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Applies to multi-line reads only. A declared column beyond this limit is treated as missing.
_MAX_COLUMNS = 32
_POSITION_COLUMNS = ["_file", "_block", "_place"]


def read_csv(
    spark: SparkSession, path: str, schema: ColumnTypes, multi_line: bool = False
) -> DataFrame:
    """Read the ``schema`` columns by name, ignoring any others, such as an unnamed index.

    A value that cannot be cast to its type becomes null, as do all values of a line with malformed
    quoting or the wrong field count; ``reason`` records the error. ``multi_line`` allows line
    breaks in quoted fields, at the cost of reading each file in a single task.
    """
    raw_df = _scan(spark, path, multi_line)
    return _cast_records(raw_df, _parse_headers(raw_df, schema), schema).drop(
        *_POSITION_COLUMNS
    )


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the event log like ``read_csv``, requiring only the nine event fields.

    Unless every file has a ``seq`` column, rows are numbered by file name and position. A missing
    ``received_at`` defaults to the event time.
    """
    raw_df = _scan(spark, path, multi_line=False)
    headers = _parse_headers(raw_df, EVENT_FIELDS)
    log_df = _cast_records(raw_df, headers, TRAVEL_LOG)
    if not headers.rows.filter(~array_contains("_names", "seq")).isEmpty():
        log_df = add_row_numbers(log_df, [], _POSITION_COLUMNS, "seq")
    return log_df.withColumns(
        {
            "received_at": coalesce("received_at", col("ts").try_cast("timestamp_ntz")),
            "reason": coalesce("reason", when(isnull("seq"), "bad_seq")),
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header. It round-trips through ``read_csv``, with empty strings as null."""
    df.write.csv(path, header=True, **_CSV_OPTIONS)


def _scan(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all records, including headers, as file, block offset, ``line`` and ``_fields``."""
    if multi_line:
        schema = ", ".join(f"c{i} string" for i in range(_MAX_COLUMNS))
        df = spark.read.csv(path, schema, multiLine=True, **_CSV_OPTIONS)
        fields = array(*df.columns)
        line = array_join(fields, ",")
    else:
        df = spark.read.text(path).filter("value != ''")
        line = col("value")
        fields = parse_csv_line(line)
    raw_df = df.select(
        "_metadata.file_path", "_metadata.file_block_start", line, fields
    )
    return raw_df.toDF("_file", "_block", "line", "_fields")


def _add_record_position(df: DataFrame) -> DataFrame:
    return df.withColumn("_place", monotonically_increasing_id())


def _parse_headers(raw_df: DataFrame, required_cols: ColumnTypes) -> LookupTable:
    """Return each file's column ``_names``, raising ``SchemaError`` if a required one is absent."""
    by_file = _add_record_position(raw_df.filter("_block = 0")).groupBy("_file")
    headers = LookupTable.of(
        by_file.agg(min_by("_fields", "_place").alias("_names")), "_file"
    )
    missing = array_except(lit(list(required_cols)), "_names")
    if (
        bad_header := headers.rows.filter(size(missing) > 0)
        .select("_file", missing)
        .first()
    ):
        raise SchemaError(
            f"{bad_header[0]}: the header lacks {', '.join(bad_header[1])}"
        )
    return headers


def _cast_records(
    raw_df: DataFrame, headers: LookupTable, schema: ColumnTypes
) -> DataFrame:
    fields, names = col("_fields"), col("_names")
    df = headers.attach(_add_record_position(raw_df), stored=True).filter(
        ~fields.eqNullSafe(names)
    )
    field_count_ok = size(fields) == size(names)
    indices = (array_position(names, name).cast("int") - 1 for name in schema)
    cells = array(*(null_if_empty(get(fields, i)) for i in indices))
    df = df.withColumn("_cells", with_optimizer_barrier(when(field_count_ok, cells)))
    reason = when(fields.isNull(), "bad_quoting").when(
        ~field_count_ok, "wrong_field_count"
    )
    typed_cols = []
    for i, (name, dtype) in enumerate(schema.items()):
        cell = col("_cells")[i]
        reason = reason.when(
            cell.isNotNull() & cell.try_cast(dtype).isNull(), f"bad_{name}"
        )
        typed_cols.append(cell.try_cast(dtype).alias(name))
    return df.select(*typed_cols, reason.alias("reason"), "line", *_POSITION_COLUMNS)
