"""Helpers for comparing tables and running each job's equivalent SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripfunnel.plans.equivalent_sql import build_query
from tripfunnel.schema import INPUT_TABLES


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL file against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return connection.sql(build_query(query_name)).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns in order and the same rows in any order."""
    actual_rows = collect_rows(actual)
    expected_rows = expected if isinstance(expected, list) else collect_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(
        _sort_rows(actual_rows), _sort_rows(expected_rows), strict=True
    ):
        assert list(row) == list(expected_row)
        if row != expected_row:
            mismatched_columns = [
                key
                for key in row
                if not _is_close(row[key], expected_row[key], tolerance)
            ]
            assert (
                not mismatched_columns
            ), f"{mismatched_columns} differ:\n{row}\n{expected_row}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    """Sort rows by their non-float values, using floats only to break ties."""

    def sort_key(row: dict) -> tuple:
        float_values = [value for value in row.values() if isinstance(value, float)]
        return (
            repr([value for value in row.values() if not isinstance(value, float)]),
            float_values,
        )

    return sorted(rows, key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
