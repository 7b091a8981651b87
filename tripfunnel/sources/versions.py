"""Versioned output storage with atomic commits.

Each run writes to a new directory and commits it by creating an empty marker file. Readers see
only committed directories. Nothing is renamed, overwritten or deleted, so this is safe on object
stores, an interrupted run leaves the previous version current, and files never vanish mid-read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripfunnel import filesystem, scratch
from tripfunnel.schema import ColumnTypes, to_ddl
from tripfunnel.session import run_concurrently

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Version:
    """The output directory of a single run, containing any number of named Parquet tables."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        return int(self.name.removeprefix("v").partition("-")[0])

    def path_of(self, table_name: str) -> str:
        return f"{self.path}/{table_name}"

    def read(self, table_name: str, schema: ColumnTypes) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path_of(table_name))

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path_of(table_name))
        return self.read(table_name, dict(df.dtypes))

    def has(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path_of(name))

    def write_note(self, name: str, value: object) -> None:
        """Write a small metadata value as a JSON file."""
        filesystem.create_file(
            self.spark, self.path_of(name), json.dumps(value, indent=2)
        )

    def read_note(self, name: str) -> Any:
        """Read JSON metadata written by ``write_note``, or return None if it does not exist."""
        if not self.has(name):
            return None
        return json.loads(filesystem.read_file(self.spark, self.path_of(name)))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the tables concurrently and return DataFrames backed by the written files."""
        write_tasks = (
            partial(self.write, table_name, df) for table_name, df in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )


@dataclass(frozen=True)
class VersionedStore:
    """A directory of numbered versions. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> VersionedStore:
        """Return the store at ``path``, defaulting to a new one in the checkpoint directory."""
        path = path or f"{scratch.get_checkpoint_dir(spark)}/results-{uuid.uuid4().hex}"
        return cls(spark, str(path).rstrip("/"))

    def __truediv__(self, name: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.path}/{name}")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self, pattern: str = "v[0-9]*") -> Iterator[Version]:
        """Yield the committed versions, newest first, checking commit markers lazily."""
        for path in filesystem.glob_descending(self.spark, f"{self.path}/{pattern}"):
            if (version := Version(self.spark, path)).has(_COMMIT_MARKER):
                yield version

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def numbered(self, number: int) -> Version | None:
        return next(self.newest_first(f"v{number:010d}-*"), None)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version (the next number by default) and commit it if the block succeeds."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        version = Version(
            self.spark, f"{self.path}/v{number:010d}-{uuid.uuid4().hex[:12]}"
        )
        yield version
        filesystem.create_file(self.spark, version.path_of(_COMMIT_MARKER))

    def store(self, table_name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a single-table version and return a DataFrame backed by its files."""
        with self.publish() as version:
            return version.write(table_name, df)

    def read_appended(self, table_name: str, schema: ColumnTypes) -> DataFrame:
        """Read the union of a table's rows across all committed versions."""
        return read_parquet_paths(self.spark, self.find(table_name), schema)

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern`` within committed versions, oldest first."""
        committed = {version.path for version in self.versions()}
        depth = pattern.count("/") + 1
        paths = (
            filesystem.glob(self.spark, f"{self.path}/v[0-9]*/{pattern}")
            if committed
            else []
        )
        return [path for path in paths if path.rsplit("/", depth)[0] in committed]


def read_parquet_paths(
    spark: SparkSession, paths: list[str], schema: ColumnTypes
) -> DataFrame:
    """Read all Parquet files under ``paths``, or return an empty DataFrame if no path is given."""
    if not paths:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    return spark.read.schema(to_ddl(schema)).parquet(*paths, recursiveFileLookup=True)
