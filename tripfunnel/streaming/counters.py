"""Streaming aggregates: conversion by hour and country, and monitoring metrics for served models.

Rows are deduplicated against the sink's state before being added to the stored totals, so
duplicates count once and late rows count towards their event-time period. The totals table grows
with the time range rather than with traffic, and every batch rewrites it in full.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tripfunnel.functions.events import is_booking, is_labelled
from tripfunnel.functions.scores import DECISION_THRESHOLD, squared_error
from tripfunnel.functions.times import truncate_to_hour
from tripfunnel.operators.airports import add_reported_country
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.metrics import is_valid_score
from tripfunnel.schema import SCORE_LOG, ColumnTypes
from tripfunnel.sources.incremental import BatchSink, DistinctTable
from tripfunnel.sources.versions import VersionedStore, Version, read_parquet_paths
from tripfunnel.streaming.events import SeenEvents


class TotalsSink(BatchSink):
    """Base sink that maintains running sums of ``measures`` grouped by ``keys``."""

    keys: ColumnTypes
    measures: ColumnTypes

    @abstractmethod
    def _contributions(self, batch_df: DataFrame, version: Version) -> DataFrame:
        """Return the keys and measures of each row that has not been processed before."""

    def _totals(self) -> DataFrame:
        latest = self.folder.latest()
        paths = [latest.path_of("totals")] if latest else []
        return read_parquet_paths(
            self.folder.spark, paths, {**self.keys, **self.measures}
        )

    def _write(self, batch_df: DataFrame, version: Version) -> None:
        new_df = self._contributions(batch_df, version).select(
            *self.keys, *self.measures
        )
        sums = (F.sum(name).alias(name) for name in self.measures)
        version.write(
            "totals", self._totals().unionByName(new_df).groupBy(*self.keys).agg(*sums)
        )


class HourlyConversionSink(TotalsSink):
    """Counts searches and bookings by hour and destination country from raw log batches."""

    keys = {"hour_start": "timestamp_ntz", "destination_country": "string"}
    measures = {"n_searches": "bigint", "n_booked": "bigint"}

    def __init__(self, store: VersionedStore, airports: LookupTable) -> None:
        super().__init__(store)
        self._airports = airports
        self._events = SeenEvents(store)

    def read(self) -> DataFrame:
        return self._totals().selectExpr(
            "*", "n_booked / (n_searches + n_booked) AS booking_rate"
        )

    def _contributions(self, batch_df: DataFrame, version: Version) -> DataFrame:
        events_df = self._events.admit(batch_df.filter(is_labelled()), version)
        return add_reported_country(
            events_df, self._airports, "destination"
        ).withColumns(
            {
                "hour_start": truncate_to_hour(col("ts")),
                "n_searches": (~is_booking()).cast("int"),
                "n_booked": is_booking().cast("int"),
            }
        )


class ModelMonitorSink(TotalsSink):
    """Tracks volume, invalid scores, true/false positives and calibration by model and day."""

    keys = {"model_name": "string", "event_day": "date"}
    measures = {
        **dict.fromkeys(("n_valid", "n_invalid", "n_booked", "tp", "fp"), "bigint"),
        **dict.fromkeys(("score_sum", "error_sum"), "double"),
    }

    def __init__(
        self, store: VersionedStore, threshold: float = DECISION_THRESHOLD
    ) -> None:
        super().__init__(store)
        self._threshold = threshold
        self._scores = DistinctTable(store, "scores", SCORE_LOG, tuple(SCORE_LOG))

    def read(self) -> DataFrame:
        means = {
            "mean_score": try_divide("score_sum", "n_valid"),
            "brier": try_divide("error_sum", "n_valid"),
        }
        return self._totals().withColumns(means).drop("score_sum", "error_sum")

    def _contributions(self, batch_df: DataFrame, version: Version) -> DataFrame:
        is_valid = is_valid_score()
        is_booked = col("booked") == 1
        is_predicted_positive = is_valid & (col("score") > self._threshold)
        flags = {
            "n_valid": is_valid,
            "n_invalid": ~is_valid,
            "n_booked": is_valid & is_booked,
            "tp": is_predicted_positive & is_booked,
            "fp": is_predicted_positive & ~is_booked,
        }
        return self._scores.admit(batch_df, version).withColumns(
            {
                "event_day": col("ts").cast("date"),
                **{name: flag.cast("int") for name, flag in flags.items()},
                "score_sum": when(is_valid, col("score")),
                "error_sum": when(is_valid, squared_error()),
            }
        )
