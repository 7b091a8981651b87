"""Access to job inputs: the tables in a data directory and the results of earlier jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tripfunnel import filesystem
from tripfunnel.models.forest import BookingModel, Forest
from tripfunnel.operators import cleaning, features
from tripfunnel.operators.airports import compute_airport_positions, add_country
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.metrics import valid_scores
from tripfunnel.operators.timelines import Timelines
from tripfunnel.operators.vocabulary import CategoryEncoder
from tripfunnel.session import run_concurrently
from tripfunnel.sources.artifacts import CountryLookup, StoredModel
from tripfunnel.sources.tables import (
    InputPaths,
    find_table_path,
    read_table,
    read_corrupt_log_rows,
)
from tripfunnel.sources.versions import VersionedStore


class JobContext:
    """The inputs of one job run. Without a ``results_dir``, results go to a new, shared directory.

    A country lookup or model that an earlier job wrote to the results takes precedence over the one
    in the data directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: InputPaths, results_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.results = VersionedStore.at(spark, results_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def sources(self, *names: str) -> dict | None:
        """Return a fingerprint of the named tables' current files, or None if any is missing."""
        paths = {
            name: find_table_path(self.spark, self.data_dir, name) for name in names
        }
        for name, subdir in (
            ("country_cache", "country_lookup"),
            ("model_trees", "model"),
        ):
            if name in names and (latest_version := (self.results / subdir).latest()):
                paths[name] = latest_version.path
        if None in paths.values():
            return None
        return {
            name: filesystem.get_file_status(self.spark, path)
            for name, path in paths.items()
        }

    @cached_property
    def log(self) -> DataFrame:
        return self.table("travel_log")

    def events(self) -> DataFrame:
        return cleaning.clean_events(self.log)

    def quarantine(self, rejected: DataFrame) -> DataFrame:
        """Union the log's ``rejected`` rows with any corrupt records that could not be parsed."""
        corrupt_rows = read_corrupt_log_rows(self.spark, self.data_dir)
        if corrupt_rows is None:
            return rejected
        return rejected.unionByName(corrupt_rows, allowMissingColumns=True)

    def timelines(self) -> Timelines:
        return Timelines.from_log(self.log)

    def country_cache(self) -> DataFrame:
        stored_lookup = CountryLookup.latest(self.results)
        return (
            stored_lookup.countries() if stored_lookup else self.table("country_cache")
        )

    def positions(self) -> DataFrame:
        return compute_airport_positions(self.table("airport_points"))

    def airports(self) -> DataFrame:
        """Return the coordinates and country of each airport code."""
        return add_country(self.positions(), self.country_cache())

    def position_lookup(self) -> LookupTable:
        return LookupTable.of(self.positions(), "iata_code")

    def airport_lookup(self) -> LookupTable:
        return LookupTable.of(self.airports(), "iata_code")

    def codebook(self) -> CategoryEncoder:
        return CategoryEncoder.fit(cleaning.usable_rows(self.log), self.airports())

    def model_inputs(self) -> DataFrame:
        """Compute the model inputs for every event directly from the log."""
        timelines, positions = run_concurrently(
            self.spark, self.timelines, self.position_lookup
        )
        return features.model_inputs(features.add_user_history(timelines), positions)

    def model_trees(self) -> DataFrame:
        stored_model = StoredModel.latest(self.results / "model")
        return stored_model.trees() if stored_model else self.table("model_trees")

    def model(self) -> BookingModel:
        """Load the latest stored model, falling back to the ``model_trees`` input table."""
        stored_model = StoredModel.latest(self.results / "model")
        return (
            stored_model.load()
            if stored_model
            else BookingModel(Forest.from_table(self.model_trees()))
        )

    def scores(self, *extra_cols: str | Column) -> DataFrame:
        """Return the valid, deduplicated scores from the score log, with ``extra_cols``."""
        return valid_scores(self.table("score_log"), *extra_cols)
