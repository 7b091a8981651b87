"""Artifacts shared between jobs: feature sets, country lookups, models and releases."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripfunnel.models.category_rates import CATEGORY_RATES_SCHEMA
from tripfunnel.models.forest import BookingModel, Forest, score_examples
from tripfunnel.models.isotonic import ISOTONIC_STEPS, apply_isotonic
from tripfunnel.operators.splits import DEFAULT_CUTOFFS, SplitCutoffs
from tripfunnel.schema import (
    COUNTRY_CACHE,
    FEATURE_TABLE,
    MODEL_TREES,
    VOCABULARIES,
    to_ddl,
)
from tripfunnel.session import run_concurrently
from tripfunnel.sources.csv_files import read_csv, write_csv
from tripfunnel.sources.versions import VersionedStore, Version

RUN_SUMMARY = {
    "target": "string",
    "features_continuous": "array<string>",
    "features_categorical": "array<string>",
    "settings": "string",
    "n_trees": "int",
    "best_train_log_loss": "double",
    "best_val_log_loss": "double",
    "best_train_auc": "double",
    "best_val_auc": "double",
    "importance_split": "array<bigint>",
    "importance_gain": "array<double>",
    "train_log_loss": "array<double>",
    "val_log_loss": "array<double>",
    "train_auc": "array<double>",
    "val_auc": "array<double>",
}


class FeatureSet(NamedTuple):
    """A persisted feature table, with nulls preserved, and the vocabularies for its encoded IDs."""

    version: Version

    @classmethod
    def latest(cls, root_store: VersionedStore) -> FeatureSet | None:
        version = (root_store / "features").latest()
        return cls(version) if version else None

    @classmethod
    def store(
        cls,
        root_store: VersionedStore,
        features_df: DataFrame,
        origin: dict,
        **tables: DataFrame,
    ) -> FeatureSet:
        """Publish the features partitioned by day, with ``origin`` metadata and extra tables."""
        df = features_df.withColumn("event_day", col("ts").cast("date").cast("string"))
        with (root_store / "features").publish() as version:
            run_concurrently(
                root_store.spark,
                lambda: df.write.parquet(
                    version.path_of("features"), partitionBy="event_day"
                ),
                lambda: version.write_all(**tables),
            )
            version.write_note("origin.json", origin)
        return cls(version)

    def origin(self) -> dict:
        """Return the lineage metadata: the ``sources`` and ``options`` used to build the set."""
        return self.version.read_note("origin.json") or {"sources": None, "options": {}}

    def features(
        self, *splits: str, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
    ) -> DataFrame:
        """Read all rows, or only the given splits, pruning the day partitions outside them."""
        df = self.version.read("features", {**FEATURE_TABLE, "event_day": "string"})
        if splits:
            df = df.filter(cutoffs.touches(col("event_day"), splits))
            df = df.filter(cutoffs.split().isin(*splits))
        return df.drop("event_day")

    def vocabularies(self) -> DataFrame:
        return self.version.read("vocabularies", VOCABULARIES)


class CountryLookup(NamedTuple):
    """An airport-to-country lookup table, stored as CSV so it can be reviewed and hand-edited."""

    version: Version

    @classmethod
    def latest(cls, root_store: VersionedStore) -> CountryLookup | None:
        version = (root_store / "country_lookup").latest()
        return cls(version) if version else None

    @classmethod
    def store(cls, root_store: VersionedStore, lookup_df: DataFrame) -> CountryLookup:
        """Publish the four lookup columns as CSV and any explanatory columns as Parquet."""
        explanations_df = lookup_df.drop("lat", "lon", "countries")
        with (root_store / "country_lookup").publish() as version:
            write_csv(
                lookup_df.select(*COUNTRY_CACHE), version.path_of("country_cache.csv")
            )
            version.write("explanations", explanations_df)
        return cls(version)

    def countries(self) -> DataFrame:
        path = self.version.path_of("country_cache.csv")
        df = read_csv(self.version.spark, path, COUNTRY_CACHE, multi_line=True)
        return df.select(*COUNTRY_CACHE)

    def explained(self) -> DataFrame:
        explanations_df = self.version.spark.read.parquet(
            self.version.path_of("explanations")
        )
        return self.countries().join(explanations_df, "iata_code", "left")


class StoredModel(NamedTuple):
    """A persisted model: trees, category rates and, if trained by this project, a run summary."""

    version: Version

    @classmethod
    def latest(cls, model_store: VersionedStore) -> StoredModel | None:
        version = model_store.latest()
        return cls(version) if version else None

    @classmethod
    def store(
        cls,
        model_store: VersionedStore,
        model: BookingModel,
        summary: dict | None = None,
    ) -> StoredModel:
        with model_store.publish() as version:
            return cls.write(version, model, summary)

    @classmethod
    def write(
        cls, version: Version, model: BookingModel, summary: dict | None = None
    ) -> StoredModel:
        """Write the model to a version that has not been committed yet."""
        rates = {} if model.rates is None else {"category_rates": model.rates}
        version.write_all(
            **{"model_trees.parquet": model.forest.to_table(version.spark)}, **rates
        )
        if summary:
            version.write_note("summary.json", summary)
        return cls(version)

    def trees(self) -> DataFrame:
        return self.version.read("model_trees.parquet", MODEL_TREES)

    def load(self) -> BookingModel:
        forest = Forest.from_table(self.trees())
        if not self.version.has("category_rates"):
            return BookingModel(forest)
        return BookingModel(
            forest, self.version.read("category_rates", CATEGORY_RATES_SCHEMA)
        )

    def record(self) -> dict:
        """Return the run summary as a dict, or an empty dict if there is none."""
        return self.version.read_note("summary.json") or {}

    def summary(self) -> DataFrame:
        """Return the run summary as one ``RUN_SUMMARY`` row, with ``settings`` as a JSON string."""
        reader = self.version.spark.read.schema(to_ddl(RUN_SUMMARY))
        return reader.json(
            self.version.path_of("summary.json"), multiLine=True, mode="FAILFAST"
        )


class ModelRelease(NamedTuple):
    """A model truncated to its best boosting round, with its isotonic calibration table."""

    version: Version

    @classmethod
    def latest(cls, release_store: VersionedStore) -> ModelRelease | None:
        version = release_store.latest()
        return cls(version) if version else None

    @classmethod
    def store(
        cls,
        release_store: VersionedStore,
        model: BookingModel,
        steps_df: DataFrame,
        metadata: dict,
    ) -> ModelRelease:
        with release_store.publish() as version:
            StoredModel.write(version, model)
            version.write("calibration", steps_df)
            version.write_note("release.json", metadata)
        return cls(version)

    def record(self) -> dict:
        """Return the release metadata: its ``best_round`` and the ``sources`` it was built from."""
        return self.version.read_note("release.json")

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Score events, labelled or not, returning ``keep_cols``, ``score`` and ``calibrated``."""
        scores_df = score_examples(
            df, StoredModel(self.version).load(), *keep_cols
        ).drop("booked")
        return apply_isotonic(
            scores_df, self.version.read("calibration", ISOTONIC_STEPS)
        )
