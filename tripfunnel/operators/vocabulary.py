"""Integer encodings for airport codes and countries, shared by origin and destination."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull

from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.ordering import add_row_numbers
from tripfunnel.scratch import checkpoint

AIRPORT_VOCABULARY = "airport"
COUNTRY_VOCABULARY = "country"

# Route keys use this base unless the airport vocabulary is too large for it.
MIN_ROUTE_BASE = 1000


@dataclass(frozen=True)
class CategoryEncoder:
    """Both vocabularies, plus a lookup of id, coordinates and country id per used airport code."""

    vocabularies: DataFrame
    airports: LookupTable

    @classmethod
    def fit(cls, events: DataFrame, airports: DataFrame) -> CategoryEncoder:
        """Fit the encoder on ``events``, which may contain duplicates."""
        used_airports = checkpoint(get_used_airports(events, airports))
        vocabularies = build_vocabularies(used_airports)
        airport_ids = get_vocabulary_terms(vocabularies, AIRPORT_VOCABULARY).toDF(
            "iata_code", "id"
        )
        country_ids = get_vocabulary_terms(vocabularies, COUNTRY_VOCABULARY).toDF(
            "countries", "country_id"
        )
        encoded_airports = (
            used_airports.join(airport_ids, "iata_code")
            .join(country_ids, "countries", "left")
            .select(
                "iata_code", "id", "lat", "lon", col("country_id").alias("countries")
            )
        )
        return cls(vocabularies, LookupTable.of(encoded_airports, "iata_code"))

    @property
    def route_base(self) -> int:
        """The multiplier in route keys, which is greater than every airport id."""
        return max(MIN_ROUTE_BASE, self.airports.n_rows)


def get_used_airports(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the distinct airport codes in ``events``, left-joined to ``airports``."""
    return explode_airport_codes(events).distinct().join(airports, "iata_code", "left")


def build_vocabularies(used_airports: DataFrame) -> DataFrame:
    """Build the airport and country vocabularies, each indexed from 0 in code-point order."""
    terms = (
        used_airports.select(
            col("iata_code").alias(AIRPORT_VOCABULARY),
            col("countries").alias(COUNTRY_VOCABULARY),
        )
        .unpivot([], [AIRPORT_VOCABULARY, COUNTRY_VOCABULARY], "vocabulary", "term")
        .filter(isnotnull("term"))
        .distinct()
    )
    numbered = add_row_numbers(terms, ["vocabulary"], ["term"], "term_id")
    return numbered.withColumn("term_id", (col("term_id") - 1).cast("int"))


def explode_airport_codes(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``iata_code`` row per non-null origin and destination, with ``extra_cols``."""
    code = explode(array("origin", "destination")).alias("iata_code")
    return events.select(code, *extra_cols).filter(isnotnull("iata_code"))


def get_vocabulary_terms(vocabularies: DataFrame, name: str) -> DataFrame:
    """Return ``term`` and ``term_id`` for the named vocabulary."""
    return vocabularies.filter(col("vocabulary") == name).select("term", "term_id")


def get_first_seen_dates(events: DataFrame) -> DataFrame:
    """Return each airport code as ``term``, with the date it was first received as ``first_day``."""
    return (
        explode_airport_codes(events, "received_at")
        .groupBy(col("iata_code").alias("term"))
        .agg(F.min("received_at").cast("date").alias("first_day"))
    )


def index_new_terms(
    vocabulary: DataFrame, terms: DataFrame, order: list[str]
) -> DataFrame:
    """Return the ``terms`` missing from ``vocabulary``, assigning the next ids in ``order``."""
    new_terms = terms.join(vocabulary, "term", "left_anti")
    term_id = (col("term_id") - 1 + vocabulary.count()).cast("int")
    numbered = add_row_numbers(new_terms, [], order, "term_id").withColumn(
        "term_id", term_id
    )
    return numbered.select(*vocabulary.columns)
