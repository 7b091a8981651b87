"""Target encoding of airports and routes, using smoothed booking rates from the training period.

Every code gets its own rate, however rare, and cardinality is unbounded. Training rows are encoded
out of fold, with folds assigned by user, to prevent target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod

from tripfunnel.operators.lookups import LookupTable
from tripfunnel.schema import CODED_INPUTS, TARGET
from tripfunnel.scratch import checkpoint, create_local_dataframe

# Null codes are stored as empty strings. An extra PRIOR row holds the rate for unseen codes.
CATEGORY_RATES_SCHEMA = {"feature": "string", "code": "string", "rate": "double"}
PRIOR = "prior"
RATE_COLUMNS = {feature: f"{feature}_rate" for feature in CODED_INPUTS}
N_FOLDS = 5
# Smoothing strength: the number of pseudo-observations at the overall rate added to each code.
PRIOR_WEIGHT = 10


def fit_category_rates(
    train: DataFrame, features: Sequence[str] = CODED_INPUTS
) -> tuple[DataFrame, DataFrame]:
    """Return the rates table and ``train`` with ``fold`` and out-of-fold rates added.

    The rates table follows ``CATEGORY_RATES_SCHEMA``. ``train`` is scanned several times, so it
    should come from a materialized table.
    """
    prior = train.agg(avg(TARGET)).first()[0] or 0.0
    rates = create_local_dataframe(
        train.sparkSession, [{"feature": PRIOR, "rate": prior}], CATEGORY_RATES_SCHEMA
    )
    train = train.withColumn("fold", pmod("user_id", lit(N_FOLDS)).cast("int"))
    if not features:
        return rates, train

    def smoothed_rate(n_booked: Column, n_rows: Column) -> Column:
        return ((n_booked + PRIOR_WEIGHT * prior) / (n_rows + PRIOR_WEIGHT)).alias(
            "rate"
        )

    def out_of_fold_sum(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy("feature", "code")) - col(
            count_col
        )

    counts = checkpoint(
        train.select(
            "fold",
            TARGET,
            *(_category_key(feature).alias(feature) for feature in features),
        )
        .unpivot(["fold", TARGET], list(features), "feature", "code")
        .groupBy("feature", "code", "fold")
        .agg(F.sum(TARGET).alias("n_booked"), count("*").alias("n_rows"))
    )
    code_rates = counts.groupBy("feature", "code").agg(
        smoothed_rate(F.sum("n_booked"), F.sum("n_rows"))
    )
    out_of_fold_rate = smoothed_rate(
        out_of_fold_sum("n_booked"), out_of_fold_sum("n_rows")
    )
    fold_rates = counts.select("feature", "code", "fold", out_of_fold_rate)
    return rates.unionByName(code_rates), _join_rates(
        train, fold_rates, features, prior, "fold", stored=True
    )


def add_category_rates(
    df: DataFrame, rates: DataFrame, stored: bool = False
) -> DataFrame:
    """Add a fitted rate column, such as ``origin_rate``, for each categorical feature in ``df``.

    Set ``stored`` if ``df`` is already materialized, to avoid copying it before a join that is too
    large to broadcast.
    """
    prior = rates.filter(col("feature") == PRIOR).first().rate
    categorical_features = [name for name in CODED_INPUTS if name in df.columns]
    return _join_rates(df, rates, categorical_features, prior, stored=stored)


def get_source_feature(column: str) -> str:
    """Return the source feature of a rate column, or any other column name unchanged."""
    return next(
        (feature for feature, rate_col in RATE_COLUMNS.items() if rate_col == column),
        column,
    )


def _join_rates(
    df: DataFrame,
    rates: DataFrame,
    features: Sequence[str],
    prior: float,
    *extra_keys: str,
    stored: bool,
) -> DataFrame:
    for feature in features:
        lookup = LookupTable.of(
            rates.filter(col("feature") == feature).drop("feature"), "code", *extra_keys
        )
        keyed_df = df.withColumn("_code", _category_key(feature))
        rate_col = RATE_COLUMNS[feature]
        df = lookup.attach(
            keyed_df, ["_code", *extra_keys], {rate_col: "rate"}, stored=stored
        ).drop("_code")
        df = df.fillna(prior, [rate_col])
        stored = stored and lookup.is_small
    return df


def _category_key(feature: str) -> Column:
    return coalesce(col(feature).cast("string"), lit(""))
