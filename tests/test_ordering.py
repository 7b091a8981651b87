"""Tests that sliced window measures and lookups match native Spark windows and joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id, struct

from tests.comparison import assert_same_rows
from tests.tasks import count_rows_per_task
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.ordering import (
    SLICE_COLUMN,
    SliceBoundaries,
    PreviousRow,
    RunningMin,
    RunningSum,
    GroupTotal,
    add_window_measures,
)
from tripfunnel.scratch import create_local_dataframe
from tripfunnel.session import MAX_BROADCAST_BYTES_KEY, get_rows_per_slice


def make_skewed_df(spark, n_rows=600):
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 4 + ["", "é", *map(str, range(8))]
    rows = (
        {"key": rng.choice(keys), "at": n / 7, "value": rng.randint(-9, 9)}
        for n in range(n_rows)
    )
    return create_local_dataframe(
        spark, rows, {"key": "string", "at": "double", "value": "int"}
    )


@pytest.mark.parametrize("session", ["spark", "cramped", "sliced"])
@pytest.mark.parametrize("group", [["key"], []])
def test_window_measures_match_native_window_functions(session, group, request):
    df = make_skewed_df(request.getfixturevalue(session))
    value = col("value")
    window = Window.partitionBy(*group).orderBy("at")
    actual = add_window_measures(
        df,
        group,
        ["at"],
        so_far=RunningSum(value),
        total=GroupTotal(value),
        lowest=RunningMin(value),
        before=PreviousRow(["value"]),
    )
    expected = df.withColumns(
        {
            "so_far": F.sum(value).over(window),
            "total": F.sum(value).over(Window.partitionBy(*group)),
            "lowest": F.min(value).over(window),
            "before": lag(struct(value)).over(window),
        }
    )
    assert_same_rows(actual, expected)


def test_only_large_groups_are_split_and_slices_are_balanced(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key", "id")
    boundaries = SliceBoundaries.find(df, ["key"], ["id"], 900_000)
    assert {point["key"] for point in boundaries.points} == {-1}
    max_slice_size = (
        boundaries.assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 2 * get_rows_per_slice(spark, 900_000)


@pytest.mark.parametrize("group", [["key"], []])
def test_window_partition_size_stays_bounded_for_large_input(small_tasks, group):
    df = small_tasks.range(8000).selectExpr("id div 2 AS key", "id")
    partition_sizes = count_rows_per_task(
        add_window_measures(df, group, ["id"], place=RunningSum(lit(1)))
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 500


def test_assigns_correct_slice_with_thousands_of_boundaries(spark):
    boundaries = SliceBoundaries(
        ("id",), tuple({"id": start} for start in range(10, 50_000, 10))
    )
    assert (
        boundaries.assign(spark.range(50_000))
        .filter(f"{SLICE_COLUMN} != id div 10")
        .isEmpty()
    )


def test_slice_count_is_capped_for_large_input(spark):
    assert (
        10**12 / get_rows_per_slice(spark, 10**12)
        == 10**9 / get_rows_per_slice(spark, 10**9)
        == 256
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_too_large_to_broadcast_matches_native_join(cramped, how):
    facts = make_skewed_df(cramped)
    lookup_rows = [
        {"key": key, "name": name} for key in ("hot", "", "3", None) for name in "ab"
    ]
    lookup_df = create_local_dataframe(
        cramped, lookup_rows, {"key": "string", "name": "string"}
    )
    lookup = LookupTable.of(lookup_df, "key")
    assert not lookup.is_small
    assert_same_rows(lookup.attach(facts, how=how), facts.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    # These rows are so small that AQE would otherwise coalesce the partitions again.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts = session.range(1_200_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    joined = LookupTable.of(session.range(100).selectExpr("id AS key"), "key").attach(
        facts
    )
    partition_counts = joined.filter("key = 0").groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 600_000 / 2


def test_join_partition_size_stays_bounded_as_input_grows(small_tasks):
    lookup = LookupTable.of(
        small_tasks.range(4000).selectExpr("id", "-id AS value"), "id"
    )
    for n_facts in (1000, 4000):
        partition_sizes = count_rows_per_task(lookup.attach(small_tasks.range(n_facts)))
        assert sum(partition_sizes) == n_facts and max(partition_sizes) < 150


def test_string_length_counts_toward_broadcast_threshold(spark):
    assert LookupTable.of(
        spark.range(40).selectExpr("id", "'x' AS text"), "id"
    ).is_small
    long_texts = spark.range(40).selectExpr("id", "repeat('x', 1000000) AS text")
    assert not LookupTable.of(long_texts, "id").is_small
