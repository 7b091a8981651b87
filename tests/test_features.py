"""Tests for feature engineering: hand-computed values for a small timeline, and invariants."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import concat, floor, spark_partition_id

from tests import samples
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_event, make_input_df
from tripfunnel.functions.geo import haversine_km
from tripfunnel.operators import airports, cleaning, features
from tripfunnel.operators.timelines import Timelines
from tripfunnel.operators.vocabulary import CategoryEncoder
from tripfunnel.schema import CHANGE_FLAGS
from tripfunnel.session import TASK_ROWS_KEY

FIELDS = (
    "event_type origin destination date_from date_to num_adults num_children".split()
)
TIMELINE = [
    make_event(
        seq, f"2017-{ts}", user_id=user_id, **dict(zip(FIELDS, values, strict=True))
    )
    for seq, user_id, ts, *values in [
        (
            1,
            1,
            "04-24 10:00:00",
            "search",
            "AAA",
            "BBB",
            "2017-04-24",
            "2017-04-27",
            1,
            0,
        ),
        (2, 1, "04-24 10:05:00", "search", "BBB", "AAA", "2017-05-10", None, 1, 0),
        (3, 1, "04-24 10:05:00", "search", "AAA", "CCC", None, "2017-04-27", 0, 0),
        (
            4,
            1,
            "04-29 00:00:00",
            "book",
            "AAA",
            "BBB",
            "2017-05-10",
            "2017-05-17",
            2,
            1,
        ),
        (
            5,
            1,
            "04-29 00:01:00",
            "book",
            "AAA",
            "BBB",
            "2017-05-10",
            "2017-05-17",
            2,
            1,
        ),
        (6, 1, "05-01 00:00:00", "book", "AAA", "CCC", "2017-06-01", None, 2, 0),
        (7, 1, "05-01 00:00:01", "book", "AAA", "CCC", "2017-06-01", None, 2, 0),
        (
            8,
            2,
            "05-02 12:00:00",
            "search",
            "CCC",
            "BBB",
            "2017-05-04",
            "2017-05-05",
            1,
            0,
        ),
    ]
]
AIRPORT_POINTS = [
    {"iata_code": code, "lat": lat, "lon": lon}
    for code, lat, lons in [("AAA", 0, [0]), ("BBB", 0, [9, 9, 11]), ("CCC", 10, [0])]
    for lon in lons
]


def build_feature_table(spark, rows):
    log = make_input_df(spark, "travel_log", rows)
    positions = airports.compute_airport_positions(
        make_input_df(spark, "airport_points", AIRPORT_POINTS)
    )
    airports_df = airports.add_country(
        positions, make_input_df(spark, "country_cache", [])
    )
    encoder = CategoryEncoder.fit(cleaning.usable_rows(log), airports_df)
    return features.feature_table(Timelines.from_log(log), encoder)


def compute_counters(spark, rows):
    events = features.add_user_history(
        Timelines.from_log(make_input_df(spark, "travel_log", rows))
    )
    return features.add_change_features(events).select(
        "seq", "ts", "n_bookings", "attempt_n", "n_od_pairs", "dt_ts", *CHANGE_FLAGS
    )


@pytest.mark.parametrize("session", ["spark", "sliced"])
def test_features_match_hand_computed_values(session, request):
    features_df = build_feature_table(request.getfixturevalue(session), TIMELINE)
    actual = (
        features_df.withColumn("flags", concat(*CHANGE_FLAGS))
        .toArrow()
        .sort_by("seq")
        .to_pydict()
    )
    assert actual["od_pair"] == [1, 1, 2, 1, 1, 2, 2, 1002]
    assert actual["n_bookings"] == [0, 0, 0, 0, 1, 2, 3, 0]
    assert actual["attempt_n"] == [1, 2, 3, 4, 1, 1, 1, 1]
    assert actual["n_od_pairs"] == [1, 1, 2, 2, 1, 1, 1, 1]
    assert actual["distance"] == [1112] * 7 + [1569]
    assert actual["date_range"] == [3, None, 2, 7, 7, None, None, 1]
    assert actual["time_to_trip"] == [-1, 15, 0, 11, 10, 31, 30, 1]
    assert actual["dt_ts"] == [None, 300, 0, 395700, 60, 172740, 1, None]
    assert actual["flags"] == "00000 11000 11110 01111 00000 01101 00000 00000".split()
    assert actual["ts_weekday"] == [0, 0, 0, 5, 5, 0, 0, 1]
    expected_distances = [None, 1112.298, 1112.298, 1569.013, 0, 1569.013, 0, None]
    assert actual["d_destination_dist"] == pytest.approx(expected_distances, abs=1e-3)


@pytest.mark.parametrize("session", ["spark", "sliced"])
def test_filters_drop_repeat_bookings_and_single_event_users_but_keep_one_way_bookings(
    session, request
):
    timelines = Timelines.from_log(
        make_input_df(request.getfixturevalue(session), "travel_log", TIMELINE)
    )
    filtered_df = timelines.without(
        single_event_users=True, repeat_bookings=True
    ).events()
    assert sorted(row["seq"] for row in collect_rows(filtered_df)) == [1, 2, 3, 4, 6, 7]


def test_route_keys_stay_unique_with_over_1000_codes(spark):
    rows = [make_event(n, origin="0000", destination=f"{n:04}") for n in range(1200)]
    features_df = build_feature_table(
        spark, [*rows, make_event(-1, origin="0001", destination="0001")]
    )
    assert features_df.select("od_pair").distinct().count() == 1201


def test_fill_missing_leaves_unknown_label_and_missing_return_date_null(spark):
    features_df = build_feature_table(
        spark, [make_event(1, event_type="view", origin="???", date_to="")]
    )
    [row] = collect_rows(features.fill_missing(features_df))
    assert {name for name, value in row.items() if value is None} == {
        "event_type",
        "date_to",
    }
    assert (
        row["distance"] == row["lat_origin"] == row["dt_ts"] == row["date_range"] == -1
    )


def test_features_are_invariant_to_row_order_duplicates_and_future_events(
    spark, cramped
):
    log = samples.make_edge_case_log(random.Random(3), 60)
    earlier_rows = [row for row in log if (row["ts"] or "") < "2017-04-30"]
    duplicates = [row | {"seq": row["seq"] + 10**6} for row in earlier_rows]
    actual = compute_counters(cramped, duplicates + log[::-1]).filter(
        "ts < TIMESTAMP_NTZ '2017-04-30'"
    )
    assert_same_rows(actual, compute_counters(spark, earlier_rows))


def test_heavy_user_with_identical_timestamps_is_split_into_slices(cramped):
    rows = [make_event(n, num_adults=n, destination=str(n % 7)) for n in range(500)]
    assert (
        Timelines.from_log(make_input_df(cramped, "travel_log", rows)).cuts.n_slices
        > 10
    )
    actual = compute_counters(cramped, rows).toArrow().sort_by("seq").to_pydict()
    assert actual["attempt_n"] == list(range(1, 501))
    assert actual["n_od_pairs"] == [min(n, 7) for n in range(1, 501)]


def test_features_are_recomputed_deterministically_after_shuffle_output_loss(cramped):
    features_df = build_feature_table(
        cramped, samples.make_edge_case_log(random.Random(4), 120)
    )
    expected = features_df.toArrow()
    spark_env = cramped._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(features_df, expected, tolerance=0)


def test_unskewed_plan_has_one_shuffle_and_no_python_udfs_or_cross_joins(spark, capsys):
    build_feature_table(spark, TIMELINE).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"- Exchange (\w+\(\w+)", plan) == ["hashpartitioning(user_id"]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("source", ["log", "usable_rows", "events"])
def test_partition_size_stays_bounded_as_event_count_grows(spark, source):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "100")
    for n_events in (200, 2000):
        log = make_input_df(
            session, "travel_log", [make_event(n, user_id=n) for n in range(n_events)]
        )
        input_df = log if source == "log" else cleaning.usable_rows(log)
        events = features.add_user_history(
            getattr(Timelines, f"from_{source}")(input_df)
        )
        partition_sizes = dict(
            events.groupBy(spark_partition_id()).count().collect()
        ).values()
        assert sum(partition_sizes) == n_events and max(partition_sizes) < 150


def test_slice_size_stays_bounded_as_timeline_grows(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, "100")
    for n_events in (400, 2000):
        log = make_input_df(
            session,
            "travel_log",
            [make_event(n, num_adults=n) for n in range(n_events)],
        )
        events = features.add_user_history(Timelines.from_log(log))
        actual = events.select("seq", "attempt_n", spark_partition_id().alias("task"))
        actual = actual.toArrow().sort_by("seq").to_pydict()
        assert actual["attempt_n"] == list(range(1, n_events + 1))
        assert max(Counter(actual["task"]).values()) < 200


def test_rejected_rows_keep_raw_values_and_report_first_failed_check(spark):
    rows = [
        make_event(1),
        make_event(2, "bad", user_id=None),
        make_event(3, "2017-04-24 24:00:00", date_to="bad"),
        make_event(4, ""),
        make_event(5, date_from="2017-02-29"),
    ]
    reasons = ["no_user", "bad_ts", "bad_ts", "bad_date"]
    expected = [
        row | {"reason": reason} for row, reason in zip(rows[1:], reasons, strict=True)
    ]
    assert_same_rows(
        cleaning.get_rejected_rows(make_input_df(spark, "travel_log", rows)), expected
    )


def test_haversine_distance_between_antipodes_is_half_the_circumference(spark):
    pairs = spark.range(900).selectExpr(
        "id / 10 AS a", "10D AS b", "-id / 10 AS c", "-170D AS d"
    )
    distances = pairs.select(
        floor(haversine_km("a", "b", "c", "d")).alias("km")
    ).distinct()
    assert collect_rows(distances) == [{"km": 20021}]


def test_airport_dimension_deduplicates_points(spark):
    points = make_input_df(spark, "airport_points", AIRPORT_POINTS)
    country_cache = make_input_df(spark, "country_cache", [])
    [row] = collect_rows(
        airports.airport_dimension(points, country_cache).filter("iata_code = 'BBB'")
    )
    assert (row["n_points"], row["lat"], row["lon"], row["countries"]) == (
        2,
        0,
        10,
        None,
    )
    assert row["max_distance"] == pytest.approx(222.460, abs=1e-3)
