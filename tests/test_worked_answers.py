"""Tests that compare job output on small inputs with hand-computed expected values."""

import math
from datetime import datetime

import pytest

from tests import samples
from tests.comparison import collect_rows
from tests.samples import make_event
from tripfunnel.plans.conversion.jobs import search_outcomes
from tripfunnel.plans.evaluation import jobs as evaluation
from tripfunnel.plans.geography import jobs as geography

SCORES = [0.0, 0.1, 0.3, 0.3, 0.6, 0.7, 0.9, 1.0]
BOOKED = [0, 0, 1, 0, 0, 1, 0, 1]
KM_PER_DEGREE = 6373 * math.pi / 180


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Return a job runner over synthetic tables in which each split has the same eight scores."""
    days = (datetime(2017, 4, 20), datetime(2017, 4, 30), datetime(2017, 5, 2))
    score_rows = [
        (ts, *outcome) for ts in days for outcome in zip(SCORES, BOOKED, strict=True)
    ]
    split_node = {
        "feature": "attempt_n",
        "threshold": 1.5,
        "gain": 1.0,
        "left_child": 1,
        "right_child": 2,
    }
    data_dir = samples.write_data_dir(
        tmp_path_factory.mktemp("worked"),
        score_log=[
            {
                "score_id": n,
                "model_name": "m",
                "ts": ts,
                "score": score,
                "booked": booked,
            }
            for n, (ts, score, booked) in enumerate(score_rows)
        ],
        airport_points=[
            {"iata_code": code, "lat": 0.0, "lon": lon}
            for code, lon in (("AAA", 10.0), ("BBB", 179.5), ("CCC", 90.0))
        ],
        geo_places=[
            {"place_id": n, "lat": 0.0, "lon": lon, "country": f"Land {n}"}
            for n, lon in enumerate((10.5, 9.0, 178.0, -179.5, 92.0))
        ],
        country_cache=[
            {"iata_code": code, "countries": "Land 0"} for code in ("AAA", "BBB", "CCC")
        ],
        travel_log=[
            make_event(1, "2017-04-20 10:00:00", origin="BBB", destination="AAA"),
            make_event(2, "2017-04-21 10:00:00", origin="CCC"),
            make_event(3, "2017-04-21 10:01:00", event_type="book"),
            make_event(4, "2017-04-21 12:00:00", user_id=2),
            make_event(5, "2017-04-22 11:00:00", user_id=3, event_type="book"),
        ],
        model_trees=[
            {
                "round_no": 1,
                "nodes": [split_node, {"leaf_value": 0.0}, {"leaf_value": math.log(3)}],
            }
        ],
    )

    def run_job(job, *columns):
        result_df = job(spark, data_dir)
        if "split" in result_df.columns:
            result_df = result_df.filter("split = 'train'")
        rows = collect_rows(result_df.select(*columns).orderBy(*columns))
        return [pytest.approx(tuple(row.values()), abs=1e-6) for row in rows]

    return run_job


def test_brier_score_log_loss_and_confusion_matrix(answer):
    assert answer(evaluation.brier_score, "n_rows", "brier") == [(8, 0.23125)]
    assert answer(evaluation.weighted_log_loss, "n_booked", "weighted_log_loss") == [
        (3, 0.60328)
    ]
    counts = answer(evaluation.confusion_matrix, "tn", "fp", "fn", "tp", "f1_score")
    assert counts == [(4, 1, 1, 2, 2 / 3)]


def test_roc_and_precision_recall_curves(answer):
    assert answer(evaluation.roc_auc, "auc") == [(23 / 30,)]
    fp_tp_counts = [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 3), (4, 3), (5, 3)]
    assert answer(evaluation.roc_curve, "fpr", "tpr") == [
        (fp / 5, tp / 3) for fp, tp in fp_tp_counts
    ]
    points = answer(evaluation.precision_recall_curve, "point_no", "precision_score")
    assert points == list(
        enumerate([1, 1 / 2, 2 / 3, 1 / 2, 1 / 2, 3 / 7, 3 / 8], start=1)
    )


def test_reliability_curve_and_histogram_binning(answer):
    bins = answer(evaluation.reliability_curve, "bin", "n_rows", "booking_rate")
    assert bins == [(0, 2, 0), (2, 2, 0.5), (5, 1, 0), (6, 1, 1), (8, 1, 0), (9, 1, 1)]
    counts = answer(evaluation.score_histogram, "bin", "n_rows")
    assert counts == list(enumerate([1, 1, 2, 0, 0, 1, 1, 0, 0, 2]))


def test_lift_deciles_and_threshold_selection(answer):
    expected = [
        (1, 1 / 3),
        (2, 1 / 3),
        (3, 2 / 3),
        (4, 2 / 3),
        (6, 1),
        (7, 1),
        (8, 1),
        (9, 1),
    ]
    assert answer(evaluation.lift_deciles, "decile", "captured_share") == expected
    selected = answer(evaluation.threshold_selection, "threshold", "val_f1", "tp", "fp")
    assert selected == [(0.6, 2 / 3, 2, 1)]


def test_isotonic_calibration(answer):
    expected = [0, 0, 4 / 7, 4 / 7, 4 / 7, 8 / 11, 8 / 11, 1]
    calibrated = answer(evaluation.isotonic_calibration, "score_id", "calibrated")
    assert calibrated == list(enumerate(expected))


def test_geocoding_handles_antimeridian_and_respects_max_radius(answer):
    assert answer(
        geography.refresh_country_lookup, "iata_code", "countries", "distance_km"
    ) == [
        ("AAA", "Land 0", KM_PER_DEGREE / 2),
        ("BBB", "Land 3", KM_PER_DEGREE),
        ("CCC", "NA", None),
    ]
    audit = answer(
        geography.country_cache_audit, "iata_code", "cached_country", "nearest_country"
    )
    assert audit == [("BBB", "Land 0", "Land 3")]


def test_search_outcomes_match_searches_to_bookings(answer):
    columns = ("seq", "booking_seq", "seconds_to_booking", "same_route", "converted")
    expected = [
        (1, 3, 86_460, True, 0),
        (2, 3, 60, False, 1),
        (4, None, None, None, None),
    ]
    assert answer(search_outcomes, *columns) == expected
