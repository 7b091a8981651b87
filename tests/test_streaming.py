"""Tests that streaming sinks are independent of micro-batch boundaries and recover on restart."""

import random

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tripfunnel.operators.cleaning import get_rejected_rows
from tripfunnel.plans.context import JobContext
from tripfunnel.plans.streams import jobs


@pytest.fixture
def job(spark, odd_data, tmp_path):
    return JobContext(spark, odd_data, str(tmp_path / "results"))


def test_stream_ingests_only_new_rows(spark, odd_data, tmp_path):
    rows = pq.read_table(f"{odd_data}/travel_log.parquet").sort_by("seq").to_pylist()
    initial_data_dir = samples.write_data_dir(
        tmp_path / "yesterday", travel_log=rows[:700]
    )
    for data_dir in (initial_data_dir, odd_data, odd_data):
        events_df = jobs.stream_clean_events(
            spark, data_dir, str(tmp_path), feed=jobs.StreamSource(1)
        )
    assert_same_rows(events_df, run_sql("stream_clean_events", odd_data))
    assert len(list(tmp_path.glob("streamed_events/v*"))) == 2


def test_late_row_with_lower_id_is_counted_exactly_once(spark, odd_data, tmp_path):
    rows = (
        pq.read_table(f"{odd_data}/score_log.parquet").sort_by("score_id").to_pylist()
    )
    initial_data_dir = samples.write_data_dir(
        tmp_path / "yesterday", score_log=rows[::-3]
    )
    for data_dir in (initial_data_dir, odd_data, odd_data):
        metrics_df = jobs.stream_model_monitor(
            spark, data_dir, str(tmp_path), feed=jobs.StreamSource(1)
        )
    assert_same_rows(metrics_df, run_sql("stream_model_monitor", odd_data))
