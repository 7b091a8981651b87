"""Jobs that stream the event log or the score log into an output table.

Rerunning a job with the same results directory resumes from where it finished or was interrupted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripfunnel.plans.context import JobContext
from tripfunnel.schema import INPUT_TABLES
from tripfunnel.sources.incremental import BatchSink
from tripfunnel.sources.tables import InputPaths
from tripfunnel.streaming.counters import HourlyConversionSink, ModelMonitorSink
from tripfunnel.streaming.events import CleanEventSink
from tripfunnel.streaming.runner import follow, replay
from tripfunnel.streaming.timelines import (
    FinishedSessionSink,
    LiveScoreSink,
    RevisedFeatureSink,
)

_OFFSET_COLUMNS = {"travel_log": "seq", "score_log": "score_id"}


@dataclass(frozen=True)
class StreamSource:
    """Stream source configuration. A results directory must always use the same source.

    By default, the input table is replayed in ``n_batches`` micro-batches. With ``source_dir``, the
    job reads new Parquet files from that directory every ``interval``, or once if no interval is set.
    """

    n_batches: int = 3
    source_dir: str | None = None
    interval: str | None = None
    max_files_per_batch: int | None = None

    def run(self, job: JobContext, table_name: str, sink: BatchSink) -> DataFrame:
        if self.source_dir is None:
            return replay(
                job.table(table_name), _OFFSET_COLUMNS[table_name], sink, self.n_batches
            )
        trigger_args = self.interval, self.max_files_per_batch
        follow(
            self.source_dir, INPUT_TABLES[table_name], sink, *trigger_args
        ).awaitTermination()
        return sink.read()


REPLAY_SOURCE = StreamSource()


def stream_clean_events(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    feed: StreamSource = REPLAY_SOURCE
) -> DataFrame:
    """Continuously clean and deduplicate the event log, regardless of how late events arrive."""
    job = JobContext(spark, data_dir, results_dir)
    return feed.run(job, "travel_log", CleanEventSink(job.results / "streamed_events"))


def stream_user_features(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    feed: StreamSource = REPLAY_SOURCE
) -> DataFrame:
    """Maintain sequence and session features from a stream, updating them for late-arriving events."""
    job = JobContext(spark, data_dir, results_dir)
    sink = RevisedFeatureSink(job.results / "streamed_features", job.position_lookup())
    return feed.run(job, "travel_log", sink)


def stream_booking_sessions(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    feed: StreamSource = REPLAY_SOURCE
) -> DataFrame:
    """Emit the session's attempt and route counts as each booking arrives."""
    job = JobContext(spark, data_dir, results_dir)
    return feed.run(
        job, "travel_log", FinishedSessionSink(job.results / "streamed_sessions")
    )


def stream_score_events(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    feed: StreamSource = REPLAY_SOURCE
) -> DataFrame:
    """Score each event on arrival with the saved model, using only the data available at that time."""
    job = JobContext(spark, data_dir, results_dir)
    sink = LiveScoreSink(
        job.results / "streamed_scores", job.position_lookup(), job.model()
    )
    return feed.run(job, "travel_log", sink)


def stream_hourly_conversion(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    feed: StreamSource = REPLAY_SOURCE
) -> DataFrame:
    """Maintain hourly search and booking counts per destination country."""
    job = JobContext(spark, data_dir, results_dir)
    sink = HourlyConversionSink(job.results / "hourly_conversion", job.airport_lookup())
    return feed.run(job, "travel_log", sink)


def stream_model_monitor(
    spark: SparkSession,
    data_dir: InputPaths,
    results_dir: str | None = None,
    *,
    feed: StreamSource = REPLAY_SOURCE
) -> DataFrame:
    """Track each served model's daily volume, invalid records, calibration and prediction errors."""
    job = JobContext(spark, data_dir, results_dir)
    return feed.run(job, "score_log", ModelMonitorSink(job.results / "model_monitor"))
