"""Training-serving skew: the difference between online and batch scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from tripfunnel.models.forest import BookingModel, score_examples
from tripfunnel.operators import features
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.operators.timelines import EVENT_TIME_ORDER, Timelines
from tripfunnel.scratch import checkpoint
from tripfunnel.session import run_concurrently

# Score differences up to this tolerance are treated as rounding error.
SKEW_TOLERANCE = 1e-9


def compute_serving_skew(
    events: DataFrame, positions: LookupTable, model: BookingModel, threshold: float
) -> DataFrame:
    """Compute daily skew metrics between scores in arrival order and in event-time order."""
    events = checkpoint(events)

    def score_events(
        order_by: tuple[str, ...], score_col: str, *keep_cols: str
    ) -> DataFrame:
        history_df = features.add_user_history(Timelines.from_events(events, order_by))
        scored_df = score_examples(
            features.model_inputs(history_df, positions), model, "seq", *keep_cols
        )
        return scored_df.select("seq", *keep_cols, col("score").alias(score_col))

    batch_df, served_df = run_concurrently(
        events.sparkSession,
        lambda: score_events(EVENT_TIME_ORDER, "batch", "user_id", "ts"),
        lambda: score_events(("seq",), "served"),
    )
    abs_diff = F.abs(col("batch") - col("served"))
    gap = when(abs_diff > SKEW_TOLERANCE, abs_diff).otherwise(0.0)
    batch_positive = col("batch") > threshold
    served_positive = col("served") > threshold
    return (
        batch_df.join(served_df, "seq")
        .groupBy(col("ts").cast("date").alias("event_day"))
        .agg(
            count("*").alias("n_events"),
            count_if(gap > 0).alias("n_changed"),
            count_distinct(when(gap > 0, col("user_id"))).alias("n_users_changed"),
            count_if(served_positive & ~batch_positive).alias("n_only_served"),
            count_if(batch_positive & ~served_positive).alias("n_only_batch"),
            avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )
