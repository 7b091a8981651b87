"""Loss functions, binning and the decision threshold for predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, floor, greatest, lit, ln, try_divide, when

# A score strictly above this counts as a predicted booking.
DECISION_THRESHOLD = 0.6
# Lower bound on the likelihood, which keeps the log loss finite for confident wrong predictions.
LOG_LOSS_FLOOR = 1e-15
# Reliability curves and histograms both divide [0, 1] into this many bins.
N_BINS = 10


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-margin))


def log_loss(score: str = "score", booked: str = "booked") -> Column:
    """Return the per-row binary cross-entropy."""
    likelihood = when(col(booked) == 1, col(score)).otherwise(1 - col(score))
    return -ln(greatest(likelihood, lit(LOG_LOSS_FLOOR)))


def squared_error(score: str = "score", booked: str = "booked") -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    return (col(score) - col(booked)) ** 2


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall; null if all three counts are 0."""
    return try_divide(2 * tp, 2 * tp + fp + fn)


def reliability_bin(score: str = "score") -> Column:
    """Return the reliability curve bin. The range ends just past 1, so bins are right-inclusive."""
    return floor(col(score) * N_BINS / (1 + 1e-8)).cast("int")


def histogram_bin(score: str = "score") -> Column:
    """Return the histogram bin: the number of inner edges ``i * 0.1`` at or below the score."""
    value = col(score)
    return sum((value >= edge * (1 / N_BINS)).cast("int") for edge in range(1, N_BINS))
