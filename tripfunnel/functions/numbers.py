"""Deterministic sums, large array literals and an optimizer barrier for expensive expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, lit


def exact_sum(column: str) -> Column:
    """Sum doubles as decimals with scale 20, so the result does not depend on row order."""
    return F.sum(col(column).cast("decimal(38, 20)")).cast("double")


def double_array(values: list[float]) -> Column:
    """Build a constant array, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), "array<double>")


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Catalyst cannot inline it at each use."""
    return explode(array(expr))
