"""Tests for model training, using held-out data and recomputed summary metrics."""

import json
import re
import threading
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import column_values
from tripfunnel.models import importance
from tripfunnel.models.forest import Forest, Node, Tree


@pytest.fixture(scope="module")
def folders(spark, medium_data, tmp_path_factory):
    """Return a job's leading arguments. All tests share the saved feature set and model."""
    return spark, medium_data, str(tmp_path_factory.mktemp("results"))


def make_synthetic_examples(spark, n_rows):
    columns = (
        "id",
        "id AS seq",
        "hash(id) AS user_id",
        "'train' AS split",
        "1D AS weight",
    )
    return spark.range(0, n_rows, 1, 4).selectExpr(*columns)


def reference_auc(rows, score_column="score"):
    return brute_force.auc(
        column_values(rows, score_column), column_values(rows, "event_type")
    )


def test_permutation_importance_partitions_scale_with_row_count(small_tasks, capsys):
    forest = Forest((Tree(1, (Node(leaf_value=0.0),)),))
    for n_rows in (200, 2000):
        examples_df = make_synthetic_examples(small_tasks, n_rows).selectExpr(
            "*", "1 AS event_type"
        )
        importance.compute_permutation_importance(
            examples_df, forest, n_shuffles=5
        ).explain()
        plan = capsys.readouterr().out
        assert re.findall(r"hashpartitioning\(_shuffle.*, (\d+)\)", plan) == [
            str(n_rows // 20)
        ]
