"""Tests for exact column profiling of tables that span many partitions."""

import re

from tripfunnel.operators.profiling import profile_columns


def test_partition_count_scales_with_cardinality_and_distinct_counts_are_exact(
    small_tasks, capsys
):
    for n_rows in (400, 2000):
        columns = "id", "nullif(id % 3, 0) AS few", "int(NULL) AS no"
        profile = profile_columns(
            small_tasks.range(0, n_rows, 1, 2).selectExpr(*columns)
        )
        profile.explain()
        partition_counts = re.findall(
            r"hashpartitioning\(place.*value.*, (\d+)\)", capsys.readouterr().out
        )
        assert partition_counts == [str(n_rows // 100 + 1)]
        distinct_counts = dict(profile.select("column_name", "n_unique").collect())
        assert distinct_counts == {"id": n_rows, "few": 3, "no": 1}
