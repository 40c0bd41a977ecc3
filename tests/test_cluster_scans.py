"""Tests that the repeated scans for k-means and cluster metrics have a low per-row cost."""

import numpy as np
import pandas as pd

from firmrisk.operators import cluster_quality
from tests.support import from_pandas, physical_plan


def capture_dataframes(monkeypatch, module, func_name):
    """Spy on a module's function and return a list that records the DataFrames passed to it."""
    captured_dfs = []
    original_func = getattr(module, func_name)

    def spy(df, *args):
        captured_dfs.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_dfs


def test_clustering_stats_do_not_explode_rows_per_clustering(spark, monkeypatch):
    pdf = pd.DataFrame(
        {"x": [0.0, 2.0, 10.0, 14.0], "halves": [0, 0, 1, 1], "turns": [5, 7, 5, 7]}
    )
    captured_dfs = capture_dataframes(monkeypatch, cluster_quality, "collect_bounded")
    result = cluster_quality.compute_clustering_stats(
        from_pandas(spark, pdf), ["x"], ["halves", "turns"]
    )
    assert [stats.names for stats in result.values()] == [[0, 1], [5, 7]]
    assert [stats.square_sums.tolist() for stats in result.values()] == [
        [2, 8],
        [50, 72],
    ]
    assert [stats.distance_sums.tolist() for stats in result.values()] == [
        [2, 4],
        [10, 12],
    ]
    assert captured_dfs and not any(
        "Generate" in physical_plan(df) for df in captured_dfs
    )


def test_quality_indices_report_no_clusters_for_empty_input(spark):
    empty_df = spark.range(0).selectExpr("double(id) AS x", "string(id) AS segment")
    assert cluster_quality.compute_quality_indices(empty_df, ["x"], "segment").first()[
        :2
    ] == (0, 0)
