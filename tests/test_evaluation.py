"""Tests for ranks, ranking metrics, thresholds and decisions against hand-computed and brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmrisk.operators import ranking
from firmrisk.plans import evaluation
from firmrisk.schema import ENSEMBLE, MODELS
from tests.support import (
    assert_same_rows,
    collect_column,
    many_partitions,
    roc_auc,
    make_scores,
    collect_shuffle_metrics,
)

FIRST_MODEL_ONLY = MODELS[:1]
TIED_SCORES = [0.9, 0.8, 0.7, 0.7, 0.2, 0.1]
TIED_LABELS = [1, 0, 1, 0, 0, 1]


@pytest.fixture(scope="module")
def awkward():
    """Return edge-case scores (zero-inflated, low-cardinality, narrow-range, constant, unique) and labels."""
    rng = np.random.default_rng(2)
    risk = rng.random(5000)
    noisy_risk = (risk[:, None] + rng.random((5000, 5))) / 2
    scores = pd.DataFrame(noisy_risk, columns=MODELS)
    scores[MODELS[0]] = np.where(
        noisy_risk[:, 0] < 0.45, rng.choice([0.0, -0.0], 5000), noisy_risk[:, 0]
    )
    scores[MODELS[1]] = noisy_risk[:, 1].round(1)
    scores[MODELS[2]] = 0.5 + noisy_risk[:, 2] * 1e-9
    scores[MODELS[3]] = 0.3
    return scores, rng.random(5000) < risk**6


def test_tied_scores_share_their_mean_rank(spark):
    ranks_df = ranking.mid_ranks(make_scores(spark, TIED_SCORES, TIED_LABELS))
    assert collect_column(ranks_df, f"{MODELS[0]}_rank") == [6, 5, 3.5, 3.5, 2, 1]


def test_edge_case_ranks_match_pandas_across_partitions(spark, awkward):
    with many_partitions(spark):
        ranks_pdf = (
            ranking.mid_ranks(make_scores(spark, *awkward))
            .orderBy("company_id")
            .toPandas()
        )
    np.testing.assert_array_equal(
        ranks_pdf[[f"{model}_rank" for model in MODELS]], awkward[0].rank()
    )


def test_ranking_constant_scores_avoids_partition_skew(spark):
    scores_df = make_scores(spark, [0.5] * 800, [0] * 800)
    with many_partitions(spark):
        counts_df = ranking.rank_counts(scores_df, FIRST_MODEL_ONLY, {"rows": F.lit(1)})
        counts_pdf = counts_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert set(counts_pdf.rows_equal) == {800}
    assert counts_pdf.task.value_counts().max() < 200


def test_ranking_low_cardinality_scores_avoids_full_shuffle(spark):
    scores_df = make_scores(spark, np.arange(5000) % 500 / 500, [0] * 5000)
    counts_df = ranking.rank_counts(scores_df, FIRST_MODEL_ONLY, {"rows": F.lit(1)})
    assert sum(num_rows for num_rows, _ in collect_shuffle_metrics(counts_df)) < 50
    assert collect_column(counts_df, "rows_below") == [
        index % 500 * 10 for index in range(5000)
    ]


def test_value_counts_shuffles_once_and_preaggregates_hot_key(spark):
    scores = [*np.random.default_rng(0).random(4000), *[0.5] * 1000]
    scores_df = make_scores(spark, scores, [0] * len(scores))
    with many_partitions(spark):
        boundaries = {FIRST_MODEL_ONLY[0]: (np.arange(1, 20) / 20).tolist()}
        counts_df = ranking.value_counts(scores_df, boundaries, {"rows": F.lit(1)})
        assert (
            4000
            < sum(num_rows for num_rows, _ in collect_shuffle_metrics(counts_df))
            < 4500
        )
    values, counts = np.unique(scores, return_counts=True)
    expected = zip(
        values.tolist(), (counts.cumsum() - counts).tolist(), counts.tolist()
    )
    assert_same_rows(
        counts_df.select("value", "rows_below", "rows_equal").collect(), list(expected)
    )


def test_rank_ensemble_is_one_for_single_row_batch(spark):
    assert collect_column(
        ranking.with_rank_ensemble(make_scores(spark, [0.01], [0])), ENSEMBLE
    ) == [1.0]


def test_rank_ensemble_handles_empty_batch(spark):
    assert (
        ranking.with_rank_ensemble(make_scores(spark, [0.5], [0]).limit(0)).collect()
        == []
    )


def test_approx_ensemble_is_within_tolerance_with_ties(spark, awkward):
    scores_df = make_scores(spark, *awkward)
    percentiles_df = ranking.ScoreDistribution.fit(scores_df).with_mean_percentile(
        scores_df, ENSEMBLE
    )
    expected = awkward[0].rank(pct=True).mean(axis=1)
    np.testing.assert_allclose(
        collect_column(percentiles_df, ENSEMBLE), expected, atol=0.002
    )


def test_approx_queries_match_exact_within_tolerance(spark, data_dir):
    exact_scores, approx_scores = (
        collect_column(query(spark, data_dir), ENSEMBLE)
        for query in (evaluation.rank_ensemble, evaluation.approx_rank_ensemble)
    )
    np.testing.assert_allclose(approx_scores, exact_scores, atol=0.002)
    exact_metrics = {
        row.model: row for row in evaluation.ranking_metrics(spark, data_dir).collect()
    }
    for row in evaluation.approx_ranking_metrics(spark, data_dir).collect():
        assert row[1:] == pytest.approx(exact_metrics[row.model][1:], abs=0.002)


def test_plot_data_matches_confusion_matrix_and_has_uniform_jitter(spark, data_dir):
    plot_pdf = evaluation.true_vs_predicted(spark, data_dir).toPandas()
    confusion_counts = {
        row[:2]: row.firms
        for row in evaluation.confusion_best_f1(spark, data_dir).collect()
    }
    assert (
        plot_pdf.groupby(["true_class", "predicted_class"]).size().to_dict()
        == confusion_counts
    )
    jitter = plot_pdf.plot_x - (plot_pdf.true_class == "TRUE")
    assert jitter.abs().max() <= 0.18
    np.testing.assert_allclose(
        jitter.quantile([0.25, 0.5, 0.75]), [-0.09, 0, 0.09], atol=0.015
    )
    assert abs(jitter.corr(plot_pdf[ENSEMBLE])) < 0.06
