"""Tests for two-view co-training and the combined model's accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmrisk.llm import queries
from firmrisk.llm.corpus import stored
from firmrisk.llm.learning import fit_logistic, sample_labels
from firmrisk.llm.quality_classifier import (
    CoTrainingConfig,
    QualityModel,
    score_quality,
)
from firmrisk.llm.quality_views import PAGE, build_feature_views
from firmrisk.operators.frames import create_local_df
from firmrisk.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)
from tests.support import roc_auc

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - features @ [2, -0.5]))
    assert fit_logistic(features, labels.astype(int), 0.01) == pytest.approx(
        [-1, 2, -0.5], abs=0.1
    )


def test_sample_labels_respects_max_rows(spark):
    labels = spark.range(1000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality")
    )
    assert sample_labels(labels, "quality", max_rows=50).count() == 50


def test_page_view_learns_unlabelled_source_from_content_view_pseudo_labels(spark):
    # Synthetic low-quality text: uppercased prose, so its layout matches that of good prose.
    sources = ["good", "junk"] * 100 + ["good", "unseen"] * 200
    rows = [
        (
            n,
            generate_text(n, 60) if source == "good" else generate_text(n, 60).upper(),
            source,
        )
        for n, source in enumerate(sources)
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    labels = create_local_df(spark, [(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA)
    views = stored(build_feature_views(docs), "views")
    unseen = views.where("doc_id >= 200 AND doc_id % 2 = 1")
    baseline, co_trained = (
        QualityModel.fit(views, labels, CoTrainingConfig(exchanges=n)) for n in (0, 3)
    )
    baseline_score, co_trained_score = (
        model.score(unseen).agg(F.avg("page_score")).first()[0]
        for model in (baseline, co_trained)
    )
    assert baseline_score > 0.25 and co_trained_score < 0.1

    pseudo_labelled = co_trained.pseudo_labelled[PAGE]
    assert (
        len(set(pseudo_labelled.ids)) == len(pseudo_labelled.ids) == 150
        and pseudo_labelled.ids.min() >= 200
    )
    assert (pseudo_labelled.labels == 1 - pseudo_labelled.ids % 2).all()


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    labels = create_local_df(
        spark, [(6, 1), (6, 0), (None, 1), (1, 0), (10, 1), (4, None)], LABEL_SCHEMA
    )
    scored = score_quality(make_edge_case_documents(spark), labels).select(
        "doc_id", F.col("score").between(0, 1)
    )
    assert has_same_rows(
        scored, [(doc_id, True) for doc_id, _ in make_edge_case_rows()]
    )


@pytest.mark.parametrize("texts", [[], [generate_text(1, 60), None]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    scored = score_quality(
        make_documents(spark, texts), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert [row.score for row in scored.collect()] == [0.5] * len(texts)


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir)
    assert scores.count() == read_table(spark, data_dir, "documents").count()
    holdout = (
        scores.where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert roc_auc(holdout.quality, holdout.score) > 0.98
    assert (holdout.kept == holdout.quality).mean() > 0.97
    assert np.square(holdout.score - holdout.quality).mean() < 0.03
