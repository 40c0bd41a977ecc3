"""A quality classifier co-trained on the two feature views of :mod:`firmrisk.llm.quality_views`.

Each view has its own logistic regression. In every round, each model scores all unlabelled documents
in Spark and adds its most confident predictions to the other's training set as pseudo-labels. Each
model is then calibrated on out-of-fold predictions for the true labels, and their log odds are summed.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.llm.corpus import DOC_ID, stored
from firmrisk.llm.learning import (
    MAX_LABELLED_ROWS,
    fit_logistic,
    sample_labels,
    log_odds,
    sigmoid,
)
from firmrisk.llm.quality_views import (
    CONTENT,
    PAGE,
    VIEWS,
    VIEW_DIMENSIONS,
    build_feature_views,
)
from firmrisk.operators.frames import create_local_df
from firmrisk.session import run_concurrently

PENALTIES = {CONTENT: 0.01, PAGE: 1.0}
CALIBRATION_FOLDS = 3
CALIBRATION_PENALTY = 1.0

_TEACHER_VIEWS = {CONTENT: PAGE, PAGE: CONTENT}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits on true labels and pseudo-labels, which together bound the training set size."""

    max_labelled_rows: int = MAX_LABELLED_ROWS
    exchanges: int = 3
    pseudo_labels_per_exchange: int = 1_000
    confidence: float = 0.95


class Examples(NamedTuple):
    """Training examples for one view: document ids, features, and true labels or pseudo-labels."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame, view: str) -> "Examples":
        """Collect a DataFrame of bounded size to the driver, sorted by document id."""
        table = df.select(DOC_ID, view, "label").toArrow().sort_by(DOC_ID)
        features = np.asarray(pc.list_flatten(table[view]), float).reshape(
            -1, VIEW_DIMENSIONS[view]
        )
        return cls(np.asarray(table[DOC_ID]), features, np.asarray(table["label"]))

    def plus(self, other: "Examples") -> "Examples":
        return Examples(*map(np.concatenate, zip(self, other)))

    def only(self, selection: np.ndarray | slice) -> "Examples":
        return Examples(*(column[selection] for column in self))


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights and pseudo-labelled examples per view, and the prior log odds of good quality."""

    weights: dict[str, np.ndarray]
    prior: float
    pseudo_labelled: dict[str, Examples]

    @classmethod
    def fit(
        cls, views_df: DataFrame, labels_df: DataFrame, config: CoTrainingConfig
    ) -> "QualityModel":
        """Co-train on materialised :func:`build_feature_views` output and ``quality`` labels for a subset."""
        sample_df = sample_labels(labels_df, "quality", config.max_labelled_rows)
        grouped = views_df.join(sample_df, DOC_ID).groupBy(DOC_ID, "label")
        labelled = {
            view: Examples.collect(grouped.agg(F.max(view).alias(view)), view)
            for view in VIEWS
        }
        positive_rate = (labelled[CONTENT].labels.sum() + 1) / (
            len(labelled[CONTENT].ids) + 2
        )
        unlabelled_df = views_df.filter(F.isnotnull(DOC_ID)).join(
            sample_df, DOC_ID, "left_anti"
        )

        # Keep each round small relative to the labelled set, and preserve its class balance.
        round_size = min(
            config.pseudo_labels_per_exchange, len(labelled[CONTENT].ids) // 4
        )
        quotas = {
            1: math.ceil(round_size * positive_rate),
            0: math.ceil(round_size * (1 - positive_rate)),
        }
        tasks = list(product(VIEWS, quotas))
        pseudo_labelled = {view: labelled[view].only(slice(0)) for view in VIEWS}

        def assign_pseudo_labels(
            weights: dict[str, np.ndarray], student_view: str, label: int
        ) -> Examples:
            teacher_view = _TEACHER_VIEWS[student_view]
            logit = log_odds(
                F.col(teacher_view),
                weights[teacher_view] if label else -weights[teacher_view],
            )
            scored_df = _exclude_ids(
                unlabelled_df, pseudo_labelled[student_view].ids
            ).withColumn("odds", logit)
            top_k_df = scored_df.orderBy(F.desc("odds"), DOC_ID).limit(quotas[label])
            confident_df = top_k_df.filter(sigmoid(F.col("odds")) >= config.confidence)
            return Examples.collect(
                confident_df.withColumn("label", F.lit(label)), student_view
            )

        for _ in range(config.exchanges):
            weights = {
                view: _fit_view(view, labelled[view].plus(pseudo_labelled[view]))
                for view in VIEWS
            }
            results = run_concurrently(
                views_df.sparkSession,
                [partial(assign_pseudo_labels, weights, *x) for x in tasks],
            )
            for (student_view, _), examples in zip(tasks, results):
                pseudo_labelled[student_view] = pseudo_labelled[student_view].plus(
                    examples
                )
        calibrated_weights = {
            view: _fit_calibrated(view, labelled[view], pseudo_labelled[view])
            for view in VIEWS
        }
        return cls(
            calibrated_weights,
            math.log(positive_rate / (1 - positive_rate)),
            pseudo_labelled,
        )

    def score(self, views_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score documents from their views. Both models include the prior, so it is subtracted once."""
        logits = {view: log_odds(F.col(view), self.weights[view]) for view in VIEWS}
        score = sigmoid(F.col(CONTENT) + F.col(PAGE) - self.prior)
        return views_df.withColumns(logits).select(
            DOC_ID,
            score.alias("score"),
            (score >= threshold).alias("kept"),
            *(sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS),
        )


def score_quality(
    docs: DataFrame, labels_df: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Co-train on the documents and their ``quality`` labels, then score each document in full.

    Every input row, including duplicates and null ids, yields ``doc_id``, ``score`` (the probability of
    good quality), ``kept`` (``score >= 0.5``), ``content_score`` and ``page_score``. Null text is
    treated as empty, null labels are skipped, and other columns are ignored. With no labels, every
    score is 0.5. Empty input gives empty output.
    """
    views_df = stored(build_feature_views(docs), "views")
    return QualityModel.fit(views_df, labels_df, config).score(views_df)


def _exclude_ids(df: DataFrame, ids: np.ndarray) -> DataFrame:
    ids_df = create_local_df(df.sparkSession, ids[:, None].tolist(), f"{DOC_ID} bigint")
    return df.join(F.broadcast(ids_df), DOC_ID, "left_anti")


def _fit_view(view: str, examples: Examples) -> np.ndarray:
    return fit_logistic(examples.features, examples.labels, PENALTIES[view])


def _fit_calibrated(
    view: str, labelled: Examples, pseudo_labelled: Examples
) -> np.ndarray:
    """Fit a view's weights with Platt scaling on the out-of-fold logits of the labelled examples."""
    folds = np.arange(len(labelled.ids)) % CALIBRATION_FOLDS
    logits = np.zeros(len(labelled.ids))
    for fold in range(CALIBRATION_FOLDS):
        weights = _fit_view(view, labelled.only(folds != fold).plus(pseudo_labelled))
        logits[folds == fold] = (
            weights[0] + labelled.features[folds == fold] @ weights[1:]
        )
    intercept, scale = fit_logistic(
        logits[:, None], labelled.labels, CALIBRATION_PENALTY, np.array([0.0, 1.0])
    )
    weights = scale * _fit_view(view, labelled.plus(pseudo_labelled))
    weights[0] += intercept
    return weights
