"""Shared utilities for corpus classifiers: holdout split, bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.numeric import numeric_array_literal
from firmrisk.llm.corpus import DOC_ID, stored
from firmrisk.operators.frames import hash_sample

MAX_LABELLED_ROWS = 20_000

_MAX_NEWTON_ITERATIONS = 100
_MIN_STEP_SIZE = 1e-6


def held_out() -> Column:
    """Flag the holdout set: a third of documents, by CRC-32 of the id, that no model may train on."""
    return F.coalesce(F.crc32(F.col(DOC_ID).cast("string")) % 3 == 1, F.lit(False))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row per labelled document, with ``doc_id`` and a 0/1 ``label``.

    Rows with a null id or label are dropped. If a document has several labels, the maximum is used.
    """
    label = (F.col(label_col).cast("int") > 0).cast("int")
    valid_df = labels.filter(F.isnotnull(DOC_ID) & label.isNotNull())
    return valid_df.groupBy(DOC_ID).agg(F.max(label).alias("label"))


def sample_labels(
    labels: DataFrame, label_col: str, max_rows: int = MAX_LABELLED_ROWS
) -> DataFrame:
    """Hash-sample at most ``max_rows`` rows from :func:`clean_labels` and mark them for broadcast."""
    clean_df = clean_labels(labels, label_col)
    return F.broadcast(
        stored(
            hash_sample(clean_df, DOC_ID, max_rows, clean_df.count(), label_col),
            "labels",
        )
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression on a bounded sample and return the intercept and coefficients.

    An L2 penalty shrinks them towards ``prior`` (zero by default), which keeps them finite if the
    classes are separable or one is missing. An empty sample returns the prior.
    """
    design = np.column_stack([np.ones(len(features)), features])
    prior = np.zeros(design.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
        return log_loss + penalty / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while (
            np.abs(step).max() > _MIN_STEP_SIZE and loss(weights - step) > current_loss
        ):
            step /= 2
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            break
        weights = weights - step
    return weights


def log_odds(features: Column, weights: np.ndarray) -> Column:
    """Compute the log odds for a feature array using weights from :func:`fit_logistic`."""
    terms = F.zip_with(
        features,
        numeric_array_literal(weights[1:].tolist()),
        lambda x, weight: x * weight,
    )
    return F.aggregate(terms, F.lit(float(weights[0])), lambda acc, term: acc + term)


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-logit))
