"""Tests that cross-validation folds share scans without leaking held-out rows into their statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from firmrisk.operators import quantiles, scaling
from firmrisk.operators.frames import create_local_df


@pytest.mark.parametrize("scale", [False, True])
def test_fit_by_fold_matches_independent_fits(spark, monkeypatch, scale):
    monkeypatch.setattr(quantiles, "CELLS_PER_SCAN", 1)
    columns = ["spread", "close", "tied", "in_one_fold", "empty"]
    rows = [
        (
            n % 3,
            x + n % 3,
            1 + x * 1e-6,
            float(round(x)) if n % 7 else None,
            None if n % 3 else x,
            None,
        )
        for n, x in enumerate(np.random.default_rng(0).normal(size=200))
    ]
    df = create_local_df(
        spark, rows, "fold int, " + ", ".join(f"{column} double" for column in columns)
    )
    fit = scaling.fit_standardization if scale else scaling.fit_medians
    # The fourth fold has no rows.
    expected = [
        fit(df.filter(F.col("fold") != fold), columns, allow_empty=True)
        for fold in range(4)
    ]
    assert scaling.fit_by_fold(df, columns, 4, scale) == expected
