"""Tests for exact and approximate quantiles and quantile-based scaling, checked against NumPy."""

import numpy as np
import pandas as pd
import pytest

from firmrisk.operators import quantiles, scaling
from firmrisk.operators.features import SEGMENT_FEATURES
from firmrisk.operators.frames import create_local_df
from firmrisk.operators.profiling import QUANTILES, approx_numeric_quantiles
from firmrisk.operators.segment_reports import PROFILE_COLUMNS
from firmrisk.plans import features, profiling, segments
from firmrisk.sources.tables import read_table
from tests.support import collect_column, from_pandas

PROBABILITIES = [0, 0.001, 0.25, 1 / 3, 0.5, 0.995, 1]


def make_numeric_df(spark, *values):
    return create_local_df(spark, enumerate(values), "company_id int, x double")


def assert_rank_is_close(values, estimate, probability):
    values = values.dropna()
    assert (values < estimate).sum() <= (probability + 0.0005) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.0005) * len(values) - 1


@pytest.fixture(scope="module")
def awkward():
    rng, num_rows = np.random.default_rng(1), 20_001
    return pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(num_rows),
            "one_hot_value": np.where(
                rng.random(num_rows) < 0.4, 7.0, rng.normal(7, 1e-3, num_rows)
            ),
            "crowded": 1 + rng.integers(0, 10**6, num_rows) * 2.0**-52,
            "all_scales": rng.choice([-1, 1], num_rows)
            * 10 ** rng.uniform(-300, 300, num_rows),
            "zeros": rng.choice([-0.0, 0.0, 5e-324, np.nan], num_rows),
            "gaps": np.where(
                rng.random(num_rows) < 0.45, np.nan, rng.exponential(size=num_rows)
            ),
            "flag": (rng.random(num_rows) < 0.001).astype(float),
        }
    )


@pytest.mark.parametrize("cells", [200, quantiles.CELLS_PER_SCAN])
def test_exact_quantiles_match_numpy_on_edge_cases(spark, awkward, monkeypatch, cells):
    monkeypatch.setattr(quantiles, "CELLS_PER_SCAN", cells)
    stats = quantiles.exact_quantiles(
        from_pandas(spark, awkward), list(awkward), PROBABILITIES
    )
    for column, values in awkward.items():
        expected = np.nanquantile(values, PROBABILITIES)
        actual = [stats[column].quantile(probability) for probability in PROBABILITIES]
        assert actual == pytest.approx(expected, rel=1e-14, abs=0), column
        assert stats[column].missing == values.isna().sum()
        assert stats[column].varied == (values.nunique() > 2)


def test_group_medians_preserve_null_keys_and_all_null_groups(spark):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("a", 10.0),
        (None, 2.001),
        (None, 2.003),
        ("b", None),
    ]
    medians_df = quantiles.group_medians(
        create_local_df(spark, rows, "g string, x double"), "g", ["x"]
    )
    assert dict(medians_df.collect()) == {
        "a": 2.5,
        None: pytest.approx(2.002),
        "b": None,
    }


def test_standardization_winsorizes_imputes_and_scales(spark, awkward):
    awkward = awkward.drop(columns=["all_scales", "zeros", "crowded"])
    df = from_pandas(spark, awkward.reset_index())
    actual = scaling.apply_scaling(
        df, scaling.fit_standardization(df, list(awkward))
    ).toPandas()
    for column, values in awkward.items():
        if values.nunique() > 2:
            values = values.clip(*values.quantile([0.005, 0.995]))
        values = values.fillna(values.median())
        expected = (values - values.median()) / (
            values.quantile(0.75) - values.quantile(0.25) or 1
        )
        np.testing.assert_allclose(
            actual.sort_values("index")[column], expected, atol=1e-9
        )


def test_winsorization_interpolates_bounds_and_preserves_nulls(spark):
    df = make_numeric_df(spark, 1.0, 2.0, 3.0, 10.0, None)
    capped = collect_column(scaling.apply_scaling(df, scaling.fit_caps(df, ["x"])), "x")
    assert capped == [pytest.approx(1.015), 2.0, 3.0, pytest.approx(9.895), None]


def test_robust_scaling_only_centres_column_with_zero_iqr(spark):
    df = make_numeric_df(spark, *[3.0] * 9, 4.0)
    scaled_df = scaling.apply_scaling(df, scaling.fit_robust_scale(df, ["x"]))
    assert collect_column(scaled_df, "x") == [0.0] * 9 + [1.0]


def test_batch_is_imputed_with_training_median(spark):
    medians = scaling.fit_medians(make_numeric_df(spark, 1.0, 2.0, 3.0, 10.0), ["x"])
    imputed_df = scaling.impute(make_numeric_df(spark, None, 100.0), medians)
    assert sorted(imputed_df.collect()) == [(0, 2.5, 1), (1, 100.0, 0)]


@pytest.mark.parametrize(
    "fit", [scaling.fit_medians, scaling.fit_robust_scale, scaling.fit_standardization]
)
def test_fit_raises_on_all_null_column(spark, fit):
    with pytest.raises(ValueError, match="No values"):
        fit(make_numeric_df(spark, None, None), ["x"])


def test_approx_summary_quantiles_are_within_rank_error(spark, data_dir):
    firms_pdf = read_table(spark, data_dir, "firms").toPandas()
    rows = profiling.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(rows) == 9
    for row in rows:
        values = firms_pdf[row.column_name]
        assert (row.n, row.min_value, row.max_value) == (
            values.count(),
            values.min(),
            values.max(),
        )
        for quantile_name, probability in QUANTILES.items():
            assert_rank_is_close(values, row[quantile_name], probability)


def test_merged_sketches_are_within_rank_error_on_large_input(spark):
    row = approx_numeric_quantiles(spark.range(0, 2_000_000, 1, 12), ["id"]).first()
    for quantile_name, probability in QUANTILES.items():
        assert row[quantile_name] / row.n == pytest.approx(probability, abs=0.0005)


def test_approx_scaling_statistics_are_within_rank_error(spark, data_dir):
    features_pdf = features.segment_features(spark, data_dir).toPandas()
    rows = features.approx_scaling_statistics(spark, data_dir).collect()
    assert tuple(row.feature for row in rows) == SEGMENT_FEATURES
    for row in rows:
        values = features_pdf[row.feature]
        assert row[1:4] == (values.count(), values.isna().sum(), values.nunique() > 2)
        for estimate, probability in zip(
            row[4:], [0.005, 0.25, 0.5, 0.75, 0.995], strict=True
        ):
            assert_rank_is_close(values, estimate, probability)


def test_rare_third_distinct_value_enables_clipping(spark):
    df = make_numeric_df(spark, *[0.0] * 1200, 0.5, *[1.0] * 800)
    assert scaling.approx_scaling_statistics(df, ["x"]).first().clipped


def test_approx_segment_medians_are_within_rank_error(spark, data_dir):
    groups = (
        segments.load_segmented_firms(spark, data_dir).toPandas().groupby("segment")
    )
    rows = segments.approx_segment_medians(spark, data_dir).collect()
    assert {row.segment: row.firms for row in rows} == groups.size().to_dict()
    for row in rows:
        for column in PROFILE_COLUMNS:
            assert_rank_is_close(
                groups.get_group(row.segment)[column], row[f"{column}_median"], 0.5
            )
