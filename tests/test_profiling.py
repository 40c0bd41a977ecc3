"""Tests for profiling, risk tables, audits and features on small synthetic datasets."""

import math

import pytest

from firmrisk.operators import audits, features, profiling, risk
from firmrisk.plans.profiling import approx_distinct_counts, column_profile
from firmrisk.schema import NUMERIC_COLUMNS
from tests.support import collect_column, make_firms

EMPTY_FIRM = dict.fromkeys(
    [*NUMERIC_COLUMNS, "province", "sector", "ateco", "alert_index"]
)


def test_distinct_counts_include_null_and_treat_signed_zeros_as_equal(spark):
    firms_df = make_firms(
        spark,
        {"net_income": 0.0, "sector": ""},
        {"net_income": -0.0, "sector": "MISSING"},
        {"net_income": math.nan, "sector": None},
        {"net_income": math.inf, "sector": "missing"},
    )
    for profile in (profiling.column_profile, profiling.approx_column_profile):
        counts = {row[0]: row[1:3] for row in profile(firms_df).collect()}
        assert (counts["net_income"], counts["sector"]) == ((2, 2), (1, 4))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_by_column = {
        row.column_name: row for row in column_profile(spark, data_dir).collect()
    }
    approx_rows = approx_distinct_counts(spark, data_dir).collect()
    assert len(approx_rows) == len(exact_by_column)
    for column, null_count, estimate in approx_rows:
        assert null_count == exact_by_column[column].missing
        assert estimate == pytest.approx(
            exact_by_column[column].distinct_values, rel=0.05
        )


def test_approx_distinct_counts_ignore_row_order_at_high_cardinality(spark):
    ids_df = spark.range(0, 200_000, 1, 1)
    input_dfs = (ids_df, ids_df.repartition(5), ids_df.orderBy("id", ascending=False))
    (estimate,) = {
        profiling.approx_column_profile(df).first().distinct_estimate
        for df in input_dfs
    }
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_summary_counts_duplicates_with_null_safe_equality(spark):
    duplicate = {"company_id": 1, "sector": None}
    summary = profiling.dataset_summary(
        make_firms(spark, duplicate, duplicate, {"company_id": 1}, {})
    ).first()
    assert (summary.duplicate_ids, summary.duplicate_rows, summary.missing_cells) == (
        2,
        1,
        2,
    )


def test_reports_handle_empty_input(spark):
    empty_df = make_firms(spark)
    assert profiling.dataset_summary(empty_df).first() == (0, 15, 0, None, 0, 0, 0)
    assert {row[1:] for row in profiling.numeric_summary(empty_df).collect()} == {
        (0, *[None] * 15)
    }
    assert [row[1:] for row in profiling.approx_column_profile(empty_df).collect()] == [
        (0, 0)
    ] * 15
    approx_rows = profiling.approx_numeric_quantiles(empty_df).collect()
    assert [row[1:] for row in approx_rows] == [(0, *[None] * 13)] * 9
    assert [row[2:] for row in risk.flag_risk(empty_df).collect()] == [(0, None)] * 14
    assert [row[1:] for row in risk.loss_combination_risk(empty_df).collect()] == [
        (0, 0, None)
    ] * 4
    assert [row[2:] for row in profiling.feature_covariance(empty_df).collect()] == [
        (0, None, None)
    ] * 45
    assert (
        profiling.class_balance(empty_df).collect()
        == risk.sector_risk(empty_df).collect()
        == []
    )


def test_correlation_is_null_for_constant_feature(spark):
    firms_df = make_firms(
        spark, *({"net_income": float(n), "current_taxes": -float(n)} for n in range(9))
    )
    correlations = {
        row[:2]: row.correlation
        for row in profiling.feature_covariance(firms_df).collect()
    }
    assert correlations["current_taxes", "net_income"] == pytest.approx(-1)
    assert correlations["employees", "net_income"] is None
    assert correlations["employees", "employees"] is None


def test_group_risk_breaks_ties_by_size_desc_then_name_nulls_last(spark):
    sectors = [None, None, "b", "b", "B", "B", "z", "z", "z", "alone"]
    ranked_df = risk.group_risk(
        make_firms(spark, *({"sector": s} for s in sectors)), "sector", 2
    )
    assert collect_column(ranked_df, "sector", "position") == ["z", "B", "b", None]


def test_alert_status(spark):
    batch_df = make_firms(
        spark,
        {},
        {"alert_index": "4.1"},
        {"alert_index": None},
        {"financial_expenses": 0.0, "alert_index": "EXCELLENT"},
        {"financial_expenses": 0.0, "alert_index": "excellent"},
        {"financial_expenses": math.nan},
    ).selectExpr("*", "company_id AS row_no")
    statuses = collect_column(audits.rebuild_alert_index(batch_df), "status")
    assert statuses == ["ok", "wrong", "wrong", "ok", "wrong", "unknown"]


def test_model_features_handle_all_null_inputs(spark):
    row = (
        features.build_model_features(make_firms(spark, EMPTY_FIRM), [])
        .first()
        .asDict()
    )
    assert len(row) == 47
    flags = {column: 0 for column in row if column.endswith("_le0")}
    non_null_features = {
        column: value for column, value in row.items() if value is not None
    }
    assert non_null_features == {"alert_is_excellent": 1, "alert_slog": 0.0, **flags}


def test_division_by_zero_and_undefined_logarithms_return_null(spark):
    dormant_firm = {"sales_revenue": 0.0, "employees": 0}
    firms_df = make_firms(
        spark, dormant_firm, {"sales_revenue": -10.0}, {"sales_revenue": -20.0}
    )
    features_df = features.build_segment_features(firms_df)
    assert collect_column(features_df, "revenue_per_employee_log1p") == [None] * 3
    assert collect_column(features_df, "net_margin") == [None, -5.0, -2.5]


def test_features_handle_slightly_negative_expenses(spark):
    firms_df = make_firms(spark, {"financial_expenses": -1.264, "alert_index": "n.a."})
    model_row = features.build_model_features(firms_df).first()
    assert (model_row.financial_expenses_le0, model_row.tax_shield_cap_gap) == (1, 20.0)
    segment_row = features.build_segment_features(firms_df).first()
    assert segment_row.no_financial_expenses == 0
    assert segment_row.alert_slog == pytest.approx(math.log1p(1e6))
