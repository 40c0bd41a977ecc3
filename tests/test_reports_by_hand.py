"""Test reports against hand-computed values on small datasets with ties, nulls and empty groups."""

import pytest
from pyspark.sql import functions as F

from firmrisk.operators import audits, geography, profiling, risk, validation
from firmrisk.operators.frames import create_local_df, name_at
from firmrisk.schema import ENSEMBLE, ID_COLUMN, MODELS
from tests.support import assert_same_rows, make_firms, make_scores


@pytest.fixture(scope="module")
def firms(spark):
    losses = {
        "net_income": -1.0,
        "operating_income": -10.0,
        "operating_cash_flow": -40.0,
    }
    return make_firms(
        spark,
        {},
        {"net_income": 0.0, "alert_index": "EXCELLENT", "tax_shield": None},
        {**losses, "province": "Southshire", "alert_index": " -2 ", "distress": True},
        {
            "net_income": 0.0,
            "province": "Southshire",
            "alert_index": None,
            "distress": True,
        },
        {"net_income": None, "province": None, "alert_index": "4.5", "tax_shield": 0.0},
    ).withColumn("segment", name_at("AAEAC", F.col(ID_COLUMN).cast("int") - 1))


@pytest.fixture(scope="module")
def places(spark):
    rows = [
        ("Northshire", "Upland", "North"),
        ("Southshire", "Lowland", "South"),
        ("Void", "X", "Y"),
    ]
    provinces_df = create_local_df(
        spark, rows, "province string, region string, macroarea string"
    )
    return geography.build_location_lookup(provinces_df)


@pytest.fixture(scope="module")
def scores(spark):
    scores_df = make_scores(spark, [0.1, 0.4, 0.4, 0.8], [False, False, True, True])
    return scores_df.withColumn(ENSEMBLE, F.col(MODELS[0]))


def test_class_balance(firms):
    expected = [(False, 3, 0.6, 5 / 6, 1.0), (True, 2, 0.4, 1.25, 1.5)]
    assert_same_rows(profiling.class_balance(firms).collect(), expected)


def test_flags_are_false_for_nulls_and_values_equal_to_median(firms):
    rates = {row[:2]: row[2:] for row in risk.flag_risk(firms).collect()}
    assert len(rates) == 14
    assert rates["net_income_negative", True] == (1, 1.0)
    assert rates["net_income_negative", False] == (4, 0.25)
    assert rates["tax_shield_zero", True] == (1, 0.0)
    assert rates["sales_below_median", True] == (0, None)


def test_loss_combinations_include_empty_groups(firms):
    expected = [(0, 4, 1, 0.25), (1, 0, 0, None), (2, 0, 0, None), (3, 1, 1, 1.0)]
    assert_same_rows(risk.loss_combination_risk(firms).collect(), expected)


def test_formula_audits(firms):
    assert audits.audit_alert_formula(firms).collect() == [(5, 3, 2, 1, 2, 0.5, 0.5)]
    expected = [("max_deductible", 5, 0, 4, 1, 33.0), ("tax_shield", 4, 1, 3, 1, 20.0)]
    assert_same_rows(audits.audit_tax_formulas(firms).collect(), expected)


def test_regional_reports(firms, places):
    expected_summary = [
        ("Lowland", "South", 2, 1.0, 0.4, 1),
        ("Upland", "North", 2, 0.0, 0.4, 2),
    ]
    assert_same_rows(
        geography.region_summary(firms, places).collect(), expected_summary
    )
    assert geography.find_unmatched_provinces(firms, places).collect() == [
        (None, 1, 0.2)
    ]
    expected_shares = [
        ("Lowland", 2, 0.5, 1.0, 50.0, 100.0, 1),
        ("Upland", 2, 0.0, 0.0, 0.0, 0.0, 2),
    ]
    assert_same_rows(
        geography.region_high_risk_share(firms, places).collect(), expected_shares
    )
    expected_mix = [("A", "North", 2, 2 / 3), ("A", "South", 1, 1 / 3)]
    expected_mix += [("E", "North", 0, 0.0), ("E", "South", 1, 1.0)]
    assert_same_rows(geography.segment_area_mix(firms, places).collect(), expected_mix)


def test_label_spellings(spark):
    lines = ["," * 14 + label for label in ("TRUE", '"TRUE"', " false", "yes", "")] + [
        "cut",
        None,
    ]
    rows = [(line_id, "made-up.csv", line) for line_id, line in enumerate(lines)]
    lines_df = create_local_df(
        spark, rows, "line_id bigint, file_name string, line string"
    )
    expected = [
        ("TRUE", 1, 2, 0.4),
        (" false", 0, 1, 0.2),
        ("yes", None, 1, 0.2),
        (None, None, 1, 0.2),
    ]
    assert_same_rows(validation.label_spellings(lines_df).collect(), expected)
