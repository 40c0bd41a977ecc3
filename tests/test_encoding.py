"""Tests for one-hot, ordinal and target encoding of categorical columns."""

import pytest

from firmrisk.operators import encoding
from tests.support import collect_column, make_firms


def make_firms_with_sectors(spark, *sectors):
    return make_firms(spark, *({"sector": sector} for sector in sectors))


def test_rare_categories_share_an_index_and_unseen_map_to_null(spark):
    train_df = make_firms_with_sectors(
        spark, *["é"] * 5, *["z"] * 5, *[None] * 3, *["MISSING"] * 2, "a", "b"
    )
    vocabulary = encoding.Vocabulary.fit(train_df)
    assert vocabulary.widths == (1, 4, 1)
    encoded_df = vocabulary.encode(
        make_firms_with_sectors(spark, None, "z", "é", "a", "b", "new")
    )
    assert collect_column(encoded_df, "sector_slot") == [1, 2, 3, 4, 4, None]
    assert set(collect_column(encoded_df, "ateco_slot")) == {5}


def test_ateco_codes_are_indexed_in_lexicographic_order(spark):
    codes = encoding.fit_category_codes(
        make_firms(spark, {"ateco": 9}, {"ateco": 10}, {"ateco": None})
    )
    batch_df = make_firms(spark, *({"ateco": code} for code in (10, 9, 11, None)))
    assert collect_column(
        encoding.with_category_codes(batch_df, codes), "ateco_code"
    ) == [0, 1, None, None]


def test_target_encoding_uses_only_other_folds(spark):
    firms_df = make_firms(
        spark,
        {"company_id": -5, "sector": None, "distress": True},
        {"company_id": 0, "sector": "alone", "distress": True},
        {"company_id": 1, "sector": None, "distress": True},
        {"company_id": 2, "sector": "MISSING"},
    )
    encodings = collect_column(
        encoding.target_encode_out_of_fold(firms_df), "sector_encoding"
    )
    assert encodings[:2] == pytest.approx([(1 + 20 * 0.5) / 21, 0.5])


def test_target_encoding_is_null_without_other_folds(spark):
    assert encoding.target_encode_out_of_fold(make_firms(spark, {})).collect() == [
        (1, 1, None, None, None)
    ]


def test_missing_sector_is_imputed_with_mode_per_ateco_code(spark):
    pairs = [(1, "b"), (1, "a"), (1, None), (2, None), (None, ""), (None, None)]
    firms_df = make_firms(
        spark, *({"ateco": code, "sector": sector} for code, sector in pairs)
    )
    imputed_df = encoding.fill_sector_from_ateco(firms_df)
    assert collect_column(imputed_df, "sector") == [
        "b",
        "a",
        "a",
        "MISSING",
        "",
        "MISSING",
    ]
    assert collect_column(imputed_df, "source") == [
        "given",
        "given",
        "ateco",
        "default",
        "given",
        "default",
    ]
