"""Edge-case tests for column expressions. All input strings are synthetic."""

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmrisk.functions import numeric, text
from firmrisk.operators.frames import create_local_df


def evaluate(spark, func, values, dtype):
    df = create_local_df(spark, enumerate(values), f"index int, value {dtype}")
    return [row[1] for row in sorted(df.select("index", func("value")).collect())]


def assert_maps(spark, func, expected, dtype="string"):
    assert dict(zip(expected, evaluate(spark, func, expected, dtype))) == expected


def test_finite_turns_nan_and_infinities_into_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numeric.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_safe_divide_is_null_for_zero_and_overflow(spark):
    expected = {2.0: 5e299, 0.0: None, 1e-300: None, None: None}
    assert_maps(
        spark, lambda c: numeric.safe_divide(F.lit(1e300), c), expected, "double"
    )


def test_signed_log1p_is_an_odd_function(spark):
    actual = evaluate(
        spark, numeric.signed_log1p, [math.e - 1, 1 - math.e, 0.0], "double"
    )
    assert actual == pytest.approx([1, -1, 0])


def test_clip_preserves_nulls(spark):
    expected = {-5.0: 0.0, 0.5: 0.5, 5.0: 1.0, None: None}
    assert_maps(spark, lambda c: numeric.clip(c, 0.0, 1.0), expected, "double")


def test_decimal_parsing(spark):
    valid_cases = {" 1.5 ": 1.5, "1e3": 1000.0, "5.": 5.0, "-.5": -0.5, "+2E-1": 0.2}
    invalid_inputs = [
        "EXCELLENT",
        "1.5d",
        "1,5",
        "inf",
        "nan",
        "1e999",
        "0x1p3",
        ".",
        "",
        "1\n",
        "\t1",
        None,
    ]
    assert_maps(spark, text.decimal_value, valid_cases | dict.fromkeys(invalid_inputs))


def test_integer_parsing(spark):
    valid_cases = {" 12 ": 12, "-7": -7, "+007": 7, "9" * 18: 10**18 - 1}
    assert_maps(
        spark,
        text.integer_value,
        valid_cases | dict.fromkeys(["1" * 19, "1.0", "", "٣"]),
    )


def test_label_parsing(spark):
    valid_cases = {"TRUE": True, " tRuE ": True, "1": True, "false": False, "0": False}
    assert_maps(
        spark,
        text.label_value,
        valid_cases | dict.fromkeys(["yes", "1.0", "", "falſe", None]),
    )


def test_csv_fields_is_null_for_malformed_quoting(spark):
    assert_maps(
        spark,
        text.csv_fields,
        dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c', ' "a",b', None]),
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a é,"\\'), min_size=2, max_size=5), min_size=20, max_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    records = [*records, ['"' * 20_000, "x" * 50_000]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, text.csv_fields, buffer.getvalue().splitlines(), "string")
        == records
    )


def test_name_keys_ignore_case_accents_and_punctuation(spark):
    expected = {
        " Forlì–Cesena ": "forli cesena",
        "FORLÌ-CESENA": "forli cesena",
        "forli cesena": "forli cesena",
        "Vallée d’Aoste": "vallee d aoste",
        "ﬁume №1": "fiume o1",
        "---": "",
        None: None,
    }
    assert_maps(spark, text.name_key, expected)
