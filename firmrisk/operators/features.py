"""Feature sets for distress prediction and for segmenting firms on financial data alone.

Both are stateless row-level projections, so they run unchanged on batches and streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.accounts import (
    parse_alert_index,
    debt_burden,
    ratio,
    tax_shield_cap,
)
from firmrisk.functions.numeric import finite, indicator, signed_log1p
from firmrisk.schema import CATEGORICAL_COLUMNS, ID_COLUMN, NUMERIC_COLUMNS

MARGINS = (
    "net_margin",
    "operating_margin",
    "ocf_margin",
    "financial_expense_sales_ratio",
)

# Firm size and financial results, excluding the two tax columns derived from them.
KEY_FIGURES = tuple(
    name for name in NUMERIC_COLUMNS if name not in ("max_deductible", "tax_shield")
)

_MODEL_RATIOS = (
    "revenue_per_employee",
    "net_income_per_employee",
    "operating_income_per_employee",
    "ocf_per_employee",
    "taxes_operating_income_ratio",
    "taxes_sales_ratio",
    "tax_shield_financial_expense_ratio",
)
_RESULTS = ("net_income", "operating_income", "operating_cash_flow")
_SIGN_FLAGGED = (
    *_RESULTS,
    "current_taxes",
    "sales_revenue",
    "financial_expenses",
    "tax_shield",
)

MODEL_FEATURES = (
    "province",
    *NUMERIC_COLUMNS,
    "ateco",
    "sector",
    "alert_numeric",
    "alert_is_excellent",
    "alert_slog",
    *MARGINS,
    "financial_expense_abs_operating_income_ratio",
    *_MODEL_RATIOS,
    "cashflow_net_income_gap",
    "operating_net_income_gap",
    *(f"{name}_le0" for name in _SIGN_FLAGGED),
    *(f"{name}_slog" for name in NUMERIC_COLUMNS),
    "tax_shield_cap_gap",
    "financial_expenses_minus_tax_shield",
)
NUMERIC_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in CATEGORICAL_COLUMNS
)

SEGMENT_FEATURES = (
    *(f"{name}_slog" for name in KEY_FIGURES),
    *MARGINS,
    "financial_expense_abs_op_income_ratio",
    "taxes_sales_ratio",
    "revenue_per_employee_log1p",
    "net_income_per_employee_slog",
    "ocf_per_employee_slog",
    "alert_slog",
    "no_financial_expenses",
    *(f"negative_{name}" for name in _RESULTS),
)

# Interest coverage is infinite without financial expenses, but distances need a finite sentinel value.
EXCELLENT_ALERT = 1_000_000.0


def build_model_features(
    firms_df: DataFrame, passthrough_cols: Sequence[str] = (ID_COLUMN,)
) -> DataFrame:
    """Return ``passthrough_cols`` and the 47 :data:`MODEL_FEATURES`, casting the activity code to string."""

    def subtract_finite(name: str, other: Column) -> Column:
        return finite(F.col(name) - other)

    derived_cols = {
        "ateco": F.col("ateco").cast("string"),
        "alert_is_excellent": indicator(F.isnull("alert_numeric")),
        "alert_slog": signed_log1p(F.zeroifnull("alert_numeric")),
        "financial_expense_abs_operating_income_ratio": debt_burden(),
        "cashflow_net_income_gap": subtract_finite(
            "operating_cash_flow", F.col("net_income")
        ),
        "operating_net_income_gap": subtract_finite(
            "operating_income", F.col("net_income")
        ),
        "tax_shield_cap_gap": subtract_finite("tax_shield", tax_shield_cap()),
        "financial_expenses_minus_tax_shield": subtract_finite(
            "financial_expenses", F.col("tax_shield")
        ),
        **{name: ratio(name) for name in (*MARGINS, *_MODEL_RATIOS)},
        **{f"{name}_le0": indicator(F.col(name) <= 0) for name in _SIGN_FLAGGED},
        **{f"{name}_slog": signed_log1p(name) for name in NUMERIC_COLUMNS},
    }
    with_alert_df = firms_df.withColumn("alert_numeric", parse_alert_index())
    return with_alert_df.withColumns(derived_cols).select(
        *passthrough_cols, *MODEL_FEATURES
    )


def build_segment_features(
    firms_df: DataFrame, passthrough_cols: Sequence[str] = (ID_COLUMN,)
) -> DataFrame:
    """Return ``passthrough_cols`` and the 21 :data:`SEGMENT_FEATURES`, before clipping and scaling.

    The label, location and activity are excluded so they can be used to profile the segments later.
    """
    derived_cols = {
        "financial_expense_abs_op_income_ratio": debt_burden(),
        "revenue_per_employee_log1p": F.log1p(ratio("revenue_per_employee")),
        "net_income_per_employee_slog": signed_log1p(ratio("net_income_per_employee")),
        "ocf_per_employee_slog": signed_log1p(ratio("ocf_per_employee")),
        "alert_slog": signed_log1p("_alert"),
        "no_financial_expenses": indicator(F.col("financial_expenses") == 0),
        **{name: ratio(name) for name in (*MARGINS, "taxes_sales_ratio")},
        **{f"negative_{name}": indicator(F.col(name) < 0) for name in _RESULTS},
        **{f"{name}_slog": signed_log1p(name) for name in KEY_FIGURES},
    }
    with_alert_df = firms_df.withColumn(
        "_alert", F.coalesce(parse_alert_index(), F.lit(EXCELLENT_ALERT))
    )
    return with_alert_df.withColumns(derived_cols).select(
        *passthrough_cols, *SEGMENT_FEATURES
    )
