"""Accounting metrics derived from a firm's financial statement. Input amounts must be finite or null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmrisk.functions.numeric import clip, finite, safe_divide
from firmrisk.functions.text import decimal_value

EXCELLENT = "EXCELLENT"
ALERT_TOLERANCE = 1e-9
DEDUCTIBLE_SHARE = 0.3

# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "net_margin": ("net_income", "sales_revenue"),
    "operating_margin": ("operating_income", "sales_revenue"),
    "ocf_margin": ("operating_cash_flow", "sales_revenue"),
    "financial_expense_sales_ratio": ("financial_expenses", "sales_revenue"),
    "revenue_per_employee": ("sales_revenue", "employees"),
    "net_income_per_employee": ("net_income", "employees"),
    "operating_income_per_employee": ("operating_income", "employees"),
    "ocf_per_employee": ("operating_cash_flow", "employees"),
    "taxes_operating_income_ratio": ("current_taxes", "operating_income"),
    "taxes_sales_ratio": ("current_taxes", "sales_revenue"),
    "tax_shield_financial_expense_ratio": ("tax_shield", "financial_expenses"),
    "interest_cover": ("operating_cash_flow", "financial_expenses"),
}


def ratio(name: str) -> Column:
    """Return the named ratio from :data:`RATIOS`, or null where it is undefined."""
    return safe_divide(*RATIOS[name])


def debt_burden() -> Column:
    """Return financial expenses divided by the absolute value of operating income."""
    return safe_divide("financial_expenses", F.abs("operating_income"))


def parse_alert_index() -> Column:
    """Parse the reported alert index, returning null for ``EXCELLENT`` and other non-numeric text."""
    return decimal_value("alert_index")


def alert_error(reported_index: Column) -> Column:
    """Return the absolute error between the alert index and its expected value, the interest cover."""
    return finite(F.abs(reported_index - F.try_divide(*RATIOS["interest_cover"])))


def tax_shield_cap() -> Column:
    """Return the claimable tax shield: financial expenses capped at the maximum deductible amount."""
    has_inputs = F.isnotnull("max_deductible") & F.isnotnull("financial_expenses")
    return F.when(
        has_inputs, clip(F.least("max_deductible", "financial_expenses"), 0.0, math.inf)
    )
