"""DuckDB SQL equivalents of the queries in :mod:`firmrisk.plans.features`."""

from collections.abc import Sequence

from firmrisk.operators.features import KEY_FIGURES, SEGMENT_FEATURES
from firmrisk.plans.common_sql import (
    CLEAN_FIRMS,
    clean_table_cte,
    safe_divide,
    expand_template,
    finite_or_null,
    signed_log,
    union_template,
)
from firmrisk.plans.profiling_sql import TAX_SHIELD_CAP
from firmrisk.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

_RESULT_COLUMNS = ("net_income", "operating_income", "operating_cash_flow")
_FLAGGED_COLUMNS = (
    *_RESULT_COLUMNS,
    "current_taxes",
    "sales_revenue",
    "financial_expenses",
    "tax_shield",
)

MARGINS = f"""{safe_divide("net_income", "sales_revenue")} AS net_margin,
    {safe_divide("operating_income", "sales_revenue")} AS operating_margin,
    {safe_divide("operating_cash_flow", "sales_revenue")} AS ocf_margin,
    {safe_divide("financial_expenses", "sales_revenue")} AS financial_expense_sales_ratio"""

MODEL_FEATURE_TABLE = f"""
WITH {CLEAN_FIRMS}
SELECT company_id, province, {expand_template("$", NUMERIC_COLUMNS)}, ateco::VARCHAR AS ateco, sector, alert_numeric,
    (alert_numeric IS NULL)::INTEGER AS alert_is_excellent,
    coalesce({signed_log("alert_numeric")}, 0) AS alert_slog,
    {MARGINS},
    {safe_divide("financial_expenses", "abs(operating_income)")}
        AS financial_expense_abs_operating_income_ratio,
    {safe_divide("sales_revenue", "employees")} AS revenue_per_employee,
    {safe_divide("net_income", "employees")} AS net_income_per_employee,
    {safe_divide("operating_income", "employees")} AS operating_income_per_employee,
    {safe_divide("operating_cash_flow", "employees")} AS ocf_per_employee,
    {safe_divide("current_taxes", "operating_income")} AS taxes_operating_income_ratio,
    {safe_divide("current_taxes", "sales_revenue")} AS taxes_sales_ratio,
    {safe_divide("tax_shield", "financial_expenses")} AS tax_shield_financial_expense_ratio,
    {finite_or_null("operating_cash_flow - net_income")} AS cashflow_net_income_gap,
    {finite_or_null("operating_income - net_income")} AS operating_net_income_gap,
    {expand_template("coalesce($ <= 0, false)::INTEGER AS $_le0", _FLAGGED_COLUMNS)},
    {expand_template(signed_log("$") + " AS $_slog", NUMERIC_COLUMNS)},
    {finite_or_null(f"tax_shield - {TAX_SHIELD_CAP}")} AS tax_shield_cap_gap,
    {finite_or_null("financial_expenses - tax_shield")} AS financial_expenses_minus_tax_shield
FROM clean_firms"""

SEGMENT_FEATURE_TABLE = f"""
WITH {CLEAN_FIRMS},
per_employee AS (
    SELECT *, {safe_divide("sales_revenue", "employees")} AS sales_each,
        {safe_divide("net_income", "employees")} AS income_each,
        {safe_divide("operating_cash_flow", "employees")} AS cash_each
    FROM clean_firms)
SELECT company_id, {expand_template(signed_log("$") + " AS $_slog", KEY_FIGURES)},
    {MARGINS},
    {safe_divide("financial_expenses", "abs(operating_income)")} AS financial_expense_abs_op_income_ratio,
    {safe_divide("current_taxes", "sales_revenue")} AS taxes_sales_ratio,
    ln(CASE WHEN sales_each > -1 THEN 1 + sales_each END) AS revenue_per_employee_log1p,
    {signed_log("income_each")} AS net_income_per_employee_slog,
    {signed_log("cash_each")} AS ocf_per_employee_slog,
    {signed_log("coalesce(alert_numeric, 1e6)")} AS alert_slog,
    coalesce(financial_expenses = 0, false)::INTEGER AS no_financial_expenses,
    {expand_template("coalesce($ < 0, false)::INTEGER AS negative_$", _RESULT_COLUMNS)}
FROM per_employee"""


def _winsorize_sql(table: str, columns: Sequence[str]) -> str:
    clip_template = f"""CASE WHEN $ IS NULL OR (SELECT count(DISTINCT $) FROM {table}) <= 2 THEN $::DOUBLE
        ELSE least(greatest($, (SELECT quantile_cont($::DOUBLE, 0.005::DOUBLE) FROM {table})),
            (SELECT quantile_cont($::DOUBLE, 0.995::DOUBLE) FROM {table})) END AS $"""
    return f"SELECT company_id, {expand_template(clip_template, columns)} FROM {table}"


def _robust_scale_sql(table: str, columns: Sequence[str]) -> str:
    iqr_template = (
        "coalesce(nullif(quantile_cont($, 0.75) - quantile_cont($, 0.25), 0), 1)"
    )
    return expand_template(
        f"($ - (SELECT median($) FROM {table})) / (SELECT {iqr_template} FROM {table}) AS $",
        columns,
    )


SEGMENT_MATRIX = f"""
WITH features AS ({SEGMENT_FEATURE_TABLE}),
capped AS ({_winsorize_sql("features", SEGMENT_FEATURES)}),
filled AS (
    SELECT company_id, {expand_template("coalesce($, (SELECT median($) FROM capped)) AS $", SEGMENT_FEATURES)}
    FROM capped)
SELECT company_id, {_robust_scale_sql("filled", SEGMENT_FEATURES)} FROM filled"""

WINSORIZED_NUMBERS = (
    f"WITH {CLEAN_FIRMS} {_winsorize_sql('clean_firms', NUMERIC_COLUMNS)}"
)

IMPUTED_BATCH = f"""
WITH {CLEAN_FIRMS}, {clean_table_cte("new_firms")}
SELECT row_no, company_id, {expand_template("coalesce($, (SELECT median($) FROM clean_firms)) AS $", NUMERIC_COLUMNS)},
    {expand_template("(b.$ IS NULL)::INTEGER", NUMERIC_COLUMNS, " + ")} AS filled
FROM clean_new_firms b"""

SCALED_BATCH = f"""
WITH {CLEAN_FIRMS}, {clean_table_cte("new_firms")}
SELECT row_no, company_id, {_robust_scale_sql("clean_firms", NUMERIC_COLUMNS)} FROM clean_new_firms"""

_FILLED_CATEGORY = (
    "SELECT '$' AS feature, coalesce($::VARCHAR, 'MISSING') AS category FROM firms"
)

ONEHOT_VOCABULARY = f"""
SELECT feature, category, count(*) AS firms, count(*) < 5 AS infrequent,
    dense_rank() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, feature),
        CASE WHEN count(*) >= 5 THEN category END NULLS LAST)::INTEGER - 1 AS slot
FROM ({union_template(_FILLED_CATEGORY, CATEGORICAL_COLUMNS)})
GROUP BY feature, category"""

_ONEHOT_SLOT_TEMPLATE = """(SELECT slot FROM vocabulary
    WHERE feature = '$' AND category = coalesce($::VARCHAR, 'MISSING')) AS $_slot"""

ONEHOT_BATCH = f"""
WITH vocabulary AS ({ONEHOT_VOCABULARY})
SELECT row_no, company_id, {expand_template(_ONEHOT_SLOT_TEMPLATE, CATEGORICAL_COLUMNS)}, (SELECT max(slot) + 1 FROM vocabulary) AS width
FROM new_firms"""

_CATEGORY_CODE_TEMPLATE = """(SELECT code FROM (
    SELECT $ AS known, row_number() OVER (ORDER BY $::VARCHAR)::INTEGER - 1 AS code
    FROM firms WHERE $ IS NOT NULL GROUP BY $) WHERE known = b.$) AS $_code"""

CATEGORY_CODES = f"SELECT row_no, company_id, {expand_template(_CATEGORY_CODE_TEMPLATE, CATEGORICAL_COLUMNS)} FROM new_firms b"

_TARGET_ENCODING_TEMPLATE = """(SELECT (count(*) FILTER (o.distress) + 20 * f.prior) / (count(*) + 20) FROM folded o
    WHERE o.fold <> f.fold AND o.$ IS NOT DISTINCT FROM f.$) AS $_encoding"""

OUT_OF_FOLD_RATES = f"""
WITH folded AS (SELECT *, ((company_id % 5 + 5) % 5)::INTEGER AS fold FROM firms),
with_prior AS (
    SELECT *, (SELECT avg(o.distress::INTEGER) FROM folded o WHERE o.fold <> f.fold) AS prior
    FROM folded f)
SELECT company_id, fold, prior, {expand_template(_TARGET_ENCODING_TEMPLATE, ("sector", "province"))} FROM with_prior f"""
