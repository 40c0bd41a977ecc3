"""DuckDB SQL equivalents of the queries in :mod:`firmrisk.plans.profiling`."""

from firmrisk.plans.common_sql import (
    CLEAN_FIRMS,
    RANKING_METRICS_CTES,
    safe_divide,
    expand_template,
    finite_or_null,
    signed_log,
    union_template,
)
from firmrisk.plans.ingest_sql import PARSED_LINES
from firmrisk.schema import FIRM_COLUMNS, NUMERIC_COLUMNS

_QUANTILES_PER_MILLE = (
    "001",
    "010",
    "050",
    "100",
    "250",
    "500",
    "750",
    "900",
    "950",
    "990",
    "999",
)

_SUMMARY = f"""15 AS column_count, count(*) FILTER (distress) AS positives,
    avg(distress::INTEGER) AS positive_rate, count(*) - count(DISTINCT company_id) AS duplicate_ids,
    count(*) - count(DISTINCT row({expand_template("$", FIRM_COLUMNS)})) AS duplicate_rows,
    {expand_template("count(*) - count($)", FIRM_COLUMNS, " + ")} AS missing_cells"""

TRAINING_FILE_SUMMARY = f"""
WITH {PARSED_LINES}
SELECT count(*) AS firms, (SELECT count(fault) FROM parsed) AS rejected, {_SUMMARY}
FROM parsed WHERE fault IS NULL"""

DATASET_SUMMARY = (
    f"WITH {CLEAN_FIRMS} SELECT count(*) AS firms, {_SUMMARY} FROM clean_firms"
)

_COLUMN_COUNTS = """SELECT '$' AS column_name, count(*) - count($) AS missing,
    (SELECT count(*) FROM (SELECT DISTINCT $ FROM clean_firms)) AS distinct_values FROM clean_firms"""

COLUMN_PROFILE = f"""
WITH {CLEAN_FIRMS}
SELECT *, row_number() OVER (ORDER BY distinct_values DESC, column_name)::INTEGER AS position
FROM ({union_template(_COLUMN_COUNTS, FIRM_COLUMNS)})"""

CLASS_BALANCE = """
SELECT distress, count(*) AS firms, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (2 * count(*)) AS balanced_weight,
    (SELECT count(*) FROM firms WHERE NOT distress) / count(*) AS positive_weight
FROM firms GROUP BY distress"""

_UNPIVOT_TEMPLATE = "SELECT '$' AS column_name, $::DOUBLE AS x FROM clean_firms"

NUMERIC_SUMMARY = f"""
WITH {CLEAN_FIRMS}
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    {expand_template("quantile_cont(x, 0.$::DOUBLE) AS p$", _QUANTILES_PER_MILLE)}, max(x) AS max_value
FROM ({union_template(_UNPIVOT_TEMPLATE, ("company_id", *NUMERIC_COLUMNS, "ateco", "distress"))})
GROUP BY column_name"""


def _group_risk_sql(column: str, min_firms: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY distress_rate DESC, firms DESC, {column} NULLS LAST)::INTEGER
    AS position, *
FROM (
    SELECT {column}, count(*) AS firms, count(*) FILTER (distress) AS distressed,
        count(*) FILTER (distress) / count(*) AS distress_rate
    FROM firms GROUP BY {column} HAVING count(*) >= {min_firms})"""


SECTOR_RISK = _group_risk_sql("sector", 30)
PROVINCE_RISK = _group_risk_sql("province", 40)

FLAG_RISK = f"""
WITH {CLEAN_FIRMS},
sized AS (SELECT *, {safe_divide("sales_revenue", "employees")} AS per_employee FROM clean_firms),
flags AS (
    SELECT 'net_income_negative' AS flag, net_income < 0 AS raised, distress FROM sized
    UNION ALL SELECT 'operating_income_negative', operating_income < 0, distress FROM sized
    UNION ALL SELECT 'ocf_negative', operating_cash_flow < 0, distress FROM sized
    UNION ALL SELECT 'current_taxes_zero_or_negative', current_taxes <= 0, distress FROM sized
    UNION ALL SELECT 'tax_shield_zero', tax_shield = 0, distress FROM sized
    UNION ALL SELECT 'sales_below_median',
        sales_revenue < (SELECT median(sales_revenue) FROM sized), distress FROM sized
    UNION ALL SELECT 'revenue_per_employee_below_median',
        per_employee < (SELECT median(per_employee) FROM sized), distress FROM sized)
SELECT flag, true AS flag_value, count(*) FILTER (raised) AS firms,
    avg(distress::INTEGER) FILTER (raised) AS distress_rate
FROM flags GROUP BY flag
UNION ALL
SELECT flag, false, count(*) FILTER (raised IS NOT TRUE),
    avg(distress::INTEGER) FILTER (raised IS NOT TRUE)
FROM flags GROUP BY flag"""

_RESULTS = ("net_income", "operating_income", "operating_cash_flow")

LOSS_COMBINATION_RISK = f"""
WITH {CLEAN_FIRMS},
losses AS (
    SELECT {expand_template("coalesce($ < 0, false)::INTEGER", _RESULTS, " + ")} AS negatives, distress
    FROM clean_firms)
SELECT negatives, count(distress) AS firms, count(*) FILTER (distress) AS distressed,
    avg(distress::INTEGER) AS distress_rate
FROM (VALUES (0), (1), (2), (3)) AS every_count(negatives) LEFT JOIN losses USING (negatives)
GROUP BY negatives"""

ALERT_ERROR = finite_or_null(
    f"abs(alert_numeric - {safe_divide('operating_cash_flow', 'financial_expenses')})"
)

ALERT_FORMULA_AUDIT = f"""
WITH {CLEAN_FIRMS}
SELECT count(*) AS firms, count(alert_numeric) AS numeric_rows,
    count(*) - count(alert_numeric) AS excellent_rows,
    count(*) FILTER (alert_index = 'EXCELLENT') AS literal_excellent_rows,
    count(*) FILTER (gap <= 1e-9) AS matches, max(gap) AS max_abs_diff,
    avg(distress::INTEGER) FILTER (alert_numeric IS NULL) AS excellent_distress_rate
FROM (SELECT *, {ALERT_ERROR} AS gap FROM clean_firms)"""

TAX_SHIELD_CAP = """CASE WHEN max_deductible IS NOT NULL AND financial_expenses IS NOT NULL
    THEN least(greatest(0, max_deductible), greatest(0, financial_expenses)) END"""

TAX_FORMULA_AUDIT = f"""
WITH {CLEAN_FIRMS},
gaps AS (
    SELECT 'max_deductible' AS rule, abs(max_deductible - 0.3::DOUBLE * operating_income) AS gap
    FROM clean_firms
    UNION ALL SELECT 'tax_shield', abs(tax_shield - {TAX_SHIELD_CAP}) FROM clean_firms)
SELECT rule, count(gap) AS checked, count(*) - count(gap) AS skipped,
    count(*) FILTER (gap <= 1e-6) AS matches, count(*) FILTER (gap > 1e-6) AS mismatches,
    max(gap) AS max_abs_diff
FROM gaps GROUP BY rule"""

_SCORE_TEMPLATE = "SELECT '$' AS series, $::DOUBLE AS score, distress FROM variables"

SINGLE_FEATURE_AUC = f"""
WITH {CLEAN_FIRMS},
variables AS (
    SELECT *, {safe_divide("net_income", "employees")} AS net_income_per_employee FROM clean_firms),
scored AS ({union_template(_SCORE_TEMPLATE, (*NUMERIC_COLUMNS, "net_income_per_employee", "alert_numeric"))}),
{RANKING_METRICS_CTES}
SELECT series AS feature, firms, positives, roc_auc AS auc, greatest(roc_auc, 1 - roc_auc) AS strength
FROM ranking_figures"""

_SIGNED_LOG_TEMPLATE = (
    f"SELECT company_id, '$' AS feature, {signed_log('$')} AS x FROM complete_rows"
)

FEATURE_COVARIANCE = f"""
WITH {CLEAN_FIRMS},
complete_rows AS (SELECT * FROM clean_firms WHERE {expand_template("$ IS NOT NULL", NUMERIC_COLUMNS, " AND ")}),
logs AS ({union_template(_SIGNED_LOG_TEMPLATE, NUMERIC_COLUMNS)})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS firms,
    covar_samp(a.x, b.x) AS covariance, {finite_or_null("corr(a.x, b.x)")} AS correlation
FROM logs a JOIN logs b ON a.company_id = b.company_id AND a.feature <= b.feature
GROUP BY a.feature, b.feature"""
