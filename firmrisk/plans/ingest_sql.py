"""DuckDB SQL equivalents of the queries in :mod:`firmrisk.plans.ingest`."""

from firmrisk.plans.common_sql import (
    ALIGNED_SCORES,
    CLEAN_FIRMS,
    INTEGER_PATTERN,
    LATEST_FILINGS,
    clean_table_cte,
    decimal_value,
    safe_divide,
    expand_template,
)
from firmrisk.schema import AMOUNT_COLUMNS, FIRM_COLUMNS, NUMERIC_COLUMNS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_UNQUOTE_TEMPLATE = (
    """CASE WHEN starts_with($, '"') THEN replace($[2:-2], '""', '"') ELSE $ END"""
)
_PARSE_INTEGER_TEMPLATE = f"CASE WHEN regexp_full_match($_text, {INTEGER_PATTERN}) THEN TRY_CAST($_text AS BIGINT) END"

PARSED_LINES = f"""split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{14}}')
        THEN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1) END AS fields
    FROM firm_lines),
raw_fields AS (
    SELECT *, {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(FIRM_COLUMNS, 1))}
    FROM split_lines),
texts AS (
    SELECT line_id, file_name, line, fields, {expand_template(f"nullif({_UNQUOTE_TEMPLATE}, '') AS $_text", FIRM_COLUMNS)}
    FROM raw_fields),
typed AS (
    SELECT *, {expand_template("$_text AS $", ("province", "sector", "alert_index"))},
        {expand_template(_PARSE_INTEGER_TEMPLATE + " AS $", ("company_id", "employees", "ateco"))},
        {expand_template(decimal_value("$_text") + " AS $", AMOUNT_COLUMNS)},
        CASE WHEN regexp_full_match(distress_text, ' *([Tt][Rr][Uu][Ee]|1) *') THEN true
            WHEN regexp_full_match(distress_text, ' *([Ff][Aa][Ll][Ss][Ee]|0) *') THEN false
        END AS distress
    FROM texts),
parsed AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'shape' WHEN company_id IS NULL THEN 'id'
        WHEN {expand_template("$_text IS NOT NULL AND $ IS NULL", (*NUMERIC_COLUMNS, "ateco"), " OR ")} THEN 'number'
        WHEN distress IS NULL THEN 'label' END AS fault
    FROM typed)"""

VALID_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, {expand_template("$", FIRM_COLUMNS)} FROM parsed WHERE fault IS NULL"""

REJECTED_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, file_name, fault, line FROM parsed WHERE fault IS NOT NULL"""

LABEL_SPELLINGS = f"""
WITH {PARSED_LINES}
SELECT distress_text AS spelling, distress::INTEGER AS label, count(*) AS lines,
    count(*) / sum(count(*)) OVER () AS share
FROM parsed WHERE fields IS NOT NULL GROUP BY distress_text, distress"""

MERGED_FIRMS = f"""
WITH {CLEAN_FIRMS}, {LATEST_FILINGS}
SELECT {expand_template("$", FIRM_COLUMNS)}, NULL::BIGINT AS update_id, 'kept' AS action
FROM clean_firms ANTI JOIN latest_filings USING (company_id)
UNION ALL
SELECT {expand_template("$", FIRM_COLUMNS)}, update_id,
    CASE WHEN company_id IN (SELECT company_id FROM firms) THEN 'updated' ELSE 'inserted' END
FROM latest_filings"""

ALIGNED_MODEL_SCORES = f"WITH {ALIGNED_SCORES} SELECT * FROM aligned"

REBUILT_ALERT_INDEX = f"""
WITH {clean_table_cte("new_firms")},
compared AS (
    SELECT *, {safe_divide("operating_cash_flow", "financial_expenses")} AS rebuilt,
        coalesce(financial_expenses = 0, false) AS excellent
    FROM clean_new_firms)
SELECT row_no, company_id, alert_numeric AS delivered, rebuilt, excellent,
    CASE WHEN excellent AND alert_index = 'EXCELLENT' THEN 'ok' WHEN excellent THEN 'wrong'
        WHEN rebuilt IS NULL THEN 'unknown'
        WHEN abs(alert_numeric - rebuilt) <= 1e-9 THEN 'ok' ELSE 'wrong' END AS status
FROM compared"""

FILLED_SECTORS = """
WITH usual AS (
    SELECT ateco, sector FROM firms WHERE sector IS NOT NULL GROUP BY ateco, sector
    QUALIFY row_number() OVER (PARTITION BY ateco ORDER BY count(*) DESC, sector) = 1)
SELECT f.company_id, f.ateco, coalesce(f.sector, u.sector, 'MISSING') AS sector,
    CASE WHEN f.sector IS NOT NULL THEN 'given' WHEN u.sector IS NOT NULL THEN 'ateco'
        ELSE 'default' END AS source
FROM firms f LEFT JOIN usual u ON u.ateco = f.ateco"""
