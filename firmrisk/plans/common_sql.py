"""DuckDB SQL fragments shared by the reference queries, mostly common table expressions (CTEs)."""

from collections.abc import Iterable

from firmrisk.schema import AMOUNT_COLUMNS, MODELS

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
INTEGER_PATTERN = "' *[+-]?[0-9]{1,18} *'"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def union_template(template: str, names: Iterable[str]) -> str:
    """Expand a ``SELECT`` template for each name and combine the results with ``UNION ALL``."""
    return expand_template(template, names, " UNION ALL ")


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null on a zero denominator or a non-finite result."""
    return finite_or_null(f"{numerator} / nullif({denominator}, 0)")


def signed_log(value: str) -> str:
    """Return SQL for the signed log1p transform."""
    return f"sign({value}) * ln(1 + abs({value}))"


def decimal_value(text: str) -> str:
    """Return SQL that parses text as a finite decimal number, yielding null if it is invalid."""
    value = finite_or_null(f"TRY_CAST(trim({text}, ' ') AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) THEN {value} END"


def name_key(name: str) -> str:
    """Return SQL that normalizes a Latin-script place name into a join key."""
    return f"trim(regexp_replace(strip_accents(lower({name})), '[^a-z0-9]+', ' ', 'g'))"


def clean_table_cte(table: str) -> str:
    """Build the ``clean_<table>`` CTE, which nulls non-finite amounts and adds ``alert_numeric``."""
    return f"""clean_{table} AS (
    SELECT * REPLACE ({expand_template(finite_or_null("$") + " AS $", AMOUNT_COLUMNS)}),
        {decimal_value("alert_index")} AS alert_numeric
    FROM {table})"""


CLEAN_FIRMS = clean_table_cte("firms")

PROVINCES = """provinces AS (
    SELECT province, region, macroarea FROM municipalities WHERE province IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY line_no) = 1)"""


def region_join_cte(table: str) -> str:
    """Build the ``placed`` CTE, which adds ``join_name``, ``region`` and ``macroarea`` to the table."""
    return f"""{PROVINCES},
placed AS (
    SELECT t.*, coalesce(x.join_name, t.province) AS join_name,
        CASE WHEN x.region IS NULL THEN p.region ELSE x.region END AS region,
        CASE WHEN x.region IS NULL THEN p.macroarea ELSE x.macroarea END AS macroarea
    FROM {table} t
    LEFT JOIN province_fixes x ON x.province = t.province
    LEFT JOIN provinces p ON p.province = coalesce(x.join_name, t.province))"""


def ranked_cte(table: str) -> str:
    """Build the ``ranked`` CTE, which adds mid-ranks, the row count ``n`` and ``rank_ensemble``."""
    mid_rank = (
        "rank() OVER (ORDER BY $) + (count(*) OVER (PARTITION BY $) - 1) / 2 AS $_rank"
    )
    return f"""ranked AS (
    SELECT *, ({expand_template("$_rank", MODELS, " + ")}) / (5 * n) AS rank_ensemble
    FROM (SELECT *, count(*) OVER () AS n, {expand_template(mid_rank, MODELS)} FROM {table}))"""


ALIGNED_SCORES = f"""latest_scores AS (
    SELECT * FROM score_events WHERE score IS NOT NULL AND model IN ({expand_template("'$'", MODELS)})
    QUALIFY row_number() OVER (
        PARTITION BY company_id, model ORDER BY scored_at DESC, score DESC) = 1),
aligned AS (
    SELECT company_id, {expand_template("max(score) FILTER (model = '$') AS $", MODELS)},
        count(score)::INTEGER AS models, count(score) = 5 AS complete
    FROM (SELECT DISTINCT company_id FROM score_events) LEFT JOIN latest_scores USING (company_id)
    GROUP BY company_id)"""

LATEST_FILINGS = f"""{clean_table_cte("firm_updates")},
latest_filings AS (
    SELECT * FROM clean_firm_updates
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY filed_at DESC, update_id DESC) = 1)"""

# Ranking metrics for each series. Requires a ``scored(series, score, distress)`` CTE.
RANKING_METRICS_CTES = """ties AS (
    SELECT series, score, count(*) FILTER (distress) AS pos, count(*) FILTER (NOT distress) AS neg
    FROM scored WHERE score IS NOT NULL GROUP BY series, score),
curve AS (
    SELECT *, sum(pos) OVER downwards AS tp, sum(neg) OVER downwards AS fp,
        sum(neg) OVER (PARTITION BY series) AS negatives
    FROM ties WINDOW downwards AS (PARTITION BY series ORDER BY score DESC)),
ranking_figures AS (
    SELECT series, sum(pos + neg)::BIGINT AS firms, sum(pos)::BIGINT AS positives,
        sum(pos * (negatives - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
        CASE WHEN sum(neg) > 0 THEN sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) END
            AS average_precision
    FROM curve GROUP BY series)"""
