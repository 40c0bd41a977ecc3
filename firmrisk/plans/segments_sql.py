"""DuckDB SQL equivalents of the queries in :mod:`firmrisk.plans.segments`."""

from firmrisk.operators.segment_reports import PROFILE_COLUMNS
from firmrisk.operators.segments import COORDINATES
from firmrisk.plans.common_sql import (
    clean_table_cte,
    safe_divide,
    expand_template,
    region_join_cte,
)
from firmrisk.plans.features_sql import MARGINS

_POINT_COLUMNS = ", ".join(
    f"least(greatest({amount_column} / sales_revenue, -1), 1) AS own_{name}"
    for name, amount_column in COORDINATES.items()
)
_SQUARED_DISTANCE = expand_template("(own_$ - c.$) * (own_$ - c.$)", COORDINATES, " + ")
_MEANS = expand_template("avg(own_$) AS $", COORDINATES)


def _points_cte(table: str) -> str:
    return f"""{clean_table_cte(table)},
points AS (
    SELECT *, {_POINT_COLUMNS} FROM clean_{table}
    WHERE sales_revenue <> 0 AND {expand_template("$ IS NOT NULL", COORDINATES.values(), " AND ")})"""


def _assign_segments_sql(centres_table: str) -> str:
    return f"""SELECT points.*, nearest.segment, sqrt(nearest.square) AS distance,
        left(nearest.segment, 1) IN ('C', 'D', 'E') AS high_risk
    FROM points, LATERAL (
        SELECT segment, {_SQUARED_DISTANCE} AS square FROM {centres_table} c ORDER BY square, segment LIMIT 1
    ) nearest"""


def segmented_cte(table: str) -> str:
    """Build the ``segmented`` CTE, which assigns each eligible row of ``table`` to a saved segment."""
    return f"{_points_cte(table)}, segmented AS ({_assign_segments_sql('segment_centres')})"


SEGMENTED = segmented_cte("firms")

SAVED_SEGMENTS = f"""
WITH {SEGMENTED}
SELECT company_id, segment, distance, high_risk FROM firms LEFT JOIN segmented USING (company_id)"""

_PROFILE_RATIOS = (
    "net_margin",
    "operating_margin",
    "ocf_margin",
    "financial_expense_sales_ratio",
    "revenue_per_employee",
    "alert_numeric",
)

SEGMENT_PROFILE = f"""
WITH {SEGMENTED}
SELECT segment, count(*) AS firms, avg(distress::INTEGER) AS distress_rate,
    {expand_template("median($) AS $_median", PROFILE_COLUMNS)}, {expand_template("median($) AS $", _PROFILE_RATIOS)}
FROM (
    SELECT *, {MARGINS}, {safe_divide("sales_revenue", "employees")} AS revenue_per_employee
    FROM segmented)
GROUP BY segment"""

_LIFTS = f"""{SEGMENTED},
cells AS (
    SELECT segment, sector, count(*) AS firms, sum(count(*)) OVER () AS everyone,
        sum(count(*)) OVER (PARTITION BY segment) AS in_segment,
        sum(count(*)) OVER (PARTITION BY sector) AS in_sector
    FROM segmented WHERE sector IS NOT NULL GROUP BY segment, sector),
lifts AS (
    SELECT *, firms / in_segment AS segment_share, in_sector / everyone AS overall_share,
        (firms * everyone) / (in_segment * in_sector) AS lift,
        floor((10 * firms * everyone) / (in_segment * in_sector) + 0.5) / 10 AS rounded_lift,
        row_number() OVER (PARTITION BY segment ORDER BY firms / in_sector DESC, sector)::INTEGER
            AS position
    FROM cells WHERE in_sector >= 30)"""

SECTOR_LIFT = f"""
WITH {_LIFTS}
SELECT segment, position, sector, firms, segment_share, overall_share, lift
FROM lifts WHERE position <= 10"""

SECTOR_DIGEST = f"""
WITH {_LIFTS}
SELECT segment, string_agg(sector, '; ' ORDER BY position) AS top_sectors,
    string_agg(printf('%.1fx', rounded_lift), '; ' ORDER BY position) AS top_lifts,
    arg_min(sector, position) AS top_sector, arg_min(lift, position) AS top_lift,
    arg_min(segment_share, position) AS top_segment_share
FROM lifts WHERE position <= 5 GROUP BY segment"""

REGION_HIGH_RISK_SHARE = f"""
WITH {SEGMENTED}, {region_join_cte("segmented")}
SELECT *, 100 * high_risk_share AS high_risk_share_pct, 100 * distress_rate AS distress_rate_pct,
    row_number() OVER (ORDER BY high_risk_share DESC, region)::INTEGER AS position
FROM (
    SELECT region, count(*) AS firms, count(*) FILTER (high_risk) / count(*) AS high_risk_share,
        avg(distress::INTEGER) AS distress_rate
    FROM placed WHERE region IS NOT NULL GROUP BY region)"""

SEGMENT_AREA_MIX = f"""
WITH {SEGMENTED}, {region_join_cte("segmented")},
located AS (SELECT * FROM placed WHERE macroarea IS NOT NULL),
combinations AS (
    SELECT segment, unnest((SELECT list(DISTINCT macroarea) FROM located)) AS macroarea
    FROM (SELECT DISTINCT segment FROM located))
SELECT segment, macroarea, count(company_id) AS firms,
    count(company_id) / sum(count(company_id)) OVER (PARTITION BY segment) AS share
FROM combinations LEFT JOIN located USING (segment, macroarea) GROUP BY segment, macroarea"""

QUALITY_INDICES = f"""
WITH {SEGMENTED},
means AS (SELECT segment, count(*) AS size, {_MEANS} FROM segmented GROUP BY segment),
clusters AS (
    SELECT c.*, sum({_SQUARED_DISTANCE}) AS squares, avg(sqrt({_SQUARED_DISTANCE})) AS radius
    FROM segmented JOIN means c USING (segment) GROUP BY ALL),
likeness AS (
    SELECT a.segment,
        max((a.radius + b.radius) / sqrt({expand_template("pow(a.$ - b.$, 2)", COORDINATES, " + ")})) AS worst
    FROM clusters a JOIN clusters b ON a.segment <> b.segment GROUP BY a.segment),
totals AS (
    SELECT sum(size)::BIGINT AS firms, count(*)::INTEGER AS segments, min(size) AS size_min,
        max(size) AS size_max, sum(squares) AS within_ss,
        sum(size * ({expand_template("pow($ - (SELECT avg(own_$) FROM points), 2)", COORDINATES, " + ")}))
            AS between_ss
    FROM clusters)
SELECT *,
    (between_ss / nullif(segments - 1, 0)) / nullif(within_ss / nullif(firms - segments, 0), 0)
        AS calinski_harabasz,
    (SELECT avg(worst) FROM likeness) AS davies_bouldin
FROM totals"""


def _kmeans_step(step: int) -> str:
    return f"""assigned_{step} AS MATERIALIZED ({_assign_segments_sql(f"centres_{step - 1}")}),
centres_{step} AS MATERIALIZED (
    SELECT segment, {expand_template("coalesce(avg(own_$), any_value(c.$)) AS $", COORDINATES)}
    FROM centres_{step - 1} c LEFT JOIN assigned_{step} USING (segment) GROUP BY segment)"""


REFINED_CENTRES = f"""
WITH {_points_cte("firms")}, centres_0 AS (SELECT * FROM segment_centres),
{", ".join(map(_kmeans_step, range(1, 11)))}
SELECT segment, count(company_id) AS firms, {expand_template("c.$", COORDINATES)},
    coalesce(sum({_SQUARED_DISTANCE}), 0) AS within_ss
FROM centres_10 c LEFT JOIN assigned_10 USING (segment) GROUP BY ALL"""
