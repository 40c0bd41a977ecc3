"""DuckDB SQL equivalents of the queries in :mod:`firmrisk.plans.geography`."""

from firmrisk.plans.common_sql import name_key, region_join_cte

FIRMS_WITH_REGIONS = f"""
WITH {region_join_cte("firms")}
SELECT company_id, province, join_name, region, macroarea, region IS NOT NULL AS matched FROM placed"""

UNMATCHED_PROVINCES = f"""
WITH {region_join_cte("firms")}
SELECT province, count(*) AS firms, count(*) / (SELECT count(*) FROM firms) AS share
FROM placed WHERE region IS NULL GROUP BY province"""

REGION_SUMMARY = f"""
WITH {region_join_cte("firms")}
SELECT region, macroarea, count(*) AS firms, avg(distress::INTEGER) AS distress_rate,
    count(*) / (SELECT count(*) FROM firms) AS share,
    row_number() OVER (ORDER BY count(*) DESC, region, macroarea)::INTEGER AS position
FROM placed WHERE region IS NOT NULL AND macroarea IS NOT NULL GROUP BY region, macroarea"""

PROVINCE_SPELLINGS = f"""
WITH spellings AS (
    SELECT province, {name_key("province")} AS name_key, count(*) AS firms
    FROM firms WHERE province IS NOT NULL GROUP BY province)
SELECT *, sum(firms) OVER (PARTITION BY name_key)::BIGINT AS key_firms,
    name_key IN (
        SELECT {name_key("name")} FROM map_shapes WHERE layer = 'province' AND name IS NOT NULL
    ) AS on_map
FROM spellings"""
