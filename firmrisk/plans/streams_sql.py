"""DuckDB SQL batch queries that reproduce the final results of :mod:`firmrisk.plans.streams`."""

from firmrisk.plans.common_sql import (
    LATEST_FILINGS,
    clean_table_cte,
    expand_template,
    region_join_cte,
)
from firmrisk.plans.ingest_sql import PARSED_LINES
from firmrisk.plans.profiling_sql import ALERT_ERROR
from firmrisk.plans.segments_sql import segmented_cte
from firmrisk.schema import FIRM_COLUMNS

LINES_PER_FILE = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS lines, count(*) FILTER (fault IS NULL) AS valid,
    count(*) FILTER (fault IS NULL AND distress) AS distressed,
    {expand_template("count(*) FILTER (fault = '$') AS $_faults", ("shape", "id", "number", "label"))}
FROM parsed GROUP BY file_name"""

LATEST_ACCOUNTS = f"""
WITH {LATEST_FILINGS}
SELECT company_id, update_id, {expand_template("$", FIRM_COLUMNS[1:])} FROM latest_filings"""

CURRENT_PROVINCE_RISK = f"""
WITH {LATEST_FILINGS}
SELECT province, count(*) AS firms, count(*) FILTER (distress) AS distressed,
    avg(distress::INTEGER) AS distress_rate, count(*) >= 40 AS reportable
FROM latest_filings GROUP BY province"""

DAILY_ALERT_AUDIT = f"""
WITH {clean_table_cte("firm_updates")}
SELECT filed_at::DATE AS filed_day, count(*) AS updates,
    count(*) FILTER (received_at > filed_at + INTERVAL 24 HOUR) AS late,
    count(alert_numeric) AS numeric_rows, count(*) - count(alert_numeric) AS excellent_rows,
    count(*) FILTER ({ALERT_ERROR} <= 1e-9) AS matches
FROM (SELECT DISTINCT * FROM clean_firm_updates) GROUP BY filed_day"""

REGION_SEGMENT_MIX = f"""
WITH {segmented_cte("new_firms")}, {region_join_cte("segmented")}
SELECT region, segment, count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
FROM placed GROUP BY region, segment"""
