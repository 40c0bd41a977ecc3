"""Generate data quality and risk reports for a table of labelled firms."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.operators import audits, profiling, risk
from firmrisk.operators.frames import create_local_df
from firmrisk.schema import FIRM_COLUMNS
from firmrisk.session import run_concurrently
from firmrisk.sources.storage import Location, publish, write_reports

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "label_distribution": profiling.class_balance,
    "numeric_summary": profiling.numeric_summary,
    "sector_risk": risk.sector_risk,
    "province_risk": risk.province_risk,
    "flag_risk": risk.flag_risk,
}


def write_profile(
    firms_df: DataFrame, output: Location, rejected_count: int = 0
) -> DataFrame:
    """Publish :data:`REPORTS` as CSV, and the dataset summary and alert audit as JSON.

    Returns the single-row summary, including the number of lines rejected upstream (``rejected_count``).
    """
    spark, firms_df = firms_df.sparkSession, firms_df.select(*FIRM_COLUMNS)
    counts_df = profiling.dataset_summary(firms_df)
    other_columns = counts_df.drop("firms").columns
    summary_df = counts_df.select(
        "firms", F.lit(rejected_count).cast("bigint").alias("rejected"), *other_columns
    )
    report_builders = {
        name: partial(build_report, firms_df) for name, build_report in REPORTS.items()
    }

    with publish(output) as version_dir:
        summary_row, column_stats, audit_row, _ = run_concurrently(
            spark,
            [
                summary_df.first,
                lambda: profiling.column_profile(firms_df).collect(),
                audits.audit_alert_formula(firms_df).first,
                lambda: write_reports(report_builders, version_dir),
            ],
        )
        (version_dir / "dataset_summary.json").write_json(
            {
                **summary_row.asDict(),
                "missing": {row.column_name: row.missing for row in column_stats},
                "distinct_values": {
                    row.column_name: row.distinct_values for row in column_stats
                },
            }
        )
        (version_dir / "alert_formula_audit.json").write_json(audit_row.asDict())
    return create_local_df(spark, [summary_row], summary_df.schema)
