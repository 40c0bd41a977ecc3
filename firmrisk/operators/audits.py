"""Validate the derived columns of financial statements against their expected formulas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions import accounts
from firmrisk.schema import ID_COLUMN, LABEL_COLUMN, ROW_NO_COLUMN

TAX_TOLERANCE = 1e-6


def with_alert_check(statements_df: DataFrame) -> DataFrame:
    """Add ``alert_number`` and ``alert_error``, its deviation from the cash flow to expenses ratio."""
    return statements_df.withColumn(
        "alert_number", accounts.parse_alert_index()
    ).withColumn("alert_error", accounts.alert_error(F.col("alert_number")))


def alert_counts() -> list[Column]:
    """Return count aggregates for :func:`with_alert_check` output. Non-numeric alerts count as excellent."""
    return [
        F.count("alert_number").alias("numeric_rows"),
        F.count_if(F.isnull("alert_number")).alias("excellent_rows"),
        F.count_if(F.col("alert_error") <= accounts.ALERT_TOLERANCE).alias("matches"),
    ]


def audit_alert_formula(firms_df: DataFrame) -> DataFrame:
    """Return a one-row summary of alert formula matches and the distress rate of firms rated excellent."""
    numeric_rows, excellent_rows, matches = alert_counts()
    return with_alert_check(firms_df).agg(
        F.count("*").alias("firms"),
        numeric_rows,
        excellent_rows,
        F.count_if(F.col("alert_index") == accounts.EXCELLENT).alias(
            "literal_excellent_rows"
        ),
        matches,
        F.max("alert_error").alias("max_abs_diff"),
        F.avg(F.when(F.isnull("alert_number"), F.col(LABEL_COLUMN).cast("int"))).alias(
            "excellent_distress_rate"
        ),
    )


def audit_tax_formulas(firms_df: DataFrame) -> DataFrame:
    """Count the checked, skipped, matching and mismatching firms for each of the two tax columns."""
    expected = {
        "max_deductible": accounts.DEDUCTIBLE_SHARE * F.col("operating_income"),
        "tax_shield": accounts.tax_shield_cap(),
    }
    errors_df = firms_df.select(
        *(F.abs(F.col(c) - value).alias(c) for c, value in expected.items())
    )
    rule_summaries = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(rule).alias("checked"),
            F.count_if(F.isnull(rule)).alias("skipped"),
            F.count_if(F.col(rule) <= TAX_TOLERANCE).alias("matches"),
            F.count_if(F.col(rule) > TAX_TOLERANCE).alias("mismatches"),
            F.max(rule).alias("max_abs_diff"),
        )
        for rule in expected
    ]
    return errors_df.agg(F.array(*rule_summaries).alias("rules")).select(
        F.inline("rules")
    )


def rebuild_alert_index(batch_df: DataFrame) -> DataFrame:
    """Return each row's delivered and recomputed alert index, with a status of ok, wrong or unknown."""

    def to_status(is_correct: Column) -> Column:
        return F.when(is_correct, "ok").otherwise("wrong")

    status = (
        F.when(
            F.col("excellent"), to_status(F.col("alert_index") == accounts.EXCELLENT)
        )
        .when(F.isnull("rebuilt"), "unknown")
        .otherwise(to_status(F.col("alert_error") <= accounts.ALERT_TOLERANCE))
    )
    rebuilt_df = with_alert_check(batch_df).withColumns(
        {
            "delivered": F.col("alert_number"),
            "rebuilt": accounts.ratio("interest_cover"),
            "excellent": F.col("financial_expenses").eqNullSafe(0),
        }
    )
    return rebuilt_df.select(
        ROW_NO_COLUMN,
        ID_COLUMN,
        "delivered",
        "rebuilt",
        "excellent",
        status.alias("status"),
    )
