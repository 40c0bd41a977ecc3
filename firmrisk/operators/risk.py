"""Distress rates of groups of firms."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.accounts import ratio
from firmrisk.functions.numeric import indicator
from firmrisk.operators.frames import collect_bounded, create_local_df, with_position
from firmrisk.operators.quantiles import exact_quantiles
from firmrisk.schema import LABEL_COLUMN

# Minimum group sizes; rates for smaller groups are too noisy to report.
MIN_SECTOR_FIRMS = 30
MIN_PROVINCE_FIRMS = 40

RESULT_COLUMNS = ("net_income", "operating_income", "operating_cash_flow")


def distress_counts(firms: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``firms`` and ``distressed`` counts per group; null keys form their own group."""
    return firms.groupBy(*keys).agg(
        F.count("*").alias("firms"), F.count_if(LABEL_COLUMN).alias("distressed")
    )


def with_distress_rate(counts: DataFrame) -> DataFrame:
    """Add ``distress_rate`` to the output of :func:`distress_counts`; null for an empty group."""
    return counts.withColumn("distress_rate", F.try_divide("distressed", "firms"))


def group_risk(firms: DataFrame, group_col: str, min_firms: int) -> DataFrame:
    """Rank groups with at least ``min_firms`` firms by descending distress rate."""
    rates = with_distress_rate(distress_counts(firms, group_col)).filter(
        F.col("firms") >= min_firms
    )
    ranked = with_position(
        rates, F.desc("distress_rate"), F.desc("firms"), F.asc_nulls_last(group_col)
    )
    return ranked.select("position", *rates.columns)


def sector_risk(firms: DataFrame) -> DataFrame:
    """Rank sectors with at least 30 firms by distress rate."""
    return group_risk(firms, "sector", MIN_SECTOR_FIRMS)


def province_risk(firms: DataFrame) -> DataFrame:
    """Rank provinces with at least 40 firms by distress rate, using raw province names."""
    return group_risk(firms, "province", MIN_PROVINCE_FIRMS)


def flag_risk(firms: DataFrame) -> DataFrame:
    """Compute the distress rate with and without each of seven warning flags; null counts as false."""
    firms = firms.withColumn("revenue_per_employee", ratio("revenue_per_employee"))
    stats = exact_quantiles(firms, ["sales_revenue", "revenue_per_employee"], [0.5])

    def is_below_median(name: str) -> Column:
        return F.col(name) < F.lit(stats[name].quantile(0.5))

    return _risk_by_flag(
        firms,
        {
            "net_income_negative": F.col("net_income") < 0,
            "operating_income_negative": F.col("operating_income") < 0,
            "ocf_negative": F.col("operating_cash_flow") < 0,
            "current_taxes_zero_or_negative": F.col("current_taxes") <= 0,
            "tax_shield_zero": F.col("tax_shield") == 0,
            "sales_below_median": is_below_median("sales_revenue"),
            "revenue_per_employee_below_median": is_below_median(
                "revenue_per_employee"
            ),
        },
    )


def loss_combination_risk(firms: DataFrame) -> DataFrame:
    """Compute the distress rate by number of negative :data:`RESULT_COLUMNS`, including empty groups."""
    negative_count = sum(indicator(F.col(name) < 0) for name in RESULT_COLUMNS)
    groups = range(len(RESULT_COLUMNS) + 1)
    counts = collect_bounded(
        distress_counts(firms, negative_count), len(groups), "groups"
    )
    counts_by_group = {row[0]: row[1:] for row in counts}
    rows = [(group, *counts_by_group.get(group, (0, 0))) for group in groups]
    schema = "negatives int, firms bigint, distressed bigint"
    return with_distress_rate(create_local_df(firms.sparkSession, rows, schema))


def _risk_by_flag(firms: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Aggregate by flag combination, then roll up per flag, to avoid one row per firm and flag."""
    flag_cols = [
        F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()
    ]
    firm_counts = Counter()
    distressed_counts = Counter()
    for row in collect_bounded(
        distress_counts(firms, *flag_cols), 2 ** len(flags), "combinations"
    ):
        for name in flags:
            firm_counts[name, row[name]] += row["firms"]
            distressed_counts[name, row[name]] += row["distressed"]
    groups = [(name, value) for name in flags for value in (False, True)]
    rates = {
        group: distressed_counts[group] / count for group, count in firm_counts.items()
    }
    return create_local_df(
        firms.sparkSession,
        [(*group, firm_counts[group], rates.get(group)) for group in groups],
        "flag string, flag_value boolean, firms bigint, distress_rate double",
    )
