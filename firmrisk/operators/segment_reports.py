"""Segmentation reports: segment profiles and over-represented sectors.

Every function takes firms with a non-null ``segment`` column, from a saved or a fitted segmentation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmrisk.functions.accounts import parse_alert_index, ratio
from firmrisk.functions.numeric import conditional_share
from firmrisk.operators.features import MARGINS
from firmrisk.operators.frames import collect_bounded, create_local_df
from firmrisk.operators.quantiles import group_medians
from firmrisk.operators.risk import MIN_SECTOR_FIRMS
from firmrisk.operators.segments import MAX_SEGMENTS
from firmrisk.operators.sketches import sketch_quantiles
from firmrisk.schema import LABEL_COLUMN
from firmrisk.session import materialize

PROFILE_COLUMNS = (
    "sales_revenue",
    "employees",
    "net_income",
    "operating_income",
    "operating_cash_flow",
    "financial_expenses",
    "current_taxes",
)


def segment_profile(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, distress rate and exact medians of seven columns and six ratios."""
    measures = {
        **{f"{name}_median": F.col(name) for name in PROFILE_COLUMNS},
        **{name: ratio(name) for name in (*MARGINS, "revenue_per_employee")},
        "alert_numeric": parse_alert_index(),
    }
    medians = group_medians(
        segmented_df.withColumns(measures), "segment", list(measures)
    )
    segment_stats = segmented_df.groupBy("segment").agg(
        F.count("*").alias("firms"),
        conditional_share(LABEL_COLUMN).alias("distress_rate"),
    )
    return segment_stats.join(medians, "segment", "left")


def approx_segment_profile(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, distress rate and approximate medians of seven columns in one scan."""
    columns = [LABEL_COLUMN, *PROFILE_COLUMNS]

    def pivot_stat(name: str, stat: Column) -> Column:
        return F.max(F.when(F.col("series") == columns.index(name), stat))

    return (
        sketch_quantiles(segmented_df, columns, [0.5], by=["segment"])
        .groupBy("segment")
        .agg(
            pivot_stat(LABEL_COLUMN, F.col("n")).alias("firms"),
            pivot_stat(LABEL_COLUMN, F.try_divide("total", "n")).alias("distress_rate"),
            *(
                pivot_stat(name, F.get("quantiles", 0)).alias(f"{name}_median")
                for name in PROFILE_COLUMNS
            ),
        )
    )


def sector_lift(
    segmented_df: DataFrame, top_n: int = 10, min_firms: int = MIN_SECTOR_FIRMS
) -> DataFrame:
    """Return each segment's top sectors by lift: share within the segment divided by overall share."""
    return _ranked_sectors(segmented_df, top_n, min_firms).select(
        "segment",
        "position",
        "sector",
        "firms",
        "segment_share",
        "overall_share",
        "lift",
    )


def sector_digest(
    segmented_df: DataFrame, top_n: int = 5, min_firms: int = MIN_SECTOR_FIRMS
) -> DataFrame:
    """Return one summary row per segment with its top sectors and their lifts, formatted as ``2.0x``."""
    # Round half up with integer arithmetic so that a lift of exactly 1.25 always formats as 1.3x.
    tenths = F.expr(
        "(20 * lift_numerator + lift_denominator) DIV (2 * lift_denominator)"
    )
    lift_text = F.format_string("%d.%dx", F.floor(tenths / 10), tenths % 10)
    entry = F.struct(
        "position", "sector", "lift", "segment_share", lift_text.alias("lift_text")
    )
    top_entry = F.get("entries", 0)
    return (
        _ranked_sectors(segmented_df, top_n, min_firms)
        .groupBy("segment")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "segment",
            F.array_join("entries.sector", "; ").alias("top_sectors"),
            F.array_join("entries.lift_text", "; ").alias("top_lifts"),
            top_entry["sector"].alias("top_sector"),
            top_entry["lift"].alias("top_lift"),
            top_entry["segment_share"].alias("top_segment_share"),
        )
    )


def _ranked_sectors(segmented_df: DataFrame, top_n: int, min_firms: int) -> DataFrame:
    counts_df = materialize(
        segmented_df.dropna(subset="sector")
        .groupBy("segment", "sector")
        .agg(F.count("*").alias("firms"))
    )
    segment_sizes = collect_bounded(
        counts_df.groupBy("segment").sum("firms"), MAX_SEGMENTS, "segments"
    )
    total_firms = F.lit(sum(size for _, size in segment_sizes))
    segment_sizes = create_local_df(
        segmented_df.sparkSession, segment_sizes, "segment string, segment_firms bigint"
    )
    firms, sector_firms, segment_firms = map(
        F.col, ("firms", "sector_firms", "segment_firms")
    )

    def multiply_as_decimal(left: Column, right: Column) -> Column:
        return left.cast("decimal(16)") * right.cast("decimal(16)")

    # Within a segment, lift is proportional to this ratio; a single division keeps equal fractions tied.
    # Spark also applies the window limit before the shuffle, so a segment's task receives only top rows.
    lift_window = Window.partitionBy("segment").orderBy(
        F.desc(firms / sector_firms), "sector"
    )
    return (
        counts_df.withColumn(
            "sector_firms", F.sum("firms").over(Window.partitionBy("sector"))
        )
        .filter(sector_firms >= min_firms)
        .withColumn("position", F.row_number().over(lift_window))
        .filter(F.col("position") <= top_n)
        .join(F.broadcast(segment_sizes), "segment")
        .withColumns(
            {
                "segment_share": firms / segment_firms,
                "overall_share": sector_firms / total_firms,
                "lift": (firms / segment_firms) / (sector_firms / total_firms),
                "lift_numerator": multiply_as_decimal(firms, total_firms),
                "lift_denominator": multiply_as_decimal(segment_firms, sector_firms),
            }
        )
    )
