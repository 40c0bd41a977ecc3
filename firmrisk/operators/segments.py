"""Label firm segments and apply saved segmentations defined by cluster centres over five margins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.accounts import ratio
from firmrisk.functions.numeric import ColumnOrName, sql_double
from firmrisk.operators.frames import collect_bounded, create_local_df, name_at
from firmrisk.operators.quantiles import group_medians

# The five segments from the healthiest to the weakest; the last three count as high risk.
SEGMENT_LETTERS = ("A", "B", "C", "D", "E")
HIGH_RISK_SEGMENTS = ("C", "D", "E")

# Maps each coordinate of a cluster centre to its numerator column; the denominator is sales revenue.
COORDINATES = {
    "net_margin": "net_income",
    "operating_margin": "operating_income",
    "ocf_margin": "operating_cash_flow",
    "expense_ratio": "financial_expenses",
    "tax_ratio": "current_taxes",
}
POINT_COLUMNS = tuple(f"point_{name}" for name in COORDINATES)

MAX_SEGMENTS = 256
REFINE_STEPS = 10

Centres = Mapping[str, Sequence[float]]


def is_high_risk(segment: ColumnOrName) -> Column:
    """Return whether the segment name starts with C, D or E, or null if the segment is null."""
    return F.substring(segment, 1, 1).isin(*HIGH_RISK_SEGMENTS)


def name_segments(firms: DataFrame, cluster_column: str) -> DataFrame:
    """Label clusters 0-4 as A-E by descending median net margin, adding ``segment`` and ``high_risk``.

    Cluster IDs depend on the random seed, whereas these ranked labels mean the same in every run.
    """
    margins = firms.select(cluster_column, ratio("net_margin").alias("margin"))
    medians_df = group_medians(margins, cluster_column, ["margin"]).fillna(-math.inf)
    medians = dict(collect_bounded(medians_df, len(SEGMENT_LETTERS), "clusters"))
    label_by_cluster = dict(
        zip(sorted(medians, key=lambda c: (-medians[c], c)), SEGMENT_LETTERS)
    )
    names = [
        label_by_cluster.get(cluster_id) for cluster_id in range(len(SEGMENT_LETTERS))
    ]
    segmented_df = firms.withColumn("segment", name_at(names, cluster_column))
    return segmented_df.withColumn("high_risk", is_high_risk("segment"))


def load_centres(centres_df: DataFrame) -> dict[str, tuple[float, ...]]:
    """Collect a saved segmentation's cluster centres, keyed by segment name."""
    rows = collect_bounded(
        centres_df.select("segment", *COORDINATES), MAX_SEGMENTS, "segment centres"
    )
    if not rows:
        raise ValueError("A saved segmentation needs at least one centre")
    return {row[0]: row[1:] for row in rows}


def assign_segments(firms: DataFrame, centres: Centres) -> DataFrame:
    """Add each firm's nearest ``segment``, its ``distance`` from that centre and ``high_risk``.

    All three are null if sales revenue is null or zero, or if any required amount is null.
    """
    return with_nearest_segment(
        _with_point(firms), centres, POINT_COLUMNS, _has_point()
    ).withColumn("high_risk", is_high_risk("segment"))


def segmented_firms(firms: DataFrame, centres: Centres) -> DataFrame:
    """Return firms whose margins are all defined, with their :data:`POINT_COLUMNS` and ``segment``."""
    return with_nearest_segment(
        _with_point(firms.filter(_has_point())), centres, POINT_COLUMNS
    )


def refine_centres(
    firms: DataFrame, centres: Centres, iterations: int = REFINE_STEPS
) -> DataFrame:
    """Refine saved centres with k-means iterations on the current firms, preserving segment names.

    Each iteration runs one aggregation. The centre of an empty cluster is left unchanged.
    """
    points = _with_point(firms.filter(_has_point())).select(*POINT_COLUMNS).persist()
    agg_exprs = [
        F.count("*").alias("firms"),
        F.array(*map(F.avg, POINT_COLUMNS)).alias("mean"),
        (sum(map(F.var_pop, POINT_COLUMNS)) * F.count("*")).alias("within_ss"),
    ]
    cluster_stats = {}
    try:
        for _ in range(iterations):
            stats_df = (
                with_nearest_segment(points, centres, POINT_COLUMNS)
                .groupBy("segment")
                .agg(*agg_exprs)
            )
            cluster_stats = {
                row.segment: row
                for row in collect_bounded(stats_df, len(centres), "segments")
            }
            centres = {
                **centres,
                **{name: row.mean for name, row in cluster_stats.items()},
            }
    finally:
        points.unpersist()
    rows = [
        (
            (name, cluster_stats[name].firms, *centre, cluster_stats[name].within_ss)
            if name in cluster_stats
            else (name, 0, *centre, 0.0)
        )
        for name, centre in sorted(centres.items())
    ]
    coordinate_fields = ", ".join(f"{name} double" for name in COORDINATES)
    schema = f"segment string, firms bigint, {coordinate_fields}, within_ss double"
    return create_local_df(firms.sparkSession, rows, schema)


def with_nearest_segment(
    points: DataFrame,
    centres: Centres,
    coordinates: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Add the nearest ``segment`` and its ``distance``, breaking ties by ascending segment name."""
    names = sorted(centres)
    sq_distances = F.array(
        *(_squared_distance(coordinates, centres[name]) for name in names)
    )
    nearest_index = (
        F.array_position("_squares", F.array_min("_squares")).cast("int") - 1
    )
    return (
        points.withColumn(
            "_squares",
            sq_distances if condition is None else F.when(condition, sq_distances),
        )
        .withColumns(
            {
                "segment": name_at(names, nearest_index),
                "distance": F.sqrt(F.array_min("_squares")),
            }
        )
        .drop("_squares")
    )


def _has_point() -> Column:
    return reduce(
        and_, map(F.isnotnull, COORDINATES.values()), F.col("sales_revenue") != 0
    )


def _with_point(firms: DataFrame) -> DataFrame:
    """Add the margins, clipped to [-1, 1]. They are valid only where :func:`_has_point` is true."""
    margins = (F.try_divide(amount, "sales_revenue") for amount in COORDINATES.values())
    low, high = F.lit(-1.0), F.lit(1.0)
    return firms.withColumns(
        {
            name: F.least(F.greatest(margin, low), high)
            for name, margin in zip(POINT_COLUMNS, margins)
        }
    )


def _squared_distance(coordinates: Sequence[str], centre: Sequence[float]) -> Column:
    diffs = [
        f"({name} - {sql_double(value)})"
        for name, value in zip(coordinates, centre, strict=True)
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
