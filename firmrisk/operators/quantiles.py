"""Compute exact quantiles of many columns without sorting or shuffling the table.

Spark's ``percentile`` and ``median`` collect every distinct value of a group in one task. Here the
first scan builds a histogram with logarithmic bins. Each later scan splits only the bins containing
a requested rank into thousands of sub-bins, until every rank resolves to a value. Scans use map-side
aggregation and return histograms of bounded size; a trillion rows take about five scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.operators.frames import create_local_df

CELLS_PER_SCAN = 500_000
MAX_HISTOGRAM_CELLS = 10_000_000

# The shift exceeds |ln(x)| for every double, so bins of positive and negative values never overlap.
_LOG_SHIFT = 750
_CELLS_PER_LOG = 128
_MIN_SUBDIVISIONS = 16

RankChooser = Callable[[int, int], Iterable[int]]


@dataclass
class OrderStatistics:
    """A column's non-null and null counts, and its sorted values at selected zero-based ranks."""

    count: int = 0
    missing: int = 0
    values: dict[int, float] = field(default_factory=dict)
    _witnesses: set[float] = field(default_factory=set, repr=False)

    @property
    def varied(self) -> bool:
        """Whether the column has more than two distinct values, and so is not a binary flag."""
        return len(self._witnesses) > 2

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated quantile, or None if there are no non-null values."""
        if not self.count:
            return None
        return interpolate(self.values.__getitem__, self.count, probability)


def quantile_ranks(count: int, probabilities: Iterable[float]) -> set[int]:
    """Return the zero-based ranks needed to interpolate the given quantiles of ``count`` values."""
    positions = [probability * (count - 1) for probability in probabilities]
    return {
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }


def interpolate(
    value_at: Callable[[int], float], count: int, probability: float
) -> float:
    """Interpolate the quantile at position ``probability * (count - 1)`` of a sorted sequence."""
    position = probability * (count - 1)
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    weight = position - math.floor(position)
    return low if low == high else low * (1 - weight) + high * weight


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Compute each column's order statistics for these quantiles; values must be finite or null."""
    return order_statistics(
        df, columns, lambda count, _: quantile_ranks(count, probabilities)
    )


def order_statistics(
    df: DataFrame, columns: Sequence[str], choose_ranks: RankChooser
) -> dict[str, OrderStatistics]:
    """Find each column's values at the ranks returned by ``choose_ranks(count, missing)``."""
    stats = _compute_order_statistics(
        df.withColumn("_all", F.lit(0)), columns, "_all", choose_ranks
    )
    return {
        name: stats.get((0, index), OrderStatistics())
        for index, name in enumerate(columns)
    }


def order_statistics_by_fold(
    df: DataFrame, columns: Sequence[str], folds: int, choose_ranks: RankChooser
) -> list[dict[str, OrderStatistics]]:
    """For each zero-based ``fold``, compute :func:`order_statistics` on the others, in shared scans."""
    stats = _compute_order_statistics(df, columns, "fold", choose_ranks, folds)
    return [
        {
            name: stats.get((fold, index), OrderStatistics())
            for index, name in enumerate(columns)
        }
        for fold in range(folds)
    ]


def group_medians(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact median by a low-cardinality key, such as segment or class."""
    stats = _compute_order_statistics(
        df, columns, by, lambda count, _: quantile_ranks(count, [0.5])
    )
    rows = [
        (group, *(stats[group, index].quantile(0.5) for index in range(len(columns))))
        for group in dict.fromkeys(group for group, _ in stats)
    ]
    fields = [
        f"{by} {df.schema[by].dataType.simpleString()}",
        *(f"{c} double" for c in columns),
    ]
    return create_local_df(df.sparkSession, rows, ", ".join(fields))


@dataclass
class _ValueRange:
    """A range of one column's values that contains unresolved ranks."""

    series: tuple[Hashable, int]
    cell: int
    low: float
    high: float
    size: int
    before: int
    ranks: list[int]


def _compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    choose_ranks: RankChooser,
    folds: int | None = None,
) -> dict[tuple[Hashable, int], OrderStatistics]:
    """Compute order statistics keyed by (group, column index).

    If ``folds`` is set, the groups are that many folds and each one's statistics exclude its own rows.
    """
    values = _stack_and_bin_values(df, columns, by)
    bin_counts = _count_bins(values, "group", "column", "cell")
    if folds:
        bin_counts = _out_of_fold_bin_counts(bin_counts, folds)
    stats, ranges = {}, []
    for series, bins in _collect_histograms(bin_counts, ["group", "column"]):
        non_null = ~np.isnan(bins["low"])
        count, missing = int(bins["size"][non_null].sum()), int(
            bins["size"][~non_null].sum()
        )
        stats[series] = OrderStatistics(count, missing)
        ranks = [rank for rank in choose_ranks(count, missing) if 0 <= rank < count]
        bins = {name: column[non_null] for name, column in bins.items()}
        ranges += _resolve_ranks(stats[series], series, bins, 0, ranks)

    while ranges:
        subranges = []
        bin_counts = _count_bins(
            _split_ranges(values, ranges, outside=bool(folds)), "span", "cell", "piece"
        )
        for (index,), bins in _collect_histograms(bin_counts, ["span"]):
            parent = ranges[index]
            subranges += _resolve_ranks(
                stats[parent.series], parent.series, bins, parent.before, parent.ranks
            )
        ranges = subranges
    return stats


def _stack_and_bin_values(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    cast_exprs = ", ".join(f"double({name})" for name in columns)
    stacked = df.selectExpr(
        f"{by} AS `group`", f"posexplode(array({cast_exprs})) AS (`column`, value)"
    )
    bin_id = F.signum("value") * (F.ln(F.abs("value")) + _LOG_SHIFT) * _CELLS_PER_LOG
    return stacked.withColumn(
        "cell", F.when(F.col("value") == 0, 0).otherwise(bin_id.cast("int"))
    )


def _split_ranges(
    values: DataFrame, ranges: Sequence[_ValueRange], outside: bool
) -> DataFrame:
    """Filter values to the given ranges and assign each to a sub-bin (``piece``) of its range.

    A range matches values from its own group, or from all other groups if ``outside`` is set.
    """
    group_type = values.schema["group"].dataType.simpleString()
    ranges_df = create_local_df(
        values.sparkSession,
        [(i, *r.series, r.cell, r.low, r.high, r.size) for i, r in enumerate(ranges)],
        f"span int, of_group {group_type}, column int, cell int, low double, high double, size bigint",
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    n_sub_bins = max(CELLS_PER_SCAN // len(ranges), _MIN_SUBDIVISIONS)
    sub_bin = F.floor((value - low) / (high - low) * n_sub_bins)
    same_group = F.equal_null("group", "of_group")
    return (
        values.join(F.broadcast(ranges_df), ["column", "cell"])
        .filter((~same_group if outside else same_group) & value.between(low, high))
        .withColumn(
            "piece", F.when(F.col("size") <= n_sub_bins, value).otherwise(sub_bin)
        )
    )


def _count_bins(values: DataFrame, *keys: str) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _out_of_fold_bin_counts(bin_counts: DataFrame, folds: int) -> DataFrame:
    """Replace each fold's bin counts with the combined counts of all other folds."""
    other_folds = F.array_except(F.lit(list(range(folds))), F.array("group"))
    return (
        bin_counts.withColumn("group", F.explode(other_folds))
        .groupBy("group", "column", "cell")
        .agg(
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def _collect_histograms(
    bin_counts: DataFrame, keys: list[str]
) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """Yield each key with the ID, count, min and max of its bins, in ascending order of value."""
    table: pa.Table = bin_counts.limit(MAX_HISTOGRAM_CELLS + 1).toArrow()
    if table.num_rows > MAX_HISTOGRAM_CELLS:
        raise ValueError("Too many groups for exact quantiles")
    bin_cols = ["cell", "size", "low", "high"]
    grouped = table.sort_by("low").group_by(keys, use_threads=False)
    grouped = grouped.aggregate([(name, "list") for name in bin_cols])
    for row in range(grouped.num_rows):
        yield (
            tuple(grouped[key][row].as_py() for key in keys),
            {
                name: np.asarray(grouped[f"{name}_list"][row].values)
                for name in bin_cols
            },
        )


def _resolve_ranks(
    stats: OrderStatistics,
    series: tuple[Hashable, int],
    bins: dict[str, np.ndarray],
    before: int,
    ranks: Sequence[int],
) -> list[_ValueRange]:
    """Record in ``stats`` the ranks this histogram resolves, and return ranges for the rest."""
    stats._witnesses.update(bins["low"][:3].tolist(), bins["high"][:3].tolist())
    cumulative_counts = before + np.cumsum(bins["size"])
    ranges: dict[int, _ValueRange] = {}
    for rank in ranks:
        index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        bin_id, size, low, high = (
            bins[name][index].item() for name in ("cell", "size", "low", "high")
        )
        offset = int(cumulative_counts[index]) - size
        if low == high or rank == offset:
            stats.values[rank] = low
        elif rank == offset + size - 1:
            stats.values[rank] = high
        else:
            ranges.setdefault(
                index, _ValueRange(series, bin_id, low, high, size, offset, [])
            ).ranks.append(rank)
    return list(ranges.values())
