"""Winsorization, imputation and scaling using exact statistics, with separate fit and apply steps.

Spark ML's ``Imputer`` and ``RobustScaler`` are unsuitable here: they use approximate quantiles
without interpolation, and the scaler zeroes a column with zero IQR, which erases rare flags.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.numeric import sql_double
from firmrisk.operators.features import SEGMENT_FEATURES, build_segment_features
from firmrisk.operators.frames import collect_bounded, create_local_df
from firmrisk.operators.quantiles import (
    OrderStatistics,
    exact_quantiles,
    interpolate,
    order_statistics,
    order_statistics_by_fold,
    quantile_ranks,
)
from firmrisk.operators.sketches import sketch_quantiles
from firmrisk.schema import ID_COLUMN

CAPS = (0.005, 0.995)
QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class ScalingParams:
    """Fitted parameters for one column, applied in order: fill nulls, clip to ``caps``, centre, scale."""

    caps: tuple[float, float] | None = None
    fill: float | None = None
    centre: float = 0.0
    spread: float = 1.0

    def formula(self, name: str) -> str:
        """Return a SQL expression that applies these parameters to the named column."""
        value = f"double({name})"
        if self.fill is not None:
            value = f"coalesce({value}, {sql_double(self.fill)})"
        if self.caps is not None:
            low, high = map(sql_double, self.caps)
            value = (
                f"if({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))"
            )
        if (self.centre, self.spread) != (0.0, 1.0):
            value = f"({value} - {sql_double(self.centre)}) / {sql_double(self.spread)}"
        return value


ScalingParamsByColumn = Mapping[str, ScalingParams]


def apply_scaling(df: DataFrame, column_params: ScalingParamsByColumn) -> DataFrame:
    """Apply fitted scaling parameters, replacing each column with its transformed double values."""
    return df.withColumns(
        {name: F.expr(params.formula(name)) for name, params in column_params.items()}
    )


def fit_caps(df: DataFrame, columns: Sequence[str]) -> ScalingParamsByColumn:
    """Fit 0.5% and 99.5% winsorization caps. Columns with at most two distinct values are not capped."""
    column_stats = exact_quantiles(df, columns, CAPS)
    return {
        name: ScalingParams(caps=_winsor_caps(stats))
        for name, stats in column_stats.items()
    }


def fit_medians(
    df: DataFrame, columns: Sequence[str], allow_empty: bool = False
) -> ScalingParamsByColumn:
    """Fit median imputation. An all-null column raises, or is filled with 0 if ``allow_empty`` is set."""
    column_stats = exact_quantiles(df, columns, [0.5])
    if not allow_empty:
        _require_values(column_stats)
    return {
        name: _median_imputation_params(stats) for name, stats in column_stats.items()
    }


def fit_robust_scale(df: DataFrame, columns: Sequence[str]) -> ScalingParamsByColumn:
    """Fit robust scaling: subtract the median and divide by the IQR, or by 1 if the IQR is zero."""
    column_params = {}
    for name, stats in _require_values(exact_quantiles(df, columns, QUARTILES)).items():
        q25, median, q75 = map(stats.quantile, QUARTILES)
        column_params[name] = ScalingParams(centre=median, spread=q75 - q25 or 1.0)
    return column_params


def fit_standardization(
    df: DataFrame, columns: Sequence[str], allow_empty: bool = False
) -> ScalingParamsByColumn:
    """Fit winsorization, median imputation and robust scaling, each on the previous step's output.

    Clipping preserves sort order and imputation inserts equal values at the median, so all three
    steps can be derived from the raw column's order statistics using shared scans. An all-null
    column raises, or becomes all zeros if ``allow_empty`` is set.
    """
    column_stats = order_statistics(df, columns, _standardization_ranks)
    if not allow_empty:
        _require_values(column_stats)
    return {
        name: _standardization_params(stats) for name, stats in column_stats.items()
    }


def fit_by_fold(
    df: DataFrame, columns: Sequence[str], num_folds: int, scale: bool
) -> list[ScalingParamsByColumn]:
    """Return :func:`fit_medians` parameters for each zero-based ``fold``, fitted on the other folds.

    If ``scale`` is set, return :func:`fit_standardization` parameters instead. Scans are shared
    across folds, and an all-null column becomes all zeros.
    """
    choose_ranks = _standardization_ranks if scale else _median_ranks
    fit = _standardization_params if scale else _median_imputation_params
    return [
        {name: fit(stats) for name, stats in column_stats.items()}
        for column_stats in order_statistics_by_fold(
            df, columns, num_folds, choose_ranks
        )
    ]


def impute(batch: DataFrame, medians: ScalingParamsByColumn) -> DataFrame:
    """Impute nulls with fitted medians, recording each row's number of imputed values in ``filled``."""
    non_null_count = F.size(F.array_compact(F.array(*medians)))
    return apply_scaling(
        batch.withColumn("filled", len(medians) - non_null_count), medians
    )


def segment_matrix(firms: DataFrame, keep: Sequence[str] = (ID_COLUMN,)) -> DataFrame:
    """Build the standardized segmentation features used to compute distances between firms."""
    features = build_segment_features(firms, keep)
    return apply_scaling(features, fit_standardization(features, SEGMENT_FEATURES))


def approx_scaling_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's approximate caps and quartiles, exact counts and a ``clipped`` flag."""
    probabilities = {
        "low_cap": CAPS[0],
        "q25": 0.25,
        "median": 0.5,
        "q75": 0.75,
        "high_cap": CAPS[1],
    }
    stats_df = sketch_quantiles(df, columns, list(probabilities.values()))
    stats = {
        columns[row.series]: row
        for row in sorted(collect_bounded(stats_df, len(columns), "columns"))
    }
    should_clip = {
        c: row.n > 0 and len({row.low, row.high, *row.quantiles}) > 2
        for c, row in stats.items()
    }
    # The sketch can miss a rare third distinct value, so rescan the columns that appear binary.
    if rescan_columns := [
        c for c, row in stats.items() if not should_clip[c] and row.low != row.high
    ]:
        interior_checks = [
            (F.col(c) > stats[c].low) & (F.col(c) < stats[c].high)
            for c in rescan_columns
        ]
        should_clip.update(
            zip(rescan_columns, df.agg(*map(F.bool_or, interior_checks)).first())
        )
    rows = [
        (
            name,
            row.n,
            row.missing,
            should_clip[name],
            *(row.quantiles or [None] * len(probabilities)),
        )
        for name, row in stats.items()
    ]
    quantile_fields = ", ".join(f"{name} double" for name in probabilities)
    schema = (
        f"feature string, n bigint, missing bigint, clipped boolean, {quantile_fields}"
    )
    return create_local_df(df.sparkSession, rows, schema)


def _winsor_caps(stats: OrderStatistics) -> tuple[float, float] | None:
    return tuple(map(stats.quantile, CAPS)) if stats.varied else None


def _rank_before_imputation(rank: int, count: int, missing: int) -> int | None:
    """Map a rank in the median-imputed column to its raw rank, or None for an imputed value."""
    if rank < count // 2:
        return rank
    return rank - missing if rank - missing >= count // 2 else None


def _median_ranks(count: int, _missing: int) -> set[int]:
    return quantile_ranks(count, [0.5])


def _median_imputation_params(stats: OrderStatistics) -> ScalingParams:
    return ScalingParams(fill=stats.quantile(0.5) or 0.0)


def _standardization_ranks(count: int, missing: int) -> set[int]:
    imputed_ranks = quantile_ranks(count + missing, QUARTILES)
    raw_ranks = {
        _rank_before_imputation(rank, count, missing) for rank in imputed_ranks
    }
    return quantile_ranks(count, (*CAPS, 0.5)) | raw_ranks - {None}


def _standardization_params(stats: OrderStatistics) -> ScalingParams:
    caps = _winsor_caps(stats)
    count = stats.count
    missing = stats.missing
    if not count:
        return ScalingParams(caps=(0.0, 0.0), fill=0.0)

    def get_clipped_value(rank: int) -> float:
        value = stats.values[rank]
        return min(max(value, caps[0]), caps[1]) if caps else value

    fill_value = interpolate(get_clipped_value, count, 0.5)

    def get_imputed_value(rank: int) -> float:
        raw_rank = _rank_before_imputation(rank, count, missing)
        return fill_value if raw_rank is None else get_clipped_value(raw_rank)

    q25, median, q75 = (
        interpolate(get_imputed_value, count + missing, p) for p in QUARTILES
    )
    return ScalingParams(caps, fill_value, median, q75 - q25 or 1.0)


def _require_values(
    column_stats: dict[str, OrderStatistics],
) -> dict[str, OrderStatistics]:
    if empty_columns := [
        name for name, stats in column_stats.items() if not stats.count
    ]:
        raise ValueError(f"No values to learn from in {', '.join(empty_columns)}")
    return column_stats
