"""Exact global ranks, and the rank ensemble built on them.

An unpartitioned window would sort the table in a single task. Instead each column is split into
range buckets of similar size, rows are ranked within their bucket, and ranks are offset by the row
count of the preceding buckets. Every split point gets its own bucket, so rows with a heavily skewed
value need no shuffle or sort and stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmrisk.functions.numeric import numeric_array_literal
from firmrisk.operators.frames import Lookup, collect_bounded
from firmrisk.schema import ENSEMBLE, ID_COLUMN, MODELS
from firmrisk.session import materialize

ROWS_PER_BUCKET = 25_000
MAX_BUCKETS = 20_000
SAMPLES_PER_BUCKET = 16
# Frequent values also become split points: the cap per column, and the minimum sample count of each.
MAX_FREQUENT_VALUES = 5_000
SAMPLES_PER_FREQUENT_VALUE = 4

# At most 1/500 + 2 * 0.0002 of the rows fall between adjacent split points from the quantile sketch.
SKETCH_BUCKETS = 500
SKETCH_ERROR = 0.0002

_MIN_DOUBLE = float(np.finfo(float).min)

BucketEdges = Mapping[str, Sequence[float]]


def rank_counts(
    df: DataFrame,
    columns: Sequence[str],
    weights: Mapping[str, Column],
    keep: Sequence[str] = (ID_COLUMN,),
    by: Sequence[str] = (),
) -> DataFrame:
    """For each non-null value in the columns, sum the weights of rows with lower and equal values.

    The result has the ``keep`` and ``by`` columns, ``series`` (the column's index), ``value``, and
    for each weight ``w`` the row's own ``w``, ``w_below``, ``w_equal`` and ``w_total``. Sums are
    computed per ``by`` group. Rows with a frequent value are counted without being shuffled.
    """
    split_points = sample_split_points(df, columns, frequent=MAX_FREQUENT_VALUES)
    edges = {
        name: _edges_from_split_points(points) for name, points in split_points.items()
    }
    values = unpivot_with_buckets(
        df.withColumns(dict(weights)), edges, [*keep, *by, *weights]
    )
    # Put the highest-cardinality key first, as Spark's sort compares the others only to break ties.
    bucket_key = ["slice", "series", *by]

    series_window = Window.partitionBy(*by, "series")
    preceding_window = series_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = {"tied": F.min("value") == F.max("value")}
    for name in weights:
        agg_exprs[f"{name}_slice"] = F.sum(name)
        agg_exprs[f"{name}_before"] = F.coalesce(
            F.sum(F.sum(name)).over(preceding_window), F.lit(0)
        )
        agg_exprs[f"{name}_total"] = F.sum(F.sum(name)).over(series_window)
    buckets = values.groupBy(*bucket_key).agg(
        *(c.alias(name) for name, c in agg_exprs.items())
    )
    lookup = Lookup(materialize(buckets), bucket_key)
    values = lookup.attach(values, bucket_key, {name: name for name in agg_exprs})

    bucket_window = Window.partitionBy(*bucket_key).orderBy("value")
    tied_exprs, window_exprs, count_cols = {}, {}, []
    for name in weights:
        cumsum_col = f"{name}_up_to"
        equal_col = f"{name}_equal"
        tied_exprs[cumsum_col] = tied_exprs[equal_col] = F.col(f"{name}_slice")
        window_exprs[cumsum_col] = F.sum(name).over(
            bucket_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        window_exprs[equal_col] = F.sum(name).over(bucket_window.rangeBetween(0, 0))
        weight_below = F.col(f"{name}_before") + F.col(cumsum_col) - F.col(equal_col)
        count_cols += [weight_below.alias(f"{name}_below"), equal_col, f"{name}_total"]
    single_valued = values.filter("tied").withColumns(tied_exprs)
    # Pre-sorting by value alone uses a cheap radix sort and leaves little work for the window's sort.
    multi_valued = (
        values.filter(~F.col("tied"))
        .repartition(*bucket_key)
        .sortWithinPartitions("value")
    )
    counts = single_valued.unionByName(multi_valued.withColumns(window_exprs))
    return counts.select(*keep, *by, "series", "value", *weights, *count_cols)


def value_counts(
    df: DataFrame, edges: BucketEdges, weights: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`rank_counts` for the columns of ``edges``, but with one row per distinct value.

    This is cheaper when row-level output is not needed. Pre-aggregating ties before partitioning by
    bucket costs an extra shuffle, so it is done only where it at least halves the bucket's row count.
    """
    bucket_key = ["slice", "series"]
    sums = [F.sum(name).alias(name) for name in weights]
    values = unpivot_with_buckets(df.withColumns(dict(weights)), edges, list(weights))
    series_window = Window.partitionBy("series")
    bucket_window = Window.partitionBy(*bucket_key).orderBy("value")
    offsets, window_exprs, count_cols = {}, {}, {}
    for name in weights:
        offset_col = f"{name}_before"
        cumsum_col = f"{name}_up_to"
        equal_col = f"{name}_equal"
        offsets[offset_col] = F.sum(name).over(series_window.orderBy("slice")) - F.col(
            name
        )
        offsets[f"{name}_total"] = F.sum(name).over(series_window)
        window_exprs[cumsum_col] = F.sum(name).over(bucket_window)
        window_exprs[name] = F.sum(name).over(bucket_window.rangeBetween(0, 0))
        count_cols[f"{name}_below"] = (
            F.col(offset_col) + F.col(cumsum_col) - F.col(name)
        )
        count_cols[equal_col] = F.col(name)
    should_preaggregate = F.count("*") >= 2 * F.approx_count_distinct("value", rsd=0.2)
    buckets = (
        values.groupBy(*bucket_key)
        .agg(*sums, should_preaggregate.alias("halves"))
        .withColumns(offsets)
    )
    # Safe to broadcast: a column has at most about MAX_BUCKETS buckets, regardless of row count.
    buckets = F.broadcast(materialize(buckets.drop(*weights)))

    flagged = values.join(buckets.drop(*offsets), bucket_key)
    preaggregated = flagged.filter("halves").groupBy("value", *bucket_key).agg(*sums)
    combined = preaggregated.unionByName(
        flagged.filter(~F.col("halves")).drop("halves")
    )
    is_duplicate = F.equal_null("value", F.lag("value").over(bucket_window))
    deduplicated = combined.withColumns(
        {**window_exprs, "repeated": is_duplicate}
    ).filter(~F.col("repeated"))
    counts = deduplicated.join(buckets, bucket_key).withColumns(count_cols)
    return counts.select(*bucket_key, "value", *weights, *offsets, *count_cols)


def mid_ranks(
    scores: DataFrame,
    models: Sequence[str] = MODELS,
    keep: Sequence[str] = (ID_COLUMN,),
) -> DataFrame:
    """Add each score's ascending rank (ties averaged) as ``<model>_rank``, and the count as ``rows``.

    The ``keep`` columns must uniquely identify a row; they are returned with the scores and ranks.
    """
    counts = rank_counts(scores, models, {"rows": F.lit(1)}, keep)
    rank = F.col("rows_below") + (F.col("rows_equal") + 1) / 2
    ranks = counts.select(*keep, "series", "value", "rows_total", rank.alias("rank"))
    agg_exprs = [F.max("rows_total").alias("rows")]
    for index, model in enumerate(models):
        agg_exprs.append(
            F.expr(f"max(value) FILTER (WHERE series = {index}) AS {model}")
        )
        agg_exprs.append(
            F.expr(f"max(rank) FILTER (WHERE series = {index}) AS {model}_rank")
        )
    # A row's ranks are in different partitions, so map-side aggregation would not help.
    return ranks.repartition(*keep).groupBy(*keep).agg(*agg_exprs)


def rank_sum(models: Iterable[str]) -> Column:
    """Sum the models' ranks from :func:`mid_ranks`; half-integer ranks add without rounding error."""
    return reduce(add, (F.col(f"{model}_rank") for model in models))


def ensemble_score(models: Sequence[str] = MODELS) -> Column:
    """Return the mean rank normalised by row count. A single division keeps equal sums tied."""
    return (rank_sum(models) / (F.col("rows") * len(models))).alias(ENSEMBLE)


def with_rank_ensemble(
    scores: DataFrame,
    models: Sequence[str] = MODELS,
    keep: Sequence[str] = (ID_COLUMN,),
) -> DataFrame:
    """Return the scores with ``rank_ensemble``, which is independent of each model's calibration."""
    return mid_ranks(scores, models, keep).select(
        *keep, *models, ensemble_score(models)
    )


@dataclass(frozen=True)
class ScoreDistribution:
    """A fixed-size summary of each model's scores that maps any score to a percentile.

    A percentile is the fraction of the fitted scores below a score, with ties counted as half. It is
    exact for frequent values; otherwise the error is at most 0.0012 plus half a row.
    """

    edges: dict[str, list[float]]
    percentiles: dict[str, list[float]]

    @classmethod
    def fit(
        cls, scores: DataFrame, models: Sequence[str] = MODELS
    ) -> ScoreDistribution:
        """Estimate split points in one scan, then compute exact bucket counts in a second."""
        edges = approx_bucket_edges(scores, models)
        histograms = [np.zeros(len(edges[model]) + 1) for model in models]
        counts = (
            unpivot_with_buckets(scores, edges, []).groupBy("series", "slice").count()
        )
        for series, bucket, count in collect_bounded(
            counts, sum(map(len, histograms)), "slices"
        ):
            histograms[series][bucket] = count
        percentiles = [
            (np.cumsum(hist) - hist / 2) / max(hist.sum(), 1) for hist in histograms
        ]
        return cls(
            edges,
            {model: values.tolist() for model, values in zip(models, percentiles)},
        )

    def with_mean_percentile(self, scores: DataFrame, output_col: str) -> DataFrame:
        """Add the mean score percentile across models, without a shuffle."""
        bucketed, bucket_cols = _with_buckets(scores, self.edges)
        lookups = (
            numeric_array_literal(self.percentiles[model]) for model in self.edges
        )
        percentiles = [
            F.get(lookup, F.col(name).cast("int"))
            for lookup, name in zip(lookups, bucket_cols)
        ]
        return bucketed.withColumn(
            output_col, reduce(add, percentiles) / len(percentiles)
        ).drop(*bucket_cols)


def approx_bucket_edges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Compute bucket edges with a guaranteed bound on the share of rows between adjacent split points."""
    probabilities = np.linspace(0, 1, SKETCH_BUCKETS + 1).tolist()
    split_points = df.approxQuantile(list(columns), probabilities, SKETCH_ERROR)
    return {
        name: _edges_from_split_points(points)
        for name, points in zip(columns, split_points)
    }


def unpivot_with_buckets(
    df: DataFrame, edges: BucketEdges, keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null value: ``keep`` columns, ``series``, ``value`` and ``slice``."""
    bucketed, bucket_cols = _with_buckets(df, edges)
    stacked = bucketed.select(
        *keep,
        F.array(*bucket_cols).alias("slices"),
        F.posexplode(F.array(*edges)).alias("series", "value"),
    )
    bucket_id = F.get("slices", "series").cast("int").alias("slice")
    return stacked.filter(F.isnotnull("value")).select(
        *keep, "series", "value", bucket_id
    )


def _with_buckets(df: DataFrame, edges: BucketEdges) -> tuple[DataFrame, list[str]]:
    """Add each column's bucket index using binary search; also return the new column names."""
    bucket_cols = [f"_slice_{index}" for index in range(len(edges))]
    # Adding 0.0 casts to double and normalises -0.0, which the binary search would order below 0.0.
    bucketed = df.withColumns({name: F.col(name) + 0.0 for name in edges})
    for (name, inner_edges), output_col in zip(edges.items(), bucket_cols):
        bucketizer = Bucketizer(
            splits=[-np.inf, *inner_edges, np.inf], inputCol=name, outputCol=output_col
        )
        bucketed = bucketizer.transform(bucketed)
    return bucketed, bucket_cols


def sample_split_points(
    df: DataFrame, columns: Sequence[str], frequent: int = 0
) -> dict[str, list[float]]:
    """Choose split points from a bounded sample. They affect load balancing only, never results.

    If ``frequent`` is set, values in roughly ``1 / frequent`` or more of the rows are also included.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(MAX_BUCKETS, max(2 * parallelism, row_count // ROWS_PER_BUCKET))
    step = max(
        SAMPLES_PER_BUCKET,
        min(row_count, frequent * SAMPLES_PER_FREQUENT_VALUE) // n_buckets,
    )
    fraction = min(1.0, n_buckets * step / max(row_count, 1))
    sample = df.select(*columns).sample(fraction, seed=0).toArrow()
    split_points = {}
    for name in columns:
        sorted_sample = np.sort(sample[name].drop_null().to_numpy()) + 0.0
        values, counts = np.unique(sorted_sample, return_counts=True)
        is_frequent = (counts >= SAMPLES_PER_FREQUENT_VALUE) & (
            counts * frequent >= len(sorted_sample)
        )
        # Bucketing needs at least one split point; use the lowest double if the sample is empty.
        split_points[name] = np.union1d(
            sorted_sample[::step], values[is_frequent]
        ).tolist() or [_MIN_DOUBLE]
    return split_points


def _edges_from_split_points(split_points: Sequence[float]) -> list[float]:
    """Return edges at and just above each split point, so that each point gets its own bucket."""
    points = np.asarray(split_points if len(split_points) else [0], dtype=float) + 0.0
    edges = np.union1d(points, np.nextafter(points, np.inf))
    return edges[np.isfinite(edges)].tolist()
