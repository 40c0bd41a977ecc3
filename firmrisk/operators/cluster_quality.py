"""Cluster cohesion and separation metrics.

Several clusterings of the same points can be evaluated at once, one per label column.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firmrisk.functions.numeric import numeric_array_literal, deterministic_uniform
from firmrisk.operators.blocks import (
    block_to_matrix,
    pickle_module_by_value,
    repartition_evenly,
    squared_distances,
    sum_over_blocks,
)
from firmrisk.operators.frames import collect_bounded, hash_sample, create_local_df
from firmrisk.operators.segments import MAX_SEGMENTS
from firmrisk.schema import ID_COLUMN

pickle_module_by_value(__name__)

SILHOUETTE_PROBES = 6_000
SILHOUETTE_MEMBERS = 15_000
SILHOUETTE_SEED = 42

# Number of members compared with all probes at once, chosen so the distance matrix fits in CPU cache.
_MEMBERS_PER_BATCH = 64


@dataclass(frozen=True)
class ClusteringStats:
    """Per-cluster names, sizes, centroids, and sums of distances and squared distances to the centroid."""

    names: list[Hashable]
    sizes: np.ndarray
    means: np.ndarray
    distance_sums: np.ndarray
    square_sums: np.ndarray

    @property
    def firms(self) -> int:
        return int(self.sizes.sum())

    @property
    def within_ss(self) -> float:
        return float(self.square_sums.sum())

    @property
    def between_ss(self) -> float:
        if len(self.names) < 2:
            return 0.0
        global_mean = self.sizes @ self.means / self.firms
        return float(self.sizes @ np.square(self.means - global_mean).sum(axis=1))

    @property
    def size_range(self) -> tuple[int | None, int | None]:
        sizes = self.sizes.tolist()
        return min(sizes, default=None), max(sizes, default=None)

    @property
    def calinski_harabasz(self) -> float | None:
        """The ratio of between-cluster to within-cluster variance; higher is better."""
        k = len(self.names)
        if k < 2 or self.firms == k or not self.within_ss:
            return None
        return (self.between_ss / (k - 1)) / (self.within_ss / (self.firms - k))

    @property
    def davies_bouldin(self) -> float | None:
        """The mean similarity between each cluster and its most similar cluster; lower is better."""
        if len(self.names) < 2:
            return None
        centroid_distances = np.linalg.norm(self.means[:, None] - self.means, axis=2)
        np.fill_diagonal(centroid_distances, np.inf)
        if not centroid_distances.all():
            return None
        radii = self.distance_sums / self.sizes
        return float(((radii[:, None] + radii) / centroid_distances).max(axis=1).mean())


def compute_clustering_stats(
    points_df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> dict[str, ClusteringStats]:
    """Compute exact statistics per label column, with one scan for centroids and one for distances."""
    label_type = points_df.select(F.array(*labels)).schema[0].dataType.elementType
    label_aliases = [f"_label_{index}" for index in range(len(labels))]
    values_df = points_df.select(
        *(
            F.col(label).cast(label_type).alias(alias)
            for label, alias in zip(labels, label_aliases)
        ),
        *(F.col(name).cast("double") for name in features),
    )
    cluster_rows = _cluster_means(values_df, features, label_aliases)
    rows_by_label = [
        [row for row in cluster_rows if row["partition"] == index]
        for index in range(len(labels))
    ]
    names_by_label = [[row["cluster"] for row in rows] for rows in rows_by_label]
    centroids_by_label = [np.array([row[3:] for row in rows]) for rows in rows_by_label]

    def sum_distances(block: pa.RecordBatch) -> np.ndarray:
        matrix = block_to_matrix(block, features)
        partial_sums = []
        for alias, names, centroids in zip(
            label_aliases, names_by_label, centroids_by_label
        ):
            assignments = np.asarray(
                pc.index_in(block[alias], pa.array(names, block[alias].type))
            )
            residuals = matrix - centroids[assignments]
            sq_distances = np.einsum("ij,ij->i", residuals, residuals)
            partial_sums += [
                np.bincount(assignments, d, len(names))
                for d in (np.sqrt(sq_distances), sq_distances)
            ]
        return np.concatenate(partial_sums)

    sums = np.split(
        sum_over_blocks(values_df, sum_distances),
        np.cumsum([2 * len(rows) for rows in rows_by_label]),
    )
    return {
        label: ClusteringStats(
            names_by_label[index],
            np.array([row["size"] for row in rows_by_label[index]], dtype=int),
            centroids_by_label[index],
            *np.split(sums[index], 2),
        )
        for index, label in enumerate(labels)
    }


def _cluster_means(
    values_df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> list[Row]:
    """Return sorted rows of ``partition``, ``cluster``, ``size`` and feature means, using per-batch sums."""
    aggregations = [(name, func) for name in features for func in ("sum", "min", "max")]
    columns = [f"{name}_{func}" for name, func in aggregations]

    def aggregate_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            for index, label in enumerate(labels):
                groups = pa.table(block).group_by(label, use_threads=False)
                aggregated = groups.aggregate([([], "count_all"), *aggregations])
                group_keys = {
                    "partition": np.full(aggregated.num_rows, index),
                    "cluster": aggregated[label],
                }
                stats = {name: aggregated[name] for name in columns}
                yield from pa.table(
                    {**group_keys, "firms": aggregated["count_all"], **stats}
                ).to_batches()

    cluster_field = f"cluster {values_df.schema[labels[0]].dataType.simpleString()}"
    schema = ", ".join(
        [
            "partition bigint",
            cluster_field,
            "firms bigint",
            *(f"{c} double" for c in columns),
        ]
    )
    # Clamp the mean to [min, max] so rounding error cannot give identical points a nonzero variance.
    mean_template = (
        "least(greatest(sum({0}_sum) / sum(firms), min({0}_min)), max({0}_max))"
    )
    centroids_df = (
        values_df.mapInArrow(aggregate_blocks, schema)
        .groupBy("partition", "cluster")
        .agg(
            F.sum("firms").alias("size"),
            *(F.expr(mean_template.format(name)) for name in features),
        )
    )
    return sorted(collect_bounded(centroids_df, MAX_SEGMENTS * len(labels), "clusters"))


def estimate_silhouettes(
    points_df: DataFrame,
    features: Sequence[str],
    cluster_sizes: Mapping[str, Mapping[Hashable, int]],
) -> dict[str, float]:
    """Estimate the mean Euclidean silhouette of each label column, given its cluster sizes.

    The exact score needs all pairwise distances, and Spark ML's evaluator offers only the squared
    variant. Instead, a fixed sample of points (probes) is compared with each cluster's members.
    Large clusters are downsampled to about 15,000 members; smaller ones are used in full. The
    standard error is about 0.004 at any table size. Each clustering needs at least two clusters.
    """
    labels = list(cluster_sizes)
    counts = np.array(
        [size for sizes in cluster_sizes.values() for size in sizes.values()]
    )
    offsets = np.cumsum([0, *map(len, cluster_sizes.values())]).tolist()
    index_cols = [
        (
            F.array_position(F.lit(list(cluster_sizes[label])), F.col(label))
            + (offset - 1)
        ).alias(label)
        for label, offset in zip(labels, offsets)
    ]
    points_df = points_df.select(
        ID_COLUMN,
        *features,
        *index_cols,
        deterministic_uniform(ID_COLUMN, "members").alias("draw"),
    )
    sampling_rates = SILHOUETTE_MEMBERS / counts

    def build_member_mask(block: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return a row-by-cluster boolean mask marking each cluster's sampled members."""
        is_member = np.zeros((block.num_rows, len(counts)), dtype=bool)
        np.put_along_axis(is_member, block_to_matrix(block, labels), True, axis=1)
        return is_member & (np.asarray(block["draw"])[:, None] < sampling_rates)

    row_count = sum(cluster_sizes[labels[0]].values())
    probe_table = hash_sample(
        points_df, ID_COLUMN, SILHOUETTE_PROBES, row_count, SILHOUETTE_SEED
    ).toArrow()
    probes = block_to_matrix(probe_table, features)

    def sum_probe_distances(block: pa.RecordBatch) -> np.ndarray:
        members = block_to_matrix(block, features)
        member_mask = build_member_mask(block).astype(float)
        sums = np.zeros((len(counts), len(probes)))
        for start in range(0, len(members), _MEMBERS_PER_BATCH):
            chunk = slice(start, start + _MEMBERS_PER_BATCH)
            sq_distances = squared_distances(members[chunk], probes)
            sums += member_mask[chunk].T @ np.sqrt(sq_distances, out=sq_distances)
        return np.concatenate([member_mask.sum(axis=0), sums.ravel()])

    row_rates = F.array(
        *(
            numeric_array_literal(sampling_rates)[F.col(label).cast("int")]
            for label in labels
        )
    )
    sampled_df = points_df.filter(F.col("draw") < F.array_max(row_rates))
    sampled_df = repartition_evenly(
        sampled_df, min(row_count, len(counts) * SILHOUETTE_MEMBERS)
    )
    member_counts, sums = np.split(
        sum_over_blocks(sampled_df, sum_probe_distances), [len(counts)]
    )
    pair_counts = member_counts - build_member_mask(probe_table)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_distances = np.where(
            pair_counts > 0, sums.reshape(len(counts), -1).T / pair_counts, np.nan
        )
    return {
        label: _mean_silhouette(
            mean_distances[:, start:end], np.asarray(probe_table[label]) - start
        )
        for label, start, end in zip(labels, offsets, offsets[1:])
    }


def compute_quality_indices(
    points_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return one row with a clustering's sums of squares and Calinski-Harabasz and Davies-Bouldin indices."""
    stats = compute_clustering_stats(points_df, features, [label])[label]
    row = (
        stats.firms,
        len(stats.names),
        *stats.size_range,
        stats.within_ss,
        stats.between_ss,
        stats.calinski_harabasz,
        stats.davies_bouldin,
    )
    return create_local_df(
        points_df.sparkSession,
        [row],
        "firms bigint, segments int, size_min bigint, size_max bigint, within_ss double,"
        " between_ss double, calinski_harabasz double, davies_bouldin double",
    )


def silhouette_report(
    points_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return one row with a clustering's estimated silhouette, which is null with fewer than two clusters."""
    sizes = dict(
        sorted(
            collect_bounded(points_df.groupBy(label).count(), MAX_SEGMENTS, "clusters")
        )
    )
    silhouette = (
        estimate_silhouettes(points_df, features, {label: sizes})[label]
        if len(sizes) > 1
        else None
    )
    return create_local_df(
        points_df.sparkSession,
        [(sum(sizes.values()), len(sizes), silhouette)],
        "firms bigint, segments int, silhouette double",
    )


def compare_clusterings(
    points_df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return one row of quality metrics per label column, for choosing the number of segments."""
    stats_by_label = compute_clustering_stats(points_df, features, labels)
    sizes = {
        label: dict(zip(stats.names, stats.sizes.tolist()))
        for label, stats in stats_by_label.items()
    }
    silhouettes = estimate_silhouettes(points_df, features, sizes)
    rows = [
        (
            len(stats.names),
            stats.firms,
            stats.within_ss + stats.between_ss,
            stats.within_ss,
            *stats.size_range,
            silhouettes[label],
            stats.calinski_harabasz,
            stats.davies_bouldin,
        )
        for label, stats in stats_by_label.items()
    ]
    return create_local_df(
        points_df.sparkSession,
        rows,
        "k int, firms bigint, total_ss double, within_ss double, size_min bigint, size_max bigint,"
        " silhouette double, calinski_harabasz double, davies_bouldin double",
    )


def _mean_silhouette(mean_distances: np.ndarray, assignments: np.ndarray) -> float:
    """Compute the mean silhouette from mean probe-to-cluster distances; singleton clusters score 0."""
    is_assigned = assignments[:, None] == np.arange(mean_distances.shape[1])
    intra_dist = mean_distances[is_assigned]
    inter_dist = np.where(is_assigned, np.inf, mean_distances).min(axis=1)
    with np.errstate(invalid="ignore"):
        return float(
            np.nan_to_num(
                (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
            ).mean()
        )
