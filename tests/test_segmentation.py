"""Test segmentation and cluster quality metrics against brute-force NumPy implementations."""

import numpy as np
import pandas as pd
import pytest
from firmrisk.operators import cluster_quality, segments
from firmrisk.operators.segment_reports import sector_digest
from firmrisk.plans.features import segment_matrix
from firmrisk.plans.segments import load_segmented_firms, segment_silhouette
from firmrisk.sources.tables import read_table
from tests.support import make_firms, from_pandas


def to_pandas_by_company(df):
    return df.toPandas().set_index("company_id").sort_index()


def pairwise_distances(points, other_points):
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (other_points**2).sum(axis=1)
        - 2 * points @ other_points.T
    )
    return np.sqrt(squared_distances.clip(0))


def probe_indices(points):
    return np.arange(0, len(points), len(points) // 1000)


def brute_force_neighbours(points, k=30):
    """Return the exact k nearest neighbours, among all points, of about 1,000 evenly spaced rows."""
    distances = pairwise_distances(points[probe_indices(points)], points)
    distances[np.arange(len(distances)), probe_indices(points)] = np.inf
    return distances.argpartition(k, axis=1)[:, :k]


def mean_recall(actual, expected):
    return np.mean(
        [
            len(set(ids) & set(true_ids)) / len(true_ids)
            for ids, true_ids in zip(actual, expected)
        ]
    )


def exact_silhouette(points, labels):
    membership = pd.get_dummies(labels).to_numpy()
    mean_distances = (
        pairwise_distances(points, points)
        @ membership
        / (membership.sum(axis=0) - membership)
    )
    intra_dist = mean_distances[membership]
    inter_dist = np.where(membership, np.inf, mean_distances).min(axis=1)
    return np.mean((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))


def best_kmeans_cost(points, k, n_init=50):
    rng, costs = np.random.default_rng(k), []
    for _ in range(n_init):
        centres = rng.choice(points, k, replace=False)
        for _ in range(30):
            membership = (
                pairwise_distances(points, centres).argmin(axis=1)
                == np.arange(k)[:, None]
            )
            centres = membership @ points / membership.sum(axis=1).clip(1)[:, None]
        costs.append((pairwise_distances(points, centres).min(axis=1) ** 2).sum())
    return min(costs)


def make_firms_with_duplicates(spark, n_distinct, n_copies=3):
    return make_firms(
        spark,
        *({"net_income": 40.0 * (i % n_distinct)} for i in range(n_distinct * n_copies))
    )


@pytest.fixture(scope="module")
def matrix(spark, data_dir):
    return to_pandas_by_company(segment_matrix(spark, data_dir))


def test_assign_segments_breaks_ties_by_name_and_returns_null_for_missing_features(
    spark,
):
    centre = (0.05, 0.1, 0.08, 0.02, 0.025)
    centres = {"D": centre, "B": centre, "E": (-1.0, *centre[1:])}
    firms_df = make_firms(
        spark, {}, {"net_income": -1e9}, {"sales_revenue": 0.0}, {"current_taxes": None}
    )
    assigned_df = segments.assign_segments(firms_df, centres).orderBy("company_id")
    assert assigned_df.select("segment", "distance", "high_risk").collect() == [
        ("B", 0.0, False),
        ("E", 0.0, True),
        (None, None, None),
        (None, None, None),
    ]


def test_refine_centres_leaves_empty_cluster_unchanged(spark):
    refined_df = segments.refine_centres(
        make_firms(spark, {}), {"A": (0.0,) * 5, "B": (1.0,) * 5}
    )
    assert sorted(refined_df.collect()) == [
        ("A", 1, 0.05, 0.1, 0.08, 0.02, 0.025, 0.0),
        ("B", 0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0),
    ]


def test_sector_digest_rounds_half_up(spark):
    rows = (
        [("A", "x")] * 5
        + [("A", "y")] * 3
        + [("B", "x")] * 3
        + [("B", "y")] * 5
        + [("B", None)]
    )
    segmented_df = from_pandas(spark, pd.DataFrame(rows, columns=["segment", "sector"]))
    digest = sector_digest(segmented_df, min_firms=1).orderBy("segment").first()
    assert digest == ("A", "x; y", "1.3x; 0.8x", "x", 1.25, 0.625)


def test_quality_metrics_are_null_for_single_segment(spark):
    points_df = from_pandas(
        spark, pd.DataFrame({"company_id": [1, 2], "x": [0.0, 2.0], "segment": "A"})
    )
    metrics = cluster_quality.compute_quality_indices(
        points_df, ["x"], "segment"
    ).first()
    assert metrics == (2, 1, 2, 2, 2.0, 0.0, None, None)
    assert cluster_quality.silhouette_report(points_df, ["x"], "segment").first() == (
        2,
        1,
        None,
    )


def test_singleton_segment_has_zero_silhouette(spark):
    points_pdf = pd.DataFrame(
        {"company_id": [1, 2, 3], "x": [0.0, 1.0, 4.0], "segment": list("AAB")}
    )
    report = cluster_quality.silhouette_report(
        from_pandas(spark, points_pdf), ["x"], "segment"
    ).first()
    assert report.silhouette == pytest.approx((3 / 4 + 2 / 3 + 0) / 3)


@pytest.mark.parametrize(("sample", "tolerance"), [(6000, 1e-6), (1000, 0.02)])
def test_silhouette_matches_brute_force(
    spark, data_dir, monkeypatch, sample, tolerance
):
    monkeypatch.setattr(cluster_quality, "SILHOUETTE_PROBES", sample)
    monkeypatch.setattr(cluster_quality, "SILHOUETTE_MEMBERS", sample)
    firms_pdf = load_segmented_firms(spark, data_dir).toPandas()
    expected = exact_silhouette(
        firms_pdf[list(segments.POINT_COLUMNS)].to_numpy(), firms_pdf.segment
    )
    report = segment_silhouette(spark, data_dir).first()
    assert report == (len(firms_pdf), 5, pytest.approx(expected, abs=tolerance))


def test_compare_clusterings_scores_each_clustering(spark):
    rng = np.random.default_rng(4)
    points_pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=list("abc"))
    points = points_pdf.to_numpy()
    clusterings = {
        "halves": (points_pdf.a > 0).astype(int),
        "bands": np.digitize(points_pdf.b, [-2, 0, 1]),
    }
    labelled_df = from_pandas(
        spark, points_pdf.assign(**clusterings).reset_index(names="company_id")
    )
    rows = cluster_quality.compare_clusterings(
        labelled_df, list("abc"), list(clusterings)
    ).collect()
    for row, labels in zip(rows, clusterings.values(), strict=True):
        centres = points_pdf.groupby(labels).mean().to_numpy()
        distances = pd.Series(np.linalg.norm(points - centres[labels], axis=1))
        radii = distances.groupby(labels).mean().to_numpy()
        separation = pairwise_distances(centres, centres)
        np.fill_diagonal(separation, np.inf)
        assert row.within_ss == pytest.approx((distances**2).sum())
        assert row.davies_bouldin == pytest.approx(
            ((radii[:, None] + radii) / separation).max(1).mean()
        )
        assert row.silhouette == pytest.approx(exact_silhouette(points, labels))
        assert (row.size_min, row.size_max) == (
            np.bincount(labels).min(),
            np.bincount(labels).max(),
        )
