"""Queries that assign firms to the saved segments, then profile and evaluate those segments."""

from pyspark.sql import DataFrame, SparkSession

from firmrisk.operators import cluster_quality, geography, segment_reports, segments
from firmrisk.plans.geography import load_region_lookup
from firmrisk.schema import ID_COLUMN
from firmrisk.sources.storage import create_scratch_folder
from firmrisk.sources.tables import read_table


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each firm to the nearest saved centre and write its segment, distance and high-risk flag."""
    firms = read_table(spark, data_dir, "firms")
    assignments = segments.assign_segments(firms, load_centres(spark, data_dir))
    output = create_scratch_folder(spark, "segment-assignments")
    return output.write_parquet(
        assignments.select(ID_COLUMN, "segment", "distance", "high_risk")
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size, distress rate and thirteen exact medians."""
    return segment_reports.segment_profile(load_segmented_firms(spark, data_dir))


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size, distress rate and seven medians (within 0.05% rank error) in one scan."""
    return segment_reports.approx_segment_profile(load_segmented_firms(spark, data_dir))


def segment_sector_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sectors by lift for each segment."""
    return segment_reports.sector_lift(load_segmented_firms(spark, data_dir))


def segment_sector_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the top five sectors by lift in one human-readable row per segment."""
    return segment_reports.sector_digest(load_segmented_firms(spark, data_dir))


def region_high_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by their share of firms in the high-risk segments C, D and E."""
    segmented = load_segmented_firms(spark, data_dir)
    return geography.region_high_risk_share(
        segmented, load_region_lookup(spark, data_dir)
    )


def segment_area_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's distribution across macro-areas."""
    segmented = load_segmented_firms(spark, data_dir)
    return geography.segment_area_mix(segmented, load_region_lookup(spark, data_dir))


def segment_quality_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved segmentation's Calinski-Harabasz and Davies-Bouldin indices on all firms."""
    segmented = load_segmented_firms(spark, data_dir)
    return cluster_quality.compute_quality_indices(
        segmented, segments.POINT_COLUMNS, "segment"
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved segmentation's mean silhouette score using Euclidean distance."""
    segmented = load_segmented_firms(spark, data_dir)
    return cluster_quality.silhouette_report(
        segmented, segments.POINT_COLUMNS, "segment"
    )


def refine_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the saved centres with ten k-means iterations on the current firms."""
    firms = read_table(spark, data_dir, "firms")
    return segments.refine_centres(firms, load_centres(spark, data_dir))


def load_centres(spark: SparkSession, data_dir: str) -> segments.Centres:
    """Load the saved cluster centres from ``data_dir``."""
    return segments.load_centres(read_table(spark, data_dir, "segment_centres"))


def load_segmented_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load firms and assign them to the saved segments, excluding any that cannot be assigned."""
    firms = read_table(spark, data_dir, "firms")
    return segments.segmented_firms(firms, load_centres(spark, data_dir))
