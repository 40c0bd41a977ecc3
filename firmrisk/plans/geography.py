"""Queries that map firms to regions and check province name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmrisk.operators import geography
from firmrisk.operators.frames import Lookup
from firmrisk.schema import ID_COLUMN
from firmrisk.sources.tables import read_table


def firms_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each firm with its region and macro-area after resolving province aliases."""
    firms = read_table(spark, data_dir, "firms").select(ID_COLUMN, "province")
    enriched = geography.with_region(firms, load_region_lookup(spark, data_dir))
    return enriched.withColumn("matched", F.isnotnull("region"))


def unmatched_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province values with no matching region, and their firm counts."""
    firms = read_table(spark, data_dir, "firms")
    return geography.find_unmatched_provinces(
        firms, load_region_lookup(spark, data_dir)
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's firm count, share of all firms and distress rate, ranked largest first."""
    firms = read_table(spark, data_dir, "firms")
    return geography.region_summary(firms, load_region_lookup(spark, data_dir))


def normalize_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map province spellings to normalised join keys and flag the keys that have a map shape."""
    shapes = read_table(spark, data_dir, "map_shapes").filter(
        F.col("layer") == "province"
    )
    return geography.province_spellings(read_table(spark, data_dir, "firms"), shapes)


def load_region_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Build the province-to-region lookup from the municipality and province correction tables."""
    provinces = geography.build_province_lookup(
        read_table(spark, data_dir, "municipalities")
    )
    return geography.build_location_lookup(
        provinces, read_table(spark, data_dir, "province_fixes")
    )
