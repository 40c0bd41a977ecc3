"""Map firms to regions and macro-areas, and build geographic reports.

Reports aggregate firms by raw province name first, so only a few rows need the location lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.text import name_key
from firmrisk.operators.frames import (
    Lookup,
    collect_bounded,
    create_local_df,
    with_position,
)
from firmrisk.operators.risk import distress_counts
from firmrisk.operators.segments import is_high_risk
from firmrisk.session import materialize

MAX_MACROAREAS = 10_000

# Province values reported by Italian firms that are missing from the official register.
KNOWN_FIXES = (
    ("Reggio di Calabria", "Reggio Calabria", None, None),
    ("Lombardia", None, "Lombardia", "Nord-ovest"),
)
FIXES_SCHEMA = "province string, join_name string, region string, macroarea string"


def build_province_lookup(towns: DataFrame) -> DataFrame:
    """Return each province's region and macro-area, taken from its first row in the town register."""
    first_line = F.min_by(F.struct("region", "macroarea"), "line_no").alias(
        "first_line"
    )
    return (
        towns.filter(F.isnotnull("province"))
        .groupBy("province")
        .agg(first_line)
        .select("province", "first_line.*")
    )


def build_location_lookup(
    provinces: DataFrame, fixes: DataFrame | None = None
) -> Lookup:
    """Build a lookup keyed by raw province name: :func:`build_province_lookup` with fixes applied.

    A fix either gives the official spelling in ``join_name``, or sets ``region`` and ``macroarea``
    for a value that is actually a region. Fixes take precedence and are never chained. They default
    to :data:`KNOWN_FIXES`.
    """
    if fixes is None:
        fixes = create_local_df(provinces.sparkSession, KNOWN_FIXES, FIXES_SCHEMA)
    locations = provinces.select(
        "province", F.col("province").alias("join_name"), "region", "macroarea"
    )
    registered = locations.select(
        "join_name", F.struct("region", "macroarea").alias("registered")
    )
    location_override = F.when(F.isnotnull("region"), F.struct("region", "macroarea"))
    corrected = (
        fixes.withColumn("join_name", F.coalesce("join_name", "province"))
        .join(registered, "join_name", "left")
        .select(
            "province",
            "join_name",
            F.coalesce(location_override, "registered").alias("place"),
        )
        .select("province", "join_name", "place.*")
    )
    unchanged = locations.join(fixes.select("province"), "province", "left_anti")
    return Lookup(materialize(corrected.unionByName(unchanged)), ["province"])


def with_region(df: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Add ``join_name``, ``region`` and ``macroarea`` without dropping or duplicating rows."""
    columns = {name: name for name in ("join_name", "region", "macroarea")}
    enriched = location_lookup.attach(df, ["province"], columns)
    return enriched.withColumn("join_name", F.coalesce("join_name", "province"))


def find_unmatched_provinces(firms: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Return provinces that match no region, with their firm count and share of all firms."""
    counts = materialize(firms.groupBy("province").agg(F.count("*").alias("firms")))
    share = F.col("firms") / counts.select(F.sum("firms")).scalar()
    unmatched = with_region(counts, location_lookup).filter(F.isnull("region"))
    return unmatched.select("province", "firms", share.alias("share"))


def region_summary(firms: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Return each region's firm count, distress rate and share of all firms (matched or not)."""
    counts = materialize(distress_counts(firms, "province"))
    regions = (
        with_region(counts, location_lookup)
        .dropna(subset=["region", "macroarea"])
        .groupBy("region", "macroarea")
        .agg(
            F.sum("firms").alias("firms"),
            (F.sum("distressed") / F.sum("firms")).alias("distress_rate"),
        )
        .withColumn("share", F.col("firms") / counts.select(F.sum("firms")).scalar())
    )
    return with_position(regions, F.desc("firms"), "region", "macroarea")


def region_high_risk_share(segmented: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Rank regions by their share of firms in the high-risk segments."""
    counts = distress_counts(segmented, "province", "segment")
    high_risk_count = F.sum(
        F.when(is_high_risk("segment"), F.col("firms")).otherwise(0)
    )
    numerators = {
        "high_risk_share": high_risk_count,
        "distress_rate": F.sum("distressed"),
    }
    regions = (
        with_region(counts, location_lookup)
        .dropna(subset="region")
        .groupBy("region")
        .agg(
            F.sum("firms").alias("firms"),
            *(
                (numerator / F.sum("firms")).alias(name)
                for name, numerator in numerators.items()
            ),
        )
        .withColumns({f"{name}_pct": F.col(name) * 100 for name in numerators})
    )
    return with_position(regions, F.desc("high_risk_share"), "region")


def segment_area_mix(segmented: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Return each segment's distribution across macro-areas, zero-filling missing combinations."""
    counts = materialize(
        with_region(segmented.groupBy("province", "segment").count(), location_lookup)
        .dropna(subset="macroarea")
        .groupBy("segment", "macroarea")
        .agg(F.sum("count").alias("firms"))
    )
    areas = collect_bounded(
        counts.select("macroarea").distinct(), MAX_MACROAREAS, "macro-areas"
    )
    all_areas = F.lit(sorted(area for (area,) in areas)).cast("array<string>")
    n_firms = F.zeroifnull(F.try_element_at("by_area", "macroarea"))
    return (
        counts.groupBy("segment")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("macroarea", "firms"))).alias(
                "by_area"
            ),
            F.sum("firms").alias("total"),
        )
        .withColumn("macroarea", F.explode(all_areas))
        .select(
            "segment",
            "macroarea",
            n_firms.alias("firms"),
            (n_firms / F.col("total")).alias("share"),
        )
    )


def province_spellings(firms: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each province spelling, its join key, the key's firm count and whether it has a shape."""
    spellings = materialize(
        firms.dropna(subset="province")
        .groupBy("province")
        .agg(F.count("*").alias("firms"))
        .withColumn("name_key", name_key("province"))
    )
    shape_keys = shapes.select(
        name_key("name").alias("name_key"), F.lit(True).alias("drawn")
    )
    key_stats = (
        spellings.unionByName(shape_keys, allowMissingColumns=True)
        .groupBy("name_key")
        .agg(F.sum("firms").alias("key_firms"), (F.count("drawn") > 0).alias("on_map"))
    )
    lookup_cols = {name: name for name in ("key_firms", "on_map")}
    matched = Lookup(materialize(key_stats), ["name_key"]).attach(
        spellings, ["name_key"], lookup_cols
    )
    return matched.select("province", "name_key", "firms", *lookup_cols)
