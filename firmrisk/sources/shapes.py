"""Reader for map shapes in GeoJSON files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.sources.storage import Location

# The feature property that holds the place name in each layer's file.
NAME_PROPERTIES = {"region": "reg_name", "province": "prov_name"}

_FEATURE_COLLECTION_SCHEMA = "features array<struct<id: string, properties: map<string, string>, geometry: string>>"


def read_shapes(source: Location, name_property: str) -> DataFrame:
    """Read a FeatureCollection as one row per feature: ``shape_id``, ``name`` and GeoJSON ``geometry``.

    A feature without a numeric ID uses its 1-based position in the file.
    """
    reader = source.spark.read.schema(_FEATURE_COLLECTION_SCHEMA).options(
        multiLine=True, mode="FAILFAST"
    )
    features = reader.json(source.require().path).select(
        F.posexplode("features").alias("position", "feature")
    )
    return features.select(
        F.coalesce(F.col("feature.id").try_cast("bigint"), F.col("position") + 1).alias(
            "shape_id"
        ),
        F.col("feature.properties")[name_property].alias("name"),
        "feature.geometry",
    )
