"""Prepare choropleth map data: join values to shapes and normalise them on a diverging scale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.text import name_key
from firmrisk.session import materialize

MIN_RING_POINTS = 3


@dataclass(frozen=True)
class DivergingScale:
    """Maps ``low`` to 0, ``centre`` to 0.5 and ``high`` to 1; all are None when there is no data."""

    low: float | None
    centre: float | None
    high: float | None

    def __call__(self, value: Column) -> Column:
        low, centre, high = (
            F.lit(x).cast("double") for x in (self.low, self.centre, self.high)
        )
        return (
            F.when(value < centre, F.try_divide(0.5 * (value - low), centre - low))
            .when(
                value > centre,
                0.5 + F.try_divide(0.5 * (value - centre), high - centre),
            )
            .when(value == centre, 0.5)
        )

    def ticks(self) -> list[float]:
        """Return the legend ticks: both bounds, the centre and the two midpoints between them."""
        if self.centre is None:
            return []
        lower_mid, upper_mid = (
            (bound + self.centre) / 2 for bound in (self.low, self.high)
        )
        return [self.low, lower_mid, self.centre, upper_mid, self.high]


def shade_shapes(
    shapes: DataFrame, report: DataFrame, location_col: str, share_col: str
) -> tuple[DataFrame, DivergingScale]:
    """Return the shapes with ``value``, ``centre`` and ``scaled`` columns, and the scale used.

    ``report`` has one row per ``location_col``, with a ``firms`` count and the share to plot in
    ``share_col``. The centre is the firm-weighted mean share. The join key is :func:`name_key`;
    spellings with the same key take the minimum value. Unmatched shapes are kept.
    """
    # Round back to integer counts so the centre exactly equals any share with the same ratio.
    numerator = F.rint(F.col(share_col) * F.col("firms"))
    values = materialize(
        report.withColumn("name_key", name_key(location_col))
        .filter(F.isnotnull(location_col))
        .groupBy("name_key")
        .agg(
            F.min(share_col).alias("value"),
            F.sum(numerator).alias("part"),
            F.sum("firms").alias("whole"),
        )
    )
    scale = DivergingScale(
        *values.agg(
            F.min("value"), F.sum("part") / F.sum("whole"), F.max("value")
        ).first()
    )
    shaded = (
        shapes.withColumn("name_key", name_key("name"))
        .join(values, "name_key", "left")
        .select(
            "shape_id",
            "name",
            "name_key",
            "value",
            F.lit(scale.centre).cast("double").alias("centre"),
            scale(F.col("value")).alias("scaled"),
            "geometry",
        )
    )
    return shaded, scale


def extract_outlines(shapes: DataFrame) -> DataFrame:
    """Extract each polygon's exterior ring as ``points``, for renderers without GeoJSON support."""
    polygon_schema = "array<array<array<double>>>"
    geom_type = F.get_json_object("geometry", "$.type")
    coordinates = F.get_json_object("geometry", "$.coordinates")
    polygons = F.when(
        geom_type == "MultiPolygon",
        F.from_json(coordinates, f"array<{polygon_schema}>"),
    ).when(geom_type == "Polygon", F.array(F.from_json(coordinates, polygon_schema)))
    return (
        shapes.select("shape_id", F.posexplode(polygons).alias("part", "rings"))
        .select("shape_id", "part", F.get("rings", 0).alias("points"))
        .filter(F.size("points") >= MIN_RING_POINTS)
    )
