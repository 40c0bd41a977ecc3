"""Build the cached province lookup and the tables for choropleth risk maps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmrisk.operators import maps
from firmrisk.operators.frames import create_local_df
from firmrisk.operators.geography import build_province_lookup
from firmrisk.sources.register import read_register
from firmrisk.sources.shapes import NAME_PROPERTIES, read_shapes
from firmrisk.sources.storage import Location, get_current_version, publish


@dataclass(frozen=True)
class MapLayer:
    """Report columns for a map layer: ``place`` names the area and ``share`` is the metric to plot."""

    place: str
    share: str


REGION_MAP = MapLayer("region", "high_risk_share")
PROVINCE_MAP = MapLayer("province", "distress_rate")


def load_province_lookup(
    register: Location | DataFrame | None, cache_dir: Location
) -> DataFrame:
    """Load the lookup table that maps each province to its region and macro-area.

    The municipality register can be a file or a DataFrame, and is read only on a cache miss.
    """
    if (cached_version := get_current_version(cache_dir)) is not None:
        return (cached_version / "provinces").read_parquet()
    if register is None:
        raise FileNotFoundError(
            f"{cache_dir.path} holds no province lookup, so a register is needed"
        )
    register_df = (
        read_register(register) if isinstance(register, Location) else register
    )
    with publish(cache_dir) as version_dir:
        return (version_dir / "provinces").write_parquet(
            build_province_lookup(register_df)
        )


def write_risk_map(
    layer: MapLayer, report: Location, geojson: Location, output: Location
) -> DataFrame:
    """Join a saved risk report to GeoJSON shapes and publish the tables for a choropleth map.

    Writes the shaded ``shapes`` with their geometry, their ``outlines`` and a five-tick ``legend``.
    Returns the ``shapes`` table.
    """
    metrics_df = report.read_csv().selectExpr(
        layer.place, "bigint(firms) AS firms", f"double({layer.share}) AS {layer.share}"
    )
    shapes_df = read_shapes(geojson, NAME_PROPERTIES[layer.place])
    shaded_df, scale = maps.shade_shapes(
        shapes_df, metrics_df, layer.place, layer.share
    )
    ticks_df = create_local_df(
        output.spark, enumerate(scale.ticks(), start=1), "tick int, value double"
    )
    with publish(output) as version_dir:
        stored_df = (version_dir / "shapes").write_parquet(shaded_df)
        (version_dir / "outlines").write_parquet(maps.extract_outlines(stored_df))
        (version_dir / "legend").write_report(ticks_df)
    return stored_df
