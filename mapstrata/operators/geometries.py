"""Add geometry columns to records. Each intermediate result gets its own column so it is computed only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import evaluate_once, with_batch_column, with_columns
from mapstrata.functions.geometry import (
    parts_from_geojson,
    point_geometry,
    surface_geometry,
)
from mapstrata.functions.projection import (
    GRID_SRID,
    arrays_to_lon_lat,
    needs_conversion,
)
from mapstrata.functions.rings import has_valid_rings, rings_to_polygons
from mapstrata.functions.wkt import geojson_from_wkt


def with_lon_lat(records: DataFrame, lon: str, lat: str) -> DataFrame:
    """Set `lon` and `lat` from two expressions. If either is null, both are set to null."""
    parsed_df = evaluate_once(records, _lon=lon, _lat=lat)
    return with_columns(
        parsed_df, lon="nvl2(_lat, _lon, NULL)", lat="nvl2(_lon, _lat, NULL)"
    ).drop("_lon", "_lat")


def with_point(records: DataFrame) -> DataFrame:
    """Replace `lon` and `lat` with a Point `geometry`."""
    return with_columns(records, geometry=point_geometry("lon", "lat")).drop(
        "lon", "lat"
    )


def reproject_column(records: DataFrame, column: str) -> DataFrame:
    """Reproject a column of valid grid coordinates, nested to any depth, to 2D lon/lat.

    Spark interprets the body of a `transform` instead of compiling it, which makes the projection polynomial about
    ten times slower than in NumPy, even including the Arrow serialization overhead.
    """
    return with_batch_column(
        records,
        column,
        _reproject,
        records.schema[column].dataType.simpleString(),
        column,
    )


def _reproject(nested: pa.Array) -> pa.Array:
    if pa.types.is_list(nested.type.value_type):
        offsets = np.concatenate([[0], np.cumsum(nested.value_lengths().fill_null(0))])
        return pa.ListArray.from_arrays(
            offsets, _reproject(nested.flatten()), mask=nested.is_null()
        )
    lon_lat = arrays_to_lon_lat(
        *(pc.list_element(nested, axis).to_numpy() for axis in (0, 1))
    )
    return pa.ListArray.from_arrays(np.arange(0, lon_lat.size + 1, 2), lon_lat.ravel())


def with_geometry_from_polygons(records: DataFrame, srid: int = GRID_SRID) -> DataFrame:
    """Replace `polygons` with a Polygon or MultiPolygon `geometry` in lon/lat."""
    lon_lat_df = (
        reproject_column(records, "polygons") if needs_conversion(srid) else records
    )
    return with_columns(lon_lat_df, geometry=surface_geometry("polygons")).drop(
        "polygons"
    )


def with_geometry_from_rings(records: DataFrame, srid: int = GRID_SRID) -> DataFrame:
    """Replace a shapefile's flat list of `rings` with a `geometry` in lon/lat, or null if the shape is missing."""
    polygons_df = with_columns(
        records,
        polygons=f"IF({has_valid_rings('rings')}, {rings_to_polygons('rings')}, NULL)",
    )
    return with_geometry_from_polygons(polygons_df.drop("rings"), srid)


def with_parsed_wkt(records: DataFrame, wkt: str) -> DataFrame:
    """Parse WKT into `geojson` and `parts` columns. `parts` is null if the WKT is missing or malformed."""
    return evaluate_once(
        with_columns(records, geojson=geojson_from_wkt(wkt)),
        parts=parts_from_geojson("geojson"),
    )
