"""Derive postcode areas from unit points, grouped by the postcode of each unit's main address.

These jobs read the raw tables rather than the address layer, so duplicate rows are counted and units do not need a
usage, street or town. Postcodes are not normalized.
"""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.geometry import geojson_text, point_columns
from mapstrata.functions.keys import postcode_prefix
from mapstrata.functions.projection import grid_to_lon_lat, positions_to_lon_lat
from mapstrata.functions.rings import close_ring, perimeter, signed_area
from mapstrata.functions.sql import struct_of
from mapstrata.functions.text import is_blank
from mapstrata.operators.collecting import centroid_by, collect_points
from mapstrata.operators.features import to_features
from mapstrata.operators.fields import filter_not_null
from mapstrata.operators.geometries import with_point
from mapstrata.operators.hulls import convex_hulls
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import cluster_by_range, exact_median
from mapstrata.plans.importer import Importer, write_table
from mapstrata.plans.register import unit_points, unit_rows
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.specs import LayerSpec

PREFIXES = {f"pc{level}": postcode_prefix("postcode", level) for level in (4, 5, 6)}


def _get_address_postcodes(inputs: Inputs) -> DataFrame:
    return filter_not_null(inputs.table("addresses"), "postcode").selectExpr(
        "identificatie AS hoofdadres", "postcode"
    )


def get_unit_postcodes(inputs: Inputs) -> DataFrame:
    """Join each unit row to every `postcode` of its main address. `copies` counts the matching address rows."""
    address_counts = (
        _get_address_postcodes(inputs)
        .groupBy("hoofdadres", "postcode")
        .agg(*aliased_columns(copies="count(*)"))
    )
    return unit_rows(inputs).join(address_counts, "hoofdadres")


def postcode_centroids(
    inputs: Inputs, levels: tuple[str, ...] = tuple(PREFIXES)
) -> DataFrame:
    """Compute the centroid (`lon`, `lat`) and point count (`n_points`) for each `level` and `prefix`.

    Points are pre-aggregated by address before the join, and coarser levels are rolled up from full postcodes.
    """
    per_address = centroid_by(
        with_columns(unit_rows(inputs), **grid_to_lon_lat("x", "y")), ["hoofdadres"]
    )
    per_postcode = centroid_by(
        look_up(_get_address_postcodes(inputs), per_address, "hoofdadres"),
        ["postcode"],
        "n_points",
    )
    prefix_structs = ", ".join(
        struct_of(level=f"'{level}'", prefix=PREFIXES[level]) for level in levels
    )
    return centroid_by(
        per_postcode.selectExpr("*", f"inline(array({prefix_structs}))"),
        ["level", "prefix"],
        "n_points",
    )


def _build_centroid_features(centroids: DataFrame, spec: LayerSpec) -> DataFrame:
    level = spec.name.rpartition(".")[2]
    points = with_point(centroids.filter(f"level = '{level}'"))
    return to_features(
        points.selectExpr(f"prefix AS {level}", "n_points AS n_records", "geometry"),
        spec.name,
    )


POSTCODES_IMPORTER = Importer(
    layers=tuple(f"bag.{level}" for level in PREFIXES),
    reads=("address_objects", "addresses"),
    extract=postcode_centroids,
    shape=_build_centroid_features,
    omit_nulls=True,
)


def postcode_centroid_layers(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load the `bag.pc4`, `bag.pc5` and `bag.pc6` layers with the centroid of the units in each postcode prefix."""
    return POSTCODES_IMPORTER.run(spark, source, store).selectExpr(
        "layer", "id", "n_records AS n_points", *point_columns()
    )


def postcode_points_table(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Write each unit's point, clustered by postcode to enable file skipping for lookups by any prefix."""
    exploded = get_unit_postcodes(Inputs.of(spark, source)).selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    )
    points = exploded.select(
        "id", "copy", *aliased_columns(**PREFIXES, **grid_to_lon_lat("x", "y"))
    )
    clustered = cluster_by_range(points, ["pc6"], spread_by=["id", "copy"])
    return write_table(spark, store, "postcode_points", clustered.drop("id", "copy"))


def postcode_multipoints(spark: SparkSession, source: Source) -> DataFrame:
    """Collect each postcode's points into a MultiPoint, keeping duplicates."""
    located_units = get_unit_postcodes(Inputs.of(spark, source)).filter("x IS NOT NULL")
    point_counts = located_units.groupBy("postcode", "x", "y").agg(
        *aliased_columns(copies="sum(copies)")
    )
    return collect_points(
        with_columns(point_counts, **grid_to_lon_lat("x", "y")), ["postcode"]
    )


def postcode_hulls(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the convex hull of each five-character postcode area, measured in grid coordinates."""
    located_units = get_unit_postcodes(Inputs.of(spark, source)).filter(
        f"x IS NOT NULL AND NOT {is_blank('postcode')}"
    )
    hulls = convex_hulls(with_columns(located_units, pc5=PREFIXES["pc5"]), "pc5")
    geojson_expr = f"""CASE size(outline)
        WHEN 1 THEN {geojson_text("'Point'", "outline[0]")}
        WHEN 2 THEN {geojson_text("'LineString'", "outline")}
        ELSE {geojson_text("'Polygon'", f"array({close_ring('outline')})")} END"""
    return with_columns(
        hulls, area=signed_area("hull"), outline=positions_to_lon_lat("hull")
    ).select(
        "pc5",
        "n_places",
        *aliased_columns(
            area_m2="IF(area < 0.01, 0D, area)",
            perimeter_m=perimeter("array(hull)"),
            geojson=geojson_expr,
        ),
    )


def postcode_outliers(
    spark: SparkSession,
    source: Source,
    max_distance_m: float = 500.0,
    min_units: int = 5,
) -> DataFrame:
    """Find units far from their postcode's median point. These outliers distort the centroid."""
    inputs = Inputs.of(spark, source)
    units = (
        get_unit_postcodes(inputs)
        .filter(f"NOT {is_blank('postcode')}")
        .select("postcode", "id")
        .distinct()
    )
    units = materialize(
        look_up(units, unit_points(inputs).select("id", "x", "y"), "id")
    )
    coordinates = units.unpivot("postcode", ["x", "y"], "axis", "coordinate")
    medians = exact_median(
        coordinates, ["postcode", "axis"], "coordinate", span_width=250
    )
    aggregations = aliased_columns(
        n_units="max(n_values)",
        **{
            f"centre_{axis}": f"max(IF(axis = '{axis}', median, NULL))" for axis in "xy"
        },
    )
    centres = (
        medians.filter(f"n_values >= {min_units}")
        .groupBy("postcode")
        .agg(*aggregations)
    )
    distances = with_columns(
        look_up(units, centres, "postcode"),
        distance_m="hypot(x - centre_x, y - centre_y)",
    )
    return distances.filter(f"distance_m > {max_distance_m}").select(
        "postcode", "id", "n_units", "distance_m"
    )
