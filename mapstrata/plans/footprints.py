"""Validate, repair and measure building footprints in projected grid coordinates, ignoring height."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.functions import rings as planar
from mapstrata.functions.geometry import geometry_columns
from mapstrata.functions.projection import grid_to_lon_lat
from mapstrata.functions.sql import let, struct_of
from mapstrata.operators.geometries import with_geometry_from_polygons
from mapstrata.operators.outlines import even_odd_outlines
from mapstrata.operators.ring_faults import with_ring_findings
from mapstrata.plans.importer import write_table
from mapstrata.plans.register import get_current_buildings
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source

# Smaller areas are rounding noise from a footprint that collapsed to a line.
MIN_AREA_M2 = 0.01

_FAULTS = ("unclosed", "collapsed", "repeated_point", "crossing")


def with_faults(buildings: DataFrame) -> DataFrame:
    """Add the footprint validation results as `findings`, and an array of the reportable ones as `faults`."""
    fault_exprs = ", ".join(
        f"IF(findings.{fault}, '{fault}', NULL)" for fault in _FAULTS
    )
    faults = (
        f"IF(findings IS NULL, array('missing'), array_compact(array({fault_exprs})))"
    )
    return with_columns(with_ring_findings(buildings, "geovlak"), faults=faults)


def footprint_validity(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Per building and fault, the rows whose footprint has it. They are written to `quarantine/buildings`."""
    invalid = (
        with_faults(Inputs.of(spark, source).table("buildings"))
        .filter("size(faults) > 0")
        .drop("findings")
    )
    quarantined = write_table(spark, store, "quarantine/buildings", invalid)
    per_fault = quarantined.selectExpr(
        "identificatie AS id", "explode(faults) AS fault"
    )
    return per_fault.groupBy("id", "fault").agg(*aliased_columns(n_rows="count(*)"))


def repair_footprints(inputs: Inputs) -> DataFrame:
    """Return each building with its `faults` and its footprint as valid `polygons` (null if it has no area).

    Nearly all footprints are a single ring without self-intersections, which only needs closing, removal of
    repeated vertices and orienting. The rest are rebuilt, with `is_redrawn` set if any edge changes.
    """
    buildings = materialize(
        with_faults(get_current_buildings(inputs).select("id", "bouwjaar", "geovlak"))
    )
    passthrough_columns = ["id", "bouwjaar", "faults"]
    is_complex = "findings IS NOT NULL AND (findings.touching OR size(geovlak) > 1)"
    complex_footprints = buildings.filter(is_complex).withColumnRenamed(
        "geovlak", "rings"
    )
    rebuilt = complex_footprints.select(*passthrough_columns, "rings").join(
        even_odd_outlines(complex_footprints, "id"), "id", "left"
    )
    is_unchanged = f"size(polygons) = 1 AND {_canonical_polygon('polygons[0]')} = {_canonical_polygon('rings')}"
    rebuilt = with_columns(rebuilt, is_redrawn=f"NOT ({is_unchanged})").drop("rings")

    cleaned_ring = let(
        "_corners", planar.ring_vertices("geovlak[0]"), planar.close_ring("_corners")
    )
    ring = f"CASE WHEN size(faults) = 0 THEN geovlak[0] WHEN findings IS NOT NULL THEN {cleaned_ring} END"
    simple_footprints = with_columns(buildings.filter(f"NOT ({is_complex})"), ring=ring)
    simple_footprints = with_columns(simple_footprints, area=planar.signed_area("ring"))
    oriented = f"IF(abs(area) >= {MIN_AREA_M2}, array(array(IF(area > 0, ring, reverse(ring)))), NULL)"
    return union_all(
        [
            simple_footprints.select(
                *passthrough_columns,
                *aliased_columns(polygons=oriented, is_redrawn="false"),
            ),
            rebuilt,
        ]
    )


def _canonical_polygon(polygon: str) -> str:
    """Return SQL for a polygon's canonical form, independent of start vertex, winding order and hole order."""
    sorted_edges = f"sort_array(transform({planar.line_segments('_ring')}, _side -> {planar.rising('_side')}))"
    sorted_rings = (
        "concat(slice(_rings, 1, 1), sort_array(slice(_rings, 2, size(_rings))))"
    )
    return let("_rings", f"transform({polygon}, _ring -> {sorted_edges})", sorted_rings)


def footprint_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return each footprint as a valid Polygon or MultiPolygon, with shells counter-clockwise and holes clockwise.

    Repair uses the even-odd rule, so both halves of a bow tie are preserved. `outcome` is `sound` if no edge
    changes and `repaired` otherwise, or `missing` or `no_area` for a building without geometry.
    """
    outcome = """CASE
        WHEN array_contains(faults, 'missing') THEN 'missing'
        WHEN polygons IS NULL THEN 'no_area'
        WHEN size(faults) > 0 OR is_redrawn THEN 'repaired'
        ELSE 'sound' END"""
    repair_results = with_columns(
        repair_footprints(Inputs.of(spark, source)),
        outcome=outcome,
        faults="array_join(faults, ',')",
        n_polygons="coalesce(array_size(polygons), 0)",
        area_m2=planar.enclosed_area("flatten(polygons)"),
    )
    output_columns = [
        "id",
        "outcome",
        "faults",
        "n_polygons",
        "area_m2",
        *geometry_columns(),
    ]
    return with_geometry_from_polygons(repair_results).selectExpr(*output_columns)


def building_footprint_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the area, perimeter and centroid of each footprint, accounting for holes."""
    buildings = get_current_buildings(Inputs.of(spark, source)).filter(
        "n_points IS NOT NULL"
    )
    # The shell (first ring) counts as positive and holes as negative, regardless of winding order.
    sign = "signum(_area) * IF(_place = 0, 1, -1)"
    moments = {axis: f"{sign} * {planar.signed_moment('_ring', axis)}" for axis in "xy"}
    ring_contribution = let(
        "_area",
        planar.signed_area("_ring"),
        struct_of(area=f"{sign} * _area", **moments),
    )
    contributions = with_columns(
        buildings, shares=f"transform(geovlak, (_ring, _place) -> {ring_contribution})"
    )
    totals = with_columns(
        contributions,
        **{field: planar.total(f"shares.{field}") for field in ("area", "x", "y")},
    )
    with_centroids = with_columns(
        totals,
        **{axis: f"IF(area < {MIN_AREA_M2}, NULL, {axis} / area)" for axis in "xy"},
    )
    return with_centroids.select(
        "id",
        *aliased_columns(
            area_m2=f"IF(area < {MIN_AREA_M2}, 0D, area)",
            perimeter_m=planar.perimeter("geovlak"),
            n_holes="size(geovlak) - 1",
            **grid_to_lon_lat("x", "y"),
        ),
    )
