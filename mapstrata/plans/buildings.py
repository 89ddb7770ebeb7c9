"""Per-building unit summaries, connected building blocks and building map tiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.projection import mercator_x, mercator_y
from mapstrata.functions.rings import has_valid_rings
from mapstrata.operators.components import connected_components, shared_places
from mapstrata.operators.contacts import count_contacts
from mapstrata.operators.geometries import reproject_column
from mapstrata.operators.joins import look_up
from mapstrata.operators.tiling import TILE_COLUMNS, vector_tiles
from mapstrata.plans.footprints import repair_footprints
from mapstrata.plans.importer import write_table
from mapstrata.plans.register import (
    YEAR_OR_NULL,
    get_building_points,
    get_unit_areas,
    get_unit_building_links,
    unit_usages,
)
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source


def building_unit_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unit count, shared unit count, total floor area and most common usage for each building."""
    inputs = Inputs.of(spark, source)
    buildings = (
        inputs.table("buildings").selectExpr("identificatie AS building").distinct()
    )
    links = materialize(
        look_up(get_unit_building_links(inputs), buildings, "building").distinct()
    )
    per_unit = (
        get_unit_areas(inputs)
        .join(links.groupBy("id").agg(*aliased_columns(is_shared="count(*) > 1")), "id")
        .join(unit_usages(inputs), "id", "left")
    )
    building_units = look_up(links, per_unit, "id")
    unit_aggs = aliased_columns(
        n_units="count(*)", n_shared="count_if(is_shared)", floor_area="sum(area)"
    )
    unit_stats = building_units.groupBy("building").agg(*unit_aggs)
    building_usages = building_units.selectExpr(
        "building", "explode(usages) AS gebruiksdoel"
    )
    usage_counts = building_usages.groupBy("building", "gebruiksdoel").agg(
        *aliased_columns(n="count(*)")
    )
    most_common_usage = "min_by(gebruiksdoel, struct(-n, gebruiksdoel))"
    usage_stats = usage_counts.groupBy("building").agg(
        *aliased_columns(n_usages="count(*)", main_usage=most_common_usage)
    )
    summary = buildings.join(unit_stats, "building", "left").join(
        usage_stats, "building", "left"
    )
    return summary.fillna(0, ["n_units", "n_shared", "n_usages"]).withColumnRenamed(
        "building", "id"
    )


def building_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Group buildings into blocks (terraces or detached houses) using connected components over shared vertices."""
    footprints = (
        Inputs.of(spark, source).table("buildings").filter(has_valid_rings("geovlak"))
    )
    positions = footprints.selectExpr(
        "identificatie AS node", "explode(flatten(geovlak)) AS position"
    )
    vertices = materialize(
        positions.selectExpr("node", "position[0] AS x", "position[1] AS y").distinct()
    )
    shared_vertices = materialize(shared_places(vertices, ["x", "y"]))
    blocks = connected_components(
        shared_vertices.selectExpr("hub AS a", "node AS b").distinct()
    )
    buildings = vertices.select("node").distinct()
    enriched = buildings.join(blocks, "node", "left").join(
        count_contacts(shared_vertices, ["x", "y"]), "node", "left"
    )
    return enriched.select(
        aliased_columns(
            id="node",
            block_id="coalesce(component, node)",
            n_buildings="coalesce(n_nodes, 1)",
            n_neighbours="coalesce(n_contacts, 0)",
        )
    )


def building_age_tiles(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    zooms: Sequence[int] = range(8, 19),
) -> DataFrame:
    """Write a web map tile pyramid of building counts and construction year statistics, partitioned by zoom.

    Buildings are aggregated once at the maximum zoom, and those tiles are rolled up to the lower zoom levels.
    """
    max_zoom = max(zooms)
    mercator_coords = {"tile_x": mercator_x("lon"), "tile_y": mercator_y("lat")}
    tile_keys = aliased_columns(
        **{
            axis: f"floor({coord} * {2**max_zoom})"
            for axis, coord in mercator_coords.items()
        }
    )
    base_aggs = aliased_columns(
        n="count(*)",
        dated="count(year)",
        oldest="min(year)",
        newest="max(year)",
        years="sum(year)",
    )
    base_tiles = (
        get_building_points(Inputs.of(spark, source))
        .groupBy(*tile_keys)
        .agg(*base_aggs)
    )
    parent_coords = {
        axis: f"shiftright({axis}, {max_zoom} - zoom)" for axis in mercator_coords
    }
    per_zoom = with_columns(
        base_tiles.selectExpr(
            "*", f"explode(array({', '.join(map(str, zooms))})) AS zoom"
        ),
        **parent_coords,
    )
    rollup_aggs = aliased_columns(
        n_buildings="sum(n)",
        n_dated="sum(dated)",
        oldest="min(oldest)",
        newest="max(newest)",
        mean_year="try_divide(sum(years), sum(dated))",
    )
    return write_table(
        spark,
        store,
        "tiles/building_age",
        per_zoom.groupBy(TILE_COLUMNS).agg(*rollup_aggs),
        part_by="zoom",
    )


def building_vector_tiles(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    zooms: Sequence[int] = range(13, 17),
) -> DataFrame:
    """Write vector tiles of repaired footprints with their id and construction year (if known), partitioned by zoom."""
    polygons = repair_footprints(Inputs.of(spark, source)).selectExpr(
        "id", "bouwjaar", "explode(polygons) AS rings"
    )
    polygons = reproject_column(with_columns(polygons, bouwjaar=YEAR_OR_NULL), "rings")
    tiles = vector_tiles(polygons, "buildings", "bouwjaar", zooms)
    return write_table(spark, store, "tiles/buildings", tiles, part_by="zoom")
