"""Spatial joins and statistics by neighbourhood. Identical geometries are deduplicated into a single outline."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.functions.rings import fingerprint
from mapstrata.functions.sphere import segment_ground_length
from mapstrata.functions.text import is_blank
from mapstrata.operators.containment import ShapeIndex
from mapstrata.operators.geometries import reproject_column
from mapstrata.operators.grid import MIN_CELL_SIZE_DEGREES, MIN_CELL_SIZE_M
from mapstrata.operators.joins import look_up
from mapstrata.plans.postcodes import PREFIXES, get_unit_postcodes
from mapstrata.plans.regions import get_neighbourhood_shapes
from mapstrata.plans.register import get_building_points, unit_points
from mapstrata.plans.roads import get_road_edges
from mapstrata.plans.trees import elm_points
from mapstrata.sources.inputs import Inputs, Source


def _get_fingerprinted_shapes(inputs: Inputs) -> DataFrame:
    return with_columns(
        get_neighbourhood_shapes(inputs),
        outline=fingerprint("rings"),
        buurt_code="bu_code",
    )


def get_neighbourhood_outlines(inputs: Inputs) -> DataFrame:
    """Return one row per distinct `outline`, with its `rings`, `n_records` and first record as `region`."""
    region = "struct(record_no AS region_no, buurt_code, wk_code AS wijk_code, gm_code AS gemeente_code)"
    outline_aggs = aliased_columns(
        rings="first(rings)", n_records="count(*)", region=f"min({region})"
    )
    return materialize(
        _get_fingerprinted_shapes(inputs).groupBy("outline").agg(*outline_aggs)
    )


def build_lon_lat_index(shapes: DataFrame) -> ShapeIndex:
    """Build a lon/lat spatial index from grid shapes. Only vertices are reprojected; edges stay straight."""
    return ShapeIndex.build(reproject_column(shapes, "rings"), MIN_CELL_SIZE_DEGREES)


def unit_neighbourhoods(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each unit to its containing neighbourhood, district and municipality, using the first matching record."""
    inputs = Inputs.of(spark, source)
    index = ShapeIndex.build(
        get_neighbourhood_outlines(inputs).drop("outline"), MIN_CELL_SIZE_M
    )
    units = unit_points(inputs).select("id", "x", "y")
    # Flats share coordinates, so deduplicate the points before the point-in-polygon test.
    matches = index.locate(units.select("x", "y").distinct(), "x", "y")
    point_regions = matches.groupBy("x", "y").agg(
        *aliased_columns(n_matches="sum(n_records)", region="min(region)")
    )
    return (
        look_up(units, point_regions, ["x", "y"], "left")
        .select("id", "n_matches", "region.*")
        .fillna(0, "n_matches")
    )


def postcode_neighbourhood_shares(
    spark: SparkSession, source: Source, level: str = "pc4"
) -> DataFrame:
    """Build a postcode-to-neighbourhood crosswalk with the share of each postcode area's units per neighbourhood.

    Units outside all neighbourhoods get a row with a null `region_no`, so each area's shares sum to 1.
    """
    unit_postcodes = get_unit_postcodes(Inputs.of(spark, source)).filter(
        f"NOT {is_blank('postcode')}"
    )
    unit_prefixes = unit_postcodes.select(
        "id", *aliased_columns(postcode=PREFIXES[level])
    ).distinct()
    unit_regions = unit_prefixes.join(unit_neighbourhoods(spark, source), "id")
    counts = materialize(
        unit_regions.groupBy("postcode", "region_no", "buurt_code").agg(
            *aliased_columns(n_units="count(*)")
        )
    )
    totals = counts.groupBy("postcode").agg(*aliased_columns(total="sum(n_units)"))
    return with_columns(
        look_up(counts, totals, "postcode"), share="n_units / total"
    ).drop("total")


def neighbourhood_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute unit, building and elm counts, mean construction year and elms per 100 residents by neighbourhood."""
    inputs = Inputs.of(spark, source)
    outlines = get_neighbourhood_outlines(inputs).select("outline", "rings")
    units = (
        unit_points(inputs).groupBy("x", "y").agg(*aliased_columns(n_units="count(*)"))
    )
    buildings_and_elms = union_all(
        [
            with_columns(get_building_points(inputs), is_building="true"),
            elm_points(inputs),
        ]
    )
    buildings_and_elms = buildings_and_elms.groupBy("lon", "lat").agg(
        *aliased_columns(
            n_buildings="count(is_building)",
            n_elms="count(record_no)",
            n_dated="count(year)",
            years="sum(year)",
        )
    )
    matches = [
        ShapeIndex.build(outlines, MIN_CELL_SIZE_M).locate(units, "x", "y"),
        build_lon_lat_index(outlines).locate(buildings_and_elms, "lon", "lat"),
    ]
    count_exprs = {
        column: f"sum({column})" for column in ("n_units", "n_buildings", "n_elms")
    }
    profile_aggs = aliased_columns(
        **count_exprs, mean_year="try_divide(sum(years), sum(n_dated))"
    )
    outline_stats = union_all(matches).groupBy("outline").agg(*profile_aggs)
    profiles = look_up(
        _get_fingerprinted_shapes(inputs), outline_stats, "outline", "left"
    ).fillna(0, list(count_exprs))
    elms_per_100 = aliased_columns(
        elms_per_100="IF(aant_inw > 0, 100 * n_elms / aant_inw, NULL)"
    )
    return profiles.select(
        "record_no",
        "buurt_code",
        "n_units",
        "n_buildings",
        "mean_year",
        "n_elms",
        *elms_per_100,
    )


def road_length_by_neighbourhood(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the length of all roads and of numbered roads per neighbourhood, clipping roads at its boundary."""
    inputs = Inputs.of(spark, source)
    edges = (
        get_road_edges(inputs)
        .groupBy("side")
        .agg(*aliased_columns(n="count(*)", n_numbered="count(wegnummer)"))
    )
    clipped_edges = build_lon_lat_index(
        get_neighbourhood_outlines(inputs).select("outline", "rings")
    ).clip(edges)
    length_aggs = aliased_columns(
        length_m="sum(metres * n)", numbered_m="sum(metres * n_numbered)"
    )
    lengths = (
        with_columns(clipped_edges, metres=segment_ground_length("side"))
        .groupBy("outline")
        .agg(*length_aggs)
    )
    neighbourhood_lengths = look_up(
        _get_fingerprinted_shapes(inputs), lengths, "outline", "left"
    )
    return neighbourhood_lengths.select(
        "record_no", "buurt_code", "length_m", "numbered_m"
    ).fillna(0.0)
