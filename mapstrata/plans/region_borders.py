"""Adjacency, dissolve, overlay and simplification of region borders, computed in grid coordinates."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions import rings as planar
from mapstrata.functions.text import is_blank
from mapstrata.functions.typed import non_negative_or_null
from mapstrata.operators.features import to_features
from mapstrata.operators.geometries import (
    with_geometry_from_polygons,
    with_geometry_from_rings,
)
from mapstrata.operators.grid import MIN_CELL_SIZE_M
from mapstrata.operators.outlines import union_outlines
from mapstrata.operators.overlay import overlap_areas
from mapstrata.operators.simplify import thin_rings, thin_shared_rings
from mapstrata.plans.regions import (
    LEVEL,
    REGION_CODE,
    REGION_NAME,
    get_neighbourhood_shapes,
)
from mapstrata.sinks.layers import replace_layer
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.shapefiles import filter_shape_records, unpack_archives
from mapstrata.specs import LayerSpec


def _read_region_shapes(spark: SparkSession, source: Source) -> DataFrame:
    return (
        Inputs.of(spark, source)
        .table("region_shapes")
        .filter(planar.has_valid_rings("rings"))
    )


def _deduplicate_shapes(shapes: DataFrame, *keys: str) -> DataFrame:
    """Return the `rings` and row count (`copies`) per key, so duplicate shapes are measured only once.

    `keys` must include a geometry fingerprint.
    """
    return materialize(
        shapes.groupBy(*keys).agg(
            *aliased_columns(rings="first(rings)", copies="count(*)")
        )
    )


def region_adjacency(spark: SparkSession, source: Source) -> DataFrame:
    """Find adjacent regions at the same level and their shared border length. Border segments must match exactly."""
    records = with_columns(
        _read_region_shapes(spark, source), outline=planar.fingerprint("rings")
    )
    segments = with_columns(
        _deduplicate_shapes(records, "dataset", "outline"),
        side=f"explode({planar.shape_segments('rings')})",
    )
    segments = with_columns(
        segments.filter(planar.has_length("side")), side=planar.rising("side")
    )
    left = segments.selectExpr("dataset", "side", "outline AS a", "copies")
    right = segments.selectExpr("dataset", "side", "outline AS b")
    shared_segments = (
        left.join(right, ["side", "dataset"])
        .filter("a < b OR a = b AND copies > 1")
        .distinct()
    )
    aggregations = aliased_columns(
        n_sides="count(*)", border_m=f"sum({planar.segment_length('side')})"
    )
    pairs = shared_segments.groupBy("dataset", "a", "b").agg(*aggregations)
    for join_key in "ab":
        outline_records = records.selectExpr(
            "dataset", f"outline AS {join_key}", f"record_no AS of_{join_key}"
        )
        pairs = pairs.join(outline_records, [join_key, "dataset"])
    pair_cols = aliased_columns(
        record_a="least(of_a, of_b)", record_b="greatest(of_a, of_b)"
    )
    return pairs.filter("a < b OR of_a < of_b").select(
        *pair_cols, "dataset", "n_sides", "border_m"
    )


def region_dissolve(spark: SparkSession, source: Source) -> DataFrame:
    """Dissolve neighbourhoods into district outlines. Neighbourhoods may be duplicated or overlap."""
    neighbourhoods = get_neighbourhood_shapes(Inputs.of(spark, source)).filter(
        f"NOT {is_blank('wk_code')}"
    )
    record_counts = neighbourhoods.groupBy("wk_code").agg(
        *aliased_columns(n_records="count(*)")
    )
    outlines = record_counts.join(
        union_outlines(neighbourhoods.select("wk_code", "rings"), "wk_code"),
        "wk_code",
        "left",
    )
    outlines = with_columns(outlines, polygons="coalesce(polygons, array())")
    rings_expr = "flatten(polygons)"
    districts = with_columns(
        outlines,
        area_m2=planar.enclosed_area(rings_expr),
        perimeter_m=planar.perimeter(rings_expr),
    )
    return with_geometry_from_polygons(districts).select(
        "wk_code", "n_records", "area_m2", "perimeter_m", "geometry.geojson"
    )


def region_edition_crosswalk(
    spark: SparkSession, source: Source, min_overlap_m2: float = 1.0
) -> DataFrame:
    """Build an area-weighted crosswalk from last year's neighbourhoods to this year's, for reallocating statistics."""
    inputs = Inputs.of(spark, source)
    old = get_neighbourhood_shapes(inputs).select(
        "record_no",
        "rings",
        *aliased_columns(
            old=planar.fingerprint("rings"),
            old_code="bu_code",
            old_residents=non_negative_or_null("aant_inw"),
        ),
    )
    new = filter_shape_records(
        unpack_archives(inputs.records("buurt"), ["bu_code"])
    ).filter(planar.has_valid_rings("rings"))
    new = with_columns(new, new=planar.fingerprint("rings"), new_code="bu_code")
    new = materialize(new.select("archive_no", "ordinal", "new", "new_code", "rings"))
    old_outlines = _deduplicate_shapes(old, "old").select(
        "old", "rings", *aliased_columns(old_area=planar.enclosed_area("rings"))
    )
    overlaps = (
        overlap_areas(
            old_outlines,
            _deduplicate_shapes(new, "new").drop("copies"),
            4 * MIN_CELL_SIZE_M,
        )
        .filter(f"overlap > {min_overlap_m2}")
        .join(old.drop("rings"), "old")
        .join(new.drop("rings"), "new")
    )
    share_expr = "try_divide(overlap, old_area)"
    metric_cols = aliased_columns(
        overlap_m2="overlap",
        share=share_expr,
        residents=f"{share_expr} * old_residents",
    )
    return overlaps.select(
        "record_no", "archive_no", "ordinal", "old_code", "new_code", *metric_cols
    )


def region_simplify(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    tolerance_m: float = 10.0,
    layer: str = "admr.overview",
) -> DataFrame:
    """Load a layer of simplified borders for overview maps, and return per-ring statistics."""
    return _load_simplified_layer(
        spark, source, store, layer, partial(thin_rings, tolerance=tolerance_m)
    )


def region_simplify_shared_borders(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    tolerance_m: float = 10.0,
    layer: str = "admr.seamless",
) -> DataFrame:
    """Load a simplified layer with identical vertices along shared borders, and return per-ring statistics."""
    return _load_simplified_layer(
        spark, source, store, layer, partial(thin_shared_rings, tolerance=tolerance_m)
    )


def _load_simplified_layer(
    spark: SparkSession,
    source: Source,
    store: Target,
    layer: str,
    simplify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    key_cols = ["record_no", "title", "admn_level", "code"]
    shapes = with_columns(
        _read_region_shapes(spark, source),
        title=REGION_NAME,
        admn_level=LEVEL,
        code=REGION_CODE,
    )
    simplified = materialize(
        simplify(shapes.selectExpr(*key_cols, "posexplode(rings) AS (index, ring)"))
    )
    simplified_rings = with_columns(
        simplified, ring="transform(kept, _place -> element_at(ring, _place))"
    )
    regions = simplified_rings.groupBy(key_cols).agg(
        *aliased_columns(rings="sort_array(collect_list(struct(index, ring))).ring")
    )
    features = to_features(
        with_geometry_from_rings(regions),
        layer,
        "record_no",
        "title",
        "struct(admn_level, code)",
    )
    replace_layer(Store.of(spark, store), LayerSpec(layer, omit_nulls=True), features)
    report_cols = aliased_columns(
        ring_no="index + 1",
        n_before="size(ring)",
        n_after="size(kept)",
        max_error_m="max_error",
    )
    return simplified.select("record_no", *report_cols, "kept")
