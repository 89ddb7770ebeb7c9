"""Load parking areas and ticket machines with WKT geometries from OData feeds or row XML."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import (
    evaluate_once,
    aliased_columns,
    materialize,
    union_all,
    with_columns,
)
from mapstrata.functions import geometry
from mapstrata.functions.keys import composite_key
from mapstrata.functions.rings import fingerprint
from mapstrata.functions.sql import literal
from mapstrata.functions.text import is_blank
from mapstrata.functions.typed import is_valid_at, typed_integer, typed_local_time
from mapstrata.functions.wkt import srid_from_wkt
from mapstrata.operators.containment import ShapeIndex
from mapstrata.operators.features import to_attachments, to_features
from mapstrata.operators.fields import filter_not_null
from mapstrata.operators.geometries import with_point, with_parsed_wkt
from mapstrata.operators.grid import MIN_CELL_SIZE_DEGREES
from mapstrata.operators.intervals import merge_periods
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import suffix_duplicates
from mapstrata.plans.importer import Importer, write_table_with_rejects
from mapstrata.plans.register import unit_points
from mapstrata.sinks.layers import replace_layer
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.datasets import XML_TAGS
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import (
    UNREADABLE,
    parse_odata,
    parse_odata_fields,
    parse_odata_with_types,
    parse_row_fields,
    parse_xml_rows,
    readable,
)
from mapstrata.specs import LayerSpec

AREAS_LAYER = "parking.areas"
DEFAULT_MOMENT = datetime(2021, 10, 29, 14)

_KEY_FIELDS = ("areamanagerid", "areaid")
_WKT_FIELD = "areageometryastext"
_ROW_KEY = composite_key(*(f"attributes.{field}" for field in _KEY_FIELDS))
_ROW_WKT = f"attributes.{_WKT_FIELD}"
_MACHINE_FIELDS = """
    SELLINGPOINTGEOMETRY_ID AreaManagerId SellingPointId StartDateSellingPoint EndDateSellingPoint SellingPointDesc
    SellingPointGeometryTxt
""".split()


def attributes_without(*names: str) -> str:
    """Return a SQL expression for the `attributes` map without the given keys, such as the id or geometry field."""
    return f"map_filter(attributes, (_name, _value) -> _name NOT IN ({', '.join(map(literal, names))}))"


def _parse_area_rows(inputs: Inputs, *fields: str) -> DataFrame:
    return parse_row_fields(inputs.records("area_rows"), fields)


def _with_outlines(rows: DataFrame) -> DataFrame:
    """Add `area_key` and `parts` to the parsed rows. Geometry collections are reduced to their polygons."""
    return with_columns(
        with_parsed_wkt(rows, _ROW_WKT).drop("geojson"),
        area_key=_ROW_KEY,
        parts=geometry.polygons_only("parts"),
        problem="coalesce(problem, IF(parts IS NULL, 'no geometry', NULL))",
    )


def _extract_area_outlines(inputs: Inputs) -> DataFrame:
    """Extract area outlines, keeping every attribute except the WKT field."""
    outlines = _with_outlines(parse_xml_rows(inputs.records("area_rows")))
    return with_columns(outlines, attributes=attributes_without(_WKT_FIELD))


def _assign_area_ids(outlines: DataFrame) -> DataFrame:
    """Assign an `id` to each readable row. Rows without a geometry also consume a sequence number."""
    return suffix_duplicates(
        outlines.filter(f"NOT problem <=> '{UNREADABLE}'"), "area_key", "record_no"
    )


def _build_row_features(outlines: DataFrame, spec: LayerSpec) -> DataFrame:
    areas = filter_not_null(_assign_area_ids(outlines), "parts")
    areas = with_columns(areas, geometry=geometry.parts_to_geometry("parts"))
    return to_features(areas, spec.name, title="attributes.areaid", data="attributes")


def get_entry_outlines(parsed: DataFrame) -> DataFrame:
    """Return readable area entries with a `geometry` that keeps its original type and is null for invalid WKT."""
    entries = with_parsed_wkt(readable(parsed), "attributes.AreaGeometryTxt")
    return evaluate_once(
        entries, geometry=geometry.parts_to_geometry("parts", "geojson")
    )


def _build_entry_features(parsed: DataFrame, spec: LayerSpec) -> DataFrame:
    data_expr = attributes_without("AREAGEOMETRY_ID", "AreaGeometryTxt")
    return to_features(
        get_entry_outlines(parsed),
        spec.name,
        "attributes.AREAGEOMETRY_ID",
        "attributes.AreaId",
        data_expr,
    )


def _build_machine_features(parsed: DataFrame, spec: LayerSpec) -> DataFrame:
    entries = with_parsed_wkt(readable(parsed), "attributes.SellingPointGeometryTxt")
    positions_expr = "IF(parts.type IN ('Point', 'MultiPoint'), parts.points, NULL)"
    machines = entries.selectExpr(
        "*", f"posexplode_outer({positions_expr}) AS (index, position)"
    ).select(
        "record_no",
        *aliased_columns(
            ordinal="coalesce(index + 1, 0)",
            id=typed_integer("attributes.SELLINGPOINTGEOMETRY_ID"),
            area_manager_id=typed_integer("attributes.AreaManagerId"),
            selling_point_id=typed_integer("attributes.SellingPointId"),
            start_date=f"date({typed_local_time('attributes.StartDateSellingPoint')})",
            end_date=f"date({typed_local_time('attributes.EndDateSellingPoint')})",
            description="attributes.SellingPointDesc",
            lon="position[0]",
            lat="position[1]",
        ),
    )
    return to_features(with_point(machines), spec.name, title="description")


AREA_ROWS_IMPORTER = Importer(
    (AREAS_LAYER,), ("area_rows",), _extract_area_outlines, _build_row_features
)
AREA_ODATA_IMPORTER = Importer(
    layers=(AREAS_LAYER,),
    reads=("area_entries",),
    extract=lambda inputs: parse_odata(inputs.records("area_entries")),
    shape=_build_entry_features,
)
MACHINES_IMPORTER = Importer(
    layers=("parking.machines",),
    reads=("selling_point_entries",),
    extract=lambda inputs: parse_odata_fields(
        inputs.records("selling_point_entries"), _MACHINE_FIELDS
    ),
    shape=_build_machine_features,
)


def parking_area_row_layer(
    spark: SparkSession, source: Source, store: Target = None, layer: str = AREAS_LAYER
) -> DataFrame:
    """Load parking areas from row XML. Duplicate (manager, area) keys are numbered in document order."""
    period_cols = ["data.startdatearea AS start_date", "data.enddatearea AS end_date"]
    areas = AREA_ROWS_IMPORTER.into(layer).run(spark, source, store)
    return areas.selectExpr(
        "record_no", "id", "title", *period_cols, *geometry.geometry_columns()
    )


def parking_area_odata_layer(
    spark: SparkSession, source: Source, store: Target = None, layer: str = AREAS_LAYER
) -> DataFrame:
    """Load parking areas from their OData feed, with all attributes as strings."""
    attribute_cols = [
        "data.AreaManagerId AS area_manager_id",
        "data.AreaId AS area_id",
        "data.StartDateArea AS start_date",
        "data.EndDateArea AS end_date",
    ]
    areas = AREA_ODATA_IMPORTER.into(layer).run(spark, source, store)
    return areas.selectExpr(
        "record_no", "id", "title", *attribute_cols, *geometry.geometry_columns()
    )


def selling_point_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load layer `parking.machines`: one point per ticket machine position, or one object without if it has none."""
    return MACHINES_IMPORTER.run(spark, source, store).selectExpr(
        "record_no", "ordinal", "data.*", *geometry.point_columns()
    )


def odata_feed_attributes(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """List each OData entry's attributes and their declared types, for exploring a feed with an unknown schema."""

    def explode_attributes(parsed: DataFrame) -> DataFrame:
        exploded = readable(parsed).selectExpr(
            "record_no", "dataset", "posexplode(attributes) AS (index, child)"
        )
        attributes = exploded.selectExpr(
            "record_no", "index + 1 AS ordinal", "dataset", "child.*"
        )
        return attributes.filter("NOT endswith(attribute, 'Gml')")

    feeds = Inputs.of(spark, source).records(
        *(dataset for dataset, tag in XML_TAGS.items() if tag == "entry")
    )
    return write_table_with_rejects(
        spark,
        store,
        "odata_attributes",
        parse_odata_with_types(feeds),
        explode_attributes,
    )


def wkt_to_geojson(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each parking area row's WKT to GeoJSON. `status` distinguishes missing from unparseable WKT."""
    rows = with_parsed_wkt(
        with_columns(
            readable(_parse_area_rows(Inputs.of(spark, source), _WKT_FIELD)),
            wkt=_ROW_WKT,
        ),
        "wkt",
    )
    converted = with_columns(
        rows,
        status="CASE WHEN wkt IS NULL THEN 'absent' WHEN parts IS NULL THEN 'unreadable' ELSE 'ok' END",
        srid=f"IF(parts IS NULL, NULL, {srid_from_wkt('wkt')})",
        geometry=geometry.parts_to_geometry("parts", "geojson"),
    )
    return converted.selectExpr(
        "record_no", "status", "srid", *geometry.geometry_columns()
    )


def collection_homogenize(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each parking area row's geometry to the simplest type that can represent its members."""
    rows = filter_not_null(
        with_parsed_wkt(
            readable(_parse_area_rows(Inputs.of(spark, source), _WKT_FIELD)), _ROW_WKT
        ),
        "parts",
    )
    return with_columns(rows, simplest=geometry.homogenize("parts")).select(
        "record_no",
        *aliased_columns(old_type="parts.type", new_type="simplest.type"),
        *aliased_columns(
            **{
                f"n_{geom_type}_members": f"size(parts.{geom_type}s)"
                for geom_type in ("point", "line", "polygon")
            }
        ),
        *aliased_columns(geojson=geometry.parts_to_geojson("simplest")),
    )


def parking_validity_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each area's validity intervals into contiguous periods, with the peak number of concurrent outlines."""
    time_fields = {"valid_from": "startdatearea", "valid_to": "enddatearea"}
    rows = readable(
        _parse_area_rows(Inputs.of(spark, source), *_KEY_FIELDS, *time_fields.values())
    )
    time_exprs = {
        name: typed_local_time(f"attributes.{field}")
        for name, field in time_fields.items()
    }
    intervals = evaluate_once(rows, area_key=_ROW_KEY, **time_exprs)
    valid_intervals = intervals.filter(
        "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
    )
    return merge_periods(
        valid_intervals, "area_key", "valid_from", "valid_to"
    ).withColumnRenamed("n_intervals", "n_records")


def parking_payment_attach(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    moment: datetime = DEFAULT_MOMENT,
) -> DataFrame:
    """Return the payment methods each area accepts at `moment`. Areas without outlines are not on the map.

    The methods are stored in the `parking.payment` layer, attached to the first outline of each area.
    """
    inputs = Inputs.of(spark, source)
    rows = readable(_parse_area_rows(inputs, *_KEY_FIELDS))
    outline_counts = rows.groupBy(*aliased_columns(area_key=_ROW_KEY)).agg(
        *aliased_columns(n_outlines="count(*)")
    )
    payments = with_columns(
        readable(inputs.csv("payment_csv")),
        is_current=is_valid_at(
            "StartDatePaymentMethod", "EndDatePaymentMethod", moment
        ),
    )
    payment_cols = aliased_columns(
        area_key=composite_key("AreaManagerId", "AreaId"),
        method=f"IF(is_current AND NOT {is_blank('PaymentMethod')}, upper(trim(PaymentMethod)), NULL)",
        at_exit="coalesce(is_current AND PaymentAtExit = '1', false)",
    )
    aggregations = aliased_columns(
        methods="nullif(array_join(sort_array(collect_set(method)), ','), '')",
        pay_at_exit="any(at_exit)",
    )
    methods = materialize(
        payments.select(payment_cols).groupBy("area_key").agg(*aggregations)
    )
    spec = LayerSpec("parking.payment", omit_nulls=True)
    replace_layer(
        Store.of(spark, store),
        spec,
        to_attachments(methods, spec.name, AREAS_LAYER, "area_key"),
    )
    return outline_counts.join(methods, "area_key", "full").fillna(
        {"n_outlines": 0, "pay_at_exit": False}
    )


def units_in_parking_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Count the units in each parking area, and those exclusive to it, as a measure of permit demand.

    Outlines and unit points are deduplicated before the spatial join, then weighted by their duplicate counts.
    """
    inputs = Inputs.of(spark, source)
    fingerprint_expr = f"IF(parts.type IN ('Polygon', 'MultiPolygon'), {fingerprint('parts.polygons')}, NULL) AS outline"
    outlines = _with_outlines(_parse_area_rows(inputs, *_KEY_FIELDS, _WKT_FIELD))
    outlines = materialize(
        outlines.selectExpr(
            "record_no", "area_key", "problem", "parts.polygons", fingerprint_expr
        )
    )
    unique_outlines = filter_not_null(outlines, "outline").groupBy("outline")
    unique_outlines = unique_outlines.agg(
        *aliased_columns(copies="count(*)", polygons="first(polygons)")
    )
    polygons = unique_outlines.selectExpr(
        "outline", "copies", "explode(polygons) AS rings"
    )
    points = (
        unit_points(inputs).groupBy("lon", "lat").agg(*aliased_columns(n="count(*)"))
    )
    matches = materialize(
        ShapeIndex.build(polygons, MIN_CELL_SIZE_DEGREES)
        .locate(points, "lon", "lat")
        .distinct()
    )

    areas_per_point = matches.groupBy("lon", "lat", "n").agg(
        *aliased_columns(n_areas="sum(copies)", outline="min(outline)")
    )
    exclusive_units = areas_per_point.filter("n_areas = 1").selectExpr(
        "outline", "n AS n_exclusive"
    )
    counts = union_all(
        [matches.selectExpr("outline", "n AS n_units"), exclusive_units]
    ).groupBy("outline")
    counts = counts.agg(
        *aliased_columns(n_units="sum(n_units)", n_exclusive="sum(n_exclusive)")
    )
    areas = filter_not_null(_assign_area_ids(outlines), "outline").select(
        "record_no", "id", "outline"
    )
    return (
        look_up(areas, counts, "outline", "left")
        .drop("outline")
        .fillna(0, ["n_units", "n_exclusive"])
    )
