"""Parking garage layer and analyses, built from GeoJSON documents polled from garage operators."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, union_all
from mapstrata.functions.geometry import point_columns
from mapstrata.functions.typed import finite_or_null, utc_hour
from mapstrata.operators.features import data_struct_excluding, to_features
from mapstrata.operators.fields import apply_field_specs
from mapstrata.operators.geometries import with_lon_lat, with_point
from mapstrata.operators.nearest import nearest
from mapstrata.operators.ordering import descending, distinct_on
from mapstrata.operators.proximity import join_within_distance
from mapstrata.plans.importer import Importer
from mapstrata.plans.register import unit_points
from mapstrata.plans.trees import elm_points, monumental_points
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import parse_feature_collections, readable
from mapstrata.specs import LayerSpec

# Garage feature properties and their types.
PROPERTY_TYPES = {
    "Name": "rdfs:label",
    "PubDate": "rdfs:date",
    "Type": "rdfs:label",
    "State": "rdfs:label",
    "FreeSpaceShort": "rdfs:integer",
    "FreeSpaceLong": "rdfs:integer",
    "ShortCapacity": "rdfs:integer",
    "LongCapacity": "rdfs:integer",
}
COUNT_COLUMNS = (
    "data.FreeSpaceShort AS free_short",
    "data.FreeSpaceLong AS free_long",
    "data.ShortCapacity AS short_capacity",
    "data.LongCapacity AS long_capacity",
)
LATEST_DELIVERY_ORDER = descending("record_no", "ordinal")

_DEFAULT_SPEC = LayerSpec("parking.garage").with_default_types(PROPERTY_TYPES)


def parse_garages(records: DataFrame) -> DataFrame:
    """Parse the garage GeoJSON documents, retaining malformed records."""
    return parse_feature_collections(
        records, list(PROPERTY_TYPES), "STRUCT<type: STRING, coordinates: STRING>"
    )


def garage_reports(parsed: DataFrame, spec: LayerSpec = _DEFAULT_SPEC) -> DataFrame:
    """Explode valid documents into one row per feature, with `ordinal`, `id`, typed properties, `lon` and `lat`."""
    features = readable(parsed).selectExpr(
        "record_no", "posexplode(features) AS (index, feature)"
    )
    position = "IF(feature.geometry.type = 'Point', from_json(feature.geometry.coordinates, 'ARRAY<DOUBLE>'), NULL)"
    flattened = features.selectExpr(
        "record_no",
        "index + 1 AS ordinal",
        "feature.id",
        "feature.properties.*",
        f"{position} AS position",
    )
    with_coords = with_lon_lat(
        flattened,
        finite_or_null("get(position, 0)"),
        finite_or_null("get(position, 1)"),
    )
    return apply_field_specs(with_coords.drop("position"), spec)


def get_dated_reports(parsed: DataFrame) -> DataFrame:
    """Return the reports that have both a garage id and a publication timestamp."""
    return garage_reports(parsed).filter("id IS NOT NULL AND PubDate IS NOT NULL")


def build_garage_features(reports: DataFrame, layer: str) -> DataFrame:
    """Convert reports to point features, using the garage name as the title."""
    points = with_point(reports)
    return to_features(
        points, layer, title="Name", data=data_struct_excluding(points, "id")
    )


GARAGES_IMPORTER = Importer(
    layers=(_DEFAULT_SPEC.name,),
    reads=("garage_file",),
    extract=lambda inputs: parse_garages(inputs.records("garage_file")),
    shape=lambda parsed, spec: build_garage_features(
        garage_reports(parsed, spec), spec.name
    ),
    field_types=PROPERTY_TYPES,
)


def parking_garage_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load layer `parking.garage`: every car park with its state, capacity and free spaces."""
    attribute_columns = [
        "id",
        "title",
        "data.Type AS type",
        "data.State AS state",
        "data.PubDate AS pub_date",
    ]
    garages = GARAGES_IMPORTER.run(spark, source, store)
    return garages.selectExpr(
        "record_no", "ordinal", *attribute_columns, *COUNT_COLUMNS, *point_columns()
    )


def get_garage_locations(inputs: Inputs) -> DataFrame:
    """Return each `garage_id` with `near_lon` and `near_lat` from its last delivered feature that has a point."""
    points = garage_reports(GARAGES_IMPORTER.extract(inputs)).filter(
        "id IS NOT NULL AND lon IS NOT NULL"
    )
    return distinct_on(points, ["id"], LATEST_DELIVERY_ORDER).select(
        aliased_columns(garage_id="id", near_lon="lon", near_lat="lat")
    )


def get_occupancy_reports(inputs: Inputs) -> DataFrame:
    """Return short-stay `occupancy` (0 to 1) from the feed, keeping the last report per garage and timestamp."""
    reports = get_dated_reports(parse_garages(inputs.records("garage_feed")))
    valid_reports = distinct_on(
        reports, ["id", "PubDate"], LATEST_DELIVERY_ORDER
    ).filter("State = 'ok' AND FreeSpaceShort IS NOT NULL AND ShortCapacity > 0")
    occupancy = "greatest(0D, least(1D, 1 - FreeSpaceShort / ShortCapacity))"
    return valid_reports.select(
        "id",
        *aliased_columns(
            pub_date="PubDate", occupancy=occupancy, is_full="FreeSpaceShort <= 0"
        ),
    )


def garage_occupancy_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate occupancy statistics per garage and UTC hour of day."""
    occupancy_aggs = aliased_columns(
        n_reports="count(*)",
        mean_occupancy="avg(occupancy)",
        max_occupancy="max(occupancy)",
        share_full="count_if(is_full) / count(*)",
    )
    return (
        get_occupancy_reports(Inputs.of(spark, source))
        .groupBy("id", *aliased_columns(hour=utc_hour("pub_date")))
        .agg(*occupancy_aggs)
    )


def layer_radius_search(
    spark: SparkSession, source: Source, radius_m: float = 150.0
) -> DataFrame:
    """Find the units, elms and monumental trees within `radius_m` of each garage."""
    inputs = Inputs.of(spark, source)
    features = union_all(
        points.select(
            "lon", "lat", *aliased_columns(layer=f"'{layer}'", object_no=id_column)
        )
        for layer, points, id_column in (
            ("bag.vbo", unit_points(inputs), "id"),
            ("trees.elm", elm_points(inputs), "record_no"),
            ("trees.monumental", monumental_points(inputs), "record_no"),
        )
    )
    pairs = join_within_distance(features, get_garage_locations(inputs), radius_m)
    return pairs.select("garage_id", "layer", "object_no", "distance_m")


def nearest_garages(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Find the `k` nearest garages to each unit, with no distance limit."""
    inputs = Inputs.of(spark, source)
    ranked = nearest(
        unit_points(inputs).select("id", "lon", "lat"),
        "id",
        get_garage_locations(inputs),
        "garage_id",
        k,
    )
    return ranked.select("id", "rank", "garage_id", "distance_m")
