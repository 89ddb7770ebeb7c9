"""Import and analyse the elm inventory and the list of monumental trees."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import evaluate_once, aliased_columns
from mapstrata.functions.geometry import point_columns
from mapstrata.functions.typed import typed_date, typed_number
from mapstrata.functions.wkt import point_from_wkt
from mapstrata.operators.density import dbscan
from mapstrata.operators.features import to_features
from mapstrata.operators.fields import apply_field_specs
from mapstrata.operators.geometries import with_lon_lat, with_point
from mapstrata.operators.proximity import join_within_distance
from mapstrata.plans.importer import Importer
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import readable
from mapstrata.specs import LayerSpec

_PLANTING_YEAR = f"year({typed_date('plantjaar')}) AS planted"


def _locate_elms(parsed: DataFrame) -> DataFrame:
    return with_lon_lat(readable(parsed), typed_number("lon"), typed_number("lat"))


def _locate_monumental_trees(parsed: DataFrame) -> DataFrame:
    return (
        evaluate_once(readable(parsed), point=point_from_wkt("wkt"))
        .select("*", "point.*")
        .drop("point", "wkt")
    )


def _build_tree_features(
    trees: DataFrame, spec: LayerSpec, species_column: str
) -> DataFrame:
    typed_trees = apply_field_specs(
        with_point(trees).drop("dataset", "file_name"), spec
    )
    return to_features(typed_trees, spec.name, "objectnummer", species_column)


ELMS_IMPORTER = Importer(
    layers=("trees.elm",),
    reads=("elm_csv",),
    extract=lambda inputs: inputs.csv("elm_csv"),
    shape=lambda parsed, spec: _build_tree_features(
        _locate_elms(parsed), spec, "soort"
    ),
    field_types={
        "soort": "rdfs:label",
        "plantjaar": "xsd:date",
        "stamdiameter": "xsd:integer",
        "hoogte": "xsd:integer",
    },
)
MONUMENTAL_TREES_IMPORTER = Importer(
    layers=("trees.monumental",),
    reads=("monumental_csv",),
    extract=lambda inputs: inputs.csv("monumental_csv"),
    shape=lambda parsed, spec: _build_tree_features(
        _locate_monumental_trees(parsed), spec, "boomsoort"
    ),
    field_types={
        "plantjaar": "xsd:date",
        "stamdiameter": "xsd:integer",
        "stamomtrek": "xsd:integer",
    },
)


def elm_tree_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load the elm inventory into the `trees.elm` layer as points, using the species as the title."""
    return ELMS_IMPORTER.run(spark, source, store).selectExpr(
        "record_no", "title", "data.*", *point_columns()
    )


def monumental_tree_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load layer `trees.monumental`: every monumental tree as a point, titled by its species."""
    return MONUMENTAL_TREES_IMPORTER.run(spark, source, store).selectExpr(
        "record_no", "title", "data.*", *point_columns()
    )


def elm_points(inputs: Inputs) -> DataFrame:
    """Return the elms that have coordinates, with the planting year in `planted`."""
    elms = _locate_elms(inputs.csv("elm_csv"))
    return elms.filter("lon IS NOT NULL").selectExpr(
        "record_no", "lon", "lat", _PLANTING_YEAR
    )


def monumental_points(inputs: Inputs) -> DataFrame:
    """Return the monumental trees that have coordinates, with the planting year in `planted`."""
    trees = _locate_monumental_trees(inputs.csv("monumental_csv"))
    return trees.filter("lon IS NOT NULL").selectExpr(
        "record_no", "lon", "lat", _PLANTING_YEAR
    )


def tree_register_match(
    spark: SparkSession, source: Source, max_distance_m: float = 3.0
) -> DataFrame:
    """Match each monumental tree to the nearest inventory elm within `max_distance_m`, as a possible duplicate."""
    inputs = Inputs.of(spark, source)
    locations = elm_points(inputs).groupBy(
        *aliased_columns(near_lon="lon", near_lat="lat")
    )
    locations = locations.agg(
        *aliased_columns(
            n_elms="count(*)",
            elm="min(record_no)",
            elm_planted="min_by(planted, record_no)",
        )
    )
    candidates = join_within_distance(
        monumental_points(inputs), locations, max_distance_m, "left"
    )
    nearest = "min(struct(distance_m, elm, planted = elm_planted AS same_year))"
    matched = candidates.groupBy("record_no").agg(
        *aliased_columns(n_candidates="coalesce(sum(n_elms), 0)", nearest=nearest)
    )
    return matched.selectExpr(
        "record_no",
        "n_candidates",
        "nearest.elm AS elm_record_no",
        "nearest.distance_m",
        "nearest.same_year",
    )


def elm_stands(
    spark: SparkSession, source: Source, radius_m: float = 15.0, min_elms: int = 4
) -> DataFrame:
    """Find dense stands of elms, through which elm disease can spread from tree to tree."""
    stands = dbscan(
        elm_points(Inputs.of(spark, source)), "record_no", radius_m, min_elms
    )
    return stands.withColumnRenamed("cluster", "stand_id")
