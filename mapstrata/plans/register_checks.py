"""Data quality checks for register records that the import silently drops, deduplicates or loads with errors."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, union_all, with_columns
from mapstrata.functions.keys import address_key
from mapstrata.functions.rings import (
    contains,
    has_valid_rings,
    shape_segments,
    distance_to_segment,
)
from mapstrata.functions.sql import struct_of
from mapstrata.functions.typed import finite_or_null
from mapstrata.operators.joins import look_up
from mapstrata.plans.importer import write_table
from mapstrata.plans.register import UNIT, get_unit_building_links, unit_points
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source

_VERSIONED_TABLES = ("buildings", "address_objects", "addresses", "streets", "towns")
_GEOMETRY_WITHOUT_NAN = {
    "geopunt": f"IF(geopunt IS NULL, NULL, {struct_of(**{axis: finite_or_null(f'geopunt.{axis}') for axis in 'xyz'})})",
    "geovlak": f"transform(geovlak, _ring -> transform(_ring, _p -> transform(_p, _v -> {finite_or_null('_v')})))",
}


def _count_resolved_links(
    df: DataFrame, keys: list[str], foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the length of the longest resolvable foreign key chain per key, given each parent's `n_links`."""
    parents = parents.selectExpr(f"identificatie AS {foreign_key}", "n_links")
    joined = look_up(df.select(*keys, foreign_key), parents, foreign_key, "left")
    return joined.groupBy(*keys).agg(
        *aliased_columns(n_links="coalesce(max(n_links) + 1, 0)")
    )


def register_dropped_objects(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Return the units, berths and pitches dropped by the import, with the first failed lookup as the reason.

    Their source rows are written to the table `quarantine/address_objects`.
    """
    inputs = Inputs.of(spark, source)
    objects = inputs.table("address_objects")
    key_columns = ["objecttype", "identificatie"]
    towns = inputs.table("towns").selectExpr("identificatie", "0 AS n_links").distinct()
    streets = _count_resolved_links(
        inputs.table("streets"), ["identificatie"], "gerelateerdewoonplaats", towns
    )
    addresses = _count_resolved_links(
        inputs.table("addresses"),
        ["identificatie"],
        "gerelateerdeopenbareruimte",
        streets,
    )
    link_counts = _count_resolved_links(objects, key_columns, "hoofdadres", addresses)
    units_with_usage = (
        inputs.table("unit_usages")
        .selectExpr("identificatie", "true AS has_usage")
        .distinct()
    )
    reason_expr = f"""IF(objecttype = '{UNIT}' AND has_usage IS NULL, 'no_usage',
        CASE n_links WHEN 0 THEN 'no_address' WHEN 1 THEN 'no_street' WHEN 2 THEN 'no_town' END)"""
    with_reason = link_counts.join(units_with_usage, "identificatie", "left").select(
        *key_columns, *aliased_columns(reason=reason_expr)
    )
    dropped = objects.join(with_reason.filter("reason IS NOT NULL"), key_columns)
    quarantined = write_table(spark, store, "quarantine/address_objects", dropped)
    return quarantined.selectExpr(
        "objecttype", "identificatie AS id", "reason"
    ).distinct()


def _summarize_conflicts(table_name: str, df: DataFrame) -> DataFrame:
    # Find duplicate ids first, so that only their rows need a full column comparison, including geometry.
    duplicate_ids = (
        df.groupBy("identificatie").count().filter("count > 1").select("identificatie")
    )
    geometry_exprs = {
        column: expr
        for column, expr in _GEOMETRY_WITHOUT_NAN.items()
        if column in df.columns
    }
    versions = (
        with_columns(look_up(df, duplicate_ids, "identificatie"), **geometry_exprs)
        .groupBy(*df.columns)
        .count()
    )
    diff_exprs = ", ".join(
        f"IF(min(struct({column})) != max(struct({column})), '{column}', NULL)"
        for column in sorted(set(df.columns) - {"identificatie"})
    )
    aggregations = aliased_columns(
        n_rows="sum(count)",
        n_versions="count(*)",
        differing=f"concat_ws(',', {diff_exprs})",
    )
    return versions.groupBy(
        *aliased_columns(source_table=f"'{table_name}'", id="identificatie")
    ).agg(*aggregations)


def register_version_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate register ids with their number of distinct versions and the columns that differ."""
    inputs = Inputs.of(spark, source)
    return union_all(
        _summarize_conflicts(table_name, inputs.table(table_name))
        for table_name in _VERSIONED_TABLES
    )


def address_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Report postcode and house number keys that match multiple addresses and are therefore ambiguous in lookups."""
    key_expr = address_key(
        "postcode", "huisnummer", "huisletter", "huisnummertoevoeging"
    )
    addresses = (
        Inputs.of(spark, source)
        .table("addresses")
        .filter("postcode IS NOT NULL AND huisnummer IS NOT NULL")
    )
    aggregations = aliased_columns(
        n_addresses="count(DISTINCT identificatie)",
        n_numbers="count(DISTINCT huisnummer)",
        first_id="min(identificatie)",
        last_id="max(identificatie)",
    )
    return (
        addresses.groupBy(*aliased_columns(address_key=key_expr))
        .agg(*aggregations)
        .filter("n_addresses > 1")
    )


def units_outside_buildings(
    spark: SparkSession, source: Source, tolerance_m: float = 0.1
) -> DataFrame:
    """Report units whose point lies more than `tolerance_m` outside every footprint of their linked buildings."""
    inputs = Inputs.of(spark, source)
    footprints = inputs.table("buildings").filter(has_valid_rings("geovlak"))
    footprints = footprints.selectExpr(
        "identificatie AS building", "geovlak"
    ).distinct()
    pairs = look_up(
        get_unit_building_links(inputs).distinct(), unit_points(inputs), "id"
    ).join(footprints, "building")
    # A building can contain many units, so repartition to avoid skew in the distance calculation.
    pairs = pairs.repartition("id", "building")
    edge_distance_expr = f"array_min(transform(sides, _side -> {distance_to_segment('_side', 'x', 'y')}))"
    distance_expr = f"IF({contains('sides', 'x', 'y')}, 0D, {edge_distance_expr})"
    with_distance = with_columns(
        with_columns(pairs, sides=shape_segments("geovlak")), distance=distance_expr
    )
    aggregations = aliased_columns(
        n_buildings="count(DISTINCT building)", distance_m="min(distance)"
    )
    return (
        with_distance.groupBy("id")
        .agg(*aggregations)
        .filter(f"distance_m > {tolerance_m}")
    )
