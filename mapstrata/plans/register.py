"""Denormalize the building and address register into one row per object, and load its four object layers.

Source tables may contain duplicate rows and conflicting rows for an id. Deduplication keeps the first row in ascending
sort order, so the result never depends on input order. Each table is reduced to one row per id before it is joined,
which gives the same result as deduplicating afterwards and avoids join fan-out.

Any number of rows can reference a town, street or building, so those joins can split skewed keys. Ids and main
addresses are nearly unique, so their joins preserve the existing partitioning.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.functions.geometry import geojson_text, geometry_columns, point_columns
from mapstrata.functions.keys import address_key
from mapstrata.functions.projection import grid_to_lon_lat
from mapstrata.functions.rings import bounds, is_valid_point, has_valid_rings
from mapstrata.functions.sql import struct_of
from mapstrata.operators.collecting import collect_ids
from mapstrata.operators.features import to_features
from mapstrata.operators.geometries import reproject_column, with_point
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import ascending, distinct_on
from mapstrata.plans.importer import Importer
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source

UNIT = "verblijfsobject"
BERTH = "ligplaats"
PITCH = "standplaats"

# Replace the register's sentinel values for an unknown construction year or floor area with null.
YEAR_OR_NULL = "IF(bouwjaar IN (1005, 9999), NULL, bouwjaar)"
AREA_OR_NULL = "IF(oppervlakte IN (1, 999999), NULL, oppervlakte)"

_ADDRESS_TABLES = ("address_objects", "addresses", "streets", "towns")
_ADDRESS_COLUMNS = (
    "straat",
    "huisnummer",
    "huisletter",
    "toevoeging",
    "postcode",
    "postcode_huisnummer",
    "woonplaats",
)
_EXTENT_COLUMNS = ("n_points", "west", "south", "east", "north")
_POLYGON = struct_of(
    type="'Polygon'",
    **{name: name for name in _EXTENT_COLUMNS},
    geojson=geojson_text("'Polygon'", "rings"),
)
_OUTLINE_GEOMETRY = f"IF(rings IS NULL, NULL, {_POLYGON}) AS geometry"


def unit_rows(inputs: Inputs) -> DataFrame:
    """Return all unit rows, with `x` and `y` both null where the point is missing or invalid."""
    coordinate_exprs = {
        axis: f"IF({is_valid_point('geopunt')}, geopunt.{axis}, NULL)" for axis in "xy"
    }
    units = inputs.table("address_objects").filter(f"objecttype = '{UNIT}'")
    return units.select(
        "status",
        "oppervlakte",
        "hoofdadres",
        *aliased_columns(id="identificatie", **coordinate_exprs),
    )


def unit_points(inputs: Inputs) -> DataFrame:
    """Return each unit's minimum (`x`, `y`) point and its `lon`, `lat`. Units without a point are dropped."""
    min_points = (
        unit_rows(inputs)
        .filter("x IS NOT NULL")
        .groupBy("id")
        .agg(*aliased_columns(point="min(struct(x, y))"))
    )
    return with_columns(min_points.select("id", "point.*"), **grid_to_lon_lat("x", "y"))


def get_unit_areas(inputs: Inputs) -> DataFrame:
    """Return each unit's minimum known floor `area`, or null if it has none."""
    return (
        unit_rows(inputs)
        .groupBy("id")
        .agg(*aliased_columns(area=f"min({AREA_OR_NULL})"))
    )


def unit_usages(inputs: Inputs) -> DataFrame:
    """Collect each unit's distinct non-null `usages`. The register has only about ten usage types."""
    usages = inputs.table("unit_usages").groupBy(*aliased_columns(id="identificatie"))
    return usages.agg(*aliased_columns(usages="collect_set(gebruiksdoel)"))


def get_unit_building_links(inputs: Inputs) -> DataFrame:
    """Return all links from a unit `id` to a `building`, including duplicates."""
    return inputs.table("unit_buildings").selectExpr(
        "identificatie AS id", "gerelateerdpand AS building"
    )


def full_addresses(inputs: Inputs, only_of: DataFrame | None = None) -> DataFrame:
    """Return one complete address per `hoofdadres`, dropping addresses with no matching street or town.

    If `only_of` is given, addresses are first filtered to those its rows reference, to avoid unnecessary work.
    """
    towns = (
        inputs.table("towns")
        .groupBy(*aliased_columns(town="identificatie"))
        .agg(*aliased_columns(woonplaats="min(woonplaatsnaam)"))
    )
    streets = inputs.table("streets").select(
        aliased_columns(
            street="identificatie",
            straat="openbareruimtenaam",
            town="gerelateerdewoonplaats",
        )
    )
    streets_with_town = (
        streets.join(F.broadcast(towns), "town")
        if inputs.is_small("towns")
        else look_up(streets, towns, "town")
    )
    streets = distinct_on(
        streets_with_town, ["street"], ascending("straat", "woonplaats")
    )
    addresses = with_columns(
        inputs.table("addresses"),
        hoofdadres="identificatie",
        street="gerelateerdeopenbareruimte",
        toevoeging="huisnummertoevoeging",
        postcode_huisnummer=address_key(
            "postcode", "huisnummer", "huisletter", "huisnummertoevoeging"
        ),
    )
    if only_of is not None:
        addresses = addresses.join(
            only_of.select("hoofdadres"), "hoofdadres", "left_semi"
        )
    return distinct_on(
        look_up(addresses, streets, "street").select("hoofdadres", *_ADDRESS_COLUMNS),
        ["hoofdadres"],
    )


def collect_building_ids(inputs: Inputs) -> DataFrame:
    """Collect `pand_ids` per unit. A building id appears once per matching pair of link row and building row."""
    building_counts = (
        inputs.table("buildings")
        .groupBy(*aliased_columns(building="identificatie"))
        .agg(*aliased_columns(copies="count(*)"))
    )
    return collect_ids(
        look_up(get_unit_building_links(inputs), building_counts, "building"),
        ["id"],
        "building",
        "pand_ids",
    )


def _deduplicate_with_outline(
    df: DataFrame, sort_columns: tuple[str, ...]
) -> DataFrame:
    """Keep the first row per id by `sort_columns` and then extent, adding `geovlak` in lon/lat as `rings`."""
    reprojected = reproject_column(
        with_columns(df, rings=f"IF({has_valid_rings('geovlak')}, geovlak, NULL)"),
        "rings",
    )
    flattened = with_columns(reprojected, positions="flatten(rings)")
    # Use a hash to break ties between polygons with the same extent, to avoid shuffling the polygon itself.
    with_extent = with_columns(
        flattened,
        n_points="array_size(positions)",
        **bounds("positions"),
        tie="xxhash64(geovlak)",
    )
    return distinct_on(
        with_extent, ["id"], ascending(*sort_columns, *_EXTENT_COLUMNS, "tie")
    ).drop("positions", "tie")


def get_current_buildings(inputs: Inputs) -> DataFrame:
    """Deduplicate buildings by id. `n_points` and the bounds are null if the footprint is missing."""
    buildings = inputs.table("buildings").selectExpr(
        "identificatie AS id", "pandstatus AS status", "bouwjaar", "geovlak"
    )
    return _deduplicate_with_outline(buildings, ("status", "bouwjaar"))


def get_building_points(inputs: Inputs) -> DataFrame:
    """Return the bounding box centre (`lon`, `lat`) and `year`, if known, of each building with a footprint."""
    with_footprint = get_current_buildings(inputs).filter("n_points IS NOT NULL")
    return with_footprint.select(
        aliased_columns(
            lon="(west + east) / 2", lat="(south + north) / 2", year=YEAR_OR_NULL
        )
    )


def building_view(inputs: Inputs) -> DataFrame:
    """Return one row per building with its footprint. Rings are never closed or repaired."""
    return get_current_buildings(inputs).selectExpr(
        "id", "status", "bouwjaar", _OUTLINE_GEOMETRY
    )


def get_addressed_units(inputs: Inputs) -> DataFrame:
    """Return one row per unit that has a usage row and a complete address, with `lon` and `lat`."""
    units = with_columns(unit_rows(inputs), **grid_to_lon_lat("x", "y")).join(
        full_addresses(inputs), "hoofdadres"
    )
    deduplicated = distinct_on(
        units.select("id", "status", "oppervlakte", *_ADDRESS_COLUMNS, "lon", "lat"),
        ["id"],
    )
    usages = inputs.table("unit_usages").groupBy(*aliased_columns(id="identificatie"))
    return deduplicated.join(
        usages.agg(*aliased_columns(gebruiksdoel="min(gebruiksdoel)")), "id"
    )


def unit_view(inputs: Inputs) -> DataFrame:
    """Return the addressed units with their building ids."""
    units = with_point(
        get_addressed_units(inputs).join(collect_building_ids(inputs), "id", "left")
    )
    return units.select(
        "id",
        "pand_ids",
        "status",
        "gebruiksdoel",
        "oppervlakte",
        *_ADDRESS_COLUMNS,
        "geometry",
    )


def site_view(inputs: Inputs, objecttype: str) -> DataFrame:
    """Return one row per berth or pitch that has a complete address."""
    sites = inputs.table("address_objects").filter(f"objecttype = '{objecttype}'")
    sites = sites.selectExpr("identificatie AS id", "status", "hoofdadres", "geovlak")
    with_address = sites.join(full_addresses(inputs, only_of=sites), "hoofdadres")
    deduplicated = _deduplicate_with_outline(
        with_address, ("status", *_ADDRESS_COLUMNS)
    )
    return deduplicated.selectExpr("id", "status", *_ADDRESS_COLUMNS, _OUTLINE_GEOMETRY)


def _build_importer(
    layer: str,
    source_tables: tuple[str, ...],
    build_view: Callable[[Inputs], DataFrame],
) -> Importer:
    return Importer(
        (layer,),
        source_tables,
        build_view,
        lambda df, spec: to_features(df, spec.name),
        omit_nulls=True,
    )


BUILDINGS_IMPORTER = _build_importer("bag.pand", ("buildings",), building_view)
UNITS_IMPORTER = _build_importer(
    "bag.vbo",
    (*_ADDRESS_TABLES, "unit_usages", "unit_buildings", "buildings"),
    unit_view,
)
BERTHS_IMPORTER = _build_importer(
    "bag.ligplaats", _ADDRESS_TABLES, partial(site_view, objecttype=BERTH)
)
PITCHES_IMPORTER = _build_importer(
    "bag.standplaats", _ADDRESS_TABLES, partial(site_view, objecttype=PITCH)
)


def building_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load layer `bag.pand`: every building with its status, year and footprint in lon/lat."""
    return BUILDINGS_IMPORTER.run(spark, source, store).selectExpr(
        "data.*", *geometry_columns()
    )


def address_unit_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load layer `bag.vbo`: every unit with its usage, full address, building ids and point."""
    return UNITS_IMPORTER.run(spark, source, store).selectExpr(
        "data.*", *point_columns()
    )


def berth_layer(spark: SparkSession, source: Source, store: Target = None) -> DataFrame:
    """Load layer `bag.ligplaats`: every houseboat berth with its full address and outline."""
    return BERTHS_IMPORTER.run(spark, source, store).selectExpr(
        "data.*", *geometry_columns()
    )


def pitch_layer(spark: SparkSession, source: Source, store: Target = None) -> DataFrame:
    """Load layer `bag.standplaats`: every caravan pitch with its full address and outline."""
    return PITCHES_IMPORTER.run(spark, source, store).selectExpr(
        "data.*", *geometry_columns()
    )
