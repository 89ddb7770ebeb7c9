"""Normalize spatial database exports, where any column may be a string and geometry is serialized as JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StructType

from mapstrata.frames import with_columns
from mapstrata.functions.sql import let, literal, struct_of
from mapstrata.functions.text import is_json_object
from mapstrata.operators.fields import cast_fields
from mapstrata.sources.tables import RINGS_TYPE, SCHEMAS


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match a source table's schema. A value that can't be cast fails the job.

    A polygon must be a GeoJSON Polygon or a bare array of rings. A point must be a GeoJSON Point or an object with
    `x`, `y` and `z` keys. Any other value raises an error rather than being read as a null geometry.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    atomic_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if isinstance(field.dataType, AtomicType)
    }
    geometry_exprs = {
        field.name: _require_valid_geometry(
            field.name,
            (_point if isinstance(field.dataType, StructType) else _rings)(field.name),
        )
        for field in schema
        if field.name not in atomic_types
    }
    return with_columns(cast_fields(df, atomic_types), **geometry_exprs).select(
        schema.names
    )


def _extract_coordinates(text: str, geom_type: str, sql_type: str) -> str:
    members = f"IF({is_json_object(text)}, from_json({text}, 'type STRING, coordinates {sql_type}'), NULL)"
    return let(
        "_members",
        members,
        f"IF(_members.type = '{geom_type}', _members.coordinates, NULL)",
    )


def _rings(text: str) -> str:
    return f"coalesce({_extract_coordinates(text, 'Polygon', RINGS_TYPE)}, from_json({text}, '{RINGS_TYPE}'))"


def _point(text: str) -> str:
    geojson_point = struct_of(
        **{axis: f"get(_position, {index})" for index, axis in enumerate("xyz")}
    )
    has_only_xyz_keys = (
        f"size(array_except(json_object_keys({text}), array('x', 'y', 'z'))) = 0"
    )
    xyz_point = f"IF({has_only_xyz_keys}, from_json({text}, 'x DOUBLE, y DOUBLE, z DOUBLE'), NULL)"
    return let(
        "_position",
        _extract_coordinates(text, "Point", "ARRAY<DOUBLE>"),
        f"nvl2(_position, {geojson_point}, {xyz_point})",
    )


def _require_valid_geometry(column: str, geometry_expr: str) -> str:
    message = f"concat({literal(f'{column} holds geometry in an unknown form: ')}, left({column}, 60))"
    return (
        f"IF({column} IS NULL, NULL, coalesce({geometry_expr}, raise_error({message})))"
    )
