"""Convert flat records to layer objects and serialize those objects for publishing.

    feature:    layer, object_id, id, [title], data, geometry, [origin columns]
    attachment: layer, object_id, data, [origin columns]

`data` is a struct of the layer's attributes, or a string map if the source has no fixed schema. An attachment
has no geometry; its `object_id` references the object it describes in another layer.
"""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

from mapstrata.frames import aliased_columns
from mapstrata.functions.keys import object_id
from mapstrata.functions.sql import let, literal, quoted
from mapstrata.operators.fields import select_fields, rename_fields
from mapstrata.specs import LayerSpec

# Lineage columns: an object's source record or, for an aggregated object, the number of source records.
ORIGIN_COLUMNS = ("record_no", "archive_no", "ordinal", "n_records")


def _origin_columns(records: DataFrame) -> list[str]:
    return [column for column in ORIGIN_COLUMNS if column in records.columns]


def _passthrough_columns(records: DataFrame) -> list[str]:
    return [
        column for column in ("geometry", *ORIGIN_COLUMNS) if column in records.columns
    ]


def _attribute_columns(records: DataFrame, *excluded: str) -> list[str]:
    return [
        quoted(column)
        for column in records.columns
        if column not in ("geometry", *ORIGIN_COLUMNS, *excluded)
    ]


def data_struct_excluding(records: DataFrame, *excluded: str) -> str:
    """Return SQL for a `data` struct of all columns except the geometry, origin and `excluded` columns."""
    return f"struct({', '.join(_attribute_columns(records, *excluded))})"


def to_features(
    records: DataFrame,
    layer: str,
    key: str | None = None,
    title: str | None = None,
    data: str | None = None,
) -> DataFrame:
    """Convert records to features, keeping `geometry` if present. `key`, `title` and `data` are SQL expressions.

    The id is `key`, falling back to the `id` column and then the first attribute, and keeps its type. By default,
    all columns except the geometry and origin columns are attributes.
    """
    key = key or ("id" if "id" in records.columns else _attribute_columns(records)[0])
    id_exprs = {"layer": literal(layer), "object_id": object_id(layer, key), "id": key}
    title_exprs = {"title": f"string({title})"} if title else {}
    feature_columns = aliased_columns(
        **id_exprs, **title_exprs, data=data or data_struct_excluding(records)
    )
    return records.select(*feature_columns, *_passthrough_columns(records))


def to_attachments(
    records: DataFrame, layer: str, target_layer: str, key: str
) -> DataFrame:
    """Convert records to attachments. The `key` column holds the id of an object in the target layer."""
    target_id = object_id(target_layer, quoted(key))
    attachment_columns = aliased_columns(
        layer=literal(layer),
        object_id=target_id,
        data=data_struct_excluding(records, key),
    )
    return records.select(*attachment_columns, *_origin_columns(records))


def local_id(global_id: str = "object_id") -> str:
    """Return SQL that strips the layer prefix from a global id."""
    return f"substring({global_id}, instr({global_id}, ':') + 1)"


def join_attachments(
    attachments: DataFrame, features: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `attachment` and `feature` structs on `object_id`. An anti join returns the unmatched attachments."""
    left = attachments.selectExpr("object_id", "struct(*) AS attachment")
    return left.join(
        features.selectExpr("object_id", "struct(*) AS feature"), "object_id", how
    )


def build_layer(
    records: DataFrame,
    layer: str,
    fields: Iterable[str],
    renames: Mapping[str, str | None],
    rule: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build features using a caller-supplied transformation.

    `rule` receives the selected and renamed fields, plus the geometry and origin columns. It must set `id`, and may
    set `title`, add or change attributes, and reject records by filtering them out.
    """
    selected_df = rename_fields(
        select_fields(records, [*fields, *_passthrough_columns(records)]), renames
    )
    transformed_df = selected_df.transform(rule)
    if "id" not in transformed_df.columns:
        raise ValueError("The rule must set an id column")
    title = "title" if "title" in transformed_df.columns else None
    return to_features(
        transformed_df,
        layer,
        title=title,
        data=data_struct_excluding(transformed_df, "id", "title"),
    )


def attribute_map(objects: DataFrame, omit_nulls: bool = False) -> str:
    """Return SQL that converts the objects' `data` to a string map."""
    if "data" not in objects.columns:
        return "CAST(map() AS MAP<STRING, STRING>)"
    if isinstance(data_type := objects.schema["data"].dataType, MapType):
        map_expr = "data"
    else:
        map_expr = (
            "map("
            + ", ".join(
                f"{literal(name)}, string(data.{quoted(name)})"
                for name in data_type.names
            )
            + ")"
        )
    return (
        f"map_filter({map_expr}, (_name, _value) -> _value IS NOT NULL)"
        if omit_nulls
        else map_expr
    )


def data_json(objects: DataFrame, omit_nulls: bool) -> str:
    """Return SQL that serializes the objects' `data` as a JSON object."""
    if "data" not in objects.columns or isinstance(
        objects.schema["data"].dataType, MapType
    ):
        return f"to_json({attribute_map(objects, omit_nulls)})"
    return f"to_json(data, map('ignoreNullFields', '{omit_nulls}', 'timeZone', 'UTC'))"


def _members(json_expr: str) -> str:
    """Return SQL that strips the outer braces from a JSON object string, or yields null for an empty object."""
    return let(
        "_json",
        json_expr,
        "IF(_json = '{}', NULL, substring(_json, 2, length(_json) - 2))",
    )


def feature_json(objects: DataFrame, omit_nulls: bool) -> str:
    """Return SQL that serializes the objects as GeoJSON. An attachment gets its target's id and a null geometry."""
    keys = [key for key in ("id", "title") if key in objects.columns] or ["object_id"]
    id_members = _members(
        f"to_json(struct({', '.join(keys)}), map('ignoreNullFields', 'false'))"
    )
    geometry = (
        "coalesce(geometry.geojson, 'null')"
        if "geometry" in objects.columns
        else "'null'"
    )
    return f"""concat(
        '{{"type":"Feature","properties":{{', {id_members}, ',"data":', {data_json(objects, omit_nulls)},
        '}},"geometry":', {geometry}, '}}')"""


def linked_data_json(objects: DataFrame, spec: LayerSpec) -> str:
    """Return SQL that serializes the objects as JSON-LD with context, type, global id and attributes."""
    header_json = json.dumps(
        {"@context": spec.context or {}, "@type": spec.rdf_type}, separators=(",", ":")
    )
    id_member = _members("to_json(map('@id', object_id))")
    attributes = _members(data_json(objects, spec.omit_nulls))
    return f"concat(concat_ws(',', {literal(header_json[:-1])}, {id_member}, {attributes}), '}}')"
