"""Fully reload the register's object layers from a new extract, optionally exporting the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapstrata.frames import (
    aliased_columns,
    materialize,
    run_concurrently,
    union_all,
    with_columns,
)
from mapstrata.functions.geometry import geometry_columns
from mapstrata.functions.sql import literal, quoted
from mapstrata.operators.features import feature_json
from mapstrata.plans.importer import Importer
from mapstrata.plans.register import (
    BERTHS_IMPORTER,
    BUILDINGS_IMPORTER,
    PITCHES_IMPORTER,
    UNITS_IMPORTER,
)
from mapstrata.plans.runs import run_importers
from mapstrata.sinks.layers import get_layer_table, read_layer, read_spec, replace_layer
from mapstrata.sinks.store import Store
from mapstrata.sources.inputs import Inputs
from mapstrata.specs import LayerSpec

_OBJECT_IMPORTERS = (
    BUILDINGS_IMPORTER,
    UNITS_IMPORTER,
    BERTHS_IMPORTER,
    PITCHES_IMPORTER,
)
_REPORT_COLUMNS = "id status bouwjaar oppervlakte pand_ids straat huisnummer postcode_huisnummer woonplaats".split()


def reload_objects(inputs: Inputs, store: Store) -> DataFrame:
    """Overwrite the building, unit, berth and pitch layers, and return each object's main attributes and geometry."""
    run_importers("register_objects", _OBJECT_IMPORTERS, inputs, store)
    layers = (read_layer(store, importer.layers[0]) for importer in _OBJECT_IMPORTERS)
    objects = union_all(layer.select("layer", "data.*", "geometry") for layer in layers)
    return objects.selectExpr("layer", *_REPORT_COLUMNS, *geometry_columns())


def reload_with_changes(
    inputs: Inputs,
    store: Store,
    importers: Sequence[Importer] = (BUILDINGS_IMPORTER, UNITS_IMPORTER),
) -> DataFrame:
    """Overwrite layers with unique ids, and export the inserts, updates and deletes to `exports/changes/<layer>`.

    Denormalized objects are compared, so changes in joined tables are detected too. The export is written before its
    layer is overwritten, so a retry after a failure between the two writes produces the same changes.
    """
    inputs.check(*(table for importer in importers for table in importer.reads))

    def reload_layer(importer: Importer) -> DataFrame:
        (layer,) = importer.layers
        layer_exists = get_layer_table(store, layer).current() is not None
        spec = importer.complete(
            read_spec(store, layer) if layer_exists else LayerSpec(layer)
        )
        new_df = materialize(importer.shape(importer.extract(inputs), spec))
        changes_table = store.table(f"exports/changes/{layer}")
        changes_table.replace(
            diff_layers(
                read_layer(store, layer) if layer_exists else new_df.limit(0),
                new_df,
                spec,
            )
        )
        replace_layer(store, spec, new_df)
        return changes_table.read()

    return union_all(run_concurrently(inputs.spark, reload_layer, importers))


def diff_layers(old_df: DataFrame, new_df: DataFrame, spec: LayerSpec) -> DataFrame:
    """Return each changed id with its `action`, the `changed` fields for updates, and the new GeoJSON `feature`."""
    field_paths = {
        name: f"data.{quoted(name)}" for name in new_df.schema["data"].dataType.names
    } | {"geometry": "geometry"}
    diff_exprs = (
        f"IF({path} <=> old.{path}, NULL, {literal(name)})"
        for name, path in sorted(field_paths.items())
    )
    joined = with_columns(
        new_df.join(
            old_df.selectExpr("id", "struct(data, geometry) AS old"), "id", "full"
        ),
        action="CASE WHEN old IS NULL THEN 'insert' WHEN layer IS NULL THEN 'delete' ELSE 'update' END",
        changed=f"concat_ws(',', {', '.join(diff_exprs)})",
    )
    return joined.filter("action != 'update' OR changed != ''").select(
        aliased_columns(
            layer=literal(spec.name),
            id="id",
            action="action",
            changed="IF(action = 'update', changed, NULL)",
            feature=f"IF(action = 'delete', NULL, {feature_json(new_df, spec.omit_nulls)})",
        )
    )
