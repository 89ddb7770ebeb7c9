"""Read layer descriptions from JSON records.

Each layer uses the latest valid record of its file. Register layers inherit missing top-level keys from a shared
base, which is not itself a layer. The merge is shallow: a layer's own value replaces the base value entirely.
"""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns
from mapstrata.functions.sql import literal
from mapstrata.functions.text import is_blank, is_json_object
from mapstrata.functions.typed import typed_integer
from mapstrata.specs import LayerSpec

IS_LIVE = f"NOT {is_blank('webservice_url')} AND coalesce(update_rate > 0, false)"

_FAMILY_PREFIX = "bag."
_FAMILY_BASE = "bag.base"

_TEXT_KEYS = (
    "title",
    "description",
    "category",
    "subcategory",
    "rdf_type",
    "licence",
    "webservice_url",
)
_FIELD = "STRUCT<name: STRING, type: STRING, description: STRING, unit: STRING, lang: STRING>"


def _get_latest_documents(records: DataFrame) -> DataFrame:
    file_stem = f"regexp_replace(file_name, {literal(r'\A.*/|\.json\z')}, '')"
    by_layer = records.filter(is_json_object("body")).groupBy(
        *aliased_columns(name=file_stem)
    )
    return by_layer.agg(*aliased_columns(body="max_by(body, record_no)"))


def parse_layer_descriptions(records: DataFrame) -> DataFrame:
    """Return one row per layer with its `name`, text metadata, `data_sources`, `update_rate` and `fields`."""
    documents = _get_latest_documents(records).select(
        "name", *aliased_columns(own="from_json(body, 'MAP<STRING, STRING>')")
    )
    base = documents.filter(f"name = '{_FAMILY_BASE}'").select("own").scalar()
    layers = documents.filter(f"name != '{_FAMILY_BASE}'").withColumn("base", base)

    def resolve_value(key: str) -> str:
        should_inherit = f"startswith(name, '{_FAMILY_PREFIX}') AND NOT map_contains_key(own, '{key}')"
        return f"IF({should_inherit}, base, own)['{key}']"

    return layers.select(
        "name",
        *aliased_columns(
            **{key: resolve_value(key) for key in _TEXT_KEYS},
            data_sources=f"from_json({resolve_value('data_sources')}, 'ARRAY<STRING>')",
            update_rate=typed_integer(resolve_value("update_rate"), "INT"),
            fields=f"from_json({resolve_value('fields')}, 'ARRAY<{_FIELD}>')",
        ),
    )


def read_specs(
    records: DataFrame, layers: Collection[str], inherit: bool = True
) -> dict[str, LayerSpec]:
    """Return the spec of each requested layer. A layer with no valid record gets only inherited values, if any."""
    documents_df = _get_latest_documents(records).filter(
        F.col("name").isin(_FAMILY_BASE, *layers)
    )
    documents = {name: json.loads(body) for name, body in documents_df.collect()}

    def build_spec(layer: str) -> LayerSpec:
        inherited = (
            documents.get(_FAMILY_BASE, {})
            if inherit and layer.startswith(_FAMILY_PREFIX)
            else {}
        )
        return LayerSpec.from_dict(
            {**inherited, **documents.get(layer, {}), "name": layer}
        )

    return {layer: build_spec(layer) for layer in layers}
