"""Export layers as newline-delimited JSON, with one folder per format and layer."""

import math

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.functions.sql import literal
from mapstrata.operators.features import feature_json, linked_data_json
from mapstrata.sinks.layers import read_layer, read_spec
from mapstrata.sinks.store import Store, Table
from mapstrata.specs import LayerSpec

_BATCHES_PER_BUCKET = 50


def get_export_table(store: Store, export_format: str, layer: str) -> Table:
    """Return a layer's export table. `folders()` locates the latest files; `read()` returns their lines as `value`."""
    return Table(store, f"exports/{export_format}/{layer}", file_format="text")


def build_feature_collections(
    features: DataFrame, spec: LayerSpec, n_features: int, batch_size: int
) -> DataFrame:
    """Serialize features as FeatureCollections of 1 to `batch_size` features, each with a unique `name`.

    Features are hashed into buckets of a few dozen batches and numbered within each bucket. This takes one shuffle
    and keeps batches deterministic across task retries. `n_features` only determines the number of buckets.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    n_buckets = max(1, math.ceil(n_features / (batch_size * _BATCHES_PER_BUCKET)))
    json_expr = feature_json(features, spec.omit_nulls)
    # Ids may not be unique, so the hash also includes the columns that identify the source record.
    hash_columns = ", ".join(
        column for column in features.columns if column not in ("data", "geometry")
    )
    serialized = features.select(
        *aliased_columns(
            feature=json_expr, bucket=f"pmod(xxhash64({hash_columns}), {n_buckets})"
        )
    )
    batch = f"(row_number() OVER (PARTITION BY bucket ORDER BY feature) - 1) DIV {batch_size}"
    name = f"concat({literal(spec.name)}, '/', bucket, '-', batch)"
    features_expr = "array_join(collect_list(feature), ',')"
    collection = f"""concat('{{"type":"FeatureCollection","name":"', {name}, '","features":[', {features_expr}, ']}}')"""
    return (
        with_columns(serialized, batch=batch)
        .groupBy("bucket", "batch")
        .agg(*aliased_columns(value=collection))
        .select("value")
    )


def export_geojson(
    store: Store, layer: str, batch_size: int = 100, batches_per_file: int = 0
) -> Table:
    """Export a stored layer as FeatureCollections of at most `batch_size` features, overwriting the previous export.

    With `batches_per_file=1`, each file is a standalone GeoJSON document; 0 means no limit.
    """
    features = read_layer(store, layer)
    export_table = get_export_table(store, "geojson", layer)
    collections = build_feature_collections(
        features, read_spec(store, layer), features.count(), batch_size
    )
    export_table.replace(collections, maxRecordsPerFile=batches_per_file)
    return export_table


def export_linked_data(store: Store, spec: LayerSpec, objects: DataFrame) -> Table:
    """Export objects as JSON-LD documents with the layer's context and type, overwriting the previous export."""
    export_table = get_export_table(store, "jsonld", spec.name)
    export_table.replace(
        objects.select(*aliased_columns(value=linked_data_json(objects, spec)))
    )
    return export_table
