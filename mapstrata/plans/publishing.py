"""Export buildings and roads as GeoJSON for map services and JSON-LD for linked data, and report what was written."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, run_concurrently, union_all, with_columns
from mapstrata.functions.geometry import all_positions, parts_from_geojson
from mapstrata.functions.sql import literal
from mapstrata.operators.features import local_id
from mapstrata.plans.importer import Importer
from mapstrata.plans.register import BUILDINGS_IMPORTER
from mapstrata.plans.roads import ROADS_IMPORTER
from mapstrata.sinks.exports import export_geojson, export_linked_data
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.descriptions import read_specs
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.specs import DEFAULT_BASE_URI, DEFAULT_ENDPOINT_CODE


def geojson_batch_export(
    spark: SparkSession, source: Source, store: Target = None, batch_size: int = 100
) -> DataFrame:
    """Load buildings and roads, export them as FeatureCollections, and read back one row per feature."""
    store = Store.of(spark, store)

    def export_layer(importer: Importer) -> DataFrame:
        (layer,) = importer.layers
        importer.run(spark, source, store)
        return with_columns(
            export_geojson(store, layer, batch_size).read(), layer=literal(layer)
        )

    lines = union_all(
        run_concurrently(spark, export_layer, (BUILDINGS_IMPORTER, ROADS_IMPORTER))
    )
    batches = lines.selectExpr(
        "layer",
        "inline(array(from_json(value, 'name STRING, features ARRAY<STRING>')))",
    )
    features = with_columns(
        batches.selectExpr("layer", "name", "explode(features) AS feature"),
        members="from_json(feature, 'geometry STRING, properties STRUCT<id: STRING, data: STRING>')",
    )
    return with_columns(features, parts=parts_from_geojson("members.geometry")).select(
        "layer",
        *aliased_columns(
            id="bigint(members.properties.id)",
            batch="name",
            data_keys="array_join(sort_array(json_object_keys(members.properties.data)), ',')",
            geom_type="parts.type",
            n_points=f"array_size({all_positions('parts')})",
        ),
        "feature",
    )


def linked_data_export(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    base_uri: str = DEFAULT_BASE_URI,
    endpoint_code: str = DEFAULT_ENDPOINT_CODE,
) -> DataFrame:
    """Export buildings and roads as JSON-LD, and read back one row per document.

    Buildings use the term map from their layer spec, while roads use the URI of their own field vocabulary.
    Types and term maps come only from a layer's own spec and are never inherited from a shared base spec.
    """
    inputs, store = Inputs.of(spark, source), Store.of(spark, store)
    specs = read_specs(
        inputs.records("layer_spec"),
        [*BUILDINGS_IMPORTER.layers, *ROADS_IMPORTER.layers],
        inherit=False,
    )

    def export_layer(importer: Importer) -> DataFrame:
        spec = importer.complete(specs[importer.layers[0]])
        if importer is ROADS_IMPORTER:
            spec = spec.with_vocabulary(base_uri, endpoint_code)
        documents = export_linked_data(
            store, spec, importer.shape(importer.extract(inputs), spec)
        ).read()
        return with_columns(documents, layer=literal(spec.name))

    documents = union_all(
        run_concurrently(spark, export_layer, (BUILDINGS_IMPORTER, ROADS_IMPORTER))
    )
    parsed = documents.selectExpr(
        "*",
        "json_tuple(value, '@id', '@type', '@context') AS (ld_id, ld_type, context)",
    )
    return parsed.select(
        "layer",
        *aliased_columns(id=f"bigint({local_id('ld_id')})"),
        "ld_id",
        "ld_type",
        *aliased_columns(
            vocab="from_json(context, '`@vocab` STRING').`@vocab`",
            n_terms="size(json_object_keys(context))",
            n_attributes="size(filter(json_object_keys(value), _key -> NOT startswith(_key, '@')))",
            document="value",
        ),
    )
