"""Entry point for refreshing and exporting all layers declared as live."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, run_concurrently, union_all
from mapstrata.functions.keys import object_id
from mapstrata.functions.sql import literal, quoted, struct_of
from mapstrata.operators.features import local_id
from mapstrata.sinks.exports import export_linked_data
from mapstrata.sinks.layers import read_layer, read_spec
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.descriptions import IS_LIVE, parse_layer_descriptions
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.specs import DEFAULT_BASE_URI, DEFAULT_ENDPOINT_CODE
from mapstrata.streaming.feeds import LiveLayer
from mapstrata.streaming.parking import LiveGarageLayer
from mapstrata.streaming.sensors import LiveSensorLayer

_JOBS_BY_LAYER = {job.declared_as: job for job in (LiveSensorLayer, LiveGarageLayer)}
_REPORT_SCHEMA = """layer string, id string, observed_at timestamp, layer_title string, licence string, webservice_url string,
    ld_type string, update_rate int, n_fields int, vocab string, document string"""


def build_live_layer_jobs(inputs: Inputs, store: Store) -> list[LiveLayer]:
    """Build a job for each supported layer with a service URL and an update rate. `start` triggers at that rate."""
    specs_df = (
        parse_layer_descriptions(inputs.records("layer_spec"))
        .filter(IS_LIVE)
        .filter(F.col("name").isin(*_JOBS_BY_LAYER))
    )
    return [
        _JOBS_BY_LAYER[name](inputs.spark, inputs, store)
        for (name,) in sorted(specs_df.select("name").collect())
    ]


def live_layers_run(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    base_uri: str = DEFAULT_BASE_URI,
    endpoint_code: str = DEFAULT_ENDPOINT_CODE,
) -> DataFrame:
    """Refresh every live layer, export its objects as JSON-LD, and return the documents read back from the export.

    Use the `follow-live` command to refresh the same layers continuously at their declared update rates.
    """

    def refresh_and_export(job: LiveLayer) -> DataFrame:
        job.catch_up()
        return _export_live_layer(job, base_uri, endpoint_code)

    jobs = build_live_layer_jobs(Inputs.of(spark, source), Store.of(spark, store))
    return union_all(
        run_concurrently(spark, refresh_and_export, jobs)
        or [spark.createDataFrame([], _REPORT_SCHEMA)]
    )


def _export_live_layer(job: LiveLayer, base_uri: str, endpoint_code: str) -> DataFrame:
    """Export a live layer's current values using the layer and field names declared in its spec."""
    spec = replace(
        read_spec(job.store, job.name), name=job.declared_as
    ).with_vocabulary(base_uri, endpoint_code)
    layer_df = read_layer(job.store, job.name)
    source_exprs = {
        name.lower(): f"data.{quoted(name)}"
        for name in layer_df.schema["data"].dataType.names
    } | job.aliases
    field_exprs = {
        field.name: source_exprs.get(field.name.lower(), literal(None))
        for field in spec.fields
    }
    data_col = {"data": struct_of(**field_exprs)} if field_exprs else {}
    objects_df = layer_df.select(
        *aliased_columns(
            object_id=object_id(spec.name, "id"),
            observed_at=job.observed_at,
            **data_col,
        )
    )

    documents_df = export_linked_data(job.store, spec, objects_df).read()
    documents_df = documents_df.selectExpr(
        "json_tuple(value, '@id') AS object_id", "value AS document"
    )
    metadata = {
        "layer_title": literal(spec.title),
        "licence": literal(spec.licence),
        "webservice_url": literal(spec.webservice_url),
        "ld_type": literal(spec.rdf_type),
        "update_rate": literal(spec.update_rate),
        "n_fields": literal(len(spec.fields)),
        "vocab": literal(spec.context["@vocab"]),
    }
    id_cols = aliased_columns(layer=literal(spec.name), id=local_id())
    return documents_df.join(objects_df, "object_id").select(
        *id_cols, "observed_at", *aliased_columns(**metadata), "document"
    )
