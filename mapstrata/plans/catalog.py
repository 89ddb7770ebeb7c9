"""Layer metadata catalog, field validation and attribute profiling."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, run_concurrently, union_all
from mapstrata.functions.sql import literal, quoted, struct_of
from mapstrata.functions.typed import cast_to_declared_type
from mapstrata.plans.air import FIELD_RENAMES, SENSORS_IMPORTER
from mapstrata.plans.importer import write_table
from mapstrata.plans.register import BUILDINGS_IMPORTER
from mapstrata.plans.roads import ROADS_IMPORTER
from mapstrata.plans.trees import ELMS_IMPORTER, MONUMENTAL_TREES_IMPORTER
from mapstrata.sinks.layers import read_layers
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.datasets import CSV_FIELDS
from mapstrata.sources.descriptions import IS_LIVE, parse_layer_descriptions, read_specs
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import readable
from mapstrata.specs import FieldSpec, LayerSpec


def layer_catalog(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Write the `layer_catalog` table: one row per layer and declared field, or one for a layer without fields."""
    layers = parse_layer_descriptions(Inputs.of(spark, source).records("layer_spec"))
    catalog = layers.selectExpr(
        "*", "posexplode_outer(fields) AS (index, declared)"
    ).select(
        *aliased_columns(layer="name", ordinal="coalesce(index + 1, 0)"),
        *("title", "category", "subcategory", "rdf_type", "licence"),
        *aliased_columns(
            n_sources="coalesce(array_size(data_sources), 0)",
            update_rate="update_rate",
            live=IS_LIVE,
            field="declared.name",
            field_type="declared.type",
            unit="declared.unit",
            lang="declared.lang",
        ),
    )
    return write_table(spark, store, "layer_catalog", catalog)


def _deduplicate_fields(spec: LayerSpec) -> list[FieldSpec]:
    return list({field.name: field for field in spec.fields}.values())


def _validate_field_values(inputs: Inputs, dataset: str, spec: LayerSpec) -> DataFrame:
    """Return one row per record and declared field, with its raw `text` and an `is_failure` flag for failed casts."""
    columns = {
        name.lower(): quoted(csv_name)
        for csv_name in CSV_FIELDS[dataset]
        for name in (csv_name, FIELD_RENAMES.get(csv_name, csv_name))
    }
    checks = []
    for field in _deduplicate_fields(spec):
        raw_value = columns.get(field.name.lower(), literal(None))
        xsd_type = field.type if str(field.type).startswith("xsd:") else None
        cast_failed = f"{raw_value} IS NOT NULL AND {cast_to_declared_type(raw_value, xsd_type)} IS NULL"
        checks.append(
            struct_of(field=literal(field.name), text=raw_value, is_failure=cast_failed)
        )
    checks_array = f"CAST(array({', '.join(checks)}) AS ARRAY<STRUCT<field: STRING, text: STRING, is_failure: BOOLEAN>>)"
    records = readable(inputs.csv(dataset))
    return records.selectExpr(
        f"{literal(spec.name)} AS layer", "record_no", f"inline({checks_array})"
    )


def layer_field_validation(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Count valid, empty and invalid CSV values per declared field, writing failures to `field_failures`.

    Only XML Schema types constrain the value format. All other types accept any string.
    """
    inputs = Inputs.of(spark, source)
    datasets = {
        importer.layers[0]: importer.reads[0]
        for importer in (SENSORS_IMPORTER, ELMS_IMPORTER, MONUMENTAL_TREES_IMPORTER)
    }
    specs = read_specs(inputs.records("layer_spec"), datasets)
    values = union_all(
        _validate_field_values(inputs, datasets[name], spec)
        for name, spec in specs.items()
    )
    failures = write_table(
        spark, store, "field_failures", values.filter("is_failure").drop("is_failure")
    )
    count_aggs = aliased_columns(
        n_valid="count(text) - count_if(is_failure)",
        n_empty="count_if(text IS NULL)",
        n_failed="count_if(is_failure)",
    )
    first_failure_agg = aliased_columns(first_failure="min_by(text, record_no)")
    declared_fields = [
        (name, field.name, field.type)
        for name, spec in specs.items()
        for field in _deduplicate_fields(spec)
    ]
    return (
        spark.createDataFrame(
            declared_fields, "layer string, field string, field_type string"
        )
        .join(
            values.groupBy("layer", "field").agg(*count_aggs),
            ["layer", "field"],
            "left",
        )
        .join(
            failures.groupBy("layer", "field").agg(*first_failure_agg),
            ["layer", "field"],
            "left",
        )
        .fillna(0)
    )


def profile_attributes(features: DataFrame) -> DataFrame:
    """Count features, non-null values and distinct values per layer and attribute in the output of `read_layers`."""
    values = features.selectExpr("layer", "explode(data) AS (attribute, value)")
    count_aggs = aliased_columns(
        n_objects="count(*)",
        n_filled="count(value)",
        n_distinct="count(DISTINCT value)",
    )
    return values.groupBy("layer", "attribute").agg(*count_aggs)


def cross_layer_attributes(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load the building, road and elm layers, read them back as one DataFrame, and profile every attribute."""
    store, importers = Store.of(spark, store), (
        BUILDINGS_IMPORTER,
        ROADS_IMPORTER,
        ELMS_IMPORTER,
    )
    run_concurrently(
        spark, lambda importer: importer.run(spark, source, store), importers
    )
    return profile_attributes(
        read_layers(store, [importer.layers[0] for importer in importers])
    )
