"""Resumable import runs that reload multiple layers."""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mapstrata.frames import aliased_columns, run_concurrently, union_all
from mapstrata.functions.sql import literal
from mapstrata.plans import (
    air,
    garages,
    parking_areas,
    postcodes,
    regions,
    register,
    roads,
    trees,
)
from mapstrata.plans.importer import Importer
from mapstrata.sinks.layers import (
    count_layer_objects,
    list_layers,
    get_layer_table,
    read_layer,
    read_spec,
    get_rejects_table,
)
from mapstrata.sinks.store import Store, Table, Target
from mapstrata.sources.descriptions import read_specs
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import UNREADABLE
from mapstrata.specs import DEFAULT_BASE_URI, DEFAULT_ENDPOINT_CODE, LayerSpec

log = logging.getLogger(__name__)

REGISTER_IMPORTERS = (
    register.BERTHS_IMPORTER,
    register.PITCHES_IMPORTER,
    register.BUILDINGS_IMPORTER,
    register.UNITS_IMPORTER,
    postcodes.POSTCODES_IMPORTER,
)
FILE_IMPORTERS = {
    importer.layers[0]: importer
    for importer in (
        regions.REGIONS_IMPORTER,
        regions.STATISTICS_IMPORTER,
        parking_areas.AREA_ROWS_IMPORTER,
        garages.GARAGES_IMPORTER,
        air.SENSORS_IMPORTER,
        trees.ELMS_IMPORTER,
        trees.MONUMENTAL_TREES_IMPORTER,
    )
}
OTHER_IMPORTERS = {
    "roads": (roads.ROADS_IMPORTER,),
    "odata": (parking_areas.AREA_ODATA_IMPORTER, parking_areas.MACHINES_IMPORTER),
}


def run_importers(
    run_name: str,
    importers: Sequence[Importer],
    inputs: Inputs,
    store: Store,
    transform_spec: Callable[[LayerSpec], LayerSpec] = lambda spec: spec,
) -> None:
    """Reload the importers' layers with their specs, leaving all other layers unchanged.

    All inputs must exist before anything is written. The run then records a run id (`mark`) in its journal and
    tags each loaded layer with it. If the journal still holds a run id, the previous run was interrupted and only
    the layers without that id are loaded. If the input files have changed since, the run restarts from scratch.
    """
    layers = [layer for importer in importers for layer in importer.layers]
    sources = [source for importer in importers for source in importer.reads]
    inputs.check(*sources)
    input_specs = (
        read_specs(inputs.records("layer_spec"), layers)
        if inputs.offers("layer_spec")
        else {}
    )
    specs = {
        layer: transform_spec(input_specs.get(layer, LayerSpec(layer)))
        for layer in layers
    }

    run_metadata = {"layers": layers, "inputs": inputs.stamps(*sources)}
    journal = Table(store, f"runs/{run_name}", description=run_metadata)
    entry = journal.current()
    if entry is None or entry.mark is None or entry.description != run_metadata:
        entry = journal.create(StructType(), mark=uuid.uuid4().hex)

    def load_if_pending(importer: Importer) -> None:
        versions = [
            get_layer_table(store, layer).current() for layer in importer.layers
        ]
        if all(version and version.mark == entry.mark for version in versions):
            log.info("Already loaded before the stop: %s", ", ".join(importer.layers))
        else:
            importer.load(inputs, store, specs, entry.mark)

    run_concurrently(inputs.spark, load_if_pending, importers)
    journal.create(StructType())


def register_import_run(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Reload all seven register layers and return the stored metadata and object counts for each.

    The `import-register` command calls this with the inputs and store from a configuration file.
    """
    store = Store.of(spark, store)
    run_importers("register", REGISTER_IMPORTERS, Inputs.of(spark, source), store)

    def build_report(layer: str) -> DataFrame:
        spec = read_spec(store, layer)
        spec_columns = aliased_columns(
            title=literal(spec.title),
            category=literal(spec.category),
            licence=literal(spec.licence),
        )
        return count_layer_objects(store, [layer]).select(
            "layer", *spec_columns, "n_objects", "n_without_geometry"
        )

    return union_all(
        build_report(layer)
        for importer in REGISTER_IMPORTERS
        for layer in importer.layers
    )


def file_import_run(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    only: Iterable[str] | None = None,
    base_uri: str = DEFAULT_BASE_URI,
    endpoint_code: str = DEFAULT_ENDPOINT_CODE,
) -> DataFrame:
    """Reload all file-based layers, or those in `only`, and return record counts for reconciliation.

    The `import-files` command calls this with the tables, folders and store from a configuration file.
    """
    inputs, store = Inputs.of(spark, source), Store.of(spark, store)
    layers = list(dict.fromkeys(only or FILE_IMPORTERS))
    if unknown := [layer for layer in layers if layer not in FILE_IMPORTERS]:
        raise ValueError(
            f"No file importer loads {', '.join(unknown)}; choose from {', '.join(FILE_IMPORTERS)}"
        )
    importers = [FILE_IMPORTERS[layer] for layer in layers]
    run_importers(
        "files",
        importers,
        inputs,
        store,
        lambda spec: spec.with_vocabulary(base_uri, endpoint_code),
    )

    def build_report(layer: str) -> DataFrame:
        dfs_by_metric = {
            "n_inputs": inputs.records(*FILE_IMPORTERS[layer].reads),
            "n_unreadable": get_rejects_table(store, layer)
            .read()
            .filter(f"startswith(problem, '{UNREADABLE}')"),
            "n_objects": read_layer(store, layer),
        }
        tagged_df = union_all(
            df.selectExpr(f"'{metric}' AS tally")
            for metric, df in dfs_by_metric.items()
        )
        counts = {metric: f"count_if(tally = '{metric}')" for metric in dfs_by_metric}
        return tagged_df.agg(
            *aliased_columns(
                layer=literal(layer),
                title=literal(read_spec(store, layer).title),
                **counts,
            )
        )

    return union_all(map(build_report, layers))


def layer_inventory(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load any missing standard layers, then count the objects and distinct ids of every layer in the store.

    Fewer ids than objects indicates null or duplicate ids, and attachment joins would fan out on the duplicates.
    """
    store = Store.of(spark, store)
    importers = (*REGISTER_IMPORTERS, roads.ROADS_IMPORTER, *FILE_IMPORTERS.values())
    existing_layers = set(list_layers(store))
    if pending_importers := [
        importer
        for importer in importers
        if not existing_layers.issuperset(importer.layers)
    ]:
        run_importers("inventory", pending_importers, Inputs.of(spark, source), store)
    return count_layer_objects(store, list_layers(store), distinct_ids=True)
