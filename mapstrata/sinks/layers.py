"""Read and write layers: tables of features or attachments stored together with their spec."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mapstrata.frames import cached, aliased_columns, union_all
from mapstrata.functions.sql import literal
from mapstrata.operators.features import attribute_map
from mapstrata.sinks.merges import MergePolicy
from mapstrata.sinks.store import Store, Table
from mapstrata.specs import LayerSpec

log = logging.getLogger(__name__)

_REJECT_COLUMNS = ("record_no", "archive_no", "dataset", "file_name", "problem", "body")


def get_layer_table(
    store: Store, layer: str | LayerSpec, merge_policy: MergePolicy | None = None
) -> Table:
    """Return a layer's backing table. If `layer` is a spec rather than a name, writes persist it as table metadata."""
    if isinstance(layer, LayerSpec):
        return Table(
            store,
            f"layers/{layer.name}",
            description=layer.to_dict(),
            merge=merge_policy,
        )
    return Table(store, f"layers/{layer}", merge=merge_policy)


def list_layers(store: Store) -> list[str]:
    """Return the names of all layers in the store."""
    return [name.removeprefix("layers/") for name in store.table_names("layers/")]


def create_layer(store: Store, spec: LayerSpec) -> None:
    """Create an empty layer, replacing any existing one."""
    get_layer_table(store, spec).create(
        StructType().add("layer", "string").add("object_id", "string")
    )


def replace_layer(
    store: Store, spec: LayerSpec, objects: DataFrame, mark: str | None = None
) -> int:
    """Overwrite a layer and return the number of objects written. A failed load leaves the existing layer intact."""
    n_objects = get_layer_table(store, spec).replace(objects, mark).n_written
    log.info("Loaded %d objects into layer %s", n_objects, spec.name)
    return n_objects


def append_layer(store: Store, layer: str, objects: DataFrame) -> int:
    """Append objects to an existing layer, matching attributes by name, and return the number written."""
    n_objects = (
        get_layer_table(store, read_spec(store, layer)).append(objects).n_written
    )
    log.info("Added %d objects to layer %s", n_objects, layer)
    return n_objects


def read_spec(store: Store, layer: str) -> LayerSpec:
    """Read the spec stored with a layer."""
    version = get_layer_table(store, layer).current()
    if version is None:
        raise FileNotFoundError(f"There is no layer {layer} in {store.root}")
    return LayerSpec.from_dict(version.description)


def read_layer(store: Store, layer: str) -> DataFrame:
    """Read a layer's objects, with their typed attributes in the `data` struct."""
    return get_layer_table(store, layer).read()


def read_layers(store: Store, layers: Iterable[str]) -> DataFrame:
    """Union layers with arbitrary schemas, casting `id` to a string and `data` to a map of strings."""
    dfs = [read_layer(store, layer) for layer in layers]
    return union_all(
        df.select(
            *(
                column
                for column in ("layer", "object_id", "title", "geometry")
                if column in df.columns
            ),
            *aliased_columns(
                id="string(id)" if "id" in df.columns else literal(None),
                data=attribute_map(df),
            ),
        )
        for df in dfs
    )


def count_layer_objects(
    store: Store, layers: Iterable[str], distinct_ids: bool = False
) -> DataFrame:
    """Return `n_objects`, `n_without_geometry` and optionally `n_ids` for each layer, including empty layers."""

    def count_objects(layer: str) -> DataFrame:
        objects = read_layer(store, layer)
        null_count = (
            "count_if(geometry.type IS NULL)"
            if "geometry" in objects.columns
            else "count(*)"
        )
        id_aggs = {"n_ids": "count(DISTINCT object_id)"} if distinct_ids else {}
        return objects.agg(
            *aliased_columns(
                layer=literal(layer),
                n_objects="count(*)",
                n_without_geometry=null_count,
                **id_aggs,
            )
        )

    return union_all(map(count_objects, layers))


def get_rejects_table(store: Store, name: str) -> Table:
    """Return the quarantine table for the rejected inputs of a layer or table."""
    return store.table(f"rejects/{name}")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records or archives with a non-null `problem`, along with their number and source."""
    return parsed.filter("problem IS NOT NULL").select(
        [c for c in _REJECT_COLUMNS if c in parsed.columns]
    )


@contextmanager
def screened(store: Store, name: str, parsed: DataFrame) -> Iterator[DataFrame]:
    """Overwrite the rejects table with this load's rejects, then yield the cached input, rejects included."""
    with cached(parsed):
        n_rejected = (
            get_rejects_table(store, name)
            .replace(get_rejected_records(parsed))
            .n_written
        )
        log.info("Set aside %d inputs of %s", n_rejected, name)
        yield parsed
