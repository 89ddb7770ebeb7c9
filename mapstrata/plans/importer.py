"""Shared import pipeline: check the inputs, parse them once, quarantine rejects and overwrite the layers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import materialize, run_concurrently, union_all
from mapstrata.sinks.layers import (
    get_layer_table,
    read_layer,
    read_spec,
    replace_layer,
    screened,
)
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.descriptions import read_specs
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.specs import LayerSpec


@dataclass(frozen=True)
class Importer:
    """A pipeline that builds one or more layers from input tables or datasets.

    `extract` returns the parsed input; if it has a `problem` column, rows with a problem are quarantined.
    `shape` transforms the parsed input into the features of one layer. An importer with `field_types` casts its
    fields to the types in the layer spec, falling back to `field_types` where the spec declares none.
    """

    layers: tuple[str, ...]
    reads: tuple[str, ...]
    extract: Callable[[Inputs], DataFrame]
    shape: Callable[[DataFrame, LayerSpec], DataFrame]
    omit_nulls: bool = False
    field_types: Mapping[str, str] = field(default_factory=dict)

    def into(self, layer: str) -> "Importer":
        """Return a copy of this importer that loads into `layer`."""
        return replace(self, layers=(layer,))

    def complete(self, spec: LayerSpec) -> LayerSpec:
        """Return `spec` with this importer's default field types and `omit_nulls` setting applied."""
        return replace(
            spec.with_default_types(self.field_types), omit_nulls=self.omit_nulls
        )

    def load(
        self,
        inputs: Inputs,
        store: Store,
        specs: Mapping[str, LayerSpec],
        commit_marker: str | None = None,
    ) -> None:
        """Overwrite the layers. Rejects are written first, so a layer with the commit marker is fully loaded."""

        def load_layer(df: DataFrame, layer: str) -> None:
            spec = self.complete(specs.get(layer, LayerSpec(layer)))
            replace_layer(store, spec, self.shape(df, spec), commit_marker)

        extracted = self.extract(inputs)
        if "problem" in extracted.columns:
            with screened(store, self.layers[0], extracted):
                for layer in self.layers:
                    load_layer(extracted, layer)
        else:
            shared_input = materialize(extracted) if len(self.layers) > 1 else extracted
            run_concurrently(
                inputs.spark, partial(load_layer, shared_input), self.layers
            )

    def run(
        self, spark: SparkSession, source: Source, store: Target = None
    ) -> DataFrame:
        """Check the inputs, reload the layers, and return the stored features.

        Layer specs are re-read from the source only if field types depend on them; otherwise stored specs are reused.
        """
        inputs, store = Inputs.of(spark, source), Store.of(spark, store)
        inputs.check(*self.reads)
        if self.field_types and inputs.offers("layer_spec"):
            specs = read_specs(inputs.records("layer_spec"), self.layers)
        else:
            specs = {
                layer: read_spec(store, layer)
                for layer in self.layers
                if get_layer_table(store, layer).current()
            }
        self.load(inputs, store, specs)
        return union_all(read_layer(store, layer) for layer in self.layers)


def write_table(
    spark: SparkSession,
    store: Target,
    name: str,
    df: DataFrame,
    part_by: str | None = None,
) -> DataFrame:
    """Create or overwrite the named table with `df`, then read it back and return it."""
    table = Store.of(spark, store).table(name, part_by)
    table.replace(df)
    return table.read()


def write_table_with_rejects(
    spark: SparkSession,
    store: Target,
    name: str,
    parsed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write `transform(parsed)` with `write_table` and quarantine the malformed records."""
    store = Store.of(spark, store)
    with screened(store, name, parsed):
        return write_table(spark, store, name, transform(parsed))
