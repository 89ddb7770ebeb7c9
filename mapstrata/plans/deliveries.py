"""Load layers from multiple deliveries, each of which declares its own coordinate reference system (CRS)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import run_concurrently, union_all, with_columns
from mapstrata.functions.geometry import geometry_columns
from mapstrata.functions.projection import LON_LAT_SRID, needs_conversion
from mapstrata.functions.sql import literal
from mapstrata.plans.importer import Importer
from mapstrata.plans.regions import REGIONS_IMPORTER
from mapstrata.plans.roads import ROADS_IMPORTER
from mapstrata.sinks.layers import read_layer
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs
from mapstrata.specs import LayerSpec

_IMPORTERS_BY_LAYER = {
    importer.layers[0]: importer for importer in (REGIONS_IMPORTER, ROADS_IMPORTER)
}
_LINEAGE_COLUMNS = {
    "admr": ("archive_no AS source_no", "ordinal"),
    "nwb": ("id AS source_no", "0 AS ordinal"),
}


@dataclass(frozen=True)
class Delivery:
    """A directory of `tables` with all or part of a layer's input. Its CRS is determined solely by `srid`."""

    name: str
    layer: str
    tables: str
    srid: int = LON_LAT_SRID

    def __post_init__(self) -> None:
        needs_conversion(self.srid)
        if self.layer not in _IMPORTERS_BY_LAYER:
            raise ValueError(
                f"Deliveries can be loaded into {' and '.join(_IMPORTERS_BY_LAYER)}, not into {self.layer}"
            )

    def inputs(self, spark: SparkSession) -> Inputs:
        return Inputs(
            spark,
            self.tables,
            srids=dict.fromkeys(_IMPORTERS_BY_LAYER[self.layer].reads, self.srid),
        )


def import_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], store: Target = None
) -> DataFrame:
    """Overwrite each layer with all its deliveries in lon/lat, and return the features with `delivery` and `srid`.

    The inputs of every delivery are checked for existence before anything is written.
    """
    if not deliveries or len({delivery.name for delivery in deliveries}) < len(
        deliveries
    ):
        raise ValueError("Give at least one delivery, and each a name of its own")
    for delivery in deliveries:
        delivery.inputs(spark).check(*_IMPORTERS_BY_LAYER[delivery.layer].reads)
    store = Store.of(spark, store)

    def load_layer(layer: str) -> DataFrame:
        layer_deliveries = [
            delivery for delivery in deliveries if delivery.layer == layer
        ]
        _build_combined_importer(spark, layer_deliveries).run(
            spark, Inputs(spark), store
        )
        id_columns = [
            "layer",
            *_LINEAGE_COLUMNS[layer],
            "string(id) AS id",
            "delivery",
            "srid",
        ]
        return read_layer(store, layer).selectExpr(*id_columns, *geometry_columns())

    return union_all(
        run_concurrently(
            spark, load_layer, sorted({delivery.layer for delivery in deliveries})
        )
    )


def _build_combined_importer(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> Importer:
    """Build an importer that unions the given deliveries of a single layer."""
    importer = _IMPORTERS_BY_LAYER[deliveries[0].layer]

    def with_delivery_columns(df: DataFrame, delivery: Delivery) -> DataFrame:
        return with_columns(
            df, delivery=literal(delivery.name), srid=literal(delivery.srid)
        )

    def extract(_: Inputs) -> DataFrame:
        return union_all(
            with_delivery_columns(importer.extract(delivery.inputs(spark)), delivery)
            for delivery in deliveries
        )

    def transform(df: DataFrame, spec: LayerSpec) -> DataFrame:
        subsets = (
            (df.filter(f"delivery = {literal(delivery.name)}"), delivery)
            for delivery in deliveries
        )
        return union_all(
            with_delivery_columns(importer.shape(subset, spec), delivery)
            for subset, delivery in subsets
        )

    return Importer(importer.layers, (), extract, transform, importer.omit_nulls)
