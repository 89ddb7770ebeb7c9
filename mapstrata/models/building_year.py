"""Estimate a building's construction year from nearby buildings with a known year.

Streets and estates tend to be built at the same time. The model is a table of mean years per grid cell, at several
resolutions and also per footprint size within a cell. A prediction is the weighted mean over the cells containing
the building, where cell kinds with a lower within-cell variance get a higher weight.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.rings import has_valid_rings, signed_area
from mapstrata.functions.sql import struct_of
from mapstrata.models.training import report_errors, role
from mapstrata.plans.register import YEAR_OR_NULL
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source

MODEL = "building_year"

# One entry per cell kind: width in metres, offset in cell widths, and whether to also group by footprint size.
_CELL_SPECS = (
    (40, 0.0, False),
    (40, 0.5, False),
    (100, 0.0, True),
    (100, 0.5, False),
    (300, 0.0, True),
    (2000, 0.0, False),
)
_FALLBACK_YEAR = 1970


def extract_building_features(buildings: DataFrame) -> DataFrame:
    """Return `known_year` and `site` (location and size) per `id`. The site is selected independently of the year."""
    size_bucket = f"floor(log2(1 + abs({signed_area('geovlak[0]')})))"
    site = f"IF({has_valid_rings('geovlak')}, {struct_of(x='geovlak[0][0][0]', y='geovlak[0][0][1]', size=size_bucket)}, NULL)"
    features = buildings.select(
        aliased_columns(id="identificatie", year=YEAR_OR_NULL, site=site)
    )
    return features.groupBy("id").agg(
        *aliased_columns(known_year="min(year)", site="min(site)")
    )


def _explode_cells(features: DataFrame) -> DataFrame:
    """Explode each building with a non-null `site` into one row per cell kind."""
    cells = []
    for kind, (width, offset, by_size) in enumerate(_CELL_SPECS):
        grid_coords = ", ".join(
            f"floor(site.{axis} / {width} + {offset})" for axis in "xy"
        )
        cells.append(
            struct_of(
                kind=str(kind),
                cell=f"xxhash64({grid_coords}, {'site.size' if by_size else 0})",
            )
        )
    return features.filter("site IS NOT NULL").selectExpr(
        "id", "known_year", f"inline(array({', '.join(cells)}))"
    )


def train(store: Store, features: DataFrame) -> None:
    """Fit the model on buildings with a known year and save it."""
    aggregates = aliased_columns(
        n="count(*)",
        years="sum(known_year)",
        squares="sum(bigint(known_year) * known_year)",
    )
    cells_table = store.table(f"models/{MODEL}/cells")
    cells_table.replace(
        _explode_cells(features).groupBy("cell", "kind").agg(*aggregates)
    )
    # A prior of two buildings thirty years apart avoids near-zero variance for kinds with few multi-building cells.
    variance = "greatest(round((sum(squares - years / n * years) + 450) / (sum(n - 1) + 1), 3), 1D)"
    kinds = (
        cells_table.read()
        .groupBy("kind")
        .agg(*aliased_columns(variance=variance, overall_mean="sum(years) / sum(n)"))
    )
    store.table(f"models/{MODEL}/kinds").replace(kinds)


def score(store: Store, features: DataFrame) -> DataFrame:
    """Add `predicted_year` using the saved model. Buildings with no matching cell fall back to the overall mean."""
    cells, kinds = (
        store.table(f"models/{MODEL}/{name}").read() for name in ("cells", "kinds")
    )
    weighted_cells = with_columns(
        cells.join(kinds, "kind"),
        mean="years / n",
        weight="pow(variance * (1 + 1 / n), -2)",
    )
    matched = _explode_cells(features).join(weighted_cells, ["cell", "kind"])
    weighted_means = matched.groupBy("id").agg(
        *aliased_columns(blend="sum(weight * mean) / sum(weight)")
    )
    fallback = kinds.agg(
        *aliased_columns(year=f"coalesce(max(overall_mean), {_FALLBACK_YEAR})")
    ).scalar()
    prediction = F.round(F.coalesce("blend", fallback), 2).alias("predicted_year")
    return features.join(weighted_means, "id", "left").select(
        *features.columns, prediction
    )


def building_year_model(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Train the model, predict every building's year, and report the error against a median baseline."""
    store = Store.of(spark, store)
    features = materialize(
        extract_building_features(Inputs.of(spark, source).table("buildings"))
    )
    train_df = features.filter(f"{role('id', 'known_year')} = 'train'")
    train(store, train_df)
    scored = materialize(
        with_columns(score(store, features), role=role("id", "known_year"))
    )
    median = train_df.agg(*aliased_columns(year="median(known_year)")).scalar()
    test_df = scored.filter("role = 'test'").withColumn("baseline", median)
    report_errors(
        store,
        MODEL,
        test_df,
        "abs(predicted_year - known_year)",
        "abs(baseline - known_year)",
    )
    return scored.select("id", "role", "known_year", "predicted_year")
