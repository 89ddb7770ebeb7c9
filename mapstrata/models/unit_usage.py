"""Predict a unit's usage with a decision tree on its floor area and building features.

Features are binned on a log scale. Training rows then aggregate into a bounded table of weighted samples,
so training takes a single pass over the register regardless of its size.
"""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.rings import has_valid_rings, signed_area
from mapstrata.functions.sql import literal
from mapstrata.models.training import (
    find_current_model,
    report_errors,
    role,
    save_model,
)
from mapstrata.operators.joins import look_up
from mapstrata.plans.register import (
    get_unit_areas,
    get_unit_building_links,
    unit_usages,
)
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source

MODEL = "unit_usage"

# Number of bins per doubling of each feature.
_FEATURE_STEPS = {"area": 4, "footprint": 2, "building_units": 1}


def extract_unit_features(inputs: Inputs) -> DataFrame:
    """Return binned features per unit: floor `area`, and the maximum `footprint` and `building_units` of its buildings."""
    links = get_unit_building_links(inputs).distinct()
    footprints = (
        inputs.table("buildings")
        .filter(has_valid_rings("geovlak"))
        .groupBy(*aliased_columns(building="identificatie"))
    )
    footprints = footprints.agg(
        *aliased_columns(footprint=f"max(abs({signed_area('geovlak[0]')}))")
    )
    buildings = (
        links.groupBy("building")
        .agg(*aliased_columns(building_units="count(*)"))
        .join(footprints, "building", "left")
    )
    building_features = look_up(links, buildings, "building").groupBy("id")
    building_features = building_features.agg(
        *aliased_columns(
            footprint="max(footprint)", building_units="max(building_units)"
        )
    )
    bin_exprs = {
        name: f"coalesce(floor({steps} * log2({name})), -1)"
        for name, steps in _FEATURE_STEPS.items()
    }
    return with_columns(
        get_unit_areas(inputs).join(building_features, "id", "left"), **bin_exprs
    )


def _assemble_features(features: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(_FEATURE_STEPS), outputCol="features"
    ).transform(features)


def train(store: Store, units: DataFrame) -> list[str]:
    """Fit the model on units with a `known_usage`, save it, and return the usages by descending frequency."""
    samples = materialize(
        units.groupBy("known_usage", *_FEATURE_STEPS)
        .agg(*aliased_columns(n="count(*)"))
        .sort("known_usage", *_FEATURE_STEPS)
    )
    usage_counts = (
        samples.groupBy("known_usage")
        .agg(*aliased_columns(n="sum(n)"))
        .sort(F.desc("n"), "known_usage")
    )
    usages = [row.known_usage for row in usage_counts.collect()]
    if usages:
        label = (F.array_position(F.lit(usages), F.col("known_usage")) - 1).cast(
            "double"
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(usages))}
        }
        tree = DecisionTreeClassifier(
            weightCol="n", maxDepth=7, maxBins=128, minInstancesPerNode=2, seed=1
        )
        model = tree.fit(
            _assemble_features(samples).select(
                "*", label.alias("label", metadata=label_metadata)
            )
        )
        save_model(store, MODEL, model, usages=usages)
    return usages


def score(store: Store, features: DataFrame) -> DataFrame:
    """Add `predicted_usage` for each unit using the saved model."""
    path, metadata = find_current_model(store, MODEL)
    predictions = DecisionTreeClassificationModel.load(path).transform(
        _assemble_features(features)
    )
    usage = F.get(F.lit(metadata["usages"]), F.col("prediction").cast("int"))
    return predictions.select(*features.columns, usage.alias("predicted_usage"))


def unit_usage_model(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Train the model, predict every unit's usage, and report the error against a majority-class baseline."""
    inputs = Inputs.of(spark, source)
    store = Store.of(spark, store)
    units = extract_unit_features(inputs).join(unit_usages(inputs), "id", "left")
    units = with_columns(units, known_usage="IF(size(usages) = 1, usages[0], NULL)")
    units = materialize(
        with_columns(
            units, role=f"IF(size(usages) > 1, 'mixed', {role('id', 'known_usage')})"
        )
    )
    if usages := train(store, units.filter("role = 'train'")):
        scored = score(store, units)
        error_exprs = (
            f"int(known_usage != {prediction})"
            for prediction in ("predicted_usage", literal(usages[0]))
        )
        report_errors(store, MODEL, scored.filter("role = 'test'"), *error_exprs)
    else:
        scored = with_columns(units, predicted_usage=literal(None))
    return scored.select("id", "role", "known_usage", "predicted_usage")
