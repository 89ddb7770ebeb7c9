"""Impute missing fine particulate matter (pm25) in sensor readings.

pm25 is a fraction of pm10, and that ratio varies with the weather. A linear regression fits the ratio in a
single pass over the readings.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, union_all, with_columns
from mapstrata.functions.typed import non_negative_or_null
from mapstrata.models.training import (
    find_current_model,
    report_errors,
    role,
    save_model,
)
from mapstrata.operators.fields import nullify_non_finite
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source

MODEL = "fine_dust"

# Valid range of each feature. Missing or out-of-range values are imputed with the midpoint of the range.
_FEATURE_RANGES = {"humidity": (0, 100), "temp": (-30, 50), "no2": (0, 200)}
_USUAL_SHARE, _GREATEST_SHARE = 0.6, 2.0


def _assemble_features(readings: DataFrame) -> DataFrame:
    features = {}
    for name, (low, high) in _FEATURE_RANGES.items():
        in_range = f"{name} BETWEEN {low} AND {high}"
        features[f"{name}_term"] = (
            f"IF({in_range}, ({name} - {low}) / {high - low} - 0.5D, 0D)"
        )
        features[f"{name}_lacks"] = f"IF({in_range}, 0D, 1D)"
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        with_columns(readings, **features)
    )


def train(store: Store, readings: DataFrame) -> None:
    """Fit the model on readings with a `known_pm25` and save it."""
    ratios = with_columns(
        readings.filter("pm10 > 0"),
        label=f"least(known_pm25 / pm10, {_GREATEST_SHARE}D)",
    )
    # Add one synthetic reading with the typical ratio so the fit succeeds even on an empty training set.
    prior = store.spark.range(1, numPartitions=1).select(
        aliased_columns(label=f"{_USUAL_SHARE}D")
    )
    regression = LinearRegression(solver="normal", regParam=1e-6)
    save_model(
        store, MODEL, regression.fit(_assemble_features(union_all([ratios, prior])))
    )


def score(store: Store, readings: DataFrame) -> DataFrame:
    """Add `predicted_pm25` using the saved model. Expects readings with a non-negative pm10."""
    ratios = LinearRegressionModel.load(find_current_model(store, MODEL)[0]).transform(
        _assemble_features(readings)
    )
    prediction = f"pm10 * greatest(0D, least({_GREATEST_SHARE}D, prediction))"
    return ratios.select(*readings.columns, *aliased_columns(predicted_pm25=prediction))


def sensor_gap_model(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Train the model, predict pm25 for every reading, and report the error against a median baseline."""
    store = Store.of(spark, store)
    feed = nullify_non_finite(Inputs.of(spark, source).table("sensor_readings")).filter(
        "pm10 >= 0"
    )
    feed = feed.select(
        "reading_no",
        "pm10",
        *_FEATURE_RANGES,
        *aliased_columns(known_pm25=non_negative_or_null("pm25")),
    )
    readings = with_columns(
        materialize(feed.dropDuplicates(["reading_no"])),
        role=role("reading_no", "known_pm25"),
    )
    train_df = readings.filter("role = 'train'")
    train(store, train_df)
    scored = score(store, readings)
    median = train_df.agg(
        *aliased_columns(pm25="approx_percentile(known_pm25, 0.5)")
    ).scalar()
    test_df = scored.filter("role = 'test'").withColumn("baseline", median)
    report_errors(
        store,
        MODEL,
        test_df,
        "abs(predicted_pm25 - known_pm25)",
        "abs(baseline - known_pm25)",
    )
    return scored.select("reading_no", "role", "known_pm25", "predicted_pm25")
