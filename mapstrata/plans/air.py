"""Air quality sensor layer and batch jobs on sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.functions.geometry import point_columns
from mapstrata.functions.typed import typed_number
from mapstrata.operators.features import to_features
from mapstrata.operators.fields import (
    apply_field_specs,
    nullify_non_finite,
    rename_fields,
)
from mapstrata.operators.geometries import with_lon_lat, with_point
from mapstrata.operators.proximity import join_within_distance
from mapstrata.plans.importer import Importer
from mapstrata.plans.postcodes import postcode_centroids
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.records import readable
from mapstrata.specs import LayerSpec

# Two fields have different names in the sensor file and the layer spec.
FIELD_RENAMES = {"pm2.5": "pm25", "no2": "no2a"}
MEASUREMENTS = ("temp", "pm10", "pm25", "no2a", "humidity")


def _build_sensor_features(parsed: DataFrame, spec: LayerSpec) -> DataFrame:
    points = with_point(
        with_lon_lat(readable(parsed), typed_number("lon"), typed_number("lat"))
    )
    return to_features(
        apply_field_specs(points.drop("dataset", "file_name"), spec),
        spec.name,
        title="sensorname",
    )


SENSORS_IMPORTER = Importer(
    layers=("airq",),
    reads=("sensor_csv",),
    extract=lambda inputs: rename_fields(inputs.csv("sensor_csv"), FIELD_RENAMES),
    shape=_build_sensor_features,
    field_types={
        "id": "xsd:unsignedLong",
        "srv_ts": "xsd:dateTime",
        "rssi": "xsd:long",
        **dict.fromkeys(MEASUREMENTS, "xsd:decimal"),
    },
)


def air_quality_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Load the `airq` layer: one point per listed sensor, using the field names and types in the layer spec."""
    value_columns = [f"data.{name}" for name in ("srv_ts", "rssi", *MEASUREMENTS)]
    return SENSORS_IMPORTER.run(spark, source, store).selectExpr(
        "record_no", "data.id", "title", *value_columns, *point_columns()
    )


def chatty_sensors(
    spark: SparkSession, source: Source, min_percent: float = 1.0
) -> DataFrame:
    """Return the sensors that send at least `min_percent` percent of all messages, including redeliveries.

    Counts are exact: partial aggregation per sensor before the shuffle is as cheap as maintaining a sketch.
    """
    readings = (
        Inputs.of(spark, source)
        .table("sensor_readings")
        .filter("sensor_id IS NOT NULL")
    )
    counts = readings.groupBy("sensor_id").agg(*aliased_columns(n_estimate="count(*)"))
    n_total = counts.agg(*aliased_columns(n="sum(n_estimate)")).scalar()
    return counts.withColumn("n_total", n_total).filter(
        f"100 * n_estimate >= {min_percent} * n_total"
    )


def postcode_air_estimate(
    spark: SparkSession,
    source: Source,
    radius_m: float = 1000.0,
    min_distance_m: float = 10.0,
) -> DataFrame:
    """Estimate NO2 at each postcode centroid by inverse squared distance weighting of stations within `radius_m`.

    A station is a (sensor, location) pair, so a sensor that moved contributes at each of its locations.
    """
    inputs = Inputs.of(spark, source)
    valid_readings = nullify_non_finite(inputs.table("sensor_readings")).filter(
        "sensor_id IS NOT NULL AND no2 >= 0 AND lon IS NOT NULL AND lat IS NOT NULL AND (lon != 0 OR lat != 0)"
    )
    readings = valid_readings.select(
        "reading_no",
        "sensor_id",
        "no2",
        *aliased_columns(near_lon="lon", near_lat="lat"),
    ).distinct()
    stations = readings.groupBy("sensor_id", "near_lon", "near_lat").agg(
        *aliased_columns(no2="avg(no2)")
    )
    locations = stations.groupBy("near_lon", "near_lat").agg(
        *aliased_columns(n="count(*)", no2="avg(no2)")
    )
    centroids = postcode_centroids(inputs, ("pc6",)).filter("lon IS NOT NULL")
    pairs = join_within_distance(centroids, locations, radius_m, "left")
    weighted = with_columns(
        pairs, weight=f"n / pow(greatest(distance_m, {min_distance_m}), 2)"
    )
    # Clamp the mean because floating-point error could push it slightly outside the range of its inputs.
    weighted_mean = (
        "greatest(min(no2), least(max(no2), sum(weight * no2) / sum(weight)))"
    )
    return weighted.groupBy(*aliased_columns(postcode="prefix")).agg(
        *aliased_columns(n_stations="coalesce(sum(n), 0)", no2=weighted_mean)
    )
