"""Forecast each car park's occupancy from its daily seasonality.

The model is a profile per car park with one value per UTC hour: a mean of its reports, weighted by a Gaussian
kernel over time of day. A forecast interpolates linearly between the two adjacent hours.
"""

import calendar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.models.training import report_errors
from mapstrata.plans.garages import get_occupancy_reports
from mapstrata.sinks.store import Store, Target
from mapstrata.sources.inputs import Inputs, Source

MODEL = "garage_occupancy"
DEFAULT_CUTOFF = datetime(2021, 11, 1, tzinfo=UTC)

_HOUR_OF_DAY = "(pmod(unix_seconds(pub_date), 86400) / 3600)"
_BANDWIDTH_HOURS = 1.0
# Minimum weight of a report at any hour, so hours with no nearby reports fall back to the overall mean.
_MIN_WEIGHT = 1e-4


def train(store: Store, reports: DataFrame) -> None:
    """Fit an hourly profile per car park from `pub_date` and `occupancy`, and save the profiles."""
    buckets = reports.groupBy(
        "id", *aliased_columns(quarter=f"floor({_HOUR_OF_DAY} * 4)")
    )
    buckets = buckets.agg(
        *aliased_columns(
            hour=f"avg({_HOUR_OF_DAY})", n="count(*)", total="sum(occupancy)"
        )
    )
    aggregates = aliased_columns(
        mean="sum(total) / sum(n)",
        quarters="sort_array(collect_list(struct(hour, n, total)))",
    )
    weight = f"(exp(-pow((12 - abs(12 - abs(_q.hour - _hour))) / {_BANDWIDTH_HOURS}D, 2) / 2) + {_MIN_WEIGHT}D)"
    weighted_sums = (
        f"aggregate(quarters, 0D, (_sum, _q) -> _sum + {weight} * _q.{field})"
        for field in ("total", "n")
    )
    profile = f"transform(sequence(0, 23), _hour -> {' / '.join(weighted_sums)})"
    profiles = with_columns(buckets.groupBy("id").agg(*aggregates), profile=profile)
    store.table(f"models/{MODEL}/profiles").replace(profiles.drop("quarters"))


def score(store: Store, df: DataFrame) -> DataFrame:
    """Add `forecast` and the car park's `mean` for each `id` and `pub_date`. Ids with no saved profile are dropped."""
    joined = with_columns(
        df.join(store.table(f"models/{MODEL}/profiles").read(), "id"), hour=_HOUR_OF_DAY
    )
    interpolated = "profile[int(hour)] * (1 - hour % 1) + profile[(int(hour) + 1) % 24] * (hour % 1)"
    return with_columns(
        joined, forecast=f"greatest(0D, least(1D, {interpolated}))"
    ).drop("profile", "hour")


def garage_occupancy_forecast(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on reports before the cutoff, forecast the rest, and report the error against a mean baseline."""
    store = Store.of(spark, store)
    reports = materialize(
        get_occupancy_reports(Inputs.of(spark, source)).select(
            "id", "pub_date", "occupancy"
        )
    )
    before_cutoff = f"unix_seconds(pub_date) < {calendar.timegm(cutoff.utctimetuple())}"
    train(store, reports.filter(before_cutoff))
    scored = score(store, reports.filter(f"NOT {before_cutoff}"))
    report_errors(
        store, MODEL, scored, "abs(forecast - occupancy)", "abs(mean - occupancy)"
    )
    return scored.select("id", "pub_date", "occupancy", "forecast")
