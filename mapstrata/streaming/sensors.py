"""Streaming jobs for the air-quality feed, which may contain late, out-of-order or duplicate readings."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import (
    cached,
    aliased_columns,
    materialize,
    union_all,
    with_columns,
)
from mapstrata.functions.geometry import point_geometry
from mapstrata.functions.typed import (
    non_negative_or_null,
    typed_unsigned,
    utc_day,
    utc_period,
)
from mapstrata.operators.containment import ShapeIndex
from mapstrata.operators.features import data_struct_excluding, to_features
from mapstrata.operators.fields import nullify_non_finite, rename_fields
from mapstrata.operators.intervals import merge_sessions
from mapstrata.operators.ordering import descending, distinct_on
from mapstrata.plans.air import FIELD_RENAMES, MEASUREMENTS
from mapstrata.plans.neighbourhoods import (
    build_lon_lat_index,
    get_neighbourhood_outlines,
)
from mapstrata.sinks.layers import read_layer
from mapstrata.sinks.merges import MergePolicy
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Source
from mapstrata.sources.records import readable
from mapstrata.streaming.feeds import (
    FeedJob,
    LiveLayer,
    append_and_compact,
    replace_rows,
)
from mapstrata.streaming.lookups import (
    filter_new_rows,
    lookup_by_keys,
    lookup_rows_since,
)


def _clean_readings(feed: DataFrame) -> DataFrame:
    return nullify_non_finite(
        feed.filter("sensor_id IS NOT NULL AND srv_ts IS NOT NULL")
    )


def _utc_hour_sql(timestamp_expr: str) -> str:
    return f"timestamp_seconds({utc_period(timestamp_expr, 3600)} * 3600)"


class LiveSensorLayer(LiveLayer):
    """Maintains a layer with the latest reading per sensor. Duplicates and arrival order do not affect the result."""

    name = "airq.live"
    feed_table = "sensor_readings"
    declared_as = "airq"
    observed_at = "data.srv_ts"
    aliases = {
        "id": "id",
        "sensorname": "title",
        "no2": "data.no2a",
        "pm2.5": "data.pm25",
    }

    @cached_property
    def _listed(self) -> DataFrame:
        sensors_df = readable(self.inputs.csv("sensor_csv"))
        by_id = sensors_df.groupBy(
            *aliased_columns(sensor_id=f"try_cast({typed_unsigned('id')} AS BIGINT)")
        )
        return materialize(
            by_id.agg(
                *aliased_columns(listed="true", title="max_by(sensorname, record_no)")
            )
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return rename_fields(_clean_readings(feed), FIELD_RENAMES)

    def apply(self, batch_df: DataFrame, txn_id: str | None) -> None:
        latest_df = distinct_on(
            batch_df, ["sensor_id"], descending("srv_ts", "reading_no")
        )
        sensors_df = with_columns(
            latest_df.join(self._listed, "sensor_id", "left").fillna({"listed": False}),
            geometry=f"IF(lon = 0 AND lat = 0, NULL, {point_geometry('lon', 'lat')})",
        )
        features_df = to_features(
            sensors_df,
            self.name,
            "sensor_id",
            "title",
            data_struct_excluding(sensors_df, "title"),
        )
        self.layer(
            MergePolicy(["id"], descending("data.srv_ts", "data.reading_no"))
        ).upsert(features_df, txn_id)

    def result(self) -> DataFrame:
        reading_cols = [
            f"data.{name}"
            for name in ("reading_no", "srv_ts", "rssi", *MEASUREMENTS, "lon", "lat")
        ]
        return read_layer(self.store, self.name).select(
            "data.sensor_id", "data.listed", "title", *reading_cols
        )


class SensorHistory(FeedJob):
    """Archives each reading exactly once, partitioned by day. Invalid readings are quarantined with a reason."""

    name = "sensor_history"
    feed_table = "sensor_readings"
    quarantine = "quarantine/sensor_readings"
    late_after_seconds = 10 * 60

    def prepare(self, feed: DataFrame) -> DataFrame:
        return nullify_non_finite(feed)

    def apply(self, batch_df: DataFrame, txn_id: str | None) -> None:
        outcome_expr = """CASE
            WHEN sensor_id IS NULL THEN 'no_sensor'
            WHEN srv_ts IS NULL THEN 'no_time'
            WHEN pm10 < 0 OR pm25 < 0 THEN 'error_code'
            ELSE 'stored' END"""
        is_late = f"unix_micros(fetched_at) - unix_micros(srv_ts) > {self.late_after_seconds} * 1000000L"
        destinations = {
            "= 'stored'": (self.name, "srv_ts"),
            "!= 'stored'": (self.quarantine, "fetched_at"),
        }
        for condition, (table_name, time_col) in destinations.items():
            table = self.store.table(
                table_name, utc_day(time_col), sorted_by=["reading_no"]
            )
            new_df = filter_new_rows(
                table, batch_df.filter(f"{outcome_expr} {condition}"), "reading_no"
            )
            append_and_compact(
                table,
                with_columns(
                    new_df, outcome=outcome_expr, day=utc_day("srv_ts"), late=is_late
                ),
                txn_id,
            )

    def result(self) -> DataFrame:
        readings_df = union_all(
            self.store.table(name).read() for name in (self.name, self.quarantine)
        )
        return readings_df.select(
            "reading_no", "outcome", "sensor_id", "srv_ts", "day", "late"
        )


class ReadingAggregationJob(FeedJob):
    """Base job for aggregations that must count each reading exactly once.

    Processed reading numbers are tracked in a state table partitioned by day of first arrival. That table is
    written last, so a replayed batch identifies the same readings as new.
    """

    feed_table = "sensor_readings"

    @abstractmethod
    def absorb(self, readings_df: DataFrame, txn_id: str | None) -> None:
        """Merge new, deduplicated readings into the aggregates."""

    def apply(self, batch_df: DataFrame, txn_id: str | None) -> None:
        seen_table = self.state("seen", "arrived", sorted_by=["reading_no"])
        incoming_df = with_columns(batch_df, arrived=utc_day("fetched_at")).drop(
            "fetched_at"
        )
        with cached(filter_new_rows(seen_table, incoming_df, "reading_no")) as new_df:
            self.absorb(new_df, txn_id)
            append_and_compact(
                seen_table, new_df.select("reading_no", "arrived"), txn_id
            )


class HourlyAirQuality(ReadingAggregationJob):
    """Aggregates air quality per sensor and UTC hour. Stores sums and counts so late readings can be merged in."""

    name = "sensor_hours"
    _measures = ("pm10", "pm25", "no2", "temp")

    def prepare(self, feed: DataFrame) -> DataFrame:
        readings_df = _clean_readings(feed).select(
            "reading_no", "fetched_at", "sensor_id", "srv_ts", *self._measures
        )
        return with_columns(
            readings_df,
            **{
                name: non_negative_or_null(name)
                for name in self._measures
                if name != "temp"
            },
        )

    def absorb(self, readings_df: DataFrame, txn_id: str | None) -> None:
        agg_exprs = {
            f"{func}_{name}": f"{func}({name})"
            for name in self._measures
            for func in ("sum", "count")
        }
        by_hour = readings_df.groupBy(
            "sensor_id", *aliased_columns(hour_start=_utc_hour_sql("srv_ts"))
        )
        table = self.store.table(
            self.name,
            utc_day("hour_start"),
            merge=MergePolicy(["sensor_id", "hour_start"]),
        )
        table.upsert(
            by_hour.agg(
                *aliased_columns(
                    n_readings="count(*)", max_pm10="max(pm10)", **agg_exprs
                )
            ),
            txn_id,
        )

    def result(self) -> DataFrame:
        mean_exprs = {
            f"mean_{name}": f"try_divide(sum_{name}, count_{name})"
            for name in self._measures
        }
        return with_columns(self.store.table(self.name).read(), **mean_exprs).select(
            "sensor_id",
            "hour_start",
            "n_readings",
            "mean_pm10",
            "max_pm10",
            "mean_pm25",
            "mean_no2",
            "mean_temp",
        )


class RollingDailyDust(ReadingAggregationJob):
    """Computes mean PM10 per sensor over 24-hour windows sliding every three hours, flagging those above a limit."""

    name = "sensor_rolling_days"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        store: Target = None,
        limit: float = 40.0,
        min_readings: int = 12,
    ) -> None:
        super().__init__(spark, source, store)
        self._is_over_limit = (
            f"n_readings >= {min_readings} AND sum_pm10 / n_readings > {limit}"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        valid_df = _clean_readings(feed).filter("pm10 >= 0")
        return valid_df.select(
            "reading_no", "fetched_at", "sensor_id", "srv_ts", "pm10"
        )

    def absorb(self, readings_df: DataFrame, txn_id: str | None) -> None:
        # Pre-aggregate into three-hour buckets so only the partial sums are expanded into the eight overlapping windows.
        bucket_cols = aliased_columns(
            slot=f"timestamp_seconds({utc_period('srv_ts', 10800)} * 10800)"
        )
        buckets_df = readings_df.groupBy("sensor_id", *bucket_cols).agg(
            *aliased_columns(n_readings="count(*)", sum_pm10="sum(pm10)")
        )
        windows_df = buckets_df.withColumn(
            "window_start", F.window("slot", "24 hours", "3 hours").start
        ).drop("slot")
        table = self.store.table(
            self.name,
            utc_day("window_start"),
            merge=MergePolicy(["sensor_id", "window_start"]),
        )
        table.upsert(windows_df, txn_id)

    def result(self) -> DataFrame:
        metric_cols = aliased_columns(
            mean_pm10="sum_pm10 / n_readings", over_limit=self._is_over_limit
        )
        return (
            self.store.table(self.name)
            .read()
            .select("sensor_id", "window_start", "n_readings", *metric_cols)
        )


class SensorSessions(ReadingAggregationJob):
    """Groups each sensor's readings into online sessions. A late reading that bridges a gap merges two sessions.

    Sessions are partitioned by the day the next session starts, since later readings cannot change them. Each batch
    recomputes sessions only for the sensors it contains, starting from each sensor's earliest new reading.
    """

    name = "sensor_sessions"
    gap_seconds = 30 * 60

    def prepare(self, feed: DataFrame) -> DataFrame:
        return _clean_readings(feed).select(
            "reading_no", "fetched_at", "sensor_id", "srv_ts"
        )

    def absorb(self, readings_df: DataFrame, txn_id: str | None) -> None:
        # Readings in one `gap_seconds` bucket share a session, so even high-frequency sensors reduce to one row per bucket.
        by_bucket = readings_df.groupBy(
            "sensor_id", *aliased_columns(slot=utc_period("srv_ts", self.gap_seconds))
        )
        intervals_df = by_bucket.agg(
            *aliased_columns(
                first_ts="min(srv_ts)", last_ts="max(srv_ts)", n_readings="count(*)"
            )
        )
        intervals_df = with_columns(intervals_df.drop("slot"), outage_s="double(NULL)")
        sessions_table = self.store.table(
            self.name, utc_day("next_ts"), sorted_by=["sensor_id"]
        )
        old_sessions_df = None
        if sessions_table.current():
            cutoffs_df = readings_df.groupBy("sensor_id").agg(
                *aliased_columns(since=_utc_hour_sql("min(srv_ts)"))
            )
            old_sessions_df = lookup_rows_since(
                sessions_table, cutoffs_df, "sensor_id", "next_ts"
            )
            intervals_df = intervals_df.unionByName(
                old_sessions_df.select(intervals_df.columns)
            )
        replace_rows(
            sessions_table,
            old_sessions_df,
            merge_sessions(intervals_df, "sensor_id", self.gap_seconds),
            txn_id,
        )

    def result(self) -> DataFrame:
        return self.store.table(self.name).read().drop("next_ts", "tally")


class NeighbourhoodAirQuality(ReadingAggregationJob):
    """Computes daily NO2 per neighbourhood as the mean of per-sensor means, so reporting frequency adds no weight."""

    name = "neighbourhood_air"

    @cached_property
    def _index(self) -> ShapeIndex:
        index = build_lon_lat_index(
            get_neighbourhood_outlines(self.inputs).select("region", "rings")
        )
        return ShapeIndex(materialize(index.cells), index.sizes)

    def prepare(self, feed: DataFrame) -> DataFrame:
        valid_df = _clean_readings(feed).filter(
            "no2 >= 0 AND lon IS NOT NULL AND lat IS NOT NULL"
        )
        dated_df = with_columns(valid_df, day=utc_day("srv_ts"))
        return dated_df.select(
            "reading_no", "fetched_at", "sensor_id", "lon", "lat", "no2", "day"
        )

    def absorb(self, readings_df: DataFrame, txn_id: str | None) -> None:
        # Sensors rarely move, so pre-aggregate by position before the point-in-polygon join.
        positions_df = readings_df.groupBy("sensor_id", "lon", "lat", "day").agg(
            *aliased_columns(n="count(*)", sum_no2="sum(no2)")
        )
        matched_df = (
            self._index.locate(positions_df, "lon", "lat")
            .groupBy(positions_df.columns)
            .agg(*aliased_columns(region="min(region)"))
        )
        changes_df = materialize(
            matched_df.select(
                "region.region_no",
                "region.buurt_code",
                "day",
                "sensor_id",
                "n",
                "sum_no2",
            )
        )
        group_keys = ["region_no", "day", "buurt_code"]
        sensor_table = self.state(
            "sensors",
            "day",
            sorted_by=["region_no"],
            merge=MergePolicy([*group_keys, "sensor_id"]),
        )
        sensor_table.upsert(changes_df, txn_id)

        daily_aggs = aliased_columns(
            n_sensors="count(*)", n_readings="sum(n)", mean_no2="avg(sum_no2 / n)"
        )
        daily_df = (
            lookup_by_keys(sensor_table, changes_df, ["region_no", "day"])
            .groupBy(group_keys)
            .agg(*daily_aggs)
        )
        self.store.table(
            self.name, "day", merge=MergePolicy(group_keys, descending("n_readings"))
        ).upsert(daily_df, txn_id)

    def result(self) -> DataFrame:
        return self.store.table(self.name).read()


def air_quality_live_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Update the `airq.live` layer with each sensor's latest reading, taking titles from the sensor list.

    Use `LiveSensorLayer.start` to refresh it continuously (every 60 seconds by default).
    """
    return LiveSensorLayer(spark, source, store).catch_up()


def sensor_history_stream(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Archive new readings and return all readings with their validation outcome."""
    return SensorHistory(spark, source, store).catch_up()


def sensor_hourly_stream(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Update each sensor's hourly aggregates, correcting past hours for late readings."""
    return HourlyAirQuality(spark, source, store).catch_up()


def sensor_rolling_day_stream(
    spark: SparkSession, source: Source, store: Target = None, limit: float = 40.0
) -> DataFrame:
    """Update each sensor's sliding 24-hour PM10 means and flag those that exceed `limit`."""
    return RollingDailyDust(spark, source, store, limit).catch_up()


def sensor_sessions_stream(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Update each sensor's online sessions and the outages between them."""
    return SensorSessions(spark, source, store).catch_up()


def neighbourhood_air_stream(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Update the daily air-quality aggregates for each neighbourhood."""
    return NeighbourhoodAirQuality(spark, source, store).catch_up()
