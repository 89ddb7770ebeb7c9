"""Streaming jobs for the polled garage feed and the paginated parking area feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mapstrata.frames import (
    cached,
    aliased_columns,
    materialize,
    union_all,
    with_columns,
)
from mapstrata.functions.geometry import geometry_columns, point_columns
from mapstrata.functions.typed import (
    timestamp_ntz_literal,
    typed_local_time,
    utc_day,
    utc_period,
)
from mapstrata.operators.features import to_features
from mapstrata.operators.intervals import merge_runs, find_runs_per_span
from mapstrata.operators.ordering import descending, distinct_on
from mapstrata.plans.garages import (
    COUNT_COLUMNS,
    LATEST_DELIVERY_ORDER,
    get_dated_reports,
    build_garage_features,
    parse_garages,
)
from mapstrata.plans.parking_areas import attributes_without, get_entry_outlines
from mapstrata.sinks.layers import read_layer
from mapstrata.sinks.merges import MergePolicy
from mapstrata.sinks.store import Target
from mapstrata.sources.inputs import Source
from mapstrata.sources.records import parse_odata
from mapstrata.streaming.feeds import FeedJob, LiveLayer, replace_rows
from mapstrata.streaming.lookups import lookup_by_keys, lookup_rows_since

DEFAULT_AS_OF = datetime(2021, 11, 2)


def sign(free_short_col: str) -> str:
    """Return SQL for the entrance sign status: `VRIJ` (free) or `VOL` (full), based on short-stay spaces only."""
    return f"CASE WHEN {free_short_col} > 0 THEN 'VRIJ' WHEN {free_short_col} <= 0 THEN 'VOL' END"


class LiveGarageLayer(LiveLayer):
    """Maintains a layer with the latest report per garage, seeded from the operators' files."""

    name = "parking.garage.live"
    feed_table = "source_records"
    declared_as = "parking.garage"
    observed_at = "data.PubDate"
    refresh_seconds = 300

    def prepare(self, feed: DataFrame) -> DataFrame:
        return parse_garages(feed.filter("dataset = 'garage_feed'"))

    def apply(self, batch_df: DataFrame, txn_id: str | None) -> None:
        layer = self.layer(
            MergePolicy(["id"], ["data.PubDate DESC", *LATEST_DELIVERY_ORDER])
        )
        if layer.current() is None:
            batch_df = union_all(
                [batch_df, parse_garages(self.inputs.records("garage_file"))]
            )
        with cached(batch_df):
            self.set_aside(batch_df, txn_id)
            latest_df = distinct_on(
                get_dated_reports(batch_df),
                ["id"],
                ["PubDate DESC", *LATEST_DELIVERY_ORDER],
            )
            layer.upsert(build_garage_features(latest_df, self.name), txn_id)

    def result(self) -> DataFrame:
        report_cols = [
            "id",
            "title",
            "data.PubDate AS pub_date",
            "data.State AS state",
            *COUNT_COLUMNS,
        ]
        sign_expr = f"{sign('data.FreeSpaceShort')} AS sign"
        return read_layer(self.store, self.name).selectExpr(
            *report_cols, sign_expr, *point_columns()
        )


class SignIntervals(FeedJob):
    """Tracks the intervals during which each garage's sign status was unchanged.

    A late report can split an interval, so the reports and the per-hour runs of equal status are kept as state. For
    each garage in a batch, the affected hours are recomputed and intervals that had not ended by then are re-merged.
    """

    name = "garage_sign_spells"
    feed_table = "source_records"
    refresh_seconds = 300

    def prepare(self, feed: DataFrame) -> DataFrame:
        reports_df = get_dated_reports(
            parse_garages(feed.filter("dataset = 'garage_feed'"))
        )
        derived_cols = aliased_columns(
            hour=utc_period("PubDate", 3600), sign=sign("FreeSpaceShort")
        )
        return reports_df.select("id", "PubDate", "record_no", "ordinal", *derived_cols)

    def apply(self, batch_df: DataFrame, txn_id: str | None) -> None:
        merge_policy = MergePolicy(["hour", "id", "PubDate"], LATEST_DELIVERY_ORDER)
        reports_table = self.state(
            "reports", utc_day("PubDate"), sorted_by=["hour", "id"], merge=merge_policy
        )
        runs_table = self.state("runs", utc_day("started_at"), sorted_by=["started_at"])
        intervals_table = self.store.table(
            self.name, utc_day("ended_at"), sorted_by=["id"]
        )
        with cached(batch_df):
            reports_table.upsert(batch_df, txn_id)
            batch_keys_df = materialize(
                batch_df.groupBy("hour", "id").agg(
                    *aliased_columns(PubDate="min(PubDate)")
                )
            )
        signs_df = lookup_by_keys(reports_table, batch_keys_df, ["hour", "id"]).filter(
            "sign IS NOT NULL"
        )
        new_runs_df = materialize(
            find_runs_per_span(signs_df, "id", "PubDate", "sign", "hour")
        )

        runs_to_merge = [new_runs_df]
        old_intervals_df = None
        stale_runs_df = None
        if runs_table.current():
            cutoffs_df = batch_keys_df.groupBy("id").agg(
                *aliased_columns(since="timestamp_seconds(min(hour) * 3600)")
            )
            old_intervals_df = lookup_rows_since(
                intervals_table, cutoffs_df, "id", "ended_at"
            )
            old_runs_df = lookup_rows_since(runs_table, cutoffs_df, "id", "started_at")
            old_runs_df = old_runs_df.select(
                *new_runs_df.columns,
                *aliased_columns(hour=utc_period("started_at", 3600)),
            )
            stale_runs_df = old_runs_df.join(batch_keys_df, ["hour", "id"], "left_semi")
            runs_to_merge += [
                old_runs_df.join(batch_keys_df, ["hour", "id"], "left_anti"),
                _truncate_intervals(old_intervals_df, old_runs_df),
            ]
        # Write the intervals first, because a replayed batch needs the old runs to recompute them.
        replace_rows(
            intervals_table,
            old_intervals_df,
            merge_runs(union_all(runs_to_merge), "id", "sign").drop("opens_span"),
            txn_id,
        )
        replace_rows(runs_table, stale_runs_df, new_runs_df, txn_id)

    def result(self) -> DataFrame:
        intervals_df = self.store.table(self.name).read()
        return intervals_df.selectExpr(
            "id", "started_at", "ended_at", "sign", "n_rows AS n_reports"
        )


def _truncate_intervals(intervals_df: DataFrame, later_runs_df: DataFrame) -> DataFrame:
    """Truncate each garage's interval spanning `since` to a run that counts only the reports before that cutoff."""
    active_df = intervals_df.filter("started_at < since")
    joined_df = later_runs_df.drop("ended_at").join(
        active_df.select("id", "ended_at"), "id"
    )
    later_counts_df = (
        joined_df.filter("coalesce(started_at < ended_at, true)")
        .groupBy("id")
        .agg(*aliased_columns(n_later="sum(n_rows)"))
    )
    truncated_df = active_df.join(later_counts_df, "id", "left").drop("ended_at")
    return with_columns(
        truncated_df, n_rows="n_rows - coalesce(n_later, 0)", opens_span="true"
    ).drop("n_later")


class LiveAreaLayer(LiveLayer):
    """Maintains a layer with the latest geometry per parking area, excluding areas that have expired by `as_of`.

    An expired area's latest record is kept as a tombstone, so an older, late-arriving record cannot restore it.
    """

    name = "parking.areas.live"
    feed_table = "source_records"
    declared_as = "parking.areas"
    observed_at = typed_local_time("data.StartDateArea")

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        store: Target = None,
        as_of: datetime = DEFAULT_AS_OF,
    ) -> None:
        super().__init__(spark, source, store)
        self._goes_on = f"coalesce({typed_local_time('data.EndDateArea')} > {timestamp_ntz_literal(as_of)}, true)"

    def prepare(self, feed: DataFrame) -> DataFrame:
        return parse_odata(feed.filter("dataset = 'area_entries'"))

    def apply(self, batch_df: DataFrame, txn_id: str | None) -> None:
        key_expr = "concat(attributes.AreaManagerId, '.', attributes.AreaId)"
        data_expr = attributes_without("AreaGeometryTxt")
        areas_df = to_features(
            get_entry_outlines(batch_df),
            self.name,
            key_expr,
            "attributes.AreaId",
            data_expr,
        )
        areas_df = areas_df.filter(
            f"id IS NOT NULL AND geometry IS NOT NULL AND {self.observed_at} IS NOT NULL"
        )
        with cached(batch_df):
            self.set_aside(batch_df, txn_id)
            merge_policy = MergePolicy(
                ["id"], descending(self.observed_at, "record_no"), shown=self._goes_on
            )
            self.layer(merge_policy).upsert(areas_df, txn_id)

    def result(self) -> DataFrame:
        start_date_expr = f"date({self.observed_at}) AS start_date"
        areas_df = read_layer(self.store, self.name)
        return areas_df.selectExpr(
            "id AS area_key", "record_no", start_date_expr, *geometry_columns()
        )


def garage_live_layer(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Bring layer `parking.garage.live` up to date: every car park's newest state, free spaces and sign.

    `LiveGarageLayer.start` keeps it so, refreshing every 300 seconds unless given another rate.
    """
    return LiveGarageLayer(spark, source, store).catch_up()


def garage_sign_changes_stream(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Update each garage's history of full/free sign changes, correcting past intervals for late reports."""
    return SignIntervals(spark, source, store).catch_up()


def parking_area_upsert_stream(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Bring layer `parking.areas.live` up to date: insert and update areas, and remove those that have ended."""
    return LiveAreaLayer(spark, source, store, as_of).catch_up()
