"""Merge time intervals, sessions and runs of equal values."""

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.operators.ordering import with_running_total


def merge_periods(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. Times are timezone-naive, and a null end means open-ended.

    Each period has `start`, `end`, `n_intervals` and `peak`, the maximum number of concurrent intervals. Start and
    end events are counted per timestamp and accumulated in monthly buckets, so no task processes an entire key.
    """
    events_expr = f"inline(array(struct({start} AS moment, 1 AS change), struct({end} AS moment, -1 AS change)))"
    events = (
        intervals.selectExpr(key, events_expr)
        .filter("moment IS NOT NULL")
        .groupBy(key, "moment")
    )
    events = materialize(
        events.agg(
            *aliased_columns(change="sum(change)", n_starts="count_if(change = 1)")
        )
    )
    by_month = {"order": "moment", "span": "trunc(moment, 'month')"}
    active_counts = materialize(
        with_running_total(
            events, [key], **by_month, amount="change", name="level"
        ).drop("group_total")
    )
    numbered_df = with_running_total(
        active_counts, [key], **by_month, amount="int(level = change)", name="period"
    )
    endpoint_aggs = {start: "min(moment)", end: "IF(min(level) = 0, max(moment), NULL)"}
    periods = numbered_df.groupBy(key, "period").agg(
        *aliased_columns(
            **endpoint_aggs, n_intervals="sum(n_starts)", peak="max(level)"
        )
    )
    return periods.drop("period")


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Merge each key's partial sessions `(first_ts, last_ts, n_readings, outage_s)` at most `gap_seconds` apart.

    `outage_s` becomes the time since the previous session; a key's first partial session keeps its input value.
    Adds `next_ts`, the start of the next session. All rows of a key share one window partition, so they should be
    pre-aggregated to about one row per `gap_seconds` of elapsed time, regardless of the number of readings.
    """
    window = f"PARTITION BY {key} ORDER BY first_ts, last_ts"
    previous_end = (
        f"max(last_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    gap_expr = f"coalesce((unix_micros(first_ts) - unix_micros({previous_end})) / 1E6, outage_s)"
    gaps_df = with_columns(partial_sessions, silence=gap_expr)
    numbered_df = with_columns(
        gaps_df, session=f"count_if(silence > {gap_seconds}) OVER ({window})"
    )
    session_aggs = aliased_columns(
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        n_readings="sum(n_readings)",
        outage_s=f"max(IF(silence > {gap_seconds}, silence, NULL))",
    )
    sessions = numbered_df.groupBy(key, "session").agg(*session_aggs).drop("session")
    return with_columns(sessions, next_ts=f"lead(first_ts) OVER ({window})")


def find_runs_per_span(
    df: DataFrame, key: str, timestamp: str, value: str, span: str
) -> DataFrame:
    """Find runs of consecutive equal values per key and time span, such as an hour. Timestamps must be unique per key.

    Each run has `started_at`, `n_rows`, `opens_span` (true for a span's first run) and `ended_at` (null for its last).
    """
    span_window = f"OVER (PARTITION BY {key}, _span ORDER BY {timestamp})"
    flagged_df = with_columns(
        with_columns(df, _span=span),
        _is_start=f"NOT lag({value}) {span_window} <=> {value}",
        _place=f"row_number() {span_window}",
        _n=f"count(*) OVER (PARTITION BY {key}, _span)",
    )
    return flagged_df.filter("_is_start").select(
        key,
        value,
        *aliased_columns(
            started_at=timestamp,
            ended_at=f"lead({timestamp}) {span_window}",
            n_rows=f"coalesce(lead(_place) {span_window}, _n + 1) - _place",
            opens_span="_place = 1",
        ),
    )


def merge_runs(runs: DataFrame, key: str, value: str, span: str = "true") -> DataFrame:
    """Merge runs from short spans into runs over a longer enclosing span, which defaults to all time.

    Only the first and last runs of each short span share a window partition with other runs of their key. Each
    interior run gets its own partition via `_lane`.
    """
    keyed_df = with_columns(
        runs, _span=span, _lane="IF(opens_span OR ended_at IS NULL, NULL, started_at)"
    )
    window = f"OVER (PARTITION BY {key}, _span, _lane ORDER BY started_at)"
    flagged_df = with_columns(
        keyed_df,
        _is_start=f"NOT (opens_span AND lag({value}) {window} <=> {value})",
        _end=f"coalesce(ended_at, lead(started_at) {window})",
    )
    run_aggs = aliased_columns(
        started_at="min(started_at)",
        ended_at="max_by(_end, started_at)",
        n_rows="sum(n_rows)",
        opens_span="_lane IS NULL AND _run = 1",
    )
    numbered_df = with_columns(flagged_df, _run=f"count_if(_is_start) {window}")
    return (
        numbered_df.groupBy(key, "_span", "_lane", "_run", value)
        .agg(*run_aggs)
        .drop("_span", "_lane", "_run")
    )
