"""Look up the stored rows affected by a micro-batch while minimising the data scanned.

Table files are sorted by the lookup column, so filtering on the batch's key ranges lets Parquet skip
non-matching pages through predicate pushdown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, materialize
from mapstrata.functions.typed import utc_day
from mapstrata.sinks.store import Table

_MAX_RANGES = 32
_KEYS_PER_RANGE = 4096


def build_key_range_filter(df: DataFrame, key_col: str, bucket_expr: str) -> Column:
    """Build a predicate covering all keys in `df`: one range per bucket, or a single range beyond `_MAX_RANGES`."""
    bound_aggs = aliased_columns(low=f"min({key_col})", high=f"max({key_col})")
    ranges = df.groupBy(F.expr(bucket_expr)).agg(*bound_aggs).take(_MAX_RANGES + 1)
    predicate = F.lit(False)
    for key_range in (
        ranges if len(ranges) <= _MAX_RANGES else df.agg(*bound_aggs).collect()
    ):
        predicate |= F.col(key_col).between(key_range.low, key_range.high)
    return predicate


def filter_new_rows(table: Table, df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on the numeric `id_col` and drop IDs already in the table. Assumes duplicates share a partition."""
    deduped_df = df.dropDuplicates([id_col])
    if table.current() is None:
        return deduped_df
    candidates_df = table.read(table.parts_of(df)).filter(
        build_key_range_filter(df, id_col, f"{id_col} DIV {_KEYS_PER_RANGE}")
    )
    return deduped_df.join(candidates_df.select(id_col), id_col, "left_anti")


def lookup_by_keys(table: Table, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the stored rows that match `df` on `join_keys`. The table should be sorted by the first key."""
    candidates_df = table.read(table.parts_of(df)).filter(
        build_key_range_filter(df, join_keys[0], join_keys[0])
    )
    return candidates_df.join(
        df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )


def lookup_rows_since(
    table: Table, cutoffs_df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Join stored rows to `cutoffs_df` on `key_col`, keeping those whose `time_col` is null or at or after `since`.

    The table must be partitioned by the UTC day of `time_col`. Most keys have similar cutoffs, so rows older than
    the median cutoff are scanned only for the few keys that need them.
    """
    cutoffs_df = materialize(cutoffs_df)
    cutoff_aggs = aliased_columns(
        day=f"string({utc_day('min(since)')})",
        usual="percentile_approx(unix_micros(since), 0.5)",
    )
    first_day, median_cutoff = cutoffs_df.agg(*cutoff_aggs).first()
    partitions = (
        [day for day in table.parts() if day == "None" or day >= first_day]
        if first_day
        else []
    )
    median_cutoff = f"timestamp_micros({median_cutoff or 0})"
    needs_lookback = build_key_range_filter(
        cutoffs_df.filter(f"since < {median_cutoff}"), key_col, key_col
    )
    is_recent = F.expr(
        f"{time_col} IS NULL OR {time_col} >= {median_cutoff}"
    ) & build_key_range_filter(cutoffs_df, key_col, key_col)
    candidates_df = table.read(partitions).filter(is_recent | needs_lookback)
    return materialize(
        candidates_df.join(cutoffs_df, key_col).filter(
            f"coalesce({time_col} >= since, true)"
        )
    )
