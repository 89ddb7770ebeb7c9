"""Skew-resistant operators that depend on row order within a group. No single task processes an entire group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.functions.sql import quoted, struct_of


def ascending(*columns: str) -> list[str]:
    """Return ascending sort expressions with nulls last."""
    return [f"{column} ASC NULLS LAST" for column in columns]


def descending(*columns: str) -> list[str]:
    """Return descending sort expressions with nulls last."""
    return [f"{column} DESC NULLS LAST" for column in columns]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, name: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in column `name`.

    Spark also applies this limit before the shuffle, so each map task emits at most `k` rows per group.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.select("*", *aliased_columns(**{name: rank})).filter(f"{name} <= {k}")


def distinct_on(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order` (default: all other columns ascending, nulls last)."""
    order = order or ascending(
        *(quoted(column) for column in df.columns if column not in keys)
    )
    return top_k_per_group(df, keys, order, 1, "_rank").drop("_rank")


def cluster_by_range(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows so each output file covers a narrow key range, enabling Parquet data skipping.

    The `spread_by` columns allow a skewed key to be split across several files.
    """
    return df.repartitionByRange(*keys, *spread_by).sortWithinPartitions(*keys)


def with_running_total(
    df: DataFrame, keys: Sequence[str], *, order: str, span: str, amount: str, name: str
) -> DataFrame:
    """Add each group's inclusive running total of `amount` as `name`, and its overall total as `group_total`.

    Rows are ordered by `span`, a coarse bucket such as a timestamp's date, and then by `order`. Each bucket is
    summed independently, so the group-wide window processes only one subtotal per bucket.
    """
    group_keys = [f"_span.{quoted(key)}" for key in keys] or ["true"]
    bucketed_df = with_columns(
        df, _span=struct_of(**{key: quoted(key) for key in keys}, _step=span)
    )
    group_window = f"PARTITION BY {', '.join(group_keys)}"
    offsets = (
        bucketed_df.groupBy("_span")
        .agg(*aliased_columns(subtotal=f"sum({amount})"))
        .select(
            "_span",
            *aliased_columns(
                _before=f"sum(subtotal) OVER ({group_window} ORDER BY _span._step ROWS UNBOUNDED PRECEDING) - subtotal",
                group_total=f"sum(subtotal) OVER ({group_window})",
            ),
        )
    )
    bucket_running_total = f"sum({amount}) OVER (PARTITION BY _span ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    totals = with_columns(bucketed_df, _within=bucket_running_total).join(
        offsets, "_span"
    )
    return totals.withColumn(name, F.expr("_before + _within")).drop(
        "_span", "_before", "_within"
    )


def suffix_duplicates(
    df: DataFrame, key: str, order: str, name: str = "id", span_size: int = 2**16
) -> DataFrame:
    """Add column `name` holding the key, suffixed with `.1`, `.2` and so on after its first occurrence.

    Rows are ordered by `order`, which must be a unique integer. The result can collide with an existing key that
    already ends in such a suffix. Only `key` and `order` are sorted; the suffixes are joined back to the
    potentially wide rows on `order`, which is unaffected by key skew.
    """
    span = f"floor({order} / {span_size})"
    numbered_df = with_running_total(
        df.select(key, order), [key], order=order, span=span, amount="1", name="_nth"
    )
    duplicates = numbered_df.filter("_nth > 1").select(
        order, *aliased_columns(_suffix="concat('.', _nth - 1)")
    )
    return with_columns(
        df.join(duplicates, order, "left"),
        **{name: f"concat({key}, coalesce(_suffix, ''))"},
    ).select(*map(quoted, df.columns), name)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, span_width: float, weight: str = "1"
) -> DataFrame:
    """Return the exact `median` and count (`n_values`) of each group's non-null values.

    Spark's built-in median holds a group's distinct values in one task's memory. This version counts them and
    ranks them in buckets of `span_width`, so only the one or two middle values reach the final aggregation.
    """
    counts = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, *aliased_columns(_value=value))
        .agg(*aliased_columns(_n=f"sum({weight})"))
    )
    span = f"floor(_value / {float(span_width)}D)"
    ranked_df = with_running_total(
        counts, keys, order="_value", span=span, amount="_n", name="_last"
    )
    middle_values = ranked_df.filter(
        "2 * _last >= group_total AND 2 * (_last - _n) <= group_total"
    )
    median = "(double(min(_value)) + max(_value)) / 2"
    return middle_values.groupBy(*keys).agg(
        *aliased_columns(median=median, n_values="max(group_total)")
    )
