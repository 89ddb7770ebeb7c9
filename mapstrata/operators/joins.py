"""Join helpers for skewed keys and for inputs whose size Spark underestimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapstrata.frames import with_columns


def look_up(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a DataFrame aggregated by the join keys, allowing skewed keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join to an aggregate violates the first condition
    and often the second, so the partitioning is hidden from the optimizer in both places. This costs one extra
    shuffle of the smaller, aggregated side, unless Spark broadcasts it.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _mask_partitioning(
        rows.join(_mask_partitioning(per_key, join_keys), join_keys, how), join_keys
    )


def prevent_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. Spark's size estimate ignores the rows added by `explode`."""
    return exploded_df.hint("merge")


def _mask_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so that Catalyst no longer recognizes the existing partitioning."""
    return with_columns(rows, **{key: f"greatest({key}, {key})" for key in keys})
