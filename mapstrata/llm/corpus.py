"""Corpus table access, plus SQL expressions and DataFrame transformations shared by several operators.

A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.sql import literal, quoted
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import with_running_total
from mapstrata.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 8 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TEXT = "coalesce(text, '')"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `conversations` or `embeddings` table."""
    return spark.read.parquet(table_path(folder, name))


def split_words(text: str) -> str:
    """Split text into an array of words. Null returns an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(WORD_PATTERN)}, 0)"


def count_words(text: str) -> str:
    return f"bigint(size({split_words(text)}))"


def text_digest(text: str) -> str:
    """Return a 128-bit hash of the text. The collision probability across a trillion texts is below 1e-14."""
    return f"unhex(left(sha2({text}, 256), 32))"


def uniform(*values: str) -> str:
    """Hash the values to a deterministic pseudorandom number strictly between 0 and 1."""
    return f"((shiftrightunsigned(xxhash64({', '.join(values)}), 12) + 0.5D) / {float(2**52)}D)"


def nest_row(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with the given working columns."""
    return df.select(F.struct("*").alias("row"), *aliased_columns(**expressions))


def unnest_row(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Flatten the `row` struct. The given expressions replace columns of the same name, or are appended."""
    new_columns = {
        name.lower(): column
        for name, column in zip(expressions, aliased_columns(**expressions))
    }
    row_columns = [
        new_columns.pop(name.lower(), F.col(f"row.{quoted(name)}"))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_columns, *new_columns.values())


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are few input files. Use before work that far outweighs the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < 2 * len(df.inputFiles()) < parallelism
        else df
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    Spark's default batch size is no faster for text, and makes both the JVM and the Python worker retain memory.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, "4m"))
    return df


def choose_num_partitions(df: DataFrame, min_partitions: int = 1) -> int:
    """Return the session's shuffle partition count, raised to `min_partitions` if needed to keep tasks small."""
    return max(
        min_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def choose_join_strategy(lookup_df: DataFrame) -> Callable[..., DataFrame]:
    """Return a join function for a materialized lookup table: a broadcast join if it is small, else a skew join."""
    (n_bytes,) = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if n_bytes > MAX_BROADCAST_BYTES:
        return look_up
    return lambda df, small_df, on, how="inner": df.join(F.broadcast(small_df), on, how)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per group, ascending by `order`. Large groups are range-partitioned across tasks."""
    partitioned_df = df.repartitionByRange(*map(F.expr, [*keys, *order]))
    partitioned_df = materialize(
        with_columns(partitioned_df, _range="spark_partition_id()")
    )
    numbered_df = with_running_total(
        partitioned_df,
        keys,
        order=", ".join(order),
        span="_range",
        amount="1",
        name=name,
    )
    return with_columns(numbered_df, **{name: f"{name} - 1"}).drop(
        "_range", "group_total"
    )


def with_chunk_index(
    df: DataFrame, key: str, order: str, chunk_size: int, name: str
) -> DataFrame:
    """Add a zero-based chunk index `name` per non-null `key`, with `chunk_size` rows per chunk in ascending `order`.

    Only keys that need multiple chunks have their rows shuffled. These are spread across tasks even if they all tie.
    """
    hot_keys = materialize(
        df.groupBy(key).count().filter(f"count > {chunk_size}").select(key)
    )
    single_chunk_df = with_columns(df, **{name: "0L"})
    if not hot_keys.count():
        return single_chunk_df
    join = choose_join_strategy(hot_keys)
    # The tiebreaker ids depend on read order, so materialize them before using them as a shuffle key.
    hot_df = materialize(
        with_columns(
            join(df, hot_keys, key, "left_semi"), _tie="monotonically_increasing_id()"
        )
    )
    chunked_df = with_columns(
        with_row_number(hot_df, [key], [order, "_tie"], name),
        **{name: f"{name} DIV {chunk_size}"},
    )
    return join(single_chunk_df, hot_keys, key, "left_anti").unionByName(
        chunked_df.drop("_tie")
    )
