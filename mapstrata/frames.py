"""Helpers for building and materializing DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from mapstrata.functions.sql import quoted, struct_of
from mapstrata.session import get_shared_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = Lock()


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg` from SQL expressions keyed by alias."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the existing ones."""
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def evaluate_once(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed text, so that downstream filters and joins don't re-evaluate them.

    Catalyst pushes a predicate through a projection by inlining the projected expression, which would
    re-parse every row for each reference. A generator blocks that pushdown.
    """
    return frame.selectExpr("*", f"inline(array({struct_of(**expressions)}))")


def with_batch_column(
    frame: DataFrame,
    name: str,
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    *arg_exprs: str,
) -> DataFrame:
    """Add or replace a column by applying `func` as a vectorized Arrow UDF to the SQL expressions `arg_exprs`.

    As in `evaluate_once`, a generator prevents Catalyst from inlining the UDF call into downstream expressions.
    """
    udf_column = F.arrow_udf(func, return_type)(*map(F.expr, arg_exprs))
    return frame.withColumn(name, F.explode(F.array(udf_column)))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss.

    The upstream shuffle files are never read again, so Spark deletes them without waiting for garbage collection.
    """
    get_shared_folder(frame.sparkSession)
    return _with_shuffle_cleanup(frame).checkpoint()


def _with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Enable shuffle file cleanup on a DataFrame used for a single action, unless the session already configures it.

    Spark reads the setting when a DataFrame is created, so it is unset again immediately afterwards.
    """
    conf = frame.sparkSession.conf
    with _SETTINGS_LOCK:
        if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
            return frame
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return frame.select("*")
        finally:
            conf.unset(_SHUFFLE_CLEANUP_SETTING)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    If an action fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
