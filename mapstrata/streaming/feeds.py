"""Base classes and write helpers for streaming jobs.

Records are accepted however late they arrive, so no watermark can close a window and Spark's state store would
grow unbounded. These jobs keep their state in the stored tables instead. Each micro-batch looks up only the
affected keys and appends only the changes. Writes are idempotent: each is tagged with the batch's transaction ID,
so a batch replayed after a restart skips the writes it has already committed.
"""

from abc import ABC, abstractmethod
from dataclasses import replace
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mapstrata.frames import union_all, with_columns
from mapstrata.session import ADAPTIVE_DEFAULTS
from mapstrata.sinks.layers import (
    get_layer_table,
    get_rejected_records,
    get_rejects_table,
)
from mapstrata.sinks.merges import MergePolicy
from mapstrata.sinks.store import Store, Table, Target
from mapstrata.sources.descriptions import read_specs
from mapstrata.sources.inputs import Inputs, Source
from mapstrata.sources.tables import SCHEMAS
from mapstrata.specs import LayerSpec


class FeedJob(ABC):
    """Base job that writes a feed to a store in micro-batches and resumes from a checkpoint kept in that store."""

    name: ClassVar[str]
    feed_table: ClassVar[str]
    refresh_seconds = 60

    def __init__(
        self, spark: SparkSession, source: Source, store: Target = None
    ) -> None:
        self.inputs = Inputs.of(spark, source)
        self.store = Store.of(spark, store)

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, txn_id: str | None) -> None:
        """Write one prepared micro-batch to the stored tables, passing `txn_id` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from the store."""

    def start(
        self, refresh_seconds: int | None = None, feed: DataFrame | None = None
    ) -> StreamingQuery:
        """Start a query that runs until stopped. `feed` may be any stream with the source table's columns."""
        self.refresh_seconds = refresh_seconds or self.refresh_seconds
        return (
            self._writer(feed)
            .trigger(processingTime=f"{self.refresh_seconds} seconds")
            .start()
        )

    def catch_up(self, feed: DataFrame | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self._writer(feed).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        try:
            return self.result()
        except FileNotFoundError:
            # A feed with no files yet never triggers a batch, so apply an empty one to create the tables.
            self.apply(
                self.prepare(
                    self.inputs.spark.createDataFrame([], SCHEMAS[self.feed_table])
                ),
                None,
            )
            return self.result()

    def state(
        self, name: str, partition_by: str | None = None, **table_options: Any
    ) -> Table:
        """Return a state table private to this job."""
        return self.store.table(
            f"streams/{self.name}/{name}", partition_by, **table_options
        )

    def set_aside(self, parsed_df: DataFrame, txn_id: str | None) -> None:
        """Append a batch's malformed records to the job's rejects table."""
        append_and_compact(
            get_rejects_table(self.store, self.name),
            get_rejected_records(parsed_df),
            txn_id,
        )

    def _writer(self, feed: DataFrame | None) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A streaming query runs in a cloned session, so this does not affect the caller's config.
            for key, value in ADAPTIVE_DEFAULTS.items():
                batch_df.sparkSession.conf.set(
                    key, self.inputs.spark.conf.get(key, value)
                )
            # Batch IDs restart with a new checkpoint, so qualify them with the query ID, which is unique per checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(batch_df, f"{query_id}/{batch_id}")

        prepared_df = self.prepare(
            self.inputs.stream(self.feed_table) if feed is None else feed
        )
        checkpoint_path = f"{self.store.root}/streams/{self.name}/checkpoint"
        return prepared_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )


class LiveLayer(FeedJob):
    """Maintains the live version of the `declared_as` layer, using that layer's spec and update rate.

    `observed_at` is the SQL expression for an object's observation time. `aliases` maps spec fields that have no
    matching attribute to their source expressions.
    """

    declared_as: ClassVar[str]
    observed_at: ClassVar[str]
    aliases: ClassVar[dict[str, str]] = {"id": "id"}

    def __init__(
        self, spark: SparkSession, source: Source, store: Target = None
    ) -> None:
        super().__init__(spark, source, store)
        self._spec = LayerSpec(self.declared_as)
        if self.inputs.offers("layer_spec"):
            self._spec = read_specs(
                self.inputs.records("layer_spec"), [self.declared_as]
            )[self.declared_as]
        self.refresh_seconds = self._spec.update_rate or self.refresh_seconds

    def layer(self, policy: MergePolicy) -> Table:
        return get_layer_table(
            self.store,
            replace(self._spec, name=self.name, update_rate=self.refresh_seconds),
            policy,
        )


def replace_rows(
    table: Table, old_df: DataFrame | None, new_df: DataFrame, txn_id: str | None
) -> None:
    """Replace the stored rows in `old_df` with `new_df`, writing only the rows that differ.

    Rows are inserted with a `tally` of 1 and retracted by a copy with a `tally` of -1. The pair cancels out on read.
    """
    retractions = (
        []
        if old_df is None
        else [with_columns(old_df.select(new_df.columns), tally="-1L")]
    )
    changes_df = union_all([with_columns(new_df, tally="1L"), *retractions])
    replace(table, merge=MergePolicy(new_df.columns, needed="tally != 0")).upsert(
        changes_df, txn_id
    )


def append_and_compact(table: Table, df: DataFrame, txn_id: str | None) -> None:
    """Append a batch without rebalancing to avoid a shuffle, then compact small files once enough accumulate."""
    replace(table, rebalance=False).append(df, txn_id)
    table.compact()
