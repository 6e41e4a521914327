"""Helpers for streaming queries that incrementally update a stored table."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmood.plans.keyed_table import KeyedTable
from threadmood.sources.scratch import materialize, new_scratch_path
from threadmood.sources.sizes import can_broadcast


@dataclass(frozen=True)
class StreamingTable:
    """An unstarted stream `writer` and a `read` function returning the table's current contents."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Resume from the checkpoint and process new data once per `interval`."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def create_foreach_batch_writer(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Create a writer that calls `process_batch` with each micro-batch and its tag.

    Offsets are checkpointed under `folder`. A replayed batch has the same rows and the same tag.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", posixpath.join(folder, "checkpoint")
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )


def open_keyed_table(
    stream_df: DataFrame,
    folder: str,
    table_name: str,
    key_columns: Sequence[str],
    schema: str,
) -> KeyedTable:
    """Open a keyed table under the directory of the job that reads `stream_df`."""
    return KeyedTable(
        stream_df.sparkSession, posixpath.join(folder, table_name), key_columns, schema
    )


def build_static_lookup(
    static_df: DataFrame, join_key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that returns the rows of `static_df` needed to join a batch on `join_key`.

    A table that is too large to broadcast is copied into a keyed table once, so that no batch has
    to shuffle all of it and small batches also avoid a full scan.
    """
    if can_broadcast(static_df):
        return lambda keys_df: static_df
    table = KeyedTable(
        static_df.sparkSession,
        new_scratch_path(static_df.sparkSession, "lookup"),
        [join_key],
    )
    table.replace(static_df, "all")

    def lookup(keys_df: DataFrame) -> DataFrame:
        table.divide_for(keys_df)
        return materialize(table.read(keys=keys_df), "looked-up")

    return lookup
