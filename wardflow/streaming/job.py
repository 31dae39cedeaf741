"""Shared sinks and query lifecycle helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow.sources.store import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a function that reads their output.

    Checkpoints are stored next to the output, so a job recreated on the same path resumes where it stopped.
    """

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger_kwargs) -> list[StreamingQuery]:
        """Start the queries, passing ``trigger_kwargs`` to ``DataStreamWriter.trigger``."""
        return [writer.trigger(**trigger_kwargs).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        await_all(self.start(availableNow=True))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate, stopping them all if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _create_checkpointed_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{path}.progress")


def append_to_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append ``df`` to a Parquet directory with exactly-once semantics."""
    writer = (
        _create_checkpointed_writer(df, path)
        .format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        [writer], lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def upsert_into_table(
    df: DataFrame, path: str, keys: Sequence[str], delete: Column | None = None
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into a keyed table on each micro-batch."""
    table = KeyedTable(df.sparkSession, path, keys)
    writer = (
        _create_checkpointed_writer(df, path)
        .outputMode("update")
        .foreachBatch(lambda batch_df, _: table.upsert(batch_df, delete))
    )
    return StreamJob([writer], table.read)


def for_each_batch(
    df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent as the last batch may be replayed."""
    return StreamJob(
        [_create_checkpointed_writer(df, path).foreachBatch(process_batch)], read_output
    )
