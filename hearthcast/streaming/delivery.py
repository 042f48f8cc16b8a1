"""Streaming source for input tables, and an exactly-once sink for a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import Commit, TableStore
from hearthcast.sources.tables import get_declared_schema


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing directory using the named table's schema."""
    reader = spark.readStream.schema(get_declared_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def commit_each_batch(
    stream_df: DataFrame,
    store: TableStore,
    write_fn: Callable[[DataFrame, Commit, ScratchSpace], None],
) -> DataStreamWriter:
    """Return an unstarted writer that calls `write_fn` in one atomic commit per micro-batch.

    Spark may replay the last batch after a restart. Each commit records its batch ID, and the
    checkpoint is kept inside the store, so replayed batches are detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch:
            # Spark only commits a batch's state once all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchSpace(store.spark) as scratch, store.commit(batch_id) as commit:
            write_fn(batch_df, commit, scratch)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/stream")
        .foreachBatch(commit_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
