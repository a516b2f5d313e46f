"""Shared feed reading, checkpointing and query lifecycle for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from outlay.distributed.filesystem import SharedPath, escape_glob
from outlay.sources.store import Store


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet folder or single file at `path` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file source requires a folder or a glob, so match the single file with a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{escape_glob(folder)}{separator}{{{escape_glob(filename)}}}"
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for resumable streaming jobs that keep their results and checkpoint in a store."""

    name: str
    feed_schema: str

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval` (e.g. "1 minute"); if omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = f"{self.store.root}/_checkpoints/{self.name}"
        writer = (
            self.writer(feed_df)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        return writer.start()

    def catch_up(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Process any new files at `path` and return the job's result."""
        query = self.start(
            read_feed(self.store.spark, path, self.feed_schema, files_per_batch)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
