"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """Merges micro-batches into tables under `folder`.

    Spark replays the last batch after a failure, so `apply` must be idempotent.
    """

    # Source tables, in the order `start` expects their streams.
    sources: tuple[str, ...] = ("raw_events",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge one micro-batch into the tables. A replayed batch has the same name and rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start with trigger interval `every`, e.g. "5 minutes". By default, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(*streams).items()
        ]

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its `result`."""
        queries = self.start(*streams, every=every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.prepare(*streams).writeStream.outputMode("update")
        return {
            "main": writer.foreachBatch(
                lambda df, batch_id: self.apply(df, f"batch-{batch_id}")
            )
        }
