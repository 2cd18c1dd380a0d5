"""Utilities for starting streaming queries and awaiting their termination."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtrace.scratch import Materializer, temporary_tables
from airtrace.sources.tables import PartitionedTable

_POLL_S = 1


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query with ``checkpoint`` as its checkpoint location.

    With a trigger ``interval``, such as '30 seconds', the query runs until it is stopped.
    Without one it processes all available input and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. A failure or an interrupt stops all of them."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_S)
            ]
    finally:
        for query in queries:
            query.stop()


class TableStream(ABC):
    """Base class for streaming jobs that incrementally update tables under one root directory.

    Readings can arrive a month late and must still be counted, so no watermark would let Spark
    evict its state. State is kept in partitioned tables instead, and each micro-batch reads only
    the affected partitions. Applying a batch is idempotent, which together with the checkpoint
    means that a restart neither loses nor double-counts data.
    """

    table: PartitionedTable

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.checkpoint = f"{root}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""

        def apply_batch(batch: DataFrame, _: int) -> None:
            with temporary_tables(self.spark) as materialize:
                self.apply(batch, materialize)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(apply_batch)
        )
        return start(writer, self.checkpoint, interval)

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        await_queries(self.start(stream))
        return self.read()
