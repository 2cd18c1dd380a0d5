"""Topics of keyless messages, backed by a Kafka-compatible broker or a Parquet directory.

Both implementations return records with the ``schemas.RECORD`` schema and accept messages with
a single ``msg_value`` column.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from airtrace import files
from airtrace.schemas import RECORD
from airtrace.sources.layers import appending, read_layer, stream_layer

Start = Literal["earliest", "latest"]


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    # Whether ``subscribe`` natively supports starting from the latest offset.
    seeks_to_end: ClassVar[bool]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained records as a batch."""

    def subscribe(self, spark: SparkSession, start: Start = "earliest") -> DataFrame:
        """Read the records as a stream. A checkpoint takes precedence over ``start``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package for your Spark version.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger`` or
    ``kafka.security.protocol``. Delivery is at-least-once; duplicates are removed in Silver.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    seeks_to_end: ClassVar[bool] = True
    connector: ClassVar[str] = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options(subscribe=self.name)
        return self._records(
            spark.read.format(self.connector).options(**options).load()
        )

    def subscribe(self, spark: SparkSession, start: Start = "earliest") -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets=start)
        return self._records(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(col("msg_value").alias("value")).write.mode("append")
        writer.format(self.connector).options(**self._options(topic=self.name)).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        writer = messages.select(col("msg_value").alias("value")).writeStream
        return writer.format(self.connector).options(**self._options(topic=self.name))

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    @staticmethod
    def _records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            col("partition").cast("bigint").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("broker_ts"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used to archive a broker topic or to run without a broker.

    Published messages get the current timestamp but no partition or offset, because readers
    track progress by file. A directory accepts either batch writes or a single stream: once it
    has a streaming commit log, Spark ignores any file that is not listed in the log.
    """

    path: str
    files_per_batch: int | None = None

    seeks_to_end: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.path, RECORD)

    def subscribe(self, spark: SparkSession, start: Start = "earliest") -> DataFrame:
        return stream_layer(spark, self.path, RECORD, self.files_per_batch)

    def publish(self, messages: DataFrame) -> None:
        self._refuse_if_marked(messages.sparkSession, "_spark_metadata")
        appending(self._stamped(messages).write).parquet(self.path)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        self._refuse_if_marked(messages.sparkSession, "_SUCCESS")
        return (
            self._stamped(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _refuse_if_marked(self, spark: SparkSession, marker: str) -> None:
        if files.exists(spark, f"{self.path}/{marker}"):
            raise ValueError(f"{self.path} cannot take both batches and a stream")

    @staticmethod
    def _stamped(messages: DataFrame) -> DataFrame:
        return messages.select(current_timestamp().alias("broker_ts"), "msg_value")
