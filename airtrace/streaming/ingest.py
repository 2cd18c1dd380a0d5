"""Streaming ingestion: a producer that publishes to the topic and a consumer that writes Bronze.

Both are stateless and require no shuffle. Bronze is written through Spark's file sink, whose
commit log guarantees exactly-once output across retries and restarts. Read Bronze by directory
path, never by glob pattern, and use a separate checkpoint for each Bronze directory.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit
from pyspark.sql.streaming import StreamingQuery

from airtrace import files
from airtrace.dataset import Dataset
from airtrace.operators.feed import to_observations
from airtrace.operators.messages import decode_messages, encode_messages
from airtrace.schemas import OBSERVATION, OBSERVATION_COLUMNS, SNAPSHOT
from airtrace.scratch import materialize, new_scratch_path
from airtrace.sources.layers import read_layer, stream_layer
from airtrace.sources.topics import FolderTopic, Start, Topic
from airtrace.streaming.running import start, await_queries


def start_producer(
    spark: SparkSession,
    snapshots_path: str,
    topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one message per aircraft state as responses land in ``snapshots_path``."""
    observations = to_observations(stream_layer(spark, snapshots_path, SNAPSHOT))
    return start(topic.publisher(encode_messages(observations)), checkpoint, interval)


def start_consumer(
    spark: SparkSession,
    topic: Topic,
    bronze_path: str,
    checkpoint: str,
    start_at: Start = "latest",
    interval: str | None = None,
) -> StreamingQuery:
    """Append one decoded row per message to Bronze, including malformed and duplicate messages.

    ``start_at`` applies only to the first run; a restart resumes from the checkpoint.
    """
    if start_at not in ("earliest", "latest"):
        raise ValueError(f"start_at must be 'earliest' or 'latest', not {start_at!r}")
    observations = decode_messages(topic.subscribe(spark, start_at))
    if start_at == "latest" and not topic.seeks_to_end:
        _skip_backlog(spark, observations, bronze_path, checkpoint)
    return append_to_bronze(observations, bronze_path, checkpoint, interval)


def append_to_bronze(
    observations: DataFrame,
    bronze_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of observations to a Bronze Parquet directory."""
    writer = observations.writeStream.format("parquet").option("path", bronze_path)
    return start(writer, checkpoint, interval)


def run_producer_and_consumer(
    spark: SparkSession,
    snapshots_path: str,
    topic: Topic,
    bronze_path: str,
    checkpoint_root: str,
    interval: str | None = None,
) -> None:
    """Run the producer and consumer with separate checkpoints until drained or stopped."""
    producer = start_producer(
        spark, snapshots_path, topic, f"{checkpoint_root}/producer", interval
    )
    try:
        if interval is None:
            # Without a trigger interval, the consumer reads only messages available at startup.
            await_queries(producer)
        consumer = start_consumer(
            spark,
            topic,
            bronze_path,
            f"{checkpoint_root}/consumer",
            "earliest",
            interval,
        )
        await_queries(producer, consumer)
    finally:
        producer.stop()


def bronze_growth(bronze_after_each_run: Iterable[DataFrame]) -> DataFrame:
    """Return one row per consumer run with the resulting Bronze row count and the rows added."""
    run_stats = [
        materialize(_size(bronze).withColumn("run_no", lit(run_no)))
        for run_no, bronze in enumerate(bronze_after_each_run, start=1)
    ]
    added = col("bronze_rows") - lag("bronze_rows", 1, 0).over(Window.orderBy("run_no"))
    return reduce(DataFrame.unionByName, run_stats).select(
        "run_no",
        "bronze_rows",
        added.alias("added_rows"),
        "distinct_rows",
        "newest_observed_at",
    )


def _size(bronze: DataFrame) -> DataFrame:
    row_counts = bronze.groupBy(*OBSERVATION_COLUMNS).count()
    return row_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("bronze_rows"),
        count("*").alias("distinct_rows"),
        F.max("observed_at").alias("newest_observed_at"),
    )


def _skip_backlog(
    spark: SparkSession, observations: DataFrame, bronze_path: str, checkpoint: str
) -> None:
    """On the first run, checkpoint all existing input as consumed without reading it.

    Two marker files distinguish an interrupted skip, which must be completed, from a restart.
    """
    start_marker = f"{checkpoint}/skip-begun"
    done_marker = f"{checkpoint}/skip-finished"
    if not files.list_names(spark, f"{checkpoint}/offsets"):
        files.touch(spark, start_marker)
    if files.exists(spark, start_marker) and not files.exists(spark, done_marker):
        await_queries(
            append_to_bronze(observations.filter(lit(False)), bronze_path, checkpoint)
        )
        files.touch(spark, done_marker)


def stream_messages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic into a new Bronze table, one row per message."""
    root = new_scratch_path(spark, "ingest")
    topic = Dataset(spark, data_dir).topic
    await_queries(
        start_consumer(spark, topic, f"{root}/bronze", f"{root}/checkpoint", "earliest")
    )
    return read_layer(spark, f"{root}/bronze", OBSERVATION)


def stream_snapshots_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed responses via a topic into a new Bronze table, one row per aircraft state."""
    root = new_scratch_path(spark, "ingest")
    snapshots_path = Dataset(spark, data_dir).snapshots_path
    topic = FolderTopic(f"{root}/topic")
    run_producer_and_consumer(
        spark, snapshots_path, topic, f"{root}/bronze", f"{root}/checkpoints"
    )
    return read_layer(spark, f"{root}/bronze", OBSERVATION)
