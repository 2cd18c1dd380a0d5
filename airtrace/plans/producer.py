"""Batch producer that publishes landed feed responses to the topic."""

from pyspark.sql import DataFrame, SparkSession

from airtrace.dataset import Dataset
from airtrace.operators.feed import to_observations
from airtrace.operators.messages import decode_messages, encode_messages, message_text
from airtrace.schemas import OBSERVATION_COLUMNS, SNAPSHOT
from airtrace.scratch import new_scratch_path
from airtrace.sources.layers import read_layer
from airtrace.sources.topics import FolderTopic, Topic


def publish_snapshots(spark: SparkSession, snapshots_path: str, topic: Topic) -> None:
    """Publish one keyless message per aircraft state, without a shuffle."""
    topic.publish(
        encode_messages(to_observations(read_layer(spark, snapshots_path, SNAPSHOT)))
    )


def snapshots_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each aircraft state to a topic and return the messages with their decoded fields."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_snapshots(spark, Dataset(spark, data_dir).snapshots_path, topic)
    published = decode_messages(topic.read(spark), keep=["msg_value"])
    return published.select(*OBSERVATION_COLUMNS, message_text().alias("message"))
