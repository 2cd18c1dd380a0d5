"""Tests for topics. ``KafkaTopic`` uses a fake data source with the Kafka connector's interface."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from airtrace.operators.kernels import register_module_by_value
from airtrace.schemas import OBSERVATION, RECORD
from airtrace.sources.layers import read_layer
from airtrace.sources.topics import FolderTopic, KafkaTopic
from airtrace.streaming.ingest import start_consumer
from airtrace.streaming.running import start, await_queries
from tests.building import make_record, write

register_module_by_value(__name__)


class EchoReader(DataSourceReader):
    """Reader that emits one record whose payload contains the Kafka options it received."""

    def __init__(self, options):
        self.fields = {
            "id_vuelo": options["kafka.bootstrap.servers"],
            "callsign": options["subscribe"],
            "pais": options.get("startingOffsets"),
        }

    def read(self, partition):
        yield None, json.dumps(self.fields).encode(), 3, 2**40, datetime.now(UTC)


class EchoStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.records = list(EchoReader(options).read(None))

    def initialOffset(self):
        return {"sent": 0}

    def read(self, start):
        return iter(self.records[start["sent"] :]), {"sent": 1}

    def readBetweenOffsets(self, start, end):
        return iter(self.records[start["sent"] : end["sent"]])


class RecordingWriter:
    """Writer mixin that logs the topic, column names and payload of each row to a file."""

    def __init__(self, options):
        self.topic = options["topic"]
        self.log = options["log"]

    def write(self, rows):
        for row in rows:
            with Path(self.log).open("a") as log_file:
                print(self.topic, *row.asDict(), row.value.decode(), file=log_file)
        return WriterCommitMessage()


class RecordingBatchWriter(RecordingWriter, DataSourceWriter):
    pass


class RecordingStreamWriter(RecordingWriter, DataSourceStreamWriter):
    pass


class FakeConnector(DataSource):
    def schema(self):
        return (
            "key binary, value binary, partition int, offset long, timestamp timestamp"
        )

    def reader(self, schema):
        return EchoReader(self.options)

    def simpleStreamReader(self, schema):
        return EchoStreamReader(self.options)

    def writer(self, schema, overwrite):
        return RecordingBatchWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return RecordingStreamWriter(self.options)


class FakeTopic(KafkaTopic):
    connector = FakeConnector.name()


@pytest.fixture
def topic(spark, tmp_path):
    spark.dataSource.register(FakeConnector)
    return FakeTopic(
        "broker.invalid:9092", "positions", {"log": str(tmp_path / "sent")}
    )


def test_reads_configured_topic_and_defaults_to_latest_offsets(spark, topic, tmp_path):
    records_df = topic.read(spark)
    assert records_df.schema == RECORD and records_df.first()[:2] == (3, 2**40)
    await_queries(
        start_consumer(spark, topic, f"{tmp_path}/bronze", f"{tmp_path}/checkpoint")
    )
    (bronze_row,) = read_layer(spark, f"{tmp_path}/bronze", OBSERVATION).collect()
    assert bronze_row[:3] == ("broker.invalid:9092", "positions", "latest")


def test_publishes_to_configured_topic_without_message_key(spark, topic, tmp_path):
    source = FolderTopic(
        write(tmp_path / "in.parquet", [make_record(0, b"{}")], RECORD)
    )
    topic.publish(source.read(spark))
    await_queries(
        start(topic.publisher(source.subscribe(spark)), f"{tmp_path}/checkpoint")
    )
    assert (tmp_path / "sent").read_text().splitlines() == ["positions value {}"] * 2


def test_folder_topic_rejects_mixed_batch_and_streaming_writes(spark, tmp_path):
    source = FolderTopic(
        write(tmp_path / "in.parquet", [make_record(0, b"{}")], RECORD)
    )
    batch_topic = FolderTopic(f"{tmp_path}/batched")
    stream_topic = FolderTopic(f"{tmp_path}/streamed")
    batch_topic.publish(source.read(spark))
    await_queries(
        start(stream_topic.publisher(source.subscribe(spark)), f"{tmp_path}/checkpoint")
    )
    with pytest.raises(ValueError, match="both batches and a stream"):
        batch_topic.publisher(source.subscribe(spark))
    with pytest.raises(ValueError, match="both batches and a stream"):
        stream_topic.publish(source.read(spark))
