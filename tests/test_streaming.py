"""Tests for streaming jobs with out-of-order micro-batches, failures and restarts."""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtrace import catalog
from airtrace.dataset import Dataset
from airtrace.operators.messages import decode_messages
from airtrace.schemas import OBSERVATION, RECORD, SNAPSHOT
from airtrace.scratch import materialize
from airtrace.sources.layers import read_layer
from airtrace.sources.topics import FolderTopic
from airtrace.streaming.alerts import (
    QualityStream,
    RegionAlertStream,
    SignalLossStream,
    stream_region_alerts,
)
from airtrace.streaming.ingest import (
    run_producer_and_consumer,
    start_consumer,
    start_producer,
)
from airtrace.streaming.layers import GoldStream, SilverStream, TimelyStream
from airtrace.streaming.live import CountryWindowStream, FlightStream, PositionStream
from airtrace.streaming.running import await_queries
from tests.building import (
    MIDNIGHT,
    at,
    make_df,
    message,
    make_record,
    make_state_vector,
    write,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    select,
)


def decoded(data):
    return decode_messages(data.record_stream())


JOBS = {
    "stream_signal_loss_alerts": (SignalLossStream, decoded),
    "stream_flight_sessions": (FlightStream, Dataset.bronze_stream),
    "stream_gold_upsert": (GoldStream, Dataset.bronze_stream),
    "stream_country_windows": (CountryWindowStream, decoded),
    "stream_silver_upsert": (SilverStream, decoded),
    "stream_live_positions": (PositionStream, decoded),
    "stream_region_alerts": (RegionAlertStream, decoded),
    "stream_quality_monitor": (QualityStream, Dataset.record_stream),
    "stream_dedup_with_late_table": (TimelyStream, Dataset.record_stream),
}
NUM_BATCHES = 3


def run_in_pieces(spark, name, source_dir, folder):
    """Run a job on three out-of-order batches. The second fails before commit and is replayed."""
    job_class, read_stream = JOBS[name]
    extra_args = (
        [Dataset(spark, source_dir).regions()] if job_class is RegionAlertStream else []
    )

    class FailBeforeCommitJob(job_class):
        def apply(self, batch_df, store):
            super().apply(batch_df, store)
            raise ConnectionError("the job died here")

    def run_job(job_factory):
        job = job_factory(spark, str(folder / "tables"), *extra_args)
        job.drain(read_stream(Dataset(spark, str(folder))))
        return job

    for batch_index in range(NUM_BATCHES):
        for table_name in ("bronze_observations.parquet", "topic_messages.parquet"):
            source_table = pq.read_table(f"{source_dir}/{table_name}")
            (folder / table_name).mkdir(exist_ok=True)
            pq.write_table(
                source_table[batch_index::NUM_BATCHES],
                folder / table_name / f"{batch_index}.parquet",
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="the job died here"):
                run_job(FailBeforeCommitJob)
        else:
            job = run_job(job_class)
    return job


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Run all jobs through ``run_in_pieces`` in a thread pool and return their futures by name."""
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_in_pieces, spark, name, awkward_dir, job_dir)
            for name, job_dir in job_dirs.items()
        }


@pytest.mark.parametrize("name", [name for name in JOBS if catalog.has_sql(name)])
def test_stream_matches_reference_sql_after_failure_and_restart(
    finished, awkward_dir, name
):
    assert_matches_sql(
        finished[name].result().read(), awkward_dir, catalog.sql_for(name)
    )


def test_deduplicates_on_time_records_and_routes_others_to_side_table(
    finished, awkward_dir
):
    job = finished["stream_dedup_with_late_table"].result()
    sql_template = (
        "WITH bronze_observations AS $decoded SELECT {} FROM $airborne WHERE ({}) IS {}"
    )
    is_on_time = "observed_at BETWEEN broker_at - 600 AND broker_at + 600"
    on_time_rows = select(
        awkward_dir,
        sql_template.format(", ".join(OBSERVATION.names), is_on_time, "TRUE"),
    )
    side_table_offsets = select(
        awkward_dir,
        sql_template.format("msg_partition, msg_offset", is_on_time, "NOT TRUE"),
    )
    stored_rows = job.read().collect()
    assert set(stored_rows) <= set(on_time_rows)
    assert_same_rows(
        [(row[0], row[7]) for row in stored_rows],
        {(row[0], row[7]) for row in on_time_rows},
    )
    assert_same_rows(
        job.untimely.read().select("msg_partition", "msg_offset").collect(),
        side_table_offsets,
    )


def test_region_alerts_match_reference_sql_without_broadcast_join(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("airtrace.operators.joins.can_broadcast", lambda *_: False)
    alerts_df = stream_region_alerts(spark, awkward_dir)
    assert_matches_sql(alerts_df, awkward_dir, catalog.sql_for("stream_region_alerts"))


def test_signal_loss_alert_is_opened_on_timeout_then_closed_then_withdrawn(
    spark, tmp_path
):
    job = SignalLossStream(spark, str(tmp_path))

    def apply_and_collect_alerts(reading):
        job.apply(make_df(spark, [reading]), materialize)
        return job.table.read().select("status", "regained_at").collect()

    assert apply_and_collect_alerts(at(-100, altitude_m=9e3)) == []
    assert apply_and_collect_alerts(at(501, aircraft_id="0e4e00")) == [("open", None)]
    assert apply_and_collect_alerts(at(900)) == [("closed", MIDNIGHT + 900)]
    assert apply_and_collect_alerts(at(500)) == [("withdrawn", MIDNIGHT + 900)]
    assert job.read().isEmpty()


def test_late_reading_merges_flight_sessions_and_correction_splits_them(
    spark, tmp_path
):
    job = FlightStream(spark, str(tmp_path))

    def apply_and_collect_sightings(*readings):
        job.apply(make_df(spark, readings), materialize)
        return [row.sightings for row in job.read().collect()]

    assert apply_and_collect_sightings(at(-1_700), at(1_900)) == [1, 1]
    assert apply_and_collect_sightings(at(100)) == [3]
    assert apply_and_collect_sightings(at(100, callsign="BBB2", altitude_m=2e3)) == [
        1,
        1,
        1,
    ]


class ConsumerHarness:
    """Test harness with a file-backed topic and a consumer that restarts from its checkpoint."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        (folder / "topic").mkdir()

    def land(self, *offsets):
        records = [make_record(offset, message(at(offset))) for offset in offsets]
        write(self.folder / "topic" / f"{offsets[0]}.parquet", records, RECORD)

    def run(self, starting_offsets):
        topic = FolderTopic(f"{self.folder}/topic", 1)
        bronze_dir = f"{self.folder}/bronze"
        await_queries(
            start_consumer(
                self.spark,
                topic,
                bronze_dir,
                f"{self.folder}/checkpoint",
                starting_offsets,
            )
        )
        rows = read_layer(self.spark, bronze_dir, OBSERVATION).collect()
        return sorted(row.observed_at - MIDNIGHT for row in rows)


def test_restart_resumes_from_checkpoint_regardless_of_starting_offsets(
    spark, tmp_path
):
    consumer = ConsumerHarness(spark, tmp_path)
    consumer.land(1, 2)
    assert consumer.run("earliest") == consumer.run("earliest") == [1, 2]
    files_before = list_data_files(tmp_path / "bronze")
    consumer.land(3)
    assert consumer.run("latest") == [1, 2, 3]
    assert files_before < list_data_files(tmp_path / "bronze")


@pytest.mark.parametrize("backlog", [(), (1, 2)])
def test_starting_from_latest_skips_backlog_only_on_first_run(spark, tmp_path, backlog):
    consumer = ConsumerHarness(spark, tmp_path)
    for offset in backlog:
        consumer.land(offset)
    assert consumer.run("latest") == []
    consumer.land(3, 4)
    assert consumer.run("latest") == [3, 4]


def test_producer_and_consumer_run_until_stopped_and_resume_from_checkpoints(
    spark, tmp_path
):
    landing_dir, bronze_dir, checkpoint_dir = (
        f"{tmp_path}/{name}" for name in ("in", "bronze", "progress")
    )
    topic = FolderTopic(f"{tmp_path}/topic")

    def write_snapshot(n):
        response = (
            n,
            MIDNIGHT + n,
            200,
            json.dumps({"states": [make_state_vector(at(n))]}),
        )
        write(f"{landing_dir}/_{n}.parquet", [response], SNAPSHOT)
        (tmp_path / "in" / f"_{n}.parquet").rename(f"{landing_dir}/{n}.parquet")

    write_snapshot(1)
    producer = start_producer(
        spark, landing_dir, topic, f"{checkpoint_dir}/producer", "0.1 seconds"
    )
    consumer = start_consumer(
        spark,
        topic,
        bronze_dir,
        f"{checkpoint_dir}/consumer",
        "earliest",
        "0.1 seconds",
    )
    try:
        write_snapshot(2)
        producer.processAllAvailable()
        consumer.processAllAvailable()
        assert (
            consumer.isActive
            and read_layer(spark, bronze_dir, OBSERVATION).count() == 2
        )
    finally:
        producer.stop()
        consumer.stop()
    write_snapshot(3)
    run_producer_and_consumer(spark, landing_dir, topic, bronze_dir, checkpoint_dir)
    assert_same_rows(
        read_layer(spark, bronze_dir, OBSERVATION).collect(), [at(1), at(2), at(3)]
    )
