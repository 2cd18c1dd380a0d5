"""Test that the I/O cost of a small batch is independent of the amount of stored history."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError

from airtrace.dataset import Dataset
from airtrace.operators.messages import decode_messages
from airtrace.plans.incremental import IncrementalGold, merge_into_silver
from airtrace.scratch import materialize
from airtrace.sources.tables import reading_table
from airtrace.streaming.alerts import SignalLossStream
from airtrace.streaming.layers import GoldStream, SilverStream
from airtrace.streaming.live import CountryWindowStream, FlightStream, PositionStream
from tests.building import DAY, at, make_flight, make_df

STREAM_CLASSES = [
    FlightStream,
    GoldStream,
    SignalLossStream,
    CountryWindowStream,
    SilverStream,
    PositionStream,
]
AIRCRAFT_IDS = [f"a{number:05}" for number in range(20)]


def get_completed_stages(sc, job_id):
    """Return a job's completed stages by ID. Long-running sessions evict skipped stages quickly."""
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
        with suppress(Py4JJavaError):
            if (
                stage := status_store.lastStageAttempt(stage_id)
            ).status().name() == "COMPLETE":
                stages[stage_id] = stage
    assert (
        len(stages) >= status_store.job(job_id).numCompletedStages()
    ), "a stage that ran is missing"
    return stages


def rows_read_and_written(spark, action):
    """Run an action and return the total input and output record counts across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    stages = dict(
        item for job_id in job_ids for item in get_completed_stages(sc, job_id).items()
    ).values()
    return sum(s.inputRecords() for s in stages), sum(s.outputRecords() for s in stages)


def measure_poll_io(spark, stream_cls, output_dir, history_days):
    history = [
        reading
        for day in range(history_days)
        for aircraft in AIRCRAFT_IDS
        for reading in make_flight(
            at(7_200 - day * DAY, aircraft_id=aircraft, altitude_m=9e3), 30
        )
    ]
    stream = stream_cls(spark, str(output_dir))
    stream.apply(make_df(spark, history), materialize)
    poll_df = make_df(
        spark,
        [
            at(8_100, aircraft_id=aircraft, altitude_m=9e3)
            for aircraft in AIRCRAFT_IDS[:5]
        ],
    )
    return rows_read_and_written(spark, lambda: stream.apply(poll_df, materialize))


@pytest.mark.parametrize("kind", STREAM_CLASSES)
def test_poll_io_is_independent_of_history_size(spark, tmp_path, kind):
    with ThreadPoolExecutor(2) as pool:
        week_io, month_io = pool.map(
            lambda n: measure_poll_io(spark, kind, tmp_path / str(n), n), (7, 28)
        )
    assert min(week_io) > 0 and month_io == pytest.approx(week_io, rel=0.1)
    assert month_io[1] <= 20 * 5


def count_batch_scans(spark, apply_batch):
    """Count ``apply_batch``'s scans of a batch that updates ``at(0)`` and dominates rows read."""
    batch = [at(0, altitude_m=2e3), *(at(DAY + second) for second in range(2_000))]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            rows_read_and_written, spark, lambda: apply_batch(make_df(spark, batch))
        )
    return round(future.result()[0] / len(batch))


def test_gold_update_scans_batch_at_most_six_times(spark, tmp_path):
    gold = IncrementalGold(spark, str(tmp_path))
    gold.rebuild(make_df(spark, [at(0)]))
    assert count_batch_scans(spark, lambda df: gold.update(df, materialize)) <= 6


def test_silver_merge_scans_batch_at_most_twice(spark, tmp_path):
    silver = reading_table(spark, str(tmp_path / "silver"))
    silver.replace(make_df(spark, [at(0)]))
    silver.upsert(make_df(spark, [at(0, altitude_m=1.5e3)]))
    scan_count = count_batch_scans(
        spark, lambda df: merge_into_silver(silver, df, materialize)
    )
    assert scan_count <= 2


def test_merge_writes_each_changed_reading_at_most_twice(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    silver = reading_table(spark, str(tmp_path / "silver"))
    silver.replace(dataset.silver())
    changes = []

    def merge():
        changes.append(
            merge_into_silver(silver, decode_messages(dataset.records()), materialize)
        )

    with ThreadPoolExecutor(1) as pool:
        first_writes, replay_writes = pool.map(
            lambda _: rows_read_and_written(spark, merge)[1], range(2)
        )
    assert 0 < first_writes <= 2 * changes[0].count() and replay_writes == 0
