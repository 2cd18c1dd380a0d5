"""Tests for batch job output and rerun behaviour."""

import json
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from airtrace.flights.paths import export_daily_lines
from airtrace.functions.clock import observed_date
from airtrace.operators.cleaning import to_silver
from airtrace.operators.summary import summarize_tracks
from airtrace.plans.compaction import compact_bronze, describe_days
from airtrace.plans.correction import CorrectedLayers, rebuild_corrected
from airtrace.plans.incremental import IncrementalGold, merge_into_silver
from airtrace.plans.refresh import Lake, rebuild_silver, refresh
from airtrace.plans.replay import replay_from
from airtrace.quality.sensors import repair_altitudes, validate_ranges
from airtrace.schemas import OBSERVATION, RECORD, TRACK
from airtrace.scratch import materialize
from airtrace.sources.layers import MissingLayerError, read_layer
from airtrace.sources.tables import reading_table, track_table
from tests.building import (
    DAY,
    MIDNIGHT,
    NAN,
    Reading,
    at,
    make_df,
    message,
    make_record,
    write,
)
from tests.comparing import assert_same_rows, list_data_files, rows_on_disk


def test_refresh_overwrites_all_layers_and_stops_on_failure(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    serving = track_table(spark, str(tmp_path / "serving"))
    with pytest.raises(MissingLayerError):
        refresh(spark, lake, serving)
    assert not list(tmp_path.iterdir())

    write(f"{lake.bronze}/rows.parquet", [at(0, callsign="OLD")])
    refresh(spark, lake, serving)
    write(f"{lake.bronze}/rows.parquet", [at(0), at(0), at(30, speed_ms=0.0)])
    counts = refresh(spark, lake, serving)
    assert (counts.raw_rows, counts.clean_rows, counts.discarded_rows) == (3, 1, 2)
    assert read_layer(spark, lake.silver, OBSERVATION).collect() == [at(0)]
    assert [row.callsign for row in serving.read().collect()] == ["AAA1"]


@pytest.mark.parametrize("job", [rebuild_silver, compact_bronze])
def test_job_rejects_target_overlapping_source(spark, tmp_path, job):
    write(tmp_path / "bronze" / "rows.parquet", [at(0)])
    for target in (tmp_path, f"file:{tmp_path}/bronze/", tmp_path / "bronze" / "inner"):
        with pytest.raises(ValueError, match="overlaps"):
            job(spark, str(tmp_path / "bronze"), str(target))


@pytest.mark.parametrize("period", ["day", "hour"])
def test_merge_writes_only_changed_rows_and_is_idempotent(spark, tmp_path, period):
    silver = reading_table(spark, str(tmp_path / "silver"), period)
    bronze_path = write(tmp_path / "bronze.parquet", [at(0), at(DAY), at(2 * DAY)])
    rebuild_silver(spark, bronze_path, silver.path, period)
    files_before = list_data_files(silver.path)
    updated = at(0, altitude_m=2e3)
    ignored = at(DAY, altitude_m=1.0)
    inserted = at(2 * DAY + 1)
    incoming_df = make_df(
        spark, [updated, ignored, inserted, at(DAY, lat=None, altitude_m=9e3)]
    )

    changes_df = merge_into_silver(silver, incoming_df, materialize)
    assert_same_rows(
        changes_df.collect(), [(*updated, "updated"), (*inserted, "inserted")]
    )
    assert_same_rows(silver.read().collect(), [updated, at(DAY), at(2 * DAY), inserted])
    files_after = list_data_files(silver.path)
    assert files_before < files_after and rows_on_disk(silver.path) == 3 + 2

    assert merge_into_silver(silver, incoming_df, materialize).isEmpty()
    assert (
        list_data_files(silver.path) == files_after
        and rows_on_disk(silver.path) == 3 + 2
    )


@pytest.mark.parametrize("period", ["day", "hour"])
def test_merge_matches_rows_with_null_and_out_of_range_timestamps(
    spark, tmp_path, period
):
    times = [
        None,
        -(2**63),
        -1,
        0,
        MIDNIGHT - 1,
        MIDNIGHT,
        4_102_444_799,
        4_102_444_800,
        2**63 - 1,
    ]
    existing = [
        Reading(aircraft_id, observed_at=time)
        for aircraft_id in (None, "abc123")
        for time in times
    ]
    updates = [reading._replace(altitude_m=2e3) for reading in existing]
    inserts = [Reading("fff000", observed_at=time) for time in (None, MIDNIGHT + DAY)]
    silver = reading_table(spark, str(tmp_path / "silver"), period)
    silver.replace(make_df(spark, existing))

    changes_df = merge_into_silver(
        silver, make_df(spark, (existing + updates + inserts) * 2), materialize
    )
    expected = [(*row, "updated") for row in updates] + [
        (*row, "inserted") for row in inserts
    ]
    assert_same_rows(changes_df.collect(), expected)
    assert merge_into_silver(silver, make_df(spark, []), materialize).isEmpty()
    assert_same_rows(silver.read().collect(), updates + inserts)


def test_gold_update_matches_rebuild_with_null_keys_duplicates_and_empty_batches(
    spark, tmp_path
):
    null_key_row = Reading(None, None, None, observed_at=None)
    other_row = at(0, aircraft_id="fff000")
    existing = [at(0, callsign="WRONG"), at(DAY), null_key_row, other_row]
    updates = [
        at(0, altitude_m=2e3),
        null_key_row._replace(altitude_m=2e3, speed_ms=70.0),
    ]
    inserts = [
        at(1),
        at(DAY + 1),
        null_key_row._replace(observed_at=-1),
        at(1, aircraft_id="fff000"),
    ]
    batch = (existing + updates + inserts) * 2
    expected = summarize_tracks(to_silver(make_df(spark, batch))).collect()
    layers = IncrementalGold(spark, str(tmp_path))
    layers.rebuild(make_df(spark, existing))
    for readings in (batch, batch, []):
        layers.update(make_df(spark, readings), materialize)
        assert_same_rows(layers.gold.read().collect(), expected)
    assert not list(tmp_path.glob("_staged/*"))


def test_interrupted_gold_update_recovers_on_retry(spark, tmp_path, monkeypatch):
    layers = IncrementalGold(spark, str(tmp_path))
    layers.rebuild(make_df(spark, [at(0, callsign="WRONG"), at(DAY, speed_ms=50.0)]))
    correction_df = make_df(spark, [at(0, altitude_m=2e3)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("airtrace.plans.incremental.combine_track_days", lambda _: 1 / 0)
        layers.update(correction_df, materialize)
    layers.update(correction_df, materialize)
    assert layers.gold.read().collect() == [
        ("abc123", "AAA1", "Chile", 2e3, 75.0, 2, MIDNIGHT + DAY, -33.0, -70.0)
    ]
    assert rows_on_disk(tmp_path / "silver") == 3


def test_interrupted_gold_update_recovers_on_next_batch(spark, tmp_path, monkeypatch):
    layers = IncrementalGold(spark, str(tmp_path))
    layers.rebuild(make_df(spark, [at(0)]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("airtrace.plans.incremental.combine_track_days", lambda _: 1 / 0)
        layers.update(make_df(spark, [at(1)]), materialize)
    layers.update(make_df(spark, [at(2, aircraft_id="fff000")]), materialize)
    gold_df = read_layer(spark, layers.gold.path, TRACK)
    assert dict(gold_df.select("aircraft_id", "sightings").collect()) == {
        "abc123": 2,
        "fff000": 1,
    }


def test_correction_backfills_callsigns_before_repair_and_skips_shared_ids(
    spark, tmp_path
):
    faulty_rows = [
        at(-30),
        at(0, callsign="", altitude_m=9e3),
        at(30),
        at(60, altitude_m=3e4),
    ]
    shared_id_rows = [row._replace(aircraft_id="000000") for row in faulty_rows]
    silver_path = write(tmp_path / "silver.parquet", faulty_rows + shared_id_rows)
    layers = CorrectedLayers.under(str(tmp_path / "corrected"))
    for _ in range(2):
        tracks = rebuild_corrected(spark, silver_path, layers).collect()
    assert_same_rows(
        [(*row[:2], row.max_altitude_m, row.sightings, *row[-2:]) for row in tracks],
        [
            ("abc123", "AAA1", 1e3, 3, 1, 1),
            ("000000", "AAA1", 1e3, 2, 0, 0),
            ("000000", "", 9e3, 1, 0, 0),
        ],
    )
    assert rows_on_disk(f"{layers.checked}/outcome=quarantined") == 2


def test_compaction_merges_files_and_caps_rows_per_file_with_duplicates(
    spark, tmp_path
):
    bronze_path = tmp_path / "bronze"
    target = tmp_path / "compacted"
    rows = [at(n) for n in range(40)] + [at(DAY)] + [Reading(*[None] * 8)] * 250
    for file_index in range(10):
        write(bronze_path / f"part-{file_index}.parquet", rows)
    write(target / "utc_date=1999-01-01" / "part-stale.parquet", [at(0)])
    compacted_df = compact_bronze(
        spark, str(bronze_path), str(target), max_rows_per_file=1_000
    )

    assert_same_rows(compacted_df.drop("utc_date").collect(), rows * 10)
    assert sorted(
        Counter(name.split("/")[0] for name in list_data_files(target)).values()
    ) == [1, 1, 3]
    assert all(
        pq.read_metadata(target / name).num_rows <= 1_000
        for name in list_data_files(target)
    )
    assert len(list_data_files(bronze_path)) == 10


def test_compaction_writes_one_file_per_task(spark, tmp_path):
    rows = [at(n) for n in range(250)] + [at(day * DAY) for day in range(1, 20)]
    bronze_path = write(tmp_path / "bronze.parquet", rows)
    target = tmp_path / "compacted"
    compact_bronze(spark, bronze_path, str(target), max_rows_per_file=125)
    task_ids = [
        int((target / name).name.split("-")[1]) for name in list_data_files(target)
    ]
    assert sorted(task_ids) == list(range(3 + 19))


@pytest.mark.parametrize("rows_per_task", [50, 10_000])
def test_daily_summary_is_independent_of_partitioning(spark, rows_per_task):
    equal_pairs = [at(0, lon=0.0), at(0, lon=-0.0), at(0, lat=NAN), at(0, lat=-NAN)]
    distinct_pair = [
        at(0, callsign=None, country="X"),
        at(0, callsign="X", country=None),
    ]
    skewed_rows = (
        [at(DAY)] * 300
        + [at(DAY + 1, aircraft_id="fff000")]
        + [Reading(*[None] * 8)] * 200
    )
    rows = [at(n) for n in range(100)] * 2 + equal_pairs + distinct_pair + skewed_rows
    summary_df = describe_days(
        make_df(spark, rows).select("*", observed_date()), rows_per_task
    )
    assert_same_rows(
        summary_df.collect(),
        [
            (date(2025, 3, 1), 206, 104, 1, MIDNIGHT, MIDNIGHT + 99),
            (date(2025, 3, 2), 301, 2, 2, MIDNIGHT + DAY, MIDNIGHT + DAY + 1),
            (None, 200, 1, 0, None, None),
        ],
    )


def test_replay_follows_offset_order_and_rejects_existing_output(spark, tmp_path):
    seconds_by_partition = {0: [-5, 0, -900, 5], 1: [-9, -1]}
    rows = [
        make_record(offset, message(at(offset)), MIDNIGHT + seconds, partition)
        for partition in seconds_by_partition
        for offset, seconds in enumerate(seconds_by_partition[partition])
    ]
    args = (
        make_df(spark, rows, RECORD),
        datetime.fromtimestamp(MIDNIGHT, UTC),
        f"{tmp_path}/new",
    )
    replay = replay_from(*args)
    assert replay.start_offsets.collect() == [(0, 1)]
    assert_same_rows(replay.rows.collect(), [(0, n, *at(n)) for n in (1, 2, 3)])
    with pytest.raises(AnalysisException, match="already exists"):
        replay_from(*args)


def test_range_validation_quarantines_rows_outside_limits(spark, tmp_path):
    rows = [
        at(0),
        at(1, speed_ms=100.5),
        at(2, aircraft_id="ABC123", lat=91.0, altitude_m=1001.0),
    ]
    valid_df, quarantined_df = validate_ranges(
        make_df(spark, rows), str(tmp_path / "out"), 1e3, 100.0
    )
    assert valid_df.collect() == [at(0)]
    violations = {row.violations for row in quarantined_df.collect()}
    assert violations == {"speed_ms", "aircraft_id,lat,altitude_m"}


def test_altitude_repair_changes_only_spikes(spark):
    expected = [
        at(-30),
        at(0, altitude_m=1010.0),
        at(30, altitude_m=1010.0),
        at(500, altitude_m=9e3),
    ]
    faulty_rows = [expected[0], expected[1]._replace(altitude_m=30e3), *expected[2:]]
    repaired_df = repair_altitudes(make_df(spark, faulty_rows)).select(
        *OBSERVATION.names
    )
    assert_same_rows(repaired_df.collect(), expected)


def test_map_export_writes_geojson_and_overwrites_previous_output(spark, tmp_path):
    target = tmp_path / "lines"
    export_daily_lines(make_df(spark, [at(DAY), at(DAY + 1)]), str(target))
    rows = [at(9, callsign=None, lon=-69.0), at(0, callsign=None), at(-1)]
    export_daily_lines(make_df(spark, rows), str(target))
    (output_file,) = target.rglob("part-*")
    assert output_file.parent.name == "utc_date=2025-03-01"
    assert json.loads(output_file.read_text()) == {
        "type": "Feature",
        "geometry": {
            "type": "LineString",
            "coordinates": [[-70, -33, 1e3], [-69, -33, 1e3]],
        },
        "properties": {
            "aircraft_id": "abc123",
            "callsign": None,
            "utc_date": "2025-03-01",
            "times": [MIDNIGHT, MIDNIGHT + 9],
        },
    }
