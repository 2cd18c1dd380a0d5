"""Tests for partitioned tables, layers and scratch storage, including crash recovery."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from airtrace.plans.incremental import merge_into_silver
from airtrace.plans.serving import add_to_history
from airtrace.schemas import OBSERVATION, READING_KEY, TRACK
from airtrace.scratch import materialize, new_scratch_path, temporary_tables
from airtrace.sources.layers import MissingLayerError, read_layer, replace_layer
from airtrace.sources.tables import (
    PartitionedTable,
    MergeOnReadTable,
    by_day_of,
    reading_table,
    track_table,
)
from tests.building import DAY, Reading, at, make_df, write
from tests.comparing import assert_same_rows, list_data_files

STORED_READINGS = [at(0), at(1), at(DAY), Reading(None, observed_at=None)]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    table = PartitionedTable(
        spark, path, OBSERVATION, READING_KEY, by_day_of("observed_at")
    )
    table.replace(make_df(spark, STORED_READINGS))
    return table


@pytest.fixture
def revised(spark, table):
    return reading_table(spark, table.path)


def fail(*_):
    raise ConnectionError("the job died here")


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    updates = [at(1, altitude_m=5.0), Reading(None, "BBB2", observed_at=None)]
    table.upsert(make_df(spark, updates))
    layer_df = read_layer(spark, table.path, OBSERVATION)
    assert_same_rows(layer_df.collect(), [at(0), at(DAY), *updates])
    assert [name[:19] for name in files_before & list_data_files(table.path)] == [
        "utc_date=2025-03-02"
    ]
    assert not list(Path(table.path).glob("_*/*"))


def test_partition_lost_during_overwrite_is_recovered(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite_partitions", fail)
        table.upsert(make_df(spark, [at(2)]))
    shutil.rmtree(Path(table.path, "utc_date=2025-03-01"))
    with pytest.raises(MissingLayerError, match="unfinished"):
        read_layer(spark, table.path, OBSERVATION)
    table.upsert(make_df(spark, [at(3)]))
    assert_same_rows(table.read().collect(), [*STORED_READINGS, at(2), at(3)])


def test_merge_on_read_updates_and_deletes_without_rewriting_base_files(spark, revised):
    files_before = list_data_files(revised.path)
    updated_row = Reading(None, "BBB2", observed_at=None)
    revised.upsert(make_df(spark, [at(1, altitude_m=5.0), updated_row]))
    revised.exchange(
        make_df(spark, [at(0), at(1, altitude_m=5.0)]), make_df(spark, [at(1), at(2)])
    )
    for df in (revised.read(), read_layer(spark, revised.path, OBSERVATION)):
        assert_same_rows(df.collect(), [at(1), at(2), at(DAY), updated_row])
    assert list_data_files(revised.path) == files_before


def test_revisions_are_compacted_above_size_threshold(spark, revised, monkeypatch):
    revised.upsert(make_df(spark, [at(0, altitude_m=5.0), at(DAY, altitude_m=5.0)]))
    with monkeypatch.context() as patch:
        patch.setattr("airtrace.sources.tables._NEGLIGIBLE_BYTES", 0)
        revised.upsert(make_df(spark, [at(0, altitude_m=6.0)]))
    base_df = spark.read.parquet(revised.path).select(*OBSERVATION.names)
    assert_same_rows(base_df.collect(), [at(0, altitude_m=6.0), *STORED_READINGS[1:]])
    revised.upsert(make_df(spark, [at(0, altitude_m=7.0)]))
    expected = [
        at(0, altitude_m=7.0),
        at(1),
        at(DAY, altitude_m=5.0),
        STORED_READINGS[-1],
    ]
    assert_same_rows(read_layer(spark, revised.path, OBSERVATION).collect(), expected)


def test_interrupted_exchange_is_recovered(spark, revised, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MergeOnReadTable, "_publish", fail)
        revised.exchange(make_df(spark, [at(0)]), make_df(spark, [at(DAY + 1)]))
    assert_same_rows(revised.read().collect(), [*STORED_READINGS[1:], at(DAY + 1)])


def test_merge_rejects_incomplete_rebuild_but_resumes_interrupted_initial_merge(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "killed" / "_temporary").mkdir(parents=True)
    incomplete_table, new_table = (
        reading_table(spark, str(tmp_path / name)) for name in ("killed", "fresh")
    )
    with pytest.raises(MissingLayerError, match="never completely written"):
        merge_into_silver(
            incomplete_table, make_df(spark, STORED_READINGS), materialize
        )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("airtrace.sources.tables.appending", fail)
        merge_into_silver(new_table, make_df(spark, STORED_READINGS), materialize)
    (tmp_path / "fresh" / "_temporary").mkdir()
    write(tmp_path / "fresh" / "utc_date=2025-03-01" / "part-00000.parquet", [at(0)])
    merge_into_silver(new_table, make_df(spark, STORED_READINGS), materialize)
    assert_same_rows(
        read_layer(spark, new_table.path, OBSERVATION).collect(), STORED_READINGS
    )


def test_add_to_history_is_idempotent_per_change_id_across_failures(
    spark, tmp_path, monkeypatch
):
    history = track_table(spark, str(tmp_path / "history"))
    gold_df = make_df(spark, [("a", None, "", 900.0, 50.0, 2, None, 1.0, 2.0)], TRACK)
    add_to_history(gold_df, history, "2025/03/01")
    add_to_history(gold_df, history, "2025/03/01")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("airtrace.files.touch", fail)
        add_to_history(gold_df, history, "2025/03/02")
    add_to_history(gold_df, history, "2025/03/02")
    assert [row.sightings for row in history.read().collect()] == [4]


def test_append_new_inserts_only_new_keys_without_rewriting_files(spark, table):
    files_before = list_data_files(table.path)
    table.append_new(
        make_df(spark, [at(0, altitude_m=9e3), at(5), STORED_READINGS[-1]])
    )
    assert_same_rows(table.read().collect(), [*STORED_READINGS, at(5)])
    assert files_before < list_data_files(table.path)


@pytest.mark.parametrize(
    "append", [PartitionedTable.append, PartitionedTable.append_new]
)
def test_append_does_not_commit_orphan_files_from_interrupted_append(
    spark, table, append
):
    orphan_task_dir = Path(table.path, "_temporary/0/task_202503010000_0001_m_000000")
    write(
        orphan_task_dir / "utc_date=2025-03-01" / "part-00000-killed.parquet", [at(5)]
    )
    append(table, make_df(spark, [at(5)]))
    assert_same_rows(table.read().collect(), [*STORED_READINGS, at(5)])


def test_append_compacts_fragmented_partition(spark, table):
    new_rows = [at(10 + n) for n in range(5)] + [Reading(observed_at=-1)]
    for row in new_rows:
        table.append(make_df(spark, [row]), spare_files=3)
    assert_same_rows(table.read().collect(), STORED_READINGS + new_rows)
    assert sum("2025-03-01" in name for name in list_data_files(table.path)) <= 3


def test_upsert_rejects_layer_with_mismatched_partitioning(spark, table, tmp_path):
    replace_layer(make_df(spark, STORED_READINGS), str(tmp_path / "flat"))
    for path in (str(tmp_path / "flat"), table.path):
        with pytest.raises(ValueError, match="not divided by hour_start"):
            reading_table(spark, path, "hour").upsert(make_df(spark, [at(7)]))


def test_missing_and_incomplete_layers_raise_but_empty_layers_are_valid(
    spark, tmp_path
):
    (tmp_path / "aborted").mkdir()
    (tmp_path / "killed" / "_temporary").mkdir(parents=True)
    write(tmp_path / "killed" / "part-00000.parquet", STORED_READINGS)
    for name in ("missing", "aborted", "killed"):
        with pytest.raises(MissingLayerError):
            read_layer(spark, str(tmp_path / name), OBSERVATION)
    assert replace_layer(make_df(spark, []), str(tmp_path / "empty")).count() == 0


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    with temporary_tables(spark) as store:
        paths = [
            Path(uri.removeprefix("file://"))
            for uri in store(materialized_df).inputFiles()
        ]
        assert paths and all(
            path.is_relative_to(checkpoint_dir) and path.exists() for path in paths
        )
    assert not any(path.exists() for path in paths)
    assert materialized_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert new_scratch_path(make_fake_session("local[2]"), "work").startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn"), "work")
