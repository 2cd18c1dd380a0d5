"""Tests for the serving table, backed by a directory or by JDBC on Spark's embedded Derby."""

import uuid

import pytest

from airtrace.plans.serving import export_gold, upsert_gold
from airtrace.schemas import TRACK
from airtrace.sources.layers import MissingLayerError
from airtrace.sources.serving import JdbcServingTable
from airtrace.sources.tables import track_table
from tests.building import make_df, write
from tests.comparing import assert_same_rows


def make_track_row(callsign, last_seen_at, sightings=1, aircraft_id="abc123"):
    return (
        aircraft_id,
        callsign,
        "Perú",
        9e3,
        200.25,
        sightings,
        last_seen_at,
        -12.0,
        -77.0,
    )


GOLD_ROWS = [
    make_track_row(None, 5),
    make_track_row("", None),
    make_track_row(" ", -7),
    make_track_row("X" * 3_000, 8, aircraft_id=None),
]


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcServingTable(
        spark, url, "tracks", connections=2, compare_text_as="VARCHAR(32672)"
    )


@pytest.fixture(params=["folder", "database"])
def serving(request, spark, tmp_path):
    if request.param == "database":
        return request.getfixturevalue("database")
    return track_table(spark, str(tmp_path / "serving"))


def test_export_overwrites_table_unless_gold_is_missing(spark, serving, tmp_path):
    serving.replace(
        make_df(spark, [make_track_row("OLD", 1), make_track_row(None, 99)], TRACK)
    )
    assert export_gold(
        spark, write(tmp_path / "gold.parquet", GOLD_ROWS, TRACK), serving
    ) == len(GOLD_ROWS)
    with pytest.raises(MissingLayerError):
        export_gold(spark, str(tmp_path / "missing"), serving)
    assert_same_rows(serving.read().collect(), GOLD_ROWS)


def test_upsert_is_idempotent_and_preserves_unmatched_and_newer_tracks(spark, serving):
    preserved_rows = [make_track_row("OLD", 1, 9), make_track_row(" ", 3, 9)]
    serving.replace(
        make_df(spark, [*preserved_rows, make_track_row(None, 5, 9)], TRACK)
    )
    for _ in range(2):
        upsert_gold(make_df(spark, GOLD_ROWS, TRACK), serving)
        assert_same_rows(
            serving.read().collect(),
            [*preserved_rows, GOLD_ROWS[0], GOLD_ROWS[1], GOLD_ROWS[3]],
        )


def test_null_empty_and_whitespace_keys_are_distinct(spark, serving):
    serving.replace(make_df(spark, GOLD_ROWS, TRACK))
    serving.upsert(make_df(spark, [make_track_row("", 1, 2)], TRACK))
    assert_same_rows(
        serving.read().collect(),
        [GOLD_ROWS[0], make_track_row("", 1, 2), *GOLD_ROWS[2:]],
    )


def test_read_raises_if_table_does_not_exist(database):
    with pytest.raises(Exception, match="does not exist"):
        database.read()


def test_replace_deduplicates_rows_staged_by_retried_task(spark, database, monkeypatch):
    original_append = JdbcServingTable._append
    retry_row_counts = [1]

    def append_with_one_retry(self, df, table):
        original_append(self, df, table)
        if not df.isEmpty() and retry_row_counts:
            original_append(self, df.limit(retry_row_counts.pop()), table)

    monkeypatch.setattr(JdbcServingTable, "_append", append_with_one_retry)
    database.replace(make_df(spark, GOLD_ROWS, TRACK))
    assert not retry_row_counts
    assert_same_rows(database.read().collect(), GOLD_ROWS)


def test_replace_rolls_back_on_constraint_violation(spark, database):
    database.replace(make_df(spark, GOLD_ROWS, TRACK))
    database._transaction('ALTER TABLE tracks ADD CHECK ("sightings" > 0)')
    with pytest.raises(Exception, match="check constraint"):
        database.replace(make_df(spark, [make_track_row("NEW", 1, sightings=0)], TRACK))
    assert_same_rows(database.read().collect(), GOLD_ROWS)
