"""Tests for Silver cleaning, Gold aggregation and reports, using handwritten and generated rows."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrace.models.envelope import (
    correlate_tracks,
    envelope_outliers,
    regress_speed_on_altitude,
)
from airtrace.operators.cleaning import (
    BoundingBox,
    drop_incomplete,
    filter_airborne,
    to_points,
    to_silver,
    filter_bounding_box,
)
from airtrace.operators.summary import (
    combine_track_days,
    summarize_track_days,
    summarize_tracks,
)
from airtrace.quality.bronze import audit_cleaning
from airtrace.reports.silver import (
    highest_observations,
    speed_by_country,
    top_countries,
)
from airtrace.schemas import TRACK
from tests.building import DAY, NAN, Reading, at, make_df
from tests.comparing import assert_same_rows

CLEANING_CASES = [
    (("a1", "AAA1", "Chile", -70.0, -33.0, 1000.0, 100.0, 100), "kept"),
    (("a1", "AAA1", "Chile", -70.0, -33.0, 1000.0, 100.0, 100), "duplicate"),
    (("a1", "AAA1", "Chile", -71.0, -31.0, 3000.0, 200.0, 160), "kept"),
    (("a1", "AAA1", "Chile", -70.5, -32.0, 2000.0, 150.5, 130), "kept"),
    (("a1", "AAA2", "Chile", -72.0, -30.0, 3000.0, 210.0, 190), "kept"),
    (("a2", "Desconocido", "Chile", -66.0, 12.0, 500.0, 80.0, 100), "duplicate"),
    (("a2", "Desconocido", "Chile", -65.0, 13.0, 600.0, 90.0, 100), "kept"),
    (("a2", "Desconocido", "Chile", -64.0, 13.0, 700.0, 95.0, 130), "kept"),
    (("b1", "BBB1", "Perú", -77.0, None, 9900.0, 250.0, 100), "incomplete"),
    (("b1", "BBB1", "Perú", -77.0, -12.0, 9000.0, 250.0, 100), "kept"),
    (("b1", "BBB1", "Perú", -77.0, -11.0, 9100.0, 250.0, 130), "kept"),
    (("b1", "BBB1", "Perú", -77.0, -10.0, 9200.0, 250.0, 160), "kept"),
    (("b1", "BBB1", "Perú", -77.0, -9.0, 9300.0, 250.0, 190), "kept"),
    (("b2", "BBB2", "Perú", -72.0, -13.5, 3000.0, 1.005, 100), "kept"),
    (("c1", "CCC1", "Bolivia", -68.0, -16.0, 0.0, 50.0, 100), "grounded"),
    (("c2", "CCC2", "Bolivia", -68.0, -16.0, -30.0, 50.0, 100), "grounded"),
    (("c3", "CCC3", "Bolivia", -68.0, -16.0, 4000.0, 0.0, 100), "grounded"),
    (("c4", "CCC4", "Bolivia", -68.0, -16.0, 4000.0, NAN, 100), "incomplete"),
    ((None,) * 8, "incomplete"),
    ((None, "DDD1", None, 10.0, 95.0, 200.0, 60.0, 100), "kept"),
    ((None, "DDD2", None, 11.0, 50.0, 100.0, 60.0, 100), "duplicate"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return make_df(spark, [row for row, _ in CLEANING_CASES])


def get_rows_by_outcome(*outcomes):
    return [row for row, outcome in CLEANING_CASES if outcome in outcomes]


def test_each_cleaning_step_drops_expected_rows(bronze):
    complete_rows = get_rows_by_outcome("kept", "duplicate", "grounded")
    assert_same_rows(drop_incomplete(bronze).collect(), complete_rows)
    assert_same_rows(
        filter_airborne(bronze).collect(), get_rows_by_outcome("kept", "duplicate")
    )
    assert_same_rows(to_silver(bronze).collect(), get_rows_by_outcome("kept"))
    assert tuple(audit_cleaning(bronze).first()) == (21, 3, 3, 3, 12, 9)


def test_thresholds_and_bounding_box_are_configurable(bronze):
    assert filter_airborne(bronze, min_altitude_m=9_100, min_speed_ms=200).count() == 2
    assert filter_bounding_box(to_silver(bronze)).count() == 10
    assert (
        filter_bounding_box(to_silver(bronze), BoundingBox(-12, -10, -77, -77)).count()
        == 3
    )


def test_gold_uses_position_from_latest_reading(bronze):
    expected = [
        ("a1", "AAA1", "Chile", 3000, 150.17, 3, 160, -31.0, -71.0),
        ("a1", "AAA2", "Chile", 3000, 210.0, 1, 190, -30.0, -72.0),
        ("a2", "Desconocido", "Chile", 700, 92.5, 2, 130, 13.0, -64.0),
        ("b1", "BBB1", "Perú", 9300, 250.0, 4, 190, -9.0, -77.0),
        ("b2", "BBB2", "Perú", 3000, 1.01, 1, 100, -13.5, -72.0),
        (None, "DDD1", None, 200, 60.0, 1, 100, 95.0, 10.0),
    ]
    assert set(map(tuple, summarize_tracks(to_silver(bronze)).collect())) == set(
        expected
    )


def test_reports_count_readings_and_break_ties(bronze):
    silver_df = to_silver(bronze)
    assert top_countries(silver_df).collect() == [
        (1, "Chile", 6),
        (2, "Perú", 5),
        (3, None, 1),
    ]
    assert highest_observations(silver_df).collect()[-1] == (
        5,
        "AAA1",
        "Chile",
        3000,
        200,
    )
    assert speed_by_country(silver_df).collect() == [(1, "Chile", 140.92)]
    correlation = correlate_tracks(summarize_tracks(silver_df)).first().correlation
    assert correlation == pytest.approx(0.683912, abs=1e-6)


def test_to_points_drops_invalid_coordinates_before_deduplicating(spark):
    df = make_df(spark, [at(0), at(0, lat=95.0, altitude_m=9e3)])
    assert to_points(df).collect() == [at(0)]
    assert to_silver(df).first().lat == 95.0


def test_average_speed_rounds_half_up(spark):
    speeds = {
        str(n): [Decimal(9_001 + 137 * n + k) / 100 for k in range(4)]
        for n in range(200)
    }
    rows = [
        at(k * DAY, aircraft_id=aircraft_id, speed_ms=float(speed))
        for aircraft_id, values in speeds.items()
        for k, speed in enumerate(values)
    ]
    expected = {
        aircraft_id: float((sum(values) / 4).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for aircraft_id, values in speeds.items()
    }
    silver_df = make_df(spark, rows).repartition(5)
    for gold_df in (
        summarize_tracks(silver_df),
        combine_track_days(summarize_track_days(silver_df)),
    ):
        assert dict(gold_df.select("aircraft_id", "avg_speed_ms").collect()) == expected


def test_constant_columns_yield_null_statistics(spark):
    constant_altitude = [
        (f"a{n}", "A", "level", 1234.56, 100.0 + n, 1, 1, 0.0, 0.0) for n in range(7)
    ]
    constant_speed = [
        (f"b{n}", "B", "steady", 1e3 * n, 0.1, 1, 1, 0.0, 0.0) for n in range(7)
    ]
    fits = regress_speed_on_altitude(
        make_df(spark, constant_altitude + constant_speed, TRACK)
    ).collect()
    assert_same_rows(
        fits, [("level", 7, None, None, None), ("steady", 7, 0.0, 0.1, None)]
    )
    assert correlate_tracks(make_df(spark, constant_altitude, TRACK)).collect() == [
        (7, None)
    ]


def test_collinear_points_have_no_outliers(spark):
    altitudes = [*range(1_000, 1_100), 30_000]
    rows = [at(alt, altitude_m=float(alt), speed_ms=alt * 0.07) for alt in altitudes]
    assert envelope_outliers(make_df(spark, rows)).isEmpty()


MEASUREMENT_STRATEGY = st.sampled_from([None, NAN, 0.0, *[1.5, 2.25] * 6])
TEXT_STRATEGY = st.sampled_from([None, "", "a", "A"])
TIMESTAMP_STRATEGY = st.sampled_from([None, 1, 2, DAY])
READINGS_STRATEGY = st.lists(
    st.builds(
        Reading, *[TEXT_STRATEGY] * 3, *[MEASUREMENT_STRATEGY] * 4, TIMESTAMP_STRATEGY
    ),
    min_size=20,
    max_size=60,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(rows=READINGS_STRATEGY)
def test_cleaning_is_idempotent_and_ignores_order_and_duplicates(spark, rows):
    silver_rows = to_silver(make_df(spark, rows)).collect()
    assert set(silver_rows) <= set(rows)
    assert len({(row.aircraft_id, row.observed_at) for row in silver_rows}) == len(
        silver_rows
    )
    assert_same_rows(
        to_silver(make_df(spark, rows[::-1] * 2).repartition(3)).collect(), silver_rows
    )
    assert_same_rows(to_silver(make_df(spark, silver_rows)).collect(), silver_rows)
    gold_rows = summarize_tracks(make_df(spark, silver_rows)).collect()
    assert sum(track.sightings for track in gold_rows) == len(silver_rows)
