"""Tests for smoothing, track separation and route clustering against synthetic ground truth."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from airtrace.models.routes import assign_routes, route_shape_clusters
from airtrace.models.separation import separate_tracks, shared_id_track_separation
from airtrace.models.smoothing import smooth_paths, track_smoothing
from tests.building import METRES_PER_DEGREE, at, distance_m, make_flight, make_df
from tests.comparing import assert_same_rows, select


def add_noise(rows, rng, position_m=35.0):
    return [
        row._replace(
            lat=row.lat + rng.gauss(0, position_m) / METRES_PER_DEGREE,
            lon=(row.lon + rng.gauss(0, position_m) / METRES_PER_DEGREE + 180) % 360
            - 180,
            altitude_m=row.altitude_m + rng.gauss(0, 8),
            speed_ms=row.speed_ms + rng.gauss(0, 2),
        )
        for row in rows
    ]


def rms(values):
    return float(np.sqrt(np.mean(np.square(values))))


def compute_position_errors_m(estimates, ground_truth):
    return [
        distance_m(a.lat, a.lon, b.lat, b.lon)
        for a, b in zip(estimates, ground_truth, strict=True)
    ]


def collect_smoothed_paths(spark, rows):
    return smooth_paths(make_df(spark, rows)).orderBy("observed_at").collect()


@pytest.mark.parametrize(("step_s", "error_left"), [(30, 0.85), (3, 0.45)])
def test_smoothing_reduces_noise_across_turns_midnight_and_antimeridian(
    spark, step_s, error_left
):
    def get_heading_change(n):
        return 1.5 * step_s * (n * step_s % 900 < 60)

    ground_truth = make_flight(
        at(-450, lon=179.7, lat=3.0, speed_ms=150.0),
        400,
        0,
        step_s,
        get_heading_change,
        1.0,
    )
    noisy = add_noise(ground_truth, random.Random(1))
    estimates = collect_smoothed_paths(spark, noisy)
    assert rms(compute_position_errors_m(estimates, ground_truth)) < error_left * rms(
        compute_position_errors_m(noisy, ground_truth)
    )
    altitude_rmse = rms(
        [a.altitude_m - b.altitude_m for a, b in zip(estimates, ground_truth)]
    )
    assert altitude_rmse < error_left * 8
    assert not any(row.position_rejected or row.altitude_rejected for row in estimates)


def test_smoothing_interpolates_over_outliers_and_estimates_velocity(spark):
    ground_truth = make_flight(
        at(0, lat=10.0, speed_ms=200.0), 60, heading=30, climb_ms=4.0
    )
    faulty = add_noise(ground_truth, random.Random(2))
    faulty[10] = faulty[10]._replace(lat=0.0, lon=0.0)
    faulty[20] = faulty[20]._replace(altitude_m=30_000.0)
    faulty[31:35] = [
        row._replace(lat=faulty[30].lat, lon=faulty[30].lon) for row in faulty[31:35]
    ]
    estimates = collect_smoothed_paths(spark, faulty)
    assert {10, 31, 32, 33, 34} <= {
        n for n, row in enumerate(estimates) if row.position_rejected
    }
    assert [n for n, row in enumerate(estimates) if row.altitude_rejected] == [20]
    assert max(compute_position_errors_m(estimates, ground_truth)) < 150
    assert estimates[20].altitude_m == pytest.approx(
        ground_truth[20].altitude_m, abs=25
    )
    for row in estimates:
        assert (row.east_ms, row.north_ms, row.climb_ms) == pytest.approx(
            (100, 173.2, 4), abs=2.5
        )


def test_extreme_altitude_does_not_affect_other_paths(spark):
    valid_rows = make_flight(at(0), 10)
    outlier_rows = [
        at(1_000 + n, aircraft_id=f"bad{aircraft_index:03}", altitude_m=1e308 / (n + 1))
        for aircraft_index in range(40)
        for n in range(2)
    ]
    altitudes = [
        row.altitude_m
        for row in collect_smoothed_paths(spark, valid_rows + outlier_rows)[:10]
    ]
    assert altitudes == pytest.approx([row.altitude_m for row in valid_rows])


def test_out_of_range_altitude_is_flagged_and_imputed_only_from_neighbours(spark):
    track = make_flight(at(0), 7)
    track[2:5] = [row._replace(altitude_m=5e6) for row in track[2:5]]
    *smoothed_track, isolated_point = collect_smoothed_paths(
        spark, [*track, at(5_000, altitude_m=5e6)]
    )
    assert [row.altitude_m for row in smoothed_track] == pytest.approx([1e3] * 7)
    assert [n for n, row in enumerate(smoothed_track) if row.altitude_rejected] == [
        2,
        3,
        4,
    ]
    assert isolated_point.altitude_rejected and isolated_point.altitude_m is None


def test_smoothing_returns_one_in_range_estimate_per_point(spark, data_dir):
    estimates = track_smoothing(spark, data_dir).collect()
    expected_keys = select(
        data_dir, "SELECT aircraft_id, callsign, observed_at FROM $points"
    )
    assert_same_rows([row[:3] for row in estimates], expected_keys)
    for row in estimates:
        assert abs(row.lat) <= 90 and abs(row.lon) <= 180
        assert (
            row.altitude_rejected
            if row.altitude_m is None
            else 0 <= row.altitude_m < 20_050
        )
        assert row.east_ms is None or np.hypot(row.east_ms, row.north_ms) <= 600


def test_separates_crossing_tracks_with_same_aircraft_id_and_callsign(spark):
    rng = random.Random(3)
    shared_ids = {"aircraft_id": "000000", "callsign": "Desconocido"}
    true_tracks = [
        make_flight(
            at(-900, lat=0.0, lon=179.0, speed_ms=120.0, **shared_ids), 60, heading=90
        ),
        make_flight(
            at(
                -900, lat=-1.0, lon=179.97, speed_ms=120.0, altitude_m=2e3, **shared_ids
            ),
            60,
            0,
        ),
        make_flight(
            at(-880, lat=0.0, lon=-179.0, speed_ms=170.0, **shared_ids), 60, heading=270
        ),
        make_flight(at(-600, lat=48.0, lon=2.0, **shared_ids), 60, turn=lambda n: 10.0),
    ]
    label_by_row = {
        row: label
        for label, track in enumerate(true_tracks)
        for row in add_noise(track[:12] + track[20:], rng)
    }
    resent_row = list(label_by_row)[5]
    label_by_row.update(
        {
            resent_row._replace(altitude_m=resent_row.altitude_m - n / 100): 0
            for n in range(2_000)
        }
    )
    outlier_row = at(0, lat=0.0, lon=0.0, **shared_ids)
    unshared_id_rows = [*make_flight(at(0), 30), at(100, lat=0.0, lon=0.0)]
    result_rows = separate_tracks(
        make_df(spark, [*label_by_row, *label_by_row, outlier_row, *unshared_id_rows])
    ).collect()

    assert_same_rows([row[:8] for row in result_rows], [*label_by_row, outlier_row])
    labels_by_track = defaultdict(set)
    for row in result_rows:
        labels_by_track[row.track_id].add(label_by_row.get(row[:8], -1))
    assert sorted(map(sorted, labels_by_track.values())) == [[-1], [0], [1], [2], [3]]


def collect_and_assert_no_orphan_tables(spark, query, data_dir):
    """Return a query's rows, asserting that it leaves only the scratch tables its result reads."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("*"))
    result_df = query(spark, data_dir)
    referenced_tables = {Path(uri).parent.name for uri in result_df.inputFiles()}
    assert {
        table.name for table in set(checkpoint_dir.glob("*")) - tables_before
    } <= referenced_tables
    return result_df.collect()


def test_separated_tracks_do_not_mix_callsigns_on_sample_data(spark, sample_dir):
    result_rows = collect_and_assert_no_orphan_tables(
        spark, shared_id_track_separation, sample_dir
    )
    track_callsigns = {
        (row.track_id, row.callsign.strip().upper())
        for row in result_rows
        if row.callsign
    }
    callsigns_per_track = Counter(
        track_id for track_id, callsign in track_callsigns if callsign != "DESCONOCIDO"
    )
    assert set(callsigns_per_track.values()) == {1}
    assert sum(row.track_readings >= 10 for row in result_rows) > 0.95 * len(
        result_rows
    )


def test_routes_are_clustered_by_shape_and_direction_regardless_of_speed(spark):
    rng = random.Random(4)
    route_specs = {
        "north": (6, 0.6),
        "south": (4, -0.6),
        "back": (3, 0.6),
        "detour": (1, 1.5),
    }
    rows = []
    for name, (num_flights, peak_lat) in route_specs.items():
        for flight_index in range(num_flights):
            path_fractions = np.linspace(0, 1, rng.randint(80, 120)) ** rng.uniform(
                1, 1.3
            )
            path = [
                (peak_lat * np.sin(np.pi * s), (358.5 + 3 * s) % 360 - 180)
                for s in path_fractions
            ]
            track = [
                at(
                    40 * n - 1_500,
                    aircraft_id=f"{name}{flight_index}",
                    lat=lat,
                    lon=lon,
                    speed_ms=240.0,
                )
                for n, (lat, lon) in enumerate(path[::-1] if name == "back" else path)
            ]
            track[50] = track[50]._replace(lat=0.0, lon=0.0)
            rows += add_noise(track, rng, position_m=200)
    rows += make_flight(at(0, aircraft_id="alone0"), 40) + make_flight(
        at(0, aircraft_id="brief0"), 3
    )

    assignment_sets = defaultdict(set)
    for leg in assign_routes(make_df(spark, rows)).collect():
        assignment_sets[leg.aircraft_id[:-1]].add(
            (leg.status, leg.route_flights, leg.route_id)
        )
    assert all(len(assignments) == 1 for assignments in assignment_sets.values())
    assignment_by_name = {
        name: assignments.pop() for name, assignments in assignment_sets.items()
    }
    assert {
        name: assignment[:2] for name, assignment in assignment_by_name.items()
    } == {
        "north": ("on_route", 6),
        "south": ("on_route", 4),
        "back": ("on_route", 3),
        "detour": ("stray", 6),
        "alone": ("unrouted", None),
        "brief": ("shapeless", None),
    }
    assert assignment_by_name["detour"][2] == assignment_by_name["north"][2]


def test_every_leg_gets_exactly_one_route_status(spark, awkward_dir):
    expected_legs = [leg[:4] for leg in select(awkward_dir, "FROM $flight_legs")]
    result_rows = collect_and_assert_no_orphan_tables(
        spark, route_shape_clusters, awkward_dir
    )
    assert_same_rows([row[:4] for row in result_rows], expected_legs)
