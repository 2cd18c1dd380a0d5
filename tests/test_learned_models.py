"""Tests for flight profile clustering and for forecast accuracy on held-out data."""

import numpy as np
import pytest

from airtrace.dataset import Dataset
from airtrace.models.forecasts import (
    forecast_region_hours,
    hourly_traffic_forecast,
    next_position_forecast,
    predict_next_positions,
)
from airtrace.models.profiles import cluster_profiles, flight_profile_clusters
from airtrace.schemas import REGION
from tests.building import DAY, REGIONS, Reading, at, distance_m, make_flight, make_df
from tests.comparing import assert_same_rows, select


def test_profile_clustering_converges_and_beats_altitude_baseline(spark, data_dir):
    rows = flight_profile_clusters(spark, data_dir).collect()
    tracks_sql = "SELECT aircraft_id, callsign, country, max(altitude_m), avg(speed_ms) FROM $points"
    assert_same_rows(
        [row[:5] for row in rows], select(data_dir, f"{tracks_sql} GROUP BY ALL")
    )

    matrix = np.array([row[3:] for row in rows])
    stddev = matrix[:, :2].std(axis=0, ddof=1)
    features = matrix[:, :2] / stddev
    labels = matrix[:, 2]
    assigned_centroids = matrix[:, 3:] / stddev
    centroids = np.unique(assigned_centroids, axis=0)
    assert sorted(set(labels)) == [0, 1, 2, 3, 4] and len(centroids) == 5
    cost = ((features - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        cost, ((features[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    for cluster_id, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(features[labels == cluster_id].mean(axis=0) - centroid)
            <= 0.05
        )
    altitude_groups = np.array_split(features[features[:, 0].argsort()], 5)
    assert cost.sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in altitude_groups
    )


@pytest.mark.parametrize("distinct", [1, 3, 7])
def test_constant_altitude_profiles_populate_all_possible_clusters(spark, distinct):
    rows = [at(0, aircraft_id=str(n), speed_ms=10.1 + n % distinct) for n in range(21)]
    cluster_ids = {
        row.cluster_id for row in cluster_profiles(make_df(spark, rows)).collect()
    }
    assert cluster_ids == set(range(min(distinct, 5)))


def test_position_forecast_beats_last_position_baseline(spark, sample_dir):
    targets = select(
        sample_dir,
        """
        SELECT aircraft_id, observed_at, lat, lon, lag(lat) OVER own, lag(lon) OVER own FROM $points
        WINDOW own AS (PARTITION BY aircraft_id, callsign ORDER BY observed_at)
        QUALIFY observed_at - lag(observed_at) OVER own <= 300
            AND lag(observed_at) OVER own - lag(observed_at, 2) OVER own <= 300
            AND utc_date >= max(utc_date) OVER () - 6
        """,
    )
    predictions = next_position_forecast(spark, sample_dir).collect()
    assert_same_rows([row[:4] for row in predictions], [row[:4] for row in targets])
    error, baseline_error = (
        np.median([distance_m(*r[2:]) for r in rows]) for rows in (predictions, targets)
    )
    assert error < baseline_error / 10


def test_dead_reckoning_without_history_handles_midnight_and_antimeridian(spark):
    moving = make_flight(at(-150, lon=179.9), 12)
    stationary = [at(n, aircraft_id="f0f0f0", lat=90.0) for n in range(3)]
    predictions = predict_next_positions(make_df(spark, moving + stationary)).collect()
    assert len(predictions) == 10 + 1
    assert max(distance_m(*row[2:]) for row in predictions) < 5


def test_hourly_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts_sql = """SELECT region_id, observed_at // 3600 * 3600, count(DISTINCT aircraft_id)
                FROM $points JOIN region_boxes ON $box_holds_point GROUP BY ALL"""
    counts = {
        (region, hour): count for region, hour, count in select(sample_dir, counts_sql)
    }
    rows = hourly_traffic_forecast(spark, sample_dir).collect()
    assert (
        len({row[:2] for row in rows})
        == 168 * Dataset(spark, sample_dir).regions().count()
    )
    assert all(row[2] == counts.get(row[:2], 0) and row[3] >= 0 for row in rows)
    baseline_sse = sum(
        (actual - counts.get((region, hour - 7 * DAY), 0)) ** 2
        for region, hour, actual, _ in rows
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        < 0.7 * baseline_sse
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    def make_daily_traffic(day):
        return [
            at(day * DAY + day % 7 * 3_600, aircraft_id=str(n))
            for n in range(2 + day % 7)
        ]

    scheduled = [row for day in range(28) for row in make_daily_traffic(day)]
    spike = [at(27 * DAY + 20 * 3_600, aircraft_id=str(n)) for n in range(9)]
    forecast_df = forecast_region_hours(
        make_df(spark, scheduled + spike), make_df(spark, REGIONS[:1], REGION)
    )
    errors = sorted(
        abs(row.actual_aircraft - row.predicted_aircraft)
        for row in forecast_df.collect()
    )
    assert errors == pytest.approx([0] * 167 + [9], abs=1e-6)


def test_forecast_uses_history_before_long_gap_and_ignores_outlier_timestamps(spark):
    days = [*range(28), *range(91, 98)]
    traffic = [at(day * DAY, aircraft_id=str(n)) for day in days for n in range(40)]
    outliers = [Reading(observed_at=day * DAY + 7_200) for day in range(3)]
    forecast_df = forecast_region_hours(
        make_df(spark, traffic + outliers), make_df(spark, REGIONS[:1], REGION)
    )
    active_hour_predictions = [
        row.predicted_aircraft for row in forecast_df.collect() if row.actual_aircraft
    ]
    assert active_hour_predictions == pytest.approx([40] * 7, rel=0.03)


def test_profile_clustering_iterates_until_convergence(spark, monkeypatch):
    shifts = [0.0] + [1.0] * 500
    monkeypatch.setattr(
        "airtrace.models.profiles._next_centres",
        lambda *_: ([(1.0, 1.0)], shifts.pop()),
    )
    cluster_profiles(make_df(spark, [at(0)]))
    assert not shifts
