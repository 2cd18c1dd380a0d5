"""Tests that compare the iterative jobs with single-machine reference implementations."""

import math
from collections import Counter
from functools import partial
from itertools import groupby

import pytest

from airtrace.flights.networks import (
    aircraft_callsign_groups,
    airfield_discovery,
    route_hub_rank,
)
from airtrace.flights.paths import track_simplification
from airtrace.models.separation import shared_id_track_separation
from airtrace.operators import components
from tests.comparing import assert_same_rows, brute_force_components, select


def test_hub_scores_match_pagerank_after_twenty_iterations(spark, data_dir):
    legs = select(
        data_dir, "SELECT start_lat, start_lon, end_lat, end_lon FROM $flight_legs"
    )
    cells = [tuple(map(math.floor, leg)) for leg in legs]
    edges = [(cell[:2], cell[2:]) for cell in cells if cell[:2] != cell[2:]]
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(origin for origin, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        new_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for origin, destination in edges:
            new_scores[destination] += 0.85 * scores[origin] / out_degree[origin]
        scores = new_scores
    expected = [(*node, score) for node, score in scores.items()]
    assert_same_rows(route_hub_rank(spark, data_dir).collect(), expected)


def test_callsign_groups_match_connected_components(spark, data_dir):
    edges = select(
        data_dir,
        """
        WITH uses AS (SELECT DISTINCT aircraft_id, callsign FROM $silver WHERE aircraft_id NOT NULL)
        SELECT DISTINCT a.aircraft_id, b.aircraft_id FROM uses a JOIN uses b
        ON a.aircraft_id = b.aircraft_id
           OR (a.callsign = b.callsign AND a.callsign NOT IN ('', 'Desconocido'))
        """,
    )
    expected = [
        (node, min(group), len(group))
        for group in brute_force_components(edges)
        for node in group
    ]
    assert_same_rows(aircraft_callsign_groups(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("query", "edges_per_task"),
    [
        (airfield_discovery, 2),
        (aircraft_callsign_groups, 8),
        (shared_id_track_separation, 32),
    ],
)
def test_components_are_independent_of_pass_count(
    spark, awkward_dir, sample_dir, monkeypatch, query, edges_per_task
):
    data_dir = sample_dir if query is shared_id_track_separation else awkward_dir
    original_merge = components._merge_neighbours
    tasks_per_pass = []

    def merge_spy(edges, tasks, seed):
        tasks_per_pass.append(tasks)
        return original_merge(edges, tasks, seed)

    monkeypatch.setattr(components, "_merge_neighbours", merge_spy)
    expected = query(spark, data_dir).collect()
    assert tasks_per_pass[0] > 1
    tasks_per_pass.clear()
    components_with_small_tasks = partial(
        components.connected_components, edges_per_task=edges_per_task
    )
    monkeypatch.setattr(
        f"{query.__module__}.connected_components", components_with_small_tasks
    )
    assert_same_rows(query(spark, data_dir).collect(), expected)
    assert tasks_per_pass[1] > 1


def simplify_interior_points(path):
    (*_, start, x0, y0), (*_, end, x1, y1) = path[0], path[-1]

    def interpolation_error(index):
        *_, time, x, y = path[index]
        fraction = (time - start) / (end - start)
        return math.sqrt(
            (x - (x0 + (x1 - x0) * fraction)) ** 2
            + (y - (y0 + (y1 - y0) * fraction)) ** 2
        )

    split_index = max(range(1, len(path) - 1), key=interpolation_error, default=None)
    if split_index is None or interpolation_error(split_index) <= 0.01:
        return []
    return [
        *simplify_interior_points(path[: split_index + 1]),
        path[split_index],
        *simplify_interior_points(path[split_index:]),
    ]


def test_simplified_paths_match_douglas_peucker_across_arrow_batches(spark, data_dir):
    points = select(
        data_dir,
        "SELECT aircraft_id, callsign, observed_at, lon, lat FROM $points ORDER BY ALL",
    )
    expected = set()
    for _, rows in groupby(points, lambda row: (row[0], row[1], row[2] // 86_400)):
        path = list(rows)
        expected |= {path[0], path[-1], *simplify_interior_points(path)}
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert_same_rows(track_simplification(session, data_dir).collect(), expected)
