"""Tests for skew-safe operators against brute force, using low limits to trigger skew handling."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    lit,
    nullif,
    sin,
    sort_array,
    when,
)

from airtrace import catalog
from airtrace.dataset import Dataset
from airtrace.flights.encounters import close_encounters
from airtrace.operators.components import connected_components
from airtrace.operators.joins import (
    find_hot_keys,
    join_lookup,
    join_salted,
    bloom_semi_join,
)
from airtrace.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from airtrace.operators.ranking import top_per_group
from airtrace.operators.regression import fit_linear
from airtrace.operators.sequences import with_predecessor
from airtrace.operators.spatial import (
    Axis,
    ground_axes,
    join_regions,
    find_candidate_pairs,
)
from airtrace.quality.topic import reconcile_with_bronze
from tests.building import Reading, at, distance_m, make_df, write_dataset
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    brute_force_components,
    select,
)


def test_values_at_ranks_handles_ties_signs_and_magnitudes(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 9) for _ in range(501)],
        "ties": [float(rng.choice([0, 7, 7, 7, 8])) for _ in range(200)],
        "narrow": [250 + rng.random() / 1e6 for _ in range(100)],
        "single": [3.0],
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k string, v double"
    )
    ranks = {f"p{p}": percentile_rank(p) for p in (1, 50, 99, 100)} | {
        "upper": upper_middle_rank
    }
    actual = values_at_ranks(df.groupBy("k", "v").count(), ["k"], "v", ranks).collect()
    assert len(actual) == len(groups)
    for key, *values in actual:
        ordered = sorted(groups[key])
        expected = [
            ordered[math.ceil(len(ordered) * p / 100) - 1] for p in (1, 50, 99, 100)
        ]
        assert values == [*expected, ordered[len(ordered) // 2]]


@pytest.mark.parametrize("min_gap", [1, 3])
def test_finds_predecessors_across_empty_blocks(spark, min_gap):
    rng = random.Random(2)
    positions = {
        k: sorted(rng.sample(range(-span, span), 60)) for k, span in [(1, 40), (2, 900)]
    }
    df = spark.createDataFrame(
        [(k, p) for k in positions for p in positions[k]], "k int, p long"
    )
    has_min_gap = col("p") - col("previous.p") >= min_gap
    result_df = with_predecessor(df, ["k"], "p", keep=has_min_gap, block_bits=3)
    expected = [
        (k, a, b)
        for k in positions
        for a, b in pairwise(positions[k])
        if b - a >= min_gap
    ]
    assert_same_rows(result_df.select("k", "previous.p", "p").collect(), expected)


def test_salted_top_per_group_is_correct_for_large_limits(spark):
    df = spark.range(5_000).withColumn("hot", col("id") % 10 > 0)
    actual = top_per_group(df, ["hot"], [desc("id")], 1_200).collect()
    hot_ids = [n for n in range(4_999, -1, -1) if n % 10][:1_200]
    assert sorted((row.place, row.id) for row in actual if row.hot) == list(
        enumerate(hot_ids, 1)
    )
    assert len(actual) == 1_200 + 500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, how):
    facts_df = spark.range(300).withColumn(
        "k", when(col("id") > 99, 7).otherwise(col("id"))
    )
    lookup_df = spark.range(5, 50).select(
        col("id").alias("k"), (col("id") * 2).alias("v")
    )
    joined_df = join_lookup(facts_df, lookup_df, ["k"], how, max_broadcast_bytes=10)
    assert_same_rows(joined_df.collect(), facts_df.join(lookup_df, "k", how).collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).select(nullif("id", lit(0)).alias("id"))
    is_match = col("id").isNull() | (col("id") % 4 == 0)
    filtered_df = bloom_semi_join(df, df.filter(is_match))
    true_positives, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert true_positives == 100_000 and false_positives < 300


def test_region_join_without_broadcast(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    joined_df = join_regions(dataset.points(), dataset.regions(), max_broadcast_bytes=0)
    columns = ["region_id", "aircraft_id", "observed_at"]
    expected_sql = f"SELECT {', '.join(columns)} FROM $points JOIN region_boxes ON $box_holds_point"
    assert_same_rows(
        joined_df.select(columns).collect(), select(awkward_dir, expected_sql)
    )


def test_topic_reconciliation_without_broadcast(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    statuses_df = reconcile_with_bronze(
        dataset.records(), dataset.bronze(), max_broadcast_bytes=0
    )
    assert_matches_sql(
        statuses_df, awkward_dir, catalog.sql_for("topic_bronze_reconciliation")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("few_enough", [True, False])
def test_salted_join_on_hot_keys_matches_plain_join(
    spark, monkeypatch, how, few_enough
):
    monkeypatch.setattr("airtrace.operators.joins.can_broadcast", lambda *_: few_enough)
    join_key = when(col("id") < 80, 0).otherwise(col("id") % 9).alias("cell")
    left_df = spark.range(120).select(join_key, col("id").alias("resident"))
    right_df = (
        spark.range(40, 130)
        .select(join_key, col("id").alias("visitor"))
        .filter("cell <> 3")
    )
    hot_keys = find_hot_keys(left_df, ["cell"], rows_per_slice=7)
    joined_df = join_salted(left_df, right_df, ["cell"], hot_keys, how)
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "cell", how).collect())


def test_candidate_pairs_include_each_nearby_pair_exactly_once(spark):
    rng = random.Random(3)
    polar = [(90 - rng.random() / 5, rng.uniform(-180, 180)) for _ in range(80)]
    antimeridian = [
        (rng.uniform(-0.1, 0.1), rng.uniform(359.9, 360.1) % 360 - 180)
        for _ in range(80)
    ]
    rows = [
        at(rng.randrange(60), aircraft_id=str(n), lat=lat, lon=lon)
        for n, (lat, lon) in enumerate(polar + antimeridian)
    ]
    points_df = make_df(spark, rows)
    axes = [Axis(col("observed_at"), 0, 20, 15), *ground_axes(8_000.0, 7_000.0)]
    candidates_df = find_candidate_pairs(points_df, points_df, axes).select(
        "a.aircraft_id", "b.aircraft_id"
    )
    pair_counts = Counter(map(tuple, candidates_df.collect()))
    nearby_pairs = {
        (a.aircraft_id, b.aircraft_id)
        for a in rows
        for b in rows
        if 0 <= b.observed_at - a.observed_at <= 20
        if distance_m(a.lat, a.lon, b.lat, b.lon) <= 8e3
    }
    assert len(nearby_pairs) > 500 and nearby_pairs <= set(pair_counts)
    assert set(pair_counts.values()) == {1}


def test_finds_all_encounters_in_dense_traffic(spark, tmp_path):
    rng = random.Random(5)
    readings = [
        Reading(
            f"{n:06x}",
            lon=-70 + rng.random() / 5,
            lat=-33 + rng.random() / 5,
            altitude_m=rng.uniform(100, 2_900),
            observed_at=4_102_444_000 + rng.randrange(60),
        )
        for n in range(3_000)
    ]
    data_dir = write_dataset(tmp_path, readings)
    encounters_df = close_encounters(spark, data_dir)
    assert (
        assert_matches_sql(encounters_df, data_dir, catalog.sql_for("close_encounters"))
        > 10_000
    )


@pytest.mark.parametrize(
    ("name", "edges_per_task"), [(int, 150), (str, 150), (str, 10_000)]
)
def test_connected_components_handles_chains_hubs_and_isolated_nodes(
    spark, name, edges_per_task
):
    rng = random.Random(4)
    nodes = rng.sample(range(10**6), 2_000)
    chain = nodes[:900]
    spokes = nodes[900:1_400]
    other_nodes = nodes[1_400:]
    pairs = [*pairwise(chain), *((spokes[0], spoke) for spoke in spokes), (-1, -1)]
    pairs += [tuple(rng.sample(other_nodes, 2)) for _ in range(300)]
    edges = [(name(a), name(b)) for a, b in pairs]
    labels_df = connected_components(
        spark.createDataFrame(edges, ["src", "dst"]), edges_per_task
    )
    actual = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(members for _, members in actual) == sorted(
        map(sorted, brute_force_components(edges))
    )


def test_least_squares_recovers_weights_and_tolerates_degenerate_input(spark):
    df = spark.range(50).select((col("id") * 1.0).alias("x"), sin("id").alias("y"))
    x, y = col("x"), col("y")
    prediction = fit_linear(df, 2 * x - 3 * y, [x, y, x + y])
    assert df.agg(F.max(F.abs(prediction - (2 * x - 3 * y)))).first()[0] < 1e-6
    assert df.agg(F.max(F.abs(fit_linear(df.limit(0), y, [x])))).first()[0] == 0
