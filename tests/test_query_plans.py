"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from airtrace import catalog
from airtrace.dataset import Dataset
from airtrace.functions.clock import observed_date
from airtrace.plans.compaction import describe_days
from tests.building import at, write

QUERIES = catalog.queries()
PATH_QUERIES = [
    "aircraft_daily_utilization",
    "callsign_backfill",
    "flight_legs",
    "flight_phases",
    "frozen_position_runs",
    "holding_patterns",
    "position_jumps",
    "region_visits",
    "track_resampling",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    silver_df = Dataset(spark, sample_dir).silver()
    post_shuffle, pre_shuffle = plan_of(silver_df).split("Exchange")
    assert "Final" in post_shuffle and re.search(
        r"WindowGroupLimit.*Partial", pre_shuffle
    )
    assert "GreaterThan(speed_ms,0.0)" in plan_of(silver_df, "formatted")


def test_points_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(Dataset(spark, sample_dir).points("speed_ms"), "formatted")
    assert "callsign" not in plan and "country" not in plan


def test_gold_uses_hash_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(Dataset(spark, sample_dir).gold())
    assert "partial_max_by" in plan and "SortAggregate" not in plan


def make_layer_with_date(spark, directory, rows):
    return spark.read.parquet(write(directory / "rows.parquet", rows)).select(
        "*", observed_date()
    )


def test_daily_summary_shuffles_before_deduplicating(spark, tmp_path, plan_of):
    plan = plan_of(
        describe_days(
            make_layer_with_date(spark, tmp_path, [at(n) for n in range(100)])
        )
    )
    *_, child_plan = re.split(r"HashAggregate.*callsign", plan)
    assert "Exchange" in child_plan.split("FileScan")[0]


@pytest.mark.parametrize(("copies", "tasks"), [(0, 300), (10_000, 400)])
def test_daily_summary_scales_partitions_with_row_count_and_preaggregates_heavy_duplicates(
    spark, tmp_path, plan_of, copies, tasks
):
    layer_df = make_layer_with_date(
        spark, tmp_path, [at(n) for n in range(30_000)] + [at(0)] * copies
    )
    plan = plan_of(describe_days(layer_df, rows_per_task=100))
    assert re.search(rf"Exchange .*share.*, {tasks}\), REPARTITION_BY_NUM", plan)
    assert bool(re.search(r"Exchange .*callsign.*\n.*HashAggregate", plan)) == bool(
        copies
    )


@pytest.mark.parametrize("name", PATH_QUERIES)
def test_points_are_partitioned_by_time_and_aircraft(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    *_, path_keys, dedup_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert "observed_at" in dedup_keys and re.search("day|utc_date|_block", path_keys)
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python|Arrow", plan)
