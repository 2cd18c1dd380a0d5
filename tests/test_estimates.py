"""Tests that sketches and samples stay within their error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from airtrace.dataset import Dataset
from airtrace.reports.dashboard import dashboard_scatter_sample, sample_per_country
from airtrace.reports.estimates import (
    approx_distinct_aircraft,
    approx_measure_quantiles,
    daily_fleet_sketches,
    estimate_fleet,
)
from tests.building import DAY, Reading
from tests.comparing import select


def group_by_country(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(Reading(*row[:8]))
    return groups


def test_fleet_estimates_are_within_tolerance_and_point_counts_are_exact(
    spark, data_dir
):
    exact = select(
        data_dir,
        """SELECT country, utc_date, count(*), count(DISTINCT aircraft_id) FROM $points
           GROUP BY country, ROLLUP (utc_date)""",
    )
    actual = {
        row[:2]: row[2:] for row in approx_distinct_aircraft(spark, data_dir).collect()
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05)) for row in exact
    }


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    points_df = spark.range(300_000).select(
        lit("Chile").alias("country"),
        F.hex(col("id") % 100_000).alias("aircraft_id"),
        (col("id") % 7 * DAY).alias("observed_at"),
    )
    sketches_df = daily_fleet_sketches(points_df)
    assert sketches_df.agg(F.max(length("aircraft_sketch"))).first()[0] < 17_000
    assert estimate_fleet(sketches_df).first() == (
        "Chile",
        300_000,
        pytest.approx(100_000, rel=0.03),
    )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    silver_by_country = group_by_country(select(data_dir, "FROM $silver"))
    estimates = approx_measure_quantiles(spark, data_dir).collect()
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == 8 * len(silver_by_country)
    )
    for country, measure, percent, count, estimate in estimates:
        values = sorted(getattr(row, measure) for row in silver_by_country[country])
        ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
        assert count == len(values)
        assert (
            min(abs(rank - count * percent / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def test_stratified_sample_is_representative_of_each_country(spark, data_dir):
    silver_by_country = group_by_country(select(data_dir, "FROM $silver"))
    sample_rows = dashboard_scatter_sample(spark, data_dir).collect()
    weights = Counter()
    samples = group_by_country(sample_rows)
    for row in sample_rows:
        weights[row.country] += row.sample_weight
    for country, rows in silver_by_country.items():
        assert (
            len(set(samples[country]) & set(rows))
            == len(samples[country])
            == min(len(rows), 200)
        )
        assert weights[country] == pytest.approx(len(rows))
        for column in ("altitude_m", "speed_ms", "observed_at"):
            population = sorted(getattr(row, column) or 0 for row in rows)
            sample = sorted(getattr(row, column) or 0 for row in samples[country])
            for value in sample:
                cdfs = [
                    bisect.bisect(values, value) / len(values)
                    for values in (population, sample)
                ]
                assert abs(cdfs[0] - cdfs[1]) <= 0.2


def test_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    silver_df = Dataset(spark, awkward_dir).silver()
    baseline = set(sample_per_country(silver_df, size=10, seed=1).collect())
    assert baseline == set(
        sample_per_country(silver_df.repartition(5), size=10, seed=1).collect()
    )
    assert baseline != set(sample_per_country(silver_df, size=10, seed=2).collect())
