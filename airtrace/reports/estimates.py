"""Approximate metrics from sketches: bounded-size summaries, mergeable across tasks and days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from airtrace.dataset import Dataset
from airtrace.functions.clock import observed_date
from airtrace.scratch import new_scratch_path
from airtrace.sources.layers import replace_layer

# 2 ** 14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8 percent.
_REGISTER_BITS = 14

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def daily_fleet_sketches(points: DataFrame) -> DataFrame:
    """Compute the exact point count and an HLL sketch of aircraft IDs per country and day."""
    # Pre-aggregate per aircraft to reduce the input to the slower sketch aggregation. IDs are
    # hashed because the sketch ignores empty strings.
    per_aircraft = points.groupBy("country", observed_date(), "aircraft_id").count()
    return per_aircraft.groupBy("country", "utc_date").agg(
        F.sum("count").alias("observations"),
        hll_sketch_agg(xxhash64("aircraft_id"), _REGISTER_BITS).alias(
            "aircraft_sketch"
        ),
    )


def estimate_fleet(
    sketches: DataFrame, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Merge daily sketches by ``keys`` and estimate the distinct aircraft in each group."""
    return sketches.groupBy(*keys).agg(
        F.sum("observations").alias("observations"),
        hll_sketch_estimate(hll_union_agg("aircraft_sketch")).alias(
            "aircraft_estimate"
        ),
    )


def measure_percentiles(
    silver: DataFrame, percents: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate altitude and speed percentiles per country. Each estimate is an observed value."""
    measures = ["altitude_m", "speed_ms"]
    quantiles = [percent / 100 for percent in percents]
    per_country = silver.groupBy("country").agg(
        count("*").alias("observations"),
        *(
            percentile_approx(name, quantiles, _RANK_ACCURACY).alias(name)
            for name in measures
        ),
    )
    estimates_by_percent = map_from_arrays(lit(list(percents)), "estimates")
    return (
        per_country.unpivot(
            ["country", "observations"], measures, "measure", "estimates"
        )
        .select("*", explode(estimates_by_percent).alias("percent", "estimate"))
        .select("country", "measure", "percent", "observations", "estimate")
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per country and day, plus all-time totals with a null date."""
    points = Dataset(spark, data_dir).points()
    sketches = replace_layer(
        daily_fleet_sketches(points), new_scratch_path(spark, "sketches")
    )
    estimate = hll_sketch_estimate("aircraft_sketch").alias("aircraft_estimate")
    daily = sketches.select("country", "utc_date", "observations", estimate)
    return daily.unionByName(estimate_fleet(sketches), allowMissingColumns=True)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude and speed percentiles per country without sorting Silver."""
    return measure_percentiles(Dataset(spark, data_dir).silver())
