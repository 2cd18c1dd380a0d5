"""Dashboard datasets: summary metrics, map layers and speed charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    grouping,
    least,
    lit,
    stddev_samp,
    xxhash64,
)

from airtrace.dataset import Dataset
from airtrace.functions.readings import MAX_ALTITUDE_M, is_flight_point
from airtrace.operators.cleaning import get_latest_points
from airtrace.operators.joins import join_null_safe
from airtrace.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from airtrace.operators.ranking import top_per_group
from airtrace.schemas import MEASURES, READING_KEY

BAND_M = 1_000


def headline_figures(gold: DataFrame) -> DataFrame:
    """Aggregate totals per country, plus a grand total row flagged by ``is_total``."""
    totals = gold.rollup("country").agg(
        (grouping("country") == 1).alias("is_total"),
        count("*").alias("tracks"),
        count_distinct("aircraft_id").alias("aircraft"),
        F.sum("sightings").alias("sightings"),
        F.max("max_altitude_m").alias("max_altitude_m"),
        avg("avg_speed_ms").alias("mean_track_speed_ms"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return totals.select("is_total", *totals.drop("is_total").columns)


def current_positions(bronze: DataFrame, live_within_s: int = 300) -> DataFrame:
    """Return each aircraft's latest point, with its age relative to the latest point overall."""
    max_observed_at = (
        bronze.filter(is_flight_point()).agg(F.max("observed_at")).scalar()
    )
    return (
        get_latest_points(bronze)
        .withColumn("age_s", max_observed_at - col("observed_at"))
        .withColumn("is_live", col("age_s") <= live_within_s)
    )


def density_grid(
    points: DataFrame, resolutions: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Compute point count, distinct aircraft and mean altitude per non-empty grid cell.

    One grid is built for each of ``resolutions``, given in cells per degree.
    """
    resolution = col("cells_per_degree")
    return (
        points.withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .groupBy(
            resolution,
            floor(col("lat") * resolution).cast("int").alias("cell_y"),
            floor(col("lon") * resolution).cast("int").alias("cell_x"),
        )
        .agg(
            count("*").alias("observations"),
            count_distinct("aircraft_id").alias("aircraft"),
            avg("altitude_m").alias("avg_altitude_m"),
        )
    )


def speed_by_altitude_band(points: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact median of speed per altitude band.

    Altitudes above ``MAX_ALTITUDE_M`` are implausible and are clamped to the top band.
    """
    band = floor(least("altitude_m", lit(MAX_ALTITUDE_M)) / BAND_M) * BAND_M
    banded = points.withColumn("band_m", band.cast("int"))
    band_stats = banded.groupBy("band_m").agg(
        count("*").alias("observations"),
        count_distinct("aircraft_id").alias("aircraft"),
        avg("speed_ms").alias("avg_speed_ms"),
        stddev_samp("speed_ms").alias("stddev_speed_ms"),
    )
    median_bounds = values_at_ranks(
        banded.groupBy("band_m", "speed_ms").count(),
        ["band_m"],
        "speed_ms",
        {"lower": percentile_rank(50), "upper": upper_middle_rank},
    )
    median = ((col("lower") + col("upper")) / 2).alias("median_speed_ms")
    return join_null_safe(
        band_stats, median_bounds.select("band_m", median), ["band_m"]
    )


def sample_per_country(silver: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` readings per country, with inverse-probability weights.

    Rows are selected by a seeded hash of their key, so the sample is deterministic regardless of
    row order or task retries.
    """
    sample_order = [xxhash64(lit(seed), *READING_KEY), *map(asc, READING_KEY)]
    sample = top_per_group(silver, ["country"], sample_order, size)
    weight = col("count") / least("count", lit(size))
    return join_null_safe(
        sample, silver.groupBy("country").count(), ["country"]
    ).select(*silver.columns, weight.alias("sample_weight"))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up Gold to one row per country plus a grand total."""
    return headline_figures(Dataset(spark, data_dir).gold())


def live_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's last known position, its age and whether it is live."""
    return current_positions(Dataset(spark, data_dir).bronze())


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points in grid cells of 1, 1/4 and 1/16 degree for a zoomable heat map."""
    return density_grid(Dataset(spark, data_dir).points(*MEASURES))


def altitude_band_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed statistics for each 1 km altitude band."""
    return speed_by_altitude_band(
        Dataset(spark, data_dir).points("altitude_m", "speed_ms")
    )


def dashboard_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample readings for plotting, stratified by country so low-traffic countries stay visible."""
    return sample_per_country(Dataset(spark, data_dir).silver(), size, seed)
