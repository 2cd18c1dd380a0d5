"""Traffic per airfield, derived from the takeoffs and landings observed nearby."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from airtrace.dataset import Dataset
from airtrace.flights.activity import runway_movements
from airtrace.flights.networks import find_ground_clusters
from airtrace.functions.clock import HOUR_S, floor_to, utc_date
from airtrace.functions.geo import distance_between
from airtrace.functions.readings import has_valid_coordinates
from airtrace.operators.joins import bloom_semi_join
from airtrace.operators.ranking import first_per_group
from airtrace.operators.spatial import ground_axes, find_candidate_pairs
from airtrace.schemas import READING_KEY
from airtrace.scratch import materialize, temporary_tables

_AIRFIELD_KEY = ("cell_y", "cell_x")


def daily_movements(bronze: DataFrame, radius_m: float = 10_000.0) -> DataFrame:
    """Count takeoffs, landings, distinct aircraft and peak-hour movements per airfield and day.

    Each movement is assigned to the nearest airfield within ``radius_m`` of its on-ground reading.
    Movements with no position or no matching airfield are grouped under a null airfield key.
    """
    is_takeoff = col("movement") == "takeoff"
    on_ground_at = when(is_takeoff, col("previous_at")).otherwise(col("event_at"))
    hour = floor_to(col("event_at"), HOUR_S).alias("hour")
    with temporary_tables(bronze.sparkSession) as materializer:
        movements = materializer(
            runway_movements(bronze).withColumn("observed_at", on_ground_at)
        )
        centroids = find_ground_clusters(bronze, materializer).select(
            *_AIRFIELD_KEY, "centre_lat", "centre_lon"
        )
        prefiltered = bloom_semi_join(
            bronze.filter(has_valid_coordinates()), movements.select(*READING_KEY)
        )
        airfield_matches = _nearest_airfields(
            prefiltered,
            materializer(centroids.toDF(*_AIRFIELD_KEY, "lat", "lon")),
            radius_m,
        )
        return materialize(
            movements.join(airfield_matches, list(READING_KEY), "left")
            .groupBy(*_AIRFIELD_KEY, hour, "aircraft_id")
            .agg(count_if(is_takeoff).alias("takeoffs"), count("*").alias("movements"))
            .withColumn(
                "in_hour",
                F.sum("movements").over(Window.partitionBy(*_AIRFIELD_KEY, "hour")),
            )
            .groupBy(*_AIRFIELD_KEY, utc_date(col("hour")).alias("utc_date"))
            .agg(
                F.sum("takeoffs").alias("takeoffs"),
                F.sum(col("movements") - col("takeoffs")).alias("landings"),
                count_distinct("aircraft_id").alias("aircraft"),
                F.max("in_hour").alias("peak_hour_movements"),
            )
        )


def _nearest_airfields(
    readings: DataFrame, airfields: DataFrame, radius_m: float
) -> DataFrame:
    """Return the nearest airfield within ``radius_m``, if any, per aircraft and timestamp.

    Readings with the same key are deduplicated by keeping the southernmost position.
    """
    coordinates = readings.select(*READING_KEY, "lat", "lon")
    positions = first_per_group(coordinates, READING_KEY, [col("lat"), col("lon")])
    distance = distance_between(col("a"), col("b")).alias("distance_m")
    candidates = (
        find_candidate_pairs(positions, airfields, ground_axes(radius_m, 4 * radius_m))
        .select("a.aircraft_id", "a.observed_at", "b.cell_y", "b.cell_x", distance)
        .filter(col("distance_m") <= radius_m)
    )
    return first_per_group(
        candidates, READING_KEY, [*map(col, ("distance_m", *_AIRFIELD_KEY))]
    )


def airfield_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily takeoffs, landings and peak-hour movements for each discovered airfield."""
    return daily_movements(Dataset(spark, data_dir).bronze())
