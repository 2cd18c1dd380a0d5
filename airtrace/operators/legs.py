"""Sessionize the points of each aircraft and callsign into legs, split at long time gaps.

Leg segments are built per UTC day and then merged across midnight. A path has at most
48 segments a day, so even the busiest address contributes few rows to the second step.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, min_by, when

from airtrace.functions.clock import observed_date
from airtrace.functions.geo import great_circle_m
from airtrace.operators.sequences import cumulative_window
from airtrace.schemas import PATH_KEY

LEG_GAP_S = 1_800


def to_legs(points: DataFrame) -> DataFrame:
    """Return one row per leg with its endpoints, sightings, max altitude, mean speed and length."""
    return merge_leg_segments(to_daily_leg_segments(points))


def to_daily_leg_segments(points: DataFrame) -> DataFrame:
    """Return one row per leg and ``utc_date``, computed from that day's points only."""
    point_segments = points.select(
        *PATH_KEY,
        observed_date(),
        *(col("observed_at").alias(name) for name in ("started_at", "ended_at")),
        *(col("lat").alias(name) for name in ("start_lat", "end_lat")),
        *(col("lon").alias(name) for name in ("start_lon", "end_lon")),
        lit(1).alias("sightings"),
        col("altitude_m").alias("max_altitude_m"),
        col("speed_ms").alias("speed_sum"),
        lit(0.0).alias("distance_m"),
    )
    return _merge_adjacent_segments(point_segments, [*PATH_KEY, "utc_date"])


def merge_leg_segments(segments: DataFrame) -> DataFrame:
    """Merge daily segments into complete legs. Requires all segments of each path."""
    legs = _merge_adjacent_segments(segments, list(PATH_KEY))
    mean_speed = col("speed_sum") / col("sightings")
    return legs.withColumn("speed_sum", mean_speed).withColumnRenamed(
        "speed_sum", "avg_speed_ms"
    )


def _merge_adjacent_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's consecutive segments that are at most ``LEG_GAP_S`` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous = {
        name: lag(name).over(window) for name in ("ended_at", "end_lat", "end_lon")
    }
    gap_distance_m = when(
        col("started_at") - previous["ended_at"] <= LEG_GAP_S,
        great_circle_m(
            previous["end_lat"], previous["end_lon"], col("start_lat"), col("start_lon")
        ),
    )
    leg_start = when(col("bridge_m").isNull(), col("started_at"))
    return (
        segments.withColumn("bridge_m", gap_distance_m)
        .withColumn("started_at", F.max(leg_start).over(cumulative_window(window)))
        .groupBy(*keys, "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(
                min_by(name, "ended_at").alias(name)
                for name in ("start_lat", "start_lon")
            ),
            *(max_by(name, "ended_at").alias(name) for name in ("end_lat", "end_lon")),
            F.sum("sightings").alias("sightings"),
            F.max("max_altitude_m").alias("max_altitude_m"),
            F.sum("speed_sum").alias("speed_sum"),
            F.sum(col("distance_m") + coalesce("bridge_m", lit(0.0))).alias(
                "distance_m"
            ),
        )
    )
