"""Detect close encounters and callsign conflicts between pairs of aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.callsigns import is_known_callsign
from airtrace.functions.clock import MINUTE_S, utc_date
from airtrace.functions.geo import distance_between
from airtrace.operators.joins import find_hot_keys, join_salted
from airtrace.operators.spatial import Axis, ground_axes, find_candidate_pairs
from airtrace.schemas import PATH_KEY, READING_KEY
from airtrace.scratch import materialize

# Grid cell size as a multiple of the search radius, so each point probes two or three cells.
_CELL_SIZE_FACTOR = 10

# Clamp extreme altitudes to a single grid layer to keep their cell indices in range.
_TOP_LAYER_M = 1e9

_OVERLAP_CELL_S = 600


def near_misses(
    points: DataFrame,
    max_gap_s: int = 15,
    radius_m: float = 5_000.0,
    vertical_limit_m: float = 300.0,
) -> DataFrame:
    """Summarize point pairs that are close in time, altitude and position per aircraft pair and day.

    Points are joined on a grid of time, position and altitude cells a few times larger than the
    thresholds, so the cost scales with the number of actual encounters.
    """
    positions = materialize(points.select(*READING_KEY, "lat", "lon", "altitude_m"))
    clamped_altitude = least("altitude_m", lit(_TOP_LAYER_M))
    axes = [
        Axis(
            col("observed_at"),
            0,
            max_gap_s,
            max(max_gap_s * _CELL_SIZE_FACTOR / 2, MINUTE_S),
        ),
        *ground_axes(radius_m, radius_m * _CELL_SIZE_FACTOR),
        Axis(
            clamped_altitude,
            vertical_limit_m,
            vertical_limit_m,
            vertical_limit_m * _CELL_SIZE_FACTOR,
        ),
    ]
    a, b = col("a"), col("b")
    in_id_order = a["aircraft_id"] < b["aircraft_id"]
    time_diff_s = b["observed_at"] - a["observed_at"]
    encounter_at = when(in_id_order, a["observed_at"]).otherwise(b["observed_at"])
    return (
        find_candidate_pairs(positions, positions, axes)
        .filter(a["aircraft_id"] != b["aircraft_id"])
        # Count each pair once: a is the earlier point, with ties broken by the smaller aircraft ID.
        .filter(time_diff_s.between(1, max_gap_s) | ((time_diff_s == 0) & in_id_order))
        .filter(F.abs(a["altitude_m"] - b["altitude_m"]) < vertical_limit_m)
        .withColumn("distance_m", distance_between(a, b))
        .filter(col("distance_m") <= radius_m)
        .groupBy(
            least(a["aircraft_id"], b["aircraft_id"]).alias("aircraft_a"),
            greatest(a["aircraft_id"], b["aircraft_id"]).alias("aircraft_b"),
            utc_date(encounter_at).alias("utc_date"),
        )
        .agg(
            count("*").alias("point_pairs"),
            F.min("distance_m").alias("min_distance_m"),
            F.min(encounter_at).alias("first_at"),
            F.max(encounter_at).alias("last_at"),
        )
    )


def shared_callsign_overlaps(legs: DataFrame) -> DataFrame:
    """Find pairs of overlapping legs flown by different aircraft with the same callsign.

    When two legs overlap, one starts while the other is active. The range join therefore only
    matches each leg against the legs that start in the time buckets it covers.
    """
    intervals = materialize(
        legs.filter(is_known_callsign(col("callsign"))).select(
            *PATH_KEY, "started_at", "ended_at"
        )
    )
    interval = struct("started_at", "aircraft_id", "ended_at")
    start_bucket, end_bucket = (
        floor(col(name) / _OVERLAP_CELL_S) for name in ("started_at", "ended_at")
    )
    leg_starts = intervals.select(
        "callsign", start_bucket.alias("cell"), interval.alias("later")
    )
    active_legs = intervals.select(
        "callsign",
        explode(sequence(start_bucket, end_bucket)).alias("cell"),
        interval.alias("earlier"),
    )
    join_keys = ["cell", "callsign"]
    earlier, later = col("earlier"), col("later")
    aircraft_ids = earlier["aircraft_id"], later["aircraft_id"]
    return (
        join_salted(
            leg_starts, active_legs, join_keys, find_hot_keys(leg_starts, join_keys)
        )
        .filter((earlier < later) & (later["started_at"] <= earlier["ended_at"]))
        .select(
            "callsign",
            least(*aircraft_ids).alias("aircraft_a"),
            greatest(*aircraft_ids).alias("aircraft_b"),
            later["started_at"].alias("overlap_start"),
            least(earlier["ended_at"], later["ended_at"]).alias("overlap_end"),
        )
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List aircraft pairs observed within 5 km horizontally, 300 m vertically and 15 s."""
    return near_misses(Dataset(spark, data_dir).points("lat", "lon", "altitude_m"))


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals during which two aircraft used the same callsign."""
    return shared_callsign_overlaps(Dataset(spark, data_dir).legs())
