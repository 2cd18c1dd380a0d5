"""Flight segmentation: legs, vertical phases, holding patterns and visits to monitored regions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, least, lit, row_number, struct, when

from airtrace.dataset import Dataset
from airtrace.functions.geo import distance_between
from airtrace.operators.columns import with_columns_evaluated_once
from airtrace.operators.legs import LEG_GAP_S
from airtrace.operators.sequences import (
    at_end,
    at_start,
    collapse_runs,
    day_window,
    is_own_day,
    cumulative_window,
    with_day_overlap,
    with_earliest_within,
    with_neighbours,
)
from airtrace.operators.spatial import box_contains, join_regions
from airtrace.schemas import MEASURES, PATH_KEY

# Cap speeds to limit precision loss in running totals. A single reading at the cap already
# implies more than any distance on Earth.
_SPEED_CEILING_MS = 1e9


def vertical_phases(points: DataFrame, max_level_rate_ms: float = 2.5) -> DataFrame:
    """Group each leg's consecutive steps into climb, descent and level phases."""
    time = col("observed_at")
    altitude = col("altitude_m")

    def classify_phase(side: str) -> Column:
        rate = (col(f"{side}.altitude_m") - altitude) / (
            col(f"{side}.observed_at") - time
        )
        return (
            when(rate > max_level_rate_ms, "climb")
            .when(rate < -max_level_rate_ms, "descent")
            .when(rate.isNotNull(), "level")
        )

    # Each row represents the step from its point to the next one.
    steps = (
        with_neighbours(points, PATH_KEY, LEG_GAP_S, ["altitude_m"])
        .filter(col("next").isNotNull())
        .withColumns(
            {
                "phase": classify_phase("next"),
                "ended_at": col("next.observed_at"),
                "start_altitude_m": altitude,
                "end_altitude_m": col("next.altitude_m"),
            }
        )
    )
    runs = collapse_runs(
        steps,
        PATH_KEY,
        opens_run=~col("phase").eqNullSafe(classify_phase("previous")),
        measures={
            "ended_at": F.max,
            "start_altitude_m": at_start,
            "end_altitude_m": at_end,
        },
        labels=["phase"],
    )
    return runs.select(
        *PATH_KEY,
        col("first_at").alias("started_at"),
        "ended_at",
        "phase",
        "start_altitude_m",
        "end_altitude_m",
        col("row_count").alias("step_count"),
    )


def circling_legs(
    points: DataFrame,
    look_back_s: int = 600,
    min_span_s: int = 480,
    max_straightness: float = 0.25,
) -> DataFrame:
    """Return legs with points whose recent displacement is much less than the distance flown.

    A point is circling if its earliest predecessor within ``look_back_s`` is at least
    ``min_span_s`` older and lies closer than ``max_straightness`` times the distance flown since,
    as estimated from the mean speed.
    """
    if look_back_s > LEG_GAP_S:
        raise ValueError(
            f"look_back_s must not exceed the {LEG_GAP_S} s that separate legs"
        )
    time = col("observed_at")
    path_window = day_window(PATH_KEY)
    capped_speed = least("speed_ms", lit(_SPEED_CEILING_MS))
    window_columns = {
        "since_previous_s": time - lag(time).over(path_window),
        "number": row_number().over(path_window),
        "speed_total": F.sum(capped_speed).over(cumulative_window(path_window)),
        "speed_ms": capped_speed,
    }
    earliest = col("earliest")
    span_s = time - earliest["observed_at"]
    mean_speed = (
        col("speed_total") - earliest["speed_total"] + earliest["speed_ms"]
    ) / (col("number") - earliest["number"] + 1)
    displacement_m = distance_between(earliest, struct("lat", "lon"))
    is_circling = (span_s >= min_span_s) & (
        displacement_m < max_straightness * span_s * mean_speed
    )
    with_history = with_earliest_within(
        with_day_overlap(points, look_back_s=LEG_GAP_S).withColumns(window_columns),
        PATH_KEY,
        look_back_s,
        carry=["lat", "lon", "speed_ms", "speed_total", "number"],
    ).filter(is_own_day())
    circling_at = when(col("circling_points") == 1, time)
    flagged = with_columns_evaluated_once(
        with_history, circling_points=is_circling.cast("int")
    ).withColumns({"first_circling_at": circling_at, "last_circling_at": circling_at})
    is_leg_start = col("since_previous_s").isNull() | (
        col("since_previous_s") > LEG_GAP_S
    )
    measures = {
        "circling_points": F.sum,
        "first_circling_at": F.min,
        "last_circling_at": F.max,
    }
    has_circled = col("circling_points") > 0
    legs = collapse_runs(
        flagged.filter(is_leg_start | has_circled), PATH_KEY, is_leg_start, measures
    )
    return legs.filter(has_circled).select(
        *PATH_KEY, col("first_at").alias("started_at"), *measures
    )


def box_visits(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Group each leg's consecutive points inside a bounding box into visits.

    ``exited_at`` is the timestamp of the first point after the visit.
    """
    region_points = join_regions(
        with_neighbours(points, PATH_KEY, LEG_GAP_S, ["lat", "lon"]), regions
    )
    visits = collapse_runs(
        region_points.withColumn("exited_at", col("next.observed_at")),
        [*PATH_KEY, "region_id"],
        opens_run=col("previous").isNull() | ~box_contains(col("previous")),
        measures={"exited_at": at_end},
    )
    return visits.select(
        "region_id",
        *PATH_KEY,
        col("first_at").alias("entered_at"),
        col("last_at").alias("last_inside_at"),
        "exited_at",
        col("row_count").alias("observations"),
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight, unlike Gold, which aggregates all flights under a callsign."""
    return Dataset(spark, data_dir).legs()


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's vertical profile as a sequence of climb, level and descent phases."""
    return vertical_phases(Dataset(spark, data_dir).points("callsign", "altitude_m"))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs that stayed in one area for about ten minutes, e.g. while waiting to land."""
    return circling_legs(Dataset(spark, data_dir).points("callsign", *MEASURES))


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time a leg passes through a monitored region."""
    dataset = Dataset(spark, data_dir)
    return box_visits(dataset.points("callsign", "lat", "lon"), dataset.regions())
