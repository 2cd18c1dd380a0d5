"""Detection and partial repair of sensor and transponder faults that cleaning does not catch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    last,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.callsigns import is_known_callsign
from airtrace.functions.clock import is_plausible_time
from airtrace.functions.geo import distance_between
from airtrace.functions.means import median_of_sorted
from airtrace.functions.readings import MAX_ALTITUDE_M, MAX_SPEED_MS
from airtrace.operators.legs import LEG_GAP_S
from airtrace.operators.sequences import (
    collapse_runs,
    day_window,
    is_own_day,
    cumulative_window,
    with_day_overlap,
    with_neighbours,
    with_predecessor,
)
from airtrace.schemas import MEASURES, PATH_KEY, READING_KEY
from airtrace.scratch import new_scratch_path
from airtrace.sources.layers import write_with_quarantine, replace_layer

_TRANSPONDER_ADDRESS = r"\A[0-9a-f]{6}\z"


def with_violations(
    silver: DataFrame,
    max_altitude_m: float = MAX_ALTITUDE_M,
    max_speed_ms: float = MAX_SPEED_MS,
) -> DataFrame:
    """Add ``violations``: a comma-separated list of columns that fail validation, or '' if none."""
    rules = {
        "aircraft_id": col("aircraft_id").rlike(_TRANSPONDER_ADDRESS),
        "observed_at": is_plausible_time(col("observed_at")),
        "lat": F.abs("lat") <= 90,
        "lon": F.abs("lon") <= 180,
        "altitude_m": col("altitude_m") <= max_altitude_m,
        "speed_ms": col("speed_ms") <= max_speed_ms,
    }
    violations = [when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    return silver.withColumn("violations", concat_ws(",", *violations))


def validate_ranges(
    silver: DataFrame,
    root: str,
    max_altitude_m: float = MAX_ALTITUDE_M,
    max_speed_ms: float = MAX_SPEED_MS,
) -> tuple[DataFrame, DataFrame]:
    """Write the validated and the quarantined readings under ``root`` and return both."""
    checked = with_violations(silver, max_altitude_m, max_speed_ms)
    validated, quarantined = write_with_quarantine(
        checked, col("violations") == "", root
    )
    return validated.drop("violations"), quarantined


def find_impossible_moves(
    points: DataFrame, max_speed_ms: float = MAX_SPEED_MS
) -> DataFrame:
    """Return points whose implied speed from the aircraft's previous point exceeds the maximum."""
    distance = distance_between(col("previous"), struct("lat", "lon"))
    implied_speed = distance / (col("observed_at") - col("previous.observed_at"))
    return with_predecessor(
        points,
        ["aircraft_id"],
        "observed_at",
        ["lat", "lon"],
        keep=implied_speed > max_speed_ms,
    ).select(
        *READING_KEY,
        col("previous.observed_at").alias("previous_at"),
        distance.alias("distance_m"),
        implied_speed.alias("implied_speed_ms"),
    )


def repair_altitudes(
    points: DataFrame,
    radius_s: int = 90,
    tolerance_m: float = 1_000.0,
    min_points: int = 3,
) -> DataFrame:
    """Return all points, with altitude spikes replaced by the rolling median.

    The window covers the path's points within ``radius_s`` on either side, at most one per second.
    Its row count is added as ``neighbourhood_points``. ``spike_altitude_m`` holds the original
    value of a spike and is null for all other points.
    """
    values = collect_list("altitude_m").over(
        day_window(PATH_KEY).rangeBetween(-radius_s, radius_s)
    )
    altitude = col("altitude_m")
    median = col("median_m")
    size = col("neighbourhood_points")
    is_spike = (size >= min_points) & (F.abs(altitude - median) > tolerance_m)
    return (
        with_day_overlap(points, radius_s, radius_s)
        .withColumn("around", sort_array(values))
        .filter(is_own_day())
        .withColumn("neighbourhood_points", array_size("around").cast("bigint"))
        .withColumn("median_m", median_of_sorted(col("around")))
        .withColumn("spike_altitude_m", when(is_spike, altitude))
        .withColumn("altitude_m", when(is_spike, median).otherwise(altitude))
        .drop("day", "around", "median_m")
    )


def find_frozen_position_runs(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Return runs of consecutive points within a leg that have exactly the same position."""
    same_position = {
        side: col(f"{side}.lat").eqNullSafe(col("lat"))
        & col(f"{side}.lon").eqNullSafe(col("lon"))
        for side in ("previous", "next")
    }
    repeated = with_neighbours(points, PATH_KEY, LEG_GAP_S, ["lat", "lon"]).filter(
        same_position["previous"] | same_position["next"]
    )
    runs = collapse_runs(
        repeated, PATH_KEY, ~same_position["previous"], {}, labels=["lat", "lon"]
    )
    return runs.filter(col("row_count") >= min_points).select(
        *PATH_KEY,
        col("first_at").alias("started_at"),
        col("last_at").alias("ended_at"),
        "lat",
        "lon",
        col("row_count").alias("observations"),
    )


def with_callsign_source(points: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Add ``source``: the time and callsign of the aircraft's nearest point with a known callsign.

    Ties resolve to the earlier point. ``source`` is null if the point already has a callsign or
    there is no match within ``max_gap_s``.
    """
    ts = col("observed_at")
    has_callsign = is_known_callsign(col("callsign"))
    last_known = last(
        when(has_callsign, struct("observed_at", "callsign")), ignorenulls=True
    )
    # Spark rescans an unbounded-following frame for every row; reversing the sort order is linear.
    desc_window = Window.partitionBy("aircraft_id", "day").orderBy(ts.desc())
    gap_before = ts - col("earlier.observed_at")
    gap_after = col("later.observed_at") - ts
    source = when(gap_before <= least(gap_after, lit(max_gap_s)), col("earlier")).when(
        gap_after <= max_gap_s, col("later")
    )
    return (
        with_day_overlap(points, max_gap_s, max_gap_s)
        .withColumn(
            "earlier", last_known.over(cumulative_window(day_window(["aircraft_id"])))
        )
        .withColumn("later", last_known.over(cumulative_window(desc_window)))
        .filter(is_own_day())
        .select(*points.columns, when(~has_callsign, source).alias("source"))
    )


def recover_callsigns(points: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Return points missing a callsign, with the imputed callsign and its source timestamp."""
    with_source = with_callsign_source(points, max_gap_s)
    return with_source.filter(~is_known_callsign(col("callsign"))).select(
        *READING_KEY,
        "callsign",
        col("source.callsign").alias("filled_callsign"),
        col("source.observed_at").alias("source_at"),
    )


def silver_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine Silver readings that fail validation and return them with their violations."""
    _, quarantined = validate_ranges(
        Dataset(spark, data_dir).silver(), new_scratch_path(spark, "ranges")
    )
    return quarantined


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List impossibly fast moves, which indicate bad position fixes or shared aircraft IDs."""
    return find_impossible_moves(Dataset(spark, data_dir).points("lat", "lon"))


def altitude_spike_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a layer of points with altimeter spikes repaired, and return the corrected rows."""
    points = Dataset(spark, data_dir).points()
    corrected = replace_layer(
        repair_altitudes(points), new_scratch_path(spark, "corrected")
    )
    return corrected.filter(col("spike_altitude_m").isNotNull()).select(
        *PATH_KEY,
        "observed_at",
        col("spike_altitude_m").alias("altitude_m"),
        col("altitude_m").alias("repaired_altitude_m"),
        "neighbourhood_points",
    )


def frozen_position_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs where a moving aircraft reported the same position three or more times in a row."""
    return find_frozen_position_runs(
        Dataset(spark, data_dir).points("callsign", *MEASURES)
    )


def callsign_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing callsigns for points that would otherwise form a separate track."""
    return recover_callsigns(Dataset(spark, data_dir).points("callsign"))
