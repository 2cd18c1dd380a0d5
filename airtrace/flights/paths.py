"""Prepare flight paths for mapping: GeoJSON export, resampling and simplification."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.clock import MINUTE_S, floor_to, observed_date
from airtrace.functions.geo import wrap_longitude
from airtrace.operators.kernels import map_paths, register_module_by_value
from airtrace.operators.sequences import with_neighbours
from airtrace.schemas import MEASURES, PATH_KEY
from airtrace.scratch import new_scratch_path
from airtrace.sources.layers import partitioned_writer

register_module_by_value(__name__)

_FEATURE_SCHEMA = """
    geometry struct<coordinates: array<array<double>>>,
    properties struct<aircraft_id: string, callsign: string, times: array<bigint>>,
    utc_date date
"""


def export_daily_lines(points: DataFrame, path: str) -> None:
    """Overwrite ``path`` with newline-delimited GeoJSON LineStrings, partitioned by UTC date.

    Each line covers one aircraft and callsign on one UTC day, so it has at most 86,400 points.
    """
    vertices = col("vertices")
    feature = struct(
        lit("Feature").alias("type"),
        struct(
            lit("LineString").alias("type"), vertices["position"].alias("coordinates")
        ).alias("geometry"),
        struct(*PATH_KEY, "utc_date", vertices["observed_at"].alias("times")).alias(
            "properties"
        ),
    )
    vertex = struct("observed_at", array("lon", "lat", "altitude_m").alias("position"))
    lines = (
        points.select(*PATH_KEY, observed_date(), vertex.alias("vertex"))
        # Repartition first: map-side aggregation does not reduce shuffle size for collect_list.
        .repartition(*PATH_KEY, "utc_date")
        .groupBy(*PATH_KEY, "utc_date")
        .agg(sort_array(collect_list("vertex")).alias("vertices"))
        .filter(array_size(vertices) >= 2)
        .select(
            to_json(feature, {"ignoreNullFields": "false"}).alias("feature"), "utc_date"
        )
    )
    partitioned_writer(lines, "utc_date").text(path)


def read_daily_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exported lines as one row each, with parallel arrays of timestamps and coordinates."""

    def extract_coordinate(index: int) -> Column:
        return transform("geometry.coordinates", lambda position: position[index])

    return spark.read.json(path, schema=_FEATURE_SCHEMA, mode="FAILFAST").select(
        "properties.aircraft_id",
        "properties.callsign",
        "utc_date",
        array_size("properties.times").cast("bigint").alias("point_count"),
        "properties.times",
        extract_coordinate(0).alias("lons"),
        extract_coordinate(1).alias("lats"),
        extract_coordinate(2).alias("altitudes_m"),
    )


def resample_by_minute(points: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Resample each path to whole minutes, linearly interpolating gaps of up to ``max_gap_s``.

    Longitude is interpolated along the shorter arc. Values are never extrapolated.
    """
    time = col("observed_at")
    minute = col("minute_at")
    next_at = col("next.observed_at")
    start = floor_to(time + MINUTE_S - 1, MINUTE_S)
    end = coalesce(next_at - 1, time)
    fraction = (minute - time) / (next_at - time)

    def interpolate(name: str) -> Column:
        current = col(name)
        delta = col(f"next.{name}") - col(name)
        if name == "lon":
            interpolated = wrap_longitude(current + wrap_longitude(delta) * fraction)
        else:
            interpolated = current + delta * fraction
        return when(minute == time, current).otherwise(interpolated).alias(name)

    return (
        with_neighbours(points, PATH_KEY, max_gap_s, MEASURES)
        .filter(start <= end)
        .withColumn("minute_at", explode(sequence(start, end, lit(MINUTE_S))))
        .select(
            *PATH_KEY,
            minute,
            *map(interpolate, MEASURES),
            (minute != time).alias("interpolated"),
        )
    )


def simplify_daily_paths(
    points: DataFrame, tolerance_degrees: float = 0.01
) -> DataFrame:
    """Simplify each daily path to the points needed to reconstruct it within a tolerance.

    Uses Douglas-Peucker with the error measured against the time-interpolated position
    (synchronized Euclidean distance), which preserves the aircraft's timing as well as its route.
    """

    def simplify_batch(paths: pa.Table, starts: np.ndarray) -> pa.Table:
        columns = (paths[name].to_numpy() for name in ("observed_at", "lon", "lat"))
        return paths.filter(_douglas_peucker_mask(*columns, starts, tolerance_degrees))

    positions = points.select(*PATH_KEY, "observed_at", "lon", "lat")
    with_date = positions.select("*", observed_date())
    return map_paths(
        with_date, [*PATH_KEY, "utc_date"], simplify_batch, positions.schema
    )


def _douglas_peucker_mask(
    time: np.ndarray, x: np.ndarray, y: np.ndarray, starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep. Each iteration splits the pending segments of all paths."""
    keep_mask = np.zeros(len(time), dtype=bool)
    keep_mask[starts] = keep_mask[starts - 1] = True
    endpoints = np.flatnonzero(keep_mask)
    left, right = endpoints[:-1], endpoints[1:]
    while (has_interior := right - left > 1).any():
        left = left[has_interior]
        right = right[has_interior]
        sizes = right - left - 1
        offsets = np.cumsum(sizes) - sizes
        a, b = np.repeat(left, sizes), np.repeat(right, sizes)
        interior = a + 1 + np.arange(len(a)) - np.repeat(offsets, sizes)
        fraction = (time[interior] - time[a]) / (time[b] - time[a])
        dx, dy = (v[interior] - (v[a] + (v[b] - v[a]) * fraction) for v in (x, y))
        error = np.sqrt(dx * dx + dy * dy)
        max_error = np.maximum.reduceat(error, offsets)
        max_error_indices = np.where(
            error == np.repeat(max_error, sizes), interior, len(time)
        )
        needs_split = max_error > tolerance
        pivots = np.minimum.reduceat(max_error_indices, offsets)[needs_split]
        keep_mask[pivots] = True
        left = np.append(left[needs_split], pivots)
        right = np.append(pivots, right[needs_split])
    return keep_mask


def map_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a GeoJSON line per aircraft, callsign and day, then read the export back."""
    path = new_scratch_path(spark, "geojson")
    export_daily_lines(Dataset(spark, data_dir).points("callsign", *MEASURES), path)
    return read_daily_lines(spark, path)


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every path to whole minutes so that aircraft can be animated in sync."""
    return resample_by_minute(Dataset(spark, data_dir).points("callsign", *MEASURES))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop points that can be interpolated to within 0.01 degrees."""
    return simplify_daily_paths(
        Dataset(spark, data_dir).points("callsign", "lon", "lat")
    )
