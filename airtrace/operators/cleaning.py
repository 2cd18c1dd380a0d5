"""Filtering and deduplication of raw readings.

*Silver* holds the complete, airborne readings, one per aircraft and second. *Points* are the
stricter selection used for flight paths: they also need an aircraft ID, a plausible timestamp and
valid coordinates. Both filter before deduplicating, so a bad reading never displaces a valid one.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit

from airtrace.functions.geo import in_box
from airtrace.functions.readings import is_airborne, is_complete, is_flight_point
from airtrace.operators.ranking import first_per_group
from airtrace.schemas import OBSERVATION_COLUMNS

# Duplicates for an aircraft and second are ranked by descending altitude, then speed. The other
# columns are ascending tie-breakers that make the result deterministic.
_DEDUP_ORDER_COLUMNS = ("altitude_m", "speed_ms", "lat", "lon", "callsign", "country")
_DESCENDING_COLUMNS = ("altitude_m", "speed_ms")


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The default monitored corridor, along the western side of South America.
CORRIDOR = BoundingBox(lat_min=-55.0, lat_max=13.0, lon_min=-85.0, lon_max=-65.0)


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop readings whose position, altitude or speed is null or NaN."""
    return readings.filter(is_complete())


def filter_airborne(
    readings: DataFrame, min_altitude_m: float = 0.0, min_speed_ms: float = 0.0
) -> DataFrame:
    """Keep the complete readings whose altitude and speed are strictly above the thresholds."""
    return drop_incomplete(readings).filter(is_airborne(min_altitude_m, min_speed_ms))


def filter_bounding_box(readings: DataFrame, box: BoundingBox = CORRIDOR) -> DataFrame:
    """Keep the readings inside a bounding box."""
    return readings.filter(in_box(col("lat"), col("lon"), *map(lit, box)))


def dedup_sort_order(columns: Sequence[str] = OBSERVATION_COLUMNS) -> list[Column]:
    """Return the deduplication sort order, without trailing keys that cannot affect ``columns``."""
    num_sort_keys = (
        max(
            (i for i, name in enumerate(_DEDUP_ORDER_COLUMNS) if name in columns),
            default=0,
        )
        + 1
    )
    return [
        desc_nulls_last(name) if name in _DESCENDING_COLUMNS else asc_nulls_last(name)
        for name in _DEDUP_ORDER_COLUMNS[:num_sort_keys]
    ]


def deduplicate(
    readings: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Return ``columns`` of the top-ranked reading per aircraft and second; null keys are equal.

    Selecting fewer columns shortens the sort order, so the rest are neither read nor shuffled.
    """
    # The timestamp goes first because its higher cardinality resolves most sort comparisons early.
    key = ("observed_at", "aircraft_id")
    return first_per_group(readings, key, dedup_sort_order(columns)).select(*columns)


def to_silver(
    bronze: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Return the complete, airborne readings, deduplicated by aircraft and second."""
    return deduplicate(filter_airborne(bronze), columns)


def to_points(
    bronze: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Return the valid flight path points, deduplicated by aircraft and second.

    However many transponders share an address, it has at most 86,400 points a day. The
    per-aircraft time series operators rely on that bound.
    """
    return deduplicate(bronze.filter(is_flight_point()), columns)


def get_latest_points(readings: DataFrame) -> DataFrame:
    """Return the latest point for each aircraft, resolving duplicates in the same ranking."""
    order = [desc("observed_at"), *dedup_sort_order()]
    return first_per_group(readings.filter(is_flight_point()), ["aircraft_id"], order)
