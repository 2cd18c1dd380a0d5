"""Gold-layer aggregations with one row per aircraft, callsign and country.

Every aggregate here has a fixed-width buffer, so Spark uses partial hash aggregation before
the shuffle and a hot track produces only one row per map task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from airtrace.functions.clock import observed_date
from airtrace.functions.means import (
    mean_from_sums,
    remainder,
    to_thousandths,
    rounded_mean,
)
from airtrace.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TRACK,
    TRACK_KEY,
    extend_schema,
    schema,
)

TRACK_DAY = schema(
    aircraft_id=STRING,
    callsign=STRING,
    country=STRING,
    utc_date=DATE,
    max_altitude_m=DOUBLE,
    speed_thousandths=DOUBLE,
    speed_remainder=DOUBLE,
    sightings=BIGINT,
    last_seen_at=BIGINT,
    last_lat=DOUBLE,
    last_lon=DOUBLE,
)
TRACK_TOTAL = extend_schema(TRACK, speed_thousandths=DOUBLE, speed_remainder=DOUBLE)

_MIN_TIMESTAMP = -(2**63)


def recency(time: Column) -> Column:
    """Return a sort key that treats a null timestamp as the oldest."""
    return coalesce(time, lit(_MIN_TIMESTAMP))


def summarize_tracks(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute max altitude, mean speed, sightings, last position and ``extra_aggs`` per track."""
    return silver.groupBy(*TRACK_KEY).agg(
        F.max("altitude_m").alias("max_altitude_m"),
        rounded_mean(col("speed_ms")).alias("avg_speed_ms"),
        count("*").alias("sightings"),
        *_last_seen_aggregates("observed_at", "lat", "lon"),
        *extra_aggs,
    )


def summarize_track_days(silver: DataFrame, *within: str) -> DataFrame:
    """Subtotals per track and ``utc_date``, from which ``combine_track_days`` makes Gold.

    Readings that differ in a column named in ``within`` get separate subtotals.
    """
    speed = col("speed_ms")
    return silver.groupBy(*TRACK_KEY, observed_date(), *within).agg(
        F.max("altitude_m").alias("max_altitude_m"),
        F.sum(to_thousandths(speed)).alias("speed_thousandths"),
        F.sum(remainder(speed)).alias("speed_remainder"),
        count("*").alias("sightings"),
        *_last_seen_aggregates("observed_at", "lat", "lon"),
    )


def add_track_days(track_days: DataFrame) -> DataFrame:
    """Merge subtotals of disjoint sets of readings into one row per track and day."""
    return track_days.groupBy(*TRACK_KEY, "utc_date").agg(*_rollup_aggregates())


def combine_track_days(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals into the same result as ``summarize_tracks``, plus the speed sums."""
    sums = map(col, ("speed_thousandths", "speed_remainder", "sightings"))
    totals = subtotals.groupBy(*TRACK_KEY).agg(*_rollup_aggregates())
    return totals.withColumn("avg_speed_ms", mean_from_sums(*sums)).select(
        *TRACK_TOTAL.names
    )


def _rollup_aggregates() -> list[Column]:
    sum_cols = ("speed_thousandths", "speed_remainder", "sightings")
    return [
        F.max("max_altitude_m").alias("max_altitude_m"),
        *(F.sum(name).alias(name) for name in sum_cols),
        *_last_seen_aggregates("last_seen_at", "last_lat", "last_lon"),
    ]


def _last_seen_aggregates(time_col: str, lat_col: str, lon_col: str) -> list[Column]:
    # Timestamps are unique within a track, so both coordinates come from the same row.
    recency_key = recency(col(time_col))
    return [
        F.max(time_col).alias("last_seen_at"),
        max_by(lat_col, recency_key).alias("last_lat"),
        max_by(lon_col, recency_key).alias("last_lon"),
    ]
