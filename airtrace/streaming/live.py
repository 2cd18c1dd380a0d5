"""Streaming air traffic views: latest positions, windowed counts per country and flight legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit

from airtrace.dataset import Dataset
from airtrace.functions.clock import floor_to, observed_date
from airtrace.operators.cleaning import get_latest_points, to_points
from airtrace.operators.joins import semi_join, anti_join
from airtrace.operators.legs import LEG_GAP_S
from airtrace.operators.messages import decode_messages
from airtrace.operators.sequences import merge_intervals
from airtrace.plans.incremental import AIRCRAFT_DAY, DailyAggregate, merge_readings
from airtrace.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    OBSERVATION,
    PATH_KEY,
    STRING,
    extend_schema,
    schema,
)
from airtrace.scratch import Materializer, new_scratch_path
from airtrace.sources.journal import Journal
from airtrace.sources.tables import (
    BY_AIRCRAFT,
    BY_UTC_DATE,
    MergeOnReadTable,
    by_day_of,
    reading_table,
)
from airtrace.streaming.running import TableStream

WINDOW_S = 600
SLIDE_S = 300

COUNTRY_WINDOW = schema(
    window_start=BIGINT,
    country=STRING,
    observations=BIGINT,
    aircraft=BIGINT,
    max_altitude_m=DOUBLE,
)
FLIGHT = schema(
    aircraft_id=STRING,
    callsign=STRING,
    started_at=BIGINT,
    ended_at=BIGINT,
    sightings=BIGINT,
    max_altitude_m=DOUBLE,
)
FLIGHT_DAY = extend_schema(FLIGHT, utc_date=DATE)


class PositionStream(TableStream):
    """Upsert the latest point for each aircraft. A late, older reading never overwrites it."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = MergeOnReadTable(
            spark, f"{root}/positions", OBSERVATION, ["aircraft_id"], BY_AIRCRAFT
        )

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        updates = materialize(get_latest_points(batch))
        if self.table.exists():
            existing = self.table.look_up(updates)
            updates = materialize(
                anti_join(get_latest_points(existing.unionByName(updates)), existing)
            )
        self.table.upsert(updates)


class CountryWindowStream(TableStream):
    """Maintain exact traffic metrics per country over sliding event-time windows.

    A duplicate that wins deduplication can change a point's country, so the windows affected by
    a batch are recomputed from the stored points in their time range.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.points = reading_table(spark, f"{root}/points")
        self.table = MergeOnReadTable(
            spark,
            f"{root}/windows",
            COUNTRY_WINDOW,
            ["window_start"],
            by_day_of("window_start"),
        )

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        incoming = materialize(to_points(batch))
        merge_readings(self.points, incoming, materialize)
        windows = materialize(
            _explode_windows(incoming).select("window_start").distinct()
        )
        time_ranges = windows.select("window_start", col("window_start") + WINDOW_S - 1)
        metrics = (
            semi_join(
                _explode_windows(
                    self.points.read_overlapping(time_ranges, "observed_at")
                ),
                windows,
            )
            .groupBy("window_start", "country")
            .agg(
                count("*").alias("observations"),
                count_distinct("aircraft_id").alias("aircraft"),
                F.max("altitude_m").alias("max_altitude_m"),
            )
        )
        self.table.replace_groups(windows, metrics)


class FlightStream(TableStream):
    """Sessionize observations into legs. A late point can merge legs; a correction can split one.

    Legs are partitioned by end date, so live points only require reading the latest partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.days = DailyAggregate(
            Journal(spark, root),
            reading_table(spark, f"{root}/points"),
            MergeOnReadTable(
                spark, f"{root}/flight_days", FLIGHT_DAY, AIRCRAFT_DAY, BY_UTC_DATE
            ),
            _to_daily_flights,
            lambda segments: _merge_flight_segments(segments, "utc_date"),
        )
        self.table = MergeOnReadTable(
            spark,
            f"{root}/flights",
            FLIGHT,
            ["aircraft_id", "ended_at"],
            by_day_of("ended_at"),
        )

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        with self.days.merging(to_points(batch), materialize) as changes:
            bounds = col("started_at") - LEG_GAP_S, col("ended_at") + LEG_GAP_S
            candidate_legs = self.table.read_overlapping(
                changes.added.select(*bounds), "started_at"
            )
            adjacent_legs = semi_join(candidate_legs, changes.added.select(*PATH_KEY))
            segments = changes.added.unionByName(changes.history).drop("utc_date")
            stale_legs = adjacent_legs.union(
                semi_join(self.table.read(), changes.recounted)
            )
            self.table.exchange(
                stale_legs,
                materialize(
                    _merge_flight_segments(adjacent_legs.unionByName(segments))
                ),
            )


def _to_daily_flights(points: DataFrame, *within: str) -> DataFrame:
    observed_at = col("observed_at")
    point_segments = points.select(
        *PATH_KEY,
        *within,
        observed_date(),
        observed_at.alias("started_at"),
        observed_at.alias("ended_at"),
        lit(1).alias("sightings"),
        col("altitude_m").alias("max_altitude_m"),
    )
    return _merge_flight_segments(point_segments, "utc_date", *within)


def _merge_flight_segments(segments: DataFrame, *within: str) -> DataFrame:
    aggs = F.sum("sightings").alias("sightings"), F.max("max_altitude_m").alias(
        "max_altitude_m"
    )
    return merge_intervals(segments, [*PATH_KEY, *within], LEG_GAP_S, *aggs)


def _explode_windows(points: DataFrame) -> DataFrame:
    latest_start = floor_to(col("observed_at"), SLIDE_S)
    window_starts = array(
        *(latest_start - offset for offset in range(0, WINDOW_S, SLIDE_S))
    )
    return points.withColumn("window_start", explode(window_starts))


def stream_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available topic messages and return each aircraft's latest position."""
    observations = decode_messages(Dataset(spark, data_dir).record_stream())
    return PositionStream(spark, new_scratch_path(spark, "stream")).drain(observations)


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate available topic messages per country in 10-minute windows with a 5-minute slide."""
    observations = decode_messages(Dataset(spark, data_dir).record_stream())
    return CountryWindowStream(spark, new_scratch_path(spark, "stream")).drain(
        observations
    )


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize all available Bronze observations into legs, including those still in progress."""
    observations = Dataset(spark, data_dir).bronze_stream()
    return FlightStream(spark, new_scratch_path(spark, "stream")).drain(observations)
