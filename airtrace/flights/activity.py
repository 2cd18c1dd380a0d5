"""Flight activity metrics: airborne time, takeoffs and landings, and daily peak concurrency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.clock import DAY_S, date_of_day, epoch_day
from airtrace.functions.readings import is_airborne, is_complete, has_valid_key
from airtrace.operators.legs import LEG_GAP_S
from airtrace.operators.sequences import (
    day_window,
    cumulative_window,
    with_day_overlap,
    with_neighbours,
    with_predecessor,
)
from airtrace.schemas import READING_KEY


def daily_airborne_time(points: DataFrame) -> DataFrame:
    """Compute airborne seconds, distance flown and time-weighted speed per aircraft and day.

    Each interval between consecutive points at most ``LEG_GAP_S`` apart uses the earlier point's
    speed. Intervals that span midnight are split between the two days.
    """
    observed_at = col("observed_at")
    next_at = col("next_at")
    day_start = col("day") * DAY_S
    duration_s = least(next_at, day_start + DAY_S) - greatest(observed_at, day_start)
    return (
        with_day_overlap(points, LEG_GAP_S, LEG_GAP_S)
        .withColumn("next_at", lead(observed_at).over(day_window(["aircraft_id"])))
        .filter((next_at - observed_at <= LEG_GAP_S) & (duration_s > 0))
        .groupBy("aircraft_id", "day")
        .agg(
            F.sum(duration_s).alias("airborne_s"),
            F.sum(duration_s * col("speed_ms")).alias("flown_m"),
        )
        .select(
            "aircraft_id",
            date_of_day(col("day")).alias("utc_date"),
            "airborne_s",
            "flown_m",
            (col("flown_m") / col("airborne_s")).alias("time_weighted_speed_ms"),
        )
    )


def runway_movements(bronze: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Detect takeoffs and landings, with the turnaround time for a takeoff that follows a landing.

    An aircraft is airborne in a given second if any of its complete readings for that second is.
    State changes across a gap longer than ``max_gap_s`` are treated as unobserved and ignored.
    """
    observed_at = col("observed_at")
    airborne = col("airborne")
    states = (
        bronze.filter(has_valid_key() & is_complete())
        .groupBy(*READING_KEY)
        .agg(bool_or(is_airborne()).alias("airborne"))
    )
    movements = (
        with_neighbours(states, ["aircraft_id"], max_gap_s, ["airborne"])
        .filter(airborne != col("previous.airborne"))
        .select(
            *READING_KEY, airborne, col("previous.observed_at").alias("previous_at")
        )
    )
    is_turnaround = airborne & ~col("previous.airborne")
    return with_predecessor(
        movements, ["aircraft_id"], "observed_at", ["airborne"]
    ).select(
        "aircraft_id",
        observed_at.alias("event_at"),
        "previous_at",
        when(airborne, "takeoff").otherwise("landing").alias("movement"),
        when(is_turnaround, observed_at - col("previous.observed_at")).alias(
            "turnaround_s"
        ),
    )


def daily_peaks(legs: DataFrame) -> DataFrame:
    """Compute each day's leg count, peak concurrency and the time the peak was first reached.

    Uses a sweep line: each leg emits a +1 and a -1 event for every day it overlaps. Aggregating
    the events per second caps each day at 86,401 rows, regardless of the number of flights.
    """
    day_start = col("day") * DAY_S
    days = sequence(epoch_day(col("started_at")), epoch_day(col("ended_at")))
    interval_start = greatest("started_at", day_start)
    interval_end = least(col("ended_at") + 1, day_start + DAY_S)
    events = array(
        struct(interval_start.alias("second"), lit(1).alias("change")),
        struct(interval_end.alias("second"), lit(-1).alias("change")),
    )
    peak = F.max(struct("active", (-col("second")).alias("negated_second")))
    return (
        legs.withColumn("day", explode(days))
        .select("day", inline(events))
        .groupBy("day", "second")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("begun")
        )
        .withColumn(
            "active",
            F.sum("change").over(
                cumulative_window(Window.partitionBy("day").orderBy("second"))
            ),
        )
        .groupBy("day")
        .agg(
            date_of_day(col("day")).alias("utc_date"),
            F.sum("begun").alias("flights"),
            peak["active"].alias("peak_flights"),
            (-peak["negated_second"]).alias("peak_at"),
        )
        .drop("day")
    )


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flight time and distance per aircraft, accounting for irregular sampling."""
    return daily_airborne_time(Dataset(spark, data_dir).points("speed_ms"))


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed takeoffs and landings, with turnaround times."""
    return runway_movements(Dataset(spark, data_dir).bronze())


def peak_concurrent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent legs and when it occurred."""
    return daily_peaks(Dataset(spark, data_dir).legs())
