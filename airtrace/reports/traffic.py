"""Traffic time series: by country and hour, by day, and by monitored region."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
)

from airtrace.dataset import Dataset
from airtrace.functions.clock import (
    HOUR_S,
    WEEK_DAYS,
    date_of_day,
    epoch_day,
    floor_to,
    observed_date,
)
from airtrace.functions.readings import is_flight_point
from airtrace.operators.sequences import cumulative_window
from airtrace.operators.spatial import join_regions
from airtrace.schemas import MEASURES


def traffic_by_country_hour(points: DataFrame) -> DataFrame:
    """Compute each country's hourly traffic, share of the total and hour-over-hour change."""
    hourly = points.groupBy(
        floor_to(col("observed_at"), HOUR_S).alias("hour_start"), "country"
    ).agg(
        F.count("*").alias("observations"),
        count_distinct("aircraft_id").alias("aircraft"),
        avg("speed_ms").alias("avg_speed_ms"),
    )
    count = col("observations")
    prev_hour = (
        Window.partitionBy("country")
        .orderBy("hour_start")
        .rangeBetween(-HOUR_S, -HOUR_S)
    )
    return hourly.withColumns(
        {
            "traffic_share": count
            / F.sum(count).over(Window.partitionBy("hour_start")),
            "observations_change": count
            - coalesce(F.sum(count).over(prev_hour), lit(0)),
        }
    )


def fleet_by_day(points: DataFrame) -> DataFrame:
    """Compute exact active, new, 7-day active and cumulative aircraft counts per day with points.

    Each active day keeps an aircraft in the rolling count for seven days or until its next active
    day, whichever comes first. All counts are then sums of +1/-1 deltas, so the running totals
    need only one row per calendar day. Duplicate points do not affect the result.
    """
    day = col("day")
    aircraft_window = Window.partitionBy("aircraft_id").orderBy("day")
    active_days = (
        points.select("aircraft_id", epoch_day(col("observed_at")).alias("day"))
        .distinct()
        .select(
            day,
            lag(day).over(aircraft_window).isNull().cast("int").alias("is_first"),
            least(day + WEEK_DAYS, lead(day).over(aircraft_window)).alias("expiry"),
        )
    )

    def build_delta(
        effective_day: Column, active: int, new: Column, weekly: int
    ) -> Column:
        fields = {
            "day": effective_day,
            "active": lit(active),
            "new": new,
            "weekly": lit(weekly),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    deltas = array(
        build_delta(day, active=1, new=col("is_first"), weekly=1),
        build_delta(col("expiry"), active=0, new=lit(0), weekly=-1),
    )
    running_window = cumulative_window(Window.orderBy("day"))
    return (
        active_days.select(inline(deltas))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("active", "new", "weekly")))
        .select(
            date_of_day(day).alias("utc_date"),
            col("active").alias("active_aircraft"),
            col("new").alias("new_aircraft"),
            F.sum("weekly").over(running_window).alias("active_7_days"),
            F.sum("new").over(running_window).alias("known_aircraft"),
        )
        .filter(col("active_aircraft") > 0)
    )


def traffic_by_region_day(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate daily traffic per region. A region with no points gets one row with a null date."""
    daily = (
        join_regions(points, regions)
        .groupBy("region_id", observed_date())
        .agg(
            F.count("*").alias("observations"),
            count_distinct("aircraft_id").alias("aircraft"),
            avg("speed_ms").alias("avg_speed_ms"),
            F.max("altitude_m").alias("max_altitude_m"),
        )
    )
    region_traffic = regions.select("region_id", "region_name").join(
        daily, "region_id", "left"
    )
    return region_traffic.fillna(0, ["observations", "aircraft"])


def hourly_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic volume, share and hour-over-hour change per country and hour."""
    return traffic_by_country_hour(Dataset(spark, data_dir).points())


def active_fleet_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet growth along with daily and rolling 7-day active aircraft counts."""
    return fleet_by_day(Dataset(spark, data_dir).bronze().filter(is_flight_point()))


def region_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point count, distinct aircraft, mean speed and max altitude per region and day."""
    dataset = Dataset(spark, data_dir)
    return traffic_by_region_day(dataset.points(*MEASURES), dataset.regions())
