"""Forecasts trained on historical data, with the latest week held out for evaluation."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    from_json,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airtrace.dataset import Dataset
from airtrace.functions.clock import DAY_S, HOUR_S, WEEK_DAYS, epoch_day, floor_to
from airtrace.functions.geo import distance_between, to_cartesian, to_lat_lon
from airtrace.functions.logic import all_of
from airtrace.functions.readings import MAX_SPEED_MS, is_flight_point
from airtrace.operators.cleaning import to_points
from airtrace.operators.columns import with_columns_evaluated_once
from airtrace.operators.regression import fit_linear
from airtrace.operators.sequences import day_window, is_own_day, with_day_overlap
from airtrace.operators.spatial import join_regions
from airtrace.schemas import PATH_KEY, READING_KEY
from airtrace.scratch import materialize

# Days below this fraction of the typical point count are treated as incomplete, not low-traffic.
_MIN_DAY_VOLUME_RATIO = 0.25
_EPSILON = 1e-9


def predict_next_positions(bronze: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Predict each point in the latest week from the two preceding points on its path.

    Assumes a constant course. The distance is a dead reckoning estimate plus a linear correction
    based on the two reported speeds. The correction is trained and applied only where those speeds
    roughly match the distance just flown, so sensor faults skew neither training nor predictions.
    """
    cutoff_s = _first_test_day(_points_per_day(bronze)) * DAY_S
    observed_at = col("observed_at")
    train_df = _dead_reckoning_features(
        bronze.filter(observed_at < cutoff_s), max_gap_s
    )
    test_df = _dead_reckoning_features(
        bronze.filter(observed_at >= cutoff_s - 2 * max_gap_s), max_gap_s
    ).filter(observed_at >= cutoff_s)

    baseline_m = col("reckoned_m")
    features = [
        col(f"{point}.speed_ms") * col("ahead_s") - baseline_m
        for point in ("last", "before")
    ]
    residual = distance_between(col("last"), struct("lat", "lon")) - baseline_m
    is_consistent = all_of(F.abs(feature) < baseline_m / 2 for feature in features)
    examples = with_columns_evaluated_once(
        train_df.filter(is_consistent), miss=residual
    )
    correction = fit_linear(
        examples.filter(F.abs("miss") < baseline_m / 2), col("miss"), features
    )

    distance_m = when(is_consistent, baseline_m + correction).otherwise(
        least(baseline_m, col("ahead_s") * MAX_SPEED_MS)
    )
    last_xyz, before_xyz = (
        to_cartesian(col(f"{point}.lat"), col(f"{point}.lon"))
        for point in ("last", "before")
    )
    lat, lon = to_lat_lon(
        *(b + (b - a) * col("steps") for a, b in zip(before_xyz, last_xyz))
    )
    return test_df.withColumn(
        "steps", coalesce(try_divide(distance_m, col("step_m")), lit(0.0))
    ).select(
        *READING_KEY,
        "lat",
        "lon",
        lat.alias("predicted_lat"),
        lon.alias("predicted_lon"),
    )


def forecast_region_hours(bronze: DataFrame, regions: DataFrame) -> DataFrame:
    """Return actual and predicted aircraft counts per region and hour for the latest week.

    The prediction blends a region's historical means: overall and by four-hour block, hour,
    weekday and hour of the week. The blend is fitted on leave-one-week-out means, so it relies on
    fine-grained seasonality only where traffic is dense enough to support it. All history is used,
    with no time decay. Days are weighted by completeness, so outages and readings with bad
    timestamps are not mistaken for low-traffic days.
    """
    daily_counts = _points_per_day(bronze)
    cutoff_day = _first_test_day(daily_counts)
    train_weights = _day_weights(
        {day: count for day, count in daily_counts.items() if day < cutoff_day}
    )
    day_weights = (
        train_weights | dict.fromkeys(range(cutoff_day, cutoff_day + WEEK_DAYS), 0.0)
        if daily_counts
        else {}
    )
    hourly_counts = _hourly_region_counts(bronze, regions, day_weights)

    hour = col("hour_start") % DAY_S / HOUR_S
    day = epoch_day(col("hour_start"))
    calendar_features = {
        "hour": hour,
        "watch": floor(hour / 4),
        "weekday": pmod(day, lit(WEEK_DAYS)),
        "week": floor((day - cutoff_day) / WEEK_DAYS),
    }
    seasonal_means = {
        "overall": _mean_of_other_weeks(),
        "by_watch": _mean_of_other_weeks("watch"),
        "by_hour": _mean_of_other_weeks("hour"),
        "by_weekday": _mean_of_other_weeks("weekday"),
        "by_week_hour": _mean_of_other_weeks("hour", "weekday"),
    }
    # The data is small but compute-heavy, so set the partition count explicitly rather than by size.
    partitioned_df = hourly_counts.repartition(
        bronze.sparkSession.sparkContext.defaultParallelism, "region_id"
    )
    features_df = materialize(
        partitioned_df.withColumns(calendar_features).withColumns(seasonal_means)
    )
    baseline = col("by_hour")
    overall_mean = col("overall")
    weekday_adjusted = baseline * try_divide(col("by_weekday"), overall_mean)
    predictors = (overall_mean, col("by_watch"), weekday_adjusted, col("by_week_hour"))
    correction = fit_linear(
        features_df.dropna(subset="by_hour"),
        col("actual_aircraft") - baseline,
        [coalesce(mean - baseline, lit(0.0)) for mean in predictors],
        col("weight"),
    )
    predicted = greatest(baseline + correction, lit(0.0)).alias("predicted_aircraft")
    return features_df.filter(day >= cutoff_day).select(
        *hourly_counts.drop("weight").columns, predicted
    )


def _points_per_day(bronze: DataFrame) -> dict[int, int]:
    """Collect approximate distinct point counts per non-empty epoch day (under 50,000 rows)."""
    by_day = bronze.filter(is_flight_point()).groupBy(epoch_day(col("observed_at")))
    return dict(
        by_day.agg(approx_count_distinct(xxhash64(*READING_KEY), 0.1)).collect()
    )


def _day_weights(daily_counts: dict[int, int]) -> dict[int, float]:
    """Weight days by volume relative to the point-weighted mean daily count; normal days get 1."""
    typical_count = sum(count**2 for count in daily_counts.values()) / max(
        sum(daily_counts.values()), 1
    )
    return {
        day: min(1.0, count / (_MIN_DAY_VOLUME_RATIO * typical_count))
        for day, count in daily_counts.items()
    }


def _first_test_day(days: Iterable[int]) -> int:
    return max(days, default=0) - WEEK_DAYS + 1


def _dead_reckoning_features(bronze: DataFrame, max_gap_s: int) -> DataFrame:
    """Return dead reckoning distances for points whose last two gaps are each within ``max_gap_s``."""
    point_columns = ("observed_at", "lat", "lon", "speed_ms")
    lagged_points = {
        name: lag(struct(*point_columns), offset).over(day_window(PATH_KEY))
        for offset, name in enumerate(("last", "before"), start=1)
    }
    time_gaps = {
        "ahead_s": col("observed_at") - col("last.observed_at"),
        "step_s": col("last.observed_at") - col("before.observed_at"),
    }
    lagged_df = (
        with_day_overlap(
            to_points(bronze, (*PATH_KEY, *point_columns)), look_back_s=2 * max_gap_s
        )
        .withColumns(lagged_points)
        .withColumns(time_gaps)
        .filter(
            is_own_day() & (col("ahead_s") <= max_gap_s) & (col("step_s") <= max_gap_s)
        )
    )
    features_df = with_columns_evaluated_once(
        lagged_df, step_m=distance_between(col("before"), col("last"))
    )
    return features_df.withColumn(
        "reckoned_m", col("step_m") * col("ahead_s") / col("step_s")
    )


def _hourly_region_counts(
    bronze: DataFrame, regions: DataFrame, day_weights: dict[int, float]
) -> DataFrame:
    """Count distinct aircraft per region and hour of the days in ``day_weights``, zero-filling gaps."""
    counts = (
        join_regions(to_points(bronze, (*READING_KEY, "lat", "lon")), regions)
        .groupBy("region_id", floor_to(col("observed_at"), HOUR_S).alias("hour_start"))
        .agg(count_distinct("aircraft_id").alias("actual_aircraft"))
    )
    weight_map = from_json(lit(json.dumps(day_weights)), "map<string,double>")
    day_start = col("day").cast("bigint") * DAY_S
    hours_of_day = sequence(day_start, day_start + DAY_S - 1, lit(HOUR_S))
    return (
        regions.select("region_id", explode(weight_map).alias("day", "weight"))
        .select("region_id", "weight", explode(hours_of_day).alias("hour_start"))
        .join(counts, ["region_id", "hour_start"], "left")
        .fillna(0, "actual_aircraft")
    )


def _mean_of_other_weeks(*season_columns: str) -> Column:
    season_window = Window.partitionBy("region_id", *season_columns)
    week_window = Window.partitionBy("region_id", *season_columns, "week")
    weighted_sum, total_weight = (
        F.sum(value).over(season_window) - F.sum(value).over(week_window)
        for value in (col("weight") * col("actual_aircraft"), col("weight"))
    )
    return when(total_weight > _EPSILON, weighted_sum / total_weight)


def next_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's actual positions and predictions from the two preceding points."""
    return predict_next_positions(Dataset(spark, data_dir).bronze())


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's hourly aircraft counts per region and forecasts from earlier weeks."""
    dataset = Dataset(spark, data_dir)
    return forecast_region_hours(dataset.bronze(), dataset.regions())
