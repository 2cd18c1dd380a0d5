"""Speed versus altitude analysis: correlation, linear regression and outlier detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.logic import is_finite
from airtrace.schemas import READING_KEY

# Treat the points as collinear when the fraction of unexplained variance is below this value.
_SINGULARITY_TOLERANCE = 1e-12


def correlate_tracks(gold: DataFrame) -> DataFrame:
    """Return the Pearson correlation of max altitude and mean speed; null if either is constant."""
    return _finite_tracks(gold).agg(
        count("*").alias("tracks"),
        _correlation("max_altitude_m", "avg_speed_ms").alias("correlation"),
    )


def regress_speed_on_altitude(gold: DataFrame, track_threshold: int = 5) -> DataFrame:
    """Fit a least-squares line for each country with more than ``track_threshold`` tracks."""
    x, y = "max_altitude_m", "avg_speed_ms"
    raw_slope = when(
        _has_variance(y), try_divide(covar_pop(x, y), var_pop(x))
    ).otherwise(0.0)
    slope = when(_has_variance(x), raw_slope)
    return (
        _finite_tracks(gold)
        .groupBy("country")
        .agg(
            count("*").alias("tracks"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            F.pow(_correlation(x, y), 2).alias("r_squared"),
        )
        .filter(col("tracks") > track_threshold)
    )


def envelope_outliers(points: DataFrame, max_score: float = 16.0) -> DataFrame:
    """Return points whose squared Mahalanobis distance in altitude and speed exceeds ``max_score``.

    Returns no rows if there are fewer than three points or the covariance matrix is singular.
    """
    features = ("altitude_m", "speed_ms")
    moments = struct(
        when(count("*") >= 3, _correlation(*features)).alias("correlation"),
        *(avg(name).alias(f"mean_{name}") for name in features),
        *(stddev_samp(name).alias(f"spread_{name}") for name in features),
    )
    fit = col("fit")
    altitude_z, speed_z = (
        try_divide(col(name) - fit[f"mean_{name}"], fit[f"spread_{name}"])
        for name in features
    )
    residual_variance = 1 - F.pow(fit["correlation"], 2)
    score = (
        F.pow(altitude_z, 2)
        + F.pow(speed_z - fit["correlation"] * altitude_z, 2) / residual_variance
    )
    return (
        points.withColumn("fit", points.agg(moments).scalar())
        .select(
            *READING_KEY,
            *features,
            when(residual_variance > _SINGULARITY_TOLERANCE, score).alias("score"),
        )
        .filter(col("score") > max_score)
    )


def _finite_tracks(gold: DataFrame) -> DataFrame:
    return gold.filter(
        is_finite(col("max_altitude_m")) & is_finite(col("avg_speed_ms"))
    )


def _has_variance(column_name: str) -> Column:
    # Floating-point error can give a constant column a nonzero variance; min and max are exact.
    return F.min(column_name) < F.max(column_name)


def _correlation(x: str, y: str) -> Column:
    # The built-in corr raises on a constant column when ANSI mode is on.
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(_has_variance(x) & _has_variance(y), coefficient)


def altitude_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between altitude and speed across all tracks."""
    return correlate_tracks(Dataset(spark, data_dir).gold())


def speed_altitude_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress speed on altitude per country, returning the slope, intercept and R-squared."""
    return regress_speed_on_altitude(Dataset(spark, data_dir).gold())


def flight_envelope_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points with an anomalous altitude and speed combination, suggesting a faulty sensor."""
    return envelope_outliers(Dataset(spark, data_dir).points("altitude_m", "speed_ms"))
