"""Rankings and filters over Silver, and a temporary view for querying it with SQL.

Traffic is measured in readings, not flights. Every ranking breaks ties on the remaining
output columns, so results are deterministic.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    row_number,
)

from airtrace import files
from airtrace.dataset import Dataset
from airtrace.functions.means import rounded_mean
from airtrace.operators.cleaning import (
    CORRIDOR,
    BoundingBox,
    deduplicate,
    filter_airborne,
    filter_bounding_box,
)
from airtrace.operators.ranking import first_per_group, top, top_per_group
from airtrace.schemas import OBSERVATION, OBSERVATION_COLUMNS
from airtrace.scratch import new_scratch_path
from airtrace.sources.layers import read_layer, replace_layer

SILVER_VIEW = "silver"

CALLSIGN_DIRECTORY = f"""
SELECT callsign, country, count(*) AS observations, count(DISTINCT aircraft_id) AS aircraft,
       min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at
FROM {SILVER_VIEW}
GROUP BY callsign, country
"""


def register_silver(
    spark: SparkSession, silver_path: str, view: str = SILVER_VIEW
) -> DataFrame:
    """Register a stored Silver layer as a temporary view and return it as a DataFrame."""
    read_layer(spark, silver_path, OBSERVATION).createOrReplaceTempView(view)
    return spark.table(view)


def export_sql(
    spark: SparkSession, silver_path: str, statement: str, output_path: str
) -> DataFrame:
    """Query Silver, overwrite a Parquet directory with the full result and read it back."""
    files.require_disjoint_paths(spark, silver_path, output_path)
    register_silver(spark, silver_path)
    return replace_layer(spark.sql(statement), output_path)


def traffic_by_country(silver: DataFrame) -> DataFrame:
    """Count readings per country."""
    return silver.groupBy("country").agg(count("*").alias("observations"))


def top_countries(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the countries with the most readings."""
    order = [desc("observations"), asc_nulls_last("country")]
    return top(traffic_by_country(silver), order, limit)


def highest_observations(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top readings by altitude. An aircraft may appear more than once."""
    order = [
        desc("altitude_m"),
        *map(asc_nulls_last, ("callsign", "country", "speed_ms")),
    ]
    return top(
        silver.select("callsign", "country", "altitude_m", "speed_ms"), order, limit
    )


def speed_by_country(silver: DataFrame, count_threshold: int = 5) -> DataFrame:
    """Rank countries with more than ``count_threshold`` readings by mean speed.

    The unpartitioned window runs after aggregation, so it only sees one row per country.
    """
    rank_window = Window.orderBy(desc("avg_speed_ms"), asc_nulls_last("country"))
    return (
        silver.groupBy("country")
        .agg(
            rounded_mean(col("speed_ms")).alias("avg_speed_ms"),
            count("*").alias("rows"),
        )
        .filter(col("rows") > count_threshold)
        .select(
            row_number().over(rank_window).alias("place"), "country", "avg_speed_ms"
        )
    )


def latest_observations(readings: DataFrame, limit: int) -> DataFrame:
    """Return the latest Bronze or Silver readings. Null timestamps sort last."""
    tiebreakers = [
        asc_nulls_last(name) for name in OBSERVATION_COLUMNS if name != "observed_at"
    ]
    return top(readings, [desc_nulls_last("observed_at"), *tiebreakers], limit)


def filter_latest_timestamps(
    readings: DataFrame, n: int, distinct: bool = True
) -> DataFrame:
    """Keep readings at or after the ``n``-th latest timestamp, or all if fewer timestamps exist.

    The result includes the latest ``n`` rows. With ``distinct``, which requires a shuffle, this
    also holds after deduplication. Finding the cutoff is a narrow scan, and Parquet predicate
    pushdown then skips most of the data so it does not need to be ranked.
    """
    times = readings.select("observed_at").dropna()
    latest = (
        (times.distinct() if distinct else times).orderBy(desc("observed_at")).take(n)
    )
    if not latest or len(latest) < n:
        return readings
    return readings.filter(col("observed_at") >= latest[-1].observed_at)


def highest_aircraft(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top distinct aircraft per country by altitude, each with its peak reading."""
    peak_readings = first_per_group(
        silver.filter(col("aircraft_id").isNotNull()),
        ["aircraft_id", "country"],
        [desc("altitude_m"), asc_nulls_last("observed_at")],
    )
    ranked = top_per_group(
        peak_readings, ["country"], [desc("altitude_m"), asc("aircraft_id")], limit
    )
    return ranked.select(
        "country",
        "place",
        "aircraft_id",
        "callsign",
        "altitude_m",
        "speed_ms",
        "observed_at",
    )


def _silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_scratch_path(spark, "silver")
    replace_layer(Dataset(spark, data_dir).silver(), path)
    return register_silver(spark, path)


def country_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver readings per country."""
    return traffic_by_country(Dataset(spark, data_dir).silver())


def top_countries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by number of Silver readings."""
    return top_countries(_silver_view(spark, data_dir))


def highest_observations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five Silver readings by altitude."""
    return highest_observations(_silver_view(spark, data_dir))


def speed_by_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by descending mean speed, excluding those with five or fewer readings."""
    return speed_by_country(_silver_view(spark, data_dir))


def silver_sql_export(
    spark: SparkSession, data_dir: str, statement: str = CALLSIGN_DIRECTORY
) -> DataFrame:
    """Export the full result of a SQL query over Silver, by default the callsign directory."""
    root = new_scratch_path(spark, "export")
    replace_layer(Dataset(spark, data_dir).silver(), f"{root}/silver")
    return export_sql(spark, f"{root}/silver", statement, f"{root}/result")


def latest_silver_observations(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the latest Silver rows as a quick data freshness check."""
    candidates = filter_latest_timestamps(
        filter_airborne(Dataset(spark, data_dir).bronze()), limit
    )
    return latest_observations(deduplicate(candidates), limit)


def corridor_observations(
    spark: SparkSession, data_dir: str, box: BoundingBox = CORRIDOR
) -> DataFrame:
    """Filter Silver to a bounding box, by default the monitored corridor.

    The filter runs after deduplication, so a duplicate inside the box never replaces a retained
    row outside it.
    """
    return filter_bounding_box(Dataset(spark, data_dir).silver(), box)


def highest_aircraft_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five aircraft per country by maximum altitude."""
    return highest_aircraft(Dataset(spark, data_dir).silver())
