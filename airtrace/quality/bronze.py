"""Data profiling and cleaning audits for the Bronze layer."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from airtrace.dataset import Dataset
from airtrace.functions.clock import is_plausible_time
from airtrace.functions.logic import is_present
from airtrace.functions.readings import is_airborne, is_complete
from airtrace.operators.cleaning import filter_airborne, dedup_sort_order
from airtrace.operators.sequences import with_predecessor
from airtrace.reports.silver import filter_latest_timestamps, latest_observations
from airtrace.schemas import DOUBLE, MEASURES, OBSERVATION_COLUMNS, READING_KEY, STRING

POLL_INTERVAL_S = 30


def get_latest_with_total(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return a layer's latest readings, each with the layer's row count in ``total_rows``."""
    latest = latest_observations(
        filter_latest_timestamps(df, limit, distinct=False), limit
    )
    return latest.withColumn("total_rows", _row_count(df))


def audit_cleaning(bronze: DataFrame) -> DataFrame:
    """Return one row counting Bronze's clean rows and its discarded rows by cause."""
    complete, airborne = is_complete(), is_airborne()
    valid = complete & airborne
    # Invalid rows collapse into two groups, so only the keys of valid rows are shuffled.
    group_counts = bronze.groupBy(
        complete.alias("complete"),
        valid.alias("usable"),
        *(when(valid, col(name)).alias(name) for name in READING_KEY),
    ).count()
    raw_count = _count_rows_where(lit(True))
    clean_count = count_if("usable")
    return group_counts.agg(
        raw_count.alias("raw_rows"),
        _count_rows_where(~col("complete")).alias("incomplete_rows"),
        _count_rows_where(col("complete") & ~col("usable")).alias("grounded_rows"),
        (_count_rows_where(col("usable")) - clean_count).alias("duplicate_rows"),
        clean_count.alias("clean_rows"),
        (raw_count - clean_count).alias("discarded_rows"),
    )


def find_discarded_rows(bronze: DataFrame) -> DataFrame:
    """Return each distinct discarded row with its ``cause`` and number of dropped ``copies``."""
    cause = when(~is_complete(), "incomplete").when(~is_airborne(), "grounded")
    # Invalid rows take no part in deduplication. Salt them to rank each separately and avoid skew.
    salt = when(cause.isNotNull(), xxhash64(*OBSERVATION_COLUMNS))
    rank = row_number().over(
        Window.partitionBy(*READING_KEY, salt).orderBy(*dedup_sort_order())
    )
    return (
        bronze.groupBy(*OBSERVATION_COLUMNS)
        .count()
        .select(
            *OBSERVATION_COLUMNS,
            cause.otherwise("duplicate").alias("cause"),
            (col("count") - (cause.isNull() & (rank == 1)).cast("int")).alias("copies"),
        )
        .filter(col("copies") > 0)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's missing counts, exact cardinality and range (of length, for strings).

    Each column is scanned and aggregated separately, so together the scans read the layer once.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, field) for field in df.schema)
    )


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Return the (aircraft, timestamp) keys whose valid readings conflict, and how they differ."""

    def has_multiple_values(name: str) -> Column:
        return F.min(name) != F.max(name)

    # Unlike strings, a numeric hash supports hash aggregation. Hashing skips nulls, so the null
    # flag distinguishes a row with only a callsign from one with only a country.
    identity_hash = xxhash64("callsign", isnull("callsign"), "country")
    return (
        filter_airborne(bronze)
        .groupBy(*READING_KEY, *MEASURES, identity_hash.alias("identity"))
        .count()
        .groupBy(*READING_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min("altitude_m").alias("min_altitude_m"),
            F.max("altitude_m").alias("max_altitude_m"),
            F.min("speed_ms").alias("min_speed_ms"),
            F.max("speed_ms").alias("max_speed_ms"),
            (has_multiple_values("lat") | has_multiple_values("lon")).alias(
                "position_differs"
            ),
            has_multiple_values("identity").alias("identity_differs"),
        )
        .filter(col("versions") > 1)
    )


def find_collection_gaps(
    bronze: DataFrame, threshold_s: int = 3 * POLL_INTERVAL_S
) -> DataFrame:
    """Return gaps longer than ``threshold_s`` with no reading, valid or not, from any aircraft."""
    counts = (
        bronze.filter(is_plausible_time(col("observed_at")))
        .groupBy("observed_at")
        .count()
    )
    gap = col("observed_at") - col("previous.observed_at")
    return with_predecessor(counts, [], "observed_at", keep=gap > threshold_s).select(
        col("previous.observed_at").alias("last_seen_at"),
        col("observed_at").alias("resumed_at"),
        gap.alias("gap_s"),
        col("count").alias("rows_at_resume"),
    )


def find_frequent_identifiers(bronze: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return the aircraft IDs and callsigns that appear in at least ``1 / one_in_n`` of all rows.

    Identifiers repeat so often that map-side partial aggregation leaves little to shuffle.
    That is cheaper than a sketch, which needs a second pass, and the counts are exact.
    """
    identifiers = bronze.unpivot(
        [], ["aircraft_id", "callsign"], "field_name", "field_value"
    )
    return (
        identifiers.filter(col("field_value").isNotNull())
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", _row_count(bronze))
        .filter(col("estimated_rows") * one_in_n >= col("total_rows"))
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = col(field.name)
    is_double = field.dataType == DOUBLE
    has_value = is_present(value) if is_double else value.isNotNull()
    value_or_length = when(
        has_value, length(value) if field.dataType == STRING else value
    )
    return (
        df.groupBy(field.name)
        .count()
        .agg(
            lit(field.name).alias("column_name"),
            _count_rows_where(lit(True)).alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(value.isNotNull() & ~has_value).alias("nan_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(value_or_length).cast("double").alias("min_value"),
            F.max(value_or_length).cast("double").alias("max_value"),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    """Sum the ``count`` column over the pre-aggregated groups that match the condition."""
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def inspect_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest raw rows with Bronze's row count, to monitor the consumer."""
    return get_latest_with_total(Dataset(spark, data_dir).bronze())


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows by cleaning outcome: clean, incomplete, grounded or duplicate."""
    return audit_cleaning(Dataset(spark, data_dir).bronze())


def discarded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that cleaning discards, to trace why a reading is missing from Silver."""
    return find_discarded_rows(Dataset(spark, data_dir).bronze())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of statistics per Bronze column, to detect data drift in the feed."""
    return profile_columns(Dataset(spark, data_dir).bronze())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys with conflicting values, where deduplication loses information."""
    return find_conflicting_duplicates(Dataset(spark, data_dir).bronze())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in Bronze that are longer than three poll intervals."""
    return find_collection_gaps(Dataset(spark, data_dir).bronze())


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hot keys that cause skew: aircraft IDs and callsigns in at least 0.5% of Bronze rows."""
    return find_frequent_identifiers(Dataset(spark, data_dir).bronze())
