"""Compact the small files that streaming writes to Bronze into a few large files per day."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from airtrace import files
from airtrace.dataset import Dataset
from airtrace.functions.clock import observed_date
from airtrace.operators.joins import join_null_safe
from airtrace.schemas import DATED_OBSERVATION, OBSERVATION, OBSERVATION_COLUMNS
from airtrace.scratch import new_scratch_path, temporary_tables
from airtrace.sources.layers import read_layer

DEFAULT_ROWS_PER_FILE = 10_000_000
DEFAULT_ROWS_PER_TASK = 500_000

# Hash partitioning is slightly uneven. Targeting less than the limit avoids tiny overflow files.
_FILL_FACTOR = 0.95


def compact_bronze(
    spark: SparkSession,
    bronze_path: str,
    compacted_path: str,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite the compacted layer with Bronze partitioned by ``utc_date``, and return it.

    Each day's file count scales with its row count, and each file is written by its own task, so
    ``max_rows_per_file`` also bounds writer memory. Rows without a plausible timestamp go to the
    null partition. Bronze is not modified, so its consumer can keep running.
    """
    files.require_disjoint_paths(spark, bronze_path, compacted_path)
    # File path and row index distinguish duplicates and are deterministic across task retries.
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias("origin")
    bronze = read_layer(spark, bronze_path, OBSERVATION).select(
        "*", observed_date(), row_hash
    )
    with temporary_tables(spark) as materialize:
        files_needed = ceil(col("count") / (max_rows_per_file * _FILL_FACTOR))
        file_offset = F.sum("files").over(Window.orderBy("utc_date")) - col("files")
        # There are fewer than 50,000 plausible dates, which bounds the window and the broadcast.
        daily_counts = (
            bronze.groupBy("utc_date").count().withColumn("files", files_needed)
        )
        file_layout = materialize(daily_counts.withColumn("first_file", file_offset))
        source_rows, file_count = (
            file_layout.agg(F.sum("count"), F.sum("files")).fillna(0).first()
        )
        file_id = (
            (col("first_file") + pmod("origin", "files")).cast("int").alias("file")
        )
        # Each writer sorts its whole input, and hash partitioning would give some several files.
        (
            join_null_safe(bronze, broadcast(file_layout), ["utc_date"])
            .select(*DATED_OBSERVATION.names, file_id)
            .repartitionById(max(file_count, 1), "file")
            .drop("file")
            .write.option("partitionOverwriteMode", "static")
            .option("maxRecordsPerFile", max_rows_per_file)
            .parquet(compacted_path, mode="overwrite", partitionBy="utc_date")
        )
    compacted = read_layer(spark, compacted_path, DATED_OBSERVATION)
    written_rows = compacted.count()
    if written_rows != source_rows:
        raise RuntimeError(f"Compaction wrote {written_rows} of {source_rows} rows")
    return compacted


def describe_days(
    compacted: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Return each day's row count, distinct row count, aircraft count and time range.

    ``rows_per_task`` is the target partition size for deduplication and does not affect the result.
    """
    totals = compacted.groupBy("utc_date").agg(
        count("*").alias("row_count"),
        count_distinct("aircraft_id").alias("aircraft"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )
    deduplicated = _distinct_rows(
        compacted.select("utc_date", *OBSERVATION_COLUMNS), rows_per_task
    )
    distinct_counts = deduplicated.groupBy("utc_date").agg(
        count("*").alias("distinct_rows")
    )
    return join_null_safe(totals, distinct_counts, ["utc_date"]).select(
        "utc_date", "row_count", "distinct_rows", "aircraft", "first_at", "last_at"
    )


def _distinct_rows(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Deduplicate rows like ``distinct``, optimized for data with few duplicates.

    The partial aggregation in ``distinct`` would hold each input split in memory while removing
    almost nothing, so rows are first hashed into buckets of about ``rows_per_task`` or fewer.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(math.ceil(df.count() / rows_per_task), parallelism)
    bucketed = df.withColumn(
        "share", pmod(xxhash64(*df.columns), lit(tasks)).cast("int")
    )
    # Only duplicates can skew a bucket. Deduplicate those buckets map-side, not in a single task.
    skewed = (
        bucketed.groupBy("share")
        .count()
        .filter(col("count") > 2 * rows_per_task)
        .collect()
    )
    is_skewed = col("share").isin([row.share for row in skewed])
    balanced = bucketed.filter(~is_skewed).repartitionById(tasks, "share")
    return (
        balanced.distinct()
        .unionByName(bucketed.filter(is_skewed).distinct())
        .drop("share")
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of Bronze and return its per-day statistics."""
    bronze_path = Dataset(spark, data_dir).bronze_path
    return describe_days(
        compact_bronze(spark, bronze_path, new_scratch_path(spark, "compacted"))
    )
