"""Parquet tables that are updated in place. Each table supports only one writer at a time.

A ``PartitionedTable`` is a plain partitioned directory that any reader can open; an update
rewrites the affected partitions. A ``MergeOnReadTable`` writes only the changed rows and is read
with ``read_layer``. Neither kind of write is atomic, so all-or-nothing changes go through a
journal, and the next writer completes any that were interrupted.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct, when
from pyspark.sql.types import DataType, StructField, StructType

from airtrace import files
from airtrace.functions.clock import HOUR_S, floor_to, is_plausible_time, utc_date
from airtrace.operators.joins import semi_join, anti_join, bloom_semi_join
from airtrace.operators.sequences import to_hourly_intervals, may_overlap
from airtrace.schemas import (
    BIGINT,
    DATE,
    INT,
    OBSERVATION,
    READING_KEY,
    TRACK,
    TRACK_KEY,
)
from airtrace.sources.journal import Journal
from airtrace.sources.layers import MissingLayerError, appending
from airtrace.sources.revisions import read_revisions, revisions_folder, apply_revisions

# Maps the existing rows of the affected partitions to their new contents.
Transform = Callable[[DataFrame], DataFrame]

AIRCRAFT_BUCKETS = 8

# Compact a partition once it exceeds the file count expected for its size by more than this.
_MAX_EXTRA_FILES = 64
_SMALL_FILE_BYTES = 8 * 2**20

# Compact revisions into their base partition once they exceed this fraction of its size.
_MAX_REVISED_FRACTION = 0.2
_NEGLIGIBLE_BYTES = 2**20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A rebuild deletes these markers along with the old table and writes one on completion.
_COMPLETION_MARKERS = ("_mergeable", "_SUCCESS")


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec, with an optional ``time`` column that files are sorted by.

    The spec must not change during the table's lifetime. If ``time`` is set, its hour must
    determine the partition.
    """

    column: str
    kind: DataType
    value: Callable[[], Column]
    time: str | None = None


def by_day_of(time: str) -> Partitioning:
    """Partition by UTC date of an epoch-second column; implausible times map to null."""
    return Partitioning("utc_date", DATE, lambda: utc_date(col(time)), time)


def by_hour_of(time: str) -> Partitioning:
    """Partition by start of hour in epoch seconds; implausible times map to null."""

    def hour_start() -> Column:
        return when(is_plausible_time(col(time)), floor_to(col(time), HOUR_S))

    return Partitioning("hour_start", BIGINT, hour_start, time)


PERIODS = {"day": by_day_of, "hour": by_hour_of}

BY_UTC_DATE = Partitioning("utc_date", DATE, lambda: col("utc_date"))
BY_AIRCRAFT = Partitioning(
    "bucket", INT, lambda: pmod(F.hash("aircraft_id"), lit(AIRCRAFT_BUCKETS))
)


@dataclass(frozen=True)
class Extent:
    """The partition values and time predicate that cover a set of rows, used to prune scans."""

    partitions: list
    times: Column


@dataclass(frozen=True)
class PartitionedTable:
    """Writer-side handle to a table. Other readers should use ``read_layer``.

    A table that was never written reads as empty; one whose rebuild failed raises an error.
    ``upsert`` and ``append_new`` match existing rows on ``key``.

    Finding the affected partitions takes a pass over the input. Callers that already know them
    can pass ``extent`` or ``touched``, which must cover every input row and may cover more.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partitioning: Partitioning

    def exists(self) -> bool:
        """Return whether the table has been written."""
        if not files.exists(self.spark, self.path):
            return False
        if not any(
            files.exists(self.spark, f"{self.path}/{m}") for m in _COMPLETION_MARKERS
        ):
            raise MissingLayerError(
                f"The table at {self.path} was never completely written"
            )
        return True

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(lit(True))

    def read_partitions(self, values: list) -> DataFrame:
        """Read only the partitions with the given values."""
        return self._scan(self._is_one_of(values))

    def extent_of(self, df: DataFrame) -> Extent:
        """Compute the extent of ``df`` in one pass, for reuse across reads and writes."""
        time = self.partitioning.time
        if time is None:
            return Extent(self._partitions_of(df), lit(True))
        hourly = to_hourly_intervals(df.select(time, time)).withColumn(
            time, col("first")
        )
        intervals = hourly.withColumn("partition", self.partitioning.value()).collect()
        partitions = list({interval.partition for interval in intervals})
        return Extent(partitions, may_overlap(intervals, col(time), col(time)))

    def read_around(self, df: DataFrame, extent: Extent | None = None) -> DataFrame:
        """Read the partitions ``df`` falls in, filtered to its time ranges if time-partitioned."""
        if not self.exists():
            return self.read()
        extent = extent or self.extent_of(df)
        return self.read_partitions(extent.partitions).filter(extent.times)

    def read_overlapping(self, intervals: DataFrame, start_col: str) -> DataFrame:
        """Read rows that may overlap ``intervals``, from a table partitioned by end time.

        ``intervals`` has two columns: first and last second. Open-ended rows are included.
        """
        if not self.exists():
            return self.read()
        end_col = self.partitioning.time
        column = col(self.partitioning.column)
        earliest = intervals.select(
            greatest(F.min(intervals[0]), lit(0)).alias(end_col)
        )
        existing = self._scan(
            (column >= lit(*self._partitions_of(earliest))) | column.isNull()
        )
        hourly = to_hourly_intervals(intervals.toDF("first", "last").dropna()).collect()
        return existing.filter(may_overlap(hourly, col(start_col), col(end_col)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._writer(self._arranged(df), "static").parquet(self.path)
        self._mark_whole()

    def append(
        self,
        df: DataFrame,
        spare_files: int = _MAX_EXTRA_FILES,
        touched: Collection = (),
    ) -> None:
        """Append rows as new files, then compact any affected partitions that are fragmented."""
        touched = (touched or self._partitions_of(df)) if self.exists() else []
        self._prepare_to_write()
        appending(self._writer(self._arranged(df))).parquet(self.path)
        self._compact(touched, spare_files)

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table yet, without modifying existing files."""
        keys = df.select(*self.key)
        existing_keys = bloom_semi_join(self.read_around(df).select(*self.key), keys)
        self._prepare_to_write()
        appending(self._writer(self._arranged(anti_join(df, existing_keys)))).parquet(
            self.path
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Key matching is null-safe."""
        keys = df.select(*self.key)
        self.rewrite(df, lambda existing: anti_join(existing, keys).unionByName(df))

    def rewrite(
        self, scope: DataFrame, transform: Transform, once_as: str | None = None
    ) -> None:
        """Apply ``transform`` to the partitions that the rows of ``scope`` fall in.

        The transform must keep its output within those partitions and must not leave any of them
        empty. It must also be idempotent, unless ``once_as`` provides an idempotency key: a
        rewrite whose key has already been applied is skipped.
        """
        entry_name = None if once_as is None else f"named-{quote(once_as, safe='')}"
        if entry_name is None and not self.exists():
            self.append(transform(self.read()))
        elif touched := self._partitions_of(scope):
            existing = self.read_partitions(touched)
            if entry_name is None or not self._journal.is_applied(entry_name):
                self._commit(self._arranged(transform(existing)), entry_name)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.path)

    def _partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values: at most one per bucket or plausible period."""
        return [
            row[0] for row in df.select(self.partitioning.value()).distinct().collect()
        ]

    def _is_one_of(self, values: Collection) -> Column:
        column = col(self.partitioning.column)
        predicate = column.isin([value for value in values if value is not None])
        return predicate | column.isNull() if None in values else predicate

    def _usage(self, folder: str, value: object) -> tuple[int, int]:
        path = f"{folder}/{self.partitioning.column}={_NULL_PARTITION if value is None else value}"
        return (
            files.get_disk_usage(self.spark, path)
            if files.exists(self.spark, path)
            else (0, 0)
        )

    def _is_untidy(self, value: object, spare_files: int) -> bool:
        file_count, size = self._usage(self.path, value)
        return file_count - size // _SMALL_FILE_BYTES > spare_files

    def _compact(
        self, touched: Collection, spare_files: int = _MAX_EXTRA_FILES
    ) -> None:
        if to_compact := [
            value for value in touched if self._is_untidy(value, spare_files)
        ]:
            self._commit(self._arranged(self.read_partitions(to_compact)))

    def _commit(self, change: DataFrame, entry_name: str | None = None) -> None:
        self._prepare_to_write()
        with self._journal.entry(change, entry_name) as staged:
            self._publish(staged)

    def _prepare_to_write(self) -> None:
        if self.exists():
            self._finish_interrupted()
        else:
            self._mark_whole()

    def _mark_whole(self) -> None:
        files.touch(self.spark, f"{self.path}/{_COMPLETION_MARKERS[0]}")

    def _finish_interrupted(self) -> None:
        column = self.partitioning.column
        visible_count, partition_count = (
            files.count_matches(self.spark, f"{self.path}/{pattern}")
            for pattern in ("[^_.]*", f"{column}=*")
        )
        if visible_count != partition_count:
            raise ValueError(
                f"{self.path} is not divided by {column} and cannot be merged into"
            )
        with self._journal.resuming() as pending_changes:
            for change in pending_changes:
                self._publish(change)

    def _publish(self, change: DataFrame) -> None:
        self._overwrite_partitions(change)

    def _overwrite_partitions(self, prepared_df: DataFrame) -> None:
        self._writer(prepared_df).parquet(self.path)

    def _arranged(self, df: DataFrame, *extra: str) -> DataFrame:
        """Rebalance and sort for writing: one file per small partition, many tasks if skewed."""
        column = self.partitioning.column
        time = self.partitioning.time
        df = df.select(*self.schema.names, *extra).withColumn(
            column, self.partitioning.value()
        )
        return df.hint("rebalance", column).sortWithinPartitions(
            column, time or self.key[0]
        )

    def _writer(
        self, prepared_df: DataFrame, overwrite_mode: str = "dynamic"
    ) -> DataFrameWriter:
        writer = prepared_df.write.partitionBy(self.partitioning.column).mode(
            "overwrite"
        )
        return writer.option("partitionOverwriteMode", overwrite_mode)

    def _stored_schema(self) -> StructType:
        column = StructField(self.partitioning.column, self.partitioning.kind)
        return StructType(
            [*(field for field in self.schema if field.name != column.name), column]
        )

    def _scan(self, partition_filter: Column) -> DataFrame:
        if not self.exists():
            # The optimizer recognizes this as an empty relation and eliminates joins against it.
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(nulls).limit(0)
        self._finish_interrupted()
        df = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        return df.filter(partition_filter).select(*self.schema.names)


class MergeOnReadTable(PartitionedTable):
    """A table for frequent small updates, whose cost scales with the change, not the table size.

    Changed rows are appended as revisions. A partition is compacted only once its revisions grow
    large relative to it. ``key`` must determine the partition but does not have to be unique.
    """

    def look_up(self, keys: DataFrame, extent: Extent | None = None) -> DataFrame:
        """Return the rows matching the given keys."""
        return semi_join(self.read_around(keys, extent), keys.select(*self.key))

    def upsert(self, df: DataFrame, touched: Collection = ()) -> None:
        """Upsert one row per key. Not atomic: a failure may leave only some rows updated."""
        if not self.exists():
            self.append(df)
        elif touched := touched or self._partitions_of(df):
            self._finish_interrupted()
            self._publish(
                self._revisions_of(df.withColumn("_deleted", lit(False))), touched
            )
            self._compact(touched)

    def replace_groups(
        self, keys: DataFrame, df: DataFrame, touched: Collection = ()
    ) -> None:
        """Replace all rows matching ``keys`` with ``df`` in a single commit."""
        if not self.exists():
            self._commit(self._arranged(df))
        elif touched := touched or self._partitions_of(keys):
            tombstones = keys.select(*self.key, lit(True).alias("_deleted")).distinct()
            inserts = df.withColumn("_deleted", lit(False))
            self._commit(self._revisions_of(inserts.unionByName(tombstones, True)))
            self._compact(touched)

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, writing only the differences."""
        added = anti_join(new_df, old_df)
        self.replace_groups(added.unionByName(anti_join(old_df, new_df)), added)

    def _revisions_of(self, df: DataFrame) -> DataFrame:
        return self._arranged(
            df.withColumn("_key", struct(*self.key)), "_key", "_deleted"
        )

    def _revisions(self) -> DataFrame | None:
        key_schema = StructType([self.schema[name] for name in self.key])
        return read_revisions(self.spark, self.path, self._stored_schema(), key_schema)

    def _publish(self, change: DataFrame, touched: Collection = ()) -> None:
        column = self.partitioning.column
        folder = revisions_folder(self.path)
        revisions = self._revisions()
        if "_key" in change.columns:
            if revisions is not None:
                values = touched or [
                    row[0] for row in change.select(column).distinct().collect()
                ]
                revisions = revisions.filter(self._is_one_of(values))
            max_revision = revisions and revisions.agg(F.max("_revision")).first()[0]
            versioned = change.withColumn(
                "_revision", lit((max_revision or 0) + 1).cast(BIGINT)
            )
            appending(self._writer(versioned)).parquet(folder)
            return
        self._overwrite_partitions(change)
        if revisions is not None:
            # Overwrite compacted revisions with placeholders; rows without a _revision are ignored.
            placeholders = change.select(column, struct(*self.key).alias("_key"))
            self._writer(placeholders.dropDuplicates([column])).parquet(folder)

    def _is_untidy(self, value: object, spare_files: int) -> bool:
        file_count, size = self._usage(revisions_folder(self.path), value)
        max_size = max(
            _MAX_REVISED_FRACTION * self._usage(self.path, value)[1], _NEGLIGIBLE_BYTES
        )
        return size > max_size or super()._is_untidy(value, spare_files - file_count)

    def _scan(self, partition_filter: Column) -> DataFrame:
        base_df = super()._scan(partition_filter)
        revisions = self._revisions()
        return apply_revisions(
            base_df, revisions and revisions.filter(partition_filter)
        )


def reading_table(
    spark: SparkSession, path: str, period: str = "day"
) -> MergeOnReadTable:
    """Return a table of one reading per aircraft and second, partitioned by 'day' or 'hour'."""
    return MergeOnReadTable(
        spark, path, OBSERVATION, READING_KEY, PERIODS[period]("observed_at")
    )


def track_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table of one summary per aircraft, callsign and country, bucketed by aircraft."""
    return PartitionedTable(spark, path, TRACK, TRACK_KEY, BY_AIRCRAFT)
