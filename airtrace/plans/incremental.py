"""Incremental layer updates that produce the same result as a full rebuild.

New readings are added to running totals. Aggregates are recomputed only when a correction
replaces an already aggregated reading, or when an earlier update was interrupted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtrace.dataset import Dataset
from airtrace.functions.clock import observed_date
from airtrace.operators.cleaning import to_silver
from airtrace.operators.joins import join_null_safe, semi_join, anti_join
from airtrace.operators.merging import get_reading_upserts, with_merge_action
from airtrace.operators.messages import decode_messages
from airtrace.operators.summary import (
    TRACK_DAY,
    TRACK_TOTAL,
    add_track_days,
    combine_track_days,
    summarize_track_days,
)
from airtrace.schemas import READING_KEY, TRACK, TRACK_KEY
from airtrace.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    temporary_tables,
)
from airtrace.sources.journal import Journal
from airtrace.sources.tables import (
    BY_AIRCRAFT,
    BY_UTC_DATE,
    MergeOnReadTable,
    reading_table,
)

AIRCRAFT_DAY = ("aircraft_id", "utc_date")


def merge_into_silver(
    silver: MergeOnReadTable, observations: DataFrame, materializer: Materializer
) -> DataFrame:
    """Clean raw observations, merge them into Silver and return the inserted and updated rows."""
    incoming = to_silver(observations)
    if silver.exists():
        incoming.persist()
    try:
        return merge_readings(silver, incoming, materializer)
    finally:
        incoming.unpersist()


def merge_readings(
    table: MergeOnReadTable, incoming: DataFrame, materializer: Materializer
) -> DataFrame:
    """Upsert deduplicated readings and return the changed rows with their ``merge_action``.

    A stored reading is replaced only by one that takes precedence over it. Only stored readings
    near the incoming timestamps are scanned, and only the changes are written.
    """
    if not table.exists():
        table.append(incoming)
        return table.read().withColumn("merge_action", lit("inserted"))
    extent = table.extent_of(incoming)
    changes = materializer(
        get_reading_upserts(table.read_around(incoming, extent), incoming)
    )
    is_update = col("merge_action") == "updated"
    table.upsert(changes.filter(is_update), touched=extent.partitions)
    table.append(changes.filter(~is_update), touched=extent.partitions)
    return changes


@dataclass(frozen=True)
class AggregateChanges:
    """The changes from one batch to apply to multi-day aggregates.

    ``added`` aggregates only new readings and can be added to the stored results. It excludes the
    ``recounted`` aircraft, whose results must be recomputed from their full ``history``.
    """

    added: DataFrame
    recounted: DataFrame
    history: DataFrame


@dataclass(frozen=True)
class DailyAggregate:
    """Clean readings and their pre-aggregated subtotals (``digest``) per aircraft and day.

    A maximum or a gap cannot be retracted when a correction replaces its reading. The daily
    subtotals limit the rescan to the affected day instead of all of that aircraft's readings.
    ``summarize_days`` takes readings and the names of any additional grouping columns.
    """

    journal: Journal
    readings: MergeOnReadTable
    digest: MergeOnReadTable
    summarize_days: Callable[..., DataFrame]
    add_up: Callable[[DataFrame], DataFrame]

    def replace(self, readings: DataFrame) -> None:
        """Rebuild both tables from deduplicated readings."""
        self.readings.replace(readings)
        self.digest.replace(self.summarize_days(self.readings.read()))

    @contextmanager
    def merging(
        self, incoming: DataFrame, materializer: Materializer
    ) -> Iterator[AggregateChanges]:
        """Merge deduplicated readings and yield the changes to apply to downstream tables.

        The readings are written to the journal first and merged from there. If the ``with`` block
        fails, the next merge cannot tell which tables include them, so it recomputes their days.
        """
        dated = incoming.select("*", observed_date())
        with self.journal.resuming() as pending_batches, self.journal.entry(
            dated
        ) as batch:
            changes = merge_readings(
                self.readings, batch.drop("utc_date"), materializer
            )
            flagged = changes.withColumn("displaces", col("merge_action") == "updated")
            # Scan the changes once; all later steps read only their daily subtotals.
            daily_changes = materializer(self.summarize_days(flagged, "displaces"))
            added = daily_changes.filter(~col("displaces")).drop("displaces")
            stale_dfs = [daily_changes.filter("displaces"), *pending_batches]
            stale = reduce(
                DataFrame.union, (df.select(*AIRCRAFT_DAY) for df in stale_dfs)
            )
            stale_dates = [
                row.utc_date for row in stale.select("utc_date").distinct().collect()
            ]
            stale = materializer(stale.distinct()) if stale_dates else stale.limit(0)
            self._update_digest(added, stale, stale_dates)
            aircraft = stale.select("aircraft_id")
            if stale_dates:
                added = materializer(anti_join(added, aircraft))
            yield AggregateChanges(
                added, aircraft, semi_join(self.digest.read(), aircraft)
            )

    def _update_digest(
        self, added: DataFrame, stale: DataFrame, stale_dates: list
    ) -> None:
        """Recompute the subtotals of stale days and incrementally update those of other days."""
        extent = self.digest.extent_of(added)
        increments = anti_join(added, stale)
        merged = self.add_up(
            self.digest.look_up(increments, extent).unionByName(increments)
        )
        self.digest.replace_groups(
            added.select(*AIRCRAFT_DAY).union(stale),
            merged.unionByName(self._recount(stale, stale_dates)),
            touched={*extent.partitions, *stale_dates},
        )

    def _recount(self, aircraft_days: DataFrame, dates: list) -> DataFrame:
        readings = self.readings.read_partitions(dates).select("*", observed_date())
        return self.summarize_days(semi_join(readings, aircraft_days))


class IncrementalGold:
    """Silver, daily track subtotals and Gold, kept in sync under one root directory.

    Gold's files also store the sums used to compute mean speeds, which ``gold`` does not expose.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.gold, self._totals = (
            MergeOnReadTable(
                spark, f"{root}/gold", schema, ["aircraft_id"], BY_AIRCRAFT
            )
            for schema in (TRACK, TRACK_TOTAL)
        )
        self._days = DailyAggregate(
            Journal(spark, root),
            reading_table(spark, f"{root}/silver"),
            MergeOnReadTable(
                spark, f"{root}/track_days", TRACK_DAY, AIRCRAFT_DAY, BY_UTC_DATE
            ),
            summarize_track_days,
            add_track_days,
        )

    def rebuild(self, bronze: DataFrame) -> None:
        """Build all three tables from raw observations."""
        self._days.replace(to_silver(bronze))
        self._totals.replace(combine_track_days(self._days.digest.read()))

    def update(self, observations: DataFrame, materializer: Materializer) -> None:
        """Insert, update and delete the tracks affected by new raw observations.

        A reading can only be superseded by one from the same aircraft, so replacing all tracks of
        the affected aircraft also deletes any track that has no readings left.
        """
        with self._days.merging(to_silver(observations), materializer) as changes:
            aircraft = changes.added.select("aircraft_id").union(changes.recounted)
            extent = self._totals.extent_of(aircraft)
            existing = self._totals.look_up(changes.added, extent)
            subtotals = changes.added.unionByName(changes.history).unionByName(
                existing, True
            )
            self._totals.replace_groups(
                aircraft, combine_track_days(subtotals), extent.partitions
            )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into an existing Silver, marking each row as inserted, updated or kept."""
    dataset = Dataset(spark, data_dir)
    silver = reading_table(spark, new_scratch_path(spark, "silver"))
    silver.replace(dataset.silver())
    changes = merge_into_silver(silver, decode_messages(dataset.records()), materialize)
    return with_merge_action(silver.read(), changes, READING_KEY)


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into an existing Gold, showing each track's sightings before and after."""
    dataset = Dataset(spark, data_dir)
    layers = IncrementalGold(spark, new_scratch_path(spark, "lake"))
    layers.rebuild(dataset.bronze())
    previous_sightings = materialize(
        layers.gold.read().select(
            *TRACK_KEY, col("sightings").alias("previous_sightings")
        )
    )
    with temporary_tables(spark) as materializer:
        layers.update(decode_messages(dataset.records()), materializer)
    return join_null_safe(layers.gold.read(), previous_sightings, TRACK_KEY, "left")
