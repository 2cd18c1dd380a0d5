"""Load strategies for serving Gold: overwrite, upsert, or merge into lifetime totals."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airtrace.dataset import Dataset
from airtrace.operators.merging import (
    merge_track_totals,
    get_track_upserts,
    with_merge_action,
)
from airtrace.schemas import TRACK, TRACK_KEY
from airtrace.scratch import Materializer, materialize, new_scratch_path
from airtrace.sources.layers import read_layer
from airtrace.sources.serving import ServingTable
from airtrace.sources.tables import PartitionedTable, track_table

log = logging.getLogger(__name__)


def export_gold(spark: SparkSession, gold_path: str, serving: ServingTable) -> int:
    """Overwrite the serving table with the stored Gold layer and return the row count.

    If Gold is missing, this fails before the table is modified.
    """
    gold = read_layer(spark, gold_path, TRACK)
    row_count = gold.count()
    log.info("Exporting %d tracks to the serving table", row_count)
    serving.replace(gold)
    return row_count


def upsert_gold(
    gold: DataFrame, serving: ServingTable, materializer: Materializer = materialize
) -> DataFrame:
    """Upsert the tracks that are new or at least as recent as the served ones, and return them.

    Tracks missing from Gold are retained, so Gold can have a shorter retention than the table.
    """
    changes = materializer(get_track_upserts(serving.read(), gold))
    serving.upsert(changes.select(*TRACK.names))
    return changes


def add_to_history(gold: DataFrame, history: PartitionedTable, batch_name: str) -> None:
    """Merge a summary of new readings into the lifetime totals. Idempotent per ``batch_name``."""
    history.rewrite(
        gold, lambda existing: merge_track_totals(existing, gold), once_as=batch_name
    )


def load_served_tracks(dataset: Dataset) -> PartitionedTable:
    """Load the dataset's served tracks into a new scratch table and return it."""
    table = track_table(dataset.spark, new_scratch_path(dataset.spark, "tracks"))
    table.replace(dataset.served_tracks())
    return table


def serving_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Gold into the serving table, marking each track as inserted, updated or kept."""
    dataset = Dataset(spark, data_dir)
    serving = load_served_tracks(dataset)
    changes = upsert_gold(dataset.gold(), serving)
    return with_merge_action(serving.read(), changes, TRACK_KEY)


def track_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current Gold into the previous load and return lifetime totals per track."""
    dataset = Dataset(spark, data_dir)
    history = load_served_tracks(dataset)
    add_to_history(materialize(dataset.gold()), history, batch_name="bronze")
    return history.read()
