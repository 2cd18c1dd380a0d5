"""Full refresh: Bronze to Silver to Gold to the serving table.

Each stage reads the stored upstream layer and overwrites its own output, so a failed stage
stops the downstream ones and a rerun replaces any partial output.
"""

import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from airtrace import files
from airtrace.dataset import Dataset
from airtrace.operators.cleaning import to_silver
from airtrace.operators.summary import summarize_tracks
from airtrace.plans.serving import export_gold, load_served_tracks
from airtrace.schemas import OBSERVATION, TRACK
from airtrace.scratch import new_scratch_path
from airtrace.sources.layers import read_layer, replace_layer
from airtrace.sources.serving import ServingTable
from airtrace.sources.tables import reading_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Storage paths of the Bronze, Silver and Gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake with each layer in a subdirectory of ``root``."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


@dataclass(frozen=True)
class CleaningCounts:
    """Input and output row counts of a Silver rebuild."""

    raw_rows: int
    clean_rows: int

    @property
    def discarded_rows(self) -> int:
        """The total number of incomplete, grounded and duplicate rows."""
        return self.raw_rows - self.clean_rows


def rebuild_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, period: str | None = None
) -> CleaningCounts:
    """Overwrite Silver with the cleaned Bronze data and return the row counts.

    A ``period`` of 'day' or 'hour' partitions the layer at the cost of a second shuffle.
    Partitioning is required for later incremental merges. The counts come from Parquet
    footers, so they scan no columns and, unlike task metrics, are not inflated by retries.
    """
    files.require_disjoint_paths(spark, bronze_path, silver_path)
    bronze = read_layer(spark, bronze_path, OBSERVATION)
    if period:
        table = reading_table(spark, silver_path, period)
        table.replace(to_silver(bronze))
        silver = table.read()
    else:
        silver = replace_layer(to_silver(bronze), silver_path)
    counts = CleaningCounts(bronze.count(), silver.count())
    log.info(
        "Silver rebuilt: %d raw rows, %d clean, %d discarded",
        counts.raw_rows,
        counts.clean_rows,
        counts.discarded_rows,
    )
    return counts


def rebuild_gold(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Overwrite Gold with track summaries of the stored Silver layer and read it back."""
    files.require_disjoint_paths(spark, silver_path, gold_path)
    return replace_layer(
        summarize_tracks(read_layer(spark, silver_path, OBSERVATION)), gold_path
    )


def refresh(
    spark: SparkSession, lake: Lake, serving: ServingTable | None = None
) -> CleaningCounts:
    """Rebuild Silver, then Gold, then the serving table if one is given."""
    counts = rebuild_silver(spark, lake.bronze, lake.silver)
    rebuild_gold(spark, lake.silver, lake.gold)
    if serving is not None:
        export_gold(spark, lake.gold, serving)
    return counts


def reconcile_layers(
    spark: SparkSession, lake: Lake, serving: ServingTable
) -> DataFrame:
    """Return one row of reconciliation metrics per stored layer.

    After a refresh, Silver, Gold and the serving table differ only in ``row_count``.
    """
    one, sightings = lit(1), col("sightings")
    layer_metrics = [
        _describe_layer(
            "bronze", read_layer(spark, lake.bronze, OBSERVATION), one, "observed_at"
        ),
        _describe_layer(
            "silver", read_layer(spark, lake.silver, OBSERVATION), one, "observed_at"
        ),
        _describe_layer(
            "gold", read_layer(spark, lake.gold, TRACK), sightings, "last_seen_at"
        ),
        _describe_layer("serving", serving.read(), sightings, "last_seen_at"),
    ]
    return reduce(DataFrame.unionByName, layer_metrics)


def create_scratch_lake(dataset: Dataset) -> Lake:
    """Return a lake using the dataset's Bronze, with Silver and Gold in a new scratch directory."""
    return replace(
        Lake.under(new_scratch_path(dataset.spark, "lake")), bronze=dataset.bronze_path
    )


def _describe_layer(
    layer: str, df: DataFrame, observation_count: Column, time_col: str
) -> DataFrame:
    return df.agg(
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        count_distinct("aircraft_id").alias("aircraft"),
        coalesce(F.sum(observation_count), lit(0)).alias("observations"),
        F.max(time_col).alias("newest_at"),
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return Silver: the complete, airborne and deduplicated readings."""
    lake = create_scratch_lake(Dataset(spark, data_dir))
    rebuild_silver(spark, lake.bronze, lake.silver)
    return read_layer(spark, lake.silver, OBSERVATION)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one summary per track: altitude, speed, sightings and last position."""
    lake = create_scratch_lake(Dataset(spark, data_dir))
    rebuild_silver(spark, lake.bronze, lake.silver)
    return rebuild_gold(spark, lake.silver, lake.gold)


def gold_to_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold and overwrite the dashboard's serving table with it."""
    dataset = Dataset(spark, data_dir)
    serving = load_served_tracks(dataset)
    refresh(spark, create_scratch_lake(dataset), serving)
    return serving.read()


def layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh everything downstream of Bronze and return one reconciliation row per layer."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    serving = load_served_tracks(dataset)
    refresh(spark, lake, serving)
    return reconcile_layers(spark, lake, serving)
