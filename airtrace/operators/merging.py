"""Compute upserts of incoming rows into an existing table. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from airtrace.operators.cleaning import dedup_sort_order
from airtrace.operators.joins import join_null_safe, bloom_semi_join
from airtrace.operators.summary import recency
from airtrace.schemas import OBSERVATION_COLUMNS, READING_KEY, TRACK, TRACK_KEY


def get_reading_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming readings that are new or outrank the existing one, with ``merge_action``.

    Both inputs must have one row per aircraft and second. Exact duplicates are ignored. A Bloom
    filter drops nearly all existing rows without an incoming match before the shuffle.
    """
    incoming_keys = incoming.select(*READING_KEY)
    candidates = bloom_semi_join(existing, incoming_keys).withColumn(
        "is_new", lit(False)
    )
    combined = candidates.unionByName(incoming.withColumn("is_new", lit(True)))
    window = Window.partitionBy(*READING_KEY).orderBy(*dedup_sort_order(), "is_new")
    action = when(lead("is_new").over(window).isNull(), "inserted").otherwise("updated")
    return (
        combined.withColumns(
            {"place": row_number().over(window), "merge_action": action}
        )
        .filter(col("is_new") & (col("place") == 1))
        .select(*OBSERVATION_COLUMNS, "merge_action")
    )


def get_track_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming tracks that are new or no older than the existing, with ``merge_action``."""
    stored_at = col("stored_at")
    existing_times = existing.select(
        *TRACK_KEY, recency(col("last_seen_at")).alias("stored_at")
    )
    action = when(stored_at.isNull(), "inserted").otherwise("updated")
    return (
        join_null_safe(incoming, existing_times, TRACK_KEY, "left")
        .filter(stored_at.isNull() | (recency(col("last_seen_at")) >= stored_at))
        .select(*TRACK.names, action.alias("merge_action"))
    )


def with_merge_action(
    merged: DataFrame, upserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table 'inserted', 'updated' or 'kept'."""
    labelled = join_null_safe(
        merged, upserts.select(*keys, "merge_action"), keys, "left"
    )
    return labelled.fillna({"merge_action": "kept"})


def merge_track_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two summaries of disjoint sets of readings into one row per track.

    Mean speeds are weighted by sightings. The position comes from the most recently seen row,
    with ties going to ``incoming``. Tracks present in only one input are unchanged.
    """
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    weighted = try_divide(
        F.sum(col("avg_speed_ms") * col("sightings")), F.sum("sightings")
    )
    recency_key = struct(recency(col("last_seen_at")), "is_new")
    return combined.groupBy(*TRACK_KEY).agg(
        F.max("max_altitude_m").alias("max_altitude_m"),
        when(count("*") > 1, weighted)
        .otherwise(F.max("avg_speed_ms"))
        .alias("avg_speed_ms"),
        F.sum("sightings").alias("sightings"),
        F.max("last_seen_at").alias("last_seen_at"),
        max_by("last_lat", recency_key).alias("last_lat"),
        max_by("last_lon", recency_key).alias("last_lon"),
    )
