"""Track separation for aircraft that share a transponder address.

This reads from Bronze, because Silver deduplicates by address and second and would drop real
aircraft. Each reading is linked to its lowest-cost successor, and the connected components form
the tracks. The link search is partitioned by time and space, so an address used by thousands of
aircraft at once is distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log1p,
    rank,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from airtrace.dataset import Dataset
from airtrace.functions.callsigns import is_known_callsign
from airtrace.functions.clock import floor_to
from airtrace.functions.geo import distance_between, to_cartesian
from airtrace.functions.logic import any_of
from airtrace.functions.readings import (
    MAX_SPEED_MS,
    POSITION_TOLERANCE_M,
    is_flight_point,
)
from airtrace.operators.cleaning import dedup_sort_order
from airtrace.operators.components import connected_components
from airtrace.operators.joins import join_lookup
from airtrace.operators.ranking import first_per_group
from airtrace.operators.sequences import with_predecessor
from airtrace.operators.spatial import Axis, ground_axes, find_candidate_pairs
from airtrace.schemas import OBSERVATION_COLUMNS
from airtrace.scratch import Materializer, materialize, temporary_tables

_FIX_KEY = ("observed_at", "lon", "lat", "aircraft_id")
_FIX_BITS = 30
_TIME_BUCKET_S = 300
_MAX_LINK_COST = 25.0


def find_shared_addresses(readings: DataFrame) -> DataFrame:
    """Return the ``aircraft_id`` values seen at locations too far apart for a single aircraft.

    A location counts only if the address was seen moving there over several readings, so an
    isolated bad fix does not mark an address as shared.
    """
    time_bucket = floor_to(col("observed_at"), _TIME_BUCKET_S).alias("slot")
    has_moved = any_of(F.min(name) < F.max(name) for name in ("lat", "lon"))
    locations = (
        readings.groupBy("aircraft_id", time_bucket, floor("lat"), floor("lon"))
        .agg(
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
            ((count("*") >= 3) & has_moved).alias("confirmed"),
        )
        .filter("confirmed")
    )
    axes = dict(zip("xyz", to_cartesian(col("lat"), col("lon"))))
    extents = locations.groupBy("aircraft_id", "slot").agg(
        *(
            struct(F.min(v).alias("low"), F.max(v).alias("high")).alias(a)
            for a, v in axes.items()
        )
    )
    elapsed_s = col("slot") - col("previous.slot") + _TIME_BUCKET_S
    speed_violations = []
    for axis in axes:
        current = col(axis)
        previous = col(f"previous.{axis}")
        displacement_m = greatest(
            current["high"] - previous["low"], previous["high"] - current["low"]
        )
        speed_violations.append(
            current["high"] - current["low"] > _TIME_BUCKET_S * MAX_SPEED_MS
        )
        speed_violations.append(displacement_m > elapsed_s * MAX_SPEED_MS)
    conflicts = with_predecessor(
        extents, ["aircraft_id"], "slot", list(axes), any_of(speed_violations)
    )
    return conflicts.select("aircraft_id").distinct()


def separate_tracks(
    bronze: DataFrame, poll_gap_s: int = 75, max_gap_s: int = 600
) -> DataFrame:
    """Assign each distinct airborne reading of a shared address to a track.

    Readings up to ``poll_gap_s`` apart are linked first. The few unmatched endpoints are then
    linked across coverage gaps of up to ``max_gap_s``. A fix with no links forms its own track.
    ``track_id`` is derived from the track's first fix and is stable across runs.
    """
    valid_readings = bronze.filter(is_flight_point())
    with temporary_tables(bronze.sparkSession) as store:
        shared_addresses = store(find_shared_addresses(valid_readings))
        readings = store(
            _assign_node_ids(
                join_lookup(valid_readings, shared_addresses, ["aircraft_id"])
            )
        )
        # Duplicates of a fix come from the same aircraft, so only the top-ranked one is linked.
        components = _find_track_components(
            readings.filter("is_best").drop("is_best"), poll_gap_s, max_gap_s, store
        )
        labelled = materialize(
            join_lookup(readings, components, ["node"], "left").select(
                *OBSERVATION_COLUMNS, coalesce("component", "node").alias("chain")
            )
        )
    first_fix = F.min(struct("observed_at", xxhash64(*_FIX_KEY).alias("fix")))
    tracks = labelled.groupBy("chain").agg(
        format_string("%d-%016x", first_fix["observed_at"], first_fix["fix"]).alias(
            "track_id"
        ),
        count("*").alias("track_readings"),
    )
    return join_lookup(labelled, materialize(tracks), ["chain"]).select(
        *OBSERVATION_COLUMNS, "track_id", "track_readings"
    )


def _assign_node_ids(readings: DataFrame) -> DataFrame:
    """Drop exact duplicates, add a ``node`` ID per fix and flag its top reading as ``is_best``.

    Node IDs increase with time, so most of a track is contracted within a single task.
    """
    timestamp_window = Window.partitionBy("observed_at")
    fix_window = timestamp_window.orderBy(*_FIX_KEY[1:])
    dedup_window = timestamp_window.orderBy(*_FIX_KEY[1:], *dedup_sort_order())
    return readings.distinct().withColumns(
        {
            "node": shiftleft("observed_at", _FIX_BITS) + dense_rank().over(fix_window),
            "is_best": row_number().over(dedup_window) == rank().over(fix_window),
        }
    )


def _find_track_components(
    fixes: DataFrame, poll_gap_s: int, max_gap_s: int, store: Materializer
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one link."""
    # Receivers without a fix report latitude and longitude 0, so exclude that position from linking.
    valid_fixes = fixes.filter((col("lat") != 0) | (col("lon") != 0))
    short_links = store(_mutual_best_links(valid_fixes, valid_fixes, 1, poll_gap_s))
    ends, starts = (
        valid_fixes.join(
            short_links.select(col(side).alias("node")), "node", "left_anti"
        )
        for side in ("src", "dst")
    )
    links = short_links.union(_mutual_best_links(ends, store(starts), 0, max_gap_s))
    return connected_components(links, keep=store)


def _mutual_best_links(
    sources: DataFrame, targets: DataFrame, min_gap_s: int, max_gap_s: int
) -> DataFrame:
    """Return one-to-one edges, keeping the lowest-cost edge per source and then per target."""
    search_radius_m = (
        least(col("speed_ms") * 1.5, lit(MAX_SPEED_MS)) * max_gap_s
        + POSITION_TOLERANCE_M
    )
    axes = [
        Axis(col("observed_at"), 0, max_gap_s, 3 * max_gap_s),
        Axis(F.hash("aircraft_id"), 0, 0, 1),
        *ground_axes(search_radius_m, 4 * MAX_SPEED_MS * max_gap_s),
    ]
    a, b = col("a"), col("b")
    candidates = (
        find_candidate_pairs(sources, targets, axes)
        .filter((a["aircraft_id"] == b["aircraft_id"]) & (a["node"] != b["node"]))
        .filter((b["observed_at"] - a["observed_at"]).between(min_gap_s, max_gap_s))
        .select(
            a["node"].alias("src"),
            b["node"].alias("dst"),
            _link_cost(a, b).alias("cost"),
            xxhash64(a.dropFields("node"), b.dropFields("node")).alias("tie_break"),
        )
        .filter(col("cost") <= _MAX_LINK_COST)
    )
    order = [asc("cost"), asc("tie_break")]
    best_outgoing = first_per_group(candidates, ["src"], order)
    return first_per_group(best_outgoing, ["dst"], order).select("src", "dst")


def _link_cost(a: Column, b: Column) -> Column:
    """Return the cost of linking ``a`` to ``b``, normalizing errors by typical flight variation.

    The time gap is also penalized, so that a link does not skip an intermediate reading.
    """
    elapsed_s = b["observed_at"] - a["observed_at"]
    expected_m = (a["speed_ms"] + b["speed_ms"]) / 2 * elapsed_s
    distance_cost = F.abs(distance_between(a, b) - expected_m) / (
        100 + 0.05 * expected_m
    )
    altitude_cost = F.abs(b["altitude_m"] - a["altitude_m"]) / (50 + 5 * elapsed_s)
    speed_cost = F.abs(b["speed_ms"] - a["speed_ms"]) / (5 + 0.2 * elapsed_s)
    callsigns_known = is_known_callsign(a["callsign"]) & is_known_callsign(
        b["callsign"]
    )
    callsign_cost = when(
        callsigns_known & (a["callsign"] != b["callsign"]), 10
    ).otherwise(0)
    country_cost = when(a["country"] != b["country"], 2).otherwise(0)
    return (
        distance_cost
        + altitude_cost
        + speed_cost
        + callsign_cost
        + country_cost
        + 5 * log1p(elapsed_s / 15)
    )


def shared_id_track_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the readings of each shared address with one track ID per physical flight."""
    return separate_tracks(Dataset(spark, data_dir).bronze())
