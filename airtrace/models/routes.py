"""Detection of common routes by density-peak clustering of flight shapes.

A shape is a fixed number of equally spaced waypoints along a leg, so it is independent of speed
and polling rate. The distance between two shapes is the maximum distance between corresponding
waypoints. To avoid comparing flights pairwise, near-identical ones are first aggregated into grid
buckets, and buckets are compared only if they start and end in neighbouring cells.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    ceil,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    get,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from airtrace.dataset import Dataset
from airtrace.functions.geo import distance_between, to_cartesian
from airtrace.functions.logic import all_of
from airtrace.functions.readings import max_plausible_distance_m
from airtrace.operators.columns import with_columns_evaluated_once
from airtrace.operators.joins import join_lookup, join_null_safe
from airtrace.operators.legs import LEG_GAP_S
from airtrace.operators.ranking import first_per_group
from airtrace.operators.sequences import day_window, cumulative_window, with_neighbours
from airtrace.operators.spatial import Axis, find_candidate_pairs
from airtrace.schemas import MEASURES, PATH_KEY
from airtrace.scratch import Materializer, materialize, temporary_tables

WAYPOINTS = 9

_LEG_KEY = ["aircraft_id", "started_at"]
_FIRST = 0
_MIDDLE = WAYPOINTS // 2
_LAST = WAYPOINTS - 1

# A leg with a higher fraction of implausible steps indicates multiple aircraft sharing an address.
_MAX_JUMP_FRACTION = 0.25


def leg_shapes(points: DataFrame, min_length_m: float) -> DataFrame:
    """Return each leg with its ``length_m`` and ``shape``, an array of Earth-centred coordinates.

    Implausible steps contribute no length or waypoints, so a bad fix does not distort the shape.
    The shape is null for legs that are too short or have too many implausible steps.
    """
    steps = _with_step_distances(points)
    spacing_m = col("length_m") / _LAST
    flown_m = col("flown_m")
    step_m = col("step_m")
    # The epsilon makes both adjacent steps emit a boundary waypoint, so rounding cannot drop it.
    first = ceil((flown_m - step_m) / spacing_m - 1e-6)
    last = floor(flown_m / spacing_m + 1e-6)
    has_shape = (col("length_m") >= min_length_m) & (
        col("jump_share") <= _MAX_JUMP_FRACTION
    )
    waypoint_indices = when(
        has_shape & (step_m > 0), when(first <= last, sequence(first, last))
    )

    previous_weight = try_divide(flown_m - col("number") * spacing_m, step_m)
    current_xyz = to_cartesian(col("lat"), col("lon"))
    previous_xyz = to_cartesian(col("previous.lat"), col("previous.lon"))
    candidates = (
        steps.withColumn("number", explode_outer(waypoint_indices))
        .filter(col("number").isNotNull() | col("previous").isNull())
        .withColumn(
            "waypoint",
            array(
                *(
                    b + (a - b) * previous_weight
                    for a, b in zip(previous_xyz, current_xyz)
                )
            ),
        )
    )
    waypoints = [
        F.min(when(col("number") == n, col("waypoint"))) for n in range(WAYPOINTS)
    ]
    return candidates.groupBy(*PATH_KEY, "started_at", "ended_at", "length_m").agg(
        when(count("number") > 0, array(*waypoints)).alias("shape")
    )


def find_routes(
    shapes: DataFrame, tolerance_m: float, min_flights: int, store: Materializer
) -> DataFrame:
    """Return the ``route_id`` and mean ``shape`` of each route.

    A bucket's density is the number of flights within the tolerance. A route is a bucket whose
    density is at least ``min_flights`` and is the highest of all buckets within the tolerance.
    """
    cells = [
        floor(col("shape")[n][axis] / (tolerance_m / 2))
        for n in (_FIRST, _MIDDLE, _LAST)
        for axis in range(3)
    ]
    bucketed_shapes = shapes.filter(col("shape").isNotNull()).select(
        xxhash64(*cells).alias("route_id"), lit(1).alias("flights"), "shape"
    )
    buckets = store(_mean_shapes(bucketed_shapes))
    neighbours = store(
        _join_on_endpoints(buckets, buckets, tolerance_m)
        .filter(col("deviation_m") <= tolerance_m)
        .select("a.route_id", col("b.route_id").alias("rival"), "b.flights")
    )
    densities = (
        neighbours.groupBy("route_id").agg(F.sum("flights")).toDF("rival", "density")
    )
    peaks = (
        neighbours.join(densities.filter(col("density") >= min_flights), "rival")
        .groupBy("route_id")
        .agg(F.max(struct("density", "rival"))["rival"].alias("densest"))
        .filter(col("densest") == col("route_id"))
    )
    peak_neighbours = neighbours.join(peaks, "route_id", "left_semi")
    return _mean_shapes(
        peak_neighbours.join(buckets.drop("flights").toDF("rival", "shape"), "rival")
    )


def assign_routes(
    points: DataFrame, tolerance_m: float = 20_000.0, min_flights: int = 3
) -> DataFrame:
    """Assign each leg a ``status`` and the closest route with matching endpoints.

    'on_route' legs stay within the tolerance of the route throughout, and ``route_flights``
    counts them. 'stray' legs deviate between the endpoints, due to a detour or a long hold.
    'unrouted' legs match no route's endpoints. 'shapeless' legs are shorter than twice the
    tolerance or have too many implausible steps.
    """
    shapes = materialize(leg_shapes(points, min_length_m=2 * tolerance_m))
    valid_shapes = shapes.filter(col("shape").isNotNull()).select(*_LEG_KEY, "shape")
    with temporary_tables(points.sparkSession) as store:
        routes = store(find_routes(shapes, tolerance_m, min_flights, store))
        candidates = _join_on_endpoints(valid_shapes, routes, tolerance_m).select(
            "a.aircraft_id", "a.started_at", "b.route_id", "deviation_m"
        )
        best_matches = materialize(
            first_per_group(candidates, _LEG_KEY, [asc("deviation_m"), asc("route_id")])
        )
    is_on_route = col("deviation_m") <= tolerance_m
    route_counts = best_matches.groupBy("route_id").agg(
        count_if(is_on_route).alias("route_flights")
    )
    status = (
        when(col("shape").isNull(), "shapeless")
        .when(col("route_id").isNull(), "unrouted")
        .when(is_on_route, "on_route")
        .otherwise("stray")
    )
    return shapes.join(
        join_lookup(best_matches, route_counts, ["route_id"]), _LEG_KEY, "left"
    ).select(
        *PATH_KEY,
        "started_at",
        "ended_at",
        "length_m",
        status.alias("status"),
        "route_id",
        "route_flights",
        "deviation_m",
    )


def _with_step_distances(points: DataFrame) -> DataFrame:
    """Add each point's distance from the previous point, cumulative distance and leg totals."""
    time = col("observed_at")
    previous = col("previous")
    current = struct("observed_at", "lat", "lon", "speed_ms")
    piece_key = [*PATH_KEY, "day", "piece"]
    # A piece is the part of a leg within one day. Pieces continuing from the previous day get ID -1.
    piece_id = F.max(when(previous.isNull(), time).otherwise(-1))
    steps = (
        with_neighbours(points, PATH_KEY, LEG_GAP_S, ["lat", "lon", "speed_ms"])
        .withColumn("step_m", distance_between(previous, current))
        .withColumn(
            "is_jump", col("step_m") > max_plausible_distance_m(previous, current)
        )
        .withColumn("step_m", when(~col("is_jump"), col("step_m")).otherwise(0.0))
        .withColumn("piece", piece_id.over(cumulative_window(day_window(PATH_KEY))))
        .withColumn(
            "flown_m",
            F.sum("step_m").over(
                cumulative_window(Window.partitionBy(*piece_key).orderBy(time))
            ),
        )
    )
    leg_window = Window.partitionBy(*PATH_KEY, "started_at")
    running_leg_window = cumulative_window(leg_window.orderBy("day"))
    running_path_window = cumulative_window(
        Window.partitionBy(*PATH_KEY).orderBy("last_at")
    )
    pieces = (
        steps.groupBy(*piece_key)
        .agg(
            F.max(time).alias("last_at"),
            F.sum("step_m").alias("piece_m"),
            count_if("is_jump").alias("jumps"),
            count("*").alias("points"),
        )
        .withColumn("started_at", F.max("piece").over(running_path_window))
        .select(
            *piece_key,
            "started_at",
            F.max("last_at").over(leg_window).alias("ended_at"),
            F.sum("piece_m").over(leg_window).alias("length_m"),
            (F.sum("jumps").over(leg_window) / F.sum("points").over(leg_window)).alias(
                "jump_share"
            ),
            (F.sum("piece_m").over(running_leg_window) - col("piece_m")).alias(
                "before_m"
            ),
        )
    )
    steps_with_totals = join_null_safe(steps, pieces, piece_key)
    return steps_with_totals.withColumn("flown_m", col("before_m") + col("flown_m"))


def _mean_shapes(df: DataFrame) -> DataFrame:
    """Return the total ``flights`` and flight-weighted mean ``shape`` for each ``route_id``."""
    shape = col("shape")
    weight = col("flights")
    total = F.sum("flights")
    waypoints = (
        array(*(F.sum(shape[n][axis] * weight) / total for axis in range(3)))
        for n in range(WAYPOINTS)
    )
    return df.groupBy("route_id").agg(
        total.alias("flights"), array(*waypoints).alias("shape")
    )


def _join_on_endpoints(
    left: DataFrame, right: DataFrame, tolerance_m: float
) -> DataFrame:
    """Join shapes with matching endpoints, returning structs ``a`` and ``b`` and ``deviation_m``."""
    coordinates = [(_FIRST, 0), (_FIRST, 1), (_FIRST, 2), (_LAST, 0), (_LAST, 1)]
    axes = [
        Axis(col("shape")[n][axis], tolerance_m, tolerance_m, 4 * tolerance_m)
        for n, axis in coordinates
    ]
    a, b = col("a.shape"), col("b.shape")
    endpoints_match = all_of(
        _euclidean_distance_m(a[end], b[end]) <= tolerance_m for end in (_FIRST, _LAST)
    )
    pairs = find_candidate_pairs(left, right, axes).filter(endpoints_match)
    return with_columns_evaluated_once(
        pairs, deviation_m=array_max(zip_with(a, b, _euclidean_distance_m))
    )


def _euclidean_distance_m(a: Column, b: Column) -> Column:
    return sqrt(sum(F.pow(get(a, axis) - get(b, axis), 2) for axis in range(3)))


def route_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each leg with the common route it follows or deviates from, if any."""
    return assign_routes(Dataset(spark, data_dir).points("callsign", *MEASURES))
