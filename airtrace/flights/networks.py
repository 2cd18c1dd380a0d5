"""Graph analyses of flight data: route flows, hub ranking, airfield discovery and fleet grouping."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    substr,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.callsigns import is_known_callsign
from airtrace.functions.readings import is_airborne, is_complete, has_valid_coordinates
from airtrace.operators.components import connected_components
from airtrace.operators.joins import join_lookup
from airtrace.schemas import READING_KEY
from airtrace.scratch import Materializer, materialize, temporary_tables

_ORIGIN = ("origin_lat", "origin_lon")
_DESTINATION = ("dest_lat", "dest_lon")
_ITERATIONS_PER_PLAN = 5
_LINKS_PER_TASK = 250_000

GROUND_CELLS_PER_DEGREE = 128
# The row stride exceeds the grid width, so cell IDs sort in row-major order and are never
# adjacent across the antimeridian.
_GROUND_ROW_WIDTH = 512 * GROUND_CELLS_PER_DEGREE


def flows_between_places(legs: DataFrame) -> DataFrame:
    """Aggregate legs by one-degree origin and destination cell, excluding same-cell legs."""
    endpoint_cols = ("start_lat", "start_lon", "end_lat", "end_lon")
    cell_cols = {
        name: floor(source).cast("int")
        for name, source in zip(_ORIGIN + _DESTINATION, endpoint_cols)
    }
    return (
        legs.withColumns(cell_cols)
        .filter(array(*_ORIGIN) != array(*_DESTINATION))
        .groupBy(*cell_cols)
        .agg(
            count("*").alias("flights"),
            count_distinct("aircraft_id").alias("aircraft"),
            avg(col("ended_at") - col("started_at")).alias("avg_duration_s"),
        )
    )


def rank_places(
    flows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for grid cells, with edges weighted by flight count. The scores sum to 1.

    There are at most 181 x 361 cells, so the scores can always be broadcast and summed in a single
    task. The edge table can be much larger and is partitioned by destination once.
    """
    contribution_sum = F.sum(col("score") * col("share")).alias("received")
    global_window = Window.partitionBy()
    damped_score = damping * col("received")
    # Redistribute the rank lost to damping and dangling nodes uniformly across all nodes.
    score = damped_score + (1 - F.sum(damped_score).over(global_window)) / count(
        "*"
    ).over(global_window)

    def compute_scores(node_totals: DataFrame) -> DataFrame:
        return node_totals.select(*_DESTINATION, score).toDF(*_ORIGIN, "score")

    with temporary_tables(flows.sparkSession) as materializer:
        edges = materializer(_normalize_edge_weights(flows))
        num_partitions = edges.count() // _LINKS_PER_TASK + 1
        edges = edges.repartition(num_partitions, *_DESTINATION).persist()
        try:
            nodes = edges.select(*_DESTINATION).distinct()
            scores = compute_scores(nodes.withColumn("received", lit(0.0)))
            for iteration in range(iterations):
                if iteration % _ITERATIONS_PER_PLAN == 0:
                    scores = materializer(scores)
                incoming_edges = edges.join(broadcast(scores), list(_ORIGIN)).groupBy(
                    *_DESTINATION
                )
                scores = compute_scores(incoming_edges.agg(contribution_sum))
            return materialize(scores.toDF("cell_lat", "cell_lon", "score"))
        finally:
            edges.unpersist()


def find_ground_clusters(
    bronze: DataFrame, materializer: Materializer = materialize, min_readings: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_readings`` distinct ground readings."""
    y, x = (floor(col(name) * GROUND_CELLS_PER_DEGREE) for name in ("lat", "lon"))
    cell_visits = materializer(
        bronze.dropna(subset=READING_KEY)
        .filter(has_valid_coordinates() & is_complete() & ~is_airborne())
        .select(*READING_KEY, "lat", "lon")
        .distinct()
        .groupBy(y.alias("y"), x.alias("x"), "aircraft_id")
        .agg(
            count("*").alias("readings"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
        .withColumn("node", col("y") * _GROUND_ROW_WIDTH + col("x"))
    )
    reading_count = F.sum("readings")
    dense_cells = (
        cell_visits.groupBy("node")
        .agg(reading_count.alias("readings"))
        .filter(col("readings") >= min_readings)
        .select("node")
    )
    # Link each cell to itself and its four forward neighbours; symmetry covers the other four.
    offsets = (0, 1, _GROUND_ROW_WIDTH - 1, _GROUND_ROW_WIDTH, _GROUND_ROW_WIDTH + 1)
    neighbours = explode(array(*(col("node") + offset for offset in offsets)))
    edges = (
        dense_cells.select("node", neighbours)
        .toDF("src", "dst")
        .join(dense_cells.toDF("dst"), "dst")
    )
    return (
        join_lookup(
            cell_visits, connected_components(edges, keep=materializer), ["node"]
        )
        .groupBy("component")
        .agg(
            F.min("y").cast("int").alias("cell_y"),
            min_by("x", "node").cast("int").alias("cell_x"),
            count_distinct("node").alias("cells"),
            reading_count.alias("readings"),
            count_distinct("aircraft_id").alias("aircraft"),
            (F.sum("lat") / reading_count).alias("centre_lat"),
            (F.sum("lon") / reading_count).alias("centre_lon"),
        )
        .drop("component")
    )


def fleets_by_callsign(silver: DataFrame) -> DataFrame:
    """Assign each aircraft to a connected component based on shared callsigns.

    The graph is bipartite, linking aircraft to callsigns, so a callsign shared by thousands of
    aircraft adds only one edge per aircraft.
    """
    aircraft_node = concat(lit("a"), "aircraft_id")
    callsign_node = when(
        is_known_callsign(col("callsign")), concat(lit("c"), "callsign")
    )
    edges = (
        silver.filter(col("aircraft_id").isNotNull())
        .select(
            aircraft_node.alias("src"),
            coalesce(callsign_node, aircraft_node).alias("dst"),
        )
        .distinct()
    )
    members = (
        connected_components(edges)
        .filter(col("node").startswith("a"))
        .select(substr("node", lit(2)).alias("aircraft_id"), "component")
    )
    groups = members.groupBy("component").agg(
        F.min("aircraft_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(members, materialize(groups), ["component"]).drop("component")


def _normalize_edge_weights(flows: DataFrame) -> DataFrame:
    """Weight each edge by its share of the origin's flights and add a self-loop per origin.

    The self-loops have zero weight and keep nodes with no incoming edges in the result.
    """
    origin_window = Window.partitionBy(*_ORIGIN)

    def build_edge(dest_cols: tuple[str, str], weight: Column) -> Column:
        dest_fields = (
            col(source).alias(name) for source, name in zip(dest_cols, _DESTINATION)
        )
        return struct(*dest_fields, weight.alias("share"))

    edge = build_edge(_DESTINATION, col("share"))
    self_loop = build_edge(_ORIGIN, lit(0.0))
    edges = when(col("is_first"), array(edge, self_loop)).otherwise(array(edge))
    return flows.withColumns(
        {
            "share": col("flights") / F.sum("flights").over(origin_window),
            "is_first": row_number().over(origin_window.orderBy(*_DESTINATION)) == 1,
        }
    ).select(*_ORIGIN, inline(edges))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs by one-degree origin and destination cell."""
    return flows_between_places(Dataset(spark, data_dir).legs())


def route_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each one-degree cell as a hub, using PageRank weighted by flight count."""
    return rank_places(flows_between_places(Dataset(spark, data_dir).legs()))


def airfield_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate airfields by clustering on-ground readings, without reference data."""
    return find_ground_clusters(Dataset(spark, data_dir).bronze())


def aircraft_callsign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft by likely operator, assuming a shared callsign indicates the same fleet."""
    return fleets_by_callsign(Dataset(spark, data_dir).silver("callsign"))
