"""Connected components by iterative graph contraction.

Edges are split into range partitions of bounded size. Each task contracts every local component
into its node with the lowest random priority, and the merged nodes form a smaller graph. Fresh
priorities shrink any graph by a constant factor per pass, long chains included (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from airtrace.operators.joins import join_lookup
from airtrace.operators.kernels import register_module_by_value
from airtrace.schemas import BIGINT, schema
from airtrace.scratch import (
    Materializer,
    materialize,
    materialize_and_count,
    temporary_tables,
)

register_module_by_value(__name__)

EDGES_PER_TASK = 250_000

_FIRST_PASS_TASKS = 8


def connected_components(
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges ``src`` to ``dst``.

    Node IDs are non-null numbers or strings, and a component is identified by any one of its
    nodes. Add a self-loop to include an isolated node. ``keep`` materializes the result.

    The first pass is distributed regardless of graph size. A single task processes the
    contracted graph only once it has at most ``edges_per_task`` edges.
    """
    with temporary_tables(edges.sparkSession) as store:
        remaining, edge_count = materialize_and_count(store, edges.select("src", "dst"))
        pass_labels: list[DataFrame] = []
        while edge_count or not pass_labels:
            tasks = max(
                math.ceil(edge_count / edges_per_task),
                1 if pass_labels else _FIRST_PASS_TASKS,
            )
            pass_labels.append(
                store(_merge_neighbours(remaining, tasks, seed=len(pass_labels)))
            )
            if tasks == 1:
                break
            remaining, edge_count = materialize_and_count(
                store, _contract_edges(remaining, pass_labels[-1])
            )
        labels = pass_labels.pop()
        while pass_labels:
            final_labels = labels.toDF("component", "final")
            labels = join_lookup(
                pass_labels.pop(), final_labels, ["component"], "left"
            ).select("node", coalesce("final", "component").alias("component"))
            labels = store(labels) if pass_labels else labels
        return keep(labels)


def _merge_neighbours(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Label each node with a connected representative; a single task finds complete components."""
    node_type = edges.schema["src"].dataType
    output_schema = schema(node=node_type, component=node_type, priority=BIGINT)
    priorities = {
        f"{side}_priority": xxhash64(lit(seed), side) for side in ("src", "dst")
    }
    if tasks == 1:
        merged = (
            edges.coalesce(1)
            .withColumns(priorities)
            .mapInArrow(_label_partition_components, output_schema)
        )
        return merged.drop("priority")
    # Range partitioning co-locates nearby node IDs but spreads a high-degree node across tasks.
    return (
        edges.repartitionByRange(tasks, "src", "dst")
        .withColumns(priorities)
        .mapInArrow(_label_partition_components, output_schema)
        .groupBy("node")
        .agg(min_by("component", "priority").alias("component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicates."""
    src_labelled = join_lookup(edges, labels.toDF("src", "a"), ["src"])
    return (
        join_lookup(src_labelled, labels.toDF("dst", "b"), ["dst"])
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        .distinct()
    )


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints = pa.concat_arrays(
        [b[side] for side in ("src", "dst") for b in edge_batches]
    )
    encoded = endpoints.dictionary_encode()
    nodes = encoded.dictionary
    node_indices = encoded.indices.to_numpy()
    priority = np.empty(len(nodes), dtype=np.int64)
    priority[node_indices] = np.concatenate(
        [
            b[f"{side}_priority"].to_numpy()
            for side in ("src", "dst")
            for b in edge_batches
        ]
    )
    priority_order = np.argsort(priority)
    rank = np.argsort(priority_order)
    root = priority_order[
        _min_connected_nodes(*np.split(rank[node_indices], 2), len(nodes))[rank]
    ]
    labels = {"node": nodes, "component": nodes.take(root), "priority": priority[root]}
    yield pa.record_batch(labels)


def _min_connected_nodes(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the lowest index in each node's component, using union-find with path compression."""
    parent = np.arange(node_count)
    while ((a := parent[src]) != (b := parent[dst])).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
