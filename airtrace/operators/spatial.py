"""Spatial joins implemented as equi-joins on grid cells, followed by an exact filter."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from airtrace.functions.geo import in_box, to_cartesian
from airtrace.operators.joins import (
    MAX_BROADCAST_BYTES,
    find_hot_keys,
    join_lookup,
    join_salted,
)

_BOX_EDGES = ("lat_min", "lat_max", "lon_min", "lon_max")
_REGION_CELL_DEGREES = 4

# Cell indices wrap after this many cells, so that five axes fit in one 64-bit key. Colliding
# cells are far apart, so the exact filter removes their false matches.
_CELLS_ON_FIRST_AXIS = 2**26
_CELLS_PER_AXIS = 2**9

# Checking this many pairs costs about as much as the extra row replication of a finer grid.
_MAX_PAIRS_PER_ROW = 200
_CELL_SHRINK_FACTORS = (1, 2, 4)


def box_contains(position: Column) -> Column:
    """Check whether the box added by ``join_regions`` contains a struct's ``lat`` and ``lon``."""
    return in_box(position["lat"], position["lon"], *map(col, _BOX_EDGES))


def join_regions(
    points: DataFrame,
    regions: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each point to every bounding box that contains it, adding ``region_id`` and bounds.

    Boxes are indexed by the grid cells they overlap, so a point is checked only against the
    boxes in its own cell.
    """
    lat_min, lat_max, lon_min, lon_max = map(col, _BOX_EDGES)
    wrapped = array_union(
        _cells_between(lon_min, lit(180), 180), _cells_between(lit(-180), lon_max, 180)
    )
    lon_cells = when(lon_min > lon_max, wrapped).otherwise(
        _cells_between(lon_min, lon_max, 180)
    )
    index = (
        regions.filter(lat_min <= lat_max)
        .select("region_id", *_BOX_EDGES)
        .withColumn("_row", explode(_cells_between(lat_min, lat_max, 90)))
        .withColumn("_column", explode(lon_cells))
    )
    gridded = points.withColumns(
        {"_row": _region_cell(col("lat")), "_column": _region_cell(col("lon"))}
    )
    return (
        join_lookup(
            gridded, index, ["_row", "_column"], max_broadcast_bytes=max_broadcast_bytes
        )
        .filter(box_contains(struct("lat", "lon")))
        .drop("_row", "_column")
    )


class Axis(NamedTuple):
    """One dimension of a proximity search.

    A row's search range is ``value - below`` to ``value + above``. Larger cells mean less
    row replication but more candidates to check.
    """

    value: Column
    below: float | Column
    above: float | Column
    cell_size: float


def ground_axes(radius_m: float | Column, cell_size_m: float) -> list[Axis]:
    """Return axes covering a ground distance of ``radius_m`` around a row's ``lat`` and ``lon``.

    A chord is never longer than its great-circle arc, and Earth-centred coordinates need
    no special handling at the antimeridian or the poles.
    """
    return [
        Axis(coordinate, radius_m + 1, radius_m + 1, cell_size_m)
        for coordinate in to_cartesian(col("lat"), col("lon"))
    ]


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, axes: Sequence[Axis]
) -> DataFrame:
    """Return potentially nearby pairs as structs ``a`` from ``left`` and ``b`` from ``right``.

    Supports up to five axes. Every pair within the search range appears exactly once. Some
    false positives that only share a cell also appear, and the caller must filter them out.
    The cell size is halved if hot cells would produce too many pairs. ``right`` is read
    several times, so it should be materialized.
    """
    for shrink_factor in _CELL_SHRINK_FACTORS:
        grid = [
            axis._replace(cell_size=axis.cell_size / shrink_factor) for axis in axes
        ]
        right_cells = right.select(
            _cell_key([floor(axis.value / axis.cell_size) for axis in grid]),
            struct("*").alias("b"),
        )
        hot_cells = find_hot_keys(right_cells, ["_cell"])
        estimated_pairs = hot_cells.agg(F.sum(F.pow("count", 2))).first()[0]
        if not estimated_pairs or estimated_pairs <= _MAX_PAIRS_PER_ROW * right.count():
            break
    left_cells = _explode_search_cells(left, grid)
    return join_salted(right_cells, left_cells, ["_cell"], hot_cells).select("a", "b")


def _region_cell(degrees: Column) -> Column:
    return floor(degrees / _REGION_CELL_DEGREES).cast("int")


def _cells_between(low: Column, high: Column, limit: int) -> Column:
    first, last = (
        greatest(least(edge, lit(limit)), lit(-limit)) for edge in (low, high)
    )
    return sequence(_region_cell(first), _region_cell(last))


def _explode_search_cells(df: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Replicate each row, as the struct ``a``, for every ``_cell`` in its search range.

    A mixed-radix counter with one digit per axis enumerates the cells. One explode per axis would
    generate a method too large for the JVM to JIT-compile.
    """
    first_cells, spans = {}, {}
    for i, axis in enumerate(axes):
        first_cells[f"_first_{i}"] = first = floor(
            (axis.value - axis.below) / axis.cell_size
        )
        spans[f"_span_{i}"] = (
            floor((axis.value + axis.above) / axis.cell_size) - first + 1
        )
    cell_indices, num_cells = [], lit(1)
    for first, span in zip(map(col, first_cells), map(col, spans)):
        cell_indices.append(first + floor(col("_counter") / num_cells) % span)
        num_cells *= span
    return (
        df.withColumns({"a": struct(*df.columns), **first_cells, **spans})
        .withColumn("_counter", explode(sequence(lit(0).cast("bigint"), num_cells - 1)))
        .select(_cell_key(cell_indices), "a")
    )


def _cell_key(cell_indices: Sequence[Column]) -> Column:
    key = pmod(cell_indices[0], lit(_CELLS_ON_FIRST_AXIS))
    for cell_index in cell_indices[1:]:
        key = key * _CELLS_PER_AXIS + pmod(cell_index, lit(_CELLS_PER_AXIS))
    return key.alias("_cell")
