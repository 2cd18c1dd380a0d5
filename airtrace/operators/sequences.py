"""Skew-resistant time-series operators that avoid sorting a key's full history in one task.

A factory-default transponder address can account for a third of all rows, so no window here is
partitioned by aircraft alone. Rows are sorted within each UTC day, where a key has at most
86,400 of them, and only data at the day boundaries is carried across days.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from airtrace.functions.clock import HOUR_S, epoch_day, is_plausible_time
from airtrace.functions.logic import any_of

Aggregate = Callable[[str], Column]

_MAX_FILTER_RANGES = 32


def with_day_overlap(
    df: DataFrame, look_back_s: int = 0, look_ahead_s: int = 0
) -> DataFrame:
    """Add ``day``, replicating rows near midnight into the adjacent day.

    Each row's ``day_window`` partition then covers its full look-back and look-ahead range.
    Filter with ``is_own_day`` afterwards to remove the replicated rows.
    """
    time = col("observed_at")
    days = sequence(epoch_day(time - look_ahead_s), epoch_day(time + look_back_s))
    return df.withColumn("day", explode(days))


def day_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ``day`` and ordered by ``observed_at``."""
    return Window.partitionBy(*keys, "day").orderBy("observed_at")


def is_own_day() -> Column:
    """Return a predicate that excludes the copies added by ``with_day_overlap``."""
    return col("day") == epoch_day(col("observed_at"))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_neighbours(
    df: DataFrame, keys: Sequence[str], max_gap_s: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``day`` and the structs ``previous`` and ``next`` for the key's adjacent rows in time.

    Each struct contains ``observed_at`` and the ``carry`` columns, and is null if there is no
    such row within ``max_gap_s``. Timestamps must be unique within a key.
    """
    time = col("observed_at")
    window = day_window(keys)
    payload = struct("observed_at", *carry)
    neighbours = {
        "previous": lag(payload).over(window),
        "next": lead(payload).over(window),
    }
    neighbours_within_gap = {
        name: when(F.abs(col(name)["observed_at"] - time) <= max_gap_s, col(name))
        for name in neighbours
    }
    return (
        with_day_overlap(df, max_gap_s, max_gap_s)
        .withColumns(neighbours)
        .filter(is_own_day())
        .withColumns(neighbours_within_gap)
    )


def with_earliest_within(
    df: DataFrame, keys: Sequence[str], look_back_s: int, carry: Sequence[str]
) -> DataFrame:
    """Add the struct ``earliest``: the first ``day_window`` row within the last ``look_back_s``.

    Spark re-evaluates a sliding frame for every row, which is slow on dense paths. Instead, each
    row emits a marker at the time its predecessor leaves the look-back range, and the latest
    marker is forward-filled in a single pass.
    """
    time = col("observed_at")
    is_marker = col("_is_marker")
    marker_time = coalesce(lag(time).over(day_window(keys)) + look_back_s + 1, time)
    fill_window = Window.partitionBy(*keys, "day").orderBy("_moment", is_marker.desc())
    latest_marker = F.last(when(is_marker, struct(time, *carry)), ignorenulls=True)
    return (
        df.withColumn("_moment", marker_time)
        .withColumn("_is_marker", explode(lit([True, False])))
        .withColumn("_moment", when(is_marker, col("_moment")).otherwise(time))
        .withColumn("earliest", latest_marker.over(cumulative_window(fill_window)))
        .filter(~is_marker)
        .drop("_moment", "_is_marker")
    )


def at_start(name: str) -> Column:
    """Return a ``collapse_runs`` aggregate that takes the value from the run's first row."""
    return min_by(name, "last_at")


def at_end(name: str) -> Column:
    """Return a ``collapse_runs`` aggregate that takes the value from the run's last row."""
    return max_by(name, "last_at")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    opens_run: Column,
    measures: Mapping[str, Aggregate],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each key's consecutive rows into runs, starting one where ``opens_run`` is true.

    The result has the keys, ``first_at``, ``last_at``, ``row_count``, the ``labels`` (columns
    that are constant within a run) and the ``measures``. Each measure aggregates the column of
    the same name per day and then across days, so it must be re-aggregatable, like sum, min, max,
    ``at_start`` and ``at_end``. ``df`` needs a ``day`` column. Output of ``with_neighbours``
    is already partitioned correctly, so only one row per run and day is shuffled.
    """
    agg_fns = {"last_at": F.max, "row_count": F.sum, **measures}
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    run_start = F.max(when(opens_run, col("observed_at"))).over(
        cumulative_window(day_window(keys))
    )
    segments = (
        df.withColumns(
            {"first_at": run_start, "last_at": col("observed_at"), "row_count": lit(1)}
        )
        .groupBy(*keys, "day", "first_at", *labels)
        .agg(*aggregates)
    )

    # A segment with no run start continues the last segment of an earlier day. Only these two
    # boundary segments per day share the null partition; the rest are complete and stay split
    # by day.
    is_last_of_day = col("last_at") == F.max("last_at").over(
        Window.partitionBy(*keys, "day")
    )
    merge_partition = when(col("first_at").isNotNull() & ~is_last_of_day, col("day"))
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("last_at")
    return (
        segments.withColumn("_lane", merge_partition)
        .withColumn("first_at", F.max("first_at").over(cumulative_window(merge_window)))
        .groupBy(*keys, "_lane", "first_at", *labels)
        .agg(*aggregates)
        .drop("_lane")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_s: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_s`` apart.

    Intervals run from ``started_at`` to ``ended_at``. A key's intervals are sorted in one task,
    so individual points should be merged per day first.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = coalesce(
        col("started_at") <= prev_max_end + max_gap_s, lit(False)
    )
    return (
        intervals.withColumn("_opened_at", when(~is_continuation, col("started_at")))
        .withColumn("started_at", F.max("_opened_at").over(window))
        .groupBy(*keys, "started_at")
        .agg(F.max("ended_at").alias("ended_at"), *aggregates)
    )


def to_hourly_intervals(intervals: DataFrame) -> DataFrame:
    """Merge two-column (start, end) rows into one ``first`` to ``last`` interval per start hour.

    Starts that are too early, too late or null collapse into one row each, so the output size
    is bounded by the number of plausible hours.
    """
    first, last = col("first"), col("last")
    hour = when(is_plausible_time(first), floor(first / HOUR_S))
    hourly = intervals.toDF("first", "last").groupBy(hour, first < 0)
    merged = hourly.agg(F.min(first).alias("first"), F.max(last).alias("last"))
    return merged.select("first", "last")


def may_overlap(intervals: Sequence[Row], start: Column, end: Column) -> Column:
    """Return a predicate that is true if ``start`` to ``end`` may overlap any of ``intervals``.

    The intervals come from ``to_hourly_intervals`` and are coalesced into a few wider ranges, so
    Parquet predicate pushdown can skip most of a table. A null ``end`` always passes.
    """
    ranges = sorted((row.first, row.last) for row in intervals if row.first is not None)
    max_ends = list(accumulate((high for _, high in ranges), max))
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: max_ends[i - 1] - ranges[i][0]
    )
    splits = sorted({0, *indices_by_gap[: _MAX_FILTER_RANGES - 1], len(ranges)})
    overlaps = (
        (start <= max_ends[b - 1]) & (end >= ranges[a][0]) for a, b in pairwise(splits)
    )
    return any_of([end.isNull(), *overlaps])


def with_predecessor(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    carry: Sequence[str] = (),
    keep: Column | None = None,
    block_bits: int = 16,
) -> DataFrame:
    """Add the struct ``previous`` for the key's preceding row, with no limit on the gap.

    ``position_col`` is an integer column, unique within a key. Rows are sorted in blocks of
    ``2 ** block_bits`` positions, and then only each block's first and last rows are sorted
    across blocks. ``keep`` filters the result and may reference ``previous``. Non-boundary rows
    that fail it are dropped before the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    payload = struct(position_col, *carry)
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(position_col)
    is_boundary = col("previous").isNull() | col("_following").isNull()
    return (
        df.withColumn("_block", shiftright(position_col, block_bits))
        .withColumns(
            {
                "previous": lag(payload).over(block_window),
                "_following": lead(position_col).over(block_window),
            }
        )
        .filter(is_boundary | keep)
        .withColumn("_lane", when(~is_boundary, col("_block")))
        .withColumn("previous", coalesce("previous", lag(payload).over(merge_window)))
        .filter(keep)
        .drop("_block", "_following", "_lane")
    )
