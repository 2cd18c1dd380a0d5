"""Exact order statistics of groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from airtrace.functions.logic import any_of
from airtrace.operators.joins import join_null_safe
from airtrace.operators.sequences import cumulative_window

# Maps a group's size to a 1-based position in the sorted group.
Rank = Callable[[Column], Column]

_BUCKETS_PER_LOG_UNIT = 1_024


def percentile_rank(percent: float) -> Rank:
    """Return the rank function for percentile ``percent``, using the nearest-rank method."""
    return lambda size: ceil(size * percent / 100)


def upper_middle_rank(size: Column) -> Column:
    """Return the rank of the median, using the upper median for an even count."""
    return floor(size / 2) + 1


def values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per group, with a column holding the value at each of the ``ranks``.

    ``histogram`` is ``df.groupBy(*keys, value_col).count()`` over finite values. Values are first
    counted in narrow logarithmic buckets, and only buckets containing a target rank are sorted.
    """
    value = col(value_col)
    bucketed = histogram.withColumn(
        "_range", floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )
    targets = {name: rank_fn(col("_size")) for name, rank_fn in ranks.items()}

    group_window = Window.partitionBy(*keys)
    bucket_end_rank = F.sum("count").over(
        cumulative_window(group_window.orderBy("_range"))
    )
    target_buckets = (
        bucketed.groupBy(*keys, "_range")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {"_up_to": bucket_end_rank, "_size": F.sum("count").over(group_window)}
        )
        .withColumn("_below", col("_up_to") - col("count"))
        .filter(
            any_of(
                r.between(col("_below") + 1, col("_up_to")) for r in targets.values()
            )
        )
        .select(*keys, "_range", "_below", "_size")
    )

    bucket_window = cumulative_window(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    running_count = col("_reached")
    return (
        join_null_safe(bucketed, target_buckets, [*keys, "_range"])
        .withColumn("_reached", col("_below") + F.sum("count").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(running_count >= r, value)).alias(name)
                for name, r in targets.items()
            )
        )
    )
