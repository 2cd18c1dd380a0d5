"""Global and per-group top-N selection, pruning rows before the shuffle where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

# By default, Spark pushes per-group limits up to this size down to the map side.
_MAP_SIDE_LIMIT = 1_000
_SALT_BUCKETS = 256


def top(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a leading 1-based ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a trailing 1-based ``place`` column.

    To handle skew, the limit is first applied within each map task or, for limits that Spark
    does not push down, within each salt bucket. No single task receives an entire hot group.
    """
    if limit > _MAP_SIDE_LIMIT:
        salt = pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))
        df = _rank_and_limit(df, [*keys, salt], order_by, limit).drop("place")
    return _rank_and_limit(df, keys, order_by, limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
