"""Null-safe and skew-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from airtrace.functions.logic import all_of
from airtrace.scratch import materialize, temporary_tables

MAX_BROADCAST_BYTES = 32 * 2**20

_FILTER_WORDS = 2**20
_FACTS_PER_SLICE = 250_000
_ROWS_PER_SALT_BUCKET = 512


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Key columns appear once in the result."""
    # Timestamps go first, because a sort-merge join is fastest with a high-cardinality leading key.
    dtypes = dict(left.dtypes)
    key_aliases = {
        key: f"_right_{key}"
        for key in sorted(keys, key=lambda k: dtypes[k] != "bigint")
    }
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a null-safe match on all columns of ``keys_df``."""
    return join_null_safe(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no null-safe match in ``keys_df``."""
    return join_null_safe(df, keys_df, keys_df.columns, "left_anti")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Approximate ``semi_join`` without shuffling ``df``, allowing some false positives.

    ``keys_df`` is broadcast as a Bloom filter of at most a million words. Beyond about ten million
    keys the false positive rate climbs, but the size stays bounded and there are no false
    negatives. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys_df.columns)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (24, 32, 40)
    )
    first, second, third = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom), is_set, "left_semi")


def can_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a table of scalars and numeric arrays to check if it is small enough to broadcast."""
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    array_sizes = [
        16 + 8 * array_size(name)
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    fixed_size = lit(8 * (len(df.columns) + 1))
    row_size = sum(
        (zeroifnull(size) for size in (*string_sizes, *array_sizes)), fixed_size
    )
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= max_bytes


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join skewed facts to a lookup whose column types ``can_broadcast`` supports.

    The lookup is scanned for its size first, so it should be materialized or cheap to compute.
    A small lookup is broadcast; a large one is joined with the hot keys salted.
    """
    if can_broadcast(lookup, max_broadcast_bytes):
        return facts.join(broadcast(lookup), list(keys), how)
    return join_salted(
        facts, lookup, keys, find_hot_keys(facts, keys, _FACTS_PER_SLICE), how
    )


def join_lookup_prefiltered(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join mostly unmatched facts to a lookup, filtering them before any shuffle."""
    if can_broadcast(lookup, 8 * _FILTER_WORDS):
        return facts.join(broadcast(lookup), list(keys))
    candidates = bloom_semi_join(facts, lookup.select(*keys))
    return join_salted(
        candidates, lookup, keys, find_hot_keys(candidates, keys, _FACTS_PER_SLICE)
    )


def join_salted_by_count(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a materialized lookup, using its ``count`` of facts per key to salt hot keys."""
    hot_keys = _compute_salt_buckets(
        lookup.select(_key_hash(keys), "count"), _FACTS_PER_SLICE
    )
    return join_salted(facts, lookup.drop("count"), keys, hot_keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int = _ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the key hashes whose row ``count`` exceeds ``rows_per_slice``, for ``join_salted``.

    The default salt bucket size suits many-to-many joins. The result is materialized unless empty.
    """
    with temporary_tables(df.sparkSession) as store:
        hot_keys = store(
            _compute_salt_buckets(df.groupBy(_key_hash(keys)).count(), rows_per_slice)
        )
        return hot_keys.limit(0) if hot_keys.isEmpty() else materialize(hot_keys)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting only the left side's hot keys (see ``find_hot_keys``).

    Left rows with a hot key are split across salt buckets and the matching right rows are
    replicated to every bucket, so each match is produced exactly once. ``left`` should have no
    duplicate rows, since they would all hash to the same bucket.
    """
    # The hints keep Spark from broadcasting an exploded side whose size it underestimates.
    if hot_keys.isEmpty():
        return left.join(right.hint("merge"), list(keys), how)

    # Salt buckets are small but expensive to process, so AQE must not coalesce their partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.select("*", _key_hash(keys))
        with_bucket_counts = join_lookup(
            hashed, hot_keys.drop("count"), ["_key_hash"], "left"
        )
        salted = with_bucket_counts.select(*df.columns, salt.alias("_slice"))
        return salted.repartition(num_partitions, *keys, "_slice")

    num_buckets = coalesce("_slices", lit(1))
    # Unlike a random salt, a hash of the row keeps partitioning deterministic across task retries.
    salted_left = salt_and_repartition(left, pmod(xxhash64(*left.columns), num_buckets))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    )
    return salted_left.join(
        replicated_right.hint("merge"), [*keys, "_slice"], how
    ).drop("_slice")


def _compute_salt_buckets(counts: DataFrame, rows_per_slice: int) -> DataFrame:
    bucket_counts = counts.withColumn("_slices", ceil(col("count") / rows_per_slice))
    return bucket_counts.filter(col("_slices") > 1)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_key_hash")
