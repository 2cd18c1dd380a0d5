"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-K query calculation in distributed networks", 2004. A score
is the sum of partial scores over slices of the dimensions. Each slice of a candidate block forms
one local list.

1. Take the top k entries of each list. The k-th highest of their full scores is a safe cutoff.
2. Send the cutoff to all lists. Any candidate that reaches it must score at least cutoff / slices
   in some list, so only those entries are needed.
3. Compute the exact full scores of those entries and merge the top k.

Query blocks are cross joined with candidate blocks, so neither side has to fit in memory. All
lists of a block are processed in the same task, so full scores are computed locally and a block
returns at most k rows per query regardless of ties.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from airtrace.llm.batches import list_offsets, ranges, run_starts
from airtrace.operators.kernels import register_module_by_value
from airtrace.operators.ranking import top_per_group
from airtrace.scratch import materialize, temporary_tables

register_module_by_value(__name__)

BLOCK_VALUES = 2**21

# If the product of two vector norms is below this, no partial or full score can overflow int64.
_MAX_SAFE_PRODUCT = 2.0**62
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SCORES_PER_BATCH = 2**20
# Scores are clamped to int64. Any overflow is stored in ``excess`` as order-preserving bytes.
_HIT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "excess": pa.binary(),
    }
)
_EXCESS_BYTES = 20
_EXCESS_BIAS = 2 ** (8 * _EXCESS_BYTES - 1)


def quantize(embedding: Column, scale: float = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if any scaled component is null, non-finite or overflows int64.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    fits_int64 = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(fits_int64, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    slices: int = 2,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by ascending id, and a query with fewer than ``k`` candidates returns all of them.
    Shorter vectors are zero-padded. Candidates with duplicate ids are ranked separately, while
    queries with the same id share one ranking. Scores that overflow int64 are ranked exactly but
    returned as null. Rows with a null id, vector or component are skipped. If either input is
    empty, the result is empty.
    """
    if min(k, slices) < 1:
        raise ValueError("k and slices must be at least 1")
    spark = queries.sparkSession
    with temporary_tables(spark) as store:
        query_df = store(_clean_vectors(queries, k))
        candidate_df = store(_clean_vectors(candidates, k))
        query_blocks = _count_blocks(query_df, block_values)
        min_row_blocks = math.ceil(spark.sparkContext.defaultParallelism / query_blocks)
        row_blocks = max(_count_blocks(candidate_df, block_values), min_row_blocks)

        def run_search_phase(phase_queries: DataFrame, choose: Callable) -> DataFrame:
            search = partial(_search_block, choose, k, slices, skip_own_id)
            hits = (
                _group_by_block_pair(
                    phase_queries, "query_block", query_blocks, "row_block", row_blocks
                )
                .cogroup(
                    _group_by_block_pair(
                        candidate_df,
                        "row_block",
                        row_blocks,
                        "query_block",
                        query_blocks,
                    )
                )
                .applyInArrow(
                    lambda left, right: search(left, right),
                    "query_id bigint, vec_id bigint, score bigint, excess binary",
                )
            )
            excess = coalesce("excess", lit(_EXCESS_BIAS.to_bytes(_EXCESS_BYTES)))
            order = [desc("score"), excess.desc(), col("vec_id")]
            return top_per_group(hits, ["query_id"], order, k)

        query_vectors = query_df.toDF("query_id", "query")
        initial_hits = run_search_phase(
            query_vectors.withColumn("cutoff", lit(_LOWEST)),
            partial(_select_top_entries, k),
        )
        kth_scores = initial_hits.filter(col("place") == k).select(
            "query_id", col("score").alias("cutoff")
        )
        cutoff = coalesce("cutoff", lit(_LOWEST))
        queries_with_cutoff = query_vectors.join(
            store(kth_scores), "query_id", "left"
        ).withColumn("cutoff", cutoff)
        ranked_hits = run_search_phase(
            queries_with_cutoff, partial(_select_above_threshold, slices)
        ).withColumnRenamed("place", "rank")
        score = when(col("excess").isNull(), col("score")).alias("score")
        return materialize(ranked_hits.select("query_id", "rank", "vec_id", score))


def _clean_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop rows with nulls and cap duplicate (id, vector) rows at k, the most a ranking holds."""
    copies = array_repeat("vector", least("count", lit(k)).cast("int"))
    return (
        vectors.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
        .filter(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id", "vector")
        .count()
        .select("vec_id", explode(copies).alias("vector"))
    )


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    num_values = vectors.agg(F.count("*") * F.max(size("vector") + 1)).first()[0]
    return math.ceil((num_values or 1) / block_values)


def _group_by_block_pair(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
):
    """Hash vectors into blocks, replicate them per block of the other side, and group by pair."""
    return (
        vectors.withColumn(
            block_col, pmod(F.hash(*vectors.columns[:2]), lit(num_blocks))
        )
        .withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        .groupBy("query_block", "row_block")
    )


def _select_top_entries(
    k: int, partial_scores: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Phase 1: select a list's top ``k`` entries, plus one to allow for a self-match."""
    count = min(k + 1, partial_scores.shape[1])
    mask = np.zeros(partial_scores.shape, bool)
    np.put_along_axis(
        mask, np.argpartition(partial_scores, -count)[:, -count:], True, axis=1
    )
    return mask


def _select_above_threshold(
    slices: int, partial_scores: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Phase 2: select a list's entries whose partial score is at least ``cutoff // slices``."""
    return partial_scores >= (cutoffs // slices).astype(partial_scores.dtype)[:, None]


def _search_block(
    choose: Callable,
    k: int,
    slices: int,
    skip_own_id: bool,
    queries: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    """Return each query's top ``k`` hits among the list entries selected by ``choose``."""
    if not (len(queries) and len(rows)):
        return _HIT_SCHEMA.empty_table()
    query_ids = queries["query_id"].to_numpy()
    cutoffs = queries["cutoff"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    left, right = _to_padded_matrices(
        queries["query"].combine_chunks(), rows["vector"].combine_chunks()
    )
    slice_pairs = list(
        zip(np.array_split(left, slices, axis=1), np.array_split(right, slices, axis=1))
    )
    query_norms, row_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (left, right)
    )
    may_overflow = query_norms * row_norms.max() >= _MAX_SAFE_PRODUCT

    def iter_hits(batch_size: int) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            partials = [
                query_slice[batch] @ row_slice.T
                for query_slice, row_slice in slice_pairs
            ]
            selected = np.logical_or.reduce(
                [choose(scores, cutoffs[batch]) for scores in partials]
            )
            for i in start + np.flatnonzero(may_overflow[batch]):
                overflow_mask = query_norms[i] * row_norms >= _MAX_SAFE_PRODUCT
                selected[i - start, overflow_mask] = False
                overflow_mask &= ~(skip_own_id & (row_ids == query_ids[i]))
                yield _top_k_hits_arbitrary_precision(
                    query_ids[i],
                    left[i],
                    row_ids[overflow_mask],
                    right[overflow_mask],
                    k,
                )
            flat_idx = np.flatnonzero(selected)
            scores = sum(scores.take(flat_idx) for scores in partials).astype(np.int64)
            query_idx = start + flat_idx // len(rows)
            vec_ids = row_ids[flat_idx % len(rows)]
            is_hit = (scores >= cutoffs[query_idx]) & ~(
                skip_own_id & (query_ids[query_idx] == vec_ids)
            )
            yield _top_k_hits(
                query_ids[query_idx[is_hit]], vec_ids[is_hit], scores[is_hit], k
            )

    return pa.Table.from_batches(
        iter_hits(max(1, _SCORES_PER_BATCH // len(rows))), _HIT_SCHEMA
    )


def _top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((vec_ids, -scores, query_ids))
    starts = run_starts(query_ids[order])
    top_idx = order[ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))]
    no_excess = pa.nulls(len(top_idx), pa.binary())
    return pa.record_batch(
        [query_ids[top_idx], vec_ids[top_idx], scores[top_idx], no_excess], _HIT_SCHEMA
    )


def _top_k_hits_arbitrary_precision(
    query_id: int, query: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one query's top ``k`` hits, scoring with Python integers to avoid overflow."""
    query_values = query.tolist()
    negated_scores = (
        -sum(map(math.prod, zip(query_values, vector.tolist()))) for vector in vectors
    )
    hits = []
    for negated_score, vec_id in heapq.nsmallest(
        k, zip(negated_scores, vec_ids.tolist())
    ):
        score = min(max(-negated_score, _LOWEST), _HIGHEST)
        overflow = -negated_score - score
        excess = (_EXCESS_BIAS + overflow).to_bytes(_EXCESS_BYTES) if overflow else None
        hits.append(dict(zip(_HIT_SCHEMA.names, (query_id, vec_id, score, excess))))
    return pa.RecordBatch.from_pylist(hits, _HIT_SCHEMA)


def _to_padded_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Build zero-padded matrices: float64 if it represents every score exactly, else int64."""
    lengths = [np.diff(list_offsets(array)) for array in arrays]
    width = max(counts.max() for counts in lengths)
    values = [array.flatten().to_numpy() for array in arrays]
    max_magnitudes = (
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in values
    )
    score_bound = math.prod(max_magnitudes) * int(width)
    matrices = [
        np.zeros((len(array), width), float if score_bound < 2**53 else int)
        for array in arrays
    ]
    for matrix, counts, array in zip(matrices, lengths, values):
        matrix[np.arange(width) < counts[:, None]] = array
    return matrices
