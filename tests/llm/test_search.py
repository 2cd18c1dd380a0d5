"""Test top-k vector search against brute-force scoring of all query-candidate pairs."""

import math
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, FloatType

from airtrace.llm.queries import nearest_vectors, sql_for
from airtrace.llm.search import quantize, top_k
from airtrace.schemas import BIGINT, schema
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.building import run_sql, with_conflicting_columns

VECTOR_SCHEMA = schema(vec_id=BIGINT, vector=ArrayType(BIGINT))


def brute_force_top_k(queries, candidates, k):
    for query_id in dict(queries):
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for row_id, query in queries
            if row_id == query_id
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, (
                -neg_score if -(2**63) <= -neg_score < 2**63 else None
            )


def collect_top_k(spark, queries, candidates, **options):
    dfs = (
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    )
    return top_k(*dfs, **options).collect()


@pytest.mark.parametrize(("slices", "block_values"), [(2, 10**6), (3, 150), (9, 400)])
def test_ties_negative_scores_and_ragged_vectors_with_any_partitioning(
    spark, slices, block_values
):
    rng = random.Random(slices)
    vectors = [[rng.randint(1, 4) for _ in range(7)] for _ in range(200)] + [
        [4] * 7
    ] * 100
    vectors += [[3, 1], [2**29 + 1, 2**29], [2**29, 2**29 + 2], [2**29 + 1, 2**29 + 1]]
    candidates = list(enumerate(rng.sample(vectors, len(vectors)), start=-50))
    queries = candidates[::9] + [
        (900, [-3] * 7),
        (901, [0] * 7),
        (902, []),
        (903, vectors[-3]),
    ]
    actual = collect_top_k(
        spark, queries, candidates, slices=slices, block_values=block_values
    )
    assert_same_rows(actual, brute_force_top_k(queries, candidates, 5))


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [-3, 1]), (3, [0, 5]), (1, [1, 2]), (6, [2**62, 1])]
    rows = [*valid_rows, (4, None), (5, [1, None]), (None, [9, 9])]
    assert_same_rows(
        collect_top_k(spark, rows, rows), brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert (
        collect_top_k(spark, [], [])
        == collect_top_k(spark, valid_rows[:1], valid_rows[:1])
        == []
    )


def test_ranking_is_exact_for_large_magnitude_vectors_and_duplicate_ids(spark):
    rows = [(1, [1, 2]), (2, [2**31, 0]), (3, [0, 1]), (3, [9, 9]), *[(4, [-1, 3])] * 7]
    rows += [
        (5, [2**62, 1]),
        (6, [2**62, 2]),
        (7, [2**62, 3]),
        (8, [-(2**63), -(2**63)]),
    ]
    actual = collect_top_k(spark, rows, rows, block_values=20)
    assert sorted(map(tuple, actual)) == sorted(brute_force_top_k(rows, rows, 5))


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001, 0.0039],
        [math.nan],
        [1.0, -math.inf],
        [None],
        [1e30],
        None,
    ]
    df = make_df(spark, zip(embeddings), schema(embedding=ArrayType(FloatType())))
    assert (
        df.select(quantize(col("embedding"))).collect()
        == [([128, -1, 0],)] + [(None,)] * 5
    )


def test_sample_table_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql_for("nearest_vectors"))
    assert_same_rows(nearest_vectors(spark, sample_dir).collect(), expected)
