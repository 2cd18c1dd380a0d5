"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from airtrace.llm.minhash import MinHash
from airtrace.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from airtrace.llm.queries import near_duplicate_groups, sql_for
from airtrace.llm.words import WordBatch
from tests.comparing import assert_same_rows
from tests.llm.building import (
    documents,
    replace_random_words,
    random_words,
    run_sql,
    reference_shingles,
    brute_force_clusters,
    random_text,
)


def expected_rows(texts, threshold_percent):
    groups = brute_force_clusters(dict(enumerate(texts)), threshold_percent)
    return [
        (n, len(reference_shingles(text)), groups[n], groups[n] == n)
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    originals = [random_words(n, 200) for n in range(200)]
    texts = [
        replace_random_words(words, edits, 0)
        for edits in (0, 14)
        for words in originals
    ]
    signatures = minhash.sketch(*WordBatch(pa.array(texts)).shingle_sets(5))[
        "signature"
    ]
    assert len(signatures[0].as_py()) == minhash.permutations * bits // 8
    original_sigs, edited_sigs = np.split(minhash.unpack(signatures), 2, axis=2)
    shingles = [reference_shingles(text) for text in texts]
    exact_jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingles, shingles[200:])]
    )
    errors = minhash.estimate(original_sigs, edited_sigs) - exact_jaccard
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.065
    assert abs(minhash.estimate(original_sigs, original_sigs[..., ::-1]).mean()) < 0.02


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    words = [f"w{n}" for n in range(400)]
    long_doc = random_words(1, 60_000)
    texts = [" ".join(words[:count]) for count in (104, 89, 76)]
    texts += [" ".join(words[start : start + 104]) for start in range(150, 290, 7)]
    texts += [None, None, "", "", " \n", "Two Words", "two\twords ", "É a", "é a"]
    texts += [
        "a " * 9,
        "a " * 5,
        " ".join(long_doc),
        replace_random_words(long_doc, 300, 0),
    ]
    actual = find_near_duplicates(
        documents(spark, texts), MinHash(percent=85)
    ).collect()
    assert_same_rows(actual, expected_rows(texts, 85))
    assert sorted(actual)[1:3] == [(1, 85, 0, False), (2, 72, 2, True)]


def test_finds_all_matches_in_skewed_buckets(spark):
    rng = random.Random(2)
    original = random_words(2, 150)
    boilerplate = random_text(3, 120)
    variants = [
        replace_random_words(original, rng.randrange(1, 7), n) for n in range(220)
    ]
    edited_variants = [
        replace_random_words(rng.choice(variants).split(), 1, n) for n in range(60)
    ]
    templated = [
        f"{boilerplate} {random_text(100 + n // 2, 22)} {n}" for n in range(120)
    ]
    texts = rng.sample(
        variants + edited_variants + templated + [variants[0]] * 200, 600
    )
    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(percent=85), block_texts=8
    )
    assert_same_rows(result_df.collect(), expected_rows(texts, 85))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text_a = random_text(4, 100)
    text_b = random_text(5, 100)
    expected = [
        (1, text_a),
        (3, text_b),
        (4, None),
        (5, None),
        (None, text_a),
        (None, text_a),
    ]
    docs_df = documents(
        spark, [*expected, (2, replace_random_words(text_a.split(), 1, 0)), (3, text_b)]
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.collect(), documents(spark, expected).collect())


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql_for("near_duplicate_groups"))
    assert_same_rows(near_duplicate_groups(spark, sample_dir).collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
