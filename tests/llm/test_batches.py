"""Tests for the helpers used by the NumPy kernels."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, rpad

from airtrace.llm.batches import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    buffer_to_binary_array,
    map_values,
    texts_to_buffer,
    align_batches_to_groups,
)
from airtrace.llm.learning import Calibration
from airtrace.llm.words import WordBatch, word_count
from tests.llm.building import documents, reference_shingles, reference_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=40), max_size=8
)


@given(TEXTS, st.integers(0, 3))
def test_sliced_array_round_trips_through_buffer(texts, slice_start):
    data, offsets = texts_to_buffer(pa.array(texts, pa.string())[slice_start:])
    expected = [(text or "").encode() for text in texts[slice_start:]]
    assert buffer_to_binary_array(data, offsets).to_pylist() == expected


@given(TEXTS)
def test_hashed_shingle_overlap_matches_reference(texts):
    hashes, offsets = WordBatch(pa.array(texts, pa.string())).shingle_sets(5)
    shingle_sets = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    assert [len({*a} & {*b}) for a in shingle_sets for b in shingle_sets] == [
        len(reference_shingles(a) & reference_shingles(b)) for a in texts for b in texts
    ]
    assert all(shingles == sorted({*shingles}) for shingles in shingle_sets)


@given(st.lists(st.integers(-2, 2), max_size=20).map(sorted), st.integers(1, 5))
def test_aligned_batches_never_split_a_group(keys, size):
    batches = (
        pa.record_batch({"key": keys[i : i + size]}) for i in range(0, len(keys), size)
    )
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert [[*group] for batch in aligned for _, group in groupby(batch)] == [
        [*group] for _, group in groupby(keys)
    ]


def test_kernel_batches_respect_byte_limit(spark):
    def count_batch_rows(texts):
        return [len(texts)] * len(texts)

    df = documents(spark, ["x" * 100] * 50 + ["x" * 5_000, None]).coalesce(1)
    sizes = df.select(
        map_values(col("text"), count_batch_rows, "bigint", 1_000)
    ).collect()
    assert len(sizes) == 52 and max(sizes) == (10,)


@pytest.mark.parametrize("own_limit", [None, 8 * BATCH_BYTES])
def test_default_arrow_batch_limit_applies_unless_session_overrides_it(
    spark, own_limit
):
    def get_batch_bytes(texts):
        return [texts.get_total_buffer_size()] * len(texts)

    df = spark.range(400, numPartitions=1).select(rpad("id", 20_000, "x").alias("text"))
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    try:
        if own_limit:
            spark.conf.set(ARROW_BATCH_BYTES_CONF, own_limit)
        sizes = df.select(map_values(col("text"), get_batch_bytes, "bigint")).collect()
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    assert len(sizes) == 400 and (max(sizes)[0] > BATCH_BYTES) == bool(own_limit)


def test_word_count_matches_reference(spark):
    texts = [None, "", " ", "a\u00a0b c\x0bd\x1ce", " a  b "]
    counts = documents(spark, texts).select(word_count("text")).collect()
    assert [count for (count,) in counts] == [
        len(reference_words(text)) for text in texts
    ]


def test_calibration_recovers_logistic_parameters_and_handles_degenerate_input():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * features[:, 0]))
    fitted = Calibration.fit(features, labels)
    assert (*fitted.weights, fitted.bias) == pytest.approx((3, -1), abs=0.15)
    extremes = np.array([[-1.0], [1.0]])
    separable = Calibration.fit(extremes.repeat(8, axis=0), np.repeat([0, 1], 8))
    assert separable.probability(extremes) == pytest.approx([0.1, 0.9], abs=1e-3)
    assert Calibration.fit(extremes[:0], np.zeros(0)).probability(
        extremes
    ).tolist() == [0.5, 0.5]
