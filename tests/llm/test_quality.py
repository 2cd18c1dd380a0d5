"""Test the compression-based quality classifier on synthetic text and corrupted variants."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from airtrace.llm.learning import in_fold, sample_labelled_documents
from airtrace.llm.quality import THRESHOLD, train_quality_model
from airtrace.llm.queries import quality_scores
from airtrace.scratch import materialize
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.building import (
    LABEL,
    documents,
    random_words,
    collect_scores,
    random_text,
)


def make_low_quality_text(seed, num_words):
    words = random_words(seed, num_words)
    repetitive_text = " ".join(
        word for word in words[: num_words // 25] for _ in range(25)
    )
    return ["!! ".join(words).upper(), " | ".join(words), repetitive_text][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        random_text(n, 50 + n) if n % 4 else make_low_quality_text(n, 50 + n)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(402)]
    return train_quality_model(
        documents(spark, [*texts, None, ""]), make_df(spark, labels, LABEL)
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    sizes = [*range(50, 500, 50), 100_000, 100_001, 100_002]
    assert (
        min(collect_scores(spark, model, [random_text(1_000 + n, n) for n in sizes]))
        > 0.7
    )
    assert (
        max(
            collect_scores(
                spark, model, [make_low_quality_text(1_000 + n, n) for n in sizes]
            )
        )
        < THRESHOLD
    )


def test_rejects_low_quality_text_with_high_quality_prefix(spark, model):
    null_score, empty_score, mixed_score = collect_scores(
        spark,
        model,
        [None, "", random_text(1, 2_000) + make_low_quality_text(3, 40_000)],
    )
    assert 0 <= null_score == empty_score <= 1 and mixed_score < THRESHOLD


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    clean_rows = [(1, random_text(2_000, 200))] * 2 + [
        (None, random_text(2_001, 200), None)
    ]
    filtered_df = model.keep_good(
        documents(spark, [*clean_rows, (2, make_low_quality_text(2_002, 200))])
    )
    assert_same_rows(filtered_df.collect(), documents(spark, clean_rows).collect())


def test_untrained_model_rejects_nothing(spark):
    untrained = train_quality_model(documents(spark, []), make_df(spark, [], LABEL))
    assert collect_scores(spark, untrained, [None, make_low_quality_text(0, 99)]) == [
        0.5,
        0.5,
    ]
    assert untrained.keep_good(documents(spark, [])).collect() == []


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(spark, [*["text"] * 30, *[(5, "text")] * 50])
    labels = [(n, 1) for n in range(2, 90)] + [
        (0, None),
        (1, 7),
        (2, 0),
        (3, 1),
        (None, 1),
    ]
    full_df, limited_df = (
        sample_labelled_documents(
            docs_df, make_df(spark, labels, LABEL), limit, materialize
        )
        for limit in (99, 9)
    )
    assert sorted(row.doc_id for row in full_df.collect()) == list(range(3, 30))
    assert limited_df.count() == 9


def test_dictionary_size_limits_can_be_set_and_disabled(spark):
    docs_df = documents(
        spark,
        [
            random_text(n, 3_000) if n % 4 else make_low_quality_text(n, 1_000)
            for n in range(40)
        ],
    )
    labels_df = make_df(spark, [(n, int(n % 4 > 0)) for n in range(40)], LABEL)
    no_chunk_limits = {"chunks_per_text": None, "max_chunks": None}
    configs = [
        {"max_chunks": 1},
        {},
        no_chunk_limits,
        {**no_chunk_limits, "balanced": False},
    ]
    limited_size, default_size, unlimited_size, unbalanced_size = (
        len(train_quality_model(docs_df, labels_df, **config).dictionaries[1])
        for config in configs
    )
    assert limited_size < default_size < unlimited_size < unbalanced_size


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_pdf = quality_scores(spark, sample_dir).toPandas()
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out_pdf = scores_pdf.merge(labels_pdf).query("held_out")
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.94

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped = when(in_fold(5, 0), 1 - col("quality")).otherwise(col("quality"))
    flipped_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped
    )
    flipped_df.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    assert quality_scores(spark, str(tmp_path)).toPandas().equals(scores_pdf)
