"""Test repeated-passage removal against a brute-force search of word n-grams and line pairs."""

import os
from itertools import groupby

import pyarrow.parquet as pq

from airtrace.llm.passages import find_repeated_passages, remove_repeated_passages
from airtrace.llm.queries import repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.building import (
    documents,
    replace_random_words,
    random_words,
    brute_force_clusters,
    random_text,
    reference_words,
)


def expected_remaining_words(texts, min_words=50):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    repeated = {
        key
        for key, first in brute_force_clusters(lines, 80).items()
        if first[0] < key[0]
    }
    first_doc_by_ngram, remaining = {}, {}
    for doc_id, text in sorted(texts.items()):
        words = reference_words(text)
        repeated_mask = [
            key in repeated
            for key in lines
            if key[0] == doc_id
            for _ in reference_words(lines[key])
        ]
        runs = [list(run) for _, run in groupby(repeated_mask)]
        removed_mask = [flag and len(run) >= min_words for run in runs for flag in run]
        for i in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + min_words]), doc_id)
                < doc_id
            ):
                removed_mask[i : i + min_words] = [True] * min_words
        remaining[doc_id] = [
            word for word, removed in zip(words, removed_mask) if not removed
        ]
    return remaining


def assert_passages_removed(rows, texts):
    assert {
        row.doc_id: reference_words(row.text) for row in rows
    } == expected_remaining_words(texts)
    for row in rows:
        text = original = texts[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert row.text == text
        assert row.removed_words == len(reference_words(original)) - len(
            reference_words(text)
        )
        assert row.removed_chars == len(original or "") - len(text or "")


def test_removes_only_copied_reflowed_and_edited_passages(spark, monkeypatch):
    monkeypatch.setattr("airtrace.operators.joins._FACTS_PER_SLICE", 40)
    monkeypatch.setattr("airtrace.operators.joins._FILTER_WORDS", 16)
    passage = random_words(1, 90)
    paragraph = random_words(2, 120)

    def pad_text(seed, words, separator=" "):
        prefix = random_text(seed, 70)
        suffix = random_text(seed + 500, 9)
        return f"{prefix} in{seed} {separator.join(words)} out{seed} {suffix}"

    texts = [
        pad_text(9, passage[20:45]),
        pad_text(10, passage),
        "intro\n" + " ".join(paragraph),
    ]
    texts += [
        pad_text(11, passage),
        pad_text(12, passage, "\n"),
        pad_text(13, passage).upper(),
    ]
    texts += [
        pad_text(20 + n, passage[n : n + size])
        for n, size in enumerate([49, 50, 51, 49, 50])
    ]
    texts += [
        f"first{n}\n{replace_random_words(paragraph, 2, n)}\nlast{n}" for n in range(3)
    ]
    texts += [pad_text(100 + n, passage) for n in range(100)]
    texts += [
        None,
        "",
        " \n ",
        "short",
        "short",
        "la " * 300,
        "oh " + "la " * 60,
        texts[1],
    ]
    texts += [random_text(3, 60) * 2, f"{random_text(4, 50_000)} é {' '.join(passage)}"]
    rows = sorted(find_repeated_passages(documents(spark, texts)).collect())
    assert_passages_removed(rows, dict(enumerate(texts)))
    assert [row.removed_words for row in rows[:11]] == [
        0,
        0,
        0,
        90,
        90,
        90,
        0,
        50,
        51,
        0,
        50,
    ]
    assert [row.text for row in rows[11:14]] == [f"first{n}\nlast{n}" for n in range(3)]


def test_removes_adjacent_near_duplicate_paragraphs_totalling_min_words(spark):
    # Synthetic data: short paragraphs, and copies with the last word replaced.
    originals = [random_words(30 + n, size) for n, size in enumerate([25, 25, 24])]

    def make_variant(index, last_word):
        return " ".join([*originals[index][:-1], last_word])

    texts = [
        "\n".join([*map(" ".join, originals), "fin"]),
        f"top\n{make_variant(0, 'a')}\n\n{make_variant(1, 'a')}\nbottom",
        f"{make_variant(1, 'b')}\n{make_variant(2, 'b')}",
        f"{make_variant(0, 'c')}\nsomething new\n{make_variant(1, 'c')}",
        f"{make_variant(1, 'd')}\n{make_variant(2, 'd')}\nfin",
    ]
    rows = sorted(find_repeated_passages(documents(spark, texts)).collect())
    assert [row.text for row in rows] == [
        texts[0],
        "top\nbottom",
        texts[2],
        texts[3],
        "",
    ]
    assert_passages_removed(rows, dict(enumerate(texts)))


def test_removal_preserves_schema_and_drops_only_emptied_documents(spark):
    passage = random_text(5, 60)
    unchanged = [(1, passage), (1, passage), (None, passage), (4, None), (5, "")]
    docs_df = documents(spark, [*unchanged, (2, passage), (3, f"{passage}\nend")]).drop(
        "n_chars"
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected_df = documents(spark, [*unchanged, (3, "end")]).drop("n_chars")
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []


def test_full_corpus_matches_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    corpus = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows = repeated_passages(spark, data_dir).collect()
    assert any(row.removed for row in rows)
    assert_passages_removed(rows, dict(zip(corpus["doc_id"], corpus["text"])))
