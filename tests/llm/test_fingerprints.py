"""Tests for I-Match fingerprints, using plain Python term sets as the reference."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, lit, size, struct, xxhash64

from airtrace.llm.fingerprints import (
    IMatch,
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from airtrace.schemas import BIGINT, DOUBLE, STRING, schema
from tests.building import make_df
from tests.llm.building import (
    documents,
    replace_random_words,
    get_executed_plan,
    random_words,
    random_text,
)

SETTINGS = IMatch(min_idf=math.log(4), max_idf=math.log(120))
TEXTS = [random_text(n, 300) for n in range(301)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), SETTINGS)


def collect_fingerprints(spark, lexicon, texts):
    rows = (
        fingerprint(documents(spark, texts), lexicon, SETTINGS)
        .orderBy("doc_id")
        .collect()
    )
    return [row.fingerprint for row in rows]


def collect_similarities(spark, left, right):
    pairs = make_df(spark, zip(left, right), schema(a=STRING, b=STRING))
    return [
        value
        for (value,) in pairs.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


def count_aggregate_input_rows(fingerprints):
    """Execute the plan and return the input row count of its first aggregate."""
    fingerprints.collect()
    node, metrics = (
        fingerprints._jdf.queryExecution().executedPlan().executedPlan().plan(),
        [],
    )
    while node.children().nonEmpty():
        metrics = [] if "Aggregate" in node.nodeName() else [*metrics, node.metrics()]
        node = node.children().head()
    return next(
        m.apply("numOutputRows").value() for m in metrics if m.contains("numOutputRows")
    )


def test_fingerprints_match_iff_lexicon_terms_match(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    lexicon_terms = {
        term for term, count in doc_freqs.items() if 4 <= len(TEXTS) / count <= 120
    }
    assert lexicon.count() == len(lexicon_terms)
    words = TEXTS[0].split()
    extra_term = next(term for term in sorted(lexicon_terms) if term not in words)
    texts = [TEXTS[0], TEXTS[1], f"{TEXTS[0]} {extra_term}", f"{TEXTS[0]} ba unheardof"]
    texts += [
        ", ".join(sorted(words * 200)).upper(),
        " ".join(lexicon_terms.intersection(words)),
    ]
    term_sets = [
        lexicon_terms.intersection(re.findall(r"\w+", text.lower())) for text in texts
    ]
    for (a, terms_a), (b, terms_b) in combinations(
        zip(collect_fingerprints(spark, lexicon, texts), term_sets), 2
    ):
        assert (a == b) == (terms_a == terms_b)


def test_similarity_decreases_with_edit_count(spark, lexicon):
    texts = [
        replace_random_words(random_words(n, 300), num_edits, n)
        for num_edits in (0, 3, 30, 120)
        for n in range(40)
    ]
    fingerprints = collect_fingerprints(spark, lexicon, texts + TEXTS[100:140])
    means = np.reshape(
        collect_similarities(spark, fingerprints[:40] * 5, fingerprints), (5, 40)
    ).mean(axis=1)
    assert (
        means[0] == 1
        and means[1] > 0.6
        and all(np.diff(means) < 0)
        and means[-1] < 0.01
    )


def test_texts_without_lexicon_terms_do_not_all_collide(spark, lexicon):
    rows = [(None, "qq"), (1, None), (2, ""), (3, "zz"), (3, "zz"), (4, "Zz!")]
    no_id, null, empty, rare, capitalized = collect_fingerprints(spark, lexicon, rows)
    pairs = [(null, empty), (rare, capitalized), (rare, no_id), (rare, empty)]
    assert collect_similarities(spark, *zip(*pairs)) == [1, 1, 0, 0]


def test_fingerprints_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    spark, lexicon, monkeypatch
):
    expected = collect_fingerprints(spark, lexicon, TEXTS[:20])
    monkeypatch.setattr("airtrace.operators.joins.can_broadcast", lambda *_: False)
    assert collect_fingerprints(spark, lexicon, TEXTS[:20]) == expected


def test_empty_input_yields_no_fingerprints_and_plan_has_no_python_udfs(spark, lexicon):
    empty_docs = documents(spark, [])
    assert fingerprint(empty_docs, build_lexicon(empty_docs)).collect() == []
    assert not re.search(
        "Python|Pandas",
        get_executed_plan(fingerprint(documents(spark, ["a"]), lexicon)),
    )


def test_near_duplicates_making_up_a_third_of_corpus_remain_similar(spark):
    # Synthetic one-word edits of one text, whose terms become too frequent for the IDF range.
    near_duplicates = [
        replace_random_words(random_words(999, 300), 1, n) for n in range(150)
    ]
    corpus = documents(spark, near_duplicates + TEXTS[:300])
    rows = fingerprint(corpus, build_lexicon(corpus)).orderBy("doc_id").collect()
    assert all(row.lexicon_terms < IMatch().min_terms for row in rows[:150])
    fingerprints = [row.fingerprint for row in rows]
    similarities = collect_similarities(spark, fingerprints[:149], fingerprints[1:150])
    assert min(similarities) > 0.5 and np.mean(similarities) < 1
    assert (
        np.mean(collect_similarities(spark, fingerprints[:150], fingerprints[150:300]))
        < 0.01
    )


def test_fingerprint_ignores_order_of_non_lexicon_terms(spark, lexicon):
    forwards, backwards = collect_fingerprints(spark, lexicon, ["qq xx zz", "zz xx qq"])
    assert forwards == backwards


def test_aggregate_input_has_fewer_rows_than_lexicon_term_matches(spark):
    corpus = documents(spark, TEXTS)
    fingerprints = fingerprint(corpus.repartition("doc_id"), build_lexicon(corpus))
    assert (
        count_aggregate_input_rows(fingerprints)
        < sum(row.lexicon_terms for row in fingerprints.collect()) / 2
    )


def test_terms_with_colliding_hashes_count_once_if_either_is_in_lexicon(spark):
    words = spark.range(300_000).select(concat(lit("w"), "id").alias("word"))
    hash_code = F.hash(lit(SETTINGS.seed), xxhash64("word"))
    buckets = words.groupBy(hash_code).agg(
        collect_list(struct("word", xxhash64("word")))
    )
    (word_a, term_a), (word_b, term_b) = buckets.where(size(buckets[1]) == 2).first()[1]
    docs = documents(spark, [f"{word_a} {word_b}", f"{word_b} {word_a}", word_b])
    for terms, expected in (([term_a], [1, 1, 0]), ([term_a, term_b], [1, 1, 1])):
        custom_lexicon = make_df(
            spark, [(value, 2.0) for value in terms], schema(term=BIGINT, idf=DOUBLE)
        )
        rows = fingerprint(docs, custom_lexicon, SETTINGS).orderBy("doc_id").collect()
        assert [row.lexicon_terms for row in rows] == expected


def test_texts_with_duplicate_or_null_ids_are_fingerprinted_separately(spark, lexicon):
    texts = [TEXTS[0], TEXTS[1], "qq zz", None]
    rows = [(doc_id, text) for doc_id in (None, 7, 7) for text in texts]
    assert sorted(collect_fingerprints(spark, lexicon, rows)) == sorted(
        collect_fingerprints(spark, lexicon, texts) * 2
    )
