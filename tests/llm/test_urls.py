"""Test URL filtering rules and the character n-gram model. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from airtrace.llm.queries import URL_RULES, url_verdicts
from airtrace.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from airtrace.schemas import BIGINT, STRING, schema
from tests.building import make_df
from tests.llm.building import random_words, with_conflicting_columns

PAGE_SCHEMA = schema(page_id=BIGINT, url=STRING)
LABELLED_URL_SCHEMA = schema(url=STRING, verdict=STRING)

MATCHED_URL_CASES = {
    "http://A.Example.NET/en/X?q=/de/#f": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "x://org/fr/a://b.net/": ("org", "/fr/a://b.net/", "org/fr/", ALLOW),
    "https://É.example.com/de/\n1": (
        "É.example.com",
        "/de/\n1",
        "example.com/de/",
        BLOCK,
    ),
}
UNMATCHED_URL_CASES = {
    "http://a.net": ("a.net", ""),
    "http://a.net?/x": ("a.net", ""),
    "http://a.net:80/": ("a.net:80", "/"),
    "http://planet/": ("planet", "/"),
    "http://a.com/" + "x" * 200_000: ("a.com", "/" + "x" * 200_000),
    "a.net/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def collect_url_verdicts(spark, urls, rules=URL_RULES):
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, url) for url in urls], PAGE_SCHEMA)
    )
    return classify_urls(pages_df, rules).collect()


def make_labelled_urls(seed, count):
    names = random_words(seed, count)
    allowed = [
        (f"https://{name}.example/docs/{n}.html", ALLOW) for n, name in enumerate(names)
    ]
    return allowed + [
        (f"http://win-{name}-cash{n}.example/x", BLOCK) for n, name in enumerate(names)
    ]


def test_applies_longest_matching_rule_and_scores_unmatched_urls(spark):
    rows = collect_url_verdicts(spark, [*MATCHED_URL_CASES, *UNMATCHED_URL_CASES, None])
    assert [row[1:5] for row in rows[: len(MATCHED_URL_CASES)]] == list(
        MATCHED_URL_CASES.values()
    )
    unmatched = rows[len(MATCHED_URL_CASES) :]
    assert [row[1:3] for row in unmatched] == [*UNMATCHED_URL_CASES.values(), ("", "")]
    assert all(row.rule is None and 0 <= row.block_score <= 1 for row in unmatched)
    assert all((row.verdict == BLOCK) == (row.block_score > 0.5) for row in unmatched)


def test_tied_rules_block_and_untrained_model_allows(spark):
    (tie,) = collect_url_verdicts(
        spark, ["http://a.b/"], [Rule(BLOCK, "a.b"), Rule(ALLOW, "a.b")]
    )
    (unmatched,) = collect_url_verdicts(spark, ["http://a.b/"], [])
    assert (tie.verdict, unmatched.verdict, unmatched.block_score) == (
        BLOCK,
        ALLOW,
        0.5,
    )
    assert collect_url_verdicts(spark, []) == []


def test_model_is_normalized_and_classifies_unseen_urls(spark):
    model = train_url_model(
        make_df(spark, make_labelled_urls(1, 300), LABELLED_URL_SCHEMA), min_share=5e-4
    )
    unseen_df = make_df(spark, make_labelled_urls(2, 100), LABELLED_URL_SCHEMA)
    scored = unseen_df.select("verdict", model.score(col("url"))).collect()
    assert all((score > 0.5) == (verdict == BLOCK) for verdict, score in scored)
    for context in (b"docs", b"zzzz", b"ple/"):
        data = np.array([[*context, byte] for byte in range(256)], np.uint8).ravel()
        probabilities = model.accepted.probabilities(data, np.arange(4, len(data), 5))
        assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)
    assert all(len(keys) <= 1 / 5e-4 for keys, _ in model.accepted.masses)


def test_model_agrees_with_rule_based_training_labels(spark, sample_dir):
    matched = [row for row in url_verdicts(spark, sample_dir).collect() if row.rule]
    assert (
        np.mean([(row.block_score > 0.5) == (row.verdict == BLOCK) for row in matched])
        > 0.9
    )


def test_rare_host_ngrams_are_not_pruned_in_large_class(spark):
    rare_urls = [(f"http://qzjkw.example/{n}", BLOCK) for n in range(4)]
    model = train_url_model(
        make_df(spark, make_labelled_urls(1, 15_000) + rare_urls, LABELLED_URL_SCHEMA)
    )
    highest_order_ngrams, _ = model.rejected.masses[-1]
    assert int.from_bytes(b"qzjkw") in highest_order_ngrams


def test_distributed_model_scores_match_collected_model(spark, monkeypatch):
    train_df = make_df(spark, make_labelled_urls(1, 200), LABELLED_URL_SCHEMA)
    urls = [
        *dict(make_labelled_urls(2, 20)),
        *MATCHED_URL_CASES,
        *UNMATCHED_URL_CASES,
        None,
    ]
    pages_df = make_df(spark, [*enumerate(urls), (0, urls[0])], PAGE_SCHEMA)
    expected = sorted(
        classify_urls(pages_df, URL_RULES, train_url_model(train_df)).collect()
    )
    monkeypatch.setattr("airtrace.llm.urls.MAX_COLLECTED_GRAMS", 10)
    distributed_model = train_url_model(train_df)
    actual = sorted(classify_urls(pages_df, URL_RULES, distributed_model).collect())
    assert distributed_model.grams.count() > 10
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])
