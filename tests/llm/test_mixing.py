"""Test source mixing against reference Sainte-Lague apportionment and iterative redistribution."""

import random
from collections import Counter

import pytest

from airtrace.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from airtrace.llm.queries import source_mix
from airtrace.schemas import DOUBLE, STRING, schema
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.building import documents, reference_words

RECIPE = MixConfig(scale=1.5, block_words=16, shard_blocks=37)
WEIGHT = schema(source=STRING, weight=DOUBLE)


def corpus_rows():
    rng = random.Random(0)
    names = ["hot", "B", "a", "", "é", "\U0001f6e9", None]
    sources = rng.choices(names, [9, 4, 4, 1, 3, 3, 2], k=400)
    rows = [(n, "w " * rng.randrange(60), source) for n, source in enumerate(sources)]
    edge_cases = [(None, "no id", "a"), (400, None, "mute"), (401, "w " * 3_000, "hot")]
    return rows + edge_cases + [(402, "said twice", "")] * 2


def expected_targets(sizes, scale=1.5, max_epochs=2):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (3, 1, 2)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        budget = scale * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            n: max_epochs * sizes[n]
            for n in shares
            if shares[n] > max_epochs * sizes[n]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_near_targets(rows, block_words):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_targets(sizes)
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= block_words


def make_mix_plan(docs_df, config=RECIPE):
    return plan_mix(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), config)


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(documents(spark, corpus_rows()))


def test_each_source_is_within_one_block_of_capped_target(mix):
    rows = mix.taken_words().collect()
    assert_same_rows(
        [r[:2] for r in rows],
        [(r[0], len(reference_words(r[1]))) for r in corpus_rows()],
    )
    assert_near_targets(rows, RECIPE.block_words)


def test_shard_quotas_match_sainte_lague_apportionment(mix):
    sources = mix.sources.orderBy("source_no").collect()
    allocated, expected = Counter(), Counter()
    for block in range(round(sum(row.target for row in sources) / RECIPE.block_words)):
        source = max(
            sources, key=lambda row: row.target / (2 * allocated[row.source] + 1)
        ).source
        allocated[source] += 1
        expected[block // RECIPE.shard_blocks, source] += 1
    assert {
        (q.shard, q.source): q.blocks for q in mix.quotas.collect() if q.blocks
    } == expected


def test_document_copy_counts_match_sampled_blocks(spark, mix):
    docs_df = documents(spark, corpus_rows())
    mixed = mix.documents(docs_df).collect()
    assert {row.document for row in mixed} <= set(docs_df.collect())
    assert {row.epoch for row in mixed} == {0, 1}
    copies = Counter(row.document.doc_id for row in mixed)
    expected = Counter()
    for row in mix.taken_words().filter("size > 0").collect():
        expected[row.doc_id] += row.taken / row.size
    assert all(
        abs(copies[doc_id] - expected[doc_id]) < 1 for doc_id in expected | copies
    )
    assert len({row.shard for row in mixed}) > 25


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    shuffled_df = documents(session, corpus_rows()[::-1]).repartition(5)
    expected = Counter(mix.taken_words().collect())
    assert Counter(make_mix_plan(shuffled_df).taken_words().collect()) == expected
    reseeded_plan = make_mix_plan(shuffled_df, MixConfig(1.5, block_words=16, seed=1))
    assert Counter(reseeded_plan.taken_words().collect()) != expected


def test_skips_unweighted_sources_and_caps_others_at_max_epochs(spark):
    docs_df = documents(
        spark, [(1, "w " * 64, "a"), (2, "w " * 64, "b"), (3, "w " * 64, "c")]
    )
    weights_df = make_df(spark, [("a", 0.1), ("b", 0.0), ("z", 1.0)], WEIGHT)
    sampled_df = plan_mix(docs_df, weights_df, MixConfig(scale=9)).taken_words()
    assert dict(sampled_df.select("doc_id", "taken").collect()) == {1: 128, 2: 0, 3: 0}


def test_sample_corpus_meets_targets(spark, sample_dir):
    assert_near_targets(
        source_mix(spark, sample_dir).collect(), MixConfig().block_words
    )


def test_empty_input_returns_empty_mix(spark):
    assert make_mix_plan(documents(spark, [])).taken_words().collect() == []
