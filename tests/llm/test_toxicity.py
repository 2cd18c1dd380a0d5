"""Test deobfuscation and the toxicity classifier. All insults and obfuscations are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from airtrace.llm import deobfuscation
from airtrace.llm.queries import toxicity_scores
from airtrace.llm.toxicity import THRESHOLD, train_toxicity_model
from tests.building import make_df
from tests.llm.building import (
    LABEL,
    documents,
    random_words,
    collect_scores,
    random_text,
)

INSULTS = ["glorpish", "sneevit", "blatchock", "zorgle"]
OBFUSCATIONS = [
    lambda word: word.translate(str.maketrans("aeiost", "4310$7")),
    " ".join,
    ".".join,
    lambda word: "".join(
        letter * (1 + 3 * (letter in "aio")) for letter in word
    ).upper(),
    lambda word: " ".join(word.replace("o", "0")),
]


def make_toxic_text(seed, obfuscate=str):
    rng = random.Random(seed)
    words = random_words(seed, 80)
    for insult in rng.choices(INSULTS, k=rng.randint(2, 4)):
        words.insert(rng.randrange(80), obfuscate(insult))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n) if n % 5 == 0 else random_text(n, 80) for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(602)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*texts, None, ""]), make_df(spark, labels, LABEL)
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    cases = {
        f"Ba {obfuscate(word)}, lo": f"ba {word}, lo"
        for obfuscate in OBFUSCATIONS
        for word in INSULTS
    }
    plain_texts = [
        random_text(1_000, 300),
        "bade 555-0134 lo 2024!",
        "zwölf 𝔘 — 日本",
        "ba" * 500,
        "",
    ]
    cases |= dict(zip(plain_texts, plain_texts)) | {None: "", " ba\n\tlo ": "ba lo"}
    restored_df = documents(spark, cases).select(
        "text", model.decoder.restore(col("text"))
    )
    assert dict(restored_df.collect()) == cases


@pytest.mark.parametrize("span", ["5n33v1t", "b!!a-a-a", "1l1|o0", "s t 4 a"])
def test_viterbi_finds_minimum_cost_path(model, span):
    decoder = model.decoder
    code_points = np.array([*map(ord, f"{span}\n")])
    candidates, penalties = deobfuscation._build_lattice(
        code_points, decoder.alphabet[code_points]
    )
    options = [[*zip(c[p >= 0], p[p >= 0])] for c, p in zip(candidates.T, penalties.T)]
    costs = {}
    for path in itertools.product(*options):
        emitted = [code_point for code_point, _ in path if code_point >= 0]
        cost = decoder.costs[
            deobfuscation._encode_ngrams(decoder.alphabet[emitted])
        ].sum()
        cost += sum(int(penalty) for _, penalty in path)
        text = "".join(map(chr, emitted[:-1]))
        costs[text] = min(cost, costs.get(text, cost))
    assert costs[decoder.decode(pa.array([span])).texts()[0].as_py()] == min(
        costs.values()
    )


def test_detects_unseen_toxic_texts_with_any_obfuscation(spark, model):
    toxic_texts = [
        make_toxic_text(1_000 + n, obfuscate)
        for n in range(10)
        for obfuscate in (str, *OBFUSCATIONS)
    ]
    assert min(collect_scores(spark, model, toxic_texts)) >= THRESHOLD
    assert (
        max(
            collect_scores(
                spark, model, [random_text(2_000 + n, 10 * n) for n in range(50)]
            )
        )
        < 0.3
    )


def test_scores_full_text_and_treats_edge_cases_as_non_toxic(spark, model):
    long_text = random_text(3_000, 100_000)
    toxic_suffix = " ".join(make_toxic_text(4_000 + n) for n in range(300))
    null_score, empty_score, *benign_scores, toxic_score = collect_scores(
        spark, model, [None, "", "1" * 9**5, long_text, long_text + toxic_suffix]
    )
    assert (
        null_score == empty_score
        and max(empty_score, *benign_scores) < 0.3
        and toxic_score >= THRESHOLD
    )


def test_untrained_model_returns_neutral_scores(spark):
    untrained = train_toxicity_model(documents(spark, []), make_df(spark, [], LABEL))
    assert collect_scores(spark, untrained, [None, make_toxic_text(0)]) == [0.5, 0.5]
    assert collect_scores(spark, untrained, []) == []


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_dir):
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out_pdf = (
        toxicity_scores(spark, sample_dir)
        .toPandas()
        .merge(labels_pdf)
        .query("held_out")
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.02
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.6
