"""End-to-end pipeline tests on synthetic data with duplicates, low-quality text and edge cases."""

from collections import Counter

import corpus_pipeline
from airtrace.scratch import materialize
from tests.building import write
from tests.llm.building import (
    DOCUMENT,
    LABELS,
    document_rows,
    documents,
    replace_random_words,
    random_words,
    random_text,
)

CLEAN_DOCS = [
    (n, random_text(n, 150 + n), f"source{n % 4}" if n % 9 else None)
    for n in range(120)
]
LOW_QUALITY_DOCS = [
    (200 + n, "!! ".join(random_words(200 + n, 200)).upper()) for n in range(40)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, replace_random_words(random_words(1, 151), 1, 0)),
    CLEAN_DOCS[2],
]
QUOTING_DOC = (
    302,
    f"{random_text(302, 90)} [ {' '.join(random_words(3, 153)[40:100])} ] {random_text(303, 90)}",
)
ODD = [
    (None, random_text(400, 200)),
    (401, random_text(401, 30_000)),
    (402, None),
    (403, ""),
]


def write_corpus(data_dir, rows, labels):
    write(data_dir / "documents.parquet", document_rows(rows), DOCUMENT)
    write(data_dir / "labels.parquet", labels, LABELS)
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, QUOTING_DOC, *ODD]
    labels = [
        (row[0], int(row in CLEAN_DOCS), None)
        for row in (CLEAN_DOCS + LOW_QUALITY_DOCS)
        if row[0] % 4
    ]
    data_dir = write_corpus(tmp_path, rows, labels)
    stage_dfs = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduped, trimmed, mixed, encoded = (df.collect() for df in stage_dfs)

    def count_ids(doc_rows):
        return Counter(row[0] for row in doc_rows if row[1])

    assert count_ids(filtered) == count_ids(rows) - count_ids(LOW_QUALITY_DOCS)
    assert (
        count_ids(deduped)
        == count_ids(trimmed)
        == count_ids(filtered) - count_ids(DUPLICATE_DOCS)
    )
    (trimmed_doc,) = set(trimmed) - set(deduped)
    assert trimmed_doc.text == f"{random_text(302, 90)} [ ] {random_text(303, 90)}"
    assert trimmed_doc.n_chars == len(trimmed_doc.text)
    assert set(mixed) <= set(trimmed) and set(count_ids(mixed).values()) == {1, 2}
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.round_trip for row in encoded
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        result_df.columns[:2] == ["doc_id", "token_ids"] and result_df.collect() == []
    )
