"""Removes passages that an earlier document already holds.

Paragraphs are lines. All are banded by MinHash, the colliding ones are verified by their exact
Jaccard similarity, and each connected component belongs to its first document. In later documents,
adjacent paragraphs that repeat go if they have ``min_words`` words together.

That finds edited copies, but not a passage pasted into the middle of a line or broken into other
lines. So every run of ``min_words`` words is treated as a sliding paragraph too. It has a single
band, the MinHash of its long shingles, on which equal runs always collide; neighbouring runs
mostly share that value, so one row stands for a whole stretch of them (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Colliding runs must be equal word for word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    posexplode,
    split,
    struct,
    when,
    zeroifnull,
)

from airtrace.llm.batches import (
    Columns,
    map_rows,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from airtrace.llm.minhash import MinHash
from airtrace.llm.similarity import group_similar
from airtrace.llm.words import WORD_PATTERN, WordBatch
from airtrace.operators.joins import (
    join_salted_by_count,
    join_lookup,
    join_lookup_prefiltered,
    bloom_semi_join,
)
from airtrace.operators.kernels import register_module_by_value
from airtrace.scratch import Materializer, materialize, temporary_tables

register_module_by_value(__name__)

MIN_WORDS = 50
PARAGRAPH_MINHASH = MinHash(percent=80, permutations=128, miss_rate=1e-4)

_CONTENT_KEY = ("band", "digest")
_REMOVAL_SCHEMA = (
    "text string, removed_words bigint, removed array<struct<start:int,end:int>>"
)


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    minhash: MinHash = PARAGRAPH_MINHASH,
) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``removed_words``, ``removed_chars`` and ``removed``.

    A passage goes if it has at least ``min_words`` words and a document with a smaller id holds
    it as the same words in any layout, A to Z in either case. It also goes if each of its lines
    is similar to a line of some such document; blank lines do not interrupt it.
    ``removed`` lists the code points, ``start`` up to ``end``, that were cut from the original.

    There is one row per input row. Repeats inside the first document that holds a passage stay,
    so rows that share an id never cut each other; they should be copies, as all get the same
    cuts. Null and empty texts and rows without an id pass unchanged, long texts are searched in
    full, and an empty table gives no rows. Other columns are not read.
    """
    return _deduplicate_passages(
        documents.select("doc_id", "text"), min_words, minhash
    ).select(
        "doc_id",
        "text",
        "removed_words",
        zeroifnull(length("row.text") - length("text"))
        .cast("bigint")
        .alias("removed_chars"),
        "removed",
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    minhash: MinHash = PARAGRAPH_MINHASH,
) -> DataFrame:
    """The documents with all their columns and the texts that ``find_repeated_passages`` leaves.

    A document that loses all its words is dropped.
    """
    rows = _deduplicate_passages(documents, min_words, minhash)
    is_left = (col("removed_words") == 0) | col("text").rlike(WORD_PATTERN)
    shortened = col("row").withField("text", col("text")).alias("row")
    return rows.filter(is_left).select(shortened).select("row.*")


def _deduplicate_passages(
    documents: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """``doc_id``, each input ``row`` as a struct, and the ``_CUT_COLUMNS``."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    texts = rows.select("doc_id", "row.text").filter(col("doc_id").isNotNull())
    with temporary_tables(documents.sparkSession) as store:
        lines = _find_duplicate_lines(texts, minhash, store)
        runs = _find_duplicate_ngrams(texts, min_words, store)
        cuts = materialize(
            lines.unionByName(runs, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                *(
                    collect_list(name).alias(f"{name}s")
                    for name in ("line", "start", "end")
                )
            )
        )
    affected = when(col("lines").isNotNull(), col("row.text"))
    # Declared so, the function is not copied into a later filter and run twice on every text.
    cut_once = arrow_udf(_remove_spans_batch, _REMOVAL_SCHEMA).asNondeterministic()
    cut = cut_once(affected, lit(min_words), "lines", "starts", "ends")
    return (
        rows.join(cuts.hint("merge"), "doc_id", "left")
        .select("doc_id", "row", cut.alias("cut"))
        .withColumn("text", coalesce("cut.text", "row.text"))
        .select("doc_id", "row", "text", "cut.removed_words", "cut.removed")
    )


def _find_duplicate_lines(
    texts: DataFrame, minhash: MinHash, keep: Materializer
) -> DataFrame:
    """``doc_id`` and ``line`` of the paragraphs whose component begins in an earlier document."""

    def worded_lines(documents: DataFrame) -> DataFrame:
        lines = posexplode(split("text", "\n")).alias("part", "text")
        return documents.select("doc_id", lines).filter(col("text").rlike(WORD_PATTERN))

    with temporary_tables(texts.sparkSession) as store:
        paragraphs = group_similar(texts, worded_lines, minhash, store)
        later = paragraphs.filter(col("doc_id") > col("first_doc_id"))
        return keep(later.select("doc_id", col("part").alias("line")))


def _find_duplicate_ngrams(
    texts: DataFrame, min_words: int, keep: Materializer
) -> DataFrame:
    """The words, ``start`` up to ``end`` of ``doc_id``, in runs that an earlier document holds.

    A stretch that is equal to an earlier one goes as a whole. Only where different stretches
    collide, as at the ends of a pasted passage, are their runs compared one by one.
    """
    with temporary_tables(texts.sparkSession) as store:
        columns = "doc_id bigint, start int, end int, band bigint, digest bigint"
        stretches = store(
            map_rows(texts, partial(_minimizer_spans, min_words), columns)
        )
        bands = stretches.groupBy("band").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            (F.min("digest") < F.max("digest")).alias("is_mixed"),
        )
        colliding = store(
            join_lookup_prefiltered(
                stretches, store(bands.filter("is_shared")), ["band"]
            )
        )
        dated = join_lookup(
            colliding,
            store(_find_shared_content(colliding).drop("count")),
            _CONTENT_KEY,
            "left",
        )
        undecided = store(
            dated.filter(
                col("is_mixed") & (col("doc_id") == coalesce("first", "doc_id"))
            )
            .groupBy("doc_id")
            .agg(
                flatten(collect_list(array("start", "end", "band"))).alias("stretches")
            )
        )
        likely = bloom_semi_join(texts, undecided.select("doc_id"))
        holders = likely.join(undecided.hint("merge"), "doc_id")
        runs = store(
            map_rows(holders, partial(_expand_spans_to_ngrams, min_words), columns)
        )
        single = join_salted_by_count(
            runs, store(_find_shared_content(runs)), _CONTENT_KEY
        )
        found = dated.select(single.columns).union(single)
        return keep(found.filter("doc_id > first").select("doc_id", "start", "end"))


def _find_shared_content(spans: DataFrame) -> DataFrame:
    """The ``first`` document and the ``count`` of each content that several documents hold."""
    holders = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    counted = spans.groupBy(*_CONTENT_KEY).agg(*holders, count("*").alias("count"))
    return counted.filter("first < last").drop("last")


def _minimizer_spans(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """One row for consecutive runs of ``min_words`` words that have the same least shingle."""
    width = max(1, 2 * min_words // 5)
    for batch in batches:
        words = WordBatch(batch["text"])
        counts = np.maximum(words.counts - min_words + 1, 0)
        runs = ranges(words.offsets[:-1], counts)
        shingles = words.hash_runs(np.arange(words.offsets[-1] - width + 1), width)
        least = _sliding_minimum(shingles, min_words - width + 1)[runs]
        firsts = np.union1d(
            run_starts(least), lengths_to_offsets(counts)[:-1][counts > 0]
        )
        lengths = np.diff(firsts, append=len(runs)) + min_words - 1
        rows = np.searchsorted(words.offsets, runs[firsts], side="right") - 1
        yield _build_span_columns(
            batch, words, rows, runs[firsts], lengths, least[firsts].view(np.int64)
        )


def _expand_spans_to_ngrams(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """One row for each run in ``stretches``, which lists start, end and band of each in turn."""
    for batch in batches:
        words = WordBatch(batch["text"])
        listed = batch["stretches"]
        starts, ends, bands = listed.flatten().to_numpy().reshape(-1, 3).T
        rows = np.repeat(np.arange(len(batch)), listed.value_lengths().to_numpy() // 3)
        counts = np.minimum(ends, words.counts[rows]) - starts - min_words + 1
        counts = np.maximum(counts, 0)
        runs = ranges(words.offsets[rows] + starts, counts)
        yield _build_span_columns(
            batch, words, rows.repeat(counts), runs, min_words, bands.repeat(counts)
        )


def _build_span_columns(batch, words, rows, firsts, lengths, bands) -> Columns:
    starts = firsts - words.offsets[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
        "end": starts + lengths,
        "band": bands,
        "digest": words.hash_runs(firsts, lengths).view(np.int64),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _remove_spans_batch(
    texts: pa.Array,
    min_words: pa.Array,
    lines: pa.Array,
    starts: pa.Array,
    ends: pa.Array,
) -> pa.Array:
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    kind = pa.struct(
        {"text": pa.string(), "removed_words": pa.int64(), "removed": pa.list_(span)}
    )
    results = (
        (
            _remove_spans(
                text.as_py(), least.as_py(), *(part.values.to_numpy() for part in parts)
            )
            if text.is_valid
            else (None, 0, [])
        )
        for text, least, *parts in zip(texts, min_words, lines, starts, ends)
    )
    return pa.array(results, kind, size=len(texts))


def _remove_spans(
    text: str, min_words: int, lines: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Take out the ranges of words, and adjacent ``lines`` that have ``min_words`` words together.

    Each cut takes the white space on one side with it.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = (points != 0x20) & ((points < 0x09) | (points > 0x0D))
    opens, closes = _true_spans(in_word).T
    begun, ended = (
        np.bincount(at, minlength=len(opens))[: len(opens)] for at in (starts, ends)
    )
    line_of_word = np.searchsorted(np.flatnonzero(points == 0x0A), opens)
    gone = np.cumsum(begun - ended) > 0
    for first, after in _true_spans(np.isin(line_of_word, lines)):
        if after - first >= min_words:
            gone[first:after] = True
    spans, kept, done = [], [], 0
    for first, after in _true_spans(gone):
        start = int(opens[first])
        end = int(closes[after - 1])
        following = int(opens[after]) if after < len(opens) else len(text)
        if first and (after == len(opens) or "\n" in text[end:following]):
            start = int(closes[first - 1])
        else:
            end = following
        spans.append((start, end))
        kept.append(text[done:start])
        done = end
    return "".join([*kept, text[done:]]), int(gone.sum()), spans


def _true_spans(flags: np.ndarray) -> np.ndarray:
    """The first place of each run of true values, and the place after its last."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)
