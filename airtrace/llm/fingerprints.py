"""I-Match document fingerprints, using only built-in Spark functions.

Very common and very rare terms are poor signals for duplicate detection. The mid-frequency terms
form the lexicon, and a document's sorted distinct lexicon terms are hashed (Chowdhury et al.,
2002). Changing a single term changes that hash, so random subsets of the lexicon are hashed too:
subsets without the term still match (Kołcz, Chowdhury and Alspector, 2004).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    log,
    lpad,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from airtrace.operators.columns import with_columns_evaluated_once
from airtrace.operators.joins import join_lookup
from airtrace.scratch import materialize

SUBSET_FRACTIONS = (
    1,
    *[2 / 3] * 3,
    *[1 / 8] * 4,
    *[1 / 32] * 8,
    *[1 / 128] * 12,
    *[1 / 512] * 4,
)

# ASCII characters other than letters and digits, and Unicode's spaces and general punctuation.
_TERM_DELIMITER_PATTERN = r"[\x00-/:-@\[-`{-\xBF\x{2000}-\x{206F}\x{3000}-\x{3003}]+"
_SEPARATOR = "-"


@dataclass(frozen=True)
class IMatch:
    """I-Match settings: the lexicon's IDF range, ln(documents / document frequency), and subsets.

    Each subset covers the given fraction of the lexicon. Large subsets detect small edits, and
    small ones still match after large edits. A text with fewer than ``min_terms`` lexicon terms
    falls back to the same subsets of all its terms. This keeps such texts from all colliding, and
    keeps near-duplicates similar when they are so numerous that their terms leave the IDF range.
    """

    min_idf: float = math.log(5)
    max_idf: float = math.log(2000)
    subset_shares: Sequence[float] = SUBSET_FRACTIONS
    min_terms: int = 5
    seed: int = 0


def build_lexicon(documents: DataFrame, config: IMatch = IMatch()) -> DataFrame:
    """Return the hashed ``term`` and corpus-wide ``idf`` of each ``text`` term in the IDF range."""
    idf = log(lit(documents.count()) / col("count"))
    terms = documents.select(explode(_terms()).alias("word"))
    doc_frequencies = terms.groupBy(xxhash64("word").alias("term")).count()
    in_idf_range = col("idf").between(config.min_idf, config.max_idf)
    return materialize(
        doc_frequencies.select("term", idf.alias("idf")).filter(in_idf_range)
    )


def fingerprint(
    documents: DataFrame,
    lexicon: DataFrame,
    config: IMatch = IMatch(),
    keys: Sequence[str] = ("doc_id",),
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keys``, ``keep_cols``, ``lexicon_terms`` and ``fingerprint`` of each text.

    A fingerprint is one hexadecimal hash per subset, joined by hyphens; a subset containing none
    of the text's terms leaves its slot empty. Equal texts have equal fingerprints, and null is
    treated as empty text. Duplicate rows are deduplicated, and empty input returns no rows. Texts
    are never truncated, and other columns are ignored.

    Shuffles four bytes per distinct term plus four per term outside the lexicon. No shuffle is
    needed if the rows are already partitioned by a key.
    """

    def seeded_hash(term: Column) -> Column:
        return F.hash(lit(config.seed), term)

    terms = documents.select(*keys, *keep_cols, _terms().alias("_terms"))
    # Give texts without terms an empty-string term, so their fingerprints have slots to match on.
    padded_terms = when(size("_terms") > 0, col("_terms")).otherwise(array(lit("")))
    all_codes = array(transform(padded_terms, lambda word: seeded_hash(xxhash64(word))))
    # arrays_zip pads with null, so only a text's first term carries the full array of hash codes.
    zipped = arrays_zip("_terms", _array_indices(padded_terms), "_carried")
    words = inline(zipped).alias("_word", "_position", "_all_codes")
    texts = with_columns_evaluated_once(
        terms, _all_terms=xxhash64("_terms"), _carried=all_codes
    )
    occurrences = texts.select(*keys, *keep_cols, "_all_terms", words)
    is_first = col("_all_codes").isNotNull()
    not_in_lexicon = col("_idf").isNull()
    hashed = occurrences.withColumns(
        {
            "_term": xxhash64("_word"),
            **{name: when(is_first, col(name)) for name in keep_cols},
        }
    )
    # Spark sorts every input row of a collect aggregation. Most distinct terms in prose are in the
    # lexicon, so collect only the rest and then remove them from the text's hash codes.
    aggregated = (
        join_lookup(
            hashed.drop("_word"), lexicon.toDF("_term", "_idf"), ["_term"], "left"
        )
        .filter(not_in_lexicon | is_first)
        .groupBy(*keys, "_all_terms")
        .agg(
            collect_set(when(not_in_lexicon, col("_position"))).alias("_outside"),
            *(any_value(name, True).alias(name) for name in (*keep_cols, "_all_codes")),
        )
    )
    lexicon_indices = array_except(_array_indices(col("_all_codes")), "_outside")
    lexicon_codes = array_distinct(
        transform(lexicon_indices, lambda i: get("_all_codes", i))
    )
    with_codes = aggregated.withColumn("_in_band", lexicon_codes)
    has_min_terms = size("_in_band") >= max(config.min_terms, 1)
    codes = sort_array(
        when(has_min_terms, col("_in_band")).otherwise(col("_all_codes"))
    )
    subset_ranges = pairwise(accumulate(config.subset_shares, initial=0))
    hashes = array(*(_hash_subset(start, end) for start, end in subset_ranges))
    return with_codes.withColumn("_codes", codes).select(
        *keys,
        *keep_cols,
        size("_in_band").alias("lexicon_terms"),
        array_join(hashes, _SEPARATOR).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching subsets, ignoring those empty on both sides."""
    matches = array_compact(
        zip_with(
            split(left, _SEPARATOR),
            split(right, _SEPARATOR),
            lambda a, b: when((a != "") | (b != ""), a == b),
        )
    )
    return try_divide(array_size(array_remove(matches, False)), array_size(matches))


def _terms() -> Column:
    """Return the distinct lowercase terms of ``text``, in order of appearance."""
    tokens = split(F.lower(coalesce("text", lit(""))), _TERM_DELIMITER_PATTERN)
    return array_except(tokens, array(lit("")))


def _array_indices(values: Column) -> Column:
    """Return the zero-based indices of a non-empty array."""
    return sequence(lit(0), size(values) - 1)


def _hash_subset(start: float, end: float) -> Column:
    """Hash the terms in one subset, defined as a range on the ring of seeded hash codes.

    Each range starts where the previous one ends, to minimize overlap between subsets.
    """
    lower, upper = (
        round(fraction * 2**32) % 2**32 - 2**31 for fraction in (start, end)
    )

    def in_range(code: Column) -> Column:
        meets_lower = code >= lower
        below_upper = code < upper
        return meets_lower & below_upper if lower < upper else meets_lower | below_upper

    empty_digest = _digest(start, end, array().cast("array<int>"))
    return replace(
        _digest(start, end, F.filter("_codes", in_range)), empty_digest, lit("")
    )


def _digest(start: float, end: float, content: Column) -> Column:
    """Return a hex digest: 64 bits for the full lexicon, enough to identify a text; else 32."""
    hex_digest = lpad(F.hex(xxhash64(lit(float(start)), content)), 16, "0")
    return F.left(hex_digest, lit(16 if end - start >= 1 else 8))
