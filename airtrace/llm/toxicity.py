"""A lexicon-based toxicity classifier that scores deobfuscated text.

Training builds a lexicon of the words and prefixes that occur almost exclusively in toxic
examples. Occurrences are deduplicated by context (previous and next word), so many copies of one
toxic page do not bias its ordinary words. Lexicon hits in a text's highest-scoring window are
calibrated on out-of-fold features. The final weights are averaged across folds, which
down-weights terms that correlate with the label only by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from airtrace.llm.batches import Columns, map_rows, map_values
from airtrace.llm.deobfuscation import Deobfuscator, train_deobfuscator
from airtrace.llm.learning import Calibration, sample_labelled_documents
from airtrace.llm.words import hash_words, mix64
from airtrace.operators.kernels import register_module_by_value
from airtrace.scratch import Materializer, temporary_tables

register_module_by_value(__name__)

MAX_TRAINING_DOCUMENTS = 12_000
MAX_TERMS = 20_000
THRESHOLD = 0.7

_FOLDS = 4
_PREFIX_LENGTHS = range(4, 9)
_PREFIX_MARKER = "*"
# Priors: how many times more likely a toxic term is in toxic text, and the odds that a term is toxic.
_TOXIC_LIFT = 100
_TOXIC_TERM_ODDS = 1e-3
# Score each text by its most toxic window of this many words, so that long texts neither dilute a
# toxic passage nor accumulate spurious hits.
_WINDOW_WORDS = 300
# Smoothing added to the word count, so that one hit in a very short text is not a high density.
_PRIOR_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, a lexicon of ``terms`` with ``weights`` in [0, 1], and a score calibration."""

    decoder: Deobfuscator
    terms: pa.Array
    weights: np.ndarray
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, treating null as an empty string.

        The score depends only on the text, so identical texts get identical scores. An empty text
        scores the same as any other text with no lexicon hits.
        """

        def score_batch(texts: pa.Array) -> np.ndarray:
            folds = np.zeros(len(texts), int)
            features = _toxicity_features(
                self.decoder, self.terms, self.weights[None], folds, texts
            )
            return self.calibration.probability(features)

        return map_values(make_valid_utf8(text), score_batch, "double")


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Train on at most ``max_documents`` documents with a ``label`` (1 = toxic, 0 = clean).

    The deobfuscator's language model is trained on all documents, without labels. The lexicon
    keeps the ``MAX_TERMS`` most discriminative terms. With no examples (e.g. empty tables),
    every score is 0.5. Reads only ``doc_id``, ``text`` and ``label``.
    """
    decoder = train_deobfuscator(documents)
    with temporary_tables(documents.sparkSession) as materializer:
        examples = materializer(
            sample_labelled_documents(
                documents, labels, max_documents, materializer
            ).select(
                "label",
                pmod(xxhash64("text"), lit(_FOLDS)).alias("fold"),
                make_valid_utf8("text").alias("text"),
            )
        )
        terms, counts, totals = _count_terms(examples, decoder, materializer)
        train_masks = [np.arange(_FOLDS) != fold for fold in range(_FOLDS)]
        fold_weights = np.array(
            [
                _compute_term_weights(counts[:, mask], totals[mask])
                for mask in train_masks
            ]
        )

        def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                folds = batch["fold"].to_numpy()
                hits, density = _toxicity_features(
                    decoder, terms, fold_weights, folds, batch["text"]
                ).T
                yield {"label": batch["label"], "hits": hits, "density": density}

        features_df = map_rows(
            examples, extract_features, "label int, hits double, density double"
        )
        samples = np.array(sorted(features_df.collect())).reshape(-1, 3)
    calibration = Calibration.fit(samples[:, 1:], samples[:, 0])
    return ToxicityModel(decoder, terms, fold_weights.mean(axis=0), calibration)


def _count_terms(
    examples: DataFrame, decoder: Deobfuscator, materializer: Materializer
):
    """Return candidate terms, their distinct context counts by fold and label, and corpus totals."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words, indices, offsets = decoder.decode(batch["text"]).words()
            hashes = hash_words(words)[indices]
            prev_hashes = np.append(np.uint64(0), hashes)
            next_hashes = np.append(hashes, np.uint64(0))
            prev_hashes[offsets] = next_hashes[offsets] = 0
            cell_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            yield {
                "word": words.take(indices),
                "context": (mix64(prev_hashes[:-1]) + next_hashes[1:]).astype(np.int32),
                "cell": np.repeat(cell_ids, np.diff(offsets)).astype(np.int8),
            }

    cell_columns = [f"cell_{cell}" for cell in range(2 * _FOLDS)]
    word_counts = materializer(
        map_rows(examples, extract_contexts, "word string, context int, cell tinyint")
        .groupBy("word", "context", col("cell") % 2)
        .agg(F.min("cell").alias("cell"))
        .groupBy("word")
        .agg(
            *(
                count_if(col("cell") == cell).alias(name)
                for cell, name in enumerate(cell_columns)
            )
        )
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in cell_columns]
    totals = np.array(word_counts.agg(*sum_exprs).first()).reshape(_FOLDS, 2)
    prefixes = (
        when(
            F.length("word") > length,
            concat(left("word", lit(length)), lit(_PREFIX_MARKER)),
        )
        for length in _PREFIX_LENGTHS
    )
    cell_log_odds = np.tile(_log_odds_per_occurrence(totals), _FOLDS).tolist()
    evidence = sum(
        col(name) * log_odds for name, log_odds in zip(cell_columns, cell_log_odds)
    )
    candidates = (
        word_counts.select(
            explode(array_compact(array("word", *prefixes))).alias("term"),
            *cell_columns,
        )
        .groupBy("term")
        .agg(*sum_exprs)
        .filter(evidence > 0)
        .orderBy(evidence.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    counts = np.column_stack([candidates[name].to_numpy() for name in cell_columns])
    return candidates["term"].combine_chunks(), counts.reshape(-1, _FOLDS, 2), totals


def _log_odds_per_occurrence(totals: np.ndarray) -> np.ndarray:
    """Return how much one clean and one toxic occurrence each add to a term's toxicity log-odds."""
    baseline = totals.sum(axis=0) + 1.0
    toxic = baseline * [1, _TOXIC_LIFT]
    return np.log(toxic / toxic.sum()) - np.log(baseline / baseline.sum())


def _compute_term_weights(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each term's toxicity posterior (0 unless above 0.5), discounted for clean occurrences."""
    label_counts = counts.sum(axis=1)
    log_odds = label_counts @ _log_odds_per_occurrence(totals) + np.log(
        _TOXIC_TERM_ODDS
    )
    toxic_share = label_counts[:, 1] / np.maximum(label_counts.sum(axis=1), 1)
    weights = np.exp(-np.logaddexp(0, -log_odds)) * (log_odds > 0) * toxic_share**4
    # Quantize so that sums are exact and a score does not depend on the other texts in its batch.
    return np.round(weights * 1024) / 1024


def _toxicity_features(
    decoder: Deobfuscator,
    terms: pa.Array,
    weights: np.ndarray,
    folds: np.ndarray,
    texts: pa.Array,
) -> np.ndarray:
    """Return hit count and density features for each text's top window, using its fold's ``weights``."""
    words, indices, offsets = decoder.decode(texts).words()
    word_lengths = pc.utf8_length(words).to_numpy()
    padded_weights = np.pad(weights, ((0, 0), (0, 1)))

    def look_up_weights(query_terms: pa.Array) -> np.ndarray:
        return padded_weights[
            :, pc.index_in(query_terms, terms).fill_null(len(terms)).to_numpy()
        ]

    word_weights = look_up_weights(words)
    for length in _PREFIX_LENGTHS:
        longer_ids = np.flatnonzero(word_lengths > length)
        prefixes = pc.utf8_slice_codeunits(words.take(longer_ids), 0, length)
        prefix_terms = pc.binary_join_element_wise(prefixes, _PREFIX_MARKER, "")
        word_weights[:, longer_ids] = np.maximum(
            word_weights[:, longer_ids], look_up_weights(prefix_terms)
        )
    hit_positions = np.flatnonzero(word_weights.any(axis=0)[indices])
    hit_rows = offsets.searchsorted(hit_positions, side="right") - 1
    cum_weights = np.cumulative_sum(
        word_weights[folds[hit_rows], indices[hit_positions]], include_initial=True
    )
    window_ends = hit_positions.searchsorted(
        np.minimum(hit_positions + _WINDOW_WORDS, offsets[hit_rows + 1])
    )
    hits = np.zeros(len(texts))
    np.maximum.at(hits, hit_rows, cum_weights[window_ends] - cum_weights[:-1])
    smoothed_lengths = np.minimum(np.diff(offsets), _WINDOW_WORDS) + _PRIOR_WORDS
    return np.column_stack([np.log1p(hits), np.sqrt(hits / smoothed_lengths)])
