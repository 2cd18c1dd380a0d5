"""Compression-based text quality classifier.

Trains one Zstandard dictionary on good examples and another on bad examples, then compresses each
text with both. Texts are compressed in short chunks because, on long inputs, the compressor soon
favours its own history over the dictionary. The difference in compressed size per input byte is
calibrated to a probability on a separate set of examples.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from airtrace.llm.batches import map_values, ranges, texts_to_buffer
from airtrace.llm.learning import Calibration, sample_labelled_documents
from airtrace.operators.kernels import register_module_by_value
from airtrace.scratch import temporary_tables

register_module_by_value(__name__)

MAX_TRAINING_DOCUMENTS = 20_000
CHUNKS_PER_TEXT = 8
MAX_DICTIONARY_CHUNKS = 8000
THRESHOLD = 0.3

_CHUNK_BYTES = 256
_DICTIONARY_BYTES = 110 * 1024
_COMPRESSION_LEVEL = 3
# Fixed overhead per compressed chunk: magic number, frame header and block header.
_FRAME_BYTES = 9
# Smoothing term added to the text length, so one byte cannot dominate a very short text's score.
_PRIOR_BYTES = 32


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and their probability calibration."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability (0 to 1) that the full text is good. Null is treated as empty."""

        def kernel(texts: pa.Array) -> np.ndarray:
            return self.calibration.probability(
                _compression_features(self.dictionaries, texts)
            )

        return map_values(text, kernel, "double")

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving all columns.

        Scores depend only on the text, so duplicate rows are either all kept or all dropped.
        Empty input produces an empty result.
        """
        return documents.filter(self.score(col("text")) >= threshold)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    chunks_per_text: int | None = CHUNKS_PER_TEXT,
    max_chunks: int | None = MAX_DICTIONARY_CHUNKS,
    balanced: bool = True,
) -> QualityModel:
    """Train a model on up to ``max_documents`` documents with a ``label`` (1 = good, 0 = bad).

    Half of the distinct texts train the dictionaries; the other half is held out for calibration.
    With no examples, every score is 0.5.

    The dictionaries are trained on the driver from distinct 256-byte chunks, sampled by hash: up
    to ``chunks_per_text`` per text and ``max_chunks`` per class. Pass ``None`` to disable either
    limit. If ``balanced``, the class with more chunks is downsampled to match the other to avoid
    class bias. Calibration and scoring always use the full text.
    """
    if any(limit is not None and limit < 1 for limit in (chunks_per_text, max_chunks)):
        raise ValueError("chunks_per_text and max_chunks must be at least 1, or None")
    with temporary_tables(documents.sparkSession) as store:
        examples = store(
            sample_labelled_documents(documents, labels, max_documents, store)
        )
        is_calibration = xxhash64("text") < 0
        dictionaries = _build_dictionaries(
            examples.filter(~is_calibration), chunks_per_text, max_chunks, balanced
        )
        extract_features = partial(_compression_features_as_lists, dictionaries)
        feature_rows = (
            examples.filter(is_calibration)
            .select("label", map_values(col("text"), extract_features, "array<double>"))
            .collect()
        )
    dataset = np.array(sorted((label, *row) for label, row in feature_rows)).reshape(
        -1, 3
    )
    return QualityModel(dictionaries, Calibration.fit(dataset[:, 1:], dataset[:, 0]))


def _build_dictionaries(
    examples: DataFrame,
    chunks_per_text: int | None,
    max_chunks: int | None,
    balanced: bool,
) -> tuple[bytes, bytes]:
    """Train one compression dictionary per class and return them as ``(bad, good)``."""
    num_chunks = ceil(octet_length("text") / _CHUNK_BYTES)
    if chunks_per_text is None:
        chunk_indices = sequence(lit(0), num_chunks - 1)
    else:
        hashes = (xxhash64("text", lit(seed)) for seed in range(chunks_per_text))
        chunk_indices = array(*(pmod(text_hash, num_chunks) for text_hash in hashes))
    chunk = substring(
        col("text").cast("binary"), col("at") * _CHUNK_BYTES + 1, _CHUNK_BYTES
    )
    sampled_chunks = (
        examples.filter(col("text") != "")
        .select("label", "text", explode(chunk_indices).alias("at"))
        .select("label", chunk.alias("chunk"))
    )
    class_dfs = (
        sampled_chunks.filter(col("label") == label)
        .distinct()
        .orderBy(xxhash64("chunk"))
        for label in (0, 1)
    )
    samples = [
        (df.limit(max_chunks) if max_chunks else df).collect() for df in class_dfs
    ]
    limit = min(map(len, samples)) if balanced else None
    bad, good = (
        _train_dictionary([bytes(row.chunk) for row in rows[:limit]])
        for rows in samples
    )
    return bad, good


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a dictionary of up to 10% of the input size, or concatenate the chunks if too few."""
    size = min(sum(map(len, chunks)) // 10, _DICTIONARY_BYTES)
    if size <= _CHUNK_BYTES:
        return b"".join(chunks)
    return zstandard.train_dictionary(
        size, chunks, k=64, d=6, level=_COMPRESSION_LEVEL, dict_id=1
    ).as_bytes()


def _compression_features(
    dictionaries: tuple[bytes, bytes], texts: pa.Array
) -> np.ndarray:
    """Compute the good dictionary's per-byte savings over the bad one and over the raw text.

    The second feature lets the calibration account for highly compressible text: a word repeated
    a thousand times compresses to a few bytes with either dictionary.
    """
    data, offsets = texts_to_buffer(texts)
    lengths = np.diff(offsets).astype(np.int64)
    chunk_counts = -(-lengths // _CHUNK_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_idx = ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = (
        offsets[text_idx] + lengths[text_idx] * chunk_idx // chunk_counts[text_idx]
    ).tolist()
    view = memoryview(data)
    chunks = [view[start:end] for start, end in zip(starts, [*starts[1:], len(data)])]

    def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
        compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        sizes = [len(compress(chunk)) - _FRAME_BYTES for chunk in chunks]
        return np.bincount(text_idx, sizes, len(texts))

    bad, good = map(compute_compressed_sizes, dictionaries)
    return (
        np.column_stack([bad - good, lengths - good])
        / (lengths + _PRIOR_BYTES)[:, None]
    )


def _compression_features_as_lists(
    dictionaries: tuple[bytes, bytes], texts: pa.Array
) -> list[list[float]]:
    return _compression_features(dictionaries, texts).tolist()
