"""Word tokenization and n-gram hashing. Words are delimited by ASCII whitespace."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from airtrace.llm.batches import list_offsets, lengths_to_offsets, ranges
from airtrace.operators.kernels import register_module_by_value

register_module_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> 30
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, stable across batches."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


class WordBatch:
    """A batch of texts split into ASCII-lowercased words. Null texts have no words.

    Words are indexed across the batch; text ``i`` spans ``offsets[i]`` up to ``offsets[i + 1]``.
    Prefix sums of a polynomial rolling hash give the hash of any word span in constant time.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.offsets = list_offsets(word_lists)
        self.counts = np.diff(self.offsets)
        encoded = word_lists.flatten().dictionary_encode()
        hashes = hash_words(encoded.dictionary).take(encoded.indices.to_numpy())
        terms = hashes * _powers(_HASH_BASE, len(encoded))
        self._sums = np.cumulative_sum(terms, include_initial=True)
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(encoded))

    def hash_runs(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` words beginning at each start index."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts]
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes and the per-text offsets.

        A text with fewer than ``width`` words has one shingle, or none if it has no words.
        """
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        widths = np.repeat(np.minimum(self.counts, width), shingle_counts)
        hashes = self.hash_runs(ranges(self.offsets[:-1], shingle_counts), widths)
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
