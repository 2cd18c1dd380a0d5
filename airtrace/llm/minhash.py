"""b-bit MinHash sketches of shingle sets (Li and König, "b-Bit minwise hashing", 2010).

LSH bands over the full MinHash values generate candidates. Only the lowest bits of each value are
then kept, packed into a short signature from which a pair's similarity is estimated by popcount.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from airtrace.llm.batches import Columns, buffer_to_binary_array, texts_to_buffer
from airtrace.llm.words import mix64
from airtrace.operators.kernels import register_module_by_value

register_module_by_value(__name__)

DIGEST_COLUMNS = ("high", "low")
SKETCH_COLUMNS = (
    "size bigint, high bigint, low bigint, signature binary, bands array<bigint>"
)

# Sets are hashed in chunks of about this many shingles so that each chunk fits in the CPU cache.
_CACHED_SHINGLES = 2**16


@dataclass(frozen=True)
class MinHash:
    """A similarity threshold and the MinHash sketch tuned for it.

    Two texts are similar if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. For a pair exactly at that threshold, LSH banding and
    the similarity estimate each have a false negative rate of at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 5e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must be 1 to 100, and shingle_words at least 1")
        if self.permutations not in range(64, 1025, 64) or not 1 <= self.bits <= 8:
            raise ValueError(
                "permutations must be a multiple of 64 up to 1024, and bits 1 to 8"
            )
        if self.band_miss_rate(1) > self.miss_rate:
            raise ValueError("Too few permutations for this threshold and miss_rate")

    def band_miss_rate(self, rows: int) -> float:
        """Return the probability that a pair at the threshold shares no band of ``rows`` values."""
        return (1 - (self.percent / 100) ** rows) ** (self.permutations // rows)

    @property
    def band_rows(self) -> int:
        """The maximum rows per band within ``miss_rate``, which minimizes false positives."""
        choices = range(1, self.permutations + 1)
        return max(
            rows for rows in choices if self.band_miss_rate(rows) <= self.miss_rate
        )

    @property
    def least_estimate(self) -> float:
        """The estimate cutoff that rejects at most ``miss_rate`` of the pairs at the threshold."""
        p_collision = 2.0**-self.bits
        n = self.permutations
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def is_similar(self, intersection: int, left_size: int, right_size: int) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        return 100 * intersection >= self.percent * (
            left_size + right_size - intersection
        )

    def sketch(self, shingles: np.ndarray, offsets: np.ndarray) -> Columns:
        """Compute ``SKETCH_COLUMNS`` for sorted sets, each identified by its ``DIGEST_COLUMNS``."""
        min_hashes = mix64(self._minima(shingles, offsets))
        sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        return {
            "size": np.diff(offsets),
            **dict(zip(DIGEST_COLUMNS, digests.reshape(-1, 2).T)),
            "signature": self._signatures(min_hashes),
            "bands": self._bands(min_hashes),
        }

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack stored signatures into 64-bit words, indexed by bit plane, word and set."""
        words = (
            texts_to_buffer(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        return np.ascontiguousarray(words.transpose(1, 2, 0))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, corrected for random collisions."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=0))
        return self._corrected(
            self.permutations - mismatches.sum(axis=0, dtype=np.int32)
        )

    def _corrected(self, num_matches):
        p_collision = 2.0**-self.bits
        return (num_matches / self.permutations - p_collision) / (1 - p_collision)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under every permutation (multiplication by an odd number)."""
        multipliers = self._random(self.permutations).astype(np.uint32)
        values = (shingles >> 32).astype(np.uint32)
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        split_points = (
            np.flatnonzero(np.diff(offsets[non_empty] // _CACHED_SHINGLES)) + 1
        )
        for set_indices in filter(len, np.split(non_empty, split_points)):
            starts = offsets[set_indices] - offsets[set_indices[0]]
            chunk = values[offsets[set_indices[0]] : offsets[set_indices[-1] + 1]]
            chunk_minima = [
                np.minimum.reduceat(chunk * factor, starts) for factor in multipliers
            ]
            min_hashes[set_indices] = np.transpose(chunk_minima)
        return min_hashes

    def _signatures(self, min_hashes: np.ndarray) -> pa.Array:
        low = min_hashes.astype(np.uint8)
        packed = np.hstack(
            [np.packbits(low & (1 << bit), axis=1) for bit in range(self.bits)]
        )
        return buffer_to_binary_array(
            packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
        )

    def _bands(self, min_hashes: np.ndarray) -> pa.Array:
        rows = self.band_rows
        num_bands = self.permutations // rows
        weighted = min_hashes[:, : num_bands * rows] * self._random(num_bands * rows)
        keys = (
            weighted.reshape(len(min_hashes), num_bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(min_hashes) + 1) * num_bands, keys.ravel()
        )

    def _random(self, count: int) -> np.ndarray:
        """Return pseudorandom odd numbers that depend only on the seed, not the NumPy version."""
        return mix64(np.arange(1, count + 1) + (self.seed << 32)) | 1
