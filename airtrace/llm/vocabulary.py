"""An array-backed SentencePiece vocabulary with unigram and BPE segmentation scorers."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from airtrace.operators.kernels import register_module_by_value

register_module_by_value(__name__)

SPACE_MARKER = "▁"

_NO_MERGE_RANK = np.iinfo(np.int32).max
_MEMO_BITS = 20


class Vocabulary:
    """A mapping from token ids to surface bytes, with the space marker replaced by a space.

    ``scores`` covers the ids that are matched against text, and ``byte_ids`` holds the 256 byte
    fallback ids used for any other character. With ``by_merges``, scores are BPE merge priorities;
    otherwise they are unigram log-probabilities.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        unknown_id: int = 0,
        by_merges: bool = True,
    ):
        piece_to_id = {surfaces[token_id].decode(): token_id for token_id in scores}
        if any(
            character not in piece_to_id for piece in piece_to_id for character in piece
        ):
            raise ValueError("Every character of a piece must be a piece itself")
        self.surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array([len(surface) for surface in surfaces], np.int32)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = unknown_id
        self.word_start = len(surfaces)
        self.piece_ids = np.array(sorted(scores, key=surfaces.__getitem__), np.int32)
        self.is_character = np.zeros(len(surfaces), bool)
        self.is_character[
            [token_id for piece, token_id in piece_to_id.items() if len(piece) == 1]
        ] = True

        sorted_pieces = [surfaces[token_id] for token_id in self.piece_ids]
        self.longest = max(map(len, sorted_pieces))
        self.first_suffixes, self.last_suffixes = (
            np.array(
                [piece.ljust(self.longest, pad_byte) for piece in sorted_pieces],
                f"S{self.longest}",
            )
            for pad_byte in (b"\x00", b"\xff")
        )
        # Text can be split safely between two adjacent bytes if no piece contains that pair.
        self.parts_words = np.arange(2**16) & 0xC0 != 0x80
        self.parts_words[
            [a << 8 | b for piece in sorted_pieces for a, b in pairwise(piece)]
        ] = False
        scorer_cls = _BpeScorer if by_merges else _UnigramScorer
        self.weigh = scorer_cls(piece_to_id, scores, len(surfaces) + 1)

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a model that has byte fallback and no normalization other than a leading space.

        The file is read only on the driver.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " A  Ａ\t"
        if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                f"{model_file} normalizes text, so it cannot be decoded exactly"
            )
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        token_ids = range(len(model))
        special_tokens = {
            i: model.decode([i]).encode() for i in token_ids if model.is_control(i)
        }
        special_tokens[model.unk_id()] = model.decode([model.unk_id()]).encode()
        special_tokens |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        piece_bytes = (
            model.id_to_piece(i).replace(SPACE_MARKER, " ").encode() for i in token_ids
        )
        surfaces = [
            special_tokens.get(token_id, piece)
            for token_id, piece in enumerate(piece_bytes)
        ]
        scores = {i: model.get_score(i) for i in token_ids if i not in special_tokens}
        return cls(
            surfaces, scores, byte_ids, model.unk_id(), by_merges=not _is_unigram(model)
        )


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class _UnigramScorer:
    """Score a piece by its unigram log-probability, regardless of the previous piece."""

    def __init__(
        self, piece_to_id: Mapping[str, int], scores: Mapping[int, float], size: int
    ):
        self._scores = np.full(size, min(scores.values()))
        self._scores[list(scores)] = list(scores.values())

    def __call__(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        return self._scores[current]


class _BpeScorer:
    """Score a piece as 0 if it can follow the previous piece in a BPE encoding.

    A sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
    of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). All other
    transitions score -inf, so the best path through the lattice is the BPE encoding.
    """

    def __init__(
        self, piece_to_id: Mapping[str, int], scores: Mapping[int, float], size: int
    ):
        score_ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        piece_ranks = {
            piece: score_ranks[scores[token_id]]
            for piece, token_id in piece_to_id.items()
        }
        merges = sorted(
            (piece_to_id[piece[:split]] * size + piece_to_id[piece[split:]], rank)
            for piece, rank in piece_ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (size * size, _NO_MERGE_RANK)]
        ).T.copy()
        self._size, self._memo = size, None

        # Record each token's merge history, starting from its characters. Each step holds the
        # first part, the last part and the rank of the next merge.
        histories = [[(token_id, token_id, _NO_MERGE_RANK)] for token_id in range(size)]
        self._reachable = np.ones(size, bool)
        for piece, token_id in piece_to_id.items():
            parts, histories[token_id] = list(piece), []
            while True:
                pair_ranks = (
                    piece_ranks.get(a + b, _NO_MERGE_RANK) for a, b in pairwise(parts)
                )
                rank, pos = min(
                    ((rank, pos) for pos, rank in enumerate(pair_ranks)),
                    default=(_NO_MERGE_RANK, 0),
                )
                histories[token_id].append(
                    (piece_to_id[parts[0]], piece_to_id[parts[-1]], rank)
                )
                if rank == _NO_MERGE_RANK:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._reachable[token_id] = len(parts) == 1
        self._first_step = np.cumsum([0, *map(len, histories)])
        steps = [step for history in histories for step in history]
        self._first_part, self._last_part, self._next_rank = np.array(
            steps, np.int32
        ).T.copy()

    def __call__(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        if self._memo is None:
            self._memo = np.zeros(2**_MEMO_BITS, np.int64)
        keys = previous.astype(np.int64) * self._size + current + 1
        slots = (keys * 0x9E3779B1 >> 12) & (2**_MEMO_BITS - 1)
        entries = self._memo[slots]
        cache_misses = np.flatnonzero(np.abs(entries) != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            signed_keys = np.where(
                self._stay_apart(*np.divmod(new_keys - 1, self._size)),
                new_keys,
                -new_keys,
            )
            self._memo[slots[cache_misses]] = entries[cache_misses] = signed_keys[
                inverse
            ]
        return np.where(entries > 0, 0.0, -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order and check that no cross-boundary merge wins."""
        is_valid = self._reachable[right]
        pending = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pending):
            pairs = (
                self._last_part[left].astype(np.int64) * self._size
                + self._first_part[right]
            )
            indices = self._pairs.searchsorted(pairs)
            boundary_rank = np.where(
                self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE_RANK
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[is_merged]] = False
            is_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid
