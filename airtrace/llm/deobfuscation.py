"""Normalize leetspeak, letter spacing and repeated characters with noisy-channel decoding.

Each character can be kept, replaced by a letter that it resembles, or deleted. These candidates
form a lattice. Viterbi decoding finds the lowest-cost path under the channel model plus a
character n-gram language model trained on the whole corpus.

Costs are negative log-probabilities, stored as integers for deterministic tie-breaking.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from airtrace.llm.batches import (
    Columns,
    list_offsets,
    map_rows,
    map_values,
    lengths_to_offsets,
    run_starts,
)
from airtrace.operators.kernels import register_module_by_value

register_module_by_value(__name__)

# Maps each leetspeak digit or symbol to the letters it commonly replaces.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
}
SPACERS = " .-_*"

_COST_PER_NAT = 64
_LEET_COST = 3 * _COST_PER_NAT
_INNER_SYMBOL_COST = 3 * _COST_PER_NAT
_SPACER_COST = 1 * _COST_PER_NAT
_DOUBLE_COST = 6 * _COST_PER_NAT
_REPEAT_COST = _COST_PER_NAT // 2

# Model alphabet: word boundary, a to z with accents folded, any digit, any other letter.
_BOUNDARY, _DIGIT, _OTHER_LETTER = 0, 27, 28
_SYMBOLS, _ORDER = 32, 4
_NUM_STATES = _SYMBOLS ** (_ORDER - 1)
_DROPPED, _NEWLINE = -1, ord("\n")
# Longer words are split into chunks of this many characters, decoded in one vectorized pass.
_STRETCH = 64
_TRAILING_PUNCTUATION = ".,;:!?\"')"


@dataclass(frozen=True)
class DeobfuscatedBatch:
    """A dictionary-encoded batch of deobfuscated texts.

    ``indices`` refer to the distinct spans, and ``offsets`` delimit each text's indices.
    A span is a whitespace-delimited token or a run of space-separated single characters.
    ``points`` holds the code points of the distinct spans, each followed by a newline.
    """

    points: np.ndarray
    symbols: np.ndarray
    indices: pa.Array
    offsets: np.ndarray

    def texts(self) -> pa.Array:
        """Return each text in lowercase, with whitespace collapsed to single spaces."""
        spans = _from_code_points(self.points).take(self.indices)
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, spans), " ")

    def words(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the vocabulary of alphanumeric words, indices into it, and per-text offsets."""
        is_separator = (self.symbols == _BOUNDARY) & (self.points != _NEWLINE)
        lists = pc.ascii_split_whitespace(
            _from_code_points(np.where(is_separator, ord(" "), self.points))
        )
        words, bounds = _drop_empty_strings(lists)
        encoded = words.dictionary_encode()
        word_ids = pa.ListArray.from_arrays(bounds, encoded.indices).take(self.indices)
        return (
            encoded.dictionary,
            word_ids.values.to_numpy(),
            word_ids.offsets.to_numpy()[self.offsets],
        )


@dataclass(frozen=True)
class Deobfuscator:
    """Decoder backed by a character 4-gram model.

    ``alphabet`` maps code points to symbols. ``costs`` holds the cost of each symbol given the
    previous three symbols in the same word.
    """

    alphabet: np.ndarray
    costs: np.ndarray

    def restore(self, text: Column) -> Column:
        """Return the most likely deobfuscation of the full text, lowercased. Null becomes empty."""
        valid_text = make_valid_utf8(text)
        return map_values(
            valid_text, lambda texts: self.decode(texts).texts(), "string"
        )

    def decode(self, texts: pa.Array) -> DeobfuscatedBatch:
        """Decode a batch. Context resets at whitespace, so duplicate spans are decoded once."""
        spans, offsets = _split_spans(texts)
        code_points = _to_code_points(spans.dictionary)
        candidates, penalties = _build_lattice(
            code_points, self.alphabet.take(code_points, mode="clip")
        )
        decoded = self._best_path(code_points, candidates, penalties)
        decoded = decoded[decoded != _DROPPED]
        return DeobfuscatedBatch(
            decoded, self.alphabet.take(decoded, mode="clip"), spans.indices, offsets
        )

    def _best_path(
        self, code_points: np.ndarray, candidates: np.ndarray, penalties: np.ndarray
    ):
        """Run Viterbi decoding one position at a time, vectorized across all ambiguous chunks."""
        is_start = np.append(True, code_points == _NEWLINE)
        span_starts = np.flatnonzero(is_start)
        for long_span in np.flatnonzero(np.diff(span_starts) > _STRETCH):
            is_start[span_starts[long_span] : span_starts[long_span + 1] : _STRETCH] = (
                True
            )
        chunk_starts = np.flatnonzero(is_start)
        ambiguous_positions = np.flatnonzero((penalties[1:] >= 0).any(axis=0))
        pos = chunk_starts[:-1][
            np.diff(ambiguous_positions.searchsorted(chunk_starts)) > 0
        ]

        state = np.zeros_like(pos)
        cost = np.zeros_like(pos)
        backpointers = []
        active = np.arange(len(pos))
        while len(active):
            parent, option = np.nonzero(penalties[:, pos[active]].T >= 0)
            parent = active[parent]
            pos = pos[parent]
            state = state[parent]
            cost = cost[parent]
            candidate = candidates[option, pos]
            symbol = self.alphabet.take(candidate, mode="clip")
            is_dropped = candidate == _DROPPED
            ngram = state * _SYMBOLS + symbol
            cost += penalties[option, pos] + np.where(is_dropped, 0, self.costs[ngram])
            is_last = is_start[pos + 1]
            state = (
                np.where(is_dropped, state, ngram % _NUM_STATES * (symbol != _BOUNDARY))
                * ~is_last
            )
            node = pos * _NUM_STATES + state
            order = np.argsort(node << 18 | cost, kind="stable")
            best = order[run_starts(node[order])]
            backpointers.append(
                (
                    parent[best],
                    pos[best],
                    candidate[best],
                    np.flatnonzero(is_last[best]),
                )
            )
            pos = pos[best] + 1
            state = state[best]
            cost = cost[best]
            active = np.flatnonzero(~is_last[best])

        decoded = code_points.copy()
        path_nodes = np.zeros(0, np.int64)
        for parent, pos, candidate, final_nodes in reversed(backpointers):
            path_nodes = np.append(path_nodes, final_nodes)
            decoded[pos[path_nodes]] = candidate[path_nodes]
            path_nodes = parent[path_nodes]
        return decoded


def train_deobfuscator(documents: DataFrame) -> Deobfuscator:
    """Train the n-gram model on each document's full ``text``. It always has 32**4 entries."""
    alphabet = np.array(
        [_char_to_symbol(chr(code_point)) for code_point in range(0x3042)], np.int32
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_STATES * _SYMBOLS, np.int64)
        for batch in batches:
            tokens, token_counts = (
                _split_tokens(batch["text"])[0].value_counts().flatten()
            )
            weights = np.repeat(
                token_counts.to_numpy(), pc.utf8_length(tokens).to_numpy() + 1
            )
            np.add.at(
                counts,
                _encode_ngrams(alphabet.take(_to_code_points(tokens), mode="clip")),
                weights,
            )
        yield {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}

    texts = documents.select(make_valid_utf8("text").alias("text"))
    totals = (
        map_rows(texts, count_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .sum("count")
    )
    ngrams, sums = (column.to_numpy() for column in totals.toArrow().columns)
    return Deobfuscator(
        alphabet, _smoothed_costs(np.bincount(ngrams, sums, _NUM_STATES * _SYMBOLS))
    )


def _build_lattice(
    code_points: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per position and their penalties, with -1 for unavailable candidates.

    The candidates are the original character, two letter substitutions and a deletion.
    """
    candidates = np.full((4, len(code_points)), _DROPPED, np.int32)
    penalties = np.full((4, len(code_points)), -1, np.int16)
    candidates[0], penalties[0] = code_points, 0
    is_letter = (symbols != _BOUNDARY) & (symbols != _DIGIT)
    span_ids = np.cumsum(_shift(code_points == _NEWLINE, 1))
    in_word = np.bincount(span_ids, is_letter).astype(bool)[span_ids]

    substitutions = np.zeros((2, 129), np.int32)
    for leet_char, letters in LEET.items():
        substitutions[: len(letters), ord(leet_char)] = [*map(ord, letters)]
    candidates[1:3] = substitutions.take(code_points, axis=1, mode="clip") * in_word
    penalties[1:3][candidates[1:3] > 0] = _LEET_COST
    is_leet = candidates[1] > 0
    is_inner = (symbols == _DIGIT) | _shift(symbols != _BOUNDARY, -1)
    penalties[0, is_leet & is_inner] = _INNER_SYMBOL_COST

    is_word_char = is_letter | is_leet
    is_single = is_word_char & ~_shift(is_letter, 1) & ~_shift(is_letter, -1)
    is_spacer = (
        np.isin(code_points, [*map(ord, SPACERS)])
        & _shift(is_single, 1)
        & _shift(is_single, -1)
    )
    penalties[3, is_spacer & (_shift(is_spacer, 2) | _shift(is_spacer, -2))] = (
        _SPACER_COST
    )
    is_repeat = is_word_char & (code_points == _shift(code_points, 1))
    penalties[3, is_repeat] = _DOUBLE_COST
    penalties[3, is_repeat & (_shift(is_repeat, 1) | _shift(is_repeat, -1))] = (
        _REPEAT_COST
    )
    return candidates, penalties


def _split_spans(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into spans, merging runs of three or more single-character tokens."""
    tokens, offsets = _split_tokens(texts)
    is_single = (
        pc.utf8_length(pc.ascii_rtrim(tokens, _TRAILING_PUNCTUATION)).to_numpy() <= 1
    )
    extends_run = np.append(is_single & _shift(is_single, 1), False)
    extends_run[offsets] = False
    bounds = np.flatnonzero(
        ~(extends_run & (_shift(extends_run, 1) | _shift(extends_run, -1)))
    )
    spans = pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), " ")
    return spans.dictionary_encode(), bounds.searchsorted(offsets)


def _split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return _drop_empty_strings(
        pc.ascii_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    )


def _drop_empty_strings(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    values = lists.flatten()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    return (
        values.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[list_offsets(lists)],
    )


def _char_to_symbol(character: str) -> int:
    base = unicodedata.normalize("NFD", character)[0].lower()
    if "a" <= base <= "z":
        return ord(base) - ord("a") + 1
    category = unicodedata.category(character)[0]
    return (
        _DIGIT if category == "N" else _OTHER_LETTER if category in "LM" else _BOUNDARY
    )


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context within the word as an integer n-gram ID."""
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        previous = _shift(symbols, lag)
        in_word &= previous != _BOUNDARY
        ngrams += previous * in_word * _SYMBOLS**lag
    return ngrams


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute n-gram costs using Witten-Bell interpolation with a uniform base distribution.

    A boundary that follows another boundary has zero cost.
    """
    counts[_BOUNDARY] = 0
    probabilities = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for context_length in range(_ORDER):
        freqs = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(freqs, axis=1), 1)[:, None]
        backoff = np.tile(probabilities, (len(freqs) // len(probabilities), 1))
        probabilities = (freqs + n_types * backoff) / (
            freqs.sum(axis=1, keepdims=True) + n_types
        )
    costs = np.minimum(-np.log(probabilities.ravel()), 40) * _COST_PER_NAT
    costs[_BOUNDARY] = 0
    return costs.astype(np.int16)


def _shift(values: np.ndarray, lag: int) -> np.ndarray:
    """Shift values right by ``lag`` positions (left if negative), padding with zeros."""
    pad_width = abs(lag)
    return np.pad(values, pad_width)[pad_width - lag : pad_width - lag + len(values)]


def _to_code_points(spans: pa.Array) -> np.ndarray:
    lines = pc.binary_join(pa.ListArray.from_arrays([0, len(spans)], spans), "\n")[
        0
    ].as_py()
    return np.frombuffer(
        (lines + "\n" * bool(len(spans))).encode("utf-32-le"), np.int32
    )


def _from_code_points(code_points: np.ndarray) -> pa.Array:
    return pc.split_pattern(
        pa.array([code_points.tobytes().decode("utf-32-le")]), "\n"
    ).values[:-1]
