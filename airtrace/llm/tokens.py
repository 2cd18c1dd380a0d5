"""SentencePiece encoding and decoding, using a suffix array to match pieces.

The encoder concatenates a batch's distinct words and builds a suffix array over them. Two binary
searches per piece find all of its occurrences, which become the edges of the segmentation lattice.
Edges are sorted by end position and relaxed in that order, vectorized across all words.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, make_valid_utf8, zeroifnull

from airtrace.llm.batches import (
    buffer_to_binary_array,
    list_offsets,
    map_values,
    ranges,
    run_starts,
    texts_to_buffer,
)
from airtrace.llm.vocabulary import SPACE_MARKER, Vocabulary
from airtrace.operators.kernels import register_module_by_value

register_module_by_value(__name__)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as SentencePiece ids. Empty text gives no ids; null stays null."""
    kernel = partial(encode_batch, vocabulary)
    return map_values(make_valid_utf8(text), kernel, "array<int>")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to text.

    Null or out-of-range ids decode as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoded_bytes = map_values(ids, partial(decode_batch, vocabulary), "binary")
    return make_valid_utf8(decoded_bytes.cast("string"))


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` per row, without a shuffle.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is true unless the
    text contains the space marker U+2581, which SentencePiece treats as a space. Null text gives
    null ids and zero tokens, empty text gives an empty list, and long text is never truncated.
    Duplicate rows and rows with a null id are encoded normally. Empty input produces an empty
    result. Only ``doc_id`` and ``text`` are read.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        ids = encode_batch(vocabulary, texts)
        round_trip = pc.equal(
            decode_batch(vocabulary, ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["token_ids", "round_trip"]
        )

    schema = "token_ids array<int>, round_trip boolean"
    encoded = map_values(make_valid_utf8("text"), kernel, schema)
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id",
        "encoded.token_ids",
        zeroifnull(array_size("encoded.token_ids")).cast("bigint").alias("n_tokens"),
        "encoded.round_trip",
    )


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode an Arrow array of texts as lists of token ids. Kernel for ``encode``."""
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    prefixed = pc.if_else(
        pc.equal(normalized, ""), "", pc.binary_join_element_wise("", normalized, " ")
    )
    data, offsets = texts_to_buffer(prefixed)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.parts_words.take(_sliding_windows(data, ">u2"))
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = buffer_to_binary_array(data, word_offsets).dictionary_encode()
    ids = _segment(vocabulary, *texts_to_buffer(words.dictionary)).take(words.indices)
    token_offsets = ids.offsets.take(word_offsets.searchsorted(offsets))
    return pa.ListArray.from_arrays(token_offsets, ids.values, mask=texts.is_null())


def decode_batch(vocabulary: Vocabulary, lists: pa.ListArray) -> pa.BinaryArray:
    """Decode an Arrow array of token id lists to bytes. Kernel for ``decode``."""
    ids = lists.flatten().fill_null(-1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < len(vocabulary.surfaces))
    pieces = vocabulary.surfaces.take(
        np.where(in_vocabulary, ids, vocabulary.unknown_id)
    )
    data, offsets = texts_to_buffer(pieces)
    texts = pc.if_else(
        lists.is_null(),
        None,
        buffer_to_binary_array(data, offsets[list_offsets(lists)]),
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def suffix_array(padded: np.ndarray, count: int, depth: int) -> np.ndarray:
    """Return the first ``count`` suffix positions, sorted by their leading ``depth`` bytes.

    Sorts on the first eight bytes, then breaks remaining ties four bytes at a time.
    """
    keys = _sliding_windows(padded, ">u8")[:count].astype(np.uint64)
    order = np.argsort(keys)
    keys, tied = keys[order], np.arange(count)
    for offset in range(8, depth, 4):
        adjacent_equal = keys[1:] == keys[:-1]
        if not adjacent_equal.any():
            break
        equals_previous = np.append(False, adjacent_equal)
        is_tied = equals_previous | np.append(adjacent_equal, False)
        tied = tied[is_tied]
        groups = np.cumsum(~equals_previous[is_tied], dtype=np.uint64)
        keys = groups << 32 | _sliding_windows(padded, ">u4")[order[tied] + offset]
        tie_order = np.argsort(keys)
        keys, order[tied] = keys[tie_order], order[tied[tie_order]]
    return order


def _segment(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the token ids on the best (Viterbi) path through each word's lattice."""
    byte_to_word = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    starts, pieces = _find_piece_occurrences(vocabulary, data)
    lengths = vocabulary.lengths[pieces]
    word_idx = byte_to_word[starts]
    ends = starts + lengths
    positions = np.where(ends <= offsets[word_idx + 1], ends - offsets[word_idx], 0)
    positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))
    edge_order = np.argsort(positions, kind="stable")[
        np.count_nonzero(positions == 0) :
    ]

    # Each word has its own lattice nodes: one before each byte and one after the last.
    sources = (starts + word_idx)[edge_order]
    pieces = pieces[edge_order]
    node_offsets = offsets + np.arange(len(offsets))
    best_weight = np.full(node_offsets[-1], -np.inf)
    best_weight[node_offsets[:-1]] = 0
    best_piece = np.full(node_offsets[-1], vocabulary.word_start, np.int32)
    for start, end in pairwise(
        [*run_starts(positions[edge_order]).tolist(), len(pieces)]
    ):
        source = sources[start:end]
        piece = pieces[start:end]
        weight = best_weight[source] + vocabulary.weigh(best_piece[source], piece)
        valid_edges = np.flatnonzero(weight > -np.inf)
        piece = piece[valid_edges]
        weight = weight[valid_edges]
        target = source[valid_edges] + vocabulary.lengths[piece]
        np.maximum.at(best_weight, target, weight)
        is_best = weight == best_weight[target]
        best_piece[target[is_best]] = piece[is_best]

    on_path = np.zeros(len(best_piece), bool)
    nodes = node_offsets[1:] - 1
    while len(nodes := nodes[best_piece[nodes] != vocabulary.word_start]):
        on_path[nodes] = True
        nodes = nodes - vocabulary.lengths[best_piece[nodes]]
    path = np.flatnonzero(on_path)
    return pa.ListArray.from_arrays(path.searchsorted(node_offsets), best_piece[path])


def _find_piece_occurrences(
    vocabulary: Vocabulary, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and id of every piece match, with byte fallback for unknown characters."""
    padded = np.append(data, np.zeros(vocabulary.longest + 8, np.uint8))
    order = suffix_array(padded, len(data), vocabulary.longest)
    suffixes = _sliding_windows(padded, f"S{vocabulary.longest}")[: len(data)]
    lower_bounds = suffixes.searchsorted(vocabulary.first_suffixes, "left", order)
    counts = (
        suffixes.searchsorted(vocabulary.last_suffixes, "right", order) - lower_bounds
    )
    starts = order.astype(np.int32)[ranges(lower_bounds, counts)]
    pieces = np.repeat(vocabulary.piece_ids, counts)

    is_known = np.zeros(len(data), bool)
    is_lead = data & 0xC0 != 0x80
    is_known[
        starts[np.repeat(vocabulary.is_character[vocabulary.piece_ids], counts)]
    ] = True
    fallback_idx = np.flatnonzero(~is_known[is_lead][np.cumsum(is_lead) - 1]).astype(
        np.int32
    )
    return np.append(starts, fallback_idx), np.append(
        pieces, vocabulary.byte_ids[data[fallback_idx]]
    )


def _sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the ``dtype`` value starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))
