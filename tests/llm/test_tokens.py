"""Test tokenization against SentencePiece and brute force, and check lossless round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airtrace.llm.queries import TOKENIZER_FILE, document_tokens, load_vocabulary
from airtrace.llm.tokens import (
    decode,
    decode_batch,
    encode,
    encode_batch,
    suffix_array,
    tokenize,
)
from airtrace.llm.vocabulary import Vocabulary
from tests.llm.building import documents, random_text


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"a" * 9]), max_size=30)
)
def test_suffix_array_is_sorted_to_given_depth(parts):
    data = b"".join(parts)
    padded = data + bytes(28)
    offsets = suffix_array(np.frombuffer(padded, np.uint8), len(data), 20)
    assert [padded[offset : offset + 20] for offset in offsets] == sorted(
        padded[offset : offset + 20] for offset in range(len(data))
    )


def test_token_ids_match_sentencepiece_on_random_strings(vocabulary, library):
    rng = random.Random(0)
    pieces = [library.decode([n, n])[1:] or " " for n in range(259, len(library))]
    pools = [
        pieces,
        pieces[:500],
        [" ", "  ", "\n", "-", "=", "a", "\x00", "𝔘", "▁", "<s>"],
    ]
    texts = [
        "".join(
            rng.choice(rng.choice(pools)) * rng.choice([1, 1, 2, 19])
            for _ in range(size % 9)
        )
        for size in range(3_000)
    ]
    assert encode_batch(vocabulary, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@settings(max_examples=25)
@given(
    st.lists(st.none() | st.text(st.characters(codec="utf-8", exclude_characters="▁")))
)
def test_decoding_inverts_encoding(vocabulary, texts):
    ids = encode_batch(vocabulary, pa.array(texts, pa.string()))
    assert decode_batch(vocabulary, ids).cast(pa.string()).to_pylist() == texts


@settings(max_examples=25)
@given(st.text("ab", min_size=1, max_size=12))
def test_unigram_model_selects_most_likely_segmentation(text):
    scores = {
        " ": -1.0,
        "a": -2.0,
        "b": -3.0,
        "ab": -4.5,
        "ba": -3.25,
        " a": -2.5,
        "bab": -6.0,
    }
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in scores
    ]
    scores_by_id = dict(enumerate(scores.values(), start=256))
    (ids,) = encode_batch(
        Vocabulary(token_bytes, scores_by_id, range(256), by_merges=False),
        pa.array([text]),
    ).to_pylist()

    def max_score(suffix):
        prefixes = filter(suffix.startswith, scores)
        return max(
            (scores[piece] + max_score(suffix[len(piece) :]) for piece in prefixes),
            default=0,
        )

    assert b"".join(token_bytes[n] for n in ids).decode() == f" {text}"
    assert sum(scores_by_id[n] for n in ids) == max_score(f" {text}")


def test_tokenize_returns_one_row_per_input_for_edge_cases(spark, vocabulary, library):
    texts = ["", " ", "twice", "twice", "a▁b", "ab" * 5_000, random_text(1, 200_000)]
    docs_df = documents(spark, [(None, None), *((1, text) for text in texts)])
    null_row, *text_rows = tokenize(docs_df, vocabulary).collect()
    assert null_row == (None, None, 0, True)
    assert [row.token_ids for row in text_rows] == library.encode(texts)
    assert [row.round_trip for row in text_rows] == ["▁" not in text for text in texts]
    assert tokenize(documents(spark, []), vocabulary).collect() == []


def test_column_functions_round_trip_and_handle_unknown_ids(spark, vocabulary, library):
    docs_df = documents(spark, [None, "", "  Zwölf 𝔘\n"])
    decoded_df = docs_df.select(
        "text", decode(encode(col("text"), vocabulary), vocabulary)
    )
    assert all(text == decoded for text, decoded in decoded_df.collect())
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = lit([1, word_id, lead_byte_id, 10**6, None, 2])
    assert (
        spark.range(1).select(decode(ids, vocabulary)).first()[0] == "the\ufffd ⁇  ⁇ "
    )


def test_token_ids_match_sentencepiece_on_sample_corpus(spark, sample_dir, library):
    corpus = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = document_tokens(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows if row.round_trip} == dict(
        zip(corpus["doc_id"], library.encode(corpus["text"]))
    )
