"""Tests for sequence packing, verified by a round trip through the tokenizer."""

import os
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlytics.llm.hilbert import hilbert_keys
from matchlytics.llm.packing import assemble_sequences, pack_in_hilbert_order
from matchlytics.llm.queries import packed_pieces
from matchlytics.llm.tokens import Encoder
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    generate_text,
    sample_rows,
    stored,
)

FRAGMENTS = [
    "the",
    "It",
    "'s",
    "'",
    ".",
    ",",
    " ",
    "\n",
    "é",
    "İ",
    "ß",
    "\u0301",
    "<|endoftext|>",
]


def get_tokenizer_path(name="word_bpe_49k"):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_encoder_matches_tokenizer(name):
    encoder = Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=1000, deadline=None)
    @given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
    def check_encoding(text):
        token_ids, _ = encoder.encode(pa.array([text]), 1)
        assert token_ids.tolist() == tokenizer.encode(
            text, add_special_tokens=False
        ).ids + [1]

    check_encoding()


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_exactly_once(spark, data_root, tmp_path, slicing):
    rows = sample_rows(data_root, "documents", "doc_id", "text") + make_edge_case_texts(
        5000
    )
    rows += [(6000, "the same row")] * 500
    pieces = packed_pieces(spark, stored(tmp_path, documents=documents(spark, rows)))
    pieces = pieces.orderBy("sequence_id", "offset").collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded = [
        (i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
        for i, t in rows
    ]
    tokens_by_doc = {
        (doc_id, len(tokens)): np.array(tokens, "<u4") for doc_id, tokens in encoded
    }
    global_offset = 0
    doc_offset = 0
    completed_docs = Counter()
    for piece in pieces:
        assert divmod(global_offset, 2048) == (piece.sequence_id, piece.offset)
        assert piece.start == doc_offset and 0 < piece.length <= 2048 - piece.offset
        piece_tokens = tokens_by_doc[piece.doc_id, piece.doc_tokens][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
        global_offset = global_offset + piece.length
        doc_offset = (doc_offset + piece.length) % piece.doc_tokens
        completed_docs[piece.doc_id, piece.doc_tokens] += doc_offset == 0
    assert completed_docs == Counter(
        (doc_id, len(tokens)) for doc_id, tokens in encoded
    )
    assert [p.curve_key for p in pieces] == sorted(p.curve_key for p in pieces)


def test_packing_clusters_documents_by_topic(spark):
    rows = [
        (n, f"{generate_text(n % 4, 80)} {generate_text(100 + n, 4)}")
        for n in range(200)
    ]
    pieces_df = pack_in_hilbert_order(documents(spark, rows), get_tokenizer_path())
    topics = [
        piece.doc_id % 4
        for piece in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert len(list(groupby(topics))) < 30


@pytest.mark.parametrize("words, padded", [(11, 4), (12, 8)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, padded):
    pieces_df = pack_in_hilbert_order(
        documents(spark, [(1, "a " * words)]), get_tokenizer_path(), 8
    )
    first, last = (
        assemble_sequences(pieces_df, 8, pad_id=7).orderBy("sequence_id").collect()
    )
    token_id = Tokenizer.from_file(get_tokenizer_path()).token_to_id("a</w>")
    expected = [token_id] * words + [1] + [7] * (8 + padded - words - 1)
    assert np.frombuffer(first.ids + last.ids, "<u4").tolist() == expected


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_in_hilbert_order(documents(spark, []), get_tokenizer_path()).collect()
        == []
    )
