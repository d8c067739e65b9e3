"""Tests for tokenization and sequence packing."""

import os
import zlib
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorelake.llm.packing import assemble_sequences, pack_documents
from scorelake.llm.queries import packed_pieces
from scorelake.llm.tokens import WordEncoder
from tests.llm.corpus import documents, to_sorted_tuples, edge_case_rows, sample_rows
from tests.support import sample_dir

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))
SMALL_CACHE_ENCODER = WordEncoder(TOKENIZER_FILE.read_text(), max_cache_bytes=500)
WHITESPACE_CHARS = (
    "  \n\n\t\r\x1f\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
)
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"é中\U0001f600'.1",
    "'s",
    "word",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


def plain_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def unpack_uint32(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(SMALL_CACHE_ENCODER, texts) == list(map(plain_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = TOKENIZER_FILE.with_name("word_bpe_49k.json").read_text()
    texts = ["Some  WORDS here.", ""]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode_texts(WordEncoder(tokenizer_json), texts) == [
        plain_ids(text, tokenizer) for text in texts
    ]


def test_packed_pieces_are_contiguous_and_reconstruct_documents(spark):
    docs_df = documents(spark, edge_case_rows(), partitions=5)
    pieces_df = pack_documents(
        docs_df, str(TOKENIZER_FILE), separator_id=7, sequence_length=100
    )
    position, reconstructed = 0, []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, 100)
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        if not piece.start:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpack_uint32(piece.ids))
        position += piece.length
    expected = [(doc_id, [*plain_ids(text), 7]) for doc_id, text in edge_case_rows()]
    assert to_sorted_tuples(reconstructed) == to_sorted_tuples(
        [(doc_id, len(ids), ids) for doc_id, ids in expected]
    )


@pytest.mark.parametrize(("count", "padding"), [(13, [9] * 3), (12, [])])
def test_preserves_document_order_and_pads_only_last_sequence(spark, count, padding):
    docs_df = documents(spark, [(doc_id, "") for doc_id in range(count)]).orderBy(
        "doc_id"
    )
    pieces_df = pack_documents(
        docs_df, str(TOKENIZER_FILE), separator_id=1, sequence_length=8
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=8).collect()
    )
    assert [unpack_uint32(sequence.ids) for sequence in sequences] == [
        [1] * 8,
        [1] * (count - 8) + padding,
    ]
    assert [
        piece.doc_id for sequence in sequences for piece in sequence.boundaries
    ] == list(range(count))


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), str(TOKENIZER_FILE), separator_id=1
        ).count()
        == 0
    )


def test_sample_corpus_checksums_match_reference_token_ids(spark):
    texts_by_id = dict(sample_rows("documents", "doc_id", "text"))
    pieces = sorted(packed_pieces(spark, sample_dir("sf0.001")).collect())
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = np.array([*plain_ids(texts_by_id.pop(doc_id)), 1], "<u4")
        end = 0
        for piece in doc_pieces:
            assert piece.start == end
            assert piece.ids_crc32 == zlib.crc32(ids[end : end + piece.length])
            end += piece.length
        assert end == len(ids)
    assert (
        not texts_by_id and max(piece.offset + piece.length for piece in pieces) == 2048
    )
