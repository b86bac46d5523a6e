"""Tests that packing preserves the tokenizer's exact token IDs and fills each sequence."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from netcord.llm import queries, tokens
from netcord.llm.packing import assemble_sequences, pack_documents
from netcord.llm.words import iter_chunks
from tests.llm.support import get_physical_plan, generate_text, with_conflicting_columns
from tests.support import read_table

EDGE_CASE_FRAGMENTS = [
    *" \n\t,.'sé中1!\0\x1c\x85\xa0 　😀",
    "  ",
    "it",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), max_size=6
)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokens.Encoder(tokenizer_file.read_text())


def encode(encoder, texts):
    (chunk,) = iter_chunks(pa.array(texts, pa.string()))
    ids, offsets = encoder.encode(chunk)
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def sort_and_validate_pieces(pieces, sequence_length):
    """Return the sorted pieces, asserting they are contiguous and within sequence boundaries."""
    sorted_pieces = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    position = 0
    for piece in sorted_pieces:
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode(encoder, texts) == [ids_of(text) for text in texts]


@pytest.mark.parametrize("gap", ["\n\n", "  ", " \n", "\n", " "])
def test_whitespace_before_added_token_is_not_split(encoder, ids_of, gap):
    text = f"end{gap}<|endoftext|>{gap}<b> start"
    assert encode(encoder, [text]) == [ids_of(text)]


def test_cache_eviction_preserves_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert encode(encoder, [generate_text(seed)]) == [ids_of(generate_text(seed))]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer_json = tokenizer_file.with_name("word_bpe_49k.json").read_text()
    texts = ["Hello,  World. It's", ""]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode(tokens.Encoder(tokenizer_json), texts) == [
        encoding.ids for encoding in expected
    ]


def test_packing_round_trips_edge_case_rows(documents, tokenizer_file, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, generate_text(4, 30_000)),
    ]
    rows += [(n, generate_text(n, n)) for n in range(5, 40)]
    docs_df = with_conflicting_columns(
        documents(rows), "part before ids start offset length"
    )
    pieces_df = pack_documents(docs_df, tokenizer_file, sequence_length=64)
    unpacked = []
    for piece in sort_and_validate_pieces(pieces_df.collect(), 64):
        if piece.start == 0:
            unpacked.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (unpacked[-1][0], len(unpacked[-1][1]))
        unpacked[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    actual = Counter((doc_id, *ids) for doc_id, ids in unpacked)
    assert actual == Counter((doc_id, *ids_of(text), 0) for doc_id, text in rows)
    assert "Exchange" not in get_physical_plan(pieces_df)


def test_assembled_sequences_match_padded_token_stream(
    documents, tokenizer_file, ids_of
):
    rows = [(n, generate_text(n, 10)) for n in range(5)]
    pieces_df = pack_documents(
        documents(rows), tokenizer_file, sequence_length=32, end_id=7
    )
    sequences = sorted(assemble_sequences(pieces_df, 32, pad_id=300).collect())
    token_stream = [token for _, text in rows for token in (*ids_of(text), 7)]
    actual = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert actual == token_stream + [300] * (-len(token_stream) % 32)
    assert sum(sequence.n_tokens for sequence in sequences) == len(token_stream)
    assert sequences[0].boundaries[0] == (0, 0)


def test_empty_input_returns_no_pieces(documents, tokenizer_file):
    assert pack_documents(documents([]), tokenizer_file).count() == 0


def test_packed_sample_has_correct_checksums(spark, sample, ids_of):
    ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_table(sample, "documents")
    }
    pieces = sort_and_validate_pieces(
        queries.sequence_packing(spark, sample).collect(), 1024
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
