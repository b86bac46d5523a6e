"""Tests that vectorized word tokenization matches Python's str.split()."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from netcord.llm.words import TokenizedChunk, iter_chunks, make_text_udf


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \n\t\xa0\N{EM SPACE}ab\0é😀")))
def test_chunked_tokenization_matches_str_split(texts):
    actual, words_by_hash = [], {}
    for chunk in iter_chunks(pa.array(texts, pa.string()), size=16):
        tokenized = TokenizedChunk(chunk)
        words = tokenized.spread(tokenized.vocabulary)
        actual += [words[tokenized.row == row].tolist() for row in range(len(chunk))]
        words_by_hash.update(zip(tokenized.hashes(), words))
    assert actual == [(text or "").split() for text in texts]
    assert sorted(words_by_hash.values()) == sorted(
        {word for text in actual for word in text}
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text in a non-UTF-8 encoding.
    texts_df = spark.sql("SELECT CAST(X'434146E9' AS STRING) AS text")
    lower_udf = make_text_udf(
        lambda chunk: pc.utf8_lower(chunk).cast(pa.string()), "string"
    )
    assert (
        texts_df.select(lower_udf("text")).first()[0] == "caf\N{REPLACEMENT CHARACTER}"
    )
