"""Vectorized text and tokenization utilities for Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays can use up to 100x the chunk size in memory.
CHUNK_BYTES = 512 << 10
BATCH_BYTES = 2_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or she that the they
    this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie
    und von wird zu
    au avec ce dans de du elle en est et il la le les ne pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings, and invalid UTF-8 (which Spark allows) with U+FFFD."""
    chunk = texts.cast(pa.large_string()).fill_null("")
    try:
        chunk.validate(full=True)
    except pa.ArrowInvalid:
        raw = chunk.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw], pa.large_string()
        )
    return chunk


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive sanitized chunks of about `size` bytes, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // size)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield sanitize_texts(texts[start:stop])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a text column one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    _configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def map_texts(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a batch size suited to rows that contain full texts."""
    _configure_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a batch size.

    Spark's default is tuned for narrow rows. With text it produces batches of tens of megabytes,
    and each task holds several copies off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def to_bytes(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's UTF-8 bytes and the byte offsets that delimit its texts."""
    _, offsets, data = chunk.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(chunk) + 1, chunk.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or binary array from `data` and `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    mixed = first.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed + second.astype(np.uint64, copy=False)


class TokenizedChunk:
    """A chunk of texts, tokenized on whitespace into a flat, dictionary-encoded array.

    Token `i` is `vocabulary[index[i]]` and occurs at `position[i]` in text `row[i]`.
    `counts` holds the number of tokens in each text.
    """

    def __init__(self, chunk: pa.Array):
        # Arrow would emit empty tokens for empty texts and for leading or trailing whitespace.
        trimmed = pc.utf8_trim_whitespace(chunk)
        tokens = pc.utf8_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.index = encoded.indices.to_numpy()
        self.counts = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self.row, self.position = enumerate_runs(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.index]

    def spread(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry into one value per token."""
        return vocabulary_values.to_numpy(zero_copy_only=False)[self.index]

    def previous(self, values: np.ndarray, fill_value: int = 0) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.position == 0] = fill_value
        return shifted

    def seen_before(self, values: np.ndarray) -> np.ndarray:
        """Flag tokens whose value duplicates that of an earlier token in the same text."""
        return pd.Series(combine_hashes(self.row, values)).duplicated().to_numpy()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.bincount(self.row, values, len(self.counts))
