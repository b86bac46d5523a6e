"""Pack documents into training sequences by concatenating their tokens and splitting the stream."""

from __future__ import annotations

from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.llm.tokens import Encoder
from netcord.llm.words import (
    Batches,
    iter_chunks,
    enumerate_runs,
    from_bytes,
    map_texts,
    lengths_to_offsets,
    to_bytes,
)
from netcord.workspace import materialize

ID_TYPE = np.dtype("<u4")
# Each chunk is matched against the encoder's entire word cache; large chunks amortise that cost.
ENCODING_CHUNK_BYTES = 3 << 20

_TOKENIZED_SCHEMA = "doc_id long, part int, before long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sequence_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack `docs(doc_id, text)` into sequences, returning one row per document piece in a sequence.

    A document is encoded as its token ids followed by `end_id`, `doc_tokens` in total. A piece
    holds `length` of those tokens from `start`, as little-endian 32-bit `ids`, and begins at
    `offset` in `sequence_id`. Every sequence except the last is full.

    The first pass tokenizes each partition with a running token count, and is materialized to fix
    the row order. Prefix sums of the partition totals then give each document's global offset, and
    the second pass splits documents at sequence boundaries. Tokens are never shuffled, so the
    stream follows the partition order of `docs`.

    A null or empty text encodes to just `end_id`, and a long text can span multiple sequences.
    All rows are packed in input order, including those with a null or duplicate doc_id. Other
    columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part")
    )
    tokenized = materialize(
        map_texts(texts, partial(_tokenize, definition, end_id), _TOKENIZED_SCHEMA)
    )
    part_totals = dict(sorted(tokenized.groupBy("part").sum("doc_tokens").collect()))
    part_starts = dict(zip(part_totals, accumulate(part_totals.values(), initial=0)))
    return map_texts(
        tokenized,
        partial(_split_at_sequence_boundaries, part_starts, sequence_length),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into (sequence_id, n_tokens, boundaries, ids), padded to full length.

    `boundaries` lists each piece's offset and doc_id, for building attention masks in training.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
            F.rpad(concatenated_ids, sequence_length * ID_TYPE.itemsize, padding).alias(
                "ids"
            ),
        )
    )


def _tokenize(definition: str, end_id: int, batches: Batches) -> Batches:
    encoder, token_offset = Encoder(definition), 0
    for batch in batches:
        keys = batch.select(["doc_id", "part"])
        for chunk in iter_chunks(batch["text"], ENCODING_CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk)
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
            offsets = offsets + np.arange(len(offsets))
            yield (
                keys[: len(chunk)]
                .append_column("before", pa.array(token_offset + offsets[:-1]))
                .append_column("doc_tokens", pa.array(np.diff(offsets)))
                .append_column("ids", _serialize_token_ids(ids, offsets))
            )
            keys = keys[len(chunk) :]
            token_offset = token_offset + len(ids)
    # Python workers are reused, and Arrow's pool would otherwise retain the word cache's memory.
    del encoder
    pa.default_memory_pool().release_unused()


def _split_at_sequence_boundaries(
    part_starts: dict[int, int], window: int, batches: Batches
) -> Batches:
    for batch in batches:
        part_ids, part_idx = np.unique(batch["part"].to_numpy(), return_inverse=True)
        part_offsets = np.array([part_starts[part_id] for part_id in part_ids])
        doc_start = part_offsets[part_idx] + batch["before"].to_numpy()
        doc_end = doc_start + batch["doc_tokens"].to_numpy()
        doc_idx, piece_idx = enumerate_runs(
            (doc_end - 1) // window - doc_start // window + 1
        )
        sequence_id = doc_start[doc_idx] // window + piece_idx
        piece_start = np.maximum(doc_start[doc_idx], sequence_id * window)
        piece_length = (
            np.minimum(doc_end[doc_idx], (sequence_id + 1) * window) - piece_start
        )
        token_bytes, _ = to_bytes(batch["ids"].cast(pa.large_binary()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": piece_start - doc_start[doc_idx],
                "length": piece_length,
                "doc_tokens": batch["doc_tokens"].take(doc_idx),
                "sequence_id": sequence_id,
                "offset": piece_start % window,
                "ids": _serialize_token_ids(
                    token_bytes, lengths_to_offsets(piece_length)
                ),
            }
        )


def _serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(ids, offsets * ID_TYPE.itemsize, pa.large_binary()).cast(
        pa.binary()
    )
