"""Find near-duplicate documents by the Jaccard similarity of word n-grams, using MinHash LSH.

Texts whose signatures match in a band share a bucket, identified by its minimum id (the leader).
Buckets with the same leader are verified together, so a text is shuffled once for each of its few
leaders rather than once per band or candidate pair. Groups too large for one task (`crowds`) are
handled as described in `links`.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise
from math import ceil, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.llm.id_joins import semi_join_documents, anti_join_documents
from netcord.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarize_core_links,
    collapse_exact_duplicates,
    assign_block,
    get_comparison_blocks,
    summarize_links,
    assign_duplicate_classes,
)
from netcord.llm.words import (
    TokenizedChunk,
    sanitize_texts,
    combine_hashes,
    lengths_to_offsets,
    make_text_udf,
)
from netcord.operators.joins import broadcast_if_small, prepare_for_skew_join
from netcord.workspace import materialize

BLOCK_BYTES = 2 << 20
NGRAMS_PER_PRODUCT = 4096

_TILE_KEY = ["leader", "low", "high"]


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    target_recall: float = 0.9999,
    max_hashes: int = 256,
    block_rows: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_links, class_id, kept, n_rows) for every doc_id in `docs(doc_id, text)`.

    Two documents are linked if their sets of lower-cased `ngram`-word shingles have a Jaccard
    similarity of at least `threshold`. Every candidate pair is verified on its full sets, and a
    pair exactly at the threshold becomes a candidate with probability `target_recall`. `n_links`
    counts the other directly linked documents, including exact duplicates. `class_id` is the
    minimum doc_id in the connected component, and that document is marked `kept`. Setting
    `count_links=False` omits `n_links`, which avoids pairwise comparisons between texts in an
    oversized group that are already linked to its leader.

    A text with fewer than `ngram` words is a single n-gram. Null texts, texts without words and
    null doc_ids are never linked. The `n_rows` rows that share a doc_id count as one document,
    represented by one of their texts. Other columns are ignored. Empty input gives an empty result.
    """
    bands, rows = choose_lsh_bands(threshold, target_recall, max_hashes)
    sketch_udf = make_text_udf(
        partial(_compute_minhash_sketch, ngram, bands, rows),
        "fingerprint binary, buckets array<long>",
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    )
    content = F.struct("doc_id", "digest", "sketch.buckets")
    sketches = texts.withColumn(
        "sketch", sketch_udf(F.when(F.isnotnull("doc_id"), F.col("text")))
    ).select(
        F.col("doc_id").alias("id"), "sketch.fingerprint", content.alias("content")
    )
    members, distinct_docs = collapse_exact_duplicates(materialize(sketches))
    candidates = _with_texts(
        _with_bucket_leaders(distinct_docs, bands), texts, block_rows
    )
    oversized_groups = broadcast_if_small(
        _explode_by_leader(candidates)
        .groupBy("leader")
        .agg(F.ceil(F.sum("weight")).alias("blocks"))
        .where("blocks > 1")
    )
    cores = _find_cluster_cores(
        candidates,
        oversized_groups,
        ngram,
        (1 + threshold) / 2 if count_links else threshold,
    )
    link_summaries = (
        _tiles(candidates, oversized_groups, cores)
        .repartition(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_candidate_pairs(ngram, threshold, tile),
            LINK_SUMMARY_SCHEMA,
        )
        .union(summarize_core_links(cores))
    )
    classes = assign_duplicate_classes(
        members, distinct_docs, link_summaries
    ).withColumnRenamed("id", "doc_id")
    return classes if count_links else classes.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate `docs`, keeping one full row for each class from `find_similar_documents`.

    Rows with a null doc_id are always kept.
    """
    classes = find_similar_documents(docs, count_links=False, **kwargs).where(
        F.isnotnull("doc_id")
    )
    duplicates = materialize(
        classes.where("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    deduplicated = anti_join_documents(docs, duplicates)
    repeated_ids = duplicates.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = semi_join_documents(docs, repeated_ids)
        representative = F.max_by(F.struct("*"), F.xxhash64("text")).alias("row")
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(representative).select("row.*")
        )
    return deduplicated


def choose_lsh_bands(
    threshold: float, target_recall: float, max_hashes: int
) -> tuple[int, int]:
    """Return the most selective (bands, rows) that achieves `target_recall` within `max_hashes`."""
    if not (0 < threshold <= 1 and 0 < target_recall < 1):
        raise ValueError("threshold must lie in (0, 1] and target_recall in (0, 1)")
    if threshold == 1:
        return 1, max_hashes
    for rows in range(max_hashes, 0, -1):
        log_band_miss_prob = log1p(-(threshold**rows))
        if max_hashes // rows * log_band_miss_prob <= log1p(-target_recall):
            return ceil(log1p(-target_recall) / log_band_miss_prob), rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {target_recall}")


def _hash_ngrams(chunk: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every n-gram, in order."""
    words = TokenizedChunk(pc.utf8_lower(chunk))
    ngram_hashes = word_hashes = words.hashes()
    for _ in range(ngram - 1):
        ngram_hashes = combine_hashes(words.previous(ngram_hashes), word_hashes)
    is_complete = words.position >= (np.minimum(words.counts, ngram) - 1)[words.row]
    return words.row[is_complete], ngram_hashes[is_complete]


def _compute_minhash_sketch(
    ngram: int, bands: int, rows: int, chunk: pa.Array
) -> pa.Array:
    text_idx, hashes = _hash_ngrams(chunk, ngram)
    ngram_counts = np.bincount(text_idx, minlength=len(chunk))
    offsets = lengths_to_offsets(ngram_counts)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:stop]) if stop > start else None
        for start, stop in pairwise(offsets)
    ]
    # Multiplying by an odd number permutes the 32-bit values.
    factors = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(bands * rows)],
        np.uint32,
    )
    values = hashes.astype(np.uint32)
    starts = offsets[:-1][ngram_counts > 0]
    signature = np.zeros((bands * rows, len(chunk)), np.uint32)
    signature[:, ngram_counts > 0] = [
        np.minimum.reduceat(values * factor, starts) for factor in factors
    ]
    band_numbers = np.repeat(np.arange(1, bands + 1), len(chunk))
    buckets = reduce(combine_hashes, signature.reshape(rows, -1), band_numbers).view(
        np.int64
    )
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(chunk) + 1) * bands, buckets.reshape(bands, -1).T.ravel()
    )
    return pa.StructArray.from_arrays(
        [pa.array(fingerprints, pa.binary()), bucket_lists], ["fingerprint", "buckets"]
    )


def _with_bucket_leaders(distinct_docs: DataFrame, bands: int) -> DataFrame:
    """Return texts that share an LSH bucket, with their `groups` and per-band `leaders`."""
    bucket_entries = distinct_docs.select(
        "id", F.posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = (
        bucket_entries.groupBy("band", "bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("texts"))
        .where("texts > 1")
    )
    leaders_by_id = (
        bucket_entries.join(prepare_for_skew_join(shared_buckets), ["band", "bucket"])
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias(
                "by_band"
            )
        )
        .selectExpr(
            "id",
            "array_distinct(map_values(by_band)) AS groups",
            f"transform(sequence(0, {bands - 1}), band -> coalesce(by_band[band], id)) AS leaders",
        )
    )
    return materialize(
        distinct_docs.drop("fingerprint", "buckets").join(leaders_by_id, "id")
    )


def _with_texts(candidates: DataFrame, texts: DataFrame, block_rows: int) -> DataFrame:
    """Add each candidate's `text` and `weight`, the fraction of a block that it occupies."""
    join_keys = ["doc_id", "digest"]
    candidate_texts = semi_join_documents(
        texts, candidates.select("doc_id")
    ).dropDuplicates(join_keys)
    byte_fraction = F.least(F.octet_length("text") / BLOCK_BYTES, F.lit(1.0))
    weight = F.greatest(byte_fraction, F.lit(1 / block_rows))
    return materialize(
        candidate_texts.join(candidates, join_keys)
        .drop(*join_keys)
        .withColumn("weight", weight)
    )


def _explode_by_leader(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("leader", F.explode("groups"))


def _find_cluster_cores(
    candidates: DataFrame, crowds: DataFrame, ngram: int, min_similarity: float
) -> DataFrame:
    """Return (id, copies, core) for texts with at least `min_similarity` to their cluster centre.

    A text's centre is the leader with the minimum id among its oversized groups.
    """
    assignments = (
        _explode_by_leader(candidates)
        .join(crowds, "leader")
        .groupBy("id")
        .agg(
            F.min("leader").alias("core"), F.min_by("blocks", "leader").alias("blocks")
        )
        .selectExpr(
            "id", "core", "pmod(hash(id), blocks) AS block", "false AS is_centre"
        )
    )
    centres = crowds.selectExpr(
        "leader", "leader", "explode(sequence(0, blocks - 1))", "true"
    )

    def filter_core_members(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_centre", "descending")])
        centre_idx, member_idx = np.split(np.arange(len(block)), [1])
        (similarities,) = _compute_jaccard_matrix(
            block["text"].combine_chunks(), centre_idx, member_idx, ngram
        )
        return (
            block[1:]
            .select(["id", "copies", "core"])
            .filter(similarities >= min_similarity)
        )

    return materialize(
        candidates.select("id", "copies", "text")
        .join(broadcast_if_small(assignments.union(centres)), "id")
        .groupBy("core", "block")
        .applyInArrow(filter_core_members, "id long, copies long, core long")
    )


def _tiles(candidates: DataFrame, crowds: DataFrame, cores: DataFrame) -> DataFrame:
    """Replicate each candidate for every leader and block pair (low, high) that it belongs to."""
    group_members = _explode_by_leader(
        candidates.join(broadcast_if_small(cores.drop("copies")), "id", "left")
    )
    largest_core = F.max(F.when(F.isnotnull("core"), F.struct("weight", "core")))
    block_layouts = broadcast_if_small(
        group_members.join(crowds, "leader", "semi")
        .groupBy("leader", "core")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(largest_core.alias("main"), F.sum("weight").alias("total"))
        .selectExpr(
            "leader",
            "main.core AS main_core",
            "ceil(main.weight) AS core_blocks",
            "ceil(total - coalesce(main.weight, 0)) AS blocks",
        )
    )
    return (
        group_members.join(block_layouts, "leader", "left")
        .fillna({"core_blocks": 0, "blocks": 1})
        .withColumn("in_core", F.expr("coalesce(core = main_core, false)"))
        .withColumn("block", assign_block("blocks"))
        .withColumn("other", F.explode(get_comparison_blocks("blocks")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "id", "copies", "core", "leaders", "text")
    )


def _verify_candidate_pairs(ngram: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Verify the candidate pairs between two blocks and summarize the resulting links.

    To avoid double counting, a pair counts only if its first shared bucket has this tile's leader.
    """
    leader, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    leaders = pc.list_flatten(tile["leaders"]).to_numpy().reshape(len(tile), -1)
    band_matches = leaders[left, None] == leaders[None, right]
    first_leader = np.take_along_axis(
        leaders[left], band_matches.argmax(axis=2), axis=1
    )
    is_linked = band_matches.any(axis=2) & (first_leader == leader)
    core_ids = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_linked &= (core_ids[left, None] != core_ids[right]) | (core_ids[right] < 0)
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        is_linked &= (
            _compute_jaccard_matrix(tile["text"].combine_chunks(), left, right, ngram)
            >= threshold
        )
    nodes = tile.select(["id", "copies"])
    return summarize_links(nodes.take(left), nodes.take(right), is_linked)


def _compute_jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram: int
) -> np.ndarray:
    """Compute Jaccard similarities of `left` to `right` texts using incidence matrix products."""
    text_idx, hashes = _hash_ngrams(sanitize_texts(texts), ngram)
    flat_idx = np.sort(pd.factorize(hashes)[0] * len(texts) + text_idx)
    ngram_idx, text_idx = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    is_shared = np.bincount(ngram_idx) > 1
    column_idx = (np.cumsum(is_shared) - 1)[ngram_idx[is_shared[ngram_idx]]]
    text_idx = text_idx[is_shared[ngram_idx]]
    num_columns = is_shared.sum()
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, num_columns, NGRAMS_PER_PRODUCT):
        batch = slice(*np.searchsorted(column_idx, [start, start + NGRAMS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(texts), min(NGRAMS_PER_PRODUCT, num_columns - start)), np.float32
        )
        incidence[text_idx[batch], column_idx[batch] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[None, right] - intersection_sizes
    )
