"""Tests that the Jaccard similarity join matches a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from netcord.llm import queries, text_duplicates
from netcord.llm.text_duplicates import (
    choose_lsh_bands,
    drop_near_duplicates,
    find_similar_documents,
)
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table


def brute_force_components(rows):
    words = [text.lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in words
    ]
    overlaps = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    sizes = overlaps.diagonal()
    return find_connected_components(
        [doc_id for doc_id, _ in rows],
        overlaps / (sizes[:, None] + sizes - overlaps) >= 0.8,
    )


def collect_links_and_classes(result_df):
    return {
        doc_id: (row.n_links, row.class_id)
        for doc_id, row in collect_by_id(result_df).items()
    }


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99)])
def test_lsh_uses_minimum_bands_for_target_recall(threshold, recall):
    bands, rows = choose_lsh_bands(threshold, recall, 256)
    assert bands * rows <= 256
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_lsh_bands(0.1, 0.9999, 8)


def test_sample_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample, "documents")]
    assert collect_links_and_classes(
        queries.jaccard_join(spark, sample)
    ) == brute_force_components(rows)


def test_large_clusters_chains_and_shared_passages_match_brute_force(documents):
    numbered_words = [f"w{n}" for n in range(400)]
    texts = [
        apply_random_edits(generate_text(1, 150), n % 5, n) for n in range(150)
    ] + [generate_text(2)] * 100
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(n, 12 + n % 30)}"
        for n in range(100, 160)
    ]
    # A Jaccard similarity of 4/5 shingles is exactly at the threshold; 3/4 is below it.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "p q r s t u v",
        "p q r s t u v w",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_components(rows)
    assert (
        collect_links_and_classes(
            find_similar_documents(documents(rows), block_rows=16)
        )
        == expected
    )
    deduplicated = collect_by_id(drop_near_duplicates(documents(rows), block_rows=16))
    assert deduplicated.keys() == {min_id for _, min_id in expected.values()}


def test_dense_cluster_is_counted_without_pairwise_comparison(documents, monkeypatch):
    original_tiles = text_duplicates._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(text_duplicates, "_tiles", spy_tiles)
    docs_df = documents((n, f"{generate_text(1, 60)} number{n}") for n in range(3000))
    assert set(
        collect_links_and_classes(
            find_similar_documents(docs_df, block_rows=16)
        ).values()
    ) == {(2999, 0)}
    assert tile_row_counts == [0]


@pytest.fixture
def odd_documents(documents):
    long_text = generate_text(5, 150_000)
    rows = list(
        enumerate([None, None, "", " ", "Two words", "two\n WORDS", "two"], start=1)
    )
    rows += [
        (8, generate_text(8)),
        (8, generate_text(8)),
        (9, generate_text(8)),
        (None, generate_text(8)),
        (None, generate_text(8)),
    ]
    rows += [
        (-10, long_text),
        (11, apply_random_edits(long_text, 50, 0)),
        (12, f"{long_text[:20_000]} {generate_text(6, 50_000)}"),
    ]
    return with_conflicting_columns(
        documents(rows), "id digest sketch leader kept class_id row"
    )


def test_handles_edge_case_rows(odd_documents):
    singletons = {doc_id: (0, doc_id) for doc_id in (1, 2, 3, 4, 7, 12, None)}
    duplicates = {
        5: (1, 5),
        6: (1, 5),
        8: (1, 8),
        9: (1, 8),
        -10: (1, -10),
        11: (1, -10),
    }
    assert (
        collect_links_and_classes(find_similar_documents(odd_documents))
        == singletons | duplicates
    )


def test_deduplication_keeps_one_row_per_class(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = [1, 2, 3, 4, 5, 7, 8, None, None, -10, 12]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(documents):
    assert find_similar_documents(documents([])).count() == 0
