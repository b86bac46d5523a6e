"""Tests that both language models are normalized and their ratio detects unseen toxic text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from netcord.llm import queries, toxicity
from netcord.llm.toxicity import Discount, KneserNeyPair, fit_toxicity_scorer
from netcord.operators import joins
from tests.llm.support import (
    collect_by_id,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table

# These insults are synthetic test data.
INSULTS = ["grubwit", "snarfle", "dolthead", "muckbrain"]


def generate_toxic_text(seed, num_words=120, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(max(2, num_words // 30)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def examples(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int")


def collect_scores(scorer, documents, texts):
    scored_df = documents(enumerate(texts)).select("doc_id", scorer.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_probabilities_sum_to_one():
    word_keys = np.arange(10, 14, dtype=np.uint64)
    context = np.uint64(10 << 32)
    unigram_counts = np.array([[50, 30, 0, 9], [5, 3, 12, 0]])
    bigram_counts = np.array([[40, 2, 0, 0], [3, 0, 9, 0]])
    keys = np.concatenate(
        [word_keys, context | word_keys, np.array([context, 0], np.uint64)]
    )
    totals = np.stack([bigram_counts.sum(axis=1), unigram_counts.sum(axis=1)], axis=1)
    discount = Discount(np.array([2.0, 1.0]), np.array([3.0, 0.5]))
    models = KneserNeyPair(
        keys, np.hstack([unigram_counts, bigram_counts, totals]), discount, discount
    )
    for query_context in (context, np.uint64(99 << 32)):
        clean_probs, toxic_probs = models.probabilities(
            np.zeros(4, int), query_context | word_keys
        )
        assert (clean_probs.sum(), toxic_probs.sum()) == pytest.approx((1, 1))
        assert toxic_probs[2] > 10 * clean_probs[2] > 0


def test_classifies_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    actual = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in actual.values()
    )
    held_out = [
        row for row in read_table(data_dir, "labels") if actual[row["doc_id"]].held_out
    ]
    assert (
        np.mean([actual[row["doc_id"]].predicted for row in held_out if row["toxic"]])
        >= 0.9
    )
    assert (
        np.mean(
            [actual[row["doc_id"]].predicted for row in held_out if not row["toxic"]]
        )
        <= 0.01
    )


def test_scorer_handles_edge_cases_duplicates_and_long_texts(spark, documents):
    rows = [(generate_text(n), 0) for n in range(300)] + [
        (generate_toxic_text(n), 1) for n in range(300, 340)
    ]
    rows += [(generate_toxic_text(0), 1)] * 200 + [
        (None, 1),
        ("", 0),
        (generate_toxic_text(1), None),
    ]
    scorer = fit_toxicity_scorer(
        with_conflicting_columns(examples(spark, rows), "key ordinary ratio")
    )
    toxic_after_clean = generate_text(1, 300) + " " + generate_toxic_text(2, 50_000)
    toxic_texts = [
        generate_toxic_text(500),
        generate_toxic_text(501).upper().replace(" ", "!! "),
        toxic_after_clean,
    ]
    clean_texts = [
        generate_text(0),
        generate_text(502),
        generate_text(503, 50_000),
        "unheard of",
        None,
        "",
        "?!",
    ]
    scores = collect_scores(scorer, documents, toxic_texts + clean_texts)
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 7
    assert scores[-3:] == [0, 0, 0]
    assert collect_scores(scorer, documents, []) == []


def test_detects_toxic_bigram_of_benign_words(spark, documents):
    clean_bigrams = ["get up", "was lost"]
    toxic_bigrams = ["get lost"]
    rows = [(generate_toxic_text(n, insults=clean_bigrams), 0) for n in range(300)]
    rows += [
        (generate_toxic_text(n, insults=toxic_bigrams), 1) for n in range(300, 360)
    ]
    scorer = fit_toxicity_scorer(examples(spark, rows))
    texts = [
        generate_toxic_text(900, insults=clean_bigrams),
        generate_toxic_text(900, insults=toxic_bigrams),
    ]
    clean_score, toxic_score = collect_scores(scorer, documents, texts)
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    "rows", [[], [("fine words", 0)], [("fine words", 0), ("", 1)]]
)
def test_scores_are_zero_when_training_class_is_missing(spark, documents, rows):
    assert collect_scores(
        fit_toxicity_scorer(examples(spark, rows)), documents, ["any", None]
    ) == [0, 0]


def test_rare_insult_increases_log_ratio_among_millions_of_toxic_bigrams(spark):
    filler_expr = "array_join(transform(sequence(1, 3000), n -> 'w' || pmod(hash(id, n), 2000)), ' ')"
    filler_df = spark.range(2000).selectExpr(
        f"{filler_expr} AS text", "int(id % 2) AS toxic"
    )
    rare_insult_df = examples(spark, [(f"w{n} {INSULTS[0]}", 1) for n in range(4)])
    models = fit_toxicity_scorer(filler_df.union(rare_insult_df)).models
    seen_ratio, unseen_ratio = models.log_ratio(
        pa.array([INSULTS[0], "unheard"], pa.large_string())
    )
    assert seen_ratio > unseen_ratio + 0.01


def test_count_pruning_preserves_log_ratios(spark, monkeypatch):
    rows = [(generate_text(n), 0) for n in range(200)]
    rows += [
        (generate_toxic_text(n, insults=[*INSULTS, "utter blatherskite"]), 1)
        for n in range(200, 260)
    ]
    texts = pa.array([text for text, _ in rows], pa.large_string())
    pruned_ratios = fit_toxicity_scorer(examples(spark, rows)).models.log_ratio(texts)
    count_continuations = toxicity._continuation_counts
    monkeypatch.setattr(
        toxicity, "_continuation_counts", lambda df, _: count_continuations(df, 0)
    )
    monkeypatch.setattr(
        toxicity, "_needed_counts", lambda df, *_: df.filter("key NOT IN (0, 1)")
    )
    unpruned_ratios = fit_toxicity_scorer(examples(spark, rows)).models.log_ratio(texts)
    assert pruned_ratios == pytest.approx(unpruned_ratios, abs=1e-12)


def test_join_scoring_matches_broadcast_scoring(
    spark, documents, monkeypatch, settings
):
    rows = [
        (generate_toxic_text(n, insults=["get up", "was lost"]), 0) for n in range(200)
    ]
    rows += [
        (generate_toxic_text(n, insults=[*INSULTS, "get lost"]), 1)
        for n in range(200, 260)
    ]
    texts = [
        generate_toxic_text(500),
        generate_text(501),
        generate_toxic_text(502, 400_000),
        "get lost",
        "new",
        None,
        "",
        "?!",
    ]
    docs_df = documents([*enumerate(texts), (0, texts[0]), (None, texts[1])]).coalesce(
        2
    )
    docs_df = with_conflicting_columns(docs_df, "key block ratio toxic _0")
    broadcast_df = fit_toxicity_scorer(examples(spark, rows)).with_score(docs_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    joined_df = fit_toxicity_scorer(examples(spark, rows)).with_score(docs_df)
    assert "Join" in get_physical_plan(joined_df) and "Join" not in get_physical_plan(
        broadcast_df
    )
    assert joined_df.dtypes == broadcast_df.dtypes
    actual, expected = (
        sorted(df.collect(), key=str) for df in (joined_df, broadcast_df)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], abs=1e-9
    )


def test_join_scoring_drops_same_documents_as_broadcast_scoring(
    spark, sample, monkeypatch
):
    docs_df = with_conflicting_columns(
        queries.read_table(spark, sample, "documents"), "score toxic"
    )
    expected = Counter(corpus_pipeline.drop_toxic(spark, docs_df, sample).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    assert (
        Counter(corpus_pipeline.drop_toxic(spark, docs_df, sample).collect())
        == expected
    )
    assert 0 < expected.total() < docs_df.count()
    assert corpus_pipeline.drop_toxic(spark, docs_df.limit(0), sample).count() == 0
