"""Tests for unsupervised estimation of labeling function accuracy and for quality scoring."""

import numpy as np
import pytest

from netcord.llm import queries
from netcord.llm.quality import ABSTAIN, GOOD, JUNK, fit_label_model, fit_quality_scorer
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns
from tests.support import read_table

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTORS = [
    lambda text: " ".join(f"{word.upper()}!!!" for word in text.split()),
    lambda text: " >> ".join(text.split()),
    lambda text: " ".join([text.split()[0]] * 100),
]


def collect_scores(scorer, docs_df):
    return {
        r.doc_id: r.score
        for r in docs_df.withColumn("score", scorer.score("text")).collect()
    }


def test_expectation_maximization_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random(50_000) < 0.7, GOOD, JUNK)[:, None]
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracies, abs=0.02)


def test_sample_predictions_match_unseen_labels(spark, sample):
    actual = collect_by_id(queries.quality_scores(spark, sample))
    labels = read_table(sample, "labels")
    assert len(actual) == len(read_table(sample, "documents"))
    assert (
        np.mean([actual[row["doc_id"]].kept for row in labels if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean([actual[row["doc_id"]].kept for row in labels if not row["quality"]])
        <= 0.05
    )


def test_scorer_handles_edge_cases_and_scores_full_text(documents):
    clean_rows = [(n, generate_text(n)) for n in range(200)]
    junk_rows = [(200 + n, TEXT_CORRUPTORS[n % 3](generate_text(n))) for n in range(45)]
    junk_after_prose = (
        generate_text(1, 2_000) + " " + TEXT_CORRUPTORS[0](generate_text(2, 100_000))
    )
    edge_case_rows = [
        *enumerate([None, "", " \n", junk_after_prose], start=300),
        (None, generate_text(7)),
        clean_rows[0],
    ]
    docs_df = with_conflicting_columns(
        documents(clean_rows + junk_rows + edge_case_rows),
        "votes ballot features score",
    )
    scores = collect_scores(fit_quality_scorer(docs_df), docs_df)
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        *range(200),
        None,
    }
    assert scores[300] == scores[301] == scores[302] == 0


def test_retains_all_documents_in_clean_corpus(documents):
    docs_df = documents((n, generate_text(n, 1 + n * n // 20)) for n in range(150))
    assert min(collect_scores(fit_quality_scorer(docs_df), docs_df).values()) >= 0.5


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_returns_default_scores_without_training_data(documents, rows):
    scorer = fit_quality_scorer(documents(rows))
    assert collect_scores(scorer, documents([(1, "some words"), (2, None)])) == {
        1: 0.5,
        2: 0,
    }
    assert collect_scores(scorer, documents([])) == {}
