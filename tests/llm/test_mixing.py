"""Test that source weights meet their targets and that the sampled mixture matches the weights."""

from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from netcord.llm import queries
from netcord.llm.mixing import mix_sources, compute_temperature_weights
from tests.llm.support import collect_by_id, get_physical_plan, with_conflicting_columns

TOKENS = {"web": 80_000, "books": 15_000, "code": 4_000, None: 1_000}
WORDS_PER_DOCUMENT = 20


@pytest.fixture
def totals(spark):
    return spark.createDataFrame(
        [*TOKENS.items(), ("blank", 0)], "source string, tokens long"
    )


@pytest.fixture
def corpus(documents):
    sources = [
        name
        for name, num_tokens in TOKENS.items()
        for _ in range(num_tokens // WORDS_PER_DOCUMENT)
    ]
    return documents(
        (doc_id, "word " * WORDS_PER_DOCUMENT, "en", source)
        for doc_id, source in enumerate(sources)
    )


def entropy(rows):
    return -sum(row.weight * log(row.weight) for row in rows) / log(len(rows))


def test_exponent_meets_target_entropy(totals):
    rows = compute_temperature_weights(
        totals, target_entropy=0.8, max_epochs=100
    ).collect()
    normalizer = sum(num_tokens ** rows[0].exponent for num_tokens in TOKENS.values())
    assert entropy(rows) == pytest.approx(0.8, abs=1e-5)
    assert [r.weight for r in rows] == pytest.approx(
        [r.tokens**r.exponent / normalizer for r in rows]
    )


def test_max_epochs_takes_precedence_over_target_entropy(totals):
    rows = compute_temperature_weights(
        totals, target_entropy=1.0, max_epochs=3
    ).collect()
    assert max(row.budget / row.tokens for row in rows) == pytest.approx(3, abs=1e-3)
    assert sum(row.budget for row in rows) == pytest.approx(sum(TOKENS.values()), abs=4)


def test_keeps_proportions_when_target_entropy_is_already_met(totals):
    rows = compute_temperature_weights(totals, target_entropy=0.1).collect()
    assert {row.source: row.budget for row in rows} == TOKENS


def test_infeasible_budget_raises(totals):
    with pytest.raises(ValueError, match="epochs"):
        compute_temperature_weights(totals, max_epochs=2, budget=300_000)


def test_fills_source_budgets_with_full_epochs_and_one_partial_epoch(corpus, totals):
    options = {"target_entropy": 0.9, "max_epochs": 3.5}
    allocations = collect_by_id(
        compute_temperature_weights(totals, **options), "source"
    )
    mixture = mix_sources(corpus, block_tokens=200, **options)
    rows = sorted(mixture.collect(), key=lambda row: row.position)
    for source, allocation in allocations.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.n_tokens for row in source_rows) - allocation.budget)
            <= WORDS_PER_DOCUMENT / 2
        )
        full_epochs = allocation.budget // allocation.tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        first_half_fraction = sum(row.position <= 0.5 for row in source_rows) / len(
            source_rows
        )
        assert first_half_fraction == pytest.approx(0.5, abs=0.2)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert 0 <= rows[0].position and rows[-1].position <= 1
    assert not any(
        plan_node in get_physical_plan(mixture)
        for plan_node in ("EvalPython", "InArrow", "hashpartition")
    )

    repartitioned_rows = mix_sources(
        corpus.repartition(5), block_tokens=200, **options
    ).collect()
    assert Counter(repartitioned_rows) == Counter(rows)


def test_single_source_keeps_all_edge_case_rows(documents):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "long " * 200_000),
    ]
    docs = with_conflicting_columns(
        documents(rows), "epoch document draw turn rest blocks"
    )
    mixed = mix_sources(docs).collect()
    assert Counter((row.doc_id, row.text) for row in mixed) == Counter(rows)
    assert {(row.epoch, row.document, row.draw, row.turn) for row in mixed} == {
        (0, *["clash"] * 3)
    }


def test_accepts_custom_token_count_column(corpus):
    mixed = mix_sources(corpus, budget=900, tokens=F.lit(1))
    assert mixed.count() == pytest.approx(900, abs=2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_tokens_returns_no_rows(documents, rows):
    assert mix_sources(documents(rows)).count() == 0


def test_sample_mixture_matches_weights(spark, sample):
    mixture = queries.source_mixing(spark, sample)
    source_totals = mixture.groupBy("source", "weight").sum("n_tokens").collect()
    total = sum(tokens for _, _, tokens in source_totals)
    assert [tokens / total for _, _, tokens in source_totals] == pytest.approx(
        [r.weight for r in source_totals], 0.1
    )
