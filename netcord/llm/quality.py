"""Weakly supervised text quality classifier that requires no labelled data.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
their accuracies from their agreement, and the resulting soft labels train a linear model on hashed
features, which also generalises to documents where the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcord.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from netcord.llm.sampling import bounded_sample
from netcord.llm.words import (
    STOP_WORDS,
    TokenizedChunk,
    combine_hashes,
    lengths_to_offsets,
    make_text_udf,
    to_bytes,
)

NUM_FEATURES = 1 << 18
# Added to the word count when normalising feature counts, to down-weight very short texts.
LENGTH_PRIOR = 3
EM_STEPS = 100
# Accuracy prior as pseudo-counts: 8 correct votes out of 10 for each labeller and class.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10

GOOD, ABSTAIN, JUNK = 1, 0, -1


class LabellingFunction(NamedTuple):
    """Heuristic that votes GOOD or JUNK when `measure` reaches the `good` or `junk` threshold.

    Abstains between the two thresholds and on texts with fewer than `min_words` words.
    """

    measure: str
    good: float
    junk: float
    min_words: int

    def vote(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        junk_score = (metrics[self.measure] - self.good) / (self.junk - self.good)
        too_short = metrics["words"] < self.min_words
        return np.select(
            [too_short, junk_score >= 1, junk_score <= 0],
            [ABSTAIN, JUNK, GOOD],
            ABSTAIN,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("plain_words", good=0.8, junk=0.6, min_words=4),
    LabellingFunction("words_without_letters", good=0.1, junk=0.3, min_words=4),
    LabellingFunction("words_with_symbols", good=0.05, junk=0.25, min_words=4),
    LabellingFunction("upper_case_words", good=0.1, junk=0.5, min_words=4),
    LabellingFunction("exclamations", good=0.05, junk=0.3, min_words=4),
    LabellingFunction("stop_words", good=0.12, junk=0.03, min_words=30),
    LabellingFunction("varied_prose", good=0.7, junk=0.4, min_words=8),
    LabellingFunction("stutters", good=0.08, junk=0.3, min_words=8),
    LabellingFunction("repeated_pairs", good=0.3, junk=0.6, min_words=12),
    LabellingFunction("word_length", good=12, junk=25, min_words=1),
)

# Bit flags that make up a word shape. Non-ASCII bytes are treated as letters.
_LETTER, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL, _UPPER_CASE = (
    1 << bit for bit in range(6)
)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.isalpha():
        return _LETTER
    if character.isdigit():
        return _DIGIT
    if character in ".,;:?'\"()-":
        return _PUNCTUATION
    return _EXCLAMATION if character == "!" else _SYMBOL


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class LabelModel:
    """Prior probability of the good class and the per-class accuracy of each labeller."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) per row, clipping weights so no vote supports the opposite class."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk)).clip(
            min=0
        )
        junk_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good)).clip(
            min=0
        )
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )


def fit_label_model(votes: np.ndarray, text_counts: np.ndarray) -> LabelModel:
    """Fit the label model by EM on distinct rows of `votes`, weighted by `text_counts`."""

    def estimate_accuracy(class_counts: np.ndarray, label: int) -> np.ndarray:
        vote_counts = class_counts @ (votes != ABSTAIN)
        return (class_counts @ (votes == label) + PRIOR_RIGHT) / (
            vote_counts + PRIOR_VOTES
        )

    # Junk usually fails only one heuristic, so initialising by majority vote would miss it.
    p_good = 0.5 ** (votes == JUNK).sum(axis=1)
    for _ in range(EM_STEPS):
        prior = (text_counts @ p_good + 1) / (text_counts.sum() + 2)
        model = LabelModel(
            prior,
            estimate_accuracy(text_counts * p_good, GOOD),
            estimate_accuracy(text_counts * (1 - p_good), JUNK),
        )
        p_good = model.posterior(votes)
    return model


@dataclass(frozen=True)
class QualityScorer:
    """Linear model with `NUM_FEATURES` weights, and the label model used to train it."""

    weights: np.ndarray
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good, or 0 if it is null or has no words.

        The score depends only on the text, so exact duplicates always get the same score.
        """
        return make_text_udf(self._score, "double")(text)

    def _score(self, chunk: pa.Array) -> pa.Array:
        words = TokenizedChunk(chunk)
        return pa.array(
            sigmoid(_extract_features(words).times(self.weights)) * (words.counts > 0)
        )


def fit_quality_scorer(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = 10_000,
    sample_words: int = 2_000_000,
) -> QualityScorer:
    """Fit the label model on the votes of all `docs(doc_id, text)`, and the scorer on a sample.

    The sample has at most `sample_rows` distinct rows, or fewer if its expected word count would
    exceed `sample_words`. Texts without words do not affect training, and other columns are
    ignored. With no usable training data, every text that has words scores 0.5.
    """
    vote_udf = make_text_udf(
        partial(_compute_votes, labellers), "votes array<tinyint>, words long"
    )
    vote_patterns = (
        docs.select(vote_udf("text").alias("ballot"))
        .groupBy("ballot.votes")
        .agg(
            F.count_if(F.col("ballot.words") > 0).alias("texts"), F.sum("ballot.words")
        )
        .toArrow()
    )
    text_counts, word_counts = (
        column.to_numpy() for column in vote_patterns.columns[1:]
    )
    label_model = fit_label_model(
        _to_vote_matrix(vote_patterns, labellers), text_counts
    )

    fraction = min(
        sample_rows / max(text_counts.sum(), 1),
        sample_words / max(word_counts.sum(), 1),
    )
    features_udf = make_text_udf(
        _extract_feature_lists, "column array<int>, value array<float>"
    )
    sample = (
        bounded_sample(docs.select("doc_id", "text"), float(fraction), sample_rows)
        .select(
            vote_udf("text")["votes"].alias("votes"),
            features_udf("text").alias("features"),
        )
        .select("votes", "features.*")
        .toArrow()
    )
    features = SparseMatrix(
        pc.list_parent_indices(sample["column"].combine_chunks()).to_numpy(),
        pc.list_flatten(sample["column"]).to_numpy().astype(np.intp),
        pc.list_flatten(sample["value"]).to_numpy(),
        (len(sample), NUM_FEATURES),
    )
    soft_labels = label_model.posterior(_to_vote_matrix(sample, labellers))
    return QualityScorer(
        fit_logistic(features, soft_labels, 1.0, penalty=0.02), label_model
    )


def _compute_word_shapes(words: TokenizedChunk) -> np.ndarray:
    """Return a bitmask per word encoding its byte classes and whether it is upper case."""
    data, offsets = to_bytes(words.vocabulary)
    byte_classes = np.bitwise_or.reduceat(_BYTE_CLASSES[data], offsets[:-1])
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    is_multi_char = pc.utf8_length(pc.utf8_rtrim(words.vocabulary, ".,")).to_numpy() > 1
    return (byte_classes + _UPPER_CASE * (is_upper & is_multi_char))[words.index]


def _detect_repetitions(words: TokenizedChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for words that repeat the previous word and words that end a repeated bigram."""
    previous_ids = words.previous(words.index, -1)
    bigram_ids = previous_ids.astype(np.int64) * len(words.vocabulary) + words.index
    return words.index == previous_ids, words.seen_before(bigram_ids)


def _compute_text_metrics(words: TokenizedChunk) -> dict[str, np.ndarray]:
    """Return the word count and the mean of each word-level metric for every text."""
    shapes = _compute_word_shapes(words)
    repeats_word, repeats_bigram = _detect_repetitions(words)
    is_plain = shapes & ~_PUNCTUATION == _LETTER
    is_stop_word = pc.is_in(words.vocabulary, pa.array(STOP_WORDS, pa.large_string()))
    word_metrics = {
        "plain_words": is_plain,
        "words_without_letters": shapes & _LETTER == 0,
        "words_with_symbols": shapes & _SYMBOL > 0,
        "upper_case_words": shapes & _UPPER_CASE > 0,
        "exclamations": shapes & _EXCLAMATION > 0,
        "stop_words": words.spread(is_stop_word) & ~repeats_word,
        "varied_prose": is_plain
        & words.previous(is_plain, True)
        & ~(repeats_word | repeats_bigram),
        "stutters": repeats_word,
        "repeated_pairs": repeats_bigram,
        "word_length": words.spread(pc.utf8_length(words.vocabulary)),
    }
    counts = np.maximum(words.counts, 1)
    return {"words": words.counts} | {
        name: words.total(x) / counts for name, x in word_metrics.items()
    }


def _compute_votes(labellers: Sequence[LabellingFunction], chunk: pa.Array) -> pa.Array:
    metrics = _compute_text_metrics(TokenizedChunk(chunk))
    votes = np.stack([labeller.vote(metrics) for labeller in labellers], axis=1).astype(
        np.int8
    )
    vote_lists = pa.ListArray.from_arrays(
        np.arange(len(chunk) + 1) * len(labellers), votes.ravel()
    )
    return pa.StructArray.from_arrays(
        [vote_lists, metrics["words"]], ["votes", "words"]
    )


def _to_vote_matrix(
    table: pa.Table, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(labellers))


def _extract_features(words: TokenizedChunk) -> SparseMatrix:
    """Build a sparse matrix of hashed, length-normalised feature counts plus a bias term.

    Features cover words, word shapes, shape bigrams, word lengths and repetition types.
    """
    shapes = _compute_word_shapes(words)
    repeats_word, repeats_bigram = _detect_repetitions(words)
    feature_groups = [
        words.hashes(),
        shapes,
        words.previous(shapes, _LETTER) << 8 | shapes,
        np.log2(words.spread(pc.utf8_length(words.vocabulary))).astype(int),
        2 * repeats_word + repeats_bigram,
    ]
    hashes = [
        combine_hashes(np.array([i]), values)
        for i, values in enumerate(feature_groups, start=1)
    ]
    columns = (np.concatenate(hashes) & np.uint64(NUM_FEATURES - 1)).view(np.int64)
    rows = np.tile(words.row, len(feature_groups))
    nonempty_rows = np.flatnonzero(words.counts)
    return SparseMatrix(
        np.concatenate([rows, nonempty_rows]),
        np.concatenate([columns, np.zeros_like(nonempty_rows)]),
        np.concatenate(
            [(1 / (words.counts + LENGTH_PRIOR))[rows], np.ones(len(nonempty_rows))]
        ),
        (len(words.counts), NUM_FEATURES),
    )


def _extract_feature_lists(chunk: pa.Array) -> pa.Array:
    features = _extract_features(TokenizedChunk(chunk))
    flat_indices, inverse = np.unique(
        features.row * NUM_FEATURES + features.column, return_inverse=True
    )
    offsets = lengths_to_offsets(
        np.bincount(flat_indices // NUM_FEATURES, minlength=len(chunk))
    )
    fields = [
        (flat_indices % NUM_FEATURES).astype(np.int32),
        np.bincount(inverse, features.value).astype(np.float32),
    ]
    list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
    return pa.StructArray.from_arrays(list_arrays, ["column", "value"])
