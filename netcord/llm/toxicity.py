"""Score toxicity by the likelihood ratio of toxic and ordinary Kneser-Ney bigram models.

Unigrams and bigrams both use continuation counts: an n-gram is counted once per distinct preceding
word, so duplicates and boilerplate weigh no more than a single text. Each class discounts these
counts, and the unigram mass removed from both classes forms one shared backoff distribution.

The discount grows with the other class's count. An n-gram that is rare, or common in both classes,
therefore falls back entirely to the shared counts and cannot affect the likelihood ratio. This
removes the noise caused by a language being overrepresented in one class.

The count table grows with the training data, so tasks load it in full only if it is small.
Otherwise each block of texts is joined to the counts it needs, which gives the same scores.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netcord.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from netcord.llm.words import (
    CHUNK_BYTES,
    Batches,
    TokenizedChunk,
    iter_chunks,
    combine_hashes,
    from_bytes,
    hash_strings,
    map_texts,
    make_text_udf,
    to_bytes,
)
from netcord.operators import joins
from netcord.workspace import materialize, scratch_scope, temporary_table

CLASSES = ("ordinary", "toxic")
# Bigrams are pre-aggregated in Python within chunks of this size.
COUNTING_CHUNK_BYTES = 2 << 20
# Lookup keys are deduplicated per block of this size, so common words do not become hot join keys.
LOOKUP_BLOCK_BYTES = 2 << 20
# Pseudo-count of neutral words added to every text, so that short texts are not strong evidence.
LENGTH_PRIOR = 50
RATIO_DECIMALS = 3
# Ratios are divided by this before calibration, which sets the scale of the regularisation penalty.
RATIO_SCALE = 0.01

# A key packs a 32-bit context (high bits) and a 32-bit word (low bits); if one half is 0, the key
# identifies the other alone. The lowest keys are reserved for the unigram and bigram totals.
_ALL_WORDS, _ALL_PAIRS, _TEXT_START = range(3)
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)
_RETAINED_MASS_COLUMNS = ("ordinary_kept", "toxic_kept")

# The distinct words preceding a bigram are counted with a bitmap sketch. Bit probabilities decay
# geometrically, so 64 bits can distinguish one word from two and a thousand from a million.
_BIT_PROBABILITIES = 0.2 * 0.8 ** np.arange(64)

_PUNCTUATION_TO_SPACE = np.array(
    [ord(" ") if chr(byte) in string.punctuation else byte for byte in range(256)],
    np.uint8,
)
_TYPOGRAPHIC_MARKS = "¡¿«»‹›“”„‘’‚–—…"


class Discount(NamedTuple):
    """Per-class discount: `base` plus `slope` times the other class's count."""

    base: np.ndarray
    slope: np.ndarray

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(
            counts - self.base[:, None] - self.slope[:, None] * counts[::-1], 0
        )

    def may_keep(self) -> Column:
        """Return whether either class's count can exceed its discount, allowing for leave-one-out."""
        ordinary, toxic = (
            F.col(name) > base + slope * F.greatest(F.col(other) - 1, F.lit(0))
            for name, other, base, slope in zip(
                CLASSES, CLASSES[::-1], *np.array(self).tolist()
            )
        )
        return ordinary | toxic

    def kept_sums(self) -> Iterator[Column]:
        """Yield each class's retained mass as an aggregate. Integer sums make it order-independent."""
        for name, other, base, slope in zip(
            CLASSES, CLASSES[::-1], *np.array(self).tolist()
        ):
            is_retained = (F.col(name) - base - slope * F.col(other) > 0).cast("long")
            class_sum = F.sum(is_retained * F.col(name))
            other_sum = F.sum(is_retained * F.col(other))
            yield class_sum - base * F.sum(is_retained) - slope * other_sum


class KneserNeyPair:
    """Both models in memory, built from (class, key) `counts` of the totals and retained n-grams.

    Texts can be scored from just the counts they need if `retained_mass` is given: the full model's
    retained bigram mass per context, with its retained unigram mass under the unigram total's key.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        words: Discount,
        bigrams: Discount,
        retained_mass: np.ndarray | None = None,
    ):
        self._index = pd.Index(keys)
        self._words = words
        self._pairs = bigrams
        # Unknown keys map to index -1, so append a column of zeros for them.
        self._counts = np.pad(counts.astype(float), [(0, 0), (0, 1)])
        self._kept_after = np.zeros_like(self._counts)
        if retained_mass is None:
            has_word = keys & _WORD_MASK > _TEXT_START
            retained = np.where(
                keys >> _WORD_BITS > 0, bigrams.kept(counts), words.kept(counts)
            )
            context_idx = self._index.get_indexer(keys[has_word] & ~_WORD_MASK)
            np.add.at(self._kept_after.T, context_idx, retained[:, has_word].T)
        else:
            self._kept_after[:, :-1] = retained_mass

        self._word_totals = counts[:, keys == _ALL_WORDS]
        self._to_shared = (
            self._word_totals - self._kept_after[:, :-1][:, keys == _ALL_WORDS]
        )
        self.neutral_ratio = np.diff(
            np.log(self._to_shared / self._word_totals).ravel()
        ).item()

    def log_ratio(self, chunk: pa.Array, counted_as: int | None = None) -> np.ndarray:
        """Return toxic minus ordinary log-likelihood per distinct bigram; NaN for texts with no words.

        For training texts, `counted_as` gives their class and enables leave-one-out scoring.
        """
        words, _, keys = _extract_bigrams(chunk)
        is_first = ~words.seen_before(keys)
        row_idx = words.row[is_first]
        ordinary, toxic = self.probabilities(row_idx, keys[is_first], counted_as)
        lengths = np.bincount(row_idx, minlength=len(chunk))
        sums = np.bincount(row_idx, np.log(toxic / ordinary), len(chunk))
        means = (sums + LENGTH_PRIOR * self.neutral_ratio) / (lengths + LENGTH_PRIOR)
        return np.where(lengths > 0, means, np.nan)

    def probabilities(
        self, row_idx: np.ndarray, keys: np.ndarray, counted_as: int | None = None
    ) -> np.ndarray:
        """Return P(word | context), indexed by (class, bigram).

        A word that is fully discounted in both classes is given a shared count of 1. Its true count
        would be a factor of both backoff probabilities, and so cannot change their ratio.
        """
        bigram, context, word = map(
            self._index.get_indexer, (keys, keys & ~_WORD_MASK, keys & _WORD_MASK)
        )
        bigram_counts = self._counts.take(bigram, axis=1)
        word_counts = self._counts.take(word, axis=1)
        if counted_as is not None:
            row_word_ids, _ = pd.factorize(combine_hashes(row_idx, word))
            bigram_counts[counted_as] -= bigram >= 0
            word_counts[counted_as] -= np.bincount(row_word_ids)[row_word_ids]
            word_counts.clip(min=0, out=word_counts)

        retained = self._words.kept(word_counts)
        shared_probs = (
            np.maximum((word_counts - retained).sum(axis=0), 1) / self._to_shared.sum()
        )
        backoff_probs = (retained + self._to_shared * shared_probs) / self._word_totals
        context_counts = np.maximum(self._counts.take(context, axis=1), 1)
        backoff_mass = context_counts - self._kept_after.take(context, axis=1)
        return (
            self._pairs.kept(bigram_counts) + backoff_mass * backoff_probs
        ) / context_counts


@dataclass(frozen=True)
class KneserNeyTable:
    """Both models as a distributed table of keys with their counts and retained mass."""

    counts: DataFrame
    words: Discount
    pairs: Discount

    @property
    def neutral_ratio(self) -> float:
        total = self.counts.where(F.col("key") == _ALL_WORDS).toArrow()
        return _build_partial_models(total, self.words, self.pairs).neutral_ratio

    def with_ratio(self, texts: DataFrame) -> DataFrame:
        """Add a `ratio` column with the `KneserNeyPair.log_ratio` of each `text`.

        If a `toxic` column is present, it is used as the training label for leave-one-out scoring.
        """
        block_schema = StructType([*texts.schema]).add("block", "long").toDDL()
        # Materialize because block ids depend on row order and both consumers must see the same ids.
        blocks = materialize(map_texts(texts, _assign_block_ids, block_schema))
        lookup_keys = map_texts(
            blocks.select("block", "text"), _extract_lookup_keys, "block long, key long"
        )
        matched_counts = lookup_keys.join(self.counts, "key")
        return (
            blocks.groupBy("block")
            .cogroup(matched_counts.groupBy("block"))
            .applyInArrow(
                _make_block_ratio_function(self.words, self.pairs),
                StructType([*texts.schema]).add("ratio", "double"),
            )
        )


@dataclass(frozen=True)
class ToxicityScorer:
    """Both models and the linear calibration that maps their log-likelihood ratio to log-odds."""

    models: KneserNeyPair | KneserNeyTable | None
    intercept: float = 0.0
    slope: float = 0.0

    def with_score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability that each row's whole `text` is toxic, for models of any size.

        The score is 0 for a text that is null or has no words, and for all texts if the training data
        lacked either class. It depends on no other column or row, so duplicates get the same score.
        """
        if not isinstance(self.models, KneserNeyTable):
            return rows.withColumn(name, self.score("text"))
        # Rename the other columns by position to avoid name collisions in the join.
        aliases = [c if c == "text" else f"_{i}" for i, c in enumerate(rows.columns)]
        score = F.nanvl(
            1 / (1 + F.exp(-self.intercept - self.slope * F.col("ratio"))), F.lit(0.0)
        )
        columns = dict(zip(rows.columns, aliases)) | {name: score}
        return (
            self.models.with_ratio(rows.toDF(*aliases))
            .select(*columns.values())
            .toDF(*columns)
        )

    def score(self, text: Column | str) -> Column:
        """Return the `with_score` score as a column expression, for in-memory models only."""
        if isinstance(self.models, KneserNeyTable):
            raise ValueError(
                "These models are a table that must be joined; use with_score"
            )
        if not self.models:
            return F.lit(0.0)
        score_fn = partial(_score_chunk, self.models, self.intercept, self.slope)
        return make_text_udf(score_fn, "double")(text)


def fit_toxicity_scorer(
    examples: DataFrame, discount: float = 2.0, *, contrast: float = 4.0
) -> ToxicityScorer:
    """Fit both models on all of `examples(text, toxic)` and calibrate on leave-one-out ratios.

    The smaller class's base discount is `discount` regardless of corpus size, and the larger class's
    is scaled in proportion to its bigram total. A class retains only the count in excess of `contrast`
    times the other class's rate. Bigram counts are approximate, so they use twice the discount and
    the square of the contrast.

    Tokenization ignores case and punctuation. Rows with a null label or text are dropped,
    duplicate texts add no counts, and other columns are ignored.
    """
    if discount < 1:
        raise ValueError("discount must be at least 1")
    labelled = examples.select("text", F.col("toxic").cast("boolean")).dropna()
    is_total = F.col("key").isin(_ALL_WORDS, _ALL_PAIRS)
    caller_context = copy_context()
    with temporary_table(_continuation_counts(labelled, discount)) as counts:
        totals = np.array(
            counts.where(is_total).orderBy("key").select(*CLASSES).take(2)
        )
        if not totals.size or not totals.all():
            return ToxicityScorer(None)
        base = totals[_ALL_PAIRS] / totals[_ALL_PAIRS].min() * discount
        words, bigrams = (
            Discount(order * base, contrast**order * class_totals / class_totals[::-1])
            for order, class_totals in enumerate(totals, start=1)
        )
        pruned_counts = materialize(
            _needed_counts(counts, words, bigrams).union(counts.where(is_total))
        )
        if pruned_counts.count() <= joins.MAX_BROADCAST_KEYS:
            keys, *class_counts = (
                c.to_numpy() for c in pruned_counts.toArrow().sort_by("key").columns
            )
            models = KneserNeyPair(
                keys.view(np.uint64), np.stack(class_counts), words, bigrams
            )
        else:
            # The scorer reads this table later, so materialize it in the caller's scratch scope.
            table = caller_context.run(
                materialize, _with_retained_mass(pruned_counts, words, bigrams)
            )
            models = KneserNeyTable(table, words, bigrams)
    with scratch_scope():
        return ToxicityScorer(models, *_calibrate(models, labelled))


def _continuation_counts(labelled: DataFrame, least: float) -> DataFrame:
    """Return (key, ordinary, toxic) counts for totals, words, contexts, and bigrams above `least`."""
    cardinalities = np.geomspace(1, 1e8, 1000)
    expected_bits = (1 - (1 - _BIT_PROBABILITIES) ** cardinalities[:, None]).sum(axis=1)
    cardinality_by_bits = np.interp(range(1, 65), expected_bits, cardinalities)
    estimates = F.lit([0, *cardinality_by_bits.round().astype(int).tolist()])

    def make_entry(key: Column | int, counts: list[Column]) -> Column:
        return F.struct(F.lit(key), *counts).cast(
            "struct<key: long, ordinary: int, toxic: int>"
        )

    key = F.col("key")
    counts = [F.col(name) for name in CLASSES]
    indicators = [F.least(count, F.lit(1)) for count in counts]
    word = key.bitwiseAND(int(_WORD_MASK))
    entries = F.array(
        make_entry(F.when(F.greatest(*counts) > least, key), counts),
        make_entry(key - word, counts),
        make_entry(_ALL_PAIRS, counts),
        make_entry(word, indicators),
        make_entry(_ALL_WORDS, indicators),
    )
    return (
        map_texts(labelled, _sketch_bigrams, "key long, ordinary long, toxic long")
        .groupBy("key")
        .agg(*(estimates[F.bit_count(F.bit_or(name))].alias(name) for name in CLASSES))
        .select(F.inline(entries))
        .where(key.isNotNull())
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )


def _needed_counts(counts: DataFrame, words: Discount, bigrams: Discount) -> DataFrame:
    """Prune to the n-grams that may survive discounting, plus each such bigram's context and word.

    All other counts are fully discounted, so dropping them does not change any score.
    """
    key = F.col("key")
    word = F.col("key").bitwiseAND(int(_WORD_MASK))
    retained = counts.where(word > _TEXT_START).where(
        F.when(key == word, words.may_keep()).otherwise(bigrams.may_keep())
    )
    keys = retained.select(
        F.explode(F.array(key, key - word, word)).alias("key")
    ).where(key != 0)
    return counts.join(keys.distinct(), "key", "semi")


def _with_retained_mass(
    counts: DataFrame, words: Discount, bigrams: Discount
) -> DataFrame:
    """Add each class's retained mass per context. Unigram mass goes under the `_ALL_WORDS` key."""
    key = F.col("key")
    word = F.col("key").bitwiseAND(int(_WORD_MASK))
    word_mass, bigram_mass = (
        counts.where((word > _TEXT_START) & condition)
        .groupBy(key - word)
        .agg(*discount.kept_sums())
        .toDF("key", *_RETAINED_MASS_COLUMNS)
        for condition, discount in [(key == word, words), (key != word, bigrams)]
    )
    return counts.join(word_mass.union(bigram_mass), "key", "left").fillna(
        0.0, _RETAINED_MASS_COLUMNS
    )


def _calibrate(
    models: KneserNeyPair | KneserNeyTable, labelled: DataFrame
) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of the ratios, which has a few thousand bins at most."""
    if isinstance(models, KneserNeyTable):
        scored = models.with_ratio(labelled).select(
            "ratio", F.col("toxic").cast("long")
        )
    else:
        scored = map_texts(
            labelled, partial(_leave_one_out_ratios, models), "ratio double, toxic long"
        )
    histogram = (
        scored.where(~F.isnan("ratio"))
        .groupBy(F.round("ratio", RATIO_DECIMALS).alias("ratio"))
        .agg(F.count("*"), F.avg("toxic"))
        .toArrow()
        .sort_by("ratio")
    )
    ratios, text_counts, toxic_fraction = (
        column.to_numpy() for column in histogram.columns
    )
    neutral = models.neutral_ratio
    design = np.stack([np.ones(len(ratios)), (ratios - neutral) / RATIO_SCALE], axis=1)
    row_idx, col_idx = np.indices(design.shape).reshape(2, -1)
    features = SparseMatrix(row_idx, col_idx, design.ravel(), design.shape)
    intercept, slope = fit_logistic(features, toxic_fraction, text_counts, penalty=0.1)
    return intercept - slope * neutral / RATIO_SCALE, slope / RATIO_SCALE


def _extract_bigrams(chunk: pa.Array) -> tuple[TokenizedChunk, np.ndarray, np.ndarray]:
    """Return the tokens, the code of the word preceding each bigram, and the bigram keys."""
    data, offsets = to_bytes(pc.utf8_lower(chunk))
    words = TokenizedChunk(
        from_bytes(_PUNCTUATION_TO_SPACE[data], offsets, pa.large_string())
    )
    hashes = hash_strings(pc.utf8_trim(words.vocabulary, _TYPOGRAPHIC_MARKS))
    codes = np.maximum(hashes >> _WORD_BITS, _TEXT_START + 1)[words.index]
    contexts = words.previous(codes, _TEXT_START)
    return words, words.previous(contexts, _TEXT_START), contexts << _WORD_BITS | codes


def _iter_chunks_by_class(
    batches: Batches, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label, mask in enumerate([pc.invert(batch["toxic"]), batch["toxic"]]):
            for chunk in iter_chunks(batch["text"].filter(mask), size):
                yield label, chunk


def _sketch_bigrams(batches: Batches) -> Batches:
    for label, chunk in _iter_chunks_by_class(batches, COUNTING_CHUNK_BYTES):
        _, preceding_codes, keys = _extract_bigrams(chunk)
        uniform_hashes = (
            pd.util.hash_array(combine_hashes(keys, preceding_codes)) / 2.0**64
        )
        bits = np.searchsorted(np.cumsum(_BIT_PROBABILITIES[:-1]), uniform_hashes)
        key_idx, keys = pd.factorize(keys)
        bitmaps = np.zeros((len(CLASSES), len(keys)), np.int64)
        np.bitwise_or.at(bitmaps[label], key_idx, 1 << bits)
        yield pa.record_batch([keys.view(np.int64), *bitmaps], ["key", *CLASSES])


def _leave_one_out_ratios(models: KneserNeyPair, batches: Batches) -> Batches:
    for label, chunk in _iter_chunks_by_class(batches):
        ratios = models.log_ratio(chunk, counted_as=label)
        yield pa.record_batch({"ratio": ratios, "toxic": np.full(len(chunk), label)})


def _score_chunk(
    models: KneserNeyPair, intercept: float, slope: float, chunk: pa.Array
) -> pa.Array:
    return pa.array(np.nan_to_num(sigmoid(intercept + slope * models.log_ratio(chunk))))


def _assign_block_ids(batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    byte_offset = 0
    for batch in batches:
        # Add a fixed per-row overhead, since rows with no text still take up space.
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        block_ids = (
            first_block_id + (byte_offset + np.cumsum(sizes)) // LOOKUP_BLOCK_BYTES
        )
        byte_offset += sizes.sum()
        yield batch.append_column("block", pa.array(block_ids))


def _extract_lookup_keys(batches: Batches) -> Batches:
    """Yield the distinct bigram, context and word keys, plus `_ALL_WORDS`, per block in a batch."""
    for batch in batches:
        for block_id in batch["block"].unique():
            texts = batch["text"].filter(pc.equal(batch["block"], block_id))
            bigrams = pd.unique(
                np.concatenate(
                    [_extract_bigrams(chunk)[2] for chunk in iter_chunks(texts)]
                )
            )
            parts = [
                bigrams,
                bigrams & ~_WORD_MASK,
                bigrams & _WORD_MASK,
                np.array([_ALL_WORDS], np.uint64),
            ]
            keys = pd.unique(np.concatenate(parts)).view(np.int64)
            yield pa.record_batch(
                {"block": pa.repeat(block_id, len(keys)), "key": keys}
            )


def _build_partial_models(
    matched_counts: pa.Table, words: Discount, bigrams: Discount
) -> KneserNeyPair:
    # Deduplicate keys, since a block that spans two batches looks some of them up twice.
    keys, first_idx = np.unique(
        matched_counts["key"].to_numpy().view(np.uint64), return_index=True
    )
    counts, retained_mass = (
        np.stack([matched_counts[name].to_numpy()[first_idx] for name in names])
        for names in (CLASSES, _RETAINED_MASS_COLUMNS)
    )
    return KneserNeyPair(keys, counts, words, bigrams, retained_mass)


def _make_block_ratio_function(
    words: Discount, bigrams: Discount
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def add_ratios(block, matched_counts):
        models = _build_partial_models(matched_counts, words, bigrams)
        texts = block["text"].cast(pa.large_string()).combine_chunks()
        class_masks = {None: np.ones(len(block), bool)}
        if "toxic" in block.column_names:
            toxic = block["toxic"].to_numpy()
            class_masks = {0: ~toxic, 1: toxic}
        ratios = np.empty(len(block))
        for label, mask in class_masks.items():
            parts = [
                models.log_ratio(chunk, label)
                for chunk in iter_chunks(texts.filter(mask))
            ]
            ratios[mask] = np.concatenate(parts)
        return block.drop_columns("block").append_column("ratio", pa.array(ratios))

    return add_ratios
