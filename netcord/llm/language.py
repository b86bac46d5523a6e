"""Language identification using a byte-level recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcord.llm.gru import PADDING, ByteTagger
from netcord.llm.sampling import bounded_sample, deterministic_uniform
from netcord.llm.words import enumerate_runs, make_text_udf, to_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64
EXCERPT_CHARACTERS = 512
TRAINING_BATCH_SIZE = 64
# Windows per batch, sized to keep the network's state in the CPU cache.
INFERENCE_BATCH_SIZE = 384


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network (on the order of 100 KB) and the language label for each class."""

    languages: tuple[str, ...]
    network: ByteTagger

    def identify(self, text: Column | str) -> Column:
        """Return struct(lang, score): the most likely language and its mean per-byte probability.

        The full text is processed in consecutive windows without truncation. Ties go to the
        language that sorts first. Returns 'und' with score 0 if the text is null or has no letters,
        or if the model has no languages. The result does not depend on other columns or rows.
        """
        return make_text_udf(self._identify, "lang string, score double")(text)

    def _identify(self, chunk: pa.Array) -> pa.Array:
        scores = np.zeros((len(chunk), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(chunk, r"\pL").to_numpy(
                zero_copy_only=False
            )
            scores[:, 1:] = self._pool(chunk) * has_letter[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).clip(0, 1)], ["lang", "score"]
        )

    def _pool(self, chunk: pa.Array) -> np.ndarray:
        data, offsets = to_bytes(chunk)
        byte_lengths = np.diff(offsets)
        text_idx, window_idx = enumerate_runs(-(-byte_lengths // WINDOW_BYTES))
        starts = offsets[text_idx] + window_idx * WINDOW_BYTES
        ends = offsets[text_idx + 1]
        totals = np.zeros((len(chunk), len(self.languages)))
        for batch_start in range(0, len(text_idx), INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            byte_probs = self.network.probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(totals, text_idx[batch], byte_probs.sum(axis=1).T)
        return totals / np.maximum(byte_lengths, 1)[:, None]


def fit_language_identifier(
    examples: DataFrame,
    sample_rows: int = 20_000,
    units: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on up to `sample_rows` rows of `examples(doc_id, text, lang)`, balanced by language.

    Each sampled row contributes one excerpt from anywhere in its text, which also bounds the sample
    size in bytes. Rows with no language or text are skipped, duplicate rows count once, and other
    columns are ignored.
    """
    labelled = examples.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    sample = _sample_balanced_excerpts(labelled, sample_rows).sort_by("lang")
    languages, class_starts, class_counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = to_bytes(sample["text"].cast(pa.large_string()).combine_chunks())
    rng = np.random.default_rng(seed)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=TRAINING_BATCH_SIZE)
        row_idx = class_starts[labels] + rng.integers(class_counts[labels])
        text_starts = offsets[row_idx]
        text_ends = offsets[row_idx + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - WINDOW_BYTES) + 1
        )
        # Shorten a quarter of the windows to mimic short texts and the final window of long ones.
        lengths = rng.integers(1, 4 * WINDOW_BYTES, TRAINING_BATCH_SIZE)
        return (
            _extract_windows(data, starts, np.minimum(text_ends, starts + lengths)),
            labels,
        )

    network = ByteTagger(len(languages), units, rng)
    if len(languages) > 1:
        network.train(next_batch, steps)
    return LanguageIdentifier(tuple(languages), network)


def _sample_balanced_excerpts(labelled: DataFrame, limit: int) -> pa.Table:
    counts = dict(labelled.groupBy("lang").count().take(limit + 1))
    if len(counts) > limit:
        raise ValueError(f"A sample of {limit} rows cannot show every language")
    if not counts:
        return labelled.limit(0).toArrow()
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([limit / len(counts) / count for count in counts.values()]),
    )
    max_offset = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0))
    start = 1 + (deterministic_uniform("text", "doc_id") * (max_offset + 1)).cast("int")
    excerpt = F.substring("text", start, EXCERPT_CHARACTERS)
    excerpts = labelled.filter(F.col("text") != "").withColumn("text", excerpt)
    return bounded_sample(excerpts, fractions[F.col("lang")], limit).toArrow()


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.int16), PADDING
    )
