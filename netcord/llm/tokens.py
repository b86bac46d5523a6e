"""Batch tokenization that caches token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from netcord.llm.words import from_bytes, to_bytes

REMEMBERED_BYTES = 16 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Caching encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges across the start of a word or line, or between a word and
    its trailing punctuation. Texts are split at those boundaries, and the token ids of each part
    are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, which the tokenizer's thread pool would oversubscribe.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _preserves_word_boundaries(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation_bytes = [
            ord(char)
            for char in string.punctuation
            if char not in "".join(added_tokens)
        ]
        self._is_mark = np.isin(np.arange(256), punctuation_bytes)
        # Whitespace before an added token is tokenized as a single run, like trailing whitespace.
        self._extends_gap = _MAY_BEGIN_SPACE.copy()
        self._extends_gap[[token.encode()[0] for token in added_tokens]] = True
        self._forget()

    def encode(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if not self._by_words:
            ids = _to_token_id_array(map(self._ids, chunk.to_pylist()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, text_offsets = to_bytes(chunk)
        word_offsets = self._word_offsets(data, text_offsets)
        words = from_bytes(data, word_offsets, pa.large_string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        # A space just before a word stays attached to it; a newline is split off separately.
        separators = np.flatnonzero(
            ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
        )
        separators = separators[~self._extends_gap[data[separators + 1]]]
        is_boundary[separators] = True
        is_boundary[separators[data[separators] == ord("\n")] + 1] = True
        punctuation_offsets = np.flatnonzero(self._is_mark[data])
        is_boundary[punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]] = (
            True
        )
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_idx = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(uncached_words)]
        )
        return self._known_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, skipping pre-tokenization for alphabetic ones, which need no splitting."""
        data, offsets = to_bytes(words)
        byte_level_text = data.tobytes().decode("latin-1").translate(_byte_alphabet())
        alpha_mask = pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        tokenize, offsets = self._tokenizer.model.tokenize, offsets.tolist()
        return _to_token_id_array(
            (
                [
                    token.id
                    for token in tokenize(byte_level_text[offsets[i] : offsets[i + 1]])
                ]
                if is_alpha
                else self._ids(words[i].as_py())
            )
            for i, is_alpha in enumerate(alpha_mask.tolist())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = _to_token_id_array([])


def _to_token_id_array(lists: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = [], [0]
    for token_ids in lists:
        flat_ids += token_ids
        offsets.append(len(flat_ids))
    return pa.LargeListArray.from_arrays(
        np.array(offsets), np.array(flat_ids, np.uint32)
    )


def _byte_alphabet() -> list[int]:
    """Return the byte-to-Unicode table: printable bytes map to themselves, others to U+0100 and up."""
    printable = set(map(ord, ByteLevel.alphabet()))
    extra_code_points = count(0x100)
    return [
        byte if byte in printable else next(extra_code_points) for byte in range(256)
    ]


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.content.split() == [token.content]
            and not (
                token.content.isalpha()
                or token.lstrip
                or token.rstrip
                or token.single_word
            )
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
