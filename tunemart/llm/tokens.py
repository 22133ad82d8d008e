"""Encode batches of texts as token ids, using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tunemart.llm.words import TokenizedTexts, lengths_to_offsets, ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 6 << 20

_PROBE_TEXT = "Two  words,\tthen\n\nmore: it's 42 Ünïcode words "
_WORDS_PER_CALL = 256


class Encoder:
    """Encodes texts without adding special tokens.

    If a tokenizer drops whitespace, a text's token ids are the concatenated ids of its words. With `by_word`, each
    distinct word is encoded once and cached, which is many times faster than encoding the full text.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known = pa.array([], pa.string())
        self._ids, self._lengths = self._encode_words([])
        if by_word and not np.array_equal(
            self._encode_words(_PROBE_TEXT.split())[0], self._encode_text(_PROBE_TEXT)
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. A null text produces no tokens."""
        if not self._by_word:
            encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        words = TokenizedTexts.split(texts)
        distinct_words = words.distinct.cast(pa.string())

        # Look up the cached words in the batch's words, so the hash table is built on the smaller side.
        matches = pc.index_in(self._known, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_ids, new_lengths = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.concatenate([self._ids, new_ids])
        lengths = np.concatenate([self._lengths, new_lengths])
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if self._known.nbytes < MAX_CACHE_BYTES:
            self._known, self._ids, self._lengths = (
                pa.concat_arrays([self._known, new_words]),
                ids,
                lengths,
            )

        starts = lengths_to_offsets(lengths)[cache_indices][words.codes]
        lengths = lengths[cache_indices][words.codes]
        return ids[ranges(starts, lengths)], lengths_to_offsets(lengths)[words.starts]

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        ids, lengths = [], np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        return np.array(ids, TOKEN_ID_DTYPE), lengths


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool) -> Encoder:
    """Return one shared encoder per Python worker, so its word cache is reused across tasks."""
    return Encoder(definition, by_word)
