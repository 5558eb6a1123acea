"""Encode text as token ids using the ``tokenizers`` library."""

from collections.abc import Iterator
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    BATCH_BYTES,
    Words,
    slice_by_size,
    byte_lengths,
    counts_to_offsets,
    ranges,
)

MAX_CACHE_BYTES = 40 << 20

_MAX_WORDS_PER_BATCH = 1_000
_SEPARATOR = "\x01"
_PROBE_TEXT = "It's  a\tprobe:\n 12 words, \u0301or\r\nso\x0b\x0c. " + "ab".join(
    punctuation
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


class Encoder:
    """Encodes texts without adding special tokens, then appends ``end_id`` to each sequence.

    Enable ``by_word`` if the tokenizer discards whitespace and always splits on whitespace and between a
    letter and the punctuation that follows it. Each distinct word is then encoded once and cached, which
    produces the same token ids several times faster.
    """

    def __init__(self, definition: str, end_id: int, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
            else "<u4"
        )
        self._end = np.array([end_id], self._dtype)
        self._by_word = by_word
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = np.isin(
            np.arange(256),
            [ord(char) for char in punctuation if char not in added_token_chars],
        )
        self._forget_words()
        if by_word and not np.array_equal(
            next(self._encode_by_word(pa.array([_PROBE_TEXT]))), self._ids(_PROBE_TEXT)
        ):
            raise ValueError(
                "this tokenizer looks across white space or punctuation, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return each text's token ids, using the narrowest supported dtype that fits the vocabulary."""
        sequences = (
            self._encode_by_word(texts)
            if self._by_word
            else (self._ids(text.as_py()) for text in texts)
        )
        return (np.concatenate((token_ids, self._end)) for token_ids in sequences)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self._dtype)

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_arrays, word_counts = [], []
        for text_slice in slice_by_size(byte_lengths(texts) + 1, BATCH_BYTES):
            words = Words.of(texts[text_slice])
            before_punct_idx = np.flatnonzero(self._ends_word.take(words.data[1:]))
            words = words.split_at(
                before_punct_idx[_IS_LETTER[words.data[before_punct_idx]]] + 1
            )
            word_arrays.append(words.spelled(np.arange(len(words))).cast(pa.string()))
            word_counts.extend(words.counts())
        dict_encoded = pa.chunked_array(word_arrays).dictionary_encode()
        unique_words = (
            dict_encoded.chunk(0).dictionary
            if len(dict_encoded)
            else pa.array([], pa.string())
        )
        word_codes = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        ).to_numpy()

        cache_idx = self._remember(unique_words)
        token_ids = self._word_ids
        starts = counts_to_offsets(self._id_counts)[cache_idx]
        lengths = self._id_counts[cache_idx]
        for text_codes in np.split(word_codes, np.cumsum(word_counts)[:-1]):
            yield token_ids[ranges(starts[text_codes], lengths[text_codes])]

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids, self._id_counts = np.empty(0, self._dtype), np.empty(
            0, np.int64
        )

    def _remember(self, unique_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each word in ``unique_words``."""
        if (
            self._words.nbytes + self._word_ids.nbytes + self._id_counts.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget_words()
        input_idx = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        cache_misses = unique_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        new_words = cache_misses.to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_words[start : start + _MAX_WORDS_PER_BATCH]
            for start in range(0, len(cache_misses), _MAX_WORDS_PER_BATCH)
        )
        encoded = (self._word_ids, self._id_counts), *map(self._encode_words, batches)
        self._word_ids, self._id_counts = map(np.concatenate, zip(*encoded))
        self._words = pa.concat_arrays([self._words, cache_misses])
        return cache_idx

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count per word.

        Encoding one string with a separator after each word is twice as fast as encoding a pretokenized
        list. The list is a fallback for when the separator's id doesn't mark the word boundaries exactly.
        """
        separator_ids = self._ids(_SEPARATOR)
        token_ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        word_ends = np.flatnonzero(np.isin(token_ids, separator_ids))
        if len(separator_ids) == 1 and len(word_ends) == len(words):
            return np.delete(token_ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_idx = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, self._dtype), np.bincount(
            word_idx, minlength=len(words)
        )
