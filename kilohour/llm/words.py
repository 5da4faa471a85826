"""Tokenize a batch of texts on ASCII whitespace, storing the words in flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from kilohour.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    get_bytes_and_offsets,
    splitmix64,
)

SPACE = 0x20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """Words indexed across a batch: text `t` has `counts[t]` words starting at index `first[t]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = get_bytes_and_offsets(texts)
        self.in_word = ~is_white_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self.in_word & ~continues_word[1:]) + 1 - self.starts
        )
        bounds = np.searchsorted(self.starts, self.text_offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)
        self._encoded = None

    def __len__(self) -> int:
        return len(self.starts)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words dictionary-encoded against the batch's vocabulary."""
        if self._encoded is None:
            words = to_binary_array(
                self.data[self.in_word], lengths_to_offsets(self.lengths)
            )
            self._encoded = words.dictionary_encode()
        return self._encoded

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.encoded()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word n-gram within a text."""
        ngram_counts = np.maximum(self.counts - length + 1, 0)
        return owners(ngram_counts), concat_ranges(self.first, ngram_counts)

    def phrases(self, first_word: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the words of each given span, joined by single spaces."""
        offsets = lengths_to_offsets(self.lengths + 1)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], SPACE, np.uint8)
        buffer[word_mask] = self.data[self.in_word]
        joined = buffer.tobytes()
        starts = offsets[first_word].tolist()
        ends = (offsets[first_word + lengths] - 1).tolist()
        return [joined[start:end] for start, end in zip(starts, ends)]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.first + self.counts] - prefix_sums[self.first]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a combined hash for each full sliding window of `length` hashes."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        combined *= _MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)
