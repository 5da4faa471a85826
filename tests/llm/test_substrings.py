from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kilohour.llm.fm_index import FMIndex, WaveletTree
from kilohour.llm.jobs import repeated_text_report


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=20), st.booleans()), min_size=1
    )
)
def test_matching_statistics_equal_longest_repeated_substring_lengths(entries):
    corpus = [text for text, repeated in entries for _ in range(1 + repeated)]
    substring_counts = Counter(
        text[a:b] for text in corpus for b in range(len(text) + 1) for a in range(b)
    )
    expected = [
        sum(
            substring_counts[text[start:end]] > 1
            for end in range(start + 1, len(text) + 1)
        )
        for text, _ in entries
        for start in range(len(text))
    ]
    texts, repeated = zip(*entries)
    codes = np.array(list("".join(texts).encode())) - 97
    lengths = np.array(list(map(len, texts)))
    index = FMIndex(codes, lengths, np.array(repeated))
    assert index.matching_statistics(codes, lengths).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0] * 9 + [1] * 4 + [2, 5, 6, 40]), min_size=1, max_size=200
    )
)
def test_wavelet_tree_rank_matches_prefix_counts(sequence):
    symbols, positions = np.indices((max(sequence) + 1, len(sequence) + 1)).reshape(
        2, -1
    )
    expected = [
        sequence[:position].count(symbol)
        for symbol, position in zip(symbols, positions)
    ]
    assert WaveletTree(np.array(sequence)).rank(symbols, positions).tolist() == expected


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    words = np.random.default_rng(0).zipf(1.3, 100_000)
    _, symbols, counts = np.unique(words, return_inverse=True, return_counts=True)
    entropy = counts @ np.log2(len(words) / counts) / len(words)
    assert (
        WaveletTree(symbols).n_bits / len(words)
        < entropy + 1
        < 0.7 * np.log2(len(counts))
    )
