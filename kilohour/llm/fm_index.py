"""An FM-index over the word sequences of one shard, with search vectorized across queries.

Matching statistics follow Ohlebusch et al. (2010): extend the match by backward search, and on
failure fall back to the parent interval of the longest common prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np

from kilohour.llm.arrays import lengths_to_offsets, is_run_start

_END_MARKER = 0


class BitVector:
    """A bit vector with O(1) rank. Each cell packs 32 bits and the count of preceding set bits."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(32 - len(bits) % 32, bool))
        words = np.packbits(padded, bitorder="little").view("<u4")
        self._cells = lengths_to_offsets(np.bitwise_count(words))[:-1] << 32 | words
        self.zeros = len(bits) - np.count_nonzero(bits)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        cells = self._cells[positions >> 5]
        return (cells >> 32) + np.bitwise_count(cells & ((1 << (positions & 31)) - 1))


class WaveletTree:
    """A wavelet tree in the pointerless wavelet matrix layout, with one bit vector per code bit.

    Frequent symbols get short codes, so the levels use fewer than entropy + 1 bits per symbol.
    The layout follows Claude et al. (2015).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        weights = np.maximum(counts, 1)
        self._lengths = np.ceil(np.log2(weights.sum() / weights)).astype(np.int8)
        self._codes = _build_prefix_codes(self._lengths)
        self._levels, self.n_bits = [], 0
        codes = self._codes[symbols]
        for bit in range(self._lengths.max()):
            codes = codes[: counts[self._lengths > bit].sum()]
            is_set = (codes >> bit & 1).astype(bool)
            self._levels.append(BitVector(is_set))
            self.n_bits += len(is_set)
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])
        alphabet = np.arange(len(counts))
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, for each row of `positions`."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the leaves. Sorting by code length keeps active symbols at the end."""
        order = np.argsort(self._lengths[symbols], kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=-1)
        codes = self._codes[symbols]
        n_finished = np.bincount(self._lengths[symbols]).cumsum()[:-1]
        for bit, (level, start) in enumerate(zip(self._levels, n_finished)):
            active_positions = positions[..., start:]
            ones = level.ones_before(active_positions)
            active_positions -= ones
            active_positions += (codes[start:] >> bit & 1) * (
                level.zeros + ones - active_positions
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=-1)


def _build_prefix_codes(lengths: np.ndarray) -> np.ndarray:
    """Build LSB-first prefix codes of the given lengths, placing leaves last in each level.

    Symbols whose codes end at a level then sort to its end, so the next level can truncate them.
    """
    codes = np.zeros(len(lengths), np.int32)
    nodes = np.zeros(1, np.int32)
    for bit in range(lengths.max()):
        nodes = np.concatenate([nodes, nodes | 1 << bit])
        leaf_symbols = np.flatnonzero(lengths == bit + 1)
        nodes, codes[leaf_symbols] = np.split(nodes, [len(nodes) - len(leaf_symbols)])
    return codes


class FMIndex:
    """An index over sequences of non-negative codes, passed as a flat array and their lengths.

    A sequence flagged as `repeated` represents multiple copies. The index stores the wavelet tree
    of the Burrows-Wheeler transform and the LCP array, but not the sequences or the suffix array.
    """

    def __init__(
        self, codes: np.ndarray, lengths: np.ndarray, repeated: np.ndarray
    ) -> None:
        text = np.insert(codes.astype(np.int32) + 1, np.cumsum(lengths), _END_MARKER)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._repeated = np.append(
            np.repeat(repeated, lengths + 1)[suffix_array], False
        )
        lcp_dtype = np.min_scalar_type(-int(lengths.max()) - 1)
        self._common = np.pad(lcp.astype(lcp_dtype), 1, constant_values=-1)
        self._enclosing = np.stack(
            [_nearest_smaller(self._common, step) for step in (-1, 1)]
        )

    def matching_statistics(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return, per start position, the length of the longest match indexed at least twice."""
        statistics = np.zeros(len(codes), np.int64)
        offsets = lengths_to_offsets(lengths)
        start, position = offsets[:-1], offsets[1:] - 1
        interval = np.tile([[0], [self._size]], len(lengths))
        match_length = np.zeros(len(lengths), np.int64)
        while (is_active := position >= start).any():
            start = start[is_active]
            position = position[is_active]
            interval = interval.compress(is_active, axis=1)
            match_length = match_length[is_active]

            symbols = codes[position] + 1
            low, high = extended = self._smaller[symbols] + self._transform.rank(
                symbols, interval
            )
            can_extend = high - low + self._repeated[low] > 1
            parent, parent_length = self._parent(interval)
            can_advance = can_extend | (match_length == 0)
            interval = np.where(
                can_extend, extended, np.where(can_advance, interval, parent)
            )
            match_length = np.where(
                can_advance, match_length + can_extend, parent_length
            )
            statistics[position] = match_length
            position = position - can_advance
        return statistics

    def _parent(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often."""
        low, high = interval
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return self._enclosing.take(boundary, axis=1), self._common[boundary]


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP array of adjacent suffixes.

    Each end marker sorts as a distinct symbol, so matches never cross sequence boundaries.
    """
    size = len(text)
    sort_keys = np.where(
        text == _END_MARKER, np.arange(size), text.astype(np.int64) + size
    )
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(sort_keys)
        is_new_key = is_run_start(sort_keys[suffix_array])
        if is_new_key.all():
            break
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = np.cumsum(is_new_key)
        step = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks)
        sort_keys = ranks.astype(np.int64) << 32
        sort_keys[:-step] |= ranks[step:]

    lcp = np.zeros(size - 1, np.int32)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in the direction of `step`.

    The first and last values act as sentinels and must be the smallest in the array.
    """
    nearest = np.arange(len(values), dtype=np.int32)
    pending = nearest[1:-1].copy()
    nearest[pending] += step
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
