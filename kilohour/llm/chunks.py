"""Deduplicate the words in a batch so that each is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from kilohour.llm.arrays import to_binary_array, to_list_array, get_bytes_and_offsets
from kilohour.llm.words import is_white_space

# Pre-tokenization pattern that byte-level BPE uses to split text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches have a smaller fraction of distinct chunks, so deduplication saves more work.
TEXT_BYTES_PER_BATCH = 1 << 24

_CHUNKS_PER_BATCH = 1 << 15


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[np.ndarray], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, using `encode` to tokenize batches of distinct chunks.

    Texts are split where whitespace follows non-whitespace. No match of `SPLIT_PATTERN` crosses
    such a boundary or depends on the text beyond it, so chunks can be encoded independently.
    """
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = _find_chunk_boundaries(data, offsets)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    distinct_chunks = chunks.dictionary.cast(pa.string())
    batches = (
        distinct_chunks[start : start + _CHUNKS_PER_BATCH].to_numpy(
            zero_copy_only=False
        )
        for start in range(0, max(len(distinct_chunks), 1), _CHUNKS_PER_BATCH)
    )
    encoded = pa.concat_arrays([encode(batch) for batch in batches])
    return concat_lists(
        encoded.take(chunks.indices), np.searchsorted(boundaries, offsets)
    )


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each group delimited by consecutive `group_offsets`."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    whitespace_mask = is_white_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(whitespace_mask[1:], whitespace_mask[:-1], out=is_boundary[1:-1])
    # All non-ASCII whitespace has one of these lead bytes, so never split after such characters.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)
