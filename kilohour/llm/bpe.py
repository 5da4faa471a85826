"""Byte-level BPE encoding and decoding using a token rank file.

Each pre-tokenized piece has a segment tree over its byte positions. A leaf holds the merge rank of
the token pair starting there, and the root holds the leftmost lowest-rank pair, which is merged
next. A merge updates three leaves, so a piece of `n` bytes takes O(n log n) steps even when it is
very long. Merges are vectorized across pieces of similar length, one merge per piece per iteration.
The last few pieces use an equivalent scalar loop, because NumPy overhead dominates at that size.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from kilohour.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    sliced_udf,
    iter_array_slices,
    to_struct_array,
)
from kilohour.llm.chunks import (
    SPLIT_PATTERN,
    TEXT_BYTES_PER_BATCH,
    encode_by_chunks,
    concat_lists,
)
from kilohour.llm.documents import sanitized_text, with_fields

_NO_TOKEN = (1 << 31) - 1
_LOW_32_BITS_MASK = (1 << 32) - 1
_SCALAR_MERGE_THRESHOLD = 8


class Vocabulary:
    """BPE tokens indexed by rank (also the token id), with a merge table for token pairs."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        merges.append((_NO_TOKEN << 32 | _NO_TOKEN, _NO_TOKEN))
        self._pairs, self._merged = np.array(sorted(merges)).T.copy()

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_TOKEN)

    def merged_pair(self, left: int, right: int) -> int:
        pair, pairs = left << 32 | right, self._pairs.data
        index = bisect_left(pairs, pair)
        return self._merged.item(index) if pairs[index] == pair else _NO_TOKEN


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full text, without special tokens.

    Null or empty text yields an empty array. Rows are encoded independently; duplicates are kept.
    """
    encode_batch = partial(_encoded, vocabulary=vocabulary)
    # Mark as nondeterministic so Spark does not rerun the UDF for each downstream use of the ids.
    encode_udf = sliced_udf(
        encode_batch, "array<int>", TEXT_BYTES_PER_BATCH
    ).asNondeterministic()
    return docs_df.withColumn("ids", encode_udf(sanitized_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column.

    The result is null if `ids` is null or contains a null or unknown id.
    """
    decode_udf = sliced_udf(partial(_decode_ids, tokens=vocabulary.tokens), "binary")
    return df.withColumn("decoded", decode_udf(col("ids")))


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, vocabulary)
        decoded = [
            _decode_ids(ids[batch], vocabulary.tokens)
            for batch in iter_array_slices(ids)
        ]
        return to_struct_array(ids=ids, decoded=pa.concat_arrays(decoded))

    udf = sliced_udf(
        encode_and_decode, "ids array<int>, decoded binary", TEXT_BYTES_PER_BATCH
    )
    return with_fields(docs_df, udf.asNondeterministic()(sanitized_text()))


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    return encode_by_chunks(texts, partial(encode_strings, vocabulary=vocabulary))


def encode_strings(strings: np.ndarray, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each string. Pieces already in the vocabulary skip merging."""
    pre_tokenize = _build_pre_tokenizer()
    matches = pa.array(
        [pre_tokenize(string) for string in strings], pa.list_(pa.string())
    )
    pieces = matches.values.cast(pa.binary()).dictionary_encode()
    data, offsets = get_bytes_and_offsets(pieces.dictionary)
    starts, lengths = offsets[:-1], np.diff(offsets)

    # Id of the token starting at each byte position, or _NO_TOKEN if none starts there.
    ids = np.full(len(data), _NO_TOKEN, np.int32)
    ids[starts] = pc.index_in(pieces.dictionary, vocabulary.tokens).fill_null(_NO_TOKEN)
    needs_merge = ids[starts] == _NO_TOKEN
    depths = np.ceil(np.log2(lengths + 1)).astype(int)
    for depth in np.unique(depths[needs_merge]):
        in_bucket = needs_merge & (depths == depth)
        positions = concat_ranges(starts[in_bucket], lengths[in_bucket])
        ids[positions] = _merge_pieces(
            data[positions], lengths[in_bucket], int(depth), vocabulary
        )

    is_token_start = ids != _NO_TOKEN
    encoded = to_list_array(
        ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]
    )
    return concat_lists(encoded.take(pieces.indices), matches.offsets.to_numpy())


def _build_pre_tokenizer() -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that uses `regex` for printable text and `tokenizers` otherwise.

    `regex` is faster, but matches newer Unicode letters that `tokenizers` does not yet recognize.
    """
    fast_split = regex.compile(SPLIT_PATTERN).findall
    exact_split = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str

    def pre_tokenize(string: str) -> list[str]:
        if string.lstrip().isprintable():
            return fast_split(string)
        return [piece for piece, _ in exact_split(string)]

    return pre_tokenize


class _SegmentTrees:
    """Min segment trees of equal depth, stored as the lower levels of one heap-ordered array."""

    def __init__(self, ranks: np.ndarray, depth: int) -> None:
        size = len(ranks)
        self._first_leaf = size
        self.roots = np.arange(size >> depth, 2 * size >> depth)
        self._shifts = np.arange(depth + 1)
        self._nodes = np.empty(2 * size, np.int64)
        self._nodes[size:] = ranks << 32 | np.arange(size)
        for _ in range(depth):
            children = self._nodes[size : 2 * size]
            self._nodes[size // 2 : size] = np.minimum(children[::2], children[1::2])
            size //= 2

    def least(self, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank under each root and its leftmost position."""
        minima = self._nodes[roots]
        return minima >> 32, minima & _LOW_32_BITS_MASK

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Set at most one leaf per tree and update ancestors with running minima over siblings."""
        paths = (self._first_leaf + positions)[:, None] >> self._shifts
        values = np.empty_like(paths)
        values[:, 0] = ranks << 32 | positions
        values[:, 1:] = self._nodes[paths[:, :-1] ^ 1]
        self._nodes[paths] = np.minimum.accumulate(values, axis=1)

    def least_of_one(self, root: int) -> tuple[int, int]:
        return divmod(self._nodes.item(root), 1 << 32)

    def update_one(self, root: int, position: int, rank: int) -> None:
        """Set one leaf and propagate upwards until an ancestor's minimum is unchanged."""
        nodes = self._nodes.data
        node = self._first_leaf + position
        value = rank << 32 | position
        while node >= root and nodes[node] != value:
            nodes[node] = value
            if (sibling := nodes[node ^ 1]) < value:
                value = sibling
            node >>= 1


def _merge_pieces(
    data: np.ndarray, lengths: np.ndarray, depth: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE to pieces under `2 ** depth` bytes and return the token id starting at each byte.

    Each piece is padded with at least one `_NO_TOKEN`, so merges never cross piece boundaries.
    """
    size = len(lengths) << depth
    positions = concat_ranges(np.arange(len(lengths)) << depth, lengths)
    ids = np.full(size, _NO_TOKEN)
    ids[positions] = vocabulary.byte_ids[data]
    ranks = np.full(size, _NO_TOKEN)
    ranks[positions] = vocabulary.merged(ids[positions], ids[positions + 1])
    prev_links = np.roll(np.arange(size), 1)
    next_links = np.arange(size) + 1

    trees = _SegmentTrees(ranks, depth)
    roots = trees.roots
    while len(roots) > _SCALAR_MERGE_THRESHOLD:
        rank, left = trees.least(roots)
        can_merge = rank != _NO_TOKEN
        roots = roots[can_merge]
        rank = rank[can_merge]
        left = left[can_merge]
        right = next_links[left]
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        ids[left], ids[right] = rank, _NO_TOKEN
        next_links[left], prev_links[next_pos] = next_pos, left
        trees.update(right, _NO_TOKEN)
        trees.update(left, vocabulary.merged(rank, ids[next_pos]))
        has_prev = ids[prev_pos] != _NO_TOKEN
        prev_pos = prev_pos[has_prev]
        trees.update(prev_pos, vocabulary.merged(ids[prev_pos], rank[has_prev]))
    for root in roots.tolist():
        _merge_piece(
            trees, root, ids.data, prev_links.data, next_links.data, vocabulary
        )
    return ids[positions]


def _merge_piece(
    trees: _SegmentTrees,
    root: int,
    ids: memoryview,
    prev_links: memoryview,
    next_links: memoryview,
    vocabulary: Vocabulary,
) -> None:
    """Apply the remaining merges to a single piece in place."""
    get_merge_rank = lru_cache(1 << 16)(vocabulary.merged_pair)
    rank, left = trees.least_of_one(root)
    while rank != _NO_TOKEN:
        right = next_links[left]
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        ids[left], ids[right] = rank, _NO_TOKEN
        next_links[left], prev_links[next_pos] = next_pos, left
        trees.update_one(root, right, _NO_TOKEN)
        if ids[prev_pos] != _NO_TOKEN:
            trees.update_one(root, prev_pos, get_merge_rank(ids[prev_pos], rank))
        trees.update_one(root, left, get_merge_rank(rank, ids[next_pos]))
        rank, left = trees.least_of_one(root)


def _decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    unknown_indices = np.flatnonzero(
        token_bytes.is_null().to_numpy(zero_copy_only=False)
    )
    is_valid = pc.and_(
        ids.is_valid(), np.diff(np.searchsorted(unknown_indices, row_offsets)) == 0
    )
    data, byte_offsets = get_bytes_and_offsets(token_bytes.fill_null(b""))
    return pc.if_else(is_valid, to_binary_array(data, byte_offsets[row_offsets]), None)
