"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their 8 bytes. The index has a
posting list of fingerprints for each (position, byte). Pairs that co-occur in at least `8 - d`
lists are candidates, which are verified by their exact Hamming distance.

In a global index, each posting list would hold 1/256 of the corpus. The index is therefore built
per block of fingerprints that match in three selected bytes, with enough blocking keys that every
near-duplicate pair shares a block. Fingerprints are deduplicated first, and oversized blocks are
salted into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kilohour.llm.arrays import (
    bounded_slices,
    owners,
    concat_ranges,
    sliced_udf,
    is_run_start,
    rebatch_by_key,
)
from kilohour.llm.components import find_component_roots, contract_to_stars
from kilohour.llm.documents import document_key, unique_column_name, sanitized_text
from kilohour.llm.words import TokenizedTexts
from kilohour.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 1024
SEED = 42

_BYTES = 8
_BLOCK_BYTES = 3
_ROWS_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `fingerprint` and `component_id` (the smallest id in the component) for each
    input row; other columns are ignored. Texts without words have fingerprint zero and are matched
    like any other. Rows with the same id are each grouped by their own text. `component_id` is
    null only if every id in the component is null.
    """
    members = _with_group_roots(docs, shingle_words, max_distance)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, preserving all columns.

    The texts are shuffled only once, because the join reuses the `dropDuplicates` partitioning.
    """
    sort_key = struct(col("doc_id").isNull(), "key")
    members = _with_group_roots(docs, shingle_words, max_distance)
    key_cols = {
        unique_column_name(docs, field): document_key()[field]
        for field in ("id", "hash")
    }
    canonical_keys = (
        members.groupBy("root")
        .agg(F.min(sort_key).alias("first"))
        .select("first.key.*")
    )
    distinct_docs = docs.withColumns(key_cols).dropDuplicates(list(key_cols))
    return distinct_docs.join(
        canonical_keys.toDF(*key_cols).distinct(), list(key_cols)
    ).drop(*key_cols)


def _with_group_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each document with the `root` fingerprint of its near-duplicate group."""
    fingerprint = simhash(sanitized_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", document_key().alias("key"), fingerprint)
    )
    roots = find_component_roots(
        find_fingerprint_links(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    `shingle_words` words is treated as a single shingle.
    """
    return sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.first, shingle_counts), np.repeat(lengths, shingle_counts)
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8"
    )

    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bin_offsets = owners(shingle_counts) * 256
    bit_counts = []
    for column in _bytes_of(hashes).T:
        histograms = np.bincount(
            bin_offsets + column, minlength=len(texts) * 256
        ).reshape(-1, 256)
        bit_counts.append(histograms @ byte_to_bits)
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `(node, parent)` edges connecting all `fingerprint` values within `max_distance` bits.

    Each task emits a spanning forest of its verified pairs instead of the full set of pairs.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            "Only fingerprints within 0 to 7 bits are sure to share a byte."
        )
    masks = array(
        *(lit(mask).cast("long") for mask in block_masks(_BYTES - max_distance))
    )
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", explode(masks))
        .withColumn(
            "block", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
    )
    block_sizes = materialize(entries.groupBy("block").count().where("count > 1"))
    return (
        _salt_into_tiles(entries.join(block_sizes, "block"), tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "node long, parent long"
        )
    )


def block_masks(shared_bytes: int) -> list[int]:
    """Greedily select byte masks so that any set of `shared_bytes` positions contains one of them.

    Each mask omits at least one shared position, so a matching pair also shares a posting list.
    """
    width = min(_BLOCK_BYTES, shared_bytes - 1)
    candidates = [set(candidate) for candidate in combinations(range(_BYTES), width)]
    uncovered = [
        set(positions) for positions in combinations(range(_BYTES), shared_bytes)
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(
                candidate <= positions for positions in uncovered
            ),
        )
        uncovered = [positions for positions in uncovered if not best <= positions]
        mask_bytes = bytes(
            0xFF if position in best else 0 for position in range(_BYTES)
        )
        masks.append(int.from_bytes(mask_bytes, "little", signed=True))
    return masks


def _salt_into_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Salt each block into at least two buckets and create one tile per pair of buckets."""
    num_buckets = greatest(ceil(2 * col("count") / tile_size), lit(2))
    return (
        entries.withColumn("own", pmod(xxhash64("fingerprint"), num_buckets))
        .withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
        .where("own != other")
        .select(
            xxhash64("block", least("own", "other"), greatest("own", "other")).alias(
                "tile"
            ),
            "mask",
            "fingerprint",
        )
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
        tiles, masks, fingerprints = (column.to_numpy() for column in batch.columns)
        nodes = parents = np.empty(0, np.int64)
        for left, right in _count_filter(
            tiles, masks, fingerprints, _BYTES - max_distance
        ):
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, parents = contract_to_stars(
                np.append(nodes, left[is_match]), np.append(parents, right[is_match])
            )
        yield pa.record_batch({"node": nodes, "parent": parents})


class _Postings:
    """Posting lists for one byte position, with rows grouped by tile and byte value."""

    def __init__(self, keys: np.ndarray, is_indexed: np.ndarray) -> None:
        self.rows = np.argsort(keys, kind="stable")
        self.next_place = np.argsort(self.rows) + 1
        ends = np.searchsorted(keys[self.rows], keys, "right")
        self.later = np.where(is_indexed, ends - self.next_place, 0)

    def pairs(self, probes: slice) -> np.ndarray:
        """Pair each probe row with the later rows in its posting list, as integer-encoded pairs."""
        pair_counts = self.later[probes]
        right_rows = self.rows[concat_ranges(self.next_place[probes], pair_counts)]
        return (owners(pair_counts) + probes.start) * len(self.rows) + right_rows


def _count_filter(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray, shared_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-tile pairs that match in at least `shared_bytes` positions."""
    is_block_byte = _bytes_of(masks) != 0
    tile_keys = np.cumsum(is_run_start(tiles)) * 256
    index = [
        _Postings(tile_keys + column, ~in_block_key)
        for column, in_block_key in zip(_bytes_of(fingerprints).T, is_block_byte.T)
    ]
    min_matches = shared_bytes - is_block_byte.sum(axis=1)
    for probes in bounded_slices(
        sum(postings.later for postings in index), _PAIRS_PER_BATCH
    ):
        cooccurrences = np.concatenate([postings.pairs(probes) for postings in index])
        pairs, match_counts = np.unique(cooccurrences, return_counts=True)
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = match_counts >= min_matches[left]
        yield fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]


def _bytes_of(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _BYTES)
