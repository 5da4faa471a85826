"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

Each shard builds an FM-index and queries it by backward search. A duplicate starts at any position
whose matching statistic is at least the window length.

Querying every shard with every document would be quadratic, so the corpus is sharded by content. A
window's anchor is its minimizer, the smallest hash of its word n-grams, so identical windows have
the same anchor. Each document is split into passages of consecutive windows that share an anchor,
and each passage is routed to its anchor's shard, which is guaranteed to hold all its matches. A
passage whose anchor occurs only once has no matches and is not sent to a shard. Hashes are used
only for routing; the index determines whether words are duplicated.

To limit skew, passages with a frequent anchor are pre-aggregated, so identical copies reach their
shard as a single row. An anchor with many distinct passages, as in boilerplate, is flagged as
`crowded`, and its windows are distributed individually across all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from kilohour.llm.arrays import (
    to_binary_array,
    interval_mask,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    sliced_udf,
    iter_array_slices,
    is_run_start,
    to_struct_array,
    rebatch_by_key,
)
from kilohour.llm.documents import (
    non_text_struct,
    document_key,
    unique_column_name,
    sanitized_text,
    with_fields,
)
from kilohour.llm.fm_index import FMIndex
from kilohour.llm.words import TokenizedTexts, window_hashes
from kilohour.session import materialize

WINDOW_WORDS = 35
PASSAGES_PER_SHARD = 8192

_KEY_SCHEMA = "key struct<id: long, hash: int>"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Remove all words covered by a window of `window_words` words that occurs more than once.

    Every occurrence is removed, including those within one document and in duplicate rows. Windows
    are compared on the original input. Returns the input columns plus `n_words`, `n_removed`,
    `removed` (merged half-open word intervals) and `kept_text`, which omits the removed words and
    their trailing whitespace. Texts shorter than a window are unchanged, and null texts give an
    empty string. `shard_passages` controls the index size and does not affect the result.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    keyed_docs = docs.withColumn(key_col, document_key())
    content_cols = col(key_col).alias("key"), sanitized_text().alias("text")

    anchors = keyed_docs.select(*content_cols).mapInArrow(
        partial(_extract_anchors, window_words=window_words),
        f"{_KEY_SCHEMA}, first int, windows int, anchor long, sightings int, variant short",
    )
    candidates = _find_candidate_passages(materialize(anchors), shard_passages).toDF(
        key_col, spans_col
    )
    # Include all columns so that the final join can reuse this shuffle of the documents.
    candidate_docs = keyed_docs.join(candidates, key_col).select(
        *content_cols,
        col(spans_col).alias("wanted"),
        non_text_struct(docs).alias("others"),
    )

    def get_passages(only_frequent: bool | None = None) -> DataFrame:
        extract = partial(
            _extract_passages, window_words=window_words, only_frequent=only_frequent
        )
        return candidate_docs.mapInArrow(
            extract, f"{_KEY_SCHEMA}, first int, anchor long, words binary"
        )

    intervals = _find_duplicate_intervals(
        get_passages(False), get_passages(True), window_words, shard_passages
    )
    duplicate_spans = (
        get_passages()
        .select("key", "first", _passage_digest())
        .join(intervals, "digest")
        .withColumns({bound: col("first") + col(bound) for bound in ("start", "end")})
        .groupBy("key")
        .agg(collect_set(struct("start", "end")))
        .toDF(key_col, spans_col)
    )
    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF again.
    result = sliced_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()(
        sanitized_text(), col(spans_col)
    )
    return with_fields(keyed_docs.join(duplicate_spans, key_col, "left"), result).drop(
        key_col, spans_col
    )


def _find_candidate_passages(anchors: DataFrame, shard_passages: int) -> DataFrame:
    """Return each document's passages whose anchor occurs more than once in the corpus."""
    num_variants = approx_count_distinct("variant", rsd=0.3)
    repeated_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("seen"),
            (4 * num_variants > shard_passages).alias("crowded"),
        )
        .where("seen > 1")
        .select(
            "anchor", "crowded", (256 * col("seen") > shard_passages).alias("frequent")
        )
    )
    passage = struct("first", "windows", "anchor", "crowded", "frequent")
    return (
        anchors.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(collect_set(passage))
    )


def _find_duplicate_intervals(
    rare_passages: DataFrame,
    frequent_passages: DataFrame,
    window_words: int,
    shard_passages: int,
) -> DataFrame:
    """Find the duplicated word intervals in each distinct passage."""
    partition_key = coalesce("anchor", xxhash64("words")).alias("route")
    search = partial(
        _search_shards, window_words=window_words, shard_passages=shard_passages
    )
    return (
        frequent_passages.groupBy(partition_key, "words")
        .count()
        .union(rare_passages.select(partition_key, "words", lit(1)))
        .repartition("route")
        .sortWithinPartitions("route")
        .select("*", _passage_digest())
        .mapInArrow(search, "digest binary, start int, end int")
    )


def _passage_digest() -> Column:
    return unhex(substring(sha2("words", 256), 1, 32)).alias("digest")


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's position, anchor and a short hash that distinguishes it from others.

    A passage containing its anchor at two positions may have an internal duplicate, so it counts
    as two occurrences.
    """
    anchor_words = (window_words + 2) // 3
    ngrams_per_window = window_words - anchor_words + 1
    for batch, words in _tokenize_batches(batches):
        text_idx, windows = words.windows(window_words)
        hashes = words.hashes()
        ngram_hashes = window_hashes(hashes, anchor_words)
        anchor_idx = _sliding_argmin(ngram_hashes, ngrams_per_window)[windows]
        anchors = ngram_hashes[anchor_idx].view(np.int64)

        # Cap the passage length, because periodic text can keep the same anchor indefinitely.
        idx = np.arange(len(windows))
        is_boundary = is_run_start(anchors) | is_run_start(text_idx)
        starts = np.flatnonzero(
            (idx - np.maximum.accumulate(idx * is_boundary)) % ngrams_per_window == 0
        )
        counts = np.diff(starts, append=len(windows))
        first_word = windows[starts]
        hash_sums = lengths_to_offsets(hashes.view(np.int64))
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[starts]),
                "first": (first_word - words.first[text_idx[starts]]).astype(np.int32),
                "windows": counts.astype(np.int32),
                "anchor": anchors[starts],
                "sightings": (
                    anchor_idx[starts] != anchor_idx[starts + counts - 1]
                ).astype(np.int32)
                + 1,
                "variant": (
                    hash_sums[first_word + counts + window_words - 1]
                    - hash_sums[first_word]
                ).astype(np.int16),
            }
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window_words: int, only_frequent: bool | None
) -> Iterator[pa.RecordBatch]:
    """Yield the words of each candidate passage.

    `only_frequent` selects frequent passages (True), rare passages (False) or both (None).
    Passages flagged as `crowded` are split into individual windows with a null anchor.
    """
    for batch, words in _tokenize_batches(batches):
        first_word, window_counts, anchors, is_skewed, is_frequent = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["wanted"].flatten().flatten()
        )
        row_counts = np.where(is_skewed, window_counts, 1)
        if only_frequent is not None:
            row_counts[is_frequent != only_frequent] = 0
        passage_idx = owners(row_counts)
        starts = concat_ranges(first_word, row_counts)
        text_idx = owners(batch["wanted"].value_lengths().to_numpy())[passage_idx]
        lengths = np.where(is_skewed, 1, window_counts)[passage_idx] + window_words - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "first": starts.astype(np.int32),
                "anchor": pa.array(anchors[passage_idx], mask=is_skewed[passage_idx]),
                "words": pa.array(
                    words.phrases(words.first[text_idx] + starts, lengths), pa.binary()
                ),
            }
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for row_slice in iter_array_slices(batch["text"]):
            yield batch[row_slice], TokenizedTexts(batch["text"][row_slice])


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` values."""
    min_idx, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        min_idx = np.where(right_is_smaller, min_idx[step:], min_idx[:-step])
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return min_idx


def _search_shards(
    batches: Iterator[pa.RecordBatch], window_words: int, shard_passages: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "route", shard_passages):
        passage_ids = batch["words"].dictionary_encode().indices.to_numpy()
        shard = batch.take(np.unique(passage_ids, return_index=True)[1])
        words = TokenizedTexts(shard["words"])
        word_ids = words.encoded().indices.to_numpy()
        index = FMIndex(
            word_ids,
            words.counts,
            np.bincount(passage_ids, batch["count"].to_numpy()) > 1,
        )
        starts = np.flatnonzero(
            index.matching_statistics(word_ids, words.counts) >= window_words
        )
        passage_idx, start, end = _find_marked_intervals(
            words, interval_mask(len(words), starts, starts + window_words)
        )
        yield pa.record_batch(
            {
                "digest": shard["digest"].take(passage_idx),
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
            }
        )


def _find_marked_intervals(
    words: TokenizedTexts, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and text-relative start and end of each maximal True run in `mask`."""
    text_idx = owners(words.counts)
    run_starts = np.flatnonzero(is_run_start(mask) | is_run_start(text_idx))
    lengths = np.diff(run_starts, append=len(words))[mask[run_starts]]
    run_starts = run_starts[mask[run_starts]]
    starts = run_starts - words.first[text_idx[run_starts]]
    return text_idx[run_starts], starts, starts + lengths


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    base_offsets = np.repeat(words.first, spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        field.to_numpy() + base_offsets for field in spans.flatten().flatten()
    )
    is_removed = interval_mask(len(words), starts, ends)
    text_idx, start, end = _find_marked_intervals(words, is_removed)

    word_offsets = np.append(words.starts, len(words.data))
    byte_starts = word_offsets[words.first[text_idx] + start]
    byte_ends = np.minimum(
        word_offsets[words.first[text_idx] + end], words.text_offsets[text_idx + 1]
    )
    kept_bytes = np.delete(
        words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    interval_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    kept_offsets = (
        words.text_offsets
        - lengths_to_offsets(byte_ends - byte_starts)[interval_offsets]
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=words.per_text(is_removed),
        removed=to_list_array(to_struct_array(start=start, end=end), interval_offsets),
        kept_text=to_binary_array(kept_bytes, kept_offsets).cast(pa.string()),
    )
