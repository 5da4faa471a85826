"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed into a vector, which is projected to four dimensions.
Documents are range-partitioned and sorted by the Hilbert key of that point, concatenated, and split
at every multiple of the sequence length. Only the final sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from kilohour.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    get_bytes_and_offsets,
    splitmix64,
    sliced_udf,
    iter_array_slices,
    to_struct_array,
)
from kilohour.llm.chunks import TEXT_BYTES_PER_BATCH
from kilohour.llm.documents import sanitized_text
from kilohour.llm.hilbert import hilbert_keys
from kilohour.llm.tokenizer import ByteTokenizer
from kilohour.session import materialize, create_local_dataframe, task_slots

SEQUENCE_LENGTH = 1024

_HASHED_DIMENSIONS = 256
_CURVE_DIMENSIONS = 4
_CURVE_BITS = 10
_SALT_BITS = 63 - _CURVE_DIMENSIONS * _CURVE_BITS
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split them into pieces of `length`-token sequences.

    Each piece has a `doc_id`, its token offset in the document (`start`), `length`, `doc_tokens`,
    `sequence_id`, its `offset` in that sequence, and `ids` as little-endian 32-bit integers.

    Null or empty text yields only `end_id`. Every row is packed, even with a null or duplicate id;
    other columns are ignored. Hilbert keys are salted with a hash of the id, which breaks ties and
    lets heavily duplicated texts span range partitions. The result does not depend on how the
    input is partitioned.
    """
    storage_dtype = np.min_scalar_type(max(tokenizer.largest_id, end_id))
    tokenize = sliced_udf(
        partial(
            _tokenize_texts, tokenizer=tokenizer, end_id=end_id, stored=storage_dtype
        ),
        "curve long, doc_tokens long, ids binary",
        TEXT_BYTES_PER_BATCH,
    )
    salt = pmod(xxhash64("doc_id"), lit(1 << _SALT_BITS))
    tokens = materialize(
        docs.select(
            col("doc_id").cast("long"), tokenize(sanitized_text()).alias("tokens")
        ).select(
            "doc_id",
            (shiftleft("tokens.curve", _SALT_BITS) + salt).alias("place"),
            "tokens.doc_tokens",
            "tokens.ids",
        )
    )
    with_offsets = _with_token_offsets(tokens).select(
        "doc_id", "doc_tokens", "before", "ids"
    )
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, length=length, stored=storage_dtype), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with `sequence_id`, `doc_ids`, `n_tokens` and `ids`.

    A short sequence is padded to `length` unless its token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length)
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return grouped.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        call_function(
            "rpad",
            token_bytes,
            (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
            padding,
        ).alias("ids"),
    )


def _tokenize_texts(
    texts: pa.Array, tokenizer: ByteTokenizer, end_id: int, stored: np.dtype
) -> pa.Array:
    ids = tokenizer.encode(texts)
    counts = ids.value_lengths().to_numpy().astype(np.int64)
    terminated_ids = np.insert(
        ids.flatten().to_numpy().astype(stored, copy=False), counts.cumsum(), end_id
    )
    return to_struct_array(
        curve=np.concatenate(
            [compute_curve_keys(ids[row_slice]) for row_slice in iter_array_slices(ids)]
        ),
        doc_tokens=counts + 1,
        ids=to_binary_array(
            terminated_ids, lengths_to_offsets(counts + 1) * stored.itemsize
        ),
    )


def compute_curve_keys(ids: pa.ListArray) -> np.ndarray:
    """Compute the Hilbert key of each token list. Lists with similar tokens get nearby keys."""
    tokens = ids.flatten().to_numpy()
    hashes = splitmix64(np.arange(int(tokens.max(initial=0)) + 1))
    buckets = (hashes % _HASHED_DIMENSIONS).astype(np.int64)[tokens]
    buckets += owners(ids.value_lengths().to_numpy()) * _HASHED_DIMENSIONS
    counts = np.bincount(buckets, minlength=len(ids) * _HASHED_DIMENSIONS)
    vectors = np.sqrt(counts.reshape(len(ids), _HASHED_DIMENSIONS))
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    # Each random-sign projection of a unit vector is approximately standard normal.
    random_bits = splitmix64(np.arange(1, _HASHED_DIMENSIONS * _CURVE_DIMENSIONS + 1))
    signs = np.where(random_bits >> 63, 1.0, -1.0).reshape(
        _HASHED_DIMENSIONS, _CURVE_DIMENSIONS
    )
    uniform = (1 + np.tanh(0.85 * vectors @ signs)) / 2
    return hilbert_keys(
        np.minimum(uniform * 2**_CURVE_BITS, 2**_CURVE_BITS - 1), _CURVE_BITS
    )


def _with_token_offsets(tokens: DataFrame) -> DataFrame:
    """Add `before`, each document's global token offset in `place` order, shuffling tokens once.

    The keys are split into one range partition per task slot, roughly balanced by token count. Only
    one boundary and one total per range are collected and broadcast.
    """
    spark = tokens.sparkSession
    n_partitions = task_slots(spark)
    quantiles = [(i + 1) / n_partitions for i in range(n_partitions)]
    weights = sequence(lit(0), floor(col("doc_tokens") / SEQUENCE_LENGTH))
    weighted = tokens.select("place", explode(weights))
    boundaries = np.array(
        weighted.approxQuantile("place", quantiles, 0.1 / n_partitions)[:-1]
    )

    def assign_range(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, sort_keys.to_numpy()), pa.int32())

    with_range = tokens.withColumn("range", arrow_udf(assign_range, "int")("place"))
    totals = dict(with_range.groupBy("range").agg(F.sum("doc_tokens")).collect())
    starts = accumulate((totals.get(i, 0) for i in range(n_partitions - 1)), initial=0)
    range_starts = create_local_dataframe(
        spark, list(enumerate(starts)), "range int, range_start long"
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place", "doc_id", "ids")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    token_offset = (
        col("range_start")
        + F.sum("doc_tokens").over(cumulative_window)
        - col("doc_tokens")
    )
    return (
        with_range.join(broadcast(range_starts), "range", "left")
        .repartitionById(n_partitions, "range")
        .withColumn("before", token_offset)
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, stored: np.dtype
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_array_slices(batch["ids"])
    ):
        doc_offsets = docs["before"].to_numpy()
        counts = docs["doc_tokens"].to_numpy()
        first_seq = doc_offsets // length
        last_seq = (doc_offsets + counts - 1) // length
        doc_idx = owners(last_seq - first_seq + 1)
        sequence_ids = concat_ranges(first_seq, last_seq - first_seq + 1)
        starts = np.maximum(sequence_ids * length, doc_offsets[doc_idx])
        ends = np.minimum((sequence_ids + 1) * length, (doc_offsets + counts)[doc_idx])
        ids = get_bytes_and_offsets(docs["ids"])[0].view(stored).astype(_TOKEN_ID_DTYPE)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": starts - doc_offsets[doc_idx],
                "length": ends - starts,
                "doc_tokens": counts[doc_idx],
                "sequence_id": sequence_ids,
                "offset": starts % length,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(ends - starts) * _TOKEN_ID_DTYPE.itemsize
                ),
            }
        )
