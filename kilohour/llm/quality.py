"""Quality filtering: fixed rules on length and repetition, then a trained classifier."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from kilohour.llm.arrays import (
    interval_mask,
    owners,
    splitmix64,
    sliced_udf,
    is_run_start,
    to_struct_array,
)
from kilohour.llm.documents import sanitized_text, with_fields
from kilohour.llm.quality_model import FEATURE_TYPE, QualityModel, ngram_features
from kilohour.llm.words import TokenizedTexts, window_hashes

MAX_EXAMPLES = 3000
THRESHOLD = 0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the classifier on the full text of at most `max_examples` labelled documents.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Examples are sampled by a hash of
    their id. Null labels, ids with conflicting labels and labels without a document are ignored.
    For duplicate ids, the lexicographically smallest text is used.
    """
    sample = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("share"))
        .where(col("share").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "share")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "share",
            sliced_udf(_extract_features, FEATURE_TYPE)("text").alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    is_positive = examples["share"].to_numpy() == 1
    return QualityModel.fit(examples["features"].combine_chunks(), is_positive)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add full-text quality metrics and a filter flag, in one pass without a shuffle.

    - `n_words`; `word_chars`, the code points in words; `n_symbols`, the occurrences of `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `base_failed`: fewer than ten words, or more than 20% of words in repeated 5-grams.
    - `quality_score`: the model's probability of good quality.
    - `kept`: the rules pass and the score is at least `threshold`.

    Null or empty text has zero counts and is not kept. Duplicate rows get the same result.
    """
    metrics_udf = sliced_udf(
        partial(_compute_quality_metrics, model=model),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, quality_score double",
    )
    # Mark the UDF nondeterministic to block pushdown of filters on `kept`, which would rerun it.
    with_metrics = with_fields(docs, metrics_udf.asNondeterministic()(sanitized_text()))
    return with_metrics.withColumn(
        "kept", ~col("base_failed") & (col("quality_score") >= threshold)
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    return ngram_features(texts, words, words.hashes())


def _compute_quality_metrics(texts: pa.Array, model: QualityModel) -> pa.Array:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    whitespace_counts = np.diff(words.text_offsets) - words.per_text(words.lengths)
    symbol_offsets = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    repeat_counts = _count_repeated_words(words, hashes)
    too_repetitive = 100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
    return to_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - whitespace_counts,
        n_symbols=np.diff(np.searchsorted(symbol_offsets, words.text_offsets)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=repeat_counts,
        base_failed=(words.counts < MIN_WORDS) | too_repetitive,
        quality_score=model.probabilities(ngram_features(texts, words, hashes)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (owners(lines_per_text.value_lengths().to_numpy()) << 32 | codes)[
            has_word[codes]
        ]
    )
    return np.bincount(keys[~is_run_start(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated n-grams, verifying hash matches word by word."""
    text_indices, window_starts = words.windows(REPEAT_WINDOW)
    keys = window_hashes(hashes, REPEAT_WINDOW)[window_starts] ^ splitmix64(
        text_indices
    )
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_candidate = counts[group_ids] > 1
    codes = words.encoded().indices.to_numpy()
    starts = window_starts[is_candidate]
    group_ids = text_indices[is_candidate]
    for offset in range(REPEAT_WINDOW):
        _, group_ids = np.unique(
            group_ids << 32 | codes[starts + offset], return_inverse=True
        )
    starts = starts[np.bincount(group_ids)[group_ids] > 1]
    return words.per_text(interval_mask(len(words), starts, starts + REPEAT_WINDOW))
