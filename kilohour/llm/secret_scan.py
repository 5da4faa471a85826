"""Secret detection using known patterns and statistical randomness tests.

Each long token gets a combined p-value from randomness tests under its encoding. Tokens that are
significantly non-random, such as identifiers and paths, are filtered out, and the rest are
reported. A discovery here means rejecting randomness, so a false discovery is a missed secret. The
Benjamini-Hochberg procedure controls the false discovery rate separately for each stratum (encoding
and length bucket), because the tests gain power with token length.

Only native Spark expressions are used: one scan builds a p-value histogram, and a second classifies
the tokens within each row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from kilohour.llm.documents import sanitized_text
from kilohour.llm.randomness import detect_encoding, randomness_p_value
from kilohour.llm.spans import sort_spans, let, matches, array_or_empty, span

FALSE_DISCOVERY_RATE = 0.05
KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "random")

# Known secret patterns: credential assignments, cloud access keys and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_MIN_ASSIGNED_VALUE_LENGTH = 12

_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_BINS_PER_DECADE = 20
_MAX_BIN = 12 * _BINS_PER_DECADE


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each span, sorted by position.

    Matches of the known patterns are always reported. The `random` kind covers tokens of at least
    20 characters that mix at least two of digits, uppercase and lowercase letters and pass the
    randomness tests. Spans of different kinds can overlap. Null or empty texts have no spans, and
    duplicate rows get identical results.
    """
    cutoffs = compute_rejection_cutoffs(docs, false_discovery_rate)

    def find_spans(text: Column) -> Column:
        assignments = F.filter(
            matches(text, _ASSIGNMENT_PATTERN),
            lambda m: length(regexp_extract(m["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH,
        )
        matches_by_kind = (
            array_or_empty(text.contains(":") | text.contains("="), assignments),
            array_or_empty(text.contains("AKIA"), matches(text, _ACCESS_KEY_PATTERN)),
            matches(text, _HEX_PATTERN),
            F.filter(
                matches(text, _TOKEN_PATTERN),
                lambda m: _looks_random(m["value"], cutoffs),
            ),
        )
        return sort_spans(concat(*map(_as_spans, KINDS, matches_by_kind)), KINDS)

    return docs.withColumn("secrets", let(sanitized_text(), find_spans))


def compute_rejection_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest p-value bin at which randomness is rejected in each stratum.

    Tokens are deduplicated across the corpus. P-values are rounded up to a logarithmic grid, so
    Benjamini-Hochberg runs on a fixed-size histogram and only one value per stratum is collected
    to the driver.
    """
    token = col("token")
    histogram = (
        docs.select(
            explode(regexp_extract_all(sanitized_text(), lit(_TOKEN_PATTERN), 0)).alias(
                "token"
            )
        )
        .where(_is_testable(token))
        .distinct()
        .groupBy(_stratum(token).alias("stratum"), _p_value_bin(token).alias("step"))
        .count()
    )
    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(window)
    p_value = F.pow(10.0, -col("step") / _BINS_PER_DECADE)
    flagged_bins = histogram.withColumn(
        "significant", p_value <= false_discovery_rate * rank_fraction
    )
    return dict(
        flagged_bins.where("significant")
        .groupBy("stratum")
        .agg(F.min("step"))
        .collect()
    )


def _looks_random(token: Column, cutoffs: Mapping[str, int]) -> Column:
    cutoff_map = create_map(*(lit(part) for entry in cutoffs.items() for part in entry))
    cutoff = coalesce(
        cutoff_map.cast("map<string, int>")[_stratum(token)], lit(_MAX_BIN)
    )
    return when(_is_testable(token), _p_value_bin(token) < cutoff).otherwise(False)


def _is_testable(token: Column) -> Column:
    num_classes = sum(
        token.rlike(pattern).cast("int") for pattern in ("[0-9]", "[A-Z]", "[a-z]")
    )
    return (num_classes > 1) & detect_encoding(token).isNotNull()


def _stratum(token: Column) -> Column:
    return concat_ws("/", detect_encoding(token), floor(2 * log2(length(token))))


def _p_value_bin(token: Column) -> Column:
    neg_log10_p = -log10(randomness_p_value(token, detect_encoding(token)))
    return least(floor(neg_log10_p * _BINS_PER_DECADE), lit(_MAX_BIN))


def _as_spans(kind: str, found: Column) -> Column:
    return transform(found, lambda m: span(lit(kind), m))
