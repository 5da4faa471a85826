"""Detect personally identifiable information (PII) using weak supervision.

Patterns generate candidate spans. Regex, gazetteer and context labelers vote on each or abstain.
Spark counts the vote combinations over the whole corpus; expectation-maximisation estimates each
labeler's reliability from these counts, and its posteriors train the final classifier. Candidate
generation, voting and classification are per-row native Spark expressions. No text is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    transform,
)

from kilohour.llm.documents import sanitized_text
from kilohour.llm.pii_kinds import (
    RULE_BASED_KINDS,
    COUNTER_CUES,
    NON_PERSONAL_TERMS,
    CLASSIFIED_KINDS,
    PiiKind,
)
from kilohour.llm.spans import sort_spans, let, matches, array_or_empty, span
from kilohour.llm.weak_labels import SpanClassifier, train_classifier

THRESHOLD = 0.7
KINDS = RULE_BASED_KINDS + CLASSIFIED_KINDS
RULE_BASED_KIND_NAMES = tuple(kind.name for kind in RULE_BASED_KINDS)
LABELERS = (
    "shape",
    "placeholder",
    "known",
    "impersonal",
    "cue",
    "counter_cue",
    "glued",
)

_WORD_BUCKETS = 64
_LENGTH_BUCKETS = 4
_FEATURE_SIZES = (len(KINDS) * _WORD_BUCKETS, len(KINDS) * _LENGTH_BUCKETS)
# Allow at most three words between a cue and its span.
_NEARBY_CUE_PATTERN = r"(?i)\b{}\b(?:\W+\w+){{0,3}}\W*$"


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on the votes for every candidate in the corpus. No labels are needed.

    Only counts per combination of votes and feature buckets are collected, so the result size is
    bounded. With few or no candidates, the labelers keep their prior reliability.
    """
    evidence = transform(let(sanitized_text(), _find_candidates), _votes_and_features)
    evidence_counts = (
        docs.select(explode(evidence).alias("evidence")).groupBy("evidence").count()
    )
    n_columns = len(LABELERS) + len(_FEATURE_SIZES) + 1
    table = np.array(
        sorted([*row[0], row[1]] for row in evidence_counts.collect()), int
    ).reshape(-1, n_columns)
    votes, features = np.hsplit(table[:, :-1], [len(LABELERS)])
    return train_classifier(votes, features, _FEATURE_SIZES, table[:, -1])


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `personal_data`: the `kind`, `start` and `end` of each PII span, in text order.

    Well-formed e-mail and IP addresses, card and international phone numbers are always reported.
    Other kinds need a classifier probability of at least `threshold`. Spans of different kinds can
    overlap. Null or empty text has no spans, and duplicate rows get the same result.
    """
    vote_weights = classifier.vote_weights.tolist()
    weight_tables = [lit(weights) for weights in classifier.feature_weights]

    def compute_log_odds(evidence: Column) -> Column:
        terms = [evidence[i] * weight for i, weight in enumerate(vote_weights)]
        terms += [
            table[evidence[i]] for i, table in enumerate(weight_tables, len(LABELERS))
        ]
        return reduce(add, terms)

    def is_pii(candidate: Column) -> Column:
        meets_threshold = let(
            _votes_and_features(candidate), compute_log_odds
        ) >= math.log(threshold / (1 - threshold))
        return (candidate["kind"] < len(RULE_BASED_KINDS)) | meets_threshold

    kind_names = [kind.name for kind in KINDS]
    accepted = F.filter(let(sanitized_text(), _find_candidates), is_pii)
    spans = transform(
        accepted,
        lambda candidate: span(lit(kind_names)[candidate["kind"]], candidate["match"]),
    )
    return docs.withColumn("personal_data", sort_spans(spans, kind_names))


def _find_candidates(text: Column) -> Column:
    """Find candidates of every kind. A cheap regex prefilter skips most kinds for most texts."""
    prefilters = sorted({kind.needs for kind in KINDS})

    def find_all_kinds(prefilter_hits: Column) -> Column:
        candidate_arrays = (
            array_or_empty(
                prefilter_hits[prefilters.index(kind.needs)],
                _find_candidates_of_kind(text, kind),
            )
            for kind in KINDS
        )
        return concat(*candidate_arrays)

    return let(array(*map(text.rlike, prefilters)), find_all_kinds)


def _find_candidates_of_kind(text: Column, kind: PiiKind) -> Column:
    """Find candidates of one kind and attach the votes of its kind-specific labelers."""

    def build_candidate(match: Column) -> Column:
        def field_matches(field: str, pattern: str | None) -> Column:
            return match[field].rlike(pattern) if pattern else lit(False)

        return struct(
            lit(KINDS.index(kind)).alias("kind"),
            match.alias("match"),
            field_matches("value", kind.shape).alias("shape"),
            field_matches("value", kind.known).alias("known"),
            field_matches(
                "before", kind.cues and _NEARBY_CUE_PATTERN.format(kind.cues)
            ).alias("cue"),
        )

    pattern_matches = matches(text, kind.pattern)
    if kind.check:
        pattern_matches = F.filter(
            pattern_matches, lambda match: kind.check(match["value"])
        )
    return transform(pattern_matches, build_candidate)


def _votes_and_features(candidate: Column) -> Column:
    """Return each labeler's vote, followed by the preceding-word and length feature buckets."""
    value, before, after = (
        candidate["match"][field] for field in ("value", "before", "after")
    )
    negative_labelers = {
        "placeholder": value.rlike(
            r"([0-9])(?:[ .-]?\1){7}|1[ -]?234[ -]?5[ -]?6[ -]?78"
        ),
        "impersonal": value.rlike(rf"(?i)\b{NON_PERSONAL_TERMS}\b"),
        "counter_cue": before.rlike(_NEARBY_CUE_PATTERN.format(COUNTER_CUES)),
        "glued": before.rlike(r"(?:\w|[0-9][.-])\z")
        | after.rlike(r"^(?:\w|[.-][0-9])"),
    }
    votes = [
        (
            -negative_labelers[name].cast("int")
            if name in negative_labelers
            else candidate[name].cast("int")
        )
        for name in LABELERS
    ]
    word_bucket = pmod(
        F.hash(lower(regexp_extract(before, r"(\w+)\W*$", 1))), lit(_WORD_BUCKETS)
    )
    length_bucket = least(shiftright(length(value), 3), lit(_LENGTH_BUCKETS - 1))
    kind = candidate["kind"]
    return array(
        *votes,
        kind * _WORD_BUCKETS + word_bucket,
        kind * _LENGTH_BUCKETS + length_bucket,
    )
