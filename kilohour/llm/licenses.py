"""Detect licence notices using a positional inverted index of their rare words.

1. Weight each template word by its inverse document frequency (IDF) over the whole corpus.
2. Build an index from each rare word to the templates and offsets where it occurs.
3. Look up each document's rare words. Each posting gives a candidate start position for its
   template, whose words are then compared with the document's at the same relative positions.
4. Accept alignments that match enough of the template's weight and contain all its key phrases.

Template words are indexed rarest first, until the remaining words cannot reach the score threshold
on their own, so looking up only indexed words misses no matches. The scans use only native Spark
expressions: one counts document frequencies, another matches per row, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kilohour.llm.documents import sanitized_text, with_fields
from kilohour.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from kilohour.llm.spans import let

MIN_SCORE = 0.7
MAX_DRIFT = 2

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Add `n_words` and `licenses`: each match's `start` word, `template`, `label` and `score`.

    `template` is an index into `templates`, and `score` is the fraction of its weight matched
    within `max_drift` words of the expected positions. A notice with inserted or missing words may
    be reported at several nearby starts. Matching ignores case and ASCII punctuation. Null or empty
    text has no words or matches. Duplicate rows each count as a document and get the same result.
    """
    index = _RareWordIndex(
        templates, compute_idf(docs, templates), min_score, max_drift
    )

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            index.matches(words).alias("licenses"),
        )

    return with_fields(docs, let(_tokenize_document(), scan_words))


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in _tokenize_template(template.wording)
        }
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    doc_terms = array_append(
        array_intersect(_tokenize_document(), _json_literal(vocabulary)), ""
    )
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


class _RareWordIndex:
    """Postings and templates embedded as query plan literals. Size scales with the templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[str, float],
        min_score: float,
        drift: int,
    ) -> None:
        postings, template_records = defaultdict(list), []
        for template_idx, template in enumerate(templates):
            words = _tokenize_template(template.wording)
            weights = [idf[word] for word in words]
            required_score = min_score if template.key_phrases else 1.0
            for offset in _rarest_word_offsets(weights, required_score):
                postings[words[offset]].append(
                    {"template": template_idx, "offset": offset}
                )
            phrases = template.key_phrases or (template.wording,)
            template_records.append(
                {
                    "label": template.label,
                    "words": words,
                    "weights": weights,
                    "needed": required_score,
                    "drift": drift if template.key_phrases else 0,
                    "phrases": [
                        f" {' '.join(_tokenize_template(phrase))} "
                        for phrase in phrases
                    ],
                }
            )
        self._rare_words = sorted(postings)
        self._postings = _json_literal(
            postings, "map<string, array<struct<template:int, offset:int>>>"
        )
        self._templates = _json_literal(
            template_records,
            "array<struct<label: string, words: array<string>, weights: array<double>, "
            "needed: double, drift: int, phrases: array<string>>>",
        )

    def matches(self, words: Column) -> Column:
        verified = transform(
            self._alignments(words), lambda alignment: self._verified(words, alignment)
        )
        return sort_array(array_compact(verified))

    def _alignments(self, words: Column) -> Column:
        rare_positions = transform(
            words, lambda word, pos: when(word.isin(self._rare_words), pos)
        )

        def get_candidate_alignments(pos: Column) -> Column:
            return transform(
                self._postings[words[pos]],
                lambda posting: struct(
                    (pos - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                ),
            )

        return _sorted_distinct(
            flatten(transform(array_compact(rare_positions), get_candidate_alignments))
        )

    def _verified(self, words: Column, alignment: Column) -> Column:
        """Return the match at this alignment, or null if it fails verification."""
        start = alignment["start"]
        template = self._templates[alignment["template"]]

        def get_word_window(first: Column, last: Column) -> Column:
            positions = sequence(first - template["drift"], last + template["drift"])
            return array_compact(transform(positions, lambda pos: get(words, pos)))

        def weight_if_found(word: Column, offset: Column) -> Column:
            found = array_contains(
                get_word_window(start + offset, start + offset), word
            )
            return when(found, template["weights"][offset]).otherwise(0.0)

        passage = array_join(
            get_word_window(start, start + size(template["words"]) - 1), " "
        )
        has_key_phrases = let(
            concat(lit(" "), passage, lit(" ")),
            lambda padded: forall(
                template["phrases"], lambda phrase: padded.contains(phrase)
            ),
        )

        def build_match(score: Column) -> Column:
            match_struct = struct(
                start.cast("long").alias("start"),
                alignment["template"].alias("template"),
                template["label"].alias("label"),
                score.alias("score"),
            )
            return when((score >= template["needed"]) & has_key_phrases, match_struct)

        matched_weight = _array_sum(transform(template["words"], weight_if_found))
        return let(matched_weight / _array_sum(template["weights"]), build_match)


def _rarest_word_offsets(weights: Sequence[float], required_score: float) -> list[int]:
    """Return offsets of enough top-weighted words that any match at `required_score` has one."""
    order = sorted(range(len(weights)), key=lambda offset: -weights[offset])
    sorted_weights = [weights[offset] for offset in order]
    min_weight = required_score * sum(sorted_weights) - 1e-9
    return [
        offset
        for rank, offset in enumerate(order)
        if sum(sorted_weights[rank:]) >= min_weight
    ]


def _tokenize_document() -> Column:
    # Replace the Kelvin sign first: it is the only non-ASCII letter that lowercases to plain ASCII.
    lowered = lower(replace(sanitized_text(), lit("\u212a"), lit("\ufffd")))
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _json_literal(value: object, data_type: str = "array<string>") -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _sorted_distinct(values: Column) -> Column:
    """Deduplicate by sorting, because `array_distinct` compares structs pairwise."""
    return let(
        sort_array(values),
        lambda ordered: F.filter(
            ordered, lambda x, i: ~x.eqNullSafe(get(ordered, i - 1))
        ),
    )
