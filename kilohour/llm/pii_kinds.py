"""Definitions of each PII kind: candidate patterns, validators and labeler patterns.

The patterns use possessive quantifiers and match only from the start of a run, so long runs of
digits or letters take linear time and do not grow the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from kilohour.llm.spans import let


@dataclass(frozen=True)
class PiiKind:
    """A PII kind. Candidates match `pattern` and pass `check`; the `needs` regex prefilters texts.

    The remaining fields are labeler patterns: `shape` matches the value's typical format, `known`
    matches gazetteer entries within it, and `cues` matches context words that precede it.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    shape: str | None = None
    known: str | None = None
    cues: str | None = None


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, street types, month names, and non-personal terms.
GIVEN_NAMES = regex_alternation(
    """Ahmed Alice Ana Andrea Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean
    Jennifer Jessica John Jose José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis
    Lucas Manuel Maria María Marie Mark Mary Matthew Michael Michel Mohammed Monika Nicolas Olga
    Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Wei William"""
)
STREET_TYPES = regex_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
)
MONTHS = regex_alternation(
    "January February March April May June July August September October November December"
)
NON_PERSONAL_TERMS = regex_alternation(
    """airport bank college company corp foundation gmbh hospital hotel inc institute license ltd
    museum no-?reply postmaster university webmaster"""
)
# Context words indicating that the following number is a non-personal identifier.
COUNTER_CUES = regex_alternation(
    "build checksum invoice isbn model order part serial sku tracking version"
)

_PHONE_CUES = regex_alternation(
    "call cell contact fax mobile phone tel telefon telephone"
)
_ACCOUNT_CUES = regex_alternation(
    "account amex bank card carte credit debit iban karte mastercard visa"
)
_CARD_FORMAT_PATTERN = (
    r"^(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})$"
)
_CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        terms = transform(
            split(reverse(digits), "").cast("array<int>"), compute_luhn_term
        )
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


# Kinds whose candidates are always treated as PII, regardless of labeler votes.
RULE_BASED_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        shape=r"^[^@]{1,64}@.{1,250}\.[A-Za-z]{2,24}$",
        known=r"(?i)\.(?:com|org|net|edu|gov|de|es|fr|uk|io)$",
        cues=regex_alternation("contact e-?mail mail mailto reach write"),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check=_is_ip,
        shape=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        cues=regex_alternation("address client host ip login server"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=_is_card,
        shape=_CARD_FORMAT_PATTERN,
        known=_CARD_ISSUER_PATTERN,
        cues=_ACCOUNT_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: length(_extract_digits(value)).between(10, 15),
        shape=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5}$",
        known=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        cues=_PHONE_CUES,
    ),
)

# Kinds whose candidates are accepted or rejected by the classifier.
CLASSIFIED_KINDS = (
    PiiKind(
        "account",
        r"[0-9](?<![+0-9][0-9])(?:[ -]?[0-9])++",
        check=lambda value: length(_extract_digits(value)).between(12, 19)
        & ~_is_card(value),
        shape=_CARD_FORMAT_PATTERN,
        cues=_ACCOUNT_CUES,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        known="^"
        + regex_alternation("AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"),
        cues=_ACCOUNT_CUES,
    ),
    PiiKind(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        shape=r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        cues=regex_alternation("security social ssn"),
    ),
    PiiKind(
        "local_number",
        r"(?=[(0-9])(?<![+(0-9]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        shape=r"^(?:\([2-9][0-9]{2}\) ?[0-9]{3}-|[2-9][0-9]{2}([.-])[0-9]{3}\1)",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "birth_date",
        rf"[0-9](?:[0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]?(?:[./][0-9]{{1,2}}[./]| {MONTHS} )"
        r"[0-9]{4})",
        cues=regex_alternation("birth birthday born dob geboren"),
    ),
    PiiKind(
        "address",
        rf"[0-9]{{1,5}}+(?: [A-Z]\p{{Ll}}++){{1,3}} {STREET_TYPES}\b",
        known=rf" {STREET_TYPES}$",
        cues=regex_alternation("address deliver live lives resides ship"),
    ),
    PiiKind(
        "name",
        r"[A-Z](?<!\p{L}.)\p{Ll}++(?<!\b(?:Call|Contact|Dear|Dr|Hello|Mr|Mrs|Ms|Prof))"
        r"(?: [A-Z]\p{Ll}++){1,2}",
        needs="[A-Z]",
        known=rf"\b{GIVEN_NAMES} ",
        cues=regex_alternation(
            "dear dr frau herr madame monsieur mr mrs ms name prof signed"
        ),
    ),
)
