"""Column expressions for detecting direct identifiers (PII) in text."""

import re
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.llm.expressions import let, matches, span

TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


class IdentifierRecognizer(NamedTuple):
    """The regex, match validator and entity normaliser for one identifier type.

    ``marker`` is a substring of every match, so texts without it are skipped.
    """

    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    entity: Callable[[Column], Column] = F.lower
    marker: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and avoid stack
# overflows on very long inputs.
IDENTIFIERS = {
    "email": IdentifierRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    "ip": IdentifierRecognizer(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    "card": IdentifierRecognizer(
        r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number, _extract_digits
    ),
    "phone": IdentifierRecognizer(
        r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits, marker="+"
    ),
}


def names(terms: Collection[str]) -> IdentifierRecognizer:
    """Build a case-insensitive recognizer for literal words or phrases, such as personal names or diagnoses."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, terms), key=len, reverse=True)))
        or "(?!)"
    )
    return IdentifierRecognizer(
        f"(?iu)(?<!{TERM_CHAR_PATTERN})(?:{alternation})(?!{TERM_CHAR_PATTERN})"
    )


def mentions(text: Column, kind: str, recognizer: IdentifierRecognizer) -> Column:
    """Return the ``start``, ``end``, ``kind`` and ``entity`` of each valid match, from left to right.

    Spans that fail validation are dropped and not searched again.
    """
    valid_matches = F.filter(
        matches(text, recognizer.pattern),
        lambda match: recognizer.is_valid(match["value"]),
    )

    def build_mention(match: Column) -> Column:
        entity = F.concat(F.lit(f"{kind}:"), recognizer.entity(match["value"]))
        return span(match["start"], match["end"], kind=F.lit(kind), entity=entity)

    return F.when(
        text.contains(recognizer.marker), F.transform(valid_matches, build_mention)
    ).otherwise(F.array())
