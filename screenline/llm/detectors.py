"""Patterns that find personal data in a text, as built-in expressions.

The patterns use possessive repeats and refuse to start in the middle of a run. They match what the
plain forms would, but take linear time and no stack on long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenline.llm.expressions import let, prefix_scan

_OCTET_PATTERN = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PiiDetector:
    """One ``kind`` of personal data: the leftmost matches of ``pattern`` that it ``accepts``.

    ``trigger`` lists characters of which every match has one; it spares most texts the pattern.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull
    trigger: str = ""

    def may_match(self, text: Column) -> Column:
        """A quick test that every text with a match passes."""
        if not self.trigger:
            return text.isNotNull()
        return F.exists(
            F.lit(list(self.trigger)), lambda character: text.contains(character)
        )


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def term(digit: Column, place: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (place % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), term)
    return F.aggregate(terms, F.lit(0), lambda so_far, value: so_far + value) % 10 == 0


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return match.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$")


def _is_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
    ),
    PiiDetector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, "0123456789"
    ),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number, "0123456789"),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, "+"),
)


def find_matches(text: Column, pattern: str, rank: int) -> Column:
    """Each match as ``(start, rank, end, value)``, counted in code points with the end excluded."""

    def span(value: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(value),
            "rank": F.lit(rank),
            "end": end,
            "value": value,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, prefix_scan(steps, lambda a, b: a + b), span)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def detect_pii(text: Column, detectors: Sequence[PiiDetector] = DETECTORS) -> Column:
    """All accepted matches, by start and then by the ``rank`` of their detector; none for null."""

    def accepted(rank: int, detector: PiiDetector) -> Column:
        found = find_matches(text, detector.pattern, rank)
        spans = F.filter(found, lambda match: detector.accepts(match["value"]))
        return F.when(detector.may_match(text), spans).otherwise(F.array())

    return F.sort_array(
        F.concat(*(accepted(*numbered) for numbered in enumerate(detectors)))
    )


def contains_pii(text: Column, detectors: Sequence[PiiDetector] = DETECTORS) -> Column:
    """Whether :func:`detect` would find anything."""
    found = F.lit(False)
    for detector in detectors:
        values = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        found |= detector.may_match(text) & F.exists(
            values, lambda v: detector.accepts(v)
        )
    return F.coalesce(found, F.lit(False))
