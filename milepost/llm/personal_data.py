"""Detect and redact PII: e-mail and IP addresses, card and phone numbers, even when obfuscated.

The same detectors run on the original text and on its deobfuscated form. Matches found only after
deobfuscation are mapped back, so all span offsets refer to the original text.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.llm.batches import map_text_batches
from milepost.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, deobfuscate

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def with_pii_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii_spans``: a :class:`Span` list per text, sorted by start, then ``PII_KINDS`` order.

    An IP address has four octets of at most 255, a card number has 14 to 19 digits that pass the
    Luhn check, and a phone number has a plus sign and 10 to 15 digits. Matching is leftmost-longest
    per kind, and substrings of an invalid match are not retried. Different kinds may overlap.

    Null and empty texts have no spans, and run time is linear in text length. Rows are processed
    independently, so nulls in other columns and duplicate rows have no effect. Empty input
    returns an empty result.
    """
    return map_text_batches(
        docs, text, _SPANS_SCHEMA, lambda texts: [_find_spans_batch(texts)]
    )


def with_redaction(docs: DataFrame, text: str = "text") -> DataFrame:
    """Like :func:`with_pii_spans`, but also add ``redacted`` text with placeholders like ``<IP>``.

    Overlapping spans use the first span's placeholder. Null text is redacted to an empty string.
    """

    def redact_batch(texts: pa.StringArray) -> list[list]:
        spans = _find_spans_batch(texts)
        return [spans, list(map(_redact_spans, texts.to_pylist(), spans))]

    return map_text_batches(
        docs, text, f"{_SPANS_SCHEMA}, redacted string", redact_batch
    )


def find_spans(text: str) -> list[Span]:
    """Return the sorted PII spans in a single text."""
    plain_matches = set(_find_identifiers(text))
    deobfuscated = deobfuscate(text)
    candidates = _find_identifiers(deobfuscated.text) if deobfuscated.passes else ()
    obfuscated_matches = {
        (kind, *deobfuscated.source_span(start, end)) for kind, start, end in candidates
    } - plain_matches
    spans = [
        Span(*match, disguised=match in obfuscated_matches)
        for match in plain_matches | obfuscated_matches
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_spans_batch(texts: pa.StringArray) -> list[list[Span]]:
    """Find spans per text. A vectorised prefilter skips the many texts that cannot contain PII."""
    candidate_mask = pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
    ).to_pylist()
    return [
        find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    def find_valid_matches(
        kind: str, pattern: re.Pattern, is_valid: Callable[[str], bool]
    ) -> Iterator:
        return (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )

    yield from _find_emails(text)
    yield from find_valid_matches("ip", _IP_PATTERN, _is_ip)
    yield from find_valid_matches("card", _CARD_PATTERN, _is_card)
    yield from find_valid_matches(
        "phone", _PHONE_PATTERN, lambda number: 10 <= len(_extract_digits(number)) <= 15
    )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find e-mails by scanning back from each ``@``; a forward search is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield "email", start, domain.end()


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
