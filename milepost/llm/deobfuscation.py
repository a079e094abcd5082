"""Transducers that deobfuscate text and map character offsets back to the original."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic letters, Greek letters and punctuation to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("аеіјорсухѕԁһ", "aeijopcyxsdh")),
    **dict(zip("АВЕІЈКМНОРСТУХЅ", "ABEIJKMHOPCTYXS")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("·∙。｡−", "....-")),
}
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Any character other than ASCII and the Latin-1 letters common in ordinary prose.
_UNUSUAL_CHAR_PATTERN = r"[^\x00-\x7F\xC0-\xFF]"
_DIGIT_NAME_PATTERN = rf"\b(?i:{'|'.join(_DIGIT_NAMES)})\b"
_BRACKETED_AT_PATTERN = r"[\[({<] ?(?i:at|@) ?[\])}>]"
_BRACKETED_DOT_PATTERN = r"[\[({<] ?(?i:dot|\.) ?[\])}>]"
_OBFUSCATED_DOT_PATTERN = rf" ?{_BRACKETED_DOT_PATTERN} ?|(?<=\w) (?i:dot) (?=\w)"
# "at" also precedes ordinary addresses in prose, so match it only before an obfuscated domain.
_OBFUSCATED_AT_PATTERN = rf" ?{_BRACKETED_AT_PATTERN} ?| (?:AT|@) | [Aa]t (?=[A-Za-z][\w.-]{{0,252}}(?:{_OBFUSCATED_DOT_PATTERN}))"

# Prefilter: text with no match for this pattern is left unchanged by every transducer.
OBFUSCATION_HINT_PATTERN = rf"{_UNUSUAL_CHAR_PATTERN}|{_DIGIT_NAME_PATTERN}|{_BRACKETED_AT_PATTERN}|{_BRACKETED_DOT_PATTERN}| (?:(?i:dot)|AT|@) "


class Edit(NamedTuple):
    """An output span ``[start, end)`` that replaces input span ``[source_start, source_end)``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites each match of a pattern and leaves the remaining text unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits, ordered by position."""
        fragments = []
        edits = []
        cursor = 0
        length_delta = 0
        for match in self.pattern.finditer(text):
            replacement = self.rewrite(match[0])
            if replacement != match[0]:
                start = match.start() + length_delta
                edits.append(Edit(start, start + len(replacement), *match.span()))
                fragments += text[cursor : match.start()], replacement
                cursor = match.end()
                length_delta = length_delta + len(replacement) - len(match[0])
        return "".join(fragments) + text[cursor:], edits


class DeobfuscatedText(NamedTuple):
    """Deobfuscated text and the edits from each transducer that changed it."""

    text: str
    passes: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its span in the original."""
        for edits in reversed(self.passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    """Fold homoglyphs to ASCII, convert spelled-out digits, and restore ``@`` and ``.``."""
    passes = []
    for transducer in _TRANSDUCERS:
        text, edits = transducer.apply(text)
        if edits:
            passes.append(edits)
    return DeobfuscatedText(text, passes)


def _get_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``offset``."""
    insertion_point = bisect_right(edits, offset, key=lambda edit: edit.start)
    if insertion_point:
        edit = edits[insertion_point - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1


def _to_ascii(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    if category == "Nd":
        return str(unicodedata.decimal(character))
    normalised = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else character


def _to_digits(names: str) -> str:
    return "".join(
        str(_DIGIT_NAMES.index(name)) for name in re.split("[ -]", names.lower())
    )


_TRANSDUCERS = (
    Transducer(re.compile(_UNUSUAL_CHAR_PATTERN), _to_ascii),
    Transducer(
        re.compile(rf"{_DIGIT_NAME_PATTERN}(?:[ -]{_DIGIT_NAME_PATTERN})*", re.ASCII),
        _to_digits,
    ),
    Transducer(re.compile(_OBFUSCATED_AT_PATTERN, re.ASCII), lambda _: "@"),
    Transducer(re.compile(_OBFUSCATED_DOT_PATTERN, re.ASCII), lambda _: "."),
)
