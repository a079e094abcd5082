"""User-supplied predicates, such as ``latitude between 35 and 37 and status = ''``.

Input is validated before it reaches Spark. It may only contain conditions that compare known fields
with literals of the right type, combined with ``and``, ``or``, ``not`` and parentheses. Each
condition is then rewritten as SQL, and Spark parses the result.
"""

import re
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import NUMBER_PATTERN

# Filterable fields, mapped to the SQL expressions that read them from a decoded entry.
NUMBER_FIELDS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "time": "unix_micros(ping_time) / 1e6",
    "sequence": "seq",
}
TEXT_FIELDS = {"vin": "vin", "status": "status", "note": "note"}

_QUOTED_STRING_PATTERN = "'[^']*'"


def _build_condition_pattern(
    fields: dict[str, str], value_pattern: str, *extra_patterns: str
) -> str:
    patterns = [
        rf"\s*(?:<=|>=|<>|!=|=|<|>)\s*{value_pattern}",
        rf"\s+(?i:between)\s+{value_pattern}\s+(?i:and)\s+{value_pattern}",
        *extra_patterns,
    ]
    return rf"\b(?:{'|'.join(fields)})(?:{'|'.join(patterns)})"


def _build_in_list_pattern(value_pattern: str) -> str:
    return (
        rf"\s+(?i:(?:not\s+)?in)\s*\(\s*{value_pattern}(?:\s*,\s*{value_pattern})*\s*\)"
    )


_SIMPLE_CONDITION_PATTERN = "|".join(
    [
        _build_condition_pattern(NUMBER_FIELDS, NUMBER_PATTERN),
        _build_condition_pattern(TEXT_FIELDS, _QUOTED_STRING_PATTERN),
    ]
)

# Console log lines only support comparisons and ranges joined by "and".
CONJUNCTION_PATTERN = rf"(?:{_SIMPLE_CONDITION_PATTERN})(?:\s+(?i:and)\s+(?:{_SIMPLE_CONDITION_PATTERN}))*+"

_LIKE_PATTERN = rf"\s+(?i:(?:not\s+)?i?like)\s+{_QUOTED_STRING_PATTERN}"
_CONDITION_PATTERN = re.compile(
    _build_condition_pattern(
        NUMBER_FIELDS, NUMBER_PATTERN, _build_in_list_pattern(NUMBER_PATTERN)
    )
    + "|"
    + _build_condition_pattern(
        TEXT_FIELDS,
        _QUOTED_STRING_PATTERN,
        _build_in_list_pattern(_QUOTED_STRING_PATTERN),
        _LIKE_PATTERN,
    ),
    re.ASCII,
)
_FIELD_OR_VALUE_PATTERN = re.compile(
    f"(?P<field>^[a-z]+)|(?P<text>{_QUOTED_STRING_PATTERN})|{NUMBER_PATTERN}"
)

# The boolean structure of a predicate after each condition is replaced with "?".
_OPERAND_PATTERN = r"(?:\s*(?:\(|not[\s(]))*\s*\?[\s)]*"
_BOOLEAN_EXPR_PATTERN = re.compile(
    rf"{_OPERAND_PATTERN}(?:(?<!\?)(?:and|or)\b{_OPERAND_PATTERN})*",
    re.ASCII | re.IGNORECASE,
)


class PredicateError(ValueError):
    """The text is not a predicate over a vehicle entry's fields."""


class Predicate:
    """A validated predicate over a vehicle entry."""

    def __init__(self, text: str):
        expr, condition_count = _CONDITION_PATTERN.subn("?", text)
        if not (
            _BOOLEAN_EXPR_PATTERN.fullmatch(expr)
            and expr.count("?") == condition_count
            and _has_balanced_parentheses(expr)
        ):
            known_fields = ", ".join([*NUMBER_FIELDS, *TEXT_FIELDS])
            raise PredicateError(f"not a predicate over {known_fields}: {text!r}")
        self._text = text

    @property
    def fields(self) -> set[str]:
        """The fields referenced by the predicate."""
        return {
            _FIELD_OR_VALUE_PATTERN.match(condition)["field"]
            for condition in _CONDITION_PATTERN.findall(self._text)
        }

    def holds(self, status: str | None = None) -> Column:
        """Build the filter expression for decoded entries. A condition on a null field is never true.

        If ``status`` is given, it is evaluated in place of each entry's own status.
        """
        field_exprs = NUMBER_FIELDS | TEXT_FIELDS
        if status is not None:
            field_exprs["status"] = _text_literal(status)

        def token_to_sql(token: re.Match) -> str:
            if token["field"]:
                return field_exprs[token["field"]]
            return (
                _text_literal(token[0][1:-1])
                if token["text"]
                else _number_literal(token[0])
            )

        sql = _CONDITION_PATTERN.sub(
            lambda match: f"({_FIELD_OR_VALUE_PATTERN.sub(token_to_sql, match[0])})",
            self._text,
        )
        return F.expr(sql)


def _has_balanced_parentheses(expr: str) -> bool:
    depths = list(accumulate((char == "(") - (char == ")") for char in expr))
    return min(depths) == depths[-1] == 0


def _text_literal(text: str) -> str:
    """Hex-encode a SQL string literal, because Spark expands escapes and variables even inside quotes."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def _number_literal(text: str) -> str:
    """Build a SQL numeric literal, preferring BIGINT as DOUBLE loses precision on large sequence numbers."""
    is_integer = re.fullmatch(r"[+-]?[0-9]{1,19}", text) and abs(int(text)) < 2**63
    return f"CAST('{text}' AS {'BIGINT' if is_integer else 'DOUBLE'})"
