"""Test detection of plain and obfuscated PII. All addresses and numbers here are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, deobfuscate
from milepost.llm.personal_data import (
    PII_KINDS,
    find_spans,
    with_pii_spans,
    with_redaction,
)
from milepost.llm.queries import personal_data
from milepost.llm.tables import read_table
from tests.comparing import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

OBFUSCATED_PII = [
    ("email", "jo [at] mail [dot] example [dot] org"),
    ("email", "jo(AT)example.org"),
    ("email", "jo at example dot org"),
    ("email", "jo DOT b AT example.org"),
    ("email", "jо＠ехаmple。org"),
    ("email", "j​o@exam­ple.org"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "192[.]0[.]2[.]7"),
    ("card", "４１１１ １１１１–1111 one one ①𝟏"),
    ("phone", "+One two-zero-two 555 ٠١٤ thrее"),
]
TEXTS = st.lists(
    st.sampled_from(
        [
            *"a.@-+( 019é４​",
            "255",
            "256",
            "1.2",
            "x@y.z",
            "4111111111111111",
            "+1 202 555 01",
        ]
        + [" at ", " AT ", " dot ", "[.]", "(at)", " one", "two "]
    ),
    max_size=14,
).map("".join)


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        weighted = [
            digit * (1 + n % 2)
            for n, digit in enumerate(reversed(extract_digits(match)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_500, deadline=None)
@given(TEXTS)
def test_plain_pii_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        re.search(OBFUSCATION_HINT_PATTERN, text, re.ASCII)
        or deobfuscate(text).text == text
    )


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    text = f"😀 ﬁve​ or six, then {disguise}, and so on"
    (span,) = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


def test_ordinary_prose_has_no_false_positives():
    assert not find_spans(
        "Look at example.org at 4.30, or at one of the two dot products."
    )


def test_redaction_masks_the_original_characters(spark):
    texts = [f"see {obfuscated}!" for _, obfuscated in OBFUSCATED_PII] + [
        "+10.20.100.200@example.org, ok"
    ]
    redacted = with_redaction(documents(spark, list(enumerate(texts))))
    assert [text for _, text in values(redacted, "doc_id", "redacted")] == [
        *[f"see <{kind.upper()}>!" for kind, _ in OBFUSCATED_PII],
        "<EMAIL>, ok",
    ]


def test_detection_handles_edge_case_rows_and_regex_backtracking_inputs(spark):
    pathological_texts = [
        unit * 200_000 + " jo@example.org"
        for unit in ("a", "1", "a@", "9.", " at a", "+1 (")
    ]
    rows = [(None, None), (1, ""), (1, ""), *enumerate(pathological_texts, 2)]
    docs = with_conflicting_columns(documents(spark, rows), "pii_spans", "results")
    actual = collect_records(with_pii_spans(docs))
    email_counts = [
        sum(span["kind"] == "email" for span in row["pii_spans"]) for row in actual
    ]
    assert sorted(email_counts) == [0] * 3 + [1] * len(pathological_texts)
    assert_conflicting_columns_preserved(actual, "results")
    assert with_pii_spans(docs.limit(0)).isEmpty()


def test_stored_corpus_pii_matches_reference(spark, recorded):
    def build_expected_row(doc_id, text):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    texts = values(read_table(spark, recorded("0.01"), "documents"), "doc_id", "text")
    assert values(personal_data(spark, recorded("0.01"))) == [
        build_expected_row(*row) for row in texts
    ]
