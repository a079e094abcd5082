"""Tests for benchmark decontamination, checked against hand-computed results and reference SQL."""

import duckdb
import pytest

from milepost.llm import decontamination
from milepost.llm.decontamination import (
    find_contamination,
    drop_contaminated_documents,
    remove_contaminated_spans,
)
from milepost.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.building import make_df
from tests.comparing import assert_same_table, collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_jvm_only_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (9, "a b c d e f g h i j k l"),
    (10, "c d e f g h i j k l"),
    (2, "Short Ünit"),
    (2, "Short Ünit"),
    (None, "nameless item"),
    (3, None),
    (4, " ?! "),
]
LONG_TEXT = generate_text("long", 100_000)
ROWS = [
    (0, "> Intro: A-B,c_d e f g h i j; outro."),
    (1, "a b c d e f g h i j k l x short Ünit short Ünit"),
    (2, "a b c d e f g h i x j, short ünit"),
    (3, f"{LONG_TEXT} short Ünit"),
    (4, None),
    (5, ""),
    (None, "a nameless item"),
    (None, "a nameless item"),
]
EXPECTED = [
    (None, 3, 2, [1], [3], []),
    (None, 3, 2, [1], [3], []),
    (0, 12, 10, [1], [11], ["9"]),
    (1, 17, 16, [0, 13], [12, 17], ["10", "2", "9"]),
    (2, 13, 0, [], [], []),
    (3, 100_002, 2, [100_000], [100_002], ["2"]),
    (4, 0, 0, [], [], []),
    (5, 0, 0, [], [], []),
]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        make_df(spark, BENCHMARK_ITEMS, "item_id long, text string"), "window"
    )


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(documents(spark, ROWS), "digest", "start", "words")


def collect_contamination_results(contamination_df):
    span_columns = "hit_spans.start", "hit_spans.end"
    return values(
        contamination_df, "doc_id", "n_words", "n_hit", *span_columns, "item_ids"
    )


def test_reports_hit_counts_spans_and_item_ids(docs, benchmark, either_join):
    contamination_df = find_contamination(docs, benchmark)
    assert collect_contamination_results(contamination_df) == EXPECTED
    assert_conflicting_columns_preserved(
        collect_records(contamination_df), "digest", "start", "words"
    )


def test_splitting_benchmark_across_scans_preserves_results(docs, benchmark):
    assert (
        collect_contamination_results(
            find_contamination(docs, benchmark, hashes_per_scan=2)
        )
        == EXPECTED
    )


def test_hash_collisions_cause_no_false_positives(docs, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination.F, "xxhash64", decontamination.F.size)
    short_docs = docs.filter("doc_id < 3")
    assert (
        collect_contamination_results(find_contamination(short_docs, benchmark))
        == EXPECTED[2:5]
    )


def test_removes_contaminated_spans_or_documents(docs, benchmark):
    cleaned_docs = remove_contaminated_spans(docs, benchmark)
    assert cleaned_docs.columns == docs.columns
    assert [text for _, text in values(cleaned_docs, "doc_id", "text")] == [
        *["a "] * 2,
        "> Intro: outro.",
        "x ",
        ROWS[2][1],
        f"{LONG_TEXT} ",
        None,
        "",
    ]
    uncontaminated_docs = drop_contaminated_documents(docs, benchmark)
    assert values(uncontaminated_docs) == values(docs.filter("doc_id in (2, 4, 5)"))


def test_handles_empty_documents_or_benchmark(docs, benchmark):
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert values(find_contamination(docs, benchmark.limit(0)), "n_hit") == [
        (0,)
    ] * len(ROWS)


def test_span_removal_plan_is_jvm_only(docs, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "pin", lambda df: df)
    assert_jvm_only_plan(remove_contaminated_spans(docs, benchmark))


def test_matches_reference_sql_on_recorded_corpus(spark, recorded):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{recorded('0.01')}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        benchmark_contamination(spark, recorded("0.01")).toArrow(), expected
    )
