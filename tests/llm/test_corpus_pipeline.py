"""Pipeline tests on a small corpus with low-quality, duplicate and contaminated documents."""

from collections import Counter

import pytest

import corpus_pipeline
from milepost.llm.tables import read_table
from milepost.storage.scratch import pin
from tests.building import make_df
from tests.comparing import collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = ("lang_pred", "key", "n_hit", "size", "epoch")
BENCHMARK_QUESTION = generate_text("question", 15)
CLEAN_ROWS = [
    (n, generate_text(n, 120, lang), lang, "abc"[n % 3])
    for n, lang in enumerate(["ka", "el"] * 18)
]
EDGE_CASE_ROWS = [
    (None, generate_text("no id", 80), "ka", "a"),
    (40, generate_text("long", 3_000), None, "a"),
    CLEAN_ROWS[5],
]
LOW_QUALITY_ROWS = [
    (50, None),
    (51, "", "ka", "a"),
    (52, "12 34", "ka", "a"),
    (53, "жжж шшш", None, "a"),
]
DUPLICATE_ROWS = [
    (60, *CLEAN_ROWS[0][1:]),
    (61, replace_random_words(CLEAN_ROWS[2][1], 0, 1), "ka", "b"),
]
CONTAMINATED_ROWS = [
    (70, f"{generate_text('leak', 90)} {BENCHMARK_QUESTION.upper()}", "ka", "c")
]


def write_corpus(spark, corpus_dir, rows):
    with_conflicting_columns(
        documents(spark, rows), *CONFLICTING_COLUMNS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = make_df(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS
        + EDGE_CASE_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS,
    )
    docs = read_table(spark, corpus_dir, "documents")
    input_dtypes = docs.dtypes
    snapshots = [collect_records(docs)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = pin(stage(spark, docs, corpus_dir))
        snapshots.append(collect_records(docs))
        assert_conflicting_columns_preserved(snapshots[-1], *CONFLICTING_COLUMNS)

    id_counts = [Counter(row["doc_id"] for row in rows) for rows in snapshots]
    assert [sorted(id_counts[n] - id_counts[n + 1]) for n in range(3)] == [
        [50, 51, 52, 53],
        [5, 60, 61],
        [70],
    ]
    *_, cleaned, mixed, sharded = snapshots
    words_by_source = Counter()
    for row in mixed:
        words_by_source[row["source"]] += len(row["text"].split())
        assert row["n_chars"] == len(row["text"])
    words_per_weight = sum(len(row["text"].split()) for row in cleaned) / 8
    assert dict(words_by_source) == pytest.approx(
        {"a": 5 * words_per_weight, "b": 2 * words_per_weight, "c": words_per_weight},
        abs=1,
    )
    assert Counter(row["text"] for row in sharded) == Counter(
        row["text"] for row in mixed
    )
    assert {row["shard"] for row in sharded} <= set(range(8))


@pytest.mark.parametrize("words", [40, 2_000])
def test_mix_truncates_at_most_one_document_per_source(spark, tmp_path, words):
    texts = [
        f" {generate_text(n, words + n)}.\n\n{generate_text(-n, 5)}\n"
        for n in range(60)
    ]
    docs = documents(
        spark, [(n, text, "ka", "abc"[n % 3]) for n, text in enumerate(texts)]
    )
    mixed = collect_records(corpus_pipeline.mix(spark, docs, str(tmp_path)))
    truncated = [row for row in mixed if row["text"] != texts[row["doc_id"]]]
    assert {row["source"] for row in mixed if row not in truncated} == set("abc")
    assert len(truncated) == len({row["source"] for row in truncated})
    assert all(texts[row["doc_id"]].startswith(row["text"]) for row in truncated)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
