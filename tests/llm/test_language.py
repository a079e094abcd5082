"""Test language identification on held-out texts, including rejected predictions."""

import pytest

from milepost.llm.language import fit_dictionaries, with_language
from milepost.llm.queries import language_predictions
from milepost.llm.sampling import sample_per_label
from milepost.llm.tables import read_table
from tests.comparing import collect_records, values
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    invalid_rows = [
        (1, generate_text("unlabelled", 50)),
        (2, None, "none"),
        (3, "123 ...", "digits"),
    ]
    return fit_dictionaries(
        documents(spark, rows + invalid_rows), dictionary_bytes=20_000
    )


def test_dictionaries_respect_size_limit_and_skip_invalid_rows(dictionaries):
    assert list(dictionaries) == sorted(SYLLABLES)
    assert all(15_000 < len(content) <= 20_000 for content in dictionaries.values())


def test_unseen_texts_of_any_length_are_identified(spark, dictionaries):
    rows = [
        (n, generate_text(("new", n), n, lang), lang)
        for lang in SYLLABLES
        for n in (6, 60, 60_000)
    ]
    for row in collect_records(with_language(documents(spark, rows), dictionaries)):
        assert (row["lang_pred"], row["lang_rejected"]) == (row["lang"], False)
        assert 0 < row["lang_margin"] < 1


def test_prediction_uses_full_text_not_prefix(spark, dictionaries):
    text = f"{generate_text('start', 2_000, 'ka')} {generate_text('rest', 9_000, 'el')}"
    predictions = with_language(documents(spark, [(1, text)]), dictionaries)
    assert values(predictions, "lang_pred") == [("el",)]


def test_tie_resolves_to_first_language_and_is_rejected(spark, dictionaries):
    predictions = with_language(documents(spark, [(1, "жжж шшш щщщ")]), dictionaries)
    assert values(predictions, "lang_pred", "lang_margin", "lang_rejected") == [
        ("el", 0.0, True)
    ]


def test_prediction_handles_edge_case_rows(spark, dictionaries):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "12 ... ́"),
        (None, generate_text("odd", 30)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "results", "lang_pred")
    predictions = collect_records(with_language(docs, dictionaries))
    actual = sorted((row["lang_pred"], row["lang_rejected"]) for row in predictions)
    assert actual == [("ka", False)] + [("und", True)] * 4
    assert_conflicting_columns_preserved(predictions, "results")
    assert with_language(docs.limit(0), dictionaries).isEmpty()


def test_handles_zero_or_one_language(spark, dictionaries):
    docs = documents(spark, [(1, "kato")])
    assert fit_dictionaries(docs.limit(0)) == {}
    assert values(with_language(docs, {}), "lang_pred", "lang_margin") == [("und", 0.0)]
    single_language = {"el": dictionaries["el"]}
    assert values(with_language(docs, single_language), "lang_pred", "lang_margin") == [
        ("el", 1.0)
    ]


def test_sample_is_bounded_distinct_and_deterministic(spark):
    df = spark.range(9_000).selectExpr(
        "if(id < 5, 'rare', 'common') as label", "id % 3000 as n"
    )
    sample = values(sample_per_label(df, "label", 100))
    assert len(sample) == len(set(sample)) == 105
    assert sample == values(sample_per_label(df.repartition(7), "label", 100))


def test_held_out_accuracy_on_stored_corpus(spark, recorded):
    predictions = language_predictions(spark, recorded("0.01"))
    rows = collect_records(
        predictions.join(read_table(spark, recorded("0.01"), "documents"), "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(is_correct) == pytest.approx(len(rows) / 3, rel=0.2)
    assert sum(is_correct) > 0.97 * len(is_correct)
