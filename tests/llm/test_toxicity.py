"""Test the string kernel against a reference implementation and toxicity scores on held-out texts.

The insults in the small corpora and their obfuscated variants are synthetic.
"""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.queries import toxicity_scores
from milepost.llm.string_kernel import SubsequenceKernel
from milepost.llm.tables import read_table
from milepost.llm.toxicity import (
    TrainingSettings,
    fit_on_documents,
    fit_on_sentences,
    label_sentences,
    with_toxicity,
)
from tests.building import make_df
from tests.comparing import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, toxic boolean"
INSULTS = ["blorgface", "dimwuzzle", "quibnock"]
FAST_TRAINING = TrainingSettings(landmarks=64, words_per_pass=300)


def reference_kernel_similarity(left, right, decay):
    def extract_features(word):
        padded, features = f"|{word}|", Counter()
        for indices in combinations(range(len(padded)), 3):
            features["".join(padded[index] for index in indices)] += decay ** (
                indices[2] - indices[0]
            )
        return features

    a = extract_features(left)
    b = extract_features(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def test_kernel_sums_over_all_shared_subsequences():
    texts = ["a", "banana", "bandana", "aaaaaaaa", "ñandú", "twentyonelettersxyzab"]
    kernel = SubsequenceKernel.for_texts(texts, decay=0.7)
    words, _, word_indices = kernel.words_of(pa.array(texts))
    expected = np.array(
        [[reference_kernel_similarity(a, b, 0.7) for b in texts[:3]] for a in texts]
    )
    words = words[word_indices]
    weights = np.array([1.0, -2.0, 0.5])
    assert kernel.gram(words, words[:3]) == pytest.approx(expected, abs=1e-5)
    weighted_sums = kernel.evaluate(kernel.expansion(words[:3], weights), words)
    assert weighted_sums == pytest.approx(expected @ weights, abs=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    clean = [
        (generate_text(n, 9, lang), False)
        for n in range(150)
        for lang in ("ka", "ör", "el")
    ]
    toxic = [
        (f"{generate_text(-n, 4)} {INSULTS[n % 3]} {generate_text(n + 0.5, 4)}", True)
        for n in range(60)
    ]
    invalid_rows = [(None, True), ("kato", None)]
    return fit_on_sentences(
        make_df(spark, clean + toxic * 2 + invalid_rows, LABELLED_SCHEMA), FAST_TRAINING
    )


@pytest.mark.parametrize(
    "insult",
    "BLORGFACE!,b.l.o.r.g.f.a.c.e,d i m w u z z l e,dimwxuzzle,quiibnock,blo1rgfa-ce".split(
        ","
    ),
)
def test_detects_obfuscated_insults(model, insult):
    clean_score, toxic_score = model.scores(
        pa.array([generate_text("new", 300), f"{generate_text('new', 300)} {insult}"])
    )
    assert clean_score < 0.3 < toxic_score


@pytest.mark.parametrize(
    "insult", ["quib nock", "qui bno ck", "di mwu zz le", "bl org - fa ce"]
)
def test_splitting_insult_with_spaces_does_not_lower_score(model, insult):
    # The split insults are synthetic.
    variants = [insult, insult.replace(" ", "")]
    split_score, joined_score = model.scores(
        pa.array([f"{generate_text(1, 50)} ka {variant} to" for variant in variants])
    )
    assert split_score >= joined_score - 1e-6 > 0.3


def test_short_tokens_are_joined_within_a_text_only():
    texts = ["ab cd ef", "gh", "", "ij lengthy kl"]
    _, text_indices, _ = SubsequenceKernel.for_texts(texts, decay=0.7).words_of(
        pa.array(texts)
    )
    assert np.bincount(text_indices).tolist() == [6, 1, 0, 3]


def test_scoring_handles_edge_case_rows(spark, model):
    long_text = generate_text("long", 400_000)
    texts = [None, "", "", "?!", long_text, "ka" * 200_000, f"{long_text} quibnock"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "toxicity", "results"
    )
    scored = collect_records(with_toxicity(docs, model))
    scores = {row["text"]: row["toxicity"] for row in scored}
    assert len(scored) == len(texts)
    assert [scores[text] for text in texts[:4]] == [0] * 4
    assert [scores[text] > 0.3 for text in texts[4:]] == [False, False, True]
    assert_conflicting_columns_preserved(scored, "results")
    assert with_toxicity(docs.limit(0), model).isEmpty()


def test_only_insulting_sentences_inherit_toxic_label(spark):
    clean = [
        (f"{generate_text(n, 60)}. {generate_text(-n, 60)}.", False)
        for n in range(1, 90)
    ]
    toxic = [
        (
            f"{generate_text(n + 0.5, 9)}. You blorgface {n}!\n{generate_text(n, 5)}",
            True,
        )
        for n in range(12)
    ]
    sentences = label_sentences(make_df(spark, clean + toxic, LABELLED_SCHEMA))
    insults = {text for text, _ in values(sentences.filter("toxic"))}
    assert insults == {f"You blorgface {n}!" for n in range(12)}
    assert sentences.filter("not toxic").count() == 2 * len(clean)


def test_toxic_label_requires_insult_in_at_least_two_documents(spark):
    clean = [(f"{generate_text(n, 60)}.", False) for n in range(90)]
    insults = [[f"You blorgface {n}{repeat}!" for repeat in range(4)] for n in range(2)]
    toxic = [
        (" ".join([f"{generate_text(-n, 9)}.", *doc_insults]), True)
        for n, doc_insults in enumerate(insults, 1)
    ]
    single_doc_insult = [("Quibnock! " * 50, True)]
    sentences = label_sentences(
        make_df(spark, clean + toxic + single_doc_insult, LABELLED_SCHEMA)
    )
    assert {text for text, _ in values(sentences.filter("toxic"))} == {
        *insults[0],
        *insults[1],
    }


def test_empty_or_single_class_training_data_gives_constant_scores(spark):
    texts = pa.array(["kato", "quibnock"])
    assert (
        fit_on_documents(make_df(spark, [], LABELLED_SCHEMA)).scores(texts).max() < 0.01
    )
    assert (
        fit_on_sentences(make_df(spark, [("mi", False)], LABELLED_SCHEMA))
        .scores(texts)
        .max()
        < 0.01
    )
    assert (
        fit_on_sentences(make_df(spark, [("mi", True)], LABELLED_SCHEMA))
        .scores(texts)
        .min()
        > 0.99
    )


def test_held_out_recall_and_false_positive_rate_on_stored_corpus(spark, recorded):
    scored = toxicity_scores(spark, recorded("0.1"))
    labelled = scored.filter("held_out").join(
        read_table(spark, recorded("0.1"), "labels"), "doc_id"
    )
    confusion_matrix = Counter(values(labelled, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
