"""Test token counts against the Hugging Face tokenizers library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from milepost.llm.queries import TOKENIZER_FILE, token_counts
from milepost.llm.tables import read_table
from milepost.llm.token_counts import load_merges, with_token_counts
from tests.comparing import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Repeated characters, contractions, whitespace, the special token and recent Unicode additions.
FRAGMENTS = [
    *["a", "aa", "The", "'s", "'", "1", "00", "-", "==", "é", "😀", "中", "\x00"],
    *[" ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "<|endoftext|>", "<|end"],
    *["࢏", "\U00010d4a", "\U00011de0"],
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def merges(folder):
    return load_merges(folder / TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(folder):
    tokenizer = Tokenizer.from_file(str(folder / TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_token_counts_match_reference_on_fuzzed_texts(spark, merges, count):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 14)) for n in range(6_000)]
    actual = with_token_counts(documents(spark, list(enumerate(texts))), merges)
    assert values(actual, "doc_id", "n_tokens") == list(enumerate(map(count, texts)))


def test_token_counting_handles_edge_case_rows(spark, merges, count):
    text_without_spaces = generate_text("unbroken", 30_000).replace(" ", "")
    texts = [
        None,
        "",
        "",
        generate_text("long", 450_000),
        text_without_spaces,
        "a" * 100_001,
        " " * 50_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens", "results"
    )
    actual = collect_records(with_token_counts(docs, merges))
    assert sorted(row["n_tokens"] for row in actual) == sorted(map(count, texts))
    assert_conflicting_columns_preserved(actual, "results")
    assert with_token_counts(docs.limit(0), merges).isEmpty()


def test_rejects_unsupported_tokenizer(folder):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_merges(folder / "word_bpe_49k.json")


def test_stored_corpus_token_counts_match_reference(spark, small_dir, count):
    texts = values(read_table(spark, small_dir, "documents"), "doc_id", "text")
    assert values(token_counts(spark, small_dir)) == [
        (doc_id, len(text.encode()), count(text), count(text) > 1024)
        for doc_id, text in texts
    ]
