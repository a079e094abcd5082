"""Helpers for building and checking small test corpora. All texts and languages are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "shi", "no", "ya", "ke", "su", "ho"],
    "ör": ["ör", "sch", "ein", "berg", "ung", "zw", "ich", "pf", "and", "tz"],
    "el": ["el", "lla", "ción", "os", "que", "ado", "ñe", "ja", "ri", "es"],
}


def generate_text(seed: object, num_words: int, lang: str = "ka") -> str:
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng = random.Random(repr(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with three partitions. Missing trailing values are null."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs escaping."""
    return df.withColumns({name: F.lit("mine") for name in ("row", "a.b`c", *names)})


def assert_conflicting_columns_preserved(rows: list[dict], *names: str) -> None:
    """Assert that the columns from :func:`with_conflicting_columns` are unchanged in every row."""
    assert rows
    assert {row[name] for row in rows for name in ("row", "a.b`c", *names)} == {"mine"}


def assert_jvm_only_plan(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python execution nodes."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
