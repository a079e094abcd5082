"""Column helpers shared by the operators. All run in the JVM, without Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name clashes with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the :func:`pack_row` struct and append ``added_cols``, replacing same-named fields."""
    replaced_names = {name.lower() for name in added_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *added_cols
    )


def normalise_letters(text: Column) -> Column:
    """Lowercase the text and replace each run of non-letter characters with a single space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def word_count(text: Column, separators: str) -> Column:
    """Count words delimited by the regex character class ``separators``. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{separators}]+")), F.lit(0)).cast(
        "long"
    )


def keep_word_ranges(text: Column, separators: str, ranges: Column) -> Column:
    """Keep only the words in the ``ranges`` array (zero-based ``start``, exclusive ``end``).

    Each word keeps its trailing separators; the text's first word also keeps its leading ones.
    """

    def join_word_ranges(words: Column) -> Column:
        def slice_words(span: Column) -> Column:
            return F.slice(
                words, (span.start + 1).cast("int"), (span.end - span.start).cast("int")
            )

        return F.array_join(F.flatten(F.transform(ranges, slice_words)), "")

    word_pattern = f"(?:^[{separators}]*+)?[^{separators}]+[{separators}]*"
    # Bind the words to a lambda argument so the text is split once rather than once per range.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(word_pattern), 0)), join_word_ranges
    )[0]
