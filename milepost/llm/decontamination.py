"""Finding and removing benchmark passages in training texts, with built-in functions only.

Texts are normalised by lower-casing A to Z and splitting at every ASCII character that is no
letter or digit. The hashes of the benchmark's windows of words are broadcast, and every window of
every document is probed against them as it is scanned. Only the hits are shuffled. They are
verified against the benchmark's words, so a collision of hashes marks nothing.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.columns import keep_word_ranges, unpack_row, pack_row, word_count
from milepost.operators.joins import join_lookup
from milepost.storage.scratch import pin

NGRAM_SIZE = 10
HASHES_PER_SCAN = 4_000_000

# Listed one by one, which Java's regular expressions test faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = NGRAM_SIZE,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Compare each document (``doc_id``, ``text``) with a benchmark (``item_id``, ``text``).

    An item's windows are its runs of ``window_words`` words, or all its words if it has fewer.
    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``hit_spans`` (their
    maximal runs, words ``start`` to ``end``, from 0 and exclusive) and ``item_ids`` (the items
    that occur, as sorted strings). A benchmark with more than ``hashes_per_scan`` windows takes
    several scans of the documents, which bounds every broadcast.

    Null and empty texts have no words, on either side. An item with a null id marks words but is
    not listed, and a repeated item is listed once. Results depend on the text alone, however long,
    so null ids and repeated rows get theirs too. An empty benchmark hits nothing, and an empty
    table gives an empty result.
    """
    hits = _find_matches_per_text(docs, benchmark, window_words, hashes_per_scan)
    counted = docs.select(pack_row(), _text_digest(), _word_count())
    checked = join_lookup(
        counted, hits, ["digest"], "left", spread_by=["row.doc_id"]
    ).select(
        "row",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return unpack_row(checked, "n_words", "n_hit", "hit_spans", "item_ids")


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int = NGRAM_SIZE
) -> DataFrame:
    """The rows in which :func:`find_contamination` hits no word, unchanged."""
    hits = _find_matches_per_text(
        docs, benchmark, window_words, HASHES_PER_SCAN
    ).select("digest")
    return unpack_row(
        join_lookup(
            _key_by_digest(docs),
            hits,
            ["digest"],
            "left_anti",
            spread_by=["row.doc_id"],
        )
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = NGRAM_SIZE
) -> DataFrame:
    """All rows, with the words that :func:`find_contamination` hits cut out of their texts."""
    packed = docs.select(pack_row(), "doc_id", "text")
    checked = find_contamination(packed, benchmark, window_words)
    between_hits = F.zip_with(
        F.array_prepend("hit_spans.end", 0),
        F.array_append("hit_spans.start", F.col("n_words").cast("int")),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    text = F.col("text")
    rest = F.when(
        F.col("n_hit") > 0, keep_word_ranges(text, _SEPARATORS, between_hits)
    ).otherwise(text)
    return unpack_row(checked.select(F.col("row").withField("text", rest).alias("row")))


def _find_matches_per_text(
    docs: DataFrame, benchmark: DataFrame, window_words: int, hashes_per_scan: int
) -> DataFrame:
    """One row for each distinct text with a verified hit; copies are merged before the shuffle."""
    windows = pin(_extract_benchmark_ngrams(benchmark, window_words))
    count, lengths = windows.agg(F.count("*"), F.collect_set(F.size("window"))).first()
    scans = max(1, math.ceil(count / hashes_per_scan))
    hashes = windows.select(F.xxhash64("window").alias("hash"))
    suspects = [
        pin(
            _find_candidate_ngrams(
                docs,
                hashes.filter(F.pmod("hash", F.lit(scans)) == scan),
                sorted(lengths),
            )
        )
        for scan in range(scans)
    ]
    verified = join_lookup(
        reduce(DataFrame.union, suspects), windows, ["window"], spread_by=["doc_id"]
    )

    covered = F.sequence("start", F.col("start") + F.size("window") - 1)
    per_text = verified.groupBy("digest").agg(
        _collect_array_union(covered).alias("hit_words"),
        _collect_array_union(F.col("item_ids")).alias("item_ids"),
    )
    following = F.transform("hit_words", lambda word: word + 1)
    spans = F.arrays_zip(
        F.array_except("hit_words", following).alias("start"),
        F.array_except(following, "hit_words").alias("end"),
    )
    n_hit = F.size("hit_words").alias("n_hit")
    return pin(per_text.select("digest", n_hit, spans.alias("hit_spans"), "item_ids"))


def _extract_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct ``window`` of words, with the ``item_ids`` that have it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _split_words().alias("words")
    )
    length = F.greatest(F.least(F.size("words"), F.lit(window_words)), F.lit(1))
    windows = _explode_start_positions(items.withColumn("length", length))
    return windows.groupBy(_slice_ngram()).agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _find_candidate_ngrams(
    docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """The documents' windows of the given lengths whose hash is among ``hashes``."""
    split = docs.select("doc_id", _text_digest(), _split_words().alias("words"))
    windows = _explode_start_positions(
        split.withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
    )
    is_listed = F.xxhash64(_slice_ngram()) == F.col("hash")
    suspects = windows.join(F.broadcast(hashes), is_listed, "left_semi")
    return suspects.select("doc_id", "digest", "start", _slice_ngram())


def _explode_start_positions(texts: DataFrame) -> DataFrame:
    last = F.size("words") - F.col("length")
    return texts.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )


def _slice_ngram() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length")).alias("window")


def _split_words() -> Column:
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _word_count() -> Column:
    return word_count(F.col("text"), _SEPARATORS).alias("n_words")


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _key_by_digest(docs: DataFrame) -> DataFrame:
    return docs.select(pack_row(), _text_digest())


def _text_digest() -> Column:
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias(
        "digest"
    )
