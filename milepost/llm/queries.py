"""Queries that run each operator on a full stored corpus and return an auditable report."""

import os
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.chat import format_conversations
from milepost.llm.columns import word_count
from milepost.llm.decontamination import find_contamination
from milepost.llm.jaccard_join import cluster_near_duplicates
from milepost.llm.language import fit_dictionaries, with_language
from milepost.llm.mixing import WHITE_SPACE, MixSettings, mix_sources
from milepost.llm.neighbours import find_nearest_neighbours
from milepost.llm.personal_data import PII_KINDS, with_pii_spans
from milepost.llm.sharding import assign_shards
from milepost.llm.tables import read_table
from milepost.llm.token_counts import load_merges, with_token_counts
from milepost.llm.toxicity import fit_on_documents, with_toxicity
from milepost.operators.joins import join_lookup
from milepost.storage.scratch import pin

SHARDS = 8
STANDARD_MIX = MixSettings(
    lambda sources: list(islice(cycle((5, 2, 1)), len(sources))), shards=SHARDS
)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3

# DuckDB SQL equivalent of :func:`benchmark_contamination`.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, words[start:start + 9] AS run
    FROM texts, range(1, greatest(len(words) - 8, 2)) AS starts(start)
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, start, list(word) OVER (PARTITION BY id ORDER BY start
                                       ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, item_id, unnest(range(start, start + len(run))) AS place
    FROM (SELECT id, start, ahead[:length] AS run
          FROM runs, (SELECT DISTINCT len(run) AS length FROM windows))
    JOIN windows USING (run)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 5, 2, 1."""
    size = word_count(F.col("text"), WHITE_SPACE).alias("size")
    doc_sizes = pin(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    mixed = mix_sources(doc_sizes, STANDARD_MIX, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out"))
    return with_language(
        docs, fit_dictionaries(docs.filter(~F.col("held_out")))
    ).select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_margin").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it as ChatML."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by source, language and size."""
    text_bytes = F.col("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (_byte_count() + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = assign_shards(
        docs, ["source", "lang", "size"], SHARDS, tiebreak=["doc_id", "text_crc32"]
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    merges = load_merges(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, merges).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The per-kind counts and the digest cover only unobfuscated matches. ``spans`` also includes
    the ``n_disguised`` matches found after deobfuscation.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return with_pii_spans(docs).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        (F.size("pii_spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training.

    A document with conflicting labels is treated as toxic.
    """
    held_out = _in_fold(2, of=4).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    labels = pin(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = fit_on_documents(join_lookup(docs, labels, ["doc_id"], spread_by=["text"]))
    score = F.col("toxicity").alias("score")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return with_toxicity(docs, model).select("doc_id", held_out, score, predicted)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using a deterministic hash of ``doc_id``. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _byte_count() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
