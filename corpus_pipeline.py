"""Build training shards from raw documents: identify language, deduplicate, decontaminate, mix, shard.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages but
the last preserve their input columns, regardless of name. See each stage's operator for how it
handles nulls, ties, duplicate rows and empty or very long texts. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.columns import unpack_row, pack_row
from milepost.llm.decontamination import drop_contaminated_documents
from milepost.llm.jaccard_join import remove_near_duplicates
from milepost.llm.language import fit_dictionaries, with_language
from milepost.llm.mixing import build_mixed_corpus
from milepost.llm.queries import SHARDS, STANDARD_MIX
from milepost.llm.sharding import assign_shards
from milepost.llm.tables import read_table
from milepost.storage.scratch import pin


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages."""
    classified = with_language(docs.select(pack_row(), "text"), fit_dictionaries(docs))
    return unpack_row(classified.filter(~F.col("lang_rejected")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, truncating at most one document per source."""
    return build_mixed_corpus(docs, STANDARD_MIX).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by source, language and size."""
    size = F.octet_length("text") + 1
    return assign_shards(
        docs, ["source", "lang", size], SHARDS, size, tiebreak=["doc_id", "text"]
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs
