"""Read a corpus stored as a directory of named Parquet tables."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    * ``documents``: doc_id, text, lang, source, n_chars
    * ``labels``: doc_id, toxic
    * ``benchmark``: item_id, text
    * ``conversations``: conv_id, turn, role, text
    * ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
