"""Readers for the ping journal, a Parquet directory of all position updates in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.lines import build_file_stream_reader
from milepost.storage.location import require_input

PINGS_SCHEMA = (
    "journal_no bigint, vin string, received_at timestamp, ping_time timestamp, "
    "latitude double, longitude double, seq bigint, obd_codes array<string>"
)

# Ingestion also records each ping's source feed and its position in that feed.
INGESTED_PINGS_SCHEMA = f"{PINGS_SCHEMA}, feed string, record_id bigint, element_no int"


def stream_journal(
    spark: SparkSession,
    path: str,
    schema: str = PINGS_SCHEMA,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the journal as a stream, picking up new files in ``path`` and its subdirectories."""
    reader = (
        build_file_stream_reader(spark, batch_bytes)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(require_input(spark, path, "ping journal"))


def read_journal(
    spark: SparkSession, path: str, schema: str = PINGS_SCHEMA
) -> DataFrame:
    """Read the journal's current contents as a batch DataFrame."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(require_input(spark, path, "ping journal"))
