"""Helpers for reading line-oriented files and quarantining malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from milepost.functions.text import trimmed
from milepost.operators.ordering import Ordering
from milepost.storage.location import require_input
from milepost.storage.scratch import pin

LINES_SCHEMA = "line_id bigint, line string"
REJECTED_LINES_SCHEMA = f"{LINES_SCHEMA}, file_name string, reason string"

# Columns that parsers pass through for error reporting.
RAW_LINE_COLUMNS = ["line_id", "line", "file_name"]


def read_lines(spark: SparkSession, path: str | None, input_name: str) -> DataFrame:
    """Read ``line_id``, ``line`` and ``file_name`` from a text file or, recursively, a directory.

    Lines are numbered from 1 across all files, in file path order. A path that ends in
    ``.parquet`` is assumed to contain lines that are already numbered.
    """
    path = require_input(spark, path, input_name)
    if path.rstrip("/").endswith(".parquet"):
        parquet_df = spark.read.schema(f"{LINES_SCHEMA}, file_name string").parquet(
            path
        )
        return parquet_df.fillna(path.rstrip("/").rpartition("/")[2], ["file_name"])
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_with_metadata = pin(
        text_df.select(
            F.col("value").alias("line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("read_no"),
        )
    )
    ordering = Ordering.fit(
        lines_with_metadata, by=["file_path", "file_block_start", "read_no"]
    )
    numbered_lines = ordering.with_row_number(lines_with_metadata, "line_id")
    return numbered_lines.select(
        "line_id", "line", F.col("file_path").alias("file_name")
    )


def build_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Return a stream reader that defers newer files once a micro-batch reaches ``batch_bytes``, if set."""
    reader = spark.readStream
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def get_raw_line_columns(lines: DataFrame) -> list[str]:
    """Return the :data:`RAW_LINE_COLUMNS` that are present in ``lines``."""
    return [name for name in RAW_LINE_COLUMNS if name in lines.columns]


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions while blocking predicate pushdown through them.

    The optimizer would otherwise inline each expression into every downstream filter on its
    column. It cannot push those filters through a generator, so each is evaluated once per row.
    """
    return df.select(*columns).select(F.inline(F.array(F.struct("*"))))


def get_malformed_lines(parsed_lines: DataFrame, field_counts: range) -> DataFrame:
    """Return the lines not flagged ``well_formed``, each with a rejection ``reason``."""
    has_valid_field_count = F.size(F.split("line", ",")).between(
        field_counts.start, field_counts.stop - 1
    )
    reason = F.when(trimmed("line") == "", "blank").when(
        has_valid_field_count, "bad_value"
    )
    malformed_lines = parsed_lines.filter(~F.col("well_formed"))
    return malformed_lines.select(
        *get_raw_line_columns(parsed_lines),
        reason.otherwise("bad_shape").alias("reason"),
    )
