"""JSON serialization of vehicle entries, used to persist and exchange the state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions import json_values
from milepost.functions.clock import from_epoch_seconds, to_epoch_seconds
from milepost.sources.lines import select_with_pushdown_barrier
from milepost.storage.location import require_input

DOCUMENTS_SCHEMA = "vin string, doc string"
ENTRY_SCHEMA = (
    "vin string, latitude double, longitude double, ping_time timestamp, seq bigint, "
    "obd_codes array<string>, status string, note string"
)
_PING_DOCUMENT_SCHEMA = (
    "latitude double, longitude double, time decimal(20,6), sequence bigint, "
    "obd_codes array<string>"
)


def read_entries(spark: SparkSession, path: str | None) -> DataFrame:
    """Read and decode entries from a Parquet table with ``vin`` and ``doc`` columns."""
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        require_input(spark, path, "vehicle state")
    )
    return decode_entries(documents)


def decode_entries(documents: DataFrame) -> DataFrame:
    """Parse JSON documents from any producer into typed columns, followed by the raw ``doc``.

    Fields that are missing or have the wrong type are null, as are all fields of a malformed
    document. The ``vin`` column identifies the vehicle; any VIN in the document is ignored.
    """
    json_values.allow_duplicate_keys(documents.sparkSession)
    parsed = select_with_pushdown_barrier(
        documents, "vin", "doc", json_values.parse_variant("doc").alias("value")
    )
    value = F.col("value")
    return parsed.select(
        "vin",
        json_values.get_double_field(value, "latitude").alias("latitude"),
        json_values.get_double_field(value, "longitude").alias("longitude"),
        json_values.get_timestamp_field(value, "time").alias("ping_time"),
        json_values.get_integer_field(value, "sequence").alias("seq"),
        json_values.get_string_array_field(value, "obd_codes").alias("obd_codes"),
        json_values.get_string_field(value, "status").alias("status"),
        json_values.get_string_field(value, "note").alias("note"),
        "doc",
    )


def ping_to_json(*extra_fields: str) -> Column:
    """Serialize the row's ping as a JSON object, omitting null, NaN and infinite values."""
    coordinates = [
        F.when(F.abs(name) < float("inf"), F.col(name)).alias(name)
        for name in ("latitude", "longitude")
    ]
    fields = F.struct(
        "vin",
        *coordinates,
        to_epoch_seconds("ping_time").alias("time"),
        F.col("seq").alias("sequence"),
        "obd_codes",
        *extra_fields,
    )
    return F.to_json(fields, {"ignoreNullFields": "true"})


def entry_to_json() -> Column:
    """Serialize a full entry, including status and note, as a JSON object."""
    return ping_to_json("status", "note")


def with_document_fields(documents: DataFrame) -> DataFrame:
    """Add the ping columns parsed from a ``doc`` written by :func:`ping_to_json`."""
    return documents.withColumn(
        "fields", F.from_json("doc", _PING_DOCUMENT_SCHEMA)
    ).select(
        *documents.columns,
        "fields.latitude",
        "fields.longitude",
        from_epoch_seconds(F.col("fields.time")).alias("ping_time"),
        F.col("fields.sequence").alias("seq"),
        "fields.obd_codes",
    )
