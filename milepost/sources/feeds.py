"""Decoders that normalize the two GPS feeds to a common schema.

Alpha sends lines of ``vin,latitude,longitude,time``. Beta responds to polls with JSON arrays whose
elements also include a sequence number and OBD codes. Decoding never fails: an invalid record
keeps its ``raw`` text and gets a rejection ``reason``. Supports batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import json_values
from milepost.functions.clock import parse_epoch_seconds
from milepost.functions.geo import is_valid_position, point_from_columns
from milepost.functions.text import get_field, is_number, parse_double
from milepost.sources.lines import select_with_pushdown_barrier

ALPHA_LINES_SCHEMA = "line_id bigint, file_name string, line string"
BETA_PAGES_SCHEMA = "poll_id bigint, polled_at timestamp, since_seq bigint, body string"
FEED_PINGS_SCHEMA = (
    "feed string, record_id bigint, element_no int, vin string, ping_time timestamp, "
    "latitude double, longitude double, seq bigint, obd_codes array<string>"
)
QUARANTINE_SCHEMA = (
    "feed string, record_id bigint, element_no int, reason string, raw string"
)

# Sort key for the order in which a single feed sent its records.
FEED_ORDER = ["record_id", "element_no"]

# Sentinel element number for a record that represents an entire malformed page.
WHOLE_BODY_ELEMENT_NO = -1

_ALPHA_FIELDS = ["vin", "latitude", "longitude", "time"]


def decode_alpha(lines: DataFrame) -> DataFrame:
    """Decode each Alpha line into one record. Alpha has no sequence numbers or OBD codes.

    Lines are identified either by ``line_id`` or by ``upload`` and ``line_no`` within that upload.
    """
    order_columns = (
        ["line_id", F.lit(0)] if "line_id" in lines.columns else ["upload", "line_no"]
    )
    lines = lines.select(*order_columns, "line").toDF(*FEED_ORDER, "line")
    fields = F.split("line", ",", 5)
    raw_fields = {
        name: get_field(fields, index) for index, name in enumerate(_ALPHA_FIELDS)
    }
    records = select_with_pushdown_barrier(
        lines.withColumns({**raw_fields, "field_count": F.size(fields)}),
        *FEED_ORDER,
        "vin",
        F.when(is_number(F.col("time")), parse_epoch_seconds(F.col("time"))).alias(
            "ping_time"
        ),
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
        F.lit(0).cast("bigint").alias("seq"),
        F.lit(None).cast("array<string>").alias("obd_codes"),
        "field_count",
        "line",
    )
    return _validate_records(
        records, "alpha", F.col("field_count") >= len(_ALPHA_FIELDS), F.col("line")
    )


def decode_beta(pages: DataFrame) -> DataFrame:
    """Decode each Beta page into one record per element, or one rejected record if not a JSON array."""
    json_values.allow_duplicate_keys(pages.sparkSession)
    is_malformed = F.isnull("elements")
    element = F.col("element")
    parsed_pages = pages.withColumn(
        "elements", json_values.get_array_elements(json_values.parse_variant("body"))
    )
    # Null out the body of valid pages before exploding to avoid copying it to every element.
    pruned_pages = parsed_pages.withColumns(
        {
            "body": F.when(is_malformed, F.col("body")),
            "stand_in": F.when(is_malformed, WHOLE_BODY_ELEMENT_NO),
        }
    )
    exploded = pruned_pages.select(
        "*", F.posexplode_outer("elements").alias("place", "element")
    )
    numbered_elements = exploded.withColumn(
        "element_no", F.coalesce("place", "stand_in")
    )
    records = select_with_pushdown_barrier(
        numbered_elements.filter(F.isnotnull("element_no")),
        F.col("poll_id").alias("record_id"),
        "element_no",
        json_values.get_string_field(element, "vin").alias("vin"),
        json_values.get_timestamp_field(element, "time").alias("ping_time"),
        json_values.get_double_field(element, "latitude").alias("latitude"),
        json_values.get_double_field(element, "longitude").alias("longitude"),
        json_values.get_integer_field(element, "sequence").alias("seq"),
        json_values.get_string_array_field(element, "obd_codes").alias("obd_codes"),
        "element",
        "body",
    )
    # Only an object can have a vin, so the expensive is_object check is usually short-circuited.
    has_valid_structure = F.col("vin").isNotNull() | json_values.is_object(element)
    return _validate_records(
        records, "beta", has_valid_structure, F.coalesce("body", F.to_json(element))
    )


def decode_feeds(alpha_lines: DataFrame, beta_pages: DataFrame) -> DataFrame:
    """Decode both feeds and union their records."""
    return decode_alpha(alpha_lines).unionByName(decode_beta(beta_pages))


def get_valid_pings(records: DataFrame) -> DataFrame:
    """Return the valid records as pings."""
    return records.filter(F.col("reason").isNull()).drop("reason", "raw")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records, each with its first rejection reason and raw text."""
    return records.filter(F.col("reason").isNotNull()).select(
        "feed", *FEED_ORDER, "reason", "raw"
    )


def _validate_records(
    records: DataFrame, feed: str, has_valid_structure: Column, raw_text: Column
) -> DataFrame:
    checks = {
        "bad_body": F.col("element_no") != WHOLE_BODY_ELEMENT_NO,
        "bad_shape": has_valid_structure,
        "bad_vin": F.col("vin") != "",
        "bad_position": is_valid_position(point_from_columns()),
        "bad_time": F.col("ping_time").isNotNull(),
        "bad_sequence": F.col("seq") >= 0,
    }
    reason = F.coalesce(
        *[F.when(~is_valid.eqNullSafe(True), code) for code, is_valid in checks.items()]
    )
    return records.withColumn("reason", reason).select(
        F.lit(feed).alias("feed"),
        *FEED_ORDER,
        "vin",
        "ping_time",
        "latitude",
        "longitude",
        "seq",
        "obd_codes",
        "reason",
        F.when(F.col("reason").isNotNull(), raw_text).alias("raw"),
    )
