"""Strictly typed access to JSON text.

``from_json`` coerces the number 7 to the string "7" and rejects a whole array when one element
does not match the schema. These helpers use VARIANT instead, so a value of the wrong type reads
as null without affecting other values.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import parse_epoch_seconds

_END_SENTINEL = "milepost: end of text"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default they make parsing fail.

    Spark has only a session setting for this, so every decoder sets it on the session it is given.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_variant(text: Column | str) -> Column:
    """Parse text as a VARIANT; null unless it is exactly one complete JSON value.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an
    array with a sentinel, and accepted only if the sentinel is parsed as the second element.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap_value(pair: Column) -> Column:
        is_complete = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(is_complete, F.try_variant_get(pair, "$[0]", "variant"))

    # Transforming a one-element array binds the value to a lambda variable, so it is parsed only once.
    return F.transform(F.array(wrapped), unwrap_value)[0]


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array; null for any other value."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def get_string_field(parent: Column, key: str) -> Column:
    """Return the field if it is a string, else null."""
    value, data_type = _get_field_and_type(parent, key)
    return F.when(data_type == "STRING", value.try_cast("string"))


def get_integer_field(parent: Column, key: str) -> Column:
    """Return the field if it is an integer that fits in 64 bits, else null."""
    value, data_type = _get_field_and_type(parent, key)
    return F.when(data_type == "BIGINT", value.try_cast("bigint"))


def get_double_field(parent: Column, key: str) -> Column:
    """Return the field as a double if it is numeric, else null."""
    value, data_type = _get_field_and_type(parent, key)
    return F.when(_is_numeric(data_type), value.try_cast("double"))


def get_timestamp_field(parent: Column, key: str) -> Column:
    """Return the field as a timestamp if it is an in-range number of epoch seconds, else null."""
    value, data_type = _get_field_and_type(parent, key)
    return F.when(_is_numeric(data_type), parse_epoch_seconds(value))


def get_string_array_field(parent: Column, key: str) -> Column:
    """Return the field if it is an array of strings or nulls, else null."""
    value, data_type = _get_field_and_type(parent, key)
    return F.when(
        data_type.isin("ARRAY<STRING>", "ARRAY<VOID>"), value.try_cast("array<string>")
    )


def _get_field_and_type(parent: Column, key: str) -> tuple[Column, Column]:
    value = F.try_variant_get(parent, f"$.{key}", "variant")
    return value, F.schema_of_variant(value)


def _is_numeric(data_type: Column) -> Column:
    return F.substring_index(data_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")
