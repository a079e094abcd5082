"""Parser for maintenance notice files: ``number, year, make, model, note``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import get_field, parse_int
from milepost.functions.vehicles import type_key
from milepost.sources.lines import get_raw_line_columns, select_with_pushdown_barrier


def parse_notice_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into notice fields and add a ``well_formed`` flag.

    The note is everything after the fourth comma, with whitespace and embedded commas preserved.
    """
    year = parse_int(get_field("fields", 1))
    parsed_lines = select_with_pushdown_barrier(
        lines.withColumn("fields", F.split("line", ",", 5)),
        parse_int(get_field("fields", 0)).cast("bigint").alias("notice_num"),
        type_key(year, get_field("fields", 2), get_field("fields", 3)).alias(
            "type_key"
        ),
        F.get("fields", 4).alias("note"),
        *get_raw_line_columns(lines),
    )
    has_required_fields = (
        F.isnotnull("notice_num") & F.isnotnull("type_key") & F.isnotnull("note")
    )
    return parsed_lines.withColumn("well_formed", has_required_fields)
