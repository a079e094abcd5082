"""The map file: ``name,latitude,longitude,neighbour,...`` with ``D M S`` coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.geo import is_valid_position, parse_dms, point_from_columns
from milepost.functions.text import get_field, trimmed
from milepost.operators.keyed import last_per_key
from milepost.sources.lines import get_raw_line_columns, select_with_pushdown_barrier

CITIES_SCHEMA = (
    "city_name string, line_id bigint, latitude double, longitude double, "
    "neighbours array<string>"
)


def parse_city_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into city fields and add a ``well_formed`` flag."""
    neighbours = F.transform(F.slice("fields", 4, F.size("fields")), trimmed)
    parsed_lines = select_with_pushdown_barrier(
        lines.withColumn("fields", F.split("line", ",")),
        get_field("fields", 0).alias("city_name"),
        parse_dms(get_field("fields", 1)).alias("latitude"),
        parse_dms(get_field("fields", 2)).alias("longitude"),
        F.array_remove(neighbours, "").alias("neighbours"),
        *get_raw_line_columns(lines),
    )
    is_valid = (F.col("city_name") != "") & is_valid_position(point_from_columns())
    return parsed_lines.withColumn("well_formed", is_valid.eqNullSafe(True))


def get_latest_cities(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate cities by name, keeping the last well-formed line for each."""
    valid_cities = parsed_lines.filter("well_formed").select(
        StructType.fromDDL(CITIES_SCHEMA).names
    )
    return last_per_key(valid_cities, ["city_name"], ["line_id"])
