"""Areas of interest: named latitude/longitude bounding boxes, in degrees."""

from pyspark.sql import DataFrame, SparkSession

from milepost.storage.location import require_input

AREAS_SCHEMA = (
    "area_name string, min_latitude double, max_latitude double, "
    "min_longitude double, max_longitude double"
)

# Areas to monitor when no area table is provided.
DEFAULT_AREAS = [
    ("Indianapolis", 39.5, 40.5, -87.0, -85.0),
    ("Memphis", 34.2, 36.0, -91.0, -89.0),
    ("Charlotte", 35.0, 36.0, -82.5, -80.0),
]


def read_areas(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read areas from a Parquet table, or return the defaults if ``path`` is None."""
    if path is None:
        return spark.createDataFrame(DEFAULT_AREAS, AREAS_SCHEMA)
    return spark.read.schema(AREAS_SCHEMA).parquet(
        require_input(spark, path, "area table")
    )
