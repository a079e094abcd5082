"""Helpers for building small test inputs. All vehicles, places and texts are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.sources.journal import PINGS_SCHEMA
from milepost.sources.tables import SCHEMAS

START = datetime(2024, 11, 2, 12, tzinfo=UTC)

# Measured along a meridian of the library's spherical Earth model.
METRES_PER_DEGREE = 111_194.92664455873


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples. Parsing the DDL schema requires an active Spark session."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples. Missing trailing values are null."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def numbered(rows: list) -> list[tuple]:
    """Prepend a 1-based row number to each tuple or scalar value."""
    return [
        (n, *row) if isinstance(row, tuple) else (n, row)
        for n, row in enumerate(rows, 1)
    ]


def make_ping(
    vin: str,
    seconds: float,
    latitude: float | None = 35.0,
    longitude: float | None = -85.0,
    codes: list | None = None,
    delay: float = 1,
) -> tuple:
    """Build a journal row without its ``journal_no``."""
    return vin, at(seconds + delay), at(seconds), latitude, longitude, 0, codes


def journal(spark: SparkSession, pings: list[tuple]) -> DataFrame:
    """Build a journal DataFrame from pings, numbered in input order."""
    return make_df(spark, numbered(pings), PINGS_SCHEMA)


def make_northbound_pings(
    vin: str, start_s: float, count: int, speed_mps: float, offset_m: float = 0
) -> list[tuple]:
    """Build pings 30 seconds apart, heading due north from ``offset_m`` metres past latitude 35."""
    return [
        make_ping(
            vin,
            start_s + 30 * n,
            35 + (offset_m + 30 * n * speed_mps) / METRES_PER_DEGREE,
        )
        for n in range(count)
    ]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
