"""Read the vehicle registry from JDBC or Parquet, and parse its update files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.text import get_field, parse_int
from milepost.sources.lines import get_raw_line_columns, select_with_pushdown_barrier
from milepost.storage.location import require_input

_COLUMN_TYPES = {
    "vin": "string",
    "model_year": "int",
    "make": "string",
    "model": "string",
}
VEHICLES_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())


class RegistryError(ValueError):
    """The vehicle source does not hold a usable registry."""


@dataclass(frozen=True)
class Registry:
    """A ``jdbc:`` URL or Parquet path. ``table`` and ``properties`` only apply to JDBC."""

    source: str | None
    table: str = "vehicles"
    properties: dict[str, str] | None = None


VehicleSource = Registry | str | None


def read_registry(spark: SparkSession, source: VehicleSource) -> DataFrame:
    """Read the registry and validate its schema, accepting ``year`` for ``model_year``."""
    registry = source if isinstance(source, Registry) else Registry(source)
    if registry.source and registry.source.startswith("jdbc:"):
        vehicles = spark.read.jdbc(
            registry.source,
            registry.table,
            predicates=vin_partition_predicates(),
            properties=registry.properties,
        )
    else:
        vehicles = spark.read.parquet(
            require_input(spark, registry.source, "vehicle source")
        )
    vehicles = vehicles.toDF(*[name.lower() for name in vehicles.columns])
    if "model_year" not in vehicles.columns:
        vehicles = vehicles.withColumnRenamed("year", "model_year")
    dtypes = dict(vehicles.dtypes)
    for name, dtype in _COLUMN_TYPES.items():
        if dtypes.get(name) != dtype:
            raise RegistryError(
                f"column {name} must be {dtype}, not {dtypes.get(name, 'absent')}"
            )
    return vehicles.select(*_COLUMN_TYPES)


def vin_partition_predicates() -> list[str]:
    """Return SQL predicates that partition a JDBC read by the last digit of the VIN.

    Serial numbers are evenly distributed, whereas model years are skewed. Every row matches
    exactly one predicate.
    """
    digit_predicates = [f"vin LIKE '%{digit}'" for digit in range(10)]
    return [*digit_predicates, f"vin IS NULL OR NOT ({' OR '.join(digit_predicates)})"]


def require_unique_vins(vehicles: DataFrame) -> None:
    """Raise ``RegistryError`` if any ``vin`` is null or duplicated."""
    counts = vehicles.groupBy("vin").count()
    violation = counts.filter(F.col("vin").isNull() | (F.col("count") > 1)).first()
    if violation:
        raise RegistryError(
            f"vin is no key: {violation['count']} rows have vin {violation.vin!r}"
        )


def parse_vin_lines(lines: DataFrame) -> DataFrame:
    """Every ``vin,year,make,model`` line with its fields and whether it is ``well_formed``."""
    parsed = select_with_pushdown_barrier(
        lines.withColumn("fields", F.split("line", ",", 5)),
        get_field("fields", 0).alias("vin"),
        F.when(F.size("fields") == 4, parse_int(get_field("fields", 1))).alias(
            "model_year"
        ),
        get_field("fields", 2).alias("make"),
        get_field("fields", 3).alias("model"),
        *get_raw_line_columns(lines),
    )
    return parsed.withColumn(
        "well_formed", (F.col("vin") != "") & F.isnotnull("model_year")
    )
