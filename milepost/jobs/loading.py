"""Load the lookup tables: cities, areas and vehicles."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.geofence import audit_areas, is_valid_area
from milepost.operators.registry import upsert_vehicles, with_type_key
from milepost.sources.areas import AREAS_SCHEMA, read_areas
from milepost.sources.cities import CITIES_SCHEMA, get_latest_cities, parse_city_lines
from milepost.sources.lines import (
    REJECTED_LINES_SCHEMA,
    get_malformed_lines,
    read_lines,
)
from milepost.sources.notices import parse_notice_lines
from milepost.sources.registry import (
    VEHICLES_SCHEMA,
    VehicleSource,
    parse_vin_lines,
    read_registry,
    require_unique_vins,
)
from milepost.storage.location import Location
from milepost.storage.scratch import pin
from milepost.storage.tables import VersionedTable

_UNBOUNDED = 2**31
_FIELD_COUNTS = {
    "cities": range(3, _UNBOUNDED),
    "vehicles": range(4, 5),
    "notices": range(5, _UNBOUNDED),
    "console": range(1, _UNBOUNDED),
}

_log = logging.getLogger(__name__)


def city_table(home: Location) -> VersionedTable:
    """Return the table of cities that can dispatch assistance, with their neighbours."""
    return VersionedTable(home / "cities", CITIES_SCHEMA)


def area_table(home: Location) -> VersionedTable:
    """Return the table of valid areas of interest."""
    return VersionedTable(home / "areas", f"{AREAS_SCHEMA}, vins array<string>")


def vehicle_table(home: Location) -> VersionedTable:
    """Return the table that stores a copy of the vehicle registry."""
    return VersionedTable(home / "vehicles", f"{VEHICLES_SCHEMA}, type_key string")


def rejected_lines_table(home: Location, source: str) -> VersionedTable:
    """Return the table of lines rejected by the latest load of a source."""
    return VersionedTable(home / "quarantine" / source, REJECTED_LINES_SCHEMA)


def quarantine_malformed_lines(
    parsed: DataFrame, home: Location, source: str
) -> DataFrame:
    """Quarantine the malformed lines and return the valid ones."""
    quarantined = rejected_lines_table(home, source).replace(
        _get_malformed_lines(parsed, source)
    )
    _log.info("quarantined %d lines of %s", quarantined.count(), source)
    return parsed.filter("well_formed").drop("file_name")


def validate_files(
    spark: SparkSession, map_file: str, vin_file: str, notice_folder: str
) -> DataFrame:
    """Return the lines that a load would quarantine, with their ``source``. Writes nothing."""
    parsed = {
        "cities": parse_city_lines(read_lines(spark, map_file, "map file")),
        "vehicles": parse_vin_lines(read_lines(spark, vin_file, "registry file")),
        "notices": parse_notice_lines(
            read_lines(spark, notice_folder, "notice folder")
        ),
    }
    rejected = [
        _get_malformed_lines(lines, source).select(F.lit(source).alias("source"), "*")
        for source, lines in parsed.items()
    ]
    return reduce(DataFrame.unionByName, rejected)


def load_cities(map_file: str | None, home: Location) -> DataFrame:
    """Load a map file into the city table and return the cities."""
    parsed = parse_city_lines(read_lines(home.spark, map_file, "map file"))
    return city_table(home).replace(
        get_latest_cities(quarantine_malformed_lines(parsed, home, "cities"))
    )


def load_areas(source: str | None, home: Location) -> DataFrame:
    """Store the valid areas, each with an empty ``vins`` array, and return an audit of all areas."""
    areas = read_areas(home.spark, source)
    empty_vins = F.array().cast("array<string>")
    area_table(home).replace(
        areas.filter(is_valid_area()).withColumn("vins", empty_vins)
    )
    return audit_areas(areas)


def extract_registry(vehicle_source: VehicleSource, home: Location) -> DataFrame:
    """Replace the stored registry with a validated copy of its source, which is read only once."""
    vehicles = pin(read_registry(home.spark, vehicle_source))
    require_unique_vins(vehicles)
    return vehicle_table(home).replace(with_type_key(vehicles))


def load_vin_file(
    vin_file: str | None, home: Location, vehicle_source: VehicleSource = None
) -> DataFrame:
    """Upsert a registry file into the stored registry, or into a fresh copy of a source.

    Returns every vehicle with its upsert outcome.
    """
    parsed = parse_vin_lines(read_lines(home.spark, vin_file, "registry file"))
    table = vehicle_table(home)
    vehicles = (
        read_registry(home.spark, vehicle_source) if vehicle_source else table.read()
    )
    merged = pin(
        upsert_vehicles(vehicles, quarantine_malformed_lines(parsed, home, "vehicles"))
    )
    table.replace(with_type_key(merged))
    return merged


def _get_malformed_lines(parsed: DataFrame, source: str) -> DataFrame:
    """Return the malformed lines of a source. Blank lines are allowed only in map files."""
    rejected = get_malformed_lines(parsed, _FIELD_COUNTS[source])
    return (
        rejected.filter(F.col("reason") != "blank") if source == "cities" else rejected
    )
