"""Plans for geospatial analysis of vehicle positions by city, area and grid cell."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import loading
from milepost.jobs.archive import store_vehicle_sketches
from milepost.models.depots import place_depots
from milepost.operators import convoys, geofence, grid
from milepost.operators.nearest import CityIndex
from milepost.operators.tracks import FIX_KEY, Tracks, extract_fixes
from milepost.sources.tables import FleetTables
from milepost.storage.scratch import scratch_folder


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city table from the map file."""
    map_path = FleetTables(spark, data_dir).path("city_lines")
    return loading.load_cities(map_path, scratch_folder(spark))


def load_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the areas of interest, reporting each one's bounding box validity and overlaps."""
    return loading.load_areas(
        FleetTables(spark, data_dir).path("areas"), scratch_folder(spark)
    )


def nearest_city_per_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each GPS fix with its nearest city."""
    tables = FleetTables(spark, data_dir)
    labelled_fixes = CityIndex(tables.cities()).label(extract_fixes(tables["pings"]))
    return labelled_fixes.select(*FIX_KEY, "city_name", "distance_m")


def area_of_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each GPS fix with the area of interest that contains it."""
    tables = FleetTables(spark, data_dir)
    labelled_fixes = geofence.AreaIndex(tables["areas"]).label(
        extract_fixes(tables["pings"])
    )
    return labelled_fixes.select(*FIX_KEY, "area_name", "area_count")


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit to an area of interest, with its dwell time."""
    tables = FleetTables(spark, data_dir)
    return geofence.find_area_visits(Tracks.of_pings(tables["pings"]), tables["areas"])


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin-destination flows between consecutively visited areas of interest."""
    tables = FleetTables(spark, data_dir)
    return geofence.compute_area_flows(
        Tracks.of_pings(tables["pings"]), tables["areas"]
    )


def area_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's peak concurrent vehicle count and when it occurred."""
    tables = FleetTables(spark, data_dir)
    return geofence.compute_peak_occupancy(
        Tracks.of_pings(tables["pings"]), tables["areas"]
    )


def grid_cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GPS fixes and vehicles per grid cell at three zoom levels."""
    return grid.compute_cell_activity(
        extract_fixes(FleetTables(spark, data_dir)["pings"])
    )


def approx_vehicles_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct vehicle counts per grid cell from stored sketches."""
    pings = FleetTables(spark, data_dir)["pings"]
    return grid.estimate_distinct_vehicles(
        store_vehicle_sketches(pings, scratch_folder(spark))
    )


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles that travel together, linked directly or transitively."""
    return convoys.convoy_groups(extract_fixes(FleetTables(spark, data_dir)["pings"]))


def help_depot_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twelve roadside assistance depots from fleet positions and find each vehicle's nearest."""
    return place_depots(FleetTables(spark, data_dir).entries())
