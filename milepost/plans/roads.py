"""Plans for analysing the road network and planned routes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.models.travel_time import TravelTimeModel, observed_drives
from milepost.operators import roads, routes
from milepost.operators.matching import match_roads
from milepost.operators.routing import route_plans
from milepost.operators.tracks import Tracks, extract_fixes
from milepost.sources.tables import FleetTables
from milepost.storage.scratch import pin

# Travel time model cutoff: train on plans that depart before this time and predict the rest.
PREDICT_DRIVES_FROM = datetime(2024, 11, 4, 12, tzinfo=UTC)


def city_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road graph's edges with their lengths, flagging unknown targets and one-way roads."""
    return roads.build_city_edges(FleetTables(spark, data_dir).cities())


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find components of mutually reachable cities to reveal disconnected subgraphs and dead ends."""
    return roads.find_road_components(FleetTables(spark, data_dir).cities())


def road_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet traffic per road segment."""
    tables = FleetTables(spark, data_dir)
    return roads.road_traffic(
        extract_fixes(tables["pings"]), roads.build_road_segments(tables.cities())
    )


def map_match_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each vehicle's track to the most likely sequence of roads."""
    tables = FleetTables(spark, data_dir)
    return match_roads(Tracks.of_pings(tables["pings"]), tables.cities())


def city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route plan's origin and destination coordinates and the distance between them."""
    tables = FleetTables(spark, data_dir)
    return routes.compute_plan_distances(tables["route_plans"], tables.cities())


def road_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest road route for each plan between two known cities."""
    tables = FleetTables(spark, data_dir)
    cities = tables.cities()
    plans = routes.with_endpoint_coordinates(tables["route_plans"], cities).dropna(
        subset=routes.ENDPOINT_COLUMNS
    )
    return route_plans(plans, roads.build_directed_roads(cities))


def route_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each planned drive's expected positions at 30-second intervals."""
    return routes.densify(_load_feasible_plans(FleetTables(spark, data_dir)))


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's deviation from its planned route."""
    tables = FleetTables(spark, data_dir)
    return routes.compute_route_deviation(_load_feasible_plans(tables), tables["pings"])


def travel_time_model(
    spark: SparkSession, data_dir: str, predict_from: datetime = PREDICT_DRIVES_FROM
) -> DataFrame:
    """Train on plans that depart before ``predict_from`` and predict travel times for the rest."""
    tables = FleetTables(spark, data_dir)
    drives = pin(observed_drives(_load_feasible_plans(tables), tables["pings"]))
    is_training = F.col("leave_at") < predict_from
    predictions = TravelTimeModel.fit(drives.filter(is_training)).predict(
        drives.filter(~is_training)
    )
    return predictions.select("plan_id", "nominal_s", "actual_s", "predicted_s")


def _load_feasible_plans(tables: FleetTables) -> DataFrame:
    return routes.feasible_plans(tables["route_plans"], tables.cities())
