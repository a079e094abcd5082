"""Road network edges, strongly connected components and traffic counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import (
    planar_distance_miles,
    haversine_m,
    distance_to_segment_miles,
    point_from_columns,
)
from milepost.operators.graphs import find_strongly_connected_components
from milepost.operators.joins import join_lookup
from milepost.operators.tiles import TILE_KEY, explode_to_segment_tiles, with_tile
from milepost.storage.scratch import pin

ON_ROAD_TOLERANCE_MILES = 0.25
ROAD_KEY = ["city_a", "city_b"]


def explode_neighbours(cities: DataFrame) -> DataFrame:
    """Return one row per city and distinct neighbour, with the coordinates of both.

    The ``to_`` coordinates are null if the neighbour is not a known city.
    """
    cities = pin(cities)
    edges = cities.select(
        F.col("city_name").alias("from_city"),
        F.col("latitude").alias("from_latitude"),
        F.col("longitude").alias("from_longitude"),
        F.explode(F.array_distinct("neighbours")).alias("to_city"),
    )
    targets = cities.select("city_name", "latitude", "longitude")
    return edges.join(
        targets.toDF("to_city", "to_latitude", "to_longitude"), "to_city", "left"
    )


def build_city_edges(cities: DataFrame) -> DataFrame:
    """Return every listed edge with its length and whether its target and reverse edge exist."""
    edges = explode_neighbours(cities)
    reverse_edges = edges.select(
        F.col("to_city").alias("from_city"),
        F.col("from_city").alias("to_city"),
        F.lit(True).alias("leads_back"),
    )
    return edges.join(reverse_edges, ["from_city", "to_city"], "left").select(
        "from_city",
        "to_city",
        F.isnotnull("to_latitude").alias("is_known"),
        F.isnotnull("leads_back").alias("has_reverse"),
        haversine_m(point_from_columns("from_"), point_from_columns("to_")).alias(
            "metres"
        ),
        planar_distance_miles(
            point_from_columns("from_"), point_from_columns("to_")
        ).alias("flat_miles"),
    )


def build_directed_roads(cities: DataFrame) -> DataFrame:
    """Return the directed edges between distinct cities as ``src``, ``dst`` and ``metres``."""
    return _get_intercity_edges(cities).select(
        F.col("from_city").alias("src"),
        F.col("to_city").alias("dst"),
        haversine_m(point_from_columns("from_"), point_from_columns("to_")).alias(
            "metres"
        ),
    )


def build_road_segments(cities: DataFrame) -> DataFrame:
    """Return one row per undirected road, with ``city_a`` sorting before ``city_b``.

    ``entrances`` lists the endpoints from which the road can be entered.
    """
    fields = ("city", "latitude", "longitude")
    endpoints = [
        F.struct(*[F.col(f"{prefix}_{name}").alias(name) for name in fields])
        for prefix in ("from", "to")
    ]
    grouped_edges = _get_intercity_edges(cities).groupBy(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    segments = grouped_edges.agg(F.collect_set("from_city").alias("entrances"))
    column_names = [
        "city_a",
        "a_latitude",
        "a_longitude",
        "city_b",
        "b_latitude",
        "b_longitude",
    ]
    return pin(
        segments.select("a.*", "b.*", "entrances").toDF(*column_names, "entrances")
    )


def find_road_components(cities: DataFrame) -> DataFrame:
    """Return each city with the name and size of its strongly connected component."""
    components = find_strongly_connected_components(
        build_directed_roads(cities)
    ).withColumnRenamed("node", "city_name")
    component = F.coalesce("component", "city_name").alias("component")
    labelled = pin(
        cities.join(components, "city_name", "left").select("city_name", component)
    )
    sizes = labelled.groupBy("component").agg(F.count("*").alias("cities"))
    with_sizes = join_lookup(labelled, sizes, ["component"], spread_by=["city_name"])
    return with_sizes.select("city_name", "component", "cities")


def join_nearby_roads(
    fixes: DataFrame, roads: DataFrame, radius_miles: float
) -> DataFrame:
    """Join fixes to road segments within ``radius_miles``, adding the distance as ``off_miles``."""
    endpoints = point_from_columns("a_"), point_from_columns("b_")
    candidates = join_lookup(
        with_tile(fixes),
        pin(explode_to_segment_tiles(roads, *endpoints, radius_miles)),
        TILE_KEY,
    )
    with_distance = candidates.withColumn(
        "off_miles", distance_to_segment_miles(point_from_columns(), *endpoints)
    )
    return with_distance.filter(F.col("off_miles") <= radius_miles).drop(*TILE_KEY)


def road_traffic(
    fixes: DataFrame, roads: DataFrame, radius_miles: float = ON_ROAD_TOLERANCE_MILES
) -> DataFrame:
    """Count fixes and distinct vehicles per road segment, including segments with no traffic."""
    traffic = (
        join_nearby_roads(fixes, roads, radius_miles)
        .groupBy(ROAD_KEY)
        .agg(F.count("*").alias("fixes"), F.count_distinct("vin").alias("vehicles"))
    )
    return roads.select(ROAD_KEY).join(traffic, ROAD_KEY, "left").fillna(0)


def _get_intercity_edges(cities: DataFrame) -> DataFrame:
    resolved_edges = explode_neighbours(cities).filter(F.isnotnull("to_latitude"))
    return resolved_edges.filter(F.col("from_city") != F.col("to_city"))
