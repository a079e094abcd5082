"""Shortest routes over a directed road graph with ``src``, ``dst`` and ``metres`` edge columns."""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from milepost.operators.joins import collect_if_small, join_lookup
from milepost.operators.keyed import first_per_key
from milepost.session import get_shuffle_partitions
from milepost.storage.scratch import pin

CITY_PAIR_KEY = ["from_city", "to_city"]

_ROUTES_SCHEMA = "from_city string, to_city string, road_m double, route array<string>"


def route_plans(plans: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each plan's shortest ``route`` and its ``road_m``; both are null if no route exists.

    Each distinct city pair is solved once, regardless of how many plans share it.
    """
    plans = pin(plans.select("plan_id", *CITY_PAIR_KEY))
    routes = pin(find_shortest_routes(plans.select(CITY_PAIR_KEY).distinct(), roads))
    routed_plans = join_lookup(
        plans, routes, CITY_PAIR_KEY, "left", spread_by=["plan_id"]
    )
    return routed_plans.select("plan_id", "road_m", "route")


def find_shortest_routes(city_pairs: DataFrame, roads: DataFrame) -> DataFrame:
    """Find a shortest route for each distinct city pair, omitting unreachable pairs.

    If the graph fits within the broadcast limit, run Dijkstra from all origins in parallel.
    Otherwise, use distributed Bellman-Ford, which extends routes by one edge per join.
    """
    local_roads = collect_if_small(roads.select("src", "dst", "metres"))
    if local_roads is None:
        return _run_bellman_ford(city_pairs, pin(roads))
    return _run_dijkstra_per_origin(city_pairs, local_roads)


def _run_dijkstra_per_origin(city_pairs: DataFrame, roads: list[Row]) -> DataFrame:
    adjacency = defaultdict(list)
    for src, dst, metres in roads:
        adjacency[src].append((dst, metres))
    spark = city_pairs.sparkSession
    broadcast_adjacency = spark.sparkContext.broadcast(dict(adjacency))

    def find_routes_from_origin(group: pa.Table) -> pa.Table:
        origin = group["from_city"][0].as_py()
        routes = dijkstra(
            broadcast_adjacency.value, origin, set(group["to_city"].to_pylist())
        )
        return pa.table(
            {
                "from_city": pa.array([origin] * len(routes), pa.string()),
                "to_city": pa.array([route[-1] for _, route in routes], pa.string()),
                "road_m": pa.array([metres for metres, _ in routes], pa.float64()),
                "route": pa.array(
                    [route for _, route in routes], pa.list_(pa.string())
                ),
            }
        )

    # Groups are small but CPU-intensive; an explicit partition count prevents AQE coalescing.
    repartitioned = city_pairs.repartition(get_shuffle_partitions(spark), "from_city")
    return repartitioned.groupBy("from_city").applyInArrow(
        find_routes_from_origin, _ROUTES_SCHEMA
    )


def dijkstra(
    adjacency: dict, origin: str, targets: set[str]
) -> list[tuple[float, list[str]]]:
    """Return a shortest ``(distance, route)`` per reachable target, stopping once all are found."""
    predecessors, routes = {}, []
    frontier = [(0.0, origin, origin)]
    while frontier and len(routes) < len(targets):
        distance_m, city, previous = heapq.heappop(frontier)
        if city in predecessors:
            continue
        predecessors[city] = previous
        if city in targets:
            route = [city]
            while route[-1] != origin:
                route.append(predecessors[route[-1]])
            routes.append((distance_m, route[::-1]))
        for neighbour, edge_m in adjacency.get(city, ()):
            if neighbour not in predecessors:
                heapq.heappush(frontier, (distance_m + edge_m, neighbour, city))
    return routes


def _run_bellman_ford(city_pairs: DataFrame, roads: DataFrame) -> DataFrame:
    """Relax edges from the routes that improved in the previous iteration, until convergence."""
    origin = F.col("from_city")
    best_routes = (
        city_pairs.select(origin)
        .distinct()
        .select(
            origin,
            origin.alias("to_city"),
            F.lit(0.0).alias("road_m"),
            F.array(origin).alias("route"),
            F.lit(True).alias("is_new"),
        )
    )
    while not (frontier := best_routes.filter("is_new")).isEmpty():
        extended_routes = frontier.join(roads, F.col("to_city") == F.col("src")).select(
            origin,
            F.col("dst").alias("to_city"),
            (F.col("road_m") + F.col("metres")).alias("road_m"),
            F.array_append("route", F.col("dst")).alias("route"),
            "is_new",
        )
        # Break ties in favour of existing routes so that zero-length edges cannot cause cycles.
        candidates = best_routes.withColumn("is_new", F.lit(False)).unionByName(
            extended_routes
        )
        best_routes = pin(
            first_per_key(candidates, CITY_PAIR_KEY, ["road_m", "is_new"])
        )
    return best_routes.join(city_pairs, CITY_PAIR_KEY, "left_semi").drop("is_new")
