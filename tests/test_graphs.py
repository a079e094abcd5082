"""Test graph components, routes and convoys against brute-force Python implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from milepost.operators.convoys import convoy_groups
from milepost.operators.graphs import (
    find_connected_components,
    find_strongly_connected_components,
)
from milepost.operators.routing import find_shortest_routes
from milepost.plans import roads
from tests.building import make_df, journal, make_ping
from tests.comparing import collect_records, fetch_sql_rows, values

EDGE_SCHEMA = "src int, dst int"


def find_reachable_nodes(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    reachable = {node: {node} for edge in edges for node in edge}
    while pending_edges := [
        (a, b) for a, b in edges if not reachable[b] <= reachable[a]
    ]:
        for a, b in pending_edges:
            reachable[a] |= reachable[b]
    return reachable


def undirected_groups(edges):
    return find_reachable_nodes([*edges, *[(b, a) for a, b in edges]])


def shortest_path_lengths(lengths, origin):
    dist = defaultdict(lambda: math.inf, {origin: 0.0})
    while updates := [
        (b, dist[a] + m) for (a, b), m in lengths.items() if dist[a] + m < dist[b]
    ]:
        for city, metres in updates:
            dist[city] = min(dist[city], metres)
    return dist


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("tasks", [1, 5])
def test_connected_components_on_chains_stars_and_random_edges(spark, tasks):
    rng = random.Random(5)
    edges = [*pairwise(range(150)), *[(999, n) for n in range(200, 260)], (500, 500)]
    edges += [tuple(rng.sample(range(300, 420), 2)) for _ in range(70)]
    expected = {node: min(group) for node, group in undirected_groups(edges).items()}
    edges_df = make_df(spark, edges, EDGE_SCHEMA).repartition(tasks)
    assert dict(values(find_connected_components(edges_df))) == expected


def test_strongly_connected_components_on_cycles_chains_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(30)),
        (29, 0),
        (5, 40),
        *pairwise(range(40, 48)),
        (47, 100),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(100, 125), 2)) for _ in range(40)]
    reachable = find_reachable_nodes(edges)
    expected = {
        node: min(n for n in reachable[node] if node in reachable[n])
        for node in reachable
    }
    assert (
        dict(
            values(
                find_strongly_connected_components(make_df(spark, edges, EDGE_SCHEMA))
            )
        )
        == expected
    )


def assert_shortest_path(route, road_m, origin, target, lengths):
    min_distance = shortest_path_lengths(lengths, origin)[target]
    if min_distance == math.inf:
        assert (route, road_m) == (None, None)
        return
    assert (route[0], route[-1], len(set(route))) == (origin, target, len(route))
    assert road_m == pytest.approx(min_distance)
    assert road_m == pytest.approx(sum(lengths[edge] for edge in pairwise(route)))


@pytest.mark.usefixtures("either_join")
def test_shortest_routes_between_all_pairs(spark):
    rng, cities = random.Random(4), "abcdefghi"
    lengths = {
        tuple(rng.sample(cities[:-1], 2)): float(rng.randrange(9)) for _ in range(18)
    }
    lengths |= {("a", "b"): 0.0, ("b", "a"): 0.0}
    pairs = list(product(cities, repeat=2))
    edges = [(*endpoints, metres) for endpoints, metres in lengths.items()]
    routes_df = find_shortest_routes(
        make_df(spark, pairs, "from_city string, to_city string"),
        make_df(spark, edges, "src string, dst string, metres double"),
    )
    routes_by_pair = {
        (a, b): (route, road_m) for a, b, road_m, route in values(routes_df)
    }
    for pair in pairs:
        assert_shortest_path(*routes_by_pair.get(pair, (None, None)), *pair, lengths)


def test_every_plan_between_known_cities_is_routed(spark, data_dir):
    edges = fetch_sql_rows("edges", "FROM edges WHERE is_known", data_dir)
    lengths = {(edge["from_city"], edge["to_city"]): edge["metres"] for edge in edges}
    cities_sql = "(SELECT city_name FROM cities)"
    query = f"FROM route_plans WHERE from_city IN {cities_sql} AND to_city IN {cities_sql} ORDER BY plan_id"
    routes = values(roads.road_shortest_routes(spark, data_dir))
    plans = fetch_sql_rows("cities", query, data_dir)
    for plan, (plan_id, road_m, route) in zip(plans, routes, strict=True):
        assert plan_id == plan["plan_id"]
        assert_shortest_path(route, road_m, plan["from_city"], plan["to_city"], lengths)


def brute_force_convoys(fixes):
    vins_by_cell_minute = defaultdict(set)
    for fix in fixes:
        cell = math.floor(fix["latitude"] * 64), math.floor(fix["longitude"] * 64)
        vins_by_cell_minute[cell, fix["ping_time"].timestamp() // 60].add(fix["vin"])
    co_occurrences = {
        (pair, cell)
        for (cell, _), vins in vins_by_cell_minute.items()
        for pair in combinations(sorted(vins), 2)
    }
    edges = [
        pair
        for pair, cell_count in Counter(pair for pair, _ in co_occurrences).items()
        if cell_count >= 8
    ]
    companion_counts = Counter(vin for edge in edges for vin in edge)
    groups = undirected_groups(edges)
    return sorted(
        (vin, min(group), len(group), companion_counts[vin])
        for vin, group in groups.items()
    )


def test_convoys_near_threshold_with_crowded_depot(spark):
    rng = random.Random(6)
    visits = {f"V{n:02}": [0, *rng.sample(range(1, 26), 10)] for n in range(40)}
    visits |= {"Copy1": visits["V00"], "Copy2": visits["V00"], "Parked": [0] * 30}
    visits |= {"Lone1": range(50, 58), "Lone2": range(50, 58), "Near1": range(60, 67)}
    visits |= {"Near2": range(60, 67)}
    fixes_df = journal(
        spark,
        [
            make_ping(vin, 60 * cell + second, 35 + cell / 64)
            for vin, cells in visits.items()
            for second, cell in enumerate(cells)
        ],
    )
    expected = brute_force_convoys(collect_records(fixes_df))
    assert len({group for _, group, _, _ in expected}) > 2
    assert values(convoy_groups(fixes_df)) == expected
