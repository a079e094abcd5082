"""Map matching: infer the most likely roads from noisy GPS fixes.

Uses a hidden Markov model based on Newson and Krumm (2009). The candidates for a fix are all roads
within the search radius, in each permitted direction. The emission cost grows with distance from
the road and with movement against its direction. The transition cost is zero for staying on a road,
low for turning onto a connected road, and high for any other change. These jumps are later filled
with the shortest route.

Long tracks are decoded in chunks (the ``piece`` column) without changing the result. Each chunk is
reduced to the minimum cost for every pair of first and last roads. A Viterbi pass over these
summaries selects each chunk's endpoints, and the chunks are then decoded with those held fixed.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.clock import MICROS_PER_SECOND, floor_div, seconds_between
from milepost.functions.geo import (
    planar_distance_miles,
    planar_offset_miles,
    point_from_columns,
)
from milepost.operators.joins import build_key_lookup, join_lookup
from milepost.operators.roads import (
    join_nearby_roads,
    build_directed_roads,
    build_road_segments,
)
from milepost.operators.routing import CITY_PAIR_KEY, find_shortest_routes
from milepost.operators.tracks import FIX_KEY, Tracks
from milepost.storage.scratch import pin

# Also covers the deviation of real roads from the straight line between two cities.
GPS_NOISE_MILES = 0.1
SEARCH_RADIUS_MILES = 0.6
FIXES_PER_CHUNK = 5_000

# Costs are integers so that their sums do not depend on chunk boundaries.
_COST_SCALE = 10**9
TURN_COST = 2 * _COST_SCALE
JUMP_COST = 20 * _COST_SCALE
MAX_WRONG_WAY_COST = 3 * _COST_SCALE

_CHUNK_KEY = ["vin", "piece"]
_LEG_COLUMNS = [
    *FIX_KEY,
    "fix_no",
    "latitude",
    "longitude",
    "prev_latitude",
    "prev_longitude",
    "leg_s",
]
# Source columns for the fields of a single-fix Candidate, whose start and end are identical.
_SINGLE_FIX_COLUMNS = ("start", *CITY_PAIR_KEY, "start", *CITY_PAIR_KEY, "cost")


class Candidate(NamedTuple):
    """A candidate path for the fixes from ``start`` to ``end``: first road, last road and cost."""

    start: int
    first_from: str
    first_to: str
    end: int
    from_city: str
    to_city: str
    cost: int


def match_roads(
    tracks: Tracks,
    cities: DataFrame,
    radius_miles: float = SEARCH_RADIUS_MILES,
    piece_fixes: int = FIXES_PER_CHUNK,
) -> DataFrame:
    """Return one row per stretch driven on a single road, numbered per vehicle by ``step_no``.

    ``is_connected`` is true if a stretch starts where the previous one ended, with no long time
    gap. Roads inserted to fill a jump have 0 ``fixes``; a jump remains only if no route exists.
    Each run of off-road fixes produces a row with null road columns and a null ``step_no``.
    """
    numbered_legs = pin(
        tracks.order.with_row_number(tracks.legs(), "fix_no").select(_LEG_COLUMNS)
    )
    candidates = pin(
        _build_candidates(
            numbered_legs, build_road_segments(cities), radius_miles, piece_fixes
        )
    )
    matched = pin(_select_best_candidates(candidates))
    stretches = _fill_route_gaps(
        pin(_group_road_stretches(matched, tracks)), build_directed_roads(cities)
    )
    steps = tracks.order.with_running_sum(stretches, "steps", F.size("roads"))
    on_road = steps.select("*", F.posexplode("roads").alias("place", "road")).select(
        "vin",
        (F.col("steps") - F.size("roads") + F.col("place") + 1).alias("step_no"),
        F.least("road.from_city", "road.to_city").alias("city_a"),
        F.greatest("road.from_city", "road.to_city").alias("city_b"),
        "road.*",
    )
    off_road = _group_off_road_stretches(
        numbered_legs.join(matched, FIX_KEY, "left_anti"), tracks
    )
    return on_road.unionByName(off_road, allowMissingColumns=True)


def viterbi(candidates: Sequence[Candidate]) -> tuple[list[int], list[int]]:
    """Return the minimum total cost and backpointer (-1 if none) of each time-sorted candidate.

    Each step keeps only the cheapest path per road, per destination city and overall, so its run
    time is linear rather than quadratic in the number of candidates, even at a large junction.
    """
    # Pack each path into one integer: total cost * ``scale`` + 1-based candidate index. This sorts
    # like the equivalent tuple and is several times faster to build and compare.
    scale = len(candidates) + 1
    trip_gap_micros = rules.TRIP_GAP_S * MICROS_PER_SECOND
    turn_cost = TURN_COST * scale
    jump_cost = JUMP_COST * scale
    totals = []
    backpointers = []
    step_best = 0
    states = {}
    step_start = None
    prev_end = -math.inf
    for index, candidate in enumerate(candidates, 1):
        start, first_from, first_to, end, from_city, to_city, cost = candidate
        if start != step_start:
            jump = (
                step_best
                if start - prev_end >= trip_gap_micros
                else step_best + jump_cost
            )
            prev_states = states
            states = {}
            step_best = None
            step_start = start
        best = min(
            jump,
            prev_states.get((first_from, first_to), jump),
            prev_states.get(first_from, jump),
        )
        total, prev_index = divmod(best, scale)
        total += cost
        totals.append(total)
        backpointers.append(prev_index - 1)
        road = (from_city, to_city)
        stay = total * scale + index
        prev_end = end
        turn = stay + turn_cost
        if stay < states.setdefault(road, stay):
            states[road] = stay
        if turn < states.setdefault(to_city, turn):
            states[to_city] = turn
        if step_best is None or stay < step_best:
            step_best = stay
    return totals, backpointers


def _build_candidates(
    legs: DataFrame, roads: DataFrame, radius_miles: float, piece_fixes: int
) -> DataFrame:
    """Compute the emission cost for each fix, nearby road and permitted direction."""
    directed = join_nearby_roads(legs, roads, radius_miles).withColumn(
        "from_city", F.explode("entrances")
    )
    is_forward = F.col("from_city") == F.col("city_a")
    to_city = F.when(is_forward, F.col("city_b")).otherwise(F.col("city_a"))
    leg_vector = planar_offset_miles(point_from_columns("prev_"), point_from_columns())
    road_vector = planar_offset_miles(
        point_from_columns("a_"), point_from_columns("b_")
    )
    dot_product = leg_vector[0] * road_vector[0] + leg_vector[1] * road_vector[1]
    projected_miles = F.try_divide(
        dot_product,
        planar_distance_miles(point_from_columns("a_"), point_from_columns("b_")),
    )
    projected_miles = F.when(F.col("leg_s") < rules.TRIP_GAP_S, projected_miles)
    distance_cost, wrong_way_cost = (
        (F.greatest(miles, F.lit(0)) / GPS_NOISE_MILES) ** 2 / 2 * _COST_SCALE
        for miles in (
            "off_miles",
            F.when(is_forward, -projected_miles).otherwise(projected_miles),
        )
    )
    # A hash far smaller than any real cost difference breaks ties the same way in every chunk.
    tiebreak = F.pmod(F.xxhash64("ping_time", "from_city", to_city), F.lit(10**6))
    cost = (distance_cost + F.least(wrong_way_cost, F.lit(MAX_WRONG_WAY_COST))).cast(
        "bigint"
    ) + tiebreak
    chunk_id = floor_div(F.col("fix_no"), piece_fixes)
    start = F.unix_micros("ping_time")
    candidates = directed.select(
        "vin", chunk_id, start, "from_city", to_city, cost, "off_miles"
    )
    return candidates.toDF(*_CHUNK_KEY, "start", *CITY_PAIR_KEY, "cost", "off_miles")


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select one road per fix, minimising the total cost of each track."""
    summary_schema = (
        candidates.select(*_CHUNK_KEY, *_SINGLE_FIX_COLUMNS)
        .toDF(*_CHUNK_KEY, *Candidate._fields)
        .schema
    )
    multi_chunk = build_key_lookup(candidates.filter(F.col("piece") > 0)).join_to(
        candidates, "left_semi", _CHUNK_KEY
    )
    summaries = multi_chunk.groupBy(_CHUNK_KEY).applyInArrow(
        _summarize_chunk_paths, summary_schema
    )
    best_summaries = summaries.groupBy("vin").applyInArrow(
        _find_min_cost_path, summary_schema
    )
    endpoints = pin(
        best_summaries.select(*_CHUNK_KEY, F.struct(*Candidate._fields).alias("ends"))
    )

    def conflicts_with_endpoint(time_field: str, *road_fields: str) -> Column:
        is_other_road = F.array(*CITY_PAIR_KEY) != F.array(
            *[f"ends.{city}" for city in road_fields]
        )
        return F.col("start").eqNullSafe(F.col(f"ends.{time_field}")) & is_other_road

    has_conflict = conflicts_with_endpoint(
        *Candidate._fields[:3]
    ) | conflicts_with_endpoint(*Candidate._fields[3:6])
    eligible = (
        candidates.join(endpoints, _CHUNK_KEY, "left")
        .filter(~has_conflict)
        .drop("ends")
    )
    path = eligible.groupBy(_CHUNK_KEY).applyInArrow(
        _find_min_cost_path, candidates.schema
    )
    return path.select(
        "vin",
        F.timestamp_micros("start").alias("ping_time"),
        *CITY_PAIR_KEY,
        "off_miles",
    )


def _sort_candidates(rows: pa.Table) -> tuple[pa.Table, list[tuple]]:
    """Sort fix candidates or chunk summaries; also return tuples of :class:`Candidate` fields."""
    fields = Candidate._fields if "end" in rows.column_names else _SINGLE_FIX_COLUMNS
    names = list(dict.fromkeys(fields))
    rows = rows.sort_by([(name, "ascending") for name in names])
    # NumPy converts a whole column at once, avoiding an Arrow scalar object for every value.
    columns = {name: rows[name].to_numpy().tolist() for name in names}
    return rows, list(zip(*[columns[name] for name in fields]))


def _last_step_indices(candidates: Sequence[tuple]) -> range:
    """Return the indices of the sorted candidates with the latest start time."""
    return range(bisect_left(candidates, candidates[-1][:1]), len(candidates))


def _find_min_cost_path(rows: pa.Table) -> pa.Table:
    rows, candidates = _sort_candidates(rows)
    totals, backpointers = viterbi(candidates)
    path = [min(_last_step_indices(candidates), key=totals.__getitem__)]
    while backpointers[path[-1]] >= 0:
        path.append(backpointers[path[-1]])
    return rows.take(pa.array(path, pa.int64()))


def _summarize_chunk_paths(piece: pa.Table) -> pa.Table:
    """Reduce a chunk to one minimum-cost candidate per pair of first and last roads."""
    piece, candidates = _sort_candidates(piece)
    first_candidates = [
        candidate for candidate in candidates if candidate[0] == candidates[0][0]
    ]
    summaries = []
    chunk_key = piece.select(_CHUNK_KEY).slice(0, 1).to_pylist()[0]
    for first in first_candidates:
        constrained = [first, *candidates[len(first_candidates) :]]
        totals, _ = viterbi(constrained)
        summaries += [
            chunk_key
            | Candidate(*first[:3], *constrained[last][3:6], totals[last])._asdict()
            for last in _last_step_indices(constrained)
        ]
    return pa.Table.from_pylist(summaries)


def _group_road_stretches(matched: DataFrame, tracks: Tracks) -> DataFrame:
    """Group consecutive fixes on the same directed road into stretches.

    ``came_from`` is the end city of the previous road, or null at the start of a trip.
    """
    with_previous = tracks.order.with_neighbours(
        matched, previous=["ping_time", *CITY_PAIR_KEY]
    )
    is_same_trip = seconds_between("prev_ping_time", "ping_time") < rules.TRIP_GAP_S
    is_same_stretch = is_same_trip & (
        F.array(*CITY_PAIR_KEY) == F.array("prev_from_city", "prev_to_city")
    )
    runs = tracks.order.with_run_start(
        with_previous, "entered_at", ~is_same_stretch.eqNullSafe(True)
    )
    return runs.groupBy("vin", "entered_at", *CITY_PAIR_KEY).agg(
        F.max("ping_time").alias("ping_time"),
        F.count("*").alias("fixes"),
        F.avg("off_miles").alias("mean_off_miles"),
        F.min_by(F.when(is_same_trip, F.col("prev_to_city")), "ping_time").alias(
            "came_from"
        ),
    )


def _fill_route_gaps(stretches: DataFrame, edges: DataFrame) -> DataFrame:
    """Build each stretch's ``roads``: the shortest route from the previous one, then its road."""
    jumps = stretches.select("came_from", "from_city").filter("came_from != from_city")
    routes = pin(
        find_shortest_routes(jumps.distinct().toDF(*CITY_PAIR_KEY), edges).select(
            *CITY_PAIR_KEY, "route"
        )
    )
    routed = join_lookup(
        stretches, routes.toDF(*jumps.columns, "route"), jumps.columns, "left"
    )

    is_connected = F.isnotnull("route") | F.col("came_from").eqNullSafe(
        F.col("from_city")
    )
    matched_road = F.struct(
        *CITY_PAIR_KEY,
        "entered_at",
        "ping_time",
        "fixes",
        "mean_off_miles",
        is_connected,
    )
    inferred_fields = "entered_at", "entered_at", F.lit(0), F.lit(None), F.lit(True)
    to_cities = F.slice("route", 2, F.size("route"))
    inferred_roads = F.transform(
        to_cities, lambda city, i: F.struct(F.get("route", i), city, *inferred_fields)
    )
    roads_schema = (
        "array<struct<from_city: string, to_city: string, entered_at: timestamp, "
        "left_at: timestamp, fixes: bigint, mean_off_miles: double, is_connected: boolean>>"
    )
    roads = F.concat(
        F.coalesce(inferred_roads.cast(roads_schema), F.array()),
        F.array(matched_road).cast(roads_schema),
    )
    return pin(routed.select("vin", "ping_time", roads.alias("roads")))


def _group_off_road_stretches(unmatched: DataFrame, tracks: Tracks) -> DataFrame:
    numbered = tracks.order.with_row_number(
        pin(unmatched.select(*FIX_KEY, "fix_no")), "miss_no"
    )
    runs = numbered.groupBy(
        "vin", (F.col("fix_no") - F.col("miss_no")).alias("run")
    ).agg(
        F.min("ping_time").alias("entered_at"),
        F.max("ping_time").alias("left_at"),
        F.count("*").alias("fixes"),
    )
    return runs.drop("run")
