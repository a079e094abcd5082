"""Detect convoys: groups of vehicles that travel together.

Two vehicles are *co-located* in a grid cell if both have a fix there in the same minute, and are
*linked* if they are co-located in enough distinct cells. A self-join on cell and minute would be
quadratic in every car park, so two optimizations prune the search without losing any links:

* Vehicles with identical itineraries are collapsed into one *party* with a single representative.
* Cells are ranked by density. If a pair shares eight cells, the sparsest of them is outside each
  party's seven densest, so those seven can be skipped when generating candidate pairs. This is
  the prefix filter of set similarity joins (Chaudhuri, Ganti and Kaushik, 2006).

To limit skew, the parties in each cell and minute are hashed into blocks and each pair of blocks
is joined separately, which spreads a busy road over many tasks. Matches are immediately
aggregated to one row per pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import period_index
from milepost.functions.geo import GRID_CELL_COLUMNS, to_grid_cell, point_from_columns
from milepost.operators.graphs import find_connected_components
from milepost.operators.joins import join_lookup
from milepost.session import get_shuffle_partitions
from milepost.storage.scratch import pin

CELLS_PER_DEGREE = 64
MIN_SHARED_CELLS = 8
PARTIES_PER_BLOCK = 128

_CELL_MINUTE_KEY = [*GRID_CELL_COLUMNS, "minute"]


def convoy_groups(
    fixes: DataFrame, min_shared_cells: int = MIN_SHARED_CELLS
) -> DataFrame:
    """Return each linked vehicle with its group's minimum VIN and size, and direct link count."""
    visits = _find_colocated_visits(fixes)
    members = _group_equivalent_vehicles(visits, min_shared_cells)
    parties = pin(members.groupBy("party").agg(F.count("*").alias("size")))
    representatives = parties.select(F.col("party").alias("vin"))
    party_visits = pin(
        join_lookup(
            visits, representatives, ["vin"], "left_semi", spread_by=_CELL_MINUTE_KEY
        )
    )
    links = pin(_build_convoy_edges(party_visits, min_shared_cells))

    # Add self-loops so that members of the same party count as each other's companions.
    self_loops = parties.select(
        F.col("party").alias("src"), F.col("party").alias("dst")
    )
    edges = links.union(links.select("dst", "src")).union(self_loops)
    neighbours = edges.join(parties.toDF("dst", "size"), "dst").groupBy(
        F.col("src").alias("party")
    )
    companion_counts = neighbours.agg((F.sum("size") - 1).alias("companions")).filter(
        F.col("companions") > 0
    )

    components = find_connected_components(links).toDF("party", "group_vin")
    party_groups = parties.join(companion_counts, "party").join(
        components, "party", "left"
    )
    party_groups = pin(
        party_groups.withColumn("group_vin", F.coalesce("group_vin", "party"))
    )
    group_sizes = party_groups.groupBy("group_vin").agg(
        F.sum("size").alias("group_size")
    )
    vehicle_groups = join_lookup(members, party_groups, ["party"], spread_by=["vin"])
    with_sizes = join_lookup(
        vehicle_groups, group_sizes, ["group_vin"], spread_by=["vin"]
    )
    return with_sizes.select("vin", "group_vin", "group_size", "companions")


def _find_colocated_visits(fixes: DataFrame) -> DataFrame:
    """Return each vehicle's shared cell-minutes, with the cell's peak density as ``crowd``."""
    minute = period_index("ping_time", 60).alias("minute")
    visits = pin(
        fixes.select(
            "vin", *to_grid_cell(point_from_columns(), CELLS_PER_DEGREE), minute
        ).distinct()
    )
    shared_counts = visits.groupBy(_CELL_MINUTE_KEY).count().filter(F.col("count") > 1)
    # Each window partition has one row per minute, regardless of the cell's vehicle count.
    peak_density = (
        F.max("count").over(Window.partitionBy(GRID_CELL_COLUMNS)).alias("crowd")
    )
    return pin(
        visits.join(
            pin(shared_counts.select(*_CELL_MINUTE_KEY, peak_density)), _CELL_MINUTE_KEY
        )
    )


def _group_equivalent_vehicles(visits: DataFrame, min_shared_cells: int) -> DataFrame:
    """Group vehicles with enough shared cells by itinerary, using the minimum VIN as ``party``."""
    # A 192-bit order-independent fingerprint distinguishes itineraries without collecting them.
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), *_CELL_MINUTE_KEY)) for seed in range(3)
    ]
    itineraries = visits.groupBy("vin").agg(
        F.count_distinct(*GRID_CELL_COLUMNS).alias("squares"),
        F.array(*hashes).alias("itinerary"),
    )
    eligible = pin(itineraries.filter(F.col("squares") >= min_shared_cells))
    representatives = eligible.groupBy("itinerary").agg(F.min("vin").alias("party"))
    return pin(
        join_lookup(eligible, representatives, ["itinerary"], spread_by=["vin"]).select(
            "vin", "party"
        )
    )


def _build_convoy_edges(visits: DataFrame, min_shared_cells: int) -> DataFrame:
    """Return pairs (``src`` < ``dst``) co-located in at least ``min_shared_cells`` cells."""
    # Spark applies the rank limit within each task before shuffling a vehicle's cells.
    density_window = Window.partitionBy("vin").orderBy(
        F.desc("crowd"), *GRID_CELL_COLUMNS
    )
    vehicle_cells = visits.select("vin", *GRID_CELL_COLUMNS, "crowd").distinct()
    ranked = vehicle_cells.withColumn("rank", F.row_number().over(density_window))
    densest_cells = pin(
        ranked.filter(F.col("rank") < min_shared_cells).select(
            "vin", *GRID_CELL_COLUMNS
        )
    )
    sparse_visits = visits.join(densest_cells, ["vin", *GRID_CELL_COLUMNS], "left_anti")
    dense_visits = visits.join(
        densest_cells, ["vin", *GRID_CELL_COLUMNS], "left_semi"
    ).select("vin", *_CELL_MINUTE_KEY)

    cell = F.struct(*GRID_CELL_COLUMNS)
    capped_cells = F.slice(F.collect_set(cell), 1, min_shared_cells).alias("squares")
    candidates = pin(
        _find_colocated_pairs(sparse_visits).groupBy("src", "dst").agg(capped_cells)
    )
    is_linked = F.size("squares") >= min_shared_cells
    unconfirmed = candidates.filter(~is_linked)

    # Any remaining match for a candidate pair must be in one of either party's densest cells.
    both_directions = F.stack(F.lit(2), "src", "dst", "dst", "src").alias(
        "vin", "other"
    )
    dense_matches = (
        dense_visits.join(unconfirmed.select(both_directions), "vin")
        .join(
            visits.withColumnRenamed("vin", "other"),
            ["other", *_CELL_MINUTE_KEY],
            "left_semi",
        )
        .select(F.least("vin", "other"), F.greatest("vin", "other"), *GRID_CELL_COLUMNS)
    )
    sparse_matches = unconfirmed.select("src", "dst", F.inline("squares"))
    cell_counts = (
        sparse_matches.union(dense_matches).distinct().groupBy("src", "dst").count()
    )
    confirmed = cell_counts.filter(F.col("count") >= min_shared_cells)
    return (
        candidates.filter(is_linked)
        .select("src", "dst")
        .union(confirmed.select("src", "dst"))
    )


def _find_colocated_pairs(visits: DataFrame) -> DataFrame:
    """Return one row per pair (``src`` < ``dst``) for each cell and minute they share."""
    num_blocks = F.ceil(F.col("crowd") / PARTIES_PER_BLOCK)
    replicated = visits.select(
        "vin",
        *_CELL_MINUTE_KEY,
        F.pmod(F.xxhash64("vin"), num_blocks),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)),
    )
    sources = replicated.toDF("src", *_CELL_MINUTE_KEY, "src_block", "dst_block")
    targets = replicated.toDF("dst", *_CELL_MINUTE_KEY, "dst_block", "src_block")
    # The join output is far larger than its input, so Spark must not size partitions by the input.
    join_keys = [*_CELL_MINUTE_KEY, "src_block", "dst_block"]
    repartitioned = sources.repartition(
        get_shuffle_partitions(visits.sparkSession), *join_keys
    )
    return repartitioned.join(targets, join_keys).filter(F.col("src") < F.col("dst"))
