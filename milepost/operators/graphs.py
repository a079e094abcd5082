"""Find graph components with iterative joins over ``src`` and ``dst`` edge tables.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and limits
recomputation after an executor failure to part of one iteration. Labels are joined as lookup
tables, so a giant component is distributed across all tasks.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import LookupTable, join_lookup
from milepost.storage.scratch import pin

_BATCHES_PER_MERGE = 50


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, ignoring edge direction.

    Each task first merges the edges in its own partition, like a map-side combiner. Only nodes
    seen by multiple tasks leave edges for the iterative joins.
    """
    edges = edges.select("src", "dst")
    local_labels = pin(
        edges.mapInArrow(_merge_partition_edges, edges.schema).toDF("node", "own_label")
    )
    labels = local_labels.groupBy("node").agg(F.min("own_label").alias("label"))
    conflicts = local_labels.join(labels, "node").filter(
        F.col("own_label") != F.col("label")
    )
    edges = pin(
        _symmetrize_edges(
            conflicts.select("own_label", "label").toDF("src", "dst")
        ).distinct()
    )

    # Contracting every node into its minimum neighbour at least halves the node count every two
    # iterations, regardless of the graph's diameter.
    while not edges.isEmpty():
        min_label = F.least(F.min("src"), F.min("dst")).alias("label")
        root_lookup = _compress_paths(
            edges.groupBy(F.col("src").alias("node")).agg(min_label)
        )
        labels = _relabel_nodes(labels, "label", root_lookup)
        edges = pin(_contract_edges(edges, root_lookup))
    return pin(labels.withColumnRenamed("label", "component"))


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its strongly connected component (SCC).

    Bidirectional edges are contracted first, which eliminates most of a road network.
    """
    edges = pin(edges.select("src", "dst").distinct())
    bidirectional_lookup = _build_label_lookup(
        find_connected_components(edges.intersect(_reverse_edges(edges)))
    )
    labels = _relabel_nodes(_initialize_labels(edges), "label", bidirectional_lookup)
    for scc_labels in _extract_scc_labels(
        pin(_contract_edges(edges, bidirectional_lookup))
    ):
        labels = _relabel_nodes(labels, "label", _build_label_lookup(scc_labels))
    labels = pin(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return join_lookup(labels, component_ids, ["label"], spread_by=["node"]).select(
        "node", "component"
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each bounded chunk of edges, link every node to the minimum node of its component."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        src, dst = pa.concat_batches(chunk).columns
        nodes, endpoint_indices = _factorize(
            pa.concat_arrays([src, dst.cast(src.type)])
        )
        roots = _union_find_roots(*np.split(endpoint_indices, 2), len(nodes))
        yield pa.record_batch({"src": nodes, "dst": nodes.take(roots)})


def _factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    is_struct = pa.types.is_struct(values.type)
    table = (
        pa.RecordBatch.from_struct_array(values)
        if is_struct
        else pa.table({"node": values})
    )
    sort_order = pc.sort_indices(
        table, [(name, "ascending") for name in table.column_names]
    )
    sorted_values = values.take(sort_order)
    fields = table.take(sort_order).columns
    differs = np.any([pc.not_equal(field[1:], field[:-1]) for field in fields], axis=0)
    is_first = np.concatenate([[True], differs])
    indices = np.empty(len(values), np.int64)
    indices[sort_order.to_numpy()] = is_first.cumsum() - 1
    return sorted_values.filter(is_first), indices


def _union_find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's root, using union by minimum root with path compression."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _extract_scc_labels(edges: DataFrame) -> list[DataFrame]:
    """Return ``node`` and ``label`` DataFrames in which nodes with equal labels share an SCC.

    Nodes are ranked randomly. If a node's best-ranked ancestor is also its best-ranked
    descendant, the two are in the same SCC. An edge whose endpoints differ in either value cannot
    be inside an SCC, so each iteration also splits the remaining graph by dropping those edges.
    """
    scc_labels = []
    while not (edges := pin(_trim_dead_ends(edges))).isEmpty():
        reachability = pin(
            _find_best_ancestor_and_descendant(edges, seed=len(scc_labels))
        )
        is_resolved = F.col("ancestor") == F.col("descendant")
        scc_labels.append(
            reachability.filter(is_resolved).select(
                "node", F.col("ancestor").alias("label")
            )
        )
        unresolved = reachability.filter(~is_resolved)
        edges = pin(
            edges.join(unresolved.withColumnRenamed("node", "src"), "src")
            .join(
                unresolved.withColumnRenamed("node", "dst"),
                ["dst", "ancestor", "descendant"],
            )
            .select("src", "dst")
        )
    return scc_labels


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    with_predecessor = edges.join(edges.select("dst").toDF("src"), "src", "left_semi")
    return with_predecessor.join(
        edges.select("src").toDF("dst"), "dst", "left_semi"
    ).select("src", "dst")


def _find_best_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's best-ranked ``ancestor`` and ``descendant``, including the node itself."""

    def to_ranked_node(column: str, is_forward: bool) -> Column:
        rank = F.xxhash64(column, F.lit(seed)).alias("rank")
        return F.struct(
            F.lit(is_forward).alias("forwards"), rank, F.col(column).alias("id")
        )

    # Process both directions at once as a disjoint union of the graph and its transpose.
    combined_edges = edges.select(
        to_ranked_node("src", True), to_ranked_node("dst", True)
    ).union(edges.select(to_ranked_node("dst", False), to_ranked_node("src", False)))
    min_labels = _propagate_min_labels(pin(combined_edges.toDF("src", "dst")))
    is_forward = F.col("node.forwards")
    label_id = F.col("label.id")
    reachability = min_labels.groupBy("node.id").agg(
        F.min(F.when(is_forward, label_id)), F.min(F.when(~is_forward, label_id))
    )
    return reachability.toDF("node", "ancestor", "descendant")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Propagate minimum labels along edges and label-to-node shortcuts until convergence."""
    labels = pin(_initialize_labels(edges))
    while True:
        with_shortcuts = edges.union(labels.select("label", "node"))
        messages = join_lookup(
            with_shortcuts, labels.toDF("src", "offer"), ["src"], spread_by=["dst"]
        )
        min_incoming = messages.groupBy(F.col("dst").alias("node")).agg(
            F.min("offer").alias("offer")
        )
        joined = pin(labels.join(min_incoming, "node", "left"))
        if joined.filter(F.col("offer") < F.col("label")).isEmpty():
            return labels
        labels = joined.select("node", F.least("label", "offer").alias("label"))


def _initialize_labels(edges: DataFrame) -> DataFrame:
    return (
        _symmetrize_edges(edges).select("src", "src").toDF("node", "label").distinct()
    )


def _compress_paths(pointers: DataFrame) -> LookupTable:
    """Resolve each ``node`` to its root ``label`` by pointer jumping, four hops per iteration."""
    pointers = pin(pointers)
    label_lookup = _build_label_lookup(pointers)
    while True:
        updated = _relabel_nodes(
            _relabel_nodes(pointers, "label", label_lookup), "label", label_lookup
        )
        updated = pin(
            _relabel_nodes(
                updated.withColumn("before", F.col("label")), "label", label_lookup
            )
        )
        pointers = updated.select("node", "label")
        label_lookup = _build_label_lookup(pointers)
        if updated.filter(F.col("label") != F.col("before")).isEmpty():
            return label_lookup


def _build_label_lookup(labels: DataFrame) -> LookupTable:
    """Build a node-to-label lookup table for :func:`_relabel_nodes`."""
    return LookupTable(labels.toDF("old_name", "new_name"), ["old_name"])


def _relabel_nodes(df: DataFrame, column: str, label_lookup: LookupTable) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    joined = label_lookup.join_to(
        df.withColumn("old_name", F.col(column)), "left", df.columns
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)


def _contract_edges(edges: DataFrame, label_lookup: LookupTable) -> DataFrame:
    relabelled = _relabel_nodes(
        _relabel_nodes(edges, "src", label_lookup), "dst", label_lookup
    )
    return relabelled.filter(F.col("src") != F.col("dst")).distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )
