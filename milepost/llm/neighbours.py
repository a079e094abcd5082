"""Approximate maximum inner product search using a forest of random-projection trees.

Each vector is indexed in one leaf per tree, and each query selects the leaves to probe. Both are
then shuffled by cell (a range of adjacent leaves), where candidates are ranked exactly. The number
of leaves per query is tuned automatically: it is the minimum at which a sample of the queries
reaches the target recall, measured against a brute-force search over all vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.llm.batches import (
    to_list_array,
    to_matrix,
    indices_within_runs,
    unpack_list_array,
    find_run_offsets,
)
from milepost.llm.projection_forest import Forest
from milepost.operators.joins import LookupTable
from milepost.session import get_shuffle_partitions
from milepost.storage.scratch import pin

_LEAVES_PER_CELL = 64
_LEAVES_PER_ROW = 2**16
_LEAVES_PER_BATCH = 2**20
_LISTS_PER_MERGE = 4096
_MAX_MATRIX_ELEMENTS = 2**21
_BLOCK_KEYS = ["cell", "vector_block", "query_block"]
_VISITS_SCHEMA = "visits array<struct<cell: long, leaves: array<long>>>"


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for result size, forest size, and sample and task limits.

    The forest is fitted on ``sample_rows`` vectors, and recall is measured on ``sample_queries``.
    The index is shuffled once per tree. A task handles up to about ``block_rows`` vectors and as
    many queries; larger cells are split into blocks, pairing every vector block with every query
    block.
    """

    neighbours: int = 20
    recall: float = 0.96
    trees: int = 8
    leaf_rows: int = 128
    sample_rows: int = 16_384
    sample_queries: int = 256
    block_rows: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each query's nearest neighbours, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the inner product in double precision. Ranks start at 1, and ties go to the smaller
    id. Identical vectors are indexed once.

    Rows are dropped if the id is null or the vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded. Other columns are ignored. The result is empty if
    either input is empty.
    """
    # Among identical vectors, only those with the smallest ids can appear in a query's top k.
    rank_by_id = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    eligible = _clean_vectors(vectors).withColumn("copy", rank_by_id)
    eligible = eligible.filter(F.col("copy") <= settings.neighbours + 1)
    ids = F.sort_array(F.collect_list("vec_id")).alias("ids")
    unique_vectors = pin(eligible.groupBy("embedding").agg(ids))
    queries = pin(_clean_vectors(queries))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    count, vector_dim, max_norm = unique_vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    query_dim = queries.agg(F.max(F.size("embedding"))).first()[0]
    if not count or not query_dim:
        schema = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], schema)
    unique_vectors, queries = (
        _pad_embeddings(df, max(vector_dim, query_dim))
        for df in (unique_vectors, queries)
    )

    depth = max(0, math.ceil(math.log2(count / settings.leaf_rows)))
    sample = _to_embedding_matrix(_sample(unique_vectors, settings.sample_rows))
    forest = Forest.fit(sample, max_norm, settings.trees, depth, settings.seed)
    index = pin(unique_vectors.withColumn("leaves", _assign_leaves(forest)))
    budget = _tune_leaf_budget(
        forest, index, _sample(queries, settings.sample_queries), settings
    )
    # Queries are small but expensive to search, so file size must not determine parallelism.
    queries = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "vec_id"
    )
    schema = StructType([*queries.schema, *StructType.fromDDL(_VISITS_SCHEMA)])
    probes = pin(
        queries.mapInArrow(
            partial(_generate_probes, forest, budget, _LEAVES_PER_ROW), schema
        )
    )
    max_lists = budget + settings.trees * count // settings.block_rows
    ranked = _search_cells(index, probes, settings)
    return _merge_top_k_per_query(ranked, max_lists, settings.neighbours)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_vectors.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _pad_embeddings(vectors: DataFrame, dim: int) -> DataFrame:
    zero = F.lit(0).cast(vectors.schema["embedding"].dataType.elementType)
    padding = F.array_repeat(zero, dim - F.size("embedding"))
    return vectors.withColumn("embedding", F.concat("embedding", padding))


def _sample(vectors: DataFrame, n_rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64(*vectors.columns)).limit(n_rows).toArrow()


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["embedding"].combine_chunks()).astype(np.float64)


def _assign_leaves(forest: Forest) -> Column:
    """Return a column with the leaf assigned to ``embedding`` in each tree."""

    def find_leaves(embeddings: pa.Array) -> pa.Array:
        leaf_ids = forest.leaves_of(to_matrix(embeddings).astype(np.float64))
        return to_list_array(
            leaf_ids.ravel(), np.arange(len(leaf_ids) + 1) * leaf_ids.shape[1]
        )

    return F.arrow_udf(find_leaves, "array<long>")("embedding")


def _generate_probes(
    forest: Forest, budget: int, leaves_per_row: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``visits``, the leaves each query probes, grouped by cell.

    Long probe lists are split across rows, and output batch size is bounded.
    """
    rows_per_batch = _LEAVES_PER_BATCH // min(budget, leaves_per_row)

    def iter_probes(queries: np.ndarray) -> Iterator[tuple[int, pa.ListArray]]:
        for row, query in enumerate(queries):
            nearest_leaves = islice(forest.leaves_near(query), budget)
            while leaves := list(islice(nearest_leaves, leaves_per_row)):
                yield row, _group_leaves_by_cell(np.sort(leaves))

    for batch in batches:
        probes = iter_probes(to_matrix(batch["embedding"]).astype(np.float64))
        while chunk := list(islice(probes, rows_per_batch)):
            rows, cell_probes = map(list, zip(*chunk))
            yield batch.take(rows).append_column(
                "visits", pa.concat_arrays(cell_probes)
            )


def _group_leaves_by_cell(leaves: np.ndarray) -> pa.ListArray:
    """Group leaf ids, sorted ascending, into a single list of (``cell``, ``leaves``) structs."""
    cells = leaves // _LEAVES_PER_CELL
    offsets = find_run_offsets(cells)
    fields = [cells[offsets[:-1]], to_list_array(leaves, offsets)]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["cell", "leaves"]), [0, len(offsets) - 1]
    )


def _tune_leaf_budget(
    forest: Forest, index: DataFrame, sample: pa.Table, settings: SearchSettings
) -> int:
    """Return the minimum number of leaves per query that meets the target recall on the sample.

    The result is at least the number of trees. Both the brute-force and forest searches run on
    executors; the driver collects only one count per true neighbour.
    """
    queries = _to_embedding_matrix(sample)
    query_ids = F.lit(sample["vec_id"].to_numpy())
    scored = index.mapInArrow(
        partial(_brute_force_search, queries, settings.neighbours + 1),
        "ids array<long>, leaves array<long>, query long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "ids")
    )
    top_k = scored.withColumn("place", rank).filter(
        F.col("place") <= settings.neighbours + 1
    )
    ground_truth = top_k.filter(
        F.col("ids") != F.array(F.get(query_ids, F.col("query").cast("int")))
    )
    target_leaves = ground_truth.groupBy("query").agg(
        F.collect_list("leaves").alias("homes")
    )
    target_leaves = target_leaves.repartition(
        get_shuffle_partitions(index.sparkSession), "query"
    )
    probe_counts = target_leaves.mapInArrow(
        partial(_count_required_leaves, forest, queries), "opened long"
    ).toArrow()
    counts_within_recall = np.sort(probe_counts["opened"].to_numpy())[
        : math.ceil(settings.recall * len(probe_counts))
    ]
    return int(counts_within_recall.max(initial=settings.trees))


def _count_required_leaves(
    forest: Forest, queries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the leaves a query must probe to find each of its true neighbours."""
    for batch in batches:
        for row in batch.to_pylist():
            probe_counts = forest.leaves_until(queries[row["query"]], row["homes"])
            yield pa.record_batch({"opened": probe_counts})


def _brute_force_search(
    queries: np.ndarray, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query, row, score = _top_k(
            queries, to_matrix(batch["embedding"]).astype(np.float64), count
        )
        top_k = batch.select(["ids", "leaves"]).take(row)
        yield top_k.append_column("query", pa.array(query)).append_column(
            "score", pa.array(score)
        )


def _search_cells(
    index: DataFrame, probes: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return each query's top candidates (``found``) in every block of the cells it probes."""
    members = index.select("ids", "embedding", F.explode("leaves").alias("leaf"))
    members = members.withColumn("cell", F.floor(F.col("leaf") / _LEAVES_PER_CELL))
    cell_probes = probes.select("vec_id", "embedding", F.inline("visits"))
    n_blocks = F.ceil(F.count("*") / settings.block_rows)
    counts = members.groupBy("cell").agg(n_blocks.alias("vector_blocks"))
    counts = counts.join(
        cell_probes.groupBy("cell").agg(n_blocks.alias("query_blocks")), "cell"
    )
    counts_lookup = LookupTable(pin(counts), ["cell"])

    def group_by_block_pair(
        df: DataFrame, id_col: str, block_col: str, other_col: str
    ) -> GroupedData:
        with_counts = counts_lookup.join_to(df, spread_by=[id_col])
        salted = with_counts.withColumn(
            block_col, F.pmod(F.xxhash64(id_col), F.col(f"{block_col}s"))
        )
        other_block = F.explode(F.sequence(F.lit(0), F.col(f"{other_col}s") - 1))
        return (
            salted.withColumn(other_col, other_block)
            .drop(f"{block_col}s", f"{other_col}s")
            .groupBy(*_BLOCK_KEYS)
        )

    vector_side = group_by_block_pair(members, "ids", "vector_block", "query_block")
    query_side = group_by_block_pair(
        cell_probes, "vec_id", "query_block", "vector_block"
    )
    return vector_side.cogroup(query_side).applyInArrow(
        lambda vectors, queries: _rank_block(vectors, queries, settings.neighbours + 1),
        "query_id long, found array<struct<cost: double, vec_id: long>>",
    )


def _rank_block(members: pa.Table, probes: pa.Table, count: int) -> pa.Table:
    """Return each query's top ``count`` ids in its probed leaves, by negated score and then id."""
    query, vec_id, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if members and probes:
        vectors = _to_embedding_matrix(members)
        queries = _to_embedding_matrix(probes)
        ids, id_offsets = unpack_list_array(members["ids"].combine_chunks())
        first_ids = ids[id_offsets[:-1]]
        query, row, approx_score = _top_k_by_leaf(
            members, vectors, first_ids, probes, queries, count
        )
        top_indices = _top_k_indices(query, approx_score, first_ids[row], count)
        query, row = query[top_indices], row[top_indices]
        # Sum in a fixed order, unlike a matrix product, so a pair scores the same in every block.
        score = sum(
            q[query] * x[row] for q, x in zip(queries.T.copy(), vectors.T.copy())
        )
        id_counts = np.diff(id_offsets)[row]
        vec_id = ids[
            np.repeat(id_offsets[row], id_counts) + indices_within_runs(id_counts)
        ]
        query, score = np.repeat(query, id_counts), np.repeat(score, id_counts)
    top_indices = _top_k_indices(query, score, vec_id, count)
    hits = pa.StructArray.from_arrays(
        [-score[top_indices], vec_id[top_indices]], ["cost", "vec_id"]
    )
    offsets = np.searchsorted(query[top_indices], np.arange(len(probes) + 1))
    return pa.table(
        {"query_id": probes["vec_id"], "found": to_list_array(hits, offsets)}
    )


def _top_k_by_leaf(
    members: pa.Table,
    vectors: np.ndarray,
    first_ids: np.ndarray,
    probes: pa.Table,
    queries: np.ndarray,
    count: int,
) -> list[np.ndarray]:
    """Run :func:`_top_k` within each leaf for the queries that probe it."""
    vector_leaves = members["leaf"].to_numpy()
    vector_order = np.lexsort((first_ids, vector_leaves))
    leaves, offsets = unpack_list_array(probes["leaves"].combine_chunks())
    probe_order = np.argsort(leaves)
    leaves = leaves[probe_order]
    query_indices = np.repeat(np.arange(len(probes)), np.diff(offsets))[probe_order]
    vector_leaves = vector_leaves[vector_order]
    results = []
    for start, end in pairwise(find_run_offsets(leaves)):
        rows = vector_order[
            slice(*np.searchsorted(vector_leaves, [leaves[start], leaves[start] + 1]))
        ]
        query, row, score = _top_k(
            queries[query_indices[start:end]], vectors[rows], count
        )
        results.append((query_indices[start + query], rows[row], score))
    return [np.concatenate(column) for column in zip(*results)]


def _top_k(queries: np.ndarray, vectors: np.ndarray, count: int) -> list[np.ndarray]:
    """Return query indices, vector indices and scores for each query's top ``count`` matches.

    Ties go to the lower vector index.
    """
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // max(1, len(vectors)))
    results = []
    for start in range(0, len(queries), chunk_size):
        scores = queries[start : start + chunk_size] @ vectors.T
        selected = np.ones(scores.shape, bool)
        if len(vectors) > count:
            kth_score = np.partition(scores, -count, axis=1)[:, -count, None]
            selected = scores > kth_score
            tied = scores == kth_score
            n_remaining = count - selected.sum(axis=1, keepdims=True)
            selected |= tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
        query, row = np.nonzero(selected)
        results.append((start + query, row, scores[query, row]))
    return [np.concatenate(column) for column in zip(*results)]


def _top_k_indices(
    query: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's top ``count`` entries, ordered by query and rank."""
    order = np.lexsort((ids, -score, query))
    return order[indices_within_runs(np.diff(find_run_offsets(query[order]))) < count]


def _merge_top_k_per_query(
    candidates: DataFrame, max_lists: int, count: int
) -> DataFrame:
    """Merge up to ``max_lists`` candidate lists per query, in rounds with bounded fan-in."""
    while max_lists > _LISTS_PER_MERGE:
        max_lists = math.ceil(max_lists / _LISTS_PER_MERGE)
        salt = F.pmod(F.xxhash64("found"), F.lit(max_lists))
        candidates = _merge_candidate_lists(
            candidates.filter(F.size("found") > 0).groupBy("query_id", salt), count + 1
        )
    non_self_hits = F.filter("found", lambda hit: hit.vec_id != F.col("query_id"))
    ranked = F.posexplode(F.slice(non_self_hits, 1, count)).alias("place", "hit")
    top_k = _merge_candidate_lists(candidates.groupBy("query_id"), count + 1).select(
        "query_id", ranked
    )
    score = (0.0 - F.col("hit.cost")).alias("score")
    return top_k.select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", score
    )


def _merge_candidate_lists(grouped: GroupedData, count: int) -> DataFrame:
    """Return each group's top ``count`` hits, deduplicated as a vector may occur once per tree."""
    merged = grouped.agg(
        F.sort_array(F.flatten(F.collect_list("found"))).alias("found")
    )
    deduplicated = F.filter(
        "found", lambda hit, i: ~hit.eqNullSafe(F.get("found", i - 1))
    )
    return merged.select("query_id", F.slice(deduplicated, 1, count).alias("found"))
