"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

1. Deduplicate documents that have identical shingle sets.
2. Assign similar sets to shared buckets with :mod:`milepost.llm.chosen_path`.
3. Split buckets into bounded-size tiles and find candidates by comparing all pairs in each tile,
   using one byte per MinHash value. A pair counts only in the first bucket that compares it.
4. Join the candidate groups back to their texts and compute exact similarities.

Pairs are materialised only as matrices within a task. Each task emits one row per set, with its
link count and one set it is connected to. Counting links still takes quadratic time for a group of
distinct, mutually linked near-duplicates, but the work is distributed across many tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import (
    to_list_array,
    to_matrix,
    unpack_list_array,
    rebatch_by_group,
    map_text_batches,
)
from milepost.llm.chosen_path import SIGNATURE_LENGTH, JoinSettings, assign_leaf_buckets
from milepost.llm.columns import unpack_row, pack_row
from milepost.llm.shingles import (
    count_pairwise_matches,
    label_connected_components,
    count_pairwise_intersections,
    minhash_signatures,
    shingle_hashes,
)
from milepost.operators.graphs import find_connected_components
from milepost.operators.joins import join_lookup
from milepost.storage.scratch import pin

_TILE_KEYS = ["bucket", "low_block", "high_block"]
_GROUP_KEYS = [*_TILE_KEYS, "leader"]
_CANDIDATES_SCHEMA = "bucket long, low_block long, high_block long, set_id long, leader long, partners binary"


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each (``doc_id``, ``text``) row.

    ``n_links`` counts the other rows whose similarity is at or above the threshold, including exact
    duplicates. A cluster is a connected component of these links, and ``class_id`` is its smallest
    non-null id. Every link is verified against the exact similarity.

    Texts are never truncated. Null and blank texts are duplicates of each other, and a text shorter
    than a shingle matches only its exact duplicates. Rows with null ids are included, and duplicate
    rows link to each other. Other columns are ignored. Empty input returns an empty result.
    """
    return _assign_clusters(docs, settings).select(
        "key.doc_id", F.col("first_key.doc_id").alias("class_id"), "n_links"
    )


def remove_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one unmodified row with the smallest id per :func:`cluster_near_duplicates` cluster."""
    key_counts = _assign_clusters(docs, settings).groupBy("key", "first_key").count()
    is_first = (F.col("key") == F.col("first_key")).alias("is_first")
    duplicate_keys = pin(
        key_counts.filter(~is_first | (F.col("count") > 1)).select("key", is_first)
    )
    rows = docs.select(pack_row(), _row_key())
    unique_rows = join_lookup(
        rows, duplicate_keys, ["key"], "left_anti", spread_by=["key"]
    )
    duplicate_rows = join_lookup(
        rows, duplicate_keys.filter("is_first"), ["key"], "left_semi", spread_by=["key"]
    )
    deduplicated = duplicate_rows.groupBy("key").agg(F.first("row").alias("row"))
    return unpack_row(unique_rows.unionByName(deduplicated))


def _assign_clusters(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``key``, its cluster's smallest key (``first_key``) and ``n_links``."""
    texts = docs.select(_row_key(), "text")
    schema = "fingerprint binary, n_shingles long, signature array<int>"
    rows = pin(
        map_text_batches(
            texts, "text", schema, partial(_compute_signatures, settings)
        ).drop("text")
    )
    min_load = settings.block_shingles // settings.bucket_sets
    sets = rows.groupBy("fingerprint", "signature").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        F.greatest(F.max("n_shingles"), F.lit(min_load)).alias("load"),
    )
    id_columns = {
        "set_id": F.monotonically_increasing_id(),
        "draw": F.xxhash64("fingerprint"),
    }
    sets = pin(sets.withColumns(id_columns))

    tiles = _assign_tiles(assign_leaf_buckets(sets, settings), sets, settings)
    candidates = pin(
        _repartition_and_sort(tiles, _TILE_KEYS).mapInArrow(
            partial(_find_candidate_pairs, settings), _CANDIDATES_SCHEMA
        )
    )
    groups = _repartition_and_sort(_join_texts(candidates, sets, texts), _GROUP_KEYS)
    links = pin(
        groups.mapInArrow(
            partial(_verify_candidate_pairs, settings),
            "src long, dst long, n_links long",
        )
    )

    components = find_connected_components(links.select("src", "dst").distinct())
    degrees = links.groupBy(F.col("dst").alias("set_id")).agg(
        F.sum("n_links").alias("n_near")
    )
    linked = sets.join(components.toDF("set_id", "component"), "set_id").join(
        degrees, "set_id"
    )
    linked = pin(linked.select("fingerprint", "key", "component", "n_near"))
    min_keys = linked.groupBy("component").agg(F.min("key").alias("first_linked"))
    near_duplicates = join_lookup(
        linked.drop("key"), pin(min_keys), ["component"], spread_by=["fingerprint"]
    )
    clusters = sets.join(near_duplicates, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("first_linked", "key").alias("first_key"),
        (F.col("copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"),
    )
    # Most rows are singleton clusters with no links, so omit them from the lookup table.
    cluster_lookup = pin(clusters.filter(F.col("n_links") > 0))
    joined = join_lookup(
        rows.select("key", "fingerprint"),
        cluster_lookup,
        ["fingerprint"],
        "left",
        ["key"],
    )
    first_key = F.coalesce("first_key", "key").alias("first_key")
    return joined.select("key", first_key, "n_links").fillna(0, ["n_links"])


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or reused ids and sorts by id, nulls last."""
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", text_hash).alias(
        "key"
    )


def _compute_signatures(settings: JoinSettings, texts: pa.StringArray) -> list:
    hashes, offsets = shingle_hashes(texts, settings.shingle_words)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
    ]
    signatures = minhash_signatures(hashes, offsets, SIGNATURE_LENGTH, settings.seed)
    signature_offsets = np.arange(len(offsets)) * SIGNATURE_LENGTH
    return [
        fingerprints,
        np.diff(offsets),
        to_list_array(signatures.ravel(), signature_offsets),
    ]


def _assign_tiles(
    leaves: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Hash each leaf's sets into blocks, and pair each central block with itself and later ones."""

    def count_blocks(central: bool) -> Column:
        load = F.sum(F.when(F.col("central") == central, F.col("load")).otherwise(0))
        return F.ceil(load / settings.block_shingles)

    leaves = pin(leaves)
    block_counts = leaves.groupBy("bucket").agg(
        count_blocks(True).alias("inner"), count_blocks(False).alias("outer")
    )
    memberships = F.collect_list(F.struct("bucket", "central", "inner", "outer")).alias(
        "visits"
    )
    split_buckets = pin(block_counts.filter(F.col("inner") + F.col("outer") > 1))
    with_counts = join_lookup(
        leaves, split_buckets, ["bucket"], "left", spread_by=["set_id"]
    )
    buckets_by_set = (
        with_counts.fillna({"inner": 1, "outer": 0}).groupBy("set_id").agg(memberships)
    )
    low_bytes = F.transform(
        "signature", lambda token: (token.bitwiseAND(255) - 128).cast("byte")
    )
    with_sketches = buckets_by_set.join(sets, "set_id").withColumn("sketch", low_bytes)
    members = with_sketches.select(
        "set_id", "draw", "sketch", "visits", F.inline("visits")
    )

    n_inner, n_outer, block, other_block = map(
        F.col, ("inner", "outer", "block", "other")
    )
    assigned_block = F.when(F.col("central"), F.pmod("draw", n_inner)).otherwise(
        n_inner + F.pmod("draw", n_outer)
    )
    last_block = F.when(F.col("central"), n_inner + n_outer).otherwise(n_inner) - 1
    paired = members.withColumn("block", assigned_block)
    paired = paired.withColumn("other", F.explode(F.sequence(F.lit(0), last_block)))
    earlier = F.filter("visits", lambda membership: membership.bucket < F.col("bucket"))
    return paired.select(
        "bucket",
        F.least(block, other_block).alias("low_block"),
        F.greatest(block, other_block).alias("high_block"),
        "set_id",
        "sketch",
        F.sign(block - other_block).cast("byte").alias("side"),
        earlier.bucket.alias("earlier"),
        F.filter(earlier, lambda membership: ~membership.central).bucket.alias(
            "earlier_as_outer"
        ),
    )


def _repartition_and_sort(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, "set_id")


def _find_candidate_pairs(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find connected groups of candidate pairs per tile; ``partners`` is an adjacency bitmask."""
    min_matches = settings.least_agreement()
    for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
        sketches = to_matrix(batch["sketch"])
        ids = batch["set_id"].to_numpy()
        row_indices, leaders, partner_masks = [], [], []
        for start, end in pairwise(offsets):
            is_candidate = count_pairwise_matches(sketches[start:end]) >= min_matches
            candidate_indices = np.flatnonzero(is_candidate.sum(axis=1) > 1)
            if not len(candidate_indices):
                continue
            members = batch.take(start + candidate_indices)
            pairs = is_candidate[
                np.ix_(candidate_indices, candidate_indices)
            ] & _first_comparison_mask(members)
            labels = label_connected_components(pairs)
            for label in np.unique(labels[pairs.any(axis=1)]):
                group = np.flatnonzero(labels == label)
                row_indices.extend(start + candidate_indices[group])
                leaders.extend([ids[start + candidate_indices[label]]] * len(group))
                partner_masks.extend(
                    map(bytes, np.packbits(pairs[np.ix_(group, group)], axis=1))
                )
        candidates = batch.select([*_TILE_KEYS, "set_id"]).take(
            pa.array(row_indices, pa.int64())
        )
        candidates = candidates.append_column("leader", pa.array(leaders, pa.int64()))
        yield candidates.append_column("partners", pa.array(partner_masks, pa.binary()))


def _first_comparison_mask(members: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs that no other tile compares in this bucket or an earlier one."""
    side = members["side"].to_numpy()
    tile_pairs = side[:, None] == -side
    np.fill_diagonal(tile_pairs, False)
    n_shared_buckets = count_pairwise_intersections(
        *unpack_list_array(members["earlier"])
    )
    return tile_pairs & (
        n_shared_buckets
        == count_pairwise_intersections(*unpack_list_array(members["earlier_as_outer"]))
    )


def _join_texts(candidates: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_sets = pin(
        sets.join(candidates, "set_id", "left_semi").select("key", "set_id", "copies")
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts_by_set = join_lookup(
        texts, candidate_sets, ["key"], spread_by=["key"]
    ).groupBy("set_id")
    deduplicated = texts_by_set.agg(
        F.first("copies").alias("copies"), F.first(text).alias("text")
    )
    return candidates.join(deduplicated, "set_id")


def _verify_candidate_pairs(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by exact Jaccard similarity.

    For each linked set ``dst`` in a group, emit the first set in its connected component (``src``)
    and the number of rows it links to (``n_links``).
    """
    threshold = Fraction(settings.threshold).limit_denominator()
    for batch, offsets in rebatch_by_group(batches, _GROUP_KEYS):
        ids = batch["set_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        root_ids = ids.copy()
        n_links = np.zeros(len(ids), np.int64)
        for start, end in pairwise(offsets):
            texts = batch["text"][start:end]
            intersection = count_pairwise_intersections(
                *shingle_hashes(texts, settings.shingle_words)
            )
            sizes = intersection.diagonal().astype(np.int64)
            union = sizes[:, None] + sizes - intersection
            bits = np.frombuffer(
                b"".join(batch["partners"][start:end].to_pylist()), np.uint8
            )
            is_candidate = (
                np.unpackbits(bits.reshape(end - start, -1), axis=1, count=end - start)
                == 1
            )
            links = is_candidate & (
                intersection * np.int64(threshold.denominator)
                >= union * threshold.numerator
            )
            root_ids[start:end] = ids[start + label_connected_components(links)]
            n_links[start:end] = links @ copies[start:end]
        yield pa.record_batch({"src": root_ids, "dst": ids, "n_links": n_links}).filter(
            n_links > 0
        )
