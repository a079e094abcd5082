"""Chosen Path bucketing to generate candidate pairs for a set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set
is represented by a signature of sampled tokens. A run starts with all sets in one bucket. A bucket
samples ``1 / threshold`` signature positions on average and partitions its sets by the token at
each, so a pair at the similarity threshold shares one path on average.

A small bucket becomes a leaf and is compared by brute force. In a large bucket, sets similar to a
random pivot would never be separated. They form a leaf with the rest of the bucket and are removed
from the recursion, which guarantees termination.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup
from milepost.storage.scratch import pin

SIGNATURE_LENGTH = 128

# Runs are launched in batches sized to reach the target recall for paths of this depth.
_EXPECTED_DEPTH = 4
_CENTRAL_FRACTION = 0.9


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, target recall and size limits for the join.

    ``recall`` is the probability of finding a pair exactly at the ``threshold``; it is higher for
    more similar pairs. The false-negative budget is split evenly between path sampling and
    signature filtering. Buckets of up to ``bucket_sets`` sets are not split, and a task compares
    two blocks of about that many sets, or of ``block_shingles`` shingles, at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_sets: int = 1024
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")

    @property
    def risk(self) -> float:
        """The false-negative probability allowed for each of the two randomised stages."""
        return (1 - self.recall) / 2

    def miss_chance(self, depth: int) -> float:
        """Return the probability that one run misses a pair at the threshold at this path depth."""
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(depth):
            child_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        return miss_prob

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature positions for a candidate pair.

        A pair at the threshold has fewer matches with probability at most ``risk``.
        """
        n_positions = SIGNATURE_LENGTH
        match_prob = self.threshold
        binomial_cdf = accumulate(
            math.comb(n_positions, n)
            * match_prob**n
            * (1 - match_prob) ** (n_positions - n)
            for n in range(n_positions)
        )
        return sum(tail_prob <= self.risk for tail_prob in binomial_cdf)


def assign_leaf_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the members (``set_id``, ``load``) of each leaf ``bucket``, with a ``central`` flag.

    Two sets in a leaf form a candidate pair if at least one is central; in a small bucket, all
    are. Runs are repeated for sets whose paths were too deep to reach the target recall. A pair
    reaches the target once either of its sets does, so finished sets are excluded from later runs.
    """
    runs_per_batch = math.ceil(
        math.log(settings.risk, settings.miss_chance(_EXPECTED_DEPTH))
    )
    base_log_miss = math.log(settings.miss_chance(1))
    pending_sets = sets.select(
        "set_id", "draw", "load", "signature", F.lit(0.0).alias("log_miss")
    )
    leaves = []
    for first_run in count(step=runs_per_batch):
        run_ids = list(range(first_run, first_run + runs_per_batch))
        new_leaves, frontiers = _split_buckets(
            pending_sets.drop("log_miss"), run_ids, settings
        )
        leaves += new_leaves
        if not frontiers:
            break
        log_miss = F.col("log_miss") + runs_per_batch * base_log_miss + F.col("penalty")
        penalties = pin(_depth_penalties(frontiers, settings))
        scored_sets = join_lookup(
            pending_sets, penalties, ["set_id"], spread_by=["draw"]
        )
        scored_sets = scored_sets.withColumn("log_miss", log_miss).drop("penalty")
        pending_sets = pin(
            scored_sets.filter(F.col("log_miss") > math.log(settings.risk))
        )
        if pending_sets.isEmpty():
            break
    return reduce(DataFrame.unionByName, leaves)


def _split_buckets(
    sets: DataFrame, run_ids: list[int], settings: JoinSettings
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split the runs' buckets level by level, returning the leaves and each level's frontier."""
    root_bucket = F.xxhash64(F.lit(settings.seed), "run")
    frontier = sets.withColumn("run", F.explode(F.lit(run_ids))).withColumn(
        "bucket", root_bucket
    )
    leaves, frontiers = [], []
    while True:
        paths = _assign_child_buckets(frontier, settings.threshold)
        pivot = F.min_by("set_id", F.xxhash64("bucket", "draw")).alias("set_id")
        bucket_sizes = paths.groupBy("bucket").agg(F.count("*").alias("size"), pivot)
        bucket_sizes = pin(bucket_sizes.filter(F.col("size") > 1))
        is_small = F.col("size") <= settings.bucket_sets
        pivots = bucket_sizes.filter(~is_small).select("bucket", "set_id")
        # Exclude the large buckets first to avoid key skew in the next join.
        unskewed_paths = join_lookup(
            paths, pivots.drop("set_id"), ["bucket"], "left_anti", spread_by=["set_id"]
        )
        small_bucket_members = unskewed_paths.join(
            bucket_sizes.filter(is_small), "bucket", "left_semi"
        )
        leaves.append(
            _select_leaf_columns(
                small_bucket_members.withColumn("central", F.lit(True))
            )
        )
        if pivots.isEmpty():
            return leaves, frontiers

        large_bucket_members = pin(_compare_with_pivots(paths, pivots, settings))
        leaves.append(_select_leaf_columns(large_bucket_members.filter("within_reach")))
        frontier = large_bucket_members.filter(~F.col("central")).select(
            frontier.columns
        )
        frontiers.append(frontier)


def _assign_child_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to one child bucket per signature position sampled by its current bucket."""
    extra_child_prob, min_children = math.modf(1 / threshold)
    has_extra_child = (
        F.pmod(F.xxhash64("bucket"), F.lit(2**20)) < extra_child_prob * 2**20
    )
    sample_indices = F.sequence(
        F.lit(1), int(min_children) + has_extra_child.cast("int")
    )
    position = F.pmod(F.hash("bucket", "pick"), F.lit(SIGNATURE_LENGTH))
    child_bucket = F.xxhash64("bucket", "pick", F.get("signature", position))
    return (
        members.withColumn("pick", F.explode(sample_indices))
        .withColumn("bucket", child_bucket)
        .drop("pick")
    )


def _compare_with_pivots(
    paths: DataFrame, pivots: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the members of the pivots' buckets, flagged by similarity to their pivot.

    ``central`` marks sets close to the pivot; ``within_reach`` marks their possible matches.
    """
    pivot_signatures = join_lookup(
        paths, pivots, ["bucket", "set_id"], spread_by=["draw"]
    )
    pivot_signatures = pin(
        pivot_signatures.select("bucket", F.col("signature").alias("pivot"))
    )
    members = join_lookup(paths, pivot_signatures, ["bucket"], spread_by=["draw"])
    central_threshold = math.ceil(
        _CENTRAL_FRACTION * settings.threshold * SIGNATURE_LENGTH
    )
    # By the triangle inequality, a set any further from the pivot cannot match a central set.
    candidate_threshold = central_threshold - (
        SIGNATURE_LENGTH - settings.least_agreement()
    )
    match_count = F.col("closeness")
    flags = {
        "central": match_count >= central_threshold,
        "within_reach": match_count >= candidate_threshold,
    }
    scored_members = members.withColumn(
        "closeness", _count_signature_matches(F.col("signature"), F.col("pivot"))
    )
    return scored_members.withColumns(flags).drop("pivot", "closeness")


def _count_signature_matches(left: Column, right: Column) -> Column:
    return F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False))


def _select_leaf_columns(members: DataFrame) -> DataFrame:
    return members.select("bucket", "set_id", "load", "central")


def _depth_penalties(frontiers: list[DataFrame], settings: JoinSettings) -> DataFrame:
    """Compute each set's increase in log miss probability due to paths deeper than one level."""
    level_penalties = [
        frontier.select(
            "set_id",
            "run",
            F.lit(
                math.log(settings.miss_chance(depth) / settings.miss_chance(1))
            ).alias("penalty"),
        )
        for depth, frontier in enumerate(frontiers, 2)
    ]
    run_penalties = (
        reduce(DataFrame.union, level_penalties).groupBy("set_id", "run").max("penalty")
    )
    return run_penalties.groupBy("set_id").agg(F.sum("max(penalty)").alias("penalty"))
