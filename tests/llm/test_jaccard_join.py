"""Test the Chosen Path similarity join against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm.batches import lengths_to_offsets
from milepost.llm.chosen_path import JoinSettings
from milepost.llm.jaccard_join import cluster_near_duplicates, remove_near_duplicates
from milepost.llm.queries import near_duplicate_classes
from milepost.llm.shingles import (
    label_connected_components,
    count_pairwise_intersections,
)
from milepost.llm.tables import read_table
from tests.comparing import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(rows):
    """Return each document's ID, cluster ID and degree. IDs must be unique and ascending."""
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    cluster_ids, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return list(zip([doc_id for doc_id, _ in rows], cluster_ids, degrees))


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_clusters_match_brute_force_near_threshold_and_on_chains(spark):
    near_duplicates = [
        replace_random_words(generate_text(n // 4, 150), n, n % 4 + n // 20)
        for n in range(60)
    ]
    chain = [numbered_words(8 * n, 8 * n + 104) for n in range(12)]
    at_threshold = [
        numbered_words(1_000, 1_000 + num_words) for num_words in (104, 84, 67)
    ]
    rows = list(
        enumerate(
            near_duplicates + chain + at_threshold + [near_duplicates[0].upper()] * 30
        )
    )
    actual = values(cluster_near_duplicates(documents(spark, rows)))
    assert actual == brute_force_clusters(rows)
    assert actual[72:75] == [(72, 72, 1), (73, 72, 1), (74, 74, 0)]


def test_oversized_buckets_are_split_or_tiled_without_missing_or_duplicate_edges(spark):
    near_duplicates = [
        replace_random_words(generate_text("crowd", 120), n, 1 + n % 3)
        for n in range(70)
    ]
    with_boilerplate = [
        f"{generate_text('shared', 40)} {generate_text(n // 2, 60)} end{n}"
        for n in range(60)
    ]
    rows = list(enumerate(near_duplicates + with_boilerplate))
    small_bucket_settings = JoinSettings(bucket_sets=12, block_shingles=1_500)
    assert values(
        cluster_near_duplicates(documents(spark, rows), small_bucket_settings)
    ) == brute_force_clusters(rows)


LONG_TEXT = generate_text("long", 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, " \n"),
    (3, "two words"),
    (3, "two words"),
    (3, "one id, another text"),
    (None, "Two  WORDS"),
    (None, "alone"),
    (7, LONG_TEXT),
    (8, f"{generate_text('other start', 3_000)} {LONG_TEXT}"),
    (9, f"{LONG_TEXT[: len(LONG_TEXT) // 2]} {generate_text('other end', 50_000)}"),
]


def test_clustering_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "key", "class_id", "signature"
    )
    assert values(cluster_near_duplicates(docs)) == [
        (None, None, 0),
        (None, 3, 2),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (3, 3, 2),
        (3, 3, 2),
        (7, 7, 1),
        (8, 7, 1),
        (9, 9, 0),
    ]
    assert cluster_near_duplicates(docs.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_cluster(spark, either_join):
    deduplicated = collect_records(
        remove_near_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "key")
        )
    )
    expected = {EDGE_CASE_ROWS[n] for n in (0, 2, 4, 6, 7, 9)}
    assert {(row["doc_id"], row["text"]) for row in deduplicated} == expected
    assert len(deduplicated) == 6
    assert_conflicting_columns_preserved(deduplicated, "key")


@given(st.lists(st.lists(st.integers(0, 12), max_size=12), min_size=1, max_size=7))
def test_intersections_count_distinct_shared_values(lists):
    counts = count_pairwise_intersections(
        np.array(sum(lists, []), np.int64), lengths_to_offsets(list(map(len, lists)))
    )
    assert counts.tolist() == [
        [len(set(left) & set(right)) for right in lists] for left in lists
    ]


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_labels_connected_components_of_adjacency_matrix(edges):
    adjacency, labels = np.zeros((12, 12), bool), list(range(12))
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = True
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    assert label_connected_components(adjacency).tolist() == labels


def test_recall_model_bounds_and_validation():
    settings = JoinSettings()
    assert settings.miss_chance(1) == pytest.approx(0.75 * 0.2 + 0.25 * 0.2**2)
    assert all(
        1 - settings.miss_chance(depth) >= 1 / (depth + 1) for depth in range(50)
    )
    assert JoinSettings(recall=0.9).least_agreement() > settings.least_agreement() > 64
    with pytest.raises(ValueError, match="strictly between"):
        JoinSettings(recall=1)


def test_stored_corpus_clusters_match_brute_force(spark, small_dir):
    rows = values(read_table(spark, small_dir, "documents"), "doc_id", "text")
    assert values(near_duplicate_classes(spark, small_dir)) == brute_force_clusters(
        rows
    )
