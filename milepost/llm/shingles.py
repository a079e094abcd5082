"""Convert texts to sets of hashed word shingles and compare a bounded number of sets per task.

Texts are lower-cased and split on whitespace. A text shorter than the shingle width produces a
single shingle of all its words, so blank texts match only each other.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from milepost.llm.batches import (
    lengths_to_offsets,
    indices_within_runs,
    find_run_offsets,
)

# An odd 64-bit multiplier with well-distributed bits: the fractional part of the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_ELEMENTS = 2**22


def shingle_hashes(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all 64-bit shingle hashes in order, including duplicates, and each text's offsets."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).to_numpy()
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero-pad each text so that shingles never cross text boundaries.
    offsets = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    positions = np.repeat(offsets[:-1], lengths) + indices_within_runs(lengths)
    padded[positions] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = (hashes + padded[shift : shift + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    counts = np.maximum(lengths - width + 1, 1)
    return hashes[
        np.repeat(offsets[:-1], counts) + indices_within_runs(counts)
    ], lengths_to_offsets(counts)


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature per set. Each entry's match probability is the Jaccard similarity."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=n_permutations, dtype=np.uint32
        )
        | 1
    )
    tokens = hashes.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(tokens * multiplier, offsets[:-1])
        for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1).view(np.int32)


def count_pairwise_matches(sketches: np.ndarray) -> np.ndarray:
    """Count matching byte positions for each pair of rows. Row length must be a multiple of 8."""
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // sketches.size)
    chunks = [
        np.bitwise_count(
            (sketches[start : start + chunk_size, None] == sketches).view(np.uint64)
        ).sum(axis=2, dtype=np.uint16)
        for start in range(0, len(sketches), chunk_size)
    ]
    return np.concatenate(chunks)


def count_pairwise_intersections(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct values shared by each pair of lists. The diagonal holds the set sizes."""
    n_lists = len(offsets) - 1
    intersections = np.zeros((n_lists, n_lists), np.int32)
    if not len(values):
        return intersections
    order = np.argsort(values, kind="stable")
    values = values[order]
    list_ids = np.repeat(np.arange(n_lists), np.diff(offsets))[order]
    distinct_indices = find_run_offsets(values, list_ids)[:-1]
    frequencies = np.diff(find_run_offsets(values[distinct_indices]))
    list_ids = list_ids[distinct_indices]
    set_sizes = np.bincount(list_ids, minlength=n_lists)

    # Only values in multiple lists, but not all of them, need a column in the incidence matrix.
    intersections += np.count_nonzero(frequencies == n_lists)
    is_partly_shared = (frequencies > 1) & (frequencies < n_lists)
    list_ids = list_ids[np.repeat(is_partly_shared, frequencies)]
    frequencies = frequencies[is_partly_shared]
    value_offsets = lengths_to_offsets(frequencies)
    for start, end in pairwise(
        [*range(0, len(frequencies), _MAX_MATRIX_ELEMENTS // n_lists), len(frequencies)]
    ):
        incidence = np.zeros((n_lists, end - start), np.float32)
        columns = np.repeat(np.arange(end - start), frequencies[start:end])
        incidence[list_ids[value_offsets[start] : value_offsets[end]], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, set_sizes)
    return intersections


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with its component's lowest index."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
