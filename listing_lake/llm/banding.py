"""MinHash LSH banding: tune the band parameters and cluster colliding sets within a single task."""

import math
from fractions import Fraction

import numpy as np

from listing_lake.llm.words import (
    GOLDEN_RATIO_64,
    HashSets,
    mix64,
    counts_to_offsets,
    ranges,
    find_run_starts,
)

PAIRS_PER_SORT = 1 << 14


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return ``(rows, bands)`` with the most rows per band that achieves ``recall`` for pairs at the threshold."""
    for rows in range(max_hashes, 0, -1):
        bands = (
            math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if threshold < 1
            else 1
        )
        if rows * bands <= max_hashes:
            return rows, bands
    raise ValueError(f"{max_hashes} hashes are too few for this threshold and recall")


def min_hashes(items: np.ndarray, offsets: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute MinHash values for the non-empty segments of ``items``, with one row per hash function."""
    multipliers = mix64(
        np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)
    return np.array(
        [
            np.minimum.reduceat(items * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )


def band_keys(sets: HashSets, rows: int, bands: int) -> HashSets:
    """Compute an LSH bucket key for each band of each set's MinHash signature."""
    keys = np.zeros(1, np.uint64)
    for values in min_hashes(sets.items, sets.offsets, rows * bands).reshape(
        rows, bands, -1
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + values)
    return HashSets(keys.T.ravel(), np.arange(len(sets.offsets)) * bands)


def _intersection_sizes(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the items shared by each pair of rows, treating 0 as padding."""
    overlaps = np.empty(len(left), np.int64)
    for batch in (
        slice(start, start + PAIRS_PER_SORT)
        for start in range(0, len(left), PAIRS_PER_SORT)
    ):
        merged = np.sort(np.hstack([padded[left[batch]], padded[right[batch]]]), axis=1)
        overlaps[batch] = np.count_nonzero(
            (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != 0), axis=1
        )
    return overlaps


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the endpoints in the two rows of ``edges`` and return the lowest index in each set's component."""
    while ((edges := roots[edges])[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def cluster_similar_sets(
    sets: HashSets, threshold: float, rows: int, bands: int
) -> np.ndarray:
    """Label each small set with the lowest index in its connected component of colliding, similar pairs.

    Each pass verifies a bucket's pivot against the members in other components, then removes the pivot
    from the bucket. The first pivot is the set with the most overlap, which connects a group of duplicates
    at once. Later pivots come from the smallest component, until the bucket has only one component left.
    A pair is therefore skipped only if it is already connected.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    sizes = sets.sizes()
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    roots = np.arange(len(sizes))
    padded = np.zeros((len(sizes), sizes.max()), np.uint64)
    padded[set_ids, ranges(np.zeros_like(sizes), sizes)] = sets.items
    _, item_ids, item_counts = np.unique(
        sets.items, return_inverse=True, return_counts=True
    )
    n_shared = np.bincount(set_ids[item_counts[item_ids] > 1], minlength=len(sizes))
    eligible = np.flatnonzero(
        n_shared * min_jaccard.denominator >= sizes * min_jaccard.numerator
    )
    keys = band_keys(
        HashSets(
            sets.items[ranges(sets.offsets[eligible], sizes[eligible])],
            counts_to_offsets(sizes[eligible]),
        ),
        rows,
        bands,
    )
    buckets = np.unique(keys.items, return_inverse=True)[1]
    members = np.repeat(eligible, bands)
    pivot_ranks = np.argsort(np.argsort(-np.bincount(set_ids, item_counts[item_ids])))
    while len(members):
        order = np.argsort(
            buckets * (len(sizes) + 1) + pivot_ranks[members], kind="stable"
        )
        buckets, members = buckets[order], members[order]
        starts = find_run_starts(buckets)
        lengths = np.diff(starts, append=len(members))
        pivots = np.repeat(members[starts], lengths)
        is_disconnected = roots[pivots] != roots[members]
        pairs = np.array(
            np.divmod(
                np.unique((pivots * len(sizes) + members)[is_disconnected]), len(sizes)
            )
        )
        overlaps = _intersection_sizes(padded, *pairs)
        is_similar = (
            overlaps * min_jaccard.denominator
            >= (sizes[pairs].sum(axis=0) - overlaps) * min_jaccard.numerator
        )
        roots = _union_components(roots, pairs[:, is_similar])
        keep_mask = np.repeat(
            np.logical_or.reduceat(roots[pivots] != roots[members], starts), lengths
        )
        keep_mask[starts] = False
        buckets = buckets[keep_mask]
        members = members[keep_mask]
        pivot_ranks = np.bincount(roots)[roots]
    return roots
