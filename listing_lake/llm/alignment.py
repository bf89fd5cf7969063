"""Align a query shingle sequence with a reference sequence to find near-duplicate spans."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from listing_lake.llm.words import counts_to_offsets


def find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive stop index of each run of true values."""
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _iter_matching_runs(
    query: np.ndarray, reference: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the longest exact matches from left to right, as ``(query start, reference start, length)``.

    When a shingle occurs at several reference positions, a galloping search over prefix sums narrows
    the candidates, so even a text made of one repeated phrase takes few iterations.
    """
    order = np.argsort(reference, kind="stable")
    lower_bounds, upper_bounds = (
        np.searchsorted(reference[order], query, side) for side in ("left", "right")
    )
    query_sums, ref_sums = (
        np.cumsum(np.append(np.uint64(0), shingles)) for shingles in (query, reference)
    )
    offset = 0
    for start, stop in find_true_runs(upper_bounds > lower_bounds):
        while start < stop:
            candidates = order[lower_bounds[start] : upper_bounds[start]]
            length = 1
            step = 1
            while len(candidates) > 1 and (step := min(step, stop - start - length)):
                in_bounds = candidates[candidates + length + step <= len(reference)]
                target_sum = np.diff(query_sums[[start, start + length + step]])
                if len(
                    matching := in_bounds[
                        ref_sums[in_bounds + length + step] - ref_sums[in_bounds]
                        == target_sum
                    ]
                ):
                    candidates = matching
                    length = length + step
                    step = 2 * step
                else:
                    step //= 2
            ref_start = int(candidates[np.abs(candidates - start - offset).argmin()])
            max_length = min(stop - start, len(reference) - ref_start)
            length = int(
                np.append(
                    query[start : start + max_length]
                    == reference[ref_start : ref_start + max_length],
                    False,
                ).argmin()
            )
            yield start, ref_start, length
            start, offset = start + length, ref_start - start


@dataclass(frozen=True)
class SpanAligner:
    """Find near-duplicate spans of at least ``window`` shingles whose similarity reaches ``threshold``.

    A span starts and ends on a shingle shared by both sequences, which excludes the surrounding text.
    """

    window: int
    width: int
    threshold: float

    @property
    def least_matched(self) -> int:
        """The minimum number of shingles that two similar spans must share."""
        return math.ceil(2 * self.window * self.threshold / (1 + self.threshold) - 1e-9)

    def _chains(
        self, query: np.ndarray, reference: np.ndarray
    ) -> list[list[tuple[int, int, int]]]:
        """Group matching runs into chains whose gaps are smaller than a window in both sequences."""
        closed, active = [], []
        for run in _iter_matching_runs(query, reference):
            closed += [
                chain
                for chain in active
                if run[0] - chain[-1][0] - chain[-1][2] >= self.window
            ]
            active = [
                chain
                for chain in active
                if run[0] - chain[-1][0] - chain[-1][2] < self.window
            ]
            extendable = [
                chain
                for chain in active
                if abs(run[1] - chain[-1][1] - chain[-1][2]) < self.window
            ]
            if extendable:
                extendable[0].append(run)
            else:
                active.append([run])
        return [
            chain
            for chain in closed + active
            if sum(run[2] for run in chain) >= self.least_matched
        ]

    def _is_similar(self, query: np.ndarray, reference: np.ndarray) -> bool:
        """Check exact Jaccard similarity, padding spans shorter than a window with mismatches."""
        padding = sum(max(self.window - len(span), 0) for span in (query, reference))
        query_set = set(query.tolist())
        ref_set = set(reference.tolist())
        overlap = len(query_set & ref_set)
        return overlap >= self.threshold * (
            len(query_set) + len(ref_set) - overlap + padding
        )

    def repeats(self, query: np.ndarray, reference: np.ndarray) -> np.ndarray:
        """Return a mask of the query shingles that lie in a near-duplicate of a reference span."""
        is_duplicate = np.zeros(len(query), bool)
        for chain in self._chains(query, reference):
            starts, ref_starts, lengths = np.array(chain).T
            stops = starts + lengths
            ref_stops = ref_starts + lengths
            cum_matched = counts_to_offsets(lengths)
            # Alignment score (matched minus unmatched words) from the chain's start to each run's start and end.
            start_scores = (
                2 * (cum_matched[:-1] + (self.width - 1) * np.arange(len(chain)))
                - starts
            )
            end_scores = start_scores + lengths + self.width - 1
            for first in range(len(chain)):
                ref_lows = np.minimum.accumulate(ref_starts[first:])
                ref_highs = np.maximum.accumulate(ref_stops[first:])
                overlaps = cum_matched[first + 1 :] - cum_matched[first]
                total_sizes = np.maximum(
                    stops[first:] - starts[first], self.window
                ) + np.maximum(ref_highs - ref_lows, self.window)
                # No prefix or suffix of a span may contain more unmatched words than matched ones.
                has_valid_ends = (
                    end_scores[first:] >= np.maximum.accumulate(end_scores[first:])
                ) & (np.minimum.accumulate(start_scores[first:]) >= start_scores[first])
                is_long_enough = stops[first:] - starts[first] >= self.window
                is_candidate = overlaps >= self.threshold * (total_sizes - overlaps)
                for last in np.flatnonzero(
                    has_valid_ends & is_long_enough & is_candidate
                )[::-1]:
                    span = slice(starts[first], stops[first + last])
                    if is_duplicate[span].all() or self._is_similar(
                        query[span], reference[ref_lows[last] : ref_highs[last]]
                    ):
                        is_duplicate[span] = True
                        break
                if is_duplicate[starts[first] : stops[-1]].all():
                    break
        return is_duplicate
