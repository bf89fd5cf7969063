"""Split texts into paragraphs for substring deduplication."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from listing_lake.llm.banding import min_hashes
from listing_lake.llm.words import (
    GOLDEN_RATIO_64,
    HashSets,
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    ranges,
    find_run_starts,
)

# MinHash values per line. A line is a duplicate candidate if another text shares any of them.
SCREENING_HASHES = 5


def _sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every ``window_size`` consecutive values, computed by window doubling."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


@dataclass(frozen=True)
class ParagraphSplitter:
    """Splits texts into lines of at least ``passage_words`` words and overlapping blocks of ``block_words``.

    Lines alone would miss a passage that is embedded in a line or spans several. So a block is selected
    from every sliding window of ``passage_words`` words by winnowing (Schleimer et al., 2003), based only
    on the window's content. Adjacent windows usually select the same block. Blocks are long enough to meet
    a similarity threshold of 0.75 after a one-word change. A block's first shingle is its *anchor*.
    """

    passage_words: int = 50
    block_words: int = 40
    width: int = 5

    def __post_init__(self):
        if not self.width <= self.block_words <= self.passage_words:
            raise ValueError(
                "a shingle must fit into a block, and a block into a passage"
            )

    def cut(self, texts: pa.Array) -> "Paragraphs":
        """Split ``texts`` into paragraphs, with all lines ordered before all blocks."""
        return Paragraphs(texts, self)


class Paragraphs:
    """The paragraphs extracted from a batch of texts.

    ``rows`` holds the index of each paragraph's text. ``starts`` and ``stops`` are byte offsets into
    ``raw``, the concatenated texts.
    """

    def __init__(self, texts: pa.Array, splitter: ParagraphSplitter):
        self._cutter, self._words = splitter, (words := TokenizedTexts(texts))
        self._shingles, offsets = words.shingles(splitter.width)
        self.raw = b" ".join(
            [b"", *texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]
        )

        line_breaks = np.union1d(
            np.flatnonzero(np.frombuffer(self.raw, np.uint8) == ord("\n")),
            words.text_starts,
        )
        line_starts = np.searchsorted(words.starts, line_breaks)
        is_long = np.diff(line_starts) >= splitter.passage_words
        long_line_starts = line_starts[:-1][is_long]
        line_lengths = np.diff(line_starts)[is_long]
        self._n_lines = len(long_line_starts)

        self._stretches = ranges(
            offsets[:-1], np.maximum(words.counts - (splitter.passage_words - 1), 0)
        )
        sort_keys = self._shingles >> 32 << 32 | np.arange(
            len(self._shingles), dtype=np.uint64
        )
        window_mins = _sliding_window_min(
            sort_keys, splitter.passage_words - splitter.block_words + 1
        )[self._stretches]
        self._choosers = np.append(find_run_starts(window_mins), len(window_mins))
        block_starts = (window_mins[self._choosers[:-1]] & 0xFFFFFFFF).view(np.int64)

        line_rows = np.searchsorted(words.offsets, long_line_starts, "right")
        self.rows = (
            np.concatenate([line_rows, np.searchsorted(offsets, block_starts, "right")])
            - 1
        )
        shift = (words.offsets - offsets)[self.rows]
        self._first_words = np.concatenate(
            [long_line_starts, block_starts + shift[self._n_lines :]]
        )
        self._first_shingles = self._first_words - shift
        self._n_words = np.concatenate(
            [line_lengths, np.full(len(block_starts), splitter.block_words)]
        )
        self._anchors = np.concatenate(
            [
                np.zeros(self._n_lines, np.uint64),
                mix64(self._shingles[block_starts]) | 1,
            ]
        )
        self.starts, self.stops = (
            words.starts[self._first_words],
            words.ends[self._first_words + self._n_words - 1],
        )

    def _shingles_of(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self._n_words[indices] - (self._cutter.width - 1)
        return self._shingles[
            ranges(self._first_shingles[indices], counts)
        ], counts_to_offsets(counts)

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe hashes used to find duplicate candidates, and the paragraph index of each.

        Duplicates share at least one probe. Blocks use their anchor, and lines use a few MinHash values.
        """
        line_probes = mix64(
            min_hashes(
                *self._shingles_of(slice(self._n_lines)), SCREENING_HASHES
            ).T.ravel()
        )
        paragraph_indices = np.repeat(
            np.arange(len(self.rows)), np.where(self._anchors == 0, SCREENING_HASHES, 1)
        )
        return (
            np.concatenate([line_probes, self._anchors[self._n_lines :]]),
            paragraph_indices,
        )

    def probe_sets(self) -> HashSets:
        """Return the set of probe hashes for each text."""
        probes, paragraph_indices = self.probes()
        rows = self.rows[paragraph_indices]
        sizes = np.bincount(rows, minlength=len(self._words.counts))
        return HashSets.of(
            probes[np.argsort(rows, kind="stable")], counts_to_offsets(sizes)
        )

    def _stretch_hashes(self, indices: np.ndarray) -> pa.Array:
        """Hash the windows that selected each given block, to distinguish them within it. Lines have none."""
        bounds = np.concatenate([np.zeros(self._n_lines, np.int64), self._choosers])
        counts = np.diff(bounds)[indices]
        first_shingles = self._stretches[ranges(bounds[indices], counts)]
        prefix_sums = np.cumsum(np.insert(self._shingles, 0, 0))
        last_shingles = first_shingles + self._cutter.passage_words - self._cutter.width
        hashes = (
            prefix_sums[last_shingles + 1] - prefix_sums[first_shingles]
        ) * GOLDEN_RATIO_64 + self._shingles[first_shingles]
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts).astype(np.int32), hashes.astype(np.int32)
        )

    def describe(self, indices: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Return the output columns for the given paragraphs. Identical paragraphs share a ``node``.

        ``start`` and ``stop`` are the byte range. ``low`` and ``high`` pad it by ``passage_words`` on each side.
        """
        words = self._words
        rows = self.rows[indices]
        anchors = self._anchors[indices].view(np.int64)
        shingle_sets = HashSets.of(*self._shingles_of(indices))
        first_words = self._first_words[indices]
        margin = self._cutter.passage_words
        byte_offsets = {
            "start": self.starts[indices],
            "stop": self.stops[indices],
            "low": words.starts[np.maximum(first_words - margin, words.offsets[rows])],
            "high": words.ends[
                np.minimum(
                    first_words + self._n_words[indices] + margin,
                    words.offsets[rows + 1],
                )
                - 1
            ],
        }
        return {
            name: (offset - words.text_starts[rows] - 1).astype(np.int32)
            for name, offset in byte_offsets.items()
        } | {
            "node": shingle_sets.digests() ^ anchors,
            "anchor": anchors,
            "size": shingle_sets.sizes(),
            "stretches": self._stretch_hashes(indices),
        }
