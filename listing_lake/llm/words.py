"""Vectorised word and shingle hashing for Arrow batches of text, with no Python loop over words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024
SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(byte.lower() if is_word_byte(byte) else b" " for byte in all_bytes)


# Byte translation tables that lowercase A-Z and replace word delimiters with spaces. The delimiters are,
# respectively: ASCII whitespace, non-alphanumeric ASCII characters, and non-letter ASCII characters.
SPLIT_ON_WHITESPACE = _build_translation_table(lambda byte: not byte.isspace())
SPLIT_ON_PUNCTUATION = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)
SPLIT_ON_NON_LETTERS = _build_translation_table(
    lambda byte: byte.isalpha() or not byte.isascii()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have lengths ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and each index at which any of the equal-length arrays changes value."""
    changes = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes])[: len(columns[0])])


def iter_slices_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield row slices whose working arrays fit in the CPU cache, given each row's size in bytes."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
        stop = int(np.clip(max_stop, start + 1, start + SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice an array of texts with :func:`iter_slices_by_size`. Individual texts are never split."""
    return iter_slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy())


def text_udf(
    function: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to a text column one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in iter_text_slices(texts)]
            or [function(texts)]
        )

    return arrow_udf(apply, schema)


def build_text_buffer(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of the translated UTF-8 texts, each prefixed with a space, and those spaces' offsets.

    The buffer is padded with eight trailing spaces. Null texts are treated as empty.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 7]).translate(table)
    return np.frombuffer(data, np.uint8), counts_to_offsets(
        [len(text) + 1 for text in encoded]
    )


@dataclass(frozen=True)
class HashSets:
    """Sets of 64-bit hashes, stored as a flat array with offsets."""

    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, offsets: np.ndarray) -> Self:
        """Build the sets by sorting each run of items in place and deduplicating it."""
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            items[start:stop].sort()
        unique_indices = find_run_starts(
            items, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        )
        return cls(items[unique_indices], np.searchsorted(unique_indices, offsets))

    def sizes(self) -> np.ndarray:
        """Return the number of items in each set."""
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a signed 64-bit digest of each set. Equal sets have equal digests."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(self.items + GOLDEN_RATIO_64))]
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)

    def to_arrow(self) -> pa.Array:
        """Convert the sets to an Arrow array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.items.view(np.int64)
        )


class TokenizedTexts:
    """Texts split into words, stored as byte ranges in ``data`` with ``offsets`` to each text's first word."""

    def __init__(self, texts: pa.Array, table: bytes = SPLIT_ON_WHITESPACE):
        self.data, self.text_starts = build_text_buffer(texts, table)
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``max_bytes`` bytes, in 8-byte chunks."""
        lengths = np.minimum(self.ends - self.starts, max_bytes or len(self.data))
        uint64_view = np.ndarray(len(self.data) - 7, np.uint64, self.data, strides=(1,))
        hashes = mix64(uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, chunk_counts)
            byte_offsets = 8 * ranges(np.ones_like(chunk_counts), chunk_counts)
            chunks = (
                uint64_view[self.starts[word_indices] + byte_offsets]
                & _PREFIX_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
            )
            chunk_hashes = mix64(
                mix64(chunks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, counts_to_offsets(chunk_counts)[:-1]
            )
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and offsets to each text's first shingle.

        A text with fewer words yields one shingle containing all of them. A text with no words yields none.
        """
        shingle_counts = np.maximum(
            self.counts - (width - 1), np.minimum(self.counts, 1)
        )
        shingle_starts = ranges(self.offsets[:-1], shingle_counts)
        word_counts = np.repeat(self.counts, shingle_counts)
        hashes = np.concatenate([self.hashes(), np.zeros(width, np.uint64)])
        shingles = hashes[shingle_starts]
        for step in range(1, width):
            shingles = shingles * GOLDEN_RATIO_64 + hashes[shingle_starts + step] * (
                word_counts > step
            )
        return mix64(shingles), counts_to_offsets(shingle_counts)


def build_shingle_sets(texts: pa.Array, width: int) -> HashSets:
    """Return each text's distinct shingle hashes, splitting on ASCII whitespace and lowercasing A-Z."""
    return HashSets.of(*TokenizedTexts(texts).shingles(width))
