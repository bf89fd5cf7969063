"""Align the tokens of two tokenizers, as needed for cross-tokenizer model distillation.

A text is split into groups at the byte offsets where both tokenizers end a token. These shared boundaries
are found by divide and conquer: binary search locates one near the middle of an interval, and both halves
are split recursively. An interval with no shared boundary is a group. Tokens in the same group are *linked*.
"""

import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from listing_lake.llm.rows import (
    add_fields,
    checkpoint_rows,
    load_corpus,
    temp_column_name,
)
from listing_lake.llm.vocabularies import (
    SpacePrefixedTexts,
    Vocabulary,
    byte_level,
    concat_binary_runs,
    sentence_pieces,
)
from listing_lake.llm.words import ranges, iter_text_slices, iter_slices_by_size
from listing_lake.operators.joins import broadcast_or_salted_join

_ALIGNMENT_FIELDS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_LINK_FIELDS = ("a_id", "b_id", "n")
_SUMMARY_FIELDS = ("n_a", "n_b", "n_groups", "groups_sha256", "links")
_SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
    "links array<struct<a_id: int, b_id: int, n: bigint>>"
)


def _nearest_shared_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """For each interval of ``a_ends``, return an interior index near its middle whose offset is in ``b_ends``, or 0.

    The search window doubles each step, so a long interval with no shared boundary takes few iterations.
    """

    def is_shared(indices: np.ndarray) -> np.ndarray:
        return b_ends[np.searchsorted(b_ends, a_ends[indices])] == a_ends[indices]

    middle, radius = (low + high) // 2, 0
    found = middle * is_shared(middle)
    pending = np.flatnonzero(found == 0)
    while len(
        pending := pending[
            (found[pending] == 0) & (middle[pending] + radius + 1 < high[pending])
        ]
    ):
        radius = 2 * radius + 1
        starts = np.maximum(middle[pending] - radius, low[pending] + 1)
        counts = np.minimum(middle[pending] + radius + 1, high[pending]) - starts
        candidates = ranges(starts, counts)
        hits = is_shared(candidates)
        found[np.repeat(pending, counts)[hits]] = candidates[hits]
    return found


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, known_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in each of two ascending arrays, of the offsets present in both.

    ``known_indices`` are already known shared boundaries in ``a_ends`` and must include its first and
    last index. All intervals at the same recursion depth are split in one vectorised step.
    """
    boundaries = [known_indices]
    low = known_indices[:-1]
    high = known_indices[1:]
    while len(splittable := np.flatnonzero(high - low > 1)):
        found = _nearest_shared_boundary(
            a_ends, b_ends, low[splittable], high[splittable]
        )
        to_split = splittable[found > 0]
        found = found[found > 0]
        boundaries.append(found)
        low = np.column_stack([low[to_split], found]).ravel()
        high = np.column_stack([found, high[to_split]]).ravel()
    a_boundaries = np.sort(np.concatenate(boundaries))
    return a_boundaries, np.searchsorted(b_ends, a_ends[a_boundaries])


def _zero_based_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _align_tokens(
    a: Vocabulary, b: Vocabulary, a_ids: pa.ListArray, b_ids: pa.ListArray
) -> pa.StructArray:
    """Align texts whose two encodings decode to the same bytes."""
    a_ends, b_ends = (
        np.append(0, np.cumsum(vocabulary.lengths[ids.flatten().to_numpy()]))
        for vocabulary, ids in ((a, a_ids), (b, b_ids))
    )
    boundaries = find_shared_boundaries(
        a_ends, b_ends, np.unique(_zero_based_offsets(a_ids))
    )
    group_offsets = np.searchsorted(boundaries[0], _zero_based_offsets(a_ids))
    sizes = (
        _to_list_array(group_offsets, np.diff(indices).astype(np.int32))
        for indices in boundaries
    )
    return pa.StructArray.from_arrays([a_ids, b_ids, *sizes], _ALIGNMENT_FIELDS)


@dataclass(frozen=True)
class TokenAligner:
    """Aligns a byte-level tokenizer A with a SentencePiece tokenizer B, each stored as its file contents."""

    a_definition: bytes = field(repr=False)
    b_model: bytes = field(repr=False)

    @classmethod
    def from_files(cls, a_path: str | Path, b_path: str | Path) -> Self:
        """Read A's JSON file and B's model file. Executors receive the contents, so they do not need the files."""
        return cls(Path(a_path).read_bytes(), Path(b_path).read_bytes())

    def align_batch(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`alignment` for one Arrow batch of texts."""
        a = byte_level(self.a_definition)
        b = sentence_pieces(self.b_model)
        prefixed = SpacePrefixedTexts(
            texts, by_words=a.keeps_words_apart and b.keeps_words_apart
        )
        a_ids, b_ids = a.encode(prefixed), b.encode(prefixed)
        is_lossless = pc.and_(
            pc.equal(a.spell(a_ids), prefixed.whole),
            pc.equal(b.spell(b_ids), prefixed.whole),
        )
        a_ids, b_ids = (
            pc.if_else(is_lossless, ids, pa.scalar([], ids.type))
            for ids in (a_ids, b_ids)
        )
        return pa.concat_arrays(
            [
                _align_tokens(a, b, a_ids[row_slice], b_ids[row_slice])
                for row_slice in [*iter_text_slices(texts)] or [slice(0)]
            ]
        )

    def alignment(self, text: Column) -> Column:
        """Return a text's token ids (``a_ids``, ``b_ids``) and token counts per group (``a_sizes``, ``b_sizes``).

        Both tokenizers encode the text with one leading space and no special tokens. All four arrays
        are empty if the text is null or empty, or does not round-trip through both tokenizers.
        """
        return arrow_udf(
            self.align_batch,
            ", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS),
        )(text)

    def align(self, docs: DataFrame) -> DataFrame:
        """Add the four array columns of :meth:`alignment`.

        Texts are never truncated. Rows are processed independently, so duplicate rows get the same
        result and empty input gives empty output.
        """
        return add_fields(docs, self.alignment(col("text")), *_ALIGNMENT_FIELDS)


class _GroupedTokens(NamedTuple):
    """One tokenizer's flattened ``ids``, each token's group index (``groups``) and each group's end offset (``stops``)."""

    ids: np.ndarray
    groups: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, ids: pa.ListArray, sizes: pa.ListArray) -> Self:
        sizes = sizes.flatten().to_numpy()
        return cls(
            ids.flatten().to_numpy(),
            np.repeat(np.arange(len(sizes)), sizes),
            np.cumsum(sizes),
        )

    def tallies(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, token id and occurrence count of each distinct ``(group, id)`` pair."""
        keys, counts = np.unique(self.groups << bits | self.ids, return_counts=True)
        return keys >> bits, keys & (1 << bits) - 1, counts


def _count_links(
    a: _GroupedTokens, b: _GroupedTokens, group_offsets: np.ndarray, bits: int
) -> pa.ListArray:
    """Count the links for each distinct pair of token ids in each text.

    Ids are counted before they are paired, so a long group of a few repeated tokens produces few pairs.
    """
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = a.tallies(
        bits
    ), b.tallies(bits)
    b_sizes = np.bincount(b_groups, minlength=group_offsets[-1])
    left = np.repeat(np.arange(len(a_groups)), b_sizes[a_groups])
    right = ranges((np.cumsum(b_sizes) - b_sizes)[a_groups], b_sizes[a_groups])
    rows = np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets))
    pairs = pa.array(
        (rows[a_groups] << bits | a_ids)[left] << bits | b_ids[right]
    ).dictionary_encode()
    totals = np.zeros(len(pairs.dictionary), np.int64)
    np.add.at(totals, pairs.indices.to_numpy(), a_counts[left] * b_counts[right])
    order = np.argsort(pairs.dictionary.to_numpy())
    keys = pairs.dictionary.to_numpy()[order]
    ids = ((keys >> shift & (1 << bits) - 1).astype(np.int32) for shift in (bits, 0))
    offsets = np.searchsorted(keys >> 2 * bits, np.arange(len(group_offsets)))
    return _to_list_array(
        offsets, pa.StructArray.from_arrays([*ids, totals[order]], _LINK_FIELDS)
    )


@lru_cache(maxsize=4)
def _id_string_table(bits: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}".encode()
            for separator in ",|;"
            for token_id in range(1 << bits)
        ],
        pa.large_binary(),
    )


def _group_digests(
    a: _GroupedTokens, b: _GroupedTokens, offsets: np.ndarray, bits: int
) -> pa.Array:
    """Return the SHA-256 of each text's groups serialised as ``a1,a2|b1;a3|b2,b3``, or an empty string if it has none."""
    table_indices = np.empty(offsets[-1], np.int64)
    table_indices[np.arange(len(a.ids)) + np.append(0, b.stops)[a.groups]] = a.ids
    table_indices[np.arange(len(b.ids)) + a.stops[b.groups]] = b.ids
    table_indices[a.stops + np.append(0, b.stops)[:-1] - 1] += 1 << bits
    table_indices[a.stops + b.stops - 1] += 2 << bits
    serialised = concat_binary_runs(
        _id_string_table(bits).take(table_indices), offsets
    ).to_pylist()
    return pa.array(
        [
            hashlib.sha256(groups[:-1]).hexdigest() if groups else ""
            for groups in serialised
        ],
        pa.string(),
    )


def _summarise_slice(alignments: pa.StructArray) -> pa.StructArray:
    a_ids, b_ids, a_sizes, b_sizes = alignments.flatten()
    a = _GroupedTokens.of(a_ids, a_sizes)
    b = _GroupedTokens.of(b_ids, b_sizes)
    bits = int(max(a.ids.max(initial=0), b.ids.max(initial=0))).bit_length()
    a_offsets, b_offsets, group_offsets = offsets = [
        _zero_based_offsets(lists) for lists in (a_ids, b_ids, a_sizes)
    ]
    columns = [
        *map(np.diff, offsets),
        _group_digests(a, b, a_offsets + b_offsets, bits),
        _count_links(a, b, group_offsets, bits),
    ]
    return pa.StructArray.from_arrays(columns, _SUMMARY_FIELDS)


def _summarise(alignments: pa.Array) -> pa.Array:
    row_slices = [
        *iter_slices_by_size(
            4 * np.diff(_zero_based_offsets(alignments.field("a_ids")))
        )
    ] or [slice(0)]
    return pa.concat_arrays(
        [_summarise_slice(alignments[row_slice]) for row_slice in row_slices]
    )


def summarise_alignment(alignment: Column) -> Column:
    """Summarise an alignment as ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``.

    ``links`` holds the distinct ``(a_id, b_id)`` pairs that share a group, each with its link count ``n``.
    """
    return arrow_udf(_summarise, _SUMMARY_SCHEMA)(alignment)


def pair_counts(docs: DataFrame) -> DataFrame:
    """Build the A-to-B mapping table: each linked id pair with its document frequency (``documents``) and ``is_best``.

    A pair is best if it has the highest document frequency for its ``a_id``, including ties. ``docs`` must
    have a ``links`` column, and every row counts as a document, even a duplicate.
    """
    counts = (
        docs.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("documents"))
    )
    counts = checkpoint_rows(counts).rows
    # Safe to broadcast: at most one row per vocabulary id.
    max_counts = broadcast(
        counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    flagged = counts.join(max_counts, "a_id").withColumn(
        "is_best", col("documents") == col("highest")
    )
    return flagged.drop("highest")


def score_links(docs: DataFrame) -> DataFrame:
    """Replace each document's ``links`` with the metrics ``n_links``, ``n_best`` and ``count_sum``.

    The last two are based on :func:`pair_counts` over all documents. All three are 0 if there are no links.
    """
    row_id_col = temp_column_name()
    with_row_id = checkpoint_rows(
        docs.withColumn(row_id_col, monotonically_increasing_id())
    ).rows
    links = broadcast_or_salted_join(
        with_row_id.select(row_id_col, inline("links")),
        pair_counts(with_row_id),
        ["a_id", "b_id"],
        row_id_col,
    )
    n = col("n")
    metrics = {
        "n_links": n,
        "n_best": when(col("is_best"), n),
        "count_sum": n * col("documents"),
    }
    totals = links.groupBy(row_id_col).agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    scored = (
        with_row_id.drop("links", *metrics)
        .join(totals.hint("shuffle_hash"), row_id_col, "left")
        .drop(row_id_col)
    )
    return scored.withColumns({name: coalesce(name, lit(0)) for name in metrics})


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise each document's token alignment and score its links by their frequency in the corpus.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligner = TokenAligner.from_files(
        tokenizer_path / "byte_bpe_50k.json", tokenizer_path / "piece_bpe_32k.model"
    )
    docs = load_corpus(spark, data_dir).select(
        "doc_id", summarise_alignment(aligner.alignment(col("text"))).alias("aligned")
    )
    scored = score_links(docs.select("doc_id", "aligned.*"))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
