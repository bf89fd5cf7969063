"""Find items that occur in two or more sets by range-partitioning postings on the item hash.

Nearly all shingles in a corpus are unique, and one Spark row per shingle would cost more than the
text itself. Each task therefore packs its postings for a partition (fragment) into a single row, and
each partition packs its shared items in the same way, by owner hash range.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from listing_lake.llm.words import (
    HashSets,
    counts_to_offsets,
    find_run_starts,
    iter_text_slices,
)

# Postings a task sorts at once when packing or reading a partition: about 100 MB of arrays.
POSTINGS_PER_SORT = 2_000_000
# An item is hot if it has at least 256 owners in total, counting only chunks where it has at least 4.
HOT_IN_CHUNK, HOT_IN_CORPUS = 4, 256
# The hottest items are broadcast, at 16 bytes each. Those beyond this limit are counted as regular items.
MAX_HOT_ITEMS = 2_000_000

SetReader = Callable[[pa.RecordBatch], tuple[np.ndarray, HashSets]]
_BLOCK = "part int, owners binary, counts binary, items binary"


def _iter_posting_chunks(
    batches: Iterator[pa.RecordBatch], read_sets: SetReader
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of parallel owner and item arrays, deduplicating sets by owner within each chunk."""
    owners, items, seen, size = [], [], set(), 0
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            owner_ids, sets = read_sets(batch[text_slice])
            is_new = np.zeros(len(owner_ids), bool)
            for index, owner_id in enumerate(owner_ids.tolist()):
                is_new[index] = owner_id not in seen
                seen.add(owner_id)
            mask = np.repeat(is_new, sets.sizes())
            owners.append(np.repeat(owner_ids, sets.sizes())[mask])
            items.append(sets.items[mask])
            size += len(items[-1]) + len(owner_ids)
            if size >= POSTINGS_PER_SORT:
                yield np.concatenate(owners), np.concatenate(items)
                owners, items, seen, size = [], [], set(), 0
    if size:
        yield np.concatenate(owners), np.concatenate(items)


def _find_hot_items(
    rows: DataFrame, read_sets: SetReader
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total posting count, the sorted hot items, and a lower bound on each one's owner count."""

    def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, items in _iter_posting_chunks(batches, read_sets):
            items.sort()
            starts = find_run_starts(items)
            counts = np.diff(starts, append=len(items))
            is_hot = counts >= HOT_IN_CHUNK
            yield pa.record_batch(
                {"item": items[starts[is_hot]].view(np.int64), "n": counts[is_hot]}
            )
            yield pa.record_batch({"item": pa.nulls(1, pa.int64()), "n": [len(items)]})

    counts_df = (
        rows.mapInArrow(count_items, "item bigint, n bigint")
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
    )
    filtered_df = counts_df.filter(col("item").isNull() | (col("n") >= HOT_IN_CORPUS))
    top_counts = (
        filtered_df.orderBy(desc("n"), "item").limit(MAX_HOT_ITEMS + 1).toArrow()
    )
    hot = top_counts.drop_null()
    items = hot["item"].to_numpy().view(np.uint64)
    order = np.argsort(items)
    total_postings = top_counts["n"][0].as_py() if top_counts.num_rows else 0
    return total_postings, items[order], hot["n"].to_numpy()[order]


def _hot_counts(
    items: np.ndarray, hot_items: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up the precomputed count of each item, returning 0 for items that are not hot."""
    if not len(hot_items):
        return np.zeros(len(items), np.int64)
    indices = np.minimum(np.searchsorted(hot_items, items), len(hot_items) - 1)
    return counts[indices] * (hot_items[indices] == items)


def _pack_postings(
    partition_keys: np.ndarray,
    num_partitions: int,
    owners: np.ndarray,
    **values: np.ndarray,
) -> pa.RecordBatch:
    """Pack postings into one row per hash range of ``partition_keys``, run-length encoding the owners."""
    partition_ids = (
        (partition_keys.view(np.uint64) >> 32) * np.uint64(num_partitions) >> 32
    ).astype(np.min_scalar_type(num_partitions))
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    owners = owners[order]
    run_offsets = np.append(find_run_starts(partition_ids, owners), len(partition_ids))
    block_offsets = np.append(find_run_starts(partition_ids), len(partition_ids))

    def to_binary_array(array: np.ndarray, offsets: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer((offsets * array.itemsize).astype(np.int32)),
            pa.py_buffer(array),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    columns = {
        "part": partition_ids[block_offsets[:-1]].astype(np.int32),
        "owners": to_binary_array(
            owners[run_offsets[:-1]], np.searchsorted(run_offsets, block_offsets)
        ),
        "counts": to_binary_array(
            np.diff(run_offsets).astype(np.int32),
            np.searchsorted(run_offsets, block_offsets),
        ),
    }
    return pa.record_batch(
        columns
        | {
            name: to_binary_array(array[order], block_offsets)
            for name, array in values.items()
        }
    )


def _unpack_column(blocks: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)


def _find_shared_in_fragment(
    blocks: pa.Table, hot: list[np.ndarray], num_partitions: int
) -> pa.Table:
    """Count the owners of each item and pack the shared items by owner hash range."""
    # Copies of a set in different chunks emit identical runs, so deduplicate by owner.
    owner_ids = _unpack_column(blocks, "owners", np.int64)
    counts = _unpack_column(blocks, "counts", np.int32)
    is_first = np.zeros(len(owner_ids), bool)
    is_first[np.unique(owner_ids, return_index=True)[1]] = True
    items = _unpack_column(blocks, "items", np.uint64)[np.repeat(is_first, counts)]

    order = np.argsort(items)
    starts = find_run_starts(items[order])
    lengths = np.diff(starts, append=len(items))
    hot_counts = _hot_counts(items[order[starts]], *hot)
    owner_counts = np.empty(len(items), np.uint32)
    owner_counts[order] = np.repeat(
        np.where(hot_counts > 0, hot_counts, lengths).clip(max=0xFFFFFFFF), lengths
    )

    is_shared = owner_counts > 1
    owners = np.repeat(owner_ids[is_first], counts[is_first])[is_shared]
    return pa.table(
        _pack_postings(
            owners,
            num_partitions,
            owners,
            items=items[is_shared],
            holders=owner_counts[is_shared],
        )
    )


def _group_by_owner(blocks: pa.Table) -> pa.Table:
    """Return one row per owner, with its items sorted by owner count and then by hash."""
    owner_ids, owner_indices = np.unique(
        _unpack_column(blocks, "owners", np.int64), return_inverse=True
    )
    owners = np.repeat(owner_indices, _unpack_column(blocks, "counts", np.int32))
    items = _unpack_column(blocks, "items", np.uint64)
    owner_counts = _unpack_column(blocks, "holders", np.uint32)
    order = np.lexsort([items, owners << 32 | owner_counts])
    offsets = counts_to_offsets(np.bincount(owners))
    min_owner_counts = owner_counts[order[offsets[:-1]]].astype(np.int64)
    return pa.table(
        {
            "owner": owner_ids,
            "shared": HashSets(items[order], offsets).to_arrow(),
            "holders": min_owner_counts,
        }
    )


def shared_items(rows: DataFrame, read_sets: SetReader) -> DataFrame:
    """Return ``(owner, shared)``: the items each owner shares with at least one other, rarest first.

    ``rows`` must have a ``text`` column, and ``read_sets`` maps a batch of them to owners and their
    sets. An owner is a well-mixed 64-bit hash, and rows with the same owner must have the same set.
    Item order is consistent across all owners. Owners with no shared items are omitted. The
    ``holders`` column is the owner count of the rarest shared item.
    """
    spark = rows.sparkSession
    total_postings, *hot_items = _find_hot_items(rows, read_sets)
    hot_broadcast = spark.sparkContext.broadcast(hot_items)
    num_partitions = max(
        math.ceil(total_postings / POSTINGS_PER_SORT),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, items in _iter_posting_chunks(batches, read_sets):
            # Partition hot items by owner to spread them across all partitions and avoid skew.
            partition_keys = np.where(
                _hot_counts(items, *hot_broadcast.value) > 0,
                owners.view(np.uint64),
                items,
            )
            yield _pack_postings(partition_keys, num_partitions, owners, items=items)

    def find_shared(blocks: pa.Table) -> pa.Table:
        return _find_shared_in_fragment(blocks, hot_broadcast.value, num_partitions)

    by_item = (
        rows.mapInArrow(pack, _BLOCK)
        .repartitionById(num_partitions, "part")
        .groupBy("part")
    )
    by_owner = by_item.applyInArrow(
        find_shared, f"{_BLOCK}, holders binary"
    ).repartitionById(num_partitions, "part")
    return by_owner.groupBy("part").applyInArrow(
        _group_by_owner, "owner bigint, shared array<bigint>, holders bigint"
    )
