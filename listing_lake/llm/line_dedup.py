"""Line-level deduplication across documents, using an index that supports inserts and deletes.

The index consists of three tables. ``references`` maps lines to the documents that contain them,
``counts`` stores each line's exact reference count, and ``filters`` stores one cuckoo filter per shard
over the lines that have reached the threshold. The filters rule out almost every line without a
shuffle, and the remaining candidates are checked against the counts. Deleting a document removes its
references, so a line that falls below the threshold is removed from its filter and no longer dropped.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    split,
    transform,
    when,
)

from listing_lake.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter, might_contain
from listing_lake.llm.rows import (
    MAX_BROADCAST_ROWS,
    join_results,
    bind_once,
    checkpoint_rows,
    load_corpus,
    row_key,
)
from listing_lake.llm.shards import probe_shards
from listing_lake.llm.words import counts_to_offsets, text_udf
from listing_lake.operators.joins import skew_join
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.storage import create_state, read_state

# Filters are broadcast up to this total size. Lines in the remaining shards are shuffled to their filters.
MAX_BROADCAST_BYTES = 64 << 20
# Lines are keyed by the two halves of a 128-bit digest: high selects the shard, low is the filter key.
_LINE_HASH_COLUMNS = ["high", "low"]
_LINES_SCHEMA = "array<struct<number: int, high: bigint, low: bigint>>"
_TABLE_SCHEMAS = {
    "references": "high bigint, low bigint, doc_id bigint",
    "counts": "high bigint, low bigint, n_documents bigint, keeper bigint",
    "filters": "shard bigint, content binary",
}


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    A line is dropped if its key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    The document with the largest id keeps the line. Each shard is updated by a single task, so set
    ``shards`` high enough that each holds at most a few million repeated lines.
    """

    min_length: int = 40
    min_documents: int = 5
    shards: int = 256

    def lines(self, prefilter=None) -> Column:
        """Return the line number and digest of each line that meets ``min_length`` and passes ``prefilter``."""
        min_length = self.min_length

        def hash_lines(texts: pa.Array) -> pa.Array:
            row_indices, line_numbers, digests = [], [], []
            for row_index, text in enumerate(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            ):
                for line_number, line in enumerate(text.split(b"\n")):
                    key = line.strip().lower()
                    # A code point is at most four bytes, so only short keys need decoding.
                    if (
                        len(key) >= 4 * min_length
                        or len(key.decode(errors="replace")) >= min_length
                    ):
                        row_indices.append(row_index)
                        line_numbers.append(line_number)
                        digests.append(xxhash.xxh3_128_digest(key))
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            mask = (
                prefilter(high, low) if prefilter else np.ones(len(row_indices), bool)
            )
            fields = [np.array(line_numbers, np.int32)[mask], high[mask], low[mask]]
            offsets = np.searchsorted(
                np.array(row_indices, np.int64)[mask], np.arange(len(texts) + 1)
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                pa.StructArray.from_arrays(fields, ["number", *_LINE_HASH_COLUMNS]),
            )

        return text_udf(hash_lines, _LINES_SCHEMA)("text")


def _update_shard(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter, rebuilding it with more capacity if it overflows."""
    if not changes.num_rows:
        return stored.select(["shard", "content"])
    changes = changes.sort_by("low")
    keys = changes["low"].to_numpy().view(np.uint64)
    was_repeated, is_repeated = (changes[name].to_numpy() for name in ("was", "now"))
    shard_filter = (
        CuckooFilter(stored["content"][0].as_py()) if stored.num_rows else None
    )
    if shard_filter:
        shard_filter.delete(keys[was_repeated & ~is_repeated])
    if not (shard_filter and shard_filter.insert(keys[is_repeated & ~was_repeated])):
        shard_filter = CuckooFilter.holding(keys[is_repeated])
    return pa.table(
        {"shard": changes["shard"][:1], "content": [shard_filter.to_bytes()]}
    )


def _open_filter(content: pa.Buffer) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    buckets = CuckooFilter(content).buckets
    return lambda lines: lines.filter(
        might_contain(buckets, 0, len(buckets), lines["low"].to_numpy().view(np.uint64))
    )


@dataclass(frozen=True)
class LineIndex:
    """Incremental index of document lines. Updates return a new index without rereading indexed text.

    Rows with the same id count as one document. Rows with a null id also count as one document,
    which is never chosen to keep a repeated line.
    """

    rule: LineDedupRule
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, rule: LineDedupRule = LineDedupRule()) -> Self:
        """Create an empty index."""
        return cls(
            rule,
            *(create_local_df(spark, [], schema) for schema in _TABLE_SCHEMAS.values()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by :meth:`save`."""
        if (rule := read_state(spark, f"{path}/rule.json")) is None:
            raise FileNotFoundError(f"no complete line index at {path}")
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(LineDedupRule(**rule), *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. The rule file is written last and acts as the commit marker."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        create_state(self.counts.sparkSession, f"{path}/rule.json", asdict(self.rule))

    def _repeated(self) -> DataFrame:
        return self.counts.filter(col("n_documents") >= self.rule.min_documents)

    def _updated(self, references: DataFrame, counts: DataFrame) -> Self:
        """Return a new index with these tables, updating the filters for lines that crossed the threshold."""
        index = replace(
            self, references=references, counts=checkpoint_rows(counts).rows
        )
        before = self._repeated().select(
            *_LINE_HASH_COLUMNS, lit(True).alias("was"), lit(False).alias("now")
        )
        after = index._repeated().select(
            *_LINE_HASH_COLUMNS, lit(False).alias("was"), lit(True).alias("now")
        )
        changes = (
            before.unionByName(after)
            .groupBy(*_LINE_HASH_COLUMNS)
            .agg(F.max("was").alias("was"), F.max("now").alias("now"))
        )
        by_shard = changes.withColumn(
            "shard", pmod("high", lit(self.rule.shards))
        ).groupBy("shard")
        filters = by_shard.cogroup(self.filters.groupBy("shard")).applyInArrow(
            _update_shard, _TABLE_SCHEMAS["filters"]
        )
        return replace(index, filters=checkpoint_rows(filters).rows)

    @staticmethod
    def _count(references: DataFrame, counts: DataFrame) -> DataFrame:
        increments = references.select(
            *_LINE_HASH_COLUMNS,
            lit(1).cast("bigint").alias("n_documents"),
            col("doc_id").alias("keeper"),
        )
        agg_exprs = F.sum("n_documents").alias("n_documents"), F.max("keeper").alias(
            "keeper"
        )
        return (
            counts.unionByName(increments).groupBy(*_LINE_HASH_COLUMNS).agg(*agg_exprs)
        )

    def insert(self, docs: DataFrame) -> Self:
        """Add documents to the index. Inserts are idempotent; to change a document's text, delete it first."""
        lines = docs.select(
            col("doc_id").cast("bigint").alias("doc_id"), inline(self.rule.lines())
        )
        incoming_refs = lines.select(*_LINE_HASH_COLUMNS, "doc_id").distinct()
        new_refs = checkpoint_rows(
            skew_join(
                incoming_refs,
                self.references,
                [*_LINE_HASH_COLUMNS, "doc_id"],
                "left_anti",
            )
        ).rows
        return self._updated(
            self.references.unionByName(new_refs), self._count(new_refs, self.counts)
        )

    def delete(self, ids: DataFrame) -> Self:
        """Remove the documents listed in the ``doc_id`` column, as if they had never been inserted."""
        ids = ids.select("doc_id").distinct()
        affected_lines = checkpoint_rows(
            skew_join(self.references, ids, ["doc_id"], "left_semi")
            .select(*_LINE_HASH_COLUMNS)
            .distinct()
        ).rows
        remaining_refs = checkpoint_rows(
            skew_join(self.references, ids, ["doc_id"], "left_anti")
        ).rows
        updated_counts = self._count(
            remaining_refs.join(affected_lines, _LINE_HASH_COLUMNS, "left_semi"),
            self.counts.join(affected_lines, _LINE_HASH_COLUMNS, "left_anti"),
        )
        return self._updated(remaining_refs, updated_counts)

    def _suspects(self, docs: DataFrame, max_bytes: int) -> DataFrame:
        """Return the lines that match their shard's filter: all repeated lines plus a few false positives."""
        n_shards = self.rule.shards
        sizes = (
            self.filters.select("shard", length("content").alias("size"))
            .orderBy("shard")
            .toArrow()
        )
        n_broadcast = np.searchsorted(
            np.cumsum(sizes["size"].to_numpy()), max_bytes, "right"
        )
        first_shuffled_shard = (
            sizes["shard"][n_broadcast].as_py()
            if n_broadcast < sizes.num_rows
            else n_shards
        )
        filters_by_shard = dict(
            self.filters.filter(col("shard") < first_shuffled_shard)
            .select("shard", "content")
            .collect()
        )
        tables = [
            filters_by_shard.get(shard, bytes(2 * SLOTS_PER_BUCKET))
            for shard in range(n_shards)
        ]
        n_buckets = np.array([len(table) // (2 * SLOTS_PER_BUCKET) for table in tables])
        offsets = counts_to_offsets(n_buckets)
        broadcast_buckets = self.filters.sparkSession.sparkContext.broadcast(
            CuckooFilter(b"".join(tables)).buckets
        )

        def prefilter(high: np.ndarray, low: np.ndarray) -> np.ndarray:
            shard = high % n_shards
            is_match = might_contain(
                broadcast_buckets.value,
                offsets[shard],
                n_buckets[shard],
                low.view(np.uint64),
            )
            return is_match | (shard >= first_shuffled_shard)

        lines = docs.select(
            row_key().alias("key"), "doc_id", inline(self.rule.lines(prefilter))
        )
        if first_shuffled_shard == n_shards:
            return lines
        lines = checkpoint_rows(
            lines.withColumn("shard", pmod("high", lit(n_shards)))
        ).rows
        needs_shuffle = col("shard") >= first_shuffled_shard
        probe_args = (
            self.filters.filter(needs_shuffle),
            n_shards - first_shuffled_shard,
            lines.filter(needs_shuffle),
        )
        return lines.filter(~needs_shuffle).unionByName(
            probe_shards(*probe_args, _open_filter, lines.schema)
        )

    def apply(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Drop repeated lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

        Lines are split on ``\\n``. A null or empty text counts as one line and is left unchanged. A
        text becomes empty if all its lines are dropped. Duplicate rows get identical results, texts are
        never truncated, and empty input produces empty output.
        """
        candidates = self._suspects(docs, max_broadcast_bytes)
        dropped_lines = candidates.join(self._repeated(), _LINE_HASH_COLUMNS).filter(
            ~col("doc_id").eqNullSafe(col("keeper"))
        )
        checkpoint = checkpoint_rows(
            dropped_lines.groupBy("key").agg(collect_set("number").alias("numbers")),
            lines=F.sum(size("numbers")),
        )
        # Broadcast the dropped line numbers if there are few; otherwise shuffle the texts once.
        dropped_by_key = (
            broadcast(checkpoint.rows)
            if (checkpoint.metrics["lines"] or 0) <= MAX_BROADCAST_ROWS
            else checkpoint.rows
        )

        def build_output_columns(match: Column) -> dict[str, Column]:
            def rebuild_text(lines: Column) -> Column:
                retained_indices = array_except(
                    sequence(lit(0), size(lines) - 1), match["numbers"]
                )
                return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

            lines = split(coalesce("text", lit("")), "\n")
            return {
                "text": when(match.isNull(), col("text")).otherwise(
                    bind_once(lines, rebuild_text)
                ),
                "n_lines": size(lines).cast("bigint"),
                "n_dropped": coalesce(array_size(match["numbers"]), lit(0)).cast(
                    "bigint"
                ),
            }

        return join_results(docs, row_key(), dropped_by_key, build_output_columns)


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Index a corpus and drop its repeated lines; see :meth:`LineIndex.apply`."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).apply(docs)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its remaining text."""
    cleaned = drop_repeated_lines(load_corpus(spark, data_dir))
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
