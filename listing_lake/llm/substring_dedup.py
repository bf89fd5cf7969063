"""Remove passages duplicated across documents, using MinHash LSH over their paragraphs.

A paragraph is a long line or one of a text's overlapping word blocks. Identical paragraphs form one node.
Nodes whose signatures collide in a band are verified by the exact Jaccard similarity of their shingles,
and the verified pairs form connected components. Each component is kept in its first document. In later
documents a line is removed entirely, while a block is aligned with the kept occurrence and extended to the
full passage, which is removed if it is long enough. Most paragraphs have no duplicate, so a prefilter of
one or five cheap probe hashes discards those before any signature is computed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from listing_lake.llm.alignment import SpanAligner
from listing_lake.llm.banding import band_keys, cluster_similar_sets, tune_bands
from listing_lake.llm.paragraphs import ParagraphSplitter
from listing_lake.llm.passages import Corpus, extend
from listing_lake.llm.postings import shared_items
from listing_lake.llm.rows import (
    add_fields,
    join_results,
    checkpoint_rows,
    load_corpus,
    release,
    row_key,
    row_rank,
    temp_column_name,
)
from listing_lake.llm.similar_sets import SimilarSets, min_per_component
from listing_lake.llm.words import HashSets, mix64, build_shingle_sets, iter_text_slices
from listing_lake.operators.joins import skew_join
from listing_lake.sources.storage import WriteResult

# Anchors with at most this many blocks are clustered within a single task; larger ones use Spark joins.
MAX_BLOCKS_IN_TASK = 1024
BLOCKS_PER_PART = 10_000
_PARAGRAPH_SCHEMA = (
    "turn bigint, owner bigint, start int, stop int, low int, high int, node bigint, anchor bigint, size bigint, "
    "stretches array<int>"
)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CLEANED_SCHEMA = "text string, n_removed_words bigint, removed array<struct<start: bigint, stop: bigint>>"


def _merge_spans(text: bytes, spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Merge sorted byte ranges that overlap or are separated only by whitespace, and include trailing whitespace.

    Trailing line breaks are included only if the range starts a line, so removal never joins two lines.
    """
    merged = []
    for span in spans:
        if merged and not text[merged[-1][1] : span["start"]].strip():
            merged[-1][1] = max(merged[-1][1], span["stop"])
        else:
            merged.append([span["start"], span["stop"]])
    for start, stop in merged:
        whitespace = (
            b" \t\r\n" if start == 0 or text[start - 1] == ord("\n") else b" \t"
        )
        while stop < len(text) and text[stop] in whitespace:
            stop += 1
        yield start, stop


def _remove_spans(text: bytes, spans: list[dict]) -> dict:
    kept_parts = []
    removed = []
    n_words = 0
    byte_offset = 0
    char_offset = 0
    for start, stop in _merge_spans(text, spans):
        kept_parts.append(text[byte_offset:start].decode(errors="replace"))
        char_start = char_offset + len(kept_parts[-1])
        byte_offset = stop
        char_offset = char_start + len(text[start:stop].decode(errors="replace"))
        removed.append({"start": char_start, "stop": char_offset})
        n_words += len(text[start:stop].split())
    kept_parts.append(text[byte_offset:].decode(errors="replace"))
    return {"text": "".join(kept_parts), "n_removed_words": n_words, "removed": removed}


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    pairs = zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist(), strict=True
    )
    cleaned = [
        None if text_spans is None else _remove_spans(text, text_spans)
        for text, text_spans in pairs
    ]
    return pa.array(
        cleaned,
        pa.struct(
            {"text": pa.string(), "n_removed_words": pa.int64(), "removed": ranges_type}
        ),
    )


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes passages that occur in an earlier document, exactly or with at least ``threshold`` similarity.

    :class:`ParagraphSplitter` defines the paragraphs, and a pair at the threshold collides with probability
    ``recall``. A passage has at least ``cutter.passage_words`` words, regardless of line boundaries, and
    :class:`SpanAligner` decides whether it is similar enough. Shorter duplicates, such as footers, are kept.
    """

    cutter: ParagraphSplitter = ParagraphSplitter()
    threshold: float = 0.75
    recall: float = 0.99
    max_hashes: int = 64

    def _paragraphs(self, corpus: Corpus) -> WriteResult:
        """Return every paragraph occurrence that shares a probe hash with another text."""
        splitter = self.cutter

        def extract_probes(batch: pa.RecordBatch) -> tuple[np.ndarray, HashSets]:
            return batch["owner"].to_numpy(), splitter.cut(batch["text"]).probe_sets()

        def extract_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                full_batch[row_slice]
                for full_batch in batches
                for row_slice in iter_text_slices(full_batch["text"])
            ):
                paragraphs = splitter.cut(batch["text"])
                probes, paragraph_indices = paragraphs.probes()
                is_shared = pc.is_in(
                    pa.array(probes.view(np.int64)), batch["shared"].flatten()
                )
                selected = np.unique(
                    paragraph_indices[is_shared.to_numpy(zero_copy_only=False)]
                )
                doc_columns = {
                    name: batch[name].take(paragraphs.rows[selected])
                    for name in ("turn", "owner")
                }
                yield pa.record_batch(doc_columns | paragraphs.describe(selected))

        shared = checkpoint_rows(
            shared_items(corpus.texts.drop("key"), extract_probes).join(
                corpus.originals, "owner"
            )
        )
        paragraphs = checkpoint_rows(
            corpus.texts.drop("owner")
            .join(shared.rows, "key")
            .mapInArrow(extract_candidates, _PARAGRAPH_SCHEMA)
        )
        release(shared)
        return paragraphs

    def _shingle_sets(self, batch: pa.RecordBatch) -> tuple[np.ndarray, HashSets]:
        """Return each node's shingle hashes, salted with its anchor so that overlapping blocks share none."""
        sets = build_shingle_sets(batch["text"], self.cutter.width)
        anchors = np.repeat(batch["anchor"].to_numpy().view(np.uint64), sets.sizes())
        return batch["node"].to_numpy(), HashSets(
            mix64(sets.items + anchors), sets.offsets
        )

    def _connect_in_tasks(
        self, blocks: DataFrame, count: int, banding: tuple[int, int]
    ) -> DataFrame:
        def cluster_partition(partition: pa.Table) -> pa.Table:
            nodes, sets = self._shingle_sets(partition.combine_chunks().to_batches()[0])
            roots = cluster_similar_sets(sets, self.threshold, *banding)
            return pa.table({"node": nodes, "component": nodes[roots]}).filter(
                np.bincount(roots)[roots] > 1
            )

        partitioned = blocks.withColumn(
            "part",
            pmod(xxhash64("anchor"), lit(math.ceil(count / BLOCKS_PER_PART) or 1)),
        )
        return checkpoint_rows(
            partitioned.groupBy("part")
            .applyInArrow(cluster_partition, "node bigint, component bigint")
            .distinct()
        ).rows

    def _connect_by_joins(
        self, paragraphs: WriteResult, banding: tuple[int, int]
    ) -> DataFrame:
        def compute_band_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, HashSets]:
            nodes, sets = self._shingle_sets(batch)
            return nodes, band_keys(sets, *banding)

        buckets = checkpoint_rows(
            shared_items(paragraphs.rows, compute_band_keys)
            .drop("holders")
            .toDF("node", "buckets")
        )
        colliding = checkpoint_rows(
            paragraphs.rows.join(buckets.rows, "node", "left_semi").dropDuplicates(
                ["node"]
            )
        )
        release(paragraphs)
        shared = shared_items(colliding.rows, self._shingle_sets)
        with_size = shared.withColumnRenamed("owner", "node").join(
            colliding.rows.select("node", "size"), "node"
        )
        sets = SimilarSets(with_size, self.threshold, fragments=1)
        release(colliding)
        components = sets.components(sets.members_of(buckets.rows))
        release(buckets)
        return components

    def _components(self, nodes: DataFrame, corpus: Corpus) -> DataFrame:
        """Cluster the distinct paragraphs that share an anchor, using LSH banding and exact verification.

        All lines share anchor 0, which is always treated as a large group.
        """
        banding = tune_bands(self.threshold, self.recall, self.max_hashes)
        is_large_group = (col("count") > MAX_BLOCKS_IN_TASK) | (col("anchor") == 0)
        anchors = (
            nodes.groupBy("anchor")
            .count()
            .filter("count > 1")
            .select("anchor", is_large_group.alias("is_crowd"))
        )
        candidates = checkpoint_rows(
            skew_join(
                nodes.select("node", "anchor", "size", "place"), anchors, ["anchor"]
            )
        )
        with_text = checkpoint_rows(corpus.excerpts(candidates.rows).drop("place"))
        release(candidates)
        small_group_components = self._connect_in_tasks(
            with_text.rows.filter(~col("is_crowd")), with_text.count, banding
        )
        large_groups = checkpoint_rows(with_text.rows.filter("is_crowd"))
        release(with_text)
        return small_group_components.unionByName(
            self._connect_by_joins(large_groups, banding)
        )

    @staticmethod
    def _hits(blocks: DataFrame) -> DataFrame:
        """Pair each later block (``ours``) with the earlier occurrences to extend it against (``theirs``).

        These are the first occurrences of its component and of its node. The latter may contain only part
        of the passage, so for each context hash (``stretches``) it lacks, the first occurrence with that
        hash is added. Occurrences with the same context have the same hashes, so only those in the first
        such text are looked up. Occurrences within one text have the same matches, so they are merged
        into one covering excerpt and looked up once.
        """

        def join_first_occurrence(df: DataFrame, key: str) -> DataFrame:
            return skew_join(
                df,
                df.groupBy("node", key).agg(F.min("place").alias("theirs")),
                ["node", key],
            )

        by_context = blocks.filter(size("lacking") > 0).groupBy(
            "node", "lacking", "ours.owner"
        )
        bounds = by_context.agg(
            F.min("ours").alias("place"), F.max("ours.high").alias("high")
        )
        covering_span = col("place").withField("high", col("high"))
        partial_matches = bounds.select(
            "node", "lacking", "place", covering_span.alias("ours")
        )
        context_hits = checkpoint_rows(
            join_first_occurrence(partial_matches, "lacking")
        ).rows
        earliest = context_hits.filter(col("ours.owner") == col("theirs.owner"))
        context_hashes = earliest.select(
            "node", "place", "ours", explode("lacking").alias("stretch")
        )
        hash_hits = join_first_occurrence(context_hashes, "stretch")
        hits = blocks.select(
            "ours", explode(array("first", "first_equal")).alias("theirs")
        )
        hits = hits.union(context_hits.select(hits.columns)).union(
            hash_hits.select(hits.columns)
        )
        return hits.filter(col("ours.owner") != col("theirs.owner"))

    def _repeats(self, corpus: Corpus) -> DataFrame:
        """For each distinct text, keyed by ``owner``, return the byte ranges (``spans``) found in an earlier text."""
        paragraphs = self._paragraphs(corpus)
        occurrences = paragraphs.rows.withColumn(
            "ours", struct("turn", "owner", "low", "high")
        )
        location = struct(
            "owner", col("start").alias("low"), col("stop").alias("high")
        ).alias("place")
        first = F.min(
            struct(
                col("ours").alias("first_equal"),
                location,
                col("stretches").alias("first_stretches"),
            )
        )
        grouped = occurrences.groupBy("node", "anchor", "size").agg(
            first.alias("first"), F.count("*").alias("holders")
        )
        nodes = checkpoint_rows(grouped.select("*", "first.*").drop("first"))
        components = self._components(nodes.rows, corpus)
        is_unique = (col("holders") == 1) & col("component").isNull()
        duplicates = (
            nodes.rows.drop("anchor", "size", "place")
            .join(components, "node", "left")
            .filter(~is_unique)
        )
        duplicates = checkpoint_rows(duplicates.drop("component"))
        release(nodes)
        canonical = min_per_component(
            duplicates.rows.select("node", col("first_equal").alias("first")),
            components,
        )
        with_canonical = checkpoint_rows(duplicates.rows.join(canonical, "node"))
        release(duplicates)
        missing_context = when(
            col("holders") > 2, array_except("stretches", "first_stretches")
        ).alias("lacking")
        later_occurrences = skew_join(
            occurrences, with_canonical.rows, ["node"]
        ).filter(col("owner") != col("first.owner"))
        line_span = when(col("anchor") == 0, struct("owner", "start", "stop")).alias(
            "line"
        )
        matches = checkpoint_rows(
            later_occurrences.select(
                "node", "ours", "first", "first_equal", missing_context, line_span
            )
        )
        release(paragraphs, with_canonical)

        width = self.cutter.width
        is_line = col("line").isNotNull()
        aligner = SpanAligner(
            self.cutter.passage_words - width + 1, width, self.threshold
        )
        passages = extend(self._hits(matches.rows.filter(~is_line)), corpus, aligner)
        lines = matches.rows.filter(is_line).select("line.*")
        spans = sort_array(collect_set(struct("start", "stop")))
        duplicate_spans = checkpoint_rows(
            passages.rows.unionByName(lines).groupBy("owner").agg(spans.alias("spans"))
        )
        release(matches, passages)
        return duplicate_spans.rows

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text``, and add ``n_removed_words`` and the ``removed`` ranges.

        Ranges are zero-based, half-open code point offsets into the original text. Documents are ordered
        by id, nulls last, and the first keeps all its occurrences. Different texts with the same id are
        separate documents, ordered by a hash. Duplicate rows count as one document and get the same result.
        Null, empty and short texts are unchanged, and empty input gives empty output. Texts are never
        truncated. Identical texts are searched once, and later copies have all their words removed.
        """
        text = col("text")
        texts = docs.select(row_key().alias("key"), xxhash64(text).alias("owner"), text)
        ranked = checkpoint_rows(
            docs.select(
                xxhash64(text).alias("owner"), row_rank().alias("rank")
            ).distinct()
        ).rows
        min_rank = F.min("rank")
        doc_order = coalesce(min_rank["doc_id"].cast("bigint"), lit(2**63 - 1))
        originals = checkpoint_rows(
            ranked.groupBy("owner").agg(
                min_rank["key"].alias("key"), doc_order.alias("turn")
            )
        ).rows
        duplicate_spans = self._repeats(Corpus(texts, originals))
        text_results = originals.join(
            duplicate_spans, "owner", "left"
        ).withColumnRenamed("key", "original")
        doc_results = skew_join(ranked, text_results, ["owner"]).select(
            "rank.key", "spans", "original"
        )
        flagged = doc_results.withColumn(
            "is_copy", col("key") != col("original")
        ).filter("is_copy OR spans IS NOT NULL")

        def build_spans_column(match: Column) -> dict[str, Column]:
            full_span = array(
                struct(lit(0).alias("start"), octet_length(text).alias("stop"))
            )
            is_passage = (
                regexp_count(text, lit(_WORD_PATTERN)) >= self.cutter.passage_words
            )
            return {
                spans_col: when(match["is_copy"] & is_passage, full_span).otherwise(
                    match["spans"]
                )
            }

        spans_col = temp_column_name()
        unchanged = struct(
            text, lit(0).alias("n_removed_words"), array().alias("removed")
        )
        cleaned = arrow_udf(_remove_spans_batch, _CLEANED_SCHEMA)(
            when(col(spans_col).isNotNull(), text), spans_col
        )
        with_spans = join_results(
            docs,
            row_key(),
            checkpoint_rows(flagged.drop("original")).rows,
            build_spans_column,
        )
        return add_fields(
            with_spans,
            coalesce(cleaned, unchanged),
            "text",
            "n_removed_words",
            "removed",
        ).drop(spans_col)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with passages from earlier documents removed, along with the removed ranges."""
    cleaned = SubstringDeduplicator().apply(load_corpus(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_words", "removed", "text")
