"""Detect benchmark items in documents with a size-partitioned MinHash containment search.

A 30-word item has near-zero Jaccard similarity with a 10,000-word document that contains it. Following
Zhu et al., "LSH Ensemble" (2016), documents and items are therefore partitioned by size, and the
signature length is chosen per pair of partitions. A signature is the bottom-k MinHash of a document's
shingles; items are short, so they are indexed without sampling. Candidate pairs are then verified
against the actual shingles. Only built-in Spark functions are used.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from listing_lake.llm.rows import (
    add_fields,
    join_results,
    bind_once,
    broadcast_if_small,
    checkpoint_rows,
    load_corpus,
    row_key,
)
from listing_lake.operators.joins import skew_join
from listing_lake.sources.storage import WriteResult

log = logging.getLogger(__name__)

# Maximum ratio between document sizes, or item sizes, within one size partition.
PARTITION_RATIO = 1.25
# A shingle that occurs in more items than this is boilerplate, such as a common question prefix.
MAX_ITEMS_PER_SHINGLE = 16
# Broadcast the items for verification if their shingles fit in this many bytes.
MAX_BROADCAST_BYTES = 64 << 20
# Broadcast the index partitions with the highest probe depth, up to this many (hash, depth) rows.
MAX_BROADCAST_HASHES = 1_000_000
ITEMS_IN_LOG = 5
_BYTES_PER_ELEMENT = 16
_WORD = r"[\p{L}\p{M}\p{N}]+"


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)


def _word_shingles(
    words: Column, width: int, encode: Callable[[Column], Column]
) -> Column:
    start_words = F.slice(words, 1, greatest(F.size(words) - (width - 1), lit(1)))
    return transform(
        start_words, lambda _, index: encode(F.slice(words, index + 1, width))
    )


def _partition_bound(size: Column, round_fn: Callable[[Column], Column]) -> Column:
    return F.pow(
        lit(PARTITION_RATIO),
        round_fn(F.log(greatest(size, lit(1))) / math.log(PARTITION_RATIO)),
    )


def _signature(words: Column, width: int, depth: float) -> Column:
    """Build the bottom-k MinHash (``least``) for one shingle ``width``, with k = ceil(``depth`` * ``upper_size``)."""

    def build_signature(hashes: Column) -> Column:
        upper_size = _partition_bound(F.size(hashes), ceil)
        bottom_k = F.slice(sort_array(hashes), 1, ceil(upper_size * depth).cast("int"))
        return struct(
            lit(width).alias("width"),
            upper_size.alias("upper_size"),
            bottom_k.alias("least"),
        )

    return bind_once(
        array_distinct(_word_shingles(words, width, xxhash64)), build_signature
    )


@dataclass(frozen=True)
class Decontaminator:
    """Find documents that contain at least ``threshold`` of a benchmark item's distinct shingles.

    Words are lowercased runs of letters and digits, so matching ignores punctuation and whitespace.
    An item with fewer than ``width`` words is a single shingle, and matches every document that has
    those words consecutively. Null texts and texts without words match nothing. There are no false
    positives. The false negative probability is at most ``miss_rate`` for an item exactly at the
    threshold, and far lower for a longer item that is copied in full.
    """

    threshold: float = 0.75
    width: int = 5
    miss_rate: float = 1e-4

    def _spelled_shingles(self, short_widths: Sequence[int] = ()) -> Column:
        def build_shingles(words: Column) -> Column:
            join_words = partial(array_join, delimiter=" ")
            return concat(
                *(
                    _word_shingles(words, width, join_words)
                    for width in (self.width, *short_widths)
                )
            )

        return array_distinct(bind_once(_words(), build_shingles))

    def _least_overlap(self, size: Column) -> Column:
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return ceil(size.cast("bigint") * ratio.numerator / ratio.denominator)

    def _index(self, items: DataFrame) -> WriteResult:
        """Build the inverted index ``(hash, item, width, depth)``, with each item's signature width and probe depth.

        Boilerplate shingles are dropped as far as the threshold allows; otherwise every document that
        has one would join with every item that does. Items are partitioned by m, the number of indexed
        shingles that a matching document must contain. A signature that samples a fraction d of the
        document's shingles misses all m with a probability of at most (1 - d)^m.
        """
        shingles_df = items.select(
            "item",
            F.size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        words = split("shingle", " ")
        shingles_df = shingles_df.withColumns(
            {"hash": xxhash64(words), "width": F.size(words)}
        ).drop("shingle")
        counts_df = skew_join(
            shingles_df,
            shingles_df.groupBy("hash").agg(count("*").alias("n")),
            ["hash"],
        )
        ranked_df = counts_df.groupBy("item", "size", "width").agg(
            sort_array(collect_list(struct("n", "hash")))["hash"].alias("rarest_first"),
            count_if(col("n") <= MAX_ITEMS_PER_SHINGLE).alias("n_specific"),
        )
        max_missing = col("size") - self._least_overlap(col("size"))
        n_indexed = greatest("n_specific", max_missing + 1).cast("int")
        min_hits = ceil(_partition_bound(n_indexed - max_missing, floor))
        depth = (1 - F.pow(lit(self.miss_rate), 1 / min_hits)).alias("depth")
        hashes = explode(F.slice("rarest_first", 1, n_indexed)).alias("hash")
        return checkpoint_rows(ranked_df.select(hashes, "item", "width", depth))

    def _probes(self, docs: DataFrame, index: WriteResult) -> DataFrame:
        """Return each document's probe hashes as ``(key, hash, place)``, where ``place`` is the normalized rank.

        Each shingle width has its own signature. The deepest partitions, which hold the shortest items,
        are broadcast and probed map-side. Probes beyond the depth of the other partitions are kept only
        if they match a broadcast hash, so a short item adds only its own collisions to the shuffle.
        """
        # Safe to collect: partition sizes grow geometrically, so there are about a hundred at most.
        partitions = sorted(index.rows.groupBy("depth", "width").count().collect())
        depths = {self.width: 0.0}
        shuffle_depths = [0.0] * self.width
        n_remaining = index.count
        for depth, width, n_hashes in partitions:
            depths[width] = depth
            if n_remaining > MAX_BROADCAST_HASHES:
                shuffle_depths[width - 1], n_remaining = depth, n_remaining - n_hashes
        shuffle_depth = element_at(lit(shuffle_depths), col("width"))

        signatures = bind_once(
            _words(),
            lambda words: array(*(_signature(words, *args) for args in depths.items())),
        )
        signatures_df = docs.select(row_key().alias("key"), inline(signatures))
        ranked_df = signatures_df.select(
            "key", "width", "upper_size", posexplode("least").alias("rank", "hash")
        )
        probes_df = ranked_df.withColumn("place", col("rank") / col("upper_size"))
        lookup_df = (
            index.rows.filter(col("depth") > shuffle_depth)
            .groupBy("hash")
            .agg(F.max("depth").alias("reach"))
        )
        is_needed = col("place") < greatest("reach", shuffle_depth)
        return (
            probes_df.join(broadcast(lookup_df), "hash", "left")
            .filter(is_needed)
            .select("key", "hash", "place")
        )

    def _candidates(self, docs: DataFrame, index: WriteResult) -> DataFrame:
        collisions_df = self._probes(docs, index).join(
            broadcast_if_small(index), "hash"
        )
        return (
            collisions_df.filter(col("place") < col("depth"))
            .select("key", "item")
            .distinct()
        )

    def _shingled(self, benchmark: DataFrame) -> DataFrame:
        """Return ``item_id``, ``shingles`` and ``item``, a content hash used to deduplicate items."""
        shingled_df = benchmark.select(
            "item_id", sort_array(self._spelled_shingles()).alias("shingles")
        )
        return checkpoint_rows(
            shingled_df.withColumn("item", unhex(md5(array_join("shingles", "\n"))))
        ).rows

    def _matches(self, docs: DataFrame, shingled_df: DataFrame) -> DataFrame:
        """Return one row per distinct document row and deduplicated item that it contains."""
        id_aggs = F.min("item_id").alias("first_id"), count_distinct(
            struct("item_id")
        ).alias("n_ids")
        n_words = F.size(split(get("shingles", 0), " "))
        items = checkpoint_rows(
            shingled_df.groupBy("item", "shingles").agg(*id_aggs),
            bytes=F.sum(
                octet_length(array_join("shingles", ""))
                + _BYTES_PER_ELEMENT * (F.size("shingles") + 4)
            ),
            **{
                f"of_{width}": count_if(n_words == width)
                for width in range(1, self.width)
            },
        )
        short_widths = [
            width for width in range(1, self.width) if items.metrics[f"of_{width}"]
        ]
        candidates = checkpoint_rows(self._candidates(docs, self._index(items.rows)))

        candidates_df = docs.select(row_key().alias("key"), "doc_id", "text").join(
            broadcast_if_small(candidates), "key"
        )
        can_broadcast = (items.metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
        pairs_df = candidates_df.join(
            broadcast(items.rows) if can_broadcast else items.rows, "item"
        )
        overlap = F.size(
            array_intersect(self._spelled_shingles(short_widths), "shingles")
        )
        size = F.size("shingles")
        verified_df = add_fields(
            pairs_df, struct(overlap.alias("overlap")), "overlap"
        ).filter(col("overlap") >= self._least_overlap(size))
        containment = (col("overlap") / size).alias("containment")
        return verified_df.select(
            "key", "doc_id", "item", "first_id", "n_ids", containment
        ).distinct()

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``(doc_id, item_id, containment)`` for every matching document and benchmark item."""
        shingled_df = self._shingled(benchmark)
        matches_df = skew_join(
            self._matches(docs, shingled_df),
            shingled_df.select("item", "item_id").distinct(),
            ["item"],
        )
        return matches_df.select("doc_id", "item_id", "containment")

    def documents_per_item(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Count the matching ``documents`` for each ``item_id`` that has a match.

        Review this before dropping documents: an item that is a single common word flags much of a corpus.
        """
        return (
            self.matches(docs, benchmark)
            .groupBy("item_id")
            .agg(count("*").alias("documents"))
        )

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``containment``.

        Ties on containment are broken by the lowest item id. A clean row has 0 items, a null item id
        and containment 0. All rows are kept, including those with null or duplicate ids, and empty
        input gives empty output. Texts are never truncated. The items that flag the most documents
        are logged, because an item that is a common phrase flags many documents with no real leakage.
        """
        matches_df = checkpoint_rows(
            self._matches(docs, self._shingled(benchmark))
        ).rows
        top_items = (
            matches_df.groupBy("first_id")
            .count()
            .orderBy(desc("count"), "first_id")
            .take(ITEMS_IN_LOG)
        )
        log.info("documents marked by the commonest items: %s", dict(top_items))
        best_match = F.min(struct((-col("containment")).alias("lack"), "first_id"))
        results_df = matches_df.groupBy("key").agg(
            F.sum("n_ids").alias("n_items"),
            best_match["first_id"].alias("item_id"),
            F.max("containment").alias("containment"),
        )

        def build_columns(result: Column) -> dict[str, Column]:
            return {
                "contaminated": result.isNotNull(),
                "n_items": coalesce(result["n_items"], lit(0)),
                "item_id": result["item_id"],
                "containment": coalesce(result["containment"], lit(0.0)),
            }

        return join_results(
            docs,
            row_key(),
            broadcast_if_small(checkpoint_rows(results_df)),
            build_columns,
        )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a benchmark item's 5-word shingles."""
    flagged_df = Decontaminator().mark(
        load_corpus(spark, data_dir), load_corpus(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "containment"
    )
