"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses vertical partitioning, following Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics" (2017). The global shingle order is split into fragments, and each fragment
receives only the matching segment of a document, so no shingle is replicated. Each fragment drops
shingles that occur in only one document. Documents that share one of their rarest remaining shingles
become candidate pairs; their overlap is counted per fragment and summed per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from listing_lake.llm.postings import shared_items
from listing_lake.llm.rows import (
    join_results,
    broadcast_if_small,
    checkpoint_rows,
    load_corpus,
    row_key,
    row_rank,
    temp_column_name,
)
from listing_lake.llm.similar_sets import SimilarSets, min_per_component
from listing_lake.llm.words import HashSets, build_shingle_sets, text_udf
from listing_lake.operators.joins import skew_join


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    yields one shingle. A null text, or one without words, has no shingles and never matches. Documents
    with identical sets collapse into one node, so exact duplicates generate no pairs. Shingles and sets
    are identified by 64-bit hashes. Every input row gets a result, even if its id is null or
    duplicated, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        fragments: int = 8,
    ):
        def summarize_shingle_sets(texts: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, width)
            return pa.StructArray.from_arrays(
                [shingle_sets.digests(), shingle_sets.sizes()], ["node", "size"]
            )

        def extract_shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, HashSets]:
            shingle_sets = build_shingle_sets(batch["text"], width)
            return shingle_sets.digests(), shingle_sets

        self.docs = docs
        set_summaries = docs.select(
            row_rank().alias("rank"),
            text_udf(summarize_shingle_sets, "node bigint, size bigint")("text").alias(
                "set"
            ),
        )
        self._rows = checkpoint_rows(set_summaries.select("rank", "set.*")).rows
        self._nodes = (
            self._rows.filter(col("size") > 0)
            .groupBy("node", "size")
            .agg(F.min("rank").alias("first"))
        )
        shared_shingles = shared_items(
            docs.select("text"), extract_shingle_sets
        ).withColumnRenamed("owner", "node")
        self._sets = SimilarSets(
            shared_shingles.join(self._nodes.select("node", "size"), "node"),
            threshold,
            fragments,
        )

    def _labelled(self, representatives: DataFrame) -> DataFrame:
        """Join each row to its node's representative, ``first``. Rows without shingles represent themselves."""
        return skew_join(self._rows, representatives, ["node"], "left").withColumn(
            "first", coalesce("first", "rank")
        )

    def _classes(self) -> DataFrame:
        components = self._sets.components(self._sets.prefix_members())
        return self._labelled(
            min_per_component(self._nodes.select("node", "first"), components)
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component."""
        return self._classes().select(
            "rank.doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the first input row of each connected component, keeping one copy of duplicate rows."""
        is_first = col("rank.key") == col("first.key")
        key_counts = (
            self._classes()
            .groupBy(col("rank.key").alias("key"), is_first.alias("is_first"))
            .count()
        )
        duplicates = checkpoint_rows(
            key_counts.filter(~col("is_first") | (col("count") > 1)),
            repeated=count_if("is_first"),
        )
        match_col = temp_column_name()
        flagged = join_results(
            self.docs,
            row_key(),
            broadcast_if_small(duplicates),
            lambda match: {match_col: match},
        )
        deduped = flagged.filter(col(match_col).isNull())
        if duplicates.metrics["repeated"]:
            deduped = deduped.unionByName(
                flagged.filter(col(match_col)["is_first"]).dropDuplicates([match_col])
            )
        return deduped.drop(match_col)

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``representative_id``, the smallest id with the same non-empty shingle set."""
        labelled = self._labelled(self._nodes.select("node", "first"))
        return labelled.select(
            "rank.doc_id", col("first.doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of representatives as ``left_id``, ``right_id``, ``overlap`` and ``union``."""
        edges = self._sets.links(self._sets.prefix_members())
        for side in ("left", "right"):
            doc_ids = self._nodes.select(
                col("node").alias(side), col("first.doc_id").alias(f"{side}_doc")
            )
            edges = skew_join(edges, doc_ids, [side])
        id_cols = "left_doc", "right_doc"
        return edges.select(
            least(*id_cols).alias("left_id"),
            greatest(*id_cols).alias("right_id"),
            "overlap",
            "union",
        )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and connected component at a similarity threshold of 0.75."""
    return JaccardJoin(load_corpus(spark, data_dir)).components()
