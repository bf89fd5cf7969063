"""Exact Jaccard similarity joins between sets that share a bucket, and the resulting connected components."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from listing_lake.llm.rows import MAX_BROADCAST_ROWS, checkpoint_rows
from listing_lake.operators.components import connected_components
from listing_lake.operators.joins import skew_join
from listing_lake.sources.storage import WriteResult

# A bucket with at most this many members outside its largest component is resolved in one pass.
MAX_FEW_OUTLIERS = 4
LEADER_GROWTH = 64
PARITY_WORDS = 4
# Unrelated sets differ in half of their parity bits, so the filter cannot prune sets that tolerate as many mismatches.
MAX_SPARE_ITEMS = 64 * PARITY_WORDS // 4
_MEMBER_COLUMNS = ("node", "size", "reach", "rarest", "parity")


def _split_by_fragment(items: Column, fragments: int) -> Column:
    """Split the items into ``fragments`` arrays, one for each equal-width range of the hash space."""
    stops = [(i + 1) * 2**64 // fragments - 2**63 for i in range(fragments)]

    def filter_range(start: int, stop: int) -> Column:
        return F.filter(items, lambda item: item.between(start, stop - 1))

    return array(*map(filter_range, [-(2**63), *stops], stops))


def _item_bit(item: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), item.bitwiseAND(63).cast("int")
    )


def _prefix_bitmap(items: Column, length: Column) -> Column:
    """Build a 64-bit bitmap of the first ``length`` items. Prefixes with disjoint bitmaps share no item."""
    prefix = F.slice(items, 1, greatest(length, lit(0)).cast("int"))
    return aggregate(
        prefix, lit(0).cast("bigint"), lambda acc, item: acc.bitwiseOR(_item_bit(item))
    )


def _parity_bitmap(items: Column) -> Column:
    """Return the item count and a multi-word XOR bitmap in which each item flips one bit."""

    def build_word(word_index: int) -> Column:
        def flip_bit(acc: Column, item: Column) -> Column:
            is_in_word = pmod(shiftright(item, 6), lit(PARITY_WORDS)) == word_index
            return when(is_in_word, acc.bitwiseXOR(_item_bit(item))).otherwise(acc)

        return aggregate(items, lit(0).cast("bigint"), flip_bit).alias(
            f"word_{word_index}"
        )

    return struct(F.size(items).alias("n"), *map(build_word, range(PARITY_WORDS)))


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Bound the overlap of two sets from their parity bitmaps: sets differ in at least as many items as bits.

    This is the filter of Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with
    Bitwise Operations" (2017). The bound is null if either bitmap is null.
    """
    word_fields = (f"word_{word_index}" for word_index in range(PARITY_WORDS))
    hamming_distance = sum(
        bit_count(left[name].bitwiseXOR(right[name])) for name in word_fields
    )
    return shiftright(left["n"].cast("bigint") + right["n"] - hamming_distance, 1)


def _label_by_max_degree(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labelling each node with the highest-degree node among itself and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, left, right, right, left) AS (hub, neighbour)"
    )
    with_degree = skew_join(
        adjacency, adjacency.groupBy("hub").agg(count("*").alias("degree")), ["hub"]
    )
    candidates = with_degree.select(
        explode(array("hub", "neighbour")).alias("node"),
        struct("degree", "hub").alias("offer"),
    )
    return checkpoint_rows(
        candidates.groupBy("node").agg(F.max("offer")["hub"].alias("component"))
    ).rows


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``(node, component)`` labels with new edges, iterating only over the distinct edges between labels."""
    for side in ("left", "right"):
        labelled = skew_join(edges, labels.toDF(side, "label"), [side], "left")
        edges = labelled.withColumn(side, coalesce("label", side)).drop("label")
    merged = connected_components(
        edges.select("left", "right").distinct(), "left", "right"
    )
    relabelled = skew_join(
        labels.toDF("node", "label"),
        merged.toDF("label", "component"),
        ["label"],
        "left",
    )
    updated_labels = relabelled.select(
        "node", coalesce("component", "label").alias("component")
    )
    # Include the root of each new component, so that every node with an edge has a row.
    new_labels = merged.select(
        explode(array("node", "component")).alias("node"), "component"
    )
    return checkpoint_rows(updated_labels.union(new_labels).distinct()).rows


class SimilarSets:
    """Jaccard similarity join over sets, each reduced to the items it shares with at least one other set.

    ``sets`` has ``node``, the full set's ``size``, its ``shared`` items, rarest first, and ``holders``,
    the number of sets that contain the rarest item.

    A *members* DataFrame has ``bucket``, ``node``, ``size``, ``reach``, ``rarest`` and ``parity``.
    ``reach`` is the node's maximum overlap with any match that this bucket is responsible for finding.
    ``rarest`` holds the prefix filter bitmaps: a ``smaller`` set must contain an item of the full prefix
    to match, and a shorter prefix suffices for any ``other`` set. ``parity`` prunes most near-duplicates
    just below the threshold, which would otherwise always be verified, as they never share a component.
    """

    def __init__(self, sets: DataFrame, threshold: float, fragments: int):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.share = Fraction(threshold).limit_denominator(10_000)
        eligible = sets.filter(F.size("shared") >= self._least_overlap(col("size")))
        prefix_length = (F.size("shared") - self._least_overlap(col("size")) + 1).cast(
            "int"
        )
        equal_size_overlap = ceil(
            2
            * col("size")
            * self.share.numerator
            / (self.share.numerator + self.share.denominator)
        )
        slack = F.size("shared") - equal_size_overlap
        rarest = struct(
            _prefix_bitmap(col("shared"), prefix_length).alias("smaller"),
            _prefix_bitmap(col("shared"), slack + 1).alias("other"),
            "holders",
        )
        self.sets = checkpoint_rows(
            eligible.select(
                "node",
                "size",
                F.size("shared").alias("n_shared"),
                rarest.alias("rarest"),
                when(slack <= MAX_SPARE_ITEMS, _parity_bitmap(col("shared"))).alias(
                    "parity"
                ),
                F.slice("shared", 1, prefix_length).alias("prefix"),
                _split_by_fragment(col("shared"), fragments).alias("segments"),
            )
        ).rows

    def _least_overlap(self, size: Column) -> Column:
        return ceil(size * self.share.numerator / self.share.denominator)

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.share.denominator
            >= (size + other_size - overlap) * self.share.numerator
        )

    def prefix_members(self) -> DataFrame:
        """Bucket each set by a prefix of its rarest items, long enough that any match must contain one."""
        exploded = self.sets.select("*", posexplode("prefix").alias("place", "bucket"))
        return exploded.withColumn("reach", col("n_shared") - col("place")).select(
            "bucket", *_MEMBER_COLUMNS
        )

    def members_of(self, buckets: DataFrame) -> DataFrame:
        """Build members from ``(node, buckets)``, where ``buckets`` is an array of arbitrary keys."""
        joined = buckets.join(
            self.sets.withColumnRenamed("n_shared", "reach").select(*_MEMBER_COLUMNS),
            "node",
        )
        return joined.select(explode("buckets").alias("bucket"), *_MEMBER_COLUMNS)

    def _segments(self, side: str, pairs: WriteResult) -> DataFrame:
        """Explode one side's sets by fragment. If the pairs can be broadcast, only their sets are shuffled."""
        sets = self.sets.withColumnRenamed("node", side)
        if pairs.count <= MAX_BROADCAST_ROWS:
            sets = sets.join(broadcast(pairs.rows.select(side)), side, "left_semi")
        segment = posexplode("segments").alias("fragment", f"{side}_items")
        return sets.select(side, col("size").alias(f"{side}_size"), segment)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct ``(left, right)`` pairs to those that meet the threshold, adding ``overlap`` and ``union``.

        The overlap is counted per fragment and then summed per pair.
        """
        checkpoint = checkpoint_rows(pairs)
        with_left = skew_join(
            checkpoint.rows, self._segments("left", checkpoint), ["left"]
        )
        joined = skew_join(
            with_left, self._segments("right", checkpoint), ["right", "fragment"]
        )
        fragment_overlap = F.size(array_intersect("left_items", "right_items"))
        totals = joined.groupBy("left", "right", "left_size", "right_size").agg(
            F.sum(fragment_overlap).alias("overlap")
        )
        overlap = col("overlap")
        sizes = (col("left_size"), col("right_size"))
        matches = totals.filter(self._suffices(overlap, *sizes))
        return matches.select(
            "left", "right", "overlap", (sizes[0] + sizes[1] - overlap).alias("union")
        )

    def _candidates(self, leaders: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each leader with the bucket's members in other components that pass the size and bitmap filters."""
        leader, size = col("leader"), col("size")
        leader_structs = leaders.select(
            "bucket", struct(*_MEMBER_COLUMNS, "component").alias("leader")
        )
        member_bits = when(leader["size"] < size, col("rarest.smaller")).otherwise(
            col("rarest.other")
        )
        leader_bits = when(
            size < leader["size"], leader["rarest"]["smaller"]
        ).otherwise(leader["rarest"]["other"])
        max_overlap = least(
            "reach",
            leader["reach"],
            _overlap_upper_bound(col("parity"), leader["parity"]),
        )
        can_match = self._suffices(max_overlap, size, leader["size"])
        in_other_component = col("component") != leader["component"]
        pairs = members.join(leader_structs, "bucket").filter(
            in_other_component & can_match & (member_bits.bitwiseAND(leader_bits) != 0)
        )
        endpoints = col("node"), leader["node"]
        return pairs.select(
            least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
        ).distinct()

    def links(self, members: DataFrame) -> DataFrame:
        """Return all matching pairs. This is quadratic in the size of a near-duplicate cluster; see :meth:`components`."""
        singletons = members.withColumn("component", col("node"))
        return self.verify(self._candidates(singletons, singletons))

    def _choose_leaders(self, members: DataFrame, quota: int) -> DataFrame:
        """Return the members of buckets that could still merge two components, flagged with ``leads`` and ``stays``."""
        # A cluster's original shares all of its items, and has none that occur in only a few copies.
        centrality = struct(
            (col("reach") / col("size")).alias("share"), "rarest.holders", "node"
        )
        component_stats = members.groupBy("bucket", "component").agg(
            count("*").alias("n"),
            F.max(centrality).alias("centre"),
            F.min("size").alias("least_size"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.max(struct("n", "component"))["component"].alias("largest"),
            F.max("centre")["node"].alias("centre"),
            F.min("least_size").alias("least_size"),
        )
        with_stats = skew_join(
            members, bucket_stats.filter(col("outsiders") > 0), ["bucket"]
        )
        eligible = with_stats.filter(
            self._suffices(col("reach"), col("size"), col("least_size"))
        )
        is_outlier = col("component") != col("largest")
        is_last_pass = col("outsiders") <= max(quota, MAX_FEW_OUTLIERS)
        is_sampled = is_outlier & (pmod(xxhash64("node"), col("outsiders")) < quota)
        is_leader = when(is_last_pass, is_outlier).otherwise(
            is_sampled | (col("node") == col("centre"))
        )
        return eligible.select(
            *members.columns,
            is_leader.alias("leads"),
            (~is_last_pass & ~is_leader).alias("stays"),
        )

    def components(self, members: DataFrame) -> DataFrame:
        """Return the similarity graph's connected components as ``(node, component)``, without listing every edge.

        Each pass compares a bucket's leaders with all its members in other components, then removes
        the leaders from the bucket. The first leader is the most central member, which connects a
        cluster of near-duplicates. Later passes sample increasingly many leaders from outside the
        bucket's largest component until no such member remains, so a pair is skipped only if it is
        already connected. A node missing from the result is its own component label.
        """
        members = members.withColumn("component", col("node"))
        quota = 0
        labels = None
        while True:
            flagged = checkpoint_rows(
                self._choose_leaders(members, quota), staying=count_if("stays")
            )
            edges = checkpoint_rows(
                self.verify(
                    self._candidates(flagged.rows.filter("leads"), flagged.rows)
                )
            ).rows
            # Most components are star graphs, so labelling by the highest-degree node is a cheap first step.
            labels = _merge_components(
                _label_by_max_degree(edges) if labels is None else labels, edges
            )
            if not flagged.metrics["staying"]:
                return labels
            remaining = flagged.rows.filter("stays").select("bucket", *_MEMBER_COLUMNS)
            members = remaining.join(labels, "node", "left").withColumn(
                "component", coalesce("component", "node")
            )
            quota = max(quota, 1) * LEADER_GROWTH


def min_per_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace ``first`` in ``(node, first)`` with its minimum over the node's component."""
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    minimums = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return skew_join(
        labelled.select("node", "component"), minimums, ["component"]
    ).select("node", "first")
