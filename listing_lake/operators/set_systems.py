"""Set intersection sizes and greedy set cover over distinct ``(set, element)`` rows."""

import heapq
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    md5,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from listing_lake.operators.components import connected_components
from listing_lake.operators.joins import skew_join
from listing_lake.sources.storage import (
    delete_temp_folder,
    materialize,
    save_intermediate,
)

SETS_PER_BLOCK = 256
# A connected component with at most this many (set, class) rows is solved in a single task.
MAX_ROWS_PER_COMPONENT = 100_000
PASSES_PER_SPLIT = 4


def compute_set_sizes(members_df: DataFrame, name: str) -> DataFrame:
    """Count the elements in each ``set``."""
    return members_df.groupBy("set").agg(count("*").alias(name))


def count_shared_elements(
    members_df: DataFrame, block_size: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return ``(set_a, set_b, shared)`` for every pair of intersecting sets, with ``set_a < set_b``.

    Elements that belong to the same sets are aggregated before pairs are generated. To limit skew,
    the sets of a very frequent element are split into blocks, and each block pair is processed separately.
    """
    element_counts_df = (
        members_df.groupBy("element").agg(count("*").alias("sets")).filter("sets > 1")
    )
    element_counts_df = element_counts_df.select(
        "element", ceil(col("sets") / block_size).alias("blocks")
    )
    blocks_df = (
        skew_join(members_df, element_counts_df, ["element"])
        .groupBy("element", "blocks", pmod(xxhash64("set"), "blocks").alias("block"))
        .agg(array_sort(collect_list("set")).alias("sets"))
    )
    left_df = blocks_df.selectExpr(
        "element",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "sets AS ours",
    )
    right_df = blocks_df.selectExpr(
        "element",
        "explode(sequence(0L, block)) AS low",
        "block AS high",
        "sets AS theirs",
    )
    block_pairs_df = (
        left_df.join(right_df, ["element", "low", "high"])
        .groupBy("ours", "theirs", (col("low") == col("high")).alias("same_block"))
        .agg(count("*").alias("elements"))
    )
    return (
        block_pairs_df.select(
            "same_block", "elements", "theirs", explode("ours").alias("one")
        )
        .select("same_block", "elements", "one", explode("theirs").alias("other"))
        .filter(~col("same_block") | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("set_a"),
            greatest("one", "other").alias("set_b"),
        )
        .agg(F.sum("elements").alias("shared"))
    )


def _leading_sets(uncovered: DataFrame) -> DataFrame:
    """Return ``(set, gain)`` for the sets that rank first, in greedy order, in all their classes."""
    gains_df = uncovered.groupBy("set").agg(F.sum("elements").alias("gain"))
    best_set = F.min(struct((-col("gain")).alias("loss"), "set", "gain")).alias("best")
    best_per_class_df = (
        skew_join(uncovered, gains_df, ["set"])
        .groupBy("class", "elements")
        .agg(best_set)
    )
    candidates_df = (
        best_per_class_df.select("best.set", "best.gain", "elements")
        .groupBy("set", "gain")
        .agg(F.sum("elements").alias("led"))
    )
    return candidates_df.filter(col("led") == col("gain")).drop("led")


def _greedy_gains(sets: list[list[dict]]) -> list[int]:
    """Run lazy greedy set cover and return each set's marginal gain. Ties go to the lowest index."""
    heap = sorted(
        (-sum(row["elements"] for row in classes), index)
        for index, classes in enumerate(sets)
    )
    gains, covered = [0] * len(sets), set()
    while heap:
        negated_gain, index = heapq.heappop(heap)
        gain = sum(
            row["elements"] for row in sets[index] if row["class"] not in covered
        )
        if gain == -negated_gain:
            gains[index] = gain
            covered.update(row["class"] for row in sets[index])
        elif gain:
            heapq.heappush(heap, (-gain, index))
    return gains


def _greedy_gains_per_component(components: pa.Array) -> pa.Array:
    return pa.array(
        (_greedy_gains(sets.as_py()) for sets in components), pa.list_(pa.int64())
    )


def _cover_small_components(uncovered: DataFrame) -> DataFrame:
    """Solve each small connected component locally and return ``(set, gain)`` for the selected sets."""
    edges_df = uncovered.withColumns(
        {"node": xxhash64("set"), "other": xxhash64("class")}
    )
    labelled_df = skew_join(
        edges_df, connected_components(edges_df, "node", "other"), ["node"], "left"
    )
    labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
    small_components_df = (
        labelled_df.groupBy("component")
        .count()
        .filter(col("count") <= MAX_ROWS_PER_COMPONENT)
    )
    grouped_by_set = skew_join(
        labelled_df, small_components_df, ["component"], "left_semi"
    ).groupBy("component", "set")
    set_classes_df = grouped_by_set.agg(
        collect_list(struct("class", "elements")).alias("classes")
    )
    component_sets_df = set_classes_df.groupBy("component").agg(
        sort_array(collect_list(struct("set", "classes"))).alias("sets")
    )
    gains_df = component_sets_df.select(
        "sets.set",
        arrow_udf(_greedy_gains_per_component, "array<bigint>")("sets.classes").alias(
            "gain"
        ),
    )
    return gains_df.select(inline(arrays_zip("set", "gain"))).filter(col("gain") > 0)


def greedy_set_cover(members_df: DataFrame) -> DataFrame:
    """Return ``(set, gain)`` for each set in the greedy cover; gain counts the newly covered elements.

    The greedy algorithm selects the set with the most uncovered elements, breaking ties by lowest ``set``.
    Elements that belong to the same sets are collapsed into one equivalence class, so the data volume
    depends on the overlap patterns rather than the set sizes. A set that ranks first in all its classes
    keeps its gain until it would be selected, so each iteration selects all such sets at once. These
    selections disconnect the overlap graph, so every few iterations the remainder is split into connected
    components and each small one is solved in a single task, regardless of its diameter.
    """
    element_sets_df = members_df.groupBy("element").agg(
        array_sort(collect_list("set")).alias("sets")
    )
    classes_df = element_sets_df.groupBy("sets").agg(count("*").alias("elements"))
    keyed_df = classes_df.withColumn("class", md5(to_json("sets")))
    uncovered = save_intermediate(
        keyed_df.select("class", "elements", explode("sets").alias("set"))
    )
    selected_dfs = []
    while uncovered.count or not selected_dfs:
        select_sets = (
            _leading_sets
            if (len(selected_dfs) + 1) % PASSES_PER_SPLIT
            else _cover_small_components
        )
        selected_dfs.append(materialize(select_sets(uncovered.rows)))
        covered_df = skew_join(
            uncovered.rows, selected_dfs[-1].select("set"), ["set"], "left_semi"
        ).select("class")
        previous = uncovered
        uncovered = save_intermediate(
            skew_join(uncovered.rows, covered_df, ["class"], "left_anti")
        )
        delete_temp_folder(members_df.sparkSession, previous.path)
    return reduce(lambda acc, df: acc.unionByName(df), selected_dfs)
