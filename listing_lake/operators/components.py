"""Connected components of a graph given as an edge DataFrame.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which need a logarithmic number of iterations even on long chains.
Between iterations each task contracts its local edges, so most graphs converge much sooner.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from listing_lake.operators.joins import skew_join
from listing_lake.sources.storage import materialize

EDGES_PER_CHUNK = 1_000_000
_LINK_SCHEMA = "node bigint, parent bigint"


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its component within these batches."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique([edges["node"], edges["parent"]], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _contract_partitions(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                row_count += chunk[-1].num_rows
                if row_count >= chunk_size:
                    yield _contract_edges(chunk)
                    chunk, row_count = [], 0
        if chunk:
            yield _contract_edges(chunk)

    return edges_df.hint("rebalance", "parent").mapInArrow(
        contract_chunks, _LINK_SCHEMA
    )


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = skew_join(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and link its other parents to that one."""
    joined_df = skew_join(edges_df, _get_min_parents(edges_df), ["node"])
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(child.alias("node"), col("least").alias("parent"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every node has at most one parent and that no parent has a parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, is_child)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()


def connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` rows, where the component ID is its smallest node.

    Nodes are 64-bit integers. A node that is its own component ID is omitted from the result.
    """
    parents_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).cast("bigint").alias("node"),
        least(src_col, dst_col).cast("bigint").alias("parent"),
    )
    while True:
        parents_df = materialize(_contract_partitions(parents_df, chunk_size))
        if _has_converged(parents_df):
            return parents_df.withColumnRenamed("parent", "component")
        parents_df = _small_star(_large_star(parents_df))


def label_components(
    nodes_df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Add ``component`` and ``component_size`` to distinct nodes, including isolated ones."""
    sizes_df = components_df.groupBy("component").agg(
        (count("*") + 1).alias("component_size")
    )
    labeled_df = nodes_df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    labeled_df = labeled_df.withColumn("component", coalesce("component", node_col))
    with_sizes_df = skew_join(labeled_df, sizes_df, ["component"], "left")
    return with_sizes_df.withColumn(
        "component_size", coalesce("component_size", lit(1))
    )
