"""Exact k-nearest-neighbour join with density-adaptive spatial partitioning.

A fixed grid compares all pairs in a dense cell and misses distant neighbours. Instead, a bounded
sample of the targets is used to partition space into evenly loaded tiles. The same sample gives an
upper bound on the distance to each query's neighbours, and the query is routed to every tile within
that search radius. The sample only affects performance: any sample gives the same result.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from listing_lake.operators.joins import skew_join
from listing_lake.operators.latest import top_n_per_key
from listing_lake.operators.point_blocks import (
    BlockIndex,
    BoundingBoxes,
    Cut,
    build_kd_tree,
    blocks,
    assign_leaves,
)
from listing_lake.sources.storage import WriteResult, materialize, save_intermediate

TILE_POINTS = 4096
SAMPLES_PER_TILE = 128
# Limits the sample collected and sent to tasks to about 50 MB. Larger inputs get larger tiles.
MAX_SAMPLE = 1_000_000
QUERIES_PER_TASK = 50_000
# Added to every search radius so that floating-point error cannot exclude a neighbour.
_TOLERANCE = 1e-9

# Maps distances to non-decreasing integer scores that increase at least once per unit of distance.
DistanceScorer = Callable[[np.ndarray], np.ndarray]


class _Tiling(NamedTuple):
    """Spatial index used to route queries to the tiles of one group."""

    sample: BlockIndex
    tiles: np.ndarray
    boxes: BoundingBoxes


def _tie_tolerance(grade: DistanceScorer | None) -> float:
    """Return the distance beyond the k-th nearest target within which another can still tie."""
    return _TOLERANCE + (0 if grade is None else 1)


def _points_to_numpy(
    rows: pa.Table | pa.RecordBatch, name: str = "point"
) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows[name])).reshape(rows.num_rows, -1)


def _iter_groups(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    sorted_rows = rows.sort_by("group")
    offset = 0
    for group_count in pc.value_counts(sorted_rows["group"]).to_pylist():
        yield group_count["values"], sorted_rows.slice(offset, group_count["counts"])
        offset += group_count["counts"]


def _extend_schema(schema: StructType, **columns: str) -> StructType:
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return StructType(schema.fields + StructType.fromDDL(ddl).fields).toNullable()


def _sample_large_groups(
    targets: WriteResult, tile_points: int
) -> dict[str, np.ndarray]:
    """Return sampled points for each group that needs more than one tile."""
    fraction = min(
        1.0, SAMPLES_PER_TILE / tile_points, MAX_SAMPLE / max(targets.count, 1)
    )
    sample_df = targets.rows.select("group", "point").sample(fraction, seed=0)
    groups = _iter_groups(sample_df.limit(2 * MAX_SAMPLE).toArrow())
    return {
        group: _points_to_numpy(rows)
        for group, rows in groups
        if rows.num_rows > SAMPLES_PER_TILE
    }


def _assign_tiles(targets_df: DataFrame, cuts: dict[str, Cut | int]) -> DataFrame:
    def add_tile_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, rows in _iter_groups(batch):
                tile_ids = assign_leaves(cuts.get(group, 0), _points_to_numpy(rows))
                yield rows.append_column("tile", pa.array(tile_ids))

    return targets_df.mapInArrow(
        add_tile_column, _extend_schema(targets_df.schema, tile="int")
    )


def _build_tilings(
    tiled_df: DataFrame, samples: dict[str, np.ndarray]
) -> dict[str, _Tiling]:
    """Compute the bounding box of each tile. There is at most one tile per sampled point."""
    coordinates = [
        col("point")[axis] for axis in range(next(iter(samples.values())).shape[1])
    ]
    bounds_df = (
        tiled_df.filter(col("group").isin(list(samples)))
        .groupBy("group", "tile")
        .agg(
            array(*map(F.min, coordinates)).alias("low"),
            array(*map(F.max, coordinates)).alias("high"),
        )
    )
    return {
        group: _Tiling(
            BlockIndex(samples[group]),
            rows["tile"].to_numpy(),
            BoundingBoxes(
                _points_to_numpy(rows, "low"), _points_to_numpy(rows, "high")
            ),
        )
        for group, rows in _iter_groups(bounds_df.toArrow())
    }


def _route_queries(
    queries_df: DataFrame,
    tilings: dict[str, _Tiling],
    k: int,
    tolerance: float,
    max_distance: float,
) -> DataFrame:
    """Replicate each query to every tile that could contain one of its neighbours."""

    def find_candidate_tiles(
        tiling: _Tiling | None, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        max_radii = np.full(len(points), max_distance)
        if tiling is None:
            yield np.arange(len(points)), np.zeros(
                len(points), dtype=np.int32
            ), max_radii
            return
        for block in blocks(points):
            radii = tiling.sample.search(points[block], max_radii[block], k, tolerance)[
                2
            ]
            point_idx, box_idx = tiling.boxes.within(points[block], radii)
            yield block[point_idx], tiling.tiles[box_idx], radii[point_idx]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, rows in _iter_groups(batch):
                candidates = find_candidate_tiles(
                    tilings.get(group), _points_to_numpy(rows)
                )
                query_idx, tile_ids, radii = map(
                    np.concatenate, zip(*candidates, strict=True)
                )
                replicated_rows = rows.take(query_idx).append_column(
                    "tile", pa.array(tile_ids)
                )
                yield replicated_rows.append_column("reach", pa.array(radii))

    return queries_df.mapInArrow(
        route_batches, _extend_schema(queries_df.schema, tile="int", reach="double")
    )


def _make_tile_search(
    query_columns: list[str],
    target_columns: list[str],
    tie_break_col: str,
    k: int,
    grade: DistanceScorer | None,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find_matches(
        queries: pa.Table, targets: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        yield np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)
        if not (queries.num_rows and targets.num_rows):
            return
        index = BlockIndex(_points_to_numpy(targets))
        points = _points_to_numpy(queries)
        max_radii = queries["reach"].to_numpy()
        for block in blocks(points):
            candidates, distances, radii = index.search(
                points[block], max_radii[block], k, _tie_tolerance(grade)
            )
            is_match = distances <= radii[:, None]
            if grade is not None:
                # In dense areas many targets tie on score. Only the first k in tie-break order are needed.
                distances = grade(distances)
                sort_keys = distances * targets.num_rows + candidates
                kth = min(k, len(candidates)) - 1
                is_match &= sort_keys <= np.partition(sort_keys, kth, axis=1)[:, [kth]]
            query_idx, candidate_idx = np.nonzero(is_match)
            yield block[query_idx], candidates[candidate_idx], distances[
                query_idx, candidate_idx
            ]

    def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by(tie_break_col)
        query_idx, target_idx, distances = map(
            np.concatenate, zip(*find_matches(queries, targets), strict=True)
        )
        return pa.table(
            {name: queries[name].take(query_idx) for name in query_columns}
            | {name: targets[name].take(target_idx) for name in target_columns}
            | {"distance": distances}
        )

    return search_tile


def find_knn_candidates(
    queries_df: DataFrame,
    targets_df: DataFrame,
    tie_break_col: str,
    k: int,
    grade: DistanceScorer | None = None,
    max_distance: float = math.inf,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Join each query to a small candidate set of same-group targets that includes its ``k`` nearest.

    Both inputs need a non-null string column ``group`` and a ``point`` array of finite doubles. Their
    other columns must have distinct names and are returned with ``distance``, which is the Euclidean
    distance, transformed by ``grade`` if given. Callers rank pairs by ``distance`` and ``tie_break_col``.
    Targets beyond ``max_distance`` are excluded, although those within the tie tolerance may remain.
    """
    tolerance = _tie_tolerance(grade)
    max_distance = max_distance + tolerance
    query_fields = [field for field in queries_df.schema if field.name != "point"]
    target_fields = [
        field for field in targets_df.schema if field.name not in ("group", "point")
    ]

    # Of the targets at the same point, only the first k can be among any query's nearest neighbours.
    pruned_targets = save_intermediate(
        top_n_per_key(targets_df, ["group", "point"], [tie_break_col], k, "_n").drop(
            "_n"
        )
    )
    if samples := _sample_large_groups(pruned_targets, tile_points):
        cuts = {
            group: build_kd_tree(points, SAMPLES_PER_TILE)[0]
            for group, points in samples.items()
        }
        tiled_df = materialize(_assign_tiles(pruned_targets.rows, cuts))
        routed_df = _route_queries(
            queries_df, _build_tilings(tiled_df, samples), k, tolerance, max_distance
        )
    else:
        tiled_df = pruned_targets.rows.withColumn("tile", lit(0))
        routed_df = queries_df.withColumns({"tile": lit(0), "reach": lit(max_distance)})
    routed_df = materialize(routed_df)

    # Salt hot tiles: replicate their targets and distribute their queries across the replicas.
    tile_keys = ["group", "tile"]
    replica_counts_df = routed_df.groupBy(tile_keys).agg(
        ceil(count("*") / QUERIES_PER_TASK).alias("copies")
    )
    query_salt = pmod(xxhash64(*queries_df.columns), "copies")
    target_salts = explode(sequence(lit(0), col("copies") - 1))
    salted_queries_df = (
        skew_join(routed_df, replica_counts_df, tile_keys)
        .withColumn("copy", query_salt)
        .drop("copies")
    )
    salted_targets_df = (
        skew_join(tiled_df, replica_counts_df, tile_keys)
        .withColumn("copy", target_salts)
        .drop("copies")
    )
    search_tile = _make_tile_search(
        [field.name for field in query_fields],
        [field.name for field in target_fields],
        tie_break_col,
        k,
        grade,
    )
    return (
        salted_queries_df.groupBy(*tile_keys, "copy")
        .cogroup(salted_targets_df.groupBy(*tile_keys, "copy"))
        .applyInArrow(
            search_tile,
            _extend_schema(StructType(query_fields + target_fields), distance="double"),
        )
    )
