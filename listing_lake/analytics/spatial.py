"""Spatial price analytics: nearest neighbours, amenity distances and grid aggregations."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sequence,
)

from listing_lake.functions.columns import is_finite
from listing_lake.functions.geo import (
    CELLS_PER_DEGREE,
    EARTH_RADIUS_M,
    earth_position,
    grid_index,
)
from listing_lake.operators.components import connected_components, label_components
from listing_lake.operators.joins import broadcast_or_salted_join
from listing_lake.operators.latest import top_n_per_key
from listing_lake.operators.neighbours import DistanceScorer, find_knn_candidates
from listing_lake.operators.ordered import with_row_index
from listing_lake.operators.quantiles import exact_median, overall_median
from listing_lake.records.properties import (
    get_current_listings,
    located,
    get_comparable_offers,
)
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import materialize, save_intermediate

CELL = ["cell_y", "cell_x"]
MIN_HOTSPOT_OFFERS = 2

# Cell IDs are in row-major order. A padding column prevents adjacency across the antimeridian.
_FIRST_ROW = -90 * CELLS_PER_DEGREE
_FIRST_COLUMN = -180 * CELLS_PER_DEGREE
_ROW_LENGTH = 360 * CELLS_PER_DEGREE + 2


def _with_earth_position(rows: DataFrame) -> DataFrame:
    position = earth_position(col("lat"), col("lon"))
    return located(rows).withColumn("point", position).drop("lat", "lon")


def _chord_to_great_circle_metres(chords: np.ndarray) -> np.ndarray:
    """Convert chord lengths to great-circle distances, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return np.floor(np.arcsin(np.minimum(chords / diameter, 1)) * diameter + 0.5)


def nearest_neighbor_candidates(
    rows: DataFrame,
    k: int,
    grade: DistanceScorer | None = None,
    max_distance: float = math.inf,
) -> DataFrame:
    """Return k-NN candidate pairs within each ``group``, with neighbour columns named ``other_*``."""
    rows = materialize(rows)
    payload_columns = [name for name in rows.columns if name not in ("group", "point")]
    neighbours = rows.withColumnsRenamed(
        {name: f"other_{name}" for name in payload_columns}
    )
    # Request k + 1 neighbours because each row matches itself.
    pairs = find_knn_candidates(
        rows.select("group", "id", "point"),
        neighbours,
        "other_id",
        k + 1,
        grade,
        max_distance,
    )
    return pairs.filter(col("id") != col("other_id"))


def comparable_listings(
    spark: SparkSession, data_dir: str, k: int = 5, radius_m: int = 2000
) -> DataFrame:
    """Return each offer's ``k`` nearest same-category offers within ``radius_m`` and their ``ppm2``."""
    offers = get_comparable_offers(
        load_table(spark, data_dir, "property_table"), "category", "lat", "lon"
    )
    points = _with_earth_position(offers.filter("category IS NOT NULL")).select(
        col("category").alias("group"), "id", "ppm2", "point"
    )
    pairs = (
        nearest_neighbor_candidates(
            points, k, _chord_to_great_circle_metres, max_distance=radius_m
        )
        .withColumn("distance_m", col("distance").cast("int"))
        .filter(col("distance_m") <= radius_m)
    )
    nearest = top_n_per_key(pairs, ["id"], ["distance_m", "other_id"], k, "near_rank")
    return nearest.select("id", "near_rank", "other_id", "distance_m", "other_ppm2")


def amenity_distances(listings: DataFrame, amenities: DataFrame) -> DataFrame:
    """Find the nearest amenity of each kind, at any distance, for listings with ``lat`` and ``lon``."""
    amenity_points = _with_earth_position(amenities.filter("kind IS NOT NULL")).select(
        col("kind").alias("group"), "amenity_id", "point"
    )
    # Build one row per listing and kind. Indexing the kinds and joining on the index scales to any number of kinds.
    kinds = materialize(
        amenity_points.select("group")
        .distinct()
        .withColumn("serial", monotonically_increasing_id())
    )
    indexed_kinds = save_intermediate(
        with_row_index(kinds, [], "serial", "number").drop("serial")
    )
    kind_index = explode(
        sequence(lit(0), lit(max(indexed_kinds.count - 1, 0)).cast("bigint"))
    ).alias("number")
    exploded = _with_earth_position(listings).select("id", "point", kind_index)
    queries = broadcast_or_salted_join(
        exploded, indexed_kinds.rows, ["number"], spread_by="id"
    ).select("group", "id", "point")
    pairs = find_knn_candidates(
        queries, amenity_points, "amenity_id", k=1, grade=_chord_to_great_circle_metres
    ).select(
        "id",
        col("group").alias("kind"),
        "amenity_id",
        col("distance").cast("int").alias("distance_m"),
    )
    return top_n_per_key(
        pairs, ["id", "kind"], ["distance_m", "amenity_id"], 1, "rank"
    ).drop("rank")


def nearest_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's distance to the nearest amenity of each kind (school, hiking spot, etc.)."""
    listings = get_current_listings(
        load_table(spark, data_dir, "property_table"), "lat", "lon"
    )
    return amenity_distances(listings, load_table(spark, data_dir, "amenities"))


def approx_similar_listings(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each offer's ``k`` most similar offers by price, size, rooms and age, ignoring location.

    Features are scaled so that four rooms or fifty years count as much as a factor of e in price or size.
    The search is exact, although approximate results would suffice for recommendations.
    """
    offers = get_comparable_offers(
        load_table(spark, data_dir, "property_table"), "rooms", "year_built"
    )
    features = array(
        ln("price"), ln("surface"), col("rooms") / 4, col("year_built") / 50
    )
    points = offers.filter(
        is_finite(col("rooms")) & col("year_built").isNotNull()
    ).select(lit("all").alias("group"), "id", features.alias("point"))
    nearest = top_n_per_key(
        nearest_neighbor_candidates(points, k),
        ["id"],
        ["distance", "other_id"],
        k,
        "near_rank",
    )
    return nearest.select("id", "near_rank", "other_id", "distance")


def _offers_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = located(
        get_comparable_offers(
            load_table(spark, data_dir, "property_table"), "lat", "lon"
        )
    )
    cell_y = grid_index(col("lat"))
    cell_x = grid_index(col("lon"))
    return materialize(
        offers.select(cell_y.alias("cell_y"), cell_x.alias("cell_x"), "ppm2")
    )


def price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid cell's median price per square metre and the mean over its 3x3 neighbourhood."""
    grid_offers = _offers_on_grid(spark, data_dir)
    cells = grid_offers.groupBy(CELL).agg(
        count("*").alias("offers"), F.sum("ppm2").alias("total")
    )
    for axis in CELL:
        cells = cells.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    area_stats = cells.groupBy(CELL).agg(
        F.sum("offers").alias("area_offers"),
        (F.sum("total") / F.sum("offers")).alias("area_ppm2"),
    )
    return exact_median(grid_offers, CELL, "ppm2", "median_ppm2", count="offers").join(
        area_stats, CELL
    )


def price_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of grid cells where most offers exceed the overall median ``ppm2``."""
    grid_offers = _offers_on_grid(spark, data_dir)
    is_above_median = col("ppm2") > lit(overall_median(grid_offers, "ppm2"))
    row_index = col("cell_y").cast("bigint") - _FIRST_ROW
    column_index = col("cell_x") - _FIRST_COLUMN
    expensive_cells = materialize(
        grid_offers.groupBy(CELL)
        .agg(count("*").alias("offers"), count_if(is_above_median).alias("above"))
        .filter(
            (col("offers") >= MIN_HOTSPOT_OFFERS) & (col("above") * 2 > col("offers"))
        )
        .withColumn("cell", row_index * _ROW_LENGTH + column_index)
    )
    forward_offsets = (1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)
    edges = expensive_cells.select(
        "cell",
        explode(array(*(col("cell") + offset for offset in forward_offsets))).alias(
            "next"
        ),
    ).join(expensive_cells.select(col("cell").alias("next")), "next", "left_semi")
    hotspots = label_components(
        expensive_cells, "cell", connected_components(edges, "cell", "next")
    )
    return hotspots.select(
        *CELL,
        "offers",
        (floor(col("component") / _ROW_LENGTH) + _FIRST_ROW)
        .cast("int")
        .alias("hotspot_y"),
        (col("component") % _ROW_LENGTH + _FIRST_COLUMN).cast("int").alias("hotspot_x"),
        col("component_size").alias("hotspot_cells"),
    )
