"""Market statistics for the listings within each search's radius, regardless of which search found them."""

import math
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    regexp_extract,
    rpad,
    sequence,
    sin,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listing_lake.functions.geo import EARTH_RADIUS_M, earth_position
from listing_lake.operators.joins import broadcast_or_salted_join
from listing_lake.operators.quantiles import exact_median
from listing_lake.records.properties import (
    MARKET_CURRENCY,
    get_current_listings,
    located,
    with_price_per_m2,
)
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import materialize, save_intermediate

SEARCH = ["city", "radius"]
# Approximate number of listings and circles that a task holds in memory at once, regardless of spatial skew.
LISTINGS_PER_BLOCK = 50_000
CIRCLES_PER_BLOCK = 1000
# Grid cubes are at least 65 km wide; smaller ones hold too few rows to justify the overhead of a UDF call.
MIN_LEVEL = 16
_BLOCK = ["cube", "listing_part", "circle_part"]
_KILOMETRES = r"\A([0-9]+)(?:\.([0-9]+))?\z"

# Maps (circle, sorted prices inside it, listing count, count of listings from other cities) to an output row.
SummaryFn = Callable[[dict, np.ndarray, int, int], tuple]


def _km_to_whole_metres(kilometres: Column) -> Column:
    """Truncate a kilometre string to whole metres, using string operations to avoid floating-point error."""
    whole, fraction = (
        regexp_extract(kilometres, _KILOMETRES, group) for group in (1, 2)
    )
    return concat(whole, rpad(fraction, 3, "0")).cast("double")


def _grid_cube_key(position: Column, level: Column, offsets=(0, 0, 0)) -> Column:
    grid_indices = (
        floor((position[axis] + offset) / F.pow(lit(2), level))
        for axis, offset in enumerate(offsets)
    )
    return array(level, *grid_indices)


def assign_spatial_blocks(
    circles: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition circles and listings into bounded-size blocks, so each matching pair shares exactly one block.

    ``circles`` needs ``centre_lat``, ``centre_lon`` and ``metres``; ``listings`` needs ``id``, ``lat`` and ``lon``.
    Space is divided into a multi-level grid of cubes with power-of-two sides. Each circle uses a level at which it
    overlaps at most eight cubes, and each listing is assigned to its containing cube at every level in use. In dense
    cubes, both inputs are hash-partitioned and each is replicated across the other's partitions.
    """
    padded_radius = least(col("metres"), lit(2 * EARTH_RADIUS_M)) + 1
    level = greatest(ceil(log2(4 * padded_radius)), lit(MIN_LEVEL))
    centre = col("position")
    cubes = array_distinct(
        array(
            *(
                _grid_cube_key(centre, level, offsets)
                for offsets in product([-padded_radius, padded_radius], repeat=3)
            )
        )
    )
    # Distances are rounded to whole metres, so the effective radius is half a metre larger.
    half_angle = (col("metres") + 0.5) / (2 * EARTH_RADIUS_M)
    chord = when(
        half_angle < math.pi / 2, 2 * EARTH_RADIUS_M * sin(half_angle)
    ).otherwise(math.inf)
    positioned_circles = circles.withColumn(
        "position", earth_position(col("centre_lat"), col("centre_lon"))
    )
    circle_cubes = save_intermediate(
        positioned_circles.select(
            *SEARCH, "position", chord.alias("chord"), explode(cubes).alias("cube")
        ),
        levels=collect_set(col("cube")[0]),
    )
    levels = lit(circle_cubes.metrics["levels"]).cast("array<bigint>")
    listing_cubes = listings.withColumn(
        "position", earth_position(col("lat"), col("lon"))
    ).drop("lat", "lon")
    listing_cubes = listing_cubes.withColumn("level", explode(levels)).withColumn(
        "cube", _grid_cube_key(col("position"), col("level"))
    )

    def count_partitions(
        df: DataFrame, rows_per_block: int, output_col: str
    ) -> DataFrame:
        return df.groupBy("cube").agg(
            ceil(count("*") / rows_per_block).alias(output_col)
        )

    def partition_and_replicate(
        df: DataFrame, hash_key: Column, partition_col: str, replica_col: str
    ) -> DataFrame:
        partitioned = broadcast_or_salted_join(
            df, partition_counts, ["cube"], spread_by=hash_key
        ).withColumn(partition_col, pmod(hash_key, col(partition_col)))
        return partitioned.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    circle_partition_counts = count_partitions(
        circle_cubes.rows, CIRCLES_PER_BLOCK, "circle_part"
    )
    partition_counts = materialize(
        count_partitions(listing_cubes, LISTINGS_PER_BLOCK, "listing_part").join(
            circle_partition_counts, "cube"
        )
    )
    return (
        materialize(
            partition_and_replicate(
                circle_cubes.rows, xxhash64(*SEARCH), "circle_part", "listing_part"
            )
        ),
        partition_and_replicate(
            listing_cubes, xxhash64("id"), "listing_part", "circle_part"
        ).drop("id", "level"),
    )


def _iter_circle_matches(
    circles: pa.Table, listings: pa.Table
) -> Iterator[tuple[dict, np.ndarray, int, int]]:
    """Yield the sorted prices and listing counts for each circle that contains listings in this block.

    Listings are sorted along the block's longest axis, so each circle scans only the range that it spans.
    """
    if not listings.num_rows:
        return
    positions = pc.list_flatten(listings["position"]).to_numpy().reshape(-1, 3)
    sort_axis = np.ptp(positions, axis=0).argmax()
    sort_order = positions[:, sort_axis].argsort()
    coords, listings = np.ascontiguousarray(positions[sort_order].T), listings.select(
        ["city", "ppm2"]
    ).take(sort_order)
    prices = listings["ppm2"].to_numpy()
    has_price = listings["ppm2"].is_valid().to_numpy()
    cities = pc.unique(circles["city"])
    has_city = listings["city"].is_valid().to_numpy()
    listing_city_codes, circle_city_codes = (
        pc.index_in(table["city"], cities).fill_null(-1).to_numpy()
        for table in (listings, circles)
    )
    for circle, city_code in zip(
        circles.drop_columns(_BLOCK).to_pylist(), circle_city_codes, strict=True
    ):
        centre, chord = circle["position"], circle["chord"]
        start, stop = coords[sort_axis].searchsorted(
            [centre[sort_axis] - chord - 1, centre[sort_axis] + chord + 1]
        )
        squared_distances = sum(
            (values[start:stop] - centre_coord) ** 2
            for values, centre_coord in zip(coords, centre, strict=True)
        )
        if len(
            match_indices := start + np.flatnonzero(squared_distances < chord * chord)
        ):
            other_city_count = np.count_nonzero(
                (listing_city_codes[match_indices] != city_code)
                & has_city[match_indices]
            )
            yield circle, np.sort(prices[match_indices[has_price[match_indices]]]), len(
                match_indices
            ), other_city_count


def summarize_listings_in_circles(
    circles: DataFrame, listings: DataFrame, summary_fn: SummaryFn, summary_ddl: str
) -> DataFrame:
    """Apply ``summary_fn`` to each circle, once per block in which it contains listings.

    The inputs come from :func:`assign_spatial_blocks`, and ``listings`` needs ``city`` and ``ppm2``.
    ``summary_ddl`` is the schema of the values that ``summary_fn`` returns. Circle-listing pairs far outnumber
    both inputs, so they are never materialized as rows.
    """
    schema = StructType.fromDDL(f"city string, radius string, {summary_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def summarize_block(block_circles: pa.Table, block_listings: pa.Table) -> pa.Table:
        matches = _iter_circle_matches(block_circles, block_listings)
        rows = [
            (circle["city"], circle["radius"], *summary_fn(circle, *summary_args))
            for circle, *summary_args in matches
        ]
        return (
            pa.table([*zip(*rows, strict=True)], schema=arrow_schema)
            if rows
            else arrow_schema.empty_table()
        )

    return (
        circles.groupBy(_BLOCK)
        .cogroup(listings.groupBy(_BLOCK))
        .applyInArrow(summarize_block, schema)
    )


def _sketch_prices(
    circle: dict, prices: np.ndarray, listings: int, others: int
) -> tuple:
    """Return the listing counts, plus the min, max and size of each bucket of about sqrt(n) sorted prices."""
    bucket_edges = np.append(
        np.arange(0, len(prices), math.isqrt(len(prices)) or 1), len(prices)
    )
    return (
        listings,
        others,
        prices[bucket_edges[:-1]],
        prices[bucket_edges[1:] - 1],
        np.diff(bucket_edges),
    )


def _median_bounds(sketches: DataFrame) -> DataFrame:
    """Compute ``low`` and ``high`` bounds on the middle prices of each circle that has prices.

    Replacing every price with its bucket's minimum can only lower the median, and replacing it with the
    maximum can only raise it.
    """
    buckets = sketches.select(*SEARCH, inline(arrays_zip("low", "high", "weight")))
    circle_window = Window.partitionBy(SEARCH)
    excess_columns = {
        f"{bound}_excess": 2 * F.sum("weight").over(circle_window.orderBy(bound))
        - F.sum("weight").over(circle_window)
        for bound in ("low", "high")
    }
    return (
        buckets.withColumns(excess_columns)
        .groupBy(SEARCH)
        .agg(
            F.min(when(col("low_excess") >= 0, col("low"))).alias("low"),
            F.min(when(col("high_excess") > 0, col("high"))).alias("high"),
        )
    )


def _clamped_price_counts(circle: dict, prices: np.ndarray, *_: int) -> tuple:
    """Clamp prices to the circle's bounds and return the distinct values and counts. As in Spark, NaN sorts highest."""
    return np.unique(
        np.fmin(np.maximum(prices, circle["low"]), circle["high"]), return_counts=True
    )


def market_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored listings within each search's radius and compute their median price per square metre.

    A city's centre is the median latitude and longitude of the listings that its searches found.
    Searches are excluded if their city has no centre or their radius is not a plain number of kilometres.
    """
    property_table = load_table(spark, data_dir, "property_table")
    current_listings = with_price_per_m2(
        located(
            get_current_listings(
                property_table, "city", "lat", "lon", "currency", "price", "surface"
            )
        )
    )
    ppm2 = when(col("currency") == MARKET_CURRENCY, col("ppm2"))
    listings = materialize(
        current_listings.select("id", "city", "lat", "lon", ppm2.alias("ppm2"))
    )

    coordinates = listings.unpivot("city", ["lat", "lon"], "axis", "degrees")
    median_coordinates = exact_median(
        coordinates, ["city", "axis"], "degrees", "median"
    )
    centres = median_coordinates.groupBy("city").agg(
        *(
            F.max(when(col("axis") == axis, col("median"))).alias(f"centre_{axis}")
            for axis in ("lat", "lon")
        )
    )
    searches = load_table(spark, data_dir, "searches").where(
        col("radius").rlike(_KILOMETRES)
    )
    searches_with_centres = searches.select(SEARCH).distinct().join(centres, "city")
    circles = materialize(
        searches_with_centres.withColumn("metres", _km_to_whole_metres(col("radius")))
    )

    circle_blocks, listing_blocks = assign_spatial_blocks(circles, listings)
    bucket_ddl = "low array<double>, high array<double>, weight array<bigint>"
    sketches = materialize(
        summarize_listings_in_circles(
            circle_blocks,
            listing_blocks,
            _sketch_prices,
            f"listings bigint, others bigint, {bucket_ddl}",
        )
    )
    counts = sketches.groupBy(SEARCH).agg(
        F.sum("listings").alias("listings"), F.sum("others").alias("from_other_cities")
    )
    # Clamping prices to the bounds preserves the median and leaves few distinct values.
    circles_with_bounds = circle_blocks.join(
        _median_bounds(sketches).hint("merge"), SEARCH
    )
    clamped_counts = materialize(
        summarize_listings_in_circles(
            circles_with_bounds,
            listing_blocks,
            _clamped_price_counts,
            "ppm2 array<double>, weight array<bigint>",
        )
    )
    weighted_prices = clamped_counts.select(
        *SEARCH, inline(arrays_zip("ppm2", "weight"))
    )
    median_prices = exact_median(
        weighted_prices, SEARCH, "ppm2", "median_ppm2", weight="weight"
    )
    search_stats = (
        circles.drop("metres")
        .join(counts, SEARCH, "left")
        .join(median_prices, SEARCH, "left")
    )
    return search_stats.fillna(0, ["listings", "from_other_cities"])
