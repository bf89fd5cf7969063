"""Reports on the cost of scraping and API fetching, and on potential savings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
)

from listing_lake.functions.columns import is_distinct_from
from listing_lake.functions.dates import MICROS_PER_SECOND
from listing_lake.operators.joins import skew_join
from listing_lake.operators.set_systems import (
    greedy_set_cover,
    compute_set_sizes,
    count_shared_elements,
)
from listing_lake.records.documents import known, parse_bodies
from listing_lake.records.responses import (
    CALLS_PER_WINDOW,
    HTTP_SERVICE_UNAVAILABLE,
    WINDOW_SECONDS,
    is_success,
)
from listing_lake.records.scrapes import get_daily_prices
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import materialize

CLIENT = ["city", "radius"]


def request_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, how many listings needed an API request and the share of requests saved."""
    previous_price = lag("price").over(Window.partitionBy("id").orderBy("search_date"))
    daily_prices = get_daily_prices(
        load_table(spark, data_dir, "scraped_listings")
    ).withColumn(
        "requested",
        previous_price.isNull() | is_distinct_from(previous_price, col("price")),
    )
    listing_count = count("*")
    request_count = count_if("requested")
    return daily_prices.groupBy("search_date").agg(
        listing_count.alias("listings"),
        request_count.alias("requests"),
        ((listing_count - request_count) / listing_count).alias("saved_share"),
        ceil(request_count / CALLS_PER_WINDOW).alias("fetch_minutes"),
    )


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's total calls, peak load in any 60 seconds, and calls over the rate limit.

    The sliding window is partitioned by client and minute. Each call emits three events: +1 in its
    own minute, +1 carried over to the start of the next minute, and -1 at the same offset in that
    next minute. A running sum of the events gives the load.
    """
    window_micros = WINDOW_SECONDS * MICROS_PER_SECOND
    request_micros = unix_micros("requested_at")
    offset = pmod(request_micros, lit(window_micros))
    calls = (
        load_table(spark, data_dir, "api_responses")
        .select("response_id", *CLIENT, "requested_at", "status_code")
        .distinct()
        .select(
            *CLIENT,
            (request_micros - offset).alias("start"),
            offset.alias("offset"),
            col("status_code")
            .eqNullSafe(HTTP_SERVICE_UNAVAILABLE)
            .cast("int")
            .alias("unavailable"),
        )
    )
    events = calls.selectExpr(
        *CLIENT,
        f"""stack(3,
            start,            offset,  1, 1, unavailable,
            start + {window_micros},    -1L,  1, 0, 0,
            start + {window_micros}, offset, -1, 0, 0
        ) AS (start, offset, change, calls, unavailable)""",
    )
    totals_by_timestamp = events.groupBy(*CLIENT, "start", "offset").agg(
        *(F.sum(name).alias(name) for name in ("change", "calls", "unavailable"))
    )
    load = F.sum("change").over(Window.partitionBy(*CLIENT, "start").orderBy("offset"))
    calls_over_limit = when(col("load") > CALLS_PER_WINDOW, col("calls")).otherwise(0)
    return (
        totals_by_timestamp.withColumn("load", load)
        .filter(col("calls") > 0)
        .groupBy(CLIENT)
        .agg(
            F.sum("calls").alias("calls"),
            F.max("load").alias("peak_load"),
            F.sum(calls_over_limit).alias("calls_over_limit"),
            F.sum("unavailable").alias("unavailable"),
        )
    )


def wasted_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's API calls by result, and report the minutes of quota that yielded no new data.

    A call is ``useful`` if it is the first to return its listing at that price, and counts towards
    ``repeats`` if that listing and price were returned before. The remaining counts are failure types.
    """
    status, api_id = col("status_code"), known("id")
    result = (
        when(status.isNull(), "timeouts")
        .when(status == HTTP_SERVICE_UNAVAILABLE, "overloaded")
        .when(~is_success(status), "errors")
        .when(api_id.isNull(), "unusable")
        .when(api_id != col("id"), "other_listing")
        .otherwise("answered")
    )
    calls = parse_bodies(load_table(spark, data_dir, "api_responses")).select(
        "response_id",
        "search_date",
        "id",
        known("normalizedPrice").alias("price"),
        result.alias("result"),
    )
    call_counts = (
        calls.distinct().groupBy("id", "price", "result", "search_date").count()
    )
    is_first = (
        row_number().over(
            Window.partitionBy("id", "price", "result").orderBy("search_date")
        )
        == 1
    )

    def count_calls(result_type: str) -> Column:
        return F.sum(when(col("result") == result_type, col("count")).otherwise(0))

    useful_count = count_if(col("is_first") & (col("result") == "answered"))
    failure_types = ("other_listing", "unusable", "overloaded", "errors", "timeouts")
    return (
        call_counts.withColumn("is_first", is_first)
        .groupBy("search_date")
        .agg(
            F.sum("count").alias("calls"),
            useful_count.alias("useful"),
            (count_calls("answered") - useful_count).alias("repeats"),
            *(count_calls(name).alias(name) for name in failure_types),
            ((F.sum("count") - useful_count) / CALLS_PER_WINDOW).alias(
                "wasted_minutes"
            ),
        )
    )


def _search_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(set, element)`` rows that map each search to every listing it has ever returned."""
    search_listings = (
        load_table(spark, data_dir, "scraped_listings").select(*CLIENT, "id").distinct()
    )
    return materialize(
        search_listings.select(struct(*CLIENT).alias("set"), col("id").alias("element"))
    )


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of every pair of searches that share at least one listing."""
    members = _search_members(spark, data_dir)
    pairs = count_shared_elements(members)
    for side in "ab":
        sizes = compute_set_sizes(members, f"listings_{side}").withColumnRenamed(
            "set", f"set_{side}"
        )
        pairs = skew_join(pairs, sizes, [f"set_{side}"])
    union_size = col("listings_a") + col("listings_b") - col("shared")
    return pairs.select(
        *(
            col(f"set_{side}.{field}").alias(f"{field}_{side}")
            for side in "ab"
            for field in CLIENT
        ),
        "listings_a",
        "listings_b",
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    )


def minimal_search_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the searches that a greedy set cover selects to cover every listing."""
    members = _search_members(spark, data_dir)
    return skew_join(
        compute_set_sizes(members, "listings"),
        greedy_set_cover(members),
        ["set"],
        "left",
    ).select(
        "set.*",
        "listings",
        coalesce("gain", lit(0)).alias("newly_covered"),
        col("gain").isNotNull().alias("chosen"),
    )
