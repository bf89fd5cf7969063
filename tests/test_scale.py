"""Test query plan properties that matter only at cluster scale: pruning, single-pass parsing and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from listing_lake.analytics import history, market, quality
from listing_lake.operators import joins
from listing_lake.operators.joins import SALTS, broadcast_or_salted_join, skew_join
from listing_lake.plans import changes, flattening, scraping
from listing_lake.sources.dataset import load_table
from tests.support import FULL_PLAN_CONF, get_physical_plan, settings, written_plans

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(90_000, numPartitions=16).select(
        "id", key.alias("key"), F.hash("id").alias("noise")
    )


def get_full_plan(spark, df) -> str:
    with settings(spark, FULL_PLAN_CONF):
        return get_physical_plan(df)


def test_change_detection_pushes_down_date_filter_and_prunes_columns(
    spark, tiny, monkeypatch
):
    with written_plans(spark, monkeypatch) as write_plans:
        plan = get_physical_plan(changes.latest_changes(spark, tiny))
    (snapshot_plan,) = write_plans
    assert "EqualTo(search_date,2024-03-24)" in snapshot_plan
    assert (
        "ReadSchema: struct<propertydetails_id:bigint,propertydetails_normalizedprice:bigint>"
        in plan
    )


def test_flattening_prunes_large_nested_fields(spark, tiny):
    plan = get_full_plan(
        spark, flattening.flat_staged(load_table(spark, tiny, "staged_documents"))
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "zip" in read_schema
    assert not re.search("images|pdfs|transportations|structureddata", read_schema)


def test_documents_are_parsed_once_and_pages_scanned_once_per_regex(spark, tiny):
    assert (
        get_full_plan(spark, history.price_history(spark, tiny)).count(".parseJson(")
        == 1
    )
    plan = get_full_plan(spark, scraping.audit_pages(spark, tiny))
    assert plan.count("regexp_extract_all(html") == 2
    assert "Exchange" not in plan


def test_price_gap_join_broadcasts_neither_documents_nor_daily_prices(spark, tiny):
    gaps_df = quality.page_api_price_gaps(spark, tiny)
    gaps_df.collect()
    assert "Broadcast" not in get_full_plan(spark, gaps_df)


def test_top_n_limit_is_applied_before_shuffle(spark, tiny):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_full_plan(spark, market.best_value(spark, tiny)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, skewed, how):
    with settings(spark, LARGE_SCALE_CONF):
        counts_df = skewed.filter("key <> 7").groupBy("key").count()
        joined_df = skew_join(skewed, counts_df, ["key"], how)
        assert joined_df.toArrow().num_rows == {"left": 90_000, "left_anti": 120}.get(
            how, 89_880
        )
        assert "skew=true" in get_physical_plan(joined_df)


def test_low_cardinality_join_is_broadcast(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = broadcast_or_salted_join(
            skewed, skewed.groupBy("key").count(), ["key"], spread_by="id"
        )
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_high_cardinality_join_is_salted_even_without_aqe(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 499)
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = broadcast_or_salted_join(
            skewed, skewed.groupBy("key").count(), ["key"], spread_by="id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert "Broadcast" not in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 4 * 30_000 / SALTS
