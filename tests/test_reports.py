"""Test reports that have no single-statement SQL equivalent against Python reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from listing_lake.analytics import crawling, quality
from listing_lake.plans import changes
from listing_lake.sources.dataset import load_table
from tests.made_up import read_table_schema, write_table
from tests.support import assert_rows_equal, table_rows


def test_minimal_search_set_matches_greedy_set_cover(spark, dataset):
    ids_by_search = defaultdict(set)
    for row in table_rows(dataset, "FROM scraped_listings"):
        ids_by_search[row["city"], row["radius"]].add(row["id"])
    uncovered, gains = set().union(*ids_by_search.values()), Counter()
    while uncovered:
        best = min(
            ids_by_search,
            key=lambda search: (-len(ids_by_search[search] & uncovered), search),
        )
        gains[best] = len(ids_by_search[best] & uncovered)
        uncovered -= ids_by_search[best]
    expected = [
        (*search, len(ids), gains[search], search in gains)
        for search, ids in ids_by_search.items()
    ]
    assert_rows_equal(crawling.minimal_search_set(spark, dataset), expected)


def test_profile_reports_counts_for_every_column(spark, dataset):
    def normalize_value(value):
        if isinstance(value, list):
            return tuple(value)
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    rows = table_rows(dataset, "FROM property_table")
    expected = []
    for column in read_table_schema(dataset, "property_table").names:
        value_counts = Counter(normalize_value(row[column]) for row in rows)
        null_count = value_counts.pop(None, 0)
        mode_count = max(value_counts.values(), default=0)
        expected.append(
            (
                column,
                len(rows),
                null_count,
                value_counts[""] + value_counts[()],
                len(value_counts),
                mode_count,
            )
        )
    assert_rows_equal(quality.profile_table(spark, dataset), expected)


def test_all_listings_are_new_when_property_table_is_missing(spark, awkward, tmp_path):
    records = table_rows(awkward, "FROM scraped_listings")
    write_table(
        tmp_path,
        "scraped_listings",
        records,
        read_table_schema(awkward, "scraped_listings"),
    )
    latest_date = max(row["search_date"] for row in records)
    expected = {
        (row["id"], "new") for row in records if row["search_date"] == latest_date
    }
    assert_rows_equal(
        changes.detect_changes(spark, str(tmp_path)).select("id", "change_type"),
        expected,
    )


def test_loading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_table(spark, str(tmp_path), "raw_documents")
