"""Tests for the daily job and its backfill, using synthetic pages and responses."""

import gzip
import json
import re
from datetime import date
from pathlib import Path

import pytest

from listing_lake.plans import daily, fetching, scraping, tracing
from listing_lake.plans.daily import DailyRun
from listing_lake.records.properties import select_short_names
from listing_lake.records.responses import RESPONSE_SCHEMA
from listing_lake.records.sql import LISTINGS_CTES, PAGES_CTES, REQUESTS_CTES
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.pages import PAGE_SCHEMA
from tests.made_up import (
    make_listing_card,
    make_utc_timestamp,
    make_page_row,
    save_page,
)
from tests.support import assert_rows_equal, table_rows, written_plans

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (25, 26, 27))

PAGE_ROWS = [
    make_page_row(
        MONDAY,
        1,
        make_listing_card(1, "CHF 100")
        + make_listing_card(2, "CHF 200")
        + make_listing_card(3, "CHF 300")
        + make_listing_card(4, "CHF 4"),
    ),
    make_page_row(MONDAY, 2, make_listing_card(9, "Price on request")),
    make_page_row(
        TUESDAY,
        1,
        make_listing_card(1, "CHF 100")
        + make_listing_card(2, "CHF 190")
        + make_listing_card(3, "CHF 300"),
    ),
    make_page_row(WEDNESDAY, 1, make_listing_card(1, "CHF 100")),
]


def make_response_row(response_id, listing_id, day, status_code, attempt=1, **details):
    body = json.dumps({"propertyDetails": {"id": listing_id, **details}})
    return (
        response_id,
        listing_id,
        day,
        "zug",
        "10",
        attempt,
        make_utc_timestamp(day, response_id),
        status_code,
        body,
    )


RESPONSE_ROWS = [
    make_response_row(1, 1, MONDAY, 200, normalizedPrice=100, promo="top"),
    make_response_row(2, 2, MONDAY, 503),
    make_response_row(3, 2, MONDAY, 200, attempt=2, normalizedPrice=200, promo="top"),
    make_response_row(4, 3, MONDAY, 404),
    make_response_row(5, 4, MONDAY, 200, id=None),
    make_response_row(6, 1, TUESDAY, 200, normalizedPrice=-1),
    make_response_row(7, 2, TUESDAY, 200, normalizedPrice=190.0, parking={"spaces": 2}),
    make_response_row(8, 3, TUESDAY, 200, normalizedPrice=300),
]
MONDAY_COUNTS = {
    **{
        "pages": 2,
        "rejected_pages": 1,
        "listings": 4,
        "changes": 4,
        "requests": 4,
        "documents": 3,
    },
    **{
        "failed_requests": 1,
        "rejected_bodies": 0,
        "staged": 3,
        "merge_rows": 2,
        "inserted": 2,
    },
    **{"replaced": 0, "table_version": 0, "table_rows": 2},
}


@pytest.fixture
def pages(spark):
    return create_local_df(
        spark, [tuple(row.values()) for row in PAGE_ROWS], PAGE_SCHEMA
    )


@pytest.fixture
def responses(spark):
    return create_local_df(spark, RESPONSE_ROWS, RESPONSE_SCHEMA)


def test_ingests_three_days_of_files_into_new_lake(spark, lake, responses, tmp_path):
    for row in PAGE_ROWS:
        save_page(tmp_path / "pages", row)
    responses.write.parquet(str(tmp_path / "log"))

    def run_day(day):
        return daily.run_daily(
            spark, day, str(tmp_path / "pages"), str(tmp_path / "log"), lake.root
        )

    assert run_day(MONDAY) == MONDAY_COUNTS | {"landed": 3}
    assert_rows_equal(
        spark.read.parquet(lake.quarantine_path("documents", MONDAY)).select("verdict"),
        [("no_id",)],
    )
    raw_files, staging_files = (
        {
            file.name: file.read_bytes()
            for file in Path(zone.folder).rglob("[!._]*")
            if file.is_file()
        }
        for zone in (lake.raw, lake.staging)
    )
    assert raw_files == staging_files and sorted(raw_files) == [
        f"{listing_id}_240325_zug_10km.gz" for listing_id in (1, 2, 4)
    ]
    assert all(
        list(json.loads(gzip.decompress(content))) == ["propertyDetails"]
        for content in raw_files.values()
    )
    assert_rows_equal(
        spark.read.json(lake.raw.folder).select("propertyDetails.propertyId"),
        ["1", "2", "4"],
    )

    assert (
        run_day(TUESDAY).items()
        >= {"changes": 2, "inserted": 1, "replaced": 1, "table_rows": 3}.items()
    )
    staged_df = lake.staging.objects().select("object_name")
    assert_rows_equal(staged_df, [("2_240326_zug_10km.gz",), ("3_240326_zug_10km.gz",)])
    merged_df = DailyRun(lake, TUESDAY).merged_table()
    assert_rows_equal(
        select_short_names(
            merged_df,
            "id",
            "price",
            "promo",
            "parking_spaces",
            "searchdate",
            also=["action"],
        ),
        [
            (1, 100, "top", None, "240325", "kept"),
            (2, 190, None, 2, "240326", "replaced"),
            (3, 300, None, None, "240326", "inserted"),
        ],
    )

    assert (
        run_day(WEDNESDAY).items()
        >= {"listings": 1, "changes": 0, "staged": 0, "table_rows": 3}.items()
    )
    assert (
        run_day(date(2024, 4, 1)).items()
        >= {"pages": 0, "changes": 0, "table_rows": 3}.items()
    )
    assert run_day(MONDAY) == MONDAY_COUNTS | {"landed": 3}
    assert lake.raw.objects().count() == 5


def test_each_step_uses_at_most_one_python_worker_per_task(
    spark, lake, pages, responses, monkeypatch
):
    with written_plans(spark, monkeypatch) as write_plans, written_plans(
        spark, monkeypatch, "collect"
    ) as collect_plans:
        assert DailyRun(lake, MONDAY).run(pages, responses) == MONDAY_COUNTS | {
            "landed": 3
        }
    assert (
        max(
            len(re.findall("EvalPython|MapInArrow", plan))
            for plan in [*write_plans, *collect_plans]
        )
        == 1
    )


def test_run_is_idempotent_when_interrupted_before_each_checkpoint(
    lake, pages, responses, monkeypatch
):
    original_record = DailyRun.record
    interrupted_steps = []

    def fail_once_per_step(run, step, counts):
        if step not in interrupted_steps:
            interrupted_steps.append(step)
            raise InterruptedError(step)
        return original_record(run, step, counts)

    monkeypatch.setattr(DailyRun, "record", fail_once_per_step)
    steps = ["scrape", "detect", "cache", "land", "prepare", "commit"]
    for step in steps:
        with pytest.raises(InterruptedError, match=step):
            DailyRun(lake, MONDAY).run(pages, responses)

    assert DailyRun(lake, MONDAY).run(pages, responses) == MONDAY_COUNTS | {"landed": 0}
    assert lake.properties.latest().number == 0
    assert_rows_equal(lake.raw.objects().select("source_files"), [(1,)] * 3)


def test_plans_requests_first_and_ingests_late_responses_on_retry(
    lake, pages, responses
):
    run = DailyRun(lake, MONDAY)
    assert run.plan_requests(pages)["scheduled"] == 4
    early_responses_df = responses.filter("response_id <= 2")
    run.fetch_progress(early_responses_df)
    assert_rows_equal(
        lake.read("open_requests", MONDAY, "id bigint"), [(2,), (3,), (4,)]
    )

    assert run.run(pages, early_responses_df)["table_rows"] == 1
    retry_counts = DailyRun(lake, MONDAY, attempt=2).run(pages, responses)
    assert (retry_counts["changes"], retry_counts["table_rows"]) == (3, 2)


def test_restarted_backfill_skips_completed_days(lake, pages, responses, monkeypatch):
    original_cache = fetching.cache_documents
    cached_days = []

    def fail_on_second_day(requests_df, destination, run_id):
        cached_days.append(run_id)
        if len(cached_days) == 2:
            raise InterruptedError
        return original_cache(requests_df, destination, run_id)

    monkeypatch.setattr(fetching, "cache_documents", fail_on_second_day)
    with pytest.raises(InterruptedError):
        daily.backfill(pages, responses, lake)
    monkeypatch.setattr(scraping, "scrape", None)
    runs = daily.backfill(pages, responses, lake)

    assert cached_days == ["2024-03-25", "2024-03-26", "2024-03-26", "2024-03-27"]
    assert [(counts["changes"], counts["table_rows"]) for counts in runs.values()] == [
        (4, 2),
        (2, 3),
        (0, 3),
    ]
    assert_rows_equal(
        select_short_names(lake.properties.read(), "id", "price"),
        [(1, 100), (2, 190), (3, 300)],
    )


def test_trace_reports_pipeline_outcome_per_listing(spark, lake):
    schema = "propertydetails_id bigint, propertydetails_normalizedprice bigint"
    lake.properties.overwrite(
        create_local_df(spark, [(1, 10), (2, 99), (3, None)], schema)
    )
    page = make_page_row(
        MONDAY,
        1,
        "".join(make_listing_card(listing_id, "CHF 10") for listing_id in range(1, 10)),
    )
    response_rows = [
        *[
            make_response_row(1, 1, MONDAY, 200, normalizedPrice=5),
            make_response_row(2, 2, TUESDAY, 200),
            make_response_row(3, 3, MONDAY, 404),
        ],
        (*make_response_row(4, 4, MONDAY, 200)[:-1], "<html>"),
        make_response_row(5, 5, MONDAY, 200, id="five"),
        make_response_row(6, 6, MONDAY, 200, id=7, normalizedPrice=66),
        *[make_response_row(7, 7, MONDAY, 200, normalizedPrice=10)] * 2,
        make_response_row(8, 8, MONDAY, 200, id=2, normalizedPrice=10),
        make_response_row(9, 9, MONDAY, 200, normalizedPrice=11),
    ]
    run = DailyRun(lake, MONDAY)
    responses_df = create_local_df(spark, response_rows, RESPONSE_SCHEMA)
    with pytest.raises(LookupError):
        tracing.trace(run, responses_df)
    run.run(create_local_df(spark, [tuple(page.values())], PAGE_SCHEMA), responses_df)
    assert_rows_equal(
        tracing.trace(run, responses_df),
        [
            (1, 10, None, 0, 0, "unchanged", False),
            (2, 10, "price_changed", 0, 0, "not_requested", False),
            (3, 10, "stored_price_null", 0, 0, "request_failed", True),
            (4, 10, "new", 0, 0, "bad_body", True),
            (5, 10, "new", 1, 1, "no_api_id", True),
            (6, 10, "new", 1, 1, "superseded", True),
            (7, 10, "new", 1, 1, "merged", False),
            (8, 10, "new", 1, 1, "merged_as_other", True),
            (9, 10, "new", 1, 1, "merged", True),
        ],
    )


def replay_days(data_dir: str) -> list[tuple]:
    rows = table_rows(
        data_dir, f"WITH {LISTINGS_CTES} SELECT id, normalizedprice FROM stored"
    )
    stored_rows = [tuple(row.values()) for row in rows]
    snapshots = table_rows(
        data_dir, f"WITH {PAGES_CTES} SELECT run_date, id, price FROM snapshots"
    )
    days = table_rows(
        data_dir,
        f"WITH {PAGES_CTES} SELECT DISTINCT run_date FROM parsed_pages ORDER BY 1",
    )
    response_rows = table_rows(
        data_dir,
        f"""WITH {REQUESTS_CTES} SELECT id, search_date, api_id, api_price FROM requests
            WHERE api_id IS NOT NULL ORDER BY city, radius, id || '_'""",
    )
    results = []
    for day in (row["run_date"] for row in days):
        scraped_prices = {
            row["id"]: row["price"] for row in snapshots if row["run_date"] == day
        }
        stored_ids = {listing_id for listing_id, _ in stored_rows}
        stale_ids = {
            i
            for i, price in stored_rows
            if i in scraped_prices and (price is None or price != scraped_prices[i])
        }
        changed_ids = stale_ids | (scraped_prices.keys() - stored_ids)
        fetched_rows = [
            row
            for row in response_rows
            if row["search_date"] == day and row["id"] in changed_ids
        ]
        upserts = {row["api_id"]: row["api_price"] for row in fetched_rows}
        stored_rows = [row for row in stored_rows if row[0] not in upserts] + list(
            upserts.items()
        )
        num_replaced = len(upserts.keys() & stored_ids)
        results.append(
            (
                day,
                len(scraped_prices),
                len(changed_ids),
                len(upserts) - num_replaced,
                num_replaced,
                len(stored_rows),
            )
        )
    return results


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_backfill_matches_sequential_daily_replay(spark, request, name):
    data_dir = request.getfixturevalue(name)
    assert_rows_equal(daily.backfill_runs(spark, data_dir), replay_days(data_dir))
