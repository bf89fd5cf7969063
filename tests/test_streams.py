"""Tests that streaming results do not depend on batch boundaries, arrival order, restarts or replays."""

import gzip
import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from listing_lake.records.properties import select_short_names
from listing_lake.records.sql import PAGES_CTES
from listing_lake.sources import storage, versioned
from listing_lake.sources.dataset import load_table, stream_table
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import OBJECT_SCHEMA
from listing_lake.streaming import api, ingest, listings, sql
from listing_lake.streaming.job import StreamJob
from tests.made_up import (
    make_listing_card,
    make_document,
    make_utc_timestamp,
    make_page_row,
    save_page,
)
from tests.support import assert_matches_sql, assert_rows_equal

NUM_BATCHES = 3


def arrivals(source_dir: str, table_name: str, target_dir: Path):
    """Write a table in randomly ordered batches, yielding the batch index after each write.

    Each file's modification time is one year earlier than the previous one's, to simulate late data.
    """
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
    (target_dir / f"{table_name}.parquet").mkdir(parents=True)
    for batch_index in range(NUM_BATCHES):
        path = target_dir / f"{table_name}.parquet" / f"{batch_index}.parquet"
        pq.write_table(table.take(shuffled_indices[batch_index::NUM_BATCHES]), path)
        os.utime(
            path, (make_utc_timestamp(date(2024 - batch_index, 1, 1)).timestamp(),) * 2
        )
        yield batch_index


def run_with_replay(run_stream, monkeypatch) -> None:
    """Fail a stream after its first batch is processed but before it is committed, then rerun to replay it."""
    original_start = StreamJob.start

    def start_with_failure(job, stream, apply, mode="append"):
        def apply_and_fail(batch_df, label):
            apply(batch_df, label)
            raise InterruptedError("stopped before the batch was recorded")

        return original_start(job, stream, apply_and_fail, mode)

    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "start", start_with_failure)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            run_stream()
    run_stream()


def make_alert_stream_starter(data_dir):
    def start(stream_df, job):
        return listings.emit_price_alerts(
            stream_df, load_table(job.lake.spark, data_dir, "property_table"), job
        )

    return start


@pytest.mark.parametrize(
    ("table", "start", "result", "statement"),
    [
        (
            "scraped_listings",
            listings.capture_changes,
            listings.captured_changes,
            sql.STREAM_PRICE_CHANGES,
        ),
        (
            "scraped_listings",
            listings.track_spells,
            listings.tracked_spells,
            sql.STREAM_LISTING_SPELLS,
        ),
        ("scraped_listings", None, listings.raised_alerts, sql.STREAM_OFFER_ALERTS),
        ("api_responses", api.watch_health, api.health_counts, sql.STREAM_API_HEALTH),
        (
            "api_responses",
            api.match_retries,
            api.matched_retries,
            sql.STREAM_MATCH_RETRIES,
        ),
    ],
    ids=["changes", "spells", "alerts", "health", "retries"],
)
def test_stream_matches_sql_after_late_data_restarts_and_replays(
    spark, lake, awkward, tmp_path, monkeypatch, table, start, result, statement
):
    job, start = StreamJob(lake, "test"), start or make_alert_stream_starter(awkward)
    assert result(job).count() == 0
    for batch_index in arrivals(awkward, table, tmp_path / "in"):
        stream_df = stream_table(spark, str(tmp_path / "in"), table)
        if batch_index == 1:
            run_with_replay(
                lambda stream_df=stream_df: start(stream_df, job).awaitTermination(),
                monkeypatch,
            )
        else:
            start(stream_df, job).awaitTermination()
    assert result(job).count() > 0
    assert_matches_sql(result(job), awkward, statement)


@pytest.mark.parametrize("lost", ["days", "result"])
def test_spells_recover_when_either_table_commit_fails(
    spark, lake, awkward, tmp_path, monkeypatch, lost
):
    job = StreamJob(lake, "spells")
    original_create_state = storage.create_state

    def create_state_with_failure(session, path, content):
        if f"/{lost}/versions/" in path:
            raise InterruptedError("stopped before the commit")
        original_create_state(session, path, content)

    for batch_index in arrivals(awkward, "scraped_listings", tmp_path / "in"):
        stream_df = stream_table(spark, str(tmp_path / "in"), "scraped_listings")
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                patch.setattr(storage, "create_state", create_state_with_failure)
                listings.track_spells(stream_df, job).awaitTermination()
        else:
            listings.track_spells(stream_df, job).awaitTermination()
    assert_matches_sql(listings.tracked_spells(job), awkward, sql.STREAM_LISTING_SPELLS)


def test_page_stream_keeps_latest_record_per_listing_across_batches(
    spark, lake, awkward, tmp_path
):
    list(arrivals(awkward, "search_pages", tmp_path / "in" / "bundles"))
    job = StreamJob(lake, "pages")
    ingest.track_prices_from_folder(str(tmp_path / "in"), job, files_per_batch=1)
    assert job.table("latest_prices", ["id"]).latest().number == NUM_BATCHES - 1
    latest_prices_sql = f"""
        WITH {PAGES_CTES}
        SELECT id, search_date, city, radius, price, currency,
            min(search_date) OVER listing AS first_seen, count(*) OVER listing AS sightings
        FROM sightings WINDOW listing AS (PARTITION BY id)
        QUALIFY (search_date, city, radius, page_no, file_path, pos)
            = max((search_date, city, radius, page_no, file_path, pos)) OVER listing"""
    assert_matches_sql(ingest.latest_prices(job), awkward, latest_prices_sql)


def test_page_files_are_counted_exactly_once_including_late_arrivals(
    spark, lake, tmp_path, monkeypatch
):
    # These pages are synthetic.
    job = StreamJob(lake, "pages")
    folder = tmp_path / "pages"
    recent_date = date(2024, 3, 25)
    old_date = date(2023, 1, 1)

    def run_stream():
        ingest.track_prices_from_folder(str(folder), job)

    save_page(folder, make_page_row(recent_date, 1, make_listing_card(1, "CHF 90")))
    run_stream()
    save_page(
        folder,
        make_page_row(
            old_date,
            1,
            make_listing_card(1, "EUR 100") + make_listing_card(2, "CHF 5"),
            folder="late",
        ),
    )
    save_page(folder, make_page_row(old_date, 2, make_listing_card(3, "no price")))
    run_with_replay(run_stream, monkeypatch)
    save_page(
        folder,
        make_page_row(recent_date, 1, make_listing_card(1, "CHF 90"))
        | {"modified_at": make_utc_timestamp(recent_date, 50_000)},
    )
    run_stream()

    expected = [
        (1, recent_date, "zug", "10", 90, "CHF", old_date, 2),
        (2, old_date, "zug", "10", 5, "CHF", old_date, 1),
    ]
    assert_rows_equal(ingest.latest_prices(job), expected)
    quarantined_df = spark.read.parquet(f"{lake.quarantine_path('streamed_pages')}/*")
    assert_rows_equal(quarantined_df.select("page_no", "ids", "prices"), [(2, 1, 0)])


def test_documents_are_upserted_in_search_date_order(spark, lake, monkeypatch):
    # These documents are synthetic.
    existing = [
        (1, 10, "240201", "zug", "10"),
        (2, 20, "240201", "zug", "10"),
        (2, 21, "230101", "zug", "10"),
    ]
    schema = "id bigint, normalizedprice bigint, searchdate string, searchcity string, searchradius string"
    existing = create_local_df(spark, existing, schema)
    lake.properties.overwrite(
        existing.toDF(*(f"propertydetails_{name}" for name in existing.columns))
    )
    job = StreamJob(lake, "documents")

    def upload_documents(bodies):
        files = [
            (name, make_utc_timestamp(date(2024, 3, 1)), body)
            for name, body in bodies.items()
        ]
        lake.raw.upload(create_local_df(spark, files, OBJECT_SCHEMA))

    def run_stream():
        ingest.follow_documents(job)

    upload_documents(
        {
            "1_240201_b.gz": make_document(1, 11, "240201"),
            "2_240115_a.gz": make_document(2, 5, "240115"),
        }
    )
    upload_documents({"cut.gz": "{"})
    run_stream()
    upload_documents(
        {
            "1_240201_a.gz": make_document(1, 12, "240201"),
            "3_240301_a.gz": make_document(3, None, "240301", new=True),
        }
    )
    Path(lake.raw.folder).mkdir()
    Path(lake.raw.folder, "loose.gz").write_bytes(
        gzip.compress(make_document(3, 30, "240229").encode())
    )
    run_with_replay(run_stream, monkeypatch)
    run_stream()

    assert lake.properties.latest().number == 2
    assert_rows_equal(
        select_short_names(
            lake.properties.read(), "id", "price", "new", also=["object_name"]
        ),
        [
            (1, 11, None, "1_240201_b.gz"),
            (2, 20, None, None),
            (2, 21, None, None),
            (3, None, True, "3_240301_a.gz"),
        ],
    )
    quarantined_df = spark.read.parquet(f"{lake.quarantine_path('documents')}/*")
    assert_rows_equal(
        quarantined_df.select("object_name", length("body")), [("cut.gz", 1)]
    )


@pytest.mark.parametrize("stream", ["changes", "spells"])
def test_batch_with_all_ids_does_not_rewrite_earlier_days(
    spark, lake, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 200)
    start_stream, read_result, expected_sql = {
        "changes": (
            listings.capture_changes,
            listings.captured_changes,
            sql.STREAM_PRICE_CHANGES,
        ),
        "spells": (
            listings.track_spells,
            listings.tracked_spells,
            sql.STREAM_LISTING_SPELLS,
        ),
    }[stream]
    job = StreamJob(lake, stream)
    tables = job.table("days", []), job.table("result", [])
    schema = "id long, search_date date, scraped_at timestamp, city string, radius string, last_normalized_price long"

    def run_batch(ids, day: int, price: int) -> list[int]:
        """Process one batch and return the number of rows written to the daily summary and result tables."""
        existing_paths = [
            {path for version in table.history() for path in version.paths}
            for table in tables
        ]
        rows = [
            (
                n,
                date(2024, 1, day),
                make_utc_timestamp(date(2024, 1, day), price),
                "zug",
                "5",
                price,
            )
            for n in ids
        ]
        create_local_df(spark, rows, schema).write.parquet(
            str(tmp_path / "scraped_listings.parquet"), "append"
        )
        start_stream(
            stream_table(spark, str(tmp_path), "scraped_listings"), job
        ).awaitTermination()
        latest_ranges = (table.latest().ranges for table in tables)
        return [
            sum(
                key_range.rows
                for key_range in ranges
                if key_range.path not in old_paths
            )
            for ranges, old_paths in zip(latest_ranges, existing_paths, strict=True)
        ]

    assert (
        run_batch(range(3000), 1, 100) == run_batch(range(3000), 20, 90) == [3000, 3000]
    )
    # Corrupt the first day's summaries to verify that batches for later days never read them.
    for file in Path(tables[0].version(0).paths[0].removeprefix("file:")).glob(
        "*.parquet"
    ):
        file.write_bytes(b"corrupted")
    assert run_batch(range(3000), 21, 90) == [3000, 0 if stream == "changes" else 3000]
    assert run_batch([1234], 30, 80) == [1, 1]
    assert run_batch([1234], 10, 100) == [1, 0 if stream == "changes" else 1]
    assert_matches_sql(read_result(job), str(tmp_path), expected_sql)
