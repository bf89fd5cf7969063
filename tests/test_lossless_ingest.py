"""Tests that schema drift and corrupt files neither fail a load nor cause data loss. All documents are synthetic."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from listing_lake.operators import json_shapes
from listing_lake.plans import daily, flattening, loading
from listing_lake.records.documents import judge_documents
from listing_lake.records.responses import RESPONSE_SCHEMA
from listing_lake.sources import storage
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.pages import PAGE_SCHEMA
from listing_lake.streaming import ingest
from listing_lake.streaming.job import StreamJob
from tests.made_up import (
    make_listing_card,
    make_document,
    make_utc_timestamp,
    make_page_row,
)
from tests.support import assert_rows_equal, collect_dicts

DAY = date(2024, 3, 25)
# Listing ID -> (extra input fields, expected column values).
SCHEMA_DRIFT_CASES = {
    1: (
        {"address": {"street": "A", "canton": "ZG"}},
        {"address_street": "A", "address_canton": "ZG"},
    ),
    2: ({"address": "Main St 1"}, {"address": "Main St 1"}),
    3: (
        {"rooms": "3.5", "yearBuilt": "1990", "highlighted": "yes", "tags": "view"},
        {
            "rooms__text": "3.5",
            "yearbuilt__text": "1990",
            "highlighted__text": "yes",
            "tags__text": "view",
        },
    ),
    4: (
        {"Title": "upper", "rooms": 2, "tags": ["lift"]},
        {"title": "upper", "rooms": 2.0, "tags": ["lift"]},
    ),
    5: ({"Title": "upper", "title": "lower"}, {"title": "lower", "title__2": "upper"}),
    6: (
        {"a": {"b": 1}, "a_b": "x", "odd `key'.\"": [1]},
        {"a_b": "1", "a_b__2": "x", "odd `key'.\"": [1]},
    ),
    7: (
        {"a_b": "y", "title": None, "surface": {"net": 9}},
        {"a_b": "y", "surface__text": '{"net":9}'},
    ),
}
COMMON_COLUMNS = (
    "id",
    "normalizedprice",
    "propertyid",
    "searchcity",
    "searchradius",
    "searchdate",
)


def assert_no_data_loss(lake) -> None:
    actual = {}
    for row in collect_dicts(lake.properties.read().drop("object_name")):
        values = {
            name.removeprefix("propertydetails_"): value
            for name, value in row.items()
            if value is not None
        }
        actual[values["id"]] = {
            name: value for name, value in values.items() if name not in COMMON_COLUMNS
        }
    assert actual == {
        listing_id: columns for listing_id, (_, columns) in SCHEMA_DRIFT_CASES.items()
    }


@pytest.fixture
def folder(tmp_path) -> Path:
    """Return a folder containing the schema drift documents plus a truncated, an empty and a corrupt gzip file."""
    files = {
        f"{n}.gz": gzip.compress(make_document(n, 10, **fields).encode())
        for n, (fields, _) in SCHEMA_DRIFT_CASES.items()
    }
    files |= {
        "cut.gz": gzip.compress(make_document(8, 10).encode())[:-20],
        "empty.gz": b"",
        "plain.gz": b"{}",
    }
    (tmp_path / "landed").mkdir()
    for name, content in files.items():
        (tmp_path / "landed" / name).write_bytes(content)
    return tmp_path / "landed"


def assert_bad_files_are_quarantined(lake, quarantine_name: str) -> None:
    quarantined_df = lake.spark.read.parquet(lake.quarantine_path(quarantine_name, "*"))
    assert_rows_equal(
        quarantined_df,
        [(file, "bad_gzip", None) for file in ("cut.gz", "empty.gz", "plain.gz")],
    )


def test_rebuild_is_lossless(lake, folder):
    loading.rebuild(lake, str(folder))
    assert_no_data_loss(lake)
    assert_bad_files_are_quarantined(lake, "documents")


@pytest.mark.parametrize("files_per_batch", [None, 3])
def test_streaming_ingest_is_lossless(
    lake, folder, tmp_path, monkeypatch, files_per_batch
):
    # Use an isolated folder, since other applications may use the session's shared folder concurrently.
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    ingest.follow_documents(StreamJob(lake, "documents"), str(folder), files_per_batch)
    assert_no_data_loss(lake)
    assert_bad_files_are_quarantined(lake, "documents")
    assert [*tmp_path.glob("shared/*")] and not [*tmp_path.glob("shared/*/*")]


def test_daily_job_is_lossless(spark, lake):
    page = make_page_row(
        DAY,
        1,
        "".join(
            make_listing_card(listing_id, "CHF 10") for listing_id in SCHEMA_DRIFT_CASES
        ),
    )
    bodies = {
        n: json.dumps({"propertyDetails": {"id": n, **fields}})
        for n, (fields, _) in SCHEMA_DRIFT_CASES.items()
    }
    responses = [
        (n, n, DAY, page["city"], page["radius"], 1, make_utc_timestamp(DAY), 200, body)
        for n, body in bodies.items()
    ]
    pages_df = create_local_df(spark, [tuple(page.values())], PAGE_SCHEMA)
    daily.DailyRun(lake, DAY).run(
        pages_df, create_local_df(spark, responses, RESPONSE_SCHEMA)
    )
    assert_no_data_loss(lake)


def test_flattening_quarantines_bad_files_and_excludes_dropped_arrays_from_field_limit(
    lake, folder, monkeypatch
):
    monkeypatch.setattr(json_shapes, "MAX_FIELDS", 20)
    for listing_id in SCHEMA_DRIFT_CASES:
        images = [{f"key{n}": n for n in range(50)}]
        (folder / f"{listing_id}.gz").write_bytes(
            gzip.compress(make_document(listing_id, 10, images=images).encode())
        )
    assert flattening.flatten_folder(str(folder), lake, "all").count() == len(
        SCHEMA_DRIFT_CASES
    )
    assert_bad_files_are_quarantined(lake, "json")


def test_document_exceeding_parser_limit_is_flagged_too_large(spark):
    prefix, suffix = make_document(1, 10, title="@").split("@")
    body = concat(lit(prefix), repeat(lit("x"), col("id").cast("int")), lit(suffix))
    objects_df = spark.range(21_000_000, 21_000_001).select(
        lit("1.gz").alias("object_name"), body.alias("body")
    )
    assert_rows_equal(judge_documents(objects_df).select("verdict"), [("too_large",)])
