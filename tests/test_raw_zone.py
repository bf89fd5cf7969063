"""Test that the raw zone reads only the packs it needs.

Documents are synthetic. Files are deliberately corrupted to verify that they are never opened.
"""

import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from listing_lake.analytics import history
from listing_lake.plans import zones
from listing_lake.records.documents import is_definitely_after
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import OBJECT_SCHEMA
from listing_lake.sources.raw_zone import RawZone
from tests.made_up import make_document, make_utc_timestamp
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (25, 26, 27))


def upload(lake, bodies: dict[str, str], second: int = 0) -> int:
    rows = [
        (name, make_utc_timestamp(MONDAY, second), body)
        for name, body in bodies.items()
    ]
    return lake.raw.upload(create_local_df(lake.spark, rows, OBJECT_SCHEMA))


def add_raw_document(lake, listing_id: int, price: int, day: date) -> None:
    row = (
        f"{listing_id}_{day:%y%m%d}_zug_10km.gz",
        day,
        make_document(listing_id, price, f"{day:%y%m%d}"),
    )
    lake.raw.add_documents(
        create_local_df(
            lake.spark, [row], "object_name string, search_date date, body string"
        )
    )


def corrupt_files(directory: str, pattern: str) -> dict[Path, bytes]:
    original_contents = {
        file: file.read_bytes() for file in Path(directory).glob(pattern)
    }
    for file in original_contents:
        timestamps = file.stat().st_atime_ns, file.stat().st_mtime_ns
        file.write_bytes(b"corrupted")
        os.utime(file, ns=timestamps)
    assert original_contents
    return original_contents


def test_index_is_partitioned_by_month_and_filtered_by_day(lake):
    names = ["1_240229_a.gz", "2_240325_a.gz", "3_240326_a.gz", "notes.txt"]
    upload(lake, dict.fromkeys(names, "body"))
    assert len([*Path(lake.raw.pack_folder).glob("_index/objects/*/*.parquet")]) == 3
    corrupt_files(lake.raw.pack_folder, "_index/objects/*=2024-02-01/*.parquet")
    for days, expected in (
        ([MONDAY], names[1:2]),
        ([TUESDAY, None], names[2:]),
        ([WEDNESDAY], []),
        ([], []),
    ):
        assert_rows_equal(
            lake.raw.index(days).select("object_name"), [(name,) for name in expected]
        )
    assert_rows_equal(lake.raw.objects(TUESDAY).select("object_name"), [(names[2],)])
    assert_rows_equal(lake.raw.objects(WEDNESDAY), [])


def test_upload_skips_existing_packs_and_read_scans_each_once(lake):
    first_batch = {"1_240325_a.gz": "one", "2_240325_a.gz": "two", "notes.txt": ""}
    assert upload(lake, first_batch) == 3
    original_packs = corrupt_files(lake.raw.pack_folder, "*/*/*.json.gz")
    assert (
        upload(lake, first_batch),
        upload(lake, {"retry/1_240325_a.gz": "again"}, second=1),
    ) == (0, 1)
    for file, content in original_packs.items():
        file.write_bytes(content)
    objects_df = lake.raw.objects().select("object_key", "body", "source_files")
    assert get_physical_plan(objects_df).count("FileScan json") == 1
    assert_rows_equal(
        objects_df,
        [
            ("1_240325_a.gz", "again", 2),
            ("2_240325_a.gz", "two", 1),
            ("notes.txt", "", 1),
        ],
    )


def test_upload_failing_before_indexing_is_invisible_and_retryable(
    spark, lake, monkeypatch
):
    duplicates_df = create_local_df(
        spark, [("1_240325_a.gz", make_utc_timestamp(MONDAY), "one")] * 2, OBJECT_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RawZone, "_add_to_index", lambda *_: 1 / 0)
        lake.raw.upload(duplicates_df)
    assert lake.raw.objects().count() == 0
    lake.raw.upload(duplicates_df)
    assert_rows_equal(lake.raw.objects().select("body", "source_files"), [("one", 2)])


def test_as_of_read_prunes_later_packs_by_search_date_not_object_name(spark, lake):
    name_and_search_days = enumerate([(25, 25), (26, 26), (27, 24), (25, 27)], 1)
    upload(
        lake,
        {
            f"{n}_2403{name_day}_a.gz": make_document(n, 10, f"2403{day}")
            for n, (name_day, day) in name_and_search_days
        },
    )
    add_raw_document(lake, 5, 10, MONDAY)
    add_raw_document(lake, 6, 10, TUESDAY)
    expected_stats = [
        (2, MONDAY, WEDNESDAY),
        (1, TUESDAY, TUESDAY),
        (1, date(2024, 3, 24), date(2024, 3, 24)),
    ]
    assert_rows_equal(lake.raw.packs().drop("path"), expected_stats)

    corrupt_files(lake.raw.pack_folder, f"*/name_date={TUESDAY}/*.json.gz")
    assert_rows_equal(
        history.table_as_of(spark, lake.root, MONDAY).select("id"), [(1,), (3,), (5,)]
    )
    assert lake.documents(MONDAY).count() == 4
    assert history.table_as_of(spark, lake.root, date(2020, 1, 1)).count() == 0
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        history.table_as_of(spark, lake.root, TUESDAY).count()


def test_date_prefilter_skips_only_unambiguously_later_documents(spark):
    early_doc = make_document(1, 10, "240101")
    late_doc = make_document(1, 10, "240301")
    misleading_json = json.dumps({"searchDate": "240301"})
    cases = {
        late_doc: True,
        early_doc: False,
        make_document(1, 10, "240201"): False,
        make_document(1, 10, "240101", other=json.loads(misleading_json)): False,
        make_document(1, 10, "240101", title=misleading_json): False,
        early_doc.replace("searchDate", "search\\u0044ate").replace(
            "}}", f', "other": {misleading_json}}}}}'
        ): False,
        "{": False,
        None: False,
    }
    df = create_local_df(spark, [(body,) for body in cases], "body string")
    assert_rows_equal(
        df.select("body", is_definitely_after(date(2024, 2, 1))), cases.items()
    )


def test_packed_files_are_read_from_pack_until_reingested(lake):
    for listing_id, day in enumerate((MONDAY, MONDAY, TUESDAY)):
        add_raw_document(lake, listing_id, 10, day)
    rows_before = collect_sorted_tuples(lake.raw.objects())
    assert (lake.raw.pack(MONDAY), lake.raw.pack(), lake.raw.pack()) == (2, 1, 0)
    corrupt_files(lake.raw.folder, "*/*.gz")
    assert collect_sorted_tuples(lake.raw.objects()) == rows_before
    add_raw_document(lake, 0, 99, MONDAY)
    assert zones.stage(lake.raw.objects(MONDAY), lake) == 2
    assert_rows_equal(
        lake.staging.objects().select("body"),
        [(make_document(0, 99, "240325"),), (make_document(1, 10, "240325"),)],
    )


def test_staging_copies_current_files_and_packed_objects_byte_for_byte(lake):
    assert zones.stage(lake.raw.objects(MONDAY, to_copy=True), lake) == 0
    upload(
        lake,
        {
            "1_240325_zug_10km.gz": "replaced by a file",
            "2_240325_zug_10km.gz": "only packed",
        },
    )
    for listing_id, day in ((1, MONDAY), (3, MONDAY), (4, MONDAY), (5, TUESDAY)):
        add_raw_document(lake, listing_id, 10, day)
    corrupt_files(lake.raw.folder, "*/3_*.gz")
    next(Path(lake.raw.folder).glob("*/4_*.gz")).write_bytes(b"")
    assert zones.stage(lake.raw.objects(MONDAY, to_copy=True), lake) == 4
    staged_df = lake.staging.objects()
    bodies = [make_document(1, 10, "240325"), "only packed", None, None]
    assert_rows_equal(
        staged_df.select("object_name", "body"),
        zip([f"{n}_240325_zug_10km.gz" for n in range(1, 5)], bodies),
    )
    copied_cols = ["object_name", "content"]
    assert_rows_equal(
        staged_df.select(copied_cols),
        collect_sorted_tuples(lake.raw.objects(MONDAY).select(copied_cols)),
    )


def test_missing_file_fails_copy_and_read_unless_ignore_missing_files_is_set(
    spark, lake
):
    for listing_id in (1, 2):
        add_raw_document(lake, listing_id, 10, MONDAY)
    to_copy = lake.raw.objects(MONDAY, to_copy=True)
    to_read = lake.raw.files.listing()
    next(Path(lake.raw.folder).glob("*/2_*.gz")).unlink()
    for action in (
        lambda: zones.stage(to_copy, lake),
        lambda: lake.raw.files.objects(to_read).collect(),
    ):
        with pytest.raises(PythonException, match="FileNotFoundError"):
            action()
    expected = [(make_document(1, 10, "240325"),)]
    assert_rows_equal(
        lake.raw.files.objects(to_read).filter("object_name LIKE '1%'").select("body"),
        expected,
    )
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        assert zones.stage(to_copy, lake) == 1
        assert_rows_equal(lake.raw.files.objects(to_read).select("body"), expected)
    assert_rows_equal(lake.staging.objects().select("body"), expected)


def test_staging_accepts_arbitrary_names_and_bodies(spark, lake):
    names = [
        "",
        ".",
        "_SUCCESS",
        "a/b=c/d+e %.gz",
        "é" * 400 + ".gz",
        "_" * 600,
        "x._COPYING_",
        "part-1.json.gz",
    ]
    rows = [
        (name, body)
        for name, body in zip(names, ["", "\n", "two\nlines\r\n", "é", "{}"] * 2)
    ] + [("bad.gz", None)]
    assert zones.stage(
        create_local_df(spark, rows, "object_name string, body string"), lake
    ) == len(rows)
    assert_rows_equal(lake.staging.objects().select("object_name", "body"), rows)
