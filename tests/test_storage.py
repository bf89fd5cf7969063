"""Tests for versioned tables, page folders and the raw and staging zones, using real files with synthetic data."""

import gzip
import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from listing_lake.plans import (
    changes,
    downloads,
    fetching,
    loading,
    maintenance,
    scraping,
    serving,
    zones,
)
from listing_lake.plans import sql as plans_sql
from listing_lake.records.scrapes import get_latest_snapshot
from listing_lake.sources import storage, versioned
from listing_lake.sources.dataset import load_table, table_path
from listing_lake.sources.files import list_files
from listing_lake.sources.lake import MINIMAL_PROPERTY_SCHEMA, Lake
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import OBJECT_SCHEMA, read_objects
from listing_lake.sources.pages import PAGE_SCHEMA, read_pages
from listing_lake.sources.publishing import write_to_database
from listing_lake.sources.versioned import VersionedTable
from tests.made_up import (
    make_listing_card,
    make_document,
    make_utc_timestamp,
    make_page_row,
    save_page,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_dicts,
    table_rows,
    collect_sorted_tuples,
)

MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), ["id"])


def prices(spark, *rows):
    return create_local_df(spark, rows, "id bigint, price bigint")


def with_failing_column(df):
    return df.withColumn(df.columns[1], raise_error("stopped").cast("bigint"))


def test_time_travel_preserves_each_version_schema(spark, table):
    table.overwrite(prices(spark, (1, 10), (2, 20), (None, 0)))
    table.upsert(
        create_local_df(spark, [(2, "ask", 1)], "id bigint, price string, floor int")
    )
    table.overwrite(table.read().filter("id = 2"))
    assert_rows_equal(table.read(0), [(1, 10), (2, 20), (None, 0)])
    assert_rows_equal(
        table.read(1), [(1, "10", None), (2, "ask", 1), (None, "0", None)]
    )
    assert_rows_equal(table.read(), [(2, "ask", 1)])
    with pytest.raises(LookupError):
        table.read(3)


def test_reading_missing_table_raises_without_fallback_schema(table):
    assert table.read(missing="id bigint").count() == 0
    with pytest.raises(LookupError):
        table.read()


def test_failed_write_is_not_committed(spark, table, monkeypatch):
    table.overwrite(prices(spark, (1, 10)))
    for write in (table.upsert, table.overwrite):
        with pytest.raises(Exception, match="stopped"):
            write(with_failing_column(prices(spark, (1, 99))))
    monkeypatch.setattr(storage, "create_state", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.upsert(prices(spark, (1, 99)))
    assert table.latest().number == 0
    assert_rows_equal(table.read(), [(1, 10)])


def test_concurrent_write_fails_without_overwriting(spark, table, monkeypatch):
    stale_version = table.overwrite(prices(spark, (1, 10)))
    table.upsert(prices(spark, (1, 11)))
    monkeypatch.setattr(table, "latest", lambda: stale_version)
    with pytest.raises(FileExistsError):
        table.upsert(prices(spark, (1, 12)))
    assert_rows_equal(table.read(1), [(1, 11)])


def test_upsert_rewrites_only_affected_key_ranges(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 20)
    expected = dict.fromkeys([None, -(2**63), *range(0, 1000, 10), 2**62 + 1], 0)
    first_version = previous_version = table.overwrite(prices(spark, *expected.items()))
    assert len(first_version.paths) > 5
    for step, ids in enumerate([[500], [-5, 2**63 - 1], [], range(701, 740)], 1):
        expected |= dict.fromkeys(ids, step)
        version = table.upsert(
            prices(spark, *dict.fromkeys(ids, step).items()), f"step {step}"
        )
        assert table.upsert(prices(spark, (0, -1)), f"step {step}") == version
        assert len(set(previous_version.paths) - set(version.paths)) <= min(len(ids), 2)
        assert (
            version.rows == len(expected)
            and max(key_range.rows for key_range in version.ranges) <= 20
        )
        assert_rows_equal(table.read(), expected.items())
        previous_version = version
    assert "Join" not in get_physical_plan(table.read())
    assert table.read(near=prices(spark, (500, 0))).count() <= 20
    assert table.read(0).filter("price > 0").count() == 0
    assert (
        set(table.expired_paths(keep_versions=1))
        >= set(first_version.paths) - set(version.paths)
        != set()
    )
    assert table.expired_paths(keep_versions=5) == []


def test_upserts_are_visible_by_table_name_and_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 4)
    table = VersionedTable(spark, str(tmp_path / "a table"), ["id"])
    expected = {n: (n, n) for n in range(10)}
    table.overwrite(prices(spark, *expected.values()), name="test_space.merged")

    def assert_expected_rows_visible():
        assert_rows_equal(
            spark.sql("SELECT * FROM test_space.merged"), expected.values()
        )
        assert_rows_equal(
            spark.read.parquet(table.latest().location, mergeSchema=True),
            expected.values(),
        )

    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_failing_column(prices(spark, (1, 99))))
    assert_expected_rows_visible()
    table.upsert(
        create_local_df(spark, [(3, 30, "A")], "id bigint, price bigint, label string")
    )
    expected = {n: (*row, None) for n, row in expected.items()} | {3: (3, 30, "A")}
    assert_expected_rows_visible()
    VersionedTable(spark, table.folder, ["id"]).upsert(
        create_local_df(spark, [(11, 0.5)], "id bigint, price double")
    )
    expected = {
        n: (n, float(price), label) for n, price, label in expected.values()
    } | {11: (11, 0.5, None)}
    assert_expected_rows_visible()


def test_change_detection_reads_only_key_ranges_of_scraped_ids(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 20)
    version = lake.properties.overwrite(
        create_local_df(spark, [(n, 5) for n in range(200)], MINIMAL_PROPERTY_SCHEMA)
    )
    # Corrupt every key range except the last, so that reading any of them fails the test.
    for file in (
        file
        for path in version.paths[:-1]
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    ):
        file.write_bytes(b"broken")
    rows = [(198, "zug", "5", 5), (199, "zug", "5", 6), (200, "zug", "5", 5)]
    snapshot_df = create_local_df(
        spark,
        rows,
        "id bigint, city string, radius string, last_normalized_price bigint",
    )
    changes_df = changes.save_changes(snapshot_df, lake, "today").rows
    assert_rows_equal(
        changes_df.select("id", "change_type"), [(199, "price_changed"), (200, "new")]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert storage.shared_folder(configured_session) == "hdfs:/shared"


def test_read_pages_unions_html_files_and_parquet_bundles(spark, tmp_path):
    folder = tmp_path / "saved pages+1"
    html_rows = [
        make_page_row(MONDAY, 1, "<p>é\r\n</p>", "st_gallen 5%+"),
        make_page_row(MONDAY, 2, "x", folder="a/b"),
    ]
    html_rows.append(make_page_row(MONDAY, 4, "", "st_gallen 5%+"))
    bundled_row = make_page_row(TUESDAY, 3, "")
    for row in html_rows:
        save_page(folder, row)
    (folder / "notes.txt").write_text("not a page")
    create_local_df(spark, [tuple(bundled_row.values())], PAGE_SCHEMA).write.parquet(
        str(folder / "bundles")
    )
    assert_rows_equal(
        read_pages(spark, str(folder)),
        [row.values() for row in (*html_rows, bundled_row)],
    )
    files_df = list_files(spark, str(folder), "*.html").entries.select("path", "length")
    assert_rows_equal(
        files_df, [(row["file_path"], len(row["html"].encode())) for row in html_rows]
    )


def test_empty_page_file_is_counted_and_reported_as_empty(spark, lake, tmp_path):
    for row in (
        make_page_row(
            MONDAY, 1, make_listing_card(1, "CHF 10") + '<a href="/s?pn=3">3</a>'
        ),
        make_page_row(MONDAY, 2, ""),
    ):
        save_page(tmp_path / "pages", row)
    pages_df = read_pages(spark, str(tmp_path / "pages"), day=MONDAY)
    assert scraping.scrape(pages_df, lake).counts[MONDAY]["pages"] == 2
    searches_df = pages_df.selectExpr(
        "'https://portal.example/' AS base_url", "city", "radius"
    )
    assert_rows_equal(
        downloads.missing_pages(searches_df, pages_df).select("page_no", "reason"),
        [(2, "empty"), (3, "missing")],
    )


def test_read_pages_lists_only_files_for_requested_day(spark, tmp_path):
    rows_by_day = {
        day: make_page_row(day, 1, "x", folder=str(day)) for day in (MONDAY, TUESDAY)
    }
    for row in rows_by_day.values():
        save_page(tmp_path, row)
    for folder in (str(tmp_path), f"{tmp_path}/{{day}}"):
        pages_df = read_pages(spark, folder, day=MONDAY)
        assert_rows_equal(pages_df, [rows_by_day[MONDAY].values()])
        manifest_df = spark.read.parquet(*pages_df.inputFiles())
        assert_rows_equal(
            manifest_df.select("path"), [(rows_by_day[MONDAY]["file_path"],)]
        )
        assert read_pages(spark, folder, day=date(2024, 1, 1)).count() == 0
        assert read_pages(spark, folder).count() == 2


def test_scrape_partitions_by_mtime_and_overwrites_only_requested_days(
    spark, lake, tmp_path
):
    late_page = make_page_row(MONDAY, 3, make_listing_card(3, "CHF 30")) | {
        "modified_at": make_utc_timestamp(TUESDAY, 1)
    }
    rows = [
        make_page_row(MONDAY, 10, make_listing_card(1, "CHF on request")),
        make_page_row(MONDAY, 9, make_listing_card(1, "CHF 10")),
        late_page,
    ]
    mismatched_page = make_page_row(
        MONDAY, 2, make_listing_card(2, "CHF 20") + "<h3>Loans from CHF 5</h3>"
    )
    for row in (*rows, mismatched_page):
        save_page(tmp_path / "pages", row)
    pages_df = read_pages(spark, str(tmp_path / "pages"))

    assert scraping.scrape(pages_df, lake).counts == {
        MONDAY: {"pages": 3, "rejected_pages": 1, "listings": 1},
        TUESDAY: {"pages": 1, "rejected_pages": 0, "listings": 1},
    }
    assert_rows_equal(
        lake.snapshots().select("run_date", "fingerprint"),
        [(MONDAY, "1-"), (TUESDAY, "3-30")],
    )
    quarantined_df = spark.read.parquet(lake.quarantine_path("pages"))
    assert_rows_equal(
        quarantined_df.select("file_path", "ids", "prices"),
        [(mismatched_page["file_path"], 1, 2)],
    )

    scraping.scrape(pages_df.filter("page_no = 3"), lake, [MONDAY])
    assert_rows_equal(lake.snapshots().select("run_date", "id"), [(TUESDAY, 3)])
    assert spark.read.parquet(lake.quarantine_path("pages")).count() == 0


def test_uploads_upsert_by_object_name_and_are_idempotent(spark, lake):
    name = "1_240325_zug_10km.gz"
    files = [
        (name, make_utc_timestamp(MONDAY, 1e-6), "old"),
        ("notes.txt", make_utc_timestamp(MONDAY), ""),
    ]
    files += [
        (f"retry/{name}", make_utc_timestamp(TUESDAY), 'new\n"é'),
        ("2_240326_zug_10km.gz", make_utc_timestamp(TUESDAY), "2"),
    ]
    source_df = create_local_df(spark, files, OBJECT_SCHEMA)

    assert [
        zones.upload_files(source_df, lake, day)
        for day in (MONDAY, TUESDAY, TUESDAY, None)
    ] == [2, 2, 0, 0]
    raw_df = lake.raw.objects().select(
        "object_name", "modified_at", "body", "source_files"
    )
    assert_rows_equal(raw_df, [(*files[1], 1), (*files[2], 2), (*files[3], 1)])
    partitions_read = {
        Path(file).parent.name
        for file in lake.raw.objects(MONDAY).inputFiles()
        if "/packs/" in file
    }
    assert partitions_read == {f"name_date={MONDAY}"}

    for day, expected in (
        (MONDAY, files[2:3]),
        (TUESDAY, files[3:]),
        (date(2024, 1, 1), []),
    ):
        zones.stage(lake.raw.objects(day), lake)
        assert_rows_equal(
            lake.staging.objects().select("object_name", "body"),
            [file[::2] for file in expected],
        )
    assert lake.raw.objects().count() == 3


def test_bulk_upload_matches_daily_uploads(spark, lake, tmp_path):
    days = [date(2024, 3, day) for day in (25, 26, 28)]
    files = [
        (f"{n}/{n % 4}_240325_zug_10km.gz", make_utc_timestamp(days[n % 3], n), str(n))
        for n in range(9)
    ]
    source_df = create_local_df(spark, files, OBJECT_SCHEMA)
    daily_lake = Lake(spark, str(tmp_path / "by_day"))
    zones.upload_files(source_df, lake)
    for day in days:
        zones.upload_files(source_df, daily_lake, day)
    assert_rows_equal(
        lake.raw.objects(), collect_sorted_tuples(daily_lake.raw.objects())
    )
    assert (
        collect_sorted_tuples(lake.raw.uploads())
        == collect_sorted_tuples(daily_lake.raw.uploads())
        == [(day, 3) for day in days]
    )


def test_stage_files_writes_plain_json_and_is_idempotent(spark, lake, awkward):
    responses_df = load_table(spark, awkward, "api_responses")
    raw, staging = lake.raw.files, lake.staging

    def collect_files(zone) -> list[tuple]:
        return collect_sorted_tuples(
            zone.objects().select("object_name", "content", "body")
        )

    earlier_document = "_1_240101_a/b+c%_5km.gz", date(2024, 1, 1), make_document(1, 1)
    lake.raw.add_documents(
        create_local_df(
            spark,
            [earlier_document],
            "object_name string, search_date date, body string",
        )
    )
    assert zones.stage_files(responses_df, lake, date(2024, 1, 1))["staged"] == 1
    counts = zones.stage_files(responses_df, lake, MONDAY)
    raw_files = collect_files(raw)
    assert (
        zones.stage_files(responses_df, lake, MONDAY) == counts
        and collect_files(raw) == raw_files
    )
    assert (
        len(raw_files)
        == counts["landed"] + 1
        == len(list(Path(raw.folder).glob("*/*.gz")))
    )
    assert (
        collect_files(staging)
        == [file for file in raw_files if file[0].split("_")[1] == "240325"]
        != []
    )
    assert_rows_equal(
        spark.read.json(staging.folder).select("propertyDetails.searchDate").distinct(),
        [("240325",)],
    )

    documents = collect_sorted_tuples(
        fetching.cache_details(spark, awkward).select("object_name")
    )
    assert {name for name, *_ in raw_files} == {name for (name,) in documents} | {
        "_1_240101_a/b+c%_5km.gz"
    }


def test_compacting_one_day_preserves_other_partitions_and_source_files(
    spark, lake, tmp_path
):
    source_dir = tmp_path / "loose"
    source_dir.mkdir()
    bodies = {f"{n}.gz": make_document(n, n, f"24032{5 + n % 2}") for n in range(8)} | {
        "cut.gz": "{"
    }
    for name, body in bodies.items():
        (source_dir / name).write_bytes(gzip.compress(body.encode()))
    objects_df = read_objects(spark, str(source_dir))
    zones.compact(objects_df, lake)
    compacted_dir = Path(lake.output_path("compacted"))
    tuesday_files = set(compacted_dir.glob(f"search_date={TUESDAY}/*.gz"))

    zones.compact(objects_df, lake, MONDAY)
    assert len(tuesday_files) == 1
    assert lake.compacted(TUESDAY).count() == 4
    assert tuesday_files < set(compacted_dir.glob("*/*.gz"))
    assert_rows_equal(
        lake.compacted().select("object_name", "body"), list(bodies.items())[:-1]
    )
    quarantined_df = spark.read.parquet(lake.quarantine_path("objects", "compaction"))
    assert_rows_equal(quarantined_df, [("cut.gz", "not_json", "{")])
    assert sorted(os.listdir(source_dir)) == sorted(bodies)
    assert loading.rebuild(lake).rows == 8


@pytest.fixture
def seeded(lake, awkward):
    lake.properties.adopt(table_path(awkward, "property_table"))
    return lake


def test_merge_reports_row_counts_and_is_idempotent(spark, seeded, awkward):
    flattened_df = loading.flat_staged(load_table(spark, awkward, "staged_documents"))
    source_ids, target_ids = (
        {row[0] for row in df.select("propertydetails_id").collect()} - {None}
        for df in (flattened_df, seeded.properties.read())
    )
    assert loading.merge(flattened_df, seeded, "first") == {
        "merge_rows": len(source_ids),
        "inserted": len(source_ids - target_ids),
        "replaced": len(source_ids & target_ids),
        "rows_without_id": flattened_df.filter("propertydetails_id IS NULL").count(),
    }
    assert loading.merge(flattened_df, seeded, "again")["inserted"] == 0
    loading.merge(flattened_df.limit(0), seeded, "nothing")
    assert_rows_equal(
        seeded.properties.read(), collect_sorted_tuples(seeded.properties.read(1))
    )


def test_full_load_registers_table_and_retains_previous_version(spark, seeded, awkward):
    flattened_df = loading.flat_staged(load_table(spark, awkward, "staged_documents"))
    first_load_rows = collect_sorted_tuples(
        loading.full_load(flattened_df, seeded, "test_space", "homes", "first")
    )
    loading.full_load(flattened_df, seeded, "test_space", "homes", "second")
    assert_rows_equal(spark.table("test_space.homes"), first_load_rows)
    assert_rows_equal(seeded.properties.read(1), first_load_rows)


def test_sql_totals_before_and_after_merge(spark, awkward):
    actual = loading.query_merged_table(spark, awkward).collect()
    scraped_prices = {
        row["id"]: row["last_normalized_price"]
        for row in collect_dicts(
            get_latest_snapshot(load_table(spark, awkward, "scraped_listings"))
        )
    }
    rows_by_stage = {
        "before": table_rows(awkward, "FROM property_table"),
        "after": table_rows(awkward, plans_sql.MERGE_INTO_TABLE),
    }
    expected = set()
    for stage, rows in rows_by_stage.items():
        for city in {row["propertydetails_searchcity"] for row in rows}:
            city_rows = [
                row for row in rows if row["propertydetails_searchcity"] == city
            ]
            id_price_pairs = [
                (row["propertydetails_id"], row["propertydetails_normalizedprice"])
                for row in city_rows
            ]
            ids = {listing_id for listing_id, _ in id_price_pairs} - {None}
            energy_label_count = sum(
                row.get("propertydetails_energy_label") is not None for row in city_rows
            )
            price_match_ids = {
                listing_id
                for listing_id, price in id_price_pairs
                if price is not None and scraped_prices.get(listing_id) == price
            }
            totals = (
                len(city_rows),
                len(ids),
                sum(price or 0 for _, price in id_price_pairs),
                energy_label_count,
                len(ids & scraped_prices.keys()),
                len(price_match_ids),
            )
            expected |= {
                (stage, access_method, city, *totals)
                for access_method in ("name", "path")
            }
    assert set(map(tuple, actual)) == expected and len(actual) == len(expected)


def test_deduplication_reconciles_row_counts_and_is_idempotent(spark, seeded):
    initial_count = seeded.properties.read().count()
    deduplicated_count = maintenance.repair_duplicates(seeded).count()
    duplicates_df = spark.read.parquet(
        seeded.quarantine_path("duplicates", "version-0")
    )
    assert (
        deduplicated_count + duplicates_df.agg(F.sum("copies")).first()[0]
        == initial_count
    )
    assert maintenance.repair_duplicates(seeded).filter("copies > 1").count() == 0
    assert seeded.properties.read().count() == deduplicated_count
    assert seeded.properties.read().columns == seeded.properties.read(0).columns


def test_updates_and_deletes_are_idempotent(spark, seeded, awkward):
    def convert_eur_to_chf():
        return maintenance.convert_prices(
            seeded, "EUR", "CHF", maintenance.FRANCS_PER_EURO
        )

    updated_df = convert_eur_to_chf()
    table_df = seeded.properties.read()
    assert updated_df.count() > 0
    assert_rows_equal(
        table_df.exceptAll(seeded.properties.read(0)), collect_sorted_tuples(updated_df)
    )
    assert convert_eur_to_chf().count() == 0

    scraped_df = load_table(spark, awkward, "scraped_listings")
    initial_count = table_df.count()
    assert (
        maintenance.remove_delisted(seeded, scraped_df)
        == initial_count - seeded.properties.read().count()
        > 0
    )
    assert maintenance.remove_delisted(seeded, scraped_df) == 0


def test_publish_overwrites_rows_and_has_only_scalar_columns(
    spark, seeded, awkward, monkeypatch
):
    towns_df = load_table(spark, awkward, "towns")
    first_df = serving.publish(seeded, towns_df)
    second_df = serving.publish(seeded, towns_df)
    assert_rows_equal(second_df, collect_sorted_tuples(first_df))
    assert not [dtype for _, dtype in second_df.dtypes if "<" in dtype]

    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, *args, **kwargs: calls.append((args, kwargs))
    )
    write_to_database(second_df, "jdbc:made-up", "listings", connections=2)
    ((args, kwargs),) = calls
    assert (args, kwargs["mode"]) == (("jdbc:made-up", "listings"), "overwrite")
    assert (
        kwargs["properties"].items()
        >= {"truncate": "true", "numPartitions": "2"}.items()
    )
