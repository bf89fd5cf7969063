"""Tests that folders are listed once on the executors and files are opened and parsed once. All data is synthetic."""

import gzip
import os
import time
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from listing_lake.plans import flattening, loading, scraping
from listing_lake.records.properties import select_short_names
from listing_lake.sources import files, objects, storage
from listing_lake.sources.files import FileFeed, list_files
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import OBJECT_SCHEMA, read_objects, write_packs
from listing_lake.sources.pages import read_pages
from listing_lake.streaming import ingest
from listing_lake.streaming.job import StreamJob
from tests.made_up import (
    make_listing_card,
    make_document,
    make_utc_timestamp,
    make_page_row,
    save_page,
)
from tests.support import assert_rows_equal, get_physical_plan, settings, written_plans

NOON = make_utc_timestamp(date(2024, 3, 25), 43_200)


def save(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (NOON.timestamp(),) * 2)
    return str(folder)


def make_gzipped_document(
    listing_id: int, price: float, search_date: str = "240101"
) -> bytes:
    return gzip.compress(make_document(listing_id, price, search_date).encode())


def test_recursive_listing_is_distributed_and_collects_no_paths_to_driver(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "CALLS_PER_TASK", 1)
    expected_files = {
        f"{n % 5}/é {n % 3}%+/[{n}]*.gz": b"x" * (n % 4) for n in range(40)
    } | {"top.gz": b""}
    folder = save(
        tmp_path,
        expected_files | dict.fromkeys(["_temporary/a.gz", "0/.b.gz", "c.txt"], b"x"),
    )
    with written_plans(spark, monkeypatch, "collect") as collect_plans, written_plans(
        spark, monkeypatch
    ) as write_plans:
        manifest = list_files(spark, folder, "*.gz")
    assert (
        not collect_plans
        and len(write_plans) == 3
        and "LocalTableScan" not in get_physical_plan(manifest.read())
    )
    assert_rows_equal(
        manifest.read(),
        [
            (path, NOON, len(content), content)
            for path, content in expected_files.items()
        ],
    )
    assert (
        list_files(spark, folder, "*.gz", below="3")
        .entries.filter("path LIKE '3/%'")
        .count()
        == 8
    )
    assert list_files(spark, folder, below="missing").read().count() == 0
    with pytest.raises(FileNotFoundError):
        read_objects(spark, f"{folder}/missing")


def test_listing_memory_does_not_grow_with_file_count(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "NAMES_PER_CALL", 10)

    def measure_peak_memory(file_count: int) -> int:
        folder = Path(
            save(
                tmp_path / str(file_count),
                dict.fromkeys(map(str, range(file_count)), b""),
            )
        )
        tracemalloc.start()
        try:
            batches = files._walk(
                folder.as_uri(), "*", 1, iter([pa.record_batch({"path": [""]})])
            )
            assert sum(map(len, batches)) == file_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(1)
    assert measure_peak_memory(5000) < 2 * measure_peak_memory(500)


def test_list_files_follows_symlinks_and_skips_broken_ones(spark, tmp_path):
    save(tmp_path, {"elsewhere/a": b"abc", "in/b": b""})
    for name, target in {
        "folder": "elsewhere",
        "file": "elsewhere/a",
        "broken": "missing",
    }.items():
        (tmp_path / "in" / name).symlink_to(tmp_path / target)
    expected = [("b", NOON, 0), ("file", NOON, 3), ("folder/a", NOON, 3)]
    assert_rows_equal(list_files(spark, str(tmp_path / "in")).entries, expected)


def test_hadoop_only_filesystem_returns_same_objects(
    spark, tmp_path, hadoop_only, lake
):
    save(
        tmp_path / "in",
        {
            "a b/1+%.gz": make_gzipped_document(1, 10),
            "empty.gz": b"",
            "notes.txt": b"note",
        },
    )
    write_packs(
        create_local_df(spark, [("2.gz", NOON, make_document(2, 20))], OBJECT_SCHEMA),
        str(tmp_path / "in" / "packs"),
    )
    bodies = {
        "a b/1+%.gz": make_document(1, 10),
        "empty.gz": None,
        "notes.txt": "note",
        "2.gz": make_document(2, 20),
    }
    assert files.arrow_uri(spark, hadoop_only) is None
    for folder in (tmp_path, hadoop_only):
        assert_rows_equal(
            read_objects(spark, f"{folder}/in"),
            [(name, NOON, body) for name, body in bodies.items()],
        )
    ingest.follow_documents(StreamJob(lake, "documents"), f"{hadoop_only}/in")
    assert_rows_equal(
        select_short_names(lake.properties.read(), "id", "price"), [(1, 10), (2, 20)]
    )


def test_missing_file_fails_read_unless_ignore_missing_files_is_set(spark, tmp_path):
    manifest = list_files(spark, save(tmp_path, {"here": b"x"}))
    stale_manifest = manifest.transform(
        lambda df: df.union(df.selectExpr("'gone'", "modified_at", "length"))
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        stale_manifest.read().collect()
    assert stale_manifest.read().count() == 2
    assert_rows_equal(
        stale_manifest.read().filter("path = 'here'").select("content"), [(b"x",)]
    )
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        assert_rows_equal(stale_manifest.read().select("path"), [("here",)])
        assert_rows_equal(
            objects.decode_objects(stale_manifest).select("object_name"), [("here",)]
        )


def test_date_filter_uses_object_timestamp_and_files_listed_as_empty_read_as_empty(
    spark, tmp_path
):
    folder = save(tmp_path, {"1.gz": make_gzipped_document(1, 10), "empty": b""})
    earlier = make_utc_timestamp(date(2024, 3, 1))
    write_packs(
        create_local_df(
            spark, [("2.gz", NOON, ""), ("3.gz", earlier, "")], OBJECT_SCHEMA
        ),
        f"{folder}/packs",
    )
    for timestamp, names in ((NOON, ["1.gz", "empty", "2.gz"]), (earlier, ["3.gz"])):
        assert_rows_equal(
            read_objects(spark, folder, saved_on=timestamp.date()).select(
                "object_name"
            ),
            zip(names),
        )
    manifest = list_files(spark, folder, "empty")
    save(tmp_path, {"empty": b"filled since"})
    assert_rows_equal(manifest.read().select("content"), [(b"",)])


def test_scrape_reads_large_pages_once_without_truncation(
    spark, lake, tmp_path, monkeypatch
):
    for number in range(1, 4):
        padding = " " * (files.BYTES_PER_ARROW_BATCH // 2)
        save_page(
            tmp_path / "pages",
            make_page_row(
                NOON.date(), number, padding + make_listing_card(number, "CHF 10")
            ),
        )
    monkeypatch.setattr(files, "tasks_for", lambda *_: 1)
    with written_plans(spark, monkeypatch) as write_plans:
        counts = scraping.scrape(
            read_pages(spark, str(tmp_path / "pages")), lake
        ).counts
    assert (
        counts[NOON.date()]["listings"] == 3
        and "".join(write_plans).count("read_all(") == 1
    )


@pytest.mark.parametrize("job", ["flatten", "rebuild"])
def test_each_file_is_opened_once_and_parsed_once(
    spark, lake, tmp_path, monkeypatch, job
):
    folder = save(
        tmp_path / "in",
        {f"{n}.gz": make_gzipped_document(n, 7.0) for n in range(9)}
        | {"empty.gz": b""},
    )
    open_count = spark.sparkContext.accumulator(0)
    decode = objects.unzip

    def count_and_decode(path, stream):
        open_count.add(1)
        return [decode(path, stream.read())]

    monkeypatch.setattr(objects, "_bodies_or_lines", count_and_decode)
    with written_plans(spark, monkeypatch) as write_plans, written_plans(
        spark, monkeypatch, "collect"
    ) as collect_plans:
        if job == "flatten":
            flat_df = flattening.flatten_folder(folder, lake, "all")
            expected = [(n, 7.0) for n in range(9)]
            assert_rows_equal(
                flat_df.select("propertyDetails_id", "propertyDetails_normalizedPrice"),
                expected,
            )
        else:
            assert loading.rebuild(lake, folder).rows == 9
    plans = "".join([*write_plans, *collect_plans])
    assert (
        open_count.value,
        plans.count(".parseJson("),
        plans.count("Range (0, 1"),
    ) == (10, 1, 1)


def test_file_feed_logs_each_file_once_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BYTES_PER_BATCH", 4 * files.OPEN_COST)
    feed = FileFeed(spark, str(tmp_path / "in"), str(tmp_path / "log"))
    assert feed.refresh() == 0
    save(tmp_path / "in", dict.fromkeys(map(str, range(10)), b""))
    assert (feed.refresh(), feed.refresh()) == (10, 0)
    save(tmp_path / "in", {"3": b"filled", "late/10": b""})
    assert feed.refresh() == 2
    batch_sizes_df = (
        spark.read.parquet(feed.log)
        .select("_metadata.file_name")
        .groupBy("file_name")
        .count()
    )
    assert max(size for _, size in batch_sizes_df.collect()) <= 4


def test_document_backlog_rewrites_table_once(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "OPEN_COST", files.BYTES_PER_BATCH // 4)
    folder = save(
        tmp_path / "in", {f"{n}.gz": make_gzipped_document(n, 10) for n in range(9)}
    )
    ingest.follow_documents(StreamJob(lake, "documents"), folder)
    assert [version.rows for version in lake.properties.history()] == [9]


def test_micro_batches_do_not_relist_and_empty_file_is_quarantined_then_reingested(
    spark, lake, tmp_path, monkeypatch
):
    folder = save(
        tmp_path / "in",
        {
            "1.gz": make_gzipped_document(1, 10),
            "2.gz": b"",
            "3.gz": make_gzipped_document(3, 30),
        },
    )
    list_calls = []
    monkeypatch.setattr(
        files, "list_files", lambda *args: list_calls.append(args) or list_files(*args)
    )
    job = StreamJob(lake, "documents")
    ingest.follow_documents(job, folder, files_per_batch=1)
    assert len(list_calls) == 1 and lake.properties.latest().number >= 2
    save(tmp_path / "in", {"2.gz": make_gzipped_document(2, 20)})
    ingest.follow_documents(job, folder)
    assert_rows_equal(
        spark.read.parquet(lake.quarantine_path("documents", "*")),
        [("2.gz", "bad_gzip", None)],
    )
    assert_rows_equal(
        select_short_names(lake.properties.read(), "id", "price"),
        [(1, 10), (2, 20), (3, 30)],
    )


def test_running_stream_ingests_new_files(spark, lake, tmp_path):
    job = StreamJob(lake, "documents", every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ingest.follow_documents, job, str(tmp_path / "in"))
        try:
            for batch_id in range(2):
                save(
                    tmp_path / "in",
                    {f"{batch_id}.gz": make_gzipped_document(batch_id, 10)},
                )
                deadline = time.monotonic() + 180
                while not storage.exists(
                    spark, f"{job.folder}/checkpoint/commits/{batch_id}"
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert lake.properties.latest().rows == 2
