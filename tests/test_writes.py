"""Test on synthetic data that table operations write each row once and skip unaffected key ranges."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from listing_lake.plans import auditing, changes, maintenance
from listing_lake.records.properties import KEY_COLUMN, COLUMN_PREFIX, property_col
from listing_lake.sources import versioned
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, collect_dicts, written_plans

PRICE = f"{COLUMN_PREFIX}normalizedprice"


def read_keys_by_file(version) -> list[list[int]]:
    files = (
        file
        for path in version.paths
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    )
    return [
        pq.ParquetFile(file).read().column(0).drop_null().to_pylist() for file in files
    ]


def count_new_folders(lake) -> int:
    latest = lake.properties.latest()
    previous = lake.properties.version(lake.properties.latest().number - 1)
    return len(set(latest.paths) - set(previous.paths))


@pytest.mark.parametrize("rows_per_range", [100, 2000])
def test_large_overwrite_and_upsert_write_each_row_once_in_key_order(
    spark, tmp_path, monkeypatch, rows_per_range
):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", rows_per_range)
    table = VersionedTable(spark, str(tmp_path), ["id"])
    initial_row_count = 5 * rows_per_range
    # Adjacent keys of this magnitude are indistinguishable at double precision.
    keys_df = spark.range(2**62, 2**62 + 3 * initial_row_count).repartition(5)
    with written_plans(spark, monkeypatch) as plans:
        versions = [
            table.overwrite(keys_df.filter("id % 3 = 0")),
            table.upsert(keys_df.filter("id % 3 > 0")),
        ]
    assert len(plans) == len(list(tmp_path.glob("data/*"))) == 2
    assert [version.rows for version in versions] == [
        initial_row_count,
        3 * initial_row_count,
    ]
    for version in versions:
        range_sizes = [key_range.rows for key_range in version.ranges]
        assert (
            max(range_sizes) <= rows_per_range
            and sum(range_sizes) / len(range_sizes) > rows_per_range / 4
        )
        keys_in_file_order = [
            key for file_keys in read_keys_by_file(version) for key in file_keys
        ]
        assert keys_in_file_order == sorted(keys_in_file_order)


def test_hot_key_and_null_keys_are_not_split_across_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 20)
    rows = [(key,) for key in [*range(100), *[50, None] * 100]]
    table = VersionedTable(spark, str(tmp_path), ["id"])
    assert len(table.overwrite(create_local_df(spark, rows, "id bigint")).ranges) < 15
    assert_rows_equal(table.read(), rows)


@pytest.fixture
def ranged(spark, lake, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 20)
    df = spark.range(100).select(
        col("id").alias(KEY_COLUMN),
        (col("id") * 10).alias(PRICE),
        lit("x").alias("title"),
    )
    assert len(lake.properties.overwrite(df).paths) >= 9
    return lake


def test_single_row_change_rewrites_one_range_and_noop_writes_no_data(ranged):
    assert_rows_equal(
        maintenance.update(ranged, property_col("price") == 420, {"title": lit("y")}),
        [(42, 420, "y")],
    )
    assert count_new_folders(ranged) == 1
    assert (
        maintenance.delete(ranged, property_col("price") == 770)
        == count_new_folders(ranged)
        == 1
    )

    files_before = set(Path(ranged.properties.folder, "data").rglob("*"))
    assert (
        maintenance.update(
            ranged, property_col("price") < 0, {"title": lit("z")}
        ).count()
        == 0
    )
    assert maintenance.delete(ranged, lit(None).cast("boolean")) == 0
    assert set(Path(ranged.properties.folder, "data").rglob("*")) == files_before
    assert_rows_equal(
        ranged.properties.read(4),
        [(n, 10 * n, "y" if n == 42 else "x") for n in range(100) if n != 77],
    )


def test_affected_range_lookup_uses_column_pruning_and_predicate_pushdown(
    spark, ranged, monkeypatch
):
    with written_plans(spark, monkeypatch, "collect") as plans:
        (matched_range,) = ranged.properties.ranges_with(
            lambda df: df.filter(property_col("price") == 420)
        )
    assert re.findall("ReadSchema: (.*)", plans[0]) == [f"struct<{PRICE}:bigint>"]
    assert (
        f"EqualTo({PRICE},420)" in plans[0]
        and matched_range.start <= 42 < matched_range.start + matched_range.rows
    )


def test_update_can_move_row_across_ranges_or_change_column_type(spark, ranged):
    maintenance.update(ranged, property_col("id") == 1, {KEY_COLUMN: lit(500)})
    assert count_new_folders(ranged) == 2
    assert_rows_equal(
        ranged.properties.read_keys(
            create_local_df(spark, [(500,), (1,)], f"{KEY_COLUMN} bigint")
        ),
        [(500, 10, "x")],
    )
    maintenance.update(ranged, property_col("id") == 2, {PRICE: lit(0.5)})
    expected = {n: 10.0 * n for n in range(100) if n != 1} | {500: 10.0, 2: 0.5}
    assert_rows_equal(ranged.properties.read().drop("title"), expected.items())


def test_version_diff_reads_only_rewritten_ranges(spark, ranged):
    rows = [(5, 50, "x", None), (6, 60, "x", 2), (100, 1, "x", None)]
    ranged.properties.upsert(
        create_local_df(
            spark, rows, f"{KEY_COLUMN} bigint, {PRICE} bigint, title string, floor int"
        )
    )
    maintenance.delete(ranged, property_col("id") == 7)
    expected = [
        (6, "updated", 1, 1, 60, 60),
        (7, "deleted", 1, 0, 70, None),
        (100, "inserted", 0, 1, None, 1),
    ]
    assert_rows_equal(auditing.diff_versions(ranged.properties, 0, 2), expected)
    assert all(df.count() <= 22 for df in ranged.properties.read_differing(0, 2))
    ranged.properties.restore(0)
    assert not auditing.diff_versions(ranged.properties, 0, 3).inputFiles()


def test_deleting_all_rows_leaves_table_readable(spark, ranged):
    assert maintenance.delete(ranged, lit(True)) == 100
    assert (
        spark.read.parquet(ranged.properties.path).count()
        == maintenance.delete(ranged, lit(True))
        == 0
    )


def test_changed_ids_of_large_search_are_written_in_bounded_chunks(spark, lake):
    select_exprs = (
        "id",
        "'zug' AS city",
        "'5' AS radius",
        "if(id = 7, NULL, 'new') AS change_type",
    )
    comparison_df = spark.range(-10, 200_000).selectExpr(*select_exprs)
    (report,) = collect_dicts(changes.build_change_report(comparison_df, lake, "today"))
    chunks = collect_dicts(
        spark.read.parquet(lake.output_path("changed_ids", "today")).orderBy("range")
    )
    assert [chunk["changed"] for chunk in chunks] == [10, 65_535, 65_536, 65_536, 3392]
    expected = ", ".join(str(n) for n in range(-10, 200_000) if n != 7)
    assert (
        report["changed_ids"]
        == ", ".join(chunk["text"] for chunk in chunks)
        == expected
    )
