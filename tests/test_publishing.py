"""Test that a table's catalog name and path survive loads, merges, restores and failures. All rows are synthetic."""

import uuid
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listing_lake.plans import loading, maintenance, recovery
from listing_lake.records.properties import property_col
from listing_lake.sources import storage, versioned
from listing_lake.sources.dataset import load_table, table_path
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "it's a table"), ["id"], has_path=True)


@pytest.fixture
def space(spark) -> str:
    namespace = f"space_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    return namespace


def prices(spark, *rows):
    return create_local_df(spark, rows, "id bigint, price bigint")


def read_by_path(table):
    return table.spark.sql(f"SELECT * FROM parquet.`{table.path}`")


def run_with_injected_failure(
    monkeypatch, target, func_name: str, failure_point: int, action
) -> bool:
    """Run ``action`` with a failure injected around a call to ``func_name``, and return whether it was interrupted.

    A ``failure_point`` of 0 fails before the first call, 1 fails after it, and so on.
    """
    original = getattr(target, func_name)
    counter = count()

    def failing_wrapper(*args):
        if next(counter) == failure_point:
            raise InterruptedError
        result = original(*args)
        if next(counter) == failure_point:
            raise InterruptedError
        return result

    with monkeypatch.context() as patch:
        patch.setattr(target, func_name, failing_wrapper)
        try:
            action()
        except InterruptedError:
            return True
    return False


def test_cleanup_drops_stale_helper_tables_and_keeps_similarly_named_tables(
    spark, table, space
):
    unrelated_tables = [
        f"{space}.{name}" for name in ("p_v0", "p_v1", f"p__{'0' * 32}")
    ]
    for name in unrelated_tables:
        prices(spark, (7, 7)).write.saveAsTable(name)
    table.overwrite(prices(spark, (1, 0)), name=f"{space}.p")
    for price in (1, 2, 2, 3):
        table.upsert(prices(spark, (1, price)), f"price {price}")
        assert_rows_equal(spark.table(f"{space}.p"), [(1, price)])
    assert all(
        collect_sorted_tuples(spark.table(name)) == [(7, 7)]
        for name in unrelated_tables
    )
    assert len(spark.catalog.listTables(space)) == len(unrelated_tables) + 3


def test_catalog_name_stays_readable_when_version_switch_or_retry_fails(
    spark, table, space, monkeypatch
):
    name = table.catalog_name(f"{space}.p")
    old = table.overwrite(prices(spark, (1, 10)), name=f"{space}.p")
    new = table.upsert(prices(spark, (1, 11)))
    for failure_point in count():
        name.point_at(old.location, old.columns)
        interrupted = run_with_injected_failure(
            monkeypatch,
            spark,
            "sql",
            failure_point,
            lambda: name.point_at(new.location, new.columns),
        )
        assert collect_sorted_tuples(spark.table(name.sql)) in (
            [(1, 11)],
            [(1, 10)] * interrupted,
        )
        if not interrupted:
            break
    assert failure_point > 10 and len(spark.catalog.listTables(space)) == 3


def test_interrupted_full_load_replaces_managed_table_or_leaves_it_intact(
    spark, table, space, monkeypatch
):
    new = table.overwrite(prices(spark, (1, 11)))
    for failure_point in count():
        name = table.catalog_name(f"{space}.p{failure_point}")
        prices(spark, (1, 10)).write.saveAsTable(name.sql)
        interrupted = run_with_injected_failure(
            monkeypatch,
            spark,
            "sql",
            failure_point,
            lambda: name.point_at(new.location, new.columns, True),
        )
        assert collect_sorted_tuples(spark.table(name.sql)) in (
            [(1, 11)],
            [(1, 10)] * interrupted,
        )
        name.point_at(new.location, new.columns, replace=True)
        if not interrupted:
            break
    assert failure_point > 10 and "MANAGED" not in {
        entry.tableType for entry in spark.catalog.listTables(space)
    }


@pytest.mark.parametrize(
    "kind",
    ["TABLE {} USING parquet", "TABLE {} USING parquet LOCATION '{}'", "VIEW {}"],
)
def test_only_full_load_replaces_unrelated_catalog_entry(
    spark, table, space, tmp_path, kind
):
    name = f"{space}.p"
    table.overwrite(prices(spark, (1, 10)), name=name)
    spark.sql(f"DROP VIEW {name}")
    spark.sql(
        f"CREATE {kind.format(name, tmp_path / 'external')} AS SELECT 'foreign' AS owner"
    )
    table.upsert(prices(spark, (1, 11)))
    assert_rows_equal(spark.table(name), [("foreign",)])
    table.overwrite(prices(spark, (2, 20)), name=name)
    table.upsert(prices(spark, (3, 30)))
    assert_rows_equal(spark.table(name), [(2, 20), (3, 30)])
    assert any(tmp_path.glob("external/*.parquet")) == ("LOCATION" in kind)


def test_managed_table_backing_earlier_version_is_not_dropped(spark, table, space):
    prices(spark, (1, 10)).write.saveAsTable(f"{space}.p")
    table.adopt(spark.table(f"{space}.p").inputFiles()[0])
    with pytest.raises(ValueError, match="which the table needs"):
        table.overwrite(prices(spark, (2, 20)), name=f"{space}.p")
    assert_rows_equal(table.read(), [(1, 10)])


def test_path_exposes_each_version_with_its_schema_without_copying(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 4)
    operations = (
        lambda: table.overwrite(prices(spark, *((n, n) for n in range(10)))),
        lambda: table.upsert(
            create_local_df(
                spark, [(9, 90, "A")], "id bigint, price bigint, label string"
            )
        ),
        lambda: table.upsert(
            create_local_df(spark, [(3, "ask")], "id bigint, price string")
        ),
        lambda: table.restore(0),
        lambda: table.overwrite(prices(spark)),
    )
    for operation in operations:
        version = operation()
        assert read_by_path(table).dtypes == table.read().dtypes
        assert_rows_equal(read_by_path(table), collect_sorted_tuples(table.read()))
        assert_rows_equal(
            table.read(),
            (row.values() for row in pq.read_table(table.path).to_pylist()),
        )
        assert all(file.is_symlink() for file in Path(table.path).glob("part-*"))
    assert (
        table.version(3).paths == table.version(0).paths
        and table.read(2).count() == 10 > version.rows
    )
    assert sum("/shown/" in path for path in table.expired_paths(keep_versions=2)) == 3


def test_existing_directory_at_symlink_path_is_backed_up(spark, table):
    prices(spark, (1, 10)).write.parquet(table.path)
    table.overwrite(prices(spark, (1, 11)))
    assert_rows_equal(read_by_path(table), [(1, 11)])
    assert_rows_equal(
        spark.read.parquet(f"{table.folder}/shown/0/*.previous"), [(1, 10)]
    )


def test_path_is_opt_in_copy_kept_in_sync_without_symlink_support(
    spark, hadoop_only, monkeypatch
):
    table = VersionedTable(spark, f"{hadoop_only}/table", ["id"], has_path=True)
    table.overwrite(prices(spark, (1, 10)))
    assert not storage.exists(spark, table.path)
    table.show_at_path()
    table.upsert(prices(spark, (1, 11)))
    for failure_point in range(4):
        assert run_with_injected_failure(
            monkeypatch, storage, "rename", failure_point, table.show_at_path
        )
        assert_rows_equal(read_by_path(table), [(1, 11)])


def test_restore_leaves_table_unchanged_when_interrupted_or_data_is_missing(
    spark, table, space, monkeypatch
):
    first_version = table.overwrite(prices(spark, (1, 10)), name=f"{space}.p")
    table.overwrite(prices(spark, (2, 20)))
    assert run_with_injected_failure(
        monkeypatch, storage, "create_state", 0, lambda: table.restore(0)
    )
    original_exists = storage.exists
    monkeypatch.setattr(
        storage,
        "exists",
        lambda session, path: path not in first_version.paths
        and original_exists(session, path),
    )
    with pytest.raises(LookupError, match="is gone"):
        table.restore(0)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(read_by_path(table))
        == collect_sorted_tuples(spark.table(f"{space}.p"))
        == [(2, 20)]
    )


def test_recovery_is_resumable_matches_merge_and_preserves_later_changes(
    spark, lake, awkward, space
):
    lake.properties.adopt(table_path(awkward, "property_table"))
    with pytest.raises(LookupError):
        recovery.merge_instead(lake)
    flat_df = loading.flat_staged(load_table(spark, awkward, "staged_documents"))
    loaded_rows = collect_sorted_tuples(
        loading.full_load(flat_df, lake, space, "homes", "mistake")
    )
    version_by_step = {recovery.restore_before_load: 2, recovery.merge_instead: 3}
    for step in (step for step in version_by_step for _ in range(2)):
        step(lake)
        assert lake.properties.latest().number == version_by_step[step]
        catalog_df = spark.table(f"{space}.homes")
        assert (
            catalog_df.dtypes
            == read_by_path(lake.properties).dtypes
            == lake.properties.read().dtypes
        )
        assert_rows_equal(
            catalog_df, collect_sorted_tuples(read_by_path(lake.properties))
        )
    assert_rows_equal(
        lake.properties.read(),
        collect_sorted_tuples(loading.merge_into_table(spark, awkward)),
    )
    assert_rows_equal(lake.properties.read(1), loaded_rows)

    maintenance.delete(lake, property_col("price").isNull())
    with pytest.raises(ValueError, match="changed after its full load"):
        recovery.merge_instead(lake)
