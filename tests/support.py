"""Helpers for comparing Spark DataFrames with DuckDB query results and plain Python rows."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "searches",
    "search_pages",
    "scraped_listings",
    "api_responses",
    "raw_documents",
    "staged_documents",
    "property_table",
    "towns",
    "amenities",
    "documents",
    "pages",
)
FULL_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "10000",
    "spark.sql.debug.maxToStringFields": "1000",
}


def load_into_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load each table in ``data_dir`` into an in-memory DuckDB database and return the connection.

    Tables are materialized because views would let DuckDB prune filters using Parquet statistics, which omit NaN.
    """
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def table_rows(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against a dataset and return the rows as dicts."""
    with load_into_duckdb(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return _normalize_and_sort_rows(row.values() for row in collect_dicts(df))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _normalize_and_sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [
            f"{value + 0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs


def assert_rows_equal(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order. Doubles are compared with a tolerance."""
    actual_rows = collect_sorted_tuples(df)
    expected_rows = _normalize_and_sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as a DuckDB query over the same dataset."""
    with load_into_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, (row.values() for row in expected.to_pylist()))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(
    spark: SparkSession, monkeypatch, action: str = "write"
) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame on which ``action`` is invoked inside the context."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_action = vars(dataframe_cls)[action]

    def capture_plan(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_action.__get__(df)

    with settings(spark, FULL_PLAN_CONF), monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, action, property(capture_plan))
        yield plans
