"""Test that every query expressible in SQL matches its DuckDB reference and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from listing_lake.analytics import (
    activity,
    crawling,
    duplicates,
    history,
    market,
    quality,
    spatial,
    transit,
)
from listing_lake.analytics import sql as analytics_sql
from listing_lake.plans import (
    auditing,
    changes,
    daily,
    downloads,
    fetching,
    flattening,
    loading,
    maintenance,
    recovery,
    scraping,
    serving,
    tracing,
    zones,
)
from listing_lake.plans import sql as plans_sql
from listing_lake.streaming import api, listings
from listing_lake.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERY_MODULES_BY_SQL_MODULE = {
    plans_sql: (
        *(auditing, changes, daily, downloads, fetching, flattening),
        *(loading, maintenance, recovery, scraping, serving, tracing, zones),
    ),
    analytics_sql: (
        activity,
        crawling,
        duplicates,
        history,
        market,
        quality,
        spatial,
        transit,
    ),
    streaming_sql: (api, listings),
}
# Each SQL constant is named after its query function, in uppercase.
QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for sql_module, query_modules in QUERY_MODULES_BY_SQL_MODULE.items()
    for module in query_modules
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}
UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "percentile(",
)


def compare(spark, name: str, data_dir: str) -> None:
    query, sql = QUERY_SQL_PAIRS[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql)
    assert not [
        pattern
        for pattern in UNSCALABLE_PLAN_PATTERNS
        if pattern in get_physical_plan(result_df)
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["kind"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["kind"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_query():
    all_statements = {
        sql
        for sql_module in QUERY_MODULES_BY_SQL_MODULE
        for name, sql in vars(sql_module).items()
        if name.isupper() and sql.lstrip().startswith(("WITH", "SELECT"))
    }
    assert all_statements == {sql for _, sql in QUERY_SQL_PAIRS.values()}


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, kind, name):
    comparisons[name, kind].result()
