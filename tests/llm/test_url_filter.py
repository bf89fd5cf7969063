import random
import re

import pytest

from listing_lake.llm import sql, url_filter
from listing_lake.llm.url_filter import RULE_SCHEMA, UrlFilter
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, get_physical_plan, collect_dicts

PAGE_SCHEMA = "page_id bigint, url string"
# Synthetic URLs.
EDGE_CASE_URLS = (
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?x=/a",
    "http://a.b:80/a",
    "http://ab/a#://b/",
    "x://.b/É",
    "http://É.b/a\nb",
    "http://" + "a." * 50_000 + "b/" + "a" * 100_000,
)


def compute_expected_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (corpus.lowercase_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in (
            (corpus.lowercase_ascii(h), p or "", v) for h, p, v in rules if h
        )
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "options",
    [{}, {"digest_bits": 3}, {"max_index_bytes": 0}],
    ids=["mapped", "colliding", "sharded"],
)
def test_verdicts_match_brute_force(spark, monkeypatch, options):
    monkeypatch.setattr(url_filter, "BYTES_PER_FILE", 500)
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "Ab", "é"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("ab/é", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    rules += [
        ("b", None, "block"),
        (None, "/", "block"),
        ("a", "/", "allow"),
        ("a", "/", "block"),
    ]
    pages = [
        *enumerate(EDGE_CASE_URLS),
        *((None, "https://" + "".join(generate_host_and_path())) for _ in range(600)),
    ]
    result_df = UrlFilter(documents(spark, rules, RULE_SCHEMA), **options).judge(
        documents(spark, pages, PAGE_SCHEMA)
    )
    assert_rows_equal(
        result_df,
        [
            (page_id, url, *compute_expected_verdict(url, rules))
            for page_id, url in pages
        ],
    )


def test_handles_conflicting_columns_and_empty_tables(spark):
    rules_df = documents(spark, [("b", "/", "allow")], RULE_SCHEMA)
    pages_df = corpus.with_conflicting_columns(
        documents(spark, [(1, "http://a.b/")], PAGE_SCHEMA), "host", "rule"
    )
    rows = collect_dicts(UrlFilter(rules_df.limit(0)).judge(pages_df, default="block"))
    corpus.assert_extra_columns_preserved(rows)
    assert [(row["host"], row["rule"], row["verdict"]) for row in rows] == [
        ("a.b", None, "block")
    ]
    assert_rows_equal(UrlFilter(rules_df).judge(pages_df.limit(0)), [])


def test_rejects_malformed_rule(spark):
    with pytest.raises(Exception, match="not a host, a path and a verdict"):
        UrlFilter(documents(spark, [("b", "/", "deny")], RULE_SCHEMA))


def test_query_matches_reference_sql_without_shuffle(spark, sample):
    result_df = url_filter.url_filter(spark, sample)
    corpus.assert_matches_sql(result_df, sample, sql.URL_VERDICTS)
    assert "Exchange" not in get_physical_plan(result_df)
