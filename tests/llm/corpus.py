"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from listing_lake.sources.literals import create_local_df
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' output or intermediate columns, or that need quoting in SQL.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "size",
    "rank",
    "rate",
    "count",
    "first",
    "hash",
    "word",
    "a.b",
    "c`d",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "one",
    "One  two\tthree",
    "naïve ÉTÉ 日本語 😀 a\x0bb\x0cc\rd\xa0e",
    "x" * 5000,
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds share no shingles."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 12)))
        for _ in range(length)
    ]


def text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def replace_random_words(words: list[str], seed: int, edits: int) -> str:
    """Replace ``edits`` randomly chosen words and return the joined text."""
    words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), edits),
        generate_words(-seed - 1, edits),
    ):
        words[index] = word
    return " ".join(words)


def documents(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name.replace('`', '``')}`"
            for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def lowercase_ascii(value: str | None) -> str:
    return (value or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def build_shingles(words: list[str]) -> set[tuple]:
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_similar_pairs(sets: dict) -> dict[tuple, tuple[int, int]]:
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    return {
        pair: (intersection, union)
        for pair, (intersection, union) in sizes.items()
        if intersection and 100 * intersection >= 75 * union
    }


def find_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{Path(data_dir, name)}.parquet')"
            )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
