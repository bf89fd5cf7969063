"""Test fill-in-the-middle examples against a pure Python reference implementation. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from listing_lake.llm.fill_in_middle import FillInMiddle, fill_in_middle
from listing_lake.llm.skip_list import SkipList
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, collect_dicts, table_rows

ADDED_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_fim(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if h4 % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@pytest.mark.parametrize("count", [0, 1, 7, 8, 9, 65, 20_000])
def test_skip_list_returns_char_offset_for_every_rank(count):
    lengths = np.random.default_rng(count).integers(1, 9, count)
    skip_list = SkipList(lengths)
    assert skip_list.chars_before(np.arange(count + 1)).tolist() == [
        0,
        *np.cumsum(lengths),
    ]
    assert {(level.units.sum(), level.chars.sum()) for level in skip_list.lanes} == {
        (count + 1, lengths.sum())
    }
    assert len(skip_list.lanes[-1].units) <= 8


def test_edge_case_rows_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    # Splitting these texts leaves partial sentinel tokens next to the real ones.
    sentinel_like_texts = [
        "".join(rng.choices(["<", "P", "S", "M", ">", "é", "😀", "\n"], k=9))
        for _ in range(400)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS * 8,
        *sentinel_like_texts,
        "a <M> b",
        corpus.text(1, 200_000),
    ]
    rows = [
        *enumerate(texts, -3),
        (None, "no id at all"),
        (7, "twice over"),
        (7, "twice over"),
        (2**63 - 1, "a-b"),
    ]
    transformation = FillInMiddle()
    examples_df = transformation.apply(
        corpus.with_conflicting_columns(documents(spark, rows), *ADDED_COLUMNS)
    )
    corpus.assert_extra_columns_preserved(collect_dicts(examples_df))
    restored_text = transformation.restore(col("output"), col("form"))
    expected = [
        (doc_id, *compute_expected_fim(doc_id, text), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        examples_df.select("doc_id", *ADDED_COLUMNS, restored_text), expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in expected
    )
    assert_rows_equal(transformation.apply(documents(spark, [])), [])


def test_custom_sentinels_and_rates(spark):
    transformation = FillInMiddle(7, 100, 100, "[pre]", "[suffix]", "[mid]")
    examples_df = transformation.apply(
        documents(spark, [(n, f"<P> {corpus.text(n, 9)}") for n in range(50)])
    )
    is_restored = transformation.restore(col("output"), col("form")) == col("text")
    assert_rows_equal(
        examples_df.select("form", is_restored).distinct(), [("spm", True)]
    )
    for invalid_sentinels in (
        ("<P>", "<P>", "<M>"),
        ("|p|", "|s|", "|m|"),
        ("", "<S>", "<M>"),
    ):
        with pytest.raises(ValueError):
            FillInMiddle(1, 90, 20, *invalid_sentinels)


def test_query_matches_reference_on_sample_data(spark, sample):
    expected = []
    for row in table_rows(sample, "SELECT doc_id, text FROM documents"):
        *metadata, output = compute_expected_fim(**row)
        expected.append(
            (row["doc_id"], *metadata, sha256(output), sha256(row["text"] or ""))
        )
    assert_rows_equal(fill_in_middle(spark, sample), expected)
