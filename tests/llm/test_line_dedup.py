from collections import defaultdict

import numpy as np
import pytest

from listing_lake.llm import sql
from listing_lake.llm.cuckoo import CuckooFilter, might_contain
from listing_lake.llm.line_dedup import (
    LineIndex,
    LineDedupRule,
    drop_repeated_lines,
    line_dedup,
)
from tests.llm import corpus
from tests.llm.corpus import documents, text
from tests.support import assert_rows_equal, collect_dicts, collect_sorted_tuples

RULE = LineDedupRule(shards=4)
FOOTER = "All rights reserved by the made-up company."


def compute_expected_rows(rows):
    def normalize(line):
        return corpus.lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, value in rows:
        for line in (value or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, value in rows:
        lines = (value or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 40
            or len(doc_ids := doc_ids_by_line[normalize(line)]) < 5
            or doc_id == max(doc_ids - {None})
        ]
        yield doc_id, value and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def cuckoo_might_contain(cuckoo, keys):
    return might_contain(cuckoo.buckets, 0, len(cuckoo.buckets), keys)


def test_cuckoo_filter_removes_only_deleted_keys():
    keys, absent_keys = np.random.default_rng(1).integers(
        2**64, size=(2, 7000), dtype=np.uint64
    )
    cuckoo = CuckooFilter.holding(keys)
    assert (
        cuckoo_might_contain(cuckoo, keys).all()
        and cuckoo_might_contain(cuckoo, absent_keys).sum() < 10
    )
    cuckoo.delete(keys[:3000])
    assert (
        cuckoo_might_contain(cuckoo, keys[3000:]).all()
        and cuckoo_might_contain(cuckoo, keys[:3000]).sum() < 10
    )
    assert not cuckoo.insert(absent_keys)
    with pytest.raises(KeyError):
        CuckooFilter.holding(keys[:0]).delete(keys[:1])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 16, 1 << 20])
def test_edge_case_rows_match_brute_force_for_any_broadcast_limit(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        "listing_lake.llm.line_dedup.MAX_BROADCAST_ROWS", max_broadcast_bytes
    )
    shared_lines = ["é" * 39, "é" * 40, "É" * 40, "😀" * 10, text(1, 10)]
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *(
            (
                10 + n,
                f"{text(n + 10, 9)}\n \t{FOOTER.upper() if n % 2 else FOOTER}\r\n\n{FOOTER}\n",
            )
            for n in range(6)
        ),
        *((20 + n, "\n".join(shared_lines[: n + 1])) for n in range(8)),
        (20, shared_lines[0]),
        (None, FOOTER),
        (None, f"other\n{FOOTER}"),
        (9, "\n".join([FOOTER, "short"] * 20_000)),
    ]
    docs_df = documents(spark, rows)
    assert_rows_equal(
        LineIndex.empty(spark, RULE)
        .insert(docs_df)
        .apply(docs_df, max_broadcast_bytes),
        compute_expected_rows(rows),
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    shared_text = "\n".join(text(seed, 9) for seed in range(100, 400))
    old_rows = [
        (n, f"{FOOTER}\n{text(n, 9)}" + f"\n{shared_text}" * (n > 2)) for n in range(6)
    ]
    new_rows = [(n, f"{shared_text}\n{FOOTER}") for n in (6, 7)]
    LineIndex.empty(spark, RULE).insert(documents(spark, old_rows)).save(
        str(tmp_path / "index")
    )
    initial_index = LineIndex.load(spark, str(tmp_path / "index"))

    index_after_insert = initial_index.insert(
        documents(spark, [*new_rows, old_rows[0]])
    )
    assert_rows_equal(
        index_after_insert.apply(documents(spark, old_rows + new_rows)),
        compute_expected_rows(old_rows + new_rows),
    )
    index_after_delete = index_after_insert.delete(
        documents(spark, [*new_rows, (99, None)])
    )
    assert collect_sorted_tuples(index_after_delete.counts) == collect_sorted_tuples(
        initial_index.counts
    )
    assert_rows_equal(
        index_after_delete.apply(documents(spark, old_rows)),
        compute_expected_rows(old_rows),
    )
    assert (
        sum(
            np.count_nonzero(CuckooFilter(row["content"]).buckets)
            for row in collect_dicts(index_after_delete.filters)
        )
        == 1
    )


def test_load_rejects_incomplete_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LineIndex.load(spark, str(tmp_path))


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = corpus.with_conflicting_columns(
        documents(spark, [(n, FOOTER) for n in range(5)]), "n_dropped", "high"
    )
    cleaned_rows = collect_dicts(drop_repeated_lines(docs_df, RULE))
    corpus.assert_extra_columns_preserved(cleaned_rows)
    assert sorted(row["n_dropped"] for row in cleaned_rows) == [0, 1, 1, 1, 1]
    assert_rows_equal(drop_repeated_lines(documents(spark, []), RULE), [])


def test_query_matches_reference_sql(spark, sample):
    corpus.assert_matches_sql(line_dedup(spark, sample), sample, sql.DEDUPLICATED_LINES)
