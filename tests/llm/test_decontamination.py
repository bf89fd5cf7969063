import logging
import re

import pytest
import regex

from listing_lake.llm import decontamination, rows as row_helpers
from listing_lake.llm.decontamination import Decontaminator, benchmark_decontamination
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_words, text
from tests.support import assert_rows_equal, get_physical_plan, collect_dicts

ITEM_SCHEMA = "item_id bigint, text string"


def compute_expected_contamination(docs, items):
    def tokenize(value):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (value or "").lower())

    item_sets = [
        (item_id, corpus.build_shingles(tokenize(value))) for item_id, value in items
    ]
    for doc_id, tokens in ((doc_id, tokenize(value)) for doc_id, value in docs):
        doc_ngrams = {
            tuple(tokens[start : start + width])
            for start in range(len(tokens))
            for width in range(1, 6)
        }
        for item_id, item_shingles in item_sets:
            if item_shingles and 4 * len(doc_ngrams & item_shingles) >= 3 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(doc_ngrams & item_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize(
    "broadcast_hashes", [decontamination.MAX_BROADCAST_HASHES, 100, 0]
)
def test_matches_equal_brute_force(spark, monkeypatch, broadcast_hashes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", broadcast_hashes)
    template = text(9, 25)
    items = [
        *((n, text(n, 6 + 7 * n)) for n in range(8)),
        (20, text(2, 20).upper()),
        *((30 + n, f"{template} {text(30 + n, 4 + n)}") for n in range(25)),
        *enumerate(corpus.EDGE_CASE_TEXTS, 70),
    ]
    docs = [
        *(
            (
                n,
                f"{text(100 + n, 3000 * n)} {', '.join(generate_words(n, 6 + 7 * n))}! {text(200 + n, 50)}",
            )
            for n in range(8)
        ),
        *(
            (
                10 + n,
                f"{text(300 + n, 200)} {replace_random_words(generate_words(7, 55), n, n)}",
            )
            for n in range(6)
        ),
        # Boundary case: 12 of 16 shingles meets the containment threshold; 11 does not.
        *((20 + n, f"{text(400 + n, 500)} {text(2, 15 + n)}") for n in range(2)),
        (30, f"{text(500, 90)} {template}"),
        (31, f"{template} {text(50, 24)}"),
        *enumerate(corpus.EDGE_CASE_TEXTS, 40),
    ]
    matches_df = Decontaminator().matches(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(matches_df, compute_expected_contamination(docs, items))


def test_short_items_are_found_inside_documents(spark):
    items = [(n, text(n, n)) for n in range(1, 5)]
    docs = [
        (n, f"{text(100 + n, 300)} {text(n, n).upper()}, {text(200 + n, 40)}")
        for n in range(1, 5)
    ]
    docs += [(5, f"{text(105, 50)} {text(4, 3)} {text(205, 50)}"), (6, text(3, 3))]
    matches_df = Decontaminator().matches(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(matches_df, [*((n, n, 1.0) for n in range(1, 5)), (6, 3, 1.0)])
    counts_df = Decontaminator().documents_per_item(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(counts_df, [(1, 1), (2, 1), (3, 2), (4, 1)])


def test_short_items_add_probes_only_for_their_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 10)
    decontaminator = Decontaminator()
    docs_df = documents(spark, [(1, f"{text(100, 2000)} {text(8, 5)} {text(9, 3)}")])

    def count_probes(items):
        index = decontaminator._index(
            decontaminator._shingled(documents(spark, items, ITEM_SCHEMA))
        )
        return decontaminator._probes(docs_df, index).count()

    long_items = [(n, text(n, 60)) for n in range(3)]
    baseline_count = count_probes(long_items)
    assert 0 < baseline_count < 2000 / 3
    assert (
        baseline_count
        < count_probes([*long_items, (8, text(8, 5)), (9, text(9, 3))])
        <= baseline_count + 2
    )


def test_logs_most_frequently_matched_items(spark, caplog):
    docs_df = documents(
        spark, [(n, f"{text(100 + n, 40)} whereupon {text(n, 30)}") for n in range(4)]
    )
    with caplog.at_level(logging.INFO, decontamination.__name__):
        Decontaminator().mark(
            docs_df, documents(spark, [(7, text(1, 30)), (8, "Whereupon")], ITEM_SCHEMA)
        )
    assert "{8: 4, 7: 1}" in caplog.text


def test_marks_every_row_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "broadcast_if_small",
        lambda df, *_: row_helpers.broadcast_if_small(df, -1),
    )
    leaked_text = f"{text(1, 30)} {text(2, 30)}"
    docs_df = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, text(3, 60)),
            (None, leaked_text),
            (2, None),
        ],
    )
    items_df = documents(
        spark,
        [(8, text(2, 30)), (7, text(1, 30)), (7, text(1, 30)), (None, None)],
        ITEM_SCHEMA,
    )
    marked_df = Decontaminator().mark(
        corpus.with_conflicting_columns(docs_df, "item_id", "item"), items_df
    )
    corpus.assert_extra_columns_preserved(collect_dicts(marked_df))
    contaminated = (True, 2, 7, 1.0)
    clean = (False, 0, None, 0.0)
    expected = [
        (1, *contaminated),
        (1, *contaminated),
        (1, *clean),
        (None, *contaminated),
        (2, *clean),
    ]
    assert_rows_equal(
        marked_df.select("doc_id", "contaminated", "n_items", "item_id", "containment"),
        expected,
    )


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, text(1, 30))])
    items_df = documents(spark, [(1, text(1, 30))], ITEM_SCHEMA)
    assert_rows_equal(Decontaminator().mark(docs_df.limit(0), items_df), [])
    assert_rows_equal(
        Decontaminator().mark(docs_df, items_df.limit(0)).select("contaminated"),
        [(False,)],
    )


def test_query_matches_brute_force_without_python_udfs(spark, tiny):
    docs_df, items_df = (
        spark.read.parquet(f"{tiny}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    leaked_ids = {
        doc_id
        for doc_id, *_ in compute_expected_contamination(
            docs_df.select("doc_id", "text").collect(), items_df.collect()
        )
    }
    result_df = benchmark_decontamination(spark, tiny)
    assert (
        leaked_ids
        and {row["doc_id"] for row in collect_dicts(result_df) if row["contaminated"]}
        == leaked_ids
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
