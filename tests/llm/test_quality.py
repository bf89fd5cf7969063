import math
import random
import re
from collections import Counter

import pytest

from listing_lake.llm.quality import QUALITY_COLUMNS, QualityModel, quality_rules
from tests.llm import corpus
from tests.llm.corpus import documents, generate_words, text
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)


def compute_expected_stats(value):
    words = corpus.split_words(value)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (value or "").split("\n") if corpus.split_words(line)]
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", value or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_stats_match_brute_force_and_only_base_rules_apply_without_trusted_docs(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c A b c a b c",
        "x\n\n \nx\nx \n \nx\n#*$%&|<>@",
        text(1, 49),
        text(1, 50),
        f"{text(2, 15)} {text(3, 30)} {text(2, 15)}",
        f"{text(2, 15)} {text(3, 29)} {text(2, 15)}",
        " ".join(random.Random(1).choices(generate_words(4, 150), k=200_000)),
    ]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    docs_df = documents(spark, rows)
    scored_df = (
        QualityModel.fit(docs_df, docs_df.limit(0))
        .judge(docs_df)
        .select("doc_id", *QUALITY_COLUMNS)
    )
    assert_rows_equal(
        scored_df,
        [
            (doc_id, *(stats := compute_expected_stats(value)), not stats[-1], 0.0)
            for doc_id, value in rows
        ],
    )


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    docs_df = corpus.with_conflicting_columns(
        documents(spark, [(1, text(1, 60)), (2, text(2, 600))]), "kept"
    )
    model = QualityModel((-0.25,) * 8)
    scored_rows = collect_dicts(model.judge(docs_df, threshold=-0.25))
    corpus.assert_extra_columns_preserved(scored_rows)
    assert all(
        row["kept"] and math.isclose(row["log_ratio"], -0.25) for row in scored_rows
    )
    assert not any(
        row["kept"] for row in collect_dicts(model.judge(docs_df, threshold=-0.24))
    )


def test_log_ratio_matches_reference_ngram_counts(spark):
    def extract_ngrams(value: str) -> list[tuple]:
        pairs = zip([None, *value.split()], value.split())
        return [
            ngram
            for prev_word, word in pairs
            for ngram in ((1, word), (2, prev_word, word), (3, word[-2:]))
        ]

    # Use few enough distinct n-grams to avoid hash bucket collisions.
    texts = [
        " ".join(
            random.Random(n).choices(
                ["good", "food", "bad", "sad"][: 2 + n % 3], k=4000
            )
        )
        for n in range(6)
    ]
    raw_counts, trusted_counts = (
        Counter(ngram for value in subset for ngram in extract_ngrams(value))
        for subset in (texts, texts[:2])
    )
    raw_probs = {
        ngram: (raw_counts[ngram] + 1) / (raw_counts.total() + 2**14)
        for ngram in raw_counts
    }
    num_buckets = 2**14
    smoothed_probs = {
        ngram: (trusted_counts[ngram] + num_buckets * raw_probs[ngram])
        / (trusted_counts.total() + num_buckets)
        for ngram in raw_counts
    }
    expected = [
        sum(
            math.log(smoothed_probs[ngram] / raw_probs[ngram])
            for ngram in extract_ngrams(value)
        )
        / 12_000
        for value in texts
    ]
    docs_df = documents(spark, enumerate(texts))
    scored_df = (
        QualityModel.fit(docs_df, docs_df.filter("doc_id < 2"), num_buckets)
        .judge(docs_df)
        .orderBy("doc_id")
    )
    assert [row["log_ratio"] for row in collect_dicts(scored_df)] == pytest.approx(
        expected, abs=1e-4
    )


def test_separates_low_and_high_quality_held_out_docs(spark, sample):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    model = QualityModel.fit(
        docs_df, labelled_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    scored_df = model.judge(labelled_df.filter("doc_id % 2 = 1")).filter(
        "NOT base_failed"
    )
    assert {
        row for row in collect_sorted_tuples(scored_df.select("quality", "kept"))
    } == {(0, False), (1, True)}
    assert model == QualityModel.fit(
        docs_df.repartition(5), labelled_df.filter("quality = 1 AND doc_id % 2 = 0")
    )


def test_scoring_plan_has_no_python_udfs_or_shuffles(spark, tiny):
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(quality_rules(spark, tiny))
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert_rows_equal(QualityModel.fit(docs_df, docs_df).judge(docs_df), [])
