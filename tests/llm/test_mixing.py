import math
from collections import Counter

import numpy as np
import pytest
import xxhash

from listing_lake.llm.mixing import poisson_quantile, repetition_rates, replicate
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, collect_dicts

SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("mean", [0.01, 1.0, 7.5, 900.0, 1e6])
def test_quantiles_match_poisson_mean_and_variance(mean):
    counts = poisson_quantile((np.arange(200_000) + 0.5) / 200_000, mean)
    assert counts.mean() == pytest.approx(
        mean, rel=1e-3
    ) and counts.var() == pytest.approx(mean, rel=1e-2)


def test_quantile_steps_to_one_at_probability_of_zero_copies():
    p_zero = math.exp(-2)
    assert poisson_quantile(
        np.array([0, p_zero - 1e-9, p_zero + 1e-9]), 2.0
    ).tolist() == [0, 0, 1]


def test_rates_follow_weights_or_temperature(spark):
    docs_df = documents(
        spark,
        [(1, "x" * 90, "a"), (2, "x" * 10, None), (3, None, "hollow"), (4, "", "a")],
        SCHEMA,
    )
    assert_rows_equal(
        repetition_rates(docs_df), [("a", 90, 75.0, 75 / 90), (None, 10, 25.0, 2.5)]
    )
    weighted_rates_df = repetition_rates(
        docs_df, {None: 1, "hollow": 5, "absent": 2}, total_characters=40
    )
    assert_rows_equal(weighted_rates_df, [("a", 90, 0.0, 0.0), (None, 10, 40.0, 4.0)])
    with pytest.raises(ValueError):
        repetition_rates(docs_df, {"a": -1})


def test_source_shares_match_weights_and_order_is_independent_of_partitioning(spark):
    sources = ["hot"] * 6000 + [None] * 1500 + ["rare"] * 3 + ["unwanted"] * 50
    docs_df = documents(
        spark, [(n, "0123456789", source) for n, source in enumerate(sources)], SCHEMA
    )
    weights = {"hot": 0.2, None: 0.5, "rare": 0.3}
    rates_df = repetition_rates(docs_df, weights)
    mixed_rows = collect_dicts(replicate(docs_df, rates_df))
    shares = {
        source: count / len(sources)
        for source, count in Counter(row["source"] for row in mixed_rows).items()
    }
    assert shares == pytest.approx(weights, abs=0.03)
    assert [row["shuffle_key"] for row in mixed_rows] == sorted(
        row["shuffle_key"] for row in mixed_rows
    )
    counts = Counter(row["doc_id"] for row in mixed_rows)
    assert {(row["doc_id"], row["copy"]) for row in mixed_rows} == {
        (n, copy) for n in counts for copy in range(counts[n])
    }
    assert (
        collect_dicts(replicate(docs_df.repartition(7), rates_df))
        == mixed_rows
        != collect_dicts(replicate(docs_df, rates_df, seed=1))
    )


def test_copy_counts_match_inverse_cdf_and_ties_break_deterministically(spark):
    def compute_expected_copies(doc_id: int, value: str, mean: float) -> int:
        digest = 42
        for part in (bytes(4), doc_id.to_bytes(8, "little"), value.encode()):
            digest = xxhash.xxh64_intdigest(part, digest)
        remaining_mass = (
            xxhash.xxh64_intdigest(digest.to_bytes(8, "little"), 42) >> 11
        ) / 2**53
        count = 0
        while (
            remaining_mass := remaining_mass
            - math.exp(-mean) * mean**count / math.factorial(count)
        ) >= 0:
            count += 1
        return count

    rows = [
        (n, f"text {n}", "ab"[n % 2], tiebreaker)
        for n in range(300)
        for tiebreaker in "yzx"
    ]
    means = {"a": 0.4, "b": 3.5}
    rates_df = documents(
        spark,
        [(*pair, 1.0) for pair in means.items()],
        "source string, rate double, target double",
    )
    mixed_rows = collect_dicts(
        replicate(documents(spark, rows, f"{SCHEMA}, twin string"), rates_df)
    )
    expected = Counter(
        {
            doc_id: 3 * compute_expected_copies(doc_id, value, means[source])
            for doc_id, value, source, _ in rows
        }
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == expected
    assert "".join(row["twin"] for row in mixed_rows) == "xyz" * (len(mixed_rows) // 3)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, "text", "a"),
        (1, None, "a"),
        (2, "x" * 100_000, "a"),
        (3, "twice", "a"),
        (3, "twice", "a"),
    ]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows, SCHEMA), "copy")
    mixed_rows = collect_dicts(
        replicate(docs_df, repetition_rates(docs_df, total_characters=2_000_000))
    )
    corpus.assert_extra_columns_preserved(mixed_rows)
    assert {row["doc_id"] for row in mixed_rows} == {None, 1, 2, 3}
    assert set(
        Counter(row["copy"] for row in mixed_rows if row["doc_id"] == 3).values()
    ) == {2}
    assert_rows_equal(
        replicate(docs_df.limit(0), repetition_rates(docs_df.limit(0))), []
    )
