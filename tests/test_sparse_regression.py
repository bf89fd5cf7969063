from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from listing_lake.operators import sparse_regression
from listing_lake.operators.sparse_regression import term, compute_gram_matrix
from listing_lake.sources.literals import create_local_df


@pytest.mark.parametrize("bound", [10, 1000])
def test_fit_matches_numpy_and_respects_driver_collect_limit(spark, monkeypatch, bound):
    rows = [
        (list(pair), float(n * n % 7))
        for n, pair in enumerate(combinations("abcdef", 2))
    ]
    df = create_local_df(spark, rows, "tags array<string>, y double")
    collected = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        collected.append(original_to_arrow(self))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(sparse_regression, "MAX_COLLECTED_SUMS", bound, raising=False)
    gram = compute_gram_matrix(
        df, transform("tags", lambda tag: term(tag, lit(1))), col("y")
    )
    coefs = gram.solve(1.0)

    x, y = np.array(
        [[name in tags for name in "abcdef"] for tags, _ in rows], float
    ), np.array([y for _, y in rows])
    x, y = x - x.mean(axis=0), y - y.mean()
    expected_coefs = np.linalg.solve(x.T @ x + np.eye(6), x.T @ y)
    assert gram.rows == 15 and coefs == pytest.approx(
        dict(zip("abcdef", expected_coefs))
    )
    assert gram.squared_error(coefs) == pytest.approx(
        ((y - x @ expected_coefs) ** 2).sum()
    )
    assert max(map(len, collected)) <= bound


def test_empty_input(spark):
    df = create_local_df(spark, [], "tags array<string>, y double")
    gram = compute_gram_matrix(
        df, transform("tags", lambda tag: term(tag, lit(1))), col("y")
    )
    assert (gram.rows, gram.solve(1.0), gram.squared_error({})) == (0, {}, 0)
