"""Fixed-effects least squares (one intercept per group), for any number of rows and groups.

MLlib would need a dummy feature for every group. Here the cross-products are centred on the group
means (the within transformation), so the size of the system depends only on the number of features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, lit, posexplode

# Eigenvalues of the scaled system at or below this threshold are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class ScatterMatrix:
    """Cross-products of the features and the target (last), centred on their group means."""

    products: np.ndarray
    magnitudes: np.ndarray
    rows: int

    def solve(
        self, feature_indices: Sequence[int] | None = None, ridge: float = 0.0
    ) -> np.ndarray:
        """Return the coefficients, zero outside ``feature_indices``. Ties go to the minimum scaled norm."""
        coefficients = np.zeros(len(self.products) - 1)
        feature_indices = (
            np.arange(len(coefficients))
            if feature_indices is None
            else np.array(feature_indices, dtype=int)
        )
        scale = self.magnitudes[feature_indices]
        normal_matrix = self.products[
            np.ix_(feature_indices, feature_indices)
        ] + ridge * np.eye(len(feature_indices))
        eigvals, eigvecs = np.linalg.eigh(normal_matrix / np.outer(scale, scale))
        eigvecs = eigvecs[:, eigvals > _NOISE_TOLERANCE]
        eigvals = eigvals[eigvals > _NOISE_TOLERANCE]
        projected_rhs = eigvecs.T @ (self.products[feature_indices, -1] / scale)
        coefficients[feature_indices] = eigvecs @ (projected_rhs / eigvals) / scale
        return coefficients

    def squared_error(self, coefficients: np.ndarray) -> float:
        """Return the residual sum of squares for the given coefficients."""
        weights = np.append(-coefficients, 1.0)
        return float(weights @ self.products @ weights)


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights, *columns = (column.to_numpy() for column in batch.columns)
        values = np.array(columns)
        observation_weights = np.maximum(weights, 0)
        sums = [
            ((values * weights) @ values.T).ravel(),
            np.square(values) @ observation_weights,
            [observation_weights.sum()],
        ]
        yield pa.record_batch({"sums": [np.concatenate(sums)]})


def compute_scatter_matrix(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    within: Sequence[str] = (),
) -> ScatterMatrix:
    """Compute the within-group scatter matrix of finite, non-null columns. Scans ``df`` twice.

    Each group's mean is appended as an extra row weighted by the negative group size, which
    centres the sums without a join.
    """
    columns = {
        f"_x{i}": col.cast("double") for i, col in enumerate([*features, target])
    }
    df = df.select(*within, *(col.alias(name) for name, col in columns.items()))
    means_df = df.groupBy(*within).agg(
        (-count("*")).cast("double").alias("_weight"),
        *(avg(name).alias(name) for name in columns),
    )
    weighted_df = df.select(lit(1.0).alias("_weight"), *columns).unionByName(
        means_df.filter("_weight < 0").drop(*within)
    )
    partial_sums_df = weighted_df.mapInArrow(
        _sum_products, "sums array<double>"
    ).select(posexplode("sums"))
    num_cols = len(columns)
    sums = np.zeros(num_cols * num_cols + num_cols + 1)
    for position, total in partial_sums_df.groupBy("pos").sum("col").collect():
        sums[position] = total
    magnitudes = np.sqrt(sums[num_cols * num_cols : -1])
    return ScatterMatrix(
        products=sums[: num_cols * num_cols].reshape(num_cols, num_cols),
        magnitudes=np.where(magnitudes > 0, magnitudes, 1.0),
        rows=int(sums[-1]),
    )


def linear_combination(features: Sequence[Column], coefficients: np.ndarray) -> Column:
    """Return the weighted sum of the features."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, coefficients, strict=True)
    )
    return sum(terms, lit(0.0))
