"""Ridge regression on high-dimensional sparse features, represented as named terms.

Spark computes the Gram matrix from co-occurring terms. A matrix that is too large to collect stays
distributed and the solver's matrix-vector products run in Spark, so no term has to be dropped.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat, lit, struct, when

from listing_lake.sources.storage import (
    delete_temp_folder,
    materialize,
    save_intermediate,
)

# Each matrix entry is collected as two indices and a value, so this caps the result at about 16 MB.
MAX_COLLECTED_SUMS = 1_000_000
# The driver and every task hold a name and a few numbers per term, so this caps a model at about 300 MB.
MAX_TERMS = 2_000_000
_ROWS_PER_PRODUCT = 512
_TOLERANCE = 1e-11
# Intercept and target terms added to every row. The NUL prefix sorts them before all other names.
_ONE, _TARGET = "\0one", "\0target"


def term(name: Column, value: Column) -> Column:
    """Build a ``(name, value)`` struct for a row's array of terms."""
    return struct(name.alias("name"), value.cast("double").alias("value"))


@dataclass(frozen=True)
class GramMatrix:
    """The Gram matrix of ``names``, whose first two entries are the intercept and the target.

    ``times`` computes the matrix-vector product. ``totals`` is the matrix's first row and
    ``squares`` is its diagonal.
    """

    names: list[str]
    totals: np.ndarray
    squares: np.ndarray
    times: Callable[[np.ndarray], np.ndarray]

    @property
    def rows(self) -> int:
        """The number of input rows."""
        return round(self.totals[0])

    @property
    def terms(self) -> list[str]:
        """The terms that are non-zero in at least one row."""
        return self.names[2:]

    def _vector(self, effects: Mapping[str, float], target: float) -> np.ndarray:
        return np.array([0, target, *(effects.get(name, 0.0) for name in self.terms)])

    def _centred_times(self, vector: np.ndarray) -> np.ndarray:
        return self.times(vector) - self.totals * (self.totals @ vector) / max(
            self.totals[0], 1
        )

    def solve(self, ridge: float, without: Collection[str] = ()) -> dict[str, float]:
        """Fit each term's coefficient by preconditioned conjugate gradients. The intercept is not penalized."""
        is_used = np.array(
            [False, False, *(name not in without for name in self.terms)]
        )
        preconditioner = 1 / (
            np.maximum(self.squares - self.totals**2 / max(self.totals[0], 1), 0)
            + ridge
        )
        coefficients = np.zeros(len(self.names))
        residual = self._centred_times(self._vector({}, 1)) * is_used
        direction = preconditioner * residual
        initial_norm_sq = norm_sq = residual @ direction
        for _ in range(10 * len(self.names)):
            if norm_sq <= initial_norm_sq * _TOLERANCE**2:
                break
            matvec_result = (
                self._centred_times(direction) + ridge * direction
            ) * is_used
            step_size = norm_sq / (direction @ matvec_result)
            coefficients = coefficients + step_size * direction
            residual = residual - step_size * matvec_result
            prev_norm_sq = norm_sq
            norm_sq = residual @ (preconditioner * residual)
            direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
        return dict(zip(self.terms, coefficients[2:].tolist(), strict=True))

    def squared_error(self, effects: Mapping[str, float]) -> float:
        """Return the sum of squared mean-centred residuals for the coefficients in ``effects``."""
        vector = self._vector(effects, -1)
        return float(vector @ self._centred_times(vector))


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_PRODUCT):
            chunk = batch["terms"].slice(start, _ROWS_PER_PRODUCT)
            names, values = chunk.flatten().flatten()
            encoded = names.dictionary_encode()
            design_matrix = np.zeros((len(chunk), len(encoded.dictionary)))
            design_matrix[
                np.repeat(np.arange(len(chunk)), pc.list_value_length(chunk)),
                encoded.indices,
            ] = values
            products = design_matrix.T @ design_matrix
            left, right = np.nonzero(products)
            decode = encoded.dictionary.take
            yield pa.record_batch(
                {
                    "left": decode(left),
                    "right": decode(right),
                    "sum": products[left, right],
                }
            )


def _make_distributed_matvec(
    entries_df: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a matrix-vector product over a distributed COO matrix; each call collects one value per term."""

    def matvec(vector: np.ndarray) -> np.ndarray:
        broadcast_vector = entries_df.sparkSession.sparkContext.broadcast(vector)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                products = (
                    batch["sum"].to_numpy()
                    * broadcast_vector.value[batch["right"].to_numpy()]
                )
                yield pa.record_batch({"left": batch["left"], "sum": products})

        row_sums = (
            entries_df.mapInArrow(multiply, "left int, sum double")
            .groupBy("left")
            .sum("sum")
            .toArrow()
        )
        broadcast_vector.destroy()
        return np.bincount(row_sums[0].to_numpy(), row_sums[1].to_numpy(), len(vector))

    return matvec


def _make_local_matvec(entries: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    left, right, sums = (entries[name].to_numpy() for name in ("left", "right", "sum"))
    return lambda vector: np.bincount(left, sums * vector[right], len(vector))


def compute_gram_matrix(rows: DataFrame, terms: Column, target: Column) -> GramMatrix:
    """Compute the Gram matrix of a :func:`term` array (distinct names, finite values) and a finite target."""
    augmented_terms = concat(
        array(term(lit(_ONE), lit(1)), term(lit(_TARGET), target)), terms
    )
    partial_sums_df = rows.select(augmented_terms.alias("terms")).mapInArrow(
        _sum_products, "left string, right string, sum double"
    )
    entries = save_intermediate(
        partial_sums_df.groupBy("left", "right").agg(F.sum("sum").alias("sum"))
    )
    right_terms = lit(_ONE), col("left")
    stat_exprs = (
        F.sum(when(col("right") == right_term, col("sum")).otherwise(0.0))
        for right_term in right_terms
    )
    term_stats = (
        entries.rows.groupBy("left").agg(*stat_exprs).limit(MAX_TERMS + 1).toArrow()
    )
    if term_stats.num_rows > MAX_TERMS:
        raise ValueError(f"the rows have more than {MAX_TERMS} different terms")
    names = sorted({_ONE, _TARGET, *term_stats["left"].to_pylist()})
    term_indices = pc.index_in(term_stats["left"], pa.array(names)).to_numpy()
    totals, squares = (
        np.bincount(term_indices, term_stats[column].to_numpy(), len(names))
        for column in (1, 2)
    )
    broadcast_names = rows.sparkSession.sparkContext.broadcast(pa.array(names))

    def index_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = {
                side: pc.index_in(batch[side], broadcast_names.value)
                for side in ("left", "right")
            }
            yield pa.record_batch(indices | {"sum": batch["sum"]})

    indexed_df = entries.rows.mapInArrow(index_terms, "left int, right int, sum double")
    fits_on_driver = entries.count <= MAX_COLLECTED_SUMS
    matvec = (
        _make_local_matvec(indexed_df.toArrow())
        if fits_on_driver
        else _make_distributed_matvec(materialize(indexed_df))
    )
    delete_temp_folder(rows.sparkSession, entries.path)
    return GramMatrix(names, totals, squares, matvec)


def sum_of_effects(
    spark: SparkSession, names: Column, effects: Mapping[str, float]
) -> Column:
    """Sum the coefficients of an array of term names; names missing from ``effects`` contribute zero."""
    broadcast_model = spark.sparkContext.broadcast(
        (pa.array(effects.keys(), pa.string()), np.array([*effects.values(), 0.0]))
    )

    def sum_coefficients(name_lists: pa.Array) -> pa.Array:
        vocabulary, coefficients = broadcast_model.value
        term_indices = (
            pc.index_in(name_lists.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        row_indices = np.repeat(
            np.arange(len(name_lists)), pc.list_value_length(name_lists)
        )
        return pa.array(
            np.bincount(row_indices, coefficients[term_indices], len(name_lists)),
            pa.float64(),
        )

    return arrow_udf(sum_coefficients, "double")(names)
