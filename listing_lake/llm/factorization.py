"""NumPy routines for a sparse factorization machine (Rendle, 2010) over binary term features.

A long text has thousands of rare terms and millions of term pairs. If each could overfit slightly, noise
would dominate the few informative ones. Each weight therefore has a sparsity penalty that grows with its
term's gradient noise, and stays 0 until its gradient exceeds that penalty. Latent vectors also start at 0,
where their gradient vanishes; a pair's vectors get nonzero values only once the residuals of the texts
with both terms show a statistically significant bias.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

# L1 penalty on a weight near 0: a constant plus a multiple of its gradient's standard deviation.
BASE_PENALTY, NOISE_PENALTY = 0.5, 3.0
# The penalty halves at this weight, so informative terms get little shrinkage.
PENALTY_KNEE = 0.005
WEIGHT_DECAY, VECTOR_DECAY = 0.01, 0.5
# Minimum z-score for a pair. One pair in 500 million reaches it by chance.
MIN_PAIR_EVIDENCE = 6.0
STEPS, LEARNING_RATE = 150, 0.2
OCCURRENCES_PER_STEP = 1 << 19
TERMS_PER_BLOCK, TEXTS_PER_BLOCK = 1024, 2048


@dataclass(frozen=True)
class TermMatrix:
    """Sparse binary document-term matrix with ``n_texts`` rows, in coordinate (COO) format sorted by text."""

    texts: np.ndarray
    terms: np.ndarray
    n_texts: int

    def among(self, term_ids: np.ndarray, table_size: int) -> Self:
        """Select the given terms and reindex them by their position in ``term_ids``."""
        new_ids = np.full(table_size, -1, np.int32)
        new_ids[term_ids] = np.arange(len(term_ids))
        mask = np.concatenate(
            [new_ids[self.terms[chunk]] >= 0 for chunk in self._steps()]
        )
        return replace(self, texts=self.texts[mask], terms=new_ids[self.terms[mask]])

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-term ``values`` over the terms in each text."""
        return np.bincount(self.texts, values[self.terms], self.n_texts)

    def sum_by_term(self, values: np.ndarray, table_size: int) -> np.ndarray:
        """Sum the per-text ``values`` over the texts that contain each term."""
        sums = np.zeros(table_size)
        for chunk in self._steps():
            np.add.at(sums, self.terms[chunk], values[self.texts[chunk]])
        return sums

    def _steps(self) -> Iterator[slice]:
        """Slice the entries into chunks to limit memory, since NumPy would upcast the whole index array at once."""
        starts = range(0, len(self.terms) + 1, OCCURRENCES_PER_STEP)
        return (slice(start, start + OCCURRENCES_PER_STEP) for start in starts)

    def dense(self, start_row: int) -> np.ndarray:
        """Return the block of texts from ``start_row`` as a dense matrix, with 1 where a text contains a term."""
        entries = slice(
            *np.searchsorted(self.texts, [start_row, start_row + TEXTS_PER_BLOCK])
        )
        block = np.zeros(
            (min(self.n_texts - start_row, TEXTS_PER_BLOCK), self.terms.max() + 1),
            np.float32,
        )
        block[self.texts[entries] - start_row, self.terms[entries]] = 1
        return block


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a global ``bias``, plus a linear weight and a latent vector for each term."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def used(self) -> np.ndarray:
        """Return the ids of the terms with any nonzero parameter."""
        return np.flatnonzero((self.weights != 0) | self.vectors.any(axis=1))

    def of(self, term_ids: np.ndarray) -> Self:
        """Return the model restricted to the given terms."""
        return replace(
            self,
            weights=self.weights[term_ids].astype(float),
            vectors=self.vectors[term_ids].astype(float),
        )

    def _pairs(
        self, found: TermMatrix
    ) -> tuple[np.ndarray, TermMatrix, list[np.ndarray]]:
        """Return the terms with a nonzero vector, their submatrix, and the per-text sums for each latent dimension."""
        pair_terms = np.flatnonzero(self.vectors.any(axis=1))
        submatrix = found.among(pair_terms, len(self.weights))
        return (
            pair_terms,
            submatrix,
            [submatrix.sum_by_text(values) for values in self.vectors[pair_terms].T],
        )

    def probabilities(self, found: TermMatrix) -> np.ndarray:
        """Predict each text's probability, computing pairwise interactions with the square-of-sums identity."""
        pair_terms, submatrix, sums = self._pairs(found)
        interactions = (
            sum(np.square(sums))
            - submatrix.sum_by_text(np.square(self.vectors[pair_terms]).sum(axis=1))
        ) / 2
        return np.exp(
            -np.logaddexp(
                0, -(self.bias + found.sum_by_text(self.weights) + interactions)
            )
        )

    def descend(
        self, found: TermMatrix, labels: np.ndarray, penalties: np.ndarray
    ) -> Self:
        """Minimize the regularized logistic loss with proximal RMSProp and linear learning rate decay."""
        model, mean_sq_grad = self, 0
        for step in range(STEPS):
            errors, (pair_terms, submatrix, sums) = model.probabilities(
                found
            ) - labels, model._pairs(found)
            parameters = np.column_stack([model.weights, model.vectors])
            gradient = parameters * [WEIGHT_DECAY, *[VECTOR_DECAY] * len(sums)]
            gradient[:, 0] += found.sum_by_term(errors, len(parameters))
            for dim, text_sums in enumerate(sums, 1):
                self_interaction = parameters[pair_terms, dim] * submatrix.sum_by_term(
                    errors, len(pair_terms)
                )
                gradient[pair_terms, dim] += (
                    submatrix.sum_by_term(errors * text_sums, len(pair_terms))
                    - self_interaction
                )
            mean_sq_grad += (gradient**2 - mean_sq_grad) / min(step + 1, 10)
            learning_rate = LEARNING_RATE * (1 - step / STEPS)
            step_sizes = learning_rate / (np.sqrt(mean_sq_grad) + 1e-6)
            updated = parameters - step_sizes * gradient
            shrinkage = (
                step_sizes[:, 0]
                * penalties
                / (1 + np.abs(model.weights) / PENALTY_KNEE)
            )
            weights = np.sign(updated[:, 0]) * np.maximum(
                np.abs(updated[:, 0]) - shrinkage, 0
            )
            bias = model.bias - errors.sum() / (np.abs(errors).sum() + 1)
            model = FactorizationMachine(float(bias), weights, updated[:, 1:])
        return model


def compute_term_penalties(
    found: TermMatrix, label_variance: float, table_size: int
) -> np.ndarray:
    """Compute each term's sparsity penalty for the given label variance."""
    variances = found.sum_by_term(
        np.full(found.n_texts, label_variance), table_size
    ).astype(np.float32)
    return BASE_PENALTY + NOISE_PENALTY * np.sqrt(variances)


@dataclass(frozen=True)
class PairSearch:
    """Search for term pairs whose texts have significantly biased residuals (``errors``), given their ``variances``."""

    candidates: np.ndarray
    found: TermMatrix
    errors: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(
        cls,
        found: TermMatrix,
        labels: np.ndarray,
        probabilities: np.ndarray,
        table_size: int,
    ) -> Self:
        """Build the search, pruning most terms with a per-term Cauchy-Schwarz bound on the z-score of their pairs."""
        errors = labels - probabilities
        variances = np.maximum(errors**2, probabilities * (1 - probabilities)) + 1e-12
        candidates = np.flatnonzero(
            found.sum_by_term(errors**2 / variances, table_size) >= MIN_PAIR_EVIDENCE**2
        )
        return cls(
            candidates,
            found.among(candidates, table_size),
            np.float32(errors),
            np.float32(variances),
        )

    def blocks(self) -> list[np.ndarray]:
        """Split the candidate indices into blocks of at most ``TERMS_PER_BLOCK``."""
        indices = np.arange(len(self.candidates))
        return [
            indices[start : start + TERMS_PER_BLOCK]
            for start in range(0, len(indices), TERMS_PER_BLOCK)
        ]

    def _evidence(
        self, left_matrix: TermMatrix, right_matrix: TermMatrix
    ) -> np.ndarray:
        sums = variances = 0
        for start in range(0, self.found.n_texts, TEXTS_PER_BLOCK):
            left = left_matrix.dense(start).T
            right = right_matrix.dense(start)
            rows = slice(start, start + TEXTS_PER_BLOCK)
            sums = sums + left * self.errors[rows] @ right
            variances = variances + left * self.variances[rows] @ right
        return np.abs(sums) / np.sqrt(variances + 1e-12)

    def paired_terms(self, block_index: int) -> Iterator[np.ndarray]:
        """Yield the terms of all significant pairs within the given block, or between it and a later block."""
        block, *later_blocks = self.blocks()[block_index:]
        block_matrix = self.found.among(block, len(self.candidates))
        for other in (block, *later_blocks):
            z_scores = self._evidence(
                block_matrix, self.found.among(other, len(self.candidates))
            )
            is_significant = (z_scores >= MIN_PAIR_EVIDENCE) & (block[:, None] < other)
            yield self.candidates[
                np.union1d(
                    block[is_significant.any(axis=1)], other[is_significant.any(axis=0)]
                )
            ]
