"""NumPy routines for training and evaluating a hashed maximum-entropy language model on one batch.

The model uses a class-factored softmax (Goodman, 2001): it first predicts one of ``TABLE_WIDTH`` classes,
then one of that class's ``TABLE_WIDTH`` members. Each context feature is hashed, together with the softmax
node being evaluated, to one row of ``TABLE_WIDTH`` weights, so a token reads and updates only a few rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from listing_lake.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    ranges,
)

TABLE_WIDTH = 32
# A cell is a (class, member) pair. Rare words share the first cells, one cell per word family.
CELLS = TABLE_WIDTH * TABLE_WIDTH
FAMILIES = 8 * TABLE_WIDTH
FAMILY_BYTES = 2
# Lookback distances of the context words in each feature: two n-grams and two skip-grams.
FEATURE_OFFSETS = ((1,), (1, 2), (2,), (3,))
TOKENS_PER_STEP = 2048
LEARNING_RATE, WARM_UP = 0.5, 16
# Cap a row's total learning rate within one step so that repetitive text does not cause overshooting.
MAX_RATE_PER_STEP = 2.0

_START, _END = np.uint64(1), np.uint64(2)
_CONTEXT_LENGTH = max(map(max, FEATURE_OFFSETS))
_ONES = np.ones(TABLE_WIDTH, np.float32)


@dataclass(frozen=True)
class Tokens:
    """Word ``hashes`` for a batch of texts, with an end token after each text and per-text ``offsets``.

    A word's family is a hash of its prefix, which is a rough proxy for its language and stem.
    """

    hashes: np.ndarray
    families: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace, lowercasing A-Z. Null texts are treated as empty."""
        words = TokenizedTexts(texts)
        families = (words.hashes(FAMILY_BYTES) & FAMILIES - 1).astype(np.int16)
        ends = words.offsets[1:]
        return cls(
            np.insert(words.hashes(), ends, _END),
            np.insert(families, ends, 0),
            counts_to_offsets(words.counts + 1),
        )

    def contexts(self) -> np.ndarray:
        """Return context hashes with shape (features, tokens). Contexts never cross text boundaries."""
        counts = np.diff(self.offsets)
        positions = ranges(
            counts_to_offsets(counts + _CONTEXT_LENGTH)[:-1] + _CONTEXT_LENGTH, counts
        )
        padded = np.full(len(self.hashes) + _CONTEXT_LENGTH * len(counts), _START)
        padded[positions] = self.hashes
        contexts = np.empty((len(FEATURE_OFFSETS), len(positions)), np.uint64)
        for feature_index, distances in enumerate(FEATURE_OFFSETS):
            contexts[feature_index] = feature_index + 1
            for distance in distances:
                contexts[feature_index] = mix64(
                    contexts[feature_index] * GOLDEN_RATIO_64
                    + padded[positions - distance]
                )
        return contexts


def priors(cell_masses: np.ndarray) -> np.ndarray:
    """Compute unigram log priors in closed form: one row for the classes and one for each class's members."""
    member_masses = cell_masses.reshape(TABLE_WIDTH, TABLE_WIDTH)
    masses = np.vstack([member_masses.sum(axis=1), member_masses])
    with np.errstate(divide="ignore"):
        return np.log(
            masses / np.maximum(masses.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        ).astype(np.float32)


@dataclass(frozen=True)
class Weights:
    """Model parameters: the :func:`priors` and the weight ``table`` that features are hashed into."""

    priors: np.ndarray
    table: np.ndarray

    def _choices(self, contexts: np.ndarray, cells: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, table rows, logits and flat target indices per mini-batch and softmax level."""
        for start in range(0, len(cells), TOKENS_PER_STEP):
            batch = slice(start, start + TOKENS_PER_STEP)
            classes, members = np.divmod(cells[batch], TABLE_WIDTH)
            for node_ids, targets in (
                (np.zeros_like(classes), classes),
                (classes + 1, members),
            ):
                hashes = (
                    contexts[:, batch] + node_ids.astype(np.uint64) * GOLDEN_RATIO_64
                )
                rows = ((hashes >> 32) * len(self.table) >> 32).view(np.int64)
                logits = self.priors.take(node_ids, axis=0)
                for feature_rows in rows:
                    logits += self.table.take(feature_rows, axis=0)
                yield batch, rows, logits, np.arange(
                    len(targets)
                ) * TABLE_WIDTH + targets

    def log_probabilities(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token's cell given its context."""
        log_probs = np.zeros(len(cells))
        for batch, _, logits, target_indices in self._choices(contexts, cells):
            # Transposing lets NumPy reduce the short rows faster and gives every token the same summation order.
            logits_t = np.ascontiguousarray(logits.T)
            max_logits = logits_t.max(axis=0)
            log_probs[batch] += (
                logits.ravel()[target_indices]
                - max_logits
                - np.log(sum(np.exp(logits_t - max_logits)))
            )
        return log_probs

    def descend(
        self, contexts: np.ndarray, cells: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Update the table in place with mini-batch SGD on the tokens' negative log-likelihood.

        ``update_counts`` tracks updates per row; a row's learning rate decays with the square root of its count.
        """
        # View the weights as complex numbers so that each addition updates two at once.
        weight_pairs = self.table.view(np.complex64).ravel()
        for _, rows, logits, target_indices in self._choices(contexts, cells):
            errors = np.exp(
                logits - np.ascontiguousarray(logits.T).max(axis=0)[:, None]
            )
            errors /= -np.einsum("ij,j->i", errors, _ONES)[:, None]
            errors.ravel()[target_indices] += 1
            old_counts = update_counts[rows]
            np.add.at(update_counts, rows.ravel(), 1)
            new_counts = update_counts[rows]
            rates = np.minimum(
                LEARNING_RATE / np.sqrt(new_counts + WARM_UP),
                MAX_RATE_PER_STEP / (new_counts - old_counts),
            )
            for feature_rows, rate in zip(rows, rates.astype(np.float32), strict=True):
                pair_indices = (feature_rows * (TABLE_WIDTH // 2))[:, None] + np.arange(
                    TABLE_WIDTH // 2
                )
                np.add.at(
                    weight_pairs,
                    pair_indices.ravel(),
                    (errors * rate[:, None]).view(np.complex64).ravel(),
                )
