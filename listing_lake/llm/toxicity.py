"""Toxicity scoring with a factorization machine over hashed terms.

Each term is hashed to a row of a fixed-size table holding a weight and a latent vector. Each pair of
terms in a text contributes the dot product of their vectors. This captures interactions that a linear
model cannot: an insult and a group name may be toxic together but harmless separately. A term is a word
or its byte prefix, which approximates a stem. Every row is trainable, but the regularization in
:mod:`factorization` leaves most at 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from listing_lake.llm.factorization import (
    FactorizationMachine,
    PairSearch,
    TermMatrix,
    compute_term_penalties,
)
from listing_lake.llm.rows import add_fields, is_held_out, load_corpus
from listing_lake.llm.words import (
    SPLIT_ON_PUNCTUATION,
    HashSets,
    TokenizedTexts,
    text_udf,
)

STEM_BYTES = (5, 7)
# A term that collides with a toxic one is scored as toxic, so the table has far more rows than a text has terms.
TABLE_BITS = 22
TABLE_SIZE = 1 << TABLE_BITS
N_EPOCHS = 3
VECTOR_INIT_SCALE = 0.1


def _term_sets(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hash table indices of each text's words and stems."""
    words = TokenizedTexts(pc.utf8_lower(texts), SPLIT_ON_PUNCTUATION)
    term_ids = [
        (words.hashes(length) >> 64 - TABLE_BITS).astype(np.int32)
        for length in (None, *STEM_BYTES)
    ]
    term_sets = HashSets.of(
        np.column_stack(term_ids).ravel(), words.offsets * len(term_ids)
    )
    return pa.ListArray.from_arrays(term_sets.offsets.astype(np.int32), term_sets.items)


def _to_term_matrix(term_sets: pa.ListArray | pa.ChunkedArray) -> TermMatrix:
    text_indices = np.repeat(
        np.arange(len(term_sets), dtype=np.int32),
        pc.list_value_length(term_sets).to_numpy(),
    )
    return TermMatrix(
        text_indices, pc.list_flatten(term_sets).to_numpy(), len(term_sets)
    )


def _collect_training_sample(examples: DataFrame) -> tuple[TermMatrix, np.ndarray]:
    """Collect the terms and labels of a bounded sample, in an order independent of partitioning."""
    table = examples.toArrow().sort_by("draw")
    return _to_term_matrix(table["terms"]), table["toxic"].to_numpy().copy()


def _search_pairs(spark: SparkSession, search: PairSearch) -> np.ndarray:
    """Return the terms of all informative pairs, running one task per block of candidates."""
    if not (n_blocks := len(search.blocks())):
        return search.candidates
    broadcast_search = spark.sparkContext.broadcast(search)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id in (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        ):
            yield from (
                pa.record_batch({"term": terms})
                for terms in broadcast_search.value.paired_terms(block_id)
            )

    terms = (
        spark.range(n_blocks, numPartitions=n_blocks)
        .mapInArrow(search_blocks, "term bigint")
        .distinct()
        .toArrow()
    )
    broadcast_search.destroy()
    return np.sort(terms["term"].to_numpy())


def _train(
    term_matrix: TermMatrix,
    labels: np.ndarray,
    rank: int,
    search_pairs: Callable[[PairSearch], np.ndarray],
) -> FactorizationMachine:
    """Train with an active set: each epoch screens all table rows, then optimizes those that can be nonzero."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    initial_params = np.zeros(TABLE_SIZE, np.float32), np.zeros(
        (TABLE_SIZE, rank), np.float32
    )
    model = FactorizationMachine(
        float(np.log(base_rate / (1 - base_rate))), *initial_params
    )
    rng = np.random.default_rng(0)
    penalties = compute_term_penalties(
        term_matrix, base_rate * (1 - base_rate), TABLE_SIZE
    )
    scores = np.full(len(labels), base_rate)
    for epoch in range(N_EPOCHS):
        # Skip the pair search in the first epoch so that pairs only explain the residuals of the linear weights.
        if epoch and rank:
            paired_terms = search_pairs(
                PairSearch.of(term_matrix, labels, scores, TABLE_SIZE)
            )
            model.vectors[paired_terms] += rng.normal(
                0, VECTOR_INIT_SCALE, (len(paired_terms), rank)
            )
        exceeds_penalty = (
            np.abs(term_matrix.sum_by_term(labels - scores, TABLE_SIZE)) > penalties
        )
        active_terms = np.union1d(model.used(), np.flatnonzero(exceeds_penalty))
        active_matrix = term_matrix.among(active_terms, TABLE_SIZE)
        fitted = model.of(active_terms).descend(
            active_matrix, labels, penalties[active_terms]
        )
        model.weights[active_terms], model.vectors[active_terms] = (
            fitted.weights,
            fitted.vectors,
        )
        model = replace(model, bias=fitted.bias)
        scores = fitted.probabilities(active_matrix)
    return model


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the indices of the nonzero table ``rows`` and the ``machine`` restricted to them."""

    rows: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        rank: int = 8,
    ) -> Self:
        """Train on documents whose ``toxic`` value in ``labels`` is 0 or 1. Conflicting labels resolve to 1.

        Up to ``max_examples`` documents are sampled by hash, and their hashed terms are collected to
        the driver for training. Duplicate texts count once. With no examples, such as an empty table,
        every score is 0.5. With a single class, every score is close to that label.
        """
        valid_labels = labels.filter(
            col("toxic").isin(0, 1) & col("doc_id").isNotNull()
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        terms = text_udf(_term_sets, "array<int>")("text").alias("terms")
        examples = labelled_docs.select(
            xxhash64("text", "toxic").alias("draw"), "toxic", terms
        ).dropDuplicates(["draw"])
        model = _train(
            *_collect_training_sample(examples.limit(max_examples)),
            rank,
            partial(_search_pairs, docs.sparkSession),
        )
        return cls(model.used(), model.of(model.used()))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.probabilities(
            _to_term_matrix(_term_sets(texts)).among(self.rows, TABLE_SIZE)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= 0.5``.

        A null or empty text has no terms, so its score depends only on the bias. Rows are scored
        independently: duplicate rows get identical results and empty input gives empty output.
        """

        def score(texts: pa.Array) -> pa.Array:
            scores = self.scores(texts)
            return pa.StructArray.from_arrays(
                [scores, (scores >= 0.5).astype(np.int32)], ["score", "predicted"]
            )

        return add_fields(
            docs,
            text_udf(score, "score double, predicted int")("text"),
            "score",
            "predicted",
        )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, using a model trained without the holdout labels."""
    docs = load_corpus(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = ToxicityModel.fit(
        docs, load_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
