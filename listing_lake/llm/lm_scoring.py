"""Text scoring with a hashed maximum-entropy language model trained on the full corpus in Spark.

A token's probability is P(class) * P(member | class) * P(token | cell), where a cell is a (class,
member) pair. The first two factors depend on n-gram and skip-gram features; see :mod:`maxent`. The most
frequent words get dedicated cells. All others share cells in proportion to their smoothed counts, which
are kept in a DataFrame for the full vocabulary. All out-of-vocabulary (OOV) words map to one token, so
the probabilities sum to 1.

Training uses iterative parameter mixing (McDonald et al., 2010). In each round, every task runs SGD on
its own shard of the texts, and each weight row's deltas are averaged over the shards that updated it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from listing_lake.llm.maxent import (
    CELLS,
    FAMILIES,
    TABLE_WIDTH,
    Tokens,
    Weights,
    priors,
)
from listing_lake.llm.rows import (
    join_results,
    is_held_out,
    checkpoint_rows,
    load_corpus,
    release,
    row_key,
)
from listing_lake.llm.words import iter_text_slices
from listing_lake.operators.joins import skew_join

# Additive smoothing applied to every token count, including the OOV token's.
SMOOTHING = 0.5
# The weight table grows with the square root of the number of training tokens.
ROWS_PER_ROOT_TOKEN, MIN_ROWS = 24, 1 << 14
ROWS_PER_BLOCK = 1024
# Each shard emits a full table of deltas, so give it roughly as many bytes of text as that table has.
SHARD_TOKENS_PER_ROW = 16
# Split even a small corpus into a few shards, provided each gets enough training tokens.
FEW_SHARDS, MIN_SHARD_TOKENS = 6, 100_000
SHARDS_PER_SUM = 256

_UNSEEN_CELL = FAMILIES
_DELTA_SCHEMA = "block int, shard int, change binary, shards binary"
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, base_score double, score double, "
    "rare array<struct<token: bigint, if_unseen: float>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``tokens`` and their ``counts`` in descending order, plus each cell's smoothed count."""

    tokens: np.ndarray
    counts: np.ndarray
    cell_masses: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank (-1 if not in the lexicon) and its cell, assuming it was seen in training."""
        ranks = self._index.get_indexer(tokens.hashes.view(np.int64))
        dedicated_cells = _UNSEEN_CELL + 1 + ranks
        return ranks, np.where(
            (ranks >= 0) & (dedicated_cells < CELLS), dedicated_cells, tokens.families
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_slices = [
            Tokens.of(batch["text"][text_slice])
            for text_slice in iter_text_slices(batch["text"])
        ]
        codes, unique_hashes = pd.factorize(
            np.concatenate([tokens.hashes.view(np.int64) for tokens in token_slices])
        )
        families = np.empty(len(unique_hashes), np.int16)
        families[codes] = np.concatenate([tokens.families for tokens in token_slices])
        yield pa.record_batch(
            {"token": unique_hashes, "family": families, "n": np.bincount(codes)}
        )


def _build_lexicon(counts: DataFrame, size: int) -> Lexicon:
    """Collect the ``size`` most frequent tokens, or more if needed to fill the dedicated cells."""
    n_dedicated = CELLS - _UNSEEN_CELL - 1
    top_tokens = (
        counts.orderBy(desc("n"), "token").limit(max(size, n_dedicated)).toArrow()
    )
    tokens, families, token_counts = (
        column.to_numpy() for column in top_tokens.columns
    )
    masses = np.zeros(CELLS)
    for family, mass in (
        counts.groupBy("family").agg(F.sum("n") + SMOOTHING * count("*")).collect()
    ):
        masses[family] = mass
    dedicated_masses = token_counts[:n_dedicated] + SMOOTHING
    np.subtract.at(masses, families[:n_dedicated], dedicated_masses)
    masses[_UNSEEN_CELL : _UNSEEN_CELL + 1 + len(dedicated_masses)] = (
        SMOOTHING,
        *dedicated_masses,
    )
    return Lexicon(tokens, token_counts, masses)


def _average_deltas(changes: pa.Table) -> pa.Table:
    """Average one block's deltas across a group of shards, counting only the shards that updated each row."""
    total = np.zeros((ROWS_PER_BLOCK, TABLE_WIDTH))
    total_shard_counts = np.zeros(ROWS_PER_BLOCK, np.int32)
    for row in changes.sort_by("shard").to_pylist():
        shard_counts = np.frombuffer(row["shards"], np.int32)
        total += (
            np.frombuffer(row["change"], np.float16).reshape(total.shape)
            * shard_counts[:, None]
        )
        total_shard_counts += shard_counts
    mean = (total / np.maximum(total_shard_counts, 1)[:, None]).astype(np.float16)
    keys = {"block": changes["block"][:1], "shard": changes["sum"][:1]}
    return pa.table(
        keys | {"change": [mean.tobytes()], "shards": [total_shard_counts.tobytes()]}
    )


def _train_round(
    texts: DataFrame, n_shards: int, weights: Weights, lexicon: Broadcast
) -> Weights:
    """Run one training round on ``text``, partitioned and sorted by ``draw``, and return the new weights."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights = broadcast_weights.value
        shard = None
        local_weights = Weights(initial_weights.priors, initial_weights.table.copy())
        update_counts = np.zeros(len(initial_weights.table), np.int64)
        for batch in batches:
            shard = batch["shard"][:1]
            for tokens in (
                Tokens.of(batch["text"][text_slice])
                for text_slice in iter_text_slices(batch["text"])
            ):
                local_weights.descend(
                    tokens.contexts(), lexicon.value.look_up(tokens)[1], update_counts
                )
        for block in np.unique(np.flatnonzero(update_counts) // ROWS_PER_BLOCK):
            rows = slice(block * ROWS_PER_BLOCK, (block + 1) * ROWS_PER_BLOCK)
            delta = (
                (local_weights.table[rows] - initial_weights.table[rows])
                .astype(np.float16)
                .tobytes()
            )
            updated_mask = (update_counts[rows] > 0).astype(np.int32).tobytes()
            yield pa.record_batch(
                {
                    "block": np.int32([block]),
                    "shard": shard,
                    "change": [delta],
                    "shards": [updated_mask],
                }
            )

    partitioned = texts.withColumn(
        "shard", pmod(F.hash("draw"), lit(n_shards))
    ).repartitionById(n_shards, "shard")
    deltas = partitioned.sortWithinPartitions("draw").mapInArrow(
        train_partition, _DELTA_SCHEMA
    )
    while n_shards > 1:
        bucketed_deltas = deltas.withColumn(
            "sum", floor(col("shard") / SHARDS_PER_SUM).cast("int")
        )
        deltas = bucketed_deltas.groupBy("block", "sum").applyInArrow(
            _average_deltas, _DELTA_SCHEMA
        )
        n_shards = math.ceil(n_shards / SHARDS_PER_SUM)
    mean_deltas = checkpoint_rows(deltas.select("block", "change"))
    table = weights.table.copy()
    for block, delta in mean_deltas.rows.collect():
        table.reshape(-1, ROWS_PER_BLOCK * TABLE_WIDTH)[block] += np.frombuffer(
            delta, np.float16
        )
    release(mean_deltas)
    broadcast_weights.destroy()
    return Weights(weights.priors, table)


def _score_slice(texts: pa.Array, weights: Weights, lexicon: Lexicon) -> pa.StructArray:
    """Compute partial scores per text, omitting the smoothed counts of ``rare`` tokens not in the lexicon.

    A rare token is scored in its family's cell. ``if_unseen`` is the correction to add if it is OOV.
    """
    tokens = Tokens.of(texts)
    ranks, cells = lexicon.look_up(tokens)
    is_common = ranks >= 0
    rare_indices = np.flatnonzero(ranks < 0)
    cells[lexicon.cell_masses[cells] == 0] = _UNSEEN_CELL
    contexts = tokens.contexts()

    def compute_unit_log_probs(contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return weights.log_probabilities(contexts, cells) / math.log(10) - np.log10(
            lexicon.cell_masses[cells]
        )

    scores = compute_unit_log_probs(contexts, cells)
    oov_corrections = (
        compute_unit_log_probs(
            contexts[:, rare_indices], np.full(len(rare_indices), _UNSEEN_CELL)
        )
        - scores[rare_indices]
    )
    log_counts = np.zeros(len(ranks))
    log_counts[is_common] = np.log10(lexicon.counts[ranks[is_common]] + SMOOTHING)
    per_token = (
        is_common.astype(np.int64),
        log_counts - math.log10(lexicon.cell_masses.sum()),
        log_counts + scores,
    )
    sums = (np.add.reduceat(values, tokens.offsets[:-1]) for values in per_token)
    rare_fields = [
        tokens.hashes[rare_indices].view(np.int64),
        oov_corrections.astype(np.float32),
    ]
    offsets = np.searchsorted(rare_indices, tokens.offsets).astype(np.int32)
    rare_tokens = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(rare_fields, ["token", "if_unseen"])
    )
    return pa.StructArray.from_arrays(
        [np.diff(tokens.offsets), *sums, rare_tokens], [*_SCORE_COLUMNS, "rare"]
    )


@dataclass(frozen=True)
class MaxEntModel:
    """Language model holding the ``counts`` of all ``train_tokens``, the broadcast lexicon and the weights."""

    counts: DataFrame
    train_tokens: int
    lexicon: Lexicon
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rounds: int = 3,
        max_rows: int = 1 << 19,
        common_tokens: int = 1 << 19,
    ) -> Self:
        """Count all tokens and train the model, using each text in exactly one of the ``rounds``.

        ``max_rows`` (128 bytes each) and ``common_tokens`` (16 bytes each) cap the broadcast size.
        Neither limit drops features or words: features share rows, and rarer words are looked up with
        a join. Sharding and sort order use a row hash, so the model does not depend on how ``docs`` is
        partitioned. Duplicate rows are not removed, and frequency ties are broken by the smaller hash.
        Empty input produces a model in which every token is OOV and therefore has probability 1.
        """
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token bigint, family smallint, n bigint"
        )
        counts = checkpoint_rows(
            partial_counts.groupBy("token", "family").agg(F.sum("n").alias("n")),
            total=F.sum("n"),
        )
        n_tokens = counts.metrics["total"] or 0
        lexicon = _build_lexicon(counts.rows, common_tokens)

        n_blocks = math.ceil(
            min(max(ROWS_PER_ROOT_TOKEN * math.sqrt(n_tokens), MIN_ROWS), max_rows)
            / ROWS_PER_BLOCK
        )
        weights = Weights(
            priors(lexicon.cell_masses),
            np.zeros((n_blocks * ROWS_PER_BLOCK, TABLE_WIDTH), np.float32),
        )
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
        hashed_docs = docs.select("text", xxhash64("doc_id", "text").alias("draw"))
        for round_index in range(rounds):
            n_full_shards = math.ceil(
                n_tokens / rounds / (SHARD_TOKENS_PER_ROW * len(weights.table))
            )
            n_shards = max(
                n_full_shards,
                min(n_tokens // rounds // MIN_SHARD_TOKENS, FEW_SHARDS),
                1,
            )
            weights = _train_round(
                hashed_docs.where(pmod("draw", lit(rounds)) == round_index),
                n_shards,
                weights,
                broadcast_lexicon,
            )
        broadcast_lexicon.destroy()
        return cls(counts.rows.drop("family"), n_tokens, lexicon, weights)

    def _partial_scores(self, text: Column) -> Column:
        broadcast_model = self.counts.sparkSession.sparkContext.broadcast(
            (self.weights, self.lexicon)
        )

        def score(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _score_slice(texts[text_slice], *broadcast_model.value)
                    for text_slice in iter_text_slices(texts)
                ]
            )

        return arrow_udf(score, _PARTIAL_SCORE_SCHEMA)(text)

    def scores(self, docs: DataFrame, key: Column) -> DataFrame:
        """Return ``key``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the full text, including its end token. ``base_score`` is
        the unigram baseline from the smoothed counts alone. A null or empty text consists of just the
        end token. Empty input produces empty output.
        """
        partial_scores = docs.select(
            key.alias("key"), self._partial_scores(col("text")).alias("partial")
        )
        partial_scores = checkpoint_rows(
            partial_scores.select(
                monotonically_increasing_id().alias("row"), "key", "partial.*"
            )
        ).rows
        rare_tokens = skew_join(
            partial_scores.select("row", inline("rare")),
            self.counts.hint("merge"),
            ["token"],
            "left",
        )
        log_count = log10(coalesce("n", lit(0)) + SMOOTHING)
        oov_correction = when(col("n").isNull(), col("if_unseen")).otherwise(0)
        agg_exprs = {
            "n_known": count("n"),
            "base_score": F.sum(log_count),
            "score": F.sum(log_count + oov_correction),
        }
        rare_totals = rare_tokens.groupBy("row").agg(
            struct(*(expr.alias(name) for name, expr in agg_exprs.items())).alias(
                "rest"
            )
        )
        score_cols = (
            (col(name) + coalesce(col("rest")[name], lit(0))).alias(name)
            for name in agg_exprs
        )
        return partial_scores.join(rare_totals.hint("merge"), "row", "left").select(
            "key", "n_tokens", *score_cols
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the four metric columns from :meth:`scores` to ``docs``. Duplicate rows get identical values."""
        scores_by_key = self.scores(docs, row_key()).dropDuplicates(["key"])
        return join_results(
            docs,
            row_key(),
            scores_by_key,
            lambda match: {name: match[name] for name in _SCORE_COLUMNS},
        )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but the held-out documents."""
    docs = load_corpus(spark, data_dir)
    held_out = is_held_out(col("doc_id"), fold=1)
    model = MaxEntModel.fit(docs.where(~held_out))
    scores = model.scores(docs, col("doc_id")).withColumnRenamed("key", "doc_id")
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *_SCORE_COLUMNS[:2],
        train_tokens,
        *_SCORE_COLUMNS[2:],
    )
