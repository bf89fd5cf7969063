"""Resample sources to target mixture weights using Poisson replication.

A source's repetition rate is its target size divided by its actual size. The number of copies of
each document is sampled from a Poisson distribution with that mean, by evaluating the inverse CDF
at a hash of the document. No per-source ranking or row numbering is needed, so skewed sources add
no cost, and task retries are deterministic.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from listing_lake.functions.columns import column
from listing_lake.llm.rows import (
    join_results,
    broadcast_if_small,
    checkpoint_rows,
    load_corpus,
    temp_column_name,
)
from listing_lake.operators.joins import skew_join
from listing_lake.sources.literals import create_local_df

# Documents with a higher rate are replicated across tasks, in blocks of at most this many copies.
COPIES_PER_TASK = 64
CHARACTERS_PER_SHARD = 64 << 20
# Truncate the distribution at this many standard deviations from the mean; the tail mass is below 1e-16.
_TAIL_CUTOFF = 10


def poisson_quantile(uniform: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count whose Poisson CDF exceeds each value in [0, 1)."""
    if mean <= 0:
        return np.zeros(len(uniform), np.int64)
    margin = _TAIL_CUTOFF * (math.sqrt(mean) + 2)
    counts = np.arange(max(0, int(mean - margin)), int(mean + margin) + 1)
    log_mass = np.cumsum(math.log(mean) - np.log(np.maximum(counts, 1)))
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], uniform, "right")]


def _draw(uniform: pa.Array, rate: pa.Array) -> pa.Array:
    uniform = uniform.to_numpy()
    rate = rate.to_numpy()
    order = np.argsort(rate)
    means, starts = np.unique(rate[order], return_index=True)
    counts = np.zeros(len(rate), np.int64)
    for mean, indices in zip(means, np.split(order, starts[1:]), strict=False):
        counts[indices] = poisson_quantile(uniform[indices], mean)
    return pa.array(counts)


def _hash_to_uniform(*cols: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    total_characters: int | None = None,
) -> DataFrame:
    """Compute each ``source``'s size in ``characters``, its ``target`` size and its repetition ``rate``.

    Targets sum to ``total_characters``, which defaults to the input size. They are proportional to
    ``weights`` if given (unlisted sources get 0), and otherwise to each source's size raised to the
    power of 1 / ``temperature``. Null is treated as a regular source. Sources with no characters are
    dropped, and their weight is redistributed among the rest.
    """
    if weights and min(weights.values()) < 0:
        raise ValueError("a weight cannot be negative")
    sizes_df = docs.groupBy("source").agg(
        coalesce(F.sum(length("text")), lit(0)).alias("characters")
    )
    if weights is None:
        weighted_df = sizes_df.withColumn(
            "weight", F.pow("characters", 1 / temperature)
        )
    else:
        weights_df = create_local_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        weighted_df = skew_join(sizes_df, weights_df, ["source"], "left").fillna(
            0.0, "weight"
        )
    # Sum as decimals so that the rates do not depend on partition order.
    sources = checkpoint_rows(
        weighted_df.filter(col("characters") > 0),
        characters=F.sum("characters"),
        weight=F.sum(col("weight").cast("decimal(38, 16)")),
    )
    total = (
        sources.metrics["characters"] if total_characters is None else total_characters
    )
    target = col("weight") * ((total or 0) / float(sources.metrics["weight"] or 1))
    return sources.rows.select(
        "source",
        "characters",
        target.alias("target"),
        (target / col("characters")).alias("rate"),
    )


def replicate(docs: DataFrame, rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row a Poisson-sampled number of times and globally sort by ``shuffle_key``.

    ``copy`` is the zero-based copy index, and ``shuffle_key`` is a hash in [0, 1). The copy count
    depends only on the seed, id, text and rate, so duplicate rows get the same count. Rows with null
    or empty text are sampled like any other row of their source; sources without a rate are dropped.
    Rows with the same id and text tie on ``shuffle_key`` and are ordered by their remaining columns
    cast to string. Texts are never truncated, and empty input produces empty output.
    """
    source_key = struct(col("source").alias("source"))
    rate_table = checkpoint_rows(
        rates_df.select(source_key.alias("key"), "rate", "target"),
        target=F.sum("target"),
    )
    num_shards = max(
        math.ceil((rate_table.metrics["target"] or 0) / CHARACTERS_PER_SHARD),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    rate_col, hash_col, count_col, block_col = (temp_column_name() for _ in range(4))

    def sample_blocks(rate_filter: Column) -> DataFrame:
        lookup_df = broadcast_if_small(
            checkpoint_rows(rate_table.rows.filter(rate_filter))
        )
        joined_df = join_results(
            docs,
            source_key,
            lookup_df,
            lambda match: {rate_col: match["rate"]},
            "inner",
        )
        hashed_df = joined_df.withColumn(
            hash_col, xxhash64(lit(seed), "doc_id", "text")
        )
        counts_df = hashed_df.withColumn(
            count_col, arrow_udf(_draw, "bigint")(_hash_to_uniform(hash_col), rate_col)
        )
        block_starts = when(
            col(count_col) > 0,
            sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_TASK)),
        )
        return counts_df.withColumn(block_col, explode(block_starts))

    is_high_rate = col("rate") > COPIES_PER_TASK
    blocks_df = sample_blocks(~is_high_rate).unionByName(
        sample_blocks(is_high_rate).repartition(num_shards, hash_col, block_col)
    )
    copy_indices = sequence(
        block_col, least(col(block_col) + COPIES_PER_TASK, col(count_col)) - 1
    )
    copies_df = blocks_df.withColumn("copy", explode(copy_indices)).withColumn(
        "shuffle_key", _hash_to_uniform(hash_col, "copy")
    )
    shard_id = (col("shuffle_key") * num_shards).cast("int")
    shuffled_df = copies_df.drop(
        rate_col, hash_col, count_col, block_col
    ).repartitionById(num_shards, shard_id)
    return shuffled_df.sortWithinPartitions(
        "shuffle_key", struct(*map(column, shuffled_df.columns)).cast("string")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size, weighting each source by the square root of its size."""
    docs = load_corpus(spark, data_dir)
    return replicate(docs, repetition_rates(docs))
