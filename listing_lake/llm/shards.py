"""Query an index that is too large to broadcast by shuffling probe rows to its shards."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.types import StructType

from listing_lake.llm.words import find_run_starts

# Loads a shard's content and returns a function that maps a batch of probes to its results.
ShardOpener = Callable[[pa.Buffer], Callable[[pa.RecordBatch], pa.RecordBatch]]


def probe_shards(
    shards_df: DataFrame,
    num_shards: int,
    probes_df: DataFrame,
    open_shard: ShardOpener,
    schema: StructType | str,
) -> DataFrame:
    """Look up each probe in the ``content`` of its ``shard``. Probes whose shard is missing produce no result.

    Each shard is replicated enough times to use all shuffle partitions, and its probes are salted across
    the replicas by a hash of the whole row. A task holds one shard in memory at a time.
    """
    num_replicas = math.ceil(
        int(probes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / num_shards
    )
    replicas_df = shards_df.select(
        "shard",
        "content",
        explode(sequence(lit(0), lit(num_replicas - 1))).alias("copy"),
    )
    salted_df = probes_df.withColumn("copy", pmod(F.hash("*"), lit(num_replicas)))
    probe_columns = probes_df.columns

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, query_shard = None, None
        for batch in batches:
            starts = find_run_starts(
                batch["shard"].to_numpy(), np.asarray(batch["content"].is_valid())
            )
            for run in map(batch.slice, starts, np.diff(starts, append=len(batch))):
                if run["content"][0].is_valid:
                    current_shard = run["shard"][0]
                    query_shard = open_shard(run["content"][0].as_buffer())
                elif run["shard"][0] == current_shard:
                    yield query_shard(run.select(probe_columns))

    combined_df = replicas_df.unionByName(
        salted_df, allowMissingColumns=True
    ).repartition(num_shards * num_replicas, "shard", "copy")
    return combined_df.sortWithinPartitions(
        "shard", col("content").isNull()
    ).mapInArrow(look_up, schema)
