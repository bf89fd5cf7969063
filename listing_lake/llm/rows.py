"""Helpers for loading a corpus, checkpointing intermediate tables and joining results back to input rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
)

from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import (
    WriteResult,
    delete_temp_folder,
    save_intermediate,
)

# Rows with a few numeric columns take under 100 bytes each, so this caps a broadcast at about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
HELD_OUT_FOLDS = 5
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_for_long_texts(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size, since hashing a batch takes many times its size in Python worker memory."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return spark


def load_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Configure the session for long texts and load one table of a dataset."""
    return load_table(configure_for_long_texts(spark), data_dir, table_name)


def is_held_out(doc_id: Column, fold: int = 0) -> Column:
    """Return whether a document is in the 20% holdout fold excluded from training; false for null ids."""
    return (crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS).eqNullSafe(
        fold
    )


def checkpoint_rows(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write rows to shared storage and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return save_intermediate(rows, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def release(*tables: WriteResult) -> None:
    """Delete the folders of tables written by :func:`checkpoint_rows`. They must not be read afterwards."""
    for table in tables:
        delete_temp_folder(table.rows.sparkSession, table.path)


def broadcast_if_small(
    table: WriteResult, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the table's rows, with a broadcast hint if there are at most ``max_rows``."""
    return broadcast(table.rows) if table.count <= max_rows else table.rows


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even when their ids are null or duplicated."""
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id"),
        xxhash64(col("doc_id").isNull(), col("text").isNull(), "text").alias("digest"),
    )


def row_rank() -> Column:
    """Build a sort key that orders documents by id, nulls last, and includes their ``doc_id`` and ``key``."""
    return struct(
        col("doc_id").isNull().alias("is_anonymous"), "doc_id", row_key().alias("key")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def unpack_rows(docs: DataFrame) -> DataFrame:
    """Restore the original rows from the output of :func:`pack_rows`."""
    return docs.select("row.*")


def join_results(
    rows: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``results_df`` on its ``key`` column and add the columns that ``build_columns`` derives from the match.

    The matched row is passed as a single struct, so column names in ``results_df`` cannot collide with ``rows``.
    """
    temp_col = temp_column_name()
    matched = col(temp_col)
    joined_df = rows.join(
        results_df.select(struct("*").alias(temp_col)), join_key == matched["key"], how
    )
    return joined_df.withColumns(build_columns(matched)).drop(temp_col)


def add_fields(rows: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Add fields of an expensive struct as columns, evaluating it only once regardless of downstream filters."""
    temp_col = temp_column_name()
    computed_df = rows.withColumn(temp_col, explode(array(struct_expr)))
    return computed_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
