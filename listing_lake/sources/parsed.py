"""Temporary storage for parsed documents, so that each is read, decompressed and parsed only once.

Loading makes three passes over the documents: finding invalid ones, inferring the schema of the rest, and
extracting their values. The store is Parquet with a column per pass, so each pass reads only what it needs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from listing_lake.operators.json_shapes import (
    InferredFields,
    infer_fields,
    variant_shape,
)
from listing_lake.records.documents import BULKY_COLUMNS, rejected, document_root
from listing_lake.session import configure_session
from listing_lake.sources.storage import delete_temp_folder, save_intermediate


@dataclass(frozen=True)
class ParsedDocuments:
    """Materialized ``object_name`` and ``verdict`` rows, with ``document`` and ``shape`` if valid, else ``body``."""

    rows: DataFrame

    def accepted(self) -> DataFrame:
        """Return the ``object_name`` and ``document`` of each valid document."""
        return self.rows.filter(col("verdict") == "ok").select(
            "object_name", "document"
        )

    def rejected(self) -> DataFrame:
        """Return the invalid documents with their verdict and original body."""
        return rejected(self.rows)

    def fields(self) -> InferredFields:
        """Infer the fields of all accepted documents, excluding those nested in ``BULKY_COLUMNS``."""
        return infer_fields(self.rows.select("shape").distinct(), BULKY_COLUMNS)


@contextmanager
def parsed_once(judged: DataFrame) -> Iterator[ParsedDocuments]:
    """Materialize objects with ``document`` and ``verdict`` columns in the shared temp folder, deleting them on exit."""
    spark = configure_session(judged.sparkSession)
    is_valid = col("verdict") == "ok"
    write_result = save_intermediate(
        judged.select(
            "object_name",
            "verdict",
            when(is_valid, col("document")).alias("document"),
            when(is_valid, variant_shape(document_root())).alias("shape"),
            when(~is_valid, col("body")).alias("body"),
        )
    )
    try:
        yield ParsedDocuments(write_result.rows)
    finally:
        delete_temp_folder(spark, write_result.path)
