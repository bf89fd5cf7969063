"""Test that documents reach Python in small Arrow batches regardless of partition size. All data is synthetic."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, length, lit, repeat

from listing_lake.plans import zones
from listing_lake.sources import document_files
from listing_lake.sources.files import load_file_contents
from tests.support import assert_rows_equal, settings, collect_sorted_tuples

NUM_DOCUMENTS = 600


@pytest.fixture
def documents(spark):
    """Yield 6 MB of documents in one partition, with Spark's default batch size. The .json names skip compression."""
    name = format_string("%d.json", "id")
    body = repeat(lit("x"), 10_000)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        yield spark.range(NUM_DOCUMENTS, numPartitions=1).select(
            name.alias("object_name"), body.alias("body")
        )


def test_zone_write_and_read_use_small_batches(spark, lake, documents, monkeypatch):
    def with_batch_size_check(convert):
        def wrapper(names: pa.Array, values: pa.Array) -> pa.Array:
            if values.nbytes > 2 << 20:
                raise MemoryError(f"a batch of {values.nbytes} bytes")
            return convert(names, values)

        return wrapper

    for name in ("_contents", "_bodies"):
        monkeypatch.setattr(
            document_files, name, with_batch_size_check(getattr(document_files, name))
        )
    assert lake.staging.add(documents).files == NUM_DOCUMENTS
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    monkeypatch.setattr("listing_lake.sources.files.tasks_for", lambda *_: 1)
    assert (
        lake.staging.objects().agg(F.sum(length("body"))).first()[0]
        == 10_000 * NUM_DOCUMENTS
    )


def test_daily_landing_and_staging_use_small_batches(
    spark, lake, documents, monkeypatch
):
    day = date(2024, 3, 25)
    batch_count = spark.sparkContext.accumulator(0)
    original_write = document_files._write

    def write_and_count_batches(uri, batches):
        for counts in original_write(uri, batches):
            batch_count.add(1)
            yield counts

    monkeypatch.setattr(document_files, "_write", write_and_count_batches)
    monkeypatch.setattr("listing_lake.sources.files.tasks_for", lambda *_: 1)
    assert (
        lake.raw.add_documents(documents.withColumn("search_date", lit(day))).new
        == NUM_DOCUMENTS
    )
    assert zones.stage(lake.raw.objects(day), lake) == NUM_DOCUMENTS
    assert batch_count.value >= 10


def test_daily_copy_batches_are_bounded_by_content_size(
    spark, lake, documents, monkeypatch
):
    day = date(2024, 3, 25)
    original_write = document_files._write

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def copy_with_size_check(uri, skip_missing, batches):
        return original_write(
            uri, map(check_batch_size, load_file_contents(skip_missing, batches))
        )

    lake.raw.add_documents(documents.withColumn("search_date", lit(day)))
    monkeypatch.setattr(document_files, "_copy", copy_with_size_check)
    monkeypatch.setattr("listing_lake.sources.files.tasks_for", lambda *_: 1)
    assert zones.stage(lake.raw.objects(day, to_copy=True), lake) == NUM_DOCUMENTS
    assert_rows_equal(
        lake.staging.objects().select("object_name", "body"),
        collect_sorted_tuples(documents),
    )
