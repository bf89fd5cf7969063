"""Readers and writers for named JSON objects in a folder.

An object is either a standalone file or one line of a *pack*: a gzipped JSON Lines file that holds
many objects, each with its name, modification time and original body.
"""

import gzip
import re
import zlib
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from listing_lake.functions.dates import in_utc_date_range
from listing_lake.operators.projection import with_columns_evaluated_once
from listing_lake.sources.files import FileManifest, list_files
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.storage import (
    list_day_partitions,
    observe_metrics,
    require_path,
)

OBJECT_SCHEMA = "object_name string, modified_at timestamp, body string"
PACK_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
# Gzip is not splittable, so this limits how much a single task has to read.
OBJECTS_PER_PACK = 200_000
_PACK_PATH = r"(^|/)part-[^/]*\.json\.gz$"


def write_packs(
    objects: DataFrame,
    folder: str,
    day_column: str | None = None,
    serial: str | None = None,
) -> int:
    """Write objects as packs and return the object count.

    If ``day_column`` is set, the output is partitioned by it and only the days in the input are overwritten.
    Rebalancing coalesces small days into few files and splits large days across tasks. ``serial``
    names an extra ID column that uniquely identifies each line in a pack.
    """
    if day_column:
        objects = objects.hint("rebalance", day_column)
    if serial:
        objects = objects.withColumn(serial, monotonically_increasing_id())
    observed_df, observation = observe_metrics(objects)
    writer = observed_df.write.options(
        maxRecordsPerFile=OBJECTS_PER_PACK, **PACK_OPTIONS
    )
    if day_column:
        writer = (
            writer.partitionBy(day_column)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
    writer.json(folder, compression="gzip")
    return observation.get["count"]


def pack_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Return a reader for packs that fails fast on corrupt data."""
    return (
        spark.read.schema(schema)
        .format("json")
        .options(mode="FAILFAST", **PACK_OPTIONS)
    )


def read_packs(
    spark: SparkSession,
    folder: str,
    day_column: str,
    days: Iterable[date | None] | None = None,
) -> DataFrame:
    """Read packs from a day-partitioned folder, optionally only for ``days``. A missing folder yields no rows."""
    schema = f"{OBJECT_SCHEMA}, {day_column} date"
    if not (partition_paths := list_day_partitions(spark, folder, day_column, days)):
        return create_local_df(spark, [], schema)
    return pack_reader(spark, schema).load(partition_paths, basePath=folder)


def unzip(name: str, content: bytes) -> bytes | None:
    """Decompress a ``*.gz`` file, returning None if it is empty, truncated or corrupt. Other files pass through."""
    if not name.endswith(".gz"):
        return content
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def _bodies_or_lines(path: str, stream: pa.NativeFile) -> Iterable[bytes | None]:
    return (
        gzip.open(stream)
        if re.search(_PACK_PATH, path)
        else [unzip(path, stream.read())]
    )


def decode_objects(files: FileManifest) -> DataFrame:
    """Decode the objects in a batch or stream of files, opening each file once.

    A standalone file that cannot be decompressed gets a null body, so it is validated like any other object.
    """
    text = col("content").cast("string")
    packed_object = from_json(
        text, StructType.fromDDL(OBJECT_SCHEMA), {"mode": "FAILFAST", **PACK_OPTIONS}
    )
    standalone_object = struct(
        col("path").alias("object_name"), "modified_at", text.alias("body")
    )
    decoded_object = when(col("path").rlike(_PACK_PATH), packed_object).otherwise(
        standalone_object
    )
    return with_columns_evaluated_once(
        files.read_rows(_bodies_or_lines), found=decoded_object
    ).select("found.*")


def read_objects(
    spark: SparkSession, folder: str, glob: str = "*", saved_on: date | None = None
) -> DataFrame:
    """Recursively read all objects in a folder from the files whose names match ``glob``.

    If ``saved_on`` is set, return only objects from that UTC day. Standalone files from other days are not opened.
    """
    date_filter = (
        in_utc_date_range(col("modified_at"), saved_on) if saved_on else lit(True)
    )
    files = list_files(
        spark,
        require_path(spark, folder),
        glob,
        wanted=date_filter | col("path").rlike(_PACK_PATH),
    )
    return decode_objects(files).filter(date_filter)
