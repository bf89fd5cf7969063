"""Storage for zones that hold one gzip file per document, readable by any JSON reader.

Spark's writers cannot control file names, so tasks write through Arrow file systems, which support
mounted folders, HDFS and the common object stores.
"""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    try_url_decode,
)

from listing_lake.sources.files import (
    FileManifest,
    arrow_uri,
    configure_file_batch_size,
    list_files,
    load_file_contents,
    ignores_missing_files,
)
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import unzip
from listing_lake.sources.storage import make_folder

# File systems limit names to 255 bytes.
MAX_NAME_LENGTH = 250
# Matches a leading partition folder such as ``search_date=2024-03-25/`` and the plus markers of :func:`_encode_file_name`.
_NOT_OF_THE_NAME = r"^[^/]*=[^/]*/|\+/|(?<![^/])\+"


class WriteStats(NamedTuple):
    """Write counts: ``files`` is the total saved, and ``new`` is how many of those were created or changed."""

    files: int
    new: int


def _encode_file_name(object_name: str) -> str:
    """Percent-encode an object name, splitting it into parent folders if it exceeds the length limit.

    A plus sign, which never survives encoding, is appended to each such folder and prepended to any
    path segment that would otherwise be empty or hidden.
    """
    escaped = quote(object_name, safe="").replace("._", ".%5F")
    parts = (
        escaped[max(stop - MAX_NAME_LENGTH, 0) : stop]
        for stop in range(len(escaped), 0, -MAX_NAME_LENGTH)
    )
    return (
        "+/".join(
            "+" * part.startswith((".", "_")) + part for part in reversed([*parts])
        )
        or "+"
    )


def _pairs(names: pa.Array, values: pa.Array) -> Iterator[tuple[str, bytes | None]]:
    return zip(
        names.to_pylist(), values.cast(pa.large_binary()).to_pylist(), strict=True
    )


def _contents(names: pa.Array, bodies: pa.Array) -> pa.Array:
    def encode_body(name: str, body: bytes) -> bytes:
        return (
            gzip.compress(body + b"\n", mtime=0)
            if name.endswith(".gz")
            else body + b"\n"
        )

    return pa.array(
        [
            b"" if body is None else encode_body(name, body)
            for name, body in _pairs(names, bodies)
        ],
        pa.binary(),
    )


def _bodies(names: pa.Array, contents: pa.Array) -> pa.Array:
    lines = (unzip(*file) for file in _pairs(names, contents))
    return pa.array([line and line.removesuffix(b"\n") for line in lines], pa.binary())


def with_content(objects: DataFrame) -> DataFrame:
    """Add a ``content`` column: the newline-terminated ``body``, gzipped if the object name ends in ``.gz``."""
    return objects.withColumn(
        "content", arrow_udf(_contents, "binary")("object_name", "body")
    )


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write files by rename so a failed task leaves no partial file. Unchanged files keep their modification time."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    created_folders = {root}

    def is_unchanged(file: fs.FileInfo, content: bytes) -> bool:
        if file.size != len(content):
            return False
        with filesystem.open_input_stream(file.path, compression=None) as stream:
            return stream.read() == content

    for batch in batches:
        content_array = (
            batch["content"]
            if "content" in batch.column_names
            else _contents(batch["object_name"], batch["body"])
        )
        prefixes, names, contents = (
            values.to_pylist()
            for values in (batch["prefix"], batch["object_name"], content_array)
        )
        paths = [
            f"{root}/{prefix}{_encode_file_name(name)}"
            for prefix, name in zip(prefixes, names, strict=True)
        ]
        files = zip(filesystem.get_file_info(paths), contents, strict=True)
        changed_files = [
            (file.path, content)
            for file, content in files
            if not is_unchanged(file, content)
        ]
        for path, content in changed_files:
            if (folder := path.rpartition("/")[0]) not in created_folders:
                filesystem.create_dir(folder)
                created_folders.add(folder)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content)
            filesystem.move(temp_path, path)
        yield pa.record_batch({"files": [len(paths)], "new": [len(changed_files)]})


def _copy(
    uri: str, skips_missing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _write(uri, load_file_contents(skips_missing, batches))


@dataclass(frozen=True)
class DocumentFileStore:
    """A folder with one file per object, named after the object and holding a single line once decompressed."""

    spark: SparkSession
    folder: str

    def add(self, objects: DataFrame, prefix: Column | None = None) -> WriteStats:
        """Write objects under their unique ``object_name``, overwriting files with the same name.

        Objects that already have ``content`` are copied byte for byte. So are files from
        :meth:`FileManifest.located`, which are read and written by the same Python worker. ``prefix`` is each
        object's subfolder, including the trailing slash.
        """
        if (uri := arrow_uri(self.spark, self.folder)) is None:
            raise ValueError(
                f"Arrow has no file system through which tasks could write to {self.folder}"
            )
        make_folder(self.spark, self.folder)
        configure_file_batch_size(self.spark)
        payload_columns = ["content" if "content" in objects.columns else "body"]
        write_batches = partial(_write, uri)
        if {"content", "file_location"} <= set(objects.columns):
            payload_columns = ["content", "file_location"]
            write_batches = partial(_copy, uri, ignores_missing_files(self.spark))
        prefixed_df = objects.select(
            (lit("") if prefix is None else prefix).alias("prefix"),
            "object_name",
            *payload_columns,
        )
        counts = prefixed_df.mapInArrow(write_batches, "files bigint, new bigint")
        return WriteStats(*(count or 0 for count in counts.groupBy().sum().first()))

    def replace_with(self, objects: DataFrame) -> int:
        """Overwrite the store with ``objects``, which must come from another location, and return their count."""
        empty_df = create_local_df(self.spark, [], "value string, part int")
        empty_df.write.mode("overwrite").partitionBy("part").text(self.folder)
        return self.add(objects).files

    def listing(self, below: str = "") -> FileManifest:
        """List all files, or those in the subfolder ``below``, with their decoded ``object_name``."""
        escaped = replace(
            regexp_replace("path", _NOT_OF_THE_NAME, ""), lit("+"), lit("%2B")
        )
        object_name = coalesce(try_url_decode(escaped), "path")
        manifest = list_files(self.spark, self.folder, below=below)
        return manifest.transform(lambda df: df.withColumn("object_name", object_name))

    def objects(self, listing: FileManifest | None = None) -> DataFrame:
        """Read the files in ``listing`` (default: all files), adding the raw ``content`` and decoded ``body``."""
        configure_file_batch_size(self.spark)
        files_df = (listing or self.listing()).read_converted(_bodies, "object_name")
        return files_df.withColumn("body", col("converted").cast("string")).drop(
            "converted"
        )
