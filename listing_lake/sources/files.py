"""Readers for folders with one record per file: list once into a manifest, then read each file once.

Spark's built-in readers hold every file name on the driver and skip empty files. Here the executors
list and open files through Arrow file systems, which support mounted folders, HDFS and the common
object stores. Spark's reader is only a fallback for folders that Arrow cannot access.
"""

import math
import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial, reduce
from typing import Self
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_replace,
    struct,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from listing_lake.sources import storage
from listing_lake.sources.literals import create_local_df

# Maps a file's path and open stream to the content of zero or more rows.
Decoder = Callable[[str, pa.NativeFile], Iterable[bytes | None]]
# Maps the names and contents of a batch of files to one binary value per file.
Converter = Callable[[pa.Array, pa.Array], pa.Array]

MANIFEST_SCHEMA = "path string, modified_at timestamp, length bigint"
# Process a backlog in micro-batches of this size so that each fits in executor storage.
BYTES_PER_BATCH = 8 << 30
# Estimated cost of opening a file, expressed in bytes read.
OPEN_COST = 16 << 10
MIN_BYTES_PER_TASK = 8 << 20
MAX_BYTES_PER_TASK = 128 << 20
# A Python worker needs several times the batch size to compress or decompress it, and retains that memory.
BYTES_PER_ARROW_BATCH = 1 << 20
# Object stores list 1,000 names per call. Once a task hits its call limit, it defers discovered folders to the next pass.
NAMES_PER_CALL, CALLS_PER_TASK = 1000, 200

_LISTED = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def configure_file_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches that Spark sends to Python to the batch size used for reading files."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_ARROW_BATCH)


def ignores_missing_files(spark: SparkSession) -> bool:
    """Return whether files deleted after listing are skipped instead of raising an error."""
    return spark.conf.get("spark.sql.files.ignoreMissingFiles") == "true"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that accepts late-arriving files and bounds the micro-batch size."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # By default Spark skips files more than a week older than the newest file it has seen.
    return spark.readStream.options(maxFileAge="36500d", **limit)


def arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the URI that tasks can use to open a folder, or None if Arrow has no file system for it."""
    uri = re.sub(
        "^s3[an]:", "s3:", quote(storage.qualify_path(spark, folder), safe=":/@")
    )
    try:
        fs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        return None
    return uri


def _open_files(
    uri: str, skips_missing: bool, paths: pa.Array
) -> Iterator[pa.NativeFile | None]:
    """Yield each file's stream, open until the next is requested, or None for a missing file if ``skips_missing``."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    for path in paths.to_pylist():
        try:
            stream = filesystem.open_input_stream(f"{root}/{path}", compression=None)
        except FileNotFoundError:
            if not skips_missing:
                raise
            yield None
        else:
            with stream:
                yield stream


def _batch_by_bytes(
    indexed_contents: Iterable[tuple[int, bytes | None]],
) -> Iterator[tuple[list[int], pa.Array]]:
    """Batch (row index, content) pairs by byte size rather than row count."""
    indices, values, size = [], [], 0
    for index, content in indexed_contents:
        indices.append(index)
        values.append(content)
        if (size := size + len(content or b"")) >= BYTES_PER_ARROW_BATCH:
            yield indices, pa.array(values, pa.binary())
            indices, values, size = [], [], 0
    if indices:
        yield indices, pa.array(values, pa.binary())


def _read_contents(
    uri: str, skips_missing: bool, paths: pa.Array, lengths: pa.Array
) -> Iterator[tuple[list[int], pa.Array]]:
    """Read the listed files into size-bounded batches of row indices and contents."""
    files = zip(
        _open_files(uri, skips_missing, paths), lengths.to_pylist(), strict=True
    )
    # Treat a file listed as empty as still empty, because a feed emits it again once it has content.
    return _batch_by_bytes(
        enumerate(
            b"" if length == 0 else stream and stream.read() for stream, length in files
        )
    )


def load_file_contents(
    skips_missing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load the ``content`` deferred by :meth:`FileManifest.located` within a task. Other rows pass through."""
    for batch in batches:
        uris = pc.struct_field(batch["file_location"], "uri")
        if uris.null_count:
            yield batch.filter(uris.is_null())
        for uri in uris.drop_null().unique():
            files = batch.drop_columns("content").filter(pc.equal(uris, uri))
            paths, lengths = (
                files["file_location"].field(name) for name in ("path", "length")
            )
            for indices, contents in _read_contents(
                uri.as_py(), skips_missing, paths, lengths
            ):
                yield files.take(indices).append_column("content", contents).filter(
                    contents.is_valid()
                )


@dataclass(frozen=True)
class FileManifest:
    """A file listing with each ``path`` relative to ``uri``, to be read with a parallelism of ``tasks``.

    If ``uri`` is None, the rows come from a Spark scan that loads ``content`` on demand.
    """

    rows: DataFrame
    uri: str | None
    tasks: int = 1
    saved: tuple[storage.WriteResult, ...] = ()

    @property
    def entries(self) -> DataFrame:
        """Each file's ``path``, ``modified_at`` and stored ``length``. No file is opened."""
        return self.rows.drop("content")

    def transform(self, change: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a manifest with ``change`` applied to filter files or add columns. Excluded files are never opened."""
        return replace(self, rows=change(self.rows))

    def read(self) -> DataFrame:
        """Return the entries with each file's ``content``.

        A file is not opened if its content is unused or a filter on its metadata excludes it. A file
        deleted after listing raises an error unless ``spark.sql.files.ignoreMissingFiles`` is set.
        """
        if self.uri is None:
            return self.rows
        read_contents = partial(_read_contents, self.uri, self._skips_missing)

        def read_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for paths, lengths in batches:
                yield from (contents for _, contents in read_contents(paths, lengths))

        content = arrow_udf(read_batches, "binary")("path", "length")
        return self._still_there(self._dealt_out.withColumn("content", content))

    def read_converted(self, convert: Converter, name_column: str) -> DataFrame:
        """Like :meth:`read`, but add a ``converted`` column by applying ``convert`` to each name and content.

        Each file is read and converted by the same Python worker. A separate UDF on the ``content`` column
        would start a second worker in every task.
        """
        if self.uri is None:
            return self.rows.withColumn(
                "converted", arrow_udf(convert, "binary")(name_column, "content")
            )
        read_contents = partial(_read_contents, self.uri, self._skips_missing)

        def convert_batches(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for paths, lengths, names in batches:
                for indices, contents in read_contents(paths, lengths):
                    converted = convert(names.take(indices), contents)
                    yield pa.StructArray.from_arrays(
                        [contents, converted], ["content", "converted"]
                    )

        result_struct = arrow_udf(convert_batches, "content binary, converted binary")(
            "path", "length", name_column
        )
        return self._still_there(
            self._dealt_out.withColumn("_both", result_struct)
            .select("*", "_both.*")
            .drop("_both")
        )

    def located(self) -> DataFrame:
        """Return the entries with a ``file_location``, so a task can read them with :func:`load_file_contents`."""
        location = struct(lit(self.uri).cast("string").alias("uri"), "path", "length")
        files_df = (
            self.rows
            if self.uri is None
            else self._dealt_out.withColumn("content", lit(None).cast("binary"))
        )
        return files_df.withColumn("file_location", location)

    def read_rows(self, decode: Decoder) -> DataFrame:
        """Open each file once and emit a copy of its entry for every ``content`` value that ``decode`` yields."""
        open_files = self.uri and partial(_open_files, self.uri, self._skips_missing)
        entry_columns = self.entries.columns

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = batch["path"]
                streams = (
                    open_files(paths)
                    if open_files
                    else map(pa.BufferReader, batch["content"].to_pylist())
                )
                files = (
                    (index, file)
                    for index, file in enumerate(zip(paths.to_pylist(), streams))
                    if file[1]
                )
                contents = (
                    (index, content)
                    for index, file in files
                    for content in decode(*file)
                )
                for indices, values in _batch_by_bytes(contents):
                    yield batch.select(entry_columns).take(indices).append_column(
                        "content", values
                    )

        schema = self.entries.withColumn(
            "content", lit(None).cast("binary")
        ).schema.toNullable()
        return self._dealt_out.mapInArrow(decode_batches, schema)

    @property
    def _dealt_out(self) -> DataFrame:
        return (
            self.rows.repartition(self.tasks, "path") if self.tasks > 1 else self.rows
        )

    @property
    def _skips_missing(self) -> bool:
        return ignores_missing_files(self.rows.sparkSession)

    def _still_there(self, files: DataFrame) -> DataFrame:
        return (
            files.filter(col("content").isNotNull()) if self._skips_missing else files
        )

    def release(self) -> None:
        """Delete the saved listing now rather than at application exit."""
        for listing in self.saved:
            storage.delete_temp_folder(self.rows.sparkSession, listing.path)


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


def _list_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield the name, modification time in microseconds and length of each entry. Subfolders have only a name.

    Arrow loads all of a folder's entries at once, so mounted folders are iterated lazily with ``os.scandir``.
    """
    if filesystem.type_name != "local":
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            if entry.type == fs.FileType.Directory:
                yield entry.base_name, None, None
            elif entry.is_file:
                yield entry.base_name, entry.mtime_ns // 1000, entry.size
        return
    with suppress(FileNotFoundError), os.scandir(folder.encode()) as entries:
        for entry in entries:
            try:
                if entry.is_dir():
                    yield entry.name.decode(), None, None
                elif entry.is_file():
                    status = entry.stat()
                    yield entry.name.decode(), status.st_mtime_ns // 1000, status.st_size
            except FileNotFoundError:
                continue


def _walk(
    uri: str, glob: str, calls: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the input folders, then subfolders within the ``calls`` budget. Unvisited folders have a null length."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    pending = deque(folder for batch in batches for folder in batch["path"].to_pylist())
    remaining_inputs = len(pending)
    while pending and (remaining_inputs > 0 or calls > 0):
        folder, files, entry_count = pending.popleft(), [], 0
        for name, modified_at, length in _list_entries(
            filesystem, f"{root}/{folder}".rstrip("/")
        ):
            entry_count += 1
            if _is_hidden(name):
                continue
            if length is None:
                pending.append(f"{folder}{name}/")
            elif fnmatchcase(name, glob):
                files.append((folder + name, modified_at, length))
            if len(files) == 10 * NAMES_PER_CALL:
                yield pa.record_batch([*zip(*files, strict=True)], _LISTED)
                files = []
        if files:
            yield pa.record_batch([*zip(*files, strict=True)], _LISTED)
        remaining_inputs = remaining_inputs - 1
        calls = calls - 1 - entry_count // NAMES_PER_CALL
    if pending:
        yield pa.RecordBatch.from_pylist(
            [{"path": folder} for folder in pending], _LISTED
        )


def _scan(
    reader: DataFrameReader | DataStreamReader, root: str, below: str, glob: str
) -> DataFrame:
    """Read manifest rows and contents with Spark's reader. Batch reads include empty files; streams do not."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": glob}
    scanned_df = reader.load(
        storage.escape_glob(f"{root}/{below}"),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        **options,
    )
    spark = scanned_df.sparkSession
    prefix = re.sub(_SCHEME_AND_HOST, "", storage.qualify_path(spark, root)).rstrip("/")

    def to_relative_path(uri: str) -> Column:
        escaped = F.replace(
            regexp_replace(uri, _SCHEME_AND_HOST, ""), lit("+"), lit("%2B")
        )
        return substr(url_decode(escaped), lit(len(prefix) + 2)).alias("path")

    modified_at = col("_metadata.file_modification_time").alias("modified_at")
    files_df = scanned_df.select(
        to_relative_path("_metadata.file_path"), modified_at, "length", "content"
    )
    if files_df.isStreaming:
        return files_df
    listed_df = storage.list_input_files(scanned_df).select(
        "uri", to_relative_path("uri")
    )
    empty_files = listed_df.join(files_df.select("path"), "path", "left_anti").collect()
    empty_entries = (
        (file["path"], storage.modified_at(spark, file["uri"]), 0, b"")
        for file in empty_files
    )
    return files_df.unionByName(
        create_local_df(spark, empty_entries, f"{MANIFEST_SCHEMA}, content binary")
    )


def tasks_for(spark: SparkSession, files: int, size: int) -> int:
    """Return the number of read tasks for the given file count and total size in bytes."""
    cost = size + files * OPEN_COST
    parallelism = min(cost // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    return max(parallelism, math.ceil(cost / MAX_BYTES_PER_TASK), 1)


def list_files(
    spark: SparkSession,
    root: str,
    glob: str = "*",
    below: str = "",
    wanted: Column | None = None,
) -> FileManifest:
    """Recursively list the files, including empty ones, that match ``glob`` and the ``wanted`` predicate.

    Only the subfolder ``below`` is listed; if it is missing, the manifest is empty. As in Spark,
    names starting with a dot or an underscore are hidden. A small tree is listed by one task. A large one
    takes several passes, each distributing the pending folders across tasks. A single folder is never
    split, because stores cannot list part of one. The listing is saved in the shared temp folder.
    """
    wanted = lit(True) if wanted is None else wanted
    if not storage.exists(spark, f"{root}/{below}"):
        return FileManifest(
            create_local_df(spark, [], f"{MANIFEST_SCHEMA}, content binary"), None
        )
    if (uri := arrow_uri(spark, root)) is None:
        return FileManifest(_scan(spark.read, root, below, glob).filter(wanted), None)
    is_folder, passes = col("length").isNull(), []
    folders_df = spark.range(1, numPartitions=1).select(
        lit(below and f"{below.strip('/')}/").alias("path")
    )
    while True:
        entries_df = folders_df.mapInArrow(
            partial(_walk, uri, glob, CALLS_PER_TASK), MANIFEST_SCHEMA
        )
        metrics = {
            "folders": count_if(is_folder),
            "files": count("length"),
            "size": F.sum("length"),
        }
        passes.append(
            storage.save_intermediate(entries_df.filter(is_folder | wanted), **metrics)
        )
        if not (pending_count := passes[-1].metrics["folders"]):
            break
        folders_df = (
            passes[-1]
            .rows.filter(is_folder)
            .repartition(min(pending_count, spark.sparkContext.defaultParallelism))
        )
    file_count, total_bytes = (
        sum(listing.metrics[name] or 0 for listing in passes)
        for name in ("files", "size")
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df), (listing.rows for listing in passes)
    )
    return FileManifest(
        combined_df.filter(~is_folder),
        uri,
        tasks_for(spark, file_count, total_bytes),
        tuple(passes),
    )


@dataclass(frozen=True)
class FileFeed:
    """A stream of manifest rows for the files arriving in a folder.

    :meth:`refresh` appends new files to a Parquet ``log``, and the stream reads that log without ever
    listing the folder. Files are deduplicated against the log on the SQL expressions in ``identity``.
    Each log file is one micro-batch, unless ``whole_backlog`` allows a batch to include all pending log files.
    """

    spark: SparkSession
    folder: str
    log: str
    glob: str = "*"
    identity: tuple[str, ...] = ("path", "modified_at", "length")
    files_per_batch: int | None = None
    whole_backlog: bool = False

    def refresh(self) -> int:
        """List the folder once, append new files to the log and return their count. Safe to interrupt."""
        if arrow_uri(self.spark, self.folder) is None:
            return 0
        storage.make_folder(self.spark, self.log)
        listing = list_files(self.spark, self.folder, self.glob)
        identity = struct(*map(expr, self.identity))
        logged_df = (
            self.spark.read.schema(MANIFEST_SCHEMA)
            .parquet(self.log)
            .select(identity.alias("identity"))
        )
        unlogged_df = listing.entries.withColumn("identity", identity).join(
            logged_df, "identity", "left_anti"
        )
        new_files = storage.save_intermediate(
            unlogged_df.drop("identity"), cost=F.sum(col("length") + OPEN_COST)
        )
        if new_files.count:
            batch_size = self.files_per_batch or math.ceil(
                new_files.count * BYTES_PER_BATCH / new_files.metrics["cost"]
            )
            batched_df = new_files.rows.repartition(
                math.ceil(new_files.count / batch_size)
            )
            batched_df.write.option("maxRecordsPerFile", batch_size).parquet(
                self.log, "append"
            )
        listing.release()
        storage.delete_temp_folder(self.spark, new_files.path)
        return new_files.count

    def manifest(self) -> FileManifest:
        """Stream the logged files. If Arrow cannot access the folder, use Spark's reader, which skips empty files."""
        if (uri := arrow_uri(self.spark, self.folder)) is None:
            return FileManifest(
                _scan(
                    file_stream_reader(self.spark, self.files_per_batch),
                    self.folder,
                    "",
                    self.glob,
                ),
                None,
            )
        storage.make_folder(self.spark, self.log)
        log_df = (
            file_stream_reader(self.spark, None if self.whole_backlog else 1)
            .schema(MANIFEST_SCHEMA)
            .parquet(self.log)
        )
        return FileManifest(log_df, uri, self.spark.sparkContext.defaultParallelism)
