"""Utilities for folders, small state files and Parquet outputs on any Hadoop file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark's partition directory name for null partition values.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return an input path, raising if it is missing so that a typo is not mistaken for a day without data."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_local_path(spark: SparkSession, path: str) -> Path | None:
    """Convert a path to a local ``Path``, or return None if it is not on the local file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return Path(local_path) if scheme == "file" else None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising if the destination already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not filesystem.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise FileExistsError(f"{new_path} was written by another job")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``. The file list stays in the JVM."""
    return df.sparkSession.range(1).select(
        explode(lit(df._jdf.inputFiles())).alias("uri")
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def modified_at(spark: SparkSession, uri: str) -> datetime:
    """Return a file's modification time, given its percent-encoded URI as listed by Spark."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    millis = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=millis)


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a temporary folder. It must have been created by this run and no longer be referenced."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)


def read_state(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON state file, or return None if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_state(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON state file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data that must survive executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Local sessions fall back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="listing-lake-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{shared_folder(spark)}/listing-lake/{purpose}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class WriteResult:
    """The rows read back from storage, along with the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    path: str


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe a row ``count`` and additional aggregates during the next write, without an extra pass."""
    observation = Observation()
    aggregates = {"count": F.count("*")} | metrics
    return (
        rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        ),
        observation,
    )


def save(rows: DataFrame, path: str, **metrics: Column) -> WriteResult:
    """Overwrite the Parquet output at ``path``, even if ``rows`` is empty."""
    observed_df, observation = observe_metrics(rows, **metrics)
    observed_df.write.mode("overwrite").parquet(path)
    metric_values = observation.get
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return WriteResult(saved_df, metric_values.pop("count"), metric_values, path)


def list_day_partitions(
    spark: SparkSession, path: str, day_column: str, days: Iterable[date | None] | None
) -> list[str]:
    """Return the existing partition folders for ``days``, or the root folder if ``days`` is None.

    A partition filter would also prune the other days' files, but only after listing all of them.
    """
    folders = (
        [path]
        if days is None
        else [f"{path}/{day_column}={day or _NO_DAY}" for day in days]
    )
    return [folder for folder in folders if exists(spark, folder)]


def overwrite_day_partitions(
    rows: DataFrame, path: str, day_column: str, empty_days: Iterable[date]
) -> None:
    """Overwrite the day partitions present in ``rows`` and clear the partitions for ``empty_days``."""
    writer = rows.write.partitionBy(day_column).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
    for folder in list_day_partitions(rows.sparkSession, path, day_column, empty_days):
        save(rows.drop(day_column).limit(0), folder)


def save_intermediate(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write rows to a temporary path in the shared folder that is deleted when the application exits.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    path = new_temp_path(rows.sparkSession, "intermediate")
    result = save(rows, path, **metrics)
    filesystem, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    filesystem.deleteOnExit(hadoop_path)
    return result


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to storage so that it can be reused without recomputation."""
    return save_intermediate(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small writes do not block each other."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
