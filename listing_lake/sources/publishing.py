"""Publish tables to external consumers through a catalog name, a stable path, or a SQL database."""

import logging
import os
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listing_lake.functions.columns import quoted
from listing_lake.sources import storage

log = logging.getLogger(__name__)

# Table property that tags a catalog entry as created by this package. Its value is the table's folder.
OWNER_PROPERTY = "listing_lake.table"
# Parquet footer metadata key under which Spark stores its schema.
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def _sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


@dataclass(frozen=True)
class CatalogPublisher:
    """Publishes the table stored in the folder ``owner`` under the catalog name ``namespace.table``.

    The name is a view over an external backing table that represents one version. Publishing creates
    a uniquely named backing table, repoints the view, and only then drops the older backing tables. If
    it is interrupted, the view still exposes a complete version and the next publish cleans up.
    """

    spark: SparkSession
    namespace: str
    table: str
    owner: str

    @property
    def sql(self) -> str:
        """The quoted, fully qualified name for use in SQL statements."""
        return self._full(self.table)

    def create_namespace(self) -> None:
        """Create the namespace under the owner's folder if it does not exist."""
        location = _sql_literal(f"{self.owner}/catalog")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} LOCATION {location}"
        )

    def check_replaceable(self, required_paths: Iterable[str]) -> None:
        """Raise if the name refers to a managed table and dropping it would delete any of ``required_paths``."""
        if self._kind() == "MANAGED":
            table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql}").collect()
            folder = storage.qualify_path(
                self.spark, {key: value for key, value, _ in table_info}["Location"]
            )
            if any(f"{path}/".startswith(f"{folder}/") for path in required_paths):
                raise ValueError(
                    f"replacing {self.sql} would delete {folder}, which the table needs"
                )

    def point_at(
        self, location: str, schema: StructType, replace: bool = False
    ) -> None:
        """Point the catalog name at the Parquet files in ``location``.

        An unrelated table or view with the same name is left unchanged unless ``replace`` is set.
        """
        self.create_namespace()
        table_type = self._kind()
        is_owned = table_type == "VIEW" and self._owner_of(self.table) == self.owner
        if table_type and not is_owned and not replace:
            log.warning(
                "%s no longer shows %s, and only a full load takes it back",
                self.sql,
                self.owner,
            )
            return
        backing_table = self._unused_name()
        properties = f"TBLPROPERTIES ({_sql_literal(OWNER_PROPERTY)} = {_sql_literal(self.owner)})"
        storage_clause = f"USING parquet LOCATION {_sql_literal(location)}"
        self.spark.sql(
            f"CREATE TABLE {self._full(backing_table)} ({schema.toDDL()}) {storage_clause} {properties}"
        )
        query = f"AS SELECT * FROM {self._full(backing_table)}"
        previous_ddl = ""
        if table_type == "VIEW":
            previous_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.sql}").collect()[0][
                0
            ]
            if not is_owned:
                self.spark.sql(f"ALTER VIEW {self.sql} SET {properties}")
            self.spark.sql(f"ALTER VIEW {self.sql} {query}")
        elif table_type:
            self._replace_table(properties, query)
        else:
            self.spark.sql(f"CREATE VIEW {self.sql} {properties} {query}")
        self._retire(in_use=query + previous_ddl)

    def _replace_table(self, properties: str, query: str) -> None:
        """Replace a table with a view. SQL cannot do this in place, so rename the table and roll back on failure."""
        backup_table = self._full(self._unused_name())
        self.spark.sql(f"ALTER TABLE {self.sql} SET {properties}")
        try:
            self.spark.sql(f"ALTER TABLE {self.sql} RENAME TO {backup_table}")
            self.spark.sql(f"CREATE VIEW {self.sql} {properties} {query}")
        finally:
            if not self._kind():
                self.spark.sql(f"ALTER TABLE {backup_table} RENAME TO {self.sql}")

    def _retire(self, in_use: str) -> None:
        """Drop stale tagged backing tables. The previous one is kept for readers that have just resolved the view."""
        for row in self.spark.sql(f"SHOW TABLES IN {quoted(self.namespace)}").collect():
            name = row["tableName"]
            is_backing_table = re.fullmatch(
                re.escape(self.table) + "__[0-9a-f]{32}", name, re.IGNORECASE
            )
            if is_backing_table and name[-32:] not in in_use and self._owner_of(name):
                self.spark.sql(f"DROP TABLE {self._full(name)}")

    def _full(self, table: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(table)}"

    def _unused_name(self) -> str:
        return f"{self.table}__{uuid.uuid4().hex}"

    def _kind(self) -> str | None:
        catalog = self.spark.catalog
        return (
            catalog.getTable(self.sql).tableType
            if catalog.tableExists(self.sql)
            else None
        )

    def _owner_of(self, table: str) -> str | None:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._full(table)}").collect()
        ).get(OWNER_PROPERTY)


@dataclass(frozen=True)
class PathPublisher:
    """Publishes a table's latest version as plain Parquet in its ``current`` subfolder.

    Each version is fully staged under ``shown`` before the path switches to it. On a mounted file
    system the staged files and the path are symlinks, so no data is copied and the switch is atomic.
    Without symlinks the data is copied, and the path does not exist between the swap's two renames.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        """The stable path that consumers read from."""
        return f"{self.folder}/current"

    def is_kept(self) -> bool:
        """Return whether commits update the path: always on a mounted file system, otherwise once first published."""
        return bool(storage.to_local_path(self.spark, self.folder)) or storage.exists(
            self.spark, f"{self.folder}/shown"
        )

    def point_at(
        self, version_number: int, paths: Sequence[str], df: DataFrame
    ) -> None:
        """Point the path at a version whose data, ``df``, is stored in ``paths``."""
        staging_dir = f"shown/{version_number}/{uuid.uuid4().hex}"
        root = storage.to_local_path(self.spark, self.folder)
        if root and (files := self._mounted_files(paths)) is not None:
            self._link(files, df.schema, root / staging_dir)
        else:
            df.write.parquet(f"{self.folder}/{staging_dir}")
        if root:
            temp_link = root / f".{uuid.uuid4().hex}.draft"
            temp_link.symlink_to(staging_dir)
            # Copying the lake may have replaced the symlink with a real directory.
            if (root / "current").is_dir() and not (root / "current").is_symlink():
                (root / "current").rename(root / f"{staging_dir}.previous")
            os.replace(temp_link, root / "current")
        else:
            self._swap(
                f"{self.folder}/{staging_dir}", f"{self.folder}/{staging_dir}.previous"
            )

    def _mounted_files(self, paths: Sequence[str]) -> list[Path] | None:
        """List the local data files, or return None if any path is remote or has partition subfolders."""
        local_paths = [storage.to_local_path(self.spark, path) for path in paths]
        if not all(local_paths):
            return None
        files = [
            file
            for path in local_paths
            for file in (sorted(path.glob("[!._]*")) if path.is_dir() else [path])
        ]
        return files if all(file.is_file() for file in files) else None

    @staticmethod
    def _link(files: Sequence[Path], schema: StructType, staging_dir: Path) -> None:
        """Symlink the data files into ``staging_dir``.

        Readers infer the schema from the first file, so an empty file with the full schema sorts
        ahead of the data files, which may be missing columns.
        """
        staging_dir.mkdir(parents=True)
        arrow_schema = to_arrow_schema(schema).with_metadata(
            {_SPARK_SCHEMA_KEY: schema.json()}
        )
        pq.write_table(arrow_schema.empty_table(), staging_dir / "columns.parquet")
        for index, file in enumerate(files):
            (staging_dir / f"part-{index:06d}-{staging_dir.name}.parquet").symlink_to(
                file
            )

    def _swap(self, staging_dir: str, backup_dir: str) -> None:
        try:
            if storage.exists(self.spark, self.path):
                storage.rename(self.spark, self.path, backup_dir)
            storage.rename(self.spark, staging_dir, self.path)
        finally:
            if not storage.exists(self.spark, self.path) and storage.exists(
                self.spark, backup_dir
            ):
                storage.rename(self.spark, backup_dir, self.path)


def write_to_database(
    df: DataFrame,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    connections: int = 8,
) -> None:
    """Overwrite a JDBC table using at most ``connections`` connections.

    The table is truncated rather than dropped to preserve its grants and indexes. Each partition is
    written in one transaction. Give the table a primary key so that a task retried after its
    commit fails instead of inserting duplicates.
    """
    default_options = {
        "truncate": "true",
        "numPartitions": str(connections),
        "batchsize": "10000",
    }
    df.write.jdbc(
        url, table, mode="overwrite", properties=default_options | (options or {})
    )
