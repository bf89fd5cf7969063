"""Shared streaming job infrastructure: storage layout, checkpointing and idempotent table writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listing_lake.sources.files import FileFeed
from listing_lake.sources.lake import Lake
from listing_lake.sources.versioned import DailyTable, VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job in a lake that resumes from its checkpoint on restart.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the job runs continuously.
    Otherwise it processes the available data and stops, which suits scheduled runs.
    """

    lake: Lake
    name: str
    every: str | None = None

    @property
    def folder(self) -> str:
        """Root directory of the job's checkpoint and tables, which must be kept together."""
        return f"{self.lake.root}/streams/{self.name}"

    def table(self, name: str, keys: Sequence[str]) -> VersionedTable:
        """Return a versioned table owned by this job."""
        return VersionedTable(self.lake.spark, f"{self.folder}/{name}", keys)

    def daily_table(self, name: str, keys: Sequence[str]) -> DailyTable:
        """Return a table owned by this job, partitioned by the date in its first key column."""
        return DailyTable(self.lake.spark, f"{self.folder}/{name}", keys)

    def arrivals(self, name: str) -> str:
        """Return the directory of the named feed's file arrival log."""
        return f"{self.folder}/arrivals/{name}"

    def follow(
        self, feeds: Sequence[FileFeed], start_query: Callable[[], StreamingQuery]
    ) -> None:
        """Run a query until it terminates, refreshing ``feeds`` before it starts and at each trigger interval."""

        def refresh_feeds() -> None:
            for feed in feeds:
                feed.refresh()

        interval = (
            self.every
            and self.lake.spark.sql(f"SELECT INTERVAL {self.every}").first()[0]
        )
        refresh_feeds()
        query = start_query()
        try:
            while self.every and not query.awaitTermination(
                max(interval.total_seconds(), 1)
            ):
                refresh_feeds()
            query.awaitTermination()
        finally:
            query.stop()

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its label.

        After a failure, Spark replays the last batch with the same label, so upserts that pass
        the label get exactly-once semantics.
        """

        def process_labeled_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, f"{self.name}-batch-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_labeled_batch)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    while queries:
        queries = tuple(query for query in queries if not query.awaitTermination(1))


def merge_aggregates(
    table: VersionedTable,
    updates: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Merge partial aggregates into a table that holds one aggregate row per key.

    ``aggregate_fn`` reduces rows with the table's schema to one row per key. ``updates`` must already
    be aggregated with it, and is re-aggregated with the stored rows for the same keys. Only the
    affected key ranges are read and rewritten.
    """
    if table.latest() is not None:
        updates = aggregate_fn(
            updates.unionByName(table.read_keys(updates.select(table.keys)))
        )
    table.upsert(updates, label)
