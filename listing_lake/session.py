"""Spark session settings."""

from pyspark.sql import SparkSession

# Runtime settings required by every session that runs these jobs.
JOB_SETTINGS = {
    # A duplicate JSON key keeps its last value rather than invalidating the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Store and read parsed documents whole. Variant shredding would lose the distinction between 7.0 and 7.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.variant.pushVariantIntoScan": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Page and document files are only a few kilobytes each, so let each task read many of them.
    "spark.sql.files.openCostInBytes": "256k",
    # Size the partitions of a cached micro-batch by data volume to avoid writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# By default Spark starts one listing task per folder, which costs more than listing a daily folder.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MIN_LISTING_TASKS = 16

# Defaults for sessions created by this package.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for name, value in JOB_SETTINGS.items():
        spark.conf.set(name, value)
    spark.conf.set(
        LISTING_TASKS_SETTING,
        max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS),
    )
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("listing-lake")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()
    )
