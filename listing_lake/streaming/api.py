"""Monitor the detail API by streaming its response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from listing_lake.functions.dates import MICROS_PER_SECOND
from listing_lake.operators.ordered import with_preceding_aggregate
from listing_lake.records.responses import (
    HTTP_SERVICE_UNAVAILABLE,
    REQUEST_KEYS,
    is_success,
)
from listing_lake.sources.dataset import create_scratch_lake, stream_table
from listing_lake.sources.storage import cached
from listing_lake.streaming.job import StreamJob

HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"
# The client backs off for 10 minutes after a 503, so a retry matches 10 to 30 minutes after the call.
RETRY_EARLIEST_SECONDS = 600
RETRY_LATEST_SECONDS = 1800
# The listing id is the leading key so that a call and its retry fall in the same key range.
_CALL = ["id", "response_id"]

HEALTH_SCHEMA = (
    "window_start timestamp, calls bigint, succeeded bigint, unavailable bigint, timeouts bigint, "
    "other_errors bigint"
)
MATCH_SCHEMA = (
    "response_id bigint, id bigint, retry_response_id bigint, retry_status int, wait_seconds int, "
    "recovered boolean"
)


def watch_health(responses: DataFrame, job: StreamJob) -> StreamingQuery:
    """Count calls by outcome over sliding one-hour windows, deduplicating by response id."""
    status = col("status_code")
    outcome_conditions = {
        "succeeded": is_success(status),
        "unavailable": status == HTTP_SERVICE_UNAVAILABLE,
        "timeouts": status.isNull(),
        "other_errors": ~is_success(status) & (status != HTTP_SERVICE_UNAVAILABLE),
    }
    windowed_counts = (
        responses.select("response_id", "requested_at", "status_code")
        .dropDuplicates(["response_id"])
        .groupBy(window("requested_at", HEALTH_WINDOW, HEALTH_SLIDE))
        .agg(
            count("*").alias("calls"),
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
        .select(col("window.start").alias("window_start"), "calls", *outcome_conditions)
    )
    health_table = job.table("health", ["window_start"])

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        # The counts are running totals, so the upsert is idempotent. Don't skip a replayed batch
        # by its label, because Spark commits its state only when the batch is read.
        health_table.upsert(batch_df)

    return job.start(windowed_counts, process_batch, mode="update")


def health_counts(job: StreamJob) -> DataFrame:
    """Read the windowed counts written by :func:`watch_health`."""
    return job.table("health", ["window_start"]).read(missing=HEALTH_SCHEMA)


def pair_retries(calls: DataFrame) -> DataFrame:
    """Match each first attempt that got a 503 to the earliest retry in its retry window, if any.

    Calls are scanned in reverse time order, with each 503 shifted to the start of its retry
    window. A running minimum tracks the earliest retry, which avoids a self-join.
    """
    is_retry = col("attempt") == 2
    micros = unix_micros("requested_at")
    sort_micros = when(is_retry, micros).otherwise(
        micros + RETRY_EARLIEST_SECONDS * MICROS_PER_SECOND
    )
    with_next_retry = with_preceding_aggregate(
        calls,
        keys=REQUEST_KEYS,
        order=[sort_micros.desc(), is_retry.desc()],
        buckets=[-floor(sort_micros / (60 * MICROS_PER_SECOND))],
        aggregate=F.min,
        value=when(
            is_retry, struct(micros.alias("micros"), "response_id", "status_code")
        ),
        name="next",
    )
    wait_micros = col("next.micros") - micros
    retry = when(wait_micros <= RETRY_LATEST_SECONDS * MICROS_PER_SECOND, col("next"))
    return with_next_retry.filter(~is_retry).select(
        "response_id",
        "id",
        retry["response_id"].alias("retry_response_id"),
        retry["status_code"].alias("retry_status"),
        floor((retry["micros"] - micros) / MICROS_PER_SECOND)
        .cast("int")
        .alias("wait_seconds"),
        is_success(retry["status_code"]).alias("recovered"),
    )


def match_retries(responses: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain a table of first-attempt 503s and their retries, if any, regardless of arrival order.

    A stream-stream outer join would require a watermark and delay the unmatched rows.
    """
    calls_table = job.table("calls", _CALL)
    matches_table = job.table("matches", _CALL)
    is_initial_503 = (col("attempt") == 1) & (
        col("status_code") == HTTP_SERVICE_UNAVAILABLE
    )
    candidate_calls = responses.filter(is_initial_503 | (col("attempt") == 2)).select(
        "response_id", *REQUEST_KEYS, "attempt", "requested_at", "status_code"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df.distinct()) as incoming_calls:
            calls_table.upsert(incoming_calls, label)
            affected_calls = calls_table.read_keys(
                incoming_calls.select(REQUEST_KEYS).distinct()
            )
            matches_table.upsert(pair_retries(affected_calls), label)

    return job.start(candidate_calls, process_batch)


def matched_retries(job: StreamJob) -> DataFrame:
    """Read the retry matches written by :func:`match_retries`."""
    return job.table("matches", _CALL).read(missing=MATCH_SCHEMA)


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full response log and return call counts by outcome per sliding one-hour window."""
    job = StreamJob(create_scratch_lake(spark), "api_health")
    watch_health(stream_table(spark, data_dir, "api_responses"), job).awaitTermination()
    return health_counts(job)


def stream_match_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full response log and return each first-attempt 503 with its retry, if any."""
    job = StreamJob(create_scratch_lake(spark), "retries")
    match_retries(
        stream_table(spark, data_dir, "api_responses"), job
    ).awaitTermination()
    return matched_retries(job)
