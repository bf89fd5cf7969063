"""Resolve the detail API's call log to one outcome per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

REQUEST_KEYS = ["id", "search_date", "city", "radius"]

# The API is rate limited to 15 calls per minute. It returns 503 when overloaded, which triggers one retry.
CALLS_PER_WINDOW = 15
WINDOW_SECONDS = 60
HTTP_SERVICE_UNAVAILABLE = 503
MIN_ERROR_STATUS = 400

RESPONSE_SCHEMA = (
    "response_id bigint, id bigint, search_date date, city string, radius string, attempt int, "
    "requested_at timestamp, status_code int, body string"
)


def is_success(status: Column) -> Column:
    """Check whether a call succeeded, treating a null status (timeout) as a failure. Never null."""
    return coalesce(status < MIN_ERROR_STATUS, lit(False))


def is_fetched() -> Column:
    """Check whether a resolved request ended with a successful response."""
    return col("outcome").isin("ok", "ok_after_retry")


def resolve_request_outcomes(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per request with its ``outcome`` and final response.

    The outcome is ``ok``, ``ok_after_retry``, ``retry_failed`` or ``failed``. Attempts logged more
    than once are deduplicated to the latest response. ``response_id``, ``status_code`` and
    ``passthrough_cols`` come from the final response, and are null if the first attempt is missing.
    """
    response = struct("response_id", "status_code", *passthrough_cols)
    attempts = responses.groupBy(REQUEST_KEYS).agg(
        *(
            max_by(response, when(col("attempt") == attempt, col("response_id"))).alias(
                name
            )
            for attempt, name in ((1, "first"), (2, "retry"))
        )
    )
    first, retry = col("first"), col("retry")
    is_overloaded = first["status_code"] == HTTP_SERVICE_UNAVAILABLE
    outcome = (
        when(is_success(first["status_code"]), "ok")
        .when(is_overloaded & is_success(retry["status_code"]), "ok_after_retry")
        .when(is_overloaded, "retry_failed")
        .otherwise("failed")
    )
    final_response = when(is_overloaded & retry.isNotNull(), retry).otherwise(first)
    return attempts.select(
        *REQUEST_KEYS, outcome.alias("outcome"), final_response.alias("deciding")
    ).select(*REQUEST_KEYS, "outcome", "deciding.*")
