"""Classify landed API responses and report the retry outcomes of failed collection stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.bodies import items_of, parse_pagination
from viewledger.operators.groups import skew_aware_join

CHANNELS = "channels.list"
PLAYLIST_ITEMS = "playlistItems.list"
VIDEOS = "videos.list"

HTTP_OK = 200
HTTP_QUOTA_EXCEEDED = 403
# The collector stops retrying a stage after this many failures.
MAX_ATTEMPTS = 3


def filter_successful(responses: DataFrame, *endpoints: str) -> DataFrame:
    return responses.where(
        (F.col("http_status") == HTTP_OK) & F.col("endpoint").isin(*endpoints)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its state, item count and delivery count.

    The state is 'http_error', 'corrupt', 'empty' or 'ok'. Only corrupt responses retain their
    body, as `corrupt_body`, so valid bodies are never shuffled.
    """
    is_success = F.col("http_status") == HTTP_OK
    with_item_counts = responses.withColumn(
        "items", F.when(is_success, F.array_size(items_of("body")))
    )
    state = (
        F.when(~is_success, "http_error")
        .when(F.col("items") > 0, "ok")
        .when(is_success.isNull() | parse_pagination("body").isNull(), "corrupt")
        .otherwise("empty")
    )
    response_keys = ["response_id", "run_id", "endpoint", "received_at"]
    diagnostic_columns = {
        "item_count": F.coalesce("items", F.lit(0)),
        "body_chars": F.length("body").cast("bigint"),
        "corrupt_body": F.when(F.col("state") == "corrupt", F.col("body")),
    }
    return (
        with_item_counts.withColumn("state", state)
        .withColumns(diagnostic_columns)
        .groupBy(*response_keys, "state", *diagnostic_columns)
        .agg(F.count("*").alias("copies"))
        .select(*response_keys, "copies", "state", *diagnostic_columns)
    )


def retry_report(responses: DataFrame) -> DataFrame:
    """Return the retry outcome for each run and endpoint with at least one failure.

    A retry restarts its stage, so every success before the last failure counts as a wasted call.
    """
    stage_keys = ["run_id", "endpoint"]
    status = F.col("http_status")
    response_id = F.col("response_id")
    calls = responses.select(*stage_keys, "response_id", "http_status")
    last_failures = (
        calls.where(status != HTTP_OK)
        .groupBy(*stage_keys)
        .agg(F.max("response_id").alias("last_failure"))
    )
    failure_count = F.count_if(status != HTTP_OK)
    outcome = (
        F.when(F.bool_or(status == HTTP_QUOTA_EXCEEDED), "quota_exceeded")
        .when(failure_count >= MAX_ATTEMPTS, "gave_up")
        .when(F.bool_or(response_id > F.col("last_failure")), "recovered")
        .otherwise("unresolved")
    )
    is_wasted = (status == HTTP_OK) & (response_id < F.col("last_failure"))
    return (
        skew_aware_join(calls, last_failures, stage_keys)
        .distinct()
        .groupBy(*stage_keys)
        .agg(
            failure_count.alias("failures"),
            F.max(F.when(response_id == F.col("last_failure"), status)).alias(
                "last_status"
            ),
            F.count_if(is_wasted).alias("wasted_calls"),
            outcome.alias("outcome"),
        )
    )
