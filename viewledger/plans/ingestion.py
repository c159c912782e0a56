"""Jobs that process raw API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators import channels, items, listings, reconciliation
from viewledger.operators.page_chains import walk_page_chains
from viewledger.operators.responses import classify_responses
from viewledger.sources.files import materialize, new_scratch_path
from viewledger.sources.landing import write_landing, read_landing
from viewledger.sources.store import VideoStore
from viewledger.sources.tables import read_responses, read_runs


def read_landed_files(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Classify the responses in a JSON Lines landing directory and quarantine the corrupt ones.

    Without `landing_dir`, the responses table is first written to a scratch landing directory.
    """
    if landing_dir is None:
        landing_dir = new_scratch_path(spark, "landing")
        write_landing(read_responses(spark, tables_dir), landing_dir)
    classified = materialize(classify_responses(read_landing(spark, landing_dir)))
    corrupt = classified.where(F.col("state") == "corrupt").withColumnRenamed(
        "corrupt_body", "body"
    )
    VideoStore(spark, store_dir).corrupt_responses.append_new(corrupt)
    return classified.drop("corrupt_body")


def channel_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's channel lookup status, channel name, playlist and subscriber count."""
    return channels.channel_info(
        read_responses(spark, tables_dir), read_runs(spark, tables_dir)
    )


def subscriber_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the change in each channel's subscriber count between runs."""
    responses = read_responses(spark, tables_dir)
    return channels.subscriber_growth(responses, read_runs(spark, tables_dir))


def playlist_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's video IDs in listing order."""
    return listings.playlist_ids(read_responses(spark, tables_dir))


def id_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each run's video IDs into batches of 50 for detail requests."""
    return listings.id_batches(playlist_ids(spark, tables_dir))


def page_chain_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow pagination tokens to find each playlist page's position and detect missing pages."""
    return walk_page_chains(read_responses(spark, tables_dir))


def normalize_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten each valid video item into a typed record."""
    return items.normalized_videos(items.parse_items(read_responses(spark, tables_dir)))


def rejected_items(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine unrecoverable video items and return them with their rejection reasons."""
    quarantine = VideoStore(spark, store_dir).rejected_items
    parsed = items.parse_items(
        read_responses(spark, tables_dir), keep_rejected_json=True
    )
    quarantine.append_new(items.rejected_items(parsed))
    return quarantine.read().drop("item")


def listed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records each run would load: the first valid record per listed video."""
    responses = read_responses(spark, tables_dir)
    return reconciliation.listed_videos(items.parse_items(responses), responses)


def listing_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find video IDs that appear in a run's listing or its detail responses, but not both."""
    return reconciliation.listing_mismatches(read_responses(spark, tables_dir))


def ingest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the items each run dropped at each step between listing and loading."""
    return reconciliation.ingest_funnel(read_responses(spark, tables_dir))
