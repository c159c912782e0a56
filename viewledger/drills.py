"""Failure recovery and late-arriving data drills for the refresh, each on a temporary store."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.audits import audit_loads
from viewledger.refresh import Landed, refresh, refresh_in_stages
from viewledger.schemas import COUNTERS, VIDEO_COLUMNS
from viewledger.sources.files import materialize
from viewledger.sources.history import collection_dates
from viewledger.sources.layout import CHANNEL_READING_KEY, with_digest
from viewledger.sources.store import VideoStore

logger = logging.getLogger(__name__)


def restart_drill(landed: Landed) -> DataFrame:
    """Interrupt an initial refresh after its history write, then restart, replay and audit it."""
    spark = landed.responses.sparkSession
    store = VideoStore(spark)
    for stage in refresh_in_stages(landed, store):
        if stage == "history":
            break
    for attempt in ("restart", "replay"):
        logger.info("recovery drill: %s", attempt)
        refresh(landed, VideoStore(spark, store.folder))
    return _audit_store(store, [f"total_{counter}" for counter in COUNTERS])


def late_delivery_drill(
    first: Landed, second: Landed, tables_dir: str | None = None
) -> DataFrame:
    """Load two deliveries in order and audit the rows inserted and updated by the second."""
    store = VideoStore(first.responses.sparkSession, tables_dir=tables_dir)
    landed_run_ids = first.responses.select("run_id").union(
        second.responses.select("run_id")
    )
    runs = first.runs.unionByName(second.runs).join(landed_run_ids.distinct(), "run_id")
    dates = collection_dates(runs)
    key_cols = list(CHANNEL_READING_KEY)

    def read_digests() -> DataFrame:
        return with_digest(store.history.read(dates), VIDEO_COLUMNS).select(
            *key_cols, "digest"
        )

    def deduplicate(df: DataFrame, digest_alias: str) -> DataFrame:
        # Deduplicate by grouping on the join key so that the join can reuse the shuffle.
        grouped = df.groupBy(*key_cols).agg(F.collect_set("digest").alias("digests"))
        return grouped.select(*key_cols, F.explode("digests").alias(digest_alias))

    if not first.responses.isEmpty():
        refresh(first, store)
    before = materialize(read_digests())
    refresh(second, store)
    joined = deduplicate(before, "before").join(
        deduplicate(read_digests(), "after"), key_cols
    )
    corrected = joined.where(F.col("before") != F.col("after"))
    metrics = ["total_views", "api_calls", "quota_used"]
    return _audit_store(store, metrics, rows_before=before, rows_corrected=corrected)


def _audit_store(
    store: VideoStore, metrics: list[str], **dfs_to_count: DataFrame
) -> DataFrame:
    tables = {
        "history": store.history,
        "backup": store.backups,
        "snapshot": store.snapshot,
    }
    table_dfs = {f"{name}_rows": table.read() for name, table in tables.items()}
    return audit_loads(store.run_log.read(), metrics, dfs_to_count | table_dfs)
