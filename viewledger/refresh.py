"""Incrementally load landed API responses into snapshot, history, CSV copies, run log and report.

A refresh first ingests new responses and API call records. It then classifies every run whose
inputs have changed since its last report, and reconciles the tables with the outcome. Rows may
therefore arrive out of order and across any number of refreshes: a late-arriving row can add
videos, supersede a record, correct a log row, or change whether a run is accepted or rejected.

The writes do not share a transaction. Instead, each is idempotent and the report is written last,
so rerunning an interrupted refresh completes it.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.concurrency import run_concurrently
from viewledger.operators.groups import skew_aware_join
from viewledger.operators.intake import summarise_run_responses, extract_run_videos
from viewledger.operators.items import explode_items, rejected_items
from viewledger.operators.quota import with_call_costs
from viewledger.operators.runs import is_loaded, classify_runs
from viewledger.operators.snapshots import replace_channels
from viewledger.operators.validation import validate_input
from viewledger.schemas import COLLECTION_KEY, CORRUPT_RESPONSE, STORED_COLUMNS
from viewledger.sizes import fits_broadcast
from viewledger.sources.files import materialize
from viewledger.sources.history import Dates, collection_dates
from viewledger.sources.landing import read_landing
from viewledger.sources.store import VideoStore
from viewledger.sources.tables import align_to_schema, read_as_delivered

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landed:
    """An input batch from the collector. It may repeat or omit rows from earlier refreshes."""

    responses: DataFrame
    runs: DataFrame
    calls: DataFrame
    prices: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, tables_dir: str, landing_dir: str | None = None
    ) -> "Landed":
        """Read the input tables, taking responses from JSON Lines if `landing_dir` is given."""
        load = partial(read_as_delivered, spark, tables_dir)
        responses = (
            read_landing(spark, landing_dir) if landing_dir else load("raw_responses")
        )
        return cls(
            responses,
            load("collection_runs"),
            load("api_calls"),
            load("endpoint_costs"),
        )


class NoRunsLoadedError(RuntimeError):
    """Every landed run was rejected. The refresh completed, and `report` gives the reasons."""

    def __init__(self, report: DataFrame):
        super().__init__("every landed run was refused")
        self.report = report


def refresh(landed: Landed, store: VideoStore, must_load: bool = False) -> None:
    """Load the landed batch into the store. Input validation errors are raised before any write.

    With `must_load`, raise NoRunsLoadedError at the end if no landed run is in the store.
    """
    for stage in refresh_in_stages(landed, store):
        logger.info("refresh of %s: wrote the %s", store.folder, stage)
    if must_load:
        landed_runs = landed.responses.select("run_id").distinct()
        report = store.refresh_report().join(landed_runs, "run_id", "left_semi")
        if report.where(is_loaded()).isEmpty():
            raise NoRunsLoadedError(report)


def refresh_in_stages(landed: Landed, store: VideoStore) -> Iterator[str]:
    """Run a refresh, yielding after each write stage. It is safe to interrupt at any point."""
    spark = store.spark
    runs = validate_input(landed.runs, "collection_runs")
    calls = validate_input(landed.calls, "api_calls", may_be_empty=True)
    prices = validate_input(landed.prices, "endpoint_costs", may_be_empty=True)
    responses = validate_input(landed.responses, "raw_responses")

    is_malformed = (
        F.isnull("response_id") | F.isnull("run_id") | F.isnull("http_status")
    )
    run_concurrently(
        spark,
        lambda: store.responses.take_in(responses.where(~is_malformed)),
        lambda: store.calls.append_new(calls),
        lambda: _quarantine_responses(store, responses.where(is_malformed)),
    )
    yield "intake"

    pending = materialize(_pending_runs(runs, store))
    if pending.isEmpty():
        logger.warning("nothing was loaded: no run has anything new")
        return
    parsed, calls = (
        _filter_by_runs(table.read(), pending)
        for table in (store.responses, store.calls)
    )
    videos = materialize(extract_run_videos(parsed))
    costs = with_call_costs(calls, prices)
    classified = materialize(
        classify_runs(pending, summarise_run_responses(parsed), videos, costs)
    )
    loaded = classified.where(is_loaded())
    rejected = classified.where(~is_loaded())

    reopened = classified.where(F.col("reopened") & F.isnotnull("channel_id"))
    dates = collection_dates(reopened)
    run_keys = reopened.where(is_loaded()).select("run_id", *COLLECTION_KEY)
    readings = skew_aware_join(videos, run_keys, ["run_id"], stored=True).select(
        *STORED_COLUMNS
    )
    if not fits_broadcast(run_keys):
        # Materialize once to avoid repeating the shuffle join for every write below.
        readings = materialize(readings)

    def write_history() -> None:
        if dates:
            store.history.set_runs(reopened, readings, dates)

    pages_with_rejects = parsed.where(F.isnotnull("rejected_json"))
    run_concurrently(
        spark,
        write_history,
        lambda: _quarantine_responses(store, parsed.where("corrupt")),
        lambda: store.rejected_items.append_new(
            rejected_items(explode_items(pages_with_rejects))
        ),
        lambda: store.refused_runs.append_new(
            rejected.withColumnRenamed("outcome", "reason")
        ),
    )
    yield "history"

    if dates:
        run_concurrently(
            spark,
            lambda: _write_snapshot(store, reopened, readings),
            lambda: _write_backups(store, reopened, readings, dates),
        )
    yield "snapshot and CSV copies"

    # A rejected run stays in the log only if the history has its videos from another source.
    collections = store.history.read(dates).select(*COLLECTION_KEY).distinct()
    withdrawn = reopened.where(~is_loaded()).join(
        collections, list(COLLECTION_KEY), "left_anti"
    )
    store.run_log.put(loaded, withdrawn=withdrawn)
    yield "run log"

    run_concurrently(
        spark,
        lambda: store.judged_runs.put(classified),
        lambda: _log_run_outcomes(classified),
    )
    yield "report"


def _pending_runs(runs: DataFrame, store: VideoStore) -> DataFrame:
    """Return landed runs with changed inputs, flagged `reopened` unless only API calls changed."""
    metadata_cols = [*COLLECTION_KEY, "finished_at"]
    previous_state = store.judged_runs.read().select(
        "run_id", F.struct("*").alias("last")
    )
    call_counts = (
        store.calls.read().groupBy("run_id").agg(F.count("*").alias("call_rows"))
    )
    landed_runs = (
        store.responses.read()
        .groupBy("run_id")
        .agg(F.count("*").alias("response_rows"))
        .join(call_counts, "run_id", "left")
        .join(runs, "run_id", "left")
        .join(previous_state, "run_id", "left")
        .withColumns({col: F.coalesce(col, f"last.{col}") for col in metadata_cols})
    )
    predicates = [
        f"{col} IS DISTINCT FROM last.{col}"
        for col in [*metadata_cols, "response_rows"]
    ]
    return (
        landed_runs.withColumn("reopened", F.expr(" OR ".join(predicates)))
        .where("reopened OR call_rows IS DISTINCT FROM last.call_rows")
        .drop("last")
    )


def _filter_by_runs(
    df: DataFrame, runs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    filtered = skew_aware_join(df, runs.select("run_id"), ["run_id"], how, stored=True)
    return filtered.select(*df.columns)


def _quarantine_responses(store: VideoStore, corrupt: DataFrame) -> None:
    store.corrupt_responses.append_new(
        align_to_schema(corrupt, CORRUPT_RESPONSE).distinct()
    )


def _write_snapshot(
    store: VideoStore, reopened: DataFrame, readings: DataFrame
) -> None:
    rejected = reopened.where(~is_loaded())
    channels = reopened.where(is_loaded()).select("channel_id")
    stale_channels = (
        _filter_by_runs(store.snapshot.records(), rejected)
        .select("channel_id")
        .distinct()
    )
    if stale_channels.isEmpty():
        store.snapshot.update(channels, lambda df: replace_channels(df, readings))
    else:
        stale_channels = materialize(stale_channels)
        rebuilt = _rebuild_snapshot(store, stale_channels)

        def apply_changes(df: DataFrame) -> DataFrame:
            remaining = _filter_by_runs(df, rejected, "left_anti")
            return replace_channels(replace_channels(remaining, rebuilt), readings)

        store.snapshot.update(channels.union(stale_channels), apply_changes)
    store.export.mirror(store.snapshot)


def _rebuild_snapshot(store: VideoStore, channels: DataFrame) -> DataFrame:
    """Rebuild the channels' snapshot from baseline rows and loaded runs still in the history."""
    baseline, history = (
        skew_aware_join(df, channels, ["channel_id"], "left_semi", stored=True)
        for df in (store.snapshot.opening_records(), store.history.records())
    )
    return materialize(replace_channels(baseline, history.where(F.isnotnull("run_id"))))


def _write_backups(
    store: VideoStore, reopened: DataFrame, readings: DataFrame, dates: Dates
) -> None:
    store.backups.correct(reopened, store.history.read(dates), dates)
    store.backups.write(readings, dates)


def _log_run_outcomes(classified: DataFrame) -> None:
    outcomes = Counter()
    alerts = Counter()
    video_count = 0
    summary = classified.groupBy("outcome", "alert").agg(
        F.count("*"), F.sum("videos_loaded")
    )
    for outcome, alert, count, videos_loaded in summary.collect():
        outcomes[outcome] += count
        alerts[alert] += count
        video_count += videos_loaded
    rejections = {
        reason: count
        for reason, count in sorted(outcomes.items())
        if reason != "loaded"
    }
    logger.info(
        "loaded %d runs with %d videos; refused: %s",
        outcomes["loaded"],
        video_count,
        rejections,
    )
    if outcomes["channel_not_found"]:
        logger.warning(
            "%d runs did not find their channel", outcomes["channel_not_found"]
        )
    for level in sorted(alerts.keys() - {"normal"}):
        logger.warning("%d runs reached the quota alert '%s'", alerts[level], level)
    if not outcomes["loaded"]:
        logger.warning(
            "nothing was loaded: all %d pending runs were refused", outcomes.total()
        )
