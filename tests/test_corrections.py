"""Tests that correcting stored records gives the expected rows and limits text-column shuffles."""

from unittest.mock import patch

import pytest

from tests.support import make_df, settings, values, video
from tests.test_refresh import FIRST, LATE_RESPONSES, make_landed_tables
from viewledger.drills import late_delivery_drill
from viewledger.refresh import refresh_in_stages
from viewledger.schemas import COLLECTION_KEY, STORED_VIDEO
from viewledger.sizes import BROADCAST_ROWS_SETTING
from viewledger.sources import layout
from viewledger.sources.store import VideoStore

DATES = ["2026-01-01"]


@pytest.fixture
def title_shuffles(spark):
    """Record planned shuffles of the title column for every DataFrame written or collected."""
    shuffles, df_class = [], type(spark.range(0))

    def record_shuffles(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange" and "title:" in node.schema().catalogString():
            shuffles.append(node.outputPartitioning().toString())
        children = node.children()
        for i in range(children.size()):
            record_shuffles(children.apply(i))

    def instrument(action):
        def wrapper(df):
            record_shuffles(df._jdf.queryExecution().executedPlan())
            return action(df)

        return wrapper

    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(df_class, "write", property(instrument(df_class.write.fget))),
        patch.object(df_class, "collect", instrument(df_class.collect)),
    ):
        yield shuffles


def test_correction_shuffles_text_no_more_than_initial_load(spark, title_shuffles):
    audit_df = late_delivery_drill(
        make_landed_tables(spark, FIRST), make_landed_tables(spark, LATE_RESPONSES)
    )
    assert values(audit_df, "rows_corrected", "history_rows", "backup_rows") == [
        (1, 3, 3)
    ]
    # Two refreshes, four shuffles each: select videos, then lay out history, snapshot and backups.
    assert len(title_shuffles) == 2 * 4


def test_videos_are_joined_once_when_runs_exceed_broadcast_threshold(
    spark, title_shuffles
):
    with settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        assert "run log" in refresh_in_stages(
            make_landed_tables(spark, FIRST), VideoStore(spark)
        )
    run_shuffles = [
        shuffle
        for shuffle in title_shuffles
        if "run_id" in shuffle and "video_id" not in shuffle
    ]
    # Two more shuffles look up the pending runs' responses: one for videos, one for rejected items.
    assert len(run_shuffles) == 1 + 2


def test_digests_distinguish_similar_rows(spark):
    rows = [
        (None, None, None),
        ("", None, None),
        (None, "", None),
        ("-", None, None),
        ("ab", "c", None),
        ("a", "bc", None),
        ("a1:b", None, None),
        ("a", "b", None),
        ("a", "b", "2026-01-01 00:00:00"),
        ("a", "b", "2026-01-01 00:00:00.000001"),
    ]
    duplicated_df = make_df(spark, "a string, b string, at timestamp_ntz", rows * 2)
    digest_counts = (
        layout.with_digest(duplicated_df, duplicated_df.columns)
        .groupBy("digest")
        .count()
        .dropna()
    )
    assert values(digest_counts, "count") == [2] * len(rows)


@pytest.mark.parametrize("name", ["history", "backups"])
def test_correction_succeeds_after_interrupted_correction(spark, at_any_size, name):
    store = VideoStore(spark)

    def load(**titles):
        rows = [
            video(video_id, title=title, run_id=1) for video_id, title in titles.items()
        ]
        videos_df = make_df(spark, STORED_VIDEO, rows)
        runs_df = videos_df.select("run_id", *COLLECTION_KEY).distinct()
        if name == "history":
            store.history.set_runs(runs_df, videos_df, DATES)
        else:
            store.backups.correct(runs_df, videos_df, DATES)
            store.backups.write(videos_df, DATES)

    load(a="first", b="first", c=None, d="first")
    with patch.object(layout, "archive", side_effect=OSError), pytest.raises(OSError):
        load(a="second", b="first", c=None, d="first")
    final_titles = {"a": "second", "b": None, "c": None, "e": "third"}
    load(**final_titles)
    stored_df = getattr(store, name).read().orderBy("video_id")
    assert values(stored_df, "video_id", "title") == list(final_titles.items())
