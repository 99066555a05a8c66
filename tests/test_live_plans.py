"""Tests that streaming jobs match their reference SQL regardless of batching and restarts."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from clicksieve.plans import live, live_sql
from clicksieve.sources import replay, tables
from clicksieve.storage.hourly import HourlyTable
from clicksieve.storage.tables import BatchLog
from clicksieve.streaming.job import LiveJob
from tests.support import assert_matches_sql, rows, run_selected_checks, sql_rows

PLAN_SQL_PAIRS = [
    (live.live_bot_detection, live_sql.LIVE_BOT_DETECTION),
    (live.live_bot_detection_millis, live_sql.LIVE_BOT_DETECTION_MILLIS),
    (live.live_arrival_bot_detection, live_sql.LIVE_ARRIVAL_BOT_DETECTION),
    (live.live_detector_heartbeat, live_sql.LIVE_DETECTOR_HEARTBEAT),
    (live.live_tagged_event_feed, live_sql.LIVE_TAGGED_EVENT_FEED),
    (live.detection_restart, live_sql.DETECTION_RESTART),
    (live.live_closed_windows, live_sql.LIVE_CLOSED_WINDOWS),
    (live.live_early_alerts, live_sql.LIVE_EARLY_ALERTS),
    (live.live_trailing_state, live_sql.LIVE_TRAILING_STATE),
    (live.live_sessions, live_sql.LIVE_SESSIONS),
    (live.live_recent_activity, live_sql.LIVE_RECENT_ACTIVITY),
    (live.live_top_talkers, live_sql.LIVE_TOP_TALKERS),
    (live.live_event_store, live_sql.LIVE_EVENT_STORE),
    (live.live_block_changes, live_sql.LIVE_BLOCK_CHANGES),
    (live.live_blocked_traffic, live_sql.LIVE_BLOCKED_TRAFFIC),
    (live.live_click_view_match, live_sql.LIVE_CLICK_VIEW_MATCH),
    (live.live_dedup_events, live_sql.LIVE_DEDUP_EVENTS),
]

parametrize_plans = pytest.mark.parametrize(
    "plan, sql", PLAN_SQL_PAIRS, ids=[plan.__name__ for plan, _ in PLAN_SQL_PAIRS]
)


@contextmanager
def rough_run() -> Iterator[set[str]]:
    """Run each job in three micro-batches, injecting one crash per table right after a write.

    Yields the paths of the tables whose writes triggered a crash and restart.
    """
    crashed_paths = set()
    original_catch_up = LiveJob.catch_up

    def split_into_batches(table, arrival, count=3, as_text=None):
        return replay.deliveries(table, arrival, count, as_text)

    def inject_crash(write_fn):
        def write_and_crash(table, *args):
            write_fn(table, *args)
            if args[-1] and table.folder.path not in crashed_paths:
                crashed_paths.add(table.folder.path)
                raise OSError("staged crash")

        return write_and_crash

    def catch_up_with_retries(job, source):
        while True:
            try:
                return original_catch_up(job, source)
            except StreamingQueryException as error:
                if "staged crash" not in str(error):
                    raise

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
        patch.setattr(live, "deliveries", split_into_batches)
        for table_cls, method in [
            (BatchLog, "append"),
            (HourlyTable, "append"),
            (HourlyTable, "replace"),
        ]:
            patch.setattr(table_cls, method, inject_crash(getattr(table_cls, method)))
        patch.setattr(LiveJob, "catch_up", catch_up_with_retries)
        yield crashed_paths


def compare_selected_plans(request, spark, data_dir):
    def compare(plan, sql):
        return assert_matches_sql(plan(spark, data_dir), sql, data_dir)

    return run_selected_checks(request, compare)


@pytest.fixture(scope="module")
def after_crashes(request, spark, edge_data):
    with rough_run() as crashed_paths:
        comparisons = compare_selected_plans(request, spark, edge_data)
    assert len(crashed_paths) >= sum(
        not future.exception() for future in comparisons.values()
    )
    return comparisons


@pytest.fixture(scope="module")
def without_input(request, spark, empty_data):
    return compare_selected_plans(request, spark, empty_data)


@parametrize_plans
def test_edge_cases_in_batches_with_crashes(after_crashes, plan, sql):
    assert after_crashes[plan].result() > 0


@parametrize_plans
def test_empty_tables(without_input, plan, sql):
    assert without_input[plan].result() == 0


def test_both_detectors_run_concurrently(spark, edge_data):
    result = live.run_both_detectors(spark, edge_data)
    assert assert_matches_sql(result, live_sql.RUN_BOTH_DETECTORS, edge_data) > 0


def test_blocklist_matches_flagged_ips(spark, edge_data):
    flagged_ips = sql_rows(f"SELECT ip FROM ({live_sql.LIVE_BOT_DETECTION})", edge_data)
    assert rows(live.live_blocklist(spark, edge_data), "ip") == flagged_ips


def test_topic_receives_each_line_exactly_once_with_contiguous_offsets(
    spark, edge_data
):
    with rough_run() as crashed_paths:
        topic_df = live.file_drop_to_topic(spark, edge_data, partitions=4)
    lines = sql_rows(
        "SELECT file_name, line_no, NULL, line_text FROM partner_lines", edge_data
    )
    assert rows(topic_df, "file_name", "line_no", "msg_key", "msg_value") == lines
    offsets_by_partition = defaultdict(list)
    for partition, offset in rows(topic_df, "partition_no", "offset_no"):
        offsets_by_partition[partition].append(offset)
    assert sorted(offsets_by_partition) == [0, 1, 2, 3]
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert crashed_paths


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        live.live_bot_detection(spark, str(tmp_path))
