"""Tests for streaming job output between micro-batches and for state eviction."""

import json
import logging
import time
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicksieve import Windowing
from clicksieve.plans import live_sql
from clicksieve.sources.tables import SCHEMAS
from clicksieve.storage.tables import KeyedTable
from clicksieve.streaming import detectors
from clicksieve.streaming.activity import (
    RecentActivity,
    TopTalkers,
    TrailingState,
    Sessionizer,
)
from clicksieve.streaming.alerts import EarlyAlerts
from clicksieve.streaming.blocking import EventStore, FirewallFeed
from clicksieve.streaming.closed_windows import ClosedWindows
from clicksieve.streaming.detectors import (
    ArrivalTimeDetector,
    EventTimeDetector,
    HeartbeatDetector,
)
from clicksieve.streaming.ingestion import EventDeduplicator
from clicksieve.streaming.job import LiveJob
from clicksieve.streaming.matching import ClickViewMatcher
from clicksieve.streaming.serving import TaggedEventFeed
from tests.support import (
    NOON,
    assert_matches_sql,
    extreme_events,
    fits_int64,
    epoch_to_datetime,
    make_message,
    random_events,
    rows,
    sql_rows,
    reference_window_totals,
    write_rows,
    write_tables,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def stage_input_file(job: LiveJob, table: str, records: list[tuple]) -> DataFrame:
    """Write a new Parquet file to the job's input directory and return the streaming source."""
    input_dir = Path(job.output).with_name("drop")
    write_rows(input_dir / f"{time.time_ns()}.parquet", table, records)
    return job.spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))


def process_records(job: LiveJob, table: str, records: list[tuple]) -> None:
    job.catch_up(stage_input_file(job, table, records))


def wait_for(condition: Callable[[], object], query: StreamingQuery) -> None:
    deadline = time.monotonic() + 180
    while not condition():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


def make_line(ip: str, offset_s: int, arrival_offset_s: int | None = None) -> tuple:
    text = json.dumps(
        {"type": "view", "ip": ip, "event_time": str(NOON + offset_s), "url": "/"}
    )
    return "file", 1, epoch_to_datetime(NOON + (arrival_offset_s or offset_s)), text


def make_topic_record(
    ip: str, event_s: int, category: int = 1, kind: str = "click", delay: int = 0
) -> tuple:
    return (
        0,
        0,
        epoch_to_datetime(event_s + delay),
        None,
        make_message(ip, event_s, category, kind),
    )


def make_event(ip: str, offset_s: int) -> tuple:
    return offset_s, NOON + offset_s, 1, ip, "view", epoch_to_datetime(NOON + offset_s)


def make_request(ip: str, offset_s: int, kind: str = "view") -> tuple:
    return (
        offset_s,
        "partner",
        kind,
        ip,
        str(NOON + offset_s),
        "/",
        epoch_to_datetime(NOON + offset_s),
    )


def test_each_detection_renews_bot_ttl(spark, output):
    published = []
    detector = EventTimeDetector(
        spark,
        output,
        clock="event",
        on_bots=lambda bots: published.append(rows(bots, "ip")),
    )
    process_records(
        detector,
        "topic_records",
        [make_topic_record("o'brien", 0), make_topic_record("undone", 0)] * 6,
    )
    assert rows(detector.bots.read()) == [("o'brien", 600), ("undone", 600)]
    new_records = [
        make_topic_record("o'brien", 300),
        make_topic_record("undone", 0, kind="view"),
    ] * 6
    process_records(detector, "topic_records", new_records)
    assert rows(detector.living_bots(as_of=1200)) == [("o'brien", 900, 300)]
    assert set(rows(detector.flagged_windows(), "ip")) == {("o'brien",)}
    assert published == [[("o'brien",), ("undone",)], [("o'brien",)]]


def test_running_detector_timestamps_bots_with_wall_clock(spark, output, tmp_path):
    detector = EventTimeDetector(spark, output)
    input_dir = tmp_path / "drop"
    records = [make_topic_record("bot", 0)] * 6 + [make_topic_record("person", 0)]
    write_rows(input_dir / "first.parquet", "topic_records", records)
    source = spark.readStream.schema(SCHEMAS["topic_records"]).parquet(str(input_dir))
    started_s = int(time.time())
    query = detector.start(source, trigger_s=1)
    try:
        query.processAllAvailable()
        [(ip, written_s, _)] = rows(detector.living_bots())
        assert query.isActive
    finally:
        query.stop()
    assert ip == "bot" and started_s <= written_s <= time.time()
    assert rows(detector.living_bots(as_of=written_s + 600)) == []


@pytest.mark.parametrize("windowing", [Windowing(70, 30), Windowing(250, 10)], ids=str)
def test_only_changed_windows_are_published(spark, output, windowing):
    events = random_events(seed=12, span_s=900)
    new_events = random_events(seed=13, count=9, span_s=900)
    detector = EventTimeDetector(spark, output, windowing=windowing)
    for batch in (events, new_events):
        process_records(
            detector, "topic_records", [make_topic_record(*event) for event in batch]
        )
    totals = rows(
        detector.windows.read(), "ip", "start", "clicks", "views", "n_categories"
    )
    assert totals == reference_window_totals(events + new_events, windowing)
    published = rows(detector.windows.changes.read_batches([1]), "ip", "start")
    assert published == [
        window[:2] for window in reference_window_totals(new_events, windowing)
    ]


def test_streaming_windows_handle_int64_boundaries(spark, output):
    detector = EventTimeDetector(spark, output)
    events = extreme_events()
    process_records(
        detector,
        "topic_records",
        [make_topic_record(*event, delay=-event[1]) for event in events],
    )
    totals = rows(
        detector.windows.read(), "ip", "start", "clicks", "views", "n_categories"
    )
    assert totals == [
        w
        for w in reference_window_totals(events, Windowing())
        if fits_int64(w[1], w[1] + 600)
    ]


def test_lateness_limit_drops_late_and_future_messages(spark, output):
    detector = EventTimeDetector(spark, output, lateness_s=300)
    delays = {"timely": 299, "late": 300, "ahead": -1}
    process_records(
        detector,
        "topic_records",
        [make_topic_record(ip, NOON, delay=s) for ip, s in delays.items()] * 6,
    )
    assert rows(detector.bots.read(), "ip") == [("timely",)]


def test_batch_slower_than_ttl_still_writes_active_bots(spark, output, monkeypatch):
    detector = EventTimeDetector(spark, output)
    clock = SimpleNamespace(time=lambda: NOON)
    original_upsert = detector.windows.upsert

    def slow_upsert(windows, batch_id):
        original_upsert(windows, batch_id)
        clock.time = lambda: NOON + 3600 * (batch_id + 1)

    monkeypatch.setattr(detectors, "time", clock)
    monkeypatch.setattr(detector.windows, "upsert", slow_upsert)
    monkeypatch.setattr(KeyedTable, "MERGE_EVERY", 2)
    for ip in ("expired", "living"):
        process_records(detector, "topic_records", [make_topic_record(ip, 0)] * 6)
        assert rows(detector.living_bots(), "ip", "seconds_left") == [(ip, 600)]
    assert rows(detector.bots.read(), "ip") == [("living",)]


def test_state_partitions_are_configurable_per_job(spark, output):
    detector = EventTimeDetector(spark, output)
    source = stage_input_file(detector, "topic_records", [make_topic_record("a", 0)])
    detector.start(source, trigger_s=None, state_partitions=3).awaitTermination()
    assert len(list(Path(detector.checkpoint).glob("state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_lines_past_lateness_limit_are_stored_without_triggering_blocks(spark, output):
    store = EventStore(spark, output, lateness_s=60)
    for _ in range(3):
        process_records(
            store,
            "partner_lines",
            [make_line("timely", 941, 1000), make_line("late", 0, 1000)] * 7,
        )
    assert (
        rows(store.read(), "ip", "is_bot")
        == [("late", False)] * 21 + [("timely", True)] * 21
    )


def test_late_line_updates_stored_bot_flags(spark, output):
    lines = [make_line("bot", 3595)] * 20 + [
        make_line("bot", 4194),
        make_line("bot", 4195),
    ]
    process_records(EventStore(spark, output), "partner_lines", lines)
    process_records(
        EventStore(spark, output), "partner_lines", [make_line("bot", 3586, 9000)]
    )
    expected = [(3586, False), *[(3595, True)] * 20, (4194, True), (4195, False)]
    stored_df = spark.read.parquet(f"{output}/requests")
    assert rows(stored_df.selectExpr(f"event_s - {NOON}", "is_bot")) == expected


def test_requests_are_emitted_on_tick_close_and_reemitted_when_blocked(spark, output):
    emitted = []

    def capture_batch(batch, _batch_id):
        emitted.append(
            rows(batch.groupBy("ip", "revision", "sent_s", "is_bot").count())
        )

    job = TaggedEventFeed(spark, output, capture_batch)
    process_records(
        job, "partner_lines", [make_line("slow", 0)] * 20 + [make_line("fast", 20)] * 20
    )
    process_records(
        job, "partner_lines", [make_line("fast", 20, 39), make_line("slow", 0, 40)]
    )
    job.finish(stage_input_file(job, "partner_lines", []))
    assert emitted == [
        [("slow", 1, NOON + 20, False, 20)],
        [("fast", 1, NOON + 40, True, 21)],
        [("slow", 1, NOON + 60, True, 1), ("slow", 2, NOON + 60, True, 20)],
    ]


def test_arrival_detector_stores_and_publishes_inserts_past_end_of_input(
    spark, output, caplog
):
    caplog.set_level(logging.INFO, "clicksieve")
    published = []
    detector = ArrivalTimeDetector(
        spark, output, on_bots=lambda bots: published.extend(rows(bots))
    )
    for arrival_s in (NOON, NOON + 59):
        process_records(
            detector,
            "topic_records",
            [make_topic_record("bot", 0, delay=arrival_s)] * 6,
        )
        assert rows(detector.bots.read()) == [("bot", NOON + 60)]
    assert "['bot']" in caplog.text and published == [("bot", NOON + 60)]
    process_records(
        detector, "topic_records", [make_topic_record("bot", 0, delay=NOON + 300)] * 6
    )
    stored_df = spark.read.parquet(f"{output}/inserts")
    assert rows(stored_df, "inserted_s", "clicks") == [(NOON + 60, 12), (NOON + 660, 6)]
    assert rows(detector.living_bots(as_of=NOON + 659)) == [("bot", NOON + 60, 1)]
    assert rows(detector.living_bots(as_of=NOON + 700)) == [("bot", NOON + 660, 560)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)], ids=str)
def test_lagging_topic_partition_does_not_affect_tick_results(
    spark, output, tmp_path, order
):
    traffic = [
        make_topic_record(*event, delay=NOON)
        for event in random_events(seed=14, count=150)
    ]
    retraction_records = [
        [make_topic_record("undone", NOON)] * 6,
        [],
        [make_topic_record("undone", NOON, kind="view")] * 2,
    ]
    partitions = [traffic[i::3] + retraction_records[i] for i in order]
    for records in partitions:
        detector = HeartbeatDetector(spark, output)
        process_records(detector, "topic_records", records)
    data_dir = write_tables(tmp_path, {"topic_records": sum(partitions, [])})
    inserts = sql_rows(live_sql.LIVE_ARRIVAL_BOT_DETECTION, data_dir)
    assert rows(detector.inserts.read()) == [row[:2] + row[3:] for row in inserts]
    assert dict(rows(detector.bots.read().dropna())) == dict(row[:2] for row in inserts)
    assert_matches_sql(
        detector.ticks.read(), live_sql.LIVE_DETECTOR_HEARTBEAT, data_dir
    )


def test_ticks_are_evaluated_by_wall_clock_when_source_is_idle(spark, output):
    detector = HeartbeatDetector(spark, output)
    detector.now = lambda: NOON + 59
    query = detector.start(
        stage_input_file(
            detector, "topic_records", [make_topic_record("bot", NOON)] * 6
        ),
        0.5,
    )
    try:
        wait_for(detector.horizons.batches, query)
        assert not detector.bots.batches()
        detector.now = lambda: NOON + 125
        wait_for(detector.ticks.batches, query)
    finally:
        query.stop()
    assert rows(detector.ticks.read()) == [
        (NOON + 60, 6, 1, 1, 0, 1),
        (NOON + 120, 0, 1, 0, 0, 1),
    ]
    assert rows(detector.bots.read()) == [("bot", NOON + 60)]


def test_deduplicates_events_across_restarts(spark, output):
    for offsets_s in ([0, 0, 4000], [8000, 0], [4000, 1, 8000]):
        process_records(
            EventDeduplicator(spark, output),
            "ad_events",
            [make_event("a", s) for s in offsets_s],
        )
    stored_df = spark.read.parquet(f"{output}/events")
    assert rows(stored_df, "event_id") == [(0,), (1,), (4000,), (8000,)]


@pytest.mark.parametrize(
    "kind, table, sql",
    [
        (EarlyAlerts, "ad_events", live_sql.LIVE_EARLY_ALERTS),
        (RecentActivity, "banner_requests", live_sql.LIVE_RECENT_ACTIVITY),
    ],
    ids=["alerts", "activity"],
)
def test_results_are_independent_of_arrival_order(
    spark, output, edge_data, kind, table, sql
):
    job = kind(spark, output)
    reader = spark.readStream.schema(SCHEMAS[table])
    job.catch_up(
        reader.option("maxFilesPerTrigger", 1).parquet(f"{edge_data}/{table}.parquet")
    )
    result = job.alerted_windows() if kind is EarlyAlerts else job.activity.read()
    assert assert_matches_sql(result, sql, edge_data) > 0


def test_alerts_shuffle_once_before_window_expansion(spark, output, capsys):
    job = EarlyAlerts(spark, output)
    stored_df = spark.createDataFrame(
        [("a", NOON, 1, NOON + 20, 6, 0)], job.cells.schema
    )
    job._judge(stored_df.selectExpr("*", "1 AS new_cells")).explain()
    post_shuffle, *pre_shuffle = capsys.readouterr().out.split("Exchange")
    assert (
        len(pre_shuffle) == 1
        and "start_s" in post_shuffle
        and "start_s" not in pre_shuffle[0]
    )


def test_alerts_span_time_buckets_and_batches(spark, output, tmp_path):
    events = [
        (n, event_s, category, ip, kind, epoch_to_datetime(NOON + 7 * n % 300))
        for n, (ip, event_s, category, kind) in enumerate(
            random_events(seed=9, span_s=7500)
        )
    ]
    job = EarlyAlerts(spark, output)
    process_records(job, "ad_events", events[:380])
    process_records(job, "ad_events", events[380:])
    data_dir = write_tables(tmp_path, {"ad_events": events})
    assert (
        assert_matches_sql(job.alerted_windows(), live_sql.LIVE_EARLY_ALERTS, data_dir)
        > 0
    )


def test_aqe_is_enabled_downstream_of_stateful_operator(
    spark, output, monkeypatch, capsys
):
    def write_batch(_job, batch, _batch_id):
        batch.groupBy("start").count().explain()
        batch.count()

    monkeypatch.setattr(EventTimeDetector, "write_batch", write_batch)
    process_records(
        EventTimeDetector(spark, output), "topic_records", [make_topic_record("a", 0)]
    )
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_existing_tables_reject_new_checkpoint(spark, output, tmp_path):
    process_records(Sessionizer(spark, output), "ad_events", [make_event("a", 0)])
    with pytest.raises(ValueError, match="another checkpoint"):
        process_records(
            Sessionizer(spark, output, str(tmp_path / "fresh")),
            "ad_events",
            [make_event("a", 1)],
        )


def test_window_closes_when_watermark_reaches_its_end(spark, output):
    job = ClosedWindows(spark, output, max_delay_s=30)
    process_records(job, "ad_events", [make_event("a", 0), make_event("b", 629)])
    assert rows(job.windows.read(), "start_s") == [
        (NOON + s,) for s in range(-540, 0, 60)
    ]
    process_records(job, "ad_events", [make_event("b", 630)])
    assert rows(job.windows.read(), "start_s") == [
        (NOON + s,) for s in range(-540, 1, 60)
    ]
    assert job.panes.read().isEmpty()


def test_trailing_state_evicts_old_events_and_idle_ips(spark, output):
    job = TrailingState(spark, output)
    events = [
        make_event("idle", 0),
        make_event("near", 1),
        make_event("busy", 299),
        make_event("busy", 900),
    ]
    process_records(job, "ad_events", events)
    assert rows(job.state.read(), "ip", "unix_time") == [
        ("busy", NOON + 900),
        ("near", NOON + 1),
    ]
    assert rows(job.verdicts.read(), "ip", "views") == [
        ("busy", 1),
        ("idle", 1),
        ("near", 1),
    ]


def test_closed_sessions_are_evicted_from_state(spark, output):
    job = Sessionizer(spark, output)
    process_records(
        job,
        "ad_events",
        [make_event("over", 0), make_event("open", 1), make_event("new", 900)],
    )
    assert rows(job.finished.read(), "ip") == [("over",)]
    assert rows(job.ongoing.read(), "ip") == [("new",), ("open",)]


def test_recent_activity_evicts_expired_requests(spark, output):
    job = RecentActivity(spark, output)
    process_records(
        job, "banner_requests", [make_request("a", 0), make_request("a", 1)]
    )
    process_records(job, "banner_requests", [make_request("a", 601)])
    assert rows(job.recent.read(), "event_s") == [(NOON + 1,), (NOON + 601,)]


def test_unranked_ip_can_become_top_talker(spark, output):
    job = TopTalkers(spark, output, places=1, windowing=Windowing(60, 60), disorder_s=0)
    process_records(
        job,
        "ad_events",
        [make_event("first", 0), make_event("first", 1), make_event("second", 2)],
    )
    process_records(
        job, "ad_events", [make_event("second", 3), make_event("second", 4)]
    )
    assert rows(job.board.read()) == [(NOON, 1, "second", 3, 0.6)]


def test_firewall_feed_evicts_released_ips(spark, output):
    job = FirewallFeed(spark, output)
    process_records(
        job,
        "banner_requests",
        [make_request("bot", 0)] * 21 + [make_request("other", 400)],
    )
    assert rows(job.feed.read()) == [("bot", NOON, "block")]
    process_records(job, "banner_requests", [make_request("other", 900)])
    assert rows(job.feed.read()) == [
        ("bot", NOON, "block"),
        ("bot", NOON + 600, "release"),
    ]
    assert job.periods.read().isEmpty()
    assert rows(job.seconds.read(), "ip") == [("other",)]


def test_firewall_feed_advances_by_wall_clock_and_flushes_on_finish(spark, output):
    job = FirewallFeed(spark, output)
    job.now = lambda: NOON + 300
    source = stage_input_file(job, "banner_requests", [make_request("bot", 0)] * 21)
    query = job.start(source, trigger_s=0.5)
    try:
        wait_for(lambda: 1 in job.periods.batches(), query)
    finally:
        query.stop()
    assert rows(job.feed.read()) == [("bot", NOON, "block")]
    job.finish(source)
    stored_rows = rows(spark.read.parquet(f"{output}/feed"), "at_s", "change_kind")
    assert stored_rows == [(NOON, "block"), (NOON + 600, "release")]


def test_views_are_evicted_when_no_click_can_match(spark, output):
    job = ClickViewMatcher(spark, output)
    process_records(
        job,
        "banner_requests",
        [make_request("a", 0), make_request("a", 1), make_request("b", 900, "click")],
    )
    assert rows(job.state.read(), "event_s") == [(NOON + 1,), (NOON + 900,)]
