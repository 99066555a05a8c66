"""Tests for batch job reruns and idempotency."""

import pytest
from pyspark.sql.functions import col

from clicksieve import Windowing, jobs
from clicksieve.plans.inputs import load_reports
from clicksieve.sources.tables import SCHEMAS, read_table
from clicksieve.storage.folders import Folder
from tests.support import (
    epoch_to_datetime,
    make_events,
    make_message,
    random_events,
    rows,
    reference_window_totals,
)


def test_backfill_overwrites_previous_output(spark, tmp_path):
    archive = tmp_path / "archive"
    table = str(tmp_path / "detections")
    archive.mkdir()
    (archive / "clicks").write_text(
        "\n".join([make_message("a", 0), make_message("b", 0)] * 6)
    )
    assert jobs.backfill_detections(spark, str(archive), table).count() == 20
    (archive / "views").write_text("\n".join([make_message("a", 0, kind="view")] * 2))
    for _ in range(2):
        assert (
            rows(jobs.backfill_detections(spark, str(archive), table), "ip")
            == [("b",)] * 10
        )
    assert rows(spark.read.parquet(table), "ip") == [("b",)] * 10


def test_compaction_skips_compact_partitions_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def get_file_row_counts() -> list[tuple]:
        return rows(archive.files(), "hour_s", "count")

    def crash(*_args):
        raise OSError("staged crash")

    timestamps = [*range(0, 3600, 150), *[3600] * 20, *[7200] * 21]
    events = [(ts, None, 1, "a", "view", epoch_to_datetime(ts)) for ts in timestamps]
    archive = jobs.EventArchive(spark, str(tmp_path))
    archive.add(spark.createDataFrame(events, SCHEMAS["ad_events"]), delivery_no=0)
    assert get_file_row_counts() == [(0, 2)] * 12 + [(3600, 20), (7200, 21)]
    already_compact = set(tmp_path.glob("hour_s=3600/*/*"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged"):
        patch.setattr(Folder, "retire", crash)
        archive.compact(target_rows=10)
    assert archive.compact(target_rows=10) == [7200]
    assert get_file_row_counts() == [
        (0, 4),
        (0, 10),
        (0, 10),
        (3600, 20),
        (7200, 1),
        (7200, 10),
        (7200, 10),
    ]
    files = set(tmp_path.rglob("*"))
    assert archive.compact(target_rows=10) == [] and already_compact < files == set(
        tmp_path.rglob("*")
    )
    assert rows(spark.read.parquet(str(tmp_path)), "event_id") == [
        (ts,) for ts in timestamps
    ]


def test_archive_keeps_rows_per_task_near_target_file_size(
    spark, tmp_path, monkeypatch
):
    def get_max_rows_per_task() -> int:
        tasks = archive.events.scan().selectExpr(
            "regexp_extract(file, '/part-([0-9]+)') AS task"
        )
        return max(count for _, count in rows(tasks.groupBy("task").count()))

    monkeypatch.setattr(jobs.EventArchive, "ROWS_PER_FILE", 100)
    timestamps = [*[0] * 500, *[3600, 7200, -3600, 3900] * 90]
    events = [
        (n, None, 1, "a", "view", epoch_to_datetime(ts))
        for n, ts in enumerate(timestamps)
    ]
    archive = jobs.EventArchive(spark, str(tmp_path))
    archive.add(spark.createDataFrame(events, SCHEMAS["ad_events"]), delivery_no=0)
    assert get_max_rows_per_task() <= 130
    file_intervals = (
        archive.events.scan().selectExpr("file", "floor(received_s / 300)").distinct()
    )
    assert file_intervals.count() == archive.files().count()
    assert archive.compact(target_rows=20) == [-3600, 0, 3600, 7200]
    assert get_max_rows_per_task() == 20
    assert rows(archive.events.read(), "event_id", "received_s") == list(
        enumerate(timestamps)
    )


def test_each_line_is_loaded_or_quarantined_once(spark, edge_data, tmp_path):
    lines = read_table(spark, edge_data, "partner_lines")
    key_cols = ("file_name", "line_no")
    loader = jobs.PartnerLoader(spark, str(tmp_path))
    for batch in (lines.filter("line_no < 20"), lines, lines):
        loader.load(batch)
    stored_keys = rows(loader.requests(), *key_cols) + rows(
        loader.quarantine(), *key_cols
    )
    assert sorted(stored_keys) == rows(lines, *key_cols)
    faults = {fault for (fault,) in rows(loader.quarantine(), "fault")}
    assert faults == {"empty", "not_object", "missing_field", "wrong_type", "bad_time"}


def test_bot_table_merge_is_idempotent(spark, edge_data, tmp_path):
    reports = load_reports(spark, edge_data)
    for policy, table_cls in [
        ("renewed", jobs.SlidingTtlBotTable),
        ("fixed", jobs.FixedTtlBotTable),
    ]:
        table = table_cls(spark, str(tmp_path / policy))
        table.start_from(read_table(spark, edge_data, f"bot_table_{policy}"))
        first, second = (
            rows(table.merge(reports), "ip", "written_s") for _ in range(2)
        )
        parquet_df = spark.read.parquet(f"{tmp_path}/{policy}")
        assert first == second == rows(parquet_df, "ip", "written_s")


def test_window_corrections_are_cumulative_and_idempotent(spark, tmp_path):
    events = random_events(seed=11)
    batches = [
        make_events(spark, events).filter(col("event_id") % 3 == n) for n in range(3)
    ]
    store = jobs.WindowStore(spark, str(tmp_path))
    store.start_from(batches[0])
    for batch_id in (1, 1, 2):
        store.correct(batches[batch_id], batch_id)
    stored_rows = rows(
        store.table.read(), "ip", "start_s", "clicks", "views", "n_categories"
    )
    assert stored_rows == reference_window_totals(events, Windowing())
