"""Tests for reports on a small dataset whose expected results can be computed by hand."""

import pytest

from clicksieve.operators import frames
from clicksieve.operators.windows import compute_window_runs
from clicksieve.plans import detection, feeds, tuning
from clicksieve.plans.inputs import load_events
from clicksieve.storage.folders import get_input_bytes
from tests.support import NOON, epoch_to_datetime, rows, write_tables

INPUT_EVENTS = [
    *[("clicker", NOON + 10 * n, "click") for n in range(7)],
    *[("flooder", NOON + 5, "view")] * 21,
    *[("both", NOON + 1, "click")] * 6,
    *[("both", NOON + 4, "click")] * 15,
    *[("clock", time, "view") for time in (0, -1, NOON * 1000, NOON + 161, NOON + 160)],
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    received_at = epoch_to_datetime(NOON + 100)
    events = [
        (n, time, 1, ip, kind, received_at)
        for n, (ip, time, kind) in enumerate(INPUT_EVENTS)
    ]
    return write_tables(tmp_path_factory.mktemp("reports"), {"ad_events": events})


def test_bot_ips_reports_flagged_windows_per_ip(spark, data_dir):
    assert rows(detection.bot_ips(spark, data_dir)) == [
        ("both", 10, NOON + 60, NOON + 600),
        ("clicker", 10, NOON + 60, NOON + 600),
    ]


def test_rule_agreement_compares_window_and_rate_limit_detection_times(spark, data_dir):
    assert rows(tuning.rule_agreement(spark, data_dir)) == [
        ("both", "both", NOON + 1, NOON + 4, -3),
        ("clicker", "windows", NOON + 50, None, None),
        ("flooder", "rate", None, NOON + 5, None),
    ]


def test_partition_count_scales_with_input_size_without_changing_report(
    spark, data_dir, monkeypatch
):
    expected = rows(tuning.rule_agreement(spark, data_dir))
    events = load_events(spark, data_dir)
    num_tasks = 2 * spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(frames, "TASK_BYTES", get_input_bytes(events) // num_tasks)
    assert compute_window_runs(events).rdd.getNumPartitions() >= num_tasks
    assert rows(tuning.rule_agreement(spark, data_dir)) == expected


def test_get_input_bytes_handles_special_characters_in_path(spark, tmp_path):
    input_dir = tmp_path / "100% a+b"
    spark.range(100).write.parquet(str(input_dir))
    expected_bytes = sum(file.stat().st_size for file in input_dir.glob("part-*"))
    assert get_input_bytes(spark.read.parquet(str(input_dir))) == expected_bytes


def test_sender_clock_faults_counts_each_fault_type(spark, data_dir):
    assert rows(feeds.sender_clock_faults(spark, data_dir)) == [
        ("clock", 5, 2, 1, 1, 0.8)
    ]
