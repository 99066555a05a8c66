import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from clicksieve import Windowing
from clicksieve.operators import windows
from clicksieve.operators.paths import compute_window_activity
from clicksieve.operators.sketches import estimate_category_reach
from tests.support import (
    extreme_events,
    fits_int64,
    make_events,
    random_events,
    rows,
    reference_window_totals,
)

METRIC_COLUMNS = ("clicks", "views", "n_categories")


@pytest.mark.parametrize(
    "windowing",
    [Windowing(), Windowing(70, 30), Windowing(100, 100), Windowing(45, 1)],
    ids=str,
)
def test_sliding_window_totals_match_reference(spark, windowing):
    events = random_events(seed=1)
    count_runs_df = windows.compute_window_runs(make_events(spark, events), windowing)
    set_runs_df = windows.compute_window_set_runs(make_events(spark, events), windowing)
    for runs_df in (count_runs_df, windows.with_category_count(set_runs_df)):
        result = rows(
            windows.explode_runs_to_windows(runs_df, windowing),
            "ip",
            "start_s",
            *METRIC_COLUMNS
        )
        assert result == reference_window_totals(events, windowing)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events_df = make_events(spark, [("on", 600, 1, "view"), ("before", 599, 1, "view")])
    starts = rows(
        windows.explode_runs_to_windows(windows.compute_window_runs(events_df)),
        "ip",
        "start_s",
    )
    assert [start for ip, start in starts if ip == "on"] == list(range(60, 601, 60))
    assert [start for ip, start in starts if ip == "before"] == list(range(0, 541, 60))


def test_extreme_timestamps_do_not_fail_job(spark):
    times = [-(2**63), 2**63 - 1, 10**18]
    runs_df = windows.compute_window_runs(
        make_events(spark, [(str(t), t, 1, "view") for t in times])
    )
    assert rows(runs_df.groupBy("ip").agg(F.sum("windows"))) == [(str(10**18), 10)]


@pytest.mark.parametrize("windowing", [Windowing(), Windowing(7, 1)], ids=str)
def test_drops_only_windows_whose_bounds_overflow_int64(spark, windowing):
    events = extreme_events()
    expected = [
        w
        for w in reference_window_totals(events, windowing)
        if fits_int64(w[1], w[1] + windowing.size)
    ]
    events_df = make_events(spark, events)
    set_runs_df = windows.with_category_count(
        windows.compute_window_set_runs(events_df, windowing)
    )
    for runs_df in (windows.compute_window_runs(events_df, windowing), set_runs_df):
        windows_df = windows.explode_runs_to_windows(runs_df, windowing)
        assert (
            rows(windows_df, "ip", "start_s", "clicks", "views", "n_categories")
            == expected
        )
    assert rows(compute_window_activity(events_df, windowing), "ip", "start_s") == [
        w[:2] for w in expected
    ]
    assert set(rows(estimate_category_reach(events_df, windowing), "start_s")) == {
        w[1:2] for w in expected
    }


def test_trailing_totals_handle_extreme_timestamps(spark):
    times = [time for _, time, _, _ in extreme_events()]
    expected = [
        (time, sum(0 <= time - other <= 600 for other in times)) for time in times
    ]
    totals_df = windows.compute_trailing_totals(make_events(spark, extreme_events()))
    assert rows(totals_df, "unix_time", "views") == sorted(expected)


def test_trailing_totals_use_inclusive_bounds(spark):
    events_df = make_events(
        spark, [("a", time, time, "view") for time in (0, 600, 601)]
    )
    totals = rows(
        windows.compute_trailing_totals(events_df), "unix_time", "views", "n_categories"
    )
    assert totals == [(0, 1, 1), (600, 2, 2), (601, 2, 2)]


def test_trailing_totals_support_custom_span(spark):
    events = random_events(seed=2, span_s=700)
    event_keys = {(ip, time) for ip, time, _, _ in events}
    expected = [
        (ip, start + 20, *totals)
        for ip, start, *totals in reference_window_totals(events, Windowing(21, 1))
        if (ip, start + 20) in event_keys
    ]
    assert (
        rows(windows.compute_trailing_totals(make_events(spark, events), span_s=20))
        == expected
    )


def test_merged_partial_counts_match_direct_aggregation(spark):
    def collect_totals(counts_df):
        return rows(counts_df.select("ip", "clicks", "views", sort_array("categories")))

    events_df = make_events(spark, random_events(seed=3)).withColumn(
        "part", col("event_id") % 7
    )
    per_second_df = windows.compute_partial_counts(events_df, "ip", "part", "unix_time")
    per_part_df = windows.merge_counts(per_second_df, "ip", "part")
    expected_df = windows.compute_partial_counts(events_df, "ip")
    assert collect_totals(windows.merge_counts(per_part_df, "ip")) == collect_totals(
        expected_df
    )
