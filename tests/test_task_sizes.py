"""Test that data per task stays bounded regardless of input size, compression or skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from clicksieve.operators import frames, tuning
from clicksieve.operators.joins import lookup
from clicksieve.operators.windows import compute_window_runs
from clicksieve.session import defaults
from clicksieve.storage import folders
from tests.support import NOON, make_events, random_events, rows


def test_partition_count_scales_with_row_count_for_highly_compressed_input(
    spark, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 3
    event_df = make_events(spark, [("a", NOON, 1, "view")])
    replicated_df = (
        spark.range(n_tasks * 500_000).crossJoin(broadcast(event_df)).drop("id")
    )
    events_df = folders.materialize(replicated_df, "flood")
    monkeypatch.setattr(frames, "TASK_BYTES", folders.get_input_bytes(events_df) - 1)
    assert compute_window_runs(events_df).rdd.getNumPartitions() == n_tasks


def test_rate_limit_comparison_scales_shuffle_partitions_with_input_size(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df, label):
        df.explain()
        return folders.materialize(df, label)

    events_df = folders.materialize(make_events(spark, random_events(seed=9)), "events")
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 9
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        frames, "TASK_BYTES", folders.get_input_bytes(events_df) // n_tasks
    )
    monkeypatch.setattr(tuning, "materialize", explain_and_materialize)
    tuning.compare_with_rate_limit(events_df)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
    )
    assert min(map(int, partition_counts)) >= n_tasks
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("begin", [NOON - 25, NOON + 575, -25])
def test_hot_ip_does_not_skew_first_window_join(spark, monkeypatch, begin):
    max_partition_sizes = []

    def lookup_spy(*args):
        joined_df = lookup(*args)
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
        return joined_df

    events_df = make_events(
        spark, [("proxy", begin + 10 * n, 1, "click") for n in range(3000)]
    )
    monkeypatch.setattr(tuning, "lookup", lookup_spy)
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = tuning.compare_with_rate_limit(events_df)
    assert rows(report_df) == [("proxy", "windows", begin + 50, None, None)]
    assert max(max_partition_sizes) <= 120


def test_count_input_rows_handles_special_characters_in_path(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "100% a+b [1] {2}"))
    spark.range(7).write.json(str(tmp_path / "lines"))
    parquet_df = spark.read.parquet(f"{tmp_path}/100*")
    json_df = spark.read.json(f"{tmp_path}/lines")
    assert folders.count_input_rows(parquet_df.filter("id < 5").union(json_df)) == 100
    assert folders.count_input_rows(json_df) == 0
