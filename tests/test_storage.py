from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, create_map, explode, lit

from clicksieve.plans import botnets
from clicksieve.storage import hourly
from clicksieve.storage.folders import (
    Folder,
    materialize,
    get_shared_folder,
    working_space,
)
from clicksieve.storage.hourly import HourlyTable, get_hour_ranges
from clicksieve.storage.tables import BatchLog, GroupedTable, KeyedTable, SnapshotTable
from tests.support import rows

SCHEMA = "key string, value bigint"


def create_key_value_df(spark, **values):
    map_args = (lit(item) for pair in values.items() for item in pair)
    return spark.range(1, numPartitions=1).select(explode(create_map(*map_args)))


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(create_key_value_df(spark, a=1), 0)
    log.append(create_key_value_df(spark, a=2), 0)
    log.append(create_key_value_df(spark, b=3))
    assert rows(log.read()) == [("a", 1), ("b", 3)]
    assert rows(log.read(before=1)) == [("a", 1)]
    assert rows(spark.read.parquet(str(tmp_path))) == [("a", 1, 0), ("b", 3, 1)]


def test_failed_write_commits_no_batch(spark, tmp_path):
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "if(id = 7, raise_error('no'), id) AS value"
    )
    with pytest.raises(PySparkException):
        BatchLog(spark, str(tmp_path), SCHEMA).append(failing_df)
    assert BatchLog(spark, str(tmp_path), SCHEMA).batches() == []


def test_snapshot_retention_expires_old_versions_and_archives_those_from_other_runs(
    spark, tmp_path
):
    create_key_value_df(spark, a=0).selectExpr("key", "bigint(value)").write.parquet(
        f"{tmp_path}/batch_id=0"
    )
    for _ in range(3):
        table = SnapshotTable(spark, str(tmp_path), SCHEMA, kept_versions=2)
        table.replace(table.read().withColumn("value", col("value") + 1))
    assert rows(table.read()) == [("a", 3)]
    assert rows(spark.read.parquet(str(tmp_path)), "batch_id") == [(2,), (3,)]
    assert [path.name for path in (tmp_path / "_superseded").iterdir()] == [
        "batch_id=0"
    ]


def test_upserts_are_compacted_into_base_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_key_value_df(spark, kept=7, changing=0))
    for value in range(1, 6):
        table.upsert(create_key_value_df(spark, changing=value))
    assert (table.bases.batches(), table.changes.batches()) == ([3, 5], [4, 5])
    assert rows(table.read()) == [("changing", 5), ("kept", 7)]
    assert rows(table.read(before=5)) == [("changing", 4), ("kept", 7)]


def test_restarted_writer_expires_superseded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_EVERY", 1)
    for value in range(3):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.upsert(create_key_value_df(spark, a=value))
    assert (table.bases.batches(), table.changes.batches()) == ([1, 2], [2])


def test_hourly_append_is_idempotent_and_compacts_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hourly, "MERGED_PARTS", 3)
    table = HourlyTable(spark, str(tmp_path), SCHEMA, "value")
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.append(create_key_value_df(spark, a=batch_id), batch_id)
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        "part=0_5_2",
        "part=6_6_0",
    ]
    assert rows(spark.read.parquet(str(tmp_path)), "value") == [(n,) for n in range(7)]
    assert table.read(before=6).count() == 6


def test_read_spans_prunes_partitions_with_many_hour_ranges(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), SCHEMA, "value")
    times_df = spark.range(0, 3600 * 140, 3600).selectExpr("'a' AS key", "id AS value")
    table.append(
        times_df.union(create_key_value_df(spark, first=-(2**63), last=2**63 - 1)), 0
    )
    requested_df = times_df.filter("value % 7200 = 0").union(
        create_key_value_df(spark, last=2**63 - 1)
    )
    result_df = table.read_spans(get_hour_ranges(requested_df, "value", after_s=10))
    assert rows(result_df) == rows(requested_df) and len(result_df.inputFiles()) == 71


def test_upsert_does_not_overwrite_newer_value(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by="value")
    table.upsert(create_key_value_df(spark, a=5, b=5))
    table.upsert(create_key_value_df(spark, a=4, b=6))
    assert rows(table.read()) == [("a", 5), ("b", 6)]


def test_grouped_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        create_key_value_df(spark, a=1, b=1).union(create_key_value_df(spark, a=2, b=2))
    )
    table.upsert(create_key_value_df(spark, a=3))
    assert rows(table.read()) == [("a", 3), ("b", 1), ("b", 2)]


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_scratch_cleanup_removes_only_scratch_folder(spark, tmp_path):
    (tmp_path / "other").touch()
    with Folder(spark, str(tmp_path)).scratch() as scratch:
        Path(scratch.path, "own").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_working_space_retains_only_report_result_and_is_removed_on_exit(
    spark, edge_data
):
    with working_space(spark):
        folder = get_shared_folder(spark)
        result_df = botnets.dense_click_core(spark, edge_data)
        assert {Path(file).parent.name for file in result_df.inputFiles()} == set(
            folder.names()
        )
    assert not folder.exists() and get_shared_folder(spark).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
