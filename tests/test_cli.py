import time
from collections.abc import Callable

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from clicksieve import cli
from clicksieve.streaming.blocking import EventStore
from tests.support import epoch_to_datetime, make_message, rows


def write_message_files(directory) -> str:
    directory.mkdir()
    # The last line is deliberately malformed.
    lines = (
        [make_message("10.0.0.6", 0)] * 6
        + [make_message("10.0.0.3", 0)] * 3
        + ['{"ip": ']
    )
    (directory / "events.json").write_text("\n".join(lines) + "\n")
    return str(directory)


def test_list_shows_every_plan_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.get_available_plans().keys()
    assert descriptions["rule_hits"].startswith("Every flagged window")


def test_run_saves_plan_output(spark, edge_data, tmp_path):
    cli.main(
        [
            "run",
            "list_current_bots",
            "--data",
            edge_data,
            "--save",
            str(tmp_path / "bots"),
        ]
    )
    assert ("renewed", "10.8.0.1", 600, False) in rows(
        spark.read.parquet(str(tmp_path / "bots"))
    )


def test_detects_and_lists_bots_from_ingested_files(spark, tmp_path, capsys):
    input_dir = write_message_files(tmp_path / "drop")
    log_dir = f"{tmp_path}/log"
    output_dir = f"{tmp_path}/output"
    cli.main(["ingest", "--files", input_dir, "--output", log_dir, "--once"])
    cli.main(
        [
            "detect",
            "--log",
            log_dir,
            "--output",
            output_dir,
            "--detector",
            "both",
            "--once",
        ]
    )
    cli.main(["bots", "--output", output_dir])
    as_of = str(int(time.time()) + 60)
    cli.main(
        ["bots", "--output", output_dir, "--detector", "arrival", "--as-of", as_of]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("10.0.0.6") == 2 and "10.0.0.3" not in stdout


def test_backfill_accepts_rule_overrides(spark, tmp_path):
    input_dir = write_message_files(tmp_path / "archive")
    output_dir = str(tmp_path / "detections")
    cli.main(
        [
            "backfill",
            "--files",
            input_dir,
            "--output",
            output_dir,
            "--max-ratio=2",
            "--window=60",
        ]
    )
    assert rows(spark.read.parquet(output_dir), "ip", "end_s") == [
        ("10.0.0.3", 60),
        ("10.0.0.6", 60),
    ]


def test_store_writes_requests_with_bot_flag(spark, tmp_path):
    input_dir = tmp_path / "drop"
    store_dir = str(tmp_path / "store")
    line = '{"type": "view", "ip": "10.0.0.1", "event_time": "60", "url": "/"}'
    input_dir.mkdir()
    (input_dir / "requests.json").write_text(f"{line}\n" * 21)
    cli.main(["store", "--files", str(input_dir), "--output", store_dir, "--once"])
    assert (
        rows(spark.read.parquet(f"{store_dir}/requests"), "event_s", "is_bot")
        == [(60, True)] * 21
    )
    blocked = [
        rows(EventStore(spark, store_dir).blocked(as_of)) for as_of in (59, 659, 660)
    ]
    assert blocked == [[], [("10.0.0.1", 660)], []]


def test_detect_passes_kafka_options_and_writes_bots_to_cassandra(
    spark, tmp_path, monkeypatch
):
    """The Kafka and Cassandra connectors are stubbed."""
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    kafka_rows = [
        (None, make_message(ip, 0).encode(), 0, 0, epoch_to_datetime(0))
        for ip in ["o'brien", ""] * 6
    ]
    spark.createDataFrame(kafka_rows, kafka_schema).write.parquet(f"{tmp_path}/topic")
    topic_stream = spark.readStream.schema(kafka_schema).parquet(f"{tmp_path}/topic")
    read_options, writes = {}, {}

    def fake_load(_reader, **options):
        read_options.update(options)
        return topic_stream

    def fake_save(writer, **options):
        expiry_options = [
            options[f"spark.cassandra.output.{name}"] for name in ("ttl", "ifNotExists")
        ]
        target = [options[name] for name in ("format", "keyspace", "table")]
        writes[(*target, *expiry_options)] = rows(writer._df)

    monkeypatch.setattr(
        DataStreamReader, "load", stub_format_calls(DataStreamReader.load, fake_load)
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", stub_format_calls(DataFrameWriter.save, fake_save)
    )
    kafka_args = [
        "--kafka",
        "broker:9092",
        "--kafka-option",
        "startingOffsets=earliest",
    ]
    sink_args = ["--output", f"{tmp_path}/bots", "--cassandra-keyspace", "ads"]
    cli.main(["detect", *kafka_args, *sink_args, "--detector", "both", "--once"])
    assert read_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ad-events",
        "startingOffsets": "earliest",
    }
    cassandra_format = "org.apache.spark.sql.cassandra"
    expected_bots = [("(empty)",), ("o'brien",)]
    assert writes == {
        (cassandra_format, "ads", "bots_event", "600", "false"): expected_bots,
        (cassandra_format, "ads", "bots_arrival", "600", "true"): expected_bots,
    }


def stub_format_calls(method: Callable, stub: Callable) -> Callable:
    """Route calls with a ``format`` keyword argument to ``stub`` and all others to ``method``."""
    return lambda *args, **kwargs: (stub if "format" in kwargs else method)(
        *args, **kwargs
    )
