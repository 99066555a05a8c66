from clicksieve.sources.growing_files import tail_lines
from clicksieve.sources.kafka import to_topic_records
from tests.support import epoch_to_datetime, rows


def test_tail_lines_emits_each_complete_line_once(spark, tmp_path):
    input_dir, emitted = tmp_path / "drop", []

    def read_new_lines() -> list[tuple]:
        emitted.clear()
        lines = tail_lines(spark, str(input_dir), split_bytes=5).drop("landed_at")
        writer = lines.writeStream.foreachBatch(
            lambda batch, _: emitted.extend(rows(batch))
        )
        writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
        writer.trigger(availableNow=True).start().awaitTermination()
        return emitted

    (input_dir / "partner").mkdir(parents=True)
    (input_dir / "a").write_bytes("one\n\nzwölf\r\nunfin".encode())
    (input_dir / ".uploading").write_bytes(b"hidden\n")
    assert read_new_lines() == [("a", 0, "one"), ("a", 4, ""), ("a", 5, "zwölf")]
    (input_dir / "partner/b").touch()
    assert read_new_lines() == []
    with (input_dir / "a").open("ab") as file:
        file.write(b"ished\nlast\n")
    (input_dir / "partner/b").write_bytes(b"\xff\n")
    assert read_new_lines() == [
        ("a", 13, "unfinished"),
        ("a", 24, "last"),
        ("partner/b", 0, "\ufffd"),
    ]


def test_converts_kafka_rows_to_topic_records(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, "ü".encode(), 2, 9, epoch_to_datetime(0))], schema
    )
    assert rows(to_topic_records(kafka_df).drop("appended_at")) == [(2, 9, None, "ü")]
