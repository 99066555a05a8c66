"""Command-line interface. Run with ``python -m clicksieve <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clicksieve.jobs import EventArchive, backfill_detections
from clicksieve.plans import (
    behaviour,
    bot_lists,
    botnets,
    detection,
    feeds,
    fraud,
    live,
    summaries,
    tuning,
)
from clicksieve.session import BATCH_DEFAULTS, defaults
from clicksieve.settings import TRIGGER_S, TTL_S, Thresholds, Windowing
from clicksieve.sources.files import lines_to_messages, read_lines
from clicksieve.sources.growing_files import tail_lines
from clicksieve.sources.kafka import read_topic
from clicksieve.storage.cassandra import CassandraBotList
from clicksieve.storage.folders import working_space
from clicksieve.streaming.blocking import EventStore
from clicksieve.streaming.detectors import make_detectors
from clicksieve.streaming.ingestion import TopicAppender
from clicksieve.streaming.job import LiveJob

PlanBuilder = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    live,
    detection,
    bot_lists,
    feeds,
    tuning,
    fraud,
    botnets,
    summaries,
    behaviour,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in get_available_plans().items():
            print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clicksieve").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"clicksieve {options.command}")
    spark = builder.config("spark.ui.enabled", options.ui).getOrCreate()
    with defaults(spark, BATCH_DEFAULTS):
        options.action(spark, options)


def get_available_plans() -> dict[str, PlanBuilder]:
    """Return the built-in jobs and reports, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    with working_space(spark):
        _save_or_show(
            get_available_plans()[options.name](spark, options.data), options.save
        )


def _detect(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.kafka:
        source = read_topic(
            spark, options.kafka, options.topic, **dict(options.kafka_option)
        )
    elif options.log:
        source = TopicAppender(spark, options.log).messages()
    else:
        source = lines_to_messages(_read_line_stream(spark, options))
    common_config = _get_rule_settings(options) | {"ttl_s": options.ttl}
    event_config = common_config | {
        "time_unit": options.time_unit,
        "lateness_s": options.lateness,
    }
    arrival_config = common_config | {"disorder_s": options.disorder}
    if keyspace := options.cassandra_keyspace:
        event_config["on_bots"] = CassandraBotList(keyspace, "bots_event", options.ttl)
        arrival_config["on_bots"] = CassandraBotList(
            keyspace, "bots_arrival", options.ttl, renew=False
        )
    detectors = make_detectors(
        spark,
        options.output,
        options.checkpoint,
        options.detector,
        event_config,
        arrival_config,
        options.ticks,
    )
    _run_streaming_jobs(detectors.values(), source, options)


def _store(spark: SparkSession, options: argparse.Namespace) -> None:
    job = EventStore(
        spark, options.output, options.checkpoint, lateness_s=options.lateness
    )
    _run_streaming_jobs([job], _read_line_stream(spark, options), options)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    job = TopicAppender(spark, options.output, options.checkpoint, options.partitions)
    lines = tail_lines(spark, options.files).withColumnRenamed("byte_offset", "line_no")
    _run_streaming_jobs([job], lines, options)


def _read_line_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.growing:
        return tail_lines(spark, options.files)
    return read_lines(spark, options.files, streaming=True)


def _run_streaming_jobs(
    jobs: Iterable[LiveJob], source: DataFrame, options: argparse.Namespace
) -> None:
    trigger_s = None if options.once else options.trigger
    queries = [job.start(source, trigger_s, options.state_partitions) for job in jobs]
    # Poll the queries in turn so that a failure in any of them ends the command.
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def _bots(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "ttl_s": options.ttl,
        "windowing": Windowing(options.window, options.slide),
    }
    detectors = make_detectors(
        spark, options.output, None, options.detector, settings, settings
    )
    _save_or_show(detectors[options.detector].living_bots(options.as_of), options.save)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    backfill_detections(
        spark, options.files, options.output, **_get_rule_settings(options)
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    hours = EventArchive(spark, options.archive).compact(options.rows_per_file)
    print(f"rewrote {len(hours)} hours")


def _save_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)


def _get_rule_settings(options: argparse.Namespace) -> dict:
    return {
        "windowing": Windowing(options.window, options.slide),
        "thresholds": Thresholds(
            options.max_total, options.max_ratio, options.max_categories
        ),
    }


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    window_args = argparse.ArgumentParser(add_help=False)
    window_args.add_argument(
        "--window", type=int, default=Windowing.size, help="seconds per window"
    )
    window_args.add_argument(
        "--slide", type=int, default=Windowing.slide, help="seconds between two"
    )
    rule_args = argparse.ArgumentParser(add_help=False, parents=[window_args])
    rule_args.add_argument("--max-total", type=int, default=Thresholds.max_total)
    rule_args.add_argument("--max-ratio", type=int, default=Thresholds.max_ratio)
    rule_args.add_argument(
        "--max-categories", type=int, default=Thresholds.max_categories
    )
    ttl_args = argparse.ArgumentParser(add_help=False)
    ttl_args.add_argument(
        "--ttl", type=int, default=TTL_S, help="seconds that a listing lasts"
    )
    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--output", required=True, help="folder of the job's tables"
    )
    stream_args.add_argument(
        "--checkpoint", help="its checkpoint folder; by default with the tables"
    )
    stream_args.add_argument(
        "--trigger", type=int, default=TRIGGER_S, help="seconds between batches"
    )
    stream_args.add_argument(
        "--once", action="store_true", help="stop after the input at hand"
    )
    stream_args.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )
    save_args = argparse.ArgumentParser(add_help=False)
    save_args.add_argument(
        "--save", help="new Parquet folder for all rows; otherwise a few are shown"
    )

    parser = argparse.ArgumentParser(
        "clicksieve", description="Find bots in ad click traffic."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        action: Callable | None,
        help_text: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "list the ready-made jobs and reports")

    run = add_command(
        "run", _run, "run a ready-made job or report on archive tables", save_args
    )
    run.add_argument("name", choices=get_available_plans(), metavar="name")
    run.add_argument("--data", required=True, help="folder of the archive tables")

    detect = add_command(
        "detect", _detect, "run the live detectors", stream_args, rule_args, ttl_args
    )
    source_group = detect.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", help="folder into which files of messages are dropped"
    )
    source_group.add_argument("--log", help="the output folder of the command ingest")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    detect.add_argument(
        "--growing", action="store_true", help="the files are appended to"
    )
    detect.add_argument("--topic", default="ad-events")
    detect.add_argument(
        "--kafka-option",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of Spark's Kafka source, like startingOffsets=earliest; may be repeated",
    )
    detect.add_argument(
        "--detector", choices=["event", "arrival", "both"], default="event"
    )
    detect.add_argument(
        "--time-unit", choices=["s", "ms"], default="s", help="unit of unix_time"
    )
    detect.add_argument(
        "--lateness", type=int, help="drop events that are this many seconds late"
    )
    detect.add_argument(
        "--disorder", type=int, help="drop records this many seconds out of order"
    )
    detect.add_argument(
        "--ticks", action="store_true", help="log the arrival detector's minutes"
    )
    detect.add_argument(
        "--cassandra-keyspace", help="also fill its bots_event and bots_arrival"
    )

    bots = add_command(
        "bots",
        _bots,
        "show the addresses that are listed",
        ttl_args,
        window_args,
        save_args,
    )
    bots.add_argument("--output", required=True, help="folder of the detectors' tables")
    bots.add_argument("--detector", choices=["event", "arrival"], default="event")
    bots.add_argument("--as-of", type=int, help="epoch second; by default now")

    store = add_command(
        "store", _store, "store partners' requests, flagged by their rate", stream_args
    )
    store.add_argument(
        "--files", required=True, help="folder into which partners drop files"
    )
    store.add_argument(
        "--growing", action="store_true", help="the files are appended to"
    )
    store.add_argument(
        "--lateness", type=int, help="lines this many seconds late block nobody"
    )

    ingest = add_command(
        "ingest", _ingest, "append the lines of growing files to a log", stream_args
    )
    ingest.add_argument("--files", required=True, help="folder of the files")
    ingest.add_argument(
        "--partitions", type=int, default=3, help="partitions of the log"
    )

    backfill = add_command(
        "backfill", _backfill, "judge archived files of messages in batch", rule_args
    )
    backfill.add_argument("--files", required=True, help="folder of the files")
    backfill.add_argument(
        "--output", required=True, help="the detections table to rebuild"
    )

    compact = add_command(
        "compact", _compact, "merge the small files of an event archive"
    )
    compact.add_argument("--archive", required=True, help="folder of the archive")
    compact.add_argument(
        "--rows-per-file", type=int, default=EventArchive.ROWS_PER_FILE
    )
    return parser
