"""Streaming jobs that build blocklists from request rates and apply blocklists to traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, create_map, explode, lit

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.times import is_early, is_late
from clicksieve.operators.cleaning import (
    filter_on_time,
    valid_events,
    clean_reports,
    clean_requests,
)
from clicksieve.operators.decoding import get_valid_partner_lines
from clicksieve.operators.intervals import mark_covered, merge_intervals
from clicksieve.operators.joins import asof_join
from clicksieve.operators.rates import (
    get_block_intervals,
    count_requests_per_second,
    trips,
)
from clicksieve.settings import MAX_DELAY_S, MINUTE_S, TTL_S, RateLimit
from clicksieve.storage.hourly import HourlyTable, get_hour_ranges
from clicksieve.storage.tables import BatchLog, KeyedTable, SnapshotTable
from clicksieve.streaming.history import read_history_in_range
from clicksieve.streaming.job import TimeDrivenJob, LiveJob, cached

_BLOCK_PERIOD_SCHEMA = "ip string, from_s bigint, to_s bigint"


class EventStore(LiveJob):
    """Stores every valid request from the partner files, flagged by the rate limit rule.

    Reads lines (``line_text``) in any order. ``blocks`` stores the periods in which IPs are
    blocked, and ``requests`` stores each request once. A late line can block an IP retroactively;
    the affected stored requests are rewritten in the same batch.

    By default there is no lateness limit. If ``lateness_s`` is set, a line whose ``landed_at`` is
    that late, or precedes its event time, is stored but does not count toward the rate limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        limit: RateLimit = RateLimit(),
        lateness_s: int | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.limit = limit
        self.lateness_s = lateness_s
        self.blocks = HourlyTable(
            spark, f"{output}/blocks", f"{_BLOCK_PERIOD_SCHEMA}, batch bigint", "from_s"
        )
        self.requests = HourlyTable(
            spark,
            f"{output}/requests",
            "event_type string, ip string, event_s bigint, url string, is_timely boolean,"
            " is_bot boolean",
            "event_s",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        event_time = col("event_s")
        landed_at = col("landed_at")
        is_on_time = lit(True)
        if self.lateness_s is not None:
            is_on_time = ~is_late(event_time, landed_at, self.lateness_s) & ~is_early(
                event_time, landed_at
            )
        requests = get_valid_partner_lines(source)
        return requests.select(
            "event_type", "ip", event_time, "url", is_on_time.alias("is_timely")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        burst_s = self.limit.span_s - 1
        max_block_s = self.limit.block_s + MINUTE_S
        with cached(batch):
            stored_requests = read_history_in_range(
                self.requests, batch, "event_s", burst_s, burst_s, batch_id
            )
            on_time_requests = batch.unionByName(stored_requests.drop("is_bot")).filter(
                "is_timely"
            )
            detected_blocks = get_block_intervals(
                trips(count_requests_per_second(on_time_requests), self.limit),
                self.limit,
            )
            self.blocks.append(
                detected_blocks.withColumn("batch", lit(batch_id)), batch_id
            )
            blocks = self.blocks.read_spans(
                get_hour_ranges(batch, "event_s", max_block_s, burst_s)
            )
            if self.requests.hours():
                new_blocks = blocks.filter(col("batch") == batch_id)
                affected_hours = get_hour_ranges(
                    new_blocks, "from_s", after_s=max_block_s
                )
                self.requests.amend(
                    affected_hours, lambda df: self._reflagged(df, new_blocks), batch_id
                )
            self.requests.append(self._flagged(batch, blocks), batch_id)

    def read(self) -> DataFrame:
        """Return all stored requests."""
        return self.requests.read().drop("is_timely")

    def blocked(self, as_of: int) -> DataFrame:
        """Return the IPs blocked at epoch second ``as_of``, with their release times."""
        periods = merge_intervals(self.blocks.read().filter(col("to_s") > as_of))
        return periods.filter(col("from_s") <= as_of).selectExpr(
            "ip", "to_s AS release_s"
        )

    def _flagged(self, requests: DataFrame, blocks: DataFrame) -> DataFrame:
        return mark_covered(requests, "event_s", blocks, self.limit.block_s)

    def _reflagged(self, stored_requests: DataFrame, blocks: DataFrame) -> DataFrame:
        was_bot = col("was_bot")
        is_covered = col("is_bot")
        flagged_requests = self._flagged(
            stored_requests.withColumnRenamed("is_bot", "was_bot"), blocks
        )
        return flagged_requests.withColumns(
            {"is_changed": is_covered & ~was_bot, "is_bot": is_covered | was_bot}
        )


class FirewallFeed(TimeDrivenJob):
    """Publishes ``block`` and ``release`` changes for rate-limited IPs to a firewall feed.

    Reads banner requests in arrival order and counts only on-time requests. Each change is appended
    to ``feed`` once, when no on-time request can alter it. This is determined by later requests,
    the wall clock while the stream is idle, or the end of input. Pending changes can be derived
    from ``periods``, the active blocks, which a firewall can apply immediately. ``seconds`` stores
    the request counts that may still contribute to a burst. Idle, released IPs are in neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        limit: RateLimit = RateLimit(),
        max_delay_s: int = MAX_DELAY_S,
    ):
        super().__init__(spark, output, checkpoint)
        self.limit = limit
        self.max_delay_s = max_delay_s
        self.feed = BatchLog(
            spark, f"{output}/feed", "ip string, at_s bigint, change_kind string"
        )
        self.periods = SnapshotTable(
            spark, f"{output}/periods", f"{_BLOCK_PERIOD_SCHEMA}, announced boolean"
        )
        self.seconds = SnapshotTable(
            spark, f"{output}/seconds", "ip string, event_s bigint, requests bigint"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        requests = filter_on_time(clean_requests(source), "event_s", self.max_delay_s)
        return requests.select("ip", "event_s", lit(1).alias("requests"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        all_counts = batch.unionByName(self.seconds.read(before=batch_id))
        with cached(
            all_counts.groupBy("ip", "event_s").agg(*sum_columns("requests"))
        ) as counts_per_second:
            _, watermark = self.advance(self._final_until(batch, batch_id), batch_id)
            may_trigger_block = col("event_s") > watermark - self.limit.span_s
            self.seconds.replace(counts_per_second.filter(may_trigger_block), batch_id)
            new_periods = get_block_intervals(
                trips(counts_per_second, self.limit), self.limit
            )
            self._announce(new_periods, watermark, batch_id)

    def _final_until(self, batch: DataFrame, batch_id: int) -> int | None:
        max_event_s = batch.agg(F.max("event_s")).first()[0]
        if max_event_s is not None:
            return max_event_s - self.max_delay_s
        if self.input_ended:
            return self.periods.read(before=batch_id).agg(F.max("to_s")).first()[0]
        return int(self.now()) - self.max_delay_s if self.endless else None

    def _announce(self, new_periods: DataFrame, watermark: int, batch_id: int) -> None:
        """Merge new block periods into the active ones and publish changes up to the watermark."""
        active_periods = self.periods.read(before=batch_id)
        merged = merge_intervals(
            new_periods.withColumn("announced", lit(False)).unionByName(active_periods),
            bool_or("announced").alias("announced"),
        )
        with cached(merged) as periods:
            self.feed.append(
                self._changes(periods).filter(col("at_s") <= watermark), batch_id
            )
            updated_periods = periods.withColumn(
                "announced", col("from_s") <= watermark
            )
            self.periods.replace(
                updated_periods.filter(col("to_s") > watermark), batch_id
            )

    @staticmethod
    def _changes(periods: DataFrame) -> DataFrame:
        change_times = create_map(lit("block"), "from_s", lit("release"), "to_s")
        return (
            periods.select(
                "ip", "announced", explode(change_times).alias("change_kind", "at_s")
            )
            .filter(~col("announced") | (col("change_kind") == "release"))
            .select("ip", "at_s", "change_kind")
        )


class BlockedTraffic(LiveJob):
    """Upserts events sent within ``ttl_s`` after a bot report for their IP into ``blocked``.

    Reads the union of ad events and bot reports built by :meth:`combine`. Either may arrive first
    and there is no lateness limit, so both are stored. A stream-stream join would match each event
    from a high-volume IP with hundreds of reports; the as-of join finds the latest one directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        ttl_s: int = TTL_S,
    ):
        super().__init__(spark, output, checkpoint)
        self.ttl_s = ttl_s
        event_schema = "event_id bigint, ip string, unix_time bigint"
        report_schema = "ip string, detected_s bigint"
        self.events = HourlyTable(spark, f"{output}/events", event_schema, "unix_time")
        self.reports = HourlyTable(
            spark, f"{output}/reports", report_schema, "detected_s"
        )
        self.blocked = KeyedTable(
            spark,
            f"{output}/blocked",
            f"{event_schema}, detected_s bigint",
            ["event_id"],
            "detected_s",
        )

    @staticmethod
    def combine(ad_events: DataFrame, bot_reports: DataFrame) -> DataFrame:
        events = valid_events(ad_events).select("event_id", "ip", "unix_time")
        return events.unionByName(clean_reports(bot_reports), allowMissingColumns=True)

    def transform(self, source: DataFrame) -> DataFrame:
        return source

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        tolerance_s = self.ttl_s - 1
        with cached(batch):
            events = batch.filter(col("unix_time").isNotNull()).drop("detected_s")
            reports = batch.filter(col("detected_s").isNotNull()).select(
                "ip", "detected_s"
            )
            stored_events = read_history_in_range(
                self.events, reports, "detected_s", 0, tolerance_s, batch_id
            )
            stored_reports = read_history_in_range(
                self.reports, events, "unix_time", tolerance_s, 0, batch_id
            )
            matches = self._covered(events, reports.unionByName(stored_reports))
            late_matches = self._covered(stored_events, reports)
            self.blocked.upsert(matches.unionByName(late_matches).distinct(), batch_id)
            self.events.append(events, batch_id)
            self.reports.append(reports, batch_id)

    def _covered(self, events: DataFrame, reports: DataFrame) -> DataFrame:
        joined = asof_join(
            events, "unix_time", reports, "detected_s", ["ip"], self.ttl_s - 1
        )
        return joined.filter(col("detected_s").isNotNull())
