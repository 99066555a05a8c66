"""Streaming jobs that track recent activity per IP address.

State is persisted in tables between batches and updated with aggregations and joins.
A keyed state function would send all events for an IP to one task and store its state in a single
value; neither scales under the skew caused by a proxy that sends a large share of all traffic.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    unix_seconds,
    xxhash64,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.rules import is_bot
from clicksieve.functions.times import floor_div
from clicksieve.operators.cleaning import filter_on_time, valid_events, clean_requests
from clicksieve.operators.intervals import merge_intervals
from clicksieve.operators.joins import lookup
from clicksieve.operators.sequences import get_top_k_per_key, with_previous
from clicksieve.operators.windows import COUNTERS, with_category_count
from clicksieve.settings import MAX_DELAY_S, RECENT_S, Thresholds, Windowing
from clicksieve.storage.hourly import get_hour_ranges, wrapped_hour
from clicksieve.storage.tables import BatchLog, GroupedTable, KeyedTable, SnapshotTable
from clicksieve.streaming.job import LiveJob, cached
from clicksieve.streaming.windows import compute_running_windows

_VERDICT_SCHEMA = "clicks bigint, views bigint, n_categories bigint, is_bot boolean"


class TrailingState(LiveJob):
    """Classifies each IP in a batch based on the ``span_s`` seconds up to its latest event.

    Reads ad events in arrival order and counts only on-time events. ``verdicts`` stores the latest
    result per IP. ``state`` stores counts per second and category, retained for as long as they
    could fall within the trailing window of an on-time event.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        span_s: int = RECENT_S,
        max_delay_s: int = MAX_DELAY_S,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(spark, output, checkpoint)
        self.span_s = span_s
        self.max_delay_s = max_delay_s
        self.thresholds = thresholds
        self.verdicts = KeyedTable(
            spark,
            f"{output}/verdicts",
            f"ip string, last_s bigint, {_VERDICT_SCHEMA}",
            ["ip"],
        )
        self.state = SnapshotTable(
            spark,
            f"{output}/state",
            "ip string, unix_time bigint, category_id bigint, clicks bigint, views bigint",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        events = filter_on_time(valid_events(source), "unix_time", self.max_delay_s)
        return events.select("ip", "unix_time", "category_id", *COUNTERS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self.state.read(before=batch_id).withColumn(
            "is_new", lit(False)
        )
        batch_counts = batch.groupBy("ip", "unix_time", "category_id").agg(
            *sum_columns(*COUNTERS)
        )
        all_counts = batch_counts.withColumn("is_new", lit(True)).unionByName(
            previous_state
        )
        ip_summary = all_counts.groupBy("ip").agg(
            F.max("unix_time").alias("last_s"), bool_or("is_new").alias("touched")
        )
        merged_counts = (
            lookup(all_counts, ip_summary, ["ip"])
            .filter(col("unix_time") >= col("last_s") - self.span_s)
            .groupBy("ip", "last_s", "touched", "unix_time", "category_id")
            .agg(*sum_columns(*COUNTERS))
        )
        with cached(merged_counts) as recent_counts:
            totals = (
                recent_counts.filter("touched")
                .groupBy("ip", "last_s")
                .agg(
                    *sum_columns(*COUNTERS),
                    count_distinct("category_id").alias("n_categories"),
                )
            )
            self.verdicts.upsert(
                totals.withColumn("is_bot", is_bot(self.thresholds)), batch_id
            )
            watermark = recent_counts.agg(F.max("last_s") - self.max_delay_s).scalar()
            self.state.replace(
                recent_counts.filter(col("last_s") + self.span_s > watermark), batch_id
            )


class RecentActivity(LiveJob):
    """Tracks each IP's click rate and page transitions over the ``span_s`` up to its last request.

    Reads banner requests in any order. ``recent`` stores only the requests in that trailing window.
    Each batch updates ``recent`` and ``activity`` only for the affected IPs. Spark's state store
    tracks the latest event time per IP, so reads of ``recent`` are pruned to the relevant hours.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        span_s: int = RECENT_S,
    ):
        super().__init__(spark, output, checkpoint)
        self.span_s = span_s
        self.recent = GroupedTable(
            spark,
            f"{output}/recent",
            "ip string, event_s bigint, request_id bigint, page bigint, clicks bigint,"
            " copies bigint, hour_s bigint",
            ["ip"],
            partition_by=["hour_s"],
        )
        self.activity = KeyedTable(
            spark,
            f"{output}/activity",
            "ip string, last_s bigint, requests bigint, clicks bigint, click_rate double,"
            " transitions bigint",
            ["ip"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Return the requests unioned with one row per IP containing its ``last_s``."""
        requests = clean_requests(source).select(
            "ip", "event_s", "request_id", xxhash64("url").alias("page"), "clicks"
        )
        last_seen = requests.groupBy("ip").agg(F.max("event_s").alias("last_s"))
        return requests.unionByName(last_seen, allowMissingColumns=True)

    def _recent_requests(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return all recent requests for the IPs that have a recent request in this batch."""
        event_time = col("event_s")
        last_event_time = col("last_s")

        def filter_recent(requests: DataFrame, last_seen: DataFrame) -> DataFrame:
            return lookup(requests, last_seen, ["ip"]).filter(
                event_time >= last_event_time - self.span_s
            )

        new_requests = (
            batch.filter(last_event_time.isNull())
            .drop(last_event_time)
            .withColumn("copies", lit(1))
        )
        recent_requests = filter_recent(
            new_requests,
            batch.filter(last_event_time.isNotNull()).select("ip", last_event_time),
        )
        if self.recent.batches():
            affected_ips = recent_requests.select("ip", last_event_time).distinct()
            partition_filter = col("hour_s").isin(
                list(get_hour_ranges(affected_ips, "last_s", self.span_s))
            )
            stored_requests = self.recent.read(
                batch_id,
                lambda df: filter_recent(df.filter(partition_filter), affected_ips),
            )
            recent_requests = recent_requests.unionByName(
                stored_requests, allowMissingColumns=True
            )
        merged = recent_requests.groupBy(
            "ip", event_time, "request_id", "page", "clicks"
        ).agg(*sum_columns("copies"))
        return merged.withColumn("hour_s", wrapped_hour(event_time))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.recent.upsert(self._recent_requests(batch, batch_id), batch_id)
        upserted_requests = self.recent.changes.read_batches([batch_id])
        activity = (
            with_previous(upserted_requests, ["ip"], ["event_s", "request_id", "page"])
            .groupBy("ip")
            .agg(
                F.max("event_s").alias("last_s"),
                F.sum("copies").alias("requests"),
                F.sum(col("copies") * col("clicks")).alias("clicks"),
                count_if(col("page") != col("previous.page")).alias("transitions"),
            )
            .withColumn("click_rate", col("clicks") / col("requests"))
        )
        self.activity.upsert(activity, batch_id)


class Sessionizer(LiveJob):
    """Splits each IP's traffic into sessions at gaps over ``max_gap_s`` and classifies them.

    Reads ad events in arrival order and counts only on-time events. A session stays in ``ongoing``
    until no on-time event can extend it, then moves to ``finished``. Spark's built-in session
    windows would emit nothing until a session closes, which can take hours for a bot.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        max_gap_s: int = RECENT_S,
        max_delay_s: int = MAX_DELAY_S,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(spark, output, checkpoint)
        self.max_gap_s = max_gap_s
        self.max_delay_s = max_delay_s
        self.thresholds = thresholds
        schema = (
            "ip string, from_s bigint, to_s bigint, clicks bigint, views bigint,"
            " categories array<bigint>"
        )
        self.ongoing = SnapshotTable(spark, f"{output}/ongoing", schema)
        self.finished = BatchLog(spark, f"{output}/finished", schema)

    def transform(self, source: DataFrame) -> DataFrame:
        events = filter_on_time(valid_events(source), "unix_time", self.max_delay_s)
        return events.select("ip", "unix_time", "category_id", *COUNTERS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        event_time = col("unix_time")
        # Events in the same max_gap_s time bucket always belong to the same session.
        partial_sessions = batch.groupBy(
            "ip", floor_div(event_time, self.max_gap_s).alias("slot")
        ).agg(
            F.min(event_time).alias("from_s"),
            (F.max(event_time) + self.max_gap_s).alias("to_s"),
            *sum_columns(*COUNTERS),
            collect_set("category_id").alias("categories"),
        )
        merged = merge_intervals(
            partial_sessions.drop("slot").unionByName(
                self.ongoing.read(before=batch_id)
            ),
            *sum_columns(*COUNTERS),
            array_distinct(flatten(collect_list("categories"))).alias("categories"),
        )
        with cached(merged) as sessions:
            watermark = sessions.agg(
                F.max("to_s") - self.max_gap_s - self.max_delay_s
            ).scalar()
            self.finished.append(sessions.filter(col("to_s") <= watermark), batch_id)
            self.ongoing.replace(sessions.filter(col("to_s") > watermark), batch_id)

    def visits(self) -> DataFrame:
        """Return all finished and ongoing sessions with their bot verdicts."""
        next_batch_id = max(self.ongoing.batches(), default=-1) + 1
        sessions = self.finished.read(next_batch_id).unionByName(
            self.ongoing.read(next_batch_id)
        )
        return with_category_count(sessions).select(
            "ip",
            col("from_s").alias("first_s"),
            (col("to_s") - self.max_gap_s).alias("last_s"),
            *COUNTERS,
            "n_categories",
            is_bot(self.thresholds).alias("is_bot"),
        )


class TopTalkers(LiveJob):
    """Maintains ``board``, a leaderboard of the top IPs by event count per arrival-time window.

    Reads ad events, in any order by default. Setting ``disorder_s`` declares how far out of order
    they can be, which allows old windows to be evicted from state.

    Counts only increase, so it is enough to rank a window's previous top IPs together with the IPs
    whose counts changed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        places: int = 10,
        windowing: Windowing = Windowing(),
        disorder_s: int | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.places = places
        self.windowing = windowing
        self.disorder_s = disorder_s
        self.board = KeyedTable(
            spark,
            f"{output}/board",
            "start_s bigint, place bigint, ip string, events bigint, traffic_share double",
            ["start_s", "place"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        # Also count every event under a null IP, so that the null row holds the window total.
        events = valid_events(source).withColumn("ip", explode(array("ip", lit(None))))
        counts = compute_running_windows(
            events,
            unix_seconds("received_at"),
            self.windowing,
            {"events": lambda _: lit(1)},
            lateness_s=self.disorder_s,
        )
        return counts.select(col("start").alias("start_s"), "ip", "events")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def get_top_ips(counts: DataFrame) -> DataFrame:
            order_by = [desc("events"), asc_nulls_first("ip")]
            return get_top_k_per_key(counts, ["start_s"], order_by, self.places + 1)

        with cached(get_top_ips(batch).drop("place")) as batch_top_ips:
            previous_top_ips = self.board.read(
                batch_id,
                narrow=lambda df: df.join(batch_top_ips, "start_s", "left_semi"),
            )
            candidates = (
                previous_top_ips.select(*batch_top_ips.columns)
                .unionByName(batch_top_ips)
                .groupBy("start_s", "ip")
                .agg(F.max("events").alias("events"))
            )
            window_total = F.max("events").over(Window.partitionBy("start_s"))
            leaderboard = get_top_ips(candidates).withColumns(
                {
                    "traffic_share": col("events") / window_total,
                    "place": col("place") - 1,
                }
            )
            self.board.upsert(leaderboard.filter(col("ip").isNotNull()), batch_id)
