"""Publish flagged requests to an external serving store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    unix_seconds,
    when,
)

from clicksieve.functions.times import floor_to
from clicksieve.operators.decoding import get_valid_partner_lines
from clicksieve.operators.rates import (
    get_breaches_with_known_time,
    with_block_known_time,
)
from clicksieve.settings import TRIGGER_S, RateLimit
from clicksieve.storage.hourly import HourlyTable, get_hour_ranges
from clicksieve.storage.tables import SnapshotTable
from clicksieve.streaming.history import read_history_in_range
from clicksieve.streaming.job import TimeDrivenJob, cached

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"
_REQUEST_FIELDS_SCHEMA = "event_type string, ip string, event_s bigint, url string"
_REQUEST_SCHEMA = f"{_LINE_KEY_SCHEMA}, {_REQUEST_FIELDS_SCHEMA}, known_s bigint"
FEED_SCHEMA = f"{_LINE_KEY_SCHEMA}, revision bigint, sent_s bigint, {_REQUEST_FIELDS_SCHEMA}, is_bot boolean"


class TaggedEventFeed(TimeDrivenJob):
    """Emits each valid request with its rate-limit flag, and re-emits it if late data sets the flag.

    Reads partner lines in arrival order. A request becomes visible at the first *tick* after it
    landed, and is emitted as revision 1 based on the data visible at that tick. If a later tick
    first finds it blocked, that tick emits revision 2. Ticks are derived from ``landed_at``, not
    from triggers: the latest tick's lines are buffered in ``waiting`` until a later line, the clock
    or the end of the input closes it. A line read after its tick closed moves to the next tick.

    ``writer`` is called with each batch's rows, in ``FEED_SCHEMA``, and the batch ID. After a crash
    it may receive the same rows with the same ID again.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        writer: Callable[[DataFrame, int], None],
        checkpoint: str | None = None,
        limit: RateLimit = RateLimit(),
        tick_s: int = TRIGGER_S,
    ):
        super().__init__(spark, output, checkpoint)
        self.writer = writer
        self.limit = limit
        self.tick_s = tick_s
        self.waiting = SnapshotTable(spark, f"{output}/waiting", _REQUEST_SCHEMA)
        self.requests = HourlyTable(
            spark, f"{output}/requests", _REQUEST_SCHEMA, "event_s"
        )
        breach_schema = "ip string, detected_s bigint, known_s bigint"
        self.trips = HourlyTable(spark, f"{output}/trips", breach_schema, "detected_s")

    def transform(self, source: DataFrame) -> DataFrame:
        known_s = floor_to(unix_seconds("landed_at"), self.tick_s) + self.tick_s
        requests = get_valid_partner_lines(source).withColumn("known_s", known_s)
        return requests.select(*self.requests.schema.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        known_s = col("known_s")
        incoming = batch_df.withColumn("is_new", lit(True))
        buffered = self.waiting.read(before=batch_id)
        with cached(
            incoming.unionByName(buffered, allowMissingColumns=True)
        ) as pending:
            latest_s, has_new_rows = pending.agg(
                F.max(known_s), F.max("is_new")
            ).first()
            if latest_s is None:
                return
            tick_elapsed = self.input_ended or (self.endless and self.now() >= latest_s)
            closed_s = (
                latest_s
                if tick_elapsed and not has_new_rows
                else latest_s - self.tick_s
            )
            done_s, until_s = self.advance(closed_s, batch_id)
            next_tick_s = lit(done_s + self.tick_s)
            requests = pending.drop("is_new").withColumn(
                "known_s", greatest(known_s, next_tick_s)
            )
            self.waiting.replace(requests.filter(known_s > until_s), batch_id)
            if until_s > done_s:
                self._send(requests.filter(known_s <= until_s), done_s, batch_id)

    def _send(self, requests: DataFrame, done_s: int, batch_id: int) -> None:
        """Emit the new requests and flag updates for the ticks after ``done_s``."""
        burst_s = self.limit.span_s - 1
        block_s = self.limit.block_s - 1
        known_s = col("known_s")
        block_known_s = col("block_known_s")
        history = read_history_in_range(
            self.requests, requests, "event_s", burst_s, burst_s, batch_id
        )
        detected = get_breaches_with_known_time(
            requests.unionByName(history), self.limit
        )
        self.trips.append(detected.filter(known_s > done_s), batch_id)
        # A request blocked by a new breach may already be blocked by a stored one, earlier or later.
        breaches = self.trips.read_spans(
            get_hour_ranges(requests, "event_s", block_s, burst_s + block_s)
        )
        new_breaches = breaches.filter(known_s > done_s)
        affected = read_history_in_range(
            self.requests, new_breaches, "detected_s", 0, block_s, batch_id
        )
        revisions = create_map(
            lit(1), known_s, lit(2), when(block_known_s > known_s, block_known_s)
        )
        feed_df = (
            with_block_known_time(requests.unionByName(affected), breaches, self.limit)
            .select("*", explode(revisions).alias("revision", "sent_s"))
            .filter(col("sent_s") > done_s)
            .withColumn("is_bot", coalesce(block_known_s <= col("sent_s"), lit(False)))
        )
        self.writer(feed_df.drop("known_s", "block_known_s"), batch_id)
        self.requests.append(requests, batch_id)
