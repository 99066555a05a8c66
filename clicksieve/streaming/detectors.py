"""The two streaming bot detectors. Both read topic records (``msg_value``, ``appended_at``)."""

import logging
import time
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    unix_seconds,
    when,
)

from clicksieve.functions.columns import sum_or_zero
from clicksieve.functions.rules import is_bot, is_suspect
from clicksieve.functions.times import floor_div
from clicksieve.operators.cleaning import filter_on_time
from clicksieve.operators.decoding import get_valid_messages
from clicksieve.operators.expiry import (
    BOT_TABLE_SCHEMA,
    fixed_periods,
    filter_unexpired,
)
from clicksieve.settings import HOUR_S, TTL_S, Thresholds, Windowing
from clicksieve.storage.hourly import HourlyTable
from clicksieve.storage.tables import KeyedTable
from clicksieve.streaming.job import TimeDrivenJob, LiveJob, cached
from clicksieve.streaming.windows import compute_running_totals

log = logging.getLogger(__name__)

_TOTALS_SCHEMA = "clicks bigint, views bigint, n_categories bigint"
WINDOWS_SCHEMA = f"ip string, start bigint, {_TOTALS_SCHEMA}, is_bot boolean"
INSERTS_SCHEMA = f"ip string, inserted_s bigint, {_TOTALS_SCHEMA}"
TICK_COUNT_COLUMNS = ("arrived", "detected", "inserted", "expired", "listed")

UNITS_PER_SECOND = {"s": 1, "ms": 1000}
PREVIEW_ROWS_PER_BATCH = 10


class Detector(LiveJob):
    """Applies the bot rules to each IP's sliding windows and maintains two tables.

    Changed windows are upserted into ``windows`` on every trigger, without waiting for them to
    close. ``bots`` is the blocklist, with one row per IP. ``on_bots`` is called with the IPs that
    each batch blocklists, to forward them to a serving store; it may receive a batch twice after
    a crash.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        windowing: Windowing = Windowing(),
        thresholds: Thresholds = Thresholds(),
        ttl_s: int = TTL_S,
        on_bots: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.windowing = windowing
        self.thresholds = thresholds
        self.ttl_s = ttl_s
        self.on_bots = on_bots
        self.windows = KeyedTable(
            spark, f"{output}/windows", WINDOWS_SCHEMA, ["ip", "start"]
        )
        self.bots = KeyedTable(
            spark, f"{output}/bots", BOT_TABLE_SCHEMA, ["ip"], "written_s"
        )

    def flagged_windows(
        self, condition: Column | None = None, before: int | None = None
    ) -> DataFrame:
        """Return windows flagged on their latest totals. ``condition`` may use ``ip`` and ``start``."""
        predicate = is_suspect(self.thresholds)
        if condition is not None:
            predicate &= condition
        return self.windows.read(before, lambda df: df.filter(predicate)).filter(
            "is_bot"
        )

    def living_bots(self, as_of: int | None = None) -> DataFrame:
        """Return the blocklist entries that are active at epoch second ``as_of`` (default: now).

        ``as_of`` must not be earlier than an IP's latest entry.
        """
        as_of = int(time.time()) if as_of is None else as_of
        return filter_unexpired(
            self._listings_since(as_of - self.ttl_s), as_of, self.ttl_s
        )

    def _listings_since(self, since_s: int) -> DataFrame:
        return self.bots.read(narrow=lambda df: df.filter(col("written_s") >= since_s))

    def _list(
        self, bots: DataFrame, batch_id: int, publish_filter: Column | str = "true"
    ) -> None:
        self.bots.upsert(bots, batch_id)
        if self.on_bots:
            self.on_bots(
                self.bots.changes.read_batches([batch_id])
                .filter(publish_filter)
                .drop("batch_id")
            )


class EventTimeDetector(Detector):
    """Detects bots in event-time (``unix_time``) windows. Each detection refreshes the IP's TTL.

    ``time_unit`` sets whether ``unix_time`` is in seconds or milliseconds. ``clock`` sets when a
    blocklist entry's TTL starts. With ``wall``, it starts at write time, regardless of batch
    duration, and the entry is purged some time after it expires. With ``event``, it starts at the
    end of the flagged window, which makes replays of historical traffic deterministic.

    By default, lateness is unbounded. With ``lateness_s``, messages that arrive at least that late
    or before their event time are dropped, and the state of old windows is evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        time_unit: Literal["s", "ms"] = "s",
        clock: Literal["wall", "event"] = "wall",
        lateness_s: int | None = None,
        **settings,
    ):
        super().__init__(spark, output, checkpoint, **settings)
        if time_unit not in UNITS_PER_SECOND or clock not in ("wall", "event"):
            raise ValueError(f"unknown time unit or clock: {time_unit!r}, {clock!r}")
        if lateness_s is not None and time_unit != "s":
            raise ValueError("a lateness limit needs times in seconds")
        self.units = UNITS_PER_SECOND[time_unit]
        self.clock = clock
        self.lateness_s = lateness_s
        if clock == "wall":
            self.bots.keep = lambda: col("written_s") > int(time.time()) - self.ttl_s

    def transform(self, source: DataFrame) -> DataFrame:
        events = get_valid_messages(source)
        if self.lateness_s is not None:
            events = filter_on_time(
                events, "unix_time", self.lateness_s, arrival="appended_at"
            )
        windowing = self.windowing.scaled(self.units)
        totals = compute_running_totals(
            events, col("unix_time"), windowing, self.lateness_s
        )
        return totals.withColumn("is_bot", is_bot(self.thresholds))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_df, batch_id)
        if self.clock == "wall":
            detected_s = lit(int(time.time()))
        else:
            detected_s = floor_div(col("start"), self.units) + self.windowing.size
        flagged = self.windows.changes.read_batches([batch_id]).filter("is_bot")
        self._list(
            flagged.groupBy("ip").agg(F.max(detected_s).alias("written_s")), batch_id
        )


class ArrivalTimeDetector(Detector, TimeDrivenJob):
    """Detects bots in arrival-time (``appended_at``) windows. An active TTL is never refreshed.

    Each IP is evaluated at every *tick* (the end of a window) on its records in that window. A
    continuous run evaluates a tick once the clock passes it; a bounded run evaluates all ticks
    covered by its input. A detection is added to ``inserts`` unless an earlier insert is still
    active, and ``bots`` holds the latest insert per IP.

    Records may arrive out of order. A record read after its tick causes the inserts from that tick
    onward to be recomputed; an IP that loses its entry as a result gets a null (tombstone) in
    ``bots``. With ``disorder_s``, records that are out of order by more than that are dropped
    instead, and the state of old windows is evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        disorder_s: int | None = None,
        **settings,
    ):
        super().__init__(spark, output, checkpoint, **settings)
        self.disorder_s = disorder_s
        self.inserts = HourlyTable(
            spark, f"{output}/inserts", INSERTS_SCHEMA, "inserted_s", wraps=False
        )
        is_blocklisted = col("written_s").isNotNull
        self.bots = KeyedTable(
            spark, f"{output}/bots", BOT_TABLE_SCHEMA, ["ip"], keep=is_blocklisted
        )
        self._tick = col("start") + self.windowing.size

    def transform(self, source: DataFrame) -> DataFrame:
        """Return the changed windows that are flagged or may have been flagged earlier."""
        arrival = unix_seconds("appended_at")
        totals = compute_running_totals(
            get_valid_messages(source), arrival, self.windowing, self.disorder_s
        )
        suspects = totals.filter(is_suspect(self.thresholds))
        return suspects.withColumn("is_bot", is_bot(self.thresholds))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_df, batch_id)
        done_s, until_s = self.advance(self._due_until(), batch_id)
        from_s = self._first_open_tick(done_s, batch_id)
        if from_s is None or from_s > until_s:
            return
        with cached(
            self.flagged_windows(self._ending_between(from_s, until_s))
        ) as detections:
            preview = (
                detections.select("ip")
                .distinct()
                .orderBy("ip")
                .take(PREVIEW_ROWS_PER_BATCH)
            )
            log.info("batch %d detected %s", batch_id, [row.ip for row in preview])
            self._judge(detections, from_s, until_s, batch_id)

    def _first_open_tick(self, done_s: int, batch_id: int) -> int | None:
        """Return the tick after ``done_s`` or the first tick the batch changed, whichever is earlier.

        The first batch has no previous tick, so it starts at its own earliest tick, if any.
        """
        if batch_id == 0:
            return self.windows.read().agg(F.min(self._tick)).first()[0]
        next_tick_s = (
            done_s + 1 + (self.windowing.size - done_s - 1) % self.windowing.slide
        )
        changed = self.windows.changes.read_batches([batch_id])
        return changed.agg(least(F.min(self._tick), lit(next_tick_s))).first()[0]

    def _due_until(self) -> int:
        now = int(self.now())
        if self.endless:
            return now
        is_recent = col("start") > now - self.ttl_s - self.windowing.size
        recent_windows = self.windows.read(narrow=lambda df: df.filter(is_recent))
        return recent_windows.agg(
            greatest(F.max(self._tick) + self.ttl_s, lit(now))
        ).first()[0]

    def _ending_between(self, from_s: int, until_s: int) -> Column:
        return col("start").between(
            from_s - self.windowing.size, until_s - self.windowing.size
        )

    def _judge(
        self, detections: DataFrame, from_s: int, until_s: int, batch_id: int
    ) -> None:
        """Overwrite the inserts for these ticks. Earlier inserts are kept, so this is idempotent."""
        written_s = col("written_s")
        existing = self._listings_since(from_s - self.ttl_s)
        retained = existing.filter(written_s < from_s)
        with cached(self._admit(detections, retained)) as inserts:
            updated = retained.union(inserts.select("ip", "inserted_s"))
            combined = updated.unionByName(
                existing.toDF("ip", "was_s"), allowMissingColumns=True
            )
            latest = combined.groupBy("ip").agg(
                *(F.max(c).alias(c) for c in ("written_s", "was_s"))
            )
            self._list(
                latest.filter(~written_s.eqNullSafe(col("was_s"))),
                batch_id,
                written_s >= from_s,
            )
            hours = self._hours_since(from_s)
            earlier_inserts = self.inserts.read(hours).filter(
                col("inserted_s") < from_s
            )
            self.inserts.replace(earlier_inserts.unionByName(inserts), hours, batch_id)

    def _hours_since(self, since_s: int) -> list[int]:
        return [hour for hour in self.inserts.hours() if hour + HOUR_S > since_s]

    def _listings_since(self, since_s: int) -> DataFrame:
        inserts = self.inserts.read(self._hours_since(since_s))
        return inserts.selectExpr("ip", "inserted_s AS written_s").filter(
            f"written_s >= {since_s}"
        )

    def _admit(self, windows: DataFrame, existing: DataFrame) -> DataFrame:
        detections = windows.withColumn("detected_s", self._tick)
        periods = fixed_periods(detections, self.ttl_s, existing)
        accepted = periods.filter(col("period_no") > 0).selectExpr(
            "ip", "from_s AS detected_s"
        )
        return detections.join(accepted, ["ip", "detected_s"]).select(
            "ip",
            col("detected_s").alias("inserted_s"),
            "clicks",
            "views",
            "n_categories",
        )


class HeartbeatDetector(ArrivalTimeDetector):
    """An arrival-time detector that also writes per-tick metrics to ``ticks``.

    Ticks are recorded, even without traffic, for as long as a record can affect the blocklist.
    ``arrived`` counts records since the previous tick; the other ``TICK_COUNT_COLUMNS`` count IPs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        **settings,
    ):
        super().__init__(spark, output, checkpoint, **settings)
        schema = f"{WINDOWS_SCHEMA}, arrived bigint"
        self.windows = KeyedTable(spark, f"{output}/windows", schema, ["ip", "start"])
        schema = ", ".join(f"{name} bigint" for name in ("tick_s", *TICK_COUNT_COLUMNS))
        self.ticks = KeyedTable(spark, f"{output}/ticks", schema, ["tick_s"])

    def transform(self, source: DataFrame) -> DataFrame:
        # Also count every record under a null IP, which holds the window's total traffic.
        has_ip = col("ip").isNotNull()
        records = get_valid_messages(source).withColumn(
            "ip", explode(array("ip", lit(None)))
        )
        last_slide_offset = self.windowing.size - self.windowing.slide
        totals = compute_running_totals(
            records.withColumn("category_id", when(has_ip, col("category_id"))),
            unix_seconds("appended_at"),
            self.windowing,
            self.disorder_s,
            arrived=lambda offset: (offset >= last_slide_offset).cast("long"),
        )
        filtered = totals.filter(is_suspect(self.thresholds) | ~has_ip)
        return filtered.withColumn("is_bot", is_bot(self.thresholds) & has_ip)

    def _judge(
        self, detections: DataFrame, from_s: int, until_s: int, batch_id: int
    ) -> None:
        super()._judge(detections, from_s, until_s, batch_id)
        slide, age = self.windowing.slide, col("age")
        ages = explode(lit(list(range(0, self.ttl_s + slide, slide))))
        earliest_s = from_s - self.ttl_s - slide
        is_total_row = col("ip").isNull() & self._ending_between(earliest_s, until_s)
        traffic = self.windows.read(narrow=lambda df: df.filter(is_total_row))
        arrivals = traffic.withColumn("age", ages).select(
            (self._tick + age).alias("tick_s"),
            when(age == 0, col("arrived")).alias("arrived"),
        )
        entries = self._listings_since(earliest_s).withColumn("age", ages)
        statuses = {
            "inserted": age == 0,
            "listed": age < self.ttl_s,
            "expired": age >= self.ttl_s,
        }
        status_flags = entries.select(
            (col("written_s") + age).alias("tick_s"),
            *(
                condition.cast("long").alias(name)
                for name, condition in statuses.items()
            ),
        )
        detected = detections.select(
            self._tick.alias("tick_s"), lit(1).alias("detected")
        )
        counts = (
            arrivals.unionByName(status_flags, allowMissingColumns=True)
            .unionByName(detected, allowMissingColumns=True)
            .filter(col("tick_s").between(from_s, until_s))
            .groupBy("tick_s")
            .agg(*(sum_or_zero(name).alias(name) for name in TICK_COUNT_COLUMNS))
        )
        self.ticks.upsert(counts, batch_id)


def make_detectors(
    spark: SparkSession,
    output: str,
    checkpoint: str | None = None,
    which: Literal["event", "arrival", "both"] = "event",
    event: dict | None = None,
    arrival: dict | None = None,
    heartbeat: bool = False,
) -> dict[str, Detector]:
    """Return the selected detectors by name, each with its own output and checkpoint subfolder.

    ``event`` and ``arrival`` hold extra keyword arguments for the corresponding detector. With
    ``heartbeat``, the arrival-time detector also records per-tick metrics.
    """
    specs = {
        "event": (EventTimeDetector, event or {}),
        "arrival": (
            HeartbeatDetector if heartbeat else ArrivalTimeDetector,
            arrival or {},
        ),
    }
    if which not in (*specs, "both"):
        raise ValueError(f"unknown detector: {which!r}")
    return {
        name: detector_cls(
            spark, f"{output}/{name}", checkpoint and f"{checkpoint}/{name}", **settings
        )
        for name, (detector_cls, settings) in specs.items()
        if which in (name, "both")
    }


def compare_detectors(event: Detector, arrival: Detector) -> DataFrame:
    """Return both detectors' flagged-window counts for each IP that either one flags."""

    def count_flagged(detector: Detector, name: str) -> DataFrame:
        return detector.flagged_windows().groupBy("ip").agg(count("*").alias(name))

    joined = count_flagged(event, "event_windows").join(
        count_flagged(arrival, "arrival_windows"), "ip", "full"
    )
    found_by = (
        when(col("arrival_windows").isNull(), "event")
        .when(col("event_windows").isNull(), "arrival")
        .otherwise("both")
    )
    return joined.withColumn("found_by", found_by).fillna(0)
