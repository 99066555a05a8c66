"""Attribute clicks to the views that led to them. A click without a view is suspicious."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, when

from clicksieve.operators.cleaning import filter_on_time, clean_requests
from clicksieve.operators.joins import asof_join
from clicksieve.settings import MAX_DELAY_S, RECENT_S
from clicksieve.storage.tables import BatchLog, SnapshotTable
from clicksieve.streaming.job import LiveJob, cached


class ClickViewMatcher(LiveJob):
    """Matches each click to the latest view with the same IP and URL in the preceding ``within_s``.

    Reads banner requests in arrival order, keeps the on-time ones and counts each ``request_id``
    once. A click is buffered in ``state`` while its view could still arrive, then appended to
    ``settled``. A view is kept in ``state``, without its ID, while a click could still match it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        within_s: int = RECENT_S,
        max_delay_s: int = MAX_DELAY_S,
    ):
        super().__init__(spark, output, checkpoint)
        self.within_s = within_s
        self.max_delay_s = max_delay_s
        self.state = SnapshotTable(
            spark,
            f"{output}/state",
            "request_id bigint, ip string, url string, event_s bigint",
        )
        self.settled = BatchLog(
            spark,
            f"{output}/settled",
            "request_id bigint, ip string, click_s bigint, view_s bigint",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        requests = filter_on_time(clean_requests(source), "event_s", self.max_delay_s)
        click_id = when(col("clicks") > 0, col("request_id"))
        return requests.select(click_id.alias("request_id"), "ip", "url", "event_s")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.unionByName(self.state.read(before=batch_id)).distinct()
        ) as events:
            max_event_s = events.agg(F.max("event_s")).first()[0]
            if max_event_s is None:
                return
            watermark = max_event_s - self.max_delay_s
            self.settled.append(
                self._match(events).filter(col("click_s") <= watermark), batch_id
            )
            expiry_s = col("event_s") + nvl2("request_id", lit(0), lit(self.within_s))
            self.state.replace(events.filter(expiry_s > watermark), batch_id)

    def matches(self) -> DataFrame:
        """Return all clicks so far, matching pending ones against the views already received."""
        next_batch_id = max(self.state.batches(), default=-1) + 1
        clicks = self.settled.read(next_batch_id).unionByName(
            self._match(self.state.read(next_batch_id))
        )
        return clicks.withColumn("is_orphan", col("view_s").isNull())

    def _match(self, events: DataFrame) -> DataFrame:
        is_click = col("request_id").isNotNull()
        clicks = events.filter(is_click).withColumnRenamed("event_s", "click_s")
        views = events.filter(~is_click).withColumnRenamed("event_s", "view_s")
        matched = asof_join(
            clicks, "click_s", views, "view_s", ["ip", "url"], self.within_s
        )
        return matched.drop("url")
