"""Metrics on the cost and targets of click fraud. ``tagged`` rows have an ``is_bot`` flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from clicksieve.functions.addresses import strip_query_and_fragment
from clicksieve.functions.columns import sum_columns, sum_or_zero
from clicksieve.functions.times import floor_div, floor_to
from clicksieve.operators.cleaning import filter_clicks
from clicksieve.operators.frames import with_rolling_aggregate
from clicksieve.operators.sequences import get_top_k_per_key
from clicksieve.settings import HOUR_S


def compute_spend_by_category(tagged: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute bot and total advertiser spend per category. Missing prices are treated as zero."""
    counts = tagged.groupBy("category_id").agg(
        *sum_columns("clicks", "views"),
        sum_or_zero(when(col("is_bot"), col("clicks"))).alias("bot_clicks"),
        sum_or_zero(when(col("is_bot"), col("views"))).alias("bot_views"),
    )
    click_price = zeroifnull("click_micros")
    view_price = zeroifnull("view_micros")
    unpriced = nvl2("click_micros", lit(0), "clicks") + nvl2(
        "view_micros", lit(0), "views"
    )

    def compute_cost(clicks_col: str, views_col: str) -> Column:
        return col(clicks_col) * click_price + col(views_col) * view_price

    return counts.join(rates, "category_id", "left").select(
        "category_id",
        "sector",
        "bot_clicks",
        "bot_views",
        compute_cost("bot_clicks", "bot_views").alias("wasted_micros"),
        compute_cost("clicks", "views").alias("total_micros"),
        unpriced.alias("unpriced_events"),
    )


def compute_hourly_partner_traffic(tagged: DataFrame) -> DataFrame:
    """Count total requests and requests from blocked IPs per partner and hour."""
    hourly = tagged.withColumn("hour_s", floor_to(col("event_s"), HOUR_S))
    return _aggregate_bot_traffic(hourly, "partner", "hour_s").withColumn(
        "bot_share", col("bot_requests") / col("requests")
    )


def find_top_attacked_pages(tagged: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each partner's ``top_k`` pages by number of requests from blocked IPs."""
    pages = _aggregate_bot_traffic(
        tagged.withColumn("page", strip_query_and_fragment(col("url"))),
        "partner",
        "page",
    )
    attacked = pages.filter(col("bot_requests") > 0)
    return get_top_k_per_key(
        attacked, ["partner"], [desc("bot_requests"), col("page")], top_k
    ).select("partner", "place", "page", "requests", "bot_requests", "bot_ips")


def find_click_spikes(
    requests: DataFrame,
    slot_s: int = 600,
    lookback_slots: int = 6,
    min_clicks: int = 10,
    factor: int = 5,
) -> DataFrame:
    """Find time slots in which a URL's clicks exceed ``factor`` times its trailing mean."""
    slot_counts = (
        filter_clicks(requests)
        .groupBy("url", floor_div(col("event_s"), slot_s).alias("pane"), "ip")
        .count()
        .groupBy("url", "pane")
        .agg(
            F.sum("count").alias("clicks"),
            count("*").alias("ips"),
            F.max("count").alias("top_ip_clicks"),
        )
    )
    clicks = col("clicks")
    lookback_clicks = col("recent") - clicks
    return (
        with_rolling_aggregate(
            slot_counts, "url", lookback_slots + 1, "clicks", "recent"
        )
        .filter(
            (clicks >= min_clicks)
            & (lookback_slots * clicks > factor * lookback_clicks)
        )
        .select(
            "url",
            (col("pane") * slot_s).alias("slot_s"),
            "clicks",
            "ips",
            lookback_clicks.alias("clicks_before"),
            "top_ip_clicks",
        )
    )


def _aggregate_bot_traffic(tagged: DataFrame, *keys: str) -> DataFrame:
    is_bot = col("is_bot")
    return tagged.groupBy(*keys).agg(
        count("*").alias("requests"),
        count_if(is_bot).alias("bot_requests"),
        sum_or_zero(when(is_bot, col("clicks"))).alias("bot_clicks"),
        count_distinct(when(is_bot, col("ip"))).alias("bot_ips"),
    )
