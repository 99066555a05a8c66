import pytest
from pyspark.sql.functions import col

from clicksieve import RateLimit, Thresholds, Windowing
from clicksieve.functions.addresses import ipv4_to_long, strip_query_and_fragment
from clicksieve.functions.rules import is_bot, is_suspect, evaluate_rules
from clicksieve.functions.times import ceil_to, floor_div, floor_to
from tests.support import rows

TOTALS_SCHEMA = "clicks long, views long, n_categories long"


@pytest.mark.parametrize(
    "totals, fired",
    [
        ((50, 50, 3), []),
        ((50, 50, 5), []),
        ((50, 50, 6), ["categories"]),
        ((500, 500, 3), []),
        ((500, 501, 3), ["volume"]),
        ((0, 1001, 1), ["volume"]),
        ((5000, 5, 3), ["volume", "ratio"]),
        ((5, 0, 1), []),
        ((6, 0, 1), ["ratio"]),
        ((11, 2, 1), []),
        ((12, 2, 1), ["ratio"]),
    ],
)
def test_rule_fires_only_above_threshold(spark, totals, fired):
    window = spark.createDataFrame([totals], TOTALS_SCHEMA)
    flagged, *results = window.select(is_bot(), *evaluate_rules().values()).collect()[0]
    assert [name for name, result in zip(evaluate_rules(), results) if result] == fired
    assert flagged == bool(fired)


def test_thresholds_are_configurable(spark):
    windows = spark.createDataFrame(
        [(1, 9, 1), (1, 10, 1), (4, 2, 1), (1, 1, 3)], TOTALS_SCHEMA
    )
    flagged_df = windows.filter(
        is_bot(Thresholds(max_total=10, max_ratio=1, max_categories=2))
    )
    assert rows(flagged_df) == [(1, 1, 3), (1, 10, 1), (4, 2, 1)]


def test_window_stays_suspect_when_views_clear_bot_flag(spark):
    windows = spark.createDataFrame([(5, 0, 1), (6, 0, 1), (6, 2, 1)], TOTALS_SCHEMA)
    result = windows.select("clicks", "views", is_bot(), is_suspect())
    assert rows(result) == [
        (5, 0, False, False),
        (6, 0, True, True),
        (6, 2, False, True),
    ]


def test_time_rounding_handles_pre_epoch_timestamps(spark):
    time_col = col("id")
    columns = [
        time_col,
        floor_div(time_col, 60),
        floor_to(time_col, 60),
        ceil_to(time_col, 60),
    ]
    result = spark.range(-130, 130).select(*columns)
    assert rows(result) == [
        (t, t // 60, t // 60 * 60, -(-t // 60) * 60) for t in range(-130, 130)
    ]


def test_ipv4_to_long_parses_only_canonical_addresses(spark):
    invalid_ips = [
        "",
        "1.2.3",
        "1.2.3.4.5",
        "01.2.3.4",
        "1.2.3.256",
        "1.2.3.4\n",
        "::1",
    ]
    invalid_ips.append("9" * 18 + ".1.1.1")
    expected = {"0.0.0.0": 0, "1.2.3.4": 0x01020304, "255.255.255.255": 2**32 - 1}
    expected |= dict.fromkeys(invalid_ips)
    ips = spark.createDataFrame([(ip,) for ip in expected], "ip string")
    assert dict(rows(ips.select("ip", ipv4_to_long(col("ip"))))) == expected


def test_strips_query_and_fragment_from_url(spark):
    expected = {"/a": "/a", "/a?b#c": "/a", "/a#b?c": "/a", "?b": "", " /A ": " /A "}
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(rows(urls.select("url", strip_query_and_fragment(col("url"))))) == expected
    )


@pytest.mark.parametrize(
    "kind, values", [(Windowing, (60, 0)), (Windowing, (60, 61)), (RateLimit, (0,))]
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(*values)
