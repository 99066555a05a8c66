import random

import pytest

from clicksieve.operators import expiry
from tests.support import extreme_events, fits_int64, rows

DETECTIONS_SCHEMA = "ip string, detected_s long"


def random_detections() -> list[tuple]:
    rng = random.Random(4)
    return [(rng.choice("aaaabc"), rng.randrange(-2000, 2000)) for _ in range(300)]


def reference_ban_periods(
    detections: list[tuple], ttl_s: int, renew: bool
) -> list[tuple]:
    periods = []
    for ip, detected_s in sorted(set(detections)):
        last_ip, from_s, to_s, count = periods[-1] if periods else (None, 0, 0, 0)
        if ip == last_ip and (detected_s <= to_s if renew else detected_s < to_s):
            periods[-1] = (ip, from_s, detected_s + ttl_s if renew else to_s, count + 1)
        else:
            periods.append((ip, detected_s, detected_s + ttl_s, 1))
    return periods


@pytest.mark.parametrize("ttl_s", [1, 25, 61, 600])
def test_ttl_policies_match_reference(spark, ttl_s):
    detections = random_detections()
    for periods_fn, renew in [
        (expiry.renewed_periods, True),
        (expiry.fixed_periods, False),
    ]:
        result = periods_fn(spark.createDataFrame(detections, DETECTIONS_SCHEMA), ttl_s)
        expected = reference_ban_periods(detections, ttl_s, renew)
        assert rows(result, "ip", "from_s", "to_s", "detections") == expected


def test_detection_at_expiry_boundary(spark):
    detections = spark.createDataFrame(
        [("a", 0), ("a", 600), ("a", 1201)], DETECTIONS_SCHEMA
    )
    assert rows(expiry.renewed_periods(detections), "from_s", "to_s") == [
        (0, 1200),
        (1201, 1801),
    ]
    assert rows(expiry.fixed_periods(detections), "from_s") == [(0,), (600,), (1201,)]


def test_fixed_policy_with_detection_gaps_near_ttl(spark):
    records = [
        (str(gap), 1000 + step * gap) for gap in (599, 600, 601) for step in range(3)
    ]
    detections = spark.createDataFrame(records, DETECTIONS_SCHEMA)
    assert rows(expiry.fixed_periods(detections), "ip", "from_s") == [
        records[0],
        *records[2:],
    ]
    assert rows(expiry.find_policy_gaps(detections), "ip", "from_s", "to_s") == [
        ("599", 1600, 2198)
    ]
    stored_rows = [("599", 401), ("600", 400), ("601", 399)]
    stored_df = spark.createDataFrame(stored_rows, expiry.BOT_TABLE_SCHEMA)
    expected = [("599", 1599, 1, 2), ("600", 2200, 3, 0), ("601", 2202, 3, 0)]
    assert rows(expiry.merge_fixed_ttl(stored_df, detections)) == expected


def test_drops_only_detections_whose_expiry_overflows_int64(spark):
    detections = [event[:2] for event in extreme_events()]
    in_range = [
        (ip, detected_s)
        for ip, detected_s in detections
        if fits_int64(detected_s + 600)
    ]
    for periods_fn, renew in [
        (expiry.renewed_periods, True),
        (expiry.fixed_periods, False),
    ]:
        result = periods_fn(spark.createDataFrame(detections, DETECTIONS_SCHEMA))
        expected = reference_ban_periods(in_range, 600, renew)
        assert rows(result, "ip", "from_s", "to_s", "detections") == expected


def test_filter_unexpired_includes_write_time_and_excludes_expiry_time(spark):
    df = spark.createDataFrame([(400,), (401,), (1000,), (1001,)], "written_s long")
    assert rows(expiry.filter_unexpired(df, 1000), "written_s", "seconds_left") == [
        (401, 1),
        (1000, 600),
    ]
