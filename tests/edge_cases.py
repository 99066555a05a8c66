"""Small archive tables that cover boundary conditions and malformed input for the jobs.

All IP addresses, URLs and deliberately corrupted messages here are synthetic test data.
"""

import json
import random
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from tests.support import NOON, epoch_to_datetime, make_message

EDGE_CASE_ADDRESSES = [
    *(
        "",
        "unknown",
        " 10.0.0.1",
        "10.0.0.1\n",
        "010.0.0.1",
        "10.0.0.256",
        "10.0.0.1:80",
    ),
    *("::1", "1.1.1.1, 2.2.2.2", "x'); --", 'a"b\\c', "１.1.1.1", "\U0001f916"),
]
EDGE_CASE_EVENT_TYPES = ["Click", "click ", "hover", "clíck", ""]
EDGE_CASE_URLS = [
    "",
    "?only=query",
    "/a#b?c",
    "/a?b#c",
    "/A",
    " /a",
    "/ü",
    "/" + "long" * 2000,
]
EDGE_CASE_TIME_STRINGS = [
    "",
    "n/a",
    f" {NOON}",
    f"{NOON}\n",
    f"{NOON}.5",
    "2025-03-10",
    "٣",
    "007",
    None,
]


class Hit(NamedTuple):
    ip: str | None
    time: int | None
    kind: str | None = "view"
    category: int | None = 1
    url: str | None = "/home"
    arrival: datetime | None = None


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    hits = [
        *_make_background_hits(rng),
        *_make_rule_boundary_hits(),
        *_make_time_boundary_hits(),
        *_make_botnet_hits(),
        *_make_dirty_hits(),
    ]
    hits = [
        hit if hit.arrival else hit._replace(arrival=_random_arrival_time(hit, rng))
        for hit in hits
    ]
    rng.shuffle(hits)
    indexed_hits = list(enumerate(hits))
    indexed_hits += rng.sample(indexed_hits, 30)
    indexed_hits += [
        (event_id, hit) for event_id, hit in indexed_hits if hit.url == "/redelivered"
    ]
    addresses = sorted({hit.ip for hit in hits if hit.ip is not None})
    return {
        "ad_events": [
            (n, h.time, h.category, h.ip, h.kind, h.arrival) for n, h in indexed_hits
        ],
        "banner_requests": _make_banner_requests(indexed_hits),
        "topic_records": _make_topic_records(hits),
        "partner_lines": _make_partner_lines(hits),
        "events": _make_site_log(indexed_hits, addresses),
        "ip_labels": [
            (ip, rng.choice([True, False, False, None]), rng.random() < 0.3)
            for ip in [*addresses, "10.9.9.9"]
        ],
        "category_rates": [
            (1, "cars", 500, 7),
            (2, None, None, 3),
            (3, "food", 90, None),
        ],
        "network_ranges": _make_network_ranges(),
        **_make_bot_lists(rng),
    }


def _random_arrival_time(hit: Hit, rng: random.Random) -> datetime:
    return epoch_to_datetime(
        hit.time + rng.choice([0, 0, 1, 5, 40, 250]), rng.randrange(10**6)
    )


def _make_background_hits(rng: random.Random) -> Iterator[Hit]:
    """Yield three hours of background traffic, including some late-arriving events."""
    for ip in [*(f"10.{n % 2}.{n % 3}.{n}" for n in range(12)), *EDGE_CASE_ADDRESSES]:
        time = NOON + rng.randrange(7200)
        click_probability = rng.choice([0.2, 0.9])
        for _ in range(40):
            time += rng.choice([0, 1, 7, 7, 30, 90, 400])
            event_type = (
                "click"
                if rng.random() < click_probability
                else rng.choice(["view", *EDGE_CASE_EVENT_TYPES])
            )
            url = rng.choice(["/home", "/news", "/a", rng.choice(EDGE_CASE_URLS)])
            late_arrival = epoch_to_datetime(time + 900) if rng.random() < 0.1 else None
            yield Hit(
                ip,
                time,
                event_type,
                rng.choice([-3, 1, 1, 2, 3, 10, 2**40]),
                url,
                late_arrival,
            )
    for time in range(NOON, NOON + 10_800, 37):
        yield Hit("10.1.0.99", time, rng.choice(["click", "view"]), rng.randrange(7))
    for start in range(NOON, NOON + 10_800, 550):
        yield from (
            Hit("10.1.0.98", start + n // 3) for n in range(rng.choice([20, 22, 22]))
        )


def _make_rule_boundary_hits() -> Iterator[Hit]:
    for clicks, views in [(5, 0), (6, 0), (11, 2), (12, 2), (0, 1000), (0, 1001)]:
        event_types = ["click"] * clicks + ["view"] * views
        ip = f"10.2.{clicks}.{views % 256}"
        yield from (
            Hit(ip, NOON + 3590 + n // 3, event_type)
            for n, event_type in enumerate(event_types)
        )
    for count in (5, 6):
        yield from (
            Hit(f"10.3.0.{count}", NOON + 100 * n, category=n) for n in range(count)
        )
    yield from (Hit("10.3.1.1", NOON + 1000 * n, category=n) for n in range(9))
    # Flagged for its click-to-view ratio until its late views arrive.
    yield from (Hit("10.3.2.1", NOON + n, "click") for n in range(6))
    yield from (
        Hit("10.3.2.1", NOON + n, arrival=epoch_to_datetime(NOON + 9000))
        for n in range(2)
    )
    # The first IP is flagged only before deduplication, the second only after it.
    yield from (
        Hit("10.3.3.1", NOON + n, "click", url="/redelivered") for n in range(3)
    )
    yield from (Hit("10.3.3.2", NOON + n, "click") for n in range(6))
    yield Hit("10.3.3.2", NOON, url="/redelivered")


def _make_time_boundary_hits() -> Iterator[Hit]:
    for gap in (599, 600, 601):
        for n in range(12):
            yield Hit(
                f"10.4.0.{gap % 256}",
                NOON + n * gap,
                "click" if n % 2 else "view",
                n % 3,
            )
        for burst_time in (NOON + 4000, NOON + 4000 + gap):
            yield from [Hit(f"10.4.1.{gap % 256}", burst_time)] * 21
    for span in (9, 10):
        yield from [Hit(f"10.4.2.{span}", NOON + 115)] * 20
        yield Hit(f"10.4.2.{span}", NOON + 115 + span, "click")
    for lag, micros in [(-1, 999_999), (0, 0), (299, 999_999), (300, 0), (-86_400, 0)]:
        yield Hit(
            "10.4.3.1",
            NOON + 500 - lag,
            "click",
            arrival=epoch_to_datetime(NOON + 500, micros),
        )
    for time in (0, -1, -601, NOON * 1000):
        yield from [
            Hit("10.4.4.1", time, "click", arrival=epoch_to_datetime(NOON + 60))
        ] * 6


def _make_botnet_hits() -> Iterator[Hit]:
    for hour, members in enumerate([range(0, 4), range(2, 7)]):
        for step in range(6):
            time = NOON + 3600 * hour + 20 * step
            yield from (
                Hit(f"10.5.0.{m}", time, "click", url=f"/target/{step}")
                for m in members
            )
    # A chain in which each IP clicks in lockstep with its neighbours only. The last edge is weaker.
    for edge in range(6):
        for step in range(3 if edge < 5 else 2):
            time = NOON + 10 * edge + step
            yield from (
                Hit(f"10.5.1.{edge + endpoint}", time, "click", url="/chain")
                for endpoint in (0, 1)
            )


def _make_dirty_hits() -> Iterator[Hit]:
    valid_hit = Hit(
        "10.2.5.0", NOON + 3590, "click", arrival=epoch_to_datetime(NOON + 3591)
    )
    for field in ("ip", "time", "kind"):
        yield valid_hit._replace(**{field: None})
    yield valid_hit._replace(category=None, url=None)


def _make_banner_requests(indexed_hits: list[tuple[int, Hit]]) -> list[tuple]:
    partners = ["alpha", "alpha", "Beta", "écho"]
    records = [
        (
            n,
            partners[n % 4],
            event_type,
            ip,
            None if time is None else str(time),
            url,
            arrival,
        )
        for n, (ip, time, event_type, _, url, arrival) in indexed_hits
    ]
    return records + [
        (
            -1 - n,
            "loner",
            "click",
            "10.6.0.1",
            time_string,
            "/home",
            epoch_to_datetime(NOON),
        )
        for n, time_string in enumerate(EDGE_CASE_TIME_STRINGS)
    ]


def _make_valid_json_variants(text: str) -> list[str]:
    fields = json.loads(text)
    return [
        f" \t{text} ",
        json.dumps(dict(reversed(fields.items()))),
        json.dumps(fields, separators=(",", ":")),
        json.dumps({"nested": {"ip": 5}, **fields, "extra": [1, {"a": "}"}]}),
        text.replace("click", "cl\\u0069ck"),
    ]


def _make_malformed_messages(text: str) -> list[str]:
    fields = json.loads(text)
    return [
        *("", " \t", "plain text", "null", "7", "[]", "{}", f"[{text}]", text[:-1]),
        *(text + text, f"{text},{text}", text + " x", text.replace('"', "'")),
        text.replace('"ip"', '"IP"'),
        *(
            json.dumps(fields | {"ip": value})
            for value in (None, 5, True, ["a"], {"a": "b"})
        ),
    ]


def _make_topic_records(hits: list[Hit]) -> list[tuple]:
    sample = make_message("10.7.0.1", NOON + 30)
    invalid_time_messages = [
        sample.replace(str(NOON + 30), invalid_time)
        for invalid_time in ("1.5", '"soon"', str(2**63))
    ]
    edge_cases = [
        None,
        sample,
        sample.replace(", ", ",\r\n"),
        *_make_valid_json_variants(sample),
        *_make_malformed_messages(sample),
    ]
    messages = [
        (make_message(h.ip, h.time, h.category, h.kind), h.arrival) for h in hits
    ]
    messages += [
        (value, epoch_to_datetime(NOON + 31))
        for value in edge_cases + invalid_time_messages
    ]
    return [
        (
            n % 3,
            65_000 + n // 3 + 2 * (n // 1000),
            arrival,
            None if n % 50 else "key",
            value,
        )
        for n, (value, arrival) in enumerate(messages)
    ]


def _make_partner_lines(hits: list[Hit]) -> list[tuple]:
    def to_json_line(hit: Hit, time: object) -> str:
        return json.dumps(
            {"type": hit.kind, "ip": hit.ip, "event_time": time, "url": hit.url}
        )

    sample = Hit("10.7.0.2", NOON, "click")
    valid_line = to_json_line(sample, str(NOON))
    edge_cases = [
        *_make_valid_json_variants(valid_line),
        *_make_malformed_messages(valid_line),
        *(to_json_line(sample, t) for t in [*EDGE_CASE_TIME_STRINGS, NOON]),
    ]
    lines = [
        (f"day-{n % 4}", 1 + n // 4, hit.arrival, to_json_line(hit, str(hit.time)))
        for n, hit in enumerate(hits)
    ]
    deliveries = [
        ("odd", edge_cases, 0, 1),
        ("odd-twin", edge_cases, 0, 1),
        ("again-with-other-numbers", edge_cases, 5, 3),
        ("odd-cut-short", edge_cases[:-1], 5, 1),
        ("odd-reordered", edge_cases[::-1], 5, 1),
    ]
    for file_name, texts, delay, stride in deliveries:
        landed_at = epoch_to_datetime(NOON + delay)
        lines += [
            (file_name, 1 + n * stride, landed_at, text) for n, text in enumerate(texts)
        ]
    return lines


def _make_site_log(
    indexed_hits: list[tuple[int, Hit]], addresses: list[str]
) -> list[tuple]:
    user_id_by_ip = {ip: user_id for user_id, ip in enumerate(addresses)}
    records = [
        (n, h.arrival, user_id_by_ip.get(h.ip), h.kind, json.dumps({"k": h.category}))
        for n, h in indexed_hits
    ]
    edge_case_props = [
        None,
        "",
        "{}",
        '{"k": 1.5}',
        '{"K": 4}',
        '{"k": 4} x',
        '{"j": 1, "k": 4}',
    ]
    records += [
        (-1, epoch_to_datetime(NOON), 0, "click", props) for props in edge_case_props
    ]
    return [*records, (-2, None, 0, "click", '{"k": 1}')]


def _make_network_ranges() -> list[tuple]:
    base_ip = 10 << 24
    return [
        (9, 0, base_ip + (4 << 16), "wide", "transit"),
        (5, base_ip + (2 << 16), base_ip + (3 << 16) - 1, "claimed second", "home"),
        (4, base_ip + (2 << 16), base_ip + (3 << 16) - 1, "claimed first", None),
        (
            7,
            base_ip + (2 << 16) + (6 << 8),
            base_ip + (2 << 16) + (6 << 8),
            "one address",
            "hosting",
        ),
        (
            8,
            base_ip + (3 << 16) - 5,
            base_ip + (3 << 16) + 6,
            "across a boundary",
            "mobile",
        ),
        (2, base_ip + 9, base_ip, "backwards", "home"),
    ]


def _make_bot_lists(rng: random.Random) -> dict[str, list[tuple]]:
    reports = [
        (f"10.4.0.{gap % 256}", NOON + n * gap)
        for gap in (599, 600, 601)
        for n in range(5)
    ]
    reports += [("10.1.0.99", NOON + rng.randrange(-900, 9000)) for _ in range(300)]
    reports += [
        (ip, NOON + rng.randrange(7200)) for ip in EDGE_CASE_ADDRESSES for _ in range(8)
    ]
    reports += [("10.4.4.1", -1), ("10.4.4.1", 0), ("10.4.4.1", 0)]
    reports += [(None, NOON), ("10.0.0.0", None)]
    rng.shuffle(reports)
    indexed_reports = [(n, *report) for n, report in enumerate(reports)]
    existing_bots = [
        ("10.1.0.99", NOON - 1),
        ("10.4.0.88", NOON - 600),
        ("10.4.0.89", NOON - 599),
    ]
    return {
        "bot_reports": indexed_reports + indexed_reports[:20],
        "bot_table_renewed": [
            *existing_bots,
            ("10.8.0.1", NOON),
            ("10.4.4.1", NOON - 9000),
        ],
        "bot_table_fixed": [*existing_bots, ("", NOON - 30), ("10.8.0.2", NOON - 5000)],
    }
