"""Arithmetic on epoch times.

Producers can report any 64-bit value, far beyond the range of a timestamp, so times are kept as
integers. This also makes results independent of the session time zone. No time value causes a job
to overflow: a window or bot list entry is dropped only if one of its own bounds doesn't fit in
64 bits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_seconds,
    when,
)

MIN_TIME = -(2**63)
MAX_TIME = 2**63 - 1


def floor_div(value: Column, width: int) -> Column:
    """Divide ``value`` by ``width``, rounding toward negative infinity."""
    return call_function("div", value, lit(width)) - (value % width < 0).cast("long")


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return value - pmod(value, lit(width))


def ceil_to(value: Column, width: int) -> Column:
    """Round ``value`` up to a multiple of ``width``."""
    return value + pmod(-(value % width), lit(width))


def clamp(value: Column, min_value: int, max_value: int) -> Column:
    return least(greatest(value, lit(min_value)), lit(max_value))


def saturating_add(time: Column, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, clamping the result to the 64-bit range."""
    return clamp(time, MIN_TIME - min(seconds, 0), MAX_TIME - max(seconds, 0)) + seconds


def window_start_range(size: int, slide: int) -> tuple[int, int]:
    """Return the start times of the first and last windows whose bounds fit in 64 bits."""
    return -(-MIN_TIME // slide) * slide, (MAX_TIME - size) // slide * slide


def in_any_window(time: Column, size: int, slide: int) -> Column:
    min_start, max_start = window_start_range(size, slide)
    return time.between(min_start, max_start + size - 1)


def window_starts(time: Column, size: int, slide: int) -> Column:
    """Return the start of each sliding window containing ``time``, aligned to ``slide``."""
    min_start, max_start = window_start_range(size, slide)
    first_start = ceil_to(
        clamp(saturating_add(time, 1 - size), min_start, max_start), slide
    )
    last_start = floor_to(clamp(time, min_start, max_start), slide)
    starts = sequence(first_start, last_start, lit(slide).cast("long"))
    return when(in_any_window(time, size, slide), starts)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits as epoch seconds, returning null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("long"))


def is_late(event_s: Column, arrival_ts: Column, max_delay_s: int) -> Column:
    """Return whether an event arrived at least ``max_delay_s`` seconds after its event time."""
    return unix_seconds(arrival_ts) - max_delay_s >= event_s


def is_early(event_s: Column, arrival_ts: Column) -> Column:
    """Return whether an event arrived before its event time, indicating producer clock skew."""
    return unix_seconds(arrival_ts) < event_s
