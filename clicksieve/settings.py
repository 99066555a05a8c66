"""Bot detection parameters and their defaults."""

from dataclasses import dataclass
from math import gcd

TTL_S = 600
"""How long an IP stays on a bot list after a detection."""

RECENT_S = 600
"""Lookback period for an IP's recent activity; a longer inactivity gap ends a session."""

MAX_DELAY_S = 300
"""An event is on time if it arrives less than this long after its event time."""

TRIGGER_S = 20
"""Trigger interval of the streaming jobs."""

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


@dataclass(frozen=True)
class Thresholds:
    """Per-window limits on human activity. Exceeding any of them flags an IP as a bot."""

    max_total: int = 1000
    max_ratio: int = 5
    max_categories: int = 5


@dataclass(frozen=True)
class Windowing:
    """Sliding windows ``[start, start + size)`` that start at every multiple of ``slide``."""

    size: int = 600
    slide: int = 60

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"the slide must be between 1 and the window size, got {self}"
            )

    @property
    def pane(self) -> int:
        """Pane length: the largest interval that evenly divides both the size and the slide."""
        return gcd(self.size, self.slide)

    @property
    def panes(self) -> int:
        """Number of panes in one window."""
        return self.size // self.pane

    def scaled(self, factor: int) -> "Windowing":
        """Return the same windows in a time unit that is ``factor`` times finer."""
        return Windowing(self.size * factor, self.slide * factor)


@dataclass(frozen=True)
class RateLimit:
    """Blocks an IP for ``block_s`` seconds if it exceeds ``max_requests`` in ``span_s`` seconds."""

    span_s: int = 10
    max_requests: int = 20
    block_s: int = TTL_S

    def __post_init__(self) -> None:
        if self.span_s < 1 or self.block_s < 1:
            raise ValueError(
                f"the span and the block must last at least a second, got {self}"
            )
