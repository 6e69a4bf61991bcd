"""Lookback periods (horizons) for aggregating each user's activity."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class SlidingWindow:
    """Fixed-length, half-open windows that start at every multiple of `slide` from the epoch."""

    name: str
    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                f"horizon {self.name}: length must be a positive multiple of slide"
            )

    @property
    def panes(self) -> int:
        """Number of slide intervals per window, which equals the number of windows containing each leg."""
        return self.length // self.slide


# Default horizons: name, window length and slide interval.
THREE_HOURS = SlidingWindow("3_hours", timedelta(hours=3), timedelta(minutes=1))
SEVEN_DAYS = SlidingWindow("7_days", timedelta(days=7), timedelta(hours=1))
THREE_WEEKS = SlidingWindow("3_weeks", timedelta(days=21), timedelta(hours=6))
THREE_MONTHS = SlidingWindow("3_months", timedelta(days=90), timedelta(days=1))

SLIDING_WINDOWS = (THREE_HOURS, SEVEN_DAYS, THREE_WEEKS, THREE_MONTHS)

# How long a window accepts late-arriving events after it ends.
WATERMARK_DELAY = timedelta(minutes=10)

# Processing-time interval between micro-batches.
TRIGGER_INTERVAL = timedelta(seconds=10)
