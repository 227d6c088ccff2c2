"""Configuration that defines how the three post metrics are computed."""

from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal, get_args

WindowStart = Literal["midnight", "instant"]
LastPostRule = Literal["date", "file_order"]
MissingCountRule = Literal["zero", "null"]


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


@dataclass(frozen=True)
class MetricRules:
    """Rules for computing post metrics.

    as_of: reference time for the lookback window; defaults to now. Stored in UTC, like dump timestamps.
    days: window length in days. The window has no upper bound, so posts dated after ``as_of`` also count as recent.
    window_start: whether the window starts at midnight ``days`` calendar days ago or exactly ``days`` x 24 hours ago.
    last_post: whether the last commented post is selected by creation date or by file order.
    missing: whether a count with no matching posts is reported as 0 or as null.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    days: int = 120
    window_start: WindowStart = "midnight"
    last_post: LastPostRule = "date"
    missing: MissingCountRule = "zero"

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError("days must not be negative")
        for name, choices in {
            "window_start": WindowStart,
            "last_post": LastPostRule,
            "missing": MissingCountRule,
        }.items():
            if getattr(self, name) not in get_args(choices):
                raise ValueError(f"{name} must be one of {get_args(choices)}")
        if self.as_of.tzinfo:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )

    @property
    def cutoff(self) -> datetime:
        """Exclusive lower bound of the lookback window; posts created after it count as recent."""
        start = self.as_of - timedelta(days=self.days)
        return midnight(start.date()) if self.window_start == "midnight" else start

    def on(self, run_date: date) -> "MetricRules":
        """Return a copy of these rules with ``as_of`` set to the start of ``run_date``."""
        return replace(self, as_of=midnight(run_date))
