"""Run configuration. The library never reads the system clock, so runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta


def month_index(day: date) -> int:
    """Return a sequential month index, so that a difference counts month boundaries."""
    return day.year * 12 + day.month - 1


def month_end(index: int) -> date:
    """Return the last day of the month with the given `month_index`."""
    year, month = divmod(index + 1, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


@dataclass(frozen=True)
class Calendar:
    """The star schema's reporting period, in whole months. Fact tables exclude dates outside it."""

    start: date = date(2023, 1, 1)
    end: date = date(2025, 12, 31)

    def __post_init__(self) -> None:
        if (
            self.start.day != 1
            or self.end != month_end(self.last_month)
            or self.end < self.start
        ):
            raise ValueError(
                f"a calendar covers whole months, unlike {self.start} to {self.end}"
            )

    @property
    def first_month(self) -> int:
        return month_index(self.start)

    @property
    def last_month(self) -> int:
        return month_index(self.end)

    @property
    def month_count(self) -> int:
        return self.last_month - self.first_month + 1

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class RiskRule:
    """Points for the three churn risk signals, and thresholds for the two ticket-based ones."""

    no_early_usage_points: int = 50
    high_priority_points: int = 30
    ticket_volume_points: int = 20
    min_high_priority_tickets: int = 3
    min_total_tickets: int = 11

    @property
    def points(self) -> dict[str, int]:
        return {
            "no_early_usage": self.no_early_usage_points,
            "high_priority": self.high_priority_points,
            "ticket_volume": self.ticket_volume_points,
        }


@dataclass(frozen=True)
class Settings:
    """`as_of` is used as the current date, not as a filter; `loaded_at` timestamps new rows."""

    as_of: date = date(2025, 12, 31)
    loaded_at: datetime = datetime(2026, 1, 15, 2, 0)
    calendar: Calendar = Calendar()
    risk: RiskRule = RiskRule()

    @property
    def current_month(self) -> int:
        """The month index of the as-of date, capped at the calendar's last month."""
        return min(month_index(self.as_of), self.calendar.last_month)


DEFAULTS = Settings()
