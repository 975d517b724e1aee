"""Date windows and ``yyyyMMdd`` date keys."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateWindow:
    """Inclusive range of calendar days."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str, end: str) -> "DateWindow":
        return cls(dt.date.fromisoformat(start), dt.date.fromisoformat(end))

    @property
    def start_key(self) -> int:
        return date_key_of(self.start)

    @property
    def end_key(self) -> int:
        return date_key_of(self.end)

    def keys(self, column: str | Column) -> Column:
        """``column`` (a ``yyyyMMdd`` key) lies in the window."""
        return as_column(column).between(self.start_key, self.end_key)

    def dates(self, column: str | Column) -> Column:
        """``column`` (a date) lies in the window."""
        return as_column(column).between(F.lit(self.start), F.lit(self.end))


def date_key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def date_key(column: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp column."""
    c = as_column(column)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def midnight(column: str | Column) -> Column:
    """Start of the day of a date, as a zone-less timestamp."""
    return as_column(column).cast("timestamp_ntz")


def as_column(column: str | Column) -> Column:
    """A column given by name or as an expression."""
    return F.col(column) if isinstance(column, str) else column


# The A/B test (stock badge on search results) and the whole traffic span of
# the clickstream tables.
EXPERIMENT_WINDOW = DateWindow.of("2025-02-09", "2025-02-24")
TRAFFIC_WINDOW = DateWindow.of("2025-01-05", "2025-03-29")
