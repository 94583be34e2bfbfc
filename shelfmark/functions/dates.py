"""Reporting moments and day counts.

Every time-dependent job takes an explicit ``as_of`` moment (a timestamp
without time zone) instead of reading the clock, so reruns give the same
answer and the session time zone never matters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Moment the library extract was taken; the default reporting moment.
DEFAULT_AS_OF = "2025-01-01 12:00:00"


@dataclass(frozen=True)
class AsOf:
    """A reporting moment, without time zone."""

    moment: dt.datetime

    @classmethod
    def parse(cls, value: AsOf | dt.datetime | dt.date | str | None = None) -> AsOf:
        if value is None:
            value = DEFAULT_AS_OF
        if isinstance(value, AsOf):
            return value
        if isinstance(value, dt.datetime):
            return cls(value.replace(tzinfo=None))
        if isinstance(value, dt.date):
            return cls(dt.datetime(value.year, value.month, value.day))
        return cls(dt.datetime.fromisoformat(str(value).strip()).replace(tzinfo=None))

    @property
    def date(self) -> dt.date:
        return self.moment.date()

    def text(self) -> str:
        return self.moment.isoformat(sep=" ")

    def timestamp(self) -> Column:
        """The moment as a ``timestamp_ntz`` literal."""
        return F.lit(self.text()).cast("timestamp_ntz")

    def date_lit(self) -> Column:
        return F.lit(self.date)


def parse_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def days_late(end: Column | str, due: Column | str) -> Column:
    """Signed calendar days from ``due`` to ``end`` (midnights crossed)."""
    e = F.col(end) if isinstance(end, str) else end
    d = F.col(due) if isinstance(due, str) else due
    return F.datediff(e, d)


def due_window(as_of: AsOf, days: int) -> tuple[dt.date, dt.date]:
    """Due dates, read as midnight, strictly between ``as_of`` and ``as_of + days``.

    Returns the inclusive date range ``(first, last)``.  The bounds are plain
    dates, so the filter reaches the Parquet scan as min/max statistics.
    """
    first = as_of.date + dt.timedelta(days=1)
    end = as_of.moment + dt.timedelta(days=days)
    last = end.date() if end.time() != dt.time(0) else end.date() - dt.timedelta(days=1)
    return first, last
