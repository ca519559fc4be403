"""Reporting periods: inclusive ranges of calendar days applied as half-open time ranges.

A period from day ``start`` to day ``end`` keeps times ``>= start 00:00`` and ``< end + 1 day``,
so no fraction of the last second is lost and months add up exactly to years.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longest periods the reports accept, in days between the end dates.
MAX_SALES_PERIOD_DAYS = 31
MAX_ORDER_PERIOD_DAYS = 180


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    start: date
    end: date

    def checked(self, max_days: int | None = None) -> "Period":
        """Return the period after rejecting an end before the start or a span over ``max_days``."""
        if self.end < self.start:
            raise ValueError(f"period ends ({self.end}) before it starts ({self.start})")
        if max_days is not None and (self.end - self.start).days > max_days:
            raise ValueError(
                f"period {self.start}..{self.end} spans more than {max_days} days"
            )
        return self

    @property
    def end_exclusive(self) -> date:
        return self.end + timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def previous_month(self) -> "Period":
        """The calendar month before the month of ``start``."""
        first = self.start.replace(day=1)
        last_prev = first - timedelta(days=1)
        return Period(last_prev.replace(day=1), last_prev)


def month_to_date(today: date) -> Period:
    """The default period: the first of ``today``'s month through ``today``."""
    return Period(today.replace(day=1), today)


def resolve_period(
    start: date | None, end: date | None, today: date, max_days: int | None = None
) -> Period:
    """A requested period, or month to date when either end is missing; never past ``today``."""
    if start is None or end is None:
        return month_to_date(today)
    if end > today:
        raise ValueError(f"period ends after today ({today})")
    return Period(start, end).checked(max_days)


def calendar_period(month: date, span: str) -> Period:
    """The month of ``month``, January 1 through that month's end (``ytd``), or its whole year."""
    this_month = month_period(month.year, month.month)
    if span == "month":
        return this_month
    if span == "ytd":
        return Period(date(month.year, 1, 1), this_month.end)
    if span == "year":
        return year_period(month.year)
    raise ValueError(f"unknown span {span!r}; use 'month', 'ytd' or 'year'")


def month_period(year: int, month: int) -> Period:
    first = date(year, month, 1)
    nxt = date(year + (month == 12), month % 12 + 1, 1)
    return Period(first, nxt - timedelta(days=1))


def year_period(year: int) -> Period:
    return Period(date(year, 1, 1), date(year, 12, 31))


def ntz(d: date) -> Column:
    """Midnight of ``d`` as a ``timestamp_ntz`` literal (folded to a constant by Catalyst)."""
    return F.lit(d.isoformat() + " 00:00:00").cast(T.TimestampNTZType())


def in_period(period: Period, col: str = "created_at") -> Column:
    """Half-open time filter for ``period``; null times fall outside."""
    c = F.col(col)
    return (c >= ntz(period.start)) & (c < ntz(period.end_exclusive))


# A view stored partitioned by day carries this column: the calendar day of ``created_at``.
PARTITION_DATE = "business_date"


def prune_to(df: DataFrame, period: Period) -> DataFrame:
    """Keep only the stored day partitions of ``period`` when ``df`` has them; else unchanged.

    ``timestamp_ntz`` filters reach the Parquet reader but do not skip row groups, so on a
    view partitioned by day this partition filter is what keeps a period report from reading
    the whole history.
    """
    if PARTITION_DATE not in df.columns:
        return df
    return df.where(F.col(PARTITION_DATE).between(F.lit(period.start), F.lit(period.end)))


def within(df: DataFrame, period: Period, col: str = "created_at") -> DataFrame:
    """Rows of ``df`` whose time falls in ``period``, pruning day partitions when present."""
    return prune_to(df, period).where(in_period(period, col))
