"""Run parameters of the scheduled reports: periods, reference days, search and paging.

Every report function takes a :class:`ReportCalendar`; scheduled runs use :data:`CLOSE_2024`,
the calendar of the 2024 year-end close. Pass another calendar to report other periods.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from tillsight.functions.periods import (
    MAX_ORDER_PERIOD_DAYS,
    MAX_SALES_PERIOD_DAYS,
    Period,
)


@dataclass(frozen=True)
class ReportCalendar:
    sales_period: Period = field(default_factory=lambda: Period(date(2024, 3, 1), date(2024, 3, 31)))
    previous_sales_period: Period = field(
        default_factory=lambda: Period(date(2024, 2, 1), date(2024, 2, 29))
    )
    order_period: Period = field(default_factory=lambda: Period(date(2024, 1, 1), date(2024, 6, 29)))
    statement_year: int = 2024
    today: date = date(2024, 12, 15)
    active_since: date = date(2024, 12, 2)
    alert_month: date = date(2024, 11, 1)
    scoring_start: date = date(2024, 10, 1)
    forecast_month: date = date(2025, 1, 1)
    search_pattern: str = "joã"
    search_literal: bool = False
    health_window_days: int = 90
    page: int = 1
    page_size: int = 5
    leaderboard_size: int = 100
    top_customers: int = 10

    def checked_sales_period(self) -> Period:
        return self.sales_period.checked(MAX_SALES_PERIOD_DAYS)

    def checked_order_period(self) -> Period:
        return self.order_period.checked(MAX_ORDER_PERIOD_DAYS)

    @property
    def closing_day(self) -> date:
        """The last day of the statement year."""
        return date(self.statement_year, 12, 31)

    def health_window(self) -> Period:
        """The ``health_window_days`` days ending on ``today``, both included."""
        return Period(self.today - timedelta(days=self.health_window_days - 1), self.today)


CLOSE_2024 = ReportCalendar()
