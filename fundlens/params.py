"""Run parameters: the business date and every window derived from it."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, field, replace
from datetime import date, timedelta


def add_months(day: date, months: int) -> date:
    """Same day ``months`` calendar months away, clamped to the month's end."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return date(year, month, min(day.day, last))


def month_end(day: date) -> date:
    return date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])


def week_monday(day: date) -> date:
    return day - timedelta(days=day.weekday())


# Values the business rules use; they are the source system's codes.
EXCLUDED_FUND = "863001"          # money-market cash fund, never a real purchase
NEW_ISSUE_CODE = "120"            # subscription to a newly issued fund
PURCHASE_CODE = "122"             # purchase of a fund already on sale
REDEMPTION_CODES = ("124", "142")
DEPOSIT_REQUEST = "01"            # bank to securities transfer
TRANSFER_SUCCESS = "交易成功"      # status text of a successful transfer
FUND_PAGE_CATEGORY = "基金"        # app page section of fund pages
FUND_CATEGORY_TAG = "dfType"      # tag type holding a fund's category name


@dataclass(frozen=True)
class RunParams:
    """Business date ``as_of`` (the run's D) and the job settings.

    All look-back bounds are inclusive and computed from ``as_of``; pass a
    different ``as_of`` to evaluate every rule as of another day.
    """

    as_of: date
    benchmark: str = "BX1001"
    position_start: date | None = None
    pnl_start: date | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def at(self, as_of: date) -> "RunParams":
        return replace(self, as_of=as_of, position_start=None, pnl_start=None)

    @property
    def one_year_ago(self) -> date:
        return add_months(self.as_of, -12)

    @property
    def six_months_ago(self) -> date:
        return add_months(self.as_of, -6)

    @property
    def three_months_ago(self) -> date:
        return add_months(self.as_of, -3)

    @property
    def one_month_ago(self) -> date:
        return add_months(self.as_of, -1)

    @property
    def days_100_ago(self) -> date:
        return self.as_of - timedelta(days=100)

    @property
    def days_14_ago(self) -> date:
        return self.as_of - timedelta(days=14)

    @property
    def days_7_ago(self) -> date:
        return self.as_of - timedelta(days=7)

    @property
    def daily_pnl_start(self) -> date:
        """First load date the daily profit roll-up reads (one year back)."""
        return self.pnl_start or self.one_year_ago

    @property
    def weekly_position_start(self) -> date:
        """First load date of the weekly position job: four Monday-based weeks."""
        return self.position_start or week_monday(self.as_of) - timedelta(days=21)
