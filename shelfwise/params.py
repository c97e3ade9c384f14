"""Report parameters.

Reports never read the clock: "today" is ``as_of``. The period of a report
is ``as_of`` minus ``years`` years to ``as_of``, both ends inclusive.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Sales channels that do not count as retail for warehouse-labour reports,
# besides any channel whose name contains "Wholesale".
NON_RETAIL_CHANNELS = ("EDI", "Shopify GS Retailer", "SPS Commerce")

# The automation user that confirms shipments without a person.
AUTOMATION_USER = "Cron Trigger"

# Root categories that are not merchandise.
NON_MERCH_ROOTS = ("SERVICE", "To be Classified", "PACKAGING", "OPTIONS_HIDDEN_PRODUCT")


def minus_years(day: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier; 29 February becomes the 28th."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def minus_months(day: dt.date, months: int) -> dt.date:
    """The same day ``months`` earlier, clamped to the end of a shorter month."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    for last in (31, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, last))
        except ValueError:
            continue
    raise ValueError(day)


@dataclass(frozen=True)
class Params:
    """Inputs shared by every report.

    ``as_of`` is the report date; ``as_of_instant`` (UTC) is stamped on rows
    that carry a refresh time and defaults to midnight UTC of ``as_of``.
    """

    as_of: dt.date = dt.date(2025, 6, 30)
    years: int = 2
    as_of_instant: dt.datetime | None = None
    ship_pattern: str = "ship"
    shipping_code_text: str = "SHIPPING"
    non_retail_channels: tuple[str, ...] = NON_RETAIL_CHANNELS
    automation_user: str = AUTOMATION_USER
    non_merch_roots: tuple[str, ...] = NON_MERCH_ROOTS
    picker_zone: str = "America/Denver"
    worker_zone: str = "America/Chicago"
    launch_window_days: int = 90
    min_launch: dt.date | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def period_start(self) -> dt.date:
        return minus_years(self.as_of, self.years)

    @property
    def period_end(self) -> dt.date:
        return self.as_of

    @property
    def month_start(self) -> dt.date:
        return self.as_of.replace(day=1)

    def months_back(self, months: int) -> dt.date:
        return minus_months(self.as_of, months)

    @property
    def instant(self) -> dt.datetime:
        if self.as_of_instant is not None:
            return self.as_of_instant
        return dt.datetime(self.as_of.year, self.as_of.month, self.as_of.day, tzinfo=dt.timezone.utc)
