"""Business terms used across the reports, as Spark column expressions.

All of them are NULL-aware in the way the reports need: a NULL state is not
live, and a NULL product code is neither a shipping nor a non-shipping code,
so it never counts as sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.params import Params

LIVE_STATES = ("done", "processing")


def in_period(c: Column, p: Params) -> Column:
    """``c`` lies between as_of minus N years and as_of, inclusive."""
    return c.between(F.lit(p.period_start), F.lit(p.period_end))


def between_dates(c: Column, start: dt.date, end: dt.date) -> Column:
    return c.between(F.lit(start), F.lit(end))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def local_clock(ts: Column, zone: str) -> Column:
    """An instant shifted so that its UTC reading is the wall clock in ``zone``.

    ``utc_date`` of the result is the local calendar day, and differences of
    two results are differences of local wall-clock time.
    """
    return F.from_utc_timestamp(ts, zone)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 3_600_000_000.0


def live(state: Column) -> Column:
    return state.isin(*LIVE_STATES)


def ship(code: Column, p: Params) -> Column:
    """Lower-cased code contains the shipping pattern; NULL for a NULL code."""
    return F.lower(code).contains(p.ship_pattern)


def not_ship(code: Column, p: Params) -> Column:
    """Code without the shipping pattern; NULL (not true) for a NULL code."""
    return ~ship(code, p)


def goods(code: Column, p: Params) -> Column:
    """Code lacks the case-sensitive shipping text, or is NULL."""
    return code.isNull() | ~code.contains(p.shipping_code_text)


def sold(line_type: Column, state: Column, code: Column, p: Params) -> Column:
    return (line_type == "sale") & live(state) & not_ship(code, p)


def gross(quantity: Column, list_price: Column) -> Column:
    return quantity * list_price


def markdown(quantity: Column, list_price: Column, unit_price: Column) -> Column:
    return (list_price - unit_price) * quantity


def merch(root: Column, p: Params) -> Column:
    """Merchandise root category: known and not one of the excluded roots."""
    return root.isNotNull() & ~root.isin(*p.non_merch_roots)


def retail(channel: Column, p: Params) -> Column:
    return channel.isNotNull() & ~channel.contains("Wholesale") & ~channel.isin(*p.non_retail_channels)


def human(worker: Column, p: Params) -> Column:
    return worker.isNotNull() & (worker != p.automation_user)


def when0(cond: Column, value: Column) -> Column:
    """``value`` where ``cond`` holds, else 0."""
    return F.when(cond, value).otherwise(F.lit(0))


def sum_if(cond: Column, value: Column, dtype: str = "decimal(28,4)") -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none do."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(dtype)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def utc_day_instants(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def utc_date_between(ts: Column, start: dt.date, end: dt.date) -> Column:
    """The UTC day of instant ``ts`` lies in [start, end].

    Stated as a range of instants rather than on ``utc_date(ts)`` so the
    comparison reaches the Parquet scan as a pushed filter.
    """
    return (ts >= F.lit(utc_day_instants(start))) & (ts < F.lit(utc_day_instants(end + dt.timedelta(days=1))))


PRIORITY_LABELS = {"0": "Low", "1": "Normal", "2": "High"}


def priority_label(priority: Column) -> Column:
    """Shipment priority code as its label: 0 Low, 1 Normal, 2 High; other codes as stored."""
    out = priority
    for code, label in PRIORITY_LABELS.items():
        out = F.when(priority == code, F.lit(label)).otherwise(out)
    return out
