"""Column expressions shared by the reports: live orders, progress and calendar buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobuy.sources.schemas import MONEY_SUM

LIVE_EXCLUDED_STATUS = "cancelled"


def moment(at: dt.datetime | str) -> Column:
    """A constant time without zone, the same whatever the session's and the process's zones are."""
    return F.lit(at if isinstance(at, str) else at.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one time without zone to another, as a clock without summer time counts them."""
    return F.timestamp_diff("MICROSECOND", start, end)


def is_live(status: str | Column = "status") -> Column:
    """An order counts towards progress and money totals unless it is cancelled."""
    c = F.col(status) if isinstance(status, str) else status
    return c != F.lit(LIVE_EXCLUDED_STATUS)


def progress_pct(ordered: str, target: str) -> Column:
    """floor(ordered * 10000 / target) / 100 as a double, null unless target is positive.

    Integer division (``div``) keeps the truncation exact for any quantity size.
    """
    scaled = F.expr(f"CAST(`{ordered}` AS BIGINT) * 10000L div CAST(`{target}` AS BIGINT)")
    return F.when(F.col(target) > 0, scaled.cast("double") / F.lit(100.0))


def remaining_qty(ordered: str | Column, target: str | Column) -> Column:
    o = F.col(ordered) if isinstance(ordered, str) else ordered
    t = F.col(target) if isinstance(target, str) else target
    return F.greatest(t.cast("long") - o, F.lit(0).cast("long"))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def day_of(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def money_sum(c: str | Column) -> Column:
    """Sum of a DECIMAL(12,2) money column as DECIMAL(22,2), 0.00 when empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def zero_long() -> Column:
    return F.lit(0).cast("long")
