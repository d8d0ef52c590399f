"""Column expressions shared by the jobs. All are Spark built-ins, so they stay in codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; constant-folded by the optimizer."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def cutoff_timestamp(as_of: str | dt.date, days: int) -> Column:
    """Midnight at the start of ``as_of`` minus ``days``, as a TIMESTAMP_NTZ literal."""
    start = dt.datetime.combine(as_date(as_of), dt.time()) - dt.timedelta(days=days)
    return ntz_literal(start)


def end_of_day(as_of: str | dt.date) -> Column:
    """The last microsecond of ``as_of``, as a TIMESTAMP_NTZ literal."""
    day = as_date(as_of)
    return ntz_literal(dt.datetime.combine(day, dt.time(23, 59, 59, 999999)))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date (null stays null)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def elapsed_months(last: Column | str, first: Column | str) -> Column:
    """Whole months elapsed from ``first`` to ``last``; time of day never matters.

    12 x year difference + month difference, minus one when the last day of month is smaller
    than the first's, unless both fall on the last day of their months (31 Jan to 28 Feb is one
    month; 30 Jan to 28 Feb is none).
    """
    hi, lo = _col(last), _col(first)
    hi_day, lo_day = F.to_date(hi), F.to_date(lo)
    both_month_ends = (F.last_day(hi_day) == hi_day) & (F.last_day(lo_day) == lo_day)
    borrow = F.when((F.dayofmonth(hi_day) < F.dayofmonth(lo_day)) & ~both_month_ends, 1).otherwise(0)
    return ((F.year(hi_day) - F.year(lo_day)) * 12 + F.month(hi_day) - F.month(lo_day) - borrow).cast("int")


def whole_calendar_months(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later`` (may be negative)."""
    hi, lo = _col(later), _col(earlier)
    return ((F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo)).cast("int")


def exact_label_flag(name: Column | str, label: str) -> Column:
    """1 when ``name`` equals ``label`` byte for byte (case and spaces count), else 0; null gives 0."""
    return F.when(_col(name) == F.lit(label), F.lit(1)).otherwise(F.lit(0)).cast("int")


def rule_codes(rules: list[tuple[str, Column]]) -> Column:
    """Comma-joined codes of the rules whose condition is true, in the given order.

    A null condition never breaks a rule. Empty when no rule is broken.
    """
    return F.concat_ws(",", *[F.when(cond, F.lit(code)) for code, cond in rules])


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
