"""Calendar column functions: date parsing, period labels and period counts.

No holiday calendar is used: a week ends on Friday and a month on its last
calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trade_date(text: Column | str) -> Column:
    """The date of a ``YYYY-MM-DD`` text that names a real calendar day, else null.

    Impossible days (2019-02-30, 0000-00-00), other layouts and empty text
    give null instead of an error.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def week_end_friday(d: Column | str) -> Column:
    """Label of the Saturday-to-Friday week holding ``d``: that Friday."""
    return F.next_day(F.date_sub(_col(d), 1), "FRI")


def iso_week_friday(d: Column | str) -> Column:
    """Friday of the Monday-to-Sunday week holding ``d``."""
    return F.date_add(F.trunc(_col(d), "week"), 4)


def week_end_sunday(d: Column | str) -> Column:
    """Sunday ending the Monday-to-Sunday week holding ``d``."""
    return F.next_day(F.date_sub(_col(d), 1), "SUN")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def quarter_end(d: Column | str) -> Column:
    return F.last_day(F.add_months(F.trunc(_col(d), "quarter"), 2))


def year_end(d: Column | str) -> Column:
    return F.make_date(F.year(_col(d)), F.lit(12), F.lit(31))


PERIOD_END = {
    "week": week_end_sunday,
    "month": month_end,
    "quarter": quarter_end,
    "year": year_end,
}


def period_start(period_end_col: Column, rule: str) -> Column:
    """First day of the bucket that ends on ``period_end_col``."""
    if rule == "week":
        return F.date_sub(period_end_col, 6)
    if rule == "month":
        return F.trunc(period_end_col, "month")
    if rule == "quarter":
        return F.trunc(period_end_col, "quarter")
    if rule == "year":
        return F.trunc(period_end_col, "year")
    raise ValueError(f"unknown resample rule {rule!r}")


def period_step(rule: str) -> Column:
    """Interval between consecutive bucket ends of ``rule``."""
    if rule == "week":
        return F.expr("INTERVAL 7 DAYS")
    months = {"month": 1, "quarter": 3, "year": 12}[rule]
    return F.expr(f"INTERVAL {months} MONTHS")


def is_week_end(d: Column | str) -> Column:
    """True on Fridays (Monday = 0, so Friday is weekday 4)."""
    return F.weekday(_col(d)) == F.lit(4)


def is_month_end(d: Column | str) -> Column:
    x = _col(d)
    return x == F.last_day(x)


def count_weeks(start: Column | str, end: Column | str) -> Column:
    """Whole weeks between two dates.

    ``days // 7``, plus one when the start falls on or before Friday and the
    end on or after it (Monday = 0); never below zero.
    """
    s, e = _col(start), _col(end)
    base = F.floor(F.datediff(e, s) / F.lit(7)).cast("long")
    extra = F.when((F.weekday(s) <= 4) & (F.weekday(e) >= 4), F.lit(1)).otherwise(F.lit(0))
    return F.greatest(base + extra, F.lit(0)).cast("long")


def count_months(start: Column | str, end: Column | str) -> Column:
    """Whole months between two dates: the year-and-month difference, less one
    when the start's day of month is later than the end's; never below zero."""
    s, e = _col(start), _col(end)
    diff = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    less = F.when(F.dayofmonth(s) > F.dayofmonth(e), F.lit(1)).otherwise(F.lit(0))
    return F.greatest(diff - less, F.lit(0)).cast("long")
