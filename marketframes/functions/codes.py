"""Column functions for feed codes, markets, size classes and month keys.

All are plain Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar frequency labels accepted from the feed's request codes.
FREQUENCIES = ("daily", "weekly", "monthly")
# Adjust request codes and their labels: forward, backward, unadjusted ('').
ADJUST_LABELS = {"qfq": "qfq", "hfq": "hfq", "": "none"}

# Market by the first three characters of the symbol.
STAR_PREFIXES = ("688",)
CHINEXT_PREFIXES = ("300", "301")
SHANGHAI_PREFIXES = ("600", "601", "603", "605")
SHENZHEN_PREFIXES = ("000", "001", "002", "003")
# Size classes on float cap in units of 1e8 yuan: below 200 small, below 500
# mid, below 1200 large, otherwise giant.
SIZE_BOUNDS = ((200.0, "small"), (500.0, "mid"), (1200.0, "large"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def freq_label(period: Column | str) -> Column:
    """Frequency label of a request code; an unknown code means daily."""
    p = _col(period)
    return F.when(p.isin(*FREQUENCIES), p).otherwise(F.lit("daily"))


def adjust_label(adjust: Column | str, unknown: str = "hfq") -> Column:
    """Adjust label of a request code: qfq, hfq, '' -> none, others -> ``unknown``.

    Stock bars treat an unknown code as backward-adjusted; industry bars as
    unadjusted.  Codes compare exactly, spaces and case included.
    """
    a = _col(adjust)
    expr = F.when(a.isNull(), F.lit(unknown))
    for code, label in ADJUST_LABELS.items():
        expr = expr.when(a == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(unknown))


def classify_market(symbol: Column | str) -> Column:
    """Market of a symbol from its first three characters; anything else is BJ."""
    prefix = F.substring(_col(symbol), 1, 3)
    return (F.when(prefix.isin(*STAR_PREFIXES), F.lit("STAR"))
            .when(prefix.isin(*CHINEXT_PREFIXES), F.lit("CHINEXT"))
            .when(prefix.isin(*SHANGHAI_PREFIXES), F.lit("SH"))
            .when(prefix.isin(*SHENZHEN_PREFIXES), F.lit("SZ"))
            .otherwise(F.lit("BJ")))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def classify_size(float_cap: Column | str) -> Column:
    """Size class of a float cap in yuan; null or NaN gives null."""
    v = nan_to_null(float_cap) / F.lit(1e8)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for bound, label in SIZE_BOUNDS:
        expr = expr.when(v < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit("giant"))


def month_key(d: Column | str) -> Column:
    """``yyyyMM`` month key of a date."""
    return F.date_format(_col(d), "yyyyMM")
