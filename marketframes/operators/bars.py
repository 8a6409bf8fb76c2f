"""From the landed stock bar feed to keyed bars.

The feed repeats keys: incremental batches re-send the last stored day, later
batches restate prices, some files land twice.  ``keyed_bars`` keeps one row
per (symbol, trade_date, freq, adjust): the latest landing.  It is a grouped
aggregate rather than a window, so each task combines its copies of a key
before the shuffle; a key re-sent thousands of times costs one shuffled row
per map task, not thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import parse_trade_date
from ..functions.codes import ADJUST_LABELS, FREQUENCIES, adjust_label, freq_label, nan_to_null
from ..sources.feeds import BAR_MEASURES
from .joins import broadcast_if_small

BAR_KEY = ("symbol", "trade_date", "freq", "adjust")
LANDING_ORDER = ("landed_at", "batch_id", "line_no")
BAR_COLUMNS = BAR_KEY + BAR_MEASURES


def with_real_dates(feed: DataFrame, column: str = "trade_date") -> DataFrame:
    """Keep rows whose date text is a real ``YYYY-MM-DD`` day, parsed to a date."""
    return (feed.withColumn(column, parse_trade_date(column))
            .where(F.col(column).isNotNull()))


def label_feed(feed: DataFrame, unknown_adjust: str = "hfq") -> DataFrame:
    """Turn request codes into labels: ``period`` -> ``freq``, ``adjust`` code -> label."""
    return (feed.withColumn("freq", freq_label("period"))
            .withColumn("adjust", adjust_label("adjust", unknown_adjust)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Implemented as ``max_by`` over a struct, which Spark evaluates with
    partial (map-side) aggregation, so hot keys are combined before they are
    shuffled.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(payload, ordering).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def keyed_bars(feed: DataFrame, extra: Sequence[str] = (),
               measures: Sequence[str] = BAR_MEASURES) -> DataFrame:
    """Keyed stock bars from the raw feed.

    Rows with a missing or impossible date are dropped, codes become labels
    and each (symbol, trade_date, freq, adjust) keeps its latest landing by
    (landed_at, batch_id, line_no).  NaN measures become null.  ``measures``
    names the measures to keep (Catalyst cannot prune fields of the picked
    row, so a job asks only for what it uses and the scan reads only those
    columns); ``extra`` names further feed columns to carry (for example
    ``landed_at``).
    """
    labelled = label_feed(with_real_dates(feed))
    for name, dtype in labelled.dtypes:
        if name in measures and dtype == "double":
            labelled = labelled.withColumn(name, nan_to_null(name))
    keep = list(measures) + [c for c in extra if c not in measures]
    cols = list(dict.fromkeys(keep + list(LANDING_ORDER)))
    out = latest_per_key(labelled.select(*BAR_KEY, *cols), BAR_KEY, LANDING_ORDER, cols)
    return out.select(*BAR_KEY, *keep)


def audit_history(landed: DataFrame) -> DataFrame:
    """Gaps and restated closes in the landed daily history of each (symbol, adjust).

    ``landed`` holds every landing of every daily bar with a real date, its
    symbol, adjust, trade_date and close.  Trading days are all dates found in
    it; numbering them turns a gap into a difference of numbers, so no calendar
    is joined to every symbol.  A day counts as restated if its landings hold at
    least two different closes, also where a later one went back to the first;
    missing closes (null, NaN) say nothing.
    """
    close = nan_to_null("close")
    days = (landed.groupBy("symbol", "adjust", "trade_date")
            .agg((F.min(close) < F.max(close)).alias("restated")))
    series = (days.groupBy("symbol", "adjust")
              .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                   F.count("*").alias("bars"), F.count_if("restated").alias("restated_days"),
                   F.max(F.when(F.col("restated"), F.col("trade_date"))).alias("last_restated")))
    numbered = broadcast_if_small(landed.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("number")))
    for end in ("first", "last"):
        series = series.join(numbered.select(F.col("trade_date").alias(f"{end}_date"),
                                             F.col("number").alias(f"{end}_number")), f"{end}_date")
    missing = F.col("last_number") - F.col("first_number") + 1 - F.col("bars")
    return series.select("symbol", "adjust", "first_date", "last_date", "bars",
                         missing.cast("long").alias("missing_days"), "restated_days", "last_restated")


def raw_code_filter(freq: str | None = None, adjust: str | None = None,
                    unknown_adjust: str = "hfq") -> Column:
    """A predicate on the raw request codes equal to ``freq_label == freq`` and
    ``adjust_label == adjust``.

    Written with plain comparisons, ``IN`` and null tests on the landed
    columns, so Parquet can skip row groups and files by their statistics
    (landed files are mostly one request code each).
    """
    cond = F.lit(True)
    period, code = F.col("period"), F.col("adjust")
    if freq is not None:
        if freq == "daily":
            others = [f for f in FREQUENCIES if f != "daily"]
            cond &= period.isNull() | ~period.isin(*others)
        elif freq in FREQUENCIES:
            cond &= period == F.lit(freq)
        else:
            cond &= F.lit(False)
    if adjust is not None:
        named = [c for c, label in ADJUST_LABELS.items() if label == adjust]
        if adjust == unknown_adjust:
            others = [c for c, label in ADJUST_LABELS.items() if label != adjust]
            cond &= code.isNull() | ~code.isin(*others)
        elif named:
            cond &= code.isin(*named)
        else:
            cond &= F.lit(False)
    return cond


def select_series(bars: DataFrame, freq: str = "daily", adjust: str = "hfq") -> DataFrame:
    """The bars of one frequency and adjust type."""
    return bars.where((F.col("freq") == freq) & (F.col("adjust") == adjust))
