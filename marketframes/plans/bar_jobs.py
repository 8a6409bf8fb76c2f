"""Bar jobs over the landed stock bar feed: rollups, scans and bar-level columns.

Each job takes the session and the folder that holds the landed feeds and
returns a lazy DataFrame.  The SQL constants state the same results in plain
SQL over the feed tables; the test suite runs them in DuckDB as an
independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import (count_months, count_weeks, is_month_end, is_week_end,
                                  month_end, parse_trade_date, week_end_friday)
from ..functions.codes import adjust_label, freq_label, nan_to_null
from ..functions.numeric import bar_metrics
from ..operators.bars import (audit_history, keyed_bars, label_feed, raw_code_filter, select_series,
                              with_real_dates)
from ..operators.rollups import reconcile_periods, resample, rollup_monthly, rollup_range, rollup_weekly
from ..sources.feeds import BAR_MEASURES, PRICE_COLUMNS, read_feed


def nan_as_null_sql(column: str) -> str:
    """SQL turning any NaN (of whatever sign or payload) into null."""
    return f"CASE WHEN lower(CAST({column} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {column} END"


_NAN_MEASURES = ("open", "close", "high", "low", "amount", "amplitude", "pct_change", "change",
                 "turnover")
_LABELLED_MEASURES = ",\n".join(
    f"           {nan_as_null_sql(c)} AS {c}" if c in _NAN_MEASURES else f"           {c}"
    for c in ("open", "close", "high", "low", "volume", "amount", "amplitude", "pct_change",
              "change", "turnover"))

# Keyed bars in SQL: real YYYY-MM-DD dates, labelled codes, latest landing per key.
KEYED_BARS_CTE = """
labelled AS (
    SELECT symbol, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date,
           CASE WHEN period IN ('daily', 'weekly', 'monthly') THEN period ELSE 'daily' END AS freq,
           CASE WHEN adjust = 'qfq' THEN 'qfq' WHEN adjust = 'hfq' THEN 'hfq'
                WHEN adjust = '' THEN 'none' ELSE 'hfq' END AS adjust,
""" + _LABELLED_MEASURES + """,
           batch_id, line_no, landed_at
    FROM stock_bar_feed
    WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date, freq, adjust
                                 ORDER BY landed_at DESC, batch_id DESC, line_no DESC) AS rn
    FROM labelled WHERE trade_date IS NOT NULL
),
bars AS (
    SELECT symbol, trade_date, freq, adjust, open, close, high, low, volume, amount,
           amplitude, pct_change, change, turnover, landed_at
    FROM ranked WHERE rn = 1
)"""


def _period_rollup_sql(label_expr: str, freq: str) -> str:
    return f"""
WITH {KEYED_BARS_CTE},
b AS (SELECT *, {label_expr} AS bucket FROM bars WHERE freq = 'daily'),
agg AS (
    SELECT symbol, adjust, bucket AS trade_date,
           arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open,
           arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close,
           max(high) AS high, min(low) AS low,
           CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
           coalesce(sum(amount), 0.0) AS amount,
           round_even(coalesce(sum(turnover), 0.0) * 100, 0) / 100 AS turnover
    FROM b GROUP BY symbol, adjust, bucket
)
SELECT symbol, adjust, trade_date, '{freq}' AS freq, open, close, high, low, volume, amount, turnover,
       round_even((high - low) / nullif(open, 0) * 100 * 100, 0) / 100 AS amplitude,
       round_even((close - open) * 100, 0) / 100 AS change,
       round_even((close - open) / nullif(open, 0) * 100 * 100, 0) / 100 AS pct_change
FROM agg
WHERE open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
"""


# Weekly bars of every symbol: Saturday-to-Friday weeks labelled by that Friday.
WEEKLY_BARS_SQL = _period_rollup_sql(
    "CAST(trade_date + CAST((12 - dayofweek(trade_date)) % 7 AS INTEGER) AS DATE)", "weekly")
# Monthly bars of every symbol labelled by the calendar month's last day.
MONTHLY_BARS_SQL = _period_rollup_sql("CAST(last_day(trade_date) AS DATE)", "monthly")


def stock_bars(spark: SparkSession, root: str, extra: Sequence[str] = (),
               freq: str | None = None, adjust: str | None = None,
               measures: Sequence[str] = BAR_MEASURES, start: str | Column | None = None,
               end: str | Column | None = None) -> DataFrame:
    """Keyed stock bars of the landed feed under ``root``.

    ``freq`` and ``adjust`` select one frequency and adjust type on the raw
    request codes before deduplication, so the selection reaches the scan.
    So do the inclusive date bounds: the feed's dates are ISO text, which
    sorts like the dates themselves.
    """
    feed = read_feed(spark, root, "stock_bar_feed")
    if freq is not None or adjust is not None:
        feed = feed.where(raw_code_filter(freq, adjust))
    if start is not None:
        feed = feed.where(F.col("trade_date") >= F.lit(start).cast("string"))
    if end is not None:
        feed = feed.where(F.col("trade_date") <= F.lit(end).cast("string"))
    return keyed_bars(feed, extra, measures)


ROLLUP_MEASURES = ("open", "close", "high", "low", "volume", "amount", "turnover")


def daily_bars(spark: SparkSession, root: str, adjust: str | None = None,
               measures: Sequence[str] = BAR_MEASURES) -> DataFrame:
    """Keyed daily bars, of one adjust type when ``adjust`` is given."""
    return stock_bars(spark, root, freq="daily", adjust=adjust, measures=measures)


def rollup_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly bars for every symbol and adjust type from the daily bars."""
    return rollup_weekly(daily_bars(spark, root, measures=ROLLUP_MEASURES))


def rollup_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars for every symbol and adjust type from the daily bars."""
    return rollup_monthly(daily_bars(spark, root, measures=ROLLUP_MEASURES))


# Period bars over a date range, ends taken as stored, half-away rounding.
def _range_rollup_sql(start: str, end: str, period: str) -> str:
    label = ("CAST(date_trunc('week', trade_date) + INTERVAL 4 DAY AS DATE)" if period == "weekly"
             else "CAST(last_day(trade_date) AS DATE)")
    return f"""
WITH {KEYED_BARS_CTE},
b AS (SELECT *, {label} AS bucket FROM bars
      WHERE freq = 'daily' AND trade_date BETWEEN DATE '{start}' AND DATE '{end}'),
agg AS (
    SELECT symbol, adjust, bucket AS trade_date,
           arg_min(open, trade_date) AS open, arg_max(close, trade_date) AS close,
           max(high) AS high, min(low) AS low, CAST(sum(volume) AS BIGINT) AS volume,
           sum(amount) AS amount, round(sum(turnover), 2) AS turnover
    FROM b GROUP BY symbol, adjust, bucket
)
SELECT symbol, adjust, trade_date, '{period}' AS freq, open, close, high, low, volume, amount, turnover,
       round((high - low) / nullif(open, 0) * 100, 2) AS amplitude,
       round(close - open, 2) AS change,
       round((close - open) / nullif(open, 0) * 100, 2) AS pct_change
FROM agg
"""


RANGE_WEEKLY_BARS_SQL = _range_rollup_sql("2024-01-01", "2024-12-31", "weekly")


def rollup_range_job(spark: SparkSession, root: str, start: str = "2024-01-01",
                     end: str = "2024-12-31", period: str = "weekly") -> DataFrame:
    """Weekly (Monday-to-Sunday, labelled Friday) or monthly bars for a date range."""
    bars = stock_bars(spark, root, freq="daily", measures=ROLLUP_MEASURES, start=start, end=end)
    return rollup_range(bars, start, end, period)


def resample_job(spark: SparkSession, root: str, rule: str = "week") -> DataFrame:
    """Backward-adjusted daily bars resampled to ``rule`` with empty buckets kept."""
    return resample(daily_bars(spark, root, "hfq", ROLLUP_MEASURES), rule)


# Latest stored daily backward-adjusted bar date per symbol.
LATEST_DATES_SQL = f"""
WITH {KEYED_BARS_CTE}
SELECT symbol, max(trade_date) AS latest FROM bars
WHERE adjust = 'hfq' AND freq = 'daily' GROUP BY symbol
"""


def latest_dates(bars: DataFrame, adjust: str = "hfq", freq: str = "daily") -> DataFrame:
    """Latest stored date per symbol for one adjust type and frequency."""
    return (select_series(bars, freq, adjust).groupBy("symbol")
            .agg(F.max("trade_date").alias("latest")))


def latest_dates_job(spark: SparkSession, root: str, adjust: str = "hfq",
                     freq: str = "daily") -> DataFrame:
    """Latest stored bar date per symbol for one adjust type and frequency."""
    return latest_dates(stock_bars(spark, root, freq=freq, adjust=adjust, measures=()),
                        adjust, freq)


def scan_bars(bars: DataFrame, symbol: str, freq: str = "daily", adjust: str = "hfq",
              start: str | None = None, end: str | None = None,
              fields: Sequence[str] = ("trade_date", "open", "close", "high", "low", "volume",
                                       "amount")) -> DataFrame:
    """One symbol's bars of a frequency and adjust type, ascending by date.

    Optional bounds are inclusive.  Filters are plain predicates, so Catalyst
    pushes them into the scan.
    """
    cond = (F.col("symbol") == symbol) & (F.col("freq") == freq) & (F.col("adjust") == adjust)
    if start is not None:
        cond &= F.col("trade_date") >= F.lit(start).cast("date")
    if end is not None:
        cond &= F.col("trade_date") <= F.lit(end).cast("date")
    return bars.where(cond).select(*fields).orderBy("trade_date")


def most_frequent_symbol(spark: SparkSession, root: str) -> str:
    """The symbol with the most landed rows (ties to the smallest symbol)."""
    row = (read_feed(spark, root, "stock_bar_feed").groupBy("symbol").count()
           .orderBy(F.desc("count"), "symbol").first())
    return row["symbol"]


def scan_bars_job(spark: SparkSession, root: str, symbol: str | None = None,
                  freq: str = "daily", adjust: str = "hfq", start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """One symbol's bars (default: the most frequently landed symbol)."""
    symbol = symbol or most_frequent_symbol(spark, root)
    feed = read_feed(spark, root, "stock_bar_feed").where(F.col("symbol") == symbol)
    return scan_bars(keyed_bars(feed), symbol, freq, adjust, start, end)


def scan_bars_multi(bars: DataFrame, symbols: DataFrame, freq: str = "daily", adjust: str = "hfq",
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """Bars of many symbols; symbols without bars are simply absent.

    ``symbols`` is a one-column DataFrame of wanted symbols, applied as a
    semi join so the list may be as large as the universe.
    """
    cond = (F.col("freq") == freq) & (F.col("adjust") == adjust)
    if start is not None:
        cond &= F.col("trade_date") >= F.lit(start).cast("date")
    if end is not None:
        cond &= F.col("trade_date") <= F.lit(end).cast("date")
    wanted = symbols.select(F.col(symbols.columns[0]).alias("symbol")).distinct()
    return (bars.where(cond).join(wanted, "symbol", "left_semi")
            .select("symbol", "trade_date", "open", "close", "high", "low", "volume"))


def scan_bars_multi_job(spark: SparkSession, root: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Daily backward-adjusted bars of every listed symbol (plus one unknown code)."""
    if symbols is None:
        listed = read_feed(spark, root, "spot_quotes").select("symbol")
        wanted = listed.unionByName(spark.createDataFrame([("999999",)], "symbol string"))
    else:
        wanted = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    bars = stock_bars(spark, root, freq="daily", adjust="hfq",
                      measures=("open", "close", "high", "low", "volume"))
    return scan_bars_multi(bars, wanted)


def recent_start(as_of: str, days: int, period: str | None = None) -> Column:
    """First day of the week or month that holds the day ``days`` before ``as_of``."""
    period = period or ("weekly" if days <= 90 else "monthly")
    cut = F.date_sub(F.lit(as_of).cast("date"), days)
    return F.date_sub(week_end_friday(cut), 6) if period == "weekly" else F.trunc(cut, "month")


def scan_recent_bars(bars: DataFrame, as_of: str = "2024-12-31", days: int = 90,
                     period: str | None = None) -> DataFrame:
    """Daily bars of the last ``days`` days, widened back to a whole period.

    The lower bound is the first day of the Saturday-to-Friday week (90 days,
    the weekly job) or calendar month (180 days, the monthly job) that holds
    ``as_of - days``, so a rollup of the result never sees a partial period.
    """
    return (bars.where((F.col("freq") == "daily")
                       & (F.col("trade_date") <= F.lit(as_of).cast("date"))
                       & (F.col("trade_date") >= recent_start(as_of, days, period)))
            .select("symbol", "adjust", "trade_date", "close"))


def scan_recent_bars_job(spark: SparkSession, root: str, as_of: str = "2024-12-31",
                         days: int = 90) -> DataFrame:
    """Daily closes of the last ``days`` days to ``as_of``, widened back to a whole period."""
    bars = stock_bars(spark, root, freq="daily", measures=("close",),
                      start=recent_start(as_of, days), end=as_of)
    return scan_recent_bars(bars, as_of, days)


def bar_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Open-based amplitude, change and percent change for each real-dated landed bar."""
    rows = with_real_dates(read_feed(spark, root, "stock_bar_feed"))
    m = bar_metrics()
    return rows.select("batch_id", "line_no", m["amplitude"].alias("amplitude"),
                       m["change"].alias("change"), m["pct_change"].alias("pct_change"))


# Open-based bar ratios of every real-dated landed row.
BAR_METRICS_SQL = """
SELECT batch_id, line_no,
       round_even((high - low) / nullif(open, 0) * 100 * 100, 0) / 100 AS amplitude,
       round_even((close - open) * 100, 0) / 100 AS change,
       round_even((close - open) / nullif(open, 0) * 100 * 100, 0) / 100 AS pct_change
FROM stock_bar_feed
WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL
"""


def drop_invalid_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with a real date, the date parsed; repeated rows stay."""
    return with_real_dates(read_feed(spark, root, "stock_bar_feed")).select(
        "symbol", "trade_date", "batch_id", "line_no")


# Landed rows whose date text is a real YYYY-MM-DD day.
REAL_DATE_ROWS_SQL = """
SELECT symbol, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date, batch_id, line_no
FROM stock_bar_feed
WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL
"""


def tag_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and adjust labels of each landed row's request codes."""
    feed = read_feed(spark, root, "stock_bar_feed")
    return feed.select("batch_id", "line_no", "period", F.col("adjust").alias("adjust_code"),
                       freq_label("period").alias("freq"), adjust_label("adjust").alias("adjust"))


# Request codes to labels for every landed row.
FEED_LABELS_SQL = """
SELECT batch_id, line_no, period, adjust AS adjust_code,
       CASE WHEN period IN ('daily', 'weekly', 'monthly') THEN period ELSE 'daily' END AS freq,
       CASE WHEN adjust = 'qfq' THEN 'qfq' WHEN adjust = 'hfq' THEN 'hfq'
            WHEN adjust = '' THEN 'none' ELSE 'hfq' END AS adjust
FROM stock_bar_feed
"""


def is_period_end_job(spark: SparkSession, root: str) -> DataFrame:
    """Week-end (Friday) and month-end flags of each distinct real bar date."""
    dates = (with_real_dates(read_feed(spark, root, "stock_bar_feed").select("trade_date"))
             .distinct())
    return dates.select("trade_date", is_week_end("trade_date").alias("weekly"),
                        is_month_end("trade_date").alias("monthly"))


# Friday and month-end flags of the distinct real bar dates.
PERIOD_END_FLAGS_SQL = """
WITH d AS (
    SELECT DISTINCT CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date
    FROM stock_bar_feed WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT trade_date, dayofweek(trade_date) = 5 AS weekly, trade_date = last_day(trade_date) AS monthly
FROM d WHERE trade_date IS NOT NULL
"""


def count_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole weeks and months between each symbol's first and last real bar date."""
    rows = with_real_dates(read_feed(spark, root, "stock_bar_feed").select("symbol", "trade_date"))
    span = rows.groupBy("symbol").agg(F.min("trade_date").alias("start"),
                                      F.max("trade_date").alias("end"))
    return span.select("symbol", "start", "end", count_weeks("start", "end").alias("weeks"),
                       count_months("start", "end").alias("months"))


# Week and month counts between each symbol's first and last real bar date.
PERIOD_COUNTS_SQL = """
WITH d AS (
    SELECT symbol, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date
    FROM stock_bar_feed WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), s AS (
    SELECT symbol, min(trade_date) AS "start", max(trade_date) AS "end"
    FROM d WHERE trade_date IS NOT NULL GROUP BY symbol
)
SELECT symbol, "start", "end",
       CAST(greatest(floor(("end" - "start") / 7)
            + CASE WHEN isodow("start") - 1 <= 4 AND isodow("end") - 1 >= 4 THEN 1 ELSE 0 END, 0) AS BIGINT) AS weeks,
       CAST(greatest((year("end") - year("start")) * 12 + month("end") - month("start")
            - CASE WHEN day("start") > day("end") THEN 1 ELSE 0 END, 0) AS BIGINT) AS months
FROM s
"""


def conform_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Each landed row coerced to stored types: real dates or null, NaN to null."""
    feed = read_feed(spark, root, "stock_bar_feed")
    return feed.select("symbol", parse_trade_date("trade_date").alias("trade_date"), "period",
                       "adjust", nan_to_null(F.col("close").cast("double")).alias("close"),
                       F.col("volume").cast("long").alias("volume"),
                       nan_to_null(F.col("turnover").cast("double")).alias("turnover"),
                       "batch_id", "line_no")


# Landed rows with stored types: parsed dates (or null) and NaN as null.
CONFORMED_ROWS_SQL = """
SELECT symbol,
       CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS trade_date,
       period, adjust,
       """ + nan_as_null_sql("close") + """ AS close, volume,
       """ + nan_as_null_sql("turnover") + """ AS turnover, batch_id, line_no
FROM stock_bar_feed
"""


# Daily backward-adjusted bars of the most often landed symbol (ties to the smallest).
SCAN_BARS_SQL = f"""
WITH {KEYED_BARS_CTE},
top AS (SELECT symbol FROM stock_bar_feed GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
SELECT trade_date, open, close, high, low, volume, amount FROM bars
WHERE symbol = (SELECT symbol FROM top) AND freq = 'daily' AND adjust = 'hfq'
"""

# Daily backward-adjusted bars of every symbol of the spot snapshot.
SCAN_BARS_MULTI_SQL = f"""
WITH {KEYED_BARS_CTE}
SELECT symbol, trade_date, open, close, high, low, volume FROM bars
WHERE freq = 'daily' AND adjust = 'hfq' AND symbol IN (SELECT symbol FROM spot_quotes)
"""

# Daily closes from the Saturday starting the week that holds 2024-12-31 minus 90 days.
RECENT_BARS_SQL = f"""
WITH {KEYED_BARS_CTE},
cut AS (SELECT CAST(DATE '2024-12-31' - INTERVAL 90 DAY AS DATE) AS d),
lower AS (SELECT CAST(d + CAST((12 - dayofweek(d)) % 7 AS INTEGER) - 6 AS DATE) AS lo FROM cut)
SELECT symbol, adjust, trade_date, close FROM bars, lower
WHERE freq = 'daily' AND trade_date <= DATE '2024-12-31' AND trade_date >= lo
"""

# Daily backward-adjusted bars in Monday-to-Sunday weeks, every week between a
# symbol's first and last kept, empty weeks with null prices and zero sums.
RESAMPLED_WEEKS_SQL = f"""
WITH {KEYED_BARS_CTE},
b AS (SELECT *, CAST(trade_date + CAST((7 - isodow(trade_date)) % 7 AS INTEGER) AS DATE) AS pe
      FROM bars WHERE freq = 'daily' AND adjust = 'hfq'),
agg AS (SELECT symbol, pe,
               arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open,
               arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close,
               max(high) AS high, min(low) AS low, sum(volume) AS volume, sum(amount) AS amount,
               arg_max(turnover, trade_date) FILTER (WHERE turnover IS NOT NULL) AS turnover
        FROM b GROUP BY symbol, pe),
bounds AS (SELECT symbol, min(pe) AS f, max(pe) AS l FROM agg GROUP BY symbol),
spine AS (SELECT symbol, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS pe
          FROM bounds)
SELECT s.symbol, s.pe AS period_end, a.open, a.close, a.high, a.low,
       CAST(coalesce(a.volume, 0) AS BIGINT) AS volume, coalesce(a.amount, 0.0) AS amount,
       a.turnover
FROM spine s LEFT JOIN agg a ON a.symbol = s.symbol AND a.pe = s.pe
"""


def bar_history_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps and restated closes in every stock's landed daily history, to choose symbols for a full reload."""
    feed = read_feed(spark, root, "stock_bar_feed").where(raw_code_filter("daily"))
    return audit_history(label_feed(with_real_dates(feed)).select("symbol", "adjust", "trade_date", "close"))


# First and last day, gaps and restated closes of each landed daily series.
BAR_HISTORY_AUDIT_SQL = f"""
WITH {KEYED_BARS_CTE},
landed AS (SELECT symbol, adjust, trade_date, close FROM labelled WHERE freq = 'daily' AND trade_date IS NOT NULL),
days AS (SELECT symbol, adjust, trade_date, count(DISTINCT close) > 1 AS restated FROM landed GROUP BY ALL),
series AS (SELECT symbol, adjust, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars,
                  count(*) FILTER (WHERE restated) AS restated_days,
                  max(trade_date) FILTER (WHERE restated) AS last_restated
           FROM days GROUP BY ALL),
calendar AS (SELECT DISTINCT trade_date FROM landed)
SELECT s.symbol, s.adjust, first_date, last_date, bars, count(*) - bars AS missing_days, restated_days, last_restated
FROM series s JOIN calendar c ON c.trade_date BETWEEN first_date AND last_date
GROUP BY s.symbol, s.adjust, first_date, last_date, bars, restated_days, last_restated
"""


def reconcile_period_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Weeks and months in which a stock's landed bar disagrees with its daily bars."""
    daily = daily_bars(spark, root, measures=ROLLUP_MEASURES)
    weeks, months = (stock_bars(spark, root, freq=freq, measures=PRICE_COLUMNS) for freq in ("weekly", "monthly"))
    return (reconcile_periods(weeks, rollup_weekly(daily), week_end_friday)
            .unionByName(reconcile_periods(months, rollup_monthly(daily), month_end)))


def _reconciled_sql(freq: str, label: str, built: str) -> str:
    same = " AND ".join(f"f.{c} IS NOT DISTINCT FROM b.{c}" for c in PRICE_COLUMNS)
    return f"""
SELECT coalesce(f.symbol, b.symbol) AS symbol, coalesce(f.adjust, b.adjust) AS adjust, '{freq}' AS freq,
       coalesce(f.period_end, b.trade_date) AS period_end,
       CASE WHEN b.symbol IS NULL THEN 'feed_only' WHEN f.symbol IS NULL THEN 'built_only' ELSE 'differs' END AS problem,
       f.close AS feed_close, b.close AS built_close
FROM (WITH {KEYED_BARS_CTE} SELECT *, {label} AS period_end FROM bars WHERE freq = '{freq}'
      QUALIFY row_number() OVER (PARTITION BY symbol, adjust, {label} ORDER BY trade_date DESC) = 1) f
FULL JOIN ({built}) b ON f.symbol = b.symbol AND f.adjust = b.adjust AND f.period_end = b.trade_date
WHERE b.symbol IS NULL OR f.symbol IS NULL OR NOT ({same})"""


# Landed weekly and monthly bars that differ from those built from days, or stand alone.
PERIOD_PROBLEMS_SQL = _reconciled_sql(
    "weekly", "CAST(trade_date + CAST((12 - dayofweek(trade_date)) % 7 AS INTEGER) AS DATE)", WEEKLY_BARS_SQL
) + " UNION ALL " + _reconciled_sql("monthly", "CAST(last_day(trade_date) AS DATE)", MONTHLY_BARS_SQL)
