"""Indicator jobs over the daily backward-adjusted stock series.

The series of a symbol is its keyed daily ``hfq`` bars in date order, with
volume as a double.  Each job returns one row per series row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.indicators import calculate_indicators, single_indicator
from ..operators.rollups import rollup_weekly
from ..operators.series import combine_scaled
from .bar_jobs import KEYED_BARS_CTE, ROLLUP_MEASURES, daily_bars

SERIES_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume")


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Keyed daily backward-adjusted bars: symbol, date and OHLCV (volume as double)."""
    bars = daily_bars(spark, root, "hfq", ("open", "high", "low", "close", "volume"))
    return bars.select(*SERIES_COLUMNS[:-1], F.col("volume").cast("double").alias("volume"))


def calculate_indicators_job(spark: SparkSession, root: str,
                             specs: Iterable[dict] | None = None) -> DataFrame:
    """All nine default indicators (or ``specs``) for every symbol in one job."""
    return calculate_indicators(daily_series(spark, root), specs)


def ma_job(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Moving average of the last ``n`` closes for every symbol."""
    return single_indicator(daily_series(spark, root), "ma", {"timeperiod": n}, ["ma"])


def ema_job(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Exponential moving average of closes (seeded by the mean of the first ``n``) per symbol."""
    return single_indicator(daily_series(spark, root), "ema", {"timeperiod": n}, ["ema"])


def macd_job(spark: SparkSession, root: str, fast: int = 12, slow: int = 26,
             signal: int = 9) -> DataFrame:
    """MACD line, signal and histogram of closes for every symbol."""
    params = {"fastperiod": fast, "slowperiod": slow, "signalperiod": signal}
    return single_indicator(daily_series(spark, root), "macd", params,
                            ["macd", "signal", "histogram"])


def rsi_job(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Wilder relative strength index of closes for every symbol."""
    return single_indicator(daily_series(spark, root), "rsi", {"timeperiod": n}, ["rsi"])


def kdj_job(spark: SparkSession, root: str, fastk: int = 9, slowk: int = 3,
            slowd: int = 3) -> DataFrame:
    """Stochastic K, D and J lines for every symbol."""
    params = {"fastk_period": fastk, "slowk_period": slowk, "slowd_period": slowd}
    return single_indicator(daily_series(spark, root), "kdj", params, ["k", "d", "j"])


def adx_job(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Average directional index for every symbol."""
    return single_indicator(daily_series(spark, root), "adx", {"timeperiod": n}, ["adx"])


def bollinger_bands_job(spark: SparkSession, root: str, n: int = 20, up: float = 2.0,
                        dn: float = 2.0) -> DataFrame:
    """Bollinger bands (mean +/- population deviations of ``n`` closes) for every symbol."""
    params = {"timeperiod": n, "nbdevup": up, "nbdevdn": dn}
    return single_indicator(daily_series(spark, root), "bollinger_bands", params,
                            ["upper", "middle", "lower"])


def atr_job(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Wilder average true range for every symbol."""
    return single_indicator(daily_series(spark, root), "atr", {"timeperiod": n}, ["atr"])


def obv_job(spark: SparkSession, root: str) -> DataFrame:
    """On-balance volume for every symbol, from its first bar with close and volume."""
    return single_indicator(daily_series(spark, root), "obv", {}, ["obv"])


WEEKLY_PANEL_COLUMNS = ("MA30", "EMA30", "macd_MACD", "RSI14", "kdj_K", "ADX14",
                        "bollinger_bands_Middle", "ATR14", "OBV")


def weekly_indicator_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """The nine default indicators on each symbol's weekly backward-adjusted bars.

    Weeks come from the daily bars (Saturday to Friday, labelled Friday);
    periods count weeks.
    """
    weekly = rollup_weekly(daily_bars(spark, root, "hfq", ROLLUP_MEASURES))
    series = weekly.select(*SERIES_COLUMNS[:-1], F.col("volume").cast("double").alias("volume"))
    panel = calculate_indicators(series)
    return panel.select("symbol", "trade_date", *WEEKLY_PANEL_COLUMNS)


def multi_timeframe_signal_job(spark: SparkSession, root: str, weights: Sequence[float] = (0.5, 0.5)) -> DataFrame:
    """Daily RSI and weekly MACD line of each stock on the dates both have, and their scaled, weighted sum.

    Weekly bars carry their Friday's date, so weeks without a bar that day drop out.
    """
    weekly = rollup_weekly(daily_bars(spark, root, "hfq", ROLLUP_MEASURES))
    weekly = weekly.select(*SERIES_COLUMNS[:-1], F.col("volume").cast("double").alias("volume"))
    macd = single_indicator(weekly, "macd", {}, ["macd", "macd_signal", "macd_histogram"])
    both = rsi_job(spark, root).join(macd.select("symbol", "trade_date", "macd"), ["symbol", "trade_date"])
    return (combine_scaled(both, ["rsi", "macd"], weights, out="signal")
            .select("symbol", "trade_date", "rsi", "macd", "signal"))


def index_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily index bars, one per (index_code, trade_date): the latest landing."""
    from ..operators.bars import latest_per_key
    from ..sources.feeds import read_feed

    feed = read_feed(spark, root, "index_bar_feed").where(F.col("period") == "daily")
    cols = ["open", "high", "low", "close", "volume", "amount", "landed_at"]
    return latest_per_key(feed.select("index_code", "trade_date", *cols),
                          ["index_code", "trade_date"], ["landed_at"], cols)


INDEX_PANEL_SPECS = (
    {"name": "ma", "params": {"timeperiod": 30}},
    {"name": "macd", "params": {"fastperiod": 12, "slowperiod": 26, "signalperiod": 9}},
    {"name": "rsi", "params": {"timeperiod": 14}},
)


def index_indicator_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Moving average, MACD and RSI on each index's daily closes."""
    bars = index_daily_bars(spark, root)
    series = bars.select("index_code", "trade_date", "close")
    return calculate_indicators(series, INDEX_PANEL_SPECS, keys=("index_code",),
                                required=("close",))


# Moving average of 30 closes from each symbol's first complete bar, null
# until 30 rows have passed or while a null close lies in the frame.
MA_SQL = f"""
WITH {KEYED_BARS_CTE},
s AS (SELECT symbol, trade_date, open, high, low, close, volume FROM bars
      WHERE freq = 'daily' AND adjust = 'hfq'),
st AS (SELECT symbol, min(trade_date) AS first_complete FROM s
       WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
         AND volume IS NOT NULL GROUP BY symbol),
k AS (SELECT s.* FROM s JOIN st USING (symbol) WHERE trade_date >= first_complete),
w AS (SELECT symbol, trade_date, avg(close) OVER w30 AS m, count(close) OVER w30 AS n,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
      FROM k WINDOW w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING))
SELECT symbol, trade_date, CASE WHEN rn >= 30 AND n = 30 THEN m END AS ma FROM w
"""

_COMPLETE_SERIES = f"""WITH {KEYED_BARS_CTE},
s AS (SELECT symbol, trade_date, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM bars
      WHERE freq = 'daily' AND adjust = 'hfq'),
st AS (SELECT symbol, min(trade_date) AS first_complete FROM s
       WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
         AND volume IS NOT NULL GROUP BY symbol),
k AS (SELECT s.* FROM s JOIN st USING (symbol) WHERE trade_date >= first_complete)"""

# Bollinger bands of 20 closes (population deviation, two deviations each side).
BOLLINGER_SQL = _COMPLETE_SERIES + """,
w AS (SELECT symbol, trade_date, avg(close) OVER w20 AS m, stddev_pop(close) OVER w20 AS sd,
             count(close) OVER w20 AS n,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
      FROM k WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING))
SELECT symbol, trade_date,
       CASE WHEN rn >= 20 AND n = 20 THEN m + 2 * sd END AS upper,
       CASE WHEN rn >= 20 AND n = 20 THEN m END AS middle,
       CASE WHEN rn >= 20 AND n = 20 THEN m - 2 * sd END AS lower
FROM w
"""

# On-balance volume from each symbol's first row with close and volume; null
# from the first later row missing either.
OBV_SQL = f"""WITH {KEYED_BARS_CTE},
s AS (SELECT symbol, trade_date, close, CAST(volume AS DOUBLE) AS volume FROM bars
      WHERE freq = 'daily' AND adjust = 'hfq'),
st AS (SELECT symbol, min(trade_date) AS f FROM s
       WHERE close IS NOT NULL AND volume IS NOT NULL GROUP BY symbol),
k AS (SELECT s.*, row_number() OVER w - 1 AS pos, lag(close) OVER w AS prev_close,
             sum(CASE WHEN close IS NULL OR volume IS NULL THEN 1 ELSE 0 END)
                 OVER (PARTITION BY s.symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS gaps
      FROM s JOIN st USING (symbol) WHERE trade_date >= f
      WINDOW w AS (PARTITION BY s.symbol ORDER BY trade_date)),
o AS (SELECT *, sum(CASE WHEN pos = 0 THEN volume ELSE sign(close - prev_close) * volume END)
                    OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS v
      FROM k)
SELECT symbol, trade_date, CASE WHEN gaps = 0 THEN v END AS obv FROM o
"""

# EMA of 30 closes as a recurrence: seeded at the 30th row of the complete
# series by the mean of the first 30 closes, then e = (x - e) * 2 / 31 + e,
# stopping at the first null close.
EMA_SQL = _COMPLETE_SERIES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
p AS (SELECT symbol, trade_date, close,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM k),
r AS (
    SELECT symbol, CAST(30 AS BIGINT) AS rn, avg(close) AS e FROM p WHERE rn <= 30
    GROUP BY symbol HAVING count(close) = 30
    UNION ALL
    SELECT r.symbol, r.rn + 1, (p.close - r.e) * (2.0 / 31) + r.e
    FROM r JOIN p ON p.symbol = r.symbol AND p.rn = r.rn + 1
    WHERE p.close IS NOT NULL
)
SELECT p.symbol, p.trade_date, r.e AS ema
FROM p LEFT JOIN r ON r.symbol = p.symbol AND r.rn = p.rn
"""

# Wilder RSI of 14 closes as a recurrence: mean gain and loss of the first 14
# changes, then g = (g * 13 + gain) / 14 and likewise for losses, stopping at
# the first null close; 0 where gains and losses are both zero.
RSI_SQL = _COMPLETE_SERIES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
p AS (SELECT symbol, trade_date,
             close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS d,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM k),
r AS (
    SELECT symbol, CAST(15 AS BIGINT) AS rn, avg(greatest(d, 0)) AS g, avg(greatest(-d, 0)) AS l
    FROM p WHERE rn BETWEEN 2 AND 15 GROUP BY symbol HAVING count(d) = 14
    UNION ALL
    SELECT r.symbol, r.rn + 1, (r.g * 13 + greatest(p.d, 0)) / 14, (r.l * 13 + greatest(-p.d, 0)) / 14
    FROM r JOIN p ON p.symbol = r.symbol AND p.rn = r.rn + 1
    WHERE p.d IS NOT NULL
)
SELECT p.symbol, p.trade_date,
       CASE WHEN r.rn IS NULL THEN NULL WHEN r.g + r.l = 0 THEN 0.0
            ELSE 100 * r.g / (r.g + r.l) END AS rsi
FROM p LEFT JOIN r ON r.symbol = p.symbol AND r.rn = p.rn
"""

# KDJ (9, 3, 3): raw K from the 9-row range, K its 3-row mean, D the 3-row
# mean of K, J = 3K - 2D, all reported once D exists.
KDJ_SQL = _COMPLETE_SERIES + """,
p AS (SELECT symbol, trade_date, close,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS pos,
             min(low) OVER w9 AS lo9, max(high) OVER w9 AS hi9,
             count(low) OVER w9 AS nl, count(high) OVER w9 AS nh
      FROM k WINDOW w9 AS (PARTITION BY symbol ORDER BY trade_date ROWS 8 PRECEDING)),
rk AS (SELECT *, CASE WHEN pos >= 8 AND nl = 9 AND nh = 9 AND close IS NOT NULL THEN
                      CASE WHEN hi9 - lo9 = 0 THEN 0.0 ELSE (close - lo9) / (hi9 - lo9) * 100 END
                 END AS raw FROM p),
fk AS (SELECT *, CASE WHEN pos >= 2 AND count(raw) OVER w3 = 3 THEN avg(raw) OVER w3 END AS kk
       FROM rk WINDOW w3 AS (PARTITION BY symbol ORDER BY trade_date ROWS 2 PRECEDING)),
dk AS (SELECT *, CASE WHEN pos >= 2 AND count(kk) OVER w3 = 3 THEN avg(kk) OVER w3 END AS dd
       FROM fk WINDOW w3 AS (PARTITION BY symbol ORDER BY trade_date ROWS 2 PRECEDING))
SELECT symbol, trade_date, CASE WHEN pos >= 12 THEN kk END AS k, dd AS d,
       3 * CASE WHEN pos >= 12 THEN kk END - 2 * dd AS j
FROM dk
"""

# Wilder ATR of 14 true ranges as a recurrence, stopping at the first row
# missing high, low or close.
ATR_SQL = _COMPLETE_SERIES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
q AS (SELECT symbol, trade_date, high, low, close,
             lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS pc,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM k),
p AS (SELECT symbol, trade_date, rn,
             high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AS ok,
             greatest(high - low, abs(high - pc), abs(low - pc)) AS tr FROM q),
r AS (
    SELECT symbol, CAST(15 AS BIGINT) AS rn, avg(tr) FILTER (WHERE rn >= 2) AS a
    FROM p WHERE rn <= 15 GROUP BY symbol HAVING count(*) = 15 AND bool_and(ok)
    UNION ALL
    SELECT r.symbol, r.rn + 1, (r.a * 13 + p.tr) / 14
    FROM r JOIN p ON p.symbol = r.symbol AND p.rn = r.rn + 1
    WHERE p.ok
)
SELECT p.symbol, p.trade_date, r.a AS atr FROM p LEFT JOIN r ON r.symbol = p.symbol AND r.rn = p.rn
"""

# MACD (12, 26, 9): both averages seeded at row 26 of the complete series
# (the fast one by the 12 closes ending there), the signal seeded by the mean
# of the first 9 MACD values; everything reported from the signal's seed on.
MACD_SQL = _COMPLETE_SERIES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
p AS (SELECT symbol, trade_date, close,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM k),
e AS (
    SELECT symbol, CAST(26 AS BIGINT) AS rn,
           avg(close) FILTER (WHERE rn >= 15) AS ef, avg(close) AS es
    FROM p WHERE rn <= 26 GROUP BY symbol HAVING count(close) = 26
    UNION ALL
    SELECT e.symbol, e.rn + 1, (p.close - e.ef) * (2.0 / 13) + e.ef,
           (p.close - e.es) * (2.0 / 27) + e.es
    FROM e JOIN p ON p.symbol = e.symbol AND p.rn = e.rn + 1
    WHERE p.close IS NOT NULL
),
m AS (SELECT symbol, rn, ef - es AS line FROM e),
sg AS (
    SELECT symbol, CAST(34 AS BIGINT) AS rn, avg(line) AS sig
    FROM m WHERE rn <= 34 GROUP BY symbol HAVING count(*) = 9
    UNION ALL
    SELECT sg.symbol, sg.rn + 1, (m.line - sg.sig) * (2.0 / 10) + sg.sig
    FROM sg JOIN m ON m.symbol = sg.symbol AND m.rn = sg.rn + 1
)
SELECT p.symbol, p.trade_date, m.line AS macd, sg.sig AS signal, m.line - sg.sig AS histogram
FROM p LEFT JOIN sg ON sg.symbol = p.symbol AND sg.rn = p.rn
       LEFT JOIN m ON m.symbol = p.symbol AND m.rn = p.rn AND sg.rn IS NOT NULL
"""

# ADX of 14 as a recurrence: directional moves and true ranges summed over
# rows 2-14, Wilder-smoothed from row 15; the mean of the directional indexes
# of rows 15-28 seeds the ADX at row 28, which is Wilder-smoothed after.
# Rows whose range or index total is zero leave the sums of indexes alone.
ADX_SQL = _COMPLETE_SERIES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
q AS (SELECT symbol, trade_date, high, low, close,
             lag(high) OVER w AS ph, lag(low) OVER w AS pl, lag(close) OVER w AS pc,
             row_number() OVER w AS rn
      FROM k WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
p AS (SELECT symbol, trade_date, rn,
             high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AS ok,
             CASE WHEN pl - low > 0 AND high - ph < pl - low THEN 0.0
                  WHEN high - ph > 0 AND high - ph > pl - low THEN high - ph ELSE 0.0 END AS pdm,
             CASE WHEN pl - low > 0 AND high - ph < pl - low THEN pl - low ELSE 0.0 END AS mdm,
             greatest(high - low, abs(high - pc), abs(low - pc)) AS tr
      FROM q),
r AS (
    SELECT symbol, CAST(14 AS BIGINT) AS rn,
           sum(pdm) FILTER (WHERE rn >= 2) AS pdm, sum(mdm) FILTER (WHERE rn >= 2) AS mdm,
           sum(tr) FILTER (WHERE rn >= 2) AS tr, CAST(0.0 AS DOUBLE) AS sdx,
           CAST(NULL AS DOUBLE) AS adx
    FROM p WHERE rn <= 14 GROUP BY symbol HAVING count(*) = 14 AND bool_and(ok)
    UNION ALL
    SELECT symbol, rn, pdm, mdm, tr, sdx2,
           CASE WHEN rn < 28 THEN NULL WHEN rn = 28 THEN sdx2 / 14
                WHEN dx IS NULL THEN adx ELSE (adx * 13 + dx) / 14 END
    FROM (
        SELECT symbol, rn, pdm, mdm, tr, adx, dx,
               CASE WHEN rn <= 28 THEN sdx + coalesce(dx, 0.0) ELSE sdx END AS sdx2
        FROM (
            SELECT symbol, rn, pdm, mdm, tr, sdx, adx,
                   CASE WHEN abs(tr) < 1e-8 THEN NULL
                        WHEN abs(100 * pdm / tr + 100 * mdm / tr) < 1e-8 THEN NULL
                        ELSE 100 * abs(100 * mdm / tr - 100 * pdm / tr)
                             / (100 * pdm / tr + 100 * mdm / tr) END AS dx
            FROM (
                SELECT r.symbol, p.rn, r.pdm - r.pdm / 14 + p.pdm AS pdm,
                       r.mdm - r.mdm / 14 + p.mdm AS mdm, r.tr - r.tr / 14 + p.tr AS tr,
                       r.sdx, r.adx
                FROM r JOIN p ON p.symbol = r.symbol AND p.rn = r.rn + 1
                WHERE p.ok
            )
        )
    )
)
SELECT p.symbol, p.trade_date, r.adx FROM p LEFT JOIN r ON r.symbol = p.symbol AND r.rn = p.rn
"""

# All nine default indicators side by side on every daily bar.
ALL_INDICATORS_SQL = f"""
WITH {KEYED_BARS_CTE},
s AS (SELECT symbol, trade_date FROM bars WHERE freq = 'daily' AND adjust = 'hfq')
SELECT s.symbol, s.trade_date, ma.ma AS MA30, ema.ema AS EMA30, macd.macd AS macd_MACD,
       macd.signal AS macd_Signal, macd.histogram AS macd_Histogram, rsi.rsi AS RSI14,
       kdj.k AS kdj_K, kdj.d AS kdj_D, kdj.j AS kdj_J, adx.adx AS ADX14,
       bb.upper AS bollinger_bands_Upper, bb.middle AS bollinger_bands_Middle,
       bb.lower AS bollinger_bands_Lower, atr.atr AS ATR14, obv.obv AS OBV
FROM s
LEFT JOIN ({MA_SQL}) ma USING (symbol, trade_date)
LEFT JOIN ({EMA_SQL}) ema USING (symbol, trade_date)
LEFT JOIN ({MACD_SQL}) macd USING (symbol, trade_date)
LEFT JOIN ({RSI_SQL}) rsi USING (symbol, trade_date)
LEFT JOIN ({KDJ_SQL}) kdj USING (symbol, trade_date)
LEFT JOIN ({ADX_SQL}) adx USING (symbol, trade_date)
LEFT JOIN ({BOLLINGER_SQL}) bb USING (symbol, trade_date)
LEFT JOIN ({ATR_SQL}) atr USING (symbol, trade_date)
LEFT JOIN ({OBV_SQL}) obv USING (symbol, trade_date)
"""

_INDEX_SERIES = """WITH RECURSIVE
d AS (SELECT index_code, trade_date, close,
             row_number() OVER (PARTITION BY index_code, trade_date ORDER BY landed_at DESC) AS dup
      FROM index_bar_feed WHERE period = 'daily'),
s AS (SELECT index_code AS symbol, trade_date, close FROM d WHERE dup = 1),
st AS (SELECT symbol, min(trade_date) AS first_complete FROM s WHERE close IS NOT NULL
       GROUP BY symbol),
k AS (SELECT s.* FROM s JOIN st USING (symbol) WHERE trade_date >= first_complete)"""
_RECURSIVE_PREFIX = _COMPLETE_SERIES.replace("WITH ", "WITH RECURSIVE ", 1)
_MA_BODY = """,
w AS (SELECT symbol, trade_date, avg(close) OVER w30 AS m, count(close) OVER w30 AS n,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
      FROM k WINDOW w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING))
SELECT symbol, trade_date, CASE WHEN rn >= 30 AND n = 30 THEN m END AS ma FROM w
"""

# Moving average, MACD and RSI of each index's daily closes (latest landing
# per day), from its first close on.
INDEX_PANEL_SQL = f"""
WITH d AS (SELECT index_code, trade_date,
                  row_number() OVER (PARTITION BY index_code, trade_date ORDER BY landed_at DESC) AS dup
           FROM index_bar_feed WHERE period = 'daily')
SELECT d.index_code, d.trade_date, ma.ma AS MA30, macd.macd AS macd_MACD,
       macd.signal AS macd_Signal, macd.histogram AS macd_Histogram, rsi.rsi AS RSI14
FROM d
LEFT JOIN ({_INDEX_SERIES + _MA_BODY}) ma ON ma.symbol = d.index_code AND ma.trade_date = d.trade_date
LEFT JOIN ({MACD_SQL.replace(_RECURSIVE_PREFIX, _INDEX_SERIES, 1)}) macd
       ON macd.symbol = d.index_code AND macd.trade_date = d.trade_date
LEFT JOIN ({RSI_SQL.replace(_RECURSIVE_PREFIX, _INDEX_SERIES, 1)}) rsi
       ON rsi.symbol = d.index_code AND rsi.trade_date = d.trade_date
WHERE d.dup = 1
"""


def _weekly_bars_sql() -> str:
    from .bar_jobs import WEEKLY_BARS_SQL
    return WEEKLY_BARS_SQL


_WEEKLY_SOURCE = f"""(SELECT symbol, trade_date, open, high, low, close, CAST(volume AS DOUBLE) AS volume
        FROM ({_weekly_bars_sql()}) WHERE adjust = 'hfq')"""
_WEEKLY_SERIES = f"""WITH RECURSIVE
s AS {_WEEKLY_SOURCE},
st AS (SELECT symbol, min(trade_date) AS first_complete FROM s
       WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
         AND volume IS NOT NULL GROUP BY symbol),
k AS (SELECT s.* FROM s JOIN st USING (symbol) WHERE trade_date >= first_complete)"""
_DAILY_OBV_SOURCE = f"""WITH {KEYED_BARS_CTE},
s AS (SELECT symbol, trade_date, close, CAST(volume AS DOUBLE) AS volume FROM bars
      WHERE freq = 'daily' AND adjust = 'hfq'),"""


def _on_weekly(sql: str, prefix: str) -> str:
    if prefix not in sql:
        raise ValueError("statement does not start with the expected series")
    return sql.replace(prefix, _WEEKLY_SERIES, 1)


# The nine default indicators (one column each) on weekly backward-adjusted bars.
WEEKLY_PANEL_SQL = f"""
WITH w AS (SELECT symbol, trade_date FROM {_WEEKLY_SOURCE})
SELECT w.symbol, w.trade_date, ma.ma AS MA30, ema.ema AS EMA30, macd.macd AS macd_MACD,
       rsi.rsi AS RSI14, kdj.k AS kdj_K, adx.adx AS ADX14, bb.middle AS bollinger_bands_Middle,
       atr.atr AS ATR14, obv.obv AS OBV
FROM w
LEFT JOIN ({_WEEKLY_SERIES + _MA_BODY}) ma USING (symbol, trade_date)
LEFT JOIN ({_on_weekly(EMA_SQL, _RECURSIVE_PREFIX)}) ema USING (symbol, trade_date)
LEFT JOIN ({_on_weekly(MACD_SQL, _RECURSIVE_PREFIX)}) macd USING (symbol, trade_date)
LEFT JOIN ({_on_weekly(RSI_SQL, _RECURSIVE_PREFIX)}) rsi USING (symbol, trade_date)
LEFT JOIN ({_on_weekly(KDJ_SQL, _COMPLETE_SERIES)}) kdj USING (symbol, trade_date)
LEFT JOIN ({_on_weekly(ADX_SQL, _RECURSIVE_PREFIX)}) adx USING (symbol, trade_date)
LEFT JOIN ({_on_weekly(BOLLINGER_SQL, _COMPLETE_SERIES)}) bb USING (symbol, trade_date)
LEFT JOIN ({_on_weekly(ATR_SQL, _RECURSIVE_PREFIX)}) atr USING (symbol, trade_date)
LEFT JOIN ({OBV_SQL.replace(_DAILY_OBV_SOURCE, "WITH s AS " + _WEEKLY_SOURCE + ",", 1)}) obv
       USING (symbol, trade_date)
"""


def _scaled_sql(c: str) -> str:
    low, high = (f"{f}({c}) OVER (PARTITION BY symbol)" for f in ("min", "max"))
    return f"CASE WHEN {low} = {high} THEN 0.5 ELSE ({c} - {low}) / ({high} - {low}) END"


# Daily RSI and weekly MACD on shared dates, with half the sum of both scaled.
TIMEFRAME_SIGNAL_SQL = f"""
SELECT symbol, trade_date, rsi, macd, 0.5 * {_scaled_sql("rsi")} + 0.5 * {_scaled_sql("macd")} AS signal
FROM ({RSI_SQL}) JOIN (SELECT symbol, trade_date, macd FROM ({_on_weekly(MACD_SQL, _RECURSIVE_PREFIX)}))
USING (symbol, trade_date)
"""
