"""Series cleaning jobs: each symbol's daily backward-adjusted closes, cleaned.

Every job reads the keyed daily bars (latest landing per key), keeps the
``hfq`` closes with their nulls and returns one row per bar with the close
filled, clipped, masked or scaled.  The SQL constants state the same
results over the landed feed with a different formulation (islands of
known values, self joins on row position), for an independent check in
DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.series import (align_series, clip_outliers, combine_scaled, fill_backward,
                                fill_forward, fill_interpolate, mask_outliers, normalize_minmax,
                                normalize_zscore)
from ..sources.feeds import read_feed
from .bar_jobs import KEYED_BARS_CTE, daily_bars

KEYS = ("symbol",)


def close_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily backward-adjusted closes of every symbol, nulls kept."""
    return daily_bars(spark, root, "hfq", ("close",)).select("symbol", "trade_date", "close")


def fill_forward_job(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Each symbol's last known close carried forward (at most ``limit`` rows)."""
    return fill_forward(close_series(spark, root), "close", KEYS, "trade_date", limit)


def fill_backward_job(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Each symbol's next known close carried backward (at most ``limit`` rows)."""
    return fill_backward(close_series(spark, root), "close", KEYS, "trade_date", limit)


def fill_interpolate_job(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Missing closes filled linearly on row position, edges from the nearest value."""
    return fill_interpolate(close_series(spark, root), "close", KEYS, "trade_date", limit)


def outliers_clip_job(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Closes clamped to mean +/- k sample deviations of their symbol."""
    return clip_outliers(close_series(spark, root), "close", KEYS, k)


def outliers_mask_job(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Closes strictly outside mean +/- k sample deviations set to null."""
    return mask_outliers(close_series(spark, root), "close", KEYS, k)


def normalize_minmax_job(spark: SparkSession, root: str) -> DataFrame:
    """Closes scaled to 0..1 per symbol."""
    return normalize_minmax(close_series(spark, root), "close", KEYS)


def normalize_zscore_job(spark: SparkSession, root: str) -> DataFrame:
    """Closes standardized per symbol."""
    return normalize_zscore(close_series(spark, root), "close", KEYS)


def combine_indicators_job(spark: SparkSession, root: str,
                           columns: Sequence[str] = ("close", "volume", "turnover"),
                           weights: Sequence[float] | None = None) -> DataFrame:
    """Weighted sum of min-max scaled close, volume and turnover per symbol.

    All three inputs are columns of the same bar rows, so every date holds
    all of them and alignment keeps every row.
    """
    bars = daily_bars(spark, root, "hfq", tuple(columns)).select(
        "symbol", "trade_date", *[F.col(c).cast("double").alias(c) for c in columns])
    return combine_scaled(bars, columns, weights, KEYS).select("symbol", "trade_date", "combined")


def cleaned_close_panel(series: DataFrame, keys: Sequence[str] = KEYS,
                        order: str = "trade_date", k: float = 3.0) -> DataFrame:
    """Interpolate gaps, clip outliers of the filled series, then standardize.

    All three steps run over one partitioning by key: the interpolation's
    ordered window and the two whole-series windows share one shuffle.
    """
    filled = fill_interpolate(series.withColumn("close_filled", F.col("close")),
                              "close_filled", keys, order)
    clipped = clip_outliers(filled.withColumn("close_clipped", F.col("close_filled")),
                            "close_clipped", keys, k)
    scaled = normalize_zscore(clipped.withColumn("close_z", F.col("close_clipped")),
                              "close_z", keys)
    return scaled.select(*keys, order, "close_filled", "close_clipped", "close_z")


def cleaned_close_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's closes interpolated, clipped at 3 deviations and standardized."""
    return cleaned_close_panel(close_series(spark, root))


def daily_index_closes(spark: SparkSession, root: str) -> DataFrame:
    """Daily index closes, the first landed row of each (index_code, trade_date)."""
    feed = read_feed(spark, root, "index_bar_feed").where(F.col("period") == "daily")
    first = (feed.groupBy("index_code", "trade_date")
             .agg(F.min_by(F.col("close"), F.struct("landed_at", "close")).alias("close")))
    return first


def align_series_job(spark: SparkSession, root: str,
                     codes: Sequence[str] | None = None) -> DataFrame:
    """Daily closes of the chosen indices (default all) on the dates they all share."""
    closes = daily_index_closes(spark, root)
    if codes is not None:
        closes = closes.where(F.col("index_code").isin(*codes))
    return align_series(closes, "index_code").select("index_code", "trade_date", "close")


# ---------------------------------------------------------------------------
# The same results in SQL.

_SERIES = f"""WITH {KEYED_BARS_CTE},
s AS (SELECT symbol, trade_date, close,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos
      FROM bars WHERE freq = 'daily' AND adjust = 'hfq'),
known AS (SELECT symbol, pos, close FROM s WHERE close IS NOT NULL)"""

# Forward fill by islands: each known close starts an island running to the next one.
FORWARD_FILLED_SQL = _SERIES + """,
g AS (SELECT *, count(close) OVER (PARTITION BY symbol ORDER BY pos) AS island FROM s)
SELECT symbol, trade_date,
       max(close) OVER (PARTITION BY symbol, island) AS close
FROM g
"""

# Backward fill by islands counted from the end of the series.
BACKWARD_FILLED_SQL = _SERIES + """,
g AS (SELECT *, count(close) OVER (PARTITION BY symbol ORDER BY pos DESC) AS island FROM s)
SELECT symbol, trade_date,
       max(close) OVER (PARTITION BY symbol, island) AS close
FROM g
"""

# Linear interpolation on row position between the nearest known rows found
# by self joins; edges take the nearest known value.
_INTERPOLATED_CTE = """,
nb AS (
    SELECT s.symbol, s.trade_date, s.pos, s.close,
           (SELECT max(k.pos) FROM known k WHERE k.symbol = s.symbol AND k.pos <= s.pos) AS p0,
           (SELECT min(k.pos) FROM known k WHERE k.symbol = s.symbol AND k.pos >= s.pos) AS p1
    FROM s
),
f AS (
    SELECT nb.symbol, nb.trade_date,
           CASE WHEN nb.close IS NOT NULL THEN nb.close
                WHEN k0.close IS NOT NULL AND k1.close IS NOT NULL
                     THEN k0.close + (k1.close - k0.close) * (nb.pos - nb.p0) / (nb.p1 - nb.p0)
                ELSE coalesce(k0.close, k1.close) END AS close
    FROM nb
    LEFT JOIN known k0 ON k0.symbol = nb.symbol AND k0.pos = nb.p0
    LEFT JOIN known k1 ON k1.symbol = nb.symbol AND k1.pos = nb.p1
)"""
INTERPOLATED_SQL = _SERIES + _INTERPOLATED_CTE + """
SELECT symbol, trade_date, close FROM f
"""

_STATS = """,
st AS (SELECT symbol, avg(close) AS m, stddev_samp(close) AS sd,
              min(close) AS lo, max(close) AS hi FROM s GROUP BY symbol)"""

# Closes clamped to mean +/- 3 sample deviations per symbol.
CLIPPED_SQL = _SERIES + _STATS + """
SELECT s.symbol, s.trade_date,
       CASE WHEN st.sd IS NULL OR s.close IS NULL THEN s.close
            ELSE least(greatest(s.close, st.m - 3 * st.sd), st.m + 3 * st.sd) END AS close
FROM s JOIN st USING (symbol)
"""

# Closes strictly outside mean +/- 3 sample deviations nulled.
MASKED_SQL = _SERIES + _STATS + """
SELECT s.symbol, s.trade_date,
       CASE WHEN st.sd IS NOT NULL AND (s.close < st.m - 3 * st.sd OR s.close > st.m + 3 * st.sd)
            THEN NULL ELSE s.close END AS close
FROM s JOIN st USING (symbol)
"""

# Min-max scaled closes; a constant symbol reads 0.5 everywhere.
MINMAX_SQL = _SERIES + _STATS + """
SELECT s.symbol, s.trade_date,
       CASE WHEN st.hi = st.lo THEN 0.5 ELSE (s.close - st.lo) / (st.hi - st.lo) END AS close
FROM s JOIN st USING (symbol)
"""

# Standardized closes; zero deviation reads 0, a single value null.
ZSCORE_SQL = _SERIES + _STATS + """
SELECT s.symbol, s.trade_date,
       CASE WHEN st.sd = 0 THEN 0.0 ELSE (s.close - st.m) / st.sd END AS close
FROM s JOIN st USING (symbol)
"""

# Equal-weight sum of min-max scaled close, volume and turnover.
COMBINED_SQL = f"""WITH {KEYED_BARS_CTE},
s AS (SELECT symbol, trade_date, close, CAST(volume AS DOUBLE) AS volume, turnover
      FROM bars WHERE freq = 'daily' AND adjust = 'hfq'),
st AS (SELECT symbol, min(close) AS c0, max(close) AS c1, min(volume) AS v0, max(volume) AS v1,
              min(turnover) AS t0, max(turnover) AS t1 FROM s GROUP BY symbol)
SELECT s.symbol, s.trade_date,
       (1.0 / 3) * CASE WHEN c1 = c0 THEN 0.5 ELSE (close - c0) / (c1 - c0) END
     + (1.0 / 3) * CASE WHEN v1 = v0 THEN 0.5 ELSE (volume - v0) / (v1 - v0) END
     + (1.0 / 3) * CASE WHEN t1 = t0 THEN 0.5 ELSE (turnover - t0) / (t1 - t0) END AS combined
FROM s JOIN st USING (symbol)
"""

# Interpolated, then clipped, then standardized closes.
CLEANED_PANEL_SQL = _SERIES + _INTERPOLATED_CTE + """
, fs AS (SELECT symbol, avg(close) AS m, stddev_samp(close) AS sd FROM f GROUP BY symbol),
c AS (SELECT f.symbol, f.trade_date, f.close AS close_filled,
             CASE WHEN fs.sd IS NULL OR f.close IS NULL THEN f.close
                  ELSE least(greatest(f.close, fs.m - 3 * fs.sd), fs.m + 3 * fs.sd) END AS close_clipped
      FROM f JOIN fs USING (symbol)),
cs AS (SELECT symbol, avg(close_clipped) AS m, stddev_samp(close_clipped) AS sd FROM c GROUP BY symbol)
SELECT c.symbol, c.trade_date, c.close_filled, c.close_clipped,
       CASE WHEN cs.sd = 0 THEN 0.0 ELSE (c.close_clipped - cs.m) / cs.sd END AS close_z
FROM c JOIN cs USING (symbol)
"""

# Daily index closes (first landing per day) on the dates every index shares.
ALIGNED_SQL = """
WITH d AS (
    SELECT index_code, trade_date, close,
           row_number() OVER (PARTITION BY index_code, trade_date ORDER BY landed_at, close) AS rn
    FROM index_bar_feed WHERE period = 'daily'
), f AS (SELECT index_code, trade_date, close FROM d WHERE rn = 1)
SELECT index_code, trade_date, close FROM f
WHERE trade_date IN (SELECT trade_date FROM f GROUP BY trade_date
                     HAVING count(DISTINCT index_code) = (SELECT count(DISTINCT index_code) FROM f))
"""
