"""Table maintenance jobs on the keyed bar table.

The landed bar feed is split at a cutoff time: rows landed before it make up
the stored table (latest landing per key), rows landed on or after it are
the next batch, in landing order.  Each job writes the stored table to a
fresh folder under the session's checkpoint folder, applies its merge
through ``sources.tables`` (which rewrites only the partitions the batch
touches) and returns the table as read back.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codes import classify_market, nan_to_null
from ..operators.joins import join_single_row
from ..operators.bars import BAR_KEY, LANDING_ORDER, label_feed, latest_per_key, with_real_dates
from ..operators.merge import (DuplicateKeyError, check_strict_append, missing_rows, replace_range,
                               upsert, upsert_selected)
from ..session import scratch_path
from ..sources.feeds import BAR_MEASURES, FEED_SCHEMAS, read_feed
from ..sources.tables import append_to_table, merge_into_table, read_table, replace_table_rows, write_table

CUTOFF = "2024-01-01"
BAR_PARTITIONS = ("adjust", "market", "freq", "trade_year")
# Rows are ordered by symbol and date within each file, so a scan of a few
# symbols or dates skips row groups by their statistics.
BAR_SORT = ("symbol", "trade_date")
BAR_OUTPUT = BAR_KEY + ("open", "close", "high", "low", "volume", "amount", "amplitude",
                        "pct_change", "change", "turnover")
_FEED = FEED_SCHEMAS["stock_bar_feed"]
BAR_TABLE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
     T.StructField("freq", T.StringType()), T.StructField("adjust", T.StringType())]
    + [T.StructField(m, _FEED[m].dataType) for m in BAR_MEASURES]
    + [T.StructField("market", T.StringType()), T.StructField("trade_year", T.StringType())])


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Real-dated landed bars with labels, NaN measures as null and landing order."""
    rows = label_feed(with_real_dates(read_feed(spark, root, "stock_bar_feed")))
    for m in BAR_MEASURES:
        if m != "volume":
            rows = rows.withColumn(m, nan_to_null(m))
    return rows.select(*BAR_KEY, *BAR_MEASURES, *LANDING_ORDER)


def stored_and_batch(spark: SparkSession, root: str,
                     cutoff: str = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(stored table, next batch) split at ``cutoff`` by landing time."""
    rows = labelled_rows(spark, root)
    cut = F.lit(cutoff).cast("timestamp")
    history = rows.where(F.col("landed_at") < cut)
    batch = rows.where(F.col("landed_at") >= cut)
    stored = latest_per_key(history, BAR_KEY, LANDING_ORDER, list(BAR_MEASURES))
    return stored, batch


def _with_market(df: DataFrame) -> DataFrame:
    """Add the partition keys of the bar table: market by prefix and bar year."""
    return (df.withColumn("market", classify_market("symbol"))
            .withColumn("trade_year", F.date_format("trade_date", "yyyy")))


def _stored_table(spark: SparkSession, stored: DataFrame, name: str) -> str:
    path = scratch_path(spark, name)
    write_table(_with_market(stored).select(*BAR_TABLE_SCHEMA.names), path, BAR_PARTITIONS,
                sort_by=BAR_SORT)
    return path


def _read_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BAR_TABLE_SCHEMA).select(*BAR_OUTPUT)


def upsert_job(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Merge the batch into the stored table: new keys inserted, matched keys
    take every measure of their last batch row (nulls included)."""
    stored, batch = stored_and_batch(spark, root, cutoff)
    path = _stored_table(spark, stored, "bars-upsert")
    merge_into_table(spark, path, _with_market(batch), BAR_TABLE_SCHEMA, BAR_PARTITIONS,
                     lambda cur, b: upsert(cur, b, BAR_KEY, LANDING_ORDER), BAR_SORT)
    return _read_bars(spark, path)


def upsert_selected_job(spark: SparkSession, root: str, cutoff: str = CUTOFF,
                        columns: Sequence[str] = ("close", "volume")) -> DataFrame:
    """Merge the batch overwriting only ``columns`` on matched keys."""
    stored, batch = stored_and_batch(spark, root, cutoff)
    path = _stored_table(spark, stored, "bars-upsert-selected")
    merge_into_table(spark, path, _with_market(batch), BAR_TABLE_SCHEMA, BAR_PARTITIONS,
                     lambda cur, b: upsert_selected(cur, b, BAR_KEY, LANDING_ORDER, columns),
                     BAR_SORT)
    return _read_bars(spark, path)


def insert_missing_job(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Insert the first batch row of each key the stored table lacks."""
    stored, batch = stored_and_batch(spark, root, cutoff)
    path = _stored_table(spark, stored, "bars-insert-missing")
    append_to_table(spark, path, _with_market(batch), BAR_TABLE_SCHEMA, BAR_PARTITIONS,
                    lambda cur, b: missing_rows(cur, b, BAR_KEY, LANDING_ORDER), BAR_SORT)
    return _read_bars(spark, path)


def append_strict_job(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Append the batch only if none of its keys is stored or repeated.

    On a collision the table is left as it was, the error (naming one
    offending key) is reported as a warning, and the unchanged table is
    returned.
    """
    stored, batch = stored_and_batch(spark, root, cutoff)
    path = _stored_table(spark, stored, "bars-append-strict")
    rows = _with_market(batch).select(*BAR_TABLE_SCHEMA.names)

    def accepted(current: DataFrame, new: DataFrame) -> DataFrame:
        check_strict_append(current, new, BAR_KEY)
        return new

    try:
        append_to_table(spark, path, rows, BAR_TABLE_SCHEMA, BAR_PARTITIONS, accepted, BAR_SORT)
    except DuplicateKeyError as exc:
        warnings.warn(f"strict append rejected: {exc}", stacklevel=2)
    return _read_bars(spark, path)


def keyed_bar_rows(spark: SparkSession, root: str) -> DataFrame:
    """All keyed bars (latest landing per key) with NaN measures as null."""
    rows = labelled_rows(spark, root)
    return latest_per_key(rows, BAR_KEY, LANDING_ORDER, list(BAR_MEASURES))


def replace_range_job(spark: SparkSession, root: str, freq: str = "weekly",
                      start: str = "2024-07-01", end: str = "2024-12-31") -> DataFrame:
    """Delete ``freq`` rows in ``[start, end]`` and insert recomputed ones.

    The recomputed rows here are the stored feed rows of that range with
    close rounded to one place.  Only the ``freq`` partitions are rewritten.
    """
    bars = keyed_bar_rows(spark, root)
    path = _stored_table(spark, bars, "bars-replace-range")

    def rewrite(current: DataFrame) -> DataFrame:
        in_range = ((F.col("freq") == freq)
                    & F.col("trade_date").between(F.lit(start).cast("date"),
                                                  F.lit(end).cast("date")))
        new_rows = current.where(in_range).withColumn("close", F.round("close", 1))
        return replace_range(current, new_rows, freq, start, end)

    touched = read_table(spark, path, BAR_TABLE_SCHEMA).where(
        (F.col("freq") == freq)
        & F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    replace_table_rows(spark, path, BAR_TABLE_SCHEMA, BAR_PARTITIONS,
                       touched.select(*BAR_PARTITIONS), rewrite, BAR_SORT)
    return _read_bars(spark, path)


def write_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed bars with market, written partitioned by adjust, market, freq and year, read back."""
    path = _stored_table(spark, keyed_bar_rows(spark, root), "bars-partitioned")
    return read_table(spark, path, BAR_TABLE_SCHEMA).select(*BAR_OUTPUT, "market")


def audit_stamps(rows: DataFrame, keys: Sequence[str] = BAR_KEY,
                 run_col: str = "landed_at") -> DataFrame:
    """created_at and updated_at per key when each distinct ``run_col`` is one merge run.

    Applying runs in order, a key is created by the first run that carries
    it and updated by every later one, so the stamps are the least and
    greatest run time of the key's rows: one grouped aggregate, not a loop
    over runs.
    """
    return rows.groupBy(*keys).agg(F.min(run_col).alias("created_at"),
                                   F.max(run_col).alias("updated_at"))


def stamp_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit stamps of every key when each landing time is one merge run."""
    return audit_stamps(labelled_rows(spark, root))


def incremental_delta(batch: DataFrame, latest: DataFrame, start: str = "2005-01-04",
                      force: bool = False) -> DataFrame:
    """Batch rows at or after their symbol's latest stored date (inclusive).

    Symbols without history start at ``start``; ``force`` keeps every batch
    row from ``start`` on, so restated history is reloaded.  ``latest`` has
    one row per symbol, so the left join never multiplies batch rows; adaptive
    execution broadcasts it once the aggregate's measured size allows.
    """
    floor = F.lit(start).cast("date")
    if force:
        return batch.where(F.col("trade_date") >= floor)
    latest = latest.select("symbol", F.col("latest").alias("_latest"))
    joined = batch.join(latest, "symbol", "left")
    return (joined.where(F.col("trade_date") >= F.coalesce(F.col("_latest"), floor))
            .drop("_latest"))


def incremental_delta_job(spark: SparkSession, root: str, cutoff: str = CUTOFF,
                          start: str = "2005-01-04", force: bool = False) -> DataFrame:
    """Daily backward-adjusted batch rows from each symbol's latest stored date."""
    rows = labelled_rows(spark, root).where((F.col("freq") == "daily")
                                            & (F.col("adjust") == "hfq"))
    cut = F.lit(cutoff).cast("timestamp")
    stored = rows.where(F.col("landed_at") < cut)
    batch = rows.where(F.col("landed_at") >= cut)
    latest = stored.groupBy("symbol").agg(F.max("trade_date").alias("latest"))
    return (incremental_delta(batch, latest, start, force)
            .select("symbol", "trade_date", "batch_id", "line_no", "close"))


def load_report(universe: DataFrame, batch: DataFrame, history: DataFrame) -> DataFrame:
    """Per (freq, adjust) of the batch: universe size, symbols loaded and
    succeeded (loaded or already holding history), and batch rows loaded.

    Everything is a grouped count over symbol-level tables; the universe
    count is a one-row aggregate attached by a broadcast join.
    """
    u = universe.select("symbol").distinct()
    size = u.agg(F.count(F.lit(1)).alias("symbols"))
    per_symbol = (batch.join(u, "symbol", "left_semi").groupBy("freq", "adjust", "symbol")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    hist = (history.join(u, "symbol", "left_semi").select("freq", "adjust", "symbol")
            .distinct().withColumn("_hist", F.lit(True)))
    groups = batch.select("freq", "adjust").distinct()
    loaded = per_symbol.groupBy("freq", "adjust").agg(
        F.count(F.lit(1)).alias("loaded"), F.sum("_rows").cast("long").alias("rows"))
    hist_only = (hist.join(per_symbol.select("freq", "adjust", "symbol"),
                           ["freq", "adjust", "symbol"], "left_anti")
                 .groupBy("freq", "adjust").agg(F.count(F.lit(1)).alias("_hist_only")))
    out = join_single_row(groups.join(loaded, ["freq", "adjust"], "left")
                          .join(hist_only, ["freq", "adjust"], "left"), size)
    return out.select("freq", "adjust", F.col("symbols").cast("long").alias("symbols"),
                      F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
                      (F.coalesce("loaded", F.lit(0)) + F.coalesce("_hist_only", F.lit(0)))
                      .cast("long").alias("succeeded"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def load_report_job(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Load counts per (freq, adjust) for the batch landed on or after ``cutoff``."""
    rows = labelled_rows(spark, root).select("symbol", "freq", "adjust", "landed_at")
    cut = F.lit(cutoff).cast("timestamp")
    universe = read_feed(spark, root, "spot_quotes").select("symbol")
    return load_report(universe, rows.where(F.col("landed_at") >= cut),
                       rows.where(F.col("landed_at") < cut))


# ---------------------------------------------------------------------------
# The same results stated in SQL, for an independent check.

_COLS = ", ".join(BAR_OUTPUT)


def _ranked_sql(source: str, direction: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "
            f"trade_date, freq, adjust ORDER BY landed_at {direction}, batch_id {direction}, "
            f"line_no {direction}) AS rn FROM {source}) WHERE rn = 1")


def _split_sql(cutoff: str = CUTOFF) -> str:
    from .bar_jobs import KEYED_BARS_CTE
    return f"""WITH {KEYED_BARS_CTE},
rows_ AS (SELECT * FROM labelled WHERE trade_date IS NOT NULL),
hist AS (SELECT * FROM rows_ WHERE landed_at < TIMESTAMP '{cutoff}'),
bat AS (SELECT * FROM rows_ WHERE landed_at >= TIMESTAMP '{cutoff}'),
stored AS ({_ranked_sql('hist', 'DESC')}),
last_b AS ({_ranked_sql('bat', 'DESC')}),
first_b AS ({_ranked_sql('bat', 'ASC')})
"""


_SAME_KEY = ("x.symbol = y.symbol AND x.trade_date = y.trade_date AND x.freq = y.freq "
             "AND x.adjust = y.adjust")

# Stored bars merged with the batch: batch keys take their last batch row.
UPSERT_SQL = _split_sql() + f"""
SELECT {_COLS} FROM last_b
UNION ALL
SELECT {_COLS} FROM stored x WHERE NOT EXISTS (SELECT 1 FROM last_b y WHERE {_SAME_KEY})
"""

# Stored bars plus the first batch row of each new key.
INSERT_MISSING_SQL = _split_sql() + f"""
SELECT {_COLS} FROM stored
UNION ALL
SELECT {_COLS} FROM first_b y WHERE NOT EXISTS (SELECT 1 FROM stored x WHERE {_SAME_KEY})
"""

# Matched keys take close and volume from the last batch row; new keys take
# the rest from their first batch row.
UPSERT_SELECTED_SQL = _split_sql() + f"""
SELECT x.symbol, x.trade_date, x.freq, x.adjust, x.open,
       CASE WHEN y.symbol IS NULL THEN x.close ELSE y.close END AS close, x.high, x.low,
       CASE WHEN y.symbol IS NULL THEN x.volume ELSE y.volume END AS volume,
       x.amount, x.amplitude, x.pct_change, x.change, x.turnover
FROM stored x LEFT JOIN last_b y ON {_SAME_KEY}
UNION ALL
SELECT f.symbol, f.trade_date, f.freq, f.adjust, f.open, y.close, f.high, f.low, y.volume,
       f.amount, f.amplitude, f.pct_change, f.change, f.turnover
FROM first_b f JOIN last_b y ON f.symbol = y.symbol AND f.trade_date = y.trade_date
     AND f.freq = y.freq AND f.adjust = y.adjust
WHERE NOT EXISTS (SELECT 1 FROM stored x WHERE x.symbol = f.symbol AND x.trade_date = f.trade_date
                  AND x.freq = f.freq AND x.adjust = f.adjust)
"""

# The batch is appended only when no key repeats in it or is already stored.
APPEND_STRICT_SQL = _split_sql() + f"""
SELECT {_COLS} FROM stored
UNION ALL
SELECT {_COLS} FROM bat
WHERE NOT EXISTS (SELECT 1 FROM bat GROUP BY symbol, trade_date, freq, adjust HAVING count(*) > 1)
  AND NOT EXISTS (SELECT 1 FROM bat y JOIN stored x ON {_SAME_KEY})
"""

# Weekly rows of the second half of 2024 replaced by themselves with close
# rounded to one place.
REPLACE_RANGE_SQL = f"""
WITH {{cte}}
SELECT {_COLS} FROM bars
WHERE NOT (freq = 'weekly' AND trade_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31')
UNION ALL
SELECT symbol, trade_date, freq, adjust, open, round(close, 1) AS close, high, low, volume, amount,
       amplitude, pct_change, change, turnover
FROM bars WHERE freq = 'weekly' AND trade_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
"""


def _market_sql(col: str) -> str:
    from .master_jobs import MARKET_CASE_SQL
    return MARKET_CASE_SQL.format(s=col)


def _keyed_sql(body: str) -> str:
    from .bar_jobs import KEYED_BARS_CTE
    return body.replace("{cte}", KEYED_BARS_CTE)


REPLACE_RANGE_SQL = _keyed_sql(REPLACE_RANGE_SQL)

# Keyed bars with market by symbol prefix.
PARTITIONED_BARS_SQL = _keyed_sql(f"""
WITH {{cte}}
SELECT {_COLS}, {_market_sql('symbol')} AS market FROM bars
""")

# First and last landing time of each key.
AUDIT_STAMPS_SQL = _split_sql() + """
SELECT symbol, trade_date, freq, adjust, min(landed_at) AS created_at, max(landed_at) AS updated_at
FROM rows_ GROUP BY symbol, trade_date, freq, adjust
"""

# Daily backward-adjusted batch rows from each symbol's latest stored date.
INCREMENTAL_DELTA_SQL = _split_sql() + """
, latest AS (SELECT symbol, max(trade_date) AS latest FROM hist
             WHERE freq = 'daily' AND adjust = 'hfq' GROUP BY symbol)
SELECT b.symbol, b.trade_date, b.batch_id, b.line_no, b.close
FROM bat b LEFT JOIN latest l ON b.symbol = l.symbol
WHERE b.freq = 'daily' AND b.adjust = 'hfq'
  AND b.trade_date >= coalesce(l.latest, DATE '2005-01-04')
"""

# Load counts per (freq, adjust) of the batch.
LOAD_REPORT_SQL = _split_sql() + """
, u AS (SELECT DISTINCT symbol FROM spot_quotes),
g AS (SELECT DISTINCT freq, adjust FROM bat),
lb AS (SELECT freq, adjust, symbol, count(*) AS n FROM bat WHERE symbol IN (SELECT symbol FROM u)
       GROUP BY ALL),
hs AS (SELECT DISTINCT freq, adjust, symbol FROM hist WHERE symbol IN (SELECT symbol FROM u))
SELECT g.freq, g.adjust, (SELECT count(*) FROM u) AS symbols,
       (SELECT count(*) FROM lb WHERE lb.freq = g.freq AND lb.adjust = g.adjust) AS loaded,
       (SELECT count(*) FROM (SELECT symbol FROM lb WHERE lb.freq = g.freq AND lb.adjust = g.adjust
                              UNION SELECT symbol FROM hs
                              WHERE hs.freq = g.freq AND hs.adjust = g.adjust)) AS succeeded,
       (SELECT coalesce(sum(n), 0) FROM lb WHERE lb.freq = g.freq AND lb.adjust = g.adjust) AS "rows"
FROM g
"""
