"""Loads of landed feeds into keyed tables.

Stock bars, the three daily listing feeds, their period statistics and the
board snapshots are merged into Parquet tables under a target folder.  Every
load is a merge, not an append: rerunning it, or replaying a file that was
already loaded, leaves the table as it was.  Keyed bar tables keep each
row's landing order (landed_at, batch_id, line_no), so the latest landing
wins whatever order files arrive in.  Merges rewrite only the partitions the
batch touches (``sources.tables``).

Each ``*_job`` loads into a fresh folder under the session's checkpoint
folder (or the ``target`` given) and returns the table as read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_end, week_end_friday
from ..functions.codes import classify_market, month_key, nan_to_null
from ..operators.bars import BAR_KEY, LANDING_ORDER, label_feed, latest_per_key, with_real_dates
from ..operators.joins import broadcast_if_small
from ..operators.merge import evolve_union, merge_latest, upsert_selected
from ..operators.rollups import rollup_bars
from ..session import scratch_path
from ..sources.feeds import BAR_MEASURES, FEED_SCHEMAS, read_feed
from ..sources.tables import (merge_into_table, merge_whole_table, overwrite_snapshot,
                              read_table, replace_table_rows, write_table)

# Bar tables are routed by adjust type, market and frequency, then by the
# year of the bar date, so a merge of recent bars rewrites this year's
# partitions rather than the whole history of each route.
BAR_PARTITIONS = ("adjust", "market", "freq", "trade_year")
BAR_SORT = ("symbol", "trade_date")
AUDIT = ("created_at", "updated_at")
_FEED = FEED_SCHEMAS["stock_bar_feed"]
STOCK_BAR_TABLE = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
     T.StructField("freq", T.StringType()), T.StructField("adjust", T.StringType())]
    + [T.StructField(m, _FEED[m].dataType) for m in BAR_MEASURES]
    + [T.StructField("landed_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
       T.StructField("line_no", T.LongType()), T.StructField("created_at", T.TimestampType()),
       T.StructField("updated_at", T.TimestampType()), T.StructField("market", T.StringType()),
       T.StructField("trade_year", T.StringType())])
STOCK_BAR_OUTPUT = (*BAR_KEY, *BAR_MEASURES, "market", *AUDIT)


def landed_bars(feed: DataFrame) -> DataFrame:
    """Real-dated landed bar rows with labels, NaN measures as null and landing order."""
    rows = label_feed(with_real_dates(feed))
    for m in BAR_MEASURES:
        if m != "volume":
            rows = rows.withColumn(m, nan_to_null(m))
    return rows.select(*BAR_KEY, *BAR_MEASURES, *LANDING_ORDER)


def with_bar_partitions(rows: DataFrame, master: DataFrame | None) -> DataFrame:
    """Add each row's market and bar year, the partition keys of bar tables.

    The market is the master's, else the symbol-prefix rule.  The master
    holds one row per listed security, so it is joined by symbol (broadcast
    once its size is checked); delisted symbols absent from it fall back to
    the prefix rule, which the master itself follows.
    """
    fallback = classify_market("symbol")
    if master is None:
        out = rows.withColumn("market", fallback)
    else:
        markets = broadcast_if_small(
            master.select("symbol", F.col("market").alias("_master_market"))
            .dropDuplicates(["symbol"]))
        out = (rows.join(markets, "symbol", "left")
               .withColumn("market", F.coalesce(F.col("_master_market"), fallback))
               .drop("_master_market"))
    return out.withColumn("trade_year", F.date_format("trade_date", "yyyy"))


def load_stock_bars(spark: SparkSession, feed: DataFrame, master: DataFrame | None,
                    target: str) -> DataFrame:
    """Merge landed bar rows into the keyed stock bar table at ``target``.

    Rows with a missing or impossible date are dropped.  Per key the latest
    landing wins against the batch and the stored row alike; ``created_at``
    is the key's first landing and ``updated_at`` the kept row's landing.
    The table is partitioned by adjust, market, freq and year.
    """
    batch = with_bar_partitions(landed_bars(feed), master)
    columns = [c for c in STOCK_BAR_TABLE.names if c not in (*LANDING_ORDER, *AUDIT)]
    merge_into_table(spark, target, batch, STOCK_BAR_TABLE, BAR_PARTITIONS,
                     lambda cur, b: merge_latest(cur, b, BAR_KEY, LANDING_ORDER, columns),
                     BAR_SORT)
    return read_table(spark, target, STOCK_BAR_TABLE)


def load_stock_bars_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every landed stock bar in the keyed bar table, market from the spot universe."""
    target = target or scratch_path(spark, "stock-bars")
    master = read_feed(spark, root, "spot_quotes").select(
        "symbol", classify_market("symbol").alias("market"))
    table = load_stock_bars(spark, read_feed(spark, root, "stock_bar_feed"), master, target)
    return table.select(*STOCK_BAR_OUTPUT)


def _is_period_end(as_of: str, freq: str) -> bool:
    day = dt.date.fromisoformat(as_of)
    if freq == "weekly":
        return day.weekday() == 4
    return (day + dt.timedelta(days=1)).month != day.month


def _window_start(as_of: str, days: int, freq: str) -> dt.date:
    """First day of the period holding ``as_of - days``, so no bucket is cut."""
    cut = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    if freq == "weekly":
        return cut - dt.timedelta(days=(cut.weekday() - 5) % 7)
    return cut.replace(day=1)


REFRESH_LOOKBACK = {"weekly": 90, "monthly": 180}


def refresh_bars(spark: SparkSession, feed: DataFrame, master: DataFrame | None, target: str,
                 as_of: str, lookback: dict[str, int] | None = None,
                 force: bool = False) -> DataFrame:
    """The daily refresh of the stock bar table at ``target``.

    Daily bars are merged as landed.  For weeks and months, a refresh on a
    period end (Friday, a month's last day) takes the feed's own weekly or
    monthly bars; any other day rebuilds the bars of the last 90 (weekly)
    or 180 (monthly) days from the stored daily bars, the window widened back
    to a whole period so no stored bar is replaced by a partial one.
    A rebuilt bar replaces the stored bar of its symbol, adjust type and period,
    whatever day that is dated; stored bars without daily rows stay.  A feed bar
    in turn replaces the rebuilt bar of its period, whenever the two landed.  Rebuilt bars carry the
    latest landing of their daily rows as their stamps.  ``force`` takes the
    feed's weekly and monthly bars whatever the day.  Every landed row is
    merged by landing order, so restated history is always picked up.
    """
    lookback = {**REFRESH_LOOKBACK, **(lookback or {})}
    rows = with_bar_partitions(landed_bars(feed), master)
    columns = [c for c in STOCK_BAR_TABLE.names if c not in (*LANDING_ORDER, *AUDIT)]

    def merge_landed(stored: DataFrame, batch: DataFrame) -> DataFrame:
        given_way = stored.where("batch_id IS NULL").join(batch.select(*BAR_KEY), list(BAR_KEY), "left_anti")
        return merge_latest(stored.where("batch_id IS NOT NULL").unionByName(given_way), batch, BAR_KEY,
                            LANDING_ORDER, columns)

    def merge(batch: DataFrame) -> None:
        merge_into_table(spark, target, batch, STOCK_BAR_TABLE, BAR_PARTITIONS, merge_landed, BAR_SORT)

    merge(rows.where(F.col("freq") == "daily"))
    for freq, label in (("weekly", week_end_friday), ("monthly", month_end)):
        if force or _is_period_end(as_of, freq):
            merge(rows.where(F.col("freq") == freq))
            stored = read_table(spark, target, STOCK_BAR_TABLE).where(F.col("freq") == freq)
            bucket = ("symbol", "adjust", label("trade_date").alias("bucket"))
            landed = stored.where("batch_id IS NOT NULL").select(*bucket).distinct()
            rebuilt = stored.where("batch_id IS NULL")
            stale = rebuilt.select(*BAR_KEY, *BAR_PARTITIONS[3:], "market", *bucket[2:]).join(
                landed, ["symbol", "adjust", "bucket"], "left_semi").checkpoint()
            if not stale.isEmpty():
                replace_table_rows(spark, target, STOCK_BAR_TABLE, BAR_PARTITIONS,
                                   stale.select(*BAR_PARTITIONS).distinct(),
                                   lambda cur, gone=stale: cur.join(gone.select(*BAR_KEY), list(BAR_KEY), "left_anti"),
                                   BAR_SORT)
            continue
        start = F.lit(_window_start(as_of, lookback[freq], freq).isoformat()).cast("date")
        end = F.lit(as_of).cast("date")
        daily = (read_table(spark, target, STOCK_BAR_TABLE)
                 .where((F.col("freq") == "daily") & F.col("trade_date").between(start, end)))
        rebuilt = rollup_bars(daily, label, freq, ("symbol", "adjust", "market"),
                              extra=[F.max("updated_at").alias("landed_at")])
        rebuilt = (rebuilt.withColumn("trade_year", F.date_format("trade_date", "yyyy"))
                   .withColumn("batch_id", F.lit(None).cast("long"))
                   .withColumn("line_no", F.lit(None).cast("long"))
                   .withColumn("created_at", F.col("landed_at"))
                   .withColumn("updated_at", F.col("landed_at")))
        lo, hi = label(start), label(end)

        renewed = rebuilt.select("symbol", "adjust", "freq", F.col("trade_date").alias("bucket"))

        def rewrite(current: DataFrame, rebuilt=rebuilt, renewed=renewed, label=label) -> DataFrame:
            kept = (current.withColumn("bucket", label("trade_date"))
                    .join(renewed, ["symbol", "adjust", "freq", "bucket"], "left_anti"))
            return (kept.select(*STOCK_BAR_TABLE.names)
                    .unionByName(rebuilt.select(*STOCK_BAR_TABLE.names)))

        touched = (read_table(spark, target, STOCK_BAR_TABLE)
                   .where((F.col("freq") == freq) & F.col("trade_date").between(lo, hi))
                   .select(*BAR_PARTITIONS)
                   .unionByName(rebuilt.select(*BAR_PARTITIONS)).distinct())
        replace_table_rows(spark, target, STOCK_BAR_TABLE, BAR_PARTITIONS, touched, rewrite,
                           BAR_SORT)
    return read_table(spark, target, STOCK_BAR_TABLE)


def refresh_bars_job(spark: SparkSession, root: str, as_of: str = "2024-12-31",
                     target: str | None = None) -> DataFrame:
    """The bar table after a daily refresh on ``as_of`` from every landed bar."""
    target = target or scratch_path(spark, "refreshed-stock-bars")
    master = read_feed(spark, root, "spot_quotes").select(
        "symbol", classify_market("symbol").alias("market"))
    feed = read_feed(spark, root, "stock_bar_feed")
    return refresh_bars(spark, feed, master, target, as_of).select(*STOCK_BAR_OUTPUT)


# ---------------------------------------------------------------------------
# Daily listing feeds: one row per key, partitioned by month.

LISTING_KEY = ("symbol", "trade_date")
BRANCH_KEY = ("branch", "trade_date")


def in_range(df: DataFrame, start: str | None, end: str | None,
             date_col: str = "trade_date") -> DataFrame:
    """Rows with ``start <= date <= end``; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
    return df


def collapse_daily(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with its month key.

    The feeds give no order between rows of one key; the kept row is the
    greatest by all its other columns, so the choice is repeatable.
    """
    others = [c for c in rows.columns if c not in keys]
    kept = latest_per_key(rows, keys, others, others)
    return kept.select(*rows.columns).withColumn("year_month", month_key("trade_date"))


def load_daily_table(spark: SparkSession, rows: DataFrame, keys: Sequence[str],
                     target: str) -> DataFrame:
    """Upsert collapsed daily rows into ``target``, partitioned by ``year_month``.

    Only the months the batch touches are read and rewritten.
    """
    batch = collapse_daily(rows, keys)
    schema = batch.schema
    merge_into_table(spark, target, batch, schema, ("year_month",),
                     lambda cur, b: evolve_union(cur, b, keys))
    return read_table(spark, target, schema)


def load_listing_detail_job(spark: SparkSession, root: str, start: str | None = None,
                            end: str | None = None, target: str | None = None) -> DataFrame:
    """List appearances of a date range, one row per stock-day, with month keys."""
    target = target or scratch_path(spark, "listing-detail")
    rows = in_range(read_feed(spark, root, "listing_feed"), start, end)
    table = load_daily_table(spark, rows, LISTING_KEY, target)
    return table.select("symbol", "trade_date", "name", "reason", "ret_1", "ret_2", "ret_5",
                        "ret_10", "year_month")


def load_institution_daily_job(spark: SparkSession, root: str, start: str | None = None,
                               end: str | None = None, target: str | None = None) -> DataFrame:
    """Institutional trading of a date range, one row per stock-day, with month keys."""
    target = target or scratch_path(spark, "institution-daily")
    rows = in_range(read_feed(spark, root, "institution_feed"), start, end)
    table = load_daily_table(spark, rows, LISTING_KEY, target)
    return table.select("symbol", "trade_date", "name", "buy_amount", "sell_amount",
                        "net_amount", "buyer_count", "seller_count", "year_month")


def load_branch_daily_job(spark: SparkSession, root: str, start: str | None = None,
                          end: str | None = None, target: str | None = None) -> DataFrame:
    """Brokerage-branch activity of a date range, one row per branch-day, with month keys."""
    target = target or scratch_path(spark, "branch-daily")
    rows = in_range(read_feed(spark, root, "branch_feed"), start, end)
    table = load_daily_table(spark, rows, BRANCH_KEY, target)
    return table.select("branch", "trade_date", "buy_amount", "sell_amount", "net_amount",
                        "stocks_bought", "stocks_sold", "year_month")


# ---------------------------------------------------------------------------
# Period statistics: 1, 3, 6 and 12 months to a report date.

PERIODS = (("1m", 1), ("3m", 3), ("6m", 6), ("1y", 12))


def with_periods(rows: DataFrame, as_of: str, date_col: str = "trade_date") -> DataFrame:
    """Each row once per period holding it: ``(as_of - n months, as_of]``.

    One scan of the longest period, pushed to the Parquet reader; a row of
    the last month belongs to all four periods, so rows grow at most
    fourfold and every statistic is one grouped aggregate over
    (key, period) instead of four scans.
    """
    end = F.lit(as_of).cast("date")
    d = F.col(date_col)
    longest = max(m for _, m in PERIODS)
    labels = [F.when(d > F.add_months(end, -m), F.lit(label)) for label, m in PERIODS]
    return (rows.where((d <= end) & (d > F.add_months(end, -longest)))
            .withColumn("period", F.explode(F.filter(F.array(*labels), lambda x: x.isNotNull()))))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def listing_period_stats(listings: DataFrame, as_of: str) -> DataFrame:
    """Per (symbol, period): listings, gains, losses, next-day return sum and mean, last date."""
    return (with_periods(listings, as_of).groupBy("symbol", "period")
            .agg(F.count(F.lit(1)).alias("listings"),
                 _count_if(F.col("pct_change") > 0).alias("listing_gain"),
                 _count_if(F.col("pct_change") < 0).alias("listing_loss"),
                 F.sum("ret_1").alias("total_gain"),
                 F.avg("ret_1").alias("avg_gain"),
                 F.max("trade_date").alias("last_listed")))


def institution_period_stats(inst: DataFrame, as_of: str) -> DataFrame:
    """Per (symbol, period): days with buyers and sellers, their amounts, net, last date."""
    return (with_periods(inst, as_of).groupBy("symbol", "period")
            .agg(_count_if(F.col("buyer_count") > 0).alias("buy_count"),
                 F.sum("buy_amount").alias("buy_amount"),
                 _count_if(F.col("seller_count") > 0).alias("sell_count"),
                 F.sum("sell_amount").alias("sell_amount"),
                 F.sum("net_amount").alias("net_amount"),
                 F.max("trade_date").alias("last_listed")))


def branch_period_ranking(branches: DataFrame, as_of: str) -> DataFrame:
    """Per (branch, period): days listed, amounts, stocks bought and sold, net."""
    return (with_periods(branches, as_of).groupBy("branch", "period")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.sum("buy_amount").alias("buy_amount"),
                 F.sum("sell_amount").alias("sell_amount"),
                 F.sum("stocks_bought").cast("long").alias("buy_count"),
                 F.sum("stocks_sold").cast("long").alias("sell_count"),
                 F.sum("net_amount").alias("net_amount")))


def branch_period_stats(seats: DataFrame, as_of: str) -> DataFrame:
    """Per (branch, period) over the top-five seats: stock-days, buy and sell totals, net.

    The shared institutional seat holds a large share of all seats; the
    distinct count is planned by Spark as a two-level aggregate (first on
    branch, period, symbol, day), so that seat's rows are spread before
    they are combined.
    """
    return (with_periods(seats, as_of).groupBy("branch", "period")
            .agg(F.countDistinct("symbol", "trade_date").alias("listings"),
                 F.sum("buy_amount").alias("total_buy"),
                 _count_if(F.col("buy_amount") > 0).alias("buy_count"),
                 F.sum("sell_amount").alias("total_sell"),
                 _count_if(F.col("sell_amount") > 0).alias("sell_count"),
                 F.sum("net_amount").alias("net_amount")))


def load_period_stats(spark: SparkSession, stats: DataFrame, keys: Sequence[str],
                      target: str, run_ts: Column | None = None) -> DataFrame:
    """Upsert period statistics keyed by ``keys`` into ``target``.

    On a key match only the statistic columns and ``updated_at`` change;
    ``created_at`` is set when the key is first loaded.  Partitioned by
    period, so each period is rewritten on its own.
    """
    ts = run_ts if run_ts is not None else F.current_timestamp()
    values = [c for c in stats.columns if c not in keys]
    batch = (stats.withColumn("created_at", ts).withColumn("updated_at", ts)
             .withColumn("_seq", F.lit(0)))
    schema = T.StructType([f for f in batch.schema.fields if f.name != "_seq"])
    merge_into_table(spark, target, batch, schema, ("period",),
                     lambda cur, b: upsert_selected(cur, b, keys, ("_seq",),
                                                    [*values, "updated_at"]))
    return read_table(spark, target, schema)


AS_OF = "2024-12-31"


def load_stock_listing_stats_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                                 target: str | None = None) -> DataFrame:
    """Per-stock listing statistics of the four periods to ``as_of``."""
    target = target or scratch_path(spark, "stock-listing-stats")
    listings = read_feed(spark, root, "listing_feed").select("symbol", "trade_date", "pct_change",
                                                             "ret_1")
    table = load_period_stats(spark, listing_period_stats(listings, as_of), ("symbol", "period"),
                              target)
    return table.select("symbol", "period", "listings", "listing_gain", "listing_loss",
                        "total_gain", "avg_gain", "last_listed")


def load_institution_stats_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                               target: str | None = None) -> DataFrame:
    """Per-stock institutional statistics of the four periods to ``as_of``."""
    target = target or scratch_path(spark, "institution-stats")
    inst = read_feed(spark, root, "institution_feed").select(
        "symbol", "trade_date", "buyer_count", "seller_count", "buy_amount", "sell_amount",
        "net_amount")
    table = load_period_stats(spark, institution_period_stats(inst, as_of), ("symbol", "period"),
                              target)
    return table.select("symbol", "period", "buy_count", "buy_amount", "sell_count",
                        "sell_amount", "net_amount", "last_listed")


def load_branch_ranking_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                            target: str | None = None) -> DataFrame:
    """Brokerage-branch ranking of the four periods to ``as_of``."""
    target = target or scratch_path(spark, "branch-ranking")
    branches = read_feed(spark, root, "branch_feed").select(
        "branch", "trade_date", "buy_amount", "sell_amount", "stocks_bought", "stocks_sold",
        "net_amount")
    table = load_period_stats(spark, branch_period_ranking(branches, as_of), ("branch", "period"),
                              target)
    return table.select("branch", "period", "listings", "buy_amount", "sell_amount", "buy_count",
                        "sell_count", "net_amount")


def load_branch_stats_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                          target: str | None = None) -> DataFrame:
    """Brokerage-branch seat totals of the four periods to ``as_of``."""
    target = target or scratch_path(spark, "branch-stats")
    seats = read_feed(spark, root, "seat_feed").select(
        "branch", "symbol", "trade_date", "buy_amount", "sell_amount", "net_amount")
    table = load_period_stats(spark, branch_period_stats(seats, as_of), ("branch", "period"),
                              target)
    return table.select("branch", "period", "listings", "total_buy", "buy_count", "total_sell",
                        "sell_count", "net_amount")


def _row_count(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")


def refresh_listings_job(spark: SparkSession, root: str, start: str | None = None,
                         end: str | None = None, as_of: str = AS_OF,
                         target: str | None = None) -> DataFrame:
    """Load the three daily listing feeds for a range, then all period statistics.

    Returns one row per loaded table with its row count, computed from the
    tables as written.
    """
    base = (target or scratch_path(spark, "listings")).rstrip("/")
    loads = [
        ("listing_detail", load_listing_detail_job(spark, root, start, end,
                                                   f"{base}/listing_detail")),
        ("institution_daily", load_institution_daily_job(spark, root, start, end,
                                                         f"{base}/institution_daily")),
        ("branch_daily", load_branch_daily_job(spark, root, start, end, f"{base}/branch_daily")),
        ("stock_listing_stats", load_stock_listing_stats_job(spark, root, as_of,
                                                             f"{base}/stock_listing_stats")),
        ("institution_stats", load_institution_stats_job(spark, root, as_of,
                                                         f"{base}/institution_stats")),
        ("branch_ranking", load_branch_ranking_job(spark, root, as_of, f"{base}/branch_ranking")),
        ("branch_stats", load_branch_stats_job(spark, root, as_of, f"{base}/branch_stats")),
    ]
    out = None
    for name, table in loads:
        counted = _row_count(spark, name, table)
        out = counted if out is None else out.unionByName(counted)
    return out


# ---------------------------------------------------------------------------
# Board snapshots: industry and concept boards in two tables.

BOARD_OUTPUT = ("board_code", "board_kind", "board_name", "board_rank", "last_price",
                "pct_change", "total_cap", "turnover", "up_count", "down_count", "leader_name")
BOARD_KINDS = ("industry", "concept")


def load_boards(spark: SparkSession, boards: DataFrame, base: str) -> DataFrame:
    """Upsert a board snapshot into one table per kind under ``base``.

    A board absent from a later snapshot stays; new feed columns are added
    to the tables (older rows read null in them).  Returns the union of the
    two tables.
    """
    base = base.rstrip("/")
    out = None
    for kind in BOARD_KINDS:
        path = f"{base}/{kind}_boards"
        rows = boards.where(F.col("board_kind") == kind)
        merge_whole_table(spark, path, rows, lambda cur, b: evolve_union(cur, b, ["board_code"]))
        table = spark.read.option("mergeSchema", "true").parquet(path)
        out = table if out is None else out.unionByName(table, allowMissingColumns=True)
    return out


def load_boards_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The industry and concept board tables loaded from the board snapshot."""
    base = target or scratch_path(spark, "boards")
    return load_boards(spark, read_feed(spark, root, "board_feed"), base).select(*BOARD_OUTPUT)


# ---------------------------------------------------------------------------
# Snapshots, schema evolution and staged text files.

def replace_snapshot(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` with ``snapshot`` (NaN stored as null)."""
    clean = snapshot.select(*[nan_to_null(f.name).alias(f.name)
                              if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
                              for f in snapshot.schema.fields])
    overwrite_snapshot(clean, path)
    return spark.read.parquet(path)


def evolve_table(spark: SparkSession, path: str, batch: DataFrame,
                 keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` by ``keys`` into the table at ``path``, adding its new columns.

    Matched and new keys take the batch row; other rows keep theirs and read
    null in the added columns.
    """
    merge_whole_table(spark, path, batch, lambda cur, b: evolve_union(cur, b, keys))
    return spark.read.option("mergeSchema", "true").parquet(path)


STAGED_FREQS = ("daily", "weekly", "monthly")
STAGED_ADJUSTS = ("qfq", "hfq", "none")
STAGED_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.StringType()),
     T.StructField("freq", T.StringType()), T.StructField("adjust", T.StringType())]
    + [T.StructField(m, _FEED[m].dataType) for m in BAR_MEASURES]
    + [T.StructField(c, _FEED[c].dataType) for c in ("batch_id", "line_no", "landed_at")])


def read_staged_bars(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated bar files with ``\\N`` for null, read with a fixed schema."""
    return (spark.read.schema(STAGED_SCHEMA).option("sep", "\t").option("header", "false")
            .option("nullValue", "\\N").option("mode", "FAILFAST").csv(path))


def staged_bulk_load(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """Upsert staged bar rows whose frequency and adjust type are known.

    Rows with another frequency or adjust label, or without a real date,
    are skipped.  Market comes from the symbol prefix; per key the latest
    landing wins, as in the stock bar load.
    """
    known = staged.where(F.col("freq").isin(*STAGED_FREQS) & F.col("adjust").isin(*STAGED_ADJUSTS))
    rows = with_real_dates(known)
    for m in BAR_MEASURES:
        if m != "volume":
            rows = rows.withColumn(m, nan_to_null(m))
    batch = with_bar_partitions(rows.select(*BAR_KEY, *BAR_MEASURES, *LANDING_ORDER), None)
    columns = [c for c in STOCK_BAR_TABLE.names if c not in (*LANDING_ORDER, *AUDIT)]
    merge_into_table(spark, target, batch, STOCK_BAR_TABLE, BAR_PARTITIONS,
                     lambda cur, b: merge_latest(cur, b, BAR_KEY, LANDING_ORDER, columns),
                     BAR_SORT)
    return read_table(spark, target, STOCK_BAR_TABLE).select(*BAR_KEY, *BAR_MEASURES, "market")


# ---------------------------------------------------------------------------
# Holder-cost (chip) distribution.

CHIP_KEY = ("symbol", "trade_date")


def load_chip_distribution(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Replace the chip distribution table at ``target`` with the landed rows of every symbol.

    Downloads overlap: each (symbol, trade_date) keeps its latest landing, also
    one whose measures are missing.  Symbols that are no longer listed keep their
    rows.  The table is replaced whole, partitioned by month of trade date, with
    NaN stored as null.
    """
    clean = feed.select(*[nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType)
                          else F.col(f.name) for f in feed.schema.fields])
    rows = latest_per_key(clean, CHIP_KEY, ("landed_at",)).withColumn("year_month", month_key("trade_date"))
    write_table(rows, target, ("year_month",), mode="overwrite", static=True, sort_by=CHIP_KEY)
    return read_table(spark, target, rows.schema).drop("year_month")


def load_chip_distribution_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The holder-cost distribution of every symbol and day, from its latest download."""
    return load_chip_distribution(spark, read_feed(spark, root, "chip_distribution_feed"),
                                  target or scratch_path(spark, "chip-distribution"))


# ---------------------------------------------------------------------------
# The same results in SQL.

def _market_case(col: str) -> str:
    from .master_jobs import MARKET_CASE_SQL
    return MARKET_CASE_SQL.format(s=col)


def _keyed_cte() -> str:
    from .bar_jobs import KEYED_BARS_CTE
    return KEYED_BARS_CTE


# Keyed stock bars with market by prefix, first landing and kept landing.
STOCK_BARS_SQL = f"""
WITH {_keyed_cte()},
firsts AS (SELECT symbol, trade_date, freq, adjust, min(landed_at) AS created_at
           FROM labelled WHERE trade_date IS NOT NULL GROUP BY ALL)
SELECT symbol, trade_date, freq, adjust, {", ".join(BAR_MEASURES)},
       {_market_case('symbol')} AS market, created_at, landed_at AS updated_at
FROM bars JOIN firsts USING (symbol, trade_date, freq, adjust)
"""


def _collapsed_daily_sql(table: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    others = [c for c in FEED_SCHEMAS[table].names if c not in keys]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    part = ", ".join(keys)
    return f"""
SELECT {", ".join(columns)}, strftime(trade_date, '%Y%m') AS year_month FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn FROM {table}
) WHERE rn = 1
"""


# One row per stock-day of the list feed with its month key.
LISTING_DETAIL_SQL = _collapsed_daily_sql(
    "listing_feed", LISTING_KEY,
    ("symbol", "trade_date", "name", "reason", "ret_1", "ret_2", "ret_5", "ret_10"))
# One row per stock-day of institutional trading with its month key.
INSTITUTION_DAILY_SQL = _collapsed_daily_sql(
    "institution_feed", LISTING_KEY,
    ("symbol", "trade_date", "name", "buy_amount", "sell_amount", "net_amount", "buyer_count",
     "seller_count"))
# One row per branch-day with its month key.
BRANCH_DAILY_SQL = _collapsed_daily_sql(
    "branch_feed", BRANCH_KEY,
    ("branch", "trade_date", "buy_amount", "sell_amount", "net_amount", "stocks_bought",
     "stocks_sold"))


def _periods_sql(table: str, as_of: str = AS_OF) -> str:
    parts = [f"SELECT '{label}' AS period, * FROM {table} WHERE trade_date <= DATE '{as_of}' "
             f"AND trade_date > DATE '{as_of}' - INTERVAL {months} MONTH"
             for label, months in PERIODS]
    return "(" + "\nUNION ALL\n".join(parts) + ")"


# Listing statistics per stock and period.
STOCK_LISTING_STATS_SQL = f"""
SELECT symbol, period, count(*) AS listings, count(*) FILTER (WHERE pct_change > 0) AS listing_gain,
       count(*) FILTER (WHERE pct_change < 0) AS listing_loss, sum(ret_1) AS total_gain,
       avg(ret_1) AS avg_gain, max(trade_date) AS last_listed
FROM {_periods_sql('listing_feed')} GROUP BY symbol, period
"""

# Institutional statistics per stock and period.
INSTITUTION_STATS_SQL = f"""
SELECT symbol, period, count(*) FILTER (WHERE buyer_count > 0) AS buy_count,
       sum(buy_amount) AS buy_amount, count(*) FILTER (WHERE seller_count > 0) AS sell_count,
       sum(sell_amount) AS sell_amount, sum(net_amount) AS net_amount, max(trade_date) AS last_listed
FROM {_periods_sql('institution_feed')} GROUP BY symbol, period
"""

# Branch ranking per branch and period.
BRANCH_RANKING_SQL = f"""
SELECT branch, period, count(*) AS listings, sum(buy_amount) AS buy_amount,
       sum(sell_amount) AS sell_amount, CAST(sum(stocks_bought) AS BIGINT) AS buy_count,
       CAST(sum(stocks_sold) AS BIGINT) AS sell_count, sum(net_amount) AS net_amount
FROM {_periods_sql('branch_feed')} GROUP BY branch, period
"""

# Seat totals per branch and period.
BRANCH_STATS_SQL = f"""
SELECT branch, period, count(DISTINCT (symbol, trade_date)) AS listings,
       sum(buy_amount) AS total_buy, count(*) FILTER (WHERE buy_amount > 0) AS buy_count,
       sum(sell_amount) AS total_sell, count(*) FILTER (WHERE sell_amount > 0) AS sell_count,
       sum(net_amount) AS net_amount
FROM {_periods_sql('seat_feed')} GROUP BY branch, period
"""

# Every board of the snapshot.
BOARDS_SQL = f"SELECT {', '.join(BOARD_OUTPUT)} FROM board_feed"


def _refresh_bars_sql() -> str:
    from .bar_jobs import KEYED_BARS_CTE
    market = _market_case("symbol")
    measures = ", ".join(BAR_MEASURES)
    return f"""
WITH {KEYED_BARS_CTE},
firsts AS (SELECT symbol, trade_date, freq, adjust, min(landed_at) AS created_at
           FROM labelled WHERE trade_date IS NOT NULL GROUP BY ALL),
kept AS (SELECT bars.*, firsts.created_at, bars.landed_at AS updated_at
         FROM bars JOIN firsts USING (symbol, trade_date, freq, adjust)),
b AS (SELECT *, CAST(trade_date + CAST((12 - dayofweek(trade_date)) % 7 AS INTEGER) AS DATE) AS bucket
      FROM kept WHERE freq = 'daily'
        AND trade_date BETWEEN DATE '2024-09-28' AND DATE '2024-12-31'),
agg AS (
    SELECT symbol, adjust, bucket AS trade_date,
           arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open,
           arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close,
           max(high) AS high, min(low) AS low,
           CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
           coalesce(sum(amount), 0.0) AS amount,
           round_even(coalesce(sum(turnover), 0.0) * 100, 0) / 100 AS turnover,
           max(updated_at) AS stamp
    FROM b GROUP BY symbol, adjust, bucket
)
SELECT symbol, trade_date, freq, adjust, {measures}, {market} AS market, created_at, updated_at
FROM kept WHERE freq IN ('daily', 'monthly')
UNION ALL
SELECT symbol, trade_date, 'weekly' AS freq, adjust, open, close, high, low, volume, amount,
       round_even((high - low) / nullif(open, 0) * 100 * 100, 0) / 100 AS amplitude,
       round_even((close - open) / nullif(open, 0) * 100 * 100, 0) / 100 AS pct_change,
       round_even((close - open) * 100, 0) / 100 AS change, turnover,
       {market} AS market, stamp AS created_at, stamp AS updated_at
FROM agg
WHERE open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
"""


# The bar table after a refresh on 2024-12-31, a month end but not a Friday:
# daily and feed monthly bars as kept, weekly bars rebuilt from the daily bars
# from the Saturday starting the week that holds 2024-12-31 minus 90 days.
REFRESH_BARS_SQL = _refresh_bars_sql()


# Latest download of each symbol and day, NaN as null.
CHIP_DISTRIBUTION_SQL = f"""
SELECT symbol, trade_date, {", ".join(
    f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
    for f in FEED_SCHEMAS["chip_distribution_feed"] if f.dataType == T.DoubleType())}, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC) AS rn
      FROM chip_distribution_feed)
WHERE rn = 1
"""


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS \"table\", count(*) AS \"rows\" FROM ({sql})"


# Row counts of the seven listing tables after a refresh over the whole feed.
REFRESH_LISTINGS_SQL = "\nUNION ALL\n".join([
    _count_sql("listing_detail", LISTING_DETAIL_SQL),
    _count_sql("institution_daily", INSTITUTION_DAILY_SQL),
    _count_sql("branch_daily", BRANCH_DAILY_SQL),
    _count_sql("stock_listing_stats", STOCK_LISTING_STATS_SQL),
    _count_sql("institution_stats", INSTITUTION_STATS_SQL),
    _count_sql("branch_ranking", BRANCH_RANKING_SQL),
    _count_sql("branch_stats", BRANCH_STATS_SQL),
])
