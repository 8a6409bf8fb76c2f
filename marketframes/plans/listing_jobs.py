"""Listing report jobs over the landed list, institution and branch feeds.

Each job reads only the columns it needs; the look-back window is a plain
date predicate, pushed into the Parquet scan.  The SQL constants state the
same reports for an independent check in DuckDB.  Where several list rows
of one stock-day collapse to one, the SQL keeps the same row as the jobs
(the greatest by name, then reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import classify_market, classify_size, month_key
from ..operators.listings import (active_branches, branch_partners, branch_track_record, hot_stocks, institution_behavior,
                                  listing_summary, lookback_filter, post_listing_performance,
                                  stock_selection)
from ..operators.master import attach_industry
from ..sources.feeds import read_feed
from .bar_jobs import KEYED_BARS_CTE, daily_bars

AS_OF = "2024-12-31"


def _window_sql(table: str, days: int, as_of: str = AS_OF) -> str:
    return (f"SELECT * FROM {table} WHERE trade_date BETWEEN DATE '{as_of}' - INTERVAL {days} DAY "
            f"AND DATE '{as_of}'")


def _collapsed_sql(days: int, as_of: str = AS_OF) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY name DESC, reason DESC) AS rn
    FROM ({_window_sql('listing_feed', days, as_of)})
) WHERE rn = 1"""


def hot_stocks_job(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30,
                   min_count: int = 2) -> DataFrame:
    """Most often listed stocks of the window with mean post-listing returns."""
    listings = read_feed(spark, root, "listing_feed").select(
        "symbol", "name", "trade_date", "reason", "ret_1", "ret_2", "ret_5", "ret_10")
    return hot_stocks(listings, as_of, days, min_count)


# Stocks listed at least twice in the 30 days to the report date, with mean returns.
HOT_STOCKS_SQL = f"""
SELECT symbol, name, count(*) AS listings, avg(ret_1) AS avg_ret_1, avg(ret_2) AS avg_ret_2,
       avg(ret_5) AS avg_ret_5, avg(ret_10) AS avg_ret_10
FROM ({_collapsed_sql(30)}) GROUP BY symbol, name HAVING count(*) >= 2
ORDER BY listings DESC, avg_ret_5 DESC NULLS FIRST, symbol, name
"""


def institution_behavior_job(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30,
                             top_n: int = 20) -> DataFrame:
    """Stocks with the largest institutional net buying in the window."""
    inst = read_feed(spark, root, "institution_feed").select(
        "symbol", "name", "trade_date", "buy_amount", "sell_amount", "net_amount")
    return institution_behavior(inst, as_of, days, top_n)


# Top 20 stocks by institutional net buying over the last 30 days.
INSTITUTION_BEHAVIOR_SQL = f"""
SELECT symbol, name, sum(buy_amount) AS buy, sum(sell_amount) AS sell, sum(net_amount) AS net,
       count(*) AS "rows",
       sum(buy_amount) / nullif(sum(buy_amount) + sum(sell_amount), 0) * 100 AS buy_pct,
       sum(sell_amount) / nullif(sum(buy_amount) + sum(sell_amount), 0) * 100 AS sell_pct
FROM ({_window_sql('institution_feed', 30)}) GROUP BY symbol, name
ORDER BY net DESC NULLS FIRST, symbol, name LIMIT 20
"""


def active_branches_job(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30,
                        top_n: int = 20) -> DataFrame:
    """Brokerage branches listed most often in the window."""
    branches = read_feed(spark, root, "branch_feed").select(
        "branch", "trade_date", "buy_amount", "sell_amount", "net_amount", "stocks_bought",
        "stocks_sold")
    return active_branches(branches, as_of, days, top_n)


# Top 20 branches by list appearances over the last 30 days.
ACTIVE_BRANCHES_SQL = f"""
SELECT branch, count(*) AS listings, sum(buy_amount) AS buy, sum(sell_amount) AS sell,
       sum(net_amount) AS net, CAST(sum(stocks_bought) AS BIGINT) AS bought,
       CAST(sum(stocks_sold) AS BIGINT) AS sold,
       sum(buy_amount) / nullif(sum(buy_amount) + sum(sell_amount), 0) * 100 AS buy_pct,
       sum(sell_amount) / nullif(sum(buy_amount) + sum(sell_amount), 0) * 100 AS sell_pct,
       sum(buy_amount) / nullif(sum(stocks_bought), 0) AS buy_per_stock,
       sum(sell_amount) / nullif(sum(stocks_sold), 0) AS sell_per_stock
FROM ({_window_sql('branch_feed', 30)}) GROUP BY branch
ORDER BY listings DESC, branch LIMIT 20
"""


def post_listing_performance_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                                 days: int = 90) -> DataFrame:
    """Post-listing return profile of stocks listed at least twice in 90 days."""
    listings = read_feed(spark, root, "listing_feed").select(
        "symbol", "name", "trade_date", "reason", "ret_1", "ret_2", "ret_5", "ret_10")
    return post_listing_performance(listings, as_of, days)


# Post-listing return profile over 90 days; deviations per symbol over all its listings.
POST_LISTING_PERFORMANCE_SQL = f"""
WITH w AS ({_collapsed_sql(90)}),
n AS (SELECT symbol, name, count(*) AS listings, avg(ret_5) AS avg_ret_5,
             avg(ret_10) AS avg_ret_10, max(ret_10) AS max_ret_10, min(ret_10) AS min_ret_10
      FROM w GROUP BY symbol, name HAVING count(*) >= 2),
s AS (SELECT symbol, stddev_samp(ret_5) AS std_ret_5, stddev_samp(ret_10) AS std_ret_10
      FROM w GROUP BY symbol)
SELECT n.symbol, name, listings, avg_ret_5, max_ret_10, min_ret_10, std_ret_5, std_ret_10,
       avg_ret_5 / nullif(std_ret_5, 0) AS stability_5, avg_ret_10 / nullif(std_ret_10, 0) AS stability_10
FROM n LEFT JOIN s ON n.symbol = s.symbol
ORDER BY avg_ret_5 DESC NULLS FIRST, n.symbol, name
"""


def stock_selection_job(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30,
                        min_count: int = 2, min_inst_buy: float = 1_000_000.0) -> DataFrame:
    """Stocks both often listed and bought by institutions, best score first."""
    listings = read_feed(spark, root, "listing_feed").select(
        "symbol", "name", "trade_date", "reason", "ret_5")
    inst = read_feed(spark, root, "institution_feed").select("symbol", "trade_date", "net_amount")
    return stock_selection(listings, inst, as_of, days, min_count, min_inst_buy)


# Listing-and-institution score over the last 30 days, min-max scaled over the joined rows.
STOCK_SELECTION_SQL = f"""
WITH a AS (SELECT symbol, name, count(*) AS listings, avg(ret_5) AS avg_ret_5
           FROM ({_collapsed_sql(30)}) GROUP BY symbol, name HAVING count(*) >= 2),
b AS (SELECT symbol, sum(net_amount) AS inst_net FROM ({_window_sql('institution_feed', 30)})
      GROUP BY symbol HAVING sum(net_amount) >= 1000000),
j AS (SELECT a.symbol, name, listings, inst_net, avg_ret_5 FROM a JOIN b ON a.symbol = b.symbol),
m AS (SELECT min(listings) AS l0, max(listings) AS l1, min(inst_net) AS n0, max(inst_net) AS n1,
             min(avg_ret_5) AS r0, max(avg_ret_5) AS r1 FROM j)
SELECT symbol, name, listings, inst_net, avg_ret_5,
       0.3 * (listings - l0) / nullif(l1 - l0, 0) + 0.4 * (inst_net - n0) / nullif(n1 - n0, 0)
       + 0.3 * (avg_ret_5 - r0) / nullif(r1 - r0, 0) AS score
FROM j, m ORDER BY score DESC NULLS LAST, symbol, name
"""


def listing_summary_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                        days: int = 30) -> DataFrame:
    """One-row summary of list activity and institutional participation."""
    listings = read_feed(spark, root, "listing_feed").select(
        "symbol", "name", "trade_date", "reason", "ret_1", "ret_5", "ret_10")
    inst = read_feed(spark, root, "institution_feed").select(
        "trade_date", "buyer_count", "seller_count", "net_amount")
    return listing_summary(listings, inst, as_of, days)


# One-row summary of the last 30 days of listings and institutional trading.
LISTING_SUMMARY_SQL = f"""
WITH l AS (SELECT count(DISTINCT symbol) AS stocks, count(*) AS listings, avg(ret_1) AS avg_ret_1,
                  avg(ret_5) AS avg_ret_5, avg(ret_10) AS avg_ret_10 FROM ({_collapsed_sql(30)})),
i AS (SELECT count(*) AS inst_rows, CAST(sum(buyer_count) AS BIGINT) AS buyers,
             CAST(sum(seller_count) AS BIGINT) AS sellers, sum(net_amount) AS inst_net
      FROM ({_window_sql('institution_feed', 30)}))
SELECT stocks, listings, avg_ret_1, avg_ret_5, avg_ret_10, inst_rows, buyers, sellers, inst_net,
       CASE WHEN listings > 0 THEN inst_rows / listings * 100 ELSE 0.0 END AS participation
FROM l, i
"""


def lookback_filter_job(spark: SparkSession, root: str, as_of: str = AS_OF,
                        days: int = 30) -> DataFrame:
    """List rows of the last ``days`` calendar days up to the report date."""
    listings = read_feed(spark, root, "listing_feed").select("symbol", "trade_date", "reason")
    return lookback_filter(listings, as_of, days)


# List rows of the 30 days to the report date, repeats kept.
LOOKBACK_ROWS_SQL = ("SELECT symbol, trade_date, reason FROM listing_feed WHERE trade_date "
                     "BETWEEN DATE '2024-12-31' - INTERVAL 30 DAY AND DATE '2024-12-31'")


def month_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Each list row with its yyyyMM month key."""
    listings = read_feed(spark, root, "listing_feed").select("symbol", "trade_date")
    return listings.withColumn("year_month", month_key("trade_date"))


# yyyyMM month key of every list row.
MONTH_KEYS_SQL = "SELECT symbol, trade_date, strftime(trade_date, '%Y%m') AS year_month FROM listing_feed"


def hot_stocks_by_segment_job(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30,
                              min_count: int = 2) -> DataFrame:
    """Hot listed stocks with market, size class and industry from the security master."""
    hot = hot_stocks_job(spark, root, as_of, days, min_count)
    # The master's market, size class and industry, without its concept lists.
    spot = read_feed(spark, root, "spot_quotes").select("symbol", "float_cap")
    tags = attach_industry(spot, read_feed(spark, root, "board_feed"),
                           read_feed(spark, root, "board_member_feed")).select(
        "symbol", classify_market("symbol").alias("market"),
        classify_size("float_cap").alias("size_class"), "industry")
    joined = hot.select("symbol", "name", "listings", "avg_ret_5").join(tags, "symbol", "left")
    return joined.orderBy(F.col("listings").desc(), F.col("avg_ret_5").desc_nulls_first(),
                          "symbol", "name")


SEAT_COLUMNS = ("symbol", "trade_date", "side", "seat_rank", "branch", "buy_amount",
                "sell_amount", "net_amount")


def scan_seat_detail(seats: DataFrame, symbol: str, trade_date: str, side: str = "buy") -> DataFrame:
    """Buy-side or sell-side seats of one stock on one day, by seat rank.

    The three equality filters reach the Parquet scan; repeated rows stay.
    """
    if side not in ("buy", "sell"):
        raise ValueError(f"side must be buy or sell, not {side!r}")
    return (seats.where((F.col("symbol") == symbol)
                        & (F.col("trade_date") == F.lit(trade_date).cast("date"))
                        & (F.col("side") == side))
            .select(*SEAT_COLUMNS).orderBy("seat_rank"))


def scan_seat_detail_job(spark: SparkSession, root: str, symbol: str | None = None,
                         trade_date: str | None = None, side: str = "buy") -> DataFrame:
    """Seats of one listed stock-day (default: the first pair by date, then symbol)."""
    seats = read_feed(spark, root, "seat_feed")
    if symbol is None or trade_date is None:
        first = seats.select("trade_date", "symbol").orderBy("trade_date", "symbol").first()
        symbol, trade_date = first["symbol"], first["trade_date"].isoformat()
    return scan_seat_detail(seats, symbol, trade_date, side)


def branch_track_record_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean returns and share of gains after each branch's purchases, on backward-adjusted daily closes."""
    bars = daily_bars(spark, root, adjust="hfq", measures=("close",))
    return branch_track_record(read_feed(spark, root, "seat_feed"), bars)


def branch_partners_job(spark: SparkSession, root: str, min_shared: int = 2) -> DataFrame:
    """Branches that keep buying the same listed stocks on the same days, a sign that they act together."""
    return branch_partners(read_feed(spark, root, "seat_feed"), min_shared)


# Branch pairs that met on at least two stock-days.
BRANCH_PARTNERS_SQL = """
WITH bought AS (SELECT DISTINCT branch, symbol, trade_date FROM seat_feed WHERE side = 'buy'),
n AS (SELECT branch, count(*) AS n FROM bought GROUP BY branch)
SELECT a.branch AS branch_a, b.branch AS branch_b, count(*) AS shared, count(DISTINCT a.symbol) AS stocks,
       max(a.trade_date) AS last_shared, count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS overlap
FROM bought a JOIN bought b ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND a.branch < b.branch
JOIN n na ON na.branch = a.branch JOIN n nb ON nb.branch = b.branch
GROUP BY a.branch, b.branch HAVING count(*) >= 2
"""


REPORTS = {
    "hot_stocks": hot_stocks_job,
    "institution_behavior": institution_behavior_job,
    "active_branches": active_branches_job,
    "post_listing_performance": post_listing_performance_job,
    "stock_selection": stock_selection_job,
    "summary": listing_summary_job,
    "seat_detail": scan_seat_detail_job,
}


def listing_report(spark: SparkSession, root: str, name: str, **options: object) -> DataFrame:
    """The listing report called ``name``, with that report's own options."""
    if name not in REPORTS:
        raise ValueError(f"unknown listing report {name!r}; use one of {', '.join(REPORTS)}")
    return REPORTS[name](spark, root, **options)


# Buy-side seats of the first stock-day of the seat feed.
SEAT_DETAIL_SQL = """
WITH f AS (SELECT symbol, trade_date FROM seat_feed ORDER BY trade_date, symbol LIMIT 1)
SELECT symbol, trade_date, side, seat_rank, branch, buy_amount, sell_amount, net_amount
FROM seat_feed JOIN f USING (symbol, trade_date) WHERE side = 'buy' ORDER BY seat_rank
"""


def _master_sql() -> str:
    from .master_jobs import SECURITY_MASTER_SQL
    return SECURITY_MASTER_SQL


# Hot stocks of the last 30 days with their market, size class and industry.
HOT_STOCKS_BY_SEGMENT_SQL = f"""
SELECT h.symbol, h.name, h.listings, h.avg_ret_5, m.market, m.size_class, m.industry
FROM ({HOT_STOCKS_SQL}) h LEFT JOIN ({_master_sql()}) m USING (symbol)
"""

# Returns 1, 2, 5 and 10 bars after each branch's purchases.
BRANCH_TRACK_RECORD_SQL = f"""
WITH {KEYED_BARS_CTE},
later AS (SELECT symbol, trade_date, {", ".join(
    f"(lead(close, {k}) OVER w / nullif(close, 0) - 1) * 100 AS ret_{k}" for k in (1, 2, 5, 10))}
          FROM bars WHERE freq = 'daily' AND adjust = 'hfq' WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
bought AS (SELECT DISTINCT branch, symbol, trade_date FROM seat_feed WHERE side = 'buy')
SELECT branch, count(*) AS purchases, {", ".join(f"avg(ret_{k}) AS avg_ret_{k}" for k in (1, 2, 5, 10))},
       {", ".join(f"avg(CASE WHEN ret_{k} > 0 THEN 100.0 WHEN ret_{k} <= 0 THEN 0.0 END) AS up_pct_{k}"
                  for k in (1, 2, 5, 10))}
FROM bought LEFT JOIN later USING (symbol, trade_date) GROUP BY branch
"""
