"""Reports over the exchanges' daily lists of unusually traded stocks.

Every report starts from a look-back window ending at an explicit report
date (``as_of``), so past reports can be reproduced.  Aggregates are grouped
before any join, top-k reports end in Spark's ordered take, and min-max
scaling joins a one-row bounds table instead of collecting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bars import latest_per_key
from .joins import join_single_row

RETURN_COLUMNS = ("ret_1", "ret_2", "ret_5", "ret_10")


def lookback_filter(df: DataFrame, as_of: str, days: int, date_col: str = "trade_date") -> DataFrame:
    """Rows with ``as_of - days <= date <= as_of`` (calendar days, inclusive).

    When the table carries a ``year_month`` partition column, a matching
    month filter is added so whole months are pruned at the scan.
    """
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days)
    cond = F.col(date_col).between(start, end)
    if "year_month" in df.columns:
        cond &= F.col("year_month").between(F.date_format(start, "yyyyMM"),
                                            F.date_format(end, "yyyyMM"))
    return df.where(cond)


def collapse_listings(listings: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date) for stocks listed under several reasons.

    The feed gives no order between such rows; the kept row is the greatest
    by (name, reason), which makes the choice repeatable.
    """
    order = [c for c in ("name", "reason") if c in listings.columns]
    return latest_per_key(listings, ["symbol", "trade_date"], order)


def _desc_nulls_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    return F.try_divide(num, den) * F.lit(scale)


def hot_stocks(listings: DataFrame, as_of: str, days: int = 30, min_count: int = 2) -> DataFrame:
    """Stocks listed at least ``min_count`` times with their mean post-listing returns."""
    window = collapse_listings(lookback_filter(listings, as_of, days))
    agg = (window.groupBy("symbol", "name")
           .agg(F.count(F.lit(1)).alias("listings"),
                *[F.avg(c).alias(f"avg_{c}") for c in RETURN_COLUMNS])
           .where(F.col("listings") >= min_count))
    return agg.orderBy(F.col("listings").desc(), _desc_nulls_first("avg_ret_5"), "symbol", "name")


def institution_behavior(inst: DataFrame, as_of: str, days: int = 30, top_n: int = 20) -> DataFrame:
    """Stocks with the largest institutional net buying in the window."""
    agg = (lookback_filter(inst, as_of, days).groupBy("symbol", "name")
           .agg(F.sum("buy_amount").alias("buy"), F.sum("sell_amount").alias("sell"),
                F.sum("net_amount").alias("net"), F.count(F.lit(1)).alias("rows")))
    total = F.col("buy") + F.col("sell")
    out = agg.select("symbol", "name", "buy", "sell", "net", "rows",
                     _ratio(F.col("buy"), total, 100.0).alias("buy_pct"),
                     _ratio(F.col("sell"), total, 100.0).alias("sell_pct"))
    return out.orderBy(_desc_nulls_first("net"), "symbol", "name").limit(top_n)


def active_branches(branches: DataFrame, as_of: str, days: int = 30, top_n: int = 20) -> DataFrame:
    """Brokerage branches appearing most often on the list in the window."""
    agg = (lookback_filter(branches, as_of, days).groupBy("branch")
           .agg(F.count(F.lit(1)).alias("listings"), F.sum("buy_amount").alias("buy"),
                F.sum("sell_amount").alias("sell"), F.sum("net_amount").alias("net"),
                F.sum("stocks_bought").cast("long").alias("bought"),
                F.sum("stocks_sold").cast("long").alias("sold")))
    total = F.col("buy") + F.col("sell")
    out = agg.select("branch", "listings", "buy", "sell", "net", "bought", "sold",
                     _ratio(F.col("buy"), total, 100.0).alias("buy_pct"),
                     _ratio(F.col("sell"), total, 100.0).alias("sell_pct"),
                     _ratio(F.col("buy"), F.col("bought")).alias("buy_per_stock"),
                     _ratio(F.col("sell"), F.col("sold")).alias("sell_per_stock"))
    return out.orderBy(F.col("listings").desc(), "branch").limit(top_n)


def post_listing_performance(listings: DataFrame, as_of: str, days: int = 90,
                             min_count: int = 2) -> DataFrame:
    """Return profile after listing for stocks listed at least twice.

    Means, max and min are per (symbol, name); sample deviations are per
    symbol over all its listings in the window, as the stability ratios
    (mean / deviation) compare a name's mean with the symbol's dispersion.
    """
    window = collapse_listings(lookback_filter(listings, as_of, days))
    per_name = (window.groupBy("symbol", "name")
                .agg(F.count(F.lit(1)).alias("listings"),
                     *[F.avg(c).alias(f"avg_{c}") for c in RETURN_COLUMNS],
                     F.max("ret_10").alias("max_ret_10"), F.min("ret_10").alias("min_ret_10"))
                .where(F.col("listings") >= min_count))
    per_symbol = window.groupBy("symbol").agg(
        *[F.stddev_samp(c).alias(f"std_{c}") for c in RETURN_COLUMNS])
    joined = per_name.join(per_symbol, "symbol", "left")

    def stability(k: str) -> Column:
        std = F.col(f"std_ret_{k}")
        return F.when(std != 0, F.try_divide(F.col(f"avg_ret_{k}"), std))

    out = joined.select("symbol", "name", "listings", "avg_ret_5", "max_ret_10", "min_ret_10",
                        "std_ret_5", "std_ret_10", stability("5").alias("stability_5"),
                        stability("10").alias("stability_10"))
    return out.orderBy(_desc_nulls_first("avg_ret_5"), "symbol", "name")


def _minmax(c: str) -> Column:
    rng = F.col(f"_max_{c}") - F.col(f"_min_{c}")
    return F.when(rng != 0, (F.col(c) - F.col(f"_min_{c}")) / rng)


def stock_selection(listings: DataFrame, inst: DataFrame, as_of: str, days: int = 30,
                    min_count: int = 2, min_inst_buy: float = 1_000_000.0) -> DataFrame:
    """Score stocks that are both often listed and bought by institutions.

    Listing count, institutional net and mean 5-day return are min-max scaled
    over the joined rows; score = 0.3 count + 0.4 net + 0.3 return.  A zero
    range or a null input makes the score null; nulls sort last.
    """
    window = collapse_listings(lookback_filter(listings, as_of, days))
    hot = (window.groupBy("symbol", "name")
           .agg(F.count(F.lit(1)).alias("listings"), F.avg("ret_5").alias("avg_ret_5"))
           .where(F.col("listings") >= min_count))
    bought = (lookback_filter(inst, as_of, days).groupBy("symbol")
              .agg(F.sum("net_amount").alias("inst_net"))
              .where(F.col("inst_net") >= min_inst_buy))
    joined = hot.join(bought, "symbol", "inner")
    bounds = joined.agg(*[f(c).alias(f"_{f.__name__}_{c}")
                          for c in ("listings", "inst_net", "avg_ret_5") for f in (F.min, F.max)])
    scored = join_single_row(joined, bounds).withColumn(
        "score", F.lit(0.3) * _minmax("listings") + F.lit(0.4) * _minmax("inst_net")
        + F.lit(0.3) * _minmax("avg_ret_5"))
    return (scored.select("symbol", "name", "listings", "inst_net", "avg_ret_5", "score")
            .orderBy(F.col("score").desc_nulls_last(), "symbol", "name"))


def listing_summary(listings: DataFrame, inst: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """One-row summary of list activity and institutional participation."""
    window = collapse_listings(lookback_filter(listings, as_of, days))
    lst = window.agg(F.countDistinct("symbol").alias("stocks"), F.count(F.lit(1)).alias("listings"),
                     F.avg("ret_1").alias("avg_ret_1"), F.avg("ret_5").alias("avg_ret_5"),
                     F.avg("ret_10").alias("avg_ret_10"))
    ins = lookback_filter(inst, as_of, days).agg(
        F.count(F.lit(1)).alias("inst_rows"), F.sum("buyer_count").cast("long").alias("buyers"),
        F.sum("seller_count").cast("long").alias("sellers"), F.sum("net_amount").alias("inst_net"))
    both = join_single_row(lst, ins)
    return both.select("stocks", "listings", "avg_ret_1", "avg_ret_5", "avg_ret_10", "inst_rows",
                       "buyers", "sellers", "inst_net",
                       F.when(F.col("listings") > 0,
                              F.col("inst_rows") / F.col("listings") * F.lit(100.0))
                       .otherwise(F.lit(0.0)).alias("participation"))


def branch_track_record(seats: DataFrame, bars: DataFrame, horizons: Sequence[int] = (1, 2, 5, 10)) -> DataFrame:
    """How stocks did after each brokerage branch bought them on the list.

    A purchase is a distinct (branch, symbol, trade_date) on the buy side.  Its
    return after k is that of the close k bars later, in percent; it is unknown if
    either bar or close is missing or the first close is 0.  ``bars`` holds one
    row per symbol and trade_date.  Returns ``purchases``, then for each horizon
    the mean return ``avg_ret_k`` and the share of gains ``up_pct_k`` among the
    known ones, null where none is known.
    """
    series = Window.partitionBy("symbol").orderBy("trade_date")
    later = [((F.try_divide(F.lead("close", k).over(series), F.col("close")) - 1) * 100).alias(f"ret_{k}")
             for k in horizons]
    purchases = seats.where("side = 'buy'").select("branch", "symbol", "trade_date").distinct()
    known = purchases.join(bars.select("symbol", "trade_date", *later), ["symbol", "trade_date"], "left")
    gains = [F.avg(F.when(F.col(f"ret_{k}").isNotNull(), F.when(F.col(f"ret_{k}") > 0, 100.0).otherwise(0.0)))
             .alias(f"up_pct_{k}") for k in horizons]
    return known.groupBy("branch").agg(F.count("*").alias("purchases"),
                                       *[F.avg(f"ret_{k}").alias(f"avg_ret_{k}") for k in horizons], *gains)


def branch_partners(seats: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs of brokerage branches that bought the same listed stock on the same day at least ``min_shared`` times.

    A purchase is a distinct (branch, symbol, trade_date) on the buy side.  A listed
    stock-day names only its few largest seats, so pairing the branches of each stays
    small however many stock-days there are.  Returns each pair once, the smaller name
    first, with the stock-days (``shared``) and stocks they met on, the last such day,
    and ``overlap``: the shared part of all stock-days either of them bought on.
    """
    bought = seats.where("side = 'buy'").select("branch", "symbol", "trade_date").distinct()
    totals = bought.groupBy("branch").agg(F.count("*").alias("purchases"))
    met = (bought.withColumnRenamed("branch", "branch_a").join(bought.withColumnRenamed("branch", "branch_b"),
                                                               ["symbol", "trade_date"])
           .where("branch_a < branch_b").groupBy("branch_a", "branch_b")
           .agg(F.count("*").alias("shared"), F.countDistinct("symbol").alias("stocks"),
                F.max("trade_date").alias("last_shared")).where(F.col("shared") >= min_shared))
    for side in ("a", "b"):
        met = met.join(totals.select(F.col("branch").alias(f"branch_{side}"), F.col("purchases").alias(side)), f"branch_{side}")
    return met.select("branch_a", "branch_b", "shared", "stocks", "last_shared",
                      (F.col("shared") / (F.col("a") + F.col("b") - F.col("shared"))).alias("overlap"))
