"""Landed feed tables and their declared schemas.

Every feed is read with an explicit schema: symbols keep their leading zeros
and no job depends on schema inference.  Reads are lazy, so the column
selections and filters of each job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, DT, TS = T.StringType(), T.DoubleType(), T.LongType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BAR_MEASURES = ("open", "close", "high", "low", "volume", "amount", "amplitude",
                "pct_change", "change", "turnover")
PRICE_COLUMNS = ("open", "close", "high", "low")

_MEASURE_FIELDS = (("open", D), ("close", D), ("high", D), ("low", D), ("volume", L),
                   ("amount", D), ("amplitude", D), ("pct_change", D), ("change", D),
                   ("turnover", D))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "stock_bar_feed": _schema(("symbol", S), ("trade_date", S), ("period", S), ("adjust", S),
                              *_MEASURE_FIELDS, ("batch_id", L), ("line_no", L),
                              ("landed_at", TS)),
    "spot_quotes": _schema(("symbol", S), ("name", S), ("last_price", D), ("pct_change", D),
                           ("total_cap", D), ("float_cap", D), ("pct_change_60d", D),
                           ("pe_ttm", D), ("turnover", D), ("snapshot_at", TS)),
    "board_feed": _schema(("board_code", S), ("board_kind", S), ("board_name", S),
                          ("board_rank", L), ("last_price", D), ("pct_change", D),
                          ("total_cap", D), ("turnover", D), ("up_count", L),
                          ("down_count", L), ("leader_name", S), ("snapshot_at", TS)),
    "board_member_feed": _schema(("board_code", S), ("symbol", S), ("name", S),
                                 ("last_price", D), ("pct_change", D)),
    "index_bar_feed": _schema(("index_code", S), ("trade_date", DT), ("period", S),
                              *_MEASURE_FIELDS, ("landed_at", TS)),
    "index_catalog": _schema(("index_code", S), ("index_name", S), ("list_pos", L)),
    "industry_bar_feed": _schema(("industry", S), ("trade_date", DT), ("period", S),
                                 ("adjust", S), *_MEASURE_FIELDS, ("landed_at", TS)),
    "industry_flow_feed": _schema(("trade_date", DT), ("industry", S),
                                  ("main_net", D), ("main_net_pct", D),
                                  ("xlarge_net", D), ("xlarge_net_pct", D),
                                  ("large_net", D), ("large_net_pct", D),
                                  ("medium_net", D), ("medium_net_pct", D),
                                  ("small_net", D), ("small_net_pct", D),
                                  ("landed_at", TS)),
    "listing_feed": _schema(("symbol", S), ("name", S), ("trade_date", DT), ("reason", S),
                            ("interpretation", S), ("close", D), ("pct_change", D),
                            ("net_buy", D), ("buy_amount", D), ("sell_amount", D),
                            ("deal_amount", D), ("market_amount", D), ("net_pct", D),
                            ("turnover", D), ("float_cap", D), ("ret_1", D), ("ret_2", D),
                            ("ret_5", D), ("ret_10", D)),
    "institution_feed": _schema(("symbol", S), ("name", S), ("trade_date", DT), ("close", D),
                                ("pct_change", D), ("buyer_count", L), ("seller_count", L),
                                ("buy_amount", D), ("sell_amount", D), ("net_amount", D),
                                ("market_amount", D), ("net_pct", D), ("turnover", D),
                                ("reason", S)),
    "branch_feed": _schema(("branch", S), ("trade_date", DT), ("stocks_bought", L),
                           ("stocks_sold", L), ("buy_amount", D), ("sell_amount", D),
                           ("net_amount", D), ("bought_names", S)),
    "seat_feed": _schema(("symbol", S), ("trade_date", DT), ("side", S), ("seat_rank", L),
                         ("branch", S), ("buy_amount", D), ("buy_pct", D),
                         ("sell_amount", D), ("sell_pct", D), ("net_amount", D)),
    "chip_distribution_feed": _schema(("symbol", S), ("trade_date", DT), ("profit_ratio", D), ("avg_cost", D),
                                      ("cost_90_low", D), ("cost_90_high", D), ("concentration_90", D),
                                      ("cost_70_low", D), ("cost_70_high", D), ("concentration_70", D),
                                      ("landed_at", TS)),
}


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed feed from ``root`` with its declared schema."""
    if name not in FEED_SCHEMAS:
        raise KeyError(f"unknown feed {name!r}")
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))
