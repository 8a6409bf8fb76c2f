"""Security master jobs: market and size tags, industry and concept boards.

Board snapshots are a fixed, small universe; memberships and the spot
snapshot grow with the market.  Tags are aggregated to one row per symbol
before they meet the spot snapshot, so each join is one-to-one on symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import classify_market, classify_size, nan_to_null
from ..operators.bars import with_real_dates
from ..operators.joins import broadcast_if_small
from ..operators.master import (attach_concepts, attach_industry, build_security_master,
                                top_boards)
from ..session import scratch_path
from ..sources.feeds import read_feed
from ..sources.tables import overwrite_snapshot, read_table

# Market of a symbol by its first three characters, in SQL.
MARKET_CASE_SQL = """CASE WHEN substr({s}, 1, 3) = '688' THEN 'STAR'
            WHEN substr({s}, 1, 3) IN ('300', '301') THEN 'CHINEXT'
            WHEN substr({s}, 1, 3) IN ('600', '601', '603', '605') THEN 'SH'
            WHEN substr({s}, 1, 3) IN ('000', '001', '002', '003') THEN 'SZ'
            ELSE 'BJ' END"""


def _spot(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "spot_quotes")


def _boards(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, root, "board_feed"), read_feed(spark, root, "board_member_feed")


def build_security_master_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the security master table at ``target`` with one built from the spot snapshot and the boards."""
    target = target or scratch_path(spark, "security-master")
    boards, members = _boards(spark, root)
    overwrite_snapshot(build_security_master(_spot(spark, root), boards, members), target)
    return read_table(spark, target)


# The security master in SQL.
SECURITY_MASTER_SQL = f"""
WITH m AS (SELECT DISTINCT board_code, symbol FROM board_member_feed),
ind AS (SELECT symbol, arg_max(board_name, board_rank) AS industry
        FROM m JOIN board_feed b USING (board_code) WHERE board_kind = 'industry' GROUP BY symbol),
con AS (SELECT symbol, string_agg(board_name, ',' ORDER BY board_rank) AS concepts
        FROM m JOIN board_feed b USING (board_code)
        WHERE board_kind = 'concept' AND board_rank <= 100 GROUP BY symbol),
s AS (SELECT symbol, name,
             CASE WHEN isnan(total_cap) THEN NULL ELSE total_cap END AS total_cap,
             CASE WHEN isnan(float_cap) THEN NULL ELSE float_cap END AS float_cap,
             CASE WHEN isnan(pct_change_60d) THEN NULL ELSE pct_change_60d END AS pct_change_60d
      FROM spot_quotes)
SELECT s.symbol, name, {MARKET_CASE_SQL.format(s='s.symbol')} AS market,
       coalesce(industry, '') AS industry, coalesce(concepts, '') AS concepts,
       total_cap, float_cap,
       CASE WHEN float_cap IS NULL THEN NULL WHEN float_cap / 1e8 < 200 THEN 'small'
            WHEN float_cap / 1e8 < 500 THEN 'mid' WHEN float_cap / 1e8 < 1200 THEN 'large'
            ELSE 'giant' END AS size_class,
       pct_change_60d
FROM s LEFT JOIN ind USING (symbol) LEFT JOIN con USING (symbol)
"""


def attach_industry_job(spark: SparkSession, root: str) -> DataFrame:
    """Each spot symbol with its one industry ('' when none)."""
    boards, members = _boards(spark, root)
    return attach_industry(_spot(spark, root).select("symbol"), boards, members)


# Industry per spot symbol: the holding industry board of greatest rank.
INDUSTRY_BY_SYMBOL_SQL = """
WITH m AS (SELECT DISTINCT board_code, symbol FROM board_member_feed),
ind AS (SELECT symbol, arg_max(board_name, board_rank) AS industry
        FROM m JOIN board_feed b USING (board_code) WHERE board_kind = 'industry' GROUP BY symbol)
SELECT s.symbol, coalesce(industry, '') AS industry FROM spot_quotes s LEFT JOIN ind USING (symbol)
"""


def attach_concepts_job(spark: SparkSession, root: str) -> DataFrame:
    """Each spot symbol with its comma-joined concepts of the first 100 boards."""
    boards, members = _boards(spark, root)
    return attach_concepts(_spot(spark, root).select("symbol"), boards, members)


# Concepts per spot symbol among the first 100 concept boards, by rank.
CONCEPTS_BY_SYMBOL_SQL = """
WITH m AS (SELECT DISTINCT board_code, symbol FROM board_member_feed),
con AS (SELECT symbol, string_agg(board_name, ',' ORDER BY board_rank) AS concepts
        FROM m JOIN board_feed b USING (board_code)
        WHERE board_kind = 'concept' AND board_rank <= 100 GROUP BY symbol)
SELECT s.symbol, coalesce(concepts, '') AS concepts FROM spot_quotes s LEFT JOIN con USING (symbol)
"""


def top_boards_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` concept boards in feed order."""
    return top_boards(read_feed(spark, root, "board_feed"), n)


# The 100 first concept boards.
TOP_BOARDS_SQL = """
SELECT board_code, board_name, board_rank FROM board_feed WHERE board_kind = 'concept'
ORDER BY board_rank LIMIT 100
"""


def classify_market_job(spark: SparkSession, root: str) -> DataFrame:
    """Market of every distinct symbol of the spot snapshot and the bar feed."""
    symbols = (_spot(spark, root).select("symbol")
               .unionByName(read_feed(spark, root, "stock_bar_feed").select("symbol"))
               .distinct())
    return symbols.select("symbol", classify_market("symbol").alias("market"))


# Market of every distinct symbol of spot quotes and bars.
MARKET_BY_SYMBOL_SQL = f"""
SELECT symbol, {MARKET_CASE_SQL.format(s='symbol')} AS market
FROM (SELECT symbol FROM spot_quotes UNION SELECT symbol FROM stock_bar_feed)
"""


def classify_size_job(spark: SparkSession, root: str) -> DataFrame:
    """Size class of each spot symbol's float cap."""
    return _spot(spark, root).select("symbol", nan_to_null("float_cap").alias("float_cap"),
                                     classify_size("float_cap").alias("size_class"))


# Size class per spot symbol.
SIZE_BY_SYMBOL_SQL = """
WITH s AS (SELECT symbol, CASE WHEN isnan(float_cap) THEN NULL ELSE float_cap END AS float_cap
           FROM spot_quotes)
SELECT symbol, float_cap,
       CASE WHEN float_cap IS NULL THEN NULL WHEN float_cap / 1e8 < 200 THEN 'small'
            WHEN float_cap / 1e8 < 500 THEN 'mid' WHEN float_cap / 1e8 < 1200 THEN 'large'
            ELSE 'giant' END AS size_class
FROM s
"""


def attach_market(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Add the master's market to each row; symbols absent from it get null.

    The master holds one row per listed symbol, so the left join never
    multiplies rows.  It is broadcast once its size is checked: a symbol
    holding a large share of the rows then never lands in one join task.
    """
    return rows.join(broadcast_if_small(master.select("symbol", "market")), "symbol", "left")


def master_markets(spot: DataFrame) -> DataFrame:
    """(symbol, market) of the master's universe."""
    return spot.select("symbol", classify_market("symbol").alias("market"))


def attach_market_job(spark: SparkSession, root: str) -> DataFrame:
    """Every real-dated landed bar with its master market."""
    rows = with_real_dates(read_feed(spark, root, "stock_bar_feed")
                           .select("symbol", "trade_date", "batch_id", "line_no"))
    out = attach_market(rows, master_markets(_spot(spark, root)))
    return out.select("symbol", "batch_id", "line_no", "market")


# Real-dated bar rows with the market of their symbol in spot quotes.
BARS_WITH_MARKET_SQL = f"""
SELECT b.symbol, batch_id, line_no,
       CASE WHEN s.symbol IS NULL THEN NULL ELSE {MARKET_CASE_SQL.format(s='s.symbol')} END AS market
FROM stock_bar_feed b LEFT JOIN spot_quotes s ON b.symbol = s.symbol
WHERE regexp_full_match(b.trade_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(b.trade_date, '%Y-%m-%d') IS NOT NULL
"""


def scan_universe_job(spark: SparkSession, root: str) -> DataFrame:
    """Every security of the master with its market."""
    return master_markets(_spot(spark, root))


# Spot symbols with their market.
UNIVERSE_SQL = f"SELECT symbol, {MARKET_CASE_SQL.format(s='symbol')} AS market FROM spot_quotes"
