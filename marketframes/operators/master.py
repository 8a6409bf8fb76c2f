"""Security master: market, size class, industry and concept tags per symbol.

Board tables are snapshots of a fixed universe (a few thousand boards at
most); memberships grow with the market.  Tags are aggregated to one row per
symbol before they meet the spot snapshot, so every join is one-to-one on
symbol, and the per-symbol concept list is bounded by the number of boards
it may draw from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import classify_market, classify_size, nan_to_null
from .joins import broadcast_if_small

MASTER_COLUMNS = ("symbol", "name", "market", "industry", "concepts", "total_cap", "float_cap",
                  "size_class", "pct_change_60d")
DEFAULT_CONCEPT_BOARDS = 100


def top_boards(boards: DataFrame, n: int = DEFAULT_CONCEPT_BOARDS, kind: str = "concept") -> DataFrame:
    """The ``n`` first boards of one kind in feed order (smallest ranks)."""
    return (boards.where(F.col("board_kind") == kind)
            .select("board_code", "board_name", "board_rank")
            .orderBy("board_rank", "board_code").limit(n))


def _memberships(members: DataFrame, boards: DataFrame) -> DataFrame:
    pairs = members.select("board_code", "symbol").distinct()
    return pairs.join(broadcast_if_small(boards), "board_code", "inner")


def industry_by_symbol(boards: DataFrame, members: DataFrame) -> DataFrame:
    """(symbol, industry): the industry board holding the symbol with the
    greatest rank."""
    industry_boards = (boards.where(F.col("board_kind") == "industry")
                       .select("board_code", "board_name", "board_rank"))
    return (_memberships(members, industry_boards).groupBy("symbol")
            .agg(F.max_by("board_name", F.struct("board_rank", "board_code")).alias("industry")))


def concepts_by_symbol(boards: DataFrame, members: DataFrame,
                       n: int = DEFAULT_CONCEPT_BOARDS) -> DataFrame:
    """(symbol, concepts): names of the first ``n`` concept boards holding the
    symbol, ascending by rank, comma-joined."""
    concept_boards = (boards.where((F.col("board_kind") == "concept") & (F.col("board_rank") <= n))
                      .select("board_code", "board_name", "board_rank"))
    listed = (_memberships(members, concept_boards).groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct("board_rank", "board_code", "board_name")))
                   .alias("_c")))
    names = F.array_join(F.transform(F.col("_c"), lambda s: s["board_name"]), ",")
    return listed.select("symbol", names.alias("concepts"))


def attach_industry(symbols: DataFrame, boards: DataFrame, members: DataFrame) -> DataFrame:
    """Add one industry per symbol; '' when it sits in no industry board."""
    return (symbols.join(industry_by_symbol(boards, members), "symbol", "left")
            .withColumn("industry", F.coalesce(F.col("industry"), F.lit(""))))


def attach_concepts(symbols: DataFrame, boards: DataFrame, members: DataFrame,
                    n: int = DEFAULT_CONCEPT_BOARDS) -> DataFrame:
    """Add the comma-joined concepts of each symbol; '' when it has none."""
    return (symbols.join(concepts_by_symbol(boards, members, n), "symbol", "left")
            .withColumn("concepts", F.coalesce(F.col("concepts"), F.lit(""))))


def build_security_master(spot: DataFrame, boards: DataFrame, members: DataFrame) -> DataFrame:
    """One row per spot symbol with market, size class, industry and concepts."""
    base = spot.select("symbol", "name", nan_to_null("total_cap").alias("total_cap"),
                       nan_to_null("float_cap").alias("float_cap"),
                       nan_to_null("pct_change_60d").alias("pct_change_60d"))
    tagged = attach_concepts(attach_industry(base, boards, members), boards, members)
    return tagged.select("symbol", "name", classify_market("symbol").alias("market"),
                         "industry", "concepts", "total_cap", "float_cap",
                         classify_size("float_cap").alias("size_class"), "pct_change_60d")
