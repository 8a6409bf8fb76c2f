"""Index and industry feeds: keyed loads, names, unions and flow leaders.

Index and industry bar feeds land some bars twice; each load keeps the
latest landing per key with a grouped ``max_by`` (combined map-side before
the shuffle) and writes a keyed table partitioned by frequency.  The index
catalog is a small lookup deduplicated last-wins by list position before it
meets the bars.  The SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import adjust_label, nan_to_null
from ..operators.bars import latest_per_key
from ..operators.joins import broadcast_if_small
from ..session import scratch_path
from ..sources.feeds import BAR_MEASURES, read_feed
from ..sources.tables import merge_into_table, read_table

UNKNOWN_INDEX = "unknown index"
INDEX_KEY = ("trade_date", "index_code", "freq")
INDUSTRY_KEY = ("trade_date", "industry", "freq", "adjust")
FLOW_KEY = ("trade_date", "industry")
FLOW_COLUMNS = ("main_net", "xlarge_net", "large_net", "medium_net", "small_net",
                "main_net_pct", "xlarge_net_pct", "large_net_pct", "medium_net_pct",
                "small_net_pct")


def union_feeds(feeds: Sequence[tuple[DataFrame, str]], entity: str = "entity") -> DataFrame:
    """Union per-entity feed batches by column name; missing columns read null.

    Each item is (frame, name of its entity column); that column is renamed
    to ``entity`` so rows of different feeds line up.
    """
    out = None
    for df, key in feeds:
        df = df.withColumnRenamed(key, entity)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_feeds needs at least one feed")
    return out


def union_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Every index and industry bar row as one feed keyed by entity."""
    cols = ("trade_date", "period", "close", "landed_at")
    index = read_feed(spark, root, "index_bar_feed").select("index_code", *cols)
    industry = read_feed(spark, root, "industry_bar_feed").select("industry", "adjust", *cols)
    return union_feeds([(index, "index_code"), (industry, "industry")]).select(
        "entity", "trade_date", "period", "adjust", "close", "landed_at")


def index_names(catalog: DataFrame) -> DataFrame:
    """(index_code, index_name): the entry with the greatest list position wins."""
    return (catalog.groupBy("index_code")
            .agg(F.max_by("index_name", "list_pos").alias("index_name")))


def attach_index_name(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Index bars with their catalog name, ``'unknown index'`` for unknown codes.

    The deduplicated catalog has one row per code, so the join never
    multiplies bars; it is broadcast only after its size is checked.
    """
    names = broadcast_if_small(index_names(catalog))
    return (bars.join(names, "index_code", "left")
            .withColumn("index_name", F.coalesce(F.col("index_name"), F.lit(UNKNOWN_INDEX))))


def attach_index_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Every index bar row with its catalog name ('unknown index' when missing)."""
    bars = read_feed(spark, root, "index_bar_feed").select("index_code", "trade_date", "period")
    catalog = read_feed(spark, root, "index_catalog")
    return attach_index_name(bars, catalog).select("index_code", "trade_date", "period",
                                                   "index_name")


def latest_landed(rows: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Per key the row with the latest ``landed_at``, ties going to the greatest values."""
    values = [c for c in rows.columns if c not in keys and c != "landed_at"]
    order = ["landed_at", *[c for c in values if c not in partition_by]]
    return latest_per_key(rows, keys, order, [*values, "landed_at"]).select(*rows.columns)


def upsert_landed(spark: SparkSession, target: str, rows: DataFrame, keys: Sequence[str],
                  partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Merge landed rows into the keyed table at ``target`` and return the table.

    Per key the row with the latest ``landed_at`` stays, so batches may arrive
    in any order and repeatedly.
    """
    batch = latest_landed(rows, keys, partition_by)
    merge_into_table(spark, target, batch, batch.schema, partition_by,
                     lambda stored, new: latest_landed(stored.unionByName(new), keys, partition_by), sort_by)
    return read_table(spark, target, batch.schema)


def load_index_bars(spark: SparkSession, feed: DataFrame, catalog: DataFrame, target: str,
                    codes: Sequence[str] | None = None) -> DataFrame:
    """Merge index bars (of ``codes`` only, if given) into the keyed index table at ``target``."""
    rows = feed.withColumnRenamed("period", "freq")
    if codes is not None:
        rows = rows.where(F.col("index_code").isin(list(codes)))
    table = upsert_landed(spark, target, rows.select(*INDEX_KEY, *BAR_MEASURES, "landed_at"), INDEX_KEY,
                          ("freq",), ("index_code", "trade_date"))
    return attach_index_name(table, catalog).select(*INDEX_KEY, "index_name", *BAR_MEASURES)


def load_index_bars_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The keyed index bar table after loading the feed into ``target`` (default a fresh folder)."""
    return load_index_bars(spark, read_feed(spark, root, "index_bar_feed"), read_feed(spark, root, "index_catalog"),
                           target or scratch_path(spark, "index-bars"))


def industry_bar_rows(feed: DataFrame) -> DataFrame:
    """Landed industry bars in the columns of the bar table; unknown adjust codes mean none."""
    return (feed.withColumnRenamed("period", "freq").withColumn("adjust", adjust_label("adjust", unknown="none"))
            .select(*INDUSTRY_KEY, *BAR_MEASURES, "landed_at"))


def load_industry_bars(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Merge industry bars into the keyed table at ``target``."""
    table = upsert_landed(spark, target, industry_bar_rows(feed), INDUSTRY_KEY,
                          ("freq", "adjust"), ("industry", "trade_date"))
    return table.select(*INDUSTRY_KEY, *BAR_MEASURES)


def load_industry_bars_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The keyed industry bar table, partitioned by frequency and adjust type."""
    return load_industry_bars(spark, read_feed(spark, root, "industry_bar_feed"),
                              target or scratch_path(spark, "industry-bars"))


def industry_flow_rows(feed: DataFrame) -> DataFrame:
    """Landed fund flows in the columns of the flow table, NaN as null."""
    return feed.select(*FLOW_KEY, *[nan_to_null(c).alias(c) for c in FLOW_COLUMNS], "landed_at")


def load_industry_flow(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Merge fund flows into the keyed table at ``target``, partitioned by month."""
    rows = industry_flow_rows(feed).withColumn("year_month", F.date_format("trade_date", "yyyyMM"))
    table = upsert_landed(spark, target, rows, FLOW_KEY, ("year_month",), ("industry", "trade_date"))
    return table.select(*FLOW_KEY, *FLOW_COLUMNS)


def load_industry_flow_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The keyed industry flow table."""
    return load_industry_flow(spark, read_feed(spark, root, "industry_flow_feed"),
                              target or scratch_path(spark, "industry-flow"))


def board_flow_leaders(flows: DataFrame, bars: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Industry boards ranked by summed main net inflow over ``(as_of - days, as_of]``.

    Each board carries its flow totals next to the return of its daily
    unadjusted bars over the same window (last close over first close).
    Flows and bars are each aggregated to one row per industry before the
    join; the result is sorted by inflow, ties by industry name.
    """
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days)
    in_window = (F.col("trade_date") > start) & (F.col("trade_date") <= end)
    flow = (flows.where(in_window).groupBy("industry")
            .agg(F.count(F.lit(1)).alias("flow_days"),
                 F.sum("main_net").alias("main_net"),
                 F.avg("main_net_pct").alias("avg_main_net_pct")))
    daily = bars.where(in_window & (F.col("freq") == "daily") & (F.col("adjust") == "none")
                       & F.col("close").isNotNull())
    ret = (daily.groupBy("industry")
           .agg(F.min_by("close", "trade_date").alias("_first"),
                F.max_by("close", "trade_date").alias("_last"),
                F.count(F.lit(1)).alias("bar_days"))
           .select("industry", "bar_days",
                   (F.try_divide(F.col("_last"), F.col("_first")) - F.lit(1.0)).alias("_r")))
    joined = flow.join(ret, "industry", "left")
    return (joined.select("industry", "flow_days", "main_net", "avg_main_net_pct", "bar_days",
                          (F.col("_r") * F.lit(100.0)).alias("window_return_pct"))
            .orderBy(F.col("main_net").desc_nulls_last(), "industry"))


def board_flow_leaders_job(spark: SparkSession, root: str, as_of: str = "2024-12-31",
                           days: int = 30) -> DataFrame:
    """Industry boards of the last 30 days ranked by main net inflow, with bar returns."""
    flows = latest_landed(industry_flow_rows(read_feed(spark, root, "industry_flow_feed")), FLOW_KEY)
    bars = latest_landed(industry_bar_rows(read_feed(spark, root, "industry_bar_feed")), INDUSTRY_KEY)
    return board_flow_leaders(flows, bars, as_of, days)


# ---------------------------------------------------------------------------
# The same results in SQL.

# Index and industry rows side by side under one entity column.
UNION_FEEDS_SQL = """
SELECT index_code AS entity, trade_date, period, CAST(NULL AS VARCHAR) AS adjust, close, landed_at
FROM index_bar_feed
UNION ALL
SELECT industry AS entity, trade_date, period, adjust, close, landed_at FROM industry_bar_feed
"""

_NAMES_CTE = """names AS (SELECT index_code, arg_max(index_name, list_pos) AS index_name
          FROM index_catalog GROUP BY index_code)"""

# Index bars with the last-listed catalog name of their code.
INDEX_NAMES_SQL = f"""
WITH {_NAMES_CTE}
SELECT b.index_code, b.trade_date, b.period, coalesce(n.index_name, 'unknown index') AS index_name
FROM index_bar_feed b LEFT JOIN names n USING (index_code)
"""

_MEASURES = ", ".join(BAR_MEASURES)

# Latest landing per (trade_date, index_code, freq), named.
INDEX_BARS_SQL = f"""
WITH {_NAMES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY trade_date, index_code, period
                                   ORDER BY landed_at DESC) AS rn FROM index_bar_feed)
SELECT trade_date, index_code, period AS freq, coalesce(n.index_name, 'unknown index') AS index_name,
       {_MEASURES}
FROM r LEFT JOIN names n USING (index_code) WHERE rn = 1
"""

_INDUSTRY_CTE = f"""ib AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT trade_date, industry, period AS freq,
               CASE WHEN adjust IN ('qfq', 'hfq') THEN adjust ELSE 'none' END AS adjust,
               {_MEASURES}, landed_at,
               row_number() OVER (PARTITION BY trade_date, industry, period,
                                  CASE WHEN adjust IN ('qfq', 'hfq') THEN adjust ELSE 'none' END
                                  ORDER BY landed_at DESC) AS rn
        FROM industry_bar_feed) WHERE rn = 1)"""

# Latest landing per (trade_date, industry, freq, adjust).
INDUSTRY_BARS_SQL = f"""
WITH {_INDUSTRY_CTE}
SELECT trade_date, industry, freq, adjust, {_MEASURES} FROM ib
"""

_FLOW_VALUES = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FLOW_COLUMNS)
_FLOW_CTE = f"""fl AS (
    SELECT trade_date, industry, {_FLOW_VALUES} FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_date, industry ORDER BY landed_at DESC) AS rn
        FROM industry_flow_feed) WHERE rn = 1)"""

# Latest landing per (trade_date, industry) of the flow feed, NaN as null.
INDUSTRY_FLOW_SQL = f"""
WITH {_FLOW_CTE}
SELECT trade_date, industry, {", ".join(FLOW_COLUMNS)} FROM fl
"""

# Industry boards of the 30 days to 2024-12-31 ranked by main net inflow.
BOARD_FLOW_LEADERS_SQL = f"""
WITH {_FLOW_CTE}, {_INDUSTRY_CTE},
f AS (SELECT industry, count(*) AS flow_days, sum(main_net) AS main_net,
             avg(main_net_pct) AS avg_main_net_pct
      FROM fl WHERE trade_date > DATE '2024-12-31' - INTERVAL 30 DAY AND trade_date <= DATE '2024-12-31'
      GROUP BY industry),
r AS (SELECT industry, count(*) AS bar_days,
             arg_max(close, trade_date) / nullif(arg_min(close, trade_date), 0) - 1 AS r
      FROM ib WHERE freq = 'daily' AND adjust = 'none' AND close IS NOT NULL
        AND trade_date > DATE '2024-12-31' - INTERVAL 30 DAY AND trade_date <= DATE '2024-12-31'
      GROUP BY industry)
SELECT f.industry, f.flow_days, f.main_net, f.avg_main_net_pct, r.bar_days, r.r * 100 AS window_return_pct
FROM f LEFT JOIN r USING (industry)
"""
