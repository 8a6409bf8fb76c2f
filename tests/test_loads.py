"""Keyed loads: idempotent reruns, replays, late corrections and selected-column merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketframes.plans import load_jobs
from marketframes.sources.feeds import FEED_SCHEMAS
from oracle import assert_same_rows, duckdb_frame

TS = dt.datetime


def _feed(spark, rows):
    """Made-up landed bar rows (symbol, date text, period, adjust, close, batch, line, landed)."""
    schema = FEED_SCHEMAS["stock_bar_feed"]
    full = []
    for sym, day, period, adjust, close, batch, line, landed in rows:
        full.append((sym, day, period, adjust, close, close, close, close, 100, 1.0, 0.0, 0.0, 0.0,
                     0.0, batch, line, landed))
    return spark.createDataFrame(full, schema)


def _table(df):
    return sorted((r.symbol, str(r.trade_date), r.freq, r.adjust, r.close, r.market,
                   r.created_at, r.updated_at) for r in df.collect())


def test_stock_bar_load_replays_and_late_rows(spark, tmp_path):
    target = str(tmp_path / "bars")
    first = _feed(spark, [
        ("600000", "2024-01-02", "daily", "hfq", 10.0, 1, 1, TS(2024, 1, 2, 18)),
        ("300001", "2024-01-02", "daily", "", 5.0, 1, 2, TS(2024, 1, 2, 18)),
        ("300001", "2019-02-30", "daily", "", 5.0, 1, 3, TS(2024, 1, 2, 18)),  # impossible day
        ("430001", "2024-01-02", "d", "xyz", 7.0, 1, 4, TS(2024, 1, 2, 18)),   # odd codes
    ])
    load_jobs.load_stock_bars(spark, first, None, target)
    once = _table(load_jobs.load_stock_bars(spark, first, None, target))
    assert once == [
        ("300001", "2024-01-02", "daily", "none", 5.0, "CHINEXT", TS(2024, 1, 2, 18), TS(2024, 1, 2, 18)),
        ("430001", "2024-01-02", "daily", "hfq", 7.0, "BJ", TS(2024, 1, 2, 18), TS(2024, 1, 2, 18)),
        ("600000", "2024-01-02", "daily", "hfq", 10.0, "SH", TS(2024, 1, 2, 18), TS(2024, 1, 2, 18)),
    ]
    # a restatement lands, then an older file arrives late: the latest landing wins
    restated = _feed(spark, [("600000", "2024-01-02", "daily", "hfq", 11.0, 3, 1, TS(2024, 1, 5, 18))])
    late = _feed(spark, [("600000", "2024-01-02", "daily", "hfq", 9.0, 2, 1, TS(2024, 1, 3, 18))])
    load_jobs.load_stock_bars(spark, restated, None, target)
    after = _table(load_jobs.load_stock_bars(spark, late, None, target))
    row = [r for r in after if r[0] == "600000"][0]
    assert row[4] == 11.0 and row[6] == TS(2024, 1, 2, 18) and row[7] == TS(2024, 1, 5, 18)
    # other partitions were left as they were
    assert [r for r in after if r[0] != "600000"] == [r for r in once if r[0] != "600000"]


def test_period_membership(spark):
    rows = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2024, 11, 30),),
                                  (dt.date(2024, 12, 1),), (dt.date(2023, 12, 31),),
                                  (dt.date(2025, 1, 1),)], "trade_date date")
    got = sorted((str(r.trade_date), r.period)
                 for r in load_jobs.with_periods(rows, "2024-12-31").collect())
    assert got == [("2024-11-30", "1y"), ("2024-11-30", "3m"), ("2024-11-30", "6m"),
                   ("2024-12-01", "1m"), ("2024-12-01", "1y"), ("2024-12-01", "3m"),
                   ("2024-12-01", "6m"), ("2024-12-31", "1m"), ("2024-12-31", "1y"),
                   ("2024-12-31", "3m"), ("2024-12-31", "6m")]


def test_stats_merge_changes_only_named_columns(spark, tmp_path):
    target = str(tmp_path / "stats")
    one = spark.createDataFrame([("a", "1m", 3, 1.0)], "symbol string, period string, n long, x double")
    load_jobs.load_period_stats(spark, one, ("symbol", "period"), target,
                                F.lit("2024-01-01 00:00:00").cast("timestamp"))
    two = spark.createDataFrame([("a", "1m", 5, None), ("b", "1m", 1, 2.0)],
                                "symbol string, period string, n long, x double")
    out = load_jobs.load_period_stats(spark, two, ("symbol", "period"), target,
                                      F.lit("2024-02-01 00:00:00").cast("timestamp"))
    got = sorted((r.symbol, r.n, r.x, str(r.created_at), str(r.updated_at)) for r in out.collect())
    assert got == [("a", 5, None, "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
                   ("b", 1, 2.0, "2024-02-01 00:00:00", "2024-02-01 00:00:00")]


def test_boards_keep_missing_boards_and_gain_columns(spark, tmp_path):
    base = str(tmp_path / "boards")
    first = spark.createDataFrame([("BK1", "industry", "banks"), ("BK2", "concept", "ai")],
                                  "board_code string, board_kind string, board_name string")
    load_jobs.load_boards(spark, first, base)
    second = spark.createDataFrame([("BK1", "industry", "banks II", 3.5)],
                                   "board_code string, board_kind string, board_name string, "
                                   "up_ratio double")
    out = load_jobs.load_boards(spark, second, base)
    got = sorted((r.board_code, r.board_name, r.up_ratio) for r in out.collect())
    assert got == [("BK1", "banks II", 3.5), ("BK2", "ai", None)]
    assert os.path.isdir(os.path.join(base, "industry_boards"))
    assert os.path.isdir(os.path.join(base, "concept_boards"))


TWINS = [
    (load_jobs.load_stock_bars_job, load_jobs.STOCK_BARS_SQL),
    (load_jobs.load_listing_detail_job, load_jobs.LISTING_DETAIL_SQL),
    (load_jobs.load_institution_daily_job, load_jobs.INSTITUTION_DAILY_SQL),
    (load_jobs.load_branch_daily_job, load_jobs.BRANCH_DAILY_SQL),
    (load_jobs.load_stock_listing_stats_job, load_jobs.STOCK_LISTING_STATS_SQL),
    (load_jobs.load_institution_stats_job, load_jobs.INSTITUTION_STATS_SQL),
    (load_jobs.load_branch_ranking_job, load_jobs.BRANCH_RANKING_SQL),
    (load_jobs.load_branch_stats_job, load_jobs.BRANCH_STATS_SQL),
    (load_jobs.load_boards_job, load_jobs.BOARDS_SQL),
    (load_jobs.load_chip_distribution_job, load_jobs.CHIP_DISTRIBUTION_SQL),
    (load_jobs.refresh_bars_job, load_jobs.REFRESH_BARS_SQL),
    (load_jobs.refresh_listings_job, load_jobs.REFRESH_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", TWINS, ids=[j.__name__ for j, _ in TWINS])
def test_loads_match_sql(spark, sf_small, odd_dir, job, sql):
    for root in (sf_small, odd_dir):
        if root is None or not os.path.isdir(root):
            continue
        assert_same_rows(job(spark, root), duckdb_frame(sql, root))


def test_refresh_takes_feed_bars_on_period_ends_else_rebuilds(spark, tmp_path):
    feed = _feed(spark, [
        ("600000", "2024-03-04", "daily", "hfq", 10.0, 1, 1, TS(2024, 3, 4, 18)),
        ("600000", "2024-03-05", "daily", "hfq", 12.0, 1, 2, TS(2024, 3, 5, 18)),
        ("600000", "2024-03-08", "weekly", "hfq", 50.0, 1, 3, TS(2024, 3, 8, 18)),
        ("600000", "2024-03-29", "monthly", "hfq", 70.0, 1, 4, TS(2024, 3, 29, 18)),
    ])
    friday = load_jobs.refresh_bars(spark, feed, None, str(tmp_path / "a"), "2024-03-08")
    weekly = [(r.trade_date, r.close) for r in friday.where("freq = 'weekly'").collect()]
    assert weekly == [(dt.date(2024, 3, 8), 50.0)]
    # a Tuesday: weeks are rebuilt from the stored daily bars, the month as well
    tuesday = load_jobs.refresh_bars(spark, feed, None, str(tmp_path / "b"), "2024-03-05")
    rows = {(r.freq, r.trade_date): (r.open, r.close, r.updated_at) for r in tuesday.collect()}
    assert rows[("weekly", dt.date(2024, 3, 8))] == (10.0, 12.0, TS(2024, 3, 5, 18))
    assert rows[("monthly", dt.date(2024, 3, 31))] == (10.0, 12.0, TS(2024, 3, 5, 18))
    assert ("monthly", dt.date(2024, 3, 29)) not in rows


def test_incremental_loads_equal_one_full_load(spark, sf_small, tmp_path):
    from marketframes.sources.feeds import read_feed
    feed = read_feed(spark, sf_small, "stock_bar_feed")
    cut = feed.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    full = load_jobs.load_stock_bars(spark, feed, None, str(tmp_path / "full"))
    steps = str(tmp_path / "steps")
    load_jobs.load_stock_bars(spark, feed.where(F.col("landed_at") >= cut), None, steps)
    stepped = load_jobs.load_stock_bars(spark, feed.where(F.col("landed_at") < cut), None, steps)
    cols = list(load_jobs.STOCK_BAR_OUTPUT)

    def rows(df):
        return sorted(tuple(r) for r in df.select(*cols).collect())

    assert rows(stepped) == rows(full)


def test_feed_bar_wins_over_a_bar_rebuilt_later(spark, tmp_path):
    feed = _feed(spark, [
        ("600000", "2024-06-03", "daily", "hfq", 30.0, 2, 1, TS(2024, 6, 8, 18)),
        ("600000", "2024-06-07", "daily", "hfq", 31.0, 2, 2, TS(2024, 6, 8, 18)),
        ("600000", "2024-06-07", "weekly", "hfq", 99.0, 1, 1, TS(2024, 6, 7, 18)),
    ])
    alone = load_jobs.refresh_bars(spark, feed, None, str(tmp_path / "alone"), "2024-06-07").where("freq = 'weekly'")
    target = str(tmp_path / "after-monday")
    monday = load_jobs.refresh_bars(spark, feed, None, target, "2024-06-03").where("freq = 'weekly'")
    assert [r.close for r in monday.collect()] == [30.0]
    tuesday = load_jobs.refresh_bars(spark, feed, None, target, "2024-06-11").where("freq = 'weekly'")
    assert [(str(r.trade_date), r.close) for r in tuesday.collect()] == [("2024-06-07", 31.0)]
    friday = load_jobs.refresh_bars(spark, feed, None, target, "2024-06-07").where("freq = 'weekly'")
    assert _table(friday) == _table(alone) and [r.close for r in friday.collect()] == [99.0]


def test_chip_load_keeps_the_latest_download_and_replaces_the_table(spark, tmp_path):
    target, columns = str(tmp_path / "chips"), "symbol string, trade_date date, profit_ratio double, landed_at timestamp"
    spark.createDataFrame([("old", dt.date(2020, 1, 2), 0.5, TS(2020, 1, 2))], columns).write.parquet(target)
    first, second = TS(2024, 2, 1, 18), TS(2024, 4, 1, 18)
    feed = spark.createDataFrame(
        [("000001", dt.date(2024, 1, 2), 0.25, second), ("000001", dt.date(2024, 1, 2), 0.75, first),
         ("000001", dt.date(2024, 1, 3), 0.5, first), ("000001", dt.date(2024, 1, 3), 0.5, first),
         ("000001", dt.date(2024, 2, 1), 0.5, first), ("000001", dt.date(2024, 2, 1), float("nan"), second),
         ("999999", dt.date(2024, 1, 2), 0.125, first)], columns)  # the last one is delisted
    out = load_jobs.load_chip_distribution(spark, feed, target)
    assert sorted((r.symbol, str(r.trade_date), r.profit_ratio, r.landed_at) for r in out.collect()) == [
        ("000001", "2024-01-02", 0.25, second), ("000001", "2024-01-03", 0.5, first),
        ("000001", "2024-02-01", None, second), ("999999", "2024-01-02", 0.125, first)]
