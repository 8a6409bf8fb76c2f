"""Listing reports on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketframes.operators.listings import (branch_partners, branch_track_record, hot_stocks, institution_behavior,
                                             stock_selection)
from marketframes.plans.listing_jobs import listing_report

AS_OF = "2024-12-31"
LISTING = ("symbol string, name string, trade_date date, reason string, ret_1 double, ret_2 double, "
           "ret_5 double, ret_10 double")


def test_hot_stocks_count_days_inside_the_window(spark):
    rows = [("000001", "A", dt.date(2024, 12, 30), "x", 9.0, 9.0, 9.0, 9.0),
            ("000001", "A", dt.date(2024, 12, 30), "y", 1.0, 2.0, 7.0, 12.0),
            ("000001", "A", dt.date(2024, 12, 1), "x", 3.0, 4.0, None, 2.0),
            ("000001", "A", dt.date(2024, 11, 30), "x", 50.0, 50.0, 50.0, 50.0),
            ("000002", "B", dt.date(2024, 12, 10), "x", 1.0, 1.0, 1.0, 1.0)]
    got = [tuple(r) for r in hot_stocks(spark.createDataFrame(rows, LISTING), AS_OF).collect()]
    assert got == [("000001", "A", 2, 2.0, 3.0, 7.0, 7.0)]


def test_institution_shares_and_order(spark):
    day = dt.date(2024, 12, 20)
    rows = [("000001", "A", day, 30.0, 10.0, 20.0), ("000001", "A", day, 10.0, 0.0, 10.0),
            ("000002", "B", day, 0.0, 0.0, 0.0), ("000003", "C", day, 0.0, 5.0, -5.0)]
    inst = spark.createDataFrame(rows, "symbol string, name string, trade_date date, buy_amount double, "
                                       "sell_amount double, net_amount double")
    got = [tuple(r) for r in institution_behavior(inst, AS_OF, top_n=2).collect()]
    assert got == [("000001", "A", 40.0, 10.0, 30.0, 2, 80.0, 20.0),
                   ("000002", "B", 0.0, 0.0, 0.0, 1, None, None)]


def test_selection_scores_over_the_joined_stocks(spark):
    def listed(symbol: str, returns: list[float]) -> list[tuple]:
        return [(symbol, symbol, dt.date(2024, 12, 10 + i), "x", 0.0, 0.0, r, 0.0) for i, r in enumerate(returns)]

    listings = spark.createDataFrame(
        listed("000001", [1.0, 3.0]) + listed("000002", [4.0, 4.0, 4.0]) + listed("000003", [9.0] * 5), LISTING)
    day = dt.date(2024, 12, 20)
    inst = spark.createDataFrame([("000001", day, 3e6), ("000002", day, 1e6), ("000003", day, 9e5)],
                                 "symbol string, trade_date date, net_amount double")
    got = [(r.symbol, round(r.score, 9)) for r in stock_selection(listings, inst, AS_OF).collect()]
    assert got == [("000002", 0.6), ("000001", 0.4)]


def test_reports_by_name(spark, sf_small):
    assert "participation" in listing_report(spark, sf_small, "summary", days=60).columns
    with pytest.raises(ValueError, match="hot_stocks"):
        listing_report(spark, sf_small, "hottest")


def test_branch_returns_count_bars_after_the_purchase(spark):
    days = [dt.date(2024, 3, d) for d in (1, 4, 5, 8)]
    bars = spark.createDataFrame(
        [("000001", day, close) for day, close in zip(days, (10.0, 11.0, None, 9.0))]
        + [("000002", day, close) for day, close in zip(days, (0.0, 5.0, 4.0, 4.0))],
        "symbol string, trade_date date, close double")
    seats = spark.createDataFrame(
        [("East", "000001", days[0], "buy"), ("East", "000001", days[0], "buy"),  # two seats, one purchase
         ("East", "000001", days[1], "sell"), ("East", "000002", days[1], "buy"),
         ("West", "000002", days[0], "buy"), ("West", "999999", days[0], "buy")],  # first close 0; no bars
        "branch string, symbol string, trade_date date, side string")
    got = {r.branch: tuple(r)[1:] for r in branch_track_record(seats, bars, (1, 2, 3)).collect()}
    assert got["East"] == pytest.approx((2, (10.0 - 20.0) / 2, -20.0, -10.0, 50.0, 0.0, 0.0))
    assert got["West"] == (2, None, None, None, None, None, None)


def test_branches_that_buy_together(spark):
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    seats = spark.createDataFrame(
        [(b, s, d, "buy") for b, s, d in [("East", "000001", first), ("West", "000001", first), ("West", "000001", first),
                                          ("East", "000002", second), ("West", "000002", second),
                                          ("East", "000003", second), ("North", "000003", second)]]
        + [("North", "000001", first, "sell"), ("North", "000002", second, "sell")],
        "branch string, symbol string, trade_date date, side string")
    assert [tuple(r) for r in branch_partners(seats).collect()] == [("East", "West", 2, 2, second, 2 / 3)]
    assert branch_partners(seats, 1).count() == 2
