"""Streamed indicators equal one run over all bars, whatever lands late, again or after a restart."""

from __future__ import annotations

import datetime as dt
import random

from marketframes.operators.bars import keyed_bars, select_series
from marketframes.operators.indicators import calculate_indicators
from marketframes.operators.running_indicators import OUTPUTS
from marketframes.sources.feeds import FEED_SCHEMAS
from marketframes.streaming.indicator_refresh import read_indicators, start_indicator_refresh

SPECS = [{"name": name} for name in ("ema", "macd", "rsi", "adx", "atr")]


def _bar(symbol, day, close, landed, high=1.0, period="daily", adjust="hfq"):
    """A made-up landed bar; ``landed`` counts hours and is its batch too."""
    return (symbol, str(day), period, adjust, close, close, None if close is None else close + high,
            None if close is None else close - 1, 100, 10.0, 0.0, 0.0, 0.0, 1.0, landed, day.toordinal(),
            dt.datetime(2024, 1, 1) + dt.timedelta(hours=landed))


def _rows(df):
    return {(r.symbol, r.trade_date): [None if r[c] is None else round(r[c], 7) for c in OUTPUTS] for r in df.collect()}


def test_parts_restarts_late_and_restated_bars(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / x) for x in ("landing", "indicators", "checkpoint"))
    rng = random.Random(4)
    days = [dt.date(2021, 9, 1) + dt.timedelta(days=3 * i) for i in range(190)]       # three calendar years
    prices = {(s, d): rng.uniform(5, 15) for s in ("600000", "000001") for d in days}
    late = {("600000", days[20]), ("000001", days[0])}
    first = [_bar(s, d, p, 1, rng.uniform(0, 2)) for (s, d), p in prices.items() if d < days[150] and (s, d) not in late]
    second = [_bar(s, d, p, 2) for (s, d), p in prices.items() if d >= days[150]]
    second += [_bar("600000", days[60], 99.0, 2), _bar("600000", days[61], 1.0, 0),     # restated; an older copy
               _bar("000002", days[5], None, 2), _bar("000002", days[6], 3.0, 2),       # starts without a price
               _bar("000001", days[7], 50.0, 9, period="weekly"), _bar("000001", days[7], 50.0, 9, adjust="qfq")]
    third = [_bar(s, d, prices[s, d], 3) for s, d in late] + [_bar("000001", days[170], None, 3)]  # a price withdrawn
    feed = None
    for number, rows in enumerate((first, second, third, first)):                       # the first file comes twice
        drop = spark.createDataFrame(rows, FEED_SCHEMAS["stock_bar_feed"])
        drop.write.parquet(f"{landing}/drop={number}")
        feed = drop if feed is None else feed.unionByName(drop)
        written = spark.read.parquet(target).count() if number == 3 else None
        start_indicator_refresh(spark, landing, target, checkpoint).awaitTermination()
        got = _rows(read_indicators(spark, target))
        assert got == _rows(calculate_indicators(select_series(keyed_bars(feed)), SPECS))
        if number == 3:
            assert spark.read.parquet(target).count() == written
    assert got["000001", days[169]][0] is not None and got["000001", days[171]] == [None] * len(OUTPUTS)


def test_a_new_bar_writes_one_row(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / x) for x in ("landing", "indicators", "checkpoint"))
    days = [dt.date(2023, 12, 1) + dt.timedelta(days=i) for i in range(40)]
    for number, part in enumerate((days[:-1], days[-1:])):
        rows = [_bar("600000", d, 10.0 + d.day, number) for d in part]
        spark.createDataFrame(rows, FEED_SCHEMAS["stock_bar_feed"]).write.parquet(f"{landing}/drop={number}")
        start_indicator_refresh(spark, landing, target, checkpoint).awaitTermination()
    assert spark.read.parquet(target).count() == len(days)
