"""Indicators on small hand-built series, with worked values and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from marketframes.operators.indicators import (adx_values, atr_values, calculate_indicators,
                                               ema_values, parse_specs, rsi_values,
                                               single_indicator)

SCHEMA = "symbol string, trade_date date, open double, high double, low double, close double, volume double"


def _series(spark, closes, symbol="000001", volumes=None, highs=None, lows=None):
    day = dt.date(2024, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes else 100.0
        h = highs[i] if highs else (None if c is None else c + 1)
        lo = lows[i] if lows else (None if c is None else c - 1)
        rows.append((symbol, day + dt.timedelta(days=i), c, h, lo, c, v))
    return spark.createDataFrame(rows, SCHEMA)


def _col(df, name):
    return [None if r[name] is None else round(r[name], 6)
            for r in df.orderBy("symbol", "trade_date").collect()]


def test_ema_worked_example(spark):
    df = single_indicator(_series(spark, [1.0, 2.0, 3.0, 7.0, 9.0]), "ema", {"timeperiod": 3}, ["ema"])
    assert _col(df, "ema") == [None, None, 2.0, 4.5, 6.75]


def test_rsi_worked_example(spark):
    df = single_indicator(_series(spark, [1.0, 2.0, 1.0, 3.0]), "rsi", {"timeperiod": 2}, ["rsi"])
    assert _col(df, "rsi") == [None, None, 50.0, round(250 / 3, 6)]


def test_bollinger_worked_example(spark):
    df = single_indicator(_series(spark, [1.0, 3.0]), "bollinger_bands", {"timeperiod": 2},
                          ["upper", "middle", "lower"])
    row = df.orderBy("trade_date").collect()[1]
    assert (row["upper"], row["middle"], row["lower"]) == (4.0, 2.0, 0.0)


def test_obv_worked_example(spark):
    df = single_indicator(_series(spark, [10.0, 11.0, 11.0, 9.0], volumes=[5.0, 3.0, 7.0, 2.0]),
                          "obv", {}, ["obv"])
    assert _col(df, "obv") == [5.0, 8.0, 8.0, 6.0]


def test_obv_stays_null_after_gap(spark):
    df = single_indicator(_series(spark, [10.0, 11.0, None, 9.0, 12.0]), "obv", {}, ["obv"])
    assert _col(df, "obv") == [100.0, 200.0, None, None, None]


def test_series_starts_at_first_complete_row(spark):
    series = _series(spark, [None, None, 1.0, 2.0, 3.0, 7.0, 9.0])
    df = single_indicator(series, "ema", {"timeperiod": 3}, ["ema"])
    assert _col(df, "ema") == [None, None, 2.0, 4.5, 6.75]


def test_frame_null_only_while_in_frame(spark):
    series = _series(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0, 8.0])
    df = calculate_indicators(series, [{"name": "ma", "params": {"timeperiod": 2}}])
    assert _col(df, "MA2") == [None, 1.5, 2.5, None, None, 5.5, 6.5, 7.5]


def test_recursive_null_is_sticky(spark):
    series = _series(spark, [1.0, 2.0, 3.0, 4.0, None, 5.0, 6.0])
    df = calculate_indicators(series, [{"name": "ema", "params": {"timeperiod": 2}}])
    assert _col(df, "EMA2")[4:] == [None, None, None]


def test_kdj_first_row_and_flat_range(spark):
    series = _series(spark, [5.0] * 14, highs=[5.0] * 14, lows=[5.0] * 14)
    df = calculate_indicators(series, [{"name": "kdj"}])
    k = _col(df, "kdj_K")
    assert k[:12] == [None] * 12 and k[12:] == [0.0, 0.0]


def test_default_columns_and_unknown_names():
    cols = [c for s in parse_specs() for c in s.columns]
    assert cols == ["MA30", "EMA30", "macd_MACD", "macd_Signal", "macd_Histogram", "RSI14",
                    "kdj_K", "kdj_D", "kdj_J", "ADX14", "bollinger_bands_Upper",
                    "bollinger_bands_Middle", "bollinger_bands_Lower", "ATR14", "OBV"]
    assert parse_specs([{"name": "nope"}]) == []
    with pytest.raises(ValueError):
        parse_specs([{"name": "macd"}, {"name": "macd"}])
    assert len(parse_specs([{"name": "macd"}, {"name": "macd", "alias": "m2"}])) == 2


def _brute_ema(x, n):
    out = [None] * len(x)
    for t in range(n - 1, len(x)):
        e = sum(x[:n]) / n
        for i in range(n, t + 1):
            e = e + 2 / (n + 1) * (x[i] - e)
        out[t] = e
    return out


def test_ema_matches_brute_force():
    rng = random.Random(7)
    x = [rng.uniform(5, 15) for _ in range(60)]
    got = ema_values(x, 10)
    want = _brute_ema(x, 10)
    for g, w in zip(got, want):
        assert (w is None and math.isnan(g)) or math.isclose(g, w, rel_tol=1e-12)


def _brute_wilder(values, n, first):
    """Seed with the mean of ``values[first-n+1 .. first]``, then Wilder-smooth."""
    out = {}
    a = sum(values[first - n + 1:first + 1]) / n
    out[first] = a
    for i in range(first + 1, len(values)):
        a = a + (values[i] - a) / n
        out[i] = a
    return out


def test_atr_and_rsi_match_brute_force():
    rng = random.Random(11)
    close = [rng.uniform(5, 15) for _ in range(50)]
    high = [c + rng.uniform(0, 2) for c in close]
    low = [c - rng.uniform(0, 2) for c in close]
    n = 5
    tr = [None] + [max(high[i] - low[i], abs(high[i] - close[i - 1]), abs(low[i] - close[i - 1]))
                   for i in range(1, 50)]
    want = _brute_wilder(tr, n, n)
    got = atr_values(high, low, close, n)
    for i, w in want.items():
        assert math.isclose(got[i], w, rel_tol=1e-12)
    gains = [None] + [max(close[i] - close[i - 1], 0) for i in range(1, 50)]
    losses = [None] + [max(close[i - 1] - close[i], 0) for i in range(1, 50)]
    g, lo = _brute_wilder(gains, n, n), _brute_wilder(losses, n, n)
    got = rsi_values(close, n)
    for i in g:
        assert math.isclose(got[i], 100 * g[i] / (g[i] + lo[i]), rel_tol=1e-9)


def test_adx_first_row_and_range():
    rng = random.Random(3)
    close = [rng.uniform(5, 15) for _ in range(80)]
    high = [c + rng.uniform(0, 2) for c in close]
    low = [c - rng.uniform(0, 2) for c in close]
    got = adx_values(high, low, close, 14)
    assert all(math.isnan(v) for v in got[:27])
    assert all(0 <= v <= 100 for v in got[27:])
