"""Recursive indicators that take one bar at a time and can be put away between bars.

All that is kept of a series is a handful of averages and its last bar, so it can go
on from any bar without those before it.  Periods count bars.  A value is NaN while
its indicator warms up, and from the first bar on that lacks one of its inputs.
"""

from __future__ import annotations

import json
import math

#: What ``RunningIndicators.add`` returns, in this order.
OUTPUTS = ("EMA30", "macd_MACD", "macd_Signal", "macd_Histogram", "RSI14", "ADX14", "ATR14")


def _average(kept: list[float], x: float, n: int, weight: float) -> float:
    """Add ``x`` to the average in ``kept`` (values seen, average), which begins with the mean of ``n`` values."""
    kept[0] += 1
    kept[1] += x / n if kept[0] <= n else (x - kept[1]) * weight
    return kept[1] if kept[0] >= n else math.nan


def exponential(kept: list[float], x: float, n: int) -> float:
    return _average(kept, x, n, 2.0 / (n + 1))


def smoothed(kept: list[float], x: float, n: int) -> float:
    return _average(kept, x, n, 1.0 / n)


def true_range(high: float, low: float, close_before: float) -> float:
    return max(high - low, abs(high - close_before), abs(low - close_before))


class DirectionalIndex:
    """Average directional index: how one-sided highs and lows have moved, from bar ``2 * n - 1`` on."""

    def __init__(self, n: int, kept: dict | None = None):
        self.n = n
        self.kept = kept or {"moves": 0, "up": 0.0, "down": 0.0, "range": 0.0, "average": [0, 0.0]}

    def add(self, up: float, down: float, span: float) -> float:
        """Take the rise of the high, the fall of the low and the true range of the next bar."""
        kept, n = self.kept, self.n
        kept["moves"] += 1
        moves = {"up": up if up > down and up > 0 else 0.0, "down": down if down > up and down > 0 else 0.0, "range": span}
        for name, x in moves.items():
            kept[name] += x - (kept[name] / n if kept["moves"] >= n else 0.0)
        if kept["moves"] < n:
            return math.nan
        both = kept["up"] + kept["down"]
        average = kept["average"]
        if kept["range"] and both:
            return smoothed(average, 100.0 * abs(kept["up"] - kept["down"]) / both, n)
        # no direction: counts as none at the start, later leaves the average as it is
        return smoothed(average, 0.0 if average[0] < n else average[1], n)


class RunningIndicators:
    """The recursive indicators of one series with their usual periods, after its last bar."""

    def __init__(self, saved: str | None = None):
        self.kept = json.loads(saved) if saved else {
            "last": None, "bars": 0, "close_missing": False, "range_missing": False,
            **{name: [0, 0.0] for name in ("ema", "fast", "slow", "signal", "gain", "loss", "range")},
            "direction": DirectionalIndex(14).kept}

    def saved(self) -> str:
        return json.dumps(self.kept)

    def add(self, opened: float, high: float, low: float, close: float, volume: float) -> tuple[float, ...]:
        """The indicators at the next bar; missing values are NaN.  A series starts at its first whole bar."""
        kept = self.kept
        if kept["last"] is None and any(map(math.isnan, (opened, high, low, close, volume))):
            return (math.nan,) * len(OUTPUTS)
        kept["close_missing"] |= math.isnan(close)
        kept["range_missing"] |= math.isnan(high + low + close)
        before, kept["last"] = kept["last"], [high, low, close]
        kept["bars"] += 1
        by_close = (math.nan,) * 5 if kept["close_missing"] else self._by_close(close, before)
        by_range = (math.nan,) * 2 if kept["range_missing"] else self._by_range(high, low, before)
        return (*by_close, *by_range)

    def _by_close(self, close: float, before: list[float] | None) -> tuple[float, ...]:
        kept = self.kept
        ema = exponential(kept["ema"], close, 30)
        # both averages start to count on bar 26, so the fast one leaves out the oldest closes
        fast = exponential(kept["fast"], close, 12) if kept["bars"] > 26 - 12 else math.nan
        line = fast - exponential(kept["slow"], close, 26)
        signal = math.nan if math.isnan(line) else exponential(kept["signal"], line, 9)
        if math.isnan(signal):
            line = math.nan
        rsi = math.nan
        if before:
            move = close - before[2]
            gain, loss = smoothed(kept["gain"], max(move, 0.0), 14), smoothed(kept["loss"], max(-move, 0.0), 14)
            rsi = 100.0 * gain / (gain + loss) if gain + loss else 0.0
        return ema, line, signal, line - signal, rsi

    def _by_range(self, high: float, low: float, before: list[float] | None) -> tuple[float, float]:
        if not before:
            return math.nan, math.nan
        span = true_range(high, low, before[2])
        adx = DirectionalIndex(14, self.kept["direction"]).add(high - before[0], before[1] - low, span)
        return adx, smoothed(self.kept["range"], span, 14)
