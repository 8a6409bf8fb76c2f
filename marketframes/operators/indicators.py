"""Technical indicators for every series of a bar table in one job.

A series is the ordered bars of one key (a symbol, an index code).  Periods
count rows, not days.  A series starts at its first row with every input
column present; rows before it get null indicators.

Frame indicators (moving average, Bollinger bands, the stochastic K/D/J
lines, on-balance volume) are Spark window functions over one window spec,
partitioned by the key and ordered by date, so they run in the JVM under a
single sort.  An output is null while a null input lies inside its frame.

Recursive indicators (EMA, MACD, RSI, ATR, ADX) are recurrences that no
window frame expresses, and their closed forms overflow on long series.
They run in one grouped Arrow pass per key (``applyInPandas``), placed after
the window step so it reuses the same hash partitioning: no extra shuffle.
A key's group is one series of bars, which the calendar bounds (about 250
rows a year per key), whatever the size of the table.  Once a null input
is met, a recursive output stays null for the rest of the series.

Warm-ups and seeds follow the usual definitions: EMA seeds with the mean of
its first n values; RSI, ATR and ADX are Wilder-smoothed; MACD seeds both
averages at row slow-1.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .running_indicators import DirectionalIndex, true_range

OHLCV = ("open", "high", "low", "close", "volume")

# Default indicator list and parameters, in output order.
DEFAULT_SPECS = (
    {"name": "ma", "params": {"timeperiod": 30}},
    {"name": "ema", "params": {"timeperiod": 30}},
    {"name": "macd", "params": {"fastperiod": 12, "slowperiod": 26, "signalperiod": 9}},
    {"name": "rsi", "params": {"timeperiod": 14}},
    {"name": "kdj", "params": {"fastk_period": 9, "slowk_period": 3, "slowd_period": 3}},
    {"name": "adx", "params": {"timeperiod": 14}},
    {"name": "bollinger_bands", "params": {"timeperiod": 20, "nbdevup": 2.0, "nbdevdn": 2.0}},
    {"name": "atr", "params": {"timeperiod": 14}},
    {"name": "obv", "params": {}},
)

RECURSIVE = frozenset({"ema", "macd", "rsi", "adx", "atr"})
FRAME = frozenset({"ma", "kdj", "bollinger_bands", "obv"})
MULTI_OUTPUTS = {
    "macd": ("MACD", "Signal", "Histogram"),
    "kdj": ("K", "D", "J"),
    "bollinger_bands": ("Upper", "Middle", "Lower"),
}
_PARAM_DEFAULTS = {s["name"]: s["params"] for s in DEFAULT_SPECS}


@dataclass(frozen=True)
class Spec:
    """One requested indicator: its name, parameters and output columns."""

    name: str
    params: tuple[tuple[str, float], ...]
    columns: tuple[str, ...]

    def param(self, key: str):
        return dict(self.params)[key]


def _default_columns(name: str, params: dict, alias: str | None) -> tuple[str, ...]:
    if name in MULTI_OUTPUTS:
        prefix = alias or name
        return tuple(f"{prefix}_{part}" for part in MULTI_OUTPUTS[name])
    if alias:
        return (alias,)
    if name == "obv":
        return ("OBV",)
    return (f"{name.upper()}{int(params['timeperiod'])}",)


def parse_specs(specs: Iterable[dict] | None = None) -> list[Spec]:
    """Normalise ``[{name, params, alias?}]``; unknown names are skipped.

    Parameters default per indicator; MACD periods are swapped when slow is
    shorter than fast.  Two specs producing the same column name are an
    error: give one of them an ``alias``.
    """
    out: list[Spec] = []
    seen: set[str] = set()
    for raw in specs if specs is not None else DEFAULT_SPECS:
        name = raw.get("name")
        if name not in _PARAM_DEFAULTS:
            continue
        params = dict(_PARAM_DEFAULTS[name])
        params.update(raw.get("params") or {})
        for key, value in params.items():
            if key.endswith("period") and (int(value) != value or value < 1):
                raise ValueError(f"{name}: {key} must be a positive whole number, got {value!r}")
        if name == "macd" and params["slowperiod"] < params["fastperiod"]:
            params["fastperiod"], params["slowperiod"] = params["slowperiod"], params["fastperiod"]
        columns = _default_columns(name, params, raw.get("alias"))
        clash = seen.intersection(columns)
        if clash:
            raise ValueError(f"indicator columns {sorted(clash)} requested twice; add an alias")
        seen.update(columns)
        out.append(Spec(name, tuple(sorted(params.items())), columns))
    return out


# ---------------------------------------------------------------------------
# Frame indicators (JVM side)


def _window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def with_series_position(df: DataFrame, keys: Sequence[str], order: str,
                         required: Sequence[str], name: str = "_pos") -> DataFrame:
    """Add the 0-based row position within the series, null before it starts.

    The series starts at the first row where every ``required`` column is
    present.
    """
    w = _window(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    started = F.max(complete.cast("int")).over(running)
    df = df.withColumn(f"{name}_started", started)
    return (df.withColumn(name, F.when(F.col(f"{name}_started") == 1,
                                       F.sum(f"{name}_started").over(running) - 1))
            .drop(f"{name}_started"))


def _framed(agg: Column, inputs: Sequence[str], n: int, pos: Column, w) -> Column:
    """``agg`` over the last ``n`` rows, null unless all of them are in the
    series with every input present."""
    frame = w.rowsBetween(1 - n, Window.currentRow)
    ok = pos >= F.lit(n - 1)
    for c in inputs:
        ok = ok & (F.count(c).over(frame) == F.lit(n))
    return F.when(ok, agg.over(frame))


def _ma(x: str, n: int, pos: Column, w) -> Column:
    return _framed(F.avg(x), (x,), n, pos, w)


def _bollinger(x: str, n: int, up: float, dn: float, pos: Column, w) -> list[Column]:
    mid = _framed(F.avg(x), (x,), n, pos, w)
    dev = _framed(F.stddev_pop(x), (x,), n, pos, w)
    return [mid + F.lit(float(up)) * dev, mid, mid - F.lit(float(dn)) * dev]


def _add_kdj(df: DataFrame, spec: Spec, pos: Column, w) -> DataFrame:
    fk, sk, sd = (int(spec.param(k)) for k in ("fastk_period", "slowk_period", "slowd_period"))
    k_col, d_col, j_col = spec.columns
    raw = f"_{k_col}_raw"
    frame = w.rowsBetween(1 - fk, Window.currentRow)
    lowest, highest = F.min("low").over(frame), F.max("high").over(frame)
    spread = highest - lowest
    ok = ((pos >= F.lit(fk - 1)) & (F.count("low").over(frame) == F.lit(fk))
          & (F.count("high").over(frame) == F.lit(fk)) & F.col("close").isNotNull())
    value = F.when(spread == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("close") - lowest, spread) * F.lit(100.0))
    df = df.withColumn(raw, F.when(ok, value))
    # K is defined from row fk + sk - 2, but all three lines are first
    # reported at row fk + sk + sd - 3, once D is.
    full_k = f"_{k_col}_full"
    df = df.withColumn(full_k, _framed(F.avg(raw), (raw,), sk, pos, w))
    df = df.withColumn(d_col, _framed(F.avg(full_k), (full_k,), sd, pos, w))
    df = df.withColumn(k_col, F.when(pos >= F.lit(fk + sk + sd - 3), F.col(full_k)))
    return (df.withColumn(j_col, F.lit(3.0) * F.col(k_col) - F.lit(2.0) * F.col(d_col))
            .drop(raw, full_k))


def _add_obv(df: DataFrame, spec: Spec, keys: Sequence[str], order: str, w) -> DataFrame:
    """Running signed volume from the first row with close and volume.

    A null close or volume at or after that row makes the output null from
    there on.
    """
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = with_series_position(df, keys, order, ("close", "volume"), "_obv_pos")
    in_series = F.col("_obv_pos").isNotNull()
    gap = in_series & (F.col("close").isNull() | F.col("volume").isNull())
    step = (F.when(F.col("_obv_pos") == 0, F.lit(0.0))
            .otherwise(F.signum(F.col("close") - F.lag("close").over(w))) * F.col("volume"))
    df = df.withColumn("_obv_gaps", F.sum(F.when(gap, 1).otherwise(0)).over(running))
    first_volume = F.when(F.col("_obv_pos") == 0, F.col("volume")).otherwise(F.lit(0.0))
    obv = F.sum(F.when(in_series, step + first_volume)).over(running)
    return (df.withColumn(spec.columns[0], F.when(in_series & (F.col("_obv_gaps") == 0), obv))
            .drop("_obv_pos", "_obv_gaps"))


def add_frame_indicators(df: DataFrame, specs: Sequence[Spec], keys: Sequence[str],
                         order: str, pos: str = "_pos") -> DataFrame:
    """Append the frame-indicator columns of ``specs`` (window functions)."""
    w = _window(keys, order)
    p = F.col(pos)
    for spec in specs:
        if spec.name == "ma":
            df = df.withColumn(spec.columns[0], _ma("close", int(spec.param("timeperiod")), p, w))
        elif spec.name == "bollinger_bands":
            bands = _bollinger("close", int(spec.param("timeperiod")), spec.param("nbdevup"),
                               spec.param("nbdevdn"), p, w)
            for name, c in zip(spec.columns, bands):
                df = df.withColumn(name, c)
        elif spec.name == "kdj":
            df = _add_kdj(df, spec, p, w)
        elif spec.name == "obv":
            df = _add_obv(df, spec, keys, order, w)
    return df


# ---------------------------------------------------------------------------
# Recursive indicators (one grouped Arrow pass per key)


def _nan_array(n: int) -> list[float]:
    return [math.nan] * n


def ema_values(x: list[float], n: int, start: int = 0) -> list[float]:
    """EMA seeded at row ``start + n - 1`` by the mean of its first n values."""
    out = _nan_array(len(x))
    seed_at = start + n - 1
    if seed_at >= len(x):
        return out
    e = sum(x[start:seed_at + 1]) / n
    out[seed_at] = e
    k = 2.0 / (n + 1)
    for i in range(seed_at + 1, len(x)):
        e = (x[i] - e) * k + e
        out[i] = e
    return out


def macd_values(x: list[float], fast: int, slow: int, signal: int) -> tuple[list[float], ...]:
    """MACD line, signal and histogram; all begin at row slow + signal - 2."""
    size = len(x)
    line, sig, hist = _nan_array(size), _nan_array(size), _nan_array(size)
    s = slow - 1
    if s >= size:
        return line, sig, hist
    kf, ks = 2.0 / (fast + 1), 2.0 / (slow + 1)
    ef = sum(x[s - fast + 1:s + 1]) / fast
    es = sum(x[:slow]) / slow
    raw = [ef - es]
    for i in range(s + 1, size):
        ef = (x[i] - ef) * kf + ef
        es = (x[i] - es) * ks + es
        raw.append(ef - es)
    smoothed = ema_values(raw, signal)
    first = signal - 1
    for j in range(first, len(raw)):
        i = s + j
        line[i], sig[i] = raw[j], smoothed[j]
        hist[i] = raw[j] - smoothed[j]
    return line, sig, hist


def rsi_values(x: list[float], n: int) -> list[float]:
    """Wilder RSI, first at row n: 100 * gain / (gain + loss), 0 when both are exactly 0.

    The first averages are means of the first n moves; each later one keeps
    (n - 1) / n of the average before it, so a flat stretch holds the value.
    """
    out = _nan_array(len(x))
    moves = [b - a for a, b in zip(x, x[1:])]
    if len(moves) < n:
        return out
    gain = sum(max(m, 0.0) for m in moves[:n]) / n
    loss = sum(max(-m, 0.0) for m in moves[:n]) / n
    for row, move in enumerate([None, *moves[n:]], start=n):
        if move is not None:
            gain = (gain * (n - 1) + max(move, 0.0)) / n
            loss = (loss * (n - 1) + max(-move, 0.0)) / n
        out[row] = 100.0 * gain / (gain + loss) if gain + loss else 0.0
    return out


def atr_values(high: list[float], low: list[float], close: list[float], n: int) -> list[float]:
    """Wilder average true range, seeded at row n by the mean of n ranges."""
    size = len(close)
    out = _nan_array(size)
    if n >= size:
        return out
    tr = [true_range(high[i], low[i], close[i - 1]) for i in range(1, size)]
    a = sum(tr[:n]) / n
    out[n] = a
    for i in range(n + 1, size):
        a = (a * (n - 1) + tr[i - 1]) / n
        out[i] = a
    return out


def adx_values(high: list[float], low: list[float], close: list[float], n: int) -> list[float]:
    """Average directional index, first at row 2n - 1."""
    index = DirectionalIndex(n)
    return [math.nan] * min(len(close), 1) + [
        index.add(high[i] - high[i - 1], low[i - 1] - low[i], true_range(high[i], low[i], close[i - 1]))
        for i in range(1, len(close))]


_USES = {"ema": ("close",), "macd": ("close",), "rsi": ("close",),
         "atr": ("high", "low", "close"), "adx": ("high", "low", "close")}


def _sticky_null(values: list[float], gap_from: int) -> list[float]:
    if gap_from < len(values):
        values[gap_from:] = [math.nan] * (len(values) - gap_from)
    return values


def recursive_columns(pdf: pd.DataFrame, specs: Sequence[Spec], order: str,
                      required: Sequence[str]) -> pd.DataFrame:
    """Compute the recursive indicators of one series (one key's rows).

    The series starts at the first row with every ``required`` input; from
    the first later row missing an input an indicator uses, it stays null.
    """
    pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
    size = len(pdf)
    complete = np.ones(size, dtype=bool)
    for c in required:
        complete &= pdf[c].notna().to_numpy()
    start = int(np.argmax(complete)) if complete.any() else size
    arrays = {c: pdf[c].astype("float64").to_numpy()[start:].tolist()
              for c in ("high", "low", "close") if c in pdf.columns}
    for spec in specs:
        used = _USES[spec.name]
        missing = np.zeros(size - start, dtype=bool)
        for c in used:
            missing |= pdf[c].isna().to_numpy()[start:]
        gap_from = int(np.argmax(missing)) if missing.any() else size - start
        if spec.name == "ema":
            results = [ema_values(arrays["close"], int(spec.param("timeperiod")))]
        elif spec.name == "rsi":
            results = [rsi_values(arrays["close"], int(spec.param("timeperiod")))]
        elif spec.name == "macd":
            results = list(macd_values(arrays["close"], int(spec.param("fastperiod")),
                                       int(spec.param("slowperiod")),
                                       int(spec.param("signalperiod"))))
        elif spec.name == "atr":
            results = [atr_values(arrays["high"], arrays["low"], arrays["close"],
                                  int(spec.param("timeperiod")))]
        else:
            results = [adx_values(arrays["high"], arrays["low"], arrays["close"],
                                  int(spec.param("timeperiod")))]
        for name, values in zip(spec.columns, results):
            full = np.full(size, np.nan)
            full[start:] = _sticky_null(values, gap_from)
            pdf[name] = full
    return pdf


def add_recursive_indicators(df: DataFrame, specs: Sequence[Spec], keys: Sequence[str],
                             order: str, required: Sequence[str]) -> DataFrame:
    """Append recursive-indicator columns with one grouped Arrow pass per key."""
    if not specs:
        return df
    new_fields = [T.StructField(c, T.DoubleType(), True) for s in specs for c in s.columns]
    schema = T.StructType(list(df.schema.fields) + new_fields)
    specs = list(specs)
    required = tuple(required)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        return recursive_columns(pdf, specs, order, required)

    return df.groupBy(*keys).applyInPandas(kernel, schema)


# ---------------------------------------------------------------------------
# Public entry points


def calculate_indicators(series: DataFrame, specs: Iterable[dict] | None = None,
                         keys: Sequence[str] = ("symbol",), order: str = "trade_date",
                         required: Sequence[str] = OHLCV,
                         start_on: Sequence[str] | None = None) -> DataFrame:
    """Every requested indicator for every key of ``series`` in one job.

    ``series`` holds one row per (key, date) with open, high, low, close and
    volume (cast to double).  Returns the keys, the date and the indicator
    columns in spec order, one row per input row; with ``start_on``, only
    the rows from each key's first row with those columns present.
    """
    parsed = parse_specs(specs)
    cols = [c for c in OHLCV if c in series.columns]
    df = series.select(*keys, order, *[F.col(c).cast("double").alias(c) for c in cols])
    if start_on:
        df = (with_series_position(df, keys, order, start_on, "_keep")
              .where(F.col("_keep").isNotNull()).drop("_keep"))
    df = with_series_position(df, keys, order, required)
    df = add_frame_indicators(df, [s for s in parsed if s.name in FRAME], keys, order)
    df = add_recursive_indicators(df, [s for s in parsed if s.name in RECURSIVE], keys, order,
                                  required)
    out_cols = [c for s in parsed for c in s.columns]
    return df.select(*keys, order, *out_cols)


def single_indicator(series: DataFrame, name: str, params: dict | None = None,
                     rename: Sequence[str] | None = None, keys: Sequence[str] = ("symbol",),
                     order: str = "trade_date", required: Sequence[str] = OHLCV) -> DataFrame:
    """One indicator on the rows from each series' start onward.

    OBV starts at the first row with close and volume; the others at the
    first row with every ``required`` column.
    """
    start_on = ("close", "volume") if name == "obv" else tuple(required)
    out = calculate_indicators(series, [{"name": name, "params": params or {}}], keys, order,
                               required, start_on)
    if rename:
        produced = [c for c in out.columns if c not in (*keys, order)]
        out = out.select(*keys, order, *[F.col(a).alias(b) for a, b in zip(produced, rename)])
    return out
