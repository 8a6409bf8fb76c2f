"""Series cleaning: gap filling, outliers, scaling, combining and alignment.

A series is the rows of one key (a symbol, an index code) ordered by date.
Every operator here is a window function partitioned by the key, so Spark
does one hash shuffle on the key and one sort per partition, and all
frames that share that partitioning reuse it.  A key's group is one series
of bars, bounded by the trading calendar (about 250 rows a year), not by
the size of the table, so no group grows with the data.

Whole-series statistics (mean, sample deviation, min, max) are windows
without an order, evaluated once per group next to the rows they scale:
no separate aggregate and join back.

Operators take the value columns to treat, the key columns and the order
column, and return the same rows with those columns replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_single_row

FILL_METHODS = ("forward", "backward", "interpolate")
OUTLIER_METHODS = ("clip", "mask")
SCALE_METHODS = ("minmax", "zscore")


def _ordered(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def _running_back(keys: Sequence[str], order: str):
    """Rows from the current one to the end of the key, as a running frame.

    Spark evaluates a frame ending at the partition's end by recomputing it
    for every row, which is quadratic in the series length; the same rows
    taken in descending order form a running frame, computed in one pass.
    The descending sort reuses the key partitioning (no second shuffle).
    """
    return (Window.partitionBy(*keys).orderBy(F.col(order).desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _whole(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def _check_limit(limit: int | None) -> None:
    if limit is not None and (not isinstance(limit, int) or limit < 1):
        raise ValueError(f"limit must be a positive integer or None, not {limit!r}")


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def fill_forward(df: DataFrame, columns: str | Sequence[str], keys: Sequence[str] = ("symbol",),
                 order: str = "trade_date", limit: int | None = None) -> DataFrame:
    """A null takes the nearest earlier non-null value of its key within ``limit`` rows.

    ``limit=None`` carries a value forward without bound.  Nulls before a
    key's first value stay null.
    """
    _check_limit(limit)
    w = _ordered(keys, order).rowsBetween(
        Window.unboundedPreceding if limit is None else -limit, Window.currentRow)
    for c in _as_list(columns):
        df = df.withColumn(c, F.last(F.col(c), ignorenulls=True).over(w))
    return df


def fill_backward(df: DataFrame, columns: str | Sequence[str], keys: Sequence[str] = ("symbol",),
                  order: str = "trade_date", limit: int | None = None) -> DataFrame:
    """A null takes the nearest later non-null value of its key within ``limit`` rows."""
    _check_limit(limit)
    if limit is None:
        w = _running_back(keys, order)
        for c in _as_list(columns):
            df = df.withColumn(c, F.last(F.col(c), ignorenulls=True).over(w))
        return df
    w = _ordered(keys, order).rowsBetween(Window.currentRow, limit)
    for c in _as_list(columns):
        df = df.withColumn(c, F.first(F.col(c), ignorenulls=True).over(w))
    return df


def _interpolated(c: str, pos: Column, w_before, w_after, limit: int | None) -> Column:
    """Linear interpolation of ``c`` on row position ``pos``.

    The previous and next known points are carried as (position, value)
    structs; inner gaps are linear between them, leading and trailing gaps
    take the nearest value.  With ``limit`` a gap row is filled only when a
    known point lies within ``limit`` rows on either side.
    """
    x = F.col(c)
    point = F.when(x.isNotNull(), F.struct(pos.alias("p"), x.alias("v")))
    prev = F.last(point, ignorenulls=True).over(w_before)
    nxt = F.last(point, ignorenulls=True).over(w_after)
    linear = prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"])
    filled = (F.when(x.isNotNull(), x)
              .when(prev.isNotNull() & nxt.isNotNull(), linear)
              .when(prev.isNotNull(), prev["v"])
              .otherwise(nxt["v"]))
    if limit is None:
        return filled
    near = ((prev.isNotNull() & (pos - prev["p"] <= limit))
            | (nxt.isNotNull() & (nxt["p"] - pos <= limit)))
    return F.when(x.isNotNull() | near, filled)


def fill_interpolate(df: DataFrame, columns: str | Sequence[str],
                     keys: Sequence[str] = ("symbol",), order: str = "trade_date",
                     limit: int | None = None) -> DataFrame:
    """Fill nulls by linear interpolation on row position within each key.

    ``_ _ 1 _ _ _ 5 _ _`` becomes ``1 1 1 2 3 4 5 5 5``; with ``limit=1`` it
    becomes ``_ 1 1 2 _ 4 5 5 _``.
    """
    _check_limit(limit)
    w = _ordered(keys, order)
    pos_name = "_series_pos"
    out = df.withColumn(pos_name, F.row_number().over(w))
    pos = F.col(pos_name)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = _running_back(keys, order)
    for c in _as_list(columns):
        out = out.withColumn(c, _interpolated(c, pos, before, after, limit))
    return out.drop(pos_name)


def fill_gaps(df: DataFrame, columns: str | Sequence[str], method: str = "forward",
              keys: Sequence[str] = ("symbol",), order: str = "trade_date",
              limit: int | None = None) -> DataFrame:
    """Fill nulls by ``method``: forward, backward or interpolate."""
    if method == "forward":
        return fill_forward(df, columns, keys, order, limit)
    if method == "backward":
        return fill_backward(df, columns, keys, order, limit)
    if method == "interpolate":
        return fill_interpolate(df, columns, keys, order, limit)
    raise ValueError(f"unknown fill method {method!r}; use one of {FILL_METHODS}")


def _bounds(c: str, k: float, keys: Sequence[str]) -> tuple[Column, Column, Column]:
    w = _whole(keys)
    mean = F.avg(F.col(c)).over(w)
    sd = F.stddev_samp(F.col(c)).over(w)
    return mean - F.lit(k) * sd, mean + F.lit(k) * sd, sd


def clip_outliers(df: DataFrame, columns: str | Sequence[str], keys: Sequence[str] = ("symbol",),
                  k: float = 3.0) -> DataFrame:
    """Clamp values to mean +/- ``k`` sample deviations of their key's non-null values.

    Nulls stay null; a key with a single value (deviation undefined) is
    unchanged.
    """
    for c in _as_list(columns):
        lower, upper, sd = _bounds(c, k, keys)
        x = F.col(c)
        df = df.withColumn(c, F.when(sd.isNull() | x.isNull(), x)
                           .when(x < lower, lower).when(x > upper, upper).otherwise(x))
    return df


def mask_outliers(df: DataFrame, columns: str | Sequence[str], keys: Sequence[str] = ("symbol",),
                  k: float = 3.0) -> DataFrame:
    """Null out values strictly outside mean +/- ``k`` sample deviations; rows stay."""
    for c in _as_list(columns):
        lower, upper, sd = _bounds(c, k, keys)
        x = F.col(c)
        df = df.withColumn(c, F.when(sd.isNotNull() & ((x < lower) | (x > upper)),
                                     F.lit(None).cast("double")).otherwise(x))
    return df


def handle_outliers(df: DataFrame, columns: str | Sequence[str], method: str = "clip",
                    keys: Sequence[str] = ("symbol",), k: float = 3.0) -> DataFrame:
    """Treat outliers by ``method``: clip or mask."""
    if method == "clip":
        return clip_outliers(df, columns, keys, k)
    if method == "mask":
        return mask_outliers(df, columns, keys, k)
    raise ValueError(f"unknown outlier method {method!r}; use one of {OUTLIER_METHODS}")


def minmax_scaled(c: str, keys: Sequence[str]) -> Column:
    """``(x - min) / (max - min)`` over the key; a constant key gives 0.5 on every row."""
    w = _whole(keys)
    lo, hi = F.min(F.col(c)).over(w), F.max(F.col(c)).over(w)
    x = F.col(c).cast("double")
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def zscore_scaled(c: str, keys: Sequence[str]) -> Column:
    """``(x - mean) / sample deviation`` over the key.

    Zero deviation gives 0 on every row, a single value gives null.
    """
    w = _whole(keys)
    mean, sd = F.avg(F.col(c)).over(w), F.stddev_samp(F.col(c)).over(w)
    x = F.col(c).cast("double")
    return F.when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)


def normalize_minmax(df: DataFrame, columns: str | Sequence[str],
                     keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Scale each key's values to 0..1 by their min and max."""
    for c in _as_list(columns):
        df = df.withColumn(c, minmax_scaled(c, keys))
    return df


def normalize_zscore(df: DataFrame, columns: str | Sequence[str],
                     keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Standardize each key's values by mean and sample deviation."""
    for c in _as_list(columns):
        df = df.withColumn(c, zscore_scaled(c, keys))
    return df


def normalize(df: DataFrame, columns: str | Sequence[str], method: str = "minmax",
              keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Scale values by ``method``: minmax or zscore."""
    if method == "minmax":
        return normalize_minmax(df, columns, keys)
    if method == "zscore":
        return normalize_zscore(df, columns, keys)
    raise ValueError(f"unknown scaling method {method!r}; use one of {SCALE_METHODS}")


def align_series(df: DataFrame, series_key: str, date_col: str = "trade_date") -> DataFrame:
    """Rows whose date is present in every series named by ``series_key``.

    The number of series is one global distinct count, attached to the
    per-date counts as a one-row broadcast.  Per-date counts are grouped
    aggregates over distinct (date, series) pairs, so they are exact and
    combine map-side.  With fewer than two series every row passes (each
    date trivially holds all of them).
    """
    pairs = df.select(date_col, series_key).distinct()
    total = pairs.agg(F.countDistinct(series_key).alias("_series"))
    counts = pairs.groupBy(date_col).agg(F.count(F.lit(1)).alias("_present"))
    shared = (join_single_row(counts, total)
              .where(F.col("_present") == F.col("_series")).select(date_col))
    return df.join(shared, date_col, "left_semi")


def combine_scaled(df: DataFrame, columns: Sequence[str], weights: Sequence[float] | None = None,
                   keys: Sequence[str] = ("symbol",), out: str = "combined") -> DataFrame:
    """Weighted sum of the min-max scaled ``columns`` of each key.

    Weights that are missing or of the wrong length become equal weights;
    they are not rescaled.  A null in any input gives a null sum.
    """
    columns = list(columns)
    if not columns:
        raise ValueError("combine_scaled needs at least one column")
    if weights is None or len(weights) != len(columns):
        weights = [1.0 / len(columns)] * len(columns)
    total = None
    for c, wt in zip(columns, weights):
        term = F.lit(float(wt)) * minmax_scaled(c, keys)
        total = term if total is None else total + term
    return df.withColumn(out, total)


def combine_frames(frames: Sequence[DataFrame], weights: Sequence[float] | None = None,
                   keys: Sequence[str] = ("symbol",), order: str = "trade_date",
                   out: str = "combined") -> DataFrame:
    """Weighted sum of separately computed series on the dates they share.

    Each frame holds the keys, the order column and its values in the first
    other column, one row per key and date.  Dates that a key lacks in any
    frame are dropped before scaling; weights work as in ``combine_scaled``.
    """
    if not frames:
        raise ValueError("combine_frames needs at least one frame")
    joined, columns = None, [f"_series_{i}" for i in range(len(frames))]
    for frame, name in zip(frames, columns):
        value = next(c for c in frame.columns if c not in (*keys, order))
        part = frame.select(*keys, order, F.col(value).alias(name))
        joined = part if joined is None else joined.join(part, [*keys, order])
    return combine_scaled(joined, columns, weights, keys, out).select(*keys, order, out)
