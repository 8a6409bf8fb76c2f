"""Join helpers: size-checked broadcasts and one-row parameter tables.

A broadcast is only requested for a side whose row count was checked to be
small; beyond the limit the plan falls back to an ordinary shuffle join (and
AQE may still turn it into a broadcast once it has measured the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a
    large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is checked to be small, else ``df`` unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate) to every row.

    A global aggregate has exactly one row, so broadcasting it is always
    safe; the join is an equi-join on a constant key.
    """
    key = "_one_row_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "left")
            .drop(key))
