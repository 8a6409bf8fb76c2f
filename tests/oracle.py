"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table under ``root`` registered as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).isoformat()
        except (ValueError, TypeError):
            return str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    parts = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        parts.append((v is None, "" if v is None else str(v)))
    return tuple(parts)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9, abs_: float = 1e-7) -> None:
    """Rows match as multisets (or in order), floats within a tolerance."""
    got_pd = spark_df.toPandas()
    columns = list(got_pd.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got = _rows(got_pd, columns)
    exp = _rows(expected, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b, rel, abs_), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{e}"
