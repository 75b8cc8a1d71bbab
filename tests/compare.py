"""Result comparison between Spark DataFrames and DuckDB results.

Values are normalised (dates and timestamps to UTC ISO text, whole numbers to
int, decimals and floats to float) and rows compared as multisets, or in
order when the report promises an order. Floats compare with a small relative
tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd


def canon(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(canon(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, (float, np.floating, decimal.Decimal)):
        f = float(value)
        if math.isinf(f):
            return f
        if f == int(f) and abs(f) < 2**53:
            return int(f)
        return f
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, np.datetime64):
        return canon(pd.Timestamp(value))
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4e}" if v else "0"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(canon(v) for v in r) for r in rows]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, label: str = ""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    bad = [(i, g, w) for i, (g, w) in enumerate(zip(got, want)) if not _close(g, w)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(v) for v in row) for row in cur.fetchall()]
