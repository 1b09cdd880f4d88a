"""Compare a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``sf_dir`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Sums and means may differ in the last bits between engines: compare significant digits.
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def bag(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 10, drop: tuple[str, ...] = ()):
    """(problems, spark_rows, duck_rows); problems is empty when both agree as bags."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_all = cur.fetchall()
    problems = []
    if [c for c in names if c not in drop] != cols:
        problems.append(f"columns differ: spark {cols} vs sql {names}")
        return problems, got, want_all
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want_all]
    a, b = bag(got, digits), bag(want, digits)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        problems.append(f"rows differ ({len(got)} vs {len(want)}): spark-only {only_spark} sql-only {only_sql}")
    return problems, got, want


def close(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def same(df, keys, want):
    """``df`` has one row for each key of ``want``, with its values."""
    got = {tuple(r[k] for k in keys): [r[c] for c in df.columns if c not in keys] for r in df.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(close(a, b) if isinstance(a, float) or isinstance(b, float) else a == b
                   for a, b in zip(got[key], values, strict=True)), (key, got[key], values)
    assert got
