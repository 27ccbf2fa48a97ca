"""Comparing a Spark result with a DuckDB result as bags of rows.

Rows are matched on their non-float fields exactly; float fields are then
compared pairwise with a relative tolerance, after sorting each group.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>" if not math.isnan(v) else "NaN")
            floats.append(0.0 if math.isnan(v) else v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: float, b: float, rel: float) -> bool:
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def same_bag(a_rows, b_rows, rel: float = 1e-9):
    """None when the bags match, else a short description of a difference."""
    if len(a_rows) != len(b_rows):
        return f"{len(a_rows)} rows vs {len(b_rows)} rows"
    ga, gb = defaultdict(list), defaultdict(list)
    for r in a_rows:
        k, f = _split(r)
        ga[k].append(f)
    for r in b_rows:
        k, f = _split(r)
        gb[k].append(f)
    for k in set(ga) | set(gb):
        fa, fb = sorted(ga.get(k, [])), sorted(gb.get(k, []))
        if len(fa) != len(fb):
            return f"group {k}: {len(fa)} rows vs {len(fb)} rows"
        for x, y in zip(fa, fb):
            if not all(_close(p, q, rel) for p, q in zip(x, y)):
                return f"group {k}: {x} vs {y}"
    return None


def assert_same_bag(spark_df, con, sql: str, rel: float = 1e-9):
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    diff = same_bag(srows, drows, rel)
    assert diff is None, diff
