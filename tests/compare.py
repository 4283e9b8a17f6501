"""Order-insensitive comparison of query results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["index_bars", "price_ticks", "area_stats", "countries"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "" if math.isinf(v) else "", round(v, 6) if not math.isinf(v) else v))
        else:
            out.append((2, str(v)))
    return tuple(out)


def values_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, root: str, sql: str, key: list[str] | None = None):
    """Return a list of human-readable differences (empty when equal)."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    dcols, exp = duckdb_rows(root, sql)
    exp = [tuple(_norm(v) for v in r) for r in exp]
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return [f"columns differ: {cols} vs {dcols}"]
    if len(got) != len(exp):
        return [f"row count {len(got)} vs {len(exp)}"]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    order = lambda r: _sort_key([r[i] for i in idx] + [r[i] for i in range(len(r)) if i not in idx])
    got.sort(key=order)
    exp.sort(key=order)
    diffs = []
    for g, e in zip(got, exp):
        for c, x, y in zip(cols, g, e):
            if not values_equal(x, y):
                diffs.append(f"{c}: {x!r} vs {y!r} in row {g[:3]}")
                break
        if len(diffs) > 5:
            break
    return diffs
