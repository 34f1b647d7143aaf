"""Compare a Spark result with rows from DuckDB as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from countylens.tables import LANDED_TABLES


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_rows(spark_df, duck_cols, duck_data, rel=1e-6, abs_tol=1e-9):
    """Return (ok, message); columns are matched by name."""
    cols = spark_df.columns
    if sorted(cols) != sorted(duck_cols):
        return False, f"columns {sorted(cols)} versus {sorted(duck_cols)} expected"
    idx = [duck_cols.index(c) for c in cols]
    ours = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    theirs = sorted((tuple(_norm(r[i]) for i in idx) for r in duck_data), key=_key)
    if len(ours) != len(theirs):
        return False, f"{len(ours)} rows versus {len(theirs)} expected"
    for a, b in zip(ours, theirs):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"column {c}: {x!r} versus {y!r} in {a} / {b}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                    and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"column {c}: {x!r} versus {y!r} in {a} / {b}"
            elif x != y:
                return False, f"column {c}: {x!r} versus {y!r} in {a} / {b}"
    return True, f"{len(ours)} rows agree"
