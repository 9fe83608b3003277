"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("activity_records", "gear_readings", "athletes")


class Rows:
    """Plain result rows with their column names."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(source_dir: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), 6)
    return v


def rows_of(rows: Rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in rows.rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> Rows:
    return Rows(list(df.columns), [tuple(r) for r in df.collect()])


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_df, expected: Rows, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and expected rows; empty when equal."""
    got = spark_rows(spark_df)
    cols = list(got.columns)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in expected.columns]:
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    a, b = rows_of(got), rows_of(expected)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb]
    only_b = [r for r in b if r not in sa]
    unmatched_b = list(only_b)
    still = []
    for r in only_a:
        hit = next((x for x in unmatched_b if all(_close(p, q) for p, q in zip(r, x))), None)
        if hit is None:
            still.append(r)
        else:
            unmatched_b.remove(hit)
    for r in still[:limit]:
        problems.append(f"only in spark: {r}")
    for r in unmatched_b[:limit]:
        problems.append(f"only in duckdb: {r}")
    return problems
