"""Comparing a Spark result with a DuckDB reference statement, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["detailed_txns", "basic_txns", "txn_feed", "fraud_reports", "alert_log", "rule_sets"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) and not math.isnan(v) else repr(v))
                 for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def bag_diff(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when equal as bags, else a short description of the first difference."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        sa, sb = set(map(_key, a)), set(map(_key, b))
        return f"row counts differ: spark {len(a)} vs reference {len(b)}; only spark e.g. {sorted(sa - sb)[:3]}; only reference e.g. {sorted(sb - sa)[:3]}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"first differing row: spark {x} vs reference {y}"
    return None


def compare(df, tables_dir: str, sql: str, rel: float = 1e-9) -> str | None:
    """Compare a Spark DataFrame with a reference statement (columns matched by name)."""
    cols, ref = duckdb_rows(tables_dir, sql)
    missing = [c for c in df.columns if c not in cols]
    if missing:
        return f"reference lacks columns {missing}"
    ref = [tuple(r[cols.index(c)] for c in df.columns) for r in ref]
    return bag_diff([tuple(r) for r in df.collect()], ref, rel)
