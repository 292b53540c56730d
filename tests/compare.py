"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["app_logs", "db_changes", "dim_changes", "rule_changes", "lexicon_files"]


def _num_text(v):
    try:
        f = float(v)
    except (TypeError, ValueError):
        return v
    if math.isnan(f) or math.isinf(f):
        return v
    return repr(round(f, 6))


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, None if x is None else _num_text(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def diff(spark_df, root: str, sql: str, limit: int = 5):
    cols, expected = duck_rows(root, sql)
    assert sorted(cols) == sorted(spark_df.columns), (cols, spark_df.columns)
    got = Counter(tuple(norm(v) for v in r) for r in spark_rows(spark_df, cols))
    exp = Counter(tuple(norm(v) for v in r) for r in expected)
    missing = list((exp - got).elements())[:limit]
    extra = list((got - exp).elements())[:limit]
    return cols, sum(exp.values()), sum(got.values()), missing, extra
