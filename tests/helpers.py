"""Comparison helpers: rows of Spark and DuckDB results as sorted multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = [
    "raw_feed", "raw_search", "feed_pages", "html_pages", "search_responses", "role_rules", "level_rules",
    "language_rules", "framework_rules", "database_rules", "skill_rules", "manual_stop_words",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def duck_rows(folder: str, sql: str, columns=None):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    cols = columns or names
    idx = [names.index(c) for c in cols]
    out = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    for a, e in zip(actual, expected):
        assert a == e, f"first difference:\n  spark:  {a}\n  oracle: {e}"
