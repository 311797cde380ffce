"""Comparing a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["responses", "match_index", "hist_match_detail", "hist_shoot", "hist_pass", "hist_defence"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def normalise(rows, columns):
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns))
                   for r in rows), key=repr)


def spark_rows(df):
    cols = df.columns
    return cols, normalise([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = [dict(zip(names, r)) for r in rel.fetchall()]
    return normalise(rows, columns)


def diff(got, exp, limit=3):
    gs, es = set(got), set(exp)
    return {"spark_only": sorted(gs - es, key=repr)[:limit], "sql_only": sorted(es - gs, key=repr)[:limit],
            "n_spark": len(got), "n_sql": len(exp)}
