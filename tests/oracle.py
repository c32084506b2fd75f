"""Run check SQL in DuckDB over the same Parquet tables and compare results."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["rum_events", "ingest_requests", "delivery_records", "dead_letters", "resource_timings",
          "service_metrics", "service_logs", "lake_objects", "user_first_seen", "shop_orders"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_sql(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)


def rows_of_df(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
