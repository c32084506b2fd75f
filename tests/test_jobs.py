import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_percentiles import _field
from vigil.operators import rollups
from vigil.operators.topk import top_k_per_group
from vigil.plans import rollups as rollup_plans
from vigil.schema import EVENTS_SCHEMA, INGEST_REQUESTS_SCHEMA, SERVICE_METRICS_SCHEMA
from vigil.sources import lake
from vigil.sources.tables import read_events, read_table
from vigil.streaming.rate_limit import rate_limit_offenders


def _utc_date(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))).date()


def test_daily_summary_matches_brute_force(spark, sf01):
    got = {(r.date, r.platform): r for r in rollup_plans.daily_summary_rollup_table(spark, sf01).collect()}
    ev = pq.read_table(os.path.join(sf01, "rum_events.parquet")).to_pandas()
    ev = ev[ev["timestamp"].notna()].copy()
    ev["date"] = [_utc_date(t).isoformat() for t in ev["timestamp"]]
    ev["url"] = [_field(c, "url") for c in ev["context"]]
    ev["os"] = [_field(c, "device", "os") for c in ev["context"]]
    ev["msg"] = [_field(p, "message") for p in ev["payload"]]
    state = pq.read_table(os.path.join(sf01, "user_first_seen.parquet")).to_pandas()
    first = {}
    for u, d in zip(ev["user_id"], ev["date"]):
        if u is not None:
            first[u] = min(first.get(u, d), d)
    for u, d in zip(state["user_id"], state["first_seen_day"]):
        first[u] = min(first.get(u, d.isoformat()), d.isoformat())
    assert set(got) == set(zip(ev["date"], ev["platform"]))
    for (date, platform), g in ev.groupby(["date", "platform"]):
        r = got[(date, platform)]
        users = set(g["user_id"].dropna())
        assert r.dau == len(users)
        assert r.sessions == g["session_id"].dropna().nunique()
        spans = g[g["session_id"].notna()].groupby("session_id")["timestamp"].agg(lambda s: (s.max() - s.min()) / 1000)
        assert r.avg_session_duration_sec == pytest.approx(spans.mean() if len(spans) else None)
        new = sum(1 for u in users if first[u] == date)
        assert (r.new_users, r.returning_users) == (new, len(users) - new)
        pages = g["url"].dropna().value_counts()
        top = sorted(pages.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert json.loads(r.top_pages) == [{"url": k, "events": int(v)} for k, v in top]
        errs = g[(g["event_type"] == "error") & g["msg"].notna()]["msg"].value_counts()
        top = sorted(errs.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert json.loads(r.top_errors) == [{"message": k, "events": int(v)} for k, v in top]
        dev = g[g["os"].notna()].groupby("os")["session_id"].nunique()
        assert json.loads(r.device_distribution) == {k: int(v) for k, v in dev.items()}
        assert r.geo_distribution is None


def _metric_rows(spark, rows):
    return spark.createDataFrame(rows, SERVICE_METRICS_SCHEMA)


def _m(minute, ns, name, value, dims=(("FunctionName", "f"),)):
    ts = dt.datetime(2026, 4, 1, 0, 0) + dt.timedelta(minutes=minute)
    return (ts, ns, name, [{"name": k, "value": v} for k, v in dims], "Count", float(value))


def test_rate_limit_windows_brute_force(spark, sf01):
    req = read_table(spark, sf01, "ingest_requests")
    limit = 3
    got = {(r.source_ip, r.window_start): r.requests for r in rate_limit_offenders(req, limit).collect()}
    rows = req.select("source_ip", "received_at").collect()
    counts = {}
    for r in rows:
        minute = r.received_at.replace(second=0, microsecond=0)
        for k in range(5):
            start = minute - dt.timedelta(minutes=k)
            counts[(r.source_ip, start)] = counts.get((r.source_ip, start), 0) + 1
    assert got == {k: v for k, v in counts.items() if v > limit}
    assert got


def test_top_k_per_group_is_exact_under_salting(spark):
    rows = [("g1" if i % 3 else "g2", f"v{i % 97}", i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v string, n int").groupBy("g", "v").agg(F.sum("n").alias("n"))
    order = [F.desc("n"), F.asc("v")]
    salted = top_k_per_group(df, ["g"], order, 5, salt_col="v", salt_buckets=16)
    plain = top_k_per_group(df, ["g"], order, 5)
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert salted.count() == 10


def test_first_seen_upsert_is_idempotent(spark, sf01):
    state = read_table(spark, sf01, "user_first_seen")
    ev = read_events(spark, sf01)
    once = rollups.first_seen_upsert(state, ev)
    twice = rollups.first_seen_upsert(once, ev)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("user_id").distinct().count()


def _events(spark, rows):
    return spark.createDataFrame([dict(zip(EVENTS_SCHEMA.fieldNames(), r)) for r in rows], EVENTS_SCHEMA)


def test_write_and_read_event_folder(spark, tmp_path):
    rows = [
        ("s1", "u1", "d1", 1775001600000, None, "error", "crash", '{"message": "x"}', None, "ios",
         "2026", "04", "01", "00"),
        ("s1", "u1", "d1", 1775001600000, None, "error", "crash", '{"message": "x"}', None, "ios",
         "2026", "04", "01", "00"),
        (None, None, None, None, None, None, None, None, None, "web", "2026", "04", "01", "09"),
        ("s2", "anonymous", "d2", 1775005200000, "3.1.0", "navigation", "page_view", None,
         '{"url": "/"}', "web", "2026", "04", "01", "01"),
    ]
    path = str(tmp_path / "raw")
    lake.write_events(_events(spark, rows), path)
    back = lake.read_event_folder(spark, path)
    assert sorted(back.collect(), key=str) == sorted(_events(spark, rows).collect(), key=str)
    web = lake.read_event_folder(spark, path, platform="web", dates=["2026-04-01"])
    assert web.count() == 2 and set(r.hour for r in web.collect()) == {"09", "01"}
    assert os.path.isdir(os.path.join(path, "platform=ios", "year=2026", "month=04", "day=01", "hour=00"))


def test_register_partitions_in_catalog(spark, tmp_path):
    path = str(tmp_path / "raw")
    rows = [("s", "u", "d", 1775001600000, None, "action", "tap", None, None, p, "2026", "04", "01", h)
            for p in ("ios", "web") for h in ("00", "01")]
    lake.write_events(_events(spark, rows), path)
    spark.sql("DROP TABLE IF EXISTS raw_events_test")
    spark.sql(f"CREATE TABLE raw_events_test ({EVENTS_SCHEMA.simpleString()[7:-1].replace(':', ' ')}) "
              f"USING parquet PARTITIONED BY (platform, year, month, day, hour) LOCATION '{path}'")
    listing = spark.createDataFrame(
        [(f"raw/platform={p}/year=2026/month=04/day=01/hour={h}/f.parquet", 1,
          dt.datetime(2026, 4, 1), "STANDARD", "e") for p in ("ios", "web") for h in ("00", "01")],
        "object_key string, size_bytes bigint, last_modified timestamp, storage_class string, etag string")
    found = lake.raw_partitions(listing)
    assert lake.register_partitions(spark, "raw_events_test", found) == 4
    assert lake.register_partitions(spark, "raw_events_test", found) == 4
    assert spark.table("raw_events_test").count() == 4
    spark.sql("DROP TABLE raw_events_test")


def test_dead_letters_by_kind_and_hour(spark, tmp_path):
    bad = spark.createDataFrame(
        [(1, 0, "not json", "bad_json", dt.datetime(2026, 4, 1, 5, 30))],
        "request_id bigint, position int, raw string, reason string, received_at timestamp")
    path = str(tmp_path / "errors")
    lake.write_dead_letters(bad, path)
    assert os.path.isdir(os.path.join(path, "kind=bad_json", "year=2026", "month=04", "day=01", "hour=05"))
    back = spark.read.json(path)
    assert back.select("raw").first().raw == "not json"


def test_request_schema_reads(spark, sf01):
    assert read_table(spark, sf01, "ingest_requests").schema == INGEST_REQUESTS_SCHEMA


def test_adhoc_sql_over_registered_views(spark, sf01):
    from vigil.sources.tables import register_views, run_sql
    names = register_views(spark, sf01)
    assert "rum_events" in names and "service_logs" in names
    n = run_sql(spark, sf01, "SELECT count(*) AS n FROM rum_events WHERE platform = 'web'").first().n
    assert n == read_events(spark, sf01).where(F.col("platform") == "web").count()


def test_spread_splits_small_scans_by_size(spark, sf01):
    from vigil.sources.tables import MIN_SPLIT_BYTES, spread
    raw = read_table(spark, sf01, "rum_events", spread_small=False)
    size = int(str(raw._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    expected = min(spark.sparkContext.defaultParallelism, -(-size // MIN_SPLIT_BYTES))
    assert raw.rdd.getNumPartitions() == 1 and expected > 1
    assert spread(raw).rdd.getNumPartitions() == expected
    many = raw.repartition(64)
    assert spread(many).rdd.getNumPartitions() == 64
    assert spread(raw, 2).rdd.getNumPartitions() == 2


def test_kpi_alerts_bands(spark, sf01):
    from vigil.operators import traffic
    from vigil.plans import dashboard

    def band(v, y, r):
        return None if v is None else ("red" if v >= r else "yellow" if v >= y else "green")

    got = {r.metric: r for r in dashboard.kpi_alerts_report(spark, sf01).collect()}
    k = dashboard.kpis_report(spark, sf01).first()
    raw = dashboard.error_rate_report(spark, sf01).first()
    assert got["errors"].value == k.errors
    assert got["error_rate_admin"].value == raw.error_rate
    assert got["error_rate_errors_board"].value == pytest.approx(raw.error_rate_raw)
    for m, y, r in traffic.KPI_BANDS:
        assert got[m].band == band(got[m].value, y, r)
    rows = [("s", "u", "d", 1, None, "error" if i < 6 else "action", "x", None, None, "web",
             "1970", "01", "01", "00") for i in range(100)]
    small = {r.metric: r.band for r in traffic.kpi_alerts(_events(spark, rows)).collect()}
    assert small == {"errors": "green", "error_rate_admin": "yellow", "error_rate_errors_board": "red"}
    empty = {r.metric: r.band for r in traffic.kpi_alerts(_events(spark, rows).limit(0)).collect()}
    assert empty == {"errors": "green", "error_rate_admin": None, "error_rate_errors_board": None}
