"""Approximate percentiles against brute force: rank within 1% of n, other columns exact."""

import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from vigil.plans import dashboard, rollups

TOL = 0.01


def _num(text):
    if text is None:
        return None
    if isinstance(text, bool):
        return None
    if isinstance(text, (int, float)):
        v = float(text)
    else:
        try:
            v = float(str(text).strip())
        except ValueError:
            return None
    return v if math.isfinite(v) else None


def _field(js, *path):
    try:
        v = json.loads(js) if js is not None else None
    except ValueError:
        return None
    for k in path:
        if not isinstance(v, dict):
            return None
        v = v.get(k)
    return v


def rank_ok(value, values, p, digits=None):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return value is None
    if value is None:
        return False
    n = len(vals)
    lo_rank = max(0, math.floor((p - TOL) * n) - 1)
    hi_rank = min(n - 1, math.ceil((p + TOL) * n))
    lo, hi = vals[lo_rank], vals[hi_rank]
    if digits is not None:
        scale = 10 ** digits
        lo, hi = math.floor(lo * scale) / scale, math.ceil(hi * scale) / scale
    return lo - 1e-9 <= value <= hi + 1e-9


@pytest.fixture(scope="module")
def events(sf01):
    df = pq.read_table(os.path.join(sf01, "rum_events.parquet")).to_pandas()
    df["value"] = [_num(_field(p, "value")) for p in df["payload"]]
    df["url"] = [_field(c, "url") for c in df["context"]]
    return df


def test_hourly_metrics_rollup(spark, sf01, events):
    got = {(r.metric_name, r.platform, r.period_start): r
           for r in rollups.hourly_metrics_rollup_table(spark, sf01).collect()}
    ev = events[events["timestamp"].notna()].copy()
    ev["ps"] = (ev["timestamp"] // 3_600_000) * 3_600_000
    perf = ev[ev["event_type"] == "performance"]
    assert len(got) == perf.groupby(["event_name", "platform", "ps"]).ngroups
    for (metric, platform, ps), g in perf.groupby(["event_name", "platform", "ps"]):
        r = got[(metric, platform, int(ps))]
        hour = ev[(ev["platform"] == platform) & (ev["ps"] == ps)]
        assert r["count"] == len(g)
        assert r.error_count == int((hour["event_type"] == "error").sum())
        assert r.active_users == hour["user_id"].dropna().nunique()
        values = [v for v in g["value"] if v is not None and not pd.isna(v)]
        for p, col in ((0.5, "p50"), (0.75, "p75"), (0.95, "p95"), (0.99, "p99")):
            assert rank_ok(r[col], values, p)


def test_page_performance(spark, sf01, events):
    got = dashboard.page_performance_report(spark, sf01).collect()
    lo, hi = 1775401200000, 1775574000000  # Seoul 2026-04-06 and 2026-04-07
    ev = events[(events["timestamp"] >= lo) & (events["timestamp"] < hi)]
    groups = {k: g for k, g in ev.groupby(ev["url"].fillna("\0null"), dropna=False)}
    ranked = sorted(groups.items(), key=lambda kv: (-len(kv[1]), kv[0] == "\0null", kv[0]))[:20]
    assert [r.page for r in got] == [None if k == "\0null" else k for k, _ in ranked]
    for r, (_, g) in zip(got, ranked):
        assert r.events == len(g)
        assert r.sessions == g["session_id"].dropna().nunique()
        assert r.errors == int((g["event_type"] == "error").sum())
        for name, col, digits in (("lcp", "lcp_p75", 0), ("cls", "cls_p75", 3), ("inp", "inp_p75", 0)):
            vals = [v for v in g[g["event_name"] == name]["value"] if v is not None and not pd.isna(v)]
            assert rank_ok(r[col], vals, 0.75, digits)


def _metrics(sf01):
    m = pq.read_table(os.path.join(sf01, "service_metrics.parquet")).to_pandas()
    m["ms"] = [int(round(pd.Timestamp(t).timestamp() * 1000)) for t in m["metric_ts"]]
    return m


def test_lcp_trend_and_vitals_by_page(spark, sf01, events):
    day = events[(events["year"] == "2026") & (events["month"] == "04") & (events["day"] == "07")].copy()
    lcp = day[(day["event_name"] == "lcp") & day["value"].notna()].copy()
    lcp["h"] = [None if pd.isna(t) else pd.Timestamp(int(t) // 3_600_000 * 3_600_000, unit="ms") for t in lcp["timestamp"]]
    got = {None if r.time is None else pd.Timestamp(r.time): r.lcp_p75
           for r in dashboard.lcp_trend_report(spark, sf01).collect()}
    expected = {k: list(g["value"]) for k, g in lcp.groupby("h", dropna=False)}
    assert set(got) == set(expected)
    for k, vals in expected.items():
        assert rank_ok(got[k], vals, 0.75)
    perf = day[(day["event_type"] == "performance") & day["url"].notna()]
    rows = dashboard.vitals_by_page_report(spark, sf01).collect()
    assert len(rows) == min(20, perf["url"].nunique())
    for r in rows:
        g = perf[perf["url"] == r.page]
        assert r.samples == len(g)
        for name, col in (("lcp", "lcp_p75"), ("cls", "cls_p75"), ("inp", "inp_p75")):
            vals = [v for v in g[g["event_name"] == name]["value"] if v is not None and not pd.isna(v)]
            assert rank_ok(r[col], vals, 0.75)


def test_connection_vitals(spark, sf01, events):
    lo, hi = 1775401200000, 1775574000000
    ev = events[(events["timestamp"] >= lo) & (events["timestamp"] < hi)].copy()
    ev["ctype"] = [_field(c, "connection", "type") for c in ev["context"]]

    def band(c):
        rtt = _field(c, "connection", "rtt")
        try:
            r = int(float(rtt))
        except (TypeError, ValueError):
            return None
        return "0-99" if 0 <= r < 100 else "100-299" if r < 300 else "300-599" if r < 600 else "600+" if r >= 600 else None

    ev["band"] = [band(c) for c in ev["context"]]
    ev = ev[ev["event_name"].isin(["lcp", "inp"])]
    got = {(r.connection_type, r.rtt_band): r for r in dashboard.connection_vitals_report(spark, sf01).collect()}
    groups = {k: g for k, g in ev.groupby(["ctype", "band"], dropna=False)}
    assert len(got) == len(groups)
    for (ctype, b), g in groups.items():
        r = got[(None if pd.isna(ctype) else ctype, None if pd.isna(b) else b)]
        for name in ("lcp", "inp"):
            vals = [v for v in g[g["event_name"] == name]["value"] if v is not None and not pd.isna(v)]
            assert r[f"{name}_samples"] == len(vals)
            assert rank_ok(r[f"{name}_p75"], vals, 0.75)
