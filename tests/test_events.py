"""Event-level operators against a plain-Python reading of the same rows."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vigil.operators import errors, flatten, scope, vitals
from vigil.plans import dashboard
from vigil.sources.tables import read_events


def _load(js):
    try:
        return json.loads(js) if js is not None else None
    except ValueError:
        return None


def _get(obj, *path):
    for k in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return v
    return v


def _num(v):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    try:
        d = float(str(v).strip()) if isinstance(v, str) else float(v)
    except ValueError:
        return None
    return d if math.isfinite(d) else None


def _int(v, bits=31):
    d = _num(v)
    if d is None or abs(d) >= 2 ** bits:
        return None
    return int(d)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_flatten_matches_python(spark, folder):
    got = flatten.flatten_events(read_events(spark, folder)).collect()
    raw = pq.read_table(os.path.join(folder, "rum_events.parquet")).to_pylist()
    assert len(got) == len(raw)
    key = lambda r: json.dumps([r[c] for c in ("session_id", "timestamp", "event_name", "platform")], default=str)
    rows = {}
    for r in raw:
        rows.setdefault(key(r), []).append(r)
    for g in got:
        candidates = rows[key(g.asDict())]
        ok = False
        for r in candidates:
            p, c = _load(r["payload"]), _load(r["context"])
            rating = _get(p, "rating")
            exp = {
                "value": _num(_get(p, "value")), "duration": _num(_get(p, "duration")),
                "status": _int(_get(p, "status")), "lineno": _int(_get(p, "lineno")),
                "transfer_size": _int(_get(p, "transferSize"), 63),
                "rating": "needs-improvement" if rating == "needs_improvement" else rating,
                "url": _get(c, "url"), "os": _get(c, "device", "os"),
                "browser": _get(c, "device", "browser"), "model": _get(c, "device", "model"),
                "connection_type": _get(c, "connection", "type"), "rtt": _int(_get(c, "connection", "rtt")),
                "screen_name": _get(p, "screen_name") if _get(p, "screen_name") is not None else _get(c, "screen_name"),
                "message": _get(p, "message"), "filename": _get(p, "filename"), "resource_url": _get(p, "url"),
            }
            got_d = g.asDict()
            if all((got_d[k] == v) or (isinstance(v, float) and got_d[k] is not None and math.isclose(got_d[k], v))
                   or (not isinstance(v, (str, int, float, type(None))))
                   for k, v in exp.items()):
                ok = True
                break
        assert ok, g


def test_scope_pruning_keeps_results(spark, folder):
    ev = read_events(spark, folder)
    for days in scope.DAYS:
        pruned = scope.scope_days(ev, "2026-04-07", days, prune=True)
        plain = scope.scope_days(ev, "2026-04-07", days, prune=False)
        assert pruned.exceptAll(plain).count() == 0 and plain.exceptAll(pruned).count() == 0
    # Real calendar: yesterday of April 1st is March 31st.
    lo, hi = scope.day_window("2026-04-01", "yesterday")
    assert (lo, hi) == (1774882800000, 1774969200000)


def test_rate_vitals_and_app_start(spark, folder):
    ev = read_events(spark, folder)
    for r in vitals.rate_vitals(ev).collect():
        good, poor = vitals.VITAL_LIMITS[r.event_name]
        expected = "good" if r.value <= good else ("needs-improvement" if r.value <= poor else "poor")
        assert r.computed == expected
        assert r.agrees == (None if r.reported is None else r.computed == r.reported)
    for r in vitals.rate_app_start(ev).collect():
        poor = 2000 if r.platform == "ios" else 2500
        expected = "good" if r.value < 1000 else ("poor" if r.value >= poor else "needs-improvement")
        assert r.rating == expected


def test_clean_errors(spark, folder):
    ev = read_events(spark, folder)
    got = errors.clean_errors(ev)
    web_errors = ev.where((F.col("platform") == "web") & (F.col("event_type") == "error"))
    dropped = web_errors.count() - got.count()
    own = sum(1 for r in web_errors.collect()
              if isinstance(_get(_load(r.payload), "filename"), str)
              and any(n in _get(_load(r.payload), "filename") for n in errors.SDK_BUNDLE_NAMES))
    assert dropped == own
    assert got.where(F.length("stack") > 1000).count() == 0


def test_no_python_udfs_and_pushed_filters(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = dashboard.kpis_report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "LessThan(timestamp" in plan
    for job in (dashboard.page_performance_report, dashboard.top_errors_report):
        text = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
