"""Reports from stored summaries against plain counts over all events, however the events are split into runs."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.operators import summaries as S
from vigil.sources.parts import add_part, fold_parts, read_parts
from vigil.sources.tables import read_events
from vigil.streaming.live_metrics import read_event_stream
from vigil.streaming.live_vitals import fold_live_vitals, read_live_vitals, start_live_vitals

EPOCH = dt.datetime(1970, 1, 1)
LIMITS = {"lcp": (2500, 4000), "cls": (0.1, 0.25), "inp": (200, 500)}


def _json(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _number(value):
    try:
        x = float(value) if isinstance(value, (int, float, str)) and not isinstance(value, bool) else None
    except ValueError:
        return None
    return x if x is not None and abs(x) < float("inf") else None


@pytest.fixture(scope="module", params=["sf01", "odd"])
def events(request, spark):
    ev = read_events(spark, request.getfixturevalue(request.param))
    rows = [r.asDict() for r in ev.collect() if r["timestamp"] is not None]
    for r in rows:
        r["at"] = EPOCH + dt.timedelta(milliseconds=r["timestamp"])
        vital = r["event_type"] == "performance" and r["event_name"] in LIMITS
        r["value"] = _number(_json(r["payload"]).get("value")) if vital else None
    return ev, rows


@pytest.fixture
def parts(events, tmp_path):
    """Store a summary of the events in three runs, the second one twice and the first two folded."""
    ev, _ = events

    def store(summarize, merge, schema):
        path = str(tmp_path / "summary")
        third = lambda i: ev.where(F.pmod(F.xxhash64("session_id", "timestamp"), F.lit(3)) == i)
        for i in (0, 1, 1):
            add_part(summarize(third(i)), path, f"{i:03d}")
        fold_parts(ev.sparkSession, path, schema, merge)
        add_part(summarize(third(2)), path, "002")
        add_part(summarize(third(1)), path, "001")
        return read_parts(ev.sparkSession, path, schema)

    return store


def near_quantile(value, values):
    """Whether the rank of ``value`` is within 1 % of the 75th percentile's."""
    slack, below, upto = max(1, 0.01 * len(values)), sum(v < value for v in values), sum(v <= value for v in values)
    return below - slack <= 0.75 * len(values) <= upto + slack


def test_periods(events, parts):
    want = defaultdict(lambda: [0, 0, set(), set(), defaultdict(list)])
    for r in events[1]:
        day = r["at"].date()
        for key in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))):
            group = want[(*key, r["platform"])]
            group[0] += 1
            group[1] += r["event_type"] == "error"
            group[2] |= {r["user_id"]} - {None}
            group[3] |= {r["session_id"]} - {None}
            if r["value"] is not None:
                group[4][r["event_name"]].append(r["value"])
    got = {tuple(r)[:3]: r for r in S.period_report(parts(S.summarize_hours, S.merge_hours, S.HOUR_SUMMARY)).collect()}
    assert set(got) == set(want)
    for key, (n, errors, users, sessions, values) in want.items():
        r = got[key]
        assert (r.events, r.errors) == (n, errors)
        assert abs(r.users - len(users)) <= max(1, 0.05 * len(users)) and abs(r.sessions - len(sessions)) <= max(1, 0.05 * len(sessions))
        for vital in LIMITS:
            p75 = r[f"{vital}_p75"]
            assert p75 is None if not values[vital] else near_quantile(p75, values[vital])


def test_top_values(events, parts):
    counts = defaultdict(Counter)
    for r in events[1]:
        day = r["at"].date()
        url, message = _json(r["context"]).get("url"), _json(r["payload"]).get("message") if r["event_type"] == "error" else None
        for kind, value in (("page", url), ("error", message)):
            if isinstance(value, str):
                counts[("week", day - dt.timedelta(day.weekday()), kind)][value] += 1
                counts[("month", day.replace(day=1), kind)][value] += 1
    got = defaultdict(dict)
    for r in S.period_top_values(parts(S.summarize_values, S.merge_values, S.VALUE_SUMMARY)).collect():
        got[(r.grain, r.period_start, r.kind)][r.value] = r.events
    assert set(got) == set(counts)
    for key, exact in counts.items():
        total, listed = exact.total(), got[key]
        assert len(listed) == min(10, len(exact))
        assert all(abs(exact[v] - n) <= 0.001 * total for v, n in listed.items())
        left_out = max((n for v, n in exact.items() if v not in listed), default=0)
        assert left_out <= min(exact[v] for v in listed) + 0.002 * total


def test_active_users(events, parts):
    active = defaultdict(set)
    for r in events[1]:
        if r["user_id"] not in (None, "anonymous"):
            active[r["at"].date()].add(r["user_id"])
    span = lambda day, n: set().union(*[active.get(day - dt.timedelta(i), set()) for i in range(n)])
    want = {}
    for day, users in active.items():
        earlier = set().union(*[u for d, u in active.items() if d < day])
        monthly = len(span(day, 30))
        want[day] = (len(users), len(span(day, 7)), monthly, len(users & earlier), 100 * len(users) / monthly)
    got = {r.day: tuple(r)[1:] for r in S.active_users(parts(S.summarize_activity, S.merge_activity, S.ACTIVITY_SUMMARY)).collect()}
    assert got == want


def test_live_vitals_survive_restarts_and_folding(events, spark, tmp_path):
    ev, rows = events
    source, path, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))

    def arrive(i):
        ev.where(F.pmod(F.xxhash64("session_id"), F.lit(4)) == i).coalesce(1).write.mode("append").parquet(source)

    def run():
        start_live_vitals(read_event_stream(spark, source, 1), path, checkpoint, available_now=True).awaitTermination()

    arrive(0)
    arrive(1)
    run()
    fold_live_vitals(spark, path)
    arrive(2)
    run()
    fold_live_vitals(spark, path)
    fold_live_vitals(spark, path)
    arrive(3)
    run()
    values = defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            values[(r["at"].replace(minute=0, second=0, microsecond=0), r["event_name"])].append(r["value"])
    got = {(r.window_start, r.metric): r for r in read_live_vitals(spark, path).collect()}
    assert set(got) == set(values)
    for key, found in values.items():
        good, poor = LIMITS[key[1]]
        r = got[key]
        assert (r.samples, r.good, r.poor) == (len(found), sum(v <= good for v in found), sum(v > poor for v in found))
        assert r.good + r.needs_improvement + r.poor == r.samples and near_quantile(r.p75, found)
