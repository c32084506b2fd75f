"""Searching stored and failed events together."""

import base64
import json

import pytest
from pyspark.sql import functions as F

from tests.ingest_model import decode, parse
from vigil.operators.search import FIELDS, find_events
from vigil.plans.lake import find_raw_events
from vigil.sources.tables import read_events, read_table


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _comparable(row):
    """Objects are compared as parsed JSON, everything else as text."""
    def read(text):
        value, whole = parse(text)
        return value if whole and isinstance(value, dict) else text
    return json.dumps([row[0], *[read(row[f]) if f in ("payload", "context") else row[f] for f in FIELDS]], sort_keys=True)


CONDITIONS = {
    "event_type = 'error'": lambda r: r["event_type"] == "error",
    "timestamp >= '1775000000000' AND platform <> 'web'": lambda r: r["timestamp"] is not None and r["timestamp"] >= "1775000000000" and r["platform"] not in (None, "web"),
    "user_id IS NULL": lambda r: r["user_id"] is None,
    "payload LIKE '%timeout%' OR session_id IS NULL": lambda r: "timeout" in (r["payload"] or "") or r["session_id"] is None,
}


@pytest.mark.parametrize("name", ["sf01", "odd"])
@pytest.mark.parametrize("condition", CONDITIONS)
def test_equals_looking_at_every_record(spark, request, name, condition):
    folder = request.getfixturevalue(name)
    rows = [{"source": "stored"} | {f: _text(r[f]) for f in FIELDS} for r in read_events(spark, folder).collect()]
    for r in read_table(spark, folder, "dead_letters").collect():
        event, _ = parse(decode(r.raw_data))
        if isinstance(event, dict):
            rows.append({"source": "failed"} | {f: _text(event.get(f)) for f in FIELDS})
    want = sorted(_comparable({0: r["source"], **r}) for r in rows if CONDITIONS[condition](r))
    assert sorted(_comparable({0: r.source, **r.asDict()}) for r in find_raw_events(spark, folder, condition).collect()) == want


def test_numbers_keep_their_spelling(spark):
    lines = ['{"timestamp": 1.50, "session_id": "s", "payload": {"a": 1e3}, "user_id": null, "event_type": 7}', '[{"session_id": "s"}]', '{"session_id": "s"} x', "not json"]
    letters = spark.createDataFrame([(str(i), base64.b64encode(t.encode()).decode()) for i, t in enumerate(lines)], "record_id string, raw_data string")
    stored = spark.createDataFrame([], ", ".join(f"{f} string" for f in FIELDS))
    row, = find_events(stored, letters, "session_id = 's'").collect()
    assert (row.timestamp, json.loads(row.payload), row.user_id, row.event_type) == ("1.50", {"a": 1000}, None, "7")


def test_condition_reaches_the_scan(spark, sf01):
    plan = find_raw_events(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event_type,error)" in plan
