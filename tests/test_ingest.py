import base64
import json

import pytest
from pyspark.sql import functions as F

from tests import ingest_model as M
from vigil.operators import ingest
from vigil.sources.tables import read_table

JSON_COLUMNS = ("payload", "context")


def _norm_json(text):
    if text is None:
        return None
    try:
        return ("json", json.loads(text))
    except ValueError:
        return ("raw", text)


def _norm_row(row):
    out = dict(row)
    for k in JSON_COLUMNS:
        if k in out:
            out[k] = _norm_json(out[k])
    return out


@pytest.fixture(scope="module", params=["sf01", "odd"])
def tables(request, spark):
    folder = request.getfixturevalue(request.param)
    return {name: read_table(spark, folder, name)
            for name in ("ingest_requests", "delivery_records", "dead_letters")}


def test_validate_records_matches_model(tables):
    rec = tables["delivery_records"]
    got = {r.record_id: (r.valid, r.reason, list(r.missing)) for r in ingest.validate_records(rec).collect()}
    expected = {}
    for r in rec.collect():
        text = M.decode(r.data)
        if text is None:
            expected[r.record_id] = (False, "bad_encoding", [])
            continue
        obj, ok = M.parse(text)
        reason, missing = M.reason(obj if ok else None)
        expected[r.record_id] = (reason is None, reason, missing)
    assert got == expected


def test_transform_records_matches_model(tables):
    rec = tables["delivery_records"]
    got = {r.record_id: r for r in ingest.transform_records(rec).collect()}
    assert len(got) == rec.count()
    for r in rec.collect():
        text = M.decode(r.data)
        obj, ok = M.parse(text) if text is not None else (None, False)
        reason, _ = M.reason(obj if ok else None)
        out = got[r.record_id]
        if reason is not None:
            assert out.result == "ProcessingFailed" and out.raw == r.data and out.event is None
            continue
        assert out.result == "Ok" and out.raw is None
        row = M.stored_row(obj)
        event = json.loads(out.event)
        assert "ip" not in event
        assert event["timestamp"] == row["timestamp"]
        for key in ("payload", "context"):
            if key in obj:
                assert isinstance(event[key], str)
                assert _norm_json(event[key]) == _norm_json(row[key])
        assert (out.platform, out.year, out.month, out.day, out.hour) == (
            row["platform"], row["year"], row["month"], row["day"], row["hour"])


def test_ingest_batch_matches_model(tables):
    req = tables["ingest_requests"]
    good, bad = ingest.ingest_requests(req)
    got = {(r.request_id, r.position): _norm_row(r.asDict()) for r in good.collect()}
    expected, rejected = {}, 0
    for r in req.collect():
        els = M.request_elements(r.body, r.is_base64)
        for pos, e in enumerate(els or []):
            reason, _ = M.reason(e)
            if reason is None:
                row = M.stored_row(e)
                row.update(request_id=r.request_id, position=pos)
                expected[(r.request_id, pos)] = _norm_row(row)
            else:
                rejected += 1
    assert got == expected
    assert bad.count() == rejected
    for row in got.values():
        ctx = row["context"][1] if row["context"] else None
        if isinstance(ctx, dict):
            assert "ip" not in ctx


def test_request_outcomes_match_model(tables):
    req = tables["ingest_requests"]
    got = {r.request_id: (r.status, r["count"], r.error) for r in ingest.request_outcomes(req).collect()}
    for r in req.collect():
        els = M.request_elements(r.body, r.is_base64)
        if els is None:
            assert got[r.request_id] == (400, None, "Invalid JSON")
        elif not els:
            assert got[r.request_id] == (400, None, "Empty event list")
        else:
            assert got[r.request_id] == (200, len(els), None)


def test_unpack_requests_matches_model(tables):
    req = tables["ingest_requests"]
    got = {(r.request_id, r.position): json.loads(r.element) for r in ingest.unpack_requests(req).collect()}
    expected = {}
    for r in req.collect():
        for pos, e in enumerate(M.request_elements(r.body, r.is_base64) or []):
            expected[(r.request_id, pos)] = e
    assert got == expected


def test_strip_ip_and_serialize_match_model(tables):
    rec = tables["delivery_records"]
    stripped = {r.record_id: (json.loads(r.event), r.had_ip) for r in ingest.strip_ip(rec).collect()}
    nested = {r.record_id: r for r in ingest.serialize_nested(rec).collect()}
    for r in rec.collect():
        text = M.decode(r.data)
        obj, ok = M.parse(text) if text is not None else (None, False)
        if not (ok and isinstance(obj, dict)):
            assert r.record_id not in stripped and r.record_id not in nested
            continue
        clean, had = M.strip_ip(obj)
        event, got_had = stripped[r.record_id]
        assert got_had == had
        assert "ip" not in event
        if isinstance(event.get("context"), str):
            assert _norm_json(event["context"]) == _norm_json(clean["context"])
            event = {**event, "context": None}
            clean = {**clean, "context": None}
        assert event == clean
        n = nested[r.record_id]
        for key in ("payload", "context"):
            if key not in obj:
                assert getattr(n, key) is None and getattr(n, f"{key}_was_text") is False
            else:
                assert getattr(n, f"{key}_was_text") == isinstance(obj[key], str)
                if isinstance(obj[key], str):
                    assert getattr(n, key) == obj[key]
                else:
                    assert json.loads(getattr(n, key)) == obj[key]


def test_partition_keys_match_model(tables):
    rec = tables["delivery_records"]
    got = {r.record_id: (r.event_ms, r.year, r.month, r.day, r.hour)
           for r in ingest.partition_keys(rec).collect()}
    expected = {}
    for r in rec.collect():
        text = M.decode(r.data)
        obj, ok = M.parse(text) if text is not None else (None, False)
        if ok and isinstance(obj, dict) and "timestamp" in obj:
            ms = M.ts_ms(obj["timestamp"])
            expected[r.record_id] = (ms, *M.parts(ms)) if ms is not None else (None,) * 5
    assert got == expected


def test_replay_dead_letters_matches_model(tables):
    dl = tables["dead_letters"]
    good, _ = ingest.replay_dead_letters(dl)
    got = {r.record_id: _norm_row(r.asDict()) for r in good.collect()}
    latest = {}
    for r in dl.collect():
        key = (-r.delivered_at.timestamp(), r.raw_data)
        if r.record_id not in latest or key < latest[r.record_id][0]:
            latest[r.record_id] = (key, r.raw_data)
    expected = {}
    for rid, (_, raw) in latest.items():
        text = M.decode(raw)
        obj, ok = M.parse(text) if text is not None else (None, False)
        if ok and M.reason(obj)[0] is None:
            row = M.stored_row(obj)
            row["record_id"] = rid
            expected[rid] = _norm_row(row)
    assert got == expected


def test_ingest_quality_matches_model(tables):
    req = tables["ingest_requests"]
    got = {r.hour: r for r in ingest.ingest_quality(req).collect()}
    expected = {}
    for r in req.collect():
        hour = r.received_at.replace(minute=0, second=0, microsecond=0)
        e = expected.setdefault(hour, {"requests": 0, "bad_requests": 0, "accepted": 0, "bad_json": 0,
                                       "missing_keys": 0, "bad_platform": 0, "bad_timestamp": 0})
        e["requests"] += 1
        els = M.request_elements(r.body, r.is_base64)
        if not els:
            e["bad_requests"] += 1
        for el in els or []:
            reason, _ = M.reason(el)
            e["accepted" if reason is None else reason] += 1
    assert set(got) == set(expected)
    for hour, e in expected.items():
        assert {k: got[hour][k] for k in e} == e


# Made-up timestamp spellings, several of them deliberately malformed.
ODD_TIMESTAMPS = [
    "2026-02-30T00:00:00Z", "2026-13-01T00:00:00Z", "9999-12-31T23:59:59Z", "0001-01-01T00:00:00+01:00",
    "2026-04-01T25:00:00Z", "2026-04-01T09:00:00.123456789Z", "2026-04-01", "2026-04-01T09",
    "2026-04-01T09:30", "2026-04-01 09:30:00+0900", "0001-01-01T00:00:00Z", "0000-06-01T00:00:00Z",
    "9999-12-31T23:59:59.999-01:00", "2026-04-01T09:00:00,5Z", "2026-04-01T09:00:00+24:00", "abc", "",
    "1775001600000", 1e300, -62135596800001, True, 1.5, -1.5, None, {"ms": 1}, [1],
]


def test_timestamp_spellings_match_model(spark):
    docs = [(json.dumps({"timestamp": v}),) for v in ODD_TIMESTAMPS]
    df = spark.createDataFrame(docs, "d string")
    t = F.try_variant_get(ingest.parse_json(F.col("d")), "$.timestamp", "variant")
    for r in df.select("d", ingest.timestamp_ms(t).alias("ms")).collect():
        assert r.ms == M.ts_ms(json.loads(r.d)["timestamp"]), r.d


# Made-up base64 spellings: clean, unpadded, over-padded, padding inside, stray characters.
ODD_BASE64 = ["eyJhIjoxfQ==", "eyJhIjoxfQ", "eyJhIjoxfQ===", "eyJh=IjoxfQ==", "eyJhIjox\\nfQ==",
              "ey JhIjoxfQ==", "eyJhIjoxfQ=!=", "!!!!", "", "=", "wyg=", "/w=="]


def test_base64_spellings_match_model(spark):
    df = spark.createDataFrame([(b,) for b in ODD_BASE64], "b string")
    for r in df.select("b", ingest.decode_base64_text(F.col("b")).alias("t")).collect():
        assert r.t == M.decode(r.b), r.b


def test_other_contexts_are_unchanged(spark):
    """Texts and arrays that mention an ip entry are not addresses of the client."""
    given = ['see "ip": 5 here', '[{"ip":"1.2.3.4"}]', [{"ip": 1}], 7]
    data = [(str(i), base64.b64encode(json.dumps({"context": c}).encode()).decode()) for i, c in enumerate(given)]
    rows = sorted(ingest.strip_ip(spark.createDataFrame(data, "record_id string, data string")).collect())
    assert [json.loads(r.event)["context"] for r in rows] == given and not any(r.had_ip for r in rows)


def test_rejected_and_refused_events_keep_their_text(spark):
    events = ['{"timestamp": 1.50, "b": 1, "a": 1e3, "b": 2}', ' [1, "],"]', '"x"', '{"é" : "\\u00e9 ]"}']
    bodies = ["[" + " ,\n".join(events) + "] ", events[0], "[]", "[1", "7"]
    rows = [(i, None, False, b) for i, b in enumerate(bodies)] + [(9, None, True, base64.b64encode(bodies[0].encode()).decode())]
    req = spark.createDataFrame(rows, "request_id long, received_at timestamp, is_base64 boolean, body string")
    sent = {(i, p): e.strip() for i in (0, 9) for p, e in enumerate(events)} | {(1, 0): events[0], (4, 0): "7"}
    assert {(r.request_id, r.position): r.raw for r in ingest.ingest_requests(req)[1].collect()} == sent
    refused = spark.createDataFrame([(0, 0), (0, 0), (9, 3), (3, 0), (0, 44)], "request_id long, position int")
    assert {(r.request_id, r.position): r.element for r in ingest.refused_events(req, refused).collect()} == {k: sent[k] for k in [(0, 0), (9, 3)]}
