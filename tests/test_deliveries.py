"""Refused deliveries, countries and refreshed days on small requests made up for the tests."""

import base64
import json

from vigil.operators import geo, ingest, rollups


def event(session="s", at=1_775_001_600_000, platform="web", kind="error", user="u"):
    return {"session_id": session, "timestamp": at, "platform": platform, "event_type": kind, "event_name": "x", "user_id": user}


def requests(spark, bodies):
    rows = [(i, ip, body, False) for i, (ip, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, source_ip string, body string, is_base64 boolean").selectExpr(
        "*", "timestamp '2026-04-01 00:00:00' AS received_at")


REFUSED = [(0, 1), (0, 1), (0, 2), (0, -1), (1, 0), (2, 0), (9, 0)]


def test_smallest_network_names_the_country(spark):
    addresses = ["10.1.2.3", "10.1.9.9", "10.9.9.9", "11.0.0.1", "255.255.255.255", "10.1.2.300", "::1"]
    req = requests(spark, [(ip, json.dumps(event(ip))) for ip in addresses])
    nets = spark.createDataFrame([("10.0.0.0/8", "KR"), ("10.1.0.0/16", None), ("10.1.2.0/24", "JP"), ("255.255.255.255/32", "US"),
                                  ("bad", "XX")], "network string, country string")
    found = geo.geo_distribution(req, nets)
    assert sorted(map(tuple, found.collect())) == [
        ("2026-04-01", "web", "JP", 1, 1, 1), ("2026-04-01", "web", "KR", 1, 1, 1),
        ("2026-04-01", "web", "US", 1, 1, 1), ("2026-04-01", "web", "unknown", 4, 4, 1)]
    assert [json.loads(r.geo_distribution) for r in geo.sessions_by_country(found).collect()] == [{"JP": 1, "KR": 1, "US": 1, "unknown": 4}]
    everywhere = spark.createDataFrame([("0.0.0.0/0", "AA")], nets.schema)
    assert {r.country: r.events for r in geo.geo_distribution(req, everywhere).collect()} == {"AA": 5, "unknown": 2}


def test_new_events_refresh_their_whole_day(spark):
    old = spark.createDataFrame([("web", "a", "u", "error", 1_775_001_600_000), ("ios", "b", None, "view", 1_775_001_600_001),
                                 ("web", "z", "u", "error", 1_774_900_000_000), ("web", "z", "u", "error", None)],
                                "platform string, session_id string, user_id string, event_type string, timestamp long")
    data = [(str(i), base64.b64encode(json.dumps(e).encode()).decode()) for i, e in enumerate([event("a", user="v"), event("c"), {"x": 1}])]
    new, _ = ingest.record_events(spark.createDataFrame(data, "record_id string, data string"), ["record_id"])
    assert sorted(map(tuple, rollups.refreshed_days(old, new).collect())) == [
        ("2026-04-01", "ios", 1, 0, 0, 1, 0), ("2026-04-01", "web", 3, 2, 3, 2, 2)]
