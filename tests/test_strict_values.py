"""Unusual but valid input is kept and invalid input refused, by fixed expected values."""

import base64
import json

import pytest
from pyspark.sql import functions as F

from vigil.functions.json import to_double
from vigil.operators import ingest

# Invented events; the addresses are from ranges kept for documentation.
EVENT = '{"session_id":"s","timestamp":1775001600000,"platform":"web","event_type":"action","event_name":"click"%s}'


@pytest.mark.parametrize("body,status,events", [
    (EVENT % "" + " garbage", 400, 0), (EVENT % "" + '{"a":1}', 400, 0), ("[" + EVENT % "" + "]]", 400, 0),
    (EVENT % "" + "," + EVENT % "", 400, 0), ("1],[2", 400, 0),
    ("[" + ",".join([EVENT % "", EVENT % ',"context":{"a":1,"a":2}', EVENT % ',"event_name":"again"']) + "]", 200, 3),
    (" " + EVENT % "" + "\n", 200, 1)])
def test_bodies(spark, body, status, events):
    req = spark.createDataFrame([(1, None, "192.0.2.1", "ua", False, body)],
                                "request_id long, received_at timestamp, source_ip string, user_agent string, is_base64 boolean, body string")
    assert ingest.request_outcomes(req).first().status == status
    assert ingest.ingest_requests(req)[0].count() == events


@pytest.mark.parametrize("context", ['{"ip":"192.0.2.9","a":1,"a":2}', '{"a":1,"ip":"192.0.2.9"', '{"ip": "192.0.2.9", "a":', '{"ip":"192.0.2.9"}'])
def test_no_address_is_stored(spark, context):
    line = EVENT % (',"ip":"192.0.2.9","context":' + json.dumps(context))
    rec = spark.createDataFrame([("1", None, base64.b64encode(line.encode()).decode())], "record_id string, arrived_at timestamp, data string")
    row = ingest.transform_records(rec).first()
    assert row.result == "Ok" and "192.0.2.9" not in row.event


@pytest.mark.parametrize("text,ms", [
    ("20260401T000000Z", 1775001600000), ("20260401T0900+0900", 1775001600000), ("20260401", 1775001600000),
    ("2026-04-01T00:00:00.123456789012Z", 1775001600123), ("2026-04-01T00:00:00Z", 1775001600000), ("1775001600000", None), ("2026041", None)])
def test_timestamps(spark, text, ms):
    value = ingest.parse_json(F.lit(json.dumps(text)))
    assert spark.range(1).select(ingest.timestamp_ms(value)).first()[0] == ms


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12", " 1.5 ", "-2e3", ".5", "5.", "12d", "1f", "0x1p3", "NaN", "", "1e999", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", to_double(F.col("t")).alias("v"))
    assert [r.v for r in sorted(rows.collect())] == [12.0, 1.5, -2000.0, 0.5, 5.0] + [None] * 7
