"""Plain-Python statement of the ingest rules, used as a brute-force check.

It follows the stored-event rules one record at a time with the standard
library, the way a single ingest function would, so that the Spark
expressions can be compared with an independent formulation.
"""

import base64
import binascii
import datetime as dt
import json
import math
import re

REQUIRED = ["session_id", "timestamp", "platform", "event_type", "event_name"]
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")


def decode(data):
    if data is None:
        return None
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", data)
    try:
        raw = base64.b64decode(cleaned, validate=True)
    except (binascii.Error, ValueError):
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def ts_ms(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        ms = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        ms = math.floor(v)
    elif isinstance(v, str):
        if not ISO.match(v):
            return None
        s = v.replace(",", ".")
        if s.endswith("Z"):
            s = s[:-1] + "+00:00"
        try:
            d = dt.datetime.fromisoformat(s)
        except ValueError:
            return None
        if d.tzinfo is None:
            d = d.replace(tzinfo=dt.timezone.utc)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        delta = d - epoch
        ms = (delta.days * 86_400_000 + delta.seconds * 1000 + delta.microseconds // 1000)
    else:
        return None
    return ms if MIN_MS <= ms <= MAX_MS else None


def reason(obj):
    if not isinstance(obj, dict):
        return "bad_json", []
    missing = [k for k in REQUIRED if k not in obj]
    if missing:
        return "missing_keys", missing
    if not isinstance(obj["platform"], str):
        return "bad_platform", []
    if ts_ms(obj["timestamp"]) is None:
        return "bad_timestamp", []
    return None, []


def strip_ip(obj):
    out = {k: v for k, v in obj.items() if k != "ip"}
    had = "ip" in obj
    ctx = obj.get("context")
    if isinstance(ctx, dict):
        had = had or "ip" in ctx
        out["context"] = {k: v for k, v in ctx.items() if k != "ip"}
    elif isinstance(ctx, str):
        inner, ok = parse(ctx)
        if ok and isinstance(inner, dict) and "ip" in inner:
            had = True
            out["context"] = json.dumps({k: v for k, v in inner.items() if k != "ip"})
    return out, had


def as_text(v):
    return v if isinstance(v, str) else json.dumps(v)


def scalar_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def parts(ms):
    d = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}", f"{d.hour:02d}"


def stored_row(obj):
    """The stored columns of a valid event object."""
    clean, _ = strip_ip(obj)
    ms = ts_ms(obj["timestamp"])
    y, m, d, h = parts(ms)
    return {
        "session_id": scalar_text(obj.get("session_id")),
        "user_id": scalar_text(obj.get("user_id")),
        "device_id": scalar_text(obj.get("device_id")),
        "timestamp": ms,
        "app_version": scalar_text(obj.get("app_version")),
        "event_type": scalar_text(obj.get("event_type")),
        "event_name": scalar_text(obj.get("event_name")),
        "payload": as_text(clean["payload"]) if "payload" in clean else None,
        "context": as_text(clean["context"]) if "context" in clean else None,
        "platform": obj["platform"], "year": y, "month": m, "day": d, "hour": h,
    }


def request_elements(body, is_base64):
    text = decode(body) if is_base64 else body
    value, ok = parse(text)
    if not ok:
        return None
    return value if isinstance(value, list) else [value]
