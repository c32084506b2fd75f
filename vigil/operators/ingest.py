"""Ingest transforms: from raw HTTP requests and delivery records to stored events.

Everything runs inside Spark SQL expressions on the ``VARIANT`` type: bodies
are parsed once with ``try_parse_json``, arrays are exploded with their
positions, envelope keys are checked on a ``map<string, variant>`` view of
each candidate, and IP addresses are removed with ``map_filter`` before the
event is rendered back to JSON text. Python runs only to cut rejected and refused
events out of their requests as they were sent.

Rules
-----
* A candidate is stored when it is a JSON object holding the keys
  ``session_id, timestamp, platform, event_type, event_name`` (presence, a
  JSON null counts as present), ``platform`` is a non-null string and the
  timestamp parses.
* A JSON number timestamp is epoch milliseconds in UTC (fractions floored);
  a string must be ISO-8601 with an optional ``Z`` or ``+HH:MM`` offset (none
  means UTC). Instants outside the years 1-9999 fail.
* ``ip`` is removed at the root and inside ``context``, also when the context
  arrives as JSON text.
* ``payload`` and ``context`` are stored as JSON text; strings pass through.
* One bad record never affects another.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import MAX_EVENT_MS, MIN_EVENT_MS, utc_parts
from vigil.operators.fence import fence
from vigil.schema import REQUIRED_KEYS
from vigil.session import materialize

# ISO-8601 date-time accepted for string timestamps: date, optional time
# (hours, minutes, seconds, fraction) and an optional zone designator.
ISO_TIMESTAMP = (r"^(\d{4})-(\d{2})-(\d{2})"
                 r"([T ](\d{2})(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?)?"
                 r"(Z|[+-]\d{2}(:?\d{2})?)?$")
ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
# Follows a JSON text while it is parsed, to tell where the text ends.
END_MARK = "end of text"
BASE64_CHARS = r"[^A-Za-z0-9+/=]"
# The base64 alphabet with its padding character.
BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/="

# An address spelled out as an ``ip`` entry in text that is no JSON object.
IP_ENTRY = r'"ip"\s*:\s*"?([0-9]{1,3}(\.[0-9]{1,3}){3}|[0-9A-Fa-f]*:[0-9A-Fa-f:.]*)"?\s*,?'
# Failure reasons of the record check, in the order they are tested.
REASONS = ["bad_encoding", "bad_json", "missing_keys", "bad_platform", "bad_timestamp"]


# -- decoding ---------------------------------------------------------------

def _clean_base64(data: Column) -> Column:
    """Drop characters outside the alphabet; clean input is passed through untouched."""
    dirty = F.length(F.translate(data, BASE64_ALPHABET, "")) > 0
    return F.when(dirty, F.regexp_replace(data, BASE64_CHARS, "")).otherwise(data)


def _decoded_if_well_formed(cleaned: Column, text: Column) -> Column:
    n = F.length(cleaned)
    first_pad = F.instr(cleaned, "=")
    pad_tail = F.translate(F.substring(cleaned, first_pad, 2), "=", "")
    shaped = (n % 4 == 0) & ((first_pad == 0) | ((first_pad >= n - 1) & (pad_tail == "")))
    return F.when(shaped & F.is_valid_utf8(text), text)


def decode_base64_text(data: Column) -> Column:
    """Base64 text decoded to UTF-8; null when not valid base64 or not UTF-8.

    Characters outside the base64 alphabet are ignored, as lenient decoders
    do; the remaining text must be correctly padded. Single-expression form;
    ``with_decoded_base64`` stages the same steps for large inputs.
    """
    cleaned = _clean_base64(data)
    return _decoded_if_well_formed(cleaned, F.try_to_binary(cleaned, F.lit("base64")).cast("string"))


def with_decoded_base64(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: column ``src`` base64-decoded to UTF-8 text, or null.

    The cleaned string and the decoded bytes are projected once each, so
    the per-character work is not repeated for every check that reads them.
    Clean input (the usual case) is checked with character maps only; the
    regular-expression clean-up runs just for rows with other characters.
    """
    staged = df.withColumn("_b64", _clean_base64(F.col(src)))
    staged = staged.withColumn("_b64_text", F.try_to_binary(F.col("_b64"), F.lit("base64")).cast("string"))
    return (staged.withColumn(out, _decoded_if_well_formed(F.col("_b64"), F.col("_b64_text")))
            .drop("_b64", "_b64_text"))


def request_text(body: Column, is_base64: Column) -> Column:
    """The request body as text: decoded when flagged as base64."""
    return F.when(F.coalesce(is_base64, F.lit(False)), decode_base64_text(body)).otherwise(body)


def parse_json(text: Column) -> Column:
    """The text as a VARIANT; SQL null when it is not exactly one valid JSON value.

    Spark's parser stops after the first value and ignores what follows. The
    text is therefore parsed as the first of two array elements, which fails
    or gives another count where anything else stands beside the value. Of
    repeated keys the last one counts, as in most JSON readers.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))), "$", "array<variant>")
    whole = F.filter(F.array(pair), lambda p: (F.size(p) == 2) & (F.try_variant_get(p[1], "$", "string") == END_MARK))
    return F.get(F.get(whole, 0), 0)


def as_object(v: Column) -> Column:
    """A VARIANT object as ``map<string, variant>``; null for any other JSON value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def elements(v: Column) -> Column:
    """Array elements of a parsed body; any other JSON value is one element."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(v.isNull(), F.lit(None)).otherwise(F.coalesce(arr, F.array(v)))


# -- envelope checks -----------------------------------------------------------

def missing_keys(obj: Column) -> Column:
    """Required envelope keys absent from the object, in their declared order."""
    return F.array_compact(F.array(*[F.when(~F.map_contains_key(obj, k), F.lit(k))
                                     for k in REQUIRED_KEYS]))


def _iso_ms(s: Column) -> Column:
    """Epoch ms of an ISO-8601 string (offset honoured, none means UTC), else null."""
    # The basic form without separators becomes the extended one; digits beyond nanoseconds are cut.
    for pattern, extended in ((r"^(\d{4})(\d{2})(\d{2})(?=T|$)", "$1-$2-$3"), (r"T(\d{2})(\d{2})(\d{2})(?=\D|$)", "T$1:$2:$3"),
                              (r"T(\d{2})(\d{2})(?=[Z+-]|$)", "T$1:$2"), (r"([.,]\d{9})\d+", "$1")):
        s = F.regexp_replace(s, pattern, extended)
    m = s.rlike(ISO_TIMESTAMP)
    year = F.substring(s, 1, 4)
    zoned = F.when(s.rlike(ISO_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    # Reduced precision (hours only, or hours and minutes) gets zero minutes and seconds.
    padded = F.regexp_replace(zoned, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2})(Z|[+-])", "$1:00:00$2")
    padded = F.regexp_replace(padded, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    normal = F.regexp_replace(padded, ",", ".")
    # Years 0 and the edges of year 1 / 9999 shifted by an offset are out of range.
    edge = ((year == "0000")
            | ((year == "0001") & F.substring(s, 6, 5).startswith("01-01") & s.rlike(r"\+\d{2}(:?\d{2})?$"))
            | ((year == "9999") & F.substring(s, 6, 5).startswith("12-31") & s.rlike(r"-\d{2}(:?\d{2})?$")))
    ts = F.try_to_timestamp(normal)
    return F.when(m & ~edge, F.unix_millis(ts))


def timestamp_ms(t: Column) -> Column:
    """Epoch ms of a timestamp VARIANT: a JSON number or an ISO-8601 string.

    Fractions of a millisecond are floored. Values outside the years
    1-9999, other JSON types and unreadable strings give null.
    """
    kind = json_type(t)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    number = F.floor(F.try_variant_get(t, "$", "decimal(38,6)")).cast("decimal(38,0)")
    number_ms = F.when(is_number & (number >= MIN_EVENT_MS) & (number <= MAX_EVENT_MS),
                       number.cast("bigint"))
    iso = F.when(kind == "STRING", _iso_ms(F.try_variant_get(t, "$", "string")))
    ms = F.coalesce(number_ms, iso)
    return F.when((ms >= MIN_EVENT_MS) & (ms <= MAX_EVENT_MS), ms)


def with_checks(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``obj``, ``ms``, ``missing`` and ``reason`` for the candidate VARIANT column.

    Each step is its own projection so that the parsed value is computed
    once and then reused, instead of being re-derived inside every check.
    """
    staged = df.withColumn("obj", as_object(F.col(value_col)))
    staged = staged.select(
        "*", missing_keys(F.col("obj")).alias("missing"),
        F.coalesce(json_type(F.col("obj").getItem("platform")) == "STRING",
                   F.lit(False)).alias("_platform_ok"),
        timestamp_ms(F.col("obj").getItem("timestamp")).alias("ms"))
    reason = (F.when(F.col("obj").isNull(), "bad_json")
              .when(F.size("missing") > 0, "missing_keys")
              .when(~F.col("_platform_ok"), "bad_platform")
              .when(F.col("ms").isNull(), "bad_timestamp"))
    return fence(staged.withColumn("reason", reason).drop("_platform_ok"))


# -- IP removal and serialisation ----------------------------------------------

def _without_ip(m: Column) -> Column:
    return F.map_filter(m, lambda k, _: k != "ip")


def strip_context_ip(ctx: Column, cut_text: bool = False) -> Column:
    """The context VARIANT without ``ip``; a string holding an object stays a string.

    Any other context is unchanged. With ``cut_text``, addresses that other
    text spells out as an ``ip`` entry are cut from it, so that none is stored.
    """
    kind = json_type(ctx)
    as_map = as_object(ctx)
    text = F.when(kind == "STRING", F.try_variant_get(ctx, "$", "string"))
    inner = as_object(parse_json(text))
    stripped_text = F.when(F.map_contains_key(inner, "ip"), F.to_json(_without_ip(inner))).when(
        inner.isNull() & F.lit(cut_text), F.regexp_replace(text, IP_ENTRY, "")).otherwise(text)
    return (F.when(as_map.isNotNull(), F.try_parse_json(F.to_json(_without_ip(as_map))))
            .when(kind == "STRING", stripped_text.cast("variant"))
            .otherwise(ctx))


def context_had_ip(ctx: Column) -> Column:
    kind = json_type(ctx)
    direct = F.map_contains_key(as_object(ctx), "ip")
    inner = F.map_contains_key(
        as_object(parse_json(F.when(kind == "STRING", F.try_variant_get(ctx, "$", "string")))),
        "ip")
    return F.coalesce(direct, F.lit(False)) | F.coalesce(inner, F.lit(False))


def json_text(v: Column) -> Column:
    """A VARIANT as stored JSON text: strings pass through, anything else is rendered."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def envelope_row(obj: Column, ms: Column, ctx: Column) -> list[Column]:
    """The stored columns of a valid candidate object; ``ctx`` is its IP-free context."""
    def text(key: str) -> Column:
        return F.try_variant_get(obj.getItem(key), "$", "string")

    payload = obj.getItem("payload")
    parts = utc_parts(ms)
    return [
        text("session_id").alias("session_id"),
        text("user_id").alias("user_id"),
        text("device_id").alias("device_id"),
        ms.alias("timestamp"),
        text("app_version").alias("app_version"),
        text("event_type").alias("event_type"),
        text("event_name").alias("event_name"),
        F.when(payload.isNotNull(), json_text(payload)).alias("payload"),
        F.when(ctx.isNotNull(), json_text(ctx)).alias("context"),
        text("platform").alias("platform"),
        parts["year"].alias("year"), parts["month"].alias("month"),
        parts["day"].alias("day"), parts["hour"].alias("hour"),
    ]


def stored_event_json(obj: Column, ms: Column, ctx: Column) -> Column:
    """The whole event as JSON text, as it is handed to storage."""
    payload = obj.getItem("payload")
    base = F.map_filter(obj, lambda k, _: ~k.isin("ip", "timestamp", "payload", "context"))
    extra = F.map_concat(
        F.create_map(F.lit("timestamp"), ms.cast("variant")),
        F.map_filter(F.create_map(F.lit("payload"), json_text(payload).cast("variant"),
                                  F.lit("context"), json_text(ctx).cast("variant")),
                     lambda k, _: ((k == "payload") & F.map_contains_key(obj, "payload"))
                     | ((k == "context") & F.map_contains_key(obj, "context"))))
    return F.to_json(F.map_concat(base, extra))


# -- request level ----------------------------------------------------------------

def unpack_requests(req: DataFrame) -> DataFrame:
    """One row per submitted element of each request body, with its 0-based position."""
    return (parsed_requests(req)
            .select("request_id", "received_at", F.posexplode(elements(F.col("v"))).alias("position", "e"))
            .select("request_id", F.col("position").cast("int").alias("position"), "received_at",
                    F.to_json("e").alias("element")))


def request_outcomes(req: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """HTTP outcome of each request: 400 for unusable bodies, else 200 with the event count."""
    parsed = (parsed_requests(req) if parsed is None else parsed).withColumn(
        "n", F.size(elements(F.col("v"))))
    v, n = F.col("v"), F.col("n")
    status = F.when(v.isNull(), 400).when(n == 0, 400).otherwise(200)
    error = F.when(v.isNull(), "Invalid JSON").when(n == 0, "Empty event list")
    return parsed.select(
        "request_id", status.cast("int").alias("status"),
        F.when(status == 200, n.cast("bigint")).alias("count"),
        F.lit(0).cast("bigint").alias("failed"), error.alias("error"))


def delivery_outcomes(req: DataFrame, refused: DataFrame) -> DataFrame:
    """HTTP outcome of each request once the delivery stream has answered.

    ``refused`` names events by request_id and position. A request with any
    refused event gets 207; an event reported twice counts once, and reports
    that fit no event are ignored.
    """
    reports = refused.select(F.col("request_id").alias("of_request"), "position").distinct()
    fits = (F.col("request_id") == F.col("of_request")) & (F.col("position") >= 0) & (F.col("position") < F.col("count"))
    told = request_outcomes(req).drop("failed").join(reports, fits, "left")
    failed = F.col("failed")
    return (told.groupBy("request_id", "status", "count", "error").agg(F.count("position").alias("failed"))
            .select("request_id", F.when(failed > 0, 207).otherwise(F.col("status")).cast("int").alias("status"),
                    "count", "failed", "error"))


def refused_events(req: DataFrame, refused: DataFrame) -> DataFrame:
    """Each event that the delivery stream refused, once, as it was submitted."""
    events = unpack_requests(req).join(refused.select("request_id", "position").distinct(), ["request_id", "position"], "left_semi")
    return with_original_text(events, "element", req).select("request_id", "position", "received_at", "element")


def element_texts(body: str | None) -> list[str]:
    """The text of each element of a JSON array exactly as sent; any other JSON value is one element."""
    text = (body or "").strip(" \t\r\n")
    if not text.startswith("["):
        return [text]
    texts, at, read = [], 1, json.JSONDecoder().raw_decode
    while True:
        while text[at] in " \t\r\n,":
            at += 1
        if text[at] == "]":
            return texts
        _, end = read(text, at)
        texts.append(text[at:end])
        at = end


def with_original_text(elements: DataFrame, column: str, req: DataFrame) -> DataFrame:
    """Replace ``column`` by what the client sent at (request_id, position).

    Spark renders parsed JSON anew, which loses repeated keys and the spelling
    of numbers. Only the requests of the given elements are read again, one
    at a time in Python; where they can't be, ``column`` stays as it is.
    """
    wanted = elements.groupBy("request_id").agg(F.collect_set("position").alias("positions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for request_id, text, positions in zip(*(batch.column(i).to_pylist() for i in range(3))):
                try:
                    texts = element_texts(text)
                except (ValueError, IndexError, RecursionError):
                    continue
                found += [(request_id, p, texts[p]) for p in positions if p < len(texts)]
            columns = list(zip(*found)) or [()] * 3
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.string()))], names=["request_id", "position", "_sent"])

    texts = (_with_body_text(req).select("request_id", "_text").join(wanted, "request_id").select("request_id", "_text", "positions")
             .mapInArrow(cut, "request_id long, position int, _sent string"))
    return (elements.join(texts, ["request_id", "position"], "left")
            .withColumn(column, F.coalesce("_sent", column)).drop("_sent"))


def _with_body_text(req: DataFrame) -> DataFrame:
    """Requests with the ``_text`` of their body, decoded where it came as base64."""
    flagged = F.coalesce(F.col("is_base64"), F.lit(False))
    staged = with_decoded_base64(req.withColumn("_encoded", F.when(flagged, F.col("body"))), "_encoded", "_decoded")
    return staged.withColumn("_text", F.when(flagged, F.col("_decoded")).otherwise(F.col("body"))).drop("_encoded", "_decoded")


def parsed_requests(req: DataFrame) -> DataFrame:
    """Requests with their body parsed once into a VARIANT column ``v``."""
    return fence(_with_body_text(req).withColumn("v", parse_json(F.col("_text"))).drop("_text"))


def request_candidates(req: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Each submitted element with its validation columns (one pass over the bodies)."""
    source = parsed_requests(req) if parsed is None else parsed
    exploded = (source
                .select("request_id", "received_at", F.posexplode(elements(F.col("v"))).alias("position", "e"))
                .withColumn("position", F.col("position").cast("int")))
    return with_checks(exploded, "e")


EVENT_OUTPUT = ["session_id", "user_id", "device_id", "timestamp", "app_version", "event_type",
                "event_name", "payload", "context", "platform", "year", "month", "day", "hour"]


def _with_clean_context(df: DataFrame) -> DataFrame:
    return df.withColumn("_ctx", strip_context_ip(F.col("obj").getItem("context"), cut_text=True))


def accepted_events(cands: DataFrame, keys: list[str]) -> DataFrame:
    ok = _with_clean_context(cands.where(F.col("reason").isNull()))
    return ok.select(*keys, *envelope_row(F.col("obj"), F.col("ms"), F.col("_ctx")))


def rejected_candidates(cands: DataFrame, keys: list[str], original: Column,
                        received: str) -> DataFrame:
    return (cands.where(F.col("reason").isNotNull())
            .select(*keys, original.alias("raw"), "reason", F.col(received).alias("received_at")))


def ingest_requests(req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted event rows keyed by (request_id, position), and rejected candidates."""
    cands = request_candidates(req)
    good = accepted_events(cands, ["request_id", "position"])
    bad = rejected_candidates(cands, ["request_id", "position"], F.to_json("e"), "received_at")
    return good, with_original_text(bad, "raw", req).select(*bad.columns)


# -- delivery-record level -----------------------------------------------------------

def parsed_records(rec: DataFrame, data_col: str = "data") -> DataFrame:
    """Records with ``text`` (decoded line, null when undecodable) and its VARIANT ``e``."""
    decoded = with_decoded_base64(rec, data_col, "text")
    return fence(decoded.withColumn("e", parse_json(F.col("text"))))


def record_candidates(rec: DataFrame, data_col: str = "data") -> DataFrame:
    c = with_checks(parsed_records(rec, data_col), "e")
    reason = F.when(F.col("text").isNull(), "bad_encoding").otherwise(F.col("reason"))
    missing = F.when(reason == "missing_keys", F.col("missing")).otherwise(
        F.array().cast("array<string>"))
    return c.withColumn("missing", missing).withColumn("reason", reason)


def validate_records(rec: DataFrame) -> DataFrame:
    """Name the first failed check of each delivery record (null reason when valid)."""
    c = record_candidates(rec)
    return c.select("record_id", F.col("reason").isNull().alias("valid"), "reason", "missing")


def _record_objects(rec: DataFrame) -> DataFrame:
    """``record_id`` and the decoded JSON object ``obj`` (null when not an object)."""
    return parsed_records(rec).select("record_id", as_object(F.col("e")).alias("obj"))


def partition_keys(rec: DataFrame) -> DataFrame:
    """UTC event time and zero-padded partition values from each record's timestamp."""
    r = (_record_objects(rec).where(F.map_contains_key("obj", "timestamp"))
         .withColumn("event_ms", timestamp_ms(F.col("obj").getItem("timestamp"))))
    parts = utc_parts(F.col("event_ms"))
    return r.select("record_id", "event_ms", *[parts[k].alias(k) for k in
                                               ("year", "month", "day", "hour")])


def strip_ip(rec: DataFrame) -> DataFrame:
    """Each decoded event object without root and context ``ip``; ``had_ip`` flags removals."""
    r = _record_objects(rec).where(F.col("obj").isNotNull())
    o = F.col("obj")
    ctx = o.getItem("context")
    new_obj = F.map_filter(o, lambda k, _: k != "ip")
    new_obj = F.when(F.map_contains_key(o, "context"),
                     F.map_concat(F.map_filter(new_obj, lambda k, _: k != "context"),
                                  F.create_map(F.lit("context"), strip_context_ip(ctx)))
                     ).otherwise(new_obj)
    had = F.map_contains_key(o, "ip") | F.coalesce(context_had_ip(ctx), F.lit(False))
    return r.select("record_id", F.to_json(new_obj).alias("event"), had.alias("had_ip"))


def serialize_nested(rec: DataFrame) -> DataFrame:
    """payload and context of each decoded object as stored JSON text."""
    r = _record_objects(rec).where(F.col("obj").isNotNull())
    out = [F.col("record_id")]
    for key in ("payload", "context"):
        val = F.col("obj").getItem(key)
        out.append(F.when(val.isNotNull(), json_text(val)).alias(key))
    for key in ("payload", "context"):
        val = F.col("obj").getItem(key)
        out.append(F.coalesce(json_type(val) == "STRING", F.lit(False)).alias(f"{key}_was_text"))
    return r.select(*out)


def transform_records(rec: DataFrame) -> DataFrame:
    """Ok or ProcessingFailed per delivery record, with the stored event and its partition."""
    c = _with_clean_context(record_candidates(rec))
    ok = F.col("reason").isNull()
    parts = utc_parts(F.col("ms"))
    platform = F.try_variant_get(F.col("obj").getItem("platform"), "$", "string")
    return c.select(
        "record_id",
        F.when(ok, "Ok").otherwise("ProcessingFailed").alias("result"),
        F.when(ok, stored_event_json(F.col("obj"), F.col("ms"), F.col("_ctx"))).alias("event"),
        F.when(~ok, F.col("data")).alias("raw"),
        F.when(ok, platform).alias("platform"),
        *[F.when(ok, parts[k]).alias(k) for k in ("year", "month", "day", "hour")])


def record_events(rec: DataFrame, keys: list[str], data_col: str = "data") -> tuple[DataFrame, DataFrame]:
    """Stored event rows and failed records of delivery-shaped input."""
    c = record_candidates(rec, data_col)
    good = accepted_events(c, keys)
    bad = c.where(F.col("reason").isNotNull()).select(*keys, F.col(data_col).alias("raw"), "reason")
    return good, bad


def latest_dead_letters(dl: DataFrame) -> DataFrame:
    """One row per record_id: the latest delivery (ties: smallest raw_data).

    ``min`` over a struct is an ordinary partial aggregate, so a record id
    that was delivered many times is reduced before the shuffle.
    """
    pick = F.min(F.struct((-F.unix_micros("delivered_at")).alias("k"), F.col("raw_data").alias("raw_data"),
                          F.col("error_kind").alias("error_kind"), F.col("attempts").alias("attempts")))
    return (dl.groupBy("record_id").agg(pick.alias("p"))
            .select("record_id", "p.raw_data", "p.error_kind", "p.attempts"))


def replay_dead_letters(dl: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Failed records sent through validation again: rows that now pass, and those still failing."""
    latest = latest_dead_letters(dl)
    return record_events(latest, ["record_id"], "raw_data")


def drop_retries(ev: DataFrame) -> DataFrame:
    """One row per distinct event row: resent batches stored whole rows more than once."""
    return ev.dropDuplicates()


def ingest_quality(req: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: requests, unusable bodies, accepted and rejected events by reason.

    A sudden rise of one rejection reason after a client release points at
    the broken field; the counts come from the same checks that decide what
    is stored.
    """
    hour = F.timestamp_millis(F.floor(F.unix_millis("received_at") / F.lit(3_600_000)).cast("bigint")
                              * F.lit(3_600_000))
    # Bodies are parsed once and shared by the request and event counts.
    parsed = materialize(parsed_requests(req))
    reqs = (request_outcomes(req, parsed).join(parsed.select("request_id", "received_at"), "request_id")
            .groupBy(hour.alias("hour")).agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("status") == 400).alias("bad_requests")))
    cands = (request_candidates(req, parsed).groupBy(hour.alias("hour")).agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS[1:]]))
    out = reqs.join(cands, "hour", "left")
    counts = ["accepted"] + REASONS[1:]
    return out.select("hour", "requests", "bad_requests",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
