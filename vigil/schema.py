"""Schemas of the stored tables.

The event table keeps nine data columns and five partition columns, all text
except the epoch-millisecond ``timestamp``. Reading with an explicit schema
keeps partition values such as ``'04'`` as text instead of inferred numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

DATA_COLUMNS = ["session_id", "user_id", "device_id", "timestamp", "app_version",
                "event_type", "event_name", "payload", "context"]
PARTITION_COLUMNS = ["platform", "year", "month", "day", "hour"]
EVENT_COLUMNS = DATA_COLUMNS + PARTITION_COLUMNS

EVENTS_SCHEMA = StructType(
    [StructField(c, LongType() if c == "timestamp" else StringType()) for c in DATA_COLUMNS]
    + [StructField(c, StringType()) for c in PARTITION_COLUMNS])

# Envelope keys a client must send for an event to be stored.
REQUIRED_KEYS = ["session_id", "timestamp", "platform", "event_type", "event_name"]
# Optional envelope keys, stored as text when present.
OPTIONAL_KEYS = ["user_id", "device_id", "app_version"]

INGEST_REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("received_at", TimestampType()),
    StructField("source_ip", StringType()), StructField("user_agent", StringType()),
    StructField("is_base64", BooleanType()), StructField("body", StringType())])

DELIVERY_RECORDS_SCHEMA = StructType([
    StructField("record_id", StringType()), StructField("arrived_at", TimestampType()),
    StructField("data", StringType())])

DEAD_LETTERS_SCHEMA = StructType([
    StructField("record_id", StringType()), StructField("delivered_at", TimestampType()),
    StructField("error_kind", StringType()), StructField("error_message", StringType()),
    StructField("raw_data", StringType()), StructField("attempts", IntegerType())])

RESOURCE_TIMINGS_SCHEMA = StructType([
    StructField("entry_id", LongType()), StructField("session_id", StringType()),
    StructField("page_url", StringType()), StructField("captured_at", TimestampType()),
    StructField("name", StringType()), StructField("initiator_type", StringType()),
    StructField("duration_ms", DoubleType()), StructField("transfer_size", LongType()),
    StructField("response_status", IntegerType())])

SERVICE_METRICS_SCHEMA = StructType([
    StructField("metric_ts", TimestampType()), StructField("namespace", StringType()),
    StructField("metric_name", StringType()),
    StructField("dimensions", ArrayType(StructType([
        StructField("name", StringType()), StructField("value", StringType())]))),
    StructField("unit", StringType()), StructField("value", DoubleType())])

SERVICE_LOGS_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("log_group", StringType()),
    StructField("log_stream", StringType()), StructField("event_ts", TimestampType()),
    StructField("message", StringType())])

LAKE_OBJECTS_SCHEMA = StructType([
    StructField("object_key", StringType()), StructField("size_bytes", LongType()),
    StructField("last_modified", TimestampType()), StructField("storage_class", StringType()),
    StructField("etag", StringType())])

USER_FIRST_SEEN_SCHEMA = StructType([
    StructField("user_id", StringType()), StructField("platform", StringType()),
    StructField("first_seen_day", DateType()), StructField("last_seen_day", DateType())])

TABLE_SCHEMAS = {
    "rum_events": EVENTS_SCHEMA,
    "ingest_requests": INGEST_REQUESTS_SCHEMA,
    "delivery_records": DELIVERY_RECORDS_SCHEMA,
    "dead_letters": DEAD_LETTERS_SCHEMA,
    "resource_timings": RESOURCE_TIMINGS_SCHEMA,
    "service_metrics": SERVICE_METRICS_SCHEMA,
    "service_logs": SERVICE_LOGS_SCHEMA,
    "lake_objects": LAKE_OBJECTS_SCHEMA,
    "user_first_seen": USER_FIRST_SEEN_SCHEMA,
}
