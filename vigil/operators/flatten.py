"""Typed columns for the JSON payload and context of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.time import ms_to_timestamp

ENVELOPE = ["session_id", "user_id", "device_id", "timestamp"]
FLAT_COLUMNS = ["session_id", "user_id", "device_id", "timestamp", "ts", "app_version",
                "event_type", "event_name", "platform", "value", "rating", "message",
                "filename", "lineno", "resource_url", "duration", "transfer_size", "status",
                "screen_name", "url", "os", "browser", "model", "connection_type", "rtt"]


def with_flat_fields(ev: DataFrame) -> DataFrame:
    """Add typed payload and context columns, keeping every input column.

    value, duration (double), status, lineno (int) and transfer_size (bigint)
    accept JSON numbers or numeric strings; ratings are normalised to the
    hyphenated spelling; ``screen_name`` falls back from the payload to the
    context. Unparseable JSON gives nulls, never an error.
    """
    p = J.payload("payload")
    c = J.context("context")
    return (ev
            .withColumn("_p", p)
            .withColumn("_c", c)
            .withColumn("ts", ms_to_timestamp(F.col("timestamp")))
            .withColumn("value", J.to_double(F.col("_p.value")))
            .withColumn("rating", J.normalize_rating(F.col("_p.rating")))
            .withColumn("message", F.col("_p.message"))
            .withColumn("filename", F.col("_p.filename"))
            .withColumn("lineno", J.to_int(F.col("_p.lineno")))
            .withColumn("stack", F.col("_p.stack"))
            .withColumn("resource_url", F.col("_p.url"))
            .withColumn("duration", J.to_double(F.col("_p.duration")))
            .withColumn("transfer_size", J.to_long(F.col("_p.transferSize")))
            .withColumn("status", J.to_int(F.col("_p.status")))
            .withColumn("screen_name", F.coalesce(F.col("_p.screen_name"), F.col("_c.screen_name")))
            .withColumn("url", F.col("_c.url"))
            .withColumn("os", F.col("_c.device.os"))
            .withColumn("browser", F.col("_c.device.browser"))
            .withColumn("model", F.col("_c.device.model"))
            .withColumn("connection_type", F.col("_c.connection.type"))
            .withColumn("rtt", J.to_int(F.col("_c.connection.rtt")))
            .drop("_p", "_c"))


def flatten_events(ev: DataFrame) -> DataFrame:
    """One row per event with the envelope and the typed JSON fields."""
    return with_flat_fields(ev).select(*FLAT_COLUMNS)
