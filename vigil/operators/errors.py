"""Error panels: hourly trend, impact per kind, distinct errors, newest errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.time import ms_to_timestamp
from vigil.operators.fence import fence
from vigil.operators.topk import top_k

# File names of the monitoring script's own bundles; errors raised inside
# them are dropped so the script does not report itself.
SDK_BUNDLE_NAMES = ["rum-sdk.min.js", "rum-sdk.js", "index.mjs", "index.cjs"]
STACK_LIMIT = 1000


def errors_only(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("event_type") == "error")


def error_trend(ev: DataFrame) -> DataFrame:
    """Per stored UTC hour value: js_error, crash, anr, other and total error rows."""
    name = F.col("event_name")
    named = name.isin("js_error", "crash", "anr")
    return errors_only(ev).groupBy(F.col("hour").alias("h")).agg(
        F.count_if(name == "js_error").alias("js_error"),
        F.count_if(name == "crash").alias("crash"),
        F.count_if(name == "anr").alias("anr"),
        F.count_if(~F.coalesce(named, F.lit(False))).alias("other"),
        F.count(F.lit(1)).alias("total"))


def error_impact(ev: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` error kinds with most rows, with distinct sessions and users.

    ``k=None`` returns every kind (the per-kind count panel has no limit).
    """
    agg = errors_only(ev).groupBy(F.col("event_name").alias("type")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"))
    return agg if k is None else top_k(agg, [F.desc("total"), F.asc("type")], k)


def top_errors(ev: DataFrame, k: int = 20, by_source: bool = True) -> DataFrame:
    """The ``k`` most frequent (message, kind, file) errors with reach and first/last sighting.

    ``by_source=False`` gives the short form grouped by message and kind only.
    """
    p = J.payload("payload")
    e = errors_only(ev).select(
        p.getField("message").alias("error_message"), F.col("event_name").alias("type"),
        p.getField("filename").alias("source"), "session_id", "user_id", "timestamp")
    keys = ["error_message", "type", "source"] if by_source else ["error_message", "type"]
    agg = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        ms_to_timestamp(F.min("timestamp")).alias("first_seen"),
        ms_to_timestamp(F.max("timestamp")).alias("last_seen"))
    order = [F.desc("occurrences")] + [F.asc_nulls_last(c) for c in keys]
    return top_k(agg, order, k)


def recent_errors(ev: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest error events with kind, message, page and platform."""
    e = (errors_only(ev).where(F.col("timestamp").isNotNull())
         .select("timestamp", "session_id", F.col("event_name").alias("error_type"),
                 J.payload("payload").getField("message").alias("message"),
                 J.context("context").getField("url").alias("url"), "platform"))
    order = [F.desc("timestamp"), F.asc_nulls_last("session_id"),
             F.asc_nulls_last("error_type"), F.asc_nulls_last("message")]
    return (top_k(e, order, k)
            .select(ms_to_timestamp(F.col("timestamp")).alias("time"), "error_type", "message",
                    "url", "platform"))


def clean_errors(ev: DataFrame) -> DataFrame:
    """Web errors without those raised by the monitoring script, stacks cut to 1000 chars."""
    p = J.payload("payload")
    e = fence(ev.where((F.col("platform") == "web") & (F.col("event_type") == "error"))
              .select("session_id", "timestamp", "event_name",
                      p.getField("message").alias("message"),
                      p.getField("filename").alias("filename"),
                      p.getField("stack").alias("stack")))
    own = None
    for name in SDK_BUNDLE_NAMES:
        hit = F.col("filename").contains(name)
        own = hit if own is None else (own | hit)
    return (e.where(~F.coalesce(own, F.lit(False)))
            .withColumn("stack", F.substring("stack", 1, STACK_LIMIT)))
