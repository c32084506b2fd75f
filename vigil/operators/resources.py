"""Network resource panels and the browser resource-timing adapter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.operators.topk import top_k

# Browser initiator types recorded as resource events, and their event names.
RESOURCE_INITIATORS = {"fetch": "fetch", "xmlhttprequest": "xhr"}
ACCURACY = 10000


def resources_only(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("event_type") == "resource")


def resource_mix(ev: DataFrame) -> DataFrame:
    """Resource requests per kind."""
    return (resources_only(ev).groupBy(F.col("event_name").alias("type"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def failed_resources(ev: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (URL, kind) pairs with most responses of status 400 or above."""
    p = J.payload("payload")
    r = (resources_only(ev)
         .select(p.getField("url").alias("resource_url"), F.col("event_name").alias("type"),
                 J.to_int(p.getField("status")).alias("status")))
    # Counting failures per group (not filtering rows first) parses each payload once.
    agg = (r.groupBy("resource_url", "type").agg(F.count_if(F.col("status") >= 400).alias("errors"))
           .where(F.col("errors") > 0))
    return top_k(agg, [F.desc("errors"), F.asc_nulls_last("resource_url"),
                       F.asc_nulls_last("type")], k)


def slow_resources(ev: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest (URL, kind) pairs called more than once: mean and p95 ms, mean KiB."""
    p = J.payload("payload")
    r = resources_only(ev).select(
        p.getField("url").alias("url"), F.col("event_name").alias("type"),
        J.to_double(p.getField("duration")).alias("duration"),
        J.to_double(p.getField("transferSize")).alias("size"))
    agg = (r.groupBy("url", "type").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("duration").alias("mean_ms"),
        F.percentile_approx("duration", 0.95, ACCURACY).alias("p95"),
        F.avg("size").alias("mean_size"))
        .where(F.col("calls") > 1))
    best = top_k(agg, [F.desc_nulls_last("mean_ms"), F.asc_nulls_last("url"),
                       F.asc_nulls_last("type")], k)
    return best.select(
        "url", "type", "calls", F.round("mean_ms", 0).alias("avg_ms"),
        F.round("p95", 0).alias("p95_ms"), F.round(F.col("mean_size") / 1024.0, 1).alias("avg_kb"))


def resource_events(timings: DataFrame) -> DataFrame:
    """Browser fetch/xhr timing entries as resource events with whole-ms durations."""
    kind = F.col("initiator_type")
    name = F.when(kind == "fetch", "fetch").when(kind == "xmlhttprequest", "xhr")
    duration = F.floor(F.col("duration_ms") + F.lit(0.5)).cast("bigint")
    return (timings.where(kind.isin(list(RESOURCE_INITIATORS)))
            .select("entry_id", "session_id",
                    F.unix_millis("captured_at").alias("timestamp"),
                    F.lit("resource").alias("event_type"), name.alias("event_name"),
                    F.lit("web").alias("platform"), F.col("name").alias("url"),
                    duration.alias("duration"), "transfer_size"))
