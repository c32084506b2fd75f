"""Mobile app panels and the screen-flow rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.operators.fence import fence
from vigil.operators.topk import top_k

MOBILE = ["ios", "android"]


def mobile_only(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("platform").isin(MOBILE))


def mobile_sessions(ev: DataFrame) -> DataFrame:
    """Distinct iOS sessions and distinct Android sessions."""
    sid = F.col("session_id")
    return ev.agg(
        F.count_distinct(F.when(F.col("platform") == "ios", sid)).alias("ios_sessions"),
        F.count_distinct(F.when(F.col("platform") == "android", sid)).alias("android_sessions"))


def mobile_stability(ev: DataFrame) -> DataFrame:
    """Mobile crashes plus ANRs, and the mobile error rate in percent (2 places)."""
    m = mobile_only(ev)
    return m.agg(
        F.count_if(F.col("event_name").isin("crash", "anr")).alias("crashes"),
        F.round(F.try_divide(100.0 * F.count_if(F.col("event_type") == "error"),
                             F.count(F.lit(1)).cast("double")), 2).alias("error_rate"))


def mobile_screens(ev: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest (screen, platform) pairs with sessions and errors."""
    screen = J.context("context").getField("screen_name")
    agg = (mobile_only(ev).select(screen.alias("screen"), "platform", "session_id", "event_type")
           .groupBy("screen", "platform").agg(
               F.count(F.lit(1)).alias("events"),
               F.count_distinct("session_id").alias("sessions"),
               F.count_if(F.col("event_type") == "error").alias("errors")))
    return top_k(agg, [F.desc("events"), F.asc_nulls_last("screen"), F.asc("platform")], k)


def mobile_os_versions(ev: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (platform, OS version) pairs with most distinct sessions."""
    os_version = J.context("context").getField("device").getField("os")
    agg = (mobile_only(ev).select("platform", os_version.alias("os_version"), "session_id")
           .groupBy("platform", "os_version")
           .agg(F.count_distinct("session_id").alias("sessions")))
    return top_k(agg, [F.desc("sessions"), F.asc_nulls_last("platform"),
                       F.asc_nulls_last("os_version")], k)


def screen_events(ev: DataFrame) -> DataFrame:
    """App navigation events with a screen name, identical resent rows counted once."""
    p = J.payload("payload")
    c = J.context("context")
    screen = F.coalesce(p.getField("screen_name"), c.getField("screen_name"))
    named = fence(mobile_only(ev)
                  .where((F.col("event_type") == "navigation") & F.col("session_id").isNotNull()
                         & F.col("timestamp").isNotNull())
                  .dropDuplicates()
                  .select("session_id", "platform", "timestamp", screen.alias("screen_name")))
    return named.where(F.col("screen_name").isNotNull())


def screen_transitions(ev: DataFrame, block_ms: int = 600_000) -> DataFrame:
    """Previous screen and milliseconds since it opened, for each app screen event.

    Events are ordered by (timestamp, screen_name) within a session. The
    predecessor is found inside fixed time blocks of one session first, so
    no task ever sorts a whole session; the first event of a block takes
    the last event of the session's previous non-empty block, found from
    one summary row per block. The first event of a session is its
    ``screen_view``; later ones are ``screen_transition``.
    """
    nav = screen_events(ev).withColumn("block", F.floor(F.col("timestamp") / F.lit(block_ms)))
    w = Window.partitionBy("session_id", "block").orderBy("timestamp", "screen_name")
    inner = nav.select(
        "*", F.lag("screen_name").over(w).alias("_prev_screen"),
        F.lag("timestamp").over(w).alias("_prev_ts"),
        (F.row_number().over(w) == 1).alias("_first_in_block"))
    last = nav.groupBy("session_id", "block").agg(
        F.max(F.struct("timestamp", "screen_name")).alias("last"))
    wb = Window.partitionBy("session_id").orderBy("block")
    prev = last.select("session_id", "block", F.lag("last").over(wb).alias("prev_last"))
    columns = ["session_id", "platform", "timestamp", "screen_name", "previous_screen",
               "ms_since", "kind"]
    firsts = (inner.where(F.col("_first_in_block"))
              .join(prev, ["session_id", "block"], "left")
              .select("session_id", "platform", "timestamp", "screen_name",
                      F.col("prev_last.screen_name").alias("previous_screen"),
                      (F.col("timestamp") - F.col("prev_last.timestamp")).alias("ms_since"),
                      F.when(F.col("prev_last").isNull(), "screen_view")
                      .otherwise("screen_transition").alias("kind")))
    rest = (inner.where(~F.col("_first_in_block"))
            .select("session_id", "platform", "timestamp", "screen_name",
                    F.col("_prev_screen").alias("previous_screen"),
                    (F.col("timestamp") - F.col("_prev_ts")).alias("ms_since"),
                    F.lit("screen_transition").alias("kind")))
    return firsts.unionByName(rest).select(*columns)
