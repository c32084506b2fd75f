"""Session panels and repeatable client-side sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.time import ms_to_timestamp, utc_date
from vigil.operators.topk import top_k, top_k_per_group
from vigil.schema import EVENT_COLUMNS

GROUP_COLUMNS = ["session_id", "user_id", "platform", "browser", "os", "ver"]


def session_breakdown(ev: DataFrame, k: int = 10) -> DataFrame:
    """Distinct sessions by platform (all values) and top ``k`` browsers, OSes, app versions.

    One pass reads each event once and emits one row per dimension; the
    distinct session count per (dimension, value) is then a single aggregate.
    """
    device = J.context("context").getField("device")
    dims = F.array(
        F.struct(F.lit("platform").alias("dimension"), F.col("platform").alias("value")),
        F.struct(F.lit("browser").alias("dimension"), device.getField("browser").alias("value")),
        F.struct(F.lit("os").alias("dimension"), device.getField("os").alias("value")),
        F.struct(F.lit("app_version").alias("dimension"), F.col("app_version").alias("value")))
    exploded = (ev.select("session_id", F.explode(dims).alias("d"))
                .select("d.dimension", "d.value", "session_id")
                .where(~((F.col("dimension") == "app_version") & F.col("value").isNull())))
    counted = exploded.groupBy("dimension", "value").agg(
        F.count_distinct("session_id").alias("sessions"))
    platforms = counted.where(F.col("dimension") == "platform")
    ranked = top_k_per_group(counted.where(F.col("dimension") != "platform"), ["dimension"],
                             [F.desc("sessions"), F.asc_nulls_last("value")], k, salt_col="value")
    return platforms.unionByName(ranked.drop("rank"))


def session_explorer(ev: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` (session, user, platform, browser, os, version) groups with most events."""
    device = J.context("context").getField("device")
    e = ev.select("session_id", "user_id", "platform",
                  device.getField("browser").alias("browser"),
                  device.getField("os").alias("os"), F.col("app_version").alias("ver"),
                  "event_type", "event_name", "timestamp")
    agg = e.groupBy(*GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        F.count_if(F.col("event_name").isin("page_view", "screen_view")).alias("views"),
        F.count_if(F.col("event_type") == "action").alias("actions"),
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    best = top_k(agg, [F.desc("events")] + [F.asc_nulls_last(c) for c in GROUP_COLUMNS], k)
    return best.select(
        *GROUP_COLUMNS, "events", "errors", "views", "actions",
        ms_to_timestamp(F.col("t0")).alias("started"), ms_to_timestamp(F.col("t1")).alias("ended"),
        F.round((F.col("t1") - F.col("t0")) / 1000.0, 1).alias("duration_sec"))


def _unit_fraction(key) -> F.Column:
    """A stable number in [0, 1) from a hash of ``key``."""
    h = F.xxhash64(key)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def sample_sessions(ev: DataFrame, rate: float = 0.5, seed: str = "vigil") -> DataFrame:
    """Repeatable sampling as the clients sample.

    Web keeps or drops whole sessions (a null session id is one session);
    iOS keeps or drops each event, so identical rows share their fate; Android
    and other platforms are not sampled. Decisions depend only on row values,
    so reruns agree and a higher rate only adds rows.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    web_key = F.coalesce(F.col("session_id"), F.lit("\u0000null-session"))
    web_u = _unit_fraction(F.concat_ws("|", F.lit(seed), F.lit("web"), web_key))
    ios_u = _unit_fraction(F.struct(F.lit(seed), *[F.col(c) for c in EVENT_COLUMNS]))
    keep = (F.when(F.col("platform") == "web", web_u < rate)
            .when(F.col("platform") == "ios", ios_u < rate)
            .otherwise(F.lit(True)))
    return ev.where(F.coalesce(keep, F.lit(True)))


# Shop funnel steps: web page-path prefixes and app screen names of each step.
FUNNEL_STEPS = {
    "product": (["/products"], ["ItemDetail"]),
    "cart": (["/cart"], ["Basket"]),
    "checkout": (["/checkout"], ["PayFlow"]),
}


def shop_funnel(ev: DataFrame) -> DataFrame:
    """Per UTC day and platform: sessions, and sessions that reached product, cart, checkout.

    A session reaches a step when any of its events that day is on the
    step's web page or app screen (in any order). Events are first reduced
    to one row per session, so the final counts are plain sums.
    """
    c = J.context("context")
    url, screen = c.getField("url"), c.getField("screen_name")

    def on_step(paths, screens):
        hit = F.lit(False)
        for path in paths:
            hit = hit | F.coalesce(url.startswith(path), F.lit(False))
        return hit | F.coalesce(screen.isin(screens), F.lit(False))

    per_session = (ev.where(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull())
                   .select(utc_date(F.col("timestamp")).alias("day"), "platform", "session_id",
                           *[on_step(*FUNNEL_STEPS[k]).alias(k) for k in FUNNEL_STEPS])
                   .groupBy("day", "platform", "session_id")
                   .agg(*[F.max(k).alias(k) for k in FUNNEL_STEPS]))
    out = per_session.groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(k)).alias(f"{k}_sessions") for k in FUNNEL_STEPS])
    return out.withColumn("checkout_pct", 100.0 * F.col("checkout_sessions") / F.col("sessions"))
