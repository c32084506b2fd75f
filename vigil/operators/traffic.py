"""Traffic panels: headline counts, hourly mix and audience, breakdowns, pages.

``ev`` is the (scoped) event table. Sessions and users are exact distinct
counts of non-null ``session_id`` / ``user_id``; ``anonymous`` counts as one
user, as the dashboards do. Every aggregate is a single pass with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.time import hour_start, local_date
from vigil.operators.topk import top_k

CRASH_NAMES = ["crash", "anr"]
# Alert bands of the headline panels: (metric, yellow from, red from).
# Error rows per day; error rate in percent on the admin board and on the
# error-monitoring board.
KPI_BANDS = [("errors", 100.0, 500.0), ("error_rate_admin", 3.0, 10.0),
             ("error_rate_errors_board", 1.0, 5.0)]
VIEW_NAMES = ["page_view", "screen_view"]


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_error():
    return F.col("event_type") == "error"


def kpis(ev: DataFrame) -> DataFrame:
    """Events, sessions, daily users, page views, actions, errors, crashes, resources."""
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("dau"),
        _count_if(F.col("event_name") == "page_view").alias("page_views"),
        _count_if(F.col("event_type") == "action").alias("actions"),
        _count_if(is_error()).alias("errors"),
        _count_if(F.col("event_name").isin(CRASH_NAMES)).alias("crashes"),
        _count_if(F.col("event_type") == "resource").alias("resource_requests"))


def error_rate(ev: DataFrame) -> DataFrame:
    """Percent of events that are errors, rounded to 2 places and unrounded."""
    raw = F.try_divide(100.0 * _count_if(is_error()), F.count(F.lit(1)).cast("double"))
    return ev.agg(raw.alias("error_rate_raw")).select(
        F.round("error_rate_raw", 2).alias("error_rate"), "error_rate_raw")


def hourly_event_mix(ev: DataFrame) -> DataFrame:
    """Per stored UTC hour value: one count per event type (navigation adds page views)."""
    et = F.col("event_type")
    return ev.groupBy(F.col("hour").alias("h")).agg(
        _count_if(et == "performance").alias("performance"),
        _count_if(et == "action").alias("action"),
        _count_if(et == "error").alias("error"),
        _count_if(et == "resource").alias("resource"),
        _count_if((et == "navigation") | (F.col("event_name") == "page_view")).alias("navigation"))


def hourly_audience(ev: DataFrame) -> DataFrame:
    """Distinct sessions and users per stored UTC hour value."""
    return ev.groupBy(F.col("hour").alias("h")).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"))


def event_trend(ev: DataFrame) -> DataFrame:
    """Events per clock hour (UTC, from the timestamp) and event type."""
    return (ev.groupBy(hour_start(F.col("timestamp")).alias("time"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def events_by(ev: DataFrame, column: str) -> DataFrame:
    """Event count per value of one column (null is a group)."""
    return ev.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def event_breakdown(ev: DataFrame, dim: str, k: int = 10) -> DataFrame:
    """Events by ``type``, ``platform`` (all values) or ``browser`` (top ``k`` named browsers)."""
    if dim == "type":
        return events_by(ev, "event_type")
    if dim == "platform":
        return events_by(ev, "platform")
    if dim == "browser":
        return top_browsers(ev, k)
    raise ValueError(f"unknown dimension {dim!r}")


def top_browsers(ev: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` browsers (name and version) with most events."""
    browser = J.context("context").getField("device").getField("browser")
    # Null browsers are dropped after grouping, so the context is parsed once.
    counted = (ev.select(browser.alias("browser")).groupBy("browser")
               .agg(F.count(F.lit(1)).alias("count")).where(F.col("browser").isNotNull()))
    return top_k(counted, [F.desc("count"), F.asc("browser")], k)


def top_pages(ev: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` page URLs with most events, with sessions and unrounded error share."""
    url = J.context("context").getField("url")
    counted = (ev.select(url.alias("page"), "session_id", "event_type")
               .groupBy("page").agg(
                   F.count(F.lit(1)).alias("events"),
                   F.count_distinct("session_id").alias("sessions"),
                   _count_if(is_error()).alias("errors"))
               .where(F.col("page").isNotNull())
               .select("page", "events", "sessions",
                       (100.0 * F.col("errors") / F.col("events")).alias("error_pct")))
    return top_k(counted, [F.desc("events"), F.asc("page")], k)


def dau_device_fallback(ev: DataFrame, offset_hours: int = 9) -> DataFrame:
    """Daily users per home-zone day and platform, anonymous users counted by device."""
    uid, did = F.col("user_id"), F.col("device_id")
    known = uid.isNotNull() & (uid != "anonymous")
    device_identity = F.when(~known & did.isNotNull(), F.concat(F.lit("device:"), did))
    identity = F.when(known, uid).otherwise(device_identity)
    return (ev.where(F.col("timestamp").isNotNull())
            .select(local_date(F.col("timestamp"), offset_hours).alias("day"), "platform",
                    identity.alias("identity"), device_identity.alias("device_identity"),
                    "user_id")
            .groupBy("day", "platform").agg(
                F.count_distinct("identity").alias("users"),
                F.count_distinct("device_identity").alias("anonymous_devices"),
                F.count_distinct("user_id").alias("raw_users")))


def kpi_alerts(ev: DataFrame) -> DataFrame:
    """Headline error count and error rate with the colour band each panel shows.

    A value at or above a band's lower edge takes that band: green, then
    yellow, then red. The admin board rounds the rate to two places before
    banding; the error board bands the unrounded rate.
    """
    counts = ev.agg(F.count(F.lit(1)).alias("n"), _count_if(is_error()).alias("e"))
    rate = F.try_divide(100.0 * F.col("e"), F.col("n").cast("double"))
    values = {"errors": F.col("e").cast("double"), "error_rate_admin": F.round(rate, 2),
              "error_rate_errors_board": rate}
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), values[m].alias("value"),
                              F.lit(y).alias("yellow_from"), F.lit(r).alias("red_from"))
                     for m, y, r in KPI_BANDS])
    long = counts.select(F.inline(rows))
    band = (F.when(F.col("value").isNull(), F.lit(None))
            .when(F.col("value") >= F.col("red_from"), "red")
            .when(F.col("value") >= F.col("yellow_from"), "yellow").otherwise("green"))
    return long.withColumn("band", band)
