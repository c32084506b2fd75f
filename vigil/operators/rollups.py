"""Rollup tables and audience history.

Percentiles and distinct counts do not add up across grains, so each rollup
grain is computed from raw events. Writers overwrite only the partitions the
input touched (dynamic partition overwrite), so a rerun of one day replaces
that day and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.time import MS_PER_HOUR, floor_ms, utc_date
from vigil.operators.topk import top_k_per_group
from vigil.session import materialize

ACCURACY = 10000


def _with_ts(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("timestamp").isNotNull())


def hourly_metrics(ev: DataFrame) -> DataFrame:
    """Per performance metric, platform and UTC hour: percentiles, count, errors, users.

    Errors and distinct users belong to the platform's hour and do not add up
    across metrics. They are counted apart, without reading payloads, and
    joined to the percentiles of each metric.
    """
    e = _with_ts(ev).withColumn("period_start", floor_ms(F.col("timestamp"), MS_PER_HOUR))
    metrics = (e.where((F.col("event_type") == "performance") & F.col("event_name").isNotNull())
               .select(F.col("event_name").alias("metric_name"), "platform", "period_start",
                       J.to_double(J.payload("payload").getField("value")).alias("value"))
               .groupBy("metric_name", "platform", "period_start")
               .agg(F.percentile_approx("value", [0.5, 0.75, 0.95, 0.99], ACCURACY).alias("p"),
                    F.count(F.lit(1)).alias("count")))
    hours = e.groupBy(F.col("platform").alias("on"), F.col("period_start").alias("hour")).agg(
        F.count_if(F.col("event_type") == "error").alias("error_count"),
        F.count_distinct("user_id").alias("active_users"))
    rows = metrics.join(hours, F.col("platform").eqNullSafe(F.col("on")) & (F.col("period_start") == F.col("hour")))
    return rows.select(
        "metric_name", "platform", "period_start",
        *[F.col("p")[i].alias(n) for i, n in enumerate(["p50", "p75", "p95", "p99"])],
        "count", "error_count", "active_users",
        F.date_format(utc_date(F.col("period_start")), "yyyy-MM-dd").alias("dt"))


def _top_json(counted: DataFrame, keys: list[str], value_col: str, label: str, k: int) -> DataFrame:
    """Per ``keys``: JSON array of the ``k`` values with most events, ties by value."""
    ranked = top_k_per_group(counted, keys, [F.desc("events"), F.asc(value_col)], k,
                             salt_col=value_col)
    return (ranked.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("rank", F.col(value_col).alias(label),
                                                      "events"))).alias("items"))
            .select(*keys, F.to_json(F.transform(
                "items", lambda s: F.struct(s[label].alias(label), s["events"].alias("events"))))
                .alias(f"top_{label}")))


def first_seen_days(ev: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Earliest day per user from events (UTC dates) and, optionally, a first-seen table."""
    e = (_with_ts(ev).where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.min(utc_date(F.col("timestamp"))).alias("first_day")))
    if state is None:
        return e
    s = state.groupBy("user_id").agg(F.min("first_seen_day").alias("first_day"))
    return e.unionByName(s).groupBy("user_id").agg(F.min("first_day").alias("first_day"))


def daily_summary(ev: DataFrame, state: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Per UTC date and platform: audience, sessions, session length, new and returning
    users, top pages, top errors and the OS mix of sessions."""
    c = J.context("context")
    # Every branch below reads this projection; it is parsed once.
    e = materialize(_with_ts(ev).select(
        F.date_format(utc_date(F.col("timestamp")), "yyyy-MM-dd").alias("date"), "platform",
        "session_id", "user_id", "timestamp", "event_type",
        c.getField("url").alias("url"), c.getField("device").getField("os").alias("os"),
        J.payload("payload").getField("message").alias("message")))
    keys = ["date", "platform"]
    base = e.groupBy(*keys).agg(F.count_distinct("user_id").alias("dau"),
                                F.count_distinct("session_id").alias("sessions"))
    session_len = (e.where(F.col("session_id").isNotNull())
                   .groupBy(*keys, "session_id")
                   .agg(((F.max("timestamp") - F.min("timestamp")) / 1000.0).alias("len"))
                   .groupBy(*keys).agg(F.avg("len").alias("avg_session_duration_sec")))
    firsts = first_seen_days(e, state).select(
        "user_id", F.date_format("first_day", "yyyy-MM-dd").alias("first_date"))
    users = e.where(F.col("user_id").isNotNull()).select(*keys, "user_id").distinct()
    new = (users.join(firsts, "user_id", "left")
           .groupBy(*keys).agg(F.count_if(F.col("first_date") == F.col("date")).alias("new_users")))
    pages = (e.where(F.col("url").isNotNull()).groupBy(*keys, "url")
             .agg(F.count(F.lit(1)).alias("events")))
    errs = (e.where((F.col("event_type") == "error") & F.col("message").isNotNull())
            .groupBy(*keys, "message").agg(F.count(F.lit(1)).alias("events")))
    top_pages = _top_json(pages, keys, "url", "url", k).withColumnRenamed("top_url", "top_pages")
    top_errors = _top_json(errs, keys, "message", "message", k).withColumnRenamed(
        "top_message", "top_errors")
    devices = (e.where(F.col("os").isNotNull()).groupBy(*keys, "os")
               .agg(F.count_distinct("session_id").alias("n"))
               .groupBy(*keys)
               .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("os", "n")))))
                    .alias("device_distribution")))
    out = (base.join(session_len, keys, "left").join(new, keys, "left")
           .join(top_pages, keys, "left").join(top_errors, keys, "left").join(devices, keys, "left"))
    return out.select(
        *keys, "dau", "sessions", "avg_session_duration_sec",
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        (F.col("dau") - F.coalesce("new_users", F.lit(0))).alias("returning_users"),
        F.coalesce("top_pages", F.lit("[]")).alias("top_pages"),
        F.coalesce("top_errors", F.lit("[]")).alias("top_errors"),
        F.coalesce("device_distribution", F.lit("{}")).alias("device_distribution"),
        F.lit(None).cast("string").alias("geo_distribution"))


def new_vs_returning(ev: DataFrame) -> DataFrame:
    """Per UTC day: users, first-time users and returning users, from the events alone."""
    e = _with_ts(ev).where(F.col("user_id").isNotNull())
    daily = e.select(utc_date(F.col("timestamp")).alias("day"), "user_id").distinct()
    firsts = first_seen_days(ev)
    return (daily.join(firsts, "user_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("first_day") == F.col("day")).alias("new_users"))
        .withColumn("returning_users", F.col("users") - F.col("new_users")))


def first_seen_upsert(state: DataFrame, ev: DataFrame) -> DataFrame:
    """Merge users of new events into the first-seen table (idempotent).

    A user's first and last days span both sources. The platform comes from
    the state row with the earliest first day, or for new users from their
    earliest event (ties: smallest platform text).
    """
    e = (_with_ts(ev).where(F.col("user_id").isNotNull())
         .groupBy("user_id", "platform").agg(
             F.min("timestamp").alias("first_ts"),
             F.min(utc_date(F.col("timestamp"))).alias("first"),
             F.max(utc_date(F.col("timestamp"))).alias("last"))
         .select("user_id", F.lit(1).alias("src"), F.lit(None).cast("date").alias("state_first"),
                 "first_ts", "platform", "first", "last"))
    s = state.select("user_id", F.lit(0).alias("src"), F.col("first_seen_day").alias("state_first"),
                     F.lit(None).cast("bigint").alias("first_ts"), "platform",
                     F.col("first_seen_day").alias("first"), F.col("last_seen_day").alias("last"))
    both = e.unionByName(s)
    # State rows (src 0) win over events; then the earliest first day or event.
    pick = F.min(F.struct("src", "state_first", "first_ts", F.col("platform").alias("platform")))
    return (both.groupBy("user_id").agg(
        pick.getField("platform").alias("platform"),
        F.min("first").alias("first_seen_day"), F.max("last").alias("last_seen_day")))


def top_n_per_day(ev: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day and platform, the ranked ``k`` top pages and top error messages."""
    c = J.context("context")
    message = J.payload("payload").getField("message")
    # One pass: each event contributes its page and, for errors, its message.
    values = F.array(
        F.struct(F.lit("page").alias("kind"), c.getField("url").alias("value")),
        F.struct(F.lit("error").alias("kind"),
                 F.when(F.col("event_type") == "error", message).alias("value")))
    counted = (_with_ts(ev)
               .select(utc_date(F.col("timestamp")).alias("date"), "platform",
                       F.explode(values).alias("kv"))
               .where(F.col("kv.value").isNotNull())
               .groupBy("date", "platform", F.col("kv.kind").alias("kind"), F.col("kv.value").alias("value"))
               .agg(F.count(F.lit(1)).alias("events")))
    ranked = top_k_per_group(counted, ["date", "platform", "kind"],
                             [F.desc("events"), F.asc("value")], k, salt_col="value")
    return ranked.select("date", "platform", "kind", F.col("rank").cast("int"), "value", "events")


def refreshed_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Totals per platform of every UTC day that ``new`` events touch, over stored and new events together."""
    columns = ["platform", "session_id", "user_id", "event_type"]
    day = utc_date(F.col("timestamp")).cast("string").alias("dt")
    new = materialize(new.select(day, *columns, F.lit(True).alias("is_new")))
    old = stored.where(F.col("timestamp").isNotNull()).select(day, *columns, F.lit(False).alias("is_new"))
    both = old.join(new.select("dt").distinct(), "dt", "left_semi").unionByName(new)
    return both.groupBy("dt", "platform").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_new").alias("new_events"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("users"))
