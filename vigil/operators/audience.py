"""Conversion, release stability and returning users, from whole sessions and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import utc_date
from vigil.operators.fence import fence
from vigil.operators.vitals import VITAL_LIMITS, payload_value

#: Three whole numbers without leading zeros.
RELEASE = r"^(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\z"


def purchase_conversion(ev: DataFrame, orders: DataFrame) -> DataFrame:
    """Per UTC day: active sessions, those with a completed order, and their share in percent.

    A session that buys on a day is active on it, with or without events.
    """
    active = (ev.where(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull())
              .select(utc_date(F.col("timestamp")).alias("day"), "session_id", F.lit(False).alias("buys")))
    buying = (orders.where(F.col("session_id").isNotNull() & (F.col("status") == "completed"))
              .select(utc_date(F.unix_millis(F.col("placed_at").cast("timestamp"))).alias("day"), "session_id",
                      F.lit(True).alias("buys")))
    per_session = active.unionByName(buying).groupBy("day", "session_id").agg(F.max("buys").alias("buys"))
    return (per_session.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("buys").alias("purchasing_sessions"))
            .withColumn("conversion_rate", 100.0 * F.col("purchasing_sessions") / F.col("sessions")))


def conversion_by_speed(ev: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions by their mean page load (LCP) rating, and the share in percent with a completed order.

    Clients resend batches, so a repeated row counts once. Sessions without a
    readable load time are left out.
    """
    good, poor = VITAL_LIMITS["lcp"]
    samples = fence(ev.where((F.col("event_type") == "performance") & (F.col("event_name") == "lcp")
                             & F.col("session_id").isNotNull()).dropDuplicates()
                    .select("session_id", payload_value().alias("value")))
    speed = F.when(F.col("load_ms") <= good, "good").when(F.col("load_ms") <= poor, "needs-improvement").otherwise("poor")
    sessions = (samples.where(F.col("value").isNotNull()).groupBy("session_id").agg(F.avg("value").alias("load_ms"))
                .select("session_id", speed.alias("rating")))
    buying = orders.where(F.col("status") == "completed").select("session_id", F.lit(True).alias("buys")).distinct()
    return (sessions.join(buying, "session_id", "left").groupBy("rating")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("buys").alias("purchasing_sessions"))
            .withColumn("conversion_rate", 100.0 * F.col("purchasing_sessions") / F.col("sessions")))


def release_health(ev: DataFrame) -> DataFrame:
    """Per mobile platform and app version: crash-free sessions, and the change from the release before.

    Releases are ordered by their three numbers. Other versions have no predecessor.
    """
    per_session = (ev.where(F.col("platform").isin("ios", "android") & F.col("app_version").isNotNull()
                            & F.col("session_id").isNotNull())
                   .groupBy("platform", "app_version", "session_id")
                   .agg(F.coalesce(F.max(F.col("event_name").isin("crash", "anr")), F.lit(False)).alias("crashed")))
    share = F.lit(100).cast("decimal(20,0)") * (F.col("sessions") - F.col("crashed_sessions")) / F.col("sessions")
    rated = (per_session.groupBy("platform", "app_version")
             .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("crashed").alias("crashed_sessions"))
             .withColumn("rate", F.round(share, 2)).withColumn("is_release", F.col("app_version").rlike(RELEASE)))
    number = F.transform(F.split("app_version", r"\."), lambda n: F.struct(F.length(n), n))
    before = Window.partitionBy("platform", "is_release").orderBy(F.when(F.col("is_release"), number), "app_version")
    previous = lambda c: F.when(F.col("is_release"), F.lag(c).over(before))
    return rated.select(
        "platform", "app_version", "sessions", "crashed_sessions", F.col("rate").cast("double").alias("crash_free_rate"),
        previous("app_version").alias("previous_version"), (F.col("rate") - previous("rate")).cast("double").alias("change"))


def weekly_retention(ev: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Per week of first visit (from Monday) and later week: the share of its users who are active."""
    def users(df: DataFrame) -> DataFrame:
        return df.where(F.col("user_id").isNotNull() & (F.col("user_id") != "anonymous"))

    week = lambda day: F.trunc(day, "week")
    # One row per user and active week, with the earliest day in it.
    weeks = (users(ev).where(F.col("timestamp").isNotNull()).select("user_id", utc_date(F.col("timestamp")).alias("day"))
             .groupBy("user_id", week("day").alias("week")).agg(F.min("day").alias("day")))
    known = users(first_seen).select("user_id", F.lit(None).cast("date").alias("week"), F.col("first_seen_day").cast("date").alias("day"))
    per_user = (weeks.unionByName(known).groupBy("user_id")
                .agg(week(F.min("day")).alias("cohort_week"), F.collect_set("week").alias("weeks"))
                .where(F.col("cohort_week").isNotNull()))
    # The null week counts every user of the cohort, active or not.
    counted = (per_user.select("cohort_week", F.explode(F.array_append("weeks", F.lit(None).cast("date"))).alias("week"))
               .groupBy("cohort_week", "week").count())
    size = F.max(F.when(F.col("week").isNull(), F.col("count"))).over(Window.partitionBy("cohort_week"))
    return (counted.withColumn("cohort_size", size).where(F.col("week").isNotNull())
            .select("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"), "cohort_size",
                    F.col("count").alias("active_users"), (100.0 * F.col("count") / F.col("cohort_size")).alias("retention")))
