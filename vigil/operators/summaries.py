"""Summaries of events that can be merged, and the reports they answer.

Counts add up, quantile sketches (KLL) and distinct-count sketches (HLL) merge
within their error, frequent values keep a bound on what was left out, and
active days are bits that are combined with OR. Any report over a day, week or
month is so read from small stored rows, and never from the events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DateType, LongType, StringType, StructField, StructType, TimestampType)
from pyspark.sql.window import Window

from vigil.functions import json as J
from vigil.functions.time import hour_start, utc_date
from vigil.operators.fence import fence
from vigil.operators.vitals import VITAL_LIMITS, payload_value

#: Size of the quantile sketches: their rank error is about 0.4 % of the values.
QUANTILE_K = 1024
#: Size of the distinct-count sketches: their standard error is 0.8 %.
DISTINCT_LG_K = 14


def _fields(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind()) for name, kind in fields])


def sketch(values: Column) -> Column:
    return F.kll_sketch_agg_double(values, QUANTILE_K)


def quantile(merged: str, share: float) -> Column:
    """The value at ``share`` of a merged quantile sketch; null if it holds none."""
    return F.when(F.kll_sketch_get_n_double(merged) > 0, F.kll_sketch_get_quantile_double(merged, F.lit(share)))


# -- vitals by hour ------------------------------------------------------------------

VITAL_SUMMARY = _fields(("window_start", TimestampType), ("metric", StringType), ("samples", LongType), ("good", LongType),
                        ("needs_improvement", LongType), ("poor", LongType), ("spread", BinaryType))


def _vital_samples(ev: DataFrame, *columns: Column | str) -> DataFrame:
    """Samples of the three web vitals with a time and a finite value."""
    samples = ev.where((F.col("event_type") == "performance") & F.col("event_name").isin(list(VITAL_LIMITS))
                       & F.col("timestamp").isNotNull())
    return fence(samples.select(*columns, payload_value().alias("value"))).where(F.col("value").isNotNull())


def summarize_vitals(ev: DataFrame) -> DataFrame:
    """Per UTC hour and vital: samples by rating and a sketch of their values."""
    samples = _vital_samples(ev, hour_start(F.col("timestamp")).alias("window_start"), F.col("event_name").alias("metric"))
    limit = {place: F.element_at(F.create_map(*[F.lit(x) for name, pair in VITAL_LIMITS.items() for x in (name, pair[place])]), F.col("metric"))
             for place in (0, 1)}
    good, poor = F.col("value") <= limit[0], F.col("value") > limit[1]
    return samples.groupBy("window_start", "metric").agg(
        F.count("*").alias("samples"), F.count_if(good).alias("good"), F.count_if(~good & ~poor).alias("needs_improvement"),
        F.count_if(poor).alias("poor"), sketch(F.col("value")).alias("spread"))


def merge_vitals(summaries: DataFrame) -> DataFrame:
    counts = [F.sum(c).alias(c) for c in ("samples", "good", "needs_improvement", "poor")]
    return summaries.groupBy("window_start", "metric").agg(*counts, F.kll_merge_agg_double("spread", QUANTILE_K).alias("spread"))


def vitals_by_hour(summaries: DataFrame) -> DataFrame:
    """Samples, ratings and 75th percentile of each vital per UTC hour."""
    return merge_vitals(summaries).withColumn("p75", quantile("spread", 0.75)).drop("spread")


# -- traffic, audience and vitals by hour and platform ----------------------------------

SKETCHED_VITALS = ("lcp", "cls", "inp")
HOUR_SUMMARY = _fields(("hour", TimestampType), ("platform", StringType), ("events", LongType), ("errors", LongType),
                       ("users", BinaryType), ("sessions", BinaryType), *[(v, BinaryType) for v in SKETCHED_VITALS])


def summarize_hours(ev: DataFrame) -> DataFrame:
    """Per UTC hour and platform: events, errors, and sketches of users, sessions and vitals.

    Rows without a timestamp are left out; ``anonymous`` counts as one user.
    """
    # Only vital samples have their payload parsed.
    vital = (F.col("event_type") == "performance") & F.col("event_name").isin(list(SKETCHED_VITALS))
    rows = fence(ev.where(F.col("timestamp").isNotNull()).select(
        hour_start(F.col("timestamp")).alias("hour"), "platform", "event_type", "event_name", "user_id", "session_id",
        F.when(vital, payload_value()).alias("value")))
    vitals = [sketch(F.when(F.col("event_name") == v, F.col("value"))).alias(v) for v in SKETCHED_VITALS]
    return rows.groupBy("hour", "platform").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == "error").alias("errors"),
        F.hll_sketch_agg("user_id", DISTINCT_LG_K).alias("users"), F.hll_sketch_agg("session_id", DISTINCT_LG_K).alias("sessions"), *vitals)


def merge_hours(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries merged per ``keys``, by default per hour and platform."""
    return summaries.groupBy(*keys or ("hour", "platform")).agg(
        F.sum("events").alias("events"), F.sum("errors").alias("errors"), F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("sessions").alias("sessions"), *[F.kll_merge_agg_double(v, QUANTILE_K).alias(v) for v in SKETCHED_VITALS])


def _periods(day: str, *grains: str) -> Column:
    """The periods of each grain that hold the date ``day``, one row each."""
    return F.inline(F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, F.col(day)).cast("date").alias("period_start")) for g in grains]))


def period_report(summaries: DataFrame) -> DataFrame:
    """Traffic, audience and 75th percentiles of the vitals for every day, week (from Monday) and month."""
    # Hours are merged to days first, so each sketch is carried into three periods once a day and not once an hour.
    days = merge_hours(summaries.withColumn("day", utc_date(F.unix_millis("hour"))), "day", "platform")
    periods = days.select("*", _periods("day", "day", "week", "month"))
    return merge_hours(periods, "grain", "period_start", "platform").select(
        "grain", "period_start", "platform", "events", "errors", F.hll_sketch_estimate("users").alias("users"),
        F.hll_sketch_estimate("sessions").alias("sessions"), *[quantile(v, 0.75).alias(f"{v}_p75") for v in SKETCHED_VITALS])


# -- frequent values by day ------------------------------------------------------------

#: A day's value is kept from this share of the day's rows on, so a period's counts fall short by no more of its rows.
LEAST_SHARE = 0.0005
VALUE_SUMMARY = _fields(("day", DateType), ("kind", StringType), ("value", StringType), ("events", LongType))


def summarize_values(ev: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per UTC day: pages and error messages with at least ``least_share`` of the rows that have one.

    At most ``1 / least_share`` values are kept per day and kind. Only JSON
    strings are values.
    """
    page = J.string_at("context", "url")
    message = F.when(F.col("event_type") == "error", J.string_at("payload", "message"))
    values = fence(ev.where(F.col("timestamp").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"),
        F.inline(F.array(F.struct(F.lit("page").alias("kind"), page.alias("value")),
                         F.struct(F.lit("error").alias("kind"), message.alias("value")))))).where(F.col("value").isNotNull())
    counts = values.groupBy("day", "kind", "value").agg(F.count("*").alias("events"))
    # Two rows a day, joined to the counts that they sum up.
    totals = counts.groupBy("day", "kind").agg(F.sum("events").alias("total"))
    return (counts.join(totals, ["day", "kind"]).where(F.col("events") >= least_share * F.col("total"))
            .select("day", "kind", "value", "events"))


def merge_values(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day", "kind", "value").agg(F.sum("events").alias("events"))


def period_top_values(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pages and error messages of every week (from Monday) and month."""
    totals = (summaries.select("kind", "value", "events", _periods("day", "week", "month"))
              .groupBy("grain", "period_start", "kind", "value").agg(F.sum("events").alias("events")))
    rank = F.row_number().over(Window.partitionBy("grain", "period_start", "kind").orderBy(F.desc("events"), "value"))
    return (totals.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("grain", "period_start", "kind", "value", "events"))


# -- active days of users -----------------------------------------------------------------

#: Days whose activity one number holds, a bit each.
BLOCK_DAYS = 64
ACTIVITY_SUMMARY = _fields(("user_id", StringType), ("block", LongType), ("days", LongType))


def summarize_activity(ev: DataFrame) -> DataFrame:
    """The UTC days on which each named user was active, as bits of blocks of 64 days."""
    named = ev.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != "anonymous"))
    day = F.unix_date(utc_date(F.col("timestamp"))).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(BLOCK_DAYS)).cast("int"))
    return (named.select("user_id", F.floor(day / BLOCK_DAYS).alias("block"), bit.alias("bit"))
            .groupBy("user_id", "block").agg(F.bit_or("bit").alias("days")))


def merge_activity(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("user_id", "block").agg(F.bit_or("days").alias("days"))


def active_users(summaries: DataFrame) -> DataFrame:
    """Daily, weekly and monthly active users of each date with any, and how many came back.

    A user counts for a week, or month, from an active day until the next one
    or until the span has passed, so each active day starts and ends one stay
    and no day is repeated for the dates after it.
    """
    bits = F.filter(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)), lambda i: F.getbit("days", i) == 1)
    days = merge_activity(summaries).select("user_id", F.explode(F.transform(bits, lambda i: F.col("block") * BLOCK_DAYS + i)).alias("day"))
    own = Window.partitionBy("user_id").orderBy("day")
    days = days.select("day", F.lead("day").over(own).alias("next"), F.lag("day").over(own).isNotNull().cast("long").alias("returning"))

    def change(day: Column, daily: int, returning: Column | int, weekly: int, monthly: int) -> Column:
        values = {"day": day, "daily_users": daily, "returning_users": returning, "weekly_users": weekly, "monthly_users": monthly}
        return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast("long").alias(k) for k, v in values.items()])

    changes = days.select(F.inline(F.array(
        change(F.col("day"), 1, F.col("returning"), 1, 1),
        change(F.least("next", F.col("day") + 7), 0, 0, -1, 0),
        change(F.least("next", F.col("day") + 30), 0, 0, 0, -1))))
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in changes.columns[1:]])
    so_far = Window.orderBy("day")  # one row per date
    running = per_day.select("day", "daily_users", "returning_users", *[F.sum(c).over(so_far).alias(c) for c in ("weekly_users", "monthly_users")])
    return running.where(F.col("daily_users") > 0).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "daily_users", "weekly_users", "monthly_users", "returning_users",
        (F.lit(100.0) * F.col("daily_users") / F.col("monthly_users")).alias("stickiness"))
