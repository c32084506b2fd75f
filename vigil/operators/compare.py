"""Side-by-side comparisons: platforms on one day, today against yesterday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import HOME_ZONE, as_date, local_day_range


def platform_comparison(ev: DataFrame) -> DataFrame:
    """Headline numbers per platform."""
    agg = ev.groupBy("platform").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        F.count_if(F.col("event_name").isin("crash", "anr")).alias("crashes"),
        F.count_if(F.col("event_name").isin("page_view", "screen_view")).alias("views"))
    return agg.withColumn("error_rate", F.round(100.0 * F.col("errors") / F.col("events"), 2))


def day_over_day(ev: DataFrame, as_of: dt.date | str, zone: str = HOME_ZONE) -> DataFrame:
    """Events, sessions, users, errors and error rate today and yesterday, with % change.

    ``ev`` must already be limited to the two days; one aggregate computes
    both days side by side with conditional counts.
    """
    today = as_date(as_of)
    t_lo, _ = local_day_range(today, zone)
    is_today = F.col("timestamp") >= F.lit(t_lo)
    day = F.when(is_today, "today").otherwise("yesterday")

    def per_day(which: str) -> list:
        sel = day == which
        events = F.count_if(sel)
        errors = F.count_if(sel & (F.col("event_type") == "error"))
        return [
            events.cast("double").alias(f"events_{which}"),
            F.count_distinct(F.when(sel, F.col("session_id"))).cast("double").alias(f"sessions_{which}"),
            F.count_distinct(F.when(sel, F.col("user_id"))).cast("double").alias(f"users_{which}"),
            errors.cast("double").alias(f"errors_{which}"),
            F.try_divide(100.0 * errors, events.cast("double")).alias(f"error_rate_{which}"),
        ]

    wide = ev.agg(*per_day("today"), *per_day("yesterday"))
    metrics = ["events", "sessions", "users", "errors", "error_rate"]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_today").alias("today"),
                              F.col(f"{m}_yesterday").alias("yesterday")) for m in metrics])
    long = wide.select(F.inline(rows))
    change = F.when(F.col("yesterday").isNull() | (F.col("yesterday") == 0), F.lit(None)).otherwise(
        100.0 * (F.col("today") - F.col("yesterday")) / F.col("yesterday"))
    return long.withColumn("change_pct", change.cast("double"))
