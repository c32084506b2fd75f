"""Scope filters shared by the dashboard panels.

Dashboards count calendar days in the shop's home zone (Asia/Seoul) while the
table is partitioned by UTC hour. A Seoul day is turned into an epoch-ms range
on ``timestamp`` plus literal predicates on the UTC ``year/month/day``
partition columns it overlaps, so a partitioned table only lists the folders it
needs and a single file skips row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.time import HOME_ZONE, as_date, local_day_range, utc_dates_between

DAYS = ("today", "yesterday", "both")
PLATFORMS = ("all", "web", "ios", "android", "mobile")
MOBILE = ["ios", "android"]


def day_window(as_of: dt.date | str, days: str = "both",
               zone: str = HOME_ZONE) -> tuple[int, int]:
    """Epoch-ms range of today, yesterday or both, relative to ``as_of``."""
    if days not in DAYS:
        raise ValueError(f"days must be one of {DAYS}, got {days!r}")
    today = as_date(as_of)
    yesterday = today - dt.timedelta(days=1)
    t_lo, t_hi = local_day_range(today, zone)
    y_lo, y_hi = local_day_range(yesterday, zone)
    return {"today": (t_lo, t_hi), "yesterday": (y_lo, y_hi), "both": (y_lo, t_hi)}[days]


def partition_days_predicate(dates: list[dt.date]) -> Column:
    """``(year, month, day)`` equal to one of ``dates``, as prunable literals."""
    terms = [(F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}")
             & (F.col("day") == f"{d.day:02d}") for d in dates]
    return reduce(lambda a, b: a | b, terms)


def scope_time(ev: DataFrame, lo_ms: int, hi_ms: int, prune: bool = True) -> DataFrame:
    """Rows with ``lo_ms <= timestamp < hi_ms`` (null timestamps never match).

    Stored partition values are the UTC parts of ``timestamp``, so the extra
    partition predicate only skips data that the range would reject anyway.
    """
    cond = (F.col("timestamp") >= F.lit(lo_ms)) & (F.col("timestamp") < F.lit(hi_ms))
    if prune:
        cond = partition_days_predicate(utc_dates_between(lo_ms, hi_ms)) & cond
    return ev.where(cond)


def scope_days(ev: DataFrame, as_of: dt.date | str, days: str = "both",
               zone: str = HOME_ZONE, prune: bool = True) -> DataFrame:
    """Events of the home-zone day ``as_of`` (today), the day before, or both."""
    lo, hi = day_window(as_of, days, zone)
    return scope_time(ev, lo, hi, prune)


def stored_day(ev: DataFrame, d: dt.date | str) -> DataFrame:
    """Rows stored under the UTC date partition ``d`` (null timestamps included)."""
    return ev.where(partition_days_predicate([as_date(d)]))


def platform_condition(platform: str) -> Column | None:
    if platform == "all":
        return None
    if platform == "mobile":
        return F.col("platform").isin(MOBILE)
    return F.col("platform") == platform


def scope_platform(ev: DataFrame, platform: str = "all") -> DataFrame:
    """'all', one platform, or 'mobile' for iOS and Android together."""
    cond = platform_condition(platform)
    return ev if cond is None else ev.where(cond)


def scope_page(ev: DataFrame, page: str = "all") -> DataFrame:
    """'all', or rows whose context URL contains ``page`` (case-sensitive)."""
    if page == "all":
        return ev
    url = J.context("context").getField("url")
    return ev.where(F.coalesce(url.contains(page), F.lit(False)))


def scope_platform_page(ev: DataFrame, platform: str = "web", page: str = "/products") -> DataFrame:
    return scope_page(scope_platform(ev, platform), page)


def dashboard_scope(ev: DataFrame, as_of: dt.date | str, days: str = "both",
                    platform: str = "all", page: str = "all") -> DataFrame:
    """The standard panel scope: a day window, then platform and page filters."""
    return scope_page(scope_platform(scope_days(ev, as_of, days), platform), page)
