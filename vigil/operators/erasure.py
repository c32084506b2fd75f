"""Which events belong to one person, for erasing them on request.

These are the events with the person's user id and, since clients log errors
anonymously within a known session, the anonymous events of their sessions.
Events of other named users stay, even in a shared session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.schema import PARTITION_COLUMNS


def nameless() -> Column:
    return F.col("user_id").isNull() | (F.col("user_id") == "anonymous")


def busiest_user(ev: DataFrame) -> str | None:
    """The named user with most events (ties: smallest id)."""
    first = ev.where(~nameless()).groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return first and first.user_id


def sessions_of(ev: DataFrame, user_id: str) -> DataFrame:
    return ev.where((F.col("user_id") == user_id) & F.col("session_id").isNotNull()).select("session_id").distinct()


def erasure_plan(ev: DataFrame, user_id: str, sessions: DataFrame) -> DataFrame:
    """Per partition with events of the person: how many are erased and how many are kept."""
    count = F.count("*").alias("n")
    own = ev.where(F.col("user_id") == user_id).groupBy(*PARTITION_COLUMNS).agg(count)
    # Anonymous events are counted per session before they meet the person's sessions.
    linked = (ev.where(nameless() & F.col("session_id").isNotNull()).groupBy("session_id", *PARTITION_COLUMNS).agg(count)
              .join(sessions, "session_id", "left_semi").select(*PARTITION_COLUMNS, "n"))
    erased = own.unionByName(linked).groupBy(*PARTITION_COLUMNS).agg(F.sum("n").alias("erased"))
    total = ev.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("total"))
    return erased.join(total, PARTITION_COLUMNS).select(*PARTITION_COLUMNS, "erased", (F.col("total") - F.col("erased")).alias("kept"))


def without_user(ev: DataFrame, user_id: str, sessions: DataFrame) -> DataFrame:
    """The events that stay."""
    linkable = nameless() & F.col("session_id").isNotNull()
    others = ev.where(~linkable & (F.col("user_id").isNull() | (F.col("user_id") != user_id)))
    return others.unionByName(ev.where(linkable).join(sessions, "session_id", "left_anti"))
