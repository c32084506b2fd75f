"""How app users move between screens, current while events arrive.

Events of a session arrive late and out of order, so its path is only known
for now. The stream keeps the screens of each session as state. When more
arrive, it puts them in their places and reports which steps the path gained
and lost. The changes of each micro-batch are stored as one part of a table
that adds up, so neither late rows nor a restart can count a step twice.

A stream that runs without end can forget sessions for which nothing has
arrived for some days; rows that come even later then start a path of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vigil.functions import json as J
from vigil.operators.fence import fence
from vigil.sources.parts import add_part, fold_parts, read_parts

STEPS = ["platform", "from_screen", "to_screen"]
CHANGES = StructType([StructField(c, StringType()) for c in STEPS] + [StructField(c, LongType()) for c in ("steps", "sessions", "ms")])
SCREENS = "times array<long>, names array<string>, digests array<string>"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def screen_events(ev: DataFrame) -> DataFrame:
    """Screens that app sessions opened; ``digest`` tells different rows apart."""
    apps = ev.where(F.col("platform").isin("ios", "android") & (F.col("event_type") == "navigation")
                    & F.col("session_id").isNotNull() & F.col("timestamp").isNotNull())
    screen = F.coalesce(J.string_at("payload", "screen_name"), J.string_at("context", "screen_name"))
    whole = F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in ev.columns])), 256)
    return fence(apps.select("platform", "session_id", "timestamp", screen.alias("screen"), whole.alias("digest"))).where(F.col("screen").isNotNull())


def _steps(path: list[tuple]) -> tuple[Counter, Counter]:
    """How often a path takes each step, and the milliseconds between its two screens in all."""
    ends = [(None, None)], [(None, None)]
    steps, ms = Counter(), Counter()
    if path:
        for (t, a), (u, b) in zip(ends[0] + path, path + ends[1]):
            steps[a, b] += 1
            ms[a, b] += 0 if t is None or u is None else u - t
    return steps, ms


def follow_session(forget_days: int | None) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Keeps the screens of a session as its state and puts out how its path changes."""

    def follow(key: tuple, rows: Iterator[pd.DataFrame], screens: GroupState) -> Iterator[pd.DataFrame]:
        if screens.hasTimedOut:
            screens.remove()
            return
        known = set(zip(*screens.get)) if screens.exists else set()
        now = known.union(*[zip(part["timestamp"].tolist(), part["screen"], part["digest"]) for part in rows])
        if forget_days is not None:
            screens.setTimeoutDuration(forget_days * 86_400_000)  # holds until the next arrival
        if now == known:
            return
        screens.update(tuple(map(list, zip(*sorted(now)))))
        (before, ms_before), (after, ms_after) = (_steps([screen[:2] for screen in sorted(path)]) for path in (known, now))
        changes = [(key[0], *step, after[step] - before[step], (after[step] > 0) - (before[step] > 0), ms_after[step] - ms_before[step])
                   for step in before.keys() | after.keys()]
        changes = [c for c in changes if any(c[3:])]
        if changes:
            yield pd.DataFrame(changes, columns=CHANGES.names)

    return follow


def _merge(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*STEPS).agg(*[F.sum(c).alias(c) for c in ("steps", "sessions", "ms")])


def start_screen_flows(events: DataFrame, path: str, checkpoint_path: str, trigger_seconds: int = 60,
                       available_now: bool = False, forget_days: int | None = None) -> StreamingQuery:
    """Keep the map of steps below ``path`` current with the stream ``events``.

    With ``forget_days``, sessions leave the state that many days after their
    last arrival, and the stream runs until it is stopped. Keep to one choice
    for a checkpoint. Events come up to a month late.
    """
    if available_now and forget_days is not None:
        raise ValueError("forgetting sessions needs a stream that runs without end")
    changes = screen_events(events).groupBy("platform", "session_id").applyInPandasWithState(
        follow_session(forget_days), CHANGES, SCREENS, "update",
        GroupStateTimeout.NoTimeout if forget_days is None else GroupStateTimeout.ProcessingTimeTimeout)
    writer = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, batch_id: add_part(_merge(batch), path, f"{batch_id:012d}")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    spark = events.sparkSession
    previous = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # read when the query starts
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, previous)


def read_screen_flows(spark: SparkSession, path: str) -> DataFrame:
    """Steps between screens so far; null stands for outside the app."""
    inside = F.col("from_screen").isNotNull() & F.col("to_screen").isNotNull()
    return (_merge(read_parts(spark, path, CHANGES)).where(F.col("steps") > 0)
            .select(*STEPS, "steps", "sessions", F.when(inside, F.col("ms") / F.col("steps")).alias("avg_ms")))


def fold_screen_flows(spark: SparkSession, path: str) -> None:
    """Merge the changes of past micro-batches; run it now and then, also while the stream runs."""
    fold_parts(spark, path, CHANGES, _merge)
