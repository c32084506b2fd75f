"""The live map of screens against whole paths built at once."""

import json
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigil.sources.tables import read_events
from vigil.streaming.live_metrics import read_event_stream
from vigil.streaming.screen_flows import fold_screen_flows, follow_session, read_screen_flows, start_screen_flows


def _name(row):
    for column in ("payload", "context"):
        try:
            value = json.loads(row[column] or "")
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("screen_name"), str):
            return value["screen_name"]
    return None


def flows(rows):
    paths, steps = defaultdict(list), defaultdict(list)
    for r in set(rows):
        if r.platform in ("ios", "android") and r.event_type == "navigation" and None not in (r.session_id, r.timestamp, _name(r)):
            paths[r.platform, r.session_id].append((r.timestamp, _name(r)))
    for (platform, session), path in paths.items():
        path = [(None, None), *sorted(path), (None, None)]
        for (t, a), (u, b) in zip(path, path[1:]):
            steps[platform, a, b].append((session, None if None in (t, u) else u - t))
    return {key: (len(taken), len({s for s, _ in taken}), None if taken[0][1] is None else sum(ms for _, ms in taken) / len(taken))
            for key, taken in steps.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_any_cut_and_restart_gives_the_whole_paths(spark, data_root, tmp_path, name):
    ev = read_events(spark, f"{data_root}/{name}").where("platform <> 'web'").persist()
    source, path, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    # Rows of a session are spread over the batches in no order, and one batch comes twice.
    for i in (2, 0, 1, 0):
        ev.where(F.pmod(F.xxhash64("timestamp"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(source)
        if i:
            start_screen_flows(read_event_stream(spark, source, 1), path, checkpoint, available_now=True).awaitTermination()
            fold_screen_flows(spark, path)
    start_screen_flows(read_event_stream(spark, source, 1), path, checkpoint, available_now=True).awaitTermination()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in read_screen_flows(spark, path).collect()}
    assert got == {key: pytest.approx(value) for key, value in flows(ev.collect()).items()}


class Remembered:
    """State of one session, outside a stream."""

    exists = hasTimedOut = False

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists = False

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def test_a_session_is_forgotten_some_days_after_its_last_arrival():
    state, follow = Remembered(), follow_session(2)
    rows = pd.DataFrame({"timestamp": [5, 9], "screen": ["Home", "Cart"], "digest": ["a", "b"]})
    arrive = lambda part: [tuple(r) for frame in follow(("ios", "s"), iter([part]), state) for r in frame.itertuples(index=False)]
    assert len(arrive(rows)) == 3
    state.timeout = None  # each arrival needs a time of its own, also one that brings nothing new
    assert arrive(rows) == [] and state.timeout == 2 * 86_400_000
    state.hasTimedOut = True
    assert arrive(rows[:0]) == [] and not state.exists
