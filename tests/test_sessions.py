from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.operators import mobile, sessions
from vigil.schema import EVENTS_SCHEMA
from vigil.sources.tables import read_events


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def _transitions_by_session_window(ev):
    """Straightforward statement: one window over each whole session."""
    nav = mobile.screen_events(ev)
    w = Window.partitionBy("session_id").orderBy("timestamp", "screen_name")
    return nav.select(
        "session_id", "platform", "timestamp", "screen_name",
        F.lag("screen_name").over(w).alias("previous_screen"),
        (F.col("timestamp") - F.lag("timestamp").over(w)).alias("ms_since"),
        F.when(F.row_number().over(w) == 1, "screen_view").otherwise("screen_transition").alias("kind"))


def test_screen_transitions_match_whole_session_window(spark, sf01, odd):
    for folder in (sf01, odd):
        ev = read_events(spark, folder)
        for block in (60_000, 600_000, 86_400_000):
            assert _rows(mobile.screen_transitions(ev, block)) == _rows(_transitions_by_session_window(ev))


def _ev(spark, rows):
    full = [dict(zip(EVENTS_SCHEMA.fieldNames(), r)) for r in rows]
    return spark.createDataFrame(full, EVENTS_SCHEMA)


def _row(session, ts, platform, name="screen_view", screen="Home", ctx_screen=None):
    payload = None if screen is None else '{"screen_name": "%s"}' % screen
    context = None if ctx_screen is None else '{"screen_name": "%s"}' % ctx_screen
    return (session, "u", "d", ts, "3.0.0", "navigation", name, payload, context, platform,
            "2026", "04", "01", "00")


def test_screen_transitions_small_cases(spark):
    rows = [
        _row("s1", 1000, "ios", screen="Home"),
        _row("s1", 1000, "ios", screen="Home"),          # resent copy: counted once
        _row("s1", 5000, "ios", screen="Cart"),
        _row("s1", 700_000, "ios", screen="Pay"),         # a later time block
        _row("s2", 10, "android", screen=None, ctx_screen="Feed"),  # context fallback
        _row("s3", 10, "web", screen="Nope"),             # web is not an app
        _row(None, 10, "ios", screen="Nope"),             # no session
    ]
    got = {(r.session_id, r.timestamp): r for r in mobile.screen_transitions(_ev(spark, rows), 600_000).collect()}
    assert set(got) == {("s1", 1000), ("s1", 5000), ("s1", 700_000), ("s2", 10)}
    assert got[("s1", 1000)].kind == "screen_view" and got[("s1", 1000)].previous_screen is None
    assert (got[("s1", 5000)].previous_screen, got[("s1", 5000)].ms_since) == ("Home", 4000)
    assert (got[("s1", 700_000)].previous_screen, got[("s1", 700_000)].ms_since) == ("Cart", 695_000)
    assert got[("s2", 10)].screen_name == "Feed"


def test_sample_sessions_laws(spark, sf01):
    ev = read_events(spark, sf01)
    low = sessions.sample_sessions(ev, 0.3)
    high = sessions.sample_sessions(ev, 0.6)
    # Reruns agree, and a higher rate only adds rows.
    assert _rows(low) == _rows(sessions.sample_sessions(ev, 0.3))
    assert low.exceptAll(high).count() == 0
    # Web keeps whole sessions.
    kept = low.where(F.col("platform") == "web").groupBy("session_id").count()
    total = ev.where(F.col("platform") == "web").groupBy("session_id").count()
    assert kept.exceptAll(total).count() == 0
    # Android is never sampled.
    assert low.where(F.col("platform") == "android").count() == ev.where(F.col("platform") == "android").count()
    # Identical iOS rows share their fate.
    ios = low.where(F.col("platform") == "ios")
    assert ios.exceptAll(ios.distinct()).join(ios.distinct(), ios.columns, "left_anti").count() == 0
    assert sessions.sample_sessions(ev, 0.0).where(F.col("platform").isin("web", "ios")).count() == 0
    assert sessions.sample_sessions(ev, 1.0).count() == ev.count()


def test_sample_share_close_to_rate(spark):
    rows = [(f"sess-{i}", "u", "d", i, None, "action", "click", None, None, "web",
             "2026", "04", "01", "00") for i in range(20_000)]
    ev = _ev(spark, rows)
    kept = sessions.sample_sessions(ev, 0.5).count()
    assert abs(kept / 20_000 - 0.5) <= 0.02
