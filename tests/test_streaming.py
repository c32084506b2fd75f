import datetime as dt

from pyspark.sql import functions as F

from vigil.operators.ingest import ingest_requests
from vigil.schema import EVENTS_SCHEMA, INGEST_REQUESTS_SCHEMA
from vigil.sources.tables import read_table
from vigil.streaming import dedup, ingest_stream, rate_limit


def test_replayed_batch_overwrites_its_own_output(spark, sf01, tmp_path):
    req = read_table(spark, sf01, "ingest_requests")
    events, dead = str(tmp_path / "events"), str(tmp_path / "dead")
    ingest_stream.write_ingest_batch(req, 7, events, dead)
    ingest_stream.write_ingest_batch(req, 7, events, dead)
    good, bad = ingest_requests(req)
    assert ingest_stream.read_ingested_events(spark, events).count() == good.count()
    assert ingest_stream.read_ingest_dead_letters(spark, dead).count() == bad.count()
    ingest_stream.write_ingest_batch(req.limit(0), 8, events, dead)
    assert ingest_stream.read_ingested_events(spark, events).count() == good.count()


def _requests(spark, rows):
    return spark.createDataFrame(rows, INGEST_REQUESTS_SCHEMA)


def test_offender_stream_matches_batch(spark, tmp_path):
    base = dt.datetime(2026, 4, 7, 3, 0)
    # Made-up traffic: one address bursts, another stays under the limit.
    rows = [(i, base + dt.timedelta(seconds=i), "198.51.100.77", "ua", False, "[]") for i in range(12)]
    rows += [(100 + i, base + dt.timedelta(minutes=2 * i), "203.0.113.5", "ua", False, "[]") for i in range(6)]
    src = str(tmp_path / "in")
    _requests(spark, rows).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(INGEST_REQUESTS_SCHEMA).parquet(src)
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    rate_limit.start_offender_stream(stream, sink, ckpt, limit=3, watermark="1 minute",
                                     available_now=True).awaitTermination()
    batch = rate_limit.rate_limit_offenders(_requests(spark, rows), limit=3)
    streamed = rate_limit.read_offenders(spark, sink)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert {r.source_ip for r in batch.collect()} == {"198.51.100.77"}


def test_stream_dedup_drops_resent_rows_and_keeps_late_ones(spark, tmp_path):
    row = ("s", "u", "d", 1775001600000, None, "action", "tap", '{"a": 1}', None, "ios",
           "2026", "04", "01", "00")
    other = row[:7] + ('{"a":1}',) + row[8:]  # same JSON, different text: kept apart
    untimed = row[:3] + (None,) + row[4:]
    late = row[:3] + (1775001600000 - 36_000_000,) + row[4:]  # from a phone that was offline for ten hours
    src = str(tmp_path / "in")
    for rows in ([row, row, other, untimed], [row, late, late, untimed]):
        spark.createDataFrame([dict(zip(EVENTS_SCHEMA.fieldNames(), r)) for r in rows], EVENTS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    q = (dedup.drop_retries_stream(stream).writeStream.format("memory").queryName("dedup_test")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    out = spark.table("dedup_test")
    assert out.count() == 4
    assert out.where(F.col("payload") == '{"a":1}').count() == 1
    assert out.where(F.col("timestamp").isNull()).count() == 1
    assert out.where(F.col("timestamp") == late[3]).count() == 1


def _event(ts, kind="action", name="tap", user="u1"):
    return dict(zip(EVENTS_SCHEMA.fieldNames(),
                    ("s", user, "d", ts, None, kind, name, None, None, "web", "2026", "04", "01", "00")))


def _hour_start(ms):
    return dt.datetime.fromtimestamp(ms // 3_600_000 * 3_600_000 / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_live_metrics_counts_and_bounded_state(spark, tmp_path):
    from vigil.streaming import live_metrics
    hour = 3_600_000
    base = 1_775_001_600_000
    # Made-up arrivals in three files; the last file holds a row five hours late.
    files = [
        [_event(base + 10), _event(base + 20, "error", "js_error"), _event(base + hour + 5, user="u2")],
        [_event(base + 2 * hour, "navigation", "page_view"), _event(base + 6 * hour, user="u3")],
        [_event(base + hour + 50, user="u4"), _event(base + 6 * hour + 1, "error", "crash")],
    ]
    src = str(tmp_path / "in")
    for rows in files:
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = live_metrics.start_live_metrics(live_metrics.read_event_stream(spark, src), sink, ckpt,
                                        available_now=True)
    q.awaitTermination()
    got = {r.window_start: r for r in live_metrics.read_live_metrics(spark, sink).collect()}
    first = got[_hour_start(base)]
    assert (first.events, first.errors, first.approx_users) == (2, 1, 1)
    # The late row of hour 1 may or may not be counted, nothing else may be missing.
    assert 1 <= got[_hour_start(base + hour)].events <= 2
    assert got[_hour_start(base + 2 * hour)].page_views == 1
    assert got[_hour_start(base + 6 * hour)].events == 2
    # Hours behind the watermark leave the state; only the newest hour is kept.
    state = q.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 1
