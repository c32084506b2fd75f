"""Rollup and audience jobs over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import ingest, rollups
from vigil.sources.tables import read_events, read_table


def hourly_metrics_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_metrics(read_events(spark, data_dir))


def daily_summary_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_summary(read_events(spark, data_dir),
                                 read_table(spark, data_dir, "user_first_seen"))


def first_seen_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.first_seen_upsert(read_table(spark, data_dir, "user_first_seen"),
                                     read_events(spark, data_dir))


def refresh_rollups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days that newly delivered records touch, rebuilt from all their events."""
    new, _ = ingest.record_events(read_table(spark, data_dir, "delivery_records"), ["record_id"])
    return rollups.refreshed_days(read_events(spark, data_dir), new)


def new_vs_returning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.new_vs_returning(read_events(spark, data_dir))


def top_n_per_day_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rollups.top_n_per_day(read_events(spark, data_dir), k)


# -- check SQL (DuckDB) ----------------------------------------------------------

NEW_VS_RETURNING_SQL = """
WITH e AS (SELECT user_id, CAST(make_timestamp(timestamp * 1000) AS DATE) AS day
           FROM rum_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM e GROUP BY 1),
d AS (SELECT DISTINCT day, user_id FROM e)
SELECT day, count(*) AS users, count_if(first_day = day) AS new_users,
       count(*) - count_if(first_day = day) AS returning_users
FROM d JOIN f USING (user_id) GROUP BY day
"""

TOP_N_PER_DAY_SQL = """
WITH e AS (
  SELECT CAST(make_timestamp(timestamp * 1000) AS DATE) AS date, platform, event_type,
         json_extract_string(CASE WHEN json_valid(context) THEN context END, '$.url') AS url,
         json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.message') AS message
  FROM rum_events WHERE timestamp IS NOT NULL),
v AS (
  SELECT date, platform, 'page' AS kind, url AS value FROM e WHERE url IS NOT NULL
  UNION ALL
  SELECT date, platform, 'error', message FROM e WHERE event_type = 'error' AND message IS NOT NULL),
c AS (SELECT date, platform, kind, value, count(*) AS events FROM v GROUP BY ALL)
SELECT date, platform, kind, CAST(rank AS INTEGER) AS rank, value, events FROM (
  SELECT *, row_number() OVER (PARTITION BY date, platform, kind ORDER BY events DESC, value) AS rank
  FROM c) WHERE rank <= 10
"""

FIRST_SEEN_UPSERT_SQL = """
WITH e AS (
  SELECT user_id, platform, min(timestamp) AS first_ts,
         min(CAST(make_timestamp(timestamp * 1000) AS DATE)) AS first_day,
         max(CAST(make_timestamp(timestamp * 1000) AS DATE)) AS last_day
  FROM rum_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
u AS (
  SELECT user_id, 0 AS src, first_seen_day AS sf, NULL::BIGINT AS ts, platform,
         first_seen_day AS f, last_seen_day AS l FROM user_first_seen
  UNION ALL
  SELECT user_id, 1, NULL::DATE, first_ts, platform, first_day, last_day FROM e)
SELECT user_id, arg_min(platform, (src, sf, ts, platform)) AS platform,
       min(f) AS first_seen_day, max(l) AS last_seen_day
FROM u GROUP BY user_id
"""
