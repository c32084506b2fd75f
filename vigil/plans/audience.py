"""Audience reports over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import audience
from vigil.sources.tables import read_events, read_table


def purchase_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.purchase_conversion(read_events(spark, data_dir), read_table(spark, data_dir, "shop_orders"))


def release_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.release_health(read_events(spark, data_dir))


def conversion_by_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.conversion_by_speed(read_events(spark, data_dir), read_table(spark, data_dir, "shop_orders"))


def weekly_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.weekly_retention(read_events(spark, data_dir), read_table(spark, data_dir, "user_first_seen"))


# -- check SQL (DuckDB) ----------------------------------------------------------

PURCHASE_CONVERSION_SQL = """
WITH b AS (SELECT DISTINCT CAST(placed_at AS DATE) AS day, session_id FROM shop_orders
           WHERE status = 'completed' AND session_id IS NOT NULL),
a AS (SELECT CAST(make_timestamp(timestamp * 1000) AS DATE) AS day, session_id FROM rum_events
      WHERE session_id IS NOT NULL AND timestamp IS NOT NULL UNION SELECT * FROM b)
SELECT a.day, count(*) AS sessions, count(b.session_id) AS purchasing_sessions,
       100.0 * count(b.session_id) / count(*) AS conversion_rate
FROM a LEFT JOIN b ON a.day = b.day AND a.session_id = b.session_id GROUP BY a.day
"""

CONVERSION_BY_SPEED_SQL = """
WITH e AS (SELECT DISTINCT * FROM rum_events
           WHERE event_type = 'performance' AND event_name = 'lcp' AND session_id IS NOT NULL),
v AS (SELECT session_id, TRY_CAST(CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.value') END AS DOUBLE) AS x FROM e),
s AS (SELECT session_id, avg(x) AS ms FROM v WHERE isfinite(x) GROUP BY 1),
b AS (SELECT DISTINCT session_id AS buyer FROM shop_orders WHERE status = 'completed')
SELECT CASE WHEN ms <= 2500 THEN 'good' WHEN ms <= 4000 THEN 'needs-improvement' ELSE 'poor' END AS rating,
       count(*) AS sessions, count(buyer) AS purchasing_sessions, 100.0 * count(buyer) / count(*) AS conversion_rate
FROM s LEFT JOIN b ON session_id = buyer GROUP BY 1
"""

WEEKLY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(timestamp * 1000) AS DATE) AS day FROM rum_events
           WHERE timestamp IS NOT NULL AND user_id != 'anonymous'),
c AS (SELECT user_id, date_trunc('week', min(day)) AS cohort_week FROM (
        SELECT * FROM d UNION ALL SELECT user_id, CAST(first_seen_day AS DATE) FROM user_first_seen
        WHERE user_id != 'anonymous') GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort_week AS DATE) AS cohort_week,
       CAST(date_diff('day', cohort_week, date_trunc('week', day)) // 7 AS INTEGER) AS week_number,
       cohort_size, count(DISTINCT user_id) AS active_users, 100.0 * count(DISTINCT user_id) / any_value(cohort_size) AS retention
FROM d JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
"""
