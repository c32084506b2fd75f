"""Jobs over the lake: listings, retention, dead letters, raw session fetch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.search import find_events
from vigil.sources import lake
from vigil.sources.tables import read_events, read_table, table_path

RETENTION_AS_OF = "2026-04-08"


def recover_partitions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.raw_partitions(read_table(spark, data_dir, "lake_objects"))


def retention_plan_table(spark: SparkSession, data_dir: str,
                         as_of: dt.date | str = RETENTION_AS_OF) -> DataFrame:
    return lake.retention_plan(read_table(spark, data_dir, "lake_objects"), as_of)


def dead_letter_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.dead_letter_summary(read_table(spark, data_dir, "dead_letters"))


def describe_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.describe_events(spark, read_events(spark, data_dir))


def select_raw_session(spark: SparkSession, data_dir: str, session_id: str | None = None,
                       limit: int | None = None) -> DataFrame:
    """All stored rows of one session; by default the session with most rows."""
    path = table_path(data_dir, "rum_events")
    if session_id is not None:
        return lake.select_raw(spark, path, session_id, limit)
    rows = lake.select_raw(spark, path, F.col("session_id"), None).where(F.col("session_id").isNotNull())
    target = lake.busiest_session(read_events(spark, data_dir))
    # ``target`` is a single row, so broadcasting it is always safe.
    out = rows.join(F.broadcast(target), "session_id", "left_semi")
    return out.limit(limit) if limit is not None else out


def find_raw_events(spark: SparkSession, data_dir: str, condition: str = "event_type = 'error'") -> DataFrame:
    """Stored and failed events that fit any SQL condition over the envelope fields."""
    return find_events(read_events(spark, data_dir), read_table(spark, data_dir, "dead_letters"), condition)


# -- check SQL (DuckDB) ----------------------------------------------------------

DEAD_LETTER_SUMMARY_SQL = """
SELECT date_trunc('hour', delivered_at) AS delivery_hour, error_kind, count(*) AS records,
       count(DISTINCT record_id) AS distinct_records, max(attempts) AS max_attempts
FROM dead_letters GROUP BY 1, 2
"""

RETENTION_PLAN_SQL = """
SELECT object_key, split_part(object_key, '/', 1) AS area, age_days,
       CASE WHEN starts_with(object_key, 'aggregated/') THEN 'transition' ELSE 'expire' END AS action,
       CASE WHEN starts_with(object_key, 'aggregated/') AND age_days >= 365 THEN 'GLACIER'
            WHEN starts_with(object_key, 'aggregated/') THEN 'STANDARD_IA' END AS target_class,
       size_bytes
FROM (SELECT *, CAST(DATE '2026-04-08' - CAST(last_modified AS DATE) AS INTEGER) AS age_days
      FROM lake_objects)
WHERE (starts_with(object_key, 'raw/') AND age_days >= 90)
   OR (starts_with(object_key, 'errors/') AND age_days >= 30)
   OR (starts_with(object_key, 'aggregated/') AND age_days >= 90)
"""

_RAW_KEY_SQL = r"'^raw/platform=([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/hour=(\d{2})/([^/]+)$'"

RECOVER_PARTITIONS_SQL = f"""
SELECT regexp_extract(object_key, {_RAW_KEY_SQL}, 1) AS platform,
       regexp_extract(object_key, {_RAW_KEY_SQL}, 2) AS year,
       regexp_extract(object_key, {_RAW_KEY_SQL}, 3) AS month,
       regexp_extract(object_key, {_RAW_KEY_SQL}, 4) AS day,
       regexp_extract(object_key, {_RAW_KEY_SQL}, 5) AS hour,
       count(*) AS files, sum(size_bytes) AS bytes, max(last_modified) AS newest
FROM lake_objects
WHERE regexp_matches(object_key, {_RAW_KEY_SQL})
  AND regexp_extract(object_key, {_RAW_KEY_SQL}, 6) <> '_SUCCESS'
  AND NOT contains(object_key, '_$folder$')
GROUP BY 1, 2, 3, 4, 5
"""
