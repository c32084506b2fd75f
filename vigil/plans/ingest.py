"""Ingest jobs over the raw request, delivery and dead-letter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.useragent import browser_name, os_name
from vigil.operators import geo, ingest
from vigil.operators.resources import resource_events
from vigil.sources.tables import read_events, read_table
from vigil.streaming.rate_limit import REQUEST_LIMIT, rate_limit_offenders


def unpack_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.unpack_requests(read_table(spark, data_dir, "ingest_requests"))


def request_outcomes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.request_outcomes(read_table(spark, data_dir, "ingest_requests"))


def delivery_outcomes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.delivery_outcomes(read_table(spark, data_dir, "ingest_requests"), read_table(spark, data_dir, "put_failures"))


def geo_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_distribution(read_table(spark, data_dir, "ingest_requests"), read_table(spark, data_dir, "ip_networks"))


def ingest_batch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of every request, keyed by request id and position."""
    good, _ = ingest.ingest_requests(read_table(spark, data_dir, "ingest_requests"))
    return good


def classify_user_agent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "ingest_requests")
    ua = F.col("user_agent")
    return req.select("request_id", os_name(ua).alias("os"), browser_name(ua).alias("browser"))


def validate_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_records(read_table(spark, data_dir, "delivery_records"))


def partition_keys_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.partition_keys(read_table(spark, data_dir, "delivery_records"))


def strip_ip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.strip_ip(read_table(spark, data_dir, "delivery_records"))


def serialize_nested_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.serialize_nested(read_table(spark, data_dir, "delivery_records"))


def transform_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.transform_records(read_table(spark, data_dir, "delivery_records"))


def replay_dead_letters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = ingest.replay_dead_letters(read_table(spark, data_dir, "dead_letters"))
    return good


def resource_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return resource_events(read_table(spark, data_dir, "resource_timings"))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_quality(read_table(spark, data_dir, "ingest_requests"))


def drop_retries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.drop_retries(read_events(spark, data_dir))


def rate_limit_offenders_table(spark: SparkSession, data_dir: str,
                               limit: int = REQUEST_LIMIT) -> DataFrame:
    """Addresses above ``limit`` requests in any five-minute window."""
    return rate_limit_offenders(read_table(spark, data_dir, "ingest_requests"), limit)


# -- check SQL (DuckDB) ----------------------------------------------------------

CLASSIFY_USER_AGENT_SQL = """
SELECT request_id,
       CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') THEN 'iOS'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Mac OS X') THEN 'macOS'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'Linux') THEN 'Linux' ELSE 'unknown' END AS os,
       CASE WHEN contains(user_agent, 'Edg/') THEN 'Edge'
            WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
            WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
            WHEN contains(user_agent, 'Safari/') THEN 'Safari' ELSE 'unknown' END AS browser
FROM ingest_requests
"""

RESOURCE_EVENTS_SQL = """
SELECT entry_id, session_id, epoch_ms(captured_at) AS timestamp, 'resource' AS event_type,
       CASE initiator_type WHEN 'fetch' THEN 'fetch' ELSE 'xhr' END AS event_name, 'web' AS platform,
       name AS url, CAST(floor(duration_ms + 0.5) AS BIGINT) AS duration, transfer_size
FROM resource_timings WHERE initiator_type IN ('fetch', 'xmlhttprequest')
"""

DROP_RETRIES_SQL = "SELECT DISTINCT * FROM rum_events"
