"""Dashboard panels over the stored event table.

Admin panels look at the home-zone day ``as_of`` and the day before;
headline panels at ``as_of`` alone; the traffic, error and vitals boards at
one stored UTC date ``d``. ``platform`` and ``page`` are the board variables
('all' switches a filter off).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import compare, errors, mobile, resources, sessions, traffic, vitals
from vigil.operators.flatten import flatten_events
from vigil.operators.scope import (dashboard_scope, scope_days, scope_platform_page,
                                   stored_day)
from vigil.sources.tables import read_events

AS_OF = "2026-04-07"
DAY = "2026-04-07"

Date = dt.date | str


def _admin(spark: SparkSession, data_dir: str, as_of: Date, days: str = "both",
           platform: str = "all", page: str = "all") -> DataFrame:
    return dashboard_scope(read_events(spark, data_dir), as_of, days, platform, page)


def _board(spark: SparkSession, data_dir: str, d: Date) -> DataFrame:
    return stored_day(read_events(spark, data_dir), d)


# -- filters ---------------------------------------------------------------

def flatten_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(read_events(spark, data_dir))


def scope_days_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                      days: str = "both") -> DataFrame:
    return scope_days(read_events(spark, data_dir), as_of, days)


def scope_platform_page_report(spark: SparkSession, data_dir: str, platform: str = "web",
                               page: str = "/products") -> DataFrame:
    return scope_platform_page(read_events(spark, data_dir), platform, page)


# -- traffic ---------------------------------------------------------------

def kpis_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                platform: str = "all", page: str = "all") -> DataFrame:
    return traffic.kpis(_admin(spark, data_dir, as_of, "today", platform, page))


def kpi_alerts_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                      platform: str = "all", page: str = "all") -> DataFrame:
    return traffic.kpi_alerts(_admin(spark, data_dir, as_of, "today", platform, page))


def error_rate_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                      platform: str = "all", page: str = "all") -> DataFrame:
    return traffic.error_rate(_admin(spark, data_dir, as_of, "today", platform, page))


def hourly_event_mix_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                            platform: str = "all", page: str = "all") -> DataFrame:
    return traffic.hourly_event_mix(_admin(spark, data_dir, as_of, "both", platform, page))


def hourly_audience_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                           platform: str = "all", page: str = "all") -> DataFrame:
    return traffic.hourly_audience(_admin(spark, data_dir, as_of, "both", platform, page))


def event_trend_report(spark: SparkSession, data_dir: str, d: Date = DAY) -> DataFrame:
    return traffic.event_trend(_board(spark, data_dir, d))


def events_by_type_report(spark: SparkSession, data_dir: str, d: Date = DAY) -> DataFrame:
    return traffic.events_by(_board(spark, data_dir, d), "event_type")


def events_by_platform_report(spark: SparkSession, data_dir: str, d: Date = DAY) -> DataFrame:
    return traffic.events_by(_board(spark, data_dir, d), "platform")


def top_browsers_report(spark: SparkSession, data_dir: str, d: Date = DAY, k: int = 10) -> DataFrame:
    return traffic.top_browsers(_board(spark, data_dir, d), k)


def top_pages_report(spark: SparkSession, data_dir: str, d: Date = DAY, k: int = 20) -> DataFrame:
    return traffic.top_pages(_board(spark, data_dir, d), k)


def dau_device_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.dau_device_fallback(read_events(spark, data_dir))


# -- vitals ----------------------------------------------------------------

def vitals_p75_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                      platform: str = "all", page: str = "all") -> DataFrame:
    return vitals.vitals_p75(_admin(spark, data_dir, as_of, "both", platform, page))


def vitals_p75_exact_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF) -> DataFrame:
    return vitals.vitals_p75_exact(_admin(spark, data_dir, as_of, "today"))


def vitals_percentiles_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                              platform: str = "all", page: str = "all") -> DataFrame:
    return vitals.vitals_percentiles(_admin(spark, data_dir, as_of, "both", platform, page))


def rating_distribution_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                               platform: str = "all", page: str = "all") -> DataFrame:
    return vitals.rating_distribution(_admin(spark, data_dir, as_of, "both", platform, page))


def lcp_trend_report(spark: SparkSession, data_dir: str, d: Date = DAY) -> DataFrame:
    return vitals.lcp_trend(_board(spark, data_dir, d))


def vitals_by_page_report(spark: SparkSession, data_dir: str, d: Date = DAY, k: int = 20) -> DataFrame:
    return vitals.vitals_by_page(_board(spark, data_dir, d), k)


def page_performance_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                            platform: str = "all", page: str = "all",
                            k: int = 20) -> DataFrame:
    return vitals.page_performance(_admin(spark, data_dir, as_of, "both", platform, page), k)


def rate_vitals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.rate_vitals(read_events(spark, data_dir))


def rate_app_start_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.rate_app_start(read_events(spark, data_dir))


def rating_agreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.rating_agreement(read_events(spark, data_dir))


# -- errors ----------------------------------------------------------------

def error_trend_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                       platform: str = "all", page: str = "all") -> DataFrame:
    return errors.error_trend(_admin(spark, data_dir, as_of, "both", platform, page))


def error_impact_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                        platform: str = "all", page: str = "all", k: int = 10) -> DataFrame:
    return errors.error_impact(_admin(spark, data_dir, as_of, "both", platform, page), k)


def top_errors_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                      platform: str = "all", page: str = "all", k: int = 20) -> DataFrame:
    return errors.top_errors(_admin(spark, data_dir, as_of, "both", platform, page), k)


def recent_errors_report(spark: SparkSession, data_dir: str, d: Date = DAY, k: int = 20) -> DataFrame:
    return errors.recent_errors(_board(spark, data_dir, d), k)


def clean_errors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.clean_errors(read_events(spark, data_dir))


# -- resources -------------------------------------------------------------

def resource_mix_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                        platform: str = "all", page: str = "all") -> DataFrame:
    return resources.resource_mix(_admin(spark, data_dir, as_of, "both", platform, page))


def failed_resources_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                            platform: str = "all", page: str = "all",
                            k: int = 10) -> DataFrame:
    return resources.failed_resources(_admin(spark, data_dir, as_of, "both", platform, page), k)


def slow_resources_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                          platform: str = "all", page: str = "all",
                          k: int = 10) -> DataFrame:
    return resources.slow_resources(_admin(spark, data_dir, as_of, "both", platform, page), k)


# -- mobile ----------------------------------------------------------------

def mobile_sessions_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF) -> DataFrame:
    return mobile.mobile_sessions(_admin(spark, data_dir, as_of, "today"))


def mobile_stability_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF) -> DataFrame:
    return mobile.mobile_stability(_admin(spark, data_dir, as_of, "both"))


def mobile_screens_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF, k: int = 15) -> DataFrame:
    return mobile.mobile_screens(_admin(spark, data_dir, as_of, "both"), k)


def mobile_os_versions_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF, k: int = 10) -> DataFrame:
    return mobile.mobile_os_versions(_admin(spark, data_dir, as_of, "both"), k)


def screen_transitions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobile.screen_transitions(read_events(spark, data_dir))


# -- sessions --------------------------------------------------------------

def session_breakdown_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                             platform: str = "all", page: str = "all") -> DataFrame:
    return sessions.session_breakdown(_admin(spark, data_dir, as_of, "both", platform, page))


def session_explorer_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                            platform: str = "all", page: str = "all",
                            k: int = 30) -> DataFrame:
    return sessions.session_explorer(_admin(spark, data_dir, as_of, "both", platform, page), k)


def sample_sessions_table(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    return sessions.sample_sessions(read_events(spark, data_dir), rate)


def shop_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.shop_funnel(read_events(spark, data_dir))


def connection_vitals_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF,
                             platform: str = "all", page: str = "all") -> DataFrame:
    return vitals.connection_vitals(_admin(spark, data_dir, as_of, "both", platform, page))


# -- comparisons -----------------------------------------------------------

def platform_comparison_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF) -> DataFrame:
    return compare.platform_comparison(_admin(spark, data_dir, as_of, "today"))


def day_over_day_report(spark: SparkSession, data_dir: str, as_of: Date = AS_OF) -> DataFrame:
    return compare.day_over_day(_admin(spark, data_dir, as_of, "both"), as_of)


# -- check SQL (DuckDB) ----------------------------------------------------------
# Independent statements of the panels above with their default parameters,
# used by the tests. ``rum_events`` is the stored event table; a Seoul day D
# runs from D-1 15:00 UTC to D 15:00 UTC.

_P = "CASE WHEN json_valid(payload) THEN payload END"
_C = "CASE WHEN json_valid(context) THEN context END"
_TODAY = ("timestamp >= epoch_ms(TIMESTAMP '2026-04-06 15:00:00') "
          "AND timestamp < epoch_ms(TIMESTAMP '2026-04-07 15:00:00')")
_BOTH = ("timestamp >= epoch_ms(TIMESTAMP '2026-04-05 15:00:00') "
         "AND timestamp < epoch_ms(TIMESTAMP '2026-04-07 15:00:00')")
_STORED_DAY = "year = '2026' AND month = '04' AND day = '07'"
_NUM = ("CASE WHEN isfinite(TRY_CAST(trim(json_extract_string({j}, '$.{k}')) AS DOUBLE)) "
        "THEN TRY_CAST(trim(json_extract_string({j}, '$.{k}')) AS DOUBLE) END")
_VALUE = _NUM.format(j=_P, k="value")

KPIS_SQL = f"""
SELECT count(*) AS events, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS dau,
       count_if(event_name = 'page_view') AS page_views, count_if(event_type = 'action') AS actions,
       count_if(event_type = 'error') AS errors, count_if(event_name IN ('crash', 'anr')) AS crashes,
       count_if(event_type = 'resource') AS resource_requests
FROM rum_events WHERE {_TODAY}
"""

ERROR_RATE_SQL = f"""
SELECT round(r, 2) AS error_rate, r AS error_rate_raw
FROM (SELECT 100.0 * count_if(event_type = 'error') / nullif(count(*), 0) AS r
      FROM rum_events WHERE {_TODAY})
"""

HOURLY_EVENT_MIX_SQL = f"""
SELECT hour AS h, count_if(event_type = 'performance') AS performance,
       count_if(event_type = 'action') AS action, count_if(event_type = 'error') AS error,
       count_if(event_type = 'resource') AS resource,
       count_if(event_type = 'navigation' OR event_name = 'page_view') AS navigation
FROM rum_events WHERE {_BOTH} GROUP BY hour
"""

HOURLY_AUDIENCE_SQL = f"""
SELECT hour AS h, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM rum_events WHERE {_BOTH} GROUP BY hour
"""

EVENT_TREND_SQL = f"""
SELECT make_timestamp((timestamp // 3600000) * 3600000 * 1000) AS time, event_type, count(*) AS events
FROM rum_events WHERE {_STORED_DAY} GROUP BY ALL
"""

EVENTS_BY_TYPE_SQL = f"SELECT event_type, count(*) AS count FROM rum_events WHERE {_STORED_DAY} GROUP BY 1"

EVENTS_BY_PLATFORM_SQL = f"SELECT platform, count(*) AS count FROM rum_events WHERE {_STORED_DAY} GROUP BY 1"

TOP_BROWSERS_SQL = f"""
SELECT json_extract_string({_C}, '$.device.browser') AS browser, count(*) AS count
FROM rum_events WHERE {_STORED_DAY} AND browser IS NOT NULL
GROUP BY 1 ORDER BY count DESC, browser LIMIT 10
"""

TOP_PAGES_SQL = f"""
SELECT page, count(*) AS events, count(DISTINCT session_id) AS sessions,
       100.0 * count_if(event_type = 'error') / count(*) AS error_pct
FROM (SELECT json_extract_string({_C}, '$.url') AS page, * FROM rum_events WHERE {_STORED_DAY})
WHERE page IS NOT NULL GROUP BY page ORDER BY events DESC, page LIMIT 20
"""

DAU_DEVICE_FALLBACK_SQL = """
WITH e AS (
  SELECT CAST(make_timestamp((timestamp + 9 * 3600000) * 1000) AS DATE) AS day, platform, user_id,
         CASE WHEN user_id IS NOT NULL AND user_id <> 'anonymous' THEN NULL
              WHEN device_id IS NOT NULL THEN 'device:' || device_id END AS dev,
         CASE WHEN user_id IS NOT NULL AND user_id <> 'anonymous' THEN user_id END AS known
  FROM rum_events WHERE timestamp IS NOT NULL)
SELECT day, platform, count(DISTINCT coalesce(known, dev)) AS users,
       count(DISTINCT dev) AS anonymous_devices, count(DISTINCT user_id) AS raw_users
FROM e GROUP BY day, platform
"""

ERROR_TREND_SQL = f"""
SELECT hour AS h, count_if(event_name = 'js_error') AS js_error, count_if(event_name = 'crash') AS crash,
       count_if(event_name = 'anr') AS anr,
       count_if(event_name IS NULL OR event_name NOT IN ('js_error', 'crash', 'anr')) AS other,
       count(*) AS total
FROM rum_events WHERE event_type = 'error' AND {_BOTH} GROUP BY hour
"""

ERROR_IMPACT_SQL = f"""
SELECT event_name AS type, count(*) AS total, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users
FROM rum_events WHERE event_type = 'error' AND {_BOTH}
GROUP BY 1 ORDER BY total DESC, type NULLS FIRST LIMIT 10
"""

TOP_ERRORS_SQL = f"""
SELECT json_extract_string({_P}, '$.message') AS error_message, event_name AS type,
       json_extract_string({_P}, '$.filename') AS source, count(*) AS occurrences,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       make_timestamp(min(timestamp) * 1000) AS first_seen, make_timestamp(max(timestamp) * 1000) AS last_seen
FROM rum_events WHERE event_type = 'error' AND {_BOTH}
GROUP BY 1, 2, 3
ORDER BY occurrences DESC, error_message NULLS LAST, type NULLS LAST, source NULLS LAST LIMIT 20
"""

RECENT_ERRORS_SQL = f"""
SELECT make_timestamp(timestamp * 1000) AS time, event_name AS error_type,
       json_extract_string({_P}, '$.message') AS message, json_extract_string({_C}, '$.url') AS url,
       platform
FROM rum_events WHERE event_type = 'error' AND {_STORED_DAY} AND timestamp IS NOT NULL
ORDER BY timestamp DESC, session_id NULLS LAST, event_name NULLS LAST, message NULLS LAST LIMIT 20
"""

RESOURCE_MIX_SQL = f"""
SELECT event_name AS type, count(*) AS cnt FROM rum_events
WHERE event_type = 'resource' AND {_BOTH} GROUP BY 1
"""

FAILED_RESOURCES_SQL = f"""
SELECT resource_url, type, count(*) AS errors FROM (
  SELECT json_extract_string({_P}, '$.url') AS resource_url, event_name AS type,
         {_NUM.format(j=_P, k="status")} AS status
  FROM rum_events WHERE event_type = 'resource' AND {_BOTH})
WHERE status >= 400 GROUP BY 1, 2
ORDER BY errors DESC, resource_url NULLS LAST, type NULLS LAST LIMIT 10
"""

MOBILE_SESSIONS_SQL = f"""
SELECT count(DISTINCT CASE WHEN platform = 'ios' THEN session_id END) AS ios_sessions,
       count(DISTINCT CASE WHEN platform = 'android' THEN session_id END) AS android_sessions
FROM rum_events WHERE {_TODAY}
"""

MOBILE_STABILITY_SQL = f"""
SELECT count_if(event_name IN ('crash', 'anr')) AS crashes,
       round(100.0 * count_if(event_type = 'error') / nullif(count(*), 0), 2) AS error_rate
FROM rum_events WHERE platform IN ('ios', 'android') AND {_BOTH}
"""

MOBILE_SCREENS_SQL = f"""
SELECT json_extract_string({_C}, '$.screen_name') AS screen, platform, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count_if(event_type = 'error') AS errors
FROM rum_events WHERE platform IN ('ios', 'android') AND {_BOTH}
GROUP BY 1, 2 ORDER BY events DESC, screen NULLS LAST, platform LIMIT 15
"""

MOBILE_OS_VERSIONS_SQL = f"""
SELECT platform, json_extract_string({_C}, '$.device.os') AS os_version,
       count(DISTINCT session_id) AS sessions
FROM rum_events WHERE platform IN ('ios', 'android') AND {_BOTH}
GROUP BY 1, 2 ORDER BY sessions DESC, platform NULLS LAST, os_version NULLS LAST LIMIT 10
"""

SESSION_EXPLORER_SQL = f"""
SELECT session_id, user_id, platform, json_extract_string({_C}, '$.device.browser') AS browser,
       json_extract_string({_C}, '$.device.os') AS os, app_version AS ver, count(*) AS events,
       count_if(event_type = 'error') AS errors,
       count_if(event_name IN ('page_view', 'screen_view')) AS views,
       count_if(event_type = 'action') AS actions,
       make_timestamp(min(timestamp) * 1000) AS started, make_timestamp(max(timestamp) * 1000) AS ended,
       round((max(timestamp) - min(timestamp)) / 1000.0, 1) AS duration_sec
FROM rum_events WHERE {_BOTH}
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY events DESC, session_id NULLS LAST, user_id NULLS LAST, platform NULLS LAST,
         browser NULLS LAST, os NULLS LAST, ver NULLS LAST LIMIT 30
"""

PLATFORM_COMPARISON_SQL = f"""
SELECT platform, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users, count_if(event_type = 'error') AS errors,
       count_if(event_name IN ('crash', 'anr')) AS crashes,
       count_if(event_name IN ('page_view', 'screen_view')) AS views,
       round(100.0 * count_if(event_type = 'error') / count(*), 2) AS error_rate
FROM rum_events WHERE {_TODAY} GROUP BY platform
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT event_name AS metric, count_if(r = 'good') AS good, count_if(r = 'needs-improvement') AS needs_improvement,
       count_if(r = 'poor') AS poor
FROM (SELECT event_name, replace(json_extract_string({_P}, '$.rating'), 'needs_improvement', 'needs-improvement') AS r
      FROM rum_events WHERE event_type = 'performance' AND {_BOTH})
GROUP BY 1
"""

VITALS_P75_EXACT_SQL = f"""
SELECT event_name AS metric, count(v) AS n, quantile_cont(v, 0.75) AS p75
FROM (SELECT event_name, {_VALUE} AS v FROM rum_events
      WHERE event_name IN ('lcp', 'cls', 'inp') AND {_TODAY})
WHERE v IS NOT NULL GROUP BY 1
"""

SCOPE_DAYS_SQL = f"SELECT * FROM rum_events WHERE {_BOTH}"

SCOPE_PLATFORM_PAGE_SQL = f"""
SELECT * FROM rum_events
WHERE platform = 'web' AND contains(json_extract_string({_C}, '$.url'), '/products')
"""

DAY_OVER_DAY_SQL = """
WITH d AS (
  SELECT CASE WHEN timestamp >= epoch_ms(TIMESTAMP '2026-04-06 15:00:00') THEN 't' ELSE 'y' END AS k, *
  FROM rum_events
  WHERE timestamp >= epoch_ms(TIMESTAMP '2026-04-05 15:00:00')
    AND timestamp < epoch_ms(TIMESTAMP '2026-04-07 15:00:00')),
a AS (
  SELECT m, max(CASE WHEN k = 't' THEN v END) AS today, max(CASE WHEN k = 'y' THEN v END) AS yesterday FROM (
    SELECT k, 'events' AS m, CAST(count(*) AS DOUBLE) AS v FROM d GROUP BY k
    UNION ALL SELECT k, 'sessions', CAST(count(DISTINCT session_id) AS DOUBLE) FROM d GROUP BY k
    UNION ALL SELECT k, 'users', CAST(count(DISTINCT user_id) AS DOUBLE) FROM d GROUP BY k
    UNION ALL SELECT k, 'errors', CAST(count_if(event_type = 'error') AS DOUBLE) FROM d GROUP BY k
    UNION ALL SELECT k, 'error_rate', 100.0 * count_if(event_type = 'error') / count(*) FROM d GROUP BY k)
  GROUP BY m),
metrics AS (SELECT unnest(['events', 'sessions', 'users', 'errors', 'error_rate']) AS m),
o AS (
  SELECT metrics.m AS metric,
         coalesce(today, CASE WHEN metrics.m <> 'error_rate' THEN 0 END) AS today,
         coalesce(yesterday, CASE WHEN metrics.m <> 'error_rate' THEN 0 END) AS yesterday
  FROM metrics LEFT JOIN a ON a.m = metrics.m)
SELECT metric, today, yesterday,
       CASE WHEN yesterday IS NULL OR yesterday = 0 THEN NULL
            ELSE 100.0 * (today - yesterday) / yesterday END AS change_pct
FROM o
"""

RATING_AGREEMENT_SQL = f"""
WITH r AS (
  SELECT platform, event_name AS metric, v,
         replace(json_extract_string({_P}, '$.rating'), 'needs_improvement', 'needs-improvement') AS reported,
         CASE WHEN v <= CASE event_name WHEN 'lcp' THEN 2500 WHEN 'cls' THEN 0.1 ELSE 200 END THEN 'good'
              WHEN v <= CASE event_name WHEN 'lcp' THEN 4000 WHEN 'cls' THEN 0.25 ELSE 500 END
                THEN 'needs-improvement'
              ELSE 'poor' END AS computed
  FROM (SELECT *, {_VALUE} AS v FROM rum_events
        WHERE event_type = 'performance' AND event_name IN ('lcp', 'cls', 'inp'))
  WHERE v IS NOT NULL)
SELECT platform, metric, count(*) AS samples, count(reported) AS rated,
       count_if(computed = reported) AS agreeing,
       CASE WHEN count(reported) > 0 THEN 100.0 * count_if(computed = reported) / count(reported) END AS agree_pct
FROM r GROUP BY 1, 2
"""

SESSION_BREAKDOWN_SQL = f"""
WITH e AS (
  SELECT session_id, platform, app_version,
         json_extract_string({_C}, '$.device.browser') AS browser,
         json_extract_string({_C}, '$.device.os') AS os
  FROM rum_events WHERE {_BOTH}),
d AS (
  SELECT 'platform' AS dimension, platform AS value, count(DISTINCT session_id) AS sessions FROM e GROUP BY 2
  UNION ALL SELECT 'browser', browser, count(DISTINCT session_id) FROM e GROUP BY 2
  UNION ALL SELECT 'os', os, count(DISTINCT session_id) FROM e GROUP BY 2
  UNION ALL SELECT 'app_version', app_version, count(DISTINCT session_id) FROM e
            WHERE app_version IS NOT NULL GROUP BY 2)
SELECT dimension, value, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY sessions DESC, value NULLS LAST) AS r FROM d)
WHERE dimension = 'platform' OR r <= 10
"""

SHOP_FUNNEL_SQL = f"""
WITH e AS (
  SELECT CAST(make_timestamp(timestamp * 1000) AS DATE) AS day, platform, session_id,
         json_extract_string({_C}, '$.url') AS url, json_extract_string({_C}, '$.screen_name') AS screen
  FROM rum_events WHERE timestamp IS NOT NULL AND session_id IS NOT NULL),
s AS (
  SELECT day, platform, session_id,
         bool_or(coalesce(starts_with(url, '/products'), false) OR coalesce(screen = 'ItemDetail', false)) AS product,
         bool_or(coalesce(starts_with(url, '/cart'), false) OR coalesce(screen = 'Basket', false)) AS cart,
         bool_or(coalesce(starts_with(url, '/checkout'), false) OR coalesce(screen = 'PayFlow', false)) AS checkout
  FROM e GROUP BY ALL)
SELECT day, platform, count(*) AS sessions, count_if(product) AS product_sessions,
       count_if(cart) AS cart_sessions, count_if(checkout) AS checkout_sessions,
       100.0 * count_if(checkout) / count(*) AS checkout_pct
FROM s GROUP BY ALL
"""
