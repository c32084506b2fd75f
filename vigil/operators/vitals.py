"""Core Web Vitals and app-start panels.

Percentiles use ``percentile_approx`` (bounded memory per group, mergeable
partial state, rank error of 1/10000 of n at the default accuracy). One
aggregate per metric reads several percentiles from one sketch.
``vitals_p75_exact`` computes the exact interpolated p75 with
``exact_percentile`` (shuffles only, no per-group buffer) for checking the
approximate panels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.time import hour_start
from vigil.operators.fence import fence
from vigil.operators.percentile import exact_percentile
from vigil.operators.topk import top_k

# Good and poor limits of the web vitals gauges: LCP and INP in ms, CLS unitless.
VITAL_LIMITS = {"lcp": (2500.0, 4000.0), "cls": (0.1, 0.25), "inp": (200.0, 500.0)}
# App start limits in ms: good below 1000 on both apps; poor from 2000 on iOS
# and from 2500 on Android.
APP_START_GOOD_MS = 1000.0
APP_START_POOR_MS = {"ios": 2000.0, "android": 2500.0}
ACCURACY = 10000


def payload_value() -> Column:
    return J.to_double(J.payload("payload").getField("value"))


def _p(values: Column, pct, accuracy: int = ACCURACY) -> Column:
    return F.percentile_approx(values, pct, accuracy)


def _metric_value(name: str) -> Column:
    return F.when(F.col("event_name") == name, F.col("value"))


def vitals_p75(ev: DataFrame) -> DataFrame:
    """p75 of LCP and INP (whole numbers) and CLS (3 places), as the gauges show them."""
    v = ev.select("event_name", payload_value().alias("value"))
    return v.agg(
        F.round(_p(_metric_value("lcp"), 0.75), 0).alias("lcp_p75"),
        F.round(_p(_metric_value("cls"), 0.75), 3).alias("cls_p75"),
        F.round(_p(_metric_value("inp"), 0.75), 0).alias("inp_p75"))


def vitals_p75_exact(ev: DataFrame) -> DataFrame:
    """Exact interpolated p75 and sample count per vital metric with values."""
    v = (ev.where(F.col("event_name").isin(list(VITAL_LIMITS)))
         .select(F.col("event_name").alias("metric"), payload_value().alias("value")))
    return exact_percentile(v, ["metric"], "value", 0.75, n_col="n", out_col="p75")


def vitals_percentiles(ev: DataFrame) -> DataFrame:
    """LCP p75/p95/p99 and INP p50/p75/p95/p99 in one row, whole numbers."""
    v = (ev.where(F.col("event_type") == "performance")
         .select("event_name", payload_value().alias("value")))
    lcp = _p(_metric_value("lcp"), [0.75, 0.95, 0.99])
    inp = _p(_metric_value("inp"), [0.5, 0.75, 0.95, 0.99])
    agg = v.agg(lcp.alias("lcp"), inp.alias("inp"))
    return agg.select(
        *[F.round(F.col("lcp")[i], 0).alias(n) for i, n in enumerate(["lcp_p75", "lcp_p95", "lcp_p99"])],
        *[F.round(F.col("inp")[i], 0).alias(n)
          for i, n in enumerate(["inp_p50", "inp_p75", "inp_p95", "inp_p99"])])


def rating_distribution(ev: DataFrame) -> DataFrame:
    """Counts of good, needs-improvement and poor per performance metric."""
    rating = J.normalize_rating(J.payload("payload").getField("rating"))
    r = ev.where(F.col("event_type") == "performance").select(
        F.col("event_name").alias("metric"), rating.alias("rating"))
    return r.groupBy("metric").agg(
        F.count_if(F.col("rating") == "good").alias("good"),
        F.count_if(F.col("rating") == "needs-improvement").alias("needs_improvement"),
        F.count_if(F.col("rating") == "poor").alias("poor"))


def vital_trend(ev: DataFrame, metric: str = "lcp", pct: float = 0.75) -> DataFrame:
    """Hourly (UTC) percentile of one performance metric, unrounded."""
    v = (ev.where(F.col("event_name") == metric)
         .select(hour_start(F.col("timestamp")).alias("time"), payload_value().alias("value")))
    name = f"{metric}_p{int(round(pct * 100))}"
    # Hours without numeric values are dropped after grouping (the payload is parsed once).
    return (v.groupBy("time").agg(_p(F.col("value"), pct).alias(name), F.count("value").alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


def lcp_trend(ev: DataFrame) -> DataFrame:
    """Hourly (UTC) p75 of LCP, unrounded."""
    return vital_trend(ev, "lcp", 0.75)


def vitals_by_page(ev: DataFrame, k: int = 20) -> DataFrame:
    """Per page: p75 of LCP, CLS and INP and sample count; the ``k`` worst LCP pages."""
    url = J.context("context").getField("url")
    v = (ev.where(F.col("event_type") == "performance")
         .select(url.alias("page"), "event_name", payload_value().alias("value")))
    agg = v.groupBy("page").agg(
        _p(_metric_value("lcp"), 0.75).alias("lcp_p75"),
        _p(_metric_value("cls"), 0.75).alias("cls_p75"),
        _p(_metric_value("inp"), 0.75).alias("inp_p75"),
        F.count(F.lit(1)).alias("samples")).where(F.col("page").isNotNull())
    return top_k(agg, [F.desc_nulls_last("lcp_p75"), F.asc("page")], k)


def page_performance(ev: DataFrame, k: int = 20) -> DataFrame:
    """Per page (null page is one group): traffic, sessions, vital p75s, errors, error share.

    Distinct sessions are counted apart from the percentiles, which would
    otherwise be kept for every page and session.
    """
    page = J.context("context").getField("url").alias("page")
    v = ev.select(page, "event_name", "event_type", payload_value().alias("value"))
    agg = v.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"),
        _p(_metric_value("lcp"), 0.75).alias("lcp_p75"),
        _p(_metric_value("cls"), 0.75).alias("cls_p75"),
        _p(_metric_value("inp"), 0.75).alias("inp_p75"),
        F.count_if(F.col("event_type") == "error").alias("errors"))
    order = [F.desc("events"), F.asc_nulls_last("page")]
    sessions = ev.select(page.alias("of_page"), "session_id").groupBy("of_page").agg(
        F.count_distinct("session_id").alias("sessions"))
    busiest = top_k(agg, order, k).join(sessions, F.col("page").eqNullSafe(F.col("of_page")))
    return busiest.select(
        "page", "events", "sessions",
        F.round("lcp_p75", 0).alias("lcp_p75"), F.round("cls_p75", 3).alias("cls_p75"),
        F.round("inp_p75", 0).alias("inp_p75"), "errors",
        F.round(100.0 * F.col("errors") / F.col("events"), 1).alias("error_pct")).orderBy(*order)


def rate_vitals(ev: DataFrame) -> DataFrame:
    """Rate each LCP, CLS and INP sample by the gauge limits and compare with the client."""
    p = J.payload("payload")
    v = fence(ev.where((F.col("event_type") == "performance")
                       & F.col("event_name").isin(list(VITAL_LIMITS)))
              .select("session_id", "timestamp", "platform", "event_name",
                      J.to_double(p.getField("value")).alias("value"),
                      J.normalize_rating(p.getField("rating")).alias("reported"))
              ).where(F.col("value").isNotNull())
    computed = None
    for name, (good, poor) in VITAL_LIMITS.items():
        rated = (F.when(F.col("value") <= good, "good")
                 .when(F.col("value") <= poor, "needs-improvement").otherwise("poor"))
        cond = F.col("event_name") == name
        computed = F.when(cond, rated) if computed is None else computed.when(cond, rated)
    return (v.withColumn("computed", computed)
            .withColumn("agrees", F.col("computed") == F.col("reported"))
            .select("session_id", "timestamp", "platform", "event_name", "value",
                    "computed", "reported", "agrees"))


def rate_app_start(ev: DataFrame) -> DataFrame:
    """Rate mobile app start times by each app's own limits."""
    v = fence(ev.where((F.col("event_name") == "app_start")
                       & F.col("platform").isin(list(APP_START_POOR_MS)))
              .select("session_id", "timestamp", "platform", "app_version",
                      payload_value().alias("value"))
              ).where(F.col("value").isNotNull())
    poor_limit = F.when(F.col("platform") == "ios", APP_START_POOR_MS["ios"]).otherwise(
        APP_START_POOR_MS["android"])
    rating = (F.when(F.col("value") < APP_START_GOOD_MS, "good")
              .when(F.col("value") >= poor_limit, "poor").otherwise("needs-improvement"))
    return v.withColumn("rating", rating)


def rating_agreement(ev: DataFrame) -> DataFrame:
    """Per platform and vital: samples, samples with a client rating, and the share agreeing.

    Clients rate their own samples; a falling agreement share shows a client
    whose rating limits drifted from the dashboard gauges.
    """
    rated = rate_vitals(ev)
    return rated.groupBy("platform", F.col("event_name").alias("metric")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("reported").alias("rated"),
        F.count_if(F.col("agrees")).alias("agreeing")).withColumn(
        "agree_pct", F.when(F.col("rated") > 0, 100.0 * F.col("agreeing") / F.col("rated")))


# Round-trip-time bands (ms) reported by the clients' connection context.
RTT_BANDS = [(0, 100, "0-99"), (100, 300, "100-299"), (300, 600, "300-599")]
RTT_TOP_BAND = "600+"


def connection_vitals(ev: DataFrame) -> DataFrame:
    """LCP and INP p75 per connection type and round-trip-time band, with sample counts.

    Separates slow networks from slow pages: if the p75 climbs with the rtt
    band on every connection type, the network is the cause.
    """
    c = J.context("context")
    rtt = J.to_int(c.getField("connection").getField("rtt"))
    band = F.lit(None).cast("string")
    for lo, hi, name in reversed(RTT_BANDS):
        band = F.when((rtt >= lo) & (rtt < hi), name).otherwise(band)
    band = F.when(rtt >= RTT_BANDS[-1][1], RTT_TOP_BAND).otherwise(band)
    v = (ev.where(F.col("event_name").isin("lcp", "inp"))
         .select(c.getField("connection").getField("type").alias("connection_type"),
                 band.alias("rtt_band"), "event_name", payload_value().alias("value")))
    return v.groupBy("connection_type", "rtt_band").agg(
        F.count(F.when(F.col("event_name") == "lcp", F.col("value"))).alias("lcp_samples"),
        _p(_metric_value("lcp"), 0.75).alias("lcp_p75"),
        F.count(F.when(F.col("event_name") == "inp", F.col("value"))).alias("inp_samples"),
        _p(_metric_value("inp"), 0.75).alias("inp_p75"))
