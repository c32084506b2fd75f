"""Countries of events, from client addresses that are dropped afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import utc_date
from vigil.operators import ingest

#: Four decimal numbers, with an optional prefix length.
IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})(?:/([0-9]{1,2}))?\z"


def _ipv4(text: Column) -> Column:
    """The address as a number; null for anything else."""
    parts = [F.regexp_extract(text, IPV4, i).cast("bigint") for i in range(1, 5)]
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(text.rlike(IPV4) & (F.greatest(*parts) < 256), value)


def address_countries(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """(source_ip, country) of each distinct address: that of the smallest network holding it.

    Every address is looked up under each of its 33 prefixes, so the search is
    an equality join. Addresses outside all networks are left out.
    """
    block = lambda number, bits: F.floor(number / F.pow(F.lit(2.0), 32 - bits)).cast("bigint")
    length = F.regexp_extract("network", IPV4, 5)
    known = (networks.select(_ipv4(F.col("network")).alias("start"), "country",
                             F.when(length == "", 32).otherwise(length.try_cast("int")).alias("bits"))
             .where(F.col("start").isNotNull() & (F.col("bits") <= 32))
             .select("bits", block(F.col("start"), F.col("bits")).alias("block"), "country"))
    prefixes = (addresses.select("source_ip").distinct()
                .select("source_ip", _ipv4(F.col("source_ip")).alias("number"), F.explode(F.sequence(F.lit(0), F.lit(32))).alias("bits"))
                .select("source_ip", "bits", block(F.col("number"), F.col("bits")).alias("block")))
    return (prefixes.join(known, ["bits", "block"]).groupBy("source_ip")
            .agg(F.max(F.struct("bits", "country"))["country"].alias("country")))


def located_events(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Date, platform, country, session and user of every accepted event; no address is kept."""
    events, _ = ingest.ingest_requests(requests)
    countries = (requests.select("request_id", "source_ip").join(address_countries(requests, networks), "source_ip")
                 .select("request_id", "country"))
    return events.join(countries, "request_id", "left").select(
        utc_date(F.col("timestamp")).cast("string").alias("date"), "platform",
        F.coalesce("country", F.lit("unknown")).alias("country"), "session_id", "user_id")


def geo_distribution(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Events, sessions and users per UTC date, platform and country."""
    return (located_events(requests, networks).groupBy("date", "platform", "country")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("user_id").alias("users")))


def session_countries(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Each session's countries per date and platform, once each; kept so that later days can be counted again."""
    located = located_events(requests, networks).where(F.col("session_id").isNotNull())
    return located.select("date", "platform", "country", "session_id").distinct()


def sessions_by_country(distribution: DataFrame) -> DataFrame:
    """The daily summary's ``geo_distribution``: per date and platform, a JSON object of sessions by country."""
    counts = F.map_from_entries(F.array_sort(F.collect_list(F.struct("country", "sessions"))))
    return distribution.groupBy("date", "platform").agg(F.to_json(counts).alias("geo_distribution"))
