"""Dropping resent batches from an event stream.

Clients resend whole batches when a delivery is not acknowledged, so the
same event can arrive more than once. Copies follow each other closely in
arrival, however old the events are: a phone that was offline sends events of
past hours. State is therefore kept by time of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.schema import EVENT_COLUMNS


def drop_retries_stream(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming de-duplication of whole event rows that arrive within ``delay`` of each other.

    No event is too old to pass, and events without a timestamp are
    de-duplicated like others. The state holds the arrivals of one delay.
    """
    return (events.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", delay)
            .dropDuplicatesWithinWatermark(EVENT_COLUMNS).drop("_arrived"))
